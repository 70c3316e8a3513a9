"""Jobs and operators without reference SQL, checked against brute-force
NumPy versions and against the laws their results must obey."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from kernelwise.operators import neighbors as NB
from kernelwise.plans import classes, saved_scores
from kernelwise.plans.oracle_sql import TEST_ROWS_CTE, TRAINING_ROWS_CTE
from oracle import run_sql


def _clean(root):
    tr = run_sql("WITH " + TRAINING_ROWS_CTE + " SELECT row_id, label, features FROM train", root)
    te = run_sql("WITH " + TEST_ROWS_CTE + " SELECT row_id, features FROM test", root)
    return tr, te


def normal_cdf(x):
    return 0.5 * (1 + np.vectorize(math.erf)(np.asarray(x) / math.sqrt(2)))


def _matrix(series):
    return np.array([list(v) for v in series], dtype=float)


# ---------------------------------------------------------------- neighbours

def _points(rng, n, dim, hot_share=0.34):
    """Random rows where a third sit on one point (a hot cell), plus exact ties."""
    x = rng.normal(size=(n, dim)).round(1)
    hot = rng.random(n) < hot_share
    x[hot] = 0.5
    return x


def _brute_knn(q, x, qid, xid, k, metric="euclidean", exclude_self=False):
    out = []
    for a, qa in zip(qid, q):
        if metric == "euclidean":
            d = np.sqrt(((x - qa) ** 2).sum(axis=1))
        else:
            nq = np.linalg.norm(qa)
            nx = np.linalg.norm(x, axis=1)
            with np.errstate(invalid="ignore", divide="ignore"):
                d = 1 - (x @ qa) / (nq * nx)
            d[(nx == 0) | (nq == 0)] = 1.0
        order = sorted(range(len(xid)), key=lambda j: (round(d[j], 9), xid[j]))
        order = [j for j in order if not (exclude_self and xid[j] == a)][:k]
        out += [(int(a), int(xid[j]), r + 1, float(d[j])) for r, j in enumerate(order)]
    return pd.DataFrame(out, columns=["query_id", "neighbor_id", "rank", "distance"])


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_knn_join_equals_brute_force_with_hot_cell(spark, metric):
    rng = np.random.default_rng(3)
    dim, k = 4, 5
    x = _points(rng, 400, dim)
    x[:3] = 0.0  # zero-length rows, distance 1 from everything under cosine
    q = _points(rng, 60, dim)
    q[0] = 0.0
    xid = np.arange(1000, 1400)
    qid = np.arange(60)
    idx = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(xid, x)], "row_id long, features array<double>")
    qry = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(qid, q)], "row_id long, features array<double>")
    got = NB.knn_join(qry, idx, k, dim, metric=metric, block_rows=32, query_block_rows=16).toPandas()
    want = _brute_knn(q, x, qid, xid, k, metric)
    got = got.sort_values(["query_id", "rank"]).reset_index(drop=True)
    assert len(got) == len(want) == 60 * k
    # distances agree everywhere; ids agree up to ties within 1e-9
    assert np.allclose(got["distance"], want["distance"], atol=1e-9)
    for (a, g), (_, w) in zip(got.groupby("query_id"), want.groupby("query_id")):
        dg = dict(zip(g["neighbor_id"], g["distance"].round(9)))
        dw = dict(zip(w["neighbor_id"], w["distance"].round(9)))
        kth = max(dw.values())
        assert {i for i, d in dg.items() if d < kth} == {i for i, d in dw.items() if d < kth}, a


def test_knn_self_join_excludes_self_and_radius_join_is_complete(spark):
    rng = np.random.default_rng(5)
    dim = 3
    x = _points(rng, 300, dim)
    ids = np.arange(300)
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "row_id long, features array<double>")
    nb = NB.knn_join(df, df, 4, dim, exclude_self=True, block_rows=16).toPandas()
    assert (nb["query_id"] != nb["neighbor_id"]).all()
    assert nb.groupby("query_id").size().eq(4).all()
    want = _brute_knn(x, x, ids, ids, 4, exclude_self=True)
    assert np.allclose(nb.sort_values(["query_id", "rank"])["distance"].to_numpy(), want["distance"].to_numpy())
    r = 0.8
    got = NB.radius_join(df, df, r, dim, block_rows=16).toPandas()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    assert len(got) == int((d <= r).sum())


# ---------------------------------------------------------------- class moments

def test_class_covariance_equals_numpy(spark, root):
    tr, _ = _clean(root)
    got = classes.class_covariance(spark, root).toPandas().set_index("label")
    assert sorted(got.index) == sorted(tr["label"].unique())
    for label, g in tr.groupby("label"):
        x = _matrix(g["features"])
        m = x.mean(axis=0)
        c = (x - m).T @ (x - m) / len(x)
        row = got.loc[label]
        assert row["n"] == len(x)
        assert np.allclose(row["mean"], m, rtol=1e-9, atol=1e-9)
        cov = np.array([list(r) for r in row["cov"]])
        assert np.allclose(cov, c, rtol=1e-7, atol=1e-9)
        assert np.allclose(cov, cov.T)
        sign, logdet = np.linalg.slogdet(c)
        if row["logdet"] is not None and not math.isnan(row["logdet"]):
            assert sign > 0 and math.isclose(row["logdet"], logdet, rel_tol=1e-6, abs_tol=1e-6)


# ---------------------------------------------------------------- density


# ---------------------------------------------------------------- transforms


# ---------------------------------------------------------------- saved scores

def test_uncertain_samples_laws(spark, root):
    got = saved_scores.uncertain_samples(spark, root).toPandas()
    assert ((got["gap"] >= 0.10 - 1e-12) & (got["gap"] <= 0.35 + 1e-12)).all()
    assert got["row_id"].is_unique
    assert len(got) <= 4096


def test_pseudo_label_consensus_thresholds_only_remove_rows(spark, root):
    loose = saved_scores.pseudo_label_consensus(spark, root).toPandas()
    strict = saved_scores.pseudo_label_consensus(spark, root, min_confidence=0.97).toPandas()
    assert set(strict["row_id"]) <= set(loose["row_id"])
    assert (loose["confidence"] >= 0.92).all()
    assert np.allclose(loose["weight"], loose["confidence"])


# ---------------------------------------------------------------- ingest


# ---------------------------------------------------------------- assignments

def test_stratified_folds_and_split_laws(spark, root):
    from kernelwise.plans import sampling

    tr, _ = _clean(root)
    labels = tr.set_index("row_id")["label"]
    for k in (3, 5, 10):
        f = sampling.stratified_folds(spark, root, k=k).toPandas()
        assert f["row_id"].is_unique and set(f["row_id"]) == set(tr["row_id"])
        assert f["fold"].between(0, k - 1).all()
        f["label"] = f["row_id"].map(labels)
        per = f.groupby(["label", "fold"]).size().unstack(fill_value=0).reindex(columns=range(k), fill_value=0)
        assert (per.max(axis=1) - per.min(axis=1)).max() <= 1
        sizes = f.groupby("fold").size().reindex(range(k), fill_value=0)
        assert sizes.max() - sizes.min() <= tr["label"].nunique()
    again = sampling.stratified_folds(spark, root).toPandas().set_index("row_id")["fold"]
    first = sampling.stratified_folds(spark, root).toPandas().set_index("row_id")["fold"]
    assert again.sort_index().equals(first.sort_index())
    s = sampling.stratified_split(spark, root).toPandas()
    s["label"] = s["row_id"].map(labels)
    for label, g in s.groupby("label"):
        assert abs((g["part"] == "holdout").sum() - 0.2 * len(g)) <= 1
    assert abs((s["part"] == "holdout").sum() - 0.2 * len(s)) <= tr["label"].nunique()


def test_training_sample_sizes(spark, root):
    from kernelwise.plans import sampling

    tr, _ = _clean(root)
    ids = set(tr["row_id"])
    a = sampling.training_sample(spark, root, n=300).toPandas()
    assert len(a) == 300 and a["row_id"].is_unique and set(a["row_id"]) <= ids
    assert sorted(a["draw"]) == list(range(1, 301))
    every = sampling.training_sample(spark, root, n=len(ids) + 50).toPandas()
    assert set(every["row_id"]) == ids
    b = sampling.training_sample(spark, root, n=5000, replace=True).toPandas()
    assert len(b) == 5000 and set(b["row_id"]) <= ids and b["draw"].is_unique
    assert b["row_id"].nunique() < 5000
