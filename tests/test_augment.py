"""Augmentation, test-time augmentation and importance jobs: their laws on
regular and odd tables, and brute-force checks of the neighbour choice."""

import os

import numpy as np
import pytest

from kernelwise.plans import augment as A
from kernelwise.sources import tables


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _train(spark, root):
    return {r["row_id"]: r for r in tables.training_rows(spark, root).select("row_id", "label", "features").collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_noise_augment_laws(spark, folder):
    root = _root(folder)
    train = _train(spark, root)
    got = A.noise_augment(spark, root).collect()
    assert len(got) == 2 * len(train)
    assert len({(r["row_id"], r["copy"]) for r in got}) == len(got)
    diffs = []
    for r in got:
        src = train[r["row_id"]]
        assert r["label"] == src["label"]
        if r["copy"] == 0:
            assert r["features"] == src["features"]
        else:
            diffs.extend(np.array(r["features"]) - np.array(src["features"]))
    if folder == "sf0.01":
        d = np.array(diffs)
        assert abs(d.mean()) < 0.005
        assert abs(d.std() - 0.05) < 0.05 * 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mixup_laws(spark, folder):
    root = _root(folder)
    train = _train(spark, root)
    got = A.mixup(spark, root).collect()
    n = len(train)
    assert len(got) == n + n // 2
    synth = [r for r in got if r["a_id"] is not None]
    assert len(synth) == n // 2
    for r in synth:
        assert 0.0 <= r["lam"] <= 1.0
        assert r["a_id"] != r["b_id"]
        a, b = train[r["a_id"]], train[r["b_id"]]
        want = [r["lam"] * x + (1 - r["lam"]) * y for x, y in zip(a["features"], b["features"])]
        assert r["features"] == want
        assert r["label"] == (a["label"] if r["lam"] > 0.5 else b["label"])


def test_neighbor_mixup_partner_is_a_near_neighbour(spark, small_root):
    train = _train(spark, small_root)
    ids = np.array(sorted(train))
    x = np.array([train[i]["features"] for i in ids])
    labels = sorted({r["label"] for r in train.values()})
    got = A.neighbor_mixup(spark, small_root).collect()
    assert len(got) == len(train)
    for r in got:
        i = np.searchsorted(ids, r["row_id"])
        d = ((x - x[i]) ** 2).sum(axis=1)
        d[i] = np.inf
        near = set(ids[np.lexsort((ids, d))[:4]].tolist())
        assert r["partner_id"] in near
        assert 0.5 <= r["lam"] <= 1.0
        assert abs(sum(r["target"]) - 1.0) < 1e-12
        a, b = train[r["row_id"]], train[r["partner_id"]]
        t = np.zeros(len(labels))
        t[labels.index(a["label"])] += r["lam"]
        t[labels.index(b["label"])] += 1 - r["lam"]
        np.testing.assert_allclose(r["target"], t, atol=1e-12)
        np.testing.assert_allclose(
            r["features"], r["lam"] * np.array(a["features"]) + (1 - r["lam"]) * np.array(b["features"]), atol=1e-9)


def test_tta_without_noise_is_the_plain_score(spark, root):
    plain = A.tta_gaussian(spark, root, copies=0)
    zero = A.tta_gaussian(spark, root, sd=0.0)
    noisy = A.tta_gaussian(spark, root)
    n = tables.test_rows(spark, root).count()
    p = {r["row_id"]: r for r in plain.collect()}
    z = zero.collect()
    assert len(z) == len(p) == n
    for r in z:
        np.testing.assert_allclose(r["probability"], p[r["row_id"]]["probability"], rtol=1e-9, atol=1e-12)
    rows = noisy.collect()
    assert len(rows) == n
    assert all(abs(sum(r["probability"]) - 1) < 1e-6 for r in rows)
    agree = np.mean([r["label"] == p[r["row_id"]]["label"] for r in rows])
    assert agree >= 0.95


def test_importance_filter_laws(spark, root):
    got = A.importance_filter(spark, root).toPandas().set_index("feature_index")
    assert list(got.index) == list(range(32))
    assert got["kept"].sum() >= 5
    assert got.loc[28, "importance"] == 0 and not got.loc[28, "kept"]
    assert abs(got["importance"].sum() - 1) < 1e-9
    assert got.loc[list(range(8)), "kept"].all()
    assert np.isclose(got["threshold"].iloc[0], np.percentile(got["importance"], 20))


def test_each_shuffled_copy_changes_one_feature(spark):
    rows = [(p, 100 + p, p % 2, [float(p), 10.0 * p, 7.0]) for p in range(40)]
    hold = spark.createDataFrame(rows, "pos long, row_id long, label_idx int, features array<double>")
    values = A.shuffled_values(hold, 3, 4, 1)
    assert dict(values.dtypes) == {"fr": "int", "pos": "bigint", "donor": "double"}  # no vectors in this shuffle
    copies = A.shuffled_copies(hold, 3, 4, 1).toPandas()
    assert len(copies) == 40 * 12
    orders = set()
    for fr, copy in copies.groupby("fr"):
        now = np.array(copy.sort_values("pos")["features"].tolist())
        old = np.array([r[3] for r in rows])
        kept = np.arange(3) != fr // 4
        assert (now[:, kept] == old[:, kept]).all() and sorted(now[:, fr // 4]) == sorted(old[:, fr // 4])
        orders.add(tuple(now[:, fr // 4]))
    assert len(orders) == 4 + 4 + 1
