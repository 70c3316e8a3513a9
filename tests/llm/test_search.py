import math

import numpy as np
from pyspark.sql import functions as F

import pytest

from kernelwise.llm.cross_polytope import hadamard, nearest_by_cosine, rotate
from kernelwise.llm.maxscore import competing_rows, postings, search_shard, top_inner_products
from kernelwise.llm.queries import embedding_search


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Small tables would otherwise end up in one task, where any two keys meet."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


nan, inf = float("nan"), float("inf")
ODD_VECTORS = [None, [], [0.0] * 8, [nan] + [1.0] * 7, [inf] * 8, [None] + [1.0] * 7, [1.0, 2.0]]


def vectors(spark, count=600, width=8):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(count, width)).round(2)
    rows[100:160] = rows[100]  # many copies of one vector
    data = [(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(10_000 + 10 * i, v, "x") for i, v in enumerate(ODD_VECTORS)]
    return rows, spark.createDataFrame(data, "vec_id long, embedding array<double>, id string")


def test_rotation_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(5, 6))
    assert np.allclose(np.linalg.norm(rotate(x, 3), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(hadamard(hadamard(np.eye(8))), 8 * np.eye(8))


def test_nearest_by_cosine_finds_most_neighbours(spark):
    rows, table = vectors(spark)
    found = nearest_by_cosine(table, F.col("id") % 10 == 0, 5).collect()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 10):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        cosine = unit @ unit[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-round(cosine[i], 12), i))[:5]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], [cosine[r.id] for r in own])
        hits += len({r.id for r in own} & set(best))
    assert hits >= 0.9 * 60 * 5
    assert {r.query_id for r in found} == set(range(0, 600, 10))  # a vector of another width has no other row
    assert nearest_by_cosine(table.limit(0), F.col("id") % 10 == 0, 5).collect() == []


def test_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = rng.integers(-50, 50, (500, 8)) * (rng.random((500, 8)) < 0.6)
    rows[200:240] = rows[200]
    table = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "id long, vector array<double>")
    found = top_inner_products(table, F.col("id") % 7 == 0, 6).collect()
    scores = rows @ rows.T
    for q in range(0, 500, 7):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        best = sorted((i for i in range(500) if i != q), key=lambda i: (-scores[q, i], i))[:6]
        assert [(r.id, r.score) for r in own] == [(i, scores[q, i]) for i in best]


def test_one_shard_with_few_rows_and_large_numbers():
    ids = np.arange(40)
    own = np.random.default_rng(1).integers(-(2**26), 2**26, (40, 4))
    for k in (1, 5, 60):
        for q in range(40):
            _, rows, scores = search_shard(ids, own, k)(ids[q : q + 1], own[q : q + 1])
            exact = own @ own[q]
            assert rows.tolist() == sorted((i for i in range(40) if i != q), key=lambda i: (-exact[i], i))[:k]
            assert scores.tolist() == exact[rows].tolist()


def test_inner_products_of_large_components(spark, tmp_path):
    rng = np.random.default_rng(9)
    for largest in (2.0**18, 2.0**24):
        rows = [(i, [float(x) for x in rng.uniform(-largest, largest, 6)]) for i in range(120)]
        folder = f"{tmp_path}/{int(largest)}"
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
        whole = [[math.floor(1024 * x) for x in v] for _, v in rows]
        for query in (0, 100):
            scores = [(-max(-(2**63 - 1), min(2**63 - 1, sum(a * b for a, b in zip(whole[query], v)))), i) for i, v in enumerate(whole) if i != query]
            got = embedding_search(spark, folder).where(F.col("query_id") == query).orderBy("rank").collect()
            assert [(-r.score, r.vec_id) for r in got] == sorted(scores)[:10]


def test_lists_of_weak_terms_are_skipped():
    rng = np.random.default_rng(6)
    own = rng.integers(1, 100, (2000, 12)) * (rng.random((2000, 12)) < 0.3)
    own[:, 0] = rng.integers(1, 100, 2000)  # one term that all rows have
    lists = postings(own)
    for weight in (np.array([1, 1, 2, 2, 3, 3, 50, 60, 70, 1, 1, 1]), np.array([1, -40, 0, 3, 0, 50, 2, -1, 1, 60, 0, 2])):
        exact = own @ weight
        bounds = np.maximum(np.maximum(weight * own.max(0), weight * own.min(0)), 0)
        threshold = np.sort(exact)[-10]
        near, scores, read = competing_rows(lists, own, weight, bounds, threshold)
        assert near.tolist() == np.flatnonzero(exact >= threshold).tolist() and scores.tolist() == exact[near].tolist()
        assert read < 0.5 * np.count_nonzero(own)
        assert len(competing_rows(lists, own, weight, bounds, -np.inf)[0]) == len(own)
