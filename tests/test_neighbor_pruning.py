import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelwise.operators import boxes, neighbors
from kernelwise.operators.boxes import Cuts, gaps, principal_axes, search_block, search_parts
from kernelwise.operators.neighbors import kernel_votes, knn_join, neighbour_index, radius_join
from kernelwise.sources.tables import FEATURE_DIM, test_rows as unlabelled_rows, training_rows


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_few_pairs_are_compared(spark, metric):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    queries, index = unlabelled_rows(spark, folder), training_rows(spark, folder)
    compared = spark.sparkContext.accumulator(0)
    found = knn_join(queries, index, 20, FEATURE_DIM, metric=metric, compared=compared)
    asked = queries.count()
    assert found.agg(F.count("distance")).first()[0] == 20 * asked
    assert 0 < compared.value < 0.15 * asked * index.count()


def test_gap_to_a_box_never_exceeds_the_distance_to_its_rows():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 20)) * rng.uniform(0.1, 50, 20)
    rows[100:300] = rows[100]
    axes = principal_axes(rows)
    placed = rows @ axes
    cuts = Cuts(placed, 40)
    cell = cuts.place(placed)
    assert set(cell) == set(range(cuts.cells))
    for c in range(cuts.cells):
        own = rows[cell == c]
        assert len(own) <= 40 or len(np.unique(own, axis=0)) == 1 or (own == rows[100]).all(1).sum() >= 200
        gap = gaps(placed, placed[cell == c].min(0)[None], placed[cell == c].max(0)[None])[:, 0]
        nearest = ((rows[:, None] - own) ** 2).sum(-1).min(1)
        assert (gap <= nearest * (1 + 1e-9) + 1e-9).all()


def test_copies_few_rows_and_large_k(spark):
    rows = [(i, [1.0, 2.0]) for i in range(300)] + [(300 + i, [float(i), 0.0]) for i in range(10)]
    table = spark.createDataFrame(rows, "row_id long, features array<double>")
    near = knn_join(table, table, 3, 2, exclude_self=True, block_rows=16, query_block_rows=8).where("query_id < 300")
    got = {(r.query_id, r["rank"]): r.neighbor_id for r in near.collect()}
    for i in range(300):  # copies tie, so the smallest ids win
        assert [got[i, n] for n in (1, 2, 3)] == [j for j in range(4) if j != i][:3]
    few = table.where("row_id >= 305")
    assert knn_join(few, few, 20, 2, exclude_self=True).count() == 5 * 4
    assert knn_join(few, table.limit(0), 20, 2).count() == 0
    assert knn_join(few.limit(0), table, 20, 2).count() == 0
    # each row itself, 4 neighbouring pairs both ways, and row 304 beside row 305
    assert radius_join(few, table, 1.0, 2, block_rows=16).count() == 5 + 4 * 2 + 1


def test_block_search_equals_all_pairs():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(3000, 6)) * [90, 40, 9, 3, 1, 0.1]
    rows[500:900] = rows[500]
    ids, asked = rng.permutation(3000), np.concatenate([rows[:1200], rng.normal(size=(300, 6)) * 50])
    names = np.concatenate([ids[:1200], np.arange(-300, 0)])
    squared = ((asked[:, None] - rows) ** 2).sum(-1)
    squared[names[:, None] == ids] = np.inf
    kth = np.partition(squared, 6, 1)[:, 6]
    for within in (np.full(1500, np.inf), kth * 1.5):
        query, row, _ = search_block(ids, rows, names, asked, within, principal_axes(rows), 7, True)
        found = np.zeros(squared.shape, bool)
        found[query, row] = True
        assert found.sum() == len(query) and found[squared <= kth[:, None]].all()
    query, row, _ = search_block(ids, rows, names, asked, np.full(1500, 25.0), principal_axes(rows), None, True)
    assert len(query) == (squared <= 25).sum() and (squared[query, row] <= 25 + 1e-6).all()


def test_equal_rows_beyond_the_nearest_ids_are_left_out():
    x = np.array([[0.0, 1.0]] * 50 + [[-0.0, 1.0]] * 50 + [[2.0, 3.0]] * 3 + [[4.0, 5.0]] * 4)
    ids = np.concatenate([np.arange(100)[::-1], [7, 7, 9, 1, 1, 2, 3]])
    kept = neighbors._first_copies(ids, x, 2)
    assert sorted(ids[kept[kept < 100]]) == [0, 1]
    assert kept[kept >= 100].tolist() == [100, 101, 102, 103, 104, 105]  # rows that share an id count once


def test_a_query_travels_to_few_blocks(spark):
    """What is sent to the tasks stays a small multiple of the queries, however many cells lie around them."""
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(40_000, 8)) * [9, 8, 7, 6, 5, 1, 1, 1]).tolist()
    table = spark.createDataFrame(list(enumerate(points)), "row_id long, features array<double>").repartition(4)
    sent = spark.sparkContext.accumulator(0)
    search = neighbors._matched

    def counted(cells, rows, asked, *rest):
        sent.add(len(asked))
        return search(cells, rows, asked, *rest)

    neighbors._matched = counted
    try:
        assert knn_join(table, table, 10, 8, exclude_self=True).count() == 400_000
    finally:
        neighbors._matched = search
    assert 40_000 <= sent.value < 8 * 40_000


def test_block_search_holds_few_pairs():
    """Rows around a query that cannot be among its nearest are dropped during the search."""
    rng = np.random.default_rng(2)
    rows, asked = rng.normal(size=(20_000, 24)), rng.normal(size=(2_000, 24))
    query, row, _ = search_block(
        np.arange(20_000), rows, np.arange(-2_000, 0), asked, np.full(2_000, np.inf), principal_axes(rows), 5, False
    )
    assert len(query) == 5 * 2_000
    squared = ((asked[:50, None] - rows) ** 2).sum(-1)
    for q in range(50):
        assert set(row[query == q]) == set(np.argsort(squared[q])[:5])


def test_pairs_within_a_radius_come_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(boxes, "STEP_PAIRS", 5_000)
    rows = np.random.default_rng(5).normal(size=(800, 3))
    ids = np.arange(len(rows))
    parts = list(search_parts(ids, rows, ids, rows, np.full(len(rows), np.inf), principal_axes(rows), None, False))
    assert max(len(query) for query, _, _ in parts) <= 2 * 5_000
    assert len({pair for query, row, _ in parts for pair in zip(query.tolist(), row.tolist())}) == len(rows) ** 2


def test_kernel_votes_add_up_all_rows_of_a_class(spark):
    rng = np.random.default_rng(6)
    x, label = rng.normal(size=(300, 3)), rng.integers(0, 3, 300)
    table = spark.createDataFrame([(i, x[i].tolist(), int(label[i])) for i in range(300)], "row_id long, features array<double>, label_idx int")
    got = np.zeros((300, 3))
    for query, found, weight in kernel_votes(table, table, 2.0, 3, 3, block_rows=40, query_block_rows=50).collect():
        got[query, found] += weight
    weights = np.exp(-2.0 * ((x[:, None] - x[None]) ** 2).sum(2))
    np.testing.assert_allclose(got, weights @ np.eye(3)[label], rtol=1e-9)


def test_one_index_serves_searches_of_its_own_and_of_other_rows(spark):
    rng = np.random.default_rng(5)
    table = lambda first, n: spark.createDataFrame([(first + i, rng.normal(size=3).tolist()) for i in range(n)], "row_id long, features array<double>")
    rows, others = table(0, 5_000).localCheckpoint(), table(10_000, 300).localCheckpoint()
    index = neighbour_index(rows, 4, 3)
    for asked, own in ((rows, True), (others, False)):
        shared = knn_join(asked, index, 4, 3, exclude_self=own)
        apart = knn_join(asked.select("*"), rows, 4, 3, exclude_self=own, block_rows=700)
        assert sorted(shared.collect()) == sorted(apart.collect())


def test_uneven_halves_are_not_cut_once_more(spark):
    # Equal values on the widest axis make one half larger than the other.
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(16_384, 2)) * [40, 9])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "row_id long, features array<double>")
    index = neighbour_index(rows, 4, 2)
    least = max(len(x) // (4 * spark.sparkContext.defaultParallelism), 1_024)
    assert (index.cells.count > 0).sum() <= len(x) / least
    assert index.cells.count.max() <= index.cells.block_rows
