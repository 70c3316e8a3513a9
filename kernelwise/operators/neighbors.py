"""Exact nearest-neighbour and radius joins that compare near rows only.

The index side is cut into cells with bounding boxes on its principal axes
(see ``boxes``).  Each query is first matched inside the cell it falls into; its k-th distance there bounds
how far its neighbours can be, and only cells whose box is nearer are searched
after that.  Both steps use the same bounds again on small boxes inside a block of rows.

A cell with many rows is dealt over blocks of bounded size, and a block
that many queries visit is copied for chunks of them, so no task grows with a crowded place.  Blocks and chunks are
as large as a task's memory allows: a query is sent to each block it visits, and a block to each chunk.  Distances
of the remaining candidates are computed element by element (left-to-right
sums, so ties and values are bit-stable).  A final window keeps the k nearest of each
query, ordered by (distance, neighbour id).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.accumulators import Accumulator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelwise.functions.vectors import arrow_matrix
from kernelwise.operators.boxes import Cuts, gaps, principal_axes, reachable, search_block, search_parts
from kernelwise.session import cut_lineage, ship_package

#: Sampled rows that set the cuts, and cells at most; both are held by the driver.
CUT_ROWS = 65_536
MOST_CELLS = 4_096
#: Rows of a block: fewer than the most where a table is too small to keep all cores busy with them.
LEAST_BLOCK, MOST_BLOCK = 1_024, 98_304
#: Queries of a chunk, by the same rule.
LEAST_CHUNK, MOST_CHUNK = 32_768, 131_072
#: Squared distances from queries to cells held at a time.
STEP_GAPS = 1 << 20


def _left_sq_dist(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise sum of squared differences, added left to right."""
    diff = a[:, 0] - b[:, 0]
    acc = diff * diff
    for i in range(1, a.shape[1]):
        diff = a[:, i] - b[:, i]
        acc = acc + diff * diff
    return acc


def _left_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    acc = a[:, 0] * b[:, 0]
    for i in range(1, a.shape[1]):
        acc = acc + a[:, i] * b[:, i]
    return acc


def _normalise(x: np.ndarray) -> np.ndarray:
    n = np.sqrt(_left_dot(x, x))
    out = np.zeros_like(x)
    nz = n > 0
    out[nz] = x[nz] / n[nz, None]
    return out


def _exact_distance(metric: str, q: np.ndarray, x: np.ndarray) -> np.ndarray:
    if metric == "cosine":
        na = np.sqrt(_left_dot(q, q))
        nb = np.sqrt(_left_dot(x, x))
        with np.errstate(divide="ignore", invalid="ignore"):
            d = 1.0 - _left_dot(q, x) / (na * nb)
        return np.where((na == 0) | (nb == 0), 1.0, d)
    return np.sqrt(_left_sq_dist(q, x))


@dataclass(frozen=True)
class _Cells:
    """Boxes of the cells that index rows are cut into, and how many rows each holds."""

    dim: int
    metric: str
    block_rows: int
    axes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: np.ndarray

    def steps(self, x: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Runs of queries with their squared lengths and squared distances to each cell; infinite for empty cells."""
        size = max(1, STEP_GAPS // len(self.low))
        for first in range(0, len(x), size):
            step = slice(first, first + size)
            unit = _unit(x[step], self.metric)
            yield step, (unit * unit).sum(1), gaps(unit @ self.axes, self.low, self.high)

    def blocks(self, spark: SparkSession) -> DataFrame:
        """cell, blocks: over how many blocks the rows of each cell are dealt; at most MOST_CELLS rows."""
        table = [(cell, int(-(-n // self.block_rows))) for cell, n in enumerate(self.count.tolist()) if n]
        return F.broadcast(spark.createDataFrame(table, "cell int, blocks int"))

    def plan(self, visits: DataFrame, query_rows: int | None, every_block: bool) -> DataFrame:
        """cell, blocks, chunks: how the rows of each visited cell and its queries are dealt over tasks."""
        table, counts = [], visits.groupBy("cell").count().collect()  # at most MOST_CELLS rows
        if query_rows is None:
            share = sum(asked for _, asked in counts) // (2 * visits.sparkSession.sparkContext.defaultParallelism)
            query_rows = min(max(share, LEAST_CHUNK), MOST_CHUNK)
        for cell, asked in counts:
            blocks = int(max(1, -(-self.count[cell] // self.block_rows)))
            table.append((cell, blocks, int(-(-asked // (query_rows * (1 if every_block else blocks))))))
        return F.broadcast(visits.sparkSession.createDataFrame(table, "cell int, blocks int, chunks int"))


def _unit(x: np.ndarray, metric: str) -> np.ndarray:
    return _normalise(x) if metric == "cosine" else x


def _cut_cells(rows: DataFrame, dim: int, metric: str, block_rows: int | None, k: int, seed: int) -> tuple[_Cells, DataFrame]:
    """The cells of the rows (nid, x), and the rows with their cell."""
    # Three passes follow; without this each would repeat the shuffles that the rows come from.
    rows = rows.select("nid", "x").persist(StorageLevel.MEMORY_AND_DISK)
    total = rows.count()
    if block_rows is None:
        # Cells are halves of halves.  Some slack keeps uneven halves from being cut once more, as a query is sent to each cell it visits.
        least, cells = max(total // (4 * rows.sparkSession.sparkContext.defaultParallelism), LEAST_BLOCK), 1
        while total / cells >= 2 * least or 1.2 * total / cells > MOST_BLOCK:
            cells *= 2
        block_rows, slack = math.ceil(1.2 * total / cells), 1.1
    else:
        cells, slack = max(1, total // max(block_rows, 2 * k + 2)), 1.0
    block_rows = max(block_rows, 2 * k + 2)
    share = int(min(1.0, CUT_ROWS / max(total, 1)) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("nid", F.lit(seed)), F.lit(1 << 30)) < share).select("x").toArrow()
    points = _unit(arrow_matrix(sample.column("x"), dim), metric)
    axes = principal_axes(points)
    cuts = Cuts(points @ axes, max(1, math.ceil(slack * len(points) / min(MOST_CELLS, cells))))

    def assign(batches):
        for batch in batches:
            cell = cuts.place(_unit(arrow_matrix(batch.column("x"), dim), metric) @ axes).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=["nid", "x", "cell"])

    def spans(batches):
        low = np.full((cuts.cells, axes.shape[1]), np.inf)
        high, count = -low, np.zeros(cuts.cells, np.int64)
        for batch in batches:
            cell, placed = batch.column("cell").to_numpy(), _unit(arrow_matrix(batch.column("x"), dim), metric) @ axes
            np.minimum.at(low, cell, placed)
            np.maximum.at(high, cell, placed)
            count += np.bincount(cell, minlength=len(count))
        cell, axis = np.nonzero((count > 0)[:, None] & np.ones(axes.shape[1], bool))
        columns = [cell.astype(np.int32), axis.astype(np.int32), low[cell, axis], high[cell, axis], count[cell]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["cell", "axis", "low", "high", "n"])

    # Written once, so that a repeated task cannot move a row to another cell.
    placed = cut_lineage(rows.mapInArrow(assign, "nid long, x array<double>, cell int"))
    rows.unpersist()
    found = (
        placed.select("cell", "x")
        .mapInArrow(spans, "cell int, axis int, low double, high double, n long")
        .groupBy("cell", "axis")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
        .toArrow()
    )
    at = found["cell"].to_numpy(), found["axis"].to_numpy()
    low = np.full((cuts.cells, axes.shape[1]), np.inf)
    high, count = -low, np.zeros(cuts.cells, np.int64)
    low[at], high[at], count[at[0]] = found["low"].to_numpy(), found["high"].to_numpy(), found["n"].to_numpy()
    return _Cells(dim, metric, block_rows, axes, low, high, count), placed


@dataclass(frozen=True)
class Index:
    """Rows cut into cells once, for several searches; ``rows`` are the rows as they were given."""

    rows: DataFrame
    row_id: str
    features: str
    cells: _Cells
    placed: DataFrame

    def parts(self) -> DataFrame:
        """node, part: rows with the same part lie together, and a part is no larger than a block."""
        blocks = self.cells.blocks(self.placed.sparkSession)
        block = F.pmod(F.xxhash64("nid"), "blocks").cast("int")
        return self.placed.join(blocks, "cell").select(F.col("nid").alias("node"), (F.col("cell") + MOST_CELLS * 2 * block).alias("part"))


def neighbour_index(rows: DataFrame, k: int, dim: int, *, row_id: str = "row_id", features: str = "features",
                    block_rows: int | None = None, seed: int = 17) -> Index:
    """An index for Euclidean searches of up to ``k`` neighbours with ``knn_join``."""
    ship_package(rows.sparkSession)
    named = rows.select(F.col(row_id).cast("long").alias("nid"), F.col(features).cast("array<double>").alias("x"))
    return Index(rows, row_id, features, *_cut_cells(named, dim, "euclidean", block_rows, k, seed))


def _lists(owner: np.ndarray, values: np.ndarray, owners: int) -> pa.ListArray:
    """The values of each owner as a list; ``owner`` is in ascending order."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=owners))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _first_copies(ids: np.ndarray, x: np.ndarray, most: int) -> np.ndarray:
    """Positions of all rows but those with ``most`` smaller ids among their exact copies."""
    bits = (x + 0.0).view(np.uint64)  # without negative zeros
    mixed = np.zeros(len(x), np.uint64)
    for column in bits.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    _, group, size = np.unique(mixed, return_inverse=True, return_counts=True)
    crowd = np.flatnonzero(size[group] > most)
    if not len(crowd):
        return np.arange(len(x))
    _, group = np.unique(bits[crowd], axis=0, return_inverse=True)
    group = group.ravel()
    order = np.lexsort((ids[crowd], group))
    group, names = group[order], ids[crowd][order]
    new = np.diff(group, prepend=-1) > 0
    number = np.cumsum(new | (np.diff(names, prepend=names[0]) != 0))
    keep = np.ones(len(x), bool)
    keep[crowd[order]] = number - number[new][group] < most
    return np.flatnonzero(keep)


def _matched(cells: _Cells, rows: pa.Table, asked: pa.Table, within: np.ndarray, k: int | None,
             exclude_self: bool, compared: Accumulator | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, neighbour id, distance) within one block, nearest first for each query."""
    if not len(rows) or not len(asked):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    x, q = arrow_matrix(rows.column("x"), cells.dim), arrow_matrix(asked.column("x"), cells.dim)
    ids = rows.column("nid").to_numpy()
    if k is not None:  # of equal rows, only those with the smallest ids can be among the k nearest
        some = _first_copies(ids, x, k + 1)
        x, ids = x[some], ids[some]
    query, row, pairs = search_block(
        ids, _unit(x, cells.metric), asked.column("qid").to_numpy(), _unit(q, cells.metric), within, cells.axes, k, exclude_self
    )
    if compared is not None:
        compared.add(pairs)
    distance = np.concatenate([
        np.zeros(0), *(_exact_distance(cells.metric, q[query[s:s + 65_536]], x[row[s:s + 65_536]]) for s in range(0, len(query), 65_536))
    ])
    order = np.lexsort((ids[row], distance, query))
    query, row, distance = query[order], row[order], distance[order]
    if k is not None:
        place = np.arange(len(query)) - np.searchsorted(query, query)
        query, row, distance = query[place < k], row[place < k], distance[place < k]
    return query, ids[row], distance


def _voted(cells: _Cells, rows: pa.Table, asked: pa.Table, gamma: float, classes: int) -> pa.Table:
    """Each query's sum of kernel weights by class over one block; few pairs are held at a time."""
    total = np.zeros(len(asked) * classes)
    if len(rows) and len(asked):
        x, q = arrow_matrix(rows.column("x"), cells.dim), arrow_matrix(asked.column("x"), cells.dim)
        ids, within = rows.column("nid").to_numpy(), asked.column("within").to_numpy()
        for query, row, _ in search_parts(ids, x, asked.column("qid").to_numpy(), q, within, cells.axes, None, False):
            weight = np.zeros(len(query))
            for s in range(0, len(query), 65_536):
                distance = _exact_distance(cells.metric, q[query[s:s + 65_536]], x[row[s:s + 65_536]])
                weight[s:s + 65_536] = np.exp(-gamma * distance * distance)
            total += np.bincount(query * classes + ids[row] % classes, weight, len(total))
    some = np.flatnonzero(total)
    return pa.table({"qid": asked.column("qid").to_numpy()[some // classes], "nid": some % classes, "distance": total[some]})


def _search(placed: DataFrame, queries: DataFrame, extra: str, plan: DataFrame, match, schema: str) -> DataFrame:
    """Bring each block's rows together with the queries (qid, x, cell, block, ...) that visit it."""
    rows = placed.join(plan, "cell").select(
        "cell", F.pmod(F.xxhash64("nid"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "nid", "x",
    )
    keys = ["cell", "block", "chunk"]
    asked = queries.withColumn("chunk", F.pmod(F.xxhash64("qid", F.lit(1)), "chunks").cast("int")).select(*keys, "qid", "x", extra)
    return rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(match, schema)


def _pairs(queries: DataFrame | None, index: DataFrame | Index, dim: int, *, k: int | None, radius: float | None, metric: str,
           exclude_self: bool, block_rows: int | None, query_block_rows: int | None, seed: int,
           compared: Accumulator | None = None, votes: tuple[float, int] | None = None) -> DataFrame:
    """qid, nid, distance: all pairs within ``radius``, or the k nearest of each query and a few more.

    With ``votes`` (gamma, classes), pairs within the radius become sums by class, nid modulo classes.
    Without ``queries``, every index row asks for its k nearest.
    """
    if isinstance(index, Index):
        cells, placed = index.cells, index.placed
    else:
        ship_package(index.sparkSession)
        cells, placed = _cut_cells(index, dim, metric, block_rows, k or 0, seed)
    spark = placed.sparkSession
    pair = "qid long, nid long, distance double"
    if not cells.count.sum() or k == 0:
        return spark.createDataFrame([], pair)
    own_block = F.pmod(F.xxhash64("qid"), "blocks").cast("int")
    visited = "qid long, x array<double>, home int, within double, cells array<int>"

    def to_visit(x: np.ndarray, within: np.ndarray) -> pa.ListArray:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for step, sizes, gap in cells.steps(x):
            query, cell = np.nonzero(reachable(gap, within[step], sizes) & (cells.count > 0))
            found.append((step.start + query, cell))
        query, cell = map(np.concatenate, zip(*found))
        return _lists(query, cell.astype(np.int32), len(x))

    if k is None:
        def around(batches):
            for batch in batches:
                within = np.full(len(batch), float(radius) ** 2)
                columns = [*batch.columns, pa.array(np.full(len(batch), -1, np.int32)), pa.array(within),
                           to_visit(arrow_matrix(batch.column("x"), dim), within)]
                yield pa.RecordBatch.from_arrays(columns, names=["qid", "x", "home", "within", "cells"])

        first = cut_lineage(queries.select("qid", "x").mapInArrow(around, visited))
    else:
        def at_home(batches):
            for batch in batches:
                homes = [gap.argmin(1) for _, _, gap in cells.steps(arrow_matrix(batch.column("x"), dim))]
                home = pa.array(np.concatenate([np.zeros(0, np.int32), *homes]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, home], names=["qid", "x", "cell"])

        def nearest_at_home(rows: pa.Table, asked: pa.Table) -> pa.Table:
            query, near, distance = _matched(cells, rows, asked, np.full(len(asked), np.inf), k, exclude_self, compared)
            within = np.full(len(asked), np.inf)
            last = np.flatnonzero(np.diff(query, append=-1))
            full = last[np.bincount(query, minlength=len(asked))[query[last]] == k]
            # Unit vectors at cosine distance d are the square root of 2d apart.
            within[query[full]] = 2 * distance[full] if metric == "cosine" else distance[full] ** 2
            return pa.table({
                "qid": asked.column("qid"), "x": asked.column("x"), "home": asked.column("home"), "within": within,
                "cells": to_visit(arrow_matrix(asked.column("x"), dim), within),
                "nid": _lists(query, near, len(asked)), "distance": _lists(query, distance, len(asked)),
            })

        found = visited + ", nid array<long>, distance array<double>"
        if queries is None:  # the rows of a block ask each other, so they are sent once
            def nearest_among(rows: pa.Table) -> pa.Table:
                asked = rows.select(["nid", "x", "cell"]).rename_columns(["qid", "x", "home"])
                return nearest_at_home(rows, asked)

            dealt = placed.join(cells.blocks(spark), "cell").select(
                "cell", F.pmod(F.xxhash64("nid"), "blocks").cast("int").alias("block"), "nid", "x")
            first = cut_lineage(dealt.groupBy("cell", "block").applyInArrow(nearest_among, found))
        else:
            homes = cut_lineage(queries.select("qid", "x").mapInArrow(at_home, "qid long, x array<double>, cell int"))
            plan = cells.plan(homes, query_block_rows, every_block=False)
            asked = homes.join(plan, "cell").withColumn("block", own_block).withColumn("home", F.col("cell"))
            first = cut_lineage(_search(placed, asked, "home", plan, nearest_at_home, found))

    def nearest_elsewhere(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if votes is not None:
            return _voted(cells, rows, asked, *votes)
        query, near, distance = _matched(cells, rows, asked, asked.column("within").to_numpy(), k, exclude_self, compared)
        if k is None:
            inside = distance <= radius
            query, near, distance = query[inside], near[inside], distance[inside]
        return pa.table({"qid": asked.column("qid").to_numpy()[query], "nid": near, "distance": distance})

    visits = first.select("qid", "x", "home", "within", F.explode("cells").alias("cell"))
    plan = cells.plan(visits, query_block_rows, every_block=True)
    asked = (
        visits.join(plan, "cell")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where((F.col("cell") != F.col("home")) | (F.col("block") != own_block))
    )
    found = _search(placed, asked, "within", plan, nearest_elsewhere, pair)
    if k is None:
        return found
    return found.union(first.select("qid", F.inline(F.arrays_zip("nid", "distance"))))


def knn_join(queries: DataFrame, index: DataFrame | Index, k: int, dim: int, *, query_id: str = "row_id",
             index_id: str = "row_id", features: str = "features", metric: str = "euclidean",
             exclude_self: bool = False, block_rows: int | None = None, query_block_rows: int | None = None,
             seed: int = 17, compared: Accumulator | None = None) -> DataFrame:
    """query_id, neighbor_id, rank, distance: the exact k nearest index rows of each query.

    Equal distances are ordered by the smaller neighbour id; with
    ``exclude_self`` a row never lists its own id.  Under ``metric='cosine'``
    the distance is 1 - a.b/(|a||b|), and 1 when either vector has length 0.
    ``compared``, an accumulator of the Spark context, counts the pairs whose distance was computed.
    ``index`` may come from ``neighbour_index``, which several Euclidean searches of the same rows can share.
    """
    q = queries.select(F.col(query_id).cast("long").alias("qid"), F.col(features).cast("array<double>").alias("x"))
    if isinstance(index, Index):
        if metric != "euclidean":
            raise ValueError("a shared index serves Euclidean searches only")
        own, i = queries is index.rows and (query_id, features) == (index.row_id, index.features), index
    else:
        own = queries is index and query_id == index_id
        i = index.select(F.col(index_id).cast("long").alias("nid"), F.col(features).cast("array<double>").alias("x"))
    if metric == "cosine":
        return _cosine_knn(q, i, k, dim, exclude_self, block_rows, query_block_rows, seed, compared)
    pairs = _pairs(None if own else q, i, dim, k=k, radius=None, metric=metric, exclude_self=exclude_self,
                   block_rows=block_rows, query_block_rows=query_block_rows, seed=seed, compared=compared)
    return _rank(pairs, k)


def _rank(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy("distance", "nid")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("qid").alias("query_id"), F.col("nid").alias("neighbor_id"),
        F.col("rank").cast("int").alias("rank"), "distance",
    )


def _zero(x) -> F.Column:
    return F.forall(x, lambda v: v == F.lit(0.0))


def _cosine_knn(q, i, k, dim, exclude_self, block_rows, query_block_rows, seed, compared):
    """Cosine search: non-zero vectors go through the index on unit vectors;
    zero-length vectors are at distance 1 from everything, so they only ever
    contribute the k smallest ids (a bounded list)."""
    zero_i = i.where(_zero("x"))
    nz_i = i.where(~_zero("x"))
    zero_q = q.where(_zero("x"))
    nz_q = q.where(~_zero("x"))
    pairs = _pairs(nz_q, nz_i, dim, k=k, radius=None, metric="cosine", exclude_self=exclude_self,
                   block_rows=block_rows, query_block_rows=query_block_rows, seed=seed, compared=compared)
    extra_ids = [r[0] for r in zero_i.select("nid").orderBy("nid").limit(k + 1).collect()]
    parts = [pairs]
    if extra_ids:
        parts.append(
            nz_q.select("qid", F.explode(F.array(*[F.lit(v) for v in extra_ids])).alias("nid"))
            .where(~F.lit(exclude_self) | (F.col("qid") != F.col("nid")))
            .select("qid", "nid", F.lit(1.0).alias("distance"))
        )
    all_ids = [r[0] for r in i.select("nid").orderBy("nid").limit(k + 1).collect()]
    if all_ids:
        parts.append(
            zero_q.select("qid", F.explode(F.array(*[F.lit(v) for v in all_ids])).alias("nid"))
            .where(~F.lit(exclude_self) | (F.col("qid") != F.col("nid")))
            .select("qid", "nid", F.lit(1.0).alias("distance"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _rank(out, k)


def radius_join(queries: DataFrame, index: DataFrame, radius: float, dim: int, *, query_id: str = "row_id",
                index_id: str = "row_id", features: str = "features", exclude_self: bool = False,
                block_rows: int | None = None, query_block_rows: int | None = None, seed: int = 17,
                compared: Accumulator | None = None) -> DataFrame:
    """query_id, neighbor_id, distance for every index row within ``radius`` (Euclidean, inclusive)."""
    q = queries.select(F.col(query_id).cast("long").alias("qid"), F.col(features).cast("array<double>").alias("x"))
    i = index.select(F.col(index_id).cast("long").alias("nid"), F.col(features).cast("array<double>").alias("x"))
    pairs = _pairs(q, i, dim, k=None, radius=float(radius), metric="euclidean", exclude_self=exclude_self,
                   block_rows=block_rows, query_block_rows=query_block_rows, seed=seed, compared=compared)
    return pairs.select(F.col("qid").alias("query_id"), F.col("nid").alias("neighbor_id"), "distance")


#: exp(-t) is exactly zero in double precision for t above about 745.2.
UNDERFLOW = 746.0


def kernel_votes(queries: DataFrame, index: DataFrame, gamma: float, classes: int, dim: int, *,
                 block_rows: int | None = None, query_block_rows: int | None = None, seed: int = 17) -> DataFrame:
    """query_id, label_idx, weight: sums of exp(-gamma d^2) over the index rows of a class, to be added up for each query.

    Only rows near enough for a weight above zero are compared, and tasks add up
    weights as they find pairs, so memory does not grow with the rows around a query.
    """
    q = queries.select(F.col("row_id").cast("long").alias("qid"), F.col("features").cast("array<double>").alias("x"))
    named = F.pmod(F.xxhash64("row_id"), F.lit((1 << 62) // classes)) * classes + F.col("label_idx")
    i = index.select(named.cast("long").alias("nid"), F.col("features").cast("array<double>").alias("x"))
    sums = _pairs(q, i, dim, k=None, radius=(UNDERFLOW / gamma) ** 0.5, metric="euclidean", exclude_self=False,
                  block_rows=block_rows, query_block_rows=query_block_rows, seed=seed, votes=(gamma, classes))
    return sums.select(F.col("qid").alias("query_id"), F.col("nid").cast("int").alias("label_idx"), F.col("distance").alias("weight"))


def knn_graph(rows: DataFrame, k: int, dim: int, *, row_id: str = "row_id", features: str = "features",
              neighbours: DataFrame | None = None) -> DataFrame:
    """src < dst, mutual: the undirected k-NN graph, one row per linked pair."""
    nb = neighbours if neighbours is not None else knn_join(
        rows, rows, k, dim, query_id=row_id, index_id=row_id, features=features, exclude_self=True
    )
    directed = nb.select(
        F.least("query_id", "neighbor_id").alias("src"),
        F.greatest("query_id", "neighbor_id").alias("dst"),
        F.when(F.col("query_id") < F.col("neighbor_id"), F.lit(1)).otherwise(F.lit(2)).alias("dir"),
    )
    return directed.groupBy("src", "dst").agg(
        (F.countDistinct("dir") == F.lit(2)).alias("mutual")
    )
