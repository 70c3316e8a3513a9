"""A query set against all rows of an index, in blocks of bounded size.

Index rows are dealt evenly over shards and queries over blocks, both by a
hash of their id.  One task searches one shard for one block of queries and
returns at most k rows a query; a window then merges the shards.  No pair leaves a task
unless it is among its query's best there, and no key can become hot.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kernelwise.llm.tables import prepare_workers

#: Rows of a shard at large sizes; small tables are still cut into LEAST_SHARDS.
SHARD_ROWS = 65_536
LEAST_SHARDS = 32
#: Queries that travel to a shard together.
BLOCK_QUERIES = 16_384
#: Queries that a task scores at a time, which bounds its memory.
STEP_QUERIES = 64

#: (query ids, query vectors) -> query position, index position, score
Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
#: (index ids, index vectors, k) -> a search in them
Build = Callable[[np.ndarray, np.ndarray, int], Search]


def finite_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of rows whose vector has only finite numbers; one row an id.

    Null keys, null or empty vectors and vectors with null, NaN or infinite components are left out.
    Of rows that share an id the smallest vector counts.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return (
        df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", odd))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def top_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:  # keep all that tie with the k-th
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search_shards(
    vectors: DataFrame, is_query: Column, build: Build, k: int, score_type: str = "double"
) -> DataFrame:
    """The k best other rows of each query: query_id, rank (from 1), id, score.

    ``vectors`` is (id, vector) with unique ids.  ``build`` runs once for each shard and block.  Vectors of different lengths are never compared.
    Ties go to the smaller id.  Queries without any other row are left out.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(vectors.sparkSession)
    rows, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards = max(LEAST_SHARDS, -(-rows // SHARD_ROWS))
    blocks = max(1, -(-asked // BLOCK_QUERIES))
    # Both sides need keys of the same type, or equal keys are dealt to different tasks.
    place = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<int>"))
    size = F.size("vector").alias("size")
    index = vectors.select("id", "vector", size, place(shards, 1).alias("shard"), every(blocks).alias("block"))
    queries = vectors.where(is_query).select(
        "id", "vector", size, place(blocks, 2).alias("block"), every(shards).alias("shard")
    )
    arrow_score = pa.int64() if score_type == "long" else pa.float64()

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("vector").combine_chunks()
        return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)

    def one(left: pa.Table, right: pa.Table) -> pa.Table:
        kind = arrow_score.to_pandas_dtype()
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, kind),)]
        if len(left) and len(right):
            ids, asked_ids = left.column("id").to_numpy(), right.column("id").to_numpy()
            asked = matrix(right)
            search = build(ids, matrix(left), k)
            for a in range(0, len(right), STEP_QUERIES):
                part = slice(a, a + STEP_QUERIES)
                q, i, score = search(asked_ids[part], asked[part])
                found.append((asked_ids[part][q], ids[i], score.astype(kind)))
        q, i, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": q, "id": i, "score": pa.array(score)})

    keys = ["size", "shard", "block"]
    near = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        one, f"query_id long, id long, score {score_type}"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
