"""Approximate nearest neighbours by cosine with cross-polytope hashing.

A hash table turns every vector by a fast pseudo-rotation (random signs and
a Hadamard transform, three times) and files it under the nearest signed axis.  A query
looks into the buckets of its nearest few axes in every table; what it finds
there is ranked by the exact cosine.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kernelwise.llm.shards import finite_vectors, search_shards, top_rows

TABLES = 16
PROBES = 6


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
        step *= 2
    return x.reshape(rows, width)


def rotate(unit: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation of each row for one table, the same in every task."""
    width = 1 << max(1, int(unit.shape[1] - 1).bit_length())
    turned = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        turned = hadamard(turned * signs) / np.sqrt(width)
    return turned


def nearest_axes(turned: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the nearest signed axes, nearest first: i for +i, width + i for -i."""
    both = np.concatenate([turned, -turned], 1)
    if count == 1:
        return both.argmax(1)[:, None]
    return np.argsort(-both, 1, kind="stable")[:, :count]


def nearest_by_cosine(
    df: DataFrame,
    is_query: Column,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """The k nearest other rows found for each query: query_id, rank, id, score.

    ``is_query`` is a condition on the column ``id``.  The score is the cosine of the given vectors in double precision,
    ties go to the smaller id.  Vectors that are null, empty, zero or hold null or non-finite components take no part.
    """

    def build(ids, own, k):
        norms = np.linalg.norm(own, axis=1)
        unit = own / norms[:, None]
        filed = []  # of each table: rows in the order of their buckets, and where each bucket starts
        for table in range(tables):
            turned = rotate(unit, table)
            bucket = nearest_axes(turned, 1)[:, 0]
            rows = np.argsort(bucket, kind="stable")
            filed.append((rows, np.searchsorted(bucket[rows], np.arange(2 * turned.shape[1] + 1))))

        def search(asked_ids, asked):
            asked_norms = np.linalg.norm(asked, axis=1)
            probed = [nearest_axes(rotate(asked / asked_norms[:, None], table), probes).tolist() for table in range(tables)]
            queries, found, scores = [], [], []
            for q in range(len(asked)):
                seen = np.zeros(len(own), bool)
                for (rows, starts), axes in zip(filed, probed):
                    for axis in axes[q]:
                        seen[rows[starts[axis] : starts[axis + 1]]] = True
                seen &= ids != asked_ids[q]
                near = np.flatnonzero(seen)
                if len(near) < k:  # a small shard has too few in these buckets: look at all of it
                    near = np.flatnonzero(ids != asked_ids[q])
                if len(near) > 4 * k:  # leave out what is clearly farther than the k-th
                    rough = unit[near] @ asked[q]
                    kth = np.partition(rough, len(rough) - k)[len(rough) - k]
                    near = near[rough >= kth - 1e-9 * asked_norms[q]]
                # Sums row by row give equal vectors equal scores, which a matrix product does not.
                score = (own[near] * asked[q]).sum(1) / (norms[near] * asked_norms[q])
                best = top_rows(ids[near], score, k)
                queries.append(np.full(len(best), q))
                found.append(near[best])
                scores.append(score[best])
            return np.concatenate(queries), np.concatenate(found), np.concatenate(scores)

        return search

    vectors = finite_vectors(df, key, vector).where(F.exists("vector", lambda x: x != 0))
    return search_shards(vectors, is_query, build, k)
