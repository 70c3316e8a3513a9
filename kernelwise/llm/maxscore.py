"""Exact top-k inner-product search over integer vectors by MaxScore.

A vector's components are the impacts of its terms.  Each shard keeps a posting list a term: the rows
in which it isn't zero, and its impacts there.  A query's terms have upper bounds; those with
the smallest bounds that together stay below the k-th best score known are non-essential: a
row that is in no other (essential) list cannot be among the best.  The essential lists are
traversed; the other terms are looked up one by one for rows that can still compete.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame

from kernelwise.llm.shards import Search, search_shards, top_rows


#: Strongest terms of a query whose highest postings give its first threshold.
SEED_TERMS = 8
LARGEST_LONG = 2**63 - 1


def exact_products(rows: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers of any size; those that do not fit a long become the nearest one that does."""
    whole = lambda x: np.array([int(v) for v in x.ravel()], object).reshape(x.shape)
    return np.clip(whole(rows) @ whole(asked).T, -LARGEST_LONG, LARGEST_LONG).astype(np.int64)


def postings(own: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Rows and impacts of each term; a term that every row has names them by a slice."""
    lists = []
    for impacts in own.T:
        rows = np.flatnonzero(impacts)
        lists.append((slice(None), impacts.copy()) if len(rows) == len(impacts) else (rows, impacts[rows]))
    return lists


def competing_rows(
    lists: list[tuple[np.ndarray | slice, np.ndarray]], own: np.ndarray, weight: np.ndarray, bounds: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """All rows that score ``threshold`` or more, their scores, and how many impacts were read.

    ``bounds`` holds the most that each term can add to any row, zero at least.
    """
    order = np.argsort(bounds, kind="stable")
    together = np.concatenate([[0], np.cumsum(bounds[order])])
    weak = int(np.searchsorted(together[1:], threshold))  # so many terms stay below the threshold together
    scores, read = np.zeros(len(own), own.dtype), 0
    for term in order[weak:]:
        rows, impacts = lists[term]
        scores[rows] += weight[term] * impacts
        read += len(impacts)
    near = np.flatnonzero(scores + together[weak] >= threshold)
    scores = scores[near]
    for place in range(weak - 1, -1, -1):
        scores = scores + weight[order[place]] * own[near, order[place]]
        read += len(near)
        able = scores + together[place] >= threshold
        near, scores = near[able], scores[able]
    return near, scores, read


def search_shard(ids: np.ndarray, own: np.ndarray, k: int) -> Search:
    """A search for the k highest inner products with the rows ``own``, a query's own row left out."""
    lowest, highest = own.min(0), own.max(0)
    # Rows at both ends of each term's postings; one more than k, as a query may find itself.
    ends = min(k + 1, len(own))
    by_term = np.argsort(own, axis=0, kind="stable")
    first, last = by_term[:ends].copy(), by_term[-ends:].copy()
    largest = float(np.abs(own).max())
    lists_of = functools.cache(lambda kind: postings(own.astype(kind, copy=False)))

    def search(asked_ids: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        reach = largest * float(np.abs(asked).max()) * own.shape[1]
        if reach >= 2**62:  # sums and bounds might not fit a long
            every = exact_products(own, asked)
            best = []
            for q in range(len(asked)):
                others = np.flatnonzero(ids != asked_ids[q])
                best.append(others[top_rows(ids[others], every[others, q], k)])
            queries, found = np.repeat(np.arange(len(asked)), [len(b) for b in best]), np.concatenate(best)
            return queries, found, every[found, queries]
        # Whole numbers are exact as doubles below 2**53, and multiply faster.
        kind = np.float64 if reach < 2**53 else np.int64
        rows, weights = own.astype(kind, copy=False), asked.astype(kind, copy=False)
        bounds = np.maximum(np.maximum(weights * highest.astype(kind), weights * lowest.astype(kind)), 0)
        order = np.argsort(bounds, axis=1, kind="stable")
        thresholds = np.full(len(asked), -np.inf)
        for q, weight in enumerate(weights):
            strongest = order[q, -SEED_TERMS:]
            seeds = np.unique(np.where(weight[strongest] > 0, last[:, strongest], first[:, strongest]))
            seeds = seeds[ids[seeds] != asked_ids[q]]
            if len(seeds) >= k:
                thresholds[q] = np.partition(rows[seeds] @ weight, len(seeds) - k)[len(seeds) - k]
        queries, found, scores = [], [], []
        for q, weight in enumerate(weights):
            near, score, _ = competing_rows(lists_of(kind), rows, weight, bounds[q], thresholds[q])
            others = ids[near] != asked_ids[q]
            near, score = near[others], score[others]
            best = top_rows(ids[near], score, k)
            queries.append(np.full(len(best), q))
            found.append(near[best])
            scores.append(score[best])
        return np.concatenate(queries), np.concatenate(found), np.concatenate(scores)

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k highest-scoring other rows of each query: query_id, rank, id, score.

    ``vectors`` is (id long, vector of whole numbers) with unique ids and no nulls.
    ``is_query`` is a condition on ``id``.  Scores are exact while they fit a long, others count as
    the nearest long; ties go to the smaller id.
    """
    return search_shards(vectors, is_query, search_shard, k, "long")
