"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

Buckets are filled one byte value at a time.  What a bucket induces into itself
comes in waves as long as the longest run of that byte; everything else is one stable placement.
"""

from __future__ import annotations

import numpy as np


def _smaller_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the end counts as smaller than any byte."""
    ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    smaller = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(smaller, np.diff(ends, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from the given order of the leftmost smaller ones."""
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = np.full(len(text), -1, np.int32)
    bytes_used = np.flatnonzero(sizes)

    def place(found: np.ndarray, edge: np.ndarray, way: int) -> None:
        """Put suffixes into their buckets at the edge, which moves up (1) or down (-1)."""
        if not len(found):
            return
        value = text[found]
        by_value = np.argsort(value, kind="stable")
        counts = np.bincount(value, minlength=256)
        nth = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        sorted_value = value[by_value]
        order[edge[sorted_value] + way * nth] = found[by_value]
        edge += way * counts

    seed_value = text[seeds]
    by_value = seeds[np.argsort(seed_value, kind="stable")]
    seed_ends = np.cumsum(np.bincount(seed_value, minlength=256))
    before = lambda block, kind: (block := block[block > 0] - 1)[smaller[block] == kind]

    heads = starts.copy()
    place(np.array([len(text) - 1], np.int32), heads, 1)
    for c in bytes_used:
        at = starts[c]
        while at < heads[c]:
            block = order[at : heads[c]]
            at = heads[c]
            place(before(block, False), heads, 1)
        place(before(by_value[seed_ends[c - 1] if c else 0 : seed_ends[c]], False), heads, 1)

    tails = ends - 1
    for c in bytes_used[::-1]:
        at = ends[c] - 1
        while at > tails[c]:
            block = order[tails[c] + 1 : at + 1][::-1]
            at = tails[c]
            place(before(block, True), tails, -1)
        place(before(order[starts[c] : heads[c]][::-1], True), tails, -1)
    return order


def _same_as_previous(text: np.ndarray, a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray) -> np.ndarray:
    """Whether the substrings at a and b, of the given lengths, are equal."""
    same = lengths_a == lengths_b
    open_pairs, step = np.flatnonzero(same), 0
    while len(open_pairs):
        equal = text[a[open_pairs] + step] == text[b[open_pairs] + step]
        same[open_pairs[~equal]] = False
        step += 1
        open_pairs = open_pairs[equal]
        open_pairs = open_pairs[lengths_a[open_pairs] > step]
    return same


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of a uint8 array, in ascending order of the suffixes."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    smaller = _smaller_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    # First the substrings from one leftmost smaller suffix to the next: equal ones share a name.
    roughly = _induce(text, smaller, leftmost)
    by_substring = roughly[is_leftmost[roughly]]
    nth = np.zeros(len(text), np.int32)
    nth[leftmost] = np.arange(len(leftmost))
    lengths = np.diff(leftmost, append=len(text)) + 1
    lengths[-1] = len(text) + 1  # the last one runs into the end, which equals nothing
    own = lengths[nth[by_substring]]
    own_first = np.minimum(own, len(text) - by_substring)
    differs = ~_same_as_previous(text, by_substring[1:], by_substring[:-1], own_first[1:], own_first[:-1])
    differs |= (own[1:] > len(text)) | (own[:-1] > len(text))
    rank = np.zeros(len(leftmost), np.int64)
    rank[nth[by_substring]] = np.concatenate([[1], 1 + np.cumsum(differs)])
    # Then the string of names: ranks of ever longer runs of names until no two are equal.
    bits = len(rank).bit_length()
    joined = 63 // bits  # so many ranks fit one number
    run = 1
    while rank.max() < len(rank):
        packed = rank.copy()
        for n in range(1, joined):
            packed <<= bits
            packed[: max(0, len(rank) - n * run)] += rank[n * run :]
        rank = np.unique(packed, return_inverse=True)[1] + 1
        run *= joined
    ordered = np.empty_like(leftmost)
    ordered[rank - 1] = leftmost
    return _induce(text, smaller, ordered)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix, in text order, shares with the one sorted before it.

    A suffix whose preceding byte equals that of its neighbour shares one byte less than the
    suffix before it in the text; only the others are compared.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    neighbour = np.empty(len(text), np.int64)
    neighbour[order[1:]] = order[:-1]
    neighbour[order[0]] = -1
    at = np.arange(len(text))
    follows = (at > 0) & (neighbour > 0)
    follows[follows] = text[at[follows] - 1] == text[neighbour[follows] - 1]
    compared = np.flatnonzero(~follows)
    shared = np.zeros(len(text), np.int64)
    active, step = compared[neighbour[compared] >= 0], 0
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(text) + 1,), "<u8", padded.data, 0, (1,))
    while len(active):
        other = neighbour[active]
        differ = eight[active + step] ^ eight[other + step]
        equal_bytes = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3
        room = len(text) - np.maximum(active, other)
        shared[active] = np.minimum(step + equal_bytes.astype(np.int64), room)
        step += 8
        active = active[(differ == 0) & (room > step)]
    last = np.maximum.accumulate(np.where(follows, 0, at))
    return shared[last] - (at - last)
