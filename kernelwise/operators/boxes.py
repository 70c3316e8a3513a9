"""Cells of rows with bounding boxes on principal axes, and exact search in one block of rows.

A rotation keeps distances, so the gap between a query and a box on any of the
rotated axes never exceeds the distance to a row inside.  Rows are cut
along the axes on which they vary most, which keeps boxes small where it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Leading principal axes that boxes are kept on.
AXES = 12
#: Rows of the smallest boxes, inside a block.
LEAF_ROWS = 64
#: Queries matched at a time, and distances held for them, which bound a task's memory.
STEP_QUERIES = 1024
STEP_PAIRS = 1 << 21
#: Leaves that bound a query's k-th distance before the others are searched.
NEAR_LEAVES = 8

_REL = 1e-9
_ABS = 1e-12


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal directions (dim x at most AXES) of largest variance; the plain axes if that is not finite."""
    dim = sample.shape[1]
    with np.errstate(all="ignore"):
        scatter = np.atleast_2d(np.cov(sample.T)) if len(sample) > 1 else np.eye(dim)
    if not np.isfinite(scatter).all():
        scatter = np.diag(np.arange(dim, 0, -1.0))
    return np.linalg.eigh(scatter)[1][:, ::-1][:, :AXES].copy()


class Cuts:
    """Axis-parallel cuts of a space into cells with at most ``most_rows`` of the given points each.

    Equal points stay together, so a cell of copies can be larger.
    """

    def __init__(self, points: np.ndarray, most_rows: int):
        axis, cut, child, cell = [-1], [0.0], [[0, 0]], [0]
        open_nodes, self.cells = [(0, points)], 0
        while open_nodes:
            node, own = open_nodes.pop()
            widest = int(own.var(0).argmax()) if len(own) > most_rows else 0
            values = own[:, widest]
            if len(own) <= most_rows or not values.min() < values.max():
                cell[node], self.cells = self.cells, self.cells + 1
                continue
            middle = np.partition(values, len(own) // 2)[len(own) // 2]
            at = values[values < middle].max() if middle > values.min() else middle
            axis[node], cut[node], child[node] = widest, at, [len(axis), len(axis) + 1]
            open_nodes += [(len(axis), own[values <= at]), (len(axis) + 1, own[values > at])]
            axis += [-1, -1]
            cut += [0.0, 0.0]
            child += [[len(child), len(child)], [len(child) + 1, len(child) + 1]]
            cell += [0, 0]
        self.axis, self.cut, self.child, self.cell = map(np.array, (axis, cut, child, cell))

    def place(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node, every = np.zeros(len(points), np.int64), np.arange(len(points))
        while (self.axis[node] >= 0).any():
            beyond = points[every, self.axis[node]] > self.cut[node]
            node = self.child[node, beyond.astype(np.int64)]
        return self.cell[node]


def gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        own = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - own, own - high[:, axis]), 0) ** 2
    return total


def reachable(gap: np.ndarray, within: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether a box can hold a row within a squared distance of a query of squared length ``sizes``, rounding allowed for."""
    return ~(gap * (1 - _REL) > (within * (1 + _REL) + _REL * sizes + _ABS)[:, None])


def search_block(*block) -> tuple[np.ndarray, np.ndarray, int]:
    """All pairs of ``search_parts`` at once, and how many were compared."""
    query, row, compared = zip((np.zeros(0, np.int64), np.zeros(0, np.int64), 0), *search_parts(*block))
    return np.concatenate(query), np.concatenate(row), sum(compared)


def search_parts(
    ids: np.ndarray,
    rows: np.ndarray,
    asked_ids: np.ndarray,
    asked: np.ndarray,
    within: np.ndarray,
    axes: np.ndarray,
    k: int | None,
    exclude_self: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Positions (query, row) of all pairs that can be among a query's k nearest, and how many were compared, part by part.

    ``within`` bounds each query's squared distance.  The result may hold a few pairs too many (near ties), which
    an exact distance then tells apart; all others are dropped as the search goes on, so that memory grows with k and not
    with the rows around a query.  Without ``k`` every pair within the bound counts,
    and a part ends when it holds STEP_PAIRS.

    Queries that lie together are matched together.  Without a bound, the leaf that a query falls into and the
    leaves nearest to it give one; only leaves within the bound are searched after them.
    """
    width = max(LEAF_ROWS, 2 * (k or 0) + 2)
    placed, asked_placed = rows @ axes, asked @ axes
    cuts = Cuts(placed, width)
    leaf = cuts.place(placed)
    order = np.argsort(leaf, kind="stable")
    ids, rows, placed = ids[order], rows[order], placed[order]
    starts = np.searchsorted(leaf[order], np.arange(cuts.cells + 1))
    low, high = np.minimum.reduceat(placed, starts[:-1]), np.maximum.reduceat(placed, starts[:-1])
    lengths = (rows * rows).sum(1)
    home = cuts.place(asked_placed)
    together = np.argsort(home, kind="stable")
    compared = 0
    for first in range(0, len(asked), STEP_QUERIES):
        step = together[first : first + STEP_QUERIES]
        queries, names, bound, own_placed = asked[step], asked_ids[step], within[step].copy(), asked_placed[step]
        sizes = (queries * queries).sum(1)

        def squared(who: np.ndarray, leaf: int) -> np.ndarray:
            own = slice(starts[leaf], starts[leaf + 1])
            part = queries[who] @ rows[own].T
            part *= -2
            part += sizes[who, None]
            part += lengths[own]
            if exclude_self:
                part[names[who, None] == ids[own]] = np.inf
            return part

        def pieces(who: np.ndarray, leaf: int) -> list[np.ndarray]:
            """The queries in runs whose distances to the leaf's rows fit in memory."""
            most = max(1, STEP_PAIRS // int(starts[leaf + 1] - starts[leaf]))
            return [who[s : s + most] for s in range(0, len(who), most)]

        def tighten(leaves: np.ndarray) -> None:
            """Bound each query by its k-th distance within its own row of leaves."""
            nonlocal compared
            best = np.full((*leaves.shape, width), np.inf)
            turn = np.argsort(leaves, axis=None, kind="stable")
            of = leaves.ravel()[turn]
            edges = np.append(np.flatnonzero(np.diff(of, prepend=-1)), len(turn))
            for a, b in zip(edges[:-1], edges[1:]):
                for at in pieces(turn[a:b], of[a]):
                    part = squared(at // leaves.shape[1], of[a])
                    compared += part.size
                    if part.shape[1] > width:
                        part = np.partition(part, width - 1, 1)[:, :width]
                    best[at // leaves.shape[1], at % leaves.shape[1], : part.shape[1]] = part
            kth = np.partition(best.reshape(len(step), -1), k - 1, 1)[:, k - 1]
            np.minimum(bound, kth + _REL * (sizes + lengths.max()) + _ABS, out=bound)

        unbounded = k is not None and np.isinf(bound).any()
        if unbounded:
            tighten(home[step][:, None])
        # Leaves that no query of the step can reach are left out by the box around all of them.
        apart = np.maximum(np.maximum(low - own_placed.max(0), own_placed.min(0) - high), 0)
        close = np.flatnonzero(reachable((apart * apart).sum(1)[None], bound.max(keepdims=True), sizes.max(keepdims=True))[0])
        gap = gaps(own_placed, low[close], high[close])
        if unbounded and len(close) > NEAR_LEAVES:
            tighten(close[np.argpartition(gap, NEAR_LEAVES - 1, 1)[:, :NEAR_LEAVES]])
        open_leaves = reachable(gap, bound, sizes)
        near, held, most_held = [], 0, STEP_PAIRS

        def nearest() -> None:
            """Keep the k nearest pairs of each query, and those that rounding cannot tell from them."""
            nonlocal near, held
            query, row, apart = (np.concatenate(v) for v in zip(*near))
            turn = np.lexsort((apart, query))
            query, row, apart = query[turn], row[turn], apart[turn]
            last = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == k - 1)
            np.minimum.at(bound, query[last], apart[last] + 2 * (_REL * (sizes[query[last]] + lengths.max()) + _ABS))
            some = apart <= bound[query] + 2 * (_REL * (sizes[query] + lengths.max()) + _ABS)
            near, held = [(query[some], row[some], apart[some])], int(some.sum())

        for number in np.flatnonzero(open_leaves.any(0)):
            leaf = close[number]
            for who in pieces(np.flatnonzero(open_leaves[:, number]), leaf):
                part = squared(who, leaf)
                compared += part.size
                limit = (bound + _REL * sizes + _ABS)[who, None] + _REL * lengths[starts[leaf] : starts[leaf + 1]]
                query, row = np.nonzero((part <= limit) & (part < np.inf))
                near.append((who[query], starts[leaf] + row, part[query, row]))
                held += len(query)
                if k is None and held >= STEP_PAIRS:
                    query, row = (np.concatenate(v) for v in list(zip(*near))[:2])
                    yield step[query], order[row], 0
                    near, held = [], 0
                elif k is not None and held > most_held:
                    nearest()
                    most_held = max(STEP_PAIRS, 2 * held)
        if k is not None and near:
            nearest()
        none = np.zeros(0, np.int64)
        query, row = (np.concatenate([none, *(pair[side] for pair in near)]) for side in (0, 1))
        yield step[query], order[row], compared
        compared = 0
