"""Prefix trie of rebuilt conversations: how much text do conversations share from their start on?

A conversation may be rebuilt from the head of a base conversation and its own later turns.
Sequences of turns have fingerprints (length, sum of turn hash times base**place, modulo three primes),
which form a monoid: the product of two fingerprints is that of the joined sequences.  So parts of a
long conversation are hashed in different tasks and joined later, and rebuilt conversations get their
fingerprints from those of head and rest, without any rebuilt text.

Equal fingerprints make a node.  Each stands for its last turn, by SHA-256 digest, and its parent, and all members must agree on both;
otherwise everything is hashed anew with other bases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kernelwise.llm.tables import prepare_workers, written

#: The three largest primes below 2**31: products of two remainders fit a long.
PRIMES = (2147483647, 2147483629, 2147483587)
#: Bases of each attempt; a second one is needed about once in 2**90 pairs of sequences.
BASES = ((1000003, 918273645, 1234567891), (777767777, 2046820352, 314159265), (271828182, 1618033988, 141421356))
#: Depths or conversation ids that are summed or joined at a time.
BLOCK_BITS = 12


def powers(base: int, exponents: np.ndarray, prime: int) -> np.ndarray:
    """base**exponent modulo a prime below 2**31."""
    result, square, left = np.ones(len(exponents), np.int64), base % prime, exponents.copy()
    while left.any():
        result = np.where(left & 1, result * square % prime, result)
        square, left = square * square % prime, left >> 1
    return result


def joined(first: tuple[int, list[int]], second: tuple[int, list[int]], bases: tuple[int, ...]) -> tuple[int, list[int]]:
    """Fingerprint of one sequence of turns followed by another."""
    n = first[0]
    sums = [(a + pow(b, n, p) * c) % p for a, c, b, p in zip(first[1], second[1], bases, PRIMES)]
    return n + second[0], sums


def _scan(bases: tuple[int, ...]):
    """Place and fingerprints of each turn among the turns of its conversation in this partition."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conversation, place, sums = TaskContext.get().partitionId(), None, 0, [0] * len(PRIMES)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch.column("conv").to_numpy()
            turns = np.frombuffer(b"".join(batch.column("digest").to_pylist()), "<u4").reshape(len(own), 8)
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(own))))
            goes_on = own[0] == conversation
            places = np.arange(1, len(own) + 1) - starts[run] + np.where((run == 0) & goes_on, place, 0)
            before, after = [], []
            for lane, (base, prime) in enumerate(zip(bases, PRIMES)):
                terms = turns[:, lane].astype(np.int64) % prime * powers(base, places, prime) % prime
                total = np.cumsum(terms)
                total += (np.where((run == 0) & goes_on, sums[lane], 0) - (total - terms)[starts][run]) % prime
                after.append(total % prime)
                before.append((total - terms) % prime)
            conversation, place, sums = own[-1], int(places[-1]), [int(x[-1]) for x in after]
            as_lists = lambda lanes: pa.ListArray.from_arrays(
                np.arange(0, 3 * len(own) + 1, 3, dtype=np.int32), np.stack(lanes, 1).ravel()
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), pa.array(places), batch.column("digest"), batch.column("chars"),
                 as_lists(before), as_lists(after), pa.array(np.full(len(own), part))],
                names=["conv", "place", "digest", "chars", "before", "after", "part"],
            )

    return scan


def _fingerprint(lane: "callable") -> Column:
    return F.array(*[F.pmod(lane(i), F.lit(p)) for i, p in enumerate(PRIMES)])


def _ordered_turns(turns: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """Each turn with its place in the conversation and the fingerprints of all turns before it and up to it."""
    schema = "conv long, place long, digest binary, chars long, before array<long>, after array<long>, part long"
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("digest")]
    local = written(turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_scan(bases), schema))
    # One row a partition: what a conversation that goes on from the partition before starts with.
    edges = local.groupBy("part").agg(F.min("conv").alias("first"), F.max(F.struct("conv", "place", "after")).alias("last"))
    carries, conversation, carry = [], None, (0, [0] * len(PRIMES))
    for part, first, last in sorted(edges.collect()):
        if first == conversation:
            carries.append((part, first, *carry))
        if last.conv != conversation:
            carry = (0, [0] * len(PRIMES))
        conversation, carry = last.conv, joined(carry, (last.place, last.after), bases)
    if not carries:
        return local
    shifts = [(part, conv, n, sums, [pow(b, n, p) for b, p in zip(bases, PRIMES)]) for part, conv, n, sums in carries]
    ahead = turns.sparkSession.createDataFrame(shifts, "part long, conv long, n long, sums array<long>, power array<long>")
    moved = lambda name: F.when(F.col("n").isNull(), F.col(name)).otherwise(
        _fingerprint(lambda i: F.col("sums")[i] + F.col("power")[i] * F.col(name)[i])
    )
    return local.join(F.broadcast(ahead), ["part", "conv"], "left").select(
        "conv", (F.col("place") + F.coalesce("n", F.lit(0))).alias("place"), "digest", "chars",
        moved("before").alias("before"), moved("after").alias("after"),
    )


def _rebuilt(turns: DataFrame, base: Column, shared: Column, most_shared: int, bases: tuple[int, ...]) -> DataFrame:
    """A row for each conversation and depth: fingerprints of the rebuilt turns up to there and of those before, and the last turn."""
    turn = F.struct("place", "digest", "chars", "before", "after")
    heads = written(
        turns.groupBy("conv").agg(
            F.max("place").alias("n"), F.sort_array(F.collect_list(F.when(F.col("place") <= most_shared, turn))).alias("head")
        )
    )
    nothing = F.array(*[F.lit(0).cast("long") for _ in PRIMES])
    given = heads.select(F.col("conv").alias("base"), F.col("head").alias("given"))
    plan = (
        heads.withColumn("base", base).withColumn("shared", shared.cast("int"))
        .join(given, "base", "left")
        .withColumn("given", F.when(F.col("given").isNull(), F.slice("head", 1, 0)).otherwise(F.slice("given", 1, F.col("shared"))))
        .select(
            "conv", "shared", "given", F.size("given").alias("k"),
            (F.size("given") + F.greatest(F.col("n") - F.col("shared"), F.lit(0))).alias("length"),
            F.coalesce(F.get("given", F.size("given") - 1)["after"], nothing).alias("ahead"),
            F.coalesce(F.get("head", F.col("shared") - 1)["after"], nothing).alias("skipped"),
        )
    )
    root = plan.select(
        "conv", F.lit(0).cast("long").alias("depth"), nothing.alias("after"), F.lit(None).cast("array<long>").alias("before"),
        F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("chars"), "length",
    )
    head = plan.select("conv", "length", F.explode("given").alias("t")).select(
        "conv", F.col("t.place").alias("depth"), "t.after", "t.before", "t.digest", "t.chars", "length"
    )
    # The rest moves by k - shared places, so its sums are multiplied by base**(k - shared).
    moves = range(-most_shared, most_shared + 1)
    factor = [F.array(*[F.lit(pow(b, m, p)) for m in moves]) for b, p in zip(bases, PRIMES)]
    at = F.col("k") - F.col("shared") + most_shared
    moved = lambda name: _fingerprint(
        lambda i: F.col("ahead")[i] + F.pmod(F.col(name)[i] - F.col("skipped")[i], F.lit(PRIMES[i])) * F.get(factor[i], at)
    )
    rest = turns.join(plan.drop("given"), "conv").where("place > shared").select(
        "conv", (F.col("place") - F.col("shared") + F.col("k")).alias("depth"),
        moved("after").alias("after"), moved("before").alias("before"), "digest", "chars", "length",
    )
    return root.union(head).union(rest)


def _sums_above(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the weights of the nodes above that the same conversation stands for."""
    nodes = nodes.withColumn("block", F.shiftright("depth", BLOCK_BITS))
    near = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = nodes.groupBy("conv", "block").agg(F.sum("weight").alias("weight"))
    earlier = blocks.select("conv", "block", F.sum("weight").over(far).alias("earlier")).where("earlier > 0")
    return (
        nodes.withColumn("above", F.coalesce(F.sum("weight").over(near), F.lit(0)))
        .join(earlier, ["conv", "block"], "left")
        .withColumn("above", F.col("above") + F.coalesce("earlier", F.lit(0)))
        .drop("block", "earlier")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, block after block."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"depth": [node[0]], "after": [list(node[1])], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for depth, after, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "after", "ids"))):
            if (depth, tuple(after)) != node:
                if node:
                    yield row()
                node, digest = (depth, tuple(after)), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node:
        yield row()


def _ends(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at a node."""
    node = ["depth", "after"]
    blocks = (
        members.where("depth = length")
        .groupBy(*node, F.shiftright("conv", BLOCK_BITS).alias("block"))
        .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv")).cast("array<string>")).alias("ids"))
    )
    schema = "depth long, after array<long>, ends_sha256 string"
    return blocks.repartition(*node).sortWithinPartitions(*node, "block").mapInArrow(_digests, schema)


def prefix_trie(
    conversations: DataFrame,
    base: Column | None = None,
    shared: Column | None = None,
    most_shared: int = 0,
    bases: tuple[tuple[int, ...], ...] = BASES,
) -> DataFrame:
    """One row for each distinct sequence of first turns of the (rebuilt) conversations.

    ``conversations`` has conv_id, turn, role and text.  Turns are ordered by number (null first; those that share one by digest); null
    roles and texts count as empty, rows without conv_id are left out, and no conversation gives no row.
    ``base`` and ``shared`` are expressions on ``conv``: the first ``shared`` (at most ``most_shared``) turns of each conversation are
    replaced by those of conversation ``base``, as far as there are any.

    A node is known by ``conv_id``, its smallest member, and ``depth``.  The others columns: parent_conv_id, n_convs,
    n_children, n_leaves (in its subtree), saved_tokens (characters of turns in its subtree that need not be stored again)
    and ends_sha256 (of the ids of conversations that end there).
    """
    prepare_workers(conversations.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn",
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256)).alias("digest"),
        F.length(text).cast("long").alias("chars"),
    )
    for own in bases:
        base_id = F.col("conv") if base is None else base
        members = written(
            _rebuilt(_ordered_turns(turns, own), base_id, F.lit(0) if shared is None else shared, most_shared, own)
        )
        reference = F.struct("before", "digest")
        nodes = written(
            members.groupBy("depth", "after").agg(
                F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.min("before").alias("before"),
                F.min("chars").alias("chars"), (F.min(reference) != F.max(reference)).alias("mixed"),
            )
        )
        if nodes.where("mixed").isEmpty():
            return _described(members, nodes)
    raise ArithmeticError("different conversations share fingerprints under all bases")


def _described(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes with their parents, counts and the sums over their subtrees.

    A conversation stands for the lowest nodes of its path, those where no smaller id is a member.  So a subtree's sum is the sum over its members
    of what each stands for, less what the node's own conversation stands for above it.
    """
    parent = nodes.select((F.col("depth") + 1).alias("depth"), F.col("after").alias("before"), F.col("conv").alias("parent_conv_id"))
    children = (
        nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("after"))
        .agg(F.count("*").alias("n_children"))
    )
    weighted = written(
        nodes.join(children, ["depth", "after"], "left")
        .fillna(0, ["n_children"])
        .withColumn("weight", (F.col("n_convs") - 1) * F.col("chars"))
    )
    owned = weighted.groupBy("conv").agg(
        F.sum("weight").alias("weight"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves")
    )
    sums = (
        members.select("conv", "depth", "after").join(owned, "conv")
        .groupBy("depth", "after").agg(F.sum("weight").alias("below"), F.sum("leaves").alias("n_leaves"))
    )
    return (
        _sums_above(weighted)
        .join(sums, ["depth", "after"])
        .join(_ends(members), ["depth", "after"], "left")
        .join(parent, ["depth", "before"], "left")
        .select(
            F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("below") - F.col("above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
