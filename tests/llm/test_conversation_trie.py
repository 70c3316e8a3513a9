import hashlib
import math
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kernelwise.llm.conversation_trie import prefix_trie


def heads():
    """Base conversation, number of its turns taken, and their highest number."""
    return F.expr("conv - conv % 100"), F.crc32(F.col("conv").cast("string").cast("binary")) % 6, 5


def plain_trie(rows, rebuilt=True):
    """The same trie by materialised prefixes."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns, key=lambda t: t[:2])] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6 if rebuilt else 0
        turns = tuple(own.get(c - int(math.fmod(c, 100)), [])[:h] + own[c][h:])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {
        (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def made_up_turns(seed):
    """Made-up chat turns for the test: few texts, so that conversations share their first turns."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(60), *range(100, 160), *range(207, 230), -5, 10**12]:
        for turn in range(rng.randint(1, 9)):
            number = None if turn == 0 and rng.random() < 0.2 else turn * 3 - 4
            rows.append((conv, number, rng.choice(["user", "user", None]), rng.choice(["a", "bé", "", None, "long " * 20])))
    rows += [(5000, i, "user", f"turn {i % 7}") for i in range(9000)]
    rows += [(6000, i, "user", f"turn {i % 7}") for i in range(9000)]
    return rows


def as_frame(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return df.withColumn("conv", F.lit("x")).withColumn("depth", F.lit(1))


@pytest.mark.parametrize("spread", ["true", "false"])
def test_same_as_materialised_prefixes(spark, spread):
    rows = made_up_turns(1)
    short = [r for r in rows if r[0] not in (5000, 6000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", spread)
    try:
        found = prefix_trie(as_frame(spark, short), *heads()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert set(map(tuple, found)) == plain_trie(short)


def test_long_conversations_span_tasks_and_blocks(spark):
    rows = [r for r in made_up_turns(2) if r[0] in (5000, 6000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.depth: r for r in prefix_trie(as_frame(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(found) == list(range(9001))
    assert {r.conv_id for r in found.values()} == {5000} and {r.n_convs for r in found.values()} == {2}
    assert all(found[d].saved_tokens == 6 * (9001 - max(d, 1)) for d in found)
    assert found[9000].ends_sha256 == hashlib.sha256(b"5000,6000").hexdigest()


def test_colliding_fingerprints_are_hashed_anew(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    weak = (1, 1, 1)  # the order of turns makes no difference to sums without powers
    found = prefix_trie(as_frame(spark, rows), bases=(weak, (1000003, 5, 7)))
    assert set(map(tuple, found.collect())) == plain_trie(rows, rebuilt=False)
    with pytest.raises(ArithmeticError):
        prefix_trie(as_frame(spark, rows), bases=(weak,))


def test_no_conversations(spark):
    nothing = as_frame(spark, [(None, 1, "user", "no conversation")])
    assert prefix_trie(nothing, *heads()).collect() == []
