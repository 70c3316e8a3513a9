import random
from itertools import combinations

import numpy as np
import xxhash
from conftest import ODD_TEXTS, prose

from kernelwise.llm import repeated_text, simhash
from kernelwise.llm.components import connected_components
from kernelwise.llm.repeated_text import remove_repeats
from kernelwise.llm.simhash import near_duplicates, similar_prints
from kernelwise.llm.suffix_array import common_prefixes, suffix_array


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(1)
    for n in [*range(12)] * 10 + [300] * 10:
        text = rng.integers(97, 97 + rng.integers(1, 5), n).astype(np.uint8)
        text[n // 2 : n // 2 + 50] = text[: len(text[n // 2 : n // 2 + 50])]
        raw = text.tobytes()
        order = sorted(range(n), key=lambda i: raw[i:])
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text, np.array(order, int))
        for a, b in zip(order, order[1:]):
            same = next((k for k in range(n) if raw[a + k : a + k + 1] != raw[b + k : b + k + 1]), n)
            assert shared[b] == same


def brute_force_kept(texts, width):
    seen, kept = set(), []
    for text in texts:
        raw = (text or "").encode()
        covered = np.zeros(len(raw), bool)
        for i in range(len(raw) - width + 1):
            if raw[i : i + width] in seen:
                covered[i : i + width] = True
            seen.add(raw[i : i + width])
        kept.append((bytes(np.frombuffer(raw, np.uint8)[~covered]), int(np.diff(covered, prepend=False, append=False).sum()) // 2))
    return kept


def passages(seed=3):
    """Texts that share passages, copies, runs of one letter and text that overlaps itself."""
    rng = random.Random(seed)
    shared = [prose(rng, n) for n in (20, 30, 60, 200)]
    texts = list(ODD_TEXTS)
    for i in range(120):
        parts = [prose(rng, rng.randint(0, 40)), rng.choice(shared), prose(rng, rng.randint(0, 40))]
        texts.append(" ".join(parts) if i % 4 else rng.choice(texts))
    return texts + ["a" * 500, "ab" * 300, shared[2][5:-5]]


def test_repeats_are_removed_to_the_byte(spark, monkeypatch):
    texts = passages()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for crowded in (repeated_text.CROWDED, 10):  # 10: many grams are filed window by window
        monkeypatch.setattr(repeated_text, "CROWDED", crowded)
        rows = sorted(remove_repeats(docs, width=100).collect(), key=lambda r: r.doc_id)
        assert [(bytes(r.kept), len(r.spans)) for r in rows] == brute_force_kept(texts, 100)
        assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]


def test_repeats_with_shared_and_missing_keys(spark, no_documents):
    long = "x" * 30 + " some words here" * 10
    rows = [(1, long), (1, long), (None, long), (2, long), (2, "b" + long)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = brute_force_kept([long, min(long, "b" + long)], 100)
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == [(1, kept[0][0]), (2, kept[1][0])]
    assert remove_repeats(no_documents).collect() == []


def plain_fingerprint(text, words):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, no_documents):
    rng = random.Random(8)
    texts = list(ODD_TEXTS) + [prose(rng, 300) for _ in range(20)]
    for i in range(150):
        words = texts[10 + i % 20].split(" ")
        words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(7 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {7 * i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {k: r.fingerprint % 2**64 for k, r in rows.items()} == prints
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {k: r.component_id for k, r in rows.items()} == components(prints, links)
    assert near_duplicates(no_documents).collect() == []


def test_crowded_posting_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 20)
    rng = random.Random(1)
    centre, prints = rng.getrandbits(63), set()
    for _ in range(400):
        value = centre
        for bit in rng.sample(range(63), rng.randint(0, 9)):
            value ^= 1 << bit
        prints.add(value)
    prints = sorted(prints)
    table = spark.createDataFrame(list(enumerate(prints)), "node long, print long")
    found = [(r.a, r.b) for r in similar_prints(table).collect()]
    links = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert components(range(len(prints)), found) == components(range(len(prints)), links)
    assert len(found) < 20 * len(prints)


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 300), rng.randrange(50, 300)) for _ in range(150)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = components({n for link in links for n in link}, links)
    assert {n: found.get(n, n) for n in expected} == expected
