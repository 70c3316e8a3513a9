import random
from collections import Counter

import numpy as np
import pytest
from conftest import ODD_TEXTS, prose
from pyspark.sql import functions as F

from kernelwise.llm.language import CLASSES, identify_language, kneser_ney, letter_grams, level_scores, train_languages
from kernelwise.llm.pieces import SPACE, piece_vocabulary, sample_pieces, segment, segment_rows, text_of_pieces
from kernelwise.llm.toxicity import toxicity_score, train_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; some hold one of two made-up insults, which stands for toxic language."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        words, toxic = prose(rng, rng.choice([8, 60, 400])).split(" "), i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Blorkface!", "zugmuff"])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)


def test_toxicity_on_held_out_texts(labelled, odd_documents):
    known = labelled.where("doc_id % 4 > 0").select("doc_id", "toxic")
    model = train_toxicity(labelled.select("doc_id", "text"), known)
    scored = labelled.where("doc_id % 4 = 0").select("toxic", toxicity_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.97
    odd = odd_documents.select(toxicity_score(model, F.col("text")).alias("s")).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.s < 0.5 for r in odd)


def test_toxicity_of_a_language_with_few_toxic_texts(spark):
    """Made-up texts of two made-up languages; in the rarer one only two made-up words together stand for an insult."""
    rng = random.Random(7)
    rows = []
    for i in range(4800):
        rare, words = i % 6 == 0, prose(rng, 40)
        kind = i // 6 % 10
        toxic = kind == 0 if rare else kind < 2
        marks = (["qulkor", "zarvim"] if toxic else [["qulkor"], ["zarvim"], []][min(kind - 1, 2)]) if rare else ["Blorkface"] * toxic
        words = (words[::-1] if rare else words).split(" ")
        for mark in marks:
            words.insert(rng.randrange(len(words)), mark)
        rows.append((i, " ".join(words), int(toxic), "rare" if rare else "common"))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string").repartition(4)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = train_toxicity(texts.select("doc_id", "text"), texts.where(~held_out).select("doc_id", "toxic"))
    found = texts.where(held_out).select("lang", "toxic", (toxicity_score(model, F.col("text")) >= 0.5).alias("found")).collect()
    for lang in ("common", "rare"):
        assert np.mean([r.found for r in found if r.lang == lang and r.toxic]) > 0.9
        assert np.mean([r.found for r in found if r.lang == lang and not r.toxic]) < 0.05


def test_labels_of_absent_documents_make_no_difference(spark, labelled):
    known = labelled.where("doc_id % 4 > 0").select("doc_id", "toxic")
    absent = spark.range(10_000, 200_000).selectExpr("id as doc_id", "int(id % 2) as toxic")
    scores = [
        {r.doc_id: r.s for r in labelled.select("doc_id", toxicity_score(train_toxicity(labelled, marks), F.col("text")).alias("s")).collect()}
        for marks in (known, known.union(absent))
    ]
    assert np.mean([abs(scores[1][i] - s) < 1e-6 for i, s in scores[0].items()]) == 1


def test_toxicity_without_two_classes(labelled, no_documents):
    texts = labelled.select("doc_id", "text")
    for labels in (labelled.limit(0), labelled.where("toxic = 0")):
        model = train_toxicity(texts, labels.select("doc_id", "toxic"))
        assert texts.select(toxicity_score(model, F.col("text")).alias("s")).where("s >= 0.5").isEmpty()
    assert no_documents.select(toxicity_score(model, F.col("text"))).collect() == []


def plain_kneser_ney(counts: Counter, context: tuple, letter: int) -> float:
    """Interpolated probability of a letter after a context, by the textbook formula over plain counts."""
    n = len(context) + 1
    own = counts
    while len(next(iter(own))) > n:  # in how many contexts a shorter n-gram continues
        own = Counter(gram[1:] for gram in own)
    once, twice = (sum(c == k for c in own.values()) for k in (1, 2))
    d = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    lower = plain_kneser_ney(counts, context[1:], letter) if context else 1 / CLASSES
    after = [c for gram, c in own.items() if gram[:-1] == context]
    if not after:
        return lower
    return (max(own[(*context, letter)] - d, 0) + d * len(after) * lower) / sum(after)


def test_kneser_ney_equals_the_plain_formula():
    rng = np.random.default_rng(0)
    counts = Counter(map(tuple, (rng.integers(0, 6, (500, 4)) ** 2).tolist()))
    hashed = lambda gram: sum(c << 16 * i for i, c in enumerate(reversed(gram)))
    grams = sorted(counts, key=hashed)
    levels = kneser_ney(np.array([*map(hashed, grams)], np.uint64), np.array([counts[g] for g in grams]))
    asked = [*grams[:40], (0, 1, 4, 7), (9, 9, 9, 1), (50, 60, 70, 80), (50, 60, 4, 9)]
    found = np.exp(level_scores(levels, np.array([*map(hashed, asked)], np.uint64)))[:, 0]
    assert np.allclose(found, [plain_kneser_ney(counts, g[:-1], g[-1]) for g in asked], rtol=1e-4)


def test_letters_of_all_scripts_stay_apart(spark):
    """Two made-up languages in Cyrillic letters that differ by some letters only."""
    codes = letter_grams(["абвгдежзийклмнопрстуфхцчшщъыьэюяёαβγδεéèñü漢字가나"])[0] & np.uint64(0xFFFF)
    assert len(set(codes.tolist())) == len(codes)
    rng = random.Random(3)
    sounds = {"xa": ["ми", "ро", "ла", "ку"], "xb": ["мы", "рё", "ла", "ку"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[name], k=2)) for _ in range(15)), name) for i in range(200) for name in sounds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id % 4 > 0"))
    found = docs.where("doc_id % 4 = 0").select("lang", identify_language(model, F.col("text"))["language"].alias("found")).collect()
    assert np.mean([r.lang == r.found for r in found]) == 1


def test_no_language_to_learn_from(odd_documents, no_documents):
    for docs in (no_documents, odd_documents.where("text = ' '")):
        model = train_languages(docs)
        found = odd_documents.select(identify_language(model, F.col("text")).alias("r")).collect()
        assert {tuple(r.r) for r in found} == {("und", 0.0, False)}
        assert no_documents.select(identify_language(model, F.col("text"))).collect() == []


def test_language_of_held_out_texts(spark, odd_documents):
    rng = random.Random(6)
    # Two made-up languages with syllables of their own and some in common.
    sounds = {"aa": ["ka", "lo", "mi", "ren", "ta"], "bb": ["ka", "lo", "sch", "ung", "eit"]}
    rows = []
    for i in range(600):
        name = ["aa", "bb"][i % 2]
        text = " ".join("".join(rng.choices(sounds[name], k=3)) for _ in range(rng.choice([4, 50])))
        rows.append((i, text, name if i % 3 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    model = train_languages(docs)
    found = docs.where("lang IS NULL").select("doc_id", identify_language(model, F.col("text")).alias("r")).collect()
    assert np.mean([r.r.language == ["aa", "bb"][r.doc_id % 2] for r in found]) > 0.97
    assert np.mean([r.r.accepted for r in found]) > 0.97
    odd = odd_documents.select("text", identify_language(model, F.col("text")).alias("r")).collect()
    for r in odd:
        no_letter = not any(c.isalpha() for c in r.text or "")
        assert (r.r.language == "und") == no_letter and 0 <= r.r.score <= 1
    assert not [r for r in odd if r.text and "漢" in r.text and r.r.accepted]


def test_rejection_is_calibrated_on_every_text(spark):
    """One made-up text in a hundred is of rare letters; none of their keys is among the first by hash."""
    rng = random.Random(8)
    keys = [r.id for r in spark.range(3000).orderBy(F.xxhash64("id")).collect()]
    rows = [(k, "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=60)) if i >= 2970 else prose(rng, 12), "aa") for i, k in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    model = train_languages(docs)
    assert docs.where(~identify_language(model, F.col("text"))["accepted"]).count() <= 3


def test_pieces_are_lossless_and_reproducible(spark, odd_documents):
    pieces = piece_vocabulary()
    one = odd_documents.select("doc_id", "text", sample_pieces(pieces, F.col("text"), F.col("doc_id")).alias("pieces"))
    rows = one.select("*", text_of_pieces(pieces, F.col("pieces")).alias("back")).orderBy("doc_id").collect()
    assert [r.back for r in rows] == [r.text or "" for r in rows]
    again = odd_documents.repartition(5, "doc_id").select("doc_id", sample_pieces(pieces, F.col("text"), F.col("doc_id")).alias("pieces"))
    assert [r.pieces for r in again.orderBy("doc_id").collect()] == [r.pieces for r in rows]
    whole = segment_rows(odd_documents, pieces).orderBy("doc_id").collect()
    assert [r.ids for r in whole] == [r.pieces for r in rows] and all(r.lossless for r in whole)
    assert segment_rows(odd_documents.limit(0), pieces).collect() == []
    assert any(a.pieces != b.pieces for a, b in zip(rows, rows[1:]) if a.text == b.text == "the same")


def test_pieces_follow_their_probability():
    pieces = piece_vocabulary()
    weight = {pieces.content[i]: w for i, w in zip(pieces.ids.tolist(), np.exp(pieces.log_probability))}

    def cuts(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in weight:
                for tail, odds in cuts(rest[n:]):
                    yield (rest[:n], *tail), weight[rest[:n]] * odds

    expected = dict(cuts(b" thing"))
    total = sum(expected.values())
    found = segment(pieces, ["thing"] * 40_000, np.arange(40_000))
    seen = Counter(tuple(pieces.content[i] for i in ids.tolist()) for ids in found)
    for way, odds in expected.items():
        assert abs(seen[way] / 40_000 - odds / total) < 0.01
    assert set(seen) <= set(expected) and SPACE not in "thing"
    assert len(segment(pieces, list(t or "" for t in ODD_TEXTS), np.zeros(len(ODD_TEXTS)))) == len(ODD_TEXTS)


def test_rare_letter_sequences_of_a_large_language_count(spark):
    """A made-up language with over a million different letter sequences, most of which occur once."""
    letters = np.random.default_rng(6).integers(0x4E00, 0x9000, (120, 10_000))
    texts = ["".join(map(chr, row)) for row in letters.tolist()] + ["ba na na"] * 3
    docs = spark.createDataFrame([(t, "xa") for t in texts], "text string, lang string").repartition(4)
    model = train_languages(docs)
    grams = np.unique(letter_grams(texts)[0])
    assert len(grams) > 1 << 20 and np.array_equal(model.levels[-1].grams, grams)
