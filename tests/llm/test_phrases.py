import random
import re
from collections import Counter, defaultdict

from kernelwise.llm import phrases
from kernelwise.llm.phrases import mine_phrases


def plain_phrases(docs, least=10, percent=50, top=2000):
    """The same phrases by counting all of them in one place."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    rows = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            inside = any(len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and 100 * b >= percent * a for q, b in found.items())
            if not inside:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(rows)


def word_salad(seed, texts=300):
    rng = random.Random(seed)
    words = ["The", "the", "a", "é", "É", "new", "york", "city", "漢字", "x y", "of", "In"] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(words))]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "! "]
    for i in range(texts):
        parts = []
        for _ in range(rng.randint(0, 120)):
            parts += [rng.choice(["new york city", "as well as", *rng.choices(words, weights, k=9)]), rng.choice(gaps)]
        yield "".join(parts), rng.choice(["en", "en", "fr", None])


def as_frame(spark, docs):
    return spark.createDataFrame([(i, t, l, 1, "x") for i, (t, l) in enumerate(docs)], "doc_id long, text string, lang string, n int, phrase string")


def found(spark, docs, **limits):
    return sorted(map(tuple, mine_phrases(as_frame(spark, docs), **limits).collect()))


def test_same_as_plain_counts(spark):
    docs = [*word_salad(1), (None, "en"), ("", "fr"), ("no_end" * 5000, "en"), ("a b " * 3000, None), ("same text here", "de"), ("same text here", "de")]
    assert found(spark, docs) == plain_phrases(docs)
    assert found(spark, docs, top=5, covered_percent=90, least=3) == plain_phrases(docs, 3, 90, 5)


def test_bursting_and_spilling_keep_all_counts():
    docs = [t for t, _ in word_salad(2)]
    want = Counter()
    for text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            want.update(map(" ".join, zip(words, words[1:])))
    sizes = phrases.BURST, phrases.FULL, phrases.WINDOW
    phrases.BURST, phrases.FULL, phrases.WINDOW = 20, 400, 100
    try:
        counter, counts, runs = phrases.PhraseCounter(2, phrases.np.full(64, -1).view("u8")), Counter(), 0
        for text in docs:
            for rows in counter.add("en", text):
                runs += 1
                counts.update(dict(zip(rows["phrase"].to_pylist(), rows["n"].to_pylist())))
        assert runs and len(counter.tries["en"].lows) > 8
        for rows in counter.finish():
            counts.update(dict(zip(rows["phrase"].to_pylist(), rows["n"].to_pylist())))
    finally:
        phrases.BURST, phrases.FULL, phrases.WINDOW = sizes
    counts.pop(None)
    assert counts == want


def test_no_documents(no_documents):
    assert mine_phrases(no_documents).collect() == []
