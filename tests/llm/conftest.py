import random

import pytest

# Made-up syllable text for the tests; it means nothing.
SYLLABLES = ["an", "ther", "ing", "ed", "wh", "st", "re", "or", "at", "on", "es", "ti", "ha", "le", "ou"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


ODD_TEXTS = [None, "", " ", "a", "\n\n  \t x", "é ß ñ 漢字 😀", "Word  word \u2581 x\u0000y", "no_blank" * 3000, "the same", "the same"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts that are null, empty, blank, foreign, very long or repeated, with columns whose names clash."""
    rng = random.Random(5)
    texts = ODD_TEXTS + [prose(rng, n) for n in (3, 50, 400, 5000)]
    rows = [(i, t, None if i % 3 else "en", 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key long, ids long, score string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
