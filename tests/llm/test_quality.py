import random
from itertools import combinations

import numpy as np
import pytest
from conftest import prose
from pyspark.sql import functions as F

from kernelwise.llm.quality import FACTORS, SIZE, FactorisationMachine, quality_score, text_features, train_quality


def test_linear_time_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    machine = FactorisationMachine(0.3, rng.normal(size=SIZE), rng.normal(size=(SIZE, FACTORS)))
    features = text_features(["One two two, three!", "", "é 漢字\n1 2 3 " * 5], np.array([[3.0], [np.nan], [1e9]]))
    for margin, a, b in zip(machine.margins(features), features.starts, features.starts[1:]):
        own = list(zip(features.columns[a:b], features.values[a:b]))
        pairs = sum(machine.factors[i] @ machine.factors[j] * x * y for (i, x), (j, y) in combinations(own, 2))
        assert margin == pytest.approx(0.3 + sum(machine.weights[i] * x for i, x in own) + pairs, rel=1e-4)


def test_same_words_have_the_same_features_in_any_company():
    alone = text_features(["a word here"], np.zeros((1, 0)))
    between = text_features(["before", "a word here", ""], np.zeros((3, 0)))
    cut = slice(between.starts[1], between.starts[2])
    assert (alone.columns == between.columns[cut]).all() and (alone.values == between.values[cut]).all()


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: good prose; bad are shouted, full of signs or stuck on a word."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        text, bad = prose(rng, rng.randint(20, 200)), i % 4 == 0
        if bad:
            text = rng.choice([text.upper(), text.replace(" ", " ### "), " ".join(w for w in text.split() for _ in range(4))])
        rows.append((i, text, int(not bad), len(text), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, n_chars long, label string")


def test_held_out_texts_are_told_apart(labelled):
    labels = labelled.where("doc_id % 5 > 0").select("doc_id", "quality")
    machine = train_quality(labelled, labels, metadata=("n_chars",))
    scored = labelled.where("doc_id % 5 = 0").select("quality", quality_score(machine, F.col("text"), F.col("n_chars")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) >= 0.95


def test_odd_texts_get_a_probability(labelled, odd_documents, no_documents):
    machine = train_quality(labelled, labelled.select("doc_id", "quality"))
    scores = [r.score for r in odd_documents.select(quality_score(machine, F.col("text")).alias("score")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[8] == scores[9]
    assert no_documents.select(quality_score(machine, F.col("text"))).collect() == []


@pytest.mark.parametrize("marks, expected", [([], False), ([1], True), ([0], False), ([0, 1], None)])
def test_few_labels(spark, odd_documents, marks, expected):
    labels = spark.createDataFrame([*enumerate(marks), (None, 1), (3, 7)], "doc_id long, quality int")
    scores = [r[0] for r in odd_documents.select(quality_score(train_quality(odd_documents, labels), F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert expected is None or all((s > 0.5) == expected for s in scores)
