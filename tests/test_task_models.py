import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelwise.functions.probability import argmax
from kernelwise.operators.boosting import fit_boosted_trees, grow_tree, stratified_holdout
from kernelwise.operators.learners import Learner
from kernelwise.operators.network import adapt_network, fit_network
from kernelwise.operators.task_models import bounded_sample, fit_models, load_model
from kernelwise.plans.models import clean_rows, fit_scaled, fold_scores, table_digest
from kernelwise.plans.sampling import assign_folds, split_rows


@pytest.fixture(scope="module")
def halves(spark, root):
    """80% of the training rows to fit and the others to test on, with the number of classes."""
    train, _, labels = clean_rows(spark, root)
    rows = train.join(split_rows(train, 0.2, 42), "row_id").cache()
    return rows.where("part = 'fit'"), rows.where("part = 'holdout'"), len(labels)


@pytest.mark.parametrize("learner", ["boosted", "mlp", "svm", "forest"])
def test_accuracy_on_a_stratified_holdout(halves, learner):
    fit, held, n_classes = halves
    scored = fit_scaled(learner, fit, n_classes, {"numTrees": 50} if learner == "forest" else {})(held.select("row_id", "features"))
    found = scored.join(held, "row_id").select((argmax("probability") == F.col("label_idx")).cast("int"), F.aggregate("probability", F.lit(0.0), lambda a, x: a + x))
    hits, sums = np.array(found.collect()).T
    assert len(hits) == held.count() and hits.mean() >= 0.8 and np.allclose(sums, 1, atol=1e-6)


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(1)
    bins, slopes = rng.integers(0, 8, (200, 3)), rng.normal(size=(200, 2))
    slopes[bins[:, 1] > 4] += 1
    tree, leaf = grow_tree(bins, slopes, np.ones(200), 1, 1.0)
    gain = lambda rows: (slopes[rows].sum(0) ** 2).sum() / (rows.sum() + 1)
    gains = {(j, c): gain(bins[:, j] <= c) + gain(bins[:, j] > c) for j in range(3) for c in range(7)}
    assert (tree.feature[0], tree.cut[0]) == max(gains, key=gains.get)
    assert (leaf == 1 + (bins[:, tree.feature[0]] > tree.cut[0])).all() and (tree.leaves(bins) == leaf).all()


def test_boosting_stops_after_rounds_without_improvement():
    rng = np.random.default_rng(2)
    x, labels = rng.normal(size=(400, 4)), rng.integers(0, 3, 400)  # nothing to learn
    model = fit_boosted_trees(x, labels, np.ones(400), 3, patience=5)
    assert len(model.trees) < 50
    held = stratified_holdout(labels, 0.1, rng)
    assert [held[labels == c].sum() for c in range(3)] == [np.ceil((labels == c).sum() / 10) for c in range(3)]


def test_weights_count_like_repeated_rows():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (300, 3)).astype(float)  # few values, so repeated rows leave the bins as they are
    labels, weights = (x.sum(1) + rng.normal(size=300) > 7).astype(int), rng.integers(1, 4, 300).astype(float)
    often = np.repeat(np.arange(300), weights.astype(int))
    settings = {"patience": 0, "rounds": 5, "subsample": 1.1}
    one = fit_boosted_trees(x, labels, weights, 2, **settings)
    other = fit_boosted_trees(x[often], labels[often], np.ones(len(often)), 2, **settings)
    assert np.allclose(one.probabilities(x), other.probabilities(x))


def test_one_more_epoch_leaves_the_first_network_alone():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 4))
    network = fit_network(x, (x[:, 0] > 0).astype(int), np.ones(500), 2, hidden=(16,))
    before = network.probabilities(x)
    adapted = adapt_network(network, x[:50], np.zeros(50, int))
    assert (network.probabilities(x) == before).all()
    assert adapted.probabilities(x[:50])[:, 0].mean() > before[:50, 0].mean()


def test_saved_models_give_the_same_scores(spark, halves, tmp_path):
    fit, held, n_classes = halves
    model = Learner("boosted", {"rounds": 5, "patience": 0}).fit(fit, n_classes)
    model.save(f"file:{tmp_path}/model", spark)
    again = load_model(spark, f"file:{tmp_path}/model")
    assert model.score(held).exceptAll(again.score(held)).isEmpty()


def test_held_out_rows_are_unseen_and_scores_are_reused(spark, halves, tmp_path):
    fit, held, n_classes = halves
    train = fit.drop("part").join(assign_folds(fit, 3), "row_id")
    scores = fold_scores(train, held, n_classes, "boosted", f"file:{tmp_path}/scores", {"rounds": 20}, k=3)
    assert scores.where("split = 'oof'").select("row_id", "fold").exceptAll(train.select("row_id", "fold")).isEmpty()
    assert scores.where("split = 'test'").count() == 3 * held.count()
    # Without any model, only saved scores can be the same.
    again = fold_scores(train, held, n_classes, "no such learner", f"file:{tmp_path}/scores", k=3)
    assert again.exceptAll(scores).isEmpty()
    [model] = fit_models(spark, "boosted", bounded_sample(train, fold="fold"), n_classes, [{"without": 0, "rounds": 20, "seed": 42}])
    own = model.score(train.where("fold = 0"))
    assert own.exceptAll(scores.where("split = 'oof' and fold = 0").select("row_id", "probability")).isEmpty()


def test_digest_follows_content_not_order(spark):
    rows = spark.range(100).selectExpr("id", "array(id * 0.5) as features")
    assert table_digest(rows) == table_digest(rows.repartition(7))
    assert table_digest(rows) != table_digest(rows.where("id > 0"))
