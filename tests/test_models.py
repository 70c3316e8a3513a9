"""Fitted models: probability vectors are well formed, held-out quality is
high enough, folds never score their own training rows, and the drift
measures find the shifted feature."""

import numpy as np

from kernelwise.plans import models


def _check_scores(pdf, n_labels):
    p = np.array([list(v) for v in pdf["probability"]])
    assert p.shape[1] == n_labels
    assert np.allclose(p.sum(axis=1), 1.0, atol=1e-6)
    assert (p >= 0).all()


def test_logistic_scores_every_test_row(spark, root):
    got = models.logistic_classifier(spark, root).toPandas()
    _check_scores(got, 6)
    assert got["row_id"].is_unique
    assert np.allclose(got["confidence"], [max(v) for v in got["probability"]])


def test_out_of_fold_scores_and_cross_validation(spark, root):
    oof = models.out_of_fold_scores(spark, root).toPandas()
    _check_scores(oof, 6)
    tr = oof[oof["split"] == "oof"]
    assert tr["row_id"].is_unique and tr["fold"].between(0, 4).all()
    assert oof.loc[oof["split"] == "test", "fold"].isna().all()
    cv = models.cross_validate(spark, root).toPandas()
    assert sorted(cv["kind"].unique()) == ["fold", "mean", "pooled"]
    pooled = cv[cv["kind"] == "pooled"].iloc[0]
    assert pooled["accuracy"] >= 0.8 and pooled["rows"] == len(tr)
    for c in ("accuracy", "f1_macro", "f1_weighted"):
        assert cv[c].between(0, 1).all()


def test_drift_measures_find_the_shifted_feature(spark, root):
    top = models.drift_features(spark, root).toPandas()
    assert list(top["rank"]) == list(range(1, 26))
    assert 3 in set(top["feature_index"].head(3))
    w = models.adversarial_weights(spark, root).toPandas()
    assert (w["weight"] > 0).all()
    assert abs(w["weight"].mean() - 1) < 1e-9
    assert w["weight"].max() / w["weight"].min() <= 100 + 1e-9
