import numpy as np

from kernelwise.operators.independent import fit_independent


def test_mixed_signals_are_recovered(spark):
    rng = np.random.default_rng(3)
    signals = np.column_stack([rng.uniform(-1, 1, 3000), rng.laplace(size=3000), rng.choice([-1.0, 1.0], 3000)])
    mixed = signals @ np.array([[1.0, 0.4, 30.0], [0.3, 2.0, -20.0], [0.5, -0.7, 50.0]]) + 5
    mixed = np.column_stack([mixed, np.ones(3000), 2 * mixed[:, 0] + 1])  # a constant and a dependent feature add nothing
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(mixed)], "row_id long, features array<double>")
    fitted = fit_independent(rows, 5)
    found = np.array([r.components for r in fitted.transform(rows).orderBy("row_id").collect()])
    assert found.shape == (3000, 3)
    assert np.allclose(found.mean(0), 0, atol=1e-8) and np.allclose(np.cov(found.T, ddof=0), np.eye(3), atol=1e-6)
    match = np.abs(np.corrcoef(found.T, signals.T)[:3, 3:])
    assert sorted(match.argmax(1)) == [0, 1, 2] and match.max(1).min() > 0.98
    assert fit_independent(rows.limit(0), 5).transform(rows).first().components == []
