"""Results worked out from their definitions, apart from any job's own SQL."""

import numpy as np
import pandas as pd
import pytest
from kernelwise.operators import gaussian
from kernelwise.operators.scores import auc_of_counts
from kernelwise.sources.tables import training_rows


def test_auc_of_very_large_groups(spark):
    n = 4_000_000_000
    counts = spark.createDataFrame([(1, 0.2, 0, n), (1, 0.5, n, n), (1, 0.9, n, 0)], "g int, score double, pos long, neg long")
    row = auc_of_counts(counts, ["g"]).first()
    assert (row.positives, row.auc) == (2 * n, pytest.approx(0.875))
    assert auc_of_counts(counts.where("neg = 0"), ["g"]).first().auc is None


def test_gaussian_fit_of_a_single_point(spark):
    rows = spark.createDataFrame([(1, 0.0, 1.0), (2, 0.0, 0.0), (2, 1.0, 0.0), (2, 0.0, 1.0)], "label int, a double, b double")
    fits = {r.label: r for r in gaussian.fit_2d(rows, "label", "a", "b").collect()}
    assert fits[1].det == 0 and fits[1].peak is None and fits[2].peak > 0
