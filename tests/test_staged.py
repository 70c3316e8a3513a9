import numpy as np

from kernelwise.functions.probability import argmax
from kernelwise.session import saved


def test_saved_tables_are_made_once_and_partial_ones_ignored(spark, tmp_path):
    path, calls = f"file:{tmp_path}/table", []
    make = lambda: calls.append(1) or spark.range(3)
    (tmp_path / "table" / "stopped").mkdir(parents=True)  # what an attempt without an end leaves
    assert saved(spark, path, make).count() == saved(spark, path, make).count() == 3 and len(calls) == 1
