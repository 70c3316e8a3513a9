"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "feature_rows", "score_rows", "model_scores", "plane_points", "draws",
    "run_log", "drop_lists", "csv_lines",
]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (float, np.floating)):
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def assert_same(spark_df, sql: str, root: str, keys: list[str], digits: int = 6, rel: float = 1e-7):
    got = spark_df.toPandas()
    want = run_sql(sql, root)
    assert list(got.columns) == list(want.columns) or sorted(got.columns) == sorted(want.columns), (
        list(got.columns), list(want.columns))
    want = want[list(got.columns)]
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c], want[c])):
            _close(a, b, rel, f"{c}[{i}] keys={[got.loc[i, k] for k in keys]}")


def _missing(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, (float, np.floating)) and math.isnan(v)


def _utc(v):
    """Naive UTC timestamp; Spark returns naive UTC times, DuckDB zone-aware ones."""
    t = pd.Timestamp(v)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t


def _close(a, b, rel, where):
    na = _missing(a)
    nb = _missing(b)
    if na or nb:
        assert na and nb, f"{where}: {a!r} vs {b!r}"
        return
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        assert len(a) == len(b), f"{where}: length {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            _close(x, y, rel, f"{where}[{j}]")
        return
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), f"{where}: {a!r} vs {b!r}"
        return
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        assert _utc(a) == _utc(b), f"{where}: {a!r} vs {b!r}"
        return
    assert a == b, f"{where}: {a!r} vs {b!r}"
