"""Shared fragments of the DuckDB reference SQL that tests compare jobs with.

Each job module keeps its own reference SQL next to its code; these are the
common table expressions they start from.
"""

# Valid labelled training rows: one per row_id, non-null label, 32 finite elements.
TRAINING_ROWS_CTE = """
train AS (
  SELECT DISTINCT ON (row_id) *
  FROM feature_rows
  WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 32
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))
)"""

# Valid unlabelled rows: 32 finite elements.
TEST_ROWS_CTE = """
test AS (
  SELECT DISTINCT ON (row_id) *
  FROM score_rows
  WHERE features IS NOT NULL AND len(features) = 32
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))
)"""

# Labels of the saved probability vectors, in vector order.
SCORE_LABELS_SQL = "[1, 2, 3, 4, 5, 10]"
