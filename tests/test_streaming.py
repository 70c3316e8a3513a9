"""Streaming jobs: the final table equals the batch result, whatever the
micro-batch split, and a stopped stream resumes without repeating or losing
rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oracle import assert_same, run_sql

from kernelwise.operators import labels as L
from kernelwise.plans import neighbors, streams
from kernelwise.sources.tables import training_rows
from kernelwise.streaming import ingest as S


def _split_files(src: str, dest: str, parts: int, extra_copies: bool = False) -> list[str]:
    """Cut one Parquet table into ``parts`` files in row order (arrival order)."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if extra_copies and i > 0:
            # re-deliver the first rows of the previous file inside this one
            chunk = pa.concat_tables([chunk, table.slice((i - 1) * step, 5)])
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_counts_match_batch(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(streams.training_rows_ingest(spark, root), streams.TRAINING_ROWS_INGEST_SQL, root, ["row_id"])
    assert_same(streams.late_arrival_counts(spark, root), streams.LATE_ARRIVAL_COUNTS_SQL, root, ["site", "day"])


def test_ingest_resumes_after_stop(spark, small_root, tmp_path):
    src = os.path.join(small_root, "feature_rows.parquet")
    staged = str(tmp_path / "staged")
    files = _split_files(src, staged, 3, extra_copies=True)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    out = str(tmp_path / "out")
    # first run sees one file, then the stream stops
    os.link(files[0], os.path.join(inbox, os.path.basename(files[0])))
    first = S.ingest_training_rows(spark, inbox, out, max_files_per_trigger=1).count()
    assert first > 0
    for f in files[1:]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    S.ingest_training_rows(spark, inbox, out, max_files_per_trigger=1)
    # a third run with nothing new changes nothing
    clean = S.ingest_training_rows(spark, inbox, out, max_files_per_trigger=1)
    assert_same(clean, streams.TRAINING_ROWS_INGEST_SQL, small_root, ["row_id"])
    assert clean.count() == clean.select("row_id").distinct().count()
    bad = S.quarantine(spark, out)
    want_bad = run_sql(
        "SELECT count(*) AS n FROM feature_rows WHERE label IS NULL OR features IS NULL OR len(features) <> 32 "
        "OR NOT list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))", small_root)
    assert bad.count() == int(want_bad["n"][0])
    assert bad.where("reason IS NULL").count() == 0


def test_counts_resume_and_late_rows_update_days(spark, small_root, tmp_path):
    src = os.path.join(small_root, "feature_rows.parquet")
    files = _split_files(src, str(tmp_path / "staged"), 4, extra_copies=True)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    out = str(tmp_path / "out")
    for i, f in enumerate(files):
        os.link(f, os.path.join(inbox, os.path.basename(f)))
        got = S.stream_arrival_counts(spark, inbox, out, max_files_per_trigger=1 + i % 2)
    assert_same(got, streams.LATE_ARRIVAL_COUNTS_SQL, small_root, ["site", "day"])


def test_stream_scoring_any_batch_split(spark, small_root, tmp_path):
    files = _split_files(os.path.join(small_root, "score_rows.parquet"), str(tmp_path / "inbox"), 3)
    assert len(files) == 3
    train = training_rows(spark, small_root)
    labels = L.label_list(train)
    out = str(tmp_path / "out")
    got = S.stream_knn_scores(spark, str(tmp_path / "inbox"), train, out, labels, max_files_per_trigger=1)
    assert_same(got, neighbors.KNN_CLASSIFY_SQL, small_root, ["row_id"])
    # rerun on the same folder: committed batches are not scored again
    again = S.stream_knn_scores(spark, str(tmp_path / "inbox"), train, out, labels, max_files_per_trigger=1)
    assert again.count() == got.count()
    assert S.quarantine(spark, out).where("reason IS NULL").count() == 0
