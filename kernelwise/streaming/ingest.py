"""Structured Streaming jobs over arriving feature rows.

Each job reads a folder (or file) of Parquet as a file stream, keeps its
progress in a checkpoint folder, and writes through a sink that makes every
committed micro-batch land exactly once:

* ``ingest_training_rows``: the clean training table (file sink, append) and
  a quarantine table of invalid rows with the reason;
* ``stream_arrival_counts``: per (site, capture day) counts that late rows
  keep updating; each micro-batch writes only the keys it changed, into a
  folder named by its batch id, so a replayed batch overwrites itself;
* ``stream_knn_scores``: unlabelled rows scored against a fixed training
  table by the exact k-NN vote, one folder per batch id, invalid rows to a
  quarantine folder.

Re-deliveries are dropped by the streaming de-duplication on ``row_id``; its
state holds one key per distinct row id.  On a large stream, run with the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass`` =
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``)
so the keys live on executor disk and are checkpointed to shared storage.

Running a job again with the same output folder resumes from the last
committed micro-batch; a fresh folder starts over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelwise.functions.vectors import invalid_vector_reason, is_valid_vector
from kernelwise.sources.tables import FEATURE_DIM

_DAY_MICROS = 86400 * 1000 * 1000


def _stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """File stream over Parquet at ``source`` with the schema its footers declare.

    A file stream watches a folder; a single file is streamed as its folder
    filtered to that file name.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        reader = reader.option("pathGlobFilter", p.getName())
        source = p.getParent().toString()
    return reader.parquet(source)


def _run(query) -> None:
    """Wait for an availableNow query and raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def _reader(spark: SparkSession, path: str, schema: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def ingest_training_rows(spark: SparkSession, source: str, out: str, dim: int = FEATURE_DIM,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream labelled rows into ``out/clean`` once per row id; invalid rows go to ``out/quarantine``.

    A row is valid when its label is set and its vector holds exactly
    ``dim`` finite, non-null values.  Returns the clean table as written.
    """
    raw = _stream(spark, source, max_files_per_trigger)
    valid = F.col("label").isNotNull() & is_valid_vector("features", dim)
    clean = raw.where(valid).dropDuplicates(["row_id"]).select(
        "row_id", "site", "captured_at", "ingested_at", "label", "features")
    reason = F.when(F.col("label").isNull(), F.lit("null_label")).otherwise(invalid_vector_reason("features", dim))
    bad = raw.where(~F.coalesce(valid, F.lit(False))).withColumn("reason", reason)
    q1 = (clean.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{out}/_checkpoints/clean").trigger(availableNow=True)
          .start(f"{out}/clean"))
    q2 = (bad.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{out}/_checkpoints/quarantine").trigger(availableNow=True)
          .start(f"{out}/quarantine"))
    _run(q1)
    _run(q2)
    return spark.read.schema(clean.schema).parquet(f"{out}/clean")


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Invalid rows an ingest or scoring stream set aside, with the reason."""
    return spark.read.parquet(f"{out}/quarantine")


def arrival_counts(rows: DataFrame, late_days: int = 5) -> DataFrame:
    """site, day, rows, late, labelled over de-duplicated rows (batch or streaming).

    ``day`` is the UTC date of ``captured_at``; a row is late when it was
    ingested more than ``late_days`` days after capture.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / F.lit(_DAY_MICROS)).cast("int"))
    late = (F.unix_micros("ingested_at") - F.unix_micros("captured_at")) > F.lit(late_days * _DAY_MICROS)
    return rows.groupBy("site", day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late"),
        F.count("label").alias("labelled"),
    )


def stream_arrival_counts(spark: SparkSession, source: str, out: str, late_days: int = 5,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (site, day) counts of a feature-row stream, updated as late rows arrive.

    The aggregation runs in update mode; every micro-batch writes the keys it
    changed to ``out/updates/batch=<id>``, overwriting that folder if the
    batch is replayed after a failure.  The current table is the newest
    update of each key.
    """
    raw = _stream(spark, source, max_files_per_trigger)
    counts = arrival_counts(raw.dropDuplicates(["row_id"]), late_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    q = (counts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{out}/_checkpoints/counts").trigger(availableNow=True).start())
    _run(q)
    return current_counts(spark, out)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    updates = _reader(spark, f"{out}/updates",
                      "site string, day date, rows long, late long, labelled long, batch long")
    latest = updates.groupBy("site", "day").agg(
        F.max_by(F.struct("rows", "late", "labelled"), "batch").alias("c"))
    return latest.select("site", "day", "c.rows", "c.late", "c.labelled")


def stream_knn_scores(spark: SparkSession, source: str, train: DataFrame, out: str, labels: list,
                      k: int = 20, dim: int = FEATURE_DIM, max_files_per_trigger: int | None = None) -> DataFrame:
    """row_id, probability, label of every valid streamed row from its k nearest training rows.

    ``train`` (row_id, label, features) is fixed for the run and persisted
    once.  Each micro-batch is scored with the exact pivot-indexed k-NN
    join and written to ``out/scored/batch=<id>``; rows with an invalid
    vector go to ``out/quarantine/batch=<id>``.  A replayed batch overwrites
    its own folders, and committed batches are never scored again.
    """
    from pyspark import StorageLevel

    from kernelwise.operators import neighbors as N
    from kernelwise.plans.neighbors import vote

    fixed = train.select("row_id", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    raw = _stream(spark, source, max_files_per_trigger)
    rows = raw.dropDuplicates(["row_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        good = batch.where(is_valid_vector("features", dim)).select("row_id", "features")
        bad = batch.withColumn("reason", invalid_vector_reason("features", dim)).where(F.col("reason").isNotNull())
        nb = N.knn_join(good, fixed, k, dim)
        scored = vote(nb, fixed, labels, k).select("row_id", "probability", F.col("label").cast("int"))
        scored.write.mode("overwrite").parquet(f"{out}/scored/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        batch.unpersist()

    q = (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoints/scores")
         .trigger(availableNow=True).start())
    try:
        _run(q)
    finally:
        fixed.unpersist()
    return scored_rows(spark, out)


def scored_rows(spark: SparkSession, out: str) -> DataFrame:
    scored = _reader(spark, f"{out}/scored", "row_id long, probability array<double>, label int, batch long")
    return scored.select("row_id", "probability", "label")
