"""Session helpers: a local session for tests and notebooks, and the shared
checkpoint folder used to cut lineage in iterative jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 4, app: str = "kernelwise") -> SparkSession:
    """A local session sized for tests; on a cluster use the session you have."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(max(cores, 2)))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder lineage checkpoints go to.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a local session without the setting gets a private
    temporary folder, so tests can run without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running iterative jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kernelwise-ckpt-"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never local)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Functions run by ``mapInArrow`` / ``applyInPandas`` are pickled by
    reference to their module, so executors must be able to import
    ``kernelwise``.  When it is not installed there, the package folder is
    zipped once per Spark context and shipped with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="kernelwise-pkg-")
    path = os.path.join(out_dir, "kernelwise.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def shared_dir(spark: SparkSession) -> str:
    """The folder for written tables, the same in each session with the same settings.

    It is ``kernelwise.output.dir`` when set, else ``outputs`` beside the
    checkpoints of all sessions (shared storage on a cluster).
    """
    base = spark.conf.get("kernelwise.output.dir", None)
    # Spark gives each session a folder of its own under the one that was set.
    return (base or checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/outputs").rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables, so reruns never overwrite earlier output."""
    import uuid

    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def saved(spark: SparkSession, path: str, make: Callable[[], DataFrame], by: str | None = None) -> DataFrame:
    """The table under ``path``, made and written (partitioned ``by`` a column) unless an earlier run has finished it.

    Each attempt writes to a folder of its own, and only a complete one is read,
    so a job that was stopped goes on with the first unfinished table.
    """
    import uuid

    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(str(f.getPath().getParent()) for f in files.globStatus(hadoop) or [])
    if not done:
        done = [f"{path}/{uuid.uuid4().hex[:12]}"]
        make().write.parquet(done[0], partitionBy=by)
    return spark.read.parquet(done[0])
