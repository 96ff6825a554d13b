"""Spark session settings and the shared working folder.

``build_session`` gives the settings the library is designed for (UTC session
time zone, adaptive execution with skew handling, ANSI mode). On a cluster the
session normally comes from the platform; the jobs only rely on the time zone.

``work_dir`` returns the shared folder used for checkpoints and intermediate
tables. It is the session's ``spark.checkpoint.dir`` (what a cluster names as
shared storage). Only when that setting is absent, as in local tests, a fresh
folder is created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Rows sent to the archive and workbook decoders carry whole files, so Arrow
    # batches into Python are bounded by bytes as well as by rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "grantflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="grantflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()
#: Spark's own batch size for rows sent to Python, and the one for rows that carry texts or files.
_DEFAULT_BATCH, _SMALL_BATCH = "10000", "1000"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python inside tasks (archive and workbook decoding)
    call this. If workers can already import the package (it is installed on
    the cluster), shipping a copy is harmless. Rows for such tasks hold whole
    texts or files, and an executor buffers a batch of them for every task, so
    a session that has Spark's default batch size gets a smaller one.
    """
    import zipfile

    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(batch) == _DEFAULT_BATCH:
        spark.conf.set(batch, _SMALL_BATCH)
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="grantflow-pkg-")
    archive = os.path.join(out_dir, "grantflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
