"""Small helpers for stored tables in the shared file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Store ``df`` as the only content of one partition of the table at ``path``.

    Also right for an empty ``df``: a dynamic partition overwrite would leave
    the old rows of a partition for which there are no new ones.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
