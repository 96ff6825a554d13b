"""The load ledger: an append-only record of which extract was loaded when.

Each load appends (dataset, published_at, loaded_at). Readers take, per
dataset, the row with the greatest ``loaded_at``. Rows are never rewritten, so
a job that stops before appending simply loads the same data again next time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantflow.sources.store import path_exists

LEDGER_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def latest_loads(ledger: DataFrame) -> DataFrame:
    """Per dataset: stored publication time, last load time and number of loads.

    Among rows sharing the greatest ``loaded_at``, the greatest
    ``published_at`` wins (NULLs lowest).
    """
    return ledger.groupBy("dataset").agg(
        F.max_by("published_at", F.struct("loaded_at", "published_at")).alias("stored_at"),
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_loads"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger stored at ``path``; a missing ledger reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def record_loads(loads: DataFrame, path: str) -> None:
    """Append (dataset, published_at, loaded_at) rows to the ledger at ``path``."""
    loads.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]).write.mode("append").parquet(path)
