"""The data folders that tests read, as paths and as DuckDB views, and the session they run in.

The folder holding the sf0.001, sf0.01 and sf0.1 data folders (and the small
``odd`` folder with NULLs, repeated rows and repeated keys) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from grantflow.session import build_session

LANDED_TABLES = ["call_feed_pages", "topic_snapshots", "projects", "participations", "extract_archives",
                 "dataset_feeds", "load_ledger", "country_codes"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDED_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def local_session() -> SparkSession:
    session = build_session("local[8]", app_name="grantflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="grantflow-test-ckpt-"))
    return session
