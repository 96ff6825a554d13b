"""Stored curated tables, partitioned by programme.

The curated organisation and project tables are written once and reused by
later runs until a programme's extract changes; then only that programme's
partitions are replaced, also by none if it has no rows left, and the others
are left as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.sources.extracts import money_sum
from grantflow.sources.store import path_exists, replace_partition


def _write(df: DataFrame, path: str, programmes: Sequence[str] | None, cluster: Sequence[str] = ()) -> None:
    if programmes is not None:
        for programme in programmes:
            own = df.where(F.col("frameworkProgramme") == programme)
            if cluster:
                own = own.repartitionByRange(*cluster).sortWithinPartitions(*cluster)
            replace_partition(own, path, "frameworkProgramme", programme)
        return
    if cluster:
        # Files and row groups hold narrow ranges of the cluster columns, so Parquet statistics
        # let selective filters (a country selection) skip most of the data. The trailing key
        # columns split a dominant value (a large country) over several writer tasks.
        keys = ["frameworkProgramme", *cluster]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("frameworkProgramme").parquet(path))


# Organisation rows are read mostly by country selection, projects by project ID.
_ORG_CLUSTER = ("country", "projectID", "src_row")
_PROJECT_CLUSTER = ("projectID", "src_row")


def curated_tables(spark: SparkSession, orgs: DataFrame, projects: DataFrame, store: str,
                   rebuild: bool = False, reloaded: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(organisations, projects) as stored under ``store``, refreshed when needed.

    Missing tables or ``rebuild`` write everything; otherwise only the
    ``reloaded`` programmes' partitions are replaced; with nothing reloaded
    the stored tables are read back unchanged.
    """
    org_path, project_path = f"{store}/organisations", f"{store}/projects"
    missing = not (path_exists(spark, org_path) and path_exists(spark, project_path))
    if missing or rebuild:
        _write(orgs, org_path, None, _ORG_CLUSTER)
        _write(projects, project_path, None, _PROJECT_CLUSTER)
    elif reloaded:
        _write(orgs, org_path, reloaded, _ORG_CLUSTER)
        _write(projects, project_path, reloaded, _PROJECT_CLUSTER)
    # The declared schemas also read tables without any rows.
    return spark.read.schema(orgs.schema).parquet(org_path), spark.read.schema(projects.schema).parquet(project_path)


def curated_totals(orgs: DataFrame, projects: DataFrame) -> DataFrame:
    """Per programme: stored organisation rows, project rows and contribution total."""
    o = orgs.groupBy("frameworkProgramme").agg(F.count(F.lit(1)).alias("org_rows"),
                                               money_sum("ecContribution").alias("ec_total"))
    p = projects.groupBy(F.col("frameworkProgramme").alias("_pf")).agg(F.count(F.lit(1)).alias("project_rows"))
    joined = o.join(p, o["frameworkProgramme"] == p["_pf"], "full")
    return joined.select(F.coalesce("frameworkProgramme", "_pf").alias("frameworkProgramme"),
                         F.coalesce("org_rows", F.lit(0)).cast("bigint").alias("org_rows"),
                         F.coalesce("project_rows", F.lit(0)).cast("bigint").alias("project_rows"),
                         F.coalesce("ec_total", F.lit(0).cast("decimal(30,2)")).alias("ec_total"))
