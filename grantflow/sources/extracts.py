"""Programme extracts: organisation (participation) rows and project rows.

The three programmes' extracts are stacked into one table each, tagged with
the programme and a programme rank. Source order, which decides every "first
row" in the reports, is (programme rank, source row). Money text becomes
``decimal(20,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow import dimensions as D
from grantflow.functions.money import MONEY_TYPE, clean_money

ORG_COLUMNS = ["frameworkProgramme", "src_row", "projectID", "projectAcronym", "organisationID", "name",
               "shortName", "country", "activityType", "role", "SME", "order", "ecContribution",
               "netEcContribution", "totalCost"]

PROJECT_COLUMNS = ["frameworkProgramme", "src_row", "projectID", "acronym", "status", "title", "startDate",
                   "endDate", "totalCost", "ecMaxContribution", "ecSignatureDate", "fundingScheme", "subCall"]


def programme_rank(programme: Column | str) -> Column:
    """Rank of a programme in source order (FP7 1, H2020 2, HORIZON 3; others after)."""
    programme = F.col(programme) if isinstance(programme, str) else programme
    expr = F.lit(len(D.PROGRAMMES) + 1)
    for name, rank, _, _ in reversed(D.PROGRAMMES):
        expr = F.when(programme == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def source_order(*cols: str) -> Column:
    """Orderable source position built from rank and row columns."""
    return F.struct(*[F.col(c) for c in cols])


# Row numbers below 2**60 pack with the programme rank into one 64-bit key.
_ROW_BITS = 60


def source_seq(rank: Column | str, row: Column | str) -> Column:
    """Source position (rank, row) packed into one bigint, ordered the same way.

    A single integer key lets first-seen reductions use hash aggregation. Row
    numbers outside [0, 2**60) cannot be packed and fail the job loudly
    instead of being ordered wrongly.
    """
    rank = F.col(rank) if isinstance(rank, str) else rank
    row = F.col(row) if isinstance(row, str) else row
    packable = row.isNull() | ((row >= 0) & (row < F.lit(1 << _ROW_BITS)))
    packed = rank.cast("bigint") * F.lit(1 << _ROW_BITS) + row
    return F.when(packable, packed).otherwise(
        F.raise_error(F.concat(F.lit("source row out of range: "), row.cast("string"))).cast("bigint"))


def combine_programmes(participations: DataFrame) -> DataFrame:
    """Curated organisation rows of all programmes, money cleaned.

    Keeps every row, repeated ones included, and adds ``prog_rank`` so that
    (prog_rank, src_row) is the source order.
    """
    return participations.select(
        F.col("programme").alias("frameworkProgramme"), F.col("src_row").cast("bigint").alias("src_row"),
        F.col("projectID").cast("bigint").alias("projectID"), "projectAcronym",
        F.col("organisationID").cast("bigint").alias("organisationID"),
        "name", "shortName", "country", "activityType", "role",
        F.col("SME").cast("boolean").alias("SME"), F.col("order").cast("int").alias("order"),
        clean_money("ecContribution").alias("ecContribution"),
        clean_money("netEcContribution").alias("netEcContribution"),
        clean_money("totalCost").alias("totalCost"),
        programme_rank("programme").alias("prog_rank"),
    ).withColumn("_seq", source_seq("prog_rank", "src_row"))


def curated_projects(projects: DataFrame) -> DataFrame:
    """Curated project rows of all programmes, keyed by ``projectID``; IDs may repeat."""
    return projects.select(
        F.col("programme").alias("frameworkProgramme"), F.col("src_row").cast("bigint").alias("src_row"),
        F.col("id").cast("bigint").alias("projectID"), "acronym", "status", "title",
        "startDate", "endDate",
        clean_money("totalCost").alias("totalCost"),
        clean_money("ecMaxContribution").alias("ecMaxContribution"),
        "ecSignatureDate", "fundingScheme", "subCall",
        programme_rank("programme").alias("prog_rank"),
    )


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of amounts, 0 when there is none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY_TYPE)).cast("decimal(30,2)")


def money_total(c: Column | str) -> Column:
    """Aggregate: exact sum of amounts; NULL when every amount is NULL (plain SQL sum)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("decimal(30,2)")
