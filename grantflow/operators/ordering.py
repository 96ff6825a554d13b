"""Order-aware operators: first row per key, first-seen distinct lists, ranks.

Reports depend on source order ("the organisation's first row"), so tables
carry an explicit, orderable source-order column instead of relying on the
physical order of rows. These operators read that column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantflow.session import checkpoint_root


def _cols(xs: Sequence[Column | str]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The whole first row per key in ``order``; NULL keys form one group.

    Planned as ``row_number() == 1``: Spark inserts a map-side group limit
    before the shuffle, so a hot key sends at most one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (df.withColumn("_first_rn", F.row_number().over(w))
            .where(F.col("_first_rn") == 1).drop("_first_rn"))


def ordered_distinct(df: DataFrame, keys: Sequence[str], value: str, order: Column | str,
                     out: str) -> DataFrame:
    """Per key, the distinct values of ``value`` in first-seen order, NULL kept.

    Rows are first reduced to one per (key, value) with the earliest position,
    so the list collected per key is bounded by the number of distinct values,
    not by the number of rows.
    """
    order = F.col(order) if isinstance(order, str) else order
    firsts = df.groupBy(*keys, value).agg(F.min(order).alias("_seen"))
    return (firsts.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(F.col("_seen"), F.col(value).alias("v"))))
                 .alias("_pairs"))
            .select(*keys, F.transform("_pairs", lambda p: p["v"]).alias(out)))


def sorted_distinct(c: Column | str) -> Column:
    """Aggregate: distinct non-NULL values sorted ascending, as an array."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_sort(F.collect_set(c))


def positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Zero-based position of each row within its group in ``order``.

    Equivalent to ``row_number() - 1`` over a window partitioned by ``groups``,
    but a group larger than a task does not land in one task: rows are range
    partitioned on (groups, order), numbered inside each range, and shifted by
    the sizes of the earlier ranges of the same group. ``order`` must make rows
    unique within a group for the result to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    group_cols = [F.col(g) for g in groups]
    # Both branches below must see the same range of each row, so the ranged
    # rows are materialised once in the shared checkpoint folder. The number of
    # ranges follows the session's shuffle settings (adaptive execution may
    # coalesce small ranges; neighbouring ranges stay in order).
    ranged = df.repartitionByRange(*group_cols, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range", *groups).orderBy(*order)) - 1)
    sizes = ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.partitionBy(*groups).orderBy("_range")) - F.col("_n"))
    offsets = offsets.select(*[F.col(g).alias(f"_o_{g}") for g in groups], F.col("_range").alias("_o_range"),
                             "_offset")
    cond = F.col("_range") == F.col("_o_range")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = local.join(offsets, cond, "inner")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_local", "_offset", "_o_range", *[f"_o_{g}" for g in groups]))


def top_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                  out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    ``row_number() <= k`` lets Spark cut each group to ``k`` rows per task
    before the shuffle, so even a huge group moves only ``k`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)
