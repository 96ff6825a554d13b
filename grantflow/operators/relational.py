"""Generic relational operators used by the reports and jobs.

Each is a small DataFrame -> DataFrame (or Column) function over Spark's
built-in expressions, so it stays inside generated code and composes with
Catalyst's pruning and pushdown.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantflow.sources.extracts import money_sum


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named by their path; arrays stay whole.

    A NULL struct gives NULL in each of its flattened columns.
    """
    cols: list[Column] = []

    def walk(prefix: list[str], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType)
        else:
            cols.append(F.col(".".join(_quoted(p) for p in prefix)).alias(sep.join(prefix)))

    for field in df.schema.fields:
        walk([field.name], field.dataType)
    return df.select(*cols)


def flatten_positions(df: DataFrame, column: str, n: int = 2, sep: str = ".") -> DataFrame:
    """Fields of the first ``n`` elements of an array of structs become ``column.field.i`` columns."""
    element = df.schema[column].dataType.elementType
    extra = [F.get(F.col(column), i).getField(f.name).alias(f"{column}{sep}{f.name}{sep}{i}")
             for i in range(n) for f in element.fields]
    return df.select("*", *extra)


def unnest_first_or_all(df: DataFrame, column: str, prefix: str, mode: str = "first") -> DataFrame:
    """Unnest an array of structs into prefixed columns: its first element, or one row per element.

    ``mode="first"`` keeps one row per input row (an empty or NULL list gives
    NULLs); ``mode="all"`` gives one row per element with ``<prefix>pos``.
    """
    element = df.schema[column].dataType.elementType
    if mode == "first":
        return df.select("*", *[F.get(F.col(column), 0).getField(f.name).alias(prefix + f.name)
                                for f in element.fields])
    if mode != "all":
        raise ValueError(f"unknown mode {mode!r}")
    exploded = df.select("*", F.posexplode_outer(column).alias(prefix + "pos", "_el"))
    return exploded.select(*[c for c in exploded.columns if c != "_el"],
                           *[F.col("_el").getField(f.name).alias(prefix + f.name) for f in element.fields])


def filter_countries(orgs: DataFrame, codes: Sequence[str] | DataFrame, column: str = "country") -> DataFrame:
    """Rows whose country is one of ``codes`` (exact, case-sensitive); repeated codes do not repeat rows.

    A list becomes a literal IN filter that reaches the scan; a DataFrame of
    codes is applied as a left semi-join.
    """
    if isinstance(codes, DataFrame):
        keys = codes.select(F.col(codes.columns[0]).alias("_code"))
        return orgs.join(keys, orgs[column] == keys["_code"], "left_semi")
    return orgs.where(F.col(column).isin(list(dict.fromkeys(codes))))


def filter_calendar_year(calls: DataFrame, year: int) -> DataFrame:
    """Calls whose call year is ``year`` or whose first deadline falls in it."""
    return calls.where((F.col("callYear") == year) | (F.year("closeDate") == year))


def tag_programme(df: DataFrame, name: str) -> DataFrame:
    """Adds the constant ``frameworkProgramme`` column to one programme's rows."""
    return df.withColumn("frameworkProgramme", F.lit(name))


def project_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, rename and order columns: ``{source: output}`` in output order."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(_quoted(src)).alias(out) for src, out in items])


def anti_join_ids(current: DataFrame, previous: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key is absent from ``previous``; a NULL key matches a NULL key."""
    prev = previous.select(F.col(key).alias("_prev_key"))
    return current.join(prev, current[key].eqNullSafe(prev["_prev_key"]), "left_anti")


def union_programmes(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns absent from a frame are NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def in_source_order(df: DataFrame, order: Sequence[str] = ("prog_rank", "src_row")) -> DataFrame:
    """Rows sorted into source order; meant for the final write, not between steps."""
    return df.orderBy(*order)


def calendar_order(calendar: DataFrame) -> DataFrame:
    """Calendar rows top to bottom: parent cluster, then call ID, both descending, NULLs first."""
    return calendar.orderBy(F.desc_nulls_first("clusterName2"), F.desc_nulls_first("callId"))


def distinct_labels(c: Column | str, sep: str = ", ") -> Column:
    """Aggregate: distinct non-NULL values sorted and joined with ``sep``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_join(F.array_sort(F.collect_set(c)), sep)


def funded_count(c: Column | str) -> Column:
    """Aggregate: rows with an amount above zero (rows, not distinct projects)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.count_if(c > 0)


def positive_total(c: Column | str) -> Column:
    """Aggregate: sum of positive amounts only, 0 when there is none."""
    c = F.col(c) if isinstance(c, str) else c
    return money_sum(F.when(c > 0, c))


def funding_stats(df: DataFrame, keys: Sequence[str], project: str = "projectID",
                  amount: str = "ecContribution") -> DataFrame:
    """Distinct projects, funded rows and total funding per key; rows with a NULL key are dropped."""
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(F.count_distinct(project).alias("n_projects"),
                                   funded_count(amount).alias("n_funded"),
                                   money_sum(amount).alias("funding"))
