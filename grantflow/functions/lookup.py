"""Dimension lookups as expressions, and spreadsheet links.

Cluster tables are fixed and tiny, so they become map literals evaluated inside
whole-stage code. Country names come from the country dimension table, which
is bounded by the set of two-letter codes (at most 26 * 26 rows), so it is
safe to broadcast.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow import dimensions as D


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])


def lookup(mapping: dict[str, str], key: Column | str) -> Column:
    """Value of ``key`` in a fixed mapping; unknown or NULL keys give NULL."""
    key = _c(key)
    return F.when(key.isNotNull(), F.try_element_at(_map_literal(mapping), key))


def cluster_name(code: Column | str) -> Column:
    """Display name of a cluster code, NULL when unknown."""
    return lookup(D.CLUSTER_NAMES, code)


def parent_cluster(code: Column | str) -> Column:
    """Parent cluster display name of a cluster code, NULL when unknown."""
    return lookup(D.CLUSTER_PARENTS, code)


def cluster_colour(name: Column | str) -> Column:
    """Chart colour by cluster display name, ``skyblue`` when unknown."""
    return F.coalesce(lookup(D.CLUSTER_COLOURS, name), F.lit(D.DEFAULT_COLOUR))


def iso_country(code: Column | str) -> Column:
    """Extract country code as an ISO code: exact ``UK`` read as ``GB``, upper-cased."""
    code = _c(code)
    return F.upper(F.when(code == F.lit(D.EXTRACT_UK), F.lit(D.ISO_UK)).otherwise(code))


def country_dimension(countries: DataFrame) -> DataFrame:
    """Country codes with names, one row per code.

    Spark broadcasts the table when its measured size allows it.
    """
    return countries.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("name").alias("name"))


def with_country_name(df: DataFrame, countries: DataFrame, code_col: str = "country",
                      out: str = "countryName") -> DataFrame:
    """Add the display name of ``code_col``; unknown or NULL codes give ``""``."""
    dim = country_dimension(countries).select(F.col("code").alias("_cn_code"),
                                              F.col("name").alias("_cn_name"))
    joined = df.join(dim, iso_country(code_col) == F.col("_cn_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_cn_name"), F.lit(""))).drop("_cn_code", "_cn_name")


def hyperlink(base: str, ident: Column | str, lower: bool = False) -> Column:
    """Spreadsheet formula ``=HYPERLINK("<base><id>", "<id>")``; NULL id gives NULL."""
    ident = _c(ident).cast("string")
    target = F.lower(ident) if lower else ident
    return F.concat(F.lit('=HYPERLINK("' + base), target, F.lit('", "'), ident, F.lit('")'))


def topic_link(topic_id: Column | str) -> Column:
    """Link to a topic page; the URL uses the lower-cased identifier."""
    return hyperlink(D.TOPIC_URL, topic_id, lower=True)


def org_link(pic: Column | str) -> Column:
    """Link to an organisation page by PIC."""
    return hyperlink(D.ORG_URL, pic)


def project_link(project_id: Column | str) -> Column:
    """Link to a project page by project ID."""
    return hyperlink(D.PROJECT_URL, project_id)
