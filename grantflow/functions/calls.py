"""Expressions that decode call identifiers and topic divisions.

A call identifier looks like ``HORIZON-CL5-2023-D2-01``: the cluster code comes
before the year, the year is the first run of four digits, and the destination
code follows the year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def cluster_code(call_id: Column | str) -> Column:
    """Text before the first hyphen followed by four digits; all of it if none."""
    return F.split(_c(call_id), "-[0-9]{4}", 2).getItem(0)


def call_year(call_id: Column | str) -> Column:
    """First run of four consecutive ASCII digits as an integer, else NULL."""
    return F.regexp_extract(_c(call_id), "[0-9]{4}", 0).try_cast("int")


def destination_code(call_id: Column | str, code: Column | str | None = None) -> Column:
    """The identifier from 1-based position length(clusterCode) + 7 on (may be empty)."""
    call_id = _c(call_id)
    code = cluster_code(call_id) if code is None else _c(code)
    return F.substring(call_id, F.length(code) + F.lit(7), F.lit(2**31 - 1))


def pick_destination(abbrevs: Column | str, descs: Column | str) -> Column:
    """Destination name from the first two divisions.

    Division 0's description wins when its abbreviation is strictly longer than
    division 1's (a NULL abbreviation counts as length 0); otherwise division
    1's. A lone division gives its own description; none gives NULL.
    """
    abbrevs, descs = _c(abbrevs), _c(descs)
    n = F.coalesce(F.size(descs), F.lit(0))
    len0 = F.coalesce(F.length(F.get(abbrevs, 0)), F.lit(0))
    len1 = F.coalesce(F.length(F.get(abbrevs, 1)), F.lit(0))
    return (F.when(n >= 2, F.when(len0 > len1, F.get(descs, 0)).otherwise(F.get(descs, 1)))
            .when(n == 1, F.get(descs, 0)))


def matches_pillar(first_abbrev: Column | str, pattern: str) -> Column:
    """Unanchored, case-sensitive regex match; a missing division is false."""
    return F.coalesce(_c(first_abbrev).rlike(pattern), F.lit(False))
