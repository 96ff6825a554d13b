"""Date and time expressions.

All conversions are independent of the session time zone where the meaning is
a UTC calendar date (feed epoch values), and produce UTC instants where the
source carries an offset (RSS publication times).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value (NULL stays NULL)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def stage_deadline(deadlines: Column | str, index: int) -> Column:
    """UTC date of deadline ``index`` (0 = first stage, 1 = second stage)."""
    deadlines = F.col(deadlines) if isinstance(deadlines, str) else deadlines
    return epoch_ms_to_date(F.get(deadlines, index))


def parse_feed_time(text: Column | str) -> Column:
    """RFC 822 time such as ``Tue, 14 May 2024 09:30:00 +0200`` to a UTC instant.

    The weekday is dropped without being checked; the numeric offset is applied.
    Unparsable text gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(F.trim(text), r"^[A-Za-z]+,\s*", "")
    return F.try_to_timestamp(stripped, F.lit("d MMM yyyy HH:mm:ss Z"))


def month_label(d: Column | str) -> Column:
    """Three-letter English month, hyphen, four-digit year, e.g. ``Dec-2023``."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "MMM-yyyy")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def parse_stamp(text: Column | str) -> Column:
    """Stored load stamp ``yyyy-MM-dd HH:mm:ss +hhmm`` to a UTC instant; bad text gives NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.trim(text), F.lit("yyyy-MM-dd HH:mm:ss Z"))


_DATE_STYLES = {"iso": "yyyy-MM-dd", "compact": "yyyyMMdd", "month": "MMM-yyyy", "stamp": "yyyy-MM-dd HH:mm:ss Z"}


def format_date(d: Column | str, style: str = "iso") -> Column:
    """A date or instant as text: ``iso`` (2024-05-14), ``compact`` (20240514), ``month`` (May-2024)
    or ``stamp`` (2024-05-14 09:30:00 +0000, in the session time zone with its offset)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, _DATE_STYLES[style])


def parse_date(text: Column | str, style: str = "iso") -> Column:
    """Text in one of the ``format_date`` styles back to a date; bad text gives NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(text, _DATE_STYLES[style])


def bar_duration(open_date: Column | str, close_date: Column | str) -> Column:
    """Days from opening to the first deadline (NULL if either is NULL)."""
    open_date = F.col(open_date) if isinstance(open_date, str) else open_date
    close_date = F.col(close_date) if isinstance(close_date, str) else close_date
    return F.datediff(close_date, open_date).cast("int")


def bar_midpoint(open_date: Column | str, close_date: Column | str) -> Column:
    """Midpoint of a calendar bar: opening midnight plus half the duration (may be noon)."""
    open_date = F.col(open_date) if isinstance(open_date, str) else open_date
    days = bar_duration(open_date, close_date)
    return F.timestamp_add("HOUR", days * F.lit(12), open_date.cast("timestamp_ntz"))
