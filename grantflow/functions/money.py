"""Money and identifier cleaning.

Extract money cells arrive as text: plain numbers mostly, but also blanks,
``NaN``, comma decimals and thousands separators. Amounts are kept as
``decimal(20,2)`` so that sums are exact and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"

# An optional sign, digits, and an optional decimal point with a fraction.
_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"

# A whole number, optionally written with a point and zeros (``999.0``).
_WHOLE = r"^[+-]?[0-9]+(\.0*)?\z"


def clean_money(text: Column | str) -> Column:
    """Lenient amount parse: the value rounded half away from zero to cents.

    Spaces around the text are ignored. NULL, empty text, ``NaN``, comma
    decimals (``12,5``), thousands separators (``1,234.50``) and anything else
    that is not a plain decimal number give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text.cast("string"))
    return F.when(trimmed.rlike(_AMOUNT), trimmed.try_cast(MONEY_TYPE))


def money_fails(text: Column | str) -> Column:
    """True when a present, non-blank money cell cannot be read as an amount."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text.cast("string"))
    return text.isNotNull() & (trimmed != "") & clean_money(text).isNull()


def whole_number(text: Column | str, to: str = "bigint") -> Column:
    """Text holding a whole number (``999`` or ``999.0``) as an integer, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text.cast("string"))
    return F.when(trimmed.rlike(_WHOLE), F.regexp_replace(trimmed, r"\.0*$", "").try_cast(to))


def flag(text: Column | str) -> Column:
    """``true``/``1`` to true, ``false``/``0`` to false, anything else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    t = text.cast("string")
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def participant_code(org_id: Column | str) -> Column:
    """Organisation ID (PIC); a missing ID becomes -1 so that such rows pool."""
    org_id = F.col(org_id) if isinstance(org_id, str) else org_id
    return F.coalesce(org_id.cast("bigint"), F.lit(-1).cast("bigint"))
