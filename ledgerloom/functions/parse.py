"""Strict parsing of text values that arrive dirty.

Sources keep dates, quantities and amounts as text so that bad values survive landing.
These expressions decide, per value, whether it is well formed and what it means. A regular
expression gates each parse so that partial matches (``'2031-03-04 junk'``) and lenient casts
never slip through; the typed parse then rejects impossible values such as 31/02/2025.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import trim_ws

# Accepted order-date spellings, in precedence order: (Spark datetime pattern, shape of the text).
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
)

# Digits with an optional leading minus and an optional fraction: no separators, no exponent.
SIGNED_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Digits with an optional fraction, no sign.
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# Signed decimal with at most two decimals: what fits decimal(14,2) without rounding.
MONEY_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def _date_one(t: Column, fmt: str, shape: str) -> Column:
    return F.when(t.rlike(shape), F.try_to_date(t, fmt))


def parse_date(c: Column, formats: tuple[tuple[str, str], ...] = DATE_FORMATS) -> Column:
    """Date from trimmed text in the first listed format that reads it as a real date, else null."""
    t = trim_ws(c)
    return F.coalesce(*[_date_one(t, fmt, shape) for fmt, shape in formats])


def matched_date_format(c: Column, formats: tuple[tuple[str, str], ...] = DATE_FORMATS) -> Column:
    """Name of the first format that reads the trimmed text as a real date, else null."""
    t = trim_ws(c)
    return F.coalesce(*[F.when(_date_one(t, fmt, shape).isNotNull(), F.lit(fmt)) for fmt, shape in formats])


def is_plain_decimal(c: Column, signed: bool = True) -> Column:
    """True when the trimmed text is a plain decimal number; null stays null."""
    return trim_ws(c).rlike(SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL)


def parse_plain_decimal(c: Column, dtype: str = "decimal(14,2)", signed: bool = True) -> Column:
    """Typed value of a trimmed plain decimal number, null for anything else."""
    t = trim_ws(c)
    return F.when(t.rlike(SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL), t.try_cast(dtype))


def parse_amount(c: Column) -> Column:
    """Money amount as decimal(14,2): trimmed plain decimal with optional minus, else null."""
    return parse_plain_decimal(c, "decimal(14,2)", signed=True)


def parse_whole_number(c: Column, signed: bool = False) -> Column:
    """Integer from a trimmed plain decimal equal to a whole number (``'2.0'`` is 2), else null.

    Unsigned by default, as order quantities are written; ``signed`` also accepts a leading minus.
    """
    t = trim_ws(c)
    d = F.when(t.rlike(SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL), t.try_cast("decimal(38,10)"))
    return F.when(d == F.floor(d), d.try_cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, two times without a zone; clock changes don't count."""

    def of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    return F.datediff(end, start).cast("bigint") * 86_400 + of_day(end) - of_day(start)


def run_time(run_ts: datetime) -> Column:
    """A run's time as written, whatever the time zones of the session and the machine."""
    return F.lit(run_ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
