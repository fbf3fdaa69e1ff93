"""Text clean-up expressions. All are JVM built-ins, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, line breaks, form feeds.
_EDGE_WS = r"^\s+|\s+$"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (``trim`` alone leaves tabs and line breaks)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_to_null(c: Column) -> Column:
    """Null when the text is empty; callers trim first."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def lower_text(c: Column) -> Column:
    """Trim, lower-case (Unicode rules) and turn empty text into null."""
    return blank_to_null(F.lower(trim_ws(c)))


def capitalize_first(c: Column) -> Column:
    """Trim, then first character upper-case and the rest lower-case; empty becomes null.

    ``'  COMPLETED '`` becomes ``'Completed'``.
    """
    t = trim_ws(c)
    return blank_to_null(F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))))


def title_words(c: Column) -> Column:
    """Trim, then every word starts upper-case and continues lower-case; empty becomes null.

    ``'home & kitchen '`` becomes ``'Home & Kitchen'``.
    """
    return blank_to_null(F.initcap(F.lower(trim_ws(c))))
