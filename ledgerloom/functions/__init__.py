"""Column expressions shared by every job: text clean-up and strict parsing of text values."""

from ledgerloom.functions.parse import (
    DATE_FORMATS,
    is_plain_decimal,
    matched_date_format,
    parse_amount,
    parse_date,
    parse_plain_decimal,
    parse_whole_number,
)
from ledgerloom.functions.text import blank_to_null, capitalize_first, lower_text, title_words, trim_ws

__all__ = [
    "DATE_FORMATS",
    "blank_to_null",
    "capitalize_first",
    "is_plain_decimal",
    "lower_text",
    "matched_date_format",
    "parse_amount",
    "parse_date",
    "parse_plain_decimal",
    "parse_whole_number",
    "title_words",
    "trim_ws",
]
