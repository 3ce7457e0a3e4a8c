"""Byte and text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space: space, tab, line feed, carriage return.
JSON_BLANK_PATTERN = r"^[ \t\r\n]*$"


def decode_utf8(payload: Column) -> Column:
    """Payload bytes as UTF-8 text.

    Ill-formed byte sequences become U+FFFD, one per maximal ill-formed subpart; valid text,
    including zero bytes and line breaks, is kept exactly.  Null stays null.
    """
    return F.make_valid_utf8(payload.cast("string"))


def is_blank(text: Column) -> Column:
    """True when the text holds nothing but JSON white space (the empty string included)."""
    return text.rlike(JSON_BLANK_PATTERN)


def byte_length(payload: Column) -> Column:
    return F.coalesce(F.octet_length(payload), F.lit(0)).cast("long")
