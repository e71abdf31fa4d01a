"""Column expressions that read rating lines, catalog lines and alert text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters ignored around a numeric field: space, tab and carriage return.
NUMBER_PADDING = " \t\r"
# An optionally signed run of ASCII digits; \z anchors at the very end, so a
# trailing line feed does not slip through.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A date written exactly as yyyy-MM-dd: ten characters, parsed strictly.
DATE_PATTERN = "yyyy-MM-dd"
DATE_LENGTH = 10
ALERT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def decode_text(payload: Column) -> Column:
    """Message payload bytes as UTF-8 text; null stays null."""
    return payload.cast("string")


def split_fields(text: Column) -> Column:
    """Split at every comma; quotes have no meaning in a rating line."""
    return F.split(text, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Zero-based field of a split line, null past the end."""
    return F.get(fields, position)


def strict_int(text: Column) -> Column:
    """A 32-bit integer written as digits, ignoring surrounding spaces, tabs and
    carriage returns; anything else (``4.5``, ``1e3``, overflow) is null."""
    trimmed = F.trim(text, F.lit(NUMBER_PADDING))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


def strict_date(text: Column) -> Column:
    """Midnight (session zone, UTC in this library) of an exact ``yyyy-MM-dd``
    calendar date; impossible dates such as 2020-02-30 give null.

    Spark's strict parser takes exactly two digits for month and day and at
    least four for the year, with no sign or padding, so a ten-character text
    that parses is exactly ``yyyy-MM-dd``.
    """
    return F.when(F.length(text) == DATE_LENGTH, F.try_to_timestamp(text, F.lit(DATE_PATTERN)))


def rating_columns(fields: Column) -> list[Column]:
    """The typed rating fields of a split line: rated_at, item_id, user_id, rating.

    Missing fields are null and fields after the fourth are ignored.
    """
    return [
        strict_date(field(fields, 0)).alias("rated_at"),
        strict_int(field(fields, 1)).alias("item_id"),
        field(fields, 2).alias("user_id"),
        strict_int(field(fields, 3)).alias("rating"),
    ]


def date_key(text: Column) -> Column:
    """Message key of a rating line: the text before its first comma, or the
    whole line when it has none."""
    return F.substring_index(text, ",", 1)


def unquote_title(text: Column, doubled_quote: str = '""') -> Column:
    """Strip one pair of surrounding double quotes and unescape inner quotes.

    Catalog titles double an inner quote (``""``); alert titles escape it with
    a backslash (``\\"``). Text that is not wrapped in quotes is returned as is.
    """
    wrapped = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    return F.when(wrapped, F.replace(inner, F.lit(doubled_quote), F.lit('"'))).otherwise(text)
