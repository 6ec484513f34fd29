"""String column helpers. Whitespace always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, to_column


def has_text(text: ColumnOrName) -> Column:
    """Return false for null, empty or whitespace-only strings, and true otherwise; never null."""
    return to_column(text).isNotNull() & to_column(text).rlike(r"\P{IsWhite_Space}")


def is_blank(text: ColumnOrName) -> Column:
    return ~has_text(text)


def blank_to_null(text: ColumnOrName) -> Column:
    return F.when(has_text(text), to_column(text))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.when(to_column(text) != "", to_column(text))


def trim_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace; Spark's `trim` only removes U+0020."""
    return F.regexp_extract(text, r"(?s)\A\p{IsWhite_Space}*+(.*\P{IsWhite_Space})?", 1)


def normalize_for_comparison(text: ColumnOrName) -> Column:
    """Lowercase and strip trailing spaces to match a case-insensitive database collation."""
    return F.lower(F.rtrim(text))


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units; characters outside the BMP count as two."""
    return F.length(F.regexp_replace(text, r"[\x{10000}-\x{10FFFF}]", "__"))


def utf8_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
