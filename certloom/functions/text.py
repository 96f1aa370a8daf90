"""String helpers for normalizing blanks, whitespace and case in manually entered spreadsheet data."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    translate,
    when,
)

# Unicode whitespace, including the separators U+001C to U+001F. Spark's `trim` removes only U+0020.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
ZERO_WIDTH_SPACE = "\u200b"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not blank."""
    return null_to_empty(text) == ""


def blank_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return when(to_column(text) != "", to_column(text))


def default_if_blank(text: Column | str, default: str) -> Column:
    """Replace a null or empty string with `default`."""
    return coalesce(blank_to_null(text), lit(default))


def ascii_upper(text: Column | str, without: str = "") -> Column:
    """Uppercase ASCII letters and remove the characters in `without`."""
    return translate(text, ascii_lowercase + without, ascii_uppercase)


def ascii_lower(text: Column | str, without: str = "") -> Column:
    """Lowercase ASCII letters and remove the characters in `without`."""
    return translate(text, ascii_uppercase + without, ascii_lowercase)


def string_array(values: Iterable[str]) -> Column:
    """Build an array<string> literal, which may be empty."""
    return lit(list(values)).cast("array<string>")


def index_of(array: Column | str, text: Column | str) -> Column:
    """Return the zero-based index of the first match, or -1 if absent so that `get` returns null."""
    return (array_position(array, text) - 1).cast("int")


def extract_distinct_words(text: Column | str) -> Column:
    """Extract distinct words (runs of Unicode letters) after lowercasing ASCII letters."""
    return array_distinct(
        regexp_extract_all(ascii_lower(null_to_empty(text)), lit(r"\p{L}+"), 0)
    )
