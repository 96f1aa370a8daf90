"""Parse and format CSV in string columns.

Spark's CSV source expects all files to share a header. Stored snapshots arrive as whole-file strings,
each with its own header, so these expressions split them into records and fields instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from certloom.functions.text import to_column, null_to_empty

# A quote opens a quoted section only at the start of a field. Quantifiers are possessive, so
# matching runs in linear time and does not grow the stack, regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def has_unclosed_quote(text: Column | str) -> Column:
    """Check for an odd number of double quotes, which suggests a truncated file."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def split_lines(text: Column | str) -> Column:
    """Split CSV text into records and empty lines, dropping the BOM and line endings. Ends with an extra ''."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, keeping the header and dropping empty lines."""
    return array_remove(split_lines(text), "")


def split_fields(record: Column | str) -> Column:
    """Split a record into field values. Most records have no quotes and use a plain comma split."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(to_column(record).contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def format_csv_line(values: Iterable[Column | str]) -> Column:
    """Format values as a CSV record without a line ending. Nulls become empty fields."""
    return concat_ws(",", *(format_csv_field(null_to_empty(value)) for value in values))


def format_csv_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it only if it contains a comma, quote or line break."""
    needs_quotes = (
        value.contains(",")
        | value.contains('"')
        | value.contains("\n")
        | value.contains("\r")
    )
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(value)


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', 1),
        lit('""'),
        lit('"'),
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
