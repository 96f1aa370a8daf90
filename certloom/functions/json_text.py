"""Strict, lossless JSON parsing and serialization for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_CORRUPT_RECORD_COLUMN = "fault"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# By default, Spark drops null fields and writes millisecond timestamps in the session time zone.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_object(
    text: Column | str, schema: StructType, *, allow_nan: bool = False
) -> Column:
    """Parse a string expected to hold exactly one JSON object. Pass the result to `get_parsed_value`.

    By default, `from_json` ignores trailing content and reformats numbers read as strings
    (1.50 becomes 1.5). To avoid this, numbers are quoted first and the input is wrapped in an
    envelope whose final sentinel field is reached only if nothing follows the object.
    """
    number_pattern = f"{_NUMBER_PATTERN}|NaN" if allow_nan else _NUMBER_PATTERN
    next_number_pattern = (
        rf'\G((?:[^"0-9N-]++|{_STRING_PATTERN})*+)({number_pattern})(?=\s*+[,\]}}])'
    )
    envelope = concat(
        lit('{"objects":['),
        regexp_replace(text, next_number_pattern, '$1"$2"'),
        lit('],"closed":true}'),
    )
    envelope_schema = (
        StructType().add("objects", ArrayType(schema)).add("closed", BooleanType())
    )
    return from_json(
        envelope,
        envelope_schema.add(_CORRUPT_RECORD_COLUMN, StringType()),
        _READ_OPTIONS,
    )


def get_parsed_value(parsed: Column) -> Column:
    """Unwrap a `parse_object` result. Return null unless the input was a single object matching the schema."""
    is_valid = (
        parsed["closed"]
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & (size(parsed["objects"]) == 1)
    )
    return when(is_valid, get(parsed["objects"], 0))


def is_object(text: Column | str, *, allow_nan: bool = False) -> Column:
    """Check whether the string is a single well-formed JSON object, regardless of schema."""
    parsed = parse_object(
        text, StructType().add("any", StringType()), allow_nan=allow_nan
    )
    return get_parsed_value(parsed).isNotNull()


def to_json_string(value: Column | str) -> Column:
    """Serialize a struct, map or array to JSON, keeping null fields and writing microsecond UTC timestamps."""
    return to_json(value, WRITE_OPTIONS)
