"""Conversions between fiscal quarter labels, such as Q3FY26, and sequential quarter indices."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, substring, when

from certloom.functions.numbers import floor_div
from certloom.functions.text import to_column

QUARTER_PATTERN = "Q[1-4]FY[0-9][0-9]"


def is_quarter(text: Column | str) -> Column:
    """Check whether the entire string is a quarter label. Return false for null."""
    return coalesce(to_column(text).rlike(rf"\A{QUARTER_PATTERN}\z"), lit(False))


def parse_quarter(text: Column | str) -> Column:
    """Parse a quarter label into a sequential index (year * 4 + quarter), or null if invalid."""
    year = substring(text, 5, 2).try_cast("int")
    quarter = substring(text, 2, 1).try_cast("int")
    return when(is_quarter(text), year * 4 + quarter)


def format_quarter(quarter_index: Column | str) -> Column:
    """Format a quarter index as a label. Inverse of `parse_quarter`."""
    zero_based_index = to_column(quarter_index) - 1
    return format_string(
        "Q%dFY%02d", zero_based_index % 4 + 1, floor_div(zero_based_index, 4)
    )


def parse_quarter_strict(text: str) -> Column:
    """Parse a literal quarter label into its index, raising ValueError if invalid."""
    if not re.fullmatch(QUARTER_PATTERN, text):
        raise ValueError(f"{text!r} is not a quarter such as Q3FY26")
    return parse_quarter(lit(text))
