"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from certloom.functions.numbers import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# File name prefix for CSV snapshots. Timestamped snapshots append _yyyyMMdd_HHmmss.
SNAPSHOT_FILE_PREFIX = "Product_Compliance_Infra_Data"


def to_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, and None means the current time."""
    dt = dt or datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a timestamp literal from a datetime normalized with `to_utc`."""
    return lit(to_utc(dt))


def period_number(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and `ts`."""
    return floor_div(unix_seconds(ts), period_seconds)


def minute_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its minute."""
    return timestamp_seconds(period_number(ts, MINUTE) * MINUTE)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def format_iso_timestamp(ts: Column | str, offset: str = "+00:00") -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, e.g. 2026-03-01T06:00:07.250000+00:00."""
    micros = pmod(unix_micros(ts), lit(MICROS_PER_SECOND)).cast("string")
    date_time = replace(_format_utc_timestamp(ts), lit(" "), lit("T"))
    return concat(date_time, lit("."), lpad(micros, 6, "0"), lit(offset))


def snapshot_name(ts: Column | str) -> Column:
    """Build the file name for a CSV snapshot taken at `ts`, truncating fractional seconds."""
    timestamp_str = translate(_format_utc_timestamp(ts), " -:", "_")
    return concat(lit(f"{SNAPSHOT_FILE_PREFIX}_"), timestamp_str, lit(".csv"))


def parse_snapshot_timestamp(file_name: Column | str) -> Column:
    """The time in a snapshot's file name; null for other names and impossible dates."""
    timestamp_str = regexp_extract(
        file_name,
        rf"\A{SNAPSHOT_FILE_PREFIX}_(?!0000)([0-9]{{8}}_[0-9]{{6}})\.csv\z",
        1,
    )
    return when(
        timestamp_str != "",
        try_to_timestamp(concat(timestamp_str, lit("Z")), lit("yyyyMMdd_HHmmssX")),
    )


def _format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. 2026-03-01 06:00:07."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")
