"""Log message templates and expressions for extracting metrics from log messages."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, nullif, regexp_extract, when

from certloom.functions.text import to_column, default_if_blank, strip

# Messages logged by the jobs. Metrics are extracted only when the entire message matches.
RECORDS_GENERATED_TEMPLATE = "✅ Generated %s compliance records"
EVENTS_SENT_TEMPLATE = "✅ Sent %s/%s events to collector"
TRANSMISSION_STARTED_MESSAGE = "Starting data transmission to collector"
TRANSMISSION_COMPLETE_TEMPLATE = "Data transmission complete: %s sent, %s failed"
FAILURE_MARK = "❌"


def format_generated_message(record_count: Column | str) -> Column:
    """Format the message logged after a job converts a sheet."""
    return format_string(RECORDS_GENERATED_TEMPLATE, record_count)


def extract_records_generated(message: Column | str) -> Column:
    """Extract the generated record count, or null if the message does not match."""
    return _extract_count(message, RECORDS_GENERATED_TEMPLATE, 1)


def extract_events_sent(message: Column | str) -> Column:
    """Extract the sent event count, or null if the message does not match."""
    return _extract_count(message, EVENTS_SENT_TEMPLATE, 1)


def extract_events_total(message: Column | str) -> Column:
    """Extract the total number of events to send, or null if the message does not match."""
    return _extract_count(message, EVENTS_SENT_TEMPLATE, 2)


def is_error_level(level: Column | str) -> Column:
    """Check whether the log level is 'error', ignoring ASCII case."""
    return to_column(level).rlike(r"(?i)\Aerror\z")


def extract_error_type(message: Column | str) -> Column:
    """Extract the error type: the message text before the first colon or newline."""
    return default_if_blank(
        strip(regexp_extract(message, rf"\A{FAILURE_MARK}?([^:\n]*)", 1)), "(none)"
    )


def _extract_count(message: Column | str, template: str, group_index: int) -> Column:
    pattern = r"\A" + template.replace("%s", "([0-9]{1,12})") + r"\z"
    has_prefix = to_column(message).startswith(template.partition("%s")[0])
    return when(
        has_prefix, nullif(regexp_extract(message, pattern, group_index), lit(""))
    ).cast("long")
