"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from certloom.model import FIELDS_SCHEMA
from certloom.operators.sheets import DEFAULT_OPTIONS, SheetOptions, Sheets
from certloom.sinks.folders import OutputFolder
from certloom.sinks.paths import exists

SCHEMAS = {
    "cert_mappings": "certification string, sort_order int, region string, category string, subcategory string",
    "sheet_fetches": "sheet_id bigint, workbook_id bigint, file_name string, fetched_at timestamp",
    "sheet_rows": "sheet_id bigint, row_idx bigint, cells array<string>",
    "workbook_files": "file_id bigint, file_name string, content binary",
    "grid_responses": "response_id bigint, fetched_at timestamp, http_status int, body string",
    "bucket_objects": "object_id bigint, bucket_name string, object_name string, created_at timestamp, content string",
    "inventory_records": f"inventory_id bigint, snapshot_ts timestamp, row_idx bigint, {FIELDS_SCHEMA}",
    "feed_settings": "inventory_id bigint, event_index string, event_source string, event_sourcetype string",
    "delivery_attempts": (
        "attempt_id bigint, inventory_id bigint, snapshot_ts timestamp, row_idx bigint, "
        "attempted_at timestamp, http_status int"
    ),
    "function_runs": (
        "execution_id bigint, function_name string, ts timestamp, status string, duration_ms double, "
        "retry_of bigint, received_at timestamp"
    ),
    "run_logs": (
        "log_id bigint, execution_id bigint, function_name string, ts timestamp, log_level string, "
        "message string, received_at timestamp"
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, checked: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, falling back to the published table of that name in `data_dir`.

    With `checked`, validate the stored schema against the declared schema first.
    """
    schema = None if checked else SCHEMAS[name]
    path = f"{data_dir}/{name}.parquet"
    if exists(spark, path):
        df = spark.read.load(path, "parquet", schema)
    else:
        df = OutputFolder(spark, data_dir).read(name, schema)
    return require_schema(df, name) if checked else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_sheets(
    spark: SparkSession, data_dir: str, options: SheetOptions = DEFAULT_OPTIONS
) -> Sheets:
    """Read the wide-format sheets from the `sheet_rows` table in `data_dir`."""
    return Sheets.from_rows(read_table(spark, data_dir, "sheet_rows"), options)


def require_schema(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns, or raise ValueError listing all missing columns and type mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise ValueError(
            f"{name} does not have the expected columns: {'; '.join(mismatches)}"
        )
    return df.select(*expected_types)
