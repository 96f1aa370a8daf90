"""Report certification columns that are missing from the mapping table, for manual classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from certloom.functions.json_text import to_json_string
from certloom.model import MARKET_COLUMNS
from certloom.operators.fill import filter_sheets_with_records
from certloom.operators.headings import get_certification_columns
from certloom.operators.mapping import with_market
from certloom.operators.sheets import Sheets
from certloom.operators.tuning import repartition_by_key
from certloom.sinks.folders import Load, OutputFolder
from certloom.sinks.named_files import id_partition_path, write_named_files
from certloom.sinks.scratch import checkpoint
from certloom.sources.tables import read_sheets, read_table

REVIEW_NOTE = "Please update with correct region/category"


def unknown_certification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each sheet's unmapped certification columns and the default market assigned to them."""
    sheets = read_sheets(spark, data_dir).line_columns_only()
    mappings = read_table(spark, data_dir, "cert_mappings")
    report = checkpoint(
        unknown_certifications(sheets, mappings, filter_sheets_with_records(sheets))
    )
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        write_unknown_report(report, "sheet_id", load)
    return report


def unknown_certifications(
    sheets: Sheets, mappings: DataFrame, sheets_with_records: DataFrame
) -> DataFrame:
    """Return one row per unmapped raw heading for each sheet in `sheets_with_records`.

    `all_unknown` is a sorted, comma-separated list of the sheet's unmapped headings, for logging.
    """
    all_unknown = sort_array(
        collect_list("certification").over(Window.partitionBy(*sheets.key))
    )
    return (
        with_market(get_certification_columns(sheets), "stripped_heading", mappings)
        .filter(~col("is_mapped"))
        .join(sheets_with_records.hint("merge"), sheets.key, "left_semi")
        .select(
            *sheets.key,
            col("heading").alias("certification"),
            *MARKET_COLUMNS,
            lit(REVIEW_NOTE).alias("note")
        )
        .distinct()
        .withColumn("all_unknown", array_join(all_unknown, ", "))
    )


def write_unknown_report(report: DataFrame, key_column: str, load: Load) -> None:
    """Write one JSON object per sheet in the report, mapping each heading to its default values."""
    defaults = struct(
        *(col(name).alias(name.title()) for name in (*MARKET_COLUMNS, "note"))
    )
    entries = map_from_entries(
        sort_array(collect_list(struct("certification", defaults)))
    )
    files = repartition_by_key(
        report.groupBy(key_column).agg(to_json_string(entries).alias("text")),
        key_column,
    )
    path = id_partition_path(key_column, lit("unknown_certifications.json"))
    write_named_files(
        files.withColumn("path", path), load.path("unknown_certifications")
    )
