"""Map certifications to their market: region, category and subcategory."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, struct

from certloom.functions.text import to_column
from certloom.model import DEFAULT_MARKET, MARKET_COLUMNS
from certloom.operators.joins import broadcast_if_small
from certloom.operators.sheets import FIRST_CERTIFICATION
from certloom.sources.workbooks import MAX_COLUMNS

MAX_SHEET_CERTIFICATIONS = MAX_COLUMNS - FIRST_CERTIFICATION


def with_market(
    df: DataFrame,
    certification_col: Column | str,
    mappings: DataFrame,
    prefix: str = "",
) -> DataFrame:
    """Look up `certification_col` in the mapping and add `is_mapped` and the market columns, with defaults if unmapped.

    Market column names are prefixed with `prefix` and overwrite existing columns of the same name.
    """
    lookup_df = mappings.select(
        col("certification").alias("_name"), struct(*MARKET_COLUMNS).alias("_market")
    )
    market_cols = {
        prefix + field: coalesce(col("_market")[field], lit(default))
        for field, default in DEFAULT_MARKET.items()
    }
    return (
        df.join(
            broadcast_if_small(lookup_df),
            to_column(certification_col) == col("_name"),
            "left",
        )
        .withColumns({"is_mapped": col("_name").isNotNull(), **market_cols})
        .drop("_name", "_market")
    )


def filter_mapped_records(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return records whose certification has an exact match in the mapping."""
    return records.join(
        broadcast_if_small(mappings.select("certification")),
        "certification",
        "left_semi",
    )


def collect_mapping_entries(mappings: DataFrame) -> list[Row]:
    """Collect the mapping to the driver in sheet order.

    Intended for outputs that need the full mapping because every row holds a value per certification.
    """
    return sorted(mappings.collect(), key=lambda entry: entry.sort_order)


def certification_names(mappings: DataFrame) -> list[str]:
    """Return the certification names from `collect_mapping_entries`."""
    return [entry.certification for entry in collect_mapping_entries(mappings)]


def sheet_certifications(mappings: DataFrame) -> list[str]:
    """Return `certification_names`, raising ValueError if they do not fit on a sheet after the leading columns."""
    if not mappings.offset(MAX_SHEET_CERTIFICATIONS).isEmpty():
        raise ValueError(
            f"A sheet has room for {MAX_SHEET_CERTIFICATIONS} certifications, and the mapping has more"
        )
    return certification_names(mappings)
