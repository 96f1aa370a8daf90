"""Conversions between free-text spreadsheet cells and a record's status, roadmap quarter and notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    regexp_extract,
    replace,
    when,
)

from certloom.functions.text import to_column, is_blank, null_to_empty, strip
from certloom.model import COMPLIANT, NOT_APPLICABLE, NOT_COMPLIANT, ON_ROADMAP

TICK = "✓"

# Cell values that map directly to a status. Matching is case-sensitive.
STATUS_LABELS = {
    COMPLIANT: ("Compliant", TICK, "Yes"),
    NOT_APPLICABLE: ("Not Applicable",),
    NOT_COMPLIANT: ("Not Compliant", "Non-Compliant"),
}
ALL_LABELS = tuple(label for labels in STATUS_LABELS.values() for label in labels)

# Matches a fiscal quarter anywhere in a cell. The year may use any Unicode decimal digits.
QUARTER_SEARCH_PATTERN = r"Q[1-4]FY\p{Nd}{2}"

# Default note per status. The target quarter is appended to the roadmap note.
DEFAULT_NOTES = {
    ON_ROADMAP: "Target completion: ",
    NOT_APPLICABLE: "Not applicable for this product/infrastructure",
    NOT_COMPLIANT: "Remediation in progress",
}


def classify_cells(cells_df: DataFrame, cell: str = "cell_text") -> DataFrame:
    """Add compliance_status, roadmap_quarter and notes columns parsed from the `cell` column.

    Blank cells are Not Applicable, and known labels map to their status. A cell containing a quarter
    is On Roadmap, with the remaining text as notes. Anything else is Not Compliant, with its text
    as notes. Most cells match a label exactly and skip the trimming and regex search.
    """
    quarter_match = when(
        col(cell).contains("FY"), regexp_extract(cell, QUARTER_SEARCH_PATTERN, 0)
    )
    stripped = when(col(cell).isin(*ALL_LABELS), col(cell)).otherwise(strip(cell))
    parsed_df = cells_df.withColumns(
        {
            "_text": null_to_empty(stripped),
            "roadmap_quarter": null_to_empty(quarter_match),
        }
    )

    text = col("_text")
    quarter = col("roadmap_quarter")
    label_status = coalesce(
        *(when(text.isin(*labels), status) for status, labels in STATUS_LABELS.items())
    )
    inferred_status = (
        when(is_blank(cell), NOT_APPLICABLE)
        .when(quarter != "", ON_ROADMAP)
        .otherwise(NOT_COMPLIANT)
    )
    notes = (
        when(quarter != "", strip(replace(text, quarter)))
        .when(label_status.isNull(), text)
        .otherwise("")
    )
    output_columns = {
        "compliance_status": coalesce(label_status, inferred_status),
        "notes": notes,
    }
    return parsed_df.withColumns(output_columns).drop("_text")


def is_on_roadmap(cell: Column) -> Column:
    """Check whether `classify_cells` would classify the cell as On Roadmap."""
    return cell.contains("FY") & cell.rlike(QUARTER_SEARCH_PATTERN)


def format_status_cell(status: Column | str, quarter: Column | str) -> Column:
    """The text that a sheet shows for a status. Unreadable statuses show as Not Compliant."""
    status = to_column(status)
    return (
        when(status == COMPLIANT, TICK)
        .when(status == ON_ROADMAP, null_to_empty(quarter))
        .when(status == NOT_APPLICABLE, NOT_APPLICABLE)
        .otherwise(NOT_COMPLIANT)
    )


def get_default_note(status: Column | str, quarter: Column | str) -> Column:
    """Return the default note for a status, or an empty string if it has none."""
    status = to_column(status)
    note = coalesce(
        *(
            when(status == known_status, text)
            for known_status, text in DEFAULT_NOTES.items()
        )
    )
    return concat_ws("", note, when(status == ON_ROADMAP, to_column(quarter)))


def has_status(*statuses: str) -> Column:
    """Check whether compliance_status exactly matches one of `statuses`."""
    return col("compliance_status").isin(*statuses)


def count_status(*statuses: str) -> Column:
    """Return an aggregate that counts records with any of the given statuses."""
    return count_if(has_status(*statuses))
