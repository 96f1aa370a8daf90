"""Change detection between consecutive versions of a dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct, when

from certloom.operators.blocks import with_balanced_blocks, with_bounded_window

SHEET_VERSIONS = ("previous_sheet_id", "sheet_id", "next_sheet_id")


def workbook_versions(fetches: DataFrame) -> DataFrame:
    """Return each fetch with its workbook's `previous_sheet_id` and `next_sheet_id`, by fetched_at and then sheet_id."""

    def get_adjacent_ids(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_sheet_id": lag("sheet_id").over(window),
            "next_sheet_id": lead("sheet_id").over(window),
        }

    workbook_keys = ["workbook_id"]
    order = ["fetched_at", "sheet_id"]
    fetch_blocks = with_balanced_blocks(
        fetches.select(*workbook_keys, *order), workbook_keys, order
    )
    return with_bounded_window(
        fetch_blocks, workbook_keys, order, 1, get_adjacent_ids
    ).select(*workbook_keys, *SHEET_VERSIONS)


def changes_between_versions(
    df: DataFrame,
    *,
    item: Sequence[str],
    versions: tuple[str, str, str],
    order: Sequence[str],
    compared: Sequence[str],
) -> DataFrame:
    """Return the items that were 'added', 'removed' or 'changed' between consecutive versions.

    `versions` names the columns holding a row's previous, current and next version. Within a version,
    each item is deduplicated to its first row by `order`. The result has the item key, both versions,
    `change`, and the `old` and `new` structs, which are null for a missing side.

    Each row is emitted as the new side of its own version and the old side of the next, so a single
    aggregation replaces a deduplication and a full outer self-join.
    """
    previous_col, current_col, next_col = versions

    def build_side(old_col: str, new_col: str, is_new: bool) -> Column:
        return struct(
            col(old_col).alias(previous_col),
            col(new_col).alias(current_col),
            lit(is_new).alias("is_new"),
        )

    state, is_new = col("state"), col("is_new")
    state_pairs = (
        df.select(
            *item,
            struct(*order, *compared).alias("state"),
            inline(
                array(
                    build_side(previous_col, current_col, True),
                    build_side(current_col, next_col, False),
                )
            ),
        )
        .filter(col(previous_col).isNotNull() & col(current_col).isNotNull())
        .groupBy(*item, current_col, previous_col)
        .agg(
            F.min(when(~is_new, state)).alias("old"),
            F.min(when(is_new, state)).alias("new"),
        )
    )
    return filter_changes(state_pairs, compared)


def filter_changes(state_pairs: DataFrame, compared: Sequence[str]) -> DataFrame:
    """Keep rows where `old` or `new` is null or a compared field differs, and add the `change` type."""
    old, new = col("old"), col("new")
    has_changed = lit(False)
    for name in compared:
        has_changed |= ~old[name].eqNullSafe(new[name])
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(has_changed, "changed")
    )
    return state_pairs.withColumn("change", change_type).filter(
        col("change").isNotNull()
    )


def status_change_columns() -> list[Column]:
    """Flatten the old and new status and quarter from `changes_between_versions` into top-level columns."""
    return [
        col(side)[field].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name, field in (
            ("status", "compliance_status"),
            ("quarter", "roadmap_quarter"),
        )
    ]
