"""Represent any number of wide sheets, each with its own layout, as one pair of DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    transform,
)

from certloom.operators.joins import is_broadcastable
from certloom.operators.tuning import pushdown_filter
from certloom.sinks.scratch import checkpoint

# The leading columns of a wide sheet. All columns to their right are certifications.
LEADING_HEADINGS = (
    "In production?",
    "Product",
    "Feature",
    "Product_Area",
    "Infrastructure",
)
FIRST_CERTIFICATION = len(LEADING_HEADINGS)

# Maps each product-line field to its sheet heading.
LINE_HEADINGS = dict(
    zip(("product", "feature", "product_area", "infrastructure"), LEADING_HEADINGS[1:])
)

TITLE_ROWS = 3


@dataclass(frozen=True)
class SheetOptions:
    """Options for reading wide sheets.

    title_rows: number of rows above the header.
    aliases: alternative spellings of headings, such as {"Product Area": "Product_Area"}.
    fill_within_product: do not forward-fill merged cells across product boundaries.
    strip_unknown: also strip headings that are missing from the mapping.
    certifications: convert only the columns with these stripped headings.
    """

    title_rows: int = TITLE_ROWS
    aliases: Mapping[str, str] = field(default_factory=dict)
    fill_within_product: bool = False
    strip_unknown: bool = False
    certifications: tuple[str, ...] | None = None

    @classmethod
    def parse(
        cls, aliases: Sequence[str] = (), certifications: Sequence[str] = (), **kwargs
    ) -> "SheetOptions":
        """From a job's options, which spell an alias as 'Product Area=Product_Area'. No certifications means all."""
        if malformed := [alias for alias in aliases if "=" not in alias]:
            raise ValueError(
                f"An alias is written as heading=meaning, unlike {malformed}"
            )
        alias_map = dict(alias.rsplit("=", 1) for alias in aliases)
        return cls(
            aliases=alias_map, certifications=tuple(certifications) or None, **kwargs
        )


DEFAULT_OPTIONS = SheetOptions()


@dataclass(frozen=True)
class Sheets:
    """A collection of sheets, split into header rows and data rows.

    key: the columns that identify a sheet.
    headers: one row per sheet that has a header, with that row's cells in `header`.
    data: the rows (row_idx, cells) below the header position. Sheets without a header yield no records.
    """

    key: list[str]
    headers: DataFrame
    data: DataFrame
    options: SheetOptions

    @classmethod
    def from_rows(
        cls, rows: DataFrame, options: SheetOptions = DEFAULT_OPTIONS
    ) -> "Sheets":
        """Build from (row_idx, cells) rows, using all remaining columns as the sheet key."""
        sheet_keys = [name for name in rows.columns if name not in ("row_idx", "cells")]
        header = col("cells")
        if options.aliases:
            alias_map = create_map(
                *(lit(text) for pair in options.aliases.items() for text in pair)
            )
            header = transform(header, lambda cell: coalesce(alias_map[cell], cell))
        headers = rows.filter(col("row_idx") == options.title_rows).select(
            *sheet_keys, header.alias("header")
        )
        return cls(
            sheet_keys,
            headers,
            rows.filter(col("row_idx") > options.title_rows),
            options,
        )

    def with_headers_read(self) -> "Sheets":
        """Checkpoint the headers. They are scattered across the table, so each read would otherwise be a full scan."""
        return replace(self, headers=checkpoint(self.headers))

    def only(self, selected: DataFrame) -> "Sheets":
        """Filter so that only the `selected` sheets yield records.

        Other sheets' headers are dropped, and files with no selected sheet are skipped. Data rows are also
        semi-joined, but only if the selection can be broadcast, so a very large sheet cannot skew a join on its id.
        """
        selected = selected.select(*self.key)
        scan_filter = pushdown_filter(selected, self.key[0])
        headers = self.headers.filter(scan_filter)
        data = self.data.filter(scan_filter)
        data = (
            data.join(broadcast(selected), self.key, "left_semi")
            if is_broadcastable(selected)
            else data
        )
        return replace(
            self, headers=headers.join(selected, self.key, "left_semi"), data=data
        )

    def line_columns_only(self) -> "Sheets":
        """Prune the cells after the last product-line column, for queries that read no certifications.

        Spark prunes columns but not array elements, and these cells account for most of a row's size.
        """
        sheets = self.with_headers_read()
        last_position = greatest(
            *(array_position("header", heading) for heading in LINE_HEADINGS.values())
        )
        (width,) = sheets.headers.agg(
            greatest(F.max(last_position), lit(FIRST_CERTIFICATION))
        ).first()
        return replace(
            sheets, data=self.data.withColumn("cells", F.slice("cells", 1, width))
        )
