"""A job's output folder: standard Spark writes, committed atomically by a single marker file.

    <folder>/<table>/load=<name>/...    one load's partition of a table
    <folder>/_published/<name>          commit marker, created last; readers ignore loads without it
    <folder>/_retired/<time>/...        archived output from earlier runs that should no longer be read

A job that fails midway leaves the previous output readable and is safe to rerun. Once a load is
published, superseded and uncommitted loads are removed from the table folders, so no reader sees
duplicate rows. A run deletes only its own loads; loads from earlier runs are archived under
`_retired`. Concurrent writers to the same folder are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from certloom.functions.json_text import WRITE_OPTIONS
from certloom.sinks.paths import list_child_names, create_marker, delete, move
from certloom.sinks.scratch import scratch_path

MAX_LOADS_SETTING = "spark.certloom.maxLoads"
DEFAULT_MAX_LOADS = 32
ENVELOPE_COMPRESSION_SETTING = "spark.certloom.envelopeCompression"
DEFAULT_ENVELOPE_COMPRESSION = "gzip"
# Compressed files are not splittable, so cap their size regardless of feed volume.
EVENTS_PER_FILE = 200_000
RETIRED = "_retired"
_PUBLISHED = "_published"
_FULL, _SINCE = "_full", "_since"
_LOAD_NAME = rf"[0-9]{{10}}_[0-9a-f]{{8}}({_FULL}|{_SINCE}[0-9]+)?"


@dataclass(frozen=True)
class Load:
    """The output of one run or micro-batch."""

    folder: str
    name: str

    @property
    def number(self) -> int:
        """The zero-based sequence number of this load within its folder."""
        return int(self.name.partition("_")[0])

    @property
    def first(self) -> int:
        """The number of the earliest load this one supersedes, or its own number if there is none."""
        return (
            0
            if self.name.endswith(_FULL)
            else int(self.name.partition(_SINCE)[2] or self.number)
        )

    @property
    def replaces(self) -> bool:
        """Whether this load supersedes earlier loads."""
        return self.first < self.number

    def path(self, table: str) -> str:
        """Return the path of this load's partition of a table."""
        return f"{self.folder}/{table}/load={self.name}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        rows.write.parquet(self.path(table))
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path(table))

    def write_partitioned(self, table: str, rows: DataFrame, by: str) -> None:
        """Write a Parquet table partitioned by the given column."""
        rows.write.partitionBy(by).parquet(self.path(table))

    def write_json(self, table: str, rows: DataFrame) -> None:
        """Write one JSON document per row, preserving null fields and timestamp precision."""
        rows.write.options(**WRITE_OPTIONS).json(self.path(table))

    def write_envelopes(
        self, table: str, envelopes: DataFrame, batch_size: int = 1
    ) -> None:
        """Write envelopes of up to `batch_size` records each, like `write_json` but compressed."""
        envelope_writer(envelopes, batch_size).options(**WRITE_OPTIONS).json(
            self.path(table)
        )


def envelopes_per_file(batch_size: int) -> int:
    """Return the maximum number of envelopes per file, given `batch_size` events per envelope."""
    return max(EVENTS_PER_FILE // batch_size, 1)


def envelope_writer(envelopes: DataFrame, batch_size: int) -> DataFrameWriter:
    """Return a writer that compresses its output, since every event repeats all the field names."""
    codec = envelopes.sparkSession.conf.get(
        ENVELOPE_COMPRESSION_SETTING, DEFAULT_ENVELOPE_COMPRESSION
    )
    return envelopes.write.options(
        compression=codec, maxRecordsPerFile=envelopes_per_file(batch_size)
    )


class OutputFolder:
    """The output tables of one job run, stored at `path` or in scratch space if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_path(spark, "output")
        self.retired_path = f"{self.path}/{RETIRED}/{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid4().hex[:8]}"
        self._own_loads: set[str] = set()

    def subfolder(self, name: str) -> "OutputFolder":
        """A folder inside this one that is published on its own."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    @contextmanager
    def publish(
        self,
        *,
        replace: bool = False,
        updating: bool = False,
        appending: bool = False,
        number: int | None = None,
    ) -> Iterator[Load]:
        """Yield a new load and commit it when the block exits without an error.

        By default the load adds to earlier loads; with `replace` it supersedes all of them. Two modes
        compact periodically to limit the number of loads. With `updating` (upserts), a compacting load
        supersedes all earlier ones, so the caller must also write the unchanged rows. With `appending`,
        the most recent loads are compacted in tiers, so the caller must pass its rows through `with_absorbed`.
        """
        number = self.next_number() if number is None else number
        interval = max(
            2, int(self.spark.conf.get(MAX_LOADS_SETTING, str(DEFAULT_MAX_LOADS)))
        )
        tier_size = 1
        while appending and (number + 1) % (tier_size * interval) == 0:
            tier_size *= interval
        if replace or (updating and number > 0 and number % interval == 0):
            suffix = _FULL
        else:
            suffix = f"{_SINCE}{number + 1 - tier_size}" if tier_size > 1 else ""
        load = Load(self.path, f"{number:010d}_{uuid4().hex[:8]}{suffix}")
        self._own_loads.add(load.name)
        yield load
        create_marker(self.spark, f"{self.path}/{_PUBLISHED}/{load.name}")
        self.tidy()

    def loads(self) -> list[str]:
        """Return the names of the active (published and not superseded) loads, oldest first."""
        active_loads = []
        for name in reversed(list_child_names(self.spark, f"{self.path}/{_PUBLISHED}")):
            if (
                not active_loads
                or Load(self.path, name).number
                < Load(self.path, active_loads[-1]).first
            ):
                active_loads.append(name)
        return active_loads[::-1]

    def next_number(self) -> int:
        """Return the sequence number following the last published load, or 0 for a new folder."""
        loads = self.loads()
        return Load(self.path, loads[-1]).number + 1 if loads else 0

    def paths(self, table: str, since: int = 0) -> list[str]:
        """Return a table's active partition paths, oldest first, starting at load number `since`."""
        partitions = set(list_child_names(self.spark, f"{self.path}/{table}"))
        loads = (
            Load(self.path, name)
            for name in self.loads()
            if f"load={name}" in partitions
        )
        return [load.path(table) for load in loads if load.number >= since]

    def tables(self) -> list[str]:
        """Return the names of all tables written by any load, plus any subfolders."""
        return [
            name
            for name in list_child_names(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        since: int = 0,
    ) -> DataFrame:
        """Read a Parquet table from the active loads. With `key`, deduplicate across loads, keeping the latest row.

        If a schema is given, return an empty DataFrame for a table that has not been written yet.
        """
        paths = self.paths(table, since)
        if not paths:
            if schema is None:
                raise FileNotFoundError(
                    f"No table {table!r} has been published in {self.path}"
                )
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.option("basePath", f"{self.path}/{table}")
        df = (reader if schema is None else reader.schema(schema)).parquet(*paths)
        if key and len(paths) > 1:
            newest_first = Window.partitionBy(*key).orderBy(desc("load"))
            df = df.withColumn("_age", row_number().over(newest_first)).filter(
                col("_age") == 1
            )
        return df.drop("load", "_age")

    def with_absorbed(self, load: Load, table: str, rows: DataFrame) -> DataFrame:
        """Union a table's new rows with the rows from the loads that `load` supersedes."""
        return (
            rows.unionByName(self.read(table, rows.schema, since=load.first))
            if load.replaces
            else rows
        )

    def tidy(self) -> None:
        """Delete or archive superseded and uncommitted loads, handling data first and markers last."""
        active_loads = set(self.loads())
        for folder, prefix in [
            *((table, "load=") for table in self.tables()),
            (_PUBLISHED, ""),
        ]:
            for entry in list_child_names(self.spark, f"{self.path}/{folder}"):
                name = entry.removeprefix(prefix)
                if name in active_loads or not re.fullmatch(prefix + _LOAD_NAME, entry):
                    continue
                if name in self._own_loads:
                    delete(self.spark, f"{self.path}/{folder}/{entry}")
                else:
                    self.retire(f"{folder}/{entry}")

    def retire(self, relative_path: str) -> None:
        """Archive a file or folder under this run's `retired_path`, preserving its relative path."""
        move(
            self.spark,
            f"{self.path}/{relative_path}",
            f"{self.retired_path}/{relative_path}",
        )
