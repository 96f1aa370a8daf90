"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from certloom.sinks.paths import list_child_names, create_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Concurrent steps and streaming micro-batches share one scratch folder per application.
_folder_by_application: dict[str, str] = {}
_setup_lock = RLock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is valid until the application exits."""
    app_id = spark.sparkContext.applicationId
    with _setup_lock:
        if app_id not in _folder_by_application:
            folder = f"{get_checkpoint_dir(spark)}/certloom-{uuid4().hex}"
            create_temporary_folder(spark, folder)
            _folder_by_application[app_id] = folder
    return f"{_folder_by_application[app_id]}/{label}-{uuid4().hex[:12]}"


def materialize(
    frame: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    *,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back, so it is computed only once.

    Best for large results: downstream steps benefit from column pruning and size statistics.
    For large rows, `rows_per_file` limits how many a reader holds in memory at once.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    writer = (
        frame.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else frame.write
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_in_chunks(
    frame: DataFrame, label: str, rows_per_chunk: int
) -> Iterator[DataFrame]:
    """Materialize a DataFrame and yield non-empty chunks of at most `rows_per_chunk` rows, preserving order."""
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.option("maxRecordsPerFile", rows_per_chunk).parquet(path)
    # A task's file counter is padded to three digits but can grow longer, so sort by length before name.
    names = [name for name in list_child_names(spark, path) if name.startswith("part-")]
    for name in sorted(
        names, key=lambda name: (int(name.split("-")[1]), len(name), name)
    ):
        chunk_df = spark.read.schema(frame.schema).parquet(f"{path}/{name}")
        if not chunk_df.isEmpty():
            yield chunk_df


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once as a reliable checkpoint. Faster than `materialize` for small results."""
    spark = frame.sparkSession
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))
    return frame.checkpoint()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
