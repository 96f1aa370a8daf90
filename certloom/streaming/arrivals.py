"""Run a streaming job on a folder of tables, either by ingesting new files or by replaying an archive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from certloom.operators.periods import split_by_time
from certloom.operators.tuning import get_shuffle_partitions, run_concurrently
from certloom.sinks.folders import OutputFolder
from certloom.sources.tables import SCHEMAS, read_tables
from certloom.streaming.batches import Pace

REPLAY_BATCHES = 3
ROWS_PER_STATE_PARTITION = 50_000

# The arrival timestamp column of each table.
ARRIVAL_TIME_COLUMNS = {
    "sheet_fetches": "fetched_at",
    "grid_responses": "fetched_at",
    "delivery_attempts": "attempted_at",
    "function_runs": "received_at",
    "run_logs": "received_at",
}

StreamingJob = Callable[..., Sequence[StreamingQuery]]


@dataclass(frozen=True)
class Intake:
    """Source options for a streaming job. Without `follow` or `every`, the tables are replayed as an archive.

    follow: treat each table as a folder of incoming files; process the new files, then stop.
    every: keep running and poll for new files at this interval, such as '1 minute'.
    files_per_batch: maximum number of files per micro-batch when processing a backlog.
    """

    follow: bool = False
    every: str | None = None
    files_per_batch: int = 10_000


REPLAY = Intake()


def read_stream(
    spark: SparkSession, folder: str, table: str, intake: Intake = REPLAY
) -> DataFrame:
    """Read a folder of incoming Parquet files as a stream, using the table's declared schema."""
    return spark.readStream.load(
        folder, "parquet", SCHEMAS[table], maxFilesPerTrigger=intake.files_per_batch
    )


def run_from_tables(
    job: StreamingJob,
    data_dir: str,
    tables: Sequence[str],
    output: OutputFolder,
    intake: Intake,
) -> None:
    """Run `job(*streams, output, stream_options)` and wait for its queries to terminate."""
    if intake.follow or intake.every:
        # Braces make the path a glob pattern, so Spark accepts a single file as well as a folder.
        streams = (
            read_stream(output.spark, f"{data_dir}/{{{table}.parquet}}", table, intake)
            for table in tables
        )
        await_queries(job(*streams, output, Pace(intake.every)))
    else:
        replay(job, data_dir, tables, output, intake)


def replay(
    job: StreamingJob,
    data_dir: str,
    tables: Sequence[str],
    output: OutputFolder,
    intake: Intake,
) -> None:
    """Rebuild a streaming job's tables by replaying archived rows, unchanged, in their original arrival order.

    Batches are staged in the `_replay` subfolder, where an additional load marks each one as complete. The
    job stops after each batch and restarts from its checkpoint, so an interrupted replay resumes where it
    left off and rerunning a completed replay is a no-op. Small archives use fewer state partitions.
    """
    spark = output.spark
    staging = output.subfolder("_replay")
    archives = read_tables(spark, data_dir, *tables)
    if not staging.loads():
        if output.loads():
            raise ValueError(
                f"A replay needs a new output folder, but {output.path} follows arriving files"
            )
        with staging.publish() as load:
            writes = (
                partial(batch.write.parquet, f"{load.path(table)}/{batch_idx}")
                for df, table in zip(archives, tables)
                for batch_idx, batch in enumerate(
                    split_by_time(df, ARRIVAL_TIME_COLUMNS[table], REPLAY_BATCHES)
                )
            )
            run_concurrently(spark, *writes)

    stream_options = Pace(
        state_partitions=state_partitions(spark, max(df.count() for df in archives))
    )
    for n_batches in range(staging.next_number(), REPLAY_BATCHES + 1):
        batch_glob = "{" + ",".join(map(str, range(n_batches))) + "}"
        streams = (
            read_stream(spark, f"{staging.paths(table)[0]}/{batch_glob}", table, intake)
            for table in tables
        )
        with staging.publish(replace=n_batches == REPLAY_BATCHES):
            await_queries(job(*streams, output, stream_options))


def state_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the number of state partitions for a replay of `n_rows` rows.

    Every task of a stateful operator reports metrics for the state stores of all partitions, so the data
    sent to the driver grows quadratically with the partition count. Beyond one partition per core, the count
    therefore scales with the square root of the row count. RocksDB keeps state that exceeds memory on disk.
    """
    target_partitions = n_rows // ROWS_PER_STATE_PARTITION + 1
    return min(
        target_partitions,
        max(spark.sparkContext.defaultParallelism, isqrt(target_partitions)),
        get_shuffle_partitions(spark),
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
