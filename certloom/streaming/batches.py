"""Exactly-once streaming writes to an output folder. Each micro-batch is published as one load."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from certloom.operators.tuning import SHUFFLE_PARTITIONS, session_settings
from certloom.sinks.folders import Load, OutputFolder
from certloom.sinks.scratch import materialize

# Applied unless overridden in the session config.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and state options for a streaming job.

    every: trigger interval, such as '1 minute'. If unset, the job processes the available data and stops.
    state_partitions: number of state partitions for a new job. Defaults to the session's shuffle partitions.
    """

    every: str | None = None
    state_partitions: int | None = None


CATCH_UP = Pace()


def start_batch_writer(
    stream: DataFrame,
    output: OutputFolder,
    write_batch: Callable[[DataFrame, Load], object],
    options: Pace = CATCH_UP,
    *,
    updating: bool = False,
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch as a load using `write_batch`.

    Loads are numbered by batch ID, so a batch retried after a crash is not written twice.
    An `updating` job writes with `upsert`; other jobs append, passing their rows through `with_absorbed`.
    """
    spark = stream.sparkSession
    output.tidy()
    first_new_batch_id = output.next_number()

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id < first_new_batch_id:
            # Already committed, but the batch must still be computed to advance the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        with output.publish(
            number=batch_id, updating=updating, appending=not updating
        ) as load:
            write_batch(batch, load)

    writer = (
        stream.writeStream.outputMode("update" if updating else "append")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", f"{output.path}/_checkpoint")
        .trigger(
            **(
                {"processingTime": options.every}
                if options.every
                else {"availableNow": True}
            )
        )
    )
    settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_DEFAULTS.items()
    }
    if options.state_partitions:
        settings[SHUFFLE_PARTITIONS] = str(options.state_partitions)
    with session_settings(spark, settings):
        return writer.start()


def upsert(
    output: OutputFolder,
    load: Load,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    sort_by: str | None = None,
) -> DataFrame:
    """Upsert rows into a table and return the rows written. The table must be read with the same `key`.

    A full rewrite sorts the table by `sort_by`, so filters on that column can skip files.
    """
    if load.replaces:
        df = merge_by_key(
            output.read(table, df.schema, key), materialize(df, table), key
        )
        df = df.orderBy(sort_by) if sort_by else df
    return load.write(table, df)


def merge_by_key(
    existing: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge `updates` into `existing`, replacing rows that have the same key."""
    return updates.unionByName(existing.join(updates, list(key), "left_anti"))


def upsert_stream(
    stream: DataFrame,
    output: OutputFolder,
    table: str,
    key: Sequence[str],
    options: Pace = CATCH_UP,
) -> StreamingQuery:
    """Upsert a streaming aggregate into an output table, updating rows as new data changes them."""
    return start_batch_writer(
        stream,
        output,
        lambda batch, load: upsert(output, load, table, batch, key),
        options,
        updating=True,
    )


def append_stream(
    stream: DataFrame, output: OutputFolder, table: str, options: Pace = CATCH_UP
) -> StreamingQuery:
    """Append each row of a stream to an output table."""

    def append_batch(batch: DataFrame, load: Load) -> None:
        load.write(table, output.with_absorbed(load, table, batch))

    return start_batch_writer(stream, output, append_batch, options)
