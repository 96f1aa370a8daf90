"""Write files with custom names, such as one CSV snapshot per sheet.

Spark's built-in writers generate the file names and rename files sequentially at job commit, which
does not scale to millions of small, named files. Instead, each task writes its partition's files
directly. This is safe because file names and contents depend only on the data, making task retries
idempotent, and because a load is not read until it is published.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, first, lit, lpad

from certloom.functions.csv_text import format_csv_line
from certloom.functions.text import to_column
from certloom.model import FIELDS, LONG_HEADINGS
from certloom.operators.blocks import BLOCK_COLUMN
from certloom.shipping import register_module_by_value
from certloom.sinks.paths import create_folder

register_module_by_value(__name__)

CSV_HEADER = ",".join(LONG_HEADINGS.values()) + "\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS

# Encodes a stream of text chunks into the bytes written to the file.
Packer = Callable[[Iterable[bytes]], Iterable[bytes]]


def id_partition_path(id_col: str, name: Column | str) -> Column:
    """Build a Hive-style partition path from `id_col`, such as sheet_id=7/name."""
    return concat(lit(f"{id_col}="), col(id_col), lit("/"), to_column(name))


def arrange_for_write(
    df: DataFrame, group_cols: Sequence[str], path: Column
) -> DataFrame:
    """Add each row's output `path` and sort for writing. Requires the block and `records_before` columns.

    Every group, regardless of size, becomes a folder at `path` with one part file per block, so large
    groups are spread across tasks. Each part file is named after the offset of its first record.
    """
    record_offset = first("records_before").over(
        Window.partitionBy(*group_cols, BLOCK_COLUMN).orderBy("records_before")
    )
    with_path_df = df.withColumn("path", _part_path(path, record_offset))
    return with_path_df.sortWithinPartitions(
        *group_cols, BLOCK_COLUMN, "records_before"
    )


def write_csv_files(records: DataFrame, folder: str) -> None:
    """Write records prepared by `arrange_for_write` as UTF-8 CSV with the long-format header."""
    write_csv_texts(
        records.withColumn("text", concat(format_csv_line(FIELDS), lit("\n"))), folder
    )


def write_csv_texts(
    lines_df: DataFrame, folder: str, *, compress: bool = False
) -> None:
    """Like `write_csv_files`, for preformatted CSV lines in `text`. With `compress`, write .csv.gz part files."""
    if compress:
        renamed_df = lines_df.withColumn("path", concat("path", lit(".gz")))
        write_named_files(
            renamed_df,
            folder,
            lambda records: gzip_chunks(under_long_headings(records)),
        )
    else:
        write_named_files(lines_df, folder, under_long_headings)


def write_empty_csv_files(
    groups_df: DataFrame, path: Column, folder: str, *, compress: bool = False
) -> None:
    """Write a header-only long-format CSV file for each row."""
    lines_df = groups_df.withColumns(
        {"path": _part_path(path, lit(0)), "text": lit("")}
    )
    write_csv_texts(lines_df, folder, compress=compress)


def write_named_files(chunks_df: DataFrame, folder: str, encode: Packer = iter) -> None:
    """Write (path, text) rows to files under `folder`. Each file's rows must be contiguous within one partition."""
    uri = create_folder(chunks_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(uri)
        for path, chunks in iter_files(batches):
            write_file(file_system, f"{root}/{path}", encode(chunks))
        return iter(())

    write_df = chunks_df.select("path", "text").mapInArrow(
        write_partition, "path string"
    )
    write_df.write.format("noop").mode("append").save()


def move_named_folders(folders_df: DataFrame, source: str, target: str) -> None:
    """Move the files in each row's relative `path` from `source` to `target`. The move is idempotent."""
    source_uri, target_uri = (
        create_folder(folders_df.sparkSession, folder) for folder in (source, target)
    )

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, source_root), (_, target_root) = open_file_system(
            source_uri
        ), open_file_system(target_uri)
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for file in file_system.get_file_info(
                FileSelector(f"{source_root}/{path}", allow_not_found=True)
            ):
                file_system.create_dir(f"{target_root}/{path}")
                file_system.move(file.path, f"{target_root}/{path}/{file.base_name}")
        return iter(())

    folders_df.select("path").mapInArrow(move_partition, "path string").write.format(
        "noop"
    ).mode("append").save()


def under_long_headings(records: Iterable[bytes]) -> Iterable[bytes]:
    """Prepend the CSV header line to a stream of records. Runs on executors."""
    return chain([CSV_HEADER.encode()], records)


def gzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Gzip a byte stream, omitting the timestamp so task retries produce identical bytes. Runs on executors."""
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a mounted, HDFS, S3, GCS or Azure URI. Runs on executors."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def iter_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.Buffer]]]:
    """Yield each file's path and byte stream from batches of (path, text) rows. Runs on executors."""
    for path, path_chunks in groupby(_iter_path_chunks(batches), key=itemgetter(0)):
        yield path, map(itemgetter(1), path_chunks)


def write_file(file_system: FileSystem, target: str, chunks: Iterable[bytes]) -> None:
    """Write a hidden temp file and rename it, so a failed task exposes no partial file. Runs on executors."""
    parent = target.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, target)


def _part_path(path: Column, record_offset: Column) -> Column:
    return concat(
        path, lit("/part-"), lpad(record_offset.cast("string"), 13, "0"), lit(".csv")
    )


def _iter_path_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield (path, concatenated bytes) for each run of consecutive rows with the same path in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        texts = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
        joined = pc.binary_join(texts, pa.scalar("", batch["text"].type))
        yield from zip(runs.values.to_pylist(), (text.as_buffer() for text in joined))
