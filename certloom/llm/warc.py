"""Read and write web pages as WARC 1.1 archives, compressed with a Zstandard dictionary.

    <folder>/pages-000007.warc.zst    a skippable frame with the dictionary, then one frame per record
    <folder>/index/                   Parquet, written last: the archive, offset and length of each record

Each record can be fetched and decompressed independently. The shared dictionary offsets the poor compression
ratio of small individual records. Payloads are deduplicated: duplicates are stored as `revisit` records.
"""

import hashlib
import io
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from certloom.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    slice_batches,
    text_or_empty,
)
from certloom.llm.files import open_stream, write_atomic
from certloom.llm.joins import join_salted
from certloom.operators.joins import is_broadcastable
from certloom.operators.tuning import get_shuffle_partitions
from certloom.shipping import register_module_by_value
from certloom.sinks.paths import create_folder, exists
from certloom.sinks.scratch import materialize

register_module_by_value(__name__)

DICTIONARY_BYTES = 110 << 10
DICTIONARY_SAMPLE = 2000
_SAMPLED_BYTES_PER_RECORD = 16 << 10

# Header of the skippable frame that the WARC Zstandard format reserves for a dictionary: magic number and length.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

_INDEX_SCHEMA = "page_id bigint, archive string, offset bigint, length bigint"
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row, with the html as its payload, and return the index.

    Among identical payloads of at least `min_revisit_bytes`, the lowest page_id is written as a `response`
    and the rest as `revisit` records. The dictionary is trained on prefixes of up to 2,000 records.

    A null html becomes an empty payload, and payloads are never truncated. A missing url defaults to
    urn:page:<page_id>, and invalid URI characters are percent-encoded. Duplicate rows produce duplicate
    records, and rows with a null page_id are dropped. Empty input produces an empty index. Completed
    output is never overwritten: FileExistsError is raised if the index already exists.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} holds archives already")
    uri = create_folder(spark, folder)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url"),
        text_or_empty("html").cast("binary"),
    )
    df = df.toDF("page_id", "url", "payload").dropna(subset="page_id")
    dictionary = _train_dictionary(df, date)

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        if (first_page := next(page_iter, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc.zst"
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        dictionary_frame = (
            struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(dictionary)) + dictionary
        )
        page_ids, lengths = [], []

        def compress_records() -> Iterator[bytes]:
            for page in chain([first_page], page_iter):
                frame = compressor.compress(_format_record(date, **page))
                page_ids.append(page["page_id"])
                lengths.append(len(frame))
                yield frame

        write_atomic(f"{uri}/{filename}", chain([dictionary_frame], compress_records()))
        offsets = len(dictionary_frame) + lengths_to_offsets(lengths)[:-1]
        index = {
            "page_id": page_ids,
            "archive": [filename] * len(lengths),
            "offset": offsets,
            "length": lengths,
        }
        yield pa.record_batch(index)

    records = _with_originals(df, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "payload"
    )
    records.mapInArrow(write_archive, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's page_id and the archive, offset and length of its frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the archives in `folder`, streaming each file.

    Returns page_id, url, `record_type`, the full payload's size (`payload_bytes`) and base32 SHA-1 (`payload_digest`),
    the original page_id for revisits (`refers_to`), and the digest-verified `payload` for responses.
    """
    archive_counts = read_index(spark, folder).groupBy("archive").count()
    uri = create_folder(spark, folder)

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
            records_read = 0
            with open_stream(f"{uri}/{archive['archive']}") as stream:
                for batch in _to_record_batches(read_records(stream)):
                    records_read += len(batch)
                    yield batch
            if records_read != archive["count"]:
                raise ValueError(
                    f"{archive['archive']} holds {records_read} records, not the {archive['count']} indexed"
                )

    repartitioned_df = archive_counts.repartition(
        get_shuffle_partitions(spark), xxhash64("archive")
    )
    return repartitioned_df.mapInArrow(
        read_archives, from_arrow_schema(_RECORDS_SCHEMA)
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one archive as dicts matching the `read_warc` schema."""
    magic, size = struct.unpack(
        _FRAME_HEADER, stream.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive does not begin with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(stream.read(size))
    )
    reader = io.BufferedReader(
        decompressor.stream_reader(stream, read_across_frames=True)
    )
    while reader.peek(1):
        warc_headers = _read_headers(reader)
        block = io.BytesIO(reader.read(int(warc_headers["Content-Length"])))
        http_headers = _read_headers(block)
        payload = block.read()
        is_response = warc_headers["WARC-Type"] == "response"
        digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if reader.read(4) != b"\r\n\r\n" or (
            is_response and _digest(payload) != digest
        ):
            raise ValueError(f"The record of page {warc_headers['Page-ID']} is damaged")
        yield {
            "page_id": int(warc_headers["Page-ID"]),
            "url": warc_headers["WARC-Target-URI"],
            "record_type": warc_headers["WARC-Type"],
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": digest,
            "refers_to": (
                None if is_response else int(warc_headers["Refers-To-Page-ID"])
            ),
            "payload": payload if is_response else None,
        }


def _with_originals(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` struct (page_id, url) identifying the canonical page for each duplicated payload."""
    df = df.withColumn("digest", unhex(sha2("payload", 256)))
    originals = (
        df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            count("*").alias("size"),
        )
    )
    originals = materialize(originals.where("size > 1"), "originals")
    if is_broadcastable(originals):
        return df.join(broadcast(originals), "digest", "left").drop("digest", "size")
    return join_salted(df, originals, "digest", "left", salt_by="page_id").drop(
        "digest", "size"
    )


def _train_dictionary(df: DataFrame, date: str) -> bytes:
    page_hash = xxhash64("page_id")
    sample = df.where(
        pmod(page_hash, lit(1 + df.count() // (2 * DICTIONARY_SAMPLE))) == 0
    )
    sample = sample.select(
        "page_id",
        *(substring(name, 1, _SAMPLED_BYTES_PER_RECORD) for name in ("url", "payload")),
    )
    sample = sample.orderBy(page_hash).limit(DICTIONARY_SAMPLE).collect()
    # Zstandard training fails with too few samples, so always pad with empty-payload records.
    padding = [(i, "", b"") for i in range(16)]
    records = [
        _format_record(date, page_id, url, bytes(payload))
        for page_id, url, payload in sample + padding
    ]
    return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8).as_bytes()


def _format_record(
    date: str, page_id: int, url: str, payload: bytes, original: dict | None = None
) -> bytes:
    digest = _digest(payload)
    is_revisit = original is not None and original["page_id"] != page_id
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(**original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return b"".join([_format_headers("WARC/1.1", warc_headers), block, b"\r\n\r\n"])


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}/{date}').urn}>"


def _target_uri(page_id: int, url: str) -> str:
    return quote(url, safe=_URI_PUNCTUATION) or f"urn:page:{page_id}"


def _format_headers(start_line: str, headers: dict) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    lines = list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
    return dict(line.decode().split(": ", 1) for line in lines[1:])


def _to_record_batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["url"]) + record["payload_bytes"]
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORDS_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORDS_SCHEMA)
