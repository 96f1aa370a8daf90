"""Turn raw documents into training sequences: quality filtering, exact and near deduplication, then packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is
materialized in the cluster's checkpoint directory, so losing an executor does not recompute earlier stages.
Every stage but the last returns the retained rows with all their input columns. Null text is treated as
empty, long texts are not truncated, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from certloom.llm.exact_dedup import drop_exact_duplicates
from certloom.llm.near_dedup import drop_near_duplicates
from certloom.llm.packing import split_into_pieces, pack_best_fit
from certloom.llm.queries import (
    BYTE_TOKENIZER,
    build_quality_classifier,
    read_corpus_table,
)
from certloom.llm.tokenizing import read_tokenizer
from certloom.sinks.scratch import materialize


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labels in `sf_dir`. Duplicate rows get the same result."""
    return build_quality_classifier(docs, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest doc_id. Rows with a null ID are dropped."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate like `drop_exact_copies`, over clusters of documents linked by 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates and null IDs, into chunks and pack them into 2,048-token sequences.

    Each chunk keeps its token `ids` and their checksum, so `assemble_sequences` needs no other input.
    """
    chunks = split_into_pieces(docs, read_tokenizer(BYTE_TOKENIZER))
    return pack_best_fit(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", reject_junk),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, and return the packed chunks with their tokens."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
