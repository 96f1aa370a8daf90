"""Corpus jobs. Each applies one operator to a table in a data directory and returns row-level results.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding), each stored as `<name>.parquet`. Tokenizer files are read from $TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    btrim,
    coalesce,
    col,
    crc32,
    length,
    lit,
    replace,
    sha2,
    size,
    to_json,
    transform,
)

from certloom.llm.bpe import BpeCodec, compile_lexicon
from certloom.llm.exact_dedup import find_exact_duplicates
from certloom.llm.language_model import train_language_model
from certloom.llm.license_scan import BASE_NOTICES, scan_licenses
from certloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from certloom.llm.neighbours import nearest_neighbours
from certloom.llm.packing import split_into_pieces, pack_best_fit
from certloom.llm.quality import THRESHOLD, QualityClassifier, train_quality_classifier
from certloom.llm.token_files import read_token_files, write_token_files
from certloom.llm.tokenizing import read_tokenizer
from certloom.llm.warc import read_warc, write_warc
from certloom.sinks.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# One of N folds is held out from training for evaluation.
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
_HELD_OUT_FOLD = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return a boolean column that is true when doc_id hashes to the held-out fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds == _HELD_OUT_FOLD).alias(
        "held_out"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license notices found in each document.

    The base columns cover exact matches of the three base notices; `labels` and `matches` cover
    all notices, including fuzzy matches. The score is 1 - edits / phrase length for the best match,
    or 0 if nothing matches.
    """
    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(base_phrases),
    )
    similarities = transform(
        "matches", lambda match: 1 - match["edits"] / length(match["phrase"])
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "matches",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the word tokenizer, and return SHA-256 digests of both results."""
    documents_df = read_corpus_table(spark, data_dir)
    tokenizer_json = read_tokenizer(WORD_TOKENIZER)
    codec = BpeCodec(
        spark, tokenizer_json, compile_lexicon(documents_df, tokenizer_json)
    )
    # Casting the array would allocate an object per id, which is too expensive for very long texts.
    ids_string = replace(btrim(to_json("ids"), lit("[]")), lit(","), lit(" "))
    return codec.encode(documents_df, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to flat token files, then read back each document's position and checksum."""
    output_path = output_dir or scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir), output_path, read_tokenizer(BYTE_TOKENIZER)
    )
    return _with_checksum(read_token_files(spark, output_path))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates. Whitespace may differ between copies."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def build_packing_layout(documents_df: DataFrame) -> DataFrame:
    """Return each document piece with its token id checksum, assigned sequence and offset in that sequence."""
    return pack_best_fit(
        _with_checksum(split_into_pieces(documents_df, read_tokenizer(BYTE_TOKENIZER)))
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences using best-fit bin packing."""
    return build_packing_layout(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    documents_df = read_corpus_table(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(documents_df.filter(~held_out))
    return model.score(documents_df).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def warc_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back each record's metadata."""
    output_path = output_dir or scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_path)
    return read_warc(spark, output_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def build_quality_classifier(
    documents_df: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier on the labels in `data_dir`, excluding the held-out fold."""
    labels_df = read_corpus_table(documents_df.sparkSession, data_dir, "labels")
    return train_quality_classifier(
        documents_df, labels_df.filter(~is_held_out(QUALITY_FOLDS))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on three quarters of the labels."""
    documents_df = read_corpus_table(spark, data_dir)
    score = build_quality_classifier(documents_df, data_dir).score()
    scored_df = documents_df.select(
        "doc_id", is_held_out(QUALITY_FOLDS), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents by shingle similarity, including transitive matches."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words, percent)
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, neighbours: int = 20
) -> DataFrame:
    """Find the nearest neighbours by inner product for each row whose vec_id is a multiple of `query_every`."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter(col("vec_id") % query_every == 0),
        embeddings_df,
        neighbours,
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
