"""Skew-aware joins between documents and group metadata. A single group may hold a third of the corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from certloom.operators.blocks import get_block_rows
from certloom.operators.joins import broadcast_if_small
from certloom.operators.tuning import get_shuffle_partitions
from certloom.sinks.scratch import materialize

# A key outside the N largest holds less than 1/N of the rows, so it needs no salting.
MAX_SALTED_KEYS = 50_000
_SALTS_PER_PARTITION = 16


def get_max_salts(spark: SparkSession) -> int:
    """Return the number of salts needed to spread one group evenly across all shuffle partitions."""
    return get_shuffle_partitions(spark) * _SALTS_PER_PARTITION


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: str = "doc_id",
) -> DataFrame:
    """Join `df` to a materialized table of groups that has a `size` column.

    Only large groups are salted, in proportion to their size, so the many small groups add no overhead.
    """
    spark = df.sparkSession
    salts = least(ceil(col("size") / get_block_rows(spark)), lit(get_max_salts(spark)))
    skewed_keys = (
        groups.select(key, salts.alias("salts"))
        .filter("salts > 1")
        .orderBy(desc("salts"), key)
    )
    skewed_keys = broadcast(skewed_keys.limit(MAX_SALTED_KEYS))
    n_salts = coalesce("salts", lit(1))
    df = df.join(skewed_keys, key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    groups = groups.join(skewed_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return df.drop("salts").join(groups.drop("salts"), [key, "salt"], how).drop("salt")


def filter_kept_documents(
    documents: DataFrame, decisions: DataFrame, **fingerprint: Column
) -> DataFrame:
    """Return the documents whose doc_id is `kept`, with all columns, dropping duplicate rows and null IDs.

    `decisions` has one row per input row with a non-null doc_id. It may have an extra column to distinguish
    texts that share an ID, in which case `fingerprint` computes that column from `text`.

    Most rows are kept and have a unique ID, so the documents are joined only against the remaining IDs,
    which are broadcast if small enough. Only texts that share an ID are fingerprinted and compared.
    """
    id_stats = decisions.groupBy("doc_id").agg(
        count("*").alias("size"), bool_or("kept").alias("kept")
    )
    affected_ids = materialize(id_stats.filter("size > 1 OR NOT kept"), "affected-ids")
    unaffected = _filter_by_doc_id(
        documents.filter(col("doc_id").isNotNull()), affected_ids, "left_anti"
    )
    shared_ids = affected_ids.filter("kept")
    if shared_ids.isEmpty():
        return unaffected
    return unaffected.union(
        _deduplicate_kept_documents(
            _filter_by_doc_id(documents, shared_ids, "left_semi"),
            decisions,
            fingerprint,
        )
    )


def _filter_by_doc_id(
    documents: DataFrame, materialized_ids: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join on doc_id, preserving the column order of `documents`."""
    ids = broadcast_if_small(materialized_ids.select("doc_id"))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)


def _deduplicate_kept_documents(
    documents: DataFrame, decisions: DataFrame, fingerprint: dict[str, Column]
) -> DataFrame:
    join_keys = ["doc_id", *fingerprint]
    kept_keys = decisions.filter("kept").select(join_keys).hint("merge")
    df = documents.select(
        "doc_id", "text", struct(*_non_text_columns(documents)).alias("others")
    )
    df = df.withColumns(fingerprint).join(kept_keys, join_keys, "left_semi")
    df = df.dropDuplicates(join_keys if fingerprint else ["doc_id", "text"])
    return df.select(
        *(
            name if name == "text" else df["others"][name].alias(name)
            for name in documents.columns
        )
    )


def _non_text_columns(documents: DataFrame) -> list[str]:
    return [
        "`" + name.replace("`", "``") + "`"
        for name in documents.columns
        if name != "text"
    ]
