"""Deduplicate manually entered product names by fuzzy matching, so each product is counted once.

Two names match if they are equal ignoring whitespace and ASCII case, or if both meet the minimum
length and have an edit distance of one. Each group is a connected component of the match graph.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    overlay,
    sequence,
    sha1,
    struct,
)

from certloom.functions.text import WHITE_SPACE, ascii_lower
from certloom.operators.graphs import connected_components
from certloom.operators.joins import join_facts
from certloom.sinks.scratch import materialize
from certloom.sources.tables import read_table

# Shorter names that differ in one character are too often different products.
MIN_FUZZY_MATCH_LENGTH = 8


def product_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name to the most frequent spelling in its group."""
    return group_spellings(read_table(spark, data_dir, "inventory_records"))


def group_spellings(records: DataFrame) -> DataFrame:
    """Return one row per distinct name, with its group's `canonical_product` and number of `spellings`."""
    names = (
        records.filter(col("product") != "")
        .groupBy("product")
        .agg(count("*").alias("records"))
        .withColumn("plain", ascii_lower("product", without=WHITE_SPACE))
        .withColumn("node", sha1("plain"))
    )
    names = materialize(names, "names")
    components = connected_components(
        build_typo_edges(names.select("node", "plain").distinct())
    )
    members = names.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    groups = members.groupBy("component").agg(
        min_by("product", struct(-col("records"), "product")).alias(
            "canonical_product"
        ),
        count("*").alias("spellings"),
    )
    canonicalized = join_facts(members, groups, ["component"], salt_by=["product"])
    return canonicalized.select("product", "records", "canonical_product", "spellings")


def build_typo_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges connecting normalized names that differ by one insertion, deletion or substitution.

    Each name is expanded into patterns with one wildcard, either replacing a character or inserted
    at a position. Two distinct names are one edit apart if and only if they share a pattern. Linking
    each name to the minimum node ID per pattern gives the same components as enumerating all pairs.
    """
    insertion_key = col("node")
    substitution_key = sha1(overlay("plain", lit(""), "position", 1))
    return (
        normalized_names.filter(length("plain") >= MIN_FUZZY_MATCH_LENGTH)
        .withColumn("position", explode(sequence(lit(1), length("plain") + 1)))
        .select(
            "node",
            "position",
            explode(array(insertion_key, substitution_key)).alias("rest"),
        )
        .select(
            "node",
            F.min("node")
            .over(Window.partitionBy("position", "rest"))
            .alias("neighbour"),
        )
    )
