"""Cluster products by certification profile to plan shared audits and detect outliers."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from certloom.functions.cells import count_status
from certloom.functions.text import string_array
from certloom.model import COMPLIANT
from certloom.operators.mapping import certification_names
from certloom.operators.snapshots import get_latest_records
from certloom.sinks.folders import OutputFolder
from certloom.sinks.scratch import materialize
from certloom.sources.tables import read_tables

CLUSTERS = 6
SEED = 1


def product_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = CLUSTERS
) -> DataFrame:
    """Write the cluster centroids and return each current product's cluster and distance to its centroid."""
    records, mappings = read_tables(
        spark, data_dir, "inventory_records", "cert_mappings"
    )
    certifications = certification_names(mappings)
    profiles = materialize(
        product_profiles(get_latest_records(records), certifications), "profiles"
    )
    assignments = assign_clusters(profiles, clusters)
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        centroids = load.write(
            "clusters", describe_clusters(assignments, certifications)
        )
    return compute_centroid_distances(assignments, centroids)


def product_profiles(records: DataFrame, certifications: Sequence[str]) -> DataFrame:
    """Build a `profile` per inventory and product: the share of compliant records for each certification."""
    shares = (
        records.filter(
            (col("product") != "") & col("certification").isin(*certifications)
        )
        .groupBy("inventory_id", "product", "certification")
        .agg((count_status(COMPLIANT) / count("*")).alias("share"))
        .groupBy("inventory_id", "product")
        .agg(
            map_from_entries(collect_list(struct("certification", "share"))).alias(
                "shares"
            )
        )
    )
    profile = transform(
        string_array(certifications),
        lambda name: coalesce(col("shares")[name], lit(0.0)),
    )
    return shares.select("inventory_id", "product", profile.alias("profile"))


def assign_clusters(profiles: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Add each profile's k-means `cluster`. K-means needs two distinct profiles; with fewer, assign cluster 0."""
    if profiles.select("profile").distinct().offset(1).isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=clusters, seed=SEED, maxIter=40, tol=0.005, predictionCol="cluster"
    )
    return k_means.fit(features).transform(features).drop("features")


def describe_clusters(
    assignments: DataFrame, certifications: Sequence[str]
) -> DataFrame:
    """Return each cluster's size and centroid (mean compliant share per certification)."""
    means = array(*(avg(col("profile")[i]) for i in range(len(certifications)))).cast(
        "array<double>"
    )
    mean_profile = map_from_arrays(string_array(certifications), means)
    return assignments.groupBy("cluster").agg(
        count("*").alias("products"), mean_profile.alias("mean_profile")
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each product's Euclidean distance to its centroid. `centroids` has one row per cluster."""
    squared_diffs = zip_with(
        "profile", map_values("mean_profile"), lambda x, mean: (x - mean) * (x - mean)
    )
    return assignments.join(broadcast(centroids), "cluster").select(
        "inventory_id",
        "product",
        size(F.filter("profile", lambda share: share > 0)).alias("certifications_held"),
        "cluster",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
