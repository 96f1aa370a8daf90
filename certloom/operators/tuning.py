"""Spark performance tuning helpers. None of them affects query results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, expr, xxhash64

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MOST_LISTED_VALUES = 20_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key across all cores, for work that is far more expensive than the input size suggests.

    The partition count is at least the session's shuffle partition count, which scales with the data size.
    The key is hashed first. Otherwise Spark would optimize this repartition away after a shuffle on the
    same key, and then coalesce that shuffle's small partitions into one.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
        xxhash64(*key),
    )


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan by key across all cores, unless it already has more partitions than cores.

    Spark sizes scan partitions by compressed bytes, so an input that looks small may be expensive to
    process. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key)
        if df.rdd.getNumPartitions() <= num_cores
        else df
    )


def pushdown_filter(selected: DataFrame, name: str) -> Column:
    """Build a predicate covering a column's values in `selected`. Unlike a join, it lets a scan skip files.

    Values must be integers or strings. Uses an IN list for few values, and a min/max range otherwise.
    """
    values = [
        value
        for (value,) in selected.select(name)
        .dropna()
        .distinct()
        .take(_MOST_LISTED_VALUES + 1)
    ]
    if len(values) > _MOST_LISTED_VALUES:
        return col(name).between(*selected.agg(F.min(name), F.max(name)).first())
    # A SQL string needs a single JVM call, whereas `isin` needs several per value.
    literals = (
        (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else f"{value:d}L"
        )
        for value in values
    )
    return expr(f"`{name}` IN ({', '.join(literals) or 'NULL'})")


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it."""
    return rows.select("*", explode_outer(array(expression)).alias(name))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that a small write does not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the context keeps the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
