"""Split historical data into consecutive time periods to feed a job as incremental loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

_RANK_ERROR = 0.01


def period_index(df: DataFrame, ts_col: str, num_periods: int) -> Column:
    """Return each row's 0-based period index, with boundaries chosen to give roughly equal row counts."""
    epoch_seconds = unix_seconds(ts_col)
    quantiles = [i / num_periods for i in range(1, num_periods)]
    boundaries = (
        df.select(epoch_seconds.alias(ts_col)).approxQuantile(
            ts_col, quantiles, _RANK_ERROR
        )
        if quantiles
        else []
    )
    return sum(
        (
            (col(ts_col) >= timestamp_seconds(lit(int(boundary) + 1))).cast("int")
            for boundary in boundaries
        ),
        lit(0),
    )


def split_by_time(df: DataFrame, ts_col: str, num_periods: int) -> list[DataFrame]:
    """Split `df` into `num_periods` DataFrames in chronological order. Rows with the same timestamp stay together."""
    period = period_index(df, ts_col, num_periods)
    return [df.filter(period == i) for i in range(num_periods)]
