"""Approximate aggregations that use fixed-size, mergeable sketches to avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import date_sequence

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    # Hashing first also keeps the empty string, which the sketch would otherwise ignore.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact `row_count` and `null_count` and approximate `distinct_count` in one scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.least(F.hll_sketch_estimate(distinct_sketch(name)), F.count(name)).alias(
                "distinct_count"
            ),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def estimate_rolling_distinct(
    df: DataFrame, date_col: str, column: str, window_lengths: Sequence[int]
) -> DataFrame:
    """Return a distinct count `estimate` for each date in `df` and each trailing window of `window_days`.

    Builds one sketch per day, then merges the daily sketches for the window ending on each date.
    """
    daily_df = (
        df.dropna(subset=[date_col])
        .groupBy(F.col(date_col).alias("_day"))
        .agg(distinct_sketch(column).alias("_sketch"))
    )
    exploded_df = daily_df.withColumn(
        "window_days", F.explode(F.lit(list(window_lengths)))
    )
    windows_df = exploded_df.withColumn(
        date_col, F.explode(date_sequence(F.col("_day"), F.col("window_days")))
    )
    merged_df = windows_df.groupBy(date_col, "window_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("estimate"),
        F.max("_day").alias("_last_day"),
    )
    return merged_df.where(F.col("_last_day") == F.col(date_col)).drop("_last_day")


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return `key_value`, `estimated_rows` and `table_rows` for non-null values in at least `min_share` of all rows.

    A frequent-items sketch finds candidates with no false negatives; a second scan counts only those candidates.
    """
    values_df = df.select(F.col(column).alias("value"))
    # The sketch has 2 / min_share counters, which bounds the broadcast size.
    freq_items_df = values_df.dropna().freqItems(["value"], min_share / 2)
    candidates_df = F.broadcast(
        freq_items_df.select(F.explode("value_freqItems").alias("key_value"))
    )
    counts_df = (
        values_df.join(candidates_df, F.col("value") == F.col("key_value"), "left")
        .groupBy("key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .selectExpr("*", "sum(estimated_rows) OVER () AS table_rows")
    )
    return counts_df.where(
        F.isnotnull("key_value")
        & (F.col("estimated_rows") / F.col("table_rows") >= min_share)
    )


def estimate_percentiles(
    df: DataFrame, group_col: str, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return `row_count` and the approximate percentile for each group and `pct`, with at most 0.01% rank error."""
    percentiles = F.percentile_approx(
        column, [percent / 100 for percent in percents], accuracy=10_000
    )
    stats_df = df.groupBy(group_col).agg(
        F.count("*").alias("row_count"), percentiles.alias(column)
    )
    return stats_df.select(
        group_col,
        "row_count",
        F.inline(F.arrays_zip(F.lit(list(percents)).alias("pct"), column)),
    )
