"""Union and deduplication helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_col` column with each DataFrame's key in `dfs`."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest record for each key, ordered by `by`.

    Uses an aggregate instead of a window so that versions and duplicates are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(df, keys, by, F.max_by)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], by: Sequence[Column | str]
) -> DataFrame:
    """Return the earliest record for each key, ordered by `by`."""
    return _deduplicate_by_key(df, keys, by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*by)).alias("_winner")
    )
    return deduplicated_df.select(*keys, "_winner.*").select(*df.columns)
