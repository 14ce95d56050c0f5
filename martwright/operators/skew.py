"""Joins and row numbering for skewed data, where a hot key such as a house account or null dominates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.session import (
    is_broadcastable,
    materialize,
    with_size_stats,
    get_shuffle_partitions,
)

# Sampling only affects how rows are distributed across tasks, never which rows are returned.
_SEED = 7
_KEY_SAMPLE_FRACTION = 0.01

# Maximum number of hot keys to broadcast.
MAX_HOT_KEYS = 65_536

# Maximum size of a broadcast key bitmap, in 64-bit words.
MAX_BITMAP_WORDS = 1 << 22

# Salt buckets are hash-partitioned, so many small buckets are needed to balance the load across tasks.
_SALTS_PER_TASK = 16

_RIGHT_PRESERVING_JOIN_TYPES = ("right", "full")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: Column | None = None,
    fans_out: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, handling skewed join keys on the left side.

    Equivalent to `left.join(right, keys, how)`, where `how` is inner, left, right, full, semi or anti.
    `also` is an additional join condition. The two sides must have no columns in common other than the join keys.

    Uses a regular join when Spark's size estimate allows a broadcast. Otherwise, each hot key's left rows are salted
    across several tasks, and only the hot keys' right rows are replicated. Exact duplicates are spread only as widely
    as they were in the input; if each one matches many rows, set `fans_out` to repartition them evenly.
    """
    if also is not None and how in _RIGHT_PRESERVING_JOIN_TYPES:
        raise ValueError("A right or full join cannot take a further condition.")
    if is_broadcastable(left) or (
        how not in _RIGHT_PRESERVING_JOIN_TYPES and is_broadcastable(right)
    ):
        return _join(left, right, keys, how, also)

    hot_keys_df, is_hot_key = _find_hot_keys(left, keys)
    if fans_out:
        left = left.repartition(get_shuffle_partitions(left.sparkSession))
    # The salt is independent of row order, so it is deterministic across task retries.
    left_salt = F.zeroifnull(
        F.pmod(F.hash(F.spark_partition_id(), *left.columns), F.col("_salts"))
    )
    right_salts = F.sequence(F.lit(0), F.zeroifnull(F.col("_salts") - 1))
    salted_left = left.join(hot_keys_df, is_hot_key, "left").select(
        *left.columns, left_salt.alias("_salt"), F.lit(True).alias("_on_left")
    )
    salted_right = right.join(hot_keys_df, is_hot_key, "left").select(
        *right.columns, F.explode(right_salts).alias("_salt"), "_hot_key"
    )
    if how not in _RIGHT_PRESERVING_JOIN_TYPES:
        return _join(salted_left, salted_right, [*keys, "_salt"], how, also).drop(
            "_salt", "_on_left", "_hot_key"
        )

    # A hot key always has left rows, so its unmatched right rows are redundant replicas and can be dropped. Keys
    # containing a null are the exception: they never match, so keep one replica of each row.
    has_null_key = F.array_contains(F.array(*[F.isnull(key) for key in keys]), True)
    keep_row = (
        F.col("_on_left")
        | F.isnull("_hot_key")
        | (has_null_key & (F.col("_salt") == 0))
    )
    return (
        salted_left.join(salted_right, [*keys, "_salt"], how)
        .where(keep_row)
        .drop("_salt", "_on_left", "_hot_key")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join without shuffling all of `df`. Expects distinct keys that match a small fraction of its rows."""
    if not is_broadcastable(keys_df):
        keys_df = materialize(keys_df)
        df = prefilter_with_bitmap(df, keys_df)
    return skew_join(df, keys_df, keys_df.columns, "semi").select(*df.columns)


def prefilter_with_bitmap(
    df: DataFrame, keys_df: DataFrame, num_words: int | None = None
) -> DataFrame:
    """Filter `df` with a bounded bitmap (a single-hash Bloom filter), keeping all matches and a few false positives.

    If `num_words` is omitted, `keys_df` is counted to size the bitmap, so it should be materialized first.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(
        F.shiftright(key_hash, 6),
        F.lit(min(num_words or keys_df.count() + 1, MAX_BITMAP_WORDS)),
    ).alias("_word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = F.broadcast(
        keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    return (
        df.select("*", word_index)
        .join(bitmap_df, "_word")
        .where(F.col("_bits").bitwiseAND(mask) != 0)
        .select(*df.columns)
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None,
) -> DataFrame:
    if also is None:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), [*conditions, also], how
    ).drop(*key_aliases.values())
    return joined_df.select(
        *keys, *(name for name in joined_df.columns if name not in keys)
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return the hot keys with their salt bucket counts, and the condition for joining to them.

    A key is hot if it would fill more than a quarter of an average shuffle partition. Fewer than n keys can each
    exceed 1/n of the sample, which bounds the broadcast size. The result is materialized so that every consumer sees
    the same keys.
    """
    num_tasks = get_shuffle_partitions(df.sparkSession)
    counts_df = (
        df.select(*keys)
        .sample(_KEY_SAMPLE_FRACTION, _SEED)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    shares_df = counts_df.withColumn(
        "_share", F.col("_rows") / counts_df.agg(F.sum("_rows")).scalar()
    )
    hot_keys_df = shares_df.where(
        F.col("_share") > 1 / min(4 * num_tasks, MAX_HOT_KEYS)
    ).select(
        F.struct(*keys).alias("_hot_key"),
        F.ceil(F.col("_share") * num_tasks * _SALTS_PER_TASK)
        .cast("int")
        .alias("_salts"),
    )
    return F.broadcast(materialize(hot_keys_df)), F.struct(*keys) == F.col("_hot_key")


def add_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `row_number()` within each group without sorting a skewed group in a single task.

    Non-skewed groups use a regular window. Skewed groups are range-partitioned, sorted, and materialized to fix their
    row positions, then numbered from those positions.
    """
    hot_keys_df, is_hot_key = _find_hot_keys(df, partition_by)
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    non_skewed_df = df.join(hot_keys_df, is_hot_key, "anti").withColumn(
        output_col, F.row_number().over(window)
    )

    sort_cols = [*partition_by, *order_by]
    skewed_df = (
        df.join(hot_keys_df, is_hot_key, "semi")
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    return non_skewed_df.unionByName(
        add_row_number_by_block(
            materialize(skewed_df), partition_by, "_range", "_position", output_col
        )
    )


def add_row_number_by_block(
    df: DataFrame,
    partition_by: Sequence[str],
    block_col: str,
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, assuming ordered blocks with consecutive positions within each block.

    The row number is the position plus a per-block offset, so only each group's blocks need sorting, not its rows.
    `output_col` replaces `block_col` and `position_col` in the result.
    """
    keyed_df = df.withColumn("_block", F.struct(*partition_by, block_col))
    blocks_df = keyed_df.groupBy("_block").agg(
        F.count("*").alias("_rows"), F.max(position_col).alias("_last")
    )
    window = Window.partitionBy(*[f"_block.{key}" for key in partition_by]).orderBy(
        f"_block.{block_col}"
    )
    offsets_df = with_size_stats(
        blocks_df.select(
            "_block", (F.sum("_rows").over(window) - F.col("_last")).alias("_shift")
        )
    )
    row_number = F.col(position_col) + F.col("_shift")
    return skew_join(keyed_df, offsets_df, ["_block"]).select(
        *df.drop(block_col, position_col).columns, row_number.alias(output_col)
    )
