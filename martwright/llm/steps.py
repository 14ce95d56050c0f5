"""Shared pipeline steps for operators that produce one row per word of the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import make_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to `path` or the shared scratch directory with shuffle file cleanup enabled, then read it back.

    The shuffle files are no longer needed after the write. Without cleanup they would remain until garbage
    collection, accumulating across a job's steps to several times the corpus size on executor disks.
    """
    spark = df.sparkSession
    path = path or make_scratch_path(spark, "step")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def store_compacted(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance and `store` rows much smaller than their source texts, avoiding one small file per input split."""
    return store(df.hint("rebalance", *partition_cols))


def use_small_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Limit the Arrow batches sent to Python workers to `megabytes` instead of the default 64 MB.

    Each batch is held off-heap in the JVM and again in the worker, along with its result. The session setting is
    not restored, because the DataFrame that needs it is evaluated lazily.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, f"{megabytes}m")


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent rows for broadcasting, using the lowest power-of-two `count` cutoff that fits `limit`.

    At most `limit` rows are returned. Each remaining key is too rare to skew a join.
    """
    histogram = counts.groupBy(F.length(F.bin("count")) - 1).agg(F.count("*")).collect()
    min_count, remaining = 1, limit
    for exponent, num_rows in sorted(histogram, reverse=True):
        remaining -= num_rows
        if remaining < 0:
            min_count = 2 << exponent
            break
    return counts.where(F.col("count") >= min_count)
