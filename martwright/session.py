"""Spark session setup and helpers for caching and materializing intermediate results."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONCURRENT_JOBS = 8

# Enough tasks for any DataFrame that passes `is_broadcastable`, regardless of cluster size.
SMALL_INPUT_TASKS = 8

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # A build runs many short queries. These two settings reduce per-query call-site capture and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to `spark-submit` and the cluster defaults."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path that every executor can reach, under the folder named by `spark.checkpoint.dir`."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint directory as Parquet and read it back.

    The result has truncated lineage, survives executor loss and has known size statistics.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the context. Partitions lost with an executor are recomputed."""
    if df.is_cached:
        yield df
        return
    # Spark does not automatically coalesce small shuffle partitions in a cached plan.
    cached_df = (
        df.coalesce(SMALL_INPUT_TASKS) if is_broadcastable(df) else df
    ).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` to get reliable size statistics for join planning, unless it is already broadcastable.

    Spark estimates a filter or an aggregate to be as large as its input. Materializing the result lets Spark
    broadcast it when it is actually small, instead of shuffling the large side of the join.
    """
    return df if is_broadcastable(df) else materialize(df)


def literal_array(rows: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Build a literal array of structs from a small set of rows, such as labels or statuses."""
    return F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of rows without using a Python worker."""
    return spark.range(1, numPartitions=1).select(F.inline(literal_array(rows, schema)))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
