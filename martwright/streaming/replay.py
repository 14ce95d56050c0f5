"""Rebuild a streaming job's table by replaying archived rows one delivery at a time."""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame

from martwright.streaming.runner import StreamJob


def split_by_arrival(
    rows: DataFrame, arrival: Column, cutoffs: Sequence[Column]
) -> list[DataFrame]:
    """Split `rows` into deliveries at the ascending `cutoffs`. Rows with a null `arrival` go in the last delivery."""
    inner_ranges = [
        (arrival >= start) & (arrival < end) for start, end in pairwise(cutoffs)
    ]
    predicates = [
        arrival < cutoffs[0],
        *inner_ranges,
        (arrival >= cutoffs[-1]) | arrival.isNull(),
    ]
    return [rows.where(predicate) for predicate in predicates]


def land_rows(rows: DataFrame, folder: str) -> None:
    """Write `rows` to a landing folder as Parquet files."""
    rows.write.parquet(folder)


def replay(
    job: StreamJob,
    deliveries: Iterable[DataFrame],
    folder: str,
    write_fn: Callable[[DataFrame, str], None] = land_rows,
) -> DataFrame:
    """Write each delivery under a new `folder`, run the job to completion after each, and return its final table."""
    for index, delivery_df in enumerate(deliveries):
        write_fn(delivery_df, f"{folder}/delivery-{index}")
        job.start(job.watch(folder)).awaitTermination()
    return job.read()
