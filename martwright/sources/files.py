"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme and authority that Spark would use."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the files and folders matching a glob under `folder`, as sorted relative paths."""
    file_system, glob_path = _locate(spark, f"{folder}/{pattern}")
    prefix_length = len(qualify_path(spark, folder)) + 1
    return [
        status.getPath().toString()[prefix_length:]
        for status in file_system.globStatus(glob_path) or []
    ]


def append_entry(spark: SparkSession, folder: str, value: Any) -> None:
    """Atomically write a small value as the next numbered JSON file in `folder`, without overwriting any file."""
    file_system, entry_path = _locate(
        spark, f"{folder}/{_count_entries(spark, folder) + 1}.json"
    )
    _, temp_path = _locate(spark, f"{folder}/_unfinished-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if file_system.exists(entry_path) or not file_system.rename(temp_path, entry_path):
        raise FileExistsError(f"{folder} has another writer.")


def read_last_entry(spark: SparkSession, folder: str) -> Any:
    """Return the latest value written by `append_entry`, or None if there are no entries."""
    if not (count := _count_entries(spark, folder)):
        return None
    file_system, entry_path = _locate(spark, f"{folder}/{count}.json")
    stream = file_system.open(entry_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries using binary search to avoid listing the folder."""

    def is_missing(entry_no: int) -> bool:
        file_system, entry_path = _locate(spark, f"{folder}/{entry_no}.json")
        return not file_system.exists(entry_path)

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
