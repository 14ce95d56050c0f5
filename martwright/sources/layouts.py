"""Sinks that control physical data layout through bucketing and sorting."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.operators.skew import add_row_number_by_block
from martwright.session import get_shuffle_partitions
from martwright.sources import files
from martwright.sources.warehouse import drop_external_table

# Spark pads part file numbers to five digits, so file name order matches row order only up to this many files.
MAX_SORTED_FILES = 100_000


def write_clustered(
    df: DataFrame,
    path: str,
    distribute_by: str,
    sort_by: Sequence[str],
    table_name: str | None = None,
) -> DataFrame:
    """Write a bucketed table to a new folder under `path`, register it in the catalog as `table_name` and return it.

    Rows with the same `distribute_by` value go to one file, sorted by `sort_by`, so aggregations and joins on that
    column avoid a shuffle. The input should be at a grain with no skewed keys, such as one row per customer and day.
    An existing table with the same name stays readable until the new one is fully written.
    """
    spark = df.sparkSession
    write_id = uuid.uuid4().hex
    staging_table = f"{table_name or 'clustered'}_{write_id}"
    num_buckets = get_shuffle_partitions(spark)
    writer = (
        df.repartition(num_buckets, distribute_by)
        .write.bucketBy(num_buckets, distribute_by)
        .sortBy(*sort_by)
    )
    writer.saveAsTable(
        staging_table,
        format="parquet",
        path=files.qualify_path(spark, f"{path}/_writes/{write_id}"),
    )
    if table_name:
        if spark.catalog.tableExists(table_name):
            drop_external_table(spark, table_name)
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table_name}")
    return spark.table(table_name or staging_table)


def write_sorted(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Write Parquet files to a new `path`, globally sorted when read in file name order, and return their scan."""
    spark = df.sparkSession
    file_count = min(get_shuffle_partitions(spark), MAX_SORTED_FILES)
    df.repartitionByRange(file_count, *order_by).sortWithinPartitions(
        *order_by
    ).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def add_row_number_in_file_order(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a 1-based row number column to a Parquet scan, ordered by file name and row index."""
    indexed_df = scan_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    return add_row_number_by_block(
        indexed_df, [], "_file", "_index", output_col
    ).select(output_col, *scan_df.columns)
