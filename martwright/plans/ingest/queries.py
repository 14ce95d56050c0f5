"""Ingestion queries over the CSV lines stored in a folder of raw tables. All writes go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.ingest import jobs
from martwright.sources import csv_files
from martwright.sources.raw import SCHEMAS, FolderSource
from martwright.sources.warehouse import Warehouse

ORDER_SCHEMA = SCHEMAS["raw_sales_orders"]
ORDER_TABLE = "raw.delivered_orders"


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw CSV lines of all order files."""
    return (
        FolderSource(spark, folder)
        .read("raw_csv_lines")
        .where(F.col("file_name").startswith("orders/"))
    )


def typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order files with the declared schema, writing invalid records to the rejects table."""
    return jobs.load_typed(
        order_lines(spark, folder), ORDER_SCHEMA, Warehouse.scratch(spark), ORDER_TABLE
    )


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records the typed load would reject, with their line and reason, to send back to the supplier."""
    return csv_files.get_rejected_records(
        csv_files.parse_with_schema(order_lines(spark, folder), ORDER_SCHEMA)
    )


def strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load only fully valid order files, and return each file's status and total loaded amount in cents."""
    warehouse = Warehouse.scratch(spark)
    orders = jobs.load_strict(
        order_lines(spark, folder), ORDER_SCHEMA, warehouse, ORDER_TABLE
    )
    amounts = orders.groupBy("file_name").agg(
        F.sum("amount_cents").alias("loaded_cents")
    )
    return (
        warehouse.read(f"{ORDER_TABLE}_files")
        .join(amounts, "file_name", "left")
        .fillna({"loaded_cents": 0})
    )


def evolving_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load order files of every schema version into one table, including `coupon_code` from later versions."""
    schema = f"{ORDER_SCHEMA}, coupon_code string"
    return jobs.load_evolving(
        order_lines(spark, folder), schema, Warehouse.scratch(spark), ORDER_TABLE
    )


def inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each input file from all of its records."""
    return csv_files.infer_types(FolderSource(spark, folder).read("raw_csv_lines"))
