"""Queries that rebuild the streaming jobs' tables in a scratch warehouse by replaying a folder of raw tables.

Each feed is split into several deliveries, and the job is stopped and resumed from its checkpoint between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import timestamp_literal
from martwright.plans.ingest.queries import ORDER_SCHEMA, ORDER_TABLE, order_lines
from martwright.sources import csv_files
from martwright.sources.raw import FolderSource
from martwright.sources.warehouse import Warehouse
from martwright.streaming import jobs, replay
from martwright.streaming.runner import StreamJob

DELIVERY_CUTOFFS = ("2025-04-11", "2025-04-21")


def _run_replay(job: StreamJob, folder: str, arrival_column: str) -> DataFrame:
    source_df = FolderSource(job.warehouse.spark, folder).read(job.feed)
    deliveries = replay.split_by_arrival(
        source_df,
        F.col(arrival_column),
        [timestamp_literal(cutoff) for cutoff in DELIVERY_CUTOFFS],
    )
    return replay.replay(job, deliveries, job.warehouse.path("landing"))


def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer-day order fact from a stream of new and corrected orders."""
    return _run_replay(jobs.DailyOrders(Warehouse.scratch(spark)), folder, "loaded_at")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 subscriber history from a stream of changes that may arrive out of order."""
    return _run_replay(
        jobs.CustomerHistory(Warehouse.scratch(spark)), folder, "extracted_at"
    )


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Build the revenue fact from a stream of payments, counting only the latest version of each."""
    return _run_replay(
        jobs.DailyRevenue(Warehouse.scratch(spark)), folder, "updated_at"
    )


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily net revenue per marketing segment from a stream of payments."""
    segments_df = FolderSource(spark, folder).read("raw_segments")
    return _run_replay(
        jobs.SegmentRevenue(Warehouse.scratch(spark), segments_df), folder, "updated_at"
    )


def customer_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime spend and loyalty tiers from a stream of web orders, ignoring redelivered rows."""
    return _run_replay(
        jobs.CustomerTiers(Warehouse.scratch(spark)), folder, "order_date"
    )


def quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates, nulls and late rows for each load hour of the order feed."""
    return _run_replay(
        jobs.QualityMonitor(Warehouse.scratch(spark)), folder, "loaded_at"
    )


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the order files in arbitrary order and return the record count, file count and total cents per day."""
    job = jobs.CsvIngest(Warehouse.scratch(spark), ORDER_TABLE, ORDER_SCHEMA)
    deliveries = replay.split_by_arrival(
        order_lines(spark, folder), F.md5("file_name"), [F.lit("5"), F.lit("a")]
    )
    orders_df = replay.replay(
        job, deliveries, job.warehouse.path("landing"), csv_files.write_lines
    )
    return orders_df.groupBy("order_date").agg(
        F.count("*").alias("records"),
        F.count_distinct("file_name").alias("files"),
        F.zeroifnull(F.sum("amount_cents")).alias("total_cents"),
    )
