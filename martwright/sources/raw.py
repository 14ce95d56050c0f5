"""Raw table schemas, source readers and ingestion into the warehouse's raw layer."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.times import timestamp_literal
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse

SCHEMAS = {
    "raw_customers": (
        "id string, name string, first_name string, last_name string, email string, signup_date date, country string"
    ),
    "raw_products": "sku string, name string, type string, price int, description string",
    "raw_supplies": "id string, name string, cost int, perishable boolean, sku string",
    "raw_shop_orders": (
        "id string, customer string, ordered_at timestamp_ntz, store_id string, "
        "subtotal bigint, tax_paid bigint, order_total bigint"
    ),
    "raw_shop_items": "id string, order_id string, sku string",
    "raw_sales_orders": (
        "id string, customer_id string, order_date date, status string, amount_cents int, payment_method string"
    ),
    "raw_order_versions": (
        "id string, customer_id string, order_date date, status string, amount decimal(16,2), "
        "updated_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "raw_customer_extracts": (
        "id string, name string, email string, subscription_status string, "
        "updated_at timestamp_ntz, extracted_at timestamp_ntz"
    ),
    "raw_transactions": (
        "transaction_id string, customer_id string, transaction_date date, amount_cents int, currency string, "
        "payment_method string, status string, updated_at timestamp_ntz"
    ),
    "raw_legacy_revenue": (
        "revenue_date date, customer_id string, total_revenue_usd decimal(16,2), transaction_count int"
    ),
    "raw_segments": "customer_id string, segment string, acquisition_channel string, cohort_month string",
    "raw_csv_lines": "file_name string, line_no bigint, line string",
}

LOAD_TIME_COLUMNS = {
    "raw_order_versions": "loaded_at",
    "raw_customer_extracts": "extracted_at",
    "raw_transactions": "updated_at",
}
"""The load timestamp column of each append-only feed."""

LEGACY_COLUMN_NAMES = {"customer_id": "user_id"}
"""Column names in older feeds, used as a fallback when the declared column is missing."""


class Source(ABC):
    """Base class for raw table sources. Jobs read tables by logical name and always get the declared schema."""

    spark: SparkSession
    in_place: bool = False
    """Whether the tables are immutable during a run and its retries, so jobs can read them without a copy."""

    @abstractmethod
    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its original source schema."""

    def read(self, name: str) -> DataFrame:
        """Read a table and conform it to its declared schema. A missing column raises an error."""
        source_df = self.read_as_stored(name)
        source_cols = {column.lower() for column in source_df.columns}
        cast_exprs = []
        for field in StructType.fromDDL(SCHEMAS[name]):
            source_col = (
                field.name
                if field.name in source_cols
                else LEGACY_COLUMN_NAMES.get(field.name, field.name)
            )
            cast_exprs.append(
                f"CAST({source_col} AS {field.dataType.simpleString()}) AS {field.name}"
            )
        return source_df.selectExpr(*cast_exprs)


@dataclass(frozen=True)
class FolderSource(Source):
    """Source backed by a folder with one Parquet file or dataset, `<name>.parquet`, per table."""

    spark: SparkSession
    folder: str
    in_place: bool = False

    def read_as_stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


@dataclass(frozen=True)
class CatalogSource(Source):
    """Source backed by a database in one of the session's catalogs."""

    spark: SparkSession
    database: str
    in_place: bool = False

    def read_as_stored(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


@dataclass(frozen=True)
class RawLayer(Source):
    """Source backed by the tables that `land` has copied into a warehouse."""

    warehouse: Warehouse

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def read_as_stored(self, name: str) -> DataFrame:
        return self.warehouse.read(f"raw.{name}")


def get_landed_source(source: Source, warehouse: Warehouse) -> Source:
    """Return the source to read after `land`: the raw layer, or `source` itself if it is read in place."""
    return source if source.in_place else RawLayer(warehouse)


def land(source: Source, warehouse: Warehouse, names: Iterable[str]) -> Source:
    """Snapshot tables into the warehouse's raw layer so that all steps and retries of a run see the same rows."""
    landed_source = get_landed_source(source, warehouse)

    def copy_table(name: str) -> None:
        warehouse.table(f"raw.{name}").write(
            source.read(name), run_no=0, landed_up_to=None
        )

    if source != landed_source:
        run_concurrently(warehouse.spark, [partial(copy_table, name) for name in names])
    return landed_source


def land_new_loads(
    source: Source,
    warehouse: Warehouse,
    load_times: Mapping[str, str],
    before: datetime | None = None,
) -> Source:
    """Append rows loaded after each feed's high watermark, and earlier than `before`, to the raw layer.

    `load_times` maps each feed to its load timestamp column. Rows are partitioned by `load_date` and `run_no`, so
    earlier runs are never rewritten and a retry replaces the output of an interrupted run.
    """
    landed_source = get_landed_source(source, warehouse)

    def append_new_rows(name: str, load_time_col: str) -> None:
        table = warehouse.table(f"raw.{name}", partition_by=["load_date", "run_no"])
        metadata, df = table.notes(), source.read(name)
        run_no = metadata.get("run_no", 0) + 1
        watermark = metadata.get("landed_up_to")
        if before:
            df = df.where(F.col(load_time_col) < timestamp_literal(before))
        if watermark:
            df = df.where(F.col(load_time_col) > timestamp_literal(watermark))
        df = df.withColumns(
            {"load_date": F.col(load_time_col).cast("date"), "run_no": F.lit(run_no)}
        )
        staged_write = table.draft(df, replacing=() if run_no > 1 else None)
        (max_load_time,) = (
            staged_write.read().agg(F.max(load_time_col).cast("string")).head()
        )
        staged_write.publish(run_no=run_no, landed_up_to=max_load_time or watermark)

    if source != landed_source:
        run_concurrently(
            warehouse.spark,
            [partial(append_new_rows, *feed) for feed in load_times.items()],
        )
    return landed_source
