"""Freshness, data quality and profiling queries over a folder of raw tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import TOTAL_TYPE
from martwright.functions.text import concat_key
from martwright.operators import sketches
from martwright.operators.checks import (
    AcceptedValues,
    Equals,
    ForeignKey,
    NotNull,
    RowCheck,
    Unique,
)
from martwright.operators.freshness import Thresholds, find_load_gaps
from martwright.operators.relations import union_with_label
from martwright.plans.finance import models as finance
from martwright.plans.marketing.models import SEGMENTS
from martwright.plans.monitoring import feeds
from martwright.plans.sales import models as sales
from martwright.plans.shop import jobs as shop_jobs
from martwright.plans.shop import models as shop
from martwright.sources.raw import FolderSource
from martwright.sources.warehouse import Warehouse

AS_OF = datetime(2025, 5, 1, 12)


@dataclass(frozen=True)
class InRange(RowCheck):
    """Custom row check that requires every value to lie between two inclusive bounds."""

    column: str
    lowest: int
    highest: int
    name: str = "in_range"

    def fails(self) -> Column:
        return ~F.col(self.column).between(self.lowest, self.highest)


def source_freshness(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the freshness status of each monitored feed."""
    return feeds.build_freshness_report(
        FolderSource(spark, folder), as_of, Thresholds()
    )


def freshness_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return historical gaps in the order feeds that exceeded a freshness threshold."""
    source = FolderSource(spark, folder)
    timestamp_columns = {
        "raw_shop_orders": "ordered_at",
        "raw_order_versions": "loaded_at",
    }
    gaps = {
        name: find_load_gaps(source.read(name), column, Thresholds())
        for name, column in timestamp_columns.items()
    }
    return union_with_label(gaps, "source_table")


def missing_payment_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each null required column in each payment record."""
    required_columns = [
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount_cents",
    ]
    payments = (
        FolderSource(spark, folder)
        .read("raw_transactions")
        .select(*required_columns, "updated_at")
    )
    null_columns = F.array(
        *[F.when(NotNull(name).fails(), name) for name in required_columns]
    )
    incomplete_payments = payments.where(
        reduce(or_, [NotNull(name).fails() for name in required_columns])
    )
    return incomplete_payments.select(
        F.explode(null_columns).alias("column_name"), "*"
    ).dropna(subset=["column_name"])


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate key values in tables whose key should be unique."""
    source = FolderSource(spark, folder)
    keys = {
        "raw_shop_items": F.col("id"),
        "raw_supplies": concat_key("id", "sku"),
        "raw_sales_orders": F.col("id"),
        "raw_transactions": F.col("transaction_id"),
        "raw_segments": F.col("customer_id"),
    }
    key_values = {
        name: source.read(name).select(key.alias("key_value"))
        for name, key in keys.items()
    }
    return Unique("source_table", "key_value").violations(
        union_with_label(key_values, "source_table")
    )


def unlisted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct statuses and segments that fail their accepted-values checks."""
    source = FolderSource(spark, folder)
    orders = sales.stg_orders(source.read("raw_sales_orders"))
    payments = source.read("raw_transactions")
    payment_status_check = AcceptedValues("status", finance.STATUSES)
    violations = {
        "order_status": AcceptedValues("order_status", sales.ORDER_STATUSES).violations(
            orders
        ),
        "raw_transaction_status": payment_status_check.violations(payments),
        "transaction_status": payment_status_check.violations(
            finance.stg_transactions(payments)
        ),
        "segment": AcceptedValues("segment", SEGMENTS).violations(
            source.read("raw_segments")
        ),
    }
    return union_with_label(violations, "check_name")


def orphaned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop items that reference a missing order and shop orders that reference a missing customer."""
    source = FolderSource(spark, folder)
    orders = source.read("raw_shop_orders")

    def find_orphans(
        child_df: DataFrame, foreign_key: str, parent_df: DataFrame
    ) -> DataFrame:
        child_keys = child_df.select(
            F.col("id").alias("child_id"), F.col(foreign_key).alias("missing_key")
        )
        return ForeignKey("missing_key", parent_df, "id").violations(child_keys)

    violations = {
        "item_order": find_orphans(source.read("raw_shop_items"), "order_id", orders),
        "order_customer": find_orphans(
            orders, "customer", source.read("raw_customers")
        ),
    }
    return union_with_label(violations, "check_name")


def unbalanced_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop orders and customers whose stated amount does not reconcile with its components."""
    staging = shop_jobs.StagingModels(
        FolderSource(spark, folder), Warehouse.scratch(spark)
    )
    orders_with_item_totals = shop.with_item_totals(
        staging.orders, staging.priced_items()
    )
    customers = shop.customers(staging.customers, staging.orders)

    def find_mismatches(check: Equals, df: DataFrame, key: str) -> DataFrame:
        return check.violations(df).select(
            F.col(key).alias("row_id"),
            F.col(check.column).cast(TOTAL_TYPE).alias("stated_usd"),
            F.expr(check.expression).cast(TOTAL_TYPE).alias("computed_usd"),
        )

    violations = {
        "order_total": find_mismatches(
            shop_jobs.ORDER_TOTAL_TEST, staging.orders, "order_id"
        ),
        "items_subtotal": find_mismatches(
            shop_jobs.ITEMS_SUBTOTAL_TEST, orders_with_item_totals, "order_id"
        ),
        "customer_spend": find_mismatches(
            shop_jobs.LIFETIME_SPEND_TEST, customers, "customer_id"
        ),
    }
    return union_with_label(violations, "check_name")


def amounts_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders and payments whose amount in cents is outside the expected range."""
    source = FolderSource(spark, folder)
    range_checks = {
        "raw_shop_orders": ("id", InRange("order_total", 0, 20_000)),
        "raw_sales_orders": ("id", InRange("amount_cents", 0, 30_000)),
        "raw_transactions": ("transaction_id", InRange("amount_cents", 1, 30_000)),
    }
    violations = {
        name: check.violations(source.read(name)).select(
            F.col(key).alias("row_id"),
            F.col(check.column).cast("bigint").alias("amount_cents"),
            F.when(F.col(check.column) < check.lowest, "below")
            .otherwise("above")
            .alias("side"),
        )
        for name, (key, check) in range_checks.items()
    }
    return union_with_label(violations, "source_table")


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for every column of the large sources, to help choose tests."""
    source = FolderSource(spark, folder)
    tables = (
        "raw_shop_orders",
        "raw_shop_items",
        "raw_sales_orders",
        "raw_transactions",
    )
    return union_with_label(
        {name: sketches.profile_columns(source.read(name)) for name in tables},
        "source_table",
    )


def hot_keys(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Return customer and product keys frequent enough to cause skew when used as partition keys."""
    source = FolderSource(spark, folder)
    keys = {
        "raw_order_versions": "customer_id",
        "raw_transactions": "customer_id",
        "raw_shop_orders": "customer",
        "raw_shop_items": "sku",
    }
    heavy_hitters = {
        name: sketches.find_heavy_hitters(source.read(name), key, min_share)
        for name, key in keys.items()
    }
    return union_with_label(heavy_hitters, "source_table")
