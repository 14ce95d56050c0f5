"""Shop queries over a folder of raw tables. All writes go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.money import register_sql_functions
from martwright.operators import checks
from martwright.plans.shop import jobs, models
from martwright.sources.raw import FolderSource
from martwright.sources.warehouse import Warehouse


def _create_staging_models(spark: SparkSession, folder: str) -> jobs.StagingModels:
    return jobs.StagingModels(FolderSource(spark, folder), Warehouse.scratch(spark))


def build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test all six marts, and return the row count and dollar total of each."""
    return jobs.build(FolderSource(spark, folder), Warehouse.scratch(spark))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure count of each shop data quality test without writing any marts.

    Item order dates and customer order numbers are not computed because no test uses them.
    """
    staging = _create_staging_models(spark, folder)
    items_df = staging.priced_items()
    marts = {
        "order_items": items_df,
        "orders": models.with_item_totals(staging.orders, items_df),
        "customers": models.customers(staging.customers, staging.orders),
    }
    return checks.run_suite(jobs.build_test_suite(staging, marts)).drop("column_name")


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers staging view with standardized column names."""
    return _create_staging_models(spark, folder).customers


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order items staging view with standardized column names."""
    return _create_staging_models(spark, folder).order_items


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders staging view in cents and dollars, and register `cents_to_dollars` for use in SQL."""
    register_sql_functions(spark)
    return _create_staging_models(spark, folder).orders


def locations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the store files and publish the location dimension."""
    staging = _create_staging_models(spark, folder)
    return staging.warehouse.store("shop.locations", staging.locations)


def products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product dimension, with dollar prices and food and drink flags."""
    staging = _create_staging_models(spark, folder)
    return staging.warehouse.store("shop.products", staging.products)


def supplies(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each supply's cost per product, with a surrogate key."""
    staging = _create_staging_models(spark, folder)
    return staging.warehouse.store("shop.supplies", staging.supplies)


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Publish order items enriched with order date, product attributes and supply cost."""
    staging = _create_staging_models(spark, folder)
    return staging.warehouse.store("shop.order_items", staging.item_mart())


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish orders with their cost, food and drink item counts and per-customer sequence number."""
    staging = _create_staging_models(spark, folder)
    return staging.warehouse.store(
        "shop.orders", models.orders(staging.orders, staging.priced_items())
    )


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish customers with lifetime order count and spend, classified as new or returning."""
    staging = _create_staging_models(spark, folder)
    return staging.warehouse.store(
        "shop.customers", models.customers(staging.customers, staging.orders)
    )


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by monthly margin after supply costs."""
    staging = _create_staging_models(spark, folder)
    order_items_df = staging.item_mart()
    return models.product_margins(order_items_df, staging.products, staging.supplies)


def store_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue, first-time orders and food and drink mix per store."""
    staging = _create_staging_models(spark, folder)
    return models.store_daily_performance(
        models.with_item_totals(staging.orders, staging.priced_items())
    )
