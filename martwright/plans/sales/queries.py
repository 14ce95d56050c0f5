"""Web sales queries over a folder of raw tables. All writes go to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import sum_or_zero
from martwright.operators import checks, sketches
from martwright.plans.sales import analyses, jobs, models
from martwright.plans.sales.jobs import OnBadRows
from martwright.sources.raw import FolderSource
from martwright.sources.warehouse import Warehouse, register_view

# Tests that can fail on invalid source data, as (model, test) -> tested columns. The remaining tests either duplicate
# one of these or check an invariant that the model's own logic guarantees.
_DATA_DEPENDENT_TESTS = {
    ("stg_customers", "not_null"): ["email", "country_code"],
    ("stg_orders", "not_null"): [
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "order_amount_usd",
    ],
    ("stg_orders", "unique"): ["order_id"],
    ("stg_orders", "accepted_values"): ["order_status"],
    ("customer_summary", "not_null"): ["customer_id", "lifetime_spend_usd"],
    ("daily_sales", "not_null"): ["order_date", "gross_revenue_usd"],
    ("daily_sales", "non_negative"): ["gross_revenue_usd"],
    ("dim_customers", "not_null"): ["email"],
}


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return a view of customers with a full name and a normalised country code."""
    return register_view(
        models.stg_customers(FolderSource(spark, folder).read("raw_customers")),
        "sales_stg_customers",
    )


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return a view of web orders with dollar amounts and a normalised status and payment method."""
    return register_view(
        models.stg_orders(FolderSource(spark, folder).read("raw_sales_orders")),
        "sales_stg_orders",
    )


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return a view of completed orders aggregated by customer."""
    return register_view(
        models.customer_summary(stg_orders(spark, folder)), "sales_customer_summary"
    )


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer dimension with cleaned attributes, lifetime spend and loyalty tier."""
    mart = models.dim_customers(
        stg_customers(spark, folder), customer_summary(spark, folder)
    )
    return Warehouse.scratch(spark).store("sales.dim_customers", mart)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily order and customer counts, gross revenue and returns."""
    return Warehouse.scratch(spark).store(
        "sales.daily_sales", models.daily_sales(stg_orders(spark, folder))
    )


def build_and_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run a strict build, restart it with invalid rows quarantined, and return each model's status per attempt."""
    source = FolderSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    jobs.build(source, warehouse, "daily")
    statuses = jobs.build(source, warehouse, "daily", OnBadRows.QUARANTINE).statuses()
    return statuses.where(
        F.col("step").isin(*[model.name for model in jobs.MODELS])
    ).selectExpr("attempt", "step AS model_name", "status", "good_rows", "bad_rows")


def card_flag_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Run a trial build of the credit card flag against a stored baseline and return the trial's staged orders."""
    source = FolderSource(spark, folder)
    baseline = Warehouse.scratch(spark)
    trial = Warehouse.scratch(spark)
    jobs.build(source, baseline, "baseline", OnBadRows.KEEP)
    jobs.try_change(
        {"stg_orders": models.stg_orders_with_card_flag}, source, baseline, trial
    )
    return trial.read("sales.stg_orders")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all 31 tests without stopping on failure, store the results, and return those of the data-dependent tests."""
    source = FolderSource(spark, folder)
    suite = {
        name: (source.read(name), tests) for name, tests in jobs.SOURCE_TESTS.items()
    }
    for model in jobs.MODELS:
        suite[model.name] = (
            model.compute(*[suite[name][0] for name in model.reads]),
            model.tests,
        )
    results = Warehouse.scratch(spark).store(
        "sales.quality_report", checks.run_suite(suite)
    )
    test_keys = [
        f"{model} {test} {col}"
        for (model, test), cols in _DATA_DEPENDENT_TESTS.items()
        for col in cols
    ]
    return results.where(
        F.concat_ws(" ", "model_name", "test_name", "column_name").isin(test_keys)
    )


def quarantined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged orders that a build would quarantine, each with all of its failed tests."""
    _, invalid_df = checks.quarantine(stg_orders(spark, folder), jobs.ORDER_TESTS)
    return invalid_df


def negative_revenue_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days with negative gross revenue."""
    daily_sales_df = models.daily_sales(stg_orders(spark, folder))
    return jobs.REVENUE_NON_NEGATIVE_TEST.violations(daily_sales_df).select(
        "order_date", "gross_revenue_usd"
    )


def audited_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged order partitions that pass their tests and return the daily audit with published totals."""
    warehouse = Warehouse.scratch(spark)
    audit = jobs.publish_audited_days(stg_orders(spark, folder), warehouse)
    published_totals = (
        warehouse.read(jobs.PUBLISHED_ORDERS_TABLE)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("published_rows"),
            sum_or_zero("order_amount_usd").alias("published_usd"),
        )
    )
    return audit.join(published_totals, "order_date", "left").withColumns(
        {name: F.zeroifnull(name) for name in ("published_rows", "published_usd")}
    )


def tier_migration(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2025, 1, 1),
    months: int = 4,
) -> DataFrame:
    """Count monthly customer transitions between loyalty tiers."""
    return analyses.tier_migration(
        stg_customers(spark, folder), stg_orders(spark, folder), first_month, months
    )


def revenue_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily revenue from trend and weekday, flagging anomalies that suggest a missing or duplicate load."""
    return analyses.revenue_baseline(stg_orders(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ordering customers over trailing 1-, 7- and 30-day windows ending on each day."""
    estimates = sketches.estimate_rolling_distinct(
        stg_orders(spark, folder), "order_date", "customer_id", [1, 7, 30]
    )
    return estimates.withColumnRenamed("estimate", "customers")


def spend_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lifetime spend percentiles by country, for use in choosing tier thresholds."""
    customers = models.dim_customers(
        stg_customers(spark, folder), customer_summary(spark, folder)
    )
    estimates = sketches.estimate_percentiles(
        customers, "country_code", "lifetime_spend_usd", [25, 50, 75, 90, 99]
    )
    return estimates.selectExpr(
        "country_code",
        "pct",
        "row_count AS customers",
        "lifetime_spend_usd AS spend_usd",
    )
