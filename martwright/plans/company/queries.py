"""Cross-domain queries over a folder of raw tables. All writes go to a scratch warehouse."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import total
from martwright.operators.publishing import AUDIT_SCHEMA
from martwright.operators.relations import union_with_label
from martwright.plans.activity import queries as activity
from martwright.plans.company import layers
from martwright.plans.company.jobs import DailyRun
from martwright.plans.finance import jobs as finance_jobs
from martwright.plans.finance import queries as finance
from martwright.plans.marketing import jobs as marketing_jobs
from martwright.plans.monitoring.queries import AS_OF
from martwright.plans.sales import queries as sales
from martwright.plans.sales.jobs import OnBadRows
from martwright.plans.sales.models import is_completed
from martwright.plans.shop import jobs as shop_jobs
from martwright.plans.shop import queries as shop
from martwright.session import run_concurrently, create_literal_df, materialize
from martwright.sources.raw import LOAD_TIME_COLUMNS, FolderSource, land_new_loads
from martwright.sources.warehouse import Warehouse

LANDING_RUNS = (datetime(2025, 4, 29, 12), datetime(2025, 4, 30, 12))


def daily_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Run the daily pipeline in strict mode, retry once if any step is unfinished, and return the step statuses.

    The retry quarantines invalid sales rows, and publishes shop and marketing while recording their test failures.
    """
    run = DailyRun(FolderSource(spark, folder), Warehouse.scratch(spark), as_of)
    attempt = run.attempt()
    if attempt.unfinished:
        attempt = run.attempt(OnBadRows.QUARANTINE, strict=False)
    return attempt.statuses()


def landed_loads(
    spark: SparkSession, folder: str, earlier_runs: Sequence[datetime] = LANDING_RUNS
) -> DataFrame:
    """Ingest the incremental feeds at each of `earlier_runs` and now, and return row counts per run and load date."""
    source = FolderSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for run_at in (*earlier_runs, None):
        land_new_loads(source, warehouse, LOAD_TIME_COLUMNS, before=run_at)

    def summarize_loads(name: str, load_time_col: str) -> DataFrame:
        time_range_aggs = F.min(load_time_col).alias("first_loaded_at"), F.max(
            load_time_col
        ).alias("last_loaded_at")
        grouped = warehouse.read(f"raw.{name}").groupBy("run_no", "load_date")
        return grouped.agg(F.count("*").alias("landed_rows"), *time_range_aggs)

    return union_with_label(
        {
            name: summarize_loads(name, load_time_col)
            for name, load_time_col in LOAD_TIME_COLUMNS.items()
        },
        "source_table",
    )


def strictly_published_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build shop and marketing in strict mode, and return each mart's publish status and row count in the catalog."""
    source = FolderSource(spark, folder)
    warehouse = Warehouse.scratch(spark)

    def build_marketing() -> None:
        finance_jobs.build(source, warehouse)
        marketing_jobs.build(source, warehouse, strict=True)

    run_concurrently(
        spark,
        [lambda: shop_jobs.build(source, warehouse, strict=True), build_marketing],
    )
    audit_rows = []
    for domain, audit_table in {
        "shop": shop_jobs.PUBLISH_AUDIT,
        "marketing": marketing_jobs.PUBLISH_AUDIT_TABLE,
    }.items():
        for row in warehouse.read(audit_table).collect():
            table_name = warehouse.sql_name(f"{domain}.{row.model_name}")
            published_count = (
                spark.table(table_name).count()
                if spark.catalog.tableExists(table_name)
                else 0
            )
            audit_rows.append({**row.asDict(), "published_rows": published_count})
    return create_literal_df(
        spark, audit_rows, f"{AUDIT_SCHEMA}, published_rows bigint"
    )


def published_layers(
    spark: SparkSession, folder: str, first_run: date = date(2025, 4, 21)
) -> DataFrame:
    """Return the catalog inventory after a run at `first_run` and after a current run that retires `revenue_v1`."""
    source = FolderSource(spark, folder)
    target = Warehouse.scratch(spark)
    layers.publish(source, target, updated_before=first_run)
    first_inventory = materialize(layers.build_catalog_inventory(target))
    layers.publish(source, target, retire=["revenue_v1"])
    return union_with_label(
        {1: first_inventory, 2: layers.build_catalog_inventory(target)}, "run_no"
    )


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per customer, with one column for each domain's definition of revenue.

    Each domain is aggregated by customer before the join to avoid fan-out.
    """
    revenue_sources = {
        "shop_usd": (shop.stg_orders(spark, folder), "order_total"),
        "sales_usd": (
            sales.stg_orders(spark, folder).where(is_completed()),
            "order_amount_usd",
        ),
        "activity_usd": (
            activity.stg_orders(spark, folder).dropna(subset=["order_date"]),
            "gross_amount_usd",
        ),
        "finance_usd": (
            finance.stg_transactions(spark, folder).dropna(subset=["transaction_date"]),
            "amount_usd",
        ),
    }
    overview = shop.stg_customers(spark, folder).select("customer_id")
    for name, (df, amount_col) in revenue_sources.items():
        overview = overview.join(
            df.groupBy("customer_id").agg(total(amount_col).alias(name)),
            "customer_id",
            "left",
        )
    return overview
