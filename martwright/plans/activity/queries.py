"""Subscriber activity queries over a folder of raw tables. All writes go to a scratch warehouse.

The order version log retains every load, so a table can be built as of `last_run` and then updated with one of the
incremental strategies.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import PRECISE_TOTAL_TYPE
from martwright.functions.times import date_literal, is_in_period
from martwright.operators import checks, history, incremental, reconcile
from martwright.plans.activity import jobs, models, subscribers
from martwright.plans.activity.models import CUSTOMER_DAY_KEY, LOOKBACK_DAYS
from martwright.session import materialize, with_size_stats
from martwright.sources import layouts
from martwright.sources.raw import FolderSource
from martwright.sources.warehouse import Warehouse, register_view

LAST_RUN = date(2025, 4, 21)
EARLIER_RUNS = (date(2025, 4, 1), date(2025, 4, 11), LAST_RUN)

_TOTALS_COLUMNS = [*CUSTOMER_DAY_KEY, "total_orders", "total_revenue_usd"]
_VERSION = ["customer_id", *subscribers.TRACKED_COLUMNS]


def _read_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.read_order_versions(FolderSource(spark, folder))


def _get_orders_as_of(versions: DataFrame, as_of: date) -> DataFrame:
    return models.get_current_orders(versions.where(models.loaded_before(as_of)))


def _build_warehouse_as_of(versions: DataFrame, as_of: date) -> Warehouse:
    """Create a scratch warehouse with the fact table built from the versions loaded before `as_of`."""
    warehouse = Warehouse.scratch(versions.sparkSession)
    jobs.get_fact_table(warehouse).write(
        models.daily_orders(_get_orders_as_of(versions, as_of))
    )
    return warehouse


def _get_orders_since(versions: DataFrame, cutoff: date) -> DataFrame:
    is_recent = F.col("order_date") >= date_literal(cutoff)
    return models.filter_valid_orders(
        models.get_current_orders_matching(versions, is_recent).where(is_recent)
    )


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return a staging view with the latest version of each order."""
    return register_view(
        models.get_current_orders(_read_order_versions(spark, folder)).drop(
            "loaded_at"
        ),
        "activity_stg_orders",
    )


def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh the customer-day fact table from the latest version of each order."""
    warehouse = Warehouse.scratch(spark)
    jobs.refresh(_read_order_versions(spark, folder), warehouse, full_refresh=True)
    return jobs.get_fact_table(warehouse).read()


def _replay_runs(
    source: FolderSource, earlier_runs: Sequence[date], job: Callable[..., None]
) -> Warehouse:
    """Run `job` as of each date in `earlier_runs`, then on all loads, and return the resulting warehouse."""
    warehouse = Warehouse.scratch(source.spark)
    for run_at in (*earlier_runs, None):
        job(jobs.read_order_versions(source, run_at), warehouse)
    return warehouse


def incremental_build(
    spark: SparkSession, folder: str, earlier_runs: Sequence[date] = EARLIER_RUNS
) -> DataFrame:
    """Return the fact table after an incremental run at each of `earlier_runs` and a final run on all loads."""
    return _replay_runs(FolderSource(spark, folder), earlier_runs, jobs.refresh).read(
        jobs.FACT_TABLE
    )


def maintained_fact_audit(
    spark: SparkSession,
    folder: str,
    start: date = date(2025, 3, 1),
    end: date = date(2025, 5, 1),
) -> DataFrame:
    """Return the customer-days where the incremental fact table differs from a full rebuild."""
    source = FolderSource(spark, folder)
    return jobs.audit(
        jobs.read_order_versions(source),
        _replay_runs(source, EARLIER_RUNS, jobs.refresh),
        start,
        end,
    )


def set_aside_actions(
    spark: SparkSession, folder: str, earlier_runs: Sequence[date] = EARLIER_RUNS
) -> DataFrame:
    """Return each run's quarantine actions (added, kept or released) for orders missing a customer or a date."""
    actions = _replay_runs(
        FolderSource(spark, folder), earlier_runs, jobs.update_set_aside
    ).read(jobs.QUARANTINE_ACTIONS_TABLE)
    return actions.select(
        "run_no",
        "order_id",
        "row_action",
        "reason",
        *CUSTOMER_DAY_KEY,
        "gross_amount_usd",
        "updated_at",
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the failures of each data quality test on the domain's sources, staging models and fact table."""
    return checks.run_suite(jobs.build_test_suite(FolderSource(spark, folder)))


def lookback_orders(
    spark: SparkSession, folder: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return the orders in the next incremental run's lookback window, deriving the cutoff from the fact table."""
    versions = _read_order_versions(spark, folder)
    cutoff = incremental.get_lookback_cutoff(
        jobs.get_fact_table(_build_warehouse_as_of(versions, last_run)), LOOKBACK_DAYS
    )
    return (
        _get_orders_since(versions, cutoff)
        .drop("loaded_at")
        .withColumn("cutoff_date", date_literal(cutoff))
    )


def delete_insert(
    spark: SparkSession, folder: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Apply a reaggregated batch to the fact table with delete+insert by key, and label each row with its action."""
    versions = _read_order_versions(spark, folder)
    fact = jobs.get_fact_table(_build_warehouse_as_of(versions, last_run))
    existing_keys = materialize(fact.read().select(*CUSTOMER_DAY_KEY))
    batch = with_size_stats(
        models.daily_orders(
            _get_orders_since(
                versions, incremental.get_lookback_cutoff(fact, LOOKBACK_DAYS)
            )
        )
    )
    incremental.stage_delete_insert(fact, batch, CUSTOMER_DAY_KEY).publish()
    return incremental.with_row_action(
        fact.read().select(*_TOTALS_COLUMNS),
        existing_keys,
        batch,
        CUSTOMER_DAY_KEY,
        "replaced",
    )


def append_new_columns(
    spark: SparkSession, folder: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return the fact table after a run adds `returned_orders`. Older rows are not backfilled and read as null."""
    versions = _read_order_versions(spark, folder)
    warehouse = _build_warehouse_as_of(versions, last_run)
    returned_orders = F.count_if(F.col("order_status") == "returned").alias(
        "returned_orders"
    )
    jobs.refresh(versions, warehouse, further_measures=[returned_orders])
    return (
        jobs.get_fact_table(warehouse)
        .read()
        .select(*_TOTALS_COLUMNS, "returned_orders")
    )


def merge_upsert(
    spark: SparkSession, folder: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Upsert the orders loaded since `last_run` into the orders table, and label each row with its action."""
    versions = _read_order_versions(spark, folder)
    orders = Warehouse.scratch(spark).table(
        "activity.orders", partition_by="order_date"
    )
    orders.write(_get_orders_as_of(versions, last_run).drop("loaded_at"))
    existing_keys = materialize(orders.read().select("order_id"))
    batch = with_size_stats(
        models.get_current_orders(versions.where(~models.loaded_before(last_run))).drop(
            "loaded_at"
        )
    )
    incremental.merge_into(orders, batch, ["order_id"])
    return incremental.with_row_action(
        orders.read(), existing_keys, batch, ["order_id"], "updated"
    )


def recomputed_days(
    spark: SparkSession,
    folder: str,
    last_run: date = LAST_RUN,
    start: date = date(2025, 4, 10),
    end: date = date(2025, 4, 25),
) -> DataFrame:
    """Return the fact table after overwriting the days from `start` (inclusive) to `end` (exclusive)."""
    versions = _read_order_versions(spark, folder)
    warehouse = _build_warehouse_as_of(versions, last_run)
    jobs.recompute_days(versions, warehouse, start, end)
    in_range = is_in_period("order_date", start, end)
    return (
        jobs.get_fact_table(warehouse)
        .read()
        .select(*_TOTALS_COLUMNS, in_range.alias("recomputed"))
    )


def changed_keys(
    spark: SparkSession, folder: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Apply all changes to the fact table, however late they arrived, and return the change set."""
    versions = _read_order_versions(spark, folder)
    return jobs.refresh_changed(
        versions, _build_warehouse_as_of(versions, last_run), last_run
    ).selectExpr(
        *CUSTOMER_DAY_KEY,
        "row_action",
        "old.total_orders AS old_orders",
        "old.total_revenue_usd AS old_revenue_usd",
        "new.total_orders AS new_orders",
        "new.total_revenue_usd AS new_revenue_usd",
    )


def incremental_parity(
    spark: SparkSession, folder: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Reconcile the incremental fact table with a full rebuild by day to detect stale and missing rows."""
    versions = _read_order_versions(spark, folder)
    target = models.daily_orders(_get_orders_as_of(versions, last_run))
    rebuilt = models.daily_orders(models.get_current_orders(versions))
    batch = incremental.filter_to_lookback_window(
        rebuilt, target, "order_date", LOOKBACK_DAYS
    )
    tables = {
        "incremental": incremental.delete_insert(target, batch, CUSTOMER_DAY_KEY),
        "rebuilt": rebuilt,
    }
    renamed = {
        name: table.withColumnRenamed("total_revenue_usd", "revenue_usd")
        for name, table in tables.items()
    }
    return reconcile.compare_totals(renamed, "order_date", "revenue_usd")


def lookback_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """How many late order versions each lookback from 0 to 30 days would miss."""
    return models.lookback_sizing(_read_order_versions(spark, folder))


def revenue_change_trace(
    spark: SparkSession, folder: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Break down each day's revenue change since `last_run` into new, moved and repriced orders."""
    return models.revenue_change_breakdown(
        _read_order_versions(spark, folder), last_run
    )


def clustered_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table bucketed by customer and sorted by date, then aggregate per customer without a shuffle."""
    fact_df = models.daily_orders(
        models.get_current_orders(_read_order_versions(spark, folder))
    ).select(*_TOTALS_COLUMNS)
    path = Warehouse.scratch(spark).path("activity.orders_by_customer")
    return (
        layouts.write_clustered(
            fact_df, path, distribute_by="customer_id", sort_by=["order_date"]
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_revenue_usd")
            .cast(PRECISE_TOTAL_TYPE)
            .alias("total_revenue_usd"),
        )
    )


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return a staging view of all subscriber extracts with the domain's column names."""
    raw = FolderSource(spark, folder).read("raw_customer_extracts")
    return register_view(subscribers.stg_extracts(raw), "activity_stg_customers")


def customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Run one snapshot per extract and return the SCD Type 2 subscriber history, tracking hard deletes."""
    source = FolderSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for extracted_at in history.get_extract_timestamps(
        source.read("raw_customer_extracts")
    ) or [None]:
        jobs.snapshot(source, warehouse, up_to=extracted_at)
    versions = jobs.get_subscriber_history(warehouse).read()
    return versions.select(
        "customer_id",
        "version_no",
        *subscribers.TRACKED_COLUMNS,
        "updated_at",
        "valid_from",
        "valid_to",
    )


def _backfill_history(
    spark: SparkSession, folder: str, rules: history.Snapshot
) -> history.StoredHistory:
    warehouse = Warehouse.scratch(spark)
    jobs.snapshot(FolderSource(spark, folder), warehouse, rules=rules)
    return jobs.get_subscriber_history(warehouse, rules)


def history_by_update_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history table with the timestamp strategy, without treating missing customers as deleted."""
    stored_history = _backfill_history(
        spark, folder, subscribers.SNAPSHOT_CONFIG_WITHOUT_DELETES
    )
    return stored_history.read().select(*_VERSION, "valid_from", "valid_to")


def history_by_comparison(
    spark: SparkSession,
    folder: str,
    compared: Sequence[str] = subscribers.TRACKED_COLUMNS,
) -> DataFrame:
    """Build the history table with the check-columns strategy, for sources with unreliable update timestamps."""
    stored_history = _backfill_history(
        spark,
        folder,
        history.Snapshot("customer_id", history.CheckColumnsStrategy(compared)),
    )
    return stored_history.read().select(*_VERSION, "valid_from", "valid_to")


def current_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscriber's current version from the history table, excluding deleted subscribers."""
    return (
        _backfill_history(spark, folder, subscribers.SNAPSHOT_CONFIG)
        .current()
        .select(*_VERSION, "updated_at")
    )


def extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each extract for duplicates, deletions and changes that the timestamp strategy would miss."""
    return subscribers.summarize_extract_changes(stg_customers(spark, folder))


def orders_with_subscription_status(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to its customer's subscription status as of the order's `updated_at`."""
    orders = stg_orders(spark, folder).select(
        "order_id", "customer_id", "gross_amount_usd", "updated_at"
    )
    versions = subscribers.SNAPSHOT_CONFIG_WITHOUT_DELETES.versions(
        stg_customers(spark, folder)
    )
    statuses = versions.select(
        "customer_id", "subscription_status", "valid_from", "valid_to"
    )
    joined = history.join_as_of(
        with_size_stats(orders), statuses, "customer_id", at="updated_at"
    )
    return joined.select(*orders.columns, "subscription_status", "valid_from")


def subscribers_per_day(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 5, 1),
) -> DataFrame:
    """Count subscribers by status at the start of each day."""
    versions = subscribers.SNAPSHOT_CONFIG.versions(stg_customers(spark, folder))
    counts = history.count_active_versions_per_day(
        versions, "subscription_status", first_day, last_day
    )
    return counts.withColumnsRenamed({"day": "status_date", "versions": "customers"})


def subscription_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize subscription status transitions by month, such as cancellations and reactivations."""
    versions = subscribers.SNAPSHOT_CONFIG_WITHOUT_DELETES.versions(
        stg_customers(spark, folder)
    )
    return subscribers.status_transitions(versions)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group subscriber accounts by shared emails to find duplicates that the ID uniqueness test misses."""
    return subscribers.linked_accounts(stg_customers(spark, folder))
