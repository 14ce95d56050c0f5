"""Jobs for the customer-day order fact table (three refresh strategies and an audit) and the subscriber snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import date_literal, is_in_period, timestamp_literal
from martwright.operators import checks, incremental
from martwright.operators.checks import NotNull, Unique
from martwright.operators.history import Snapshot, StoredHistory
from martwright.operators.skew import skew_join
from martwright.plans.activity import models, subscribers
from martwright.plans.activity.models import CUSTOMER_DAY_KEY, LOOKBACK_DAYS
from martwright.session import cached, run_concurrently, with_size_stats
from martwright.sources.raw import Source
from martwright.sources.warehouse import StagedWrite, Table, Warehouse

FACT_TABLE = "activity.daily_orders"
FACT_KEY = "customer_order_key"
QUARANTINE_TABLE = "activity.orders_set_aside"
QUARANTINE_ACTIONS_TABLE = "activity.set_aside_actions"
AUDIT_FINDINGS_TABLE = "activity.audit_findings"
AUDIT_STATUS_TABLE = "activity.audit_verdict"
TEST_RESULTS_TABLE = "activity.test_results"
SOURCE_TEST_RESULTS_TABLE = "activity.source_test_results"

_CUSTOMER_DAY_TESTS = [NotNull(name) for name in CUSTOMER_DAY_KEY]
_ORDER_TESTS = [NotNull("order_id"), Unique("order_id"), *_CUSTOMER_DAY_TESTS]
_FACT_TESTS = [NotNull(FACT_KEY), Unique(FACT_KEY, long_key=True), *_CUSTOMER_DAY_TESTS]


def get_fact_table(warehouse: Warehouse) -> Table:
    """The stored customer-day fact, partitioned by day and ordered by customer within each day."""
    return warehouse.table(
        FACT_TABLE, partition_by="order_date", cluster_by=["customer_id"]
    )


def read_order_versions(source: Source, loaded_before: date | None = None) -> DataFrame:
    """Read the staged order version log, optionally limited to versions loaded before a cutoff."""
    versions = models.stg_order_versions(source.read("raw_order_versions"))
    return (
        versions.where(models.loaded_before(loaded_before))
        if loaded_before
        else versions
    )


def build_source_test_suite(source: Source) -> checks.Suite:
    """Build the six tests that run before orders are staged. IDs must be unique within each load."""
    raw_versions_df = source.read("raw_order_versions")
    raw_extracts_df = source.read("raw_customer_extracts")
    customers_df = subscribers.stg_extracts(raw_extracts_df).distinct()
    return {
        "raw_order_versions": (
            raw_versions_df,
            [NotNull("id"), Unique("id", "loaded_at")],
        ),
        "raw_customer_extracts": (
            raw_extracts_df,
            [NotNull("id"), Unique("id", "extracted_at")],
        ),
        "stg_customers": (
            customers_df,
            [NotNull("customer_id"), Unique("customer_id", "extracted_at")],
        ),
    }


def build_test_suite(source: Source) -> checks.Suite:
    """Build all 14 domain tests: `build_source_test_suite` plus the eight `refresh` tests, applied to all orders."""
    orders_df = with_size_stats(models.get_current_orders(read_order_versions(source)))
    model_suite = {
        "stg_orders": (orders_df, _ORDER_TESTS),
        "daily_orders": (models.daily_orders(orders_df), _FACT_TESTS),
    }
    return {**build_source_test_suite(source), **model_suite}


def refresh(
    versions: DataFrame,
    warehouse: Warehouse,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
    further_measures: Sequence[Column] = (),
) -> None:
    """Run one incremental load. The first run, or a `full_refresh`, builds the entire fact table.

    Later runs re-aggregate only orders dated within `lookback_days` of the table's latest date and upsert the results.
    This is cheap, but misses older corrections and leaves a stale row when all of a group's orders move to other
    groups; `recompute_days` and `refresh_changed` fix both. Orders missing a customer or date are quarantined.
    """
    fact_table = get_fact_table(warehouse)
    watermark = _get_latest_load_time(versions)
    is_full_rebuild = full_refresh or not fact_table.exists()
    if is_full_rebuild:
        stg_orders_df = recent_df = warehouse.store(
            "activity.stg_orders", models.get_current_orders(versions)
        )
    else:
        is_recent = F.col("order_date") >= date_literal(
            incremental.get_lookback_cutoff(fact_table, lookback_days)
        )
        orders_df = models.get_current_orders_matching(
            versions, is_recent | _is_after_quarantine_watermark(warehouse)
        )
        stg_orders_df = warehouse.store("activity.stg_orders", orders_df)
        recent_df = stg_orders_df.where(is_recent)

    def stage_and_test() -> StagedWrite:
        batch_df = models.daily_orders(recent_df, *further_measures)
        if is_full_rebuild:
            staged = fact_table.draft(batch_df)
        else:
            staged = fact_table.draft(
                incremental.delete_insert(
                    fact_table.read().where(is_recent), batch_df, [FACT_KEY]
                ),
                replacing=(),
            )
        suite = {
            "stg_orders": (stg_orders_df, _ORDER_TESTS),
            "daily_orders": (staged.read(), _FACT_TESTS),
        }
        results_df = warehouse.store(TEST_RESULTS_TABLE, checks.run_suite(suite))
        checks.require_passed(results_df.where(F.col("model_name") == "daily_orders"))
        return staged

    staged, _ = run_concurrently(
        warehouse.spark,
        [
            stage_and_test,
            lambda: _update_quarantine(stg_orders_df, watermark, warehouse),
        ],
    )
    staged.publish()


def update_set_aside(versions: DataFrame, warehouse: Warehouse) -> None:
    """Sync the quarantine table with the orders currently missing a customer or date. `refresh` also does this.

    Checks every order loaded since the last run, regardless of order date. Added, kept and released orders are
    logged to `QUARANTINE_ACTIONS_TABLE` under this run's `run_no`.
    """
    watermark = _get_latest_load_time(versions)
    _update_quarantine(
        models.get_current_orders_matching(
            versions, _is_after_quarantine_watermark(warehouse)
        ),
        watermark,
        warehouse,
    )


def audit(
    versions: DataFrame,
    warehouse: Warehouse,
    start: date,
    end: date,
    table_name: str = FACT_TABLE,
) -> DataFrame:
    """Reconcile a fact table against a rebuild for dates in `[start, end)`, without modifying the table.

    Writes and returns the findings: each stale, missing or different customer-day, with order count and revenue from
    both sides. Also writes each side's row count for the range and a `passed` flag to `AUDIT_STATUS_TABLE`.
    """
    in_range = is_in_period("order_date", start, end)
    rebuilt_df = models.daily_orders(
        models.get_current_orders_matching(versions, in_range)
    )
    measures = F.struct("total_orders", "total_revenue_usd")
    actual_df, expected_df = (
        df.where(in_range).select(*CUSTOMER_DAY_KEY, measures.alias(side))
        for side, df in {
            "stored": warehouse.read(table_name),
            "rebuilt": rebuilt_df,
        }.items()
    )
    finding = F.when(F.isnull("rebuilt"), "stale").when(F.isnull("stored"), "missing")
    joined_df = actual_df.join(expected_df, CUSTOMER_DAY_KEY, "full")
    with cached(
        joined_df.withColumn(
            "finding", finding.when(F.col("stored") != F.col("rebuilt"), "different")
        )
    ) as joined_df:
        status_df = joined_df.agg(
            date_literal(start).alias("start_date"),
            date_literal(end).alias("end_date"),
            F.count("stored").alias("stored_rows"),
            F.count("rebuilt").alias("rebuilt_rows"),
            (F.count("finding") == 0).alias("passed"),
        )
        warehouse.store(AUDIT_STATUS_TABLE, status_df)
        findings_df = joined_df.dropna(subset="finding").selectExpr(
            *CUSTOMER_DAY_KEY,
            "finding",
            "stored.total_orders AS stored_orders",
            "stored.total_revenue_usd AS stored_revenue_usd",
            "rebuilt.total_orders AS rebuilt_orders",
            "rebuilt.total_revenue_usd AS rebuilt_revenue_usd",
        )
        return warehouse.store(AUDIT_FINDINGS_TABLE, findings_df)


def recompute_days(
    versions: DataFrame, warehouse: Warehouse, start: date, end: date
) -> None:
    """Recompute and overwrite the fact table's partitions in `[start, end)` from the current orders."""
    in_range = is_in_period("order_date", start, end)
    rebuilt_df = models.daily_orders(
        models.get_current_orders_matching(versions, in_range)
    )
    _test_and_publish(
        incremental.stage_date_range_overwrite(
            get_fact_table(warehouse), rebuilt_df, start, end
        )
    )


def refresh_changed(
    versions: DataFrame, warehouse: Warehouse, loaded_since: date
) -> DataFrame:
    """Apply order changes since `loaded_since` to the fact table and return the stored change set.

    Only the partitions for each changed order's old and new dates are rewritten, regardless of age. If the table was
    correct as of `loaded_since`, the result equals a full rebuild.
    """
    fact_table = get_fact_table(warehouse)
    incoming_ids_df = with_size_stats(
        versions.where(~models.loaded_before(loaded_since))
        .select("order_id")
        .distinct()
    )
    states_df = models.get_old_and_new_orders(
        skew_join(versions, incoming_ids_df, ["order_id"], "semi"), loaded_since
    )
    changed_df = states_df.where(~F.equal_null("old", "new"))
    partitions = fact_table.partitions_of(
        changed_df.selectExpr(
            "explode(array(old.order_date, new.order_date)) AS order_date"
        )
    )

    in_partitions = F.col("order_date").isin(
        [date_literal(day) for day in partitions if day]
    )
    orders_df = models.get_current_orders_matching(versions, in_partitions).where(
        in_partitions
    )
    staged = fact_table.draft(models.daily_orders(orders_df), replacing=partitions)
    compare_cols = [*CUSTOMER_DAY_KEY, "total_orders", "total_revenue_usd"]
    change_set_df = incremental.compute_change_set(
        fact_table.read(partitions).select(*compare_cols),
        staged.read().select(*compare_cols),
        CUSTOMER_DAY_KEY,
    )
    stored_change_set_df = warehouse.store(
        "activity.daily_order_changes", change_set_df
    )
    _test_and_publish(staged)
    return stored_change_set_df


def get_subscriber_history(
    warehouse: Warehouse, rules: Snapshot = subscribers.SNAPSHOT_CONFIG
) -> StoredHistory:
    """Return the stored subscriber history."""
    return StoredHistory(warehouse, "activity.customer_history", rules)


def snapshot(
    source: Source,
    warehouse: Warehouse,
    up_to: date | str | None = None,
    rules: Snapshot = subscribers.SNAPSHOT_CONFIG,
) -> list[str]:
    """Apply new subscriber extracts through `up_to` (inclusive) and return the timestamps of late-arriving ones."""
    extracts_df = subscribers.stg_extracts(source.read("raw_customer_extracts"))
    eligible_df = (
        extracts_df.where(F.col("extracted_at") <= timestamp_literal(up_to))
        if up_to
        else extracts_df
    )
    return get_subscriber_history(warehouse, rules).apply(eligible_df)


def _is_after_quarantine_watermark(warehouse: Warehouse) -> Column:
    """Return a predicate for versions loaded after the quarantine table's watermark."""
    watermark = warehouse.table(QUARANTINE_TABLE).notes().get("last_load")
    return (
        F.col("loaded_at") > timestamp_literal(watermark) if watermark else F.lit(True)
    )


def _get_latest_load_time(versions: DataFrame) -> str | None:
    """Return the latest `loaded_at`. Call before reading orders so the next run reprocesses any concurrent load."""
    return versions.agg(F.max("loaded_at").cast("string")).head()[0]


def _update_quarantine(
    incoming_df: DataFrame, watermark: str | None, warehouse: Warehouse
) -> None:
    """Update the quarantine from the last completed run's actions, so an interrupted run's output is ignored."""
    table = warehouse.table(QUARANTINE_TABLE)
    action_log = warehouse.table(QUARANTINE_ACTIONS_TABLE, partition_by="run_no")
    last_run = table.notes().get("run_no", 0)
    is_quarantined = F.col("row_action") != "released"
    quarantined_df = (
        action_log.read({str(last_run)}).where(is_quarantined)
        if last_run
        else incoming_df.limit(0)
    )
    actions_df = models.compute_quarantine_actions(
        quarantined_df, incoming_df
    ).withColumn("run_no", F.lit(last_run + 1))
    staged = action_log.draft(actions_df, replacing={str(last_run + 1)}, gather=False)
    staged.publish()
    table.write(
        staged.read().where(is_quarantined).drop("row_action", "run_no"),
        run_no=last_run + 1,
        last_load=watermark,
    )


def _test_and_publish(staged: StagedWrite) -> None:
    """Test and publish a staged write. The key includes the date, so only rewritten partitions need testing."""
    checks.enforce_suite({"daily_orders": (staged.read(), _FACT_TESTS)})
    staged.publish()
