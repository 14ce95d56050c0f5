from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.plans.activity import jobs, models, queries
from martwright.sources.raw import FolderSource
from martwright.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    to_multiset,
    files_below,
    files_by_partition,
    get_physical_plan,
    stop_at_statement,
    stop_before_publishing,
)

FIRST_LOAD = "2025-01-10 06:00"
SECOND_LOAD = "2025-01-12 06:00"
BETWEEN_LOADS = date(2025, 1, 11)


def make_order_version(order_id, customer, day, amount, loaded_at):
    return (
        order_id,
        customer,
        day and f"2025-01-{day:02}",
        "completed",
        amount,
        loaded_at,
        loaded_at,
    )


VERSIONS = [
    make_order_version("settled", "a", 1, 1, FIRST_LOAD),
    make_order_version("repriced late", "a", 2, 2, FIRST_LOAD),
    make_order_version("moves", "b", 10, 10, FIRST_LOAD),
    make_order_version("completed later", None, 10, 5, FIRST_LOAD),
    make_order_version("nobody's", None, 1, 5, FIRST_LOAD),
    make_order_version("repriced late", "a", 2, 20, SECOND_LOAD),
    make_order_version("before cutoff", "a", 6, 6, SECOND_LOAD),
    make_order_version("on cutoff", "a", 7, 7, SECOND_LOAD),
    make_order_version("moves", "b", 11, 10, SECOND_LOAD),
    make_order_version("completed later", "c", 10, 5, SECOND_LOAD),
    make_order_version("undated", "a", None, 5, SECOND_LOAD),
]
EXPECTED_INITIAL = [("a", 1, 1), ("a", 2, 2), ("b", 10, 10)]
EXPECTED_INCREMENTAL = [*EXPECTED_INITIAL, ("a", 7, 7), ("b", 11, 10), ("c", 10, 5)]
EXPECTED_FULL_REFRESH = [
    ("a", 1, 1),
    ("a", 2, 20),
    ("a", 6, 6),
    ("a", 7, 7),
    ("b", 11, 10),
    ("c", 10, 5),
]


@pytest.fixture
def versions(source_of, warehouse):
    """Build the fact table from the first load only, and return the full order version log."""
    source = source_of(raw_order_versions=VERSIONS)
    jobs.refresh(jobs.read_order_versions(source, BETWEEN_LOADS), warehouse)
    return jobs.read_order_versions(source)


def read_revenue(warehouse):
    return to_multiset(
        warehouse.read(jobs.FACT_TABLE).select(
            "customer_id", F.day("order_date"), "total_revenue_usd"
        )
    )


def test_lookback_keeps_stale_groups_and_misses_older_changes_until_full_refresh(
    versions, warehouse
):
    files_before = files_by_partition(jobs.get_fact_table(warehouse))
    jobs.refresh(versions, warehouse)
    assert read_revenue(warehouse) == to_multiset(EXPECTED_INCREMENTAL)
    files_after = files_by_partition(jobs.get_fact_table(warehouse))
    assert [
        day for day in sorted(files_before) if files_after[day] == files_before[day]
    ] == ["2025-01-01", "2025-01-02"]
    assert to_multiset(
        warehouse.read(jobs.QUARANTINE_TABLE).select("order_id")
    ) == to_multiset([("nobody's",), ("undated",)])

    jobs.refresh(versions, warehouse, full_refresh=True)
    assert read_revenue(warehouse) == to_multiset(EXPECTED_FULL_REFRESH)


def test_retry_after_crash_does_not_lose_or_duplicate_rows(
    versions, warehouse, monkeypatch
):
    with stop_before_publishing(monkeypatch, jobs.FACT_TABLE), pytest.raises(Stopped):
        jobs.refresh(versions, warehouse)
    assert read_revenue(warehouse) == to_multiset(EXPECTED_INITIAL)
    for _ in range(2):
        jobs.refresh(versions, warehouse)
        assert read_revenue(warehouse) == to_multiset(EXPECTED_INCREMENTAL)
        assert warehouse.read(jobs.QUARANTINE_TABLE).count() == 2


def test_recompute_days_backfills_only_requested_date_range(versions, warehouse):
    jobs.recompute_days(versions, warehouse, date(2025, 1, 6), date(2025, 1, 11))
    assert read_revenue(warehouse) == to_multiset(
        [("a", 1, 1), ("a", 2, 2), ("a", 6, 6), ("a", 7, 7), ("c", 10, 5)]
    )


def test_refresh_changed_matches_full_refresh_and_skips_unaffected_partitions(
    versions, warehouse
):
    unaffected_files = files_by_partition(jobs.get_fact_table(warehouse))["2025-01-01"]
    changes_df = jobs.refresh_changed(versions, warehouse, BETWEEN_LOADS)
    assert read_revenue(warehouse) == to_multiset(EXPECTED_FULL_REFRESH)
    assert dict(changes_df.groupBy("row_action").count().collect()) == {
        "insert": 4,
        "update": 1,
        "delete": 1,
    }
    assert (
        files_by_partition(jobs.get_fact_table(warehouse))["2025-01-01"]
        == unaffected_files
    )


def test_refresh_changed_handles_sentinel_dates(source_of, warehouse):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    source = source_of(
        raw_order_versions=[
            (day, "a", day, "pending", 1, SECOND_LOAD, SECOND_LOAD) for day in days
        ]
    )
    jobs.refresh(jobs.read_order_versions(source, BETWEEN_LOADS), warehouse)
    jobs.refresh_changed(jobs.read_order_versions(source), warehouse, BETWEEN_LOADS)
    assert to_multiset(
        warehouse.read(jobs.FACT_TABLE).select("order_date")
    ) == to_multiset(zip(days))


def test_lookback_pushes_down_date_filter_to_select_candidate_orders(source_of):
    versions_df = jobs.read_order_versions(source_of(raw_order_versions=VERSIONS))
    recent_df = models.get_current_orders_matching(
        versions_df, F.col("order_date") >= "2025-01-11"
    )
    assert "GreaterThanOrEqual(order_date,2025-01-11)" in get_physical_plan(recent_df)
    assert to_multiset(recent_df.select("order_id")) == to_multiset([("moves",)])


def test_quarantines_undated_order_updated_before_all_recent_orders(
    source_of, warehouse
):
    dated_order = ("dated", "a", "2025-04-20", "pending", 1, "2025-04-20", "2025-04-20")
    source = source_of(
        raw_order_versions=[
            dated_order,
            ("undated", "a", None, "pending", 1, "2025-04-19", "2025-04-21"),
        ]
    )
    for run_at in (date(2025, 4, 21), None):
        jobs.refresh(jobs.read_order_versions(source, run_at), warehouse)
    assert to_multiset(
        warehouse.read(jobs.QUARANTINE_TABLE).select("order_id", "reason")
    ) == to_multiset([("undated", "no_date")])


def test_each_run_quarantines_exactly_null_key_orders_and_sorts_partitions(
    spark, warehouse, sample_folder
):
    for run_at in (*queries.EARLIER_RUNS, None):
        versions_df = jobs.read_order_versions(
            FolderSource(spark, sample_folder), run_at
        )
        jobs.refresh(versions_df, warehouse)
        null_key_df = models.get_current_orders(versions_df).where(
            "customer_id IS NULL OR order_date IS NULL"
        )
        assert (
            to_multiset(warehouse.read(jobs.QUARANTINE_TABLE).drop("reason"))
            == to_multiset(null_key_df)
            != to_multiset([])
        )
        for paths in files_by_partition(jobs.get_fact_table(warehouse)).values():
            customer_ids = sum(
                sorted(
                    pq.ParquetFile(path).read()["customer_id"].to_pylist()
                    for path in paths
                ),
                [],
            )
            assert customer_ids == sorted(customer_ids)


def test_retry_after_crash_during_publish_records_quarantine_actions(
    spark, versions, warehouse, monkeypatch
):
    with stop_at_statement(
        monkeypatch, spark, "orders_set_aside SET TBLPROPERTIES"
    ), pytest.raises(Stopped):
        jobs.update_set_aside(versions, warehouse)
    jobs.update_set_aside(versions, warehouse)
    actions_df = (
        warehouse.read(jobs.QUARANTINE_ACTIONS_TABLE)
        .where("run_no > 1")
        .select("run_no", "order_id", "row_action")
    )
    assert to_multiset(actions_df) == to_multiset(
        [
            (2, "completed later", "released"),
            (2, "nobody's", "kept"),
            (2, "undated", "added"),
        ]
    )


def test_audit_detects_fact_table_drift_within_date_range(versions, warehouse):
    def run_audit(start_day, end_day):
        findings_df = jobs.audit(
            versions, warehouse, date(2025, 1, start_day), date(2025, 1, end_day)
        )
        return (
            to_multiset(findings_df.select(F.day("order_date"), "finding")),
            warehouse.read(jobs.AUDIT_STATUS_TABLE).head()[2:],
        )

    jobs.refresh(versions, warehouse)
    files_before = files_below(warehouse.path(jobs.FACT_TABLE))
    assert run_audit(2, 11) == (
        to_multiset([(2, "different"), (6, "missing"), (10, "stale")]),
        (4, 4, False),
    )
    assert run_audit(7, 10) == (to_multiset([]), (1, 1, True))
    assert files_below(warehouse.path(jobs.FACT_TABLE)) == files_before


def test_customer_snapshot_persists_one_run_per_extract(
    spark, source_of, warehouse, monkeypatch
):
    days = [f"2025-01-0{day}" for day in range(1, 9)]
    source = source_of(
        raw_customer_extracts=[("a", None, None, "active", day, day) for day in days]
    )
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    assert queries.customer_snapshot(spark, source.folder).count() == 8
    assert jobs.get_subscriber_history(warehouse).table.notes()["run_no"] == 8
