from datetime import datetime

import pytest

from martwright.plans.activity import jobs as activity
from martwright.plans.company import queries
from martwright.plans.company.jobs import DailyRun
from martwright.plans.finance.sql import REVENUE
from martwright.sources.raw import land, land_new_loads
from tests.support import Stopped, to_multiset, files_below, sql_rows, stop_at_statement

NOON = datetime(2025, 1, 10, 12)
MORNING = "2025-01-10 06:00"
LAST_WEEK = "2025-01-03 06:00"
TABLES = {
    "raw_customers": [{"id": "a", "email": "a@example.test", "country": "US"}],
    "raw_shop_orders": [("1", "a", MORNING, "s", 100, 0, 100)],
    "raw_sales_orders": [("1", "a", "2025-01-10", "completed", 100, "cash")],
    "raw_order_versions": [("1", "a", "2025-01-10", "completed", 1, MORNING, MORNING)],
    "raw_customer_extracts": [("a", "Ann", None, "active", MORNING, MORNING)],
    "raw_segments": [("a", "trial", "ads", "2025-01")],
}


def make_payment(transaction_id, updated_at):
    return (
        transaction_id,
        "a",
        "2025-01-03",
        100,
        "USD",
        "cash",
        "completed",
        updated_at,
    )


def test_stale_feed_blocks_only_downstream_steps_until_refreshed(source_of, warehouse):
    first_attempt = DailyRun(
        source_of(**TABLES, raw_transactions=[make_payment("1", LAST_WEEK)]),
        warehouse,
        NOON,
    ).attempt()
    assert set(first_attempt.unfinished) == {
        "freshness.raw_transactions",
        "finance",
        "reconciliation",
        "marketing",
    }
    assert (
        "raw_transactions is stale"
        in first_attempt.outcomes["freshness.raw_transactions"].detail
    )
    assert not files_below(warehouse.path("finance"))

    files_before = [
        files_below(warehouse.path(domain)) for domain in ("shop", "sales", "activity")
    ]
    fresh_source = source_of(
        **TABLES,
        raw_transactions=[make_payment("1", LAST_WEEK), make_payment("2", MORNING)],
    )
    retry = DailyRun(fresh_source, warehouse, NOON).attempt()
    assert {
        name for name, outcome in retry.outcomes.items() if outcome.status == "built"
    } == set(first_attempt.unfinished)
    assert [
        files_below(warehouse.path(domain)) for domain in ("shop", "sales", "activity")
    ] == files_before
    mart_df = warehouse.read("marketing.revenue_by_segment")
    assert to_multiset(mart_df.select("segment", "net_revenue_usd")) == to_multiset(
        [("trial", 2)]
    )


def test_next_day_run_loads_incrementally_and_does_not_publish_failing_shop_mart(
    source_of, warehouse
):
    payments = [make_payment("1", MORNING)]
    next_morning = "2025-01-11 06:00"
    assert (
        not DailyRun(source_of(**TABLES, raw_transactions=payments), warehouse, NOON)
        .attempt()
        .unfinished
    )
    assert (
        sum(
            warehouse.read(name).count()
            for name in (
                activity.SOURCE_TEST_RESULTS_TABLE,
                activity.TEST_RESULTS_TABLE,
            )
        )
        == 14
    )

    unbalanced_orders = {
        "raw_shop_orders": [
            *TABLES["raw_shop_orders"],
            ("2", "a", next_morning, "s", 100, 0, 999),
        ]
    }
    source = source_of(
        **TABLES | unbalanced_orders,
        raw_transactions=[*payments, make_payment("2", next_morning)],
    )
    attempt = DailyRun(source, warehouse, datetime(2025, 1, 11, 12)).attempt()
    assert attempt.unfinished == ["activity", "freshness.raw_order_versions", "shop"]
    assert (
        attempt.outcomes["shop"].detail
        == "order_items held, orders failed, customers failed"
    )
    assert to_multiset(warehouse.read("shop.orders").select("order_id")) == to_multiset(
        [("1",)]
    )
    assert to_multiset(
        warehouse.read("raw.raw_transactions").select("transaction_id", "run_no")
    ) == to_multiset([("1", 1), ("2", 2)])
    assert to_multiset(
        warehouse.read("raw.raw_order_versions").select("run_no")
    ) == to_multiset([(1,)])


@pytest.fixture
def held_run(source_of, warehouse):
    invalid_tables = {
        "raw_shop_orders": [("1", "a", MORNING, "s", 100, 0, 999)],
        "raw_segments": [("a", "unheard of", "ads", "2025-01")],
    }
    run = DailyRun(
        source_of(
            **TABLES | invalid_tables, raw_transactions=[make_payment("1", MORNING)]
        ),
        warehouse,
        NOON,
    )
    assert run.attempt().unfinished == ["marketing", "shop"]
    return run


def test_non_strict_retry_publishes_pending_drafts_without_rewriting_or_retesting(
    held_run, warehouse
):
    marts = (
        "shop.order_items",
        "shop.orders",
        "shop.customers",
        "marketing.revenue_by_segment",
    )
    write_dirs = [
        f"{warehouse.path(name)}/_writes"
        for name in (*marts, "shop.test_results", "marketing.test_results")
    ]
    files_before = list(map(files_below, write_dirs))
    retry = held_run.attempt(strict=False)
    assert not retry.unfinished
    assert all(files_before) and list(map(files_below, write_dirs)) == files_before
    assert retry.outcomes["shop"].detail == "3 of 27 tests failed"
    assert retry.outcomes["marketing"].detail == "1 of 10 tests failed"
    assert to_multiset(
        warehouse.read("shop.orders").select("order_id", "order_total_cents")
    ) == to_multiset([("1", 999)])
    assert to_multiset(
        warehouse.read("marketing.revenue_by_segment").select("segment")
    ) == to_multiset([("unheard of",)])


def test_retry_rebuilds_from_reloaded_raw_tables(held_run, source_of, warehouse):
    land(source_of(**TABLES), warehouse, ["raw_shop_orders", "raw_segments"])
    retry = held_run.attempt(strict=False)
    assert retry.outcomes["shop"].detail == "0 of 27 tests failed"
    assert to_multiset(
        warehouse.read("shop.orders").select("order_id", "order_total_cents")
    ) == to_multiset([("1", 100)])
    assert to_multiset(
        warehouse.read("marketing.revenue_by_segment").select("segment")
    ) == to_multiset([("trial",)])


def test_incremental_load_is_idempotent_after_interrupted_publish(
    spark, source_of, warehouse, monkeypatch
):
    source = source_of(
        raw_transactions=[
            make_payment("1", "2025-01-10 05:00"),
            *[make_payment("2", MORNING)] * 2,
        ]
    )
    watermark_columns = {"raw_transactions": "updated_at"}
    land_new_loads(
        source, warehouse, watermark_columns, before=datetime(2025, 1, 10, 6)
    )
    with stop_at_statement(monkeypatch, spark, "SET TBLPROPERTIES"), pytest.raises(
        Stopped
    ):
        land_new_loads(source, warehouse, watermark_columns)
    for _ in range(2):
        raw_layer = land_new_loads(source, warehouse, watermark_columns)
        assert to_multiset(raw_layer.read("raw_transactions")) == to_multiset(
            source.read("raw_transactions")
        )


def test_retry_completes_daily_run_on_sample_data(spark, sample_folder):
    steps = {
        (row.attempt, row.step): row
        for row in queries.daily_run(spark, sample_folder).collect()
    }
    unfinished_steps = {
        step
        for (attempt, step), row in steps.items()
        if attempt == 1 and row.status != "built"
    }
    assert unfinished_steps == {"sales", "shop", "marketing"}
    assert steps[1, "freshness.raw_customer_extracts"].detail == "pass"
    assert all(
        steps[2, step].status == ("built" if step in unfinished_steps else "kept")
        for _, step in steps
    )
    assert steps[2, "finance"].good_rows == len(sql_rows(sample_folder, REVENUE))
