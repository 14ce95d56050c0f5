from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.plans.sales import jobs, models, queries
from martwright.plans.sales.jobs import OnBadRows
from martwright.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    to_multiset,
    files_below,
    frame,
    stop_before_publishing,
)

CUSTOMERS = [
    {"id": key, "email": f"{key}@example.test", "country": "us"} for key in ("a", "b")
]
ORDERS = [
    ("1", "a", "2025-01-01", "completed", 9000, "Credit_Card"),
    ("2", "b", "2025-01-02", "pending", 100, None),
]
BAD_ORDER = ("3", "a", "2025-01-02", "lost", None, None)


def statuses(build_result):
    return {name: outcome.status for name, outcome in build_result.outcomes.items()}


def test_tier_thresholds_are_inclusive(spark, source_of):
    tiers = {
        20000: "Gold",
        19999: "Silver",
        7500: "Silver",
        7499: "Bronze",
        1: "Bronze",
        0: "Prospect",
        -1: "Prospect",
    }
    source = source_of(
        raw_customers=[{"id": cents} for cents in [*tiers, "no orders"]],
        raw_sales_orders=[
            ("o", cents, None, " COMPLETED ", cents, None) for cents in tiers
        ],
    )
    actual = dict(
        queries.dim_customers(spark, source.folder)
        .select("customer_id", "customer_tier")
        .collect()
    )
    assert actual == {str(cents): tier for cents, tier in tiers.items()} | {
        "no orders": "Prospect"
    }


def test_clean_in_place_build_skips_raw_copy_and_passes_all_31_checks(
    source_of, warehouse
):
    source = replace(
        source_of(raw_customers=CUSTOMERS, raw_sales_orders=ORDERS), in_place=True
    )
    assert set(statuses(jobs.build(source, warehouse, "monday")).values()) == {"built"}
    assert not files_below(warehouse.path("raw"))
    suite_names = ["sources", *(model.name for model in jobs.MODELS)]
    results = [
        row.status
        for name in suite_names
        for row in warehouse.read(f"sales.test_results.{name}").collect()
    ]
    assert results == ["pass"] * 31


def test_restart_builds_only_unfinished_models_and_quarantines_bad_rows(
    source_of, warehouse
):
    source = source_of(raw_customers=CUSTOMERS, raw_sales_orders=[*ORDERS, BAD_ORDER])
    first_run = jobs.build(source, warehouse, "monday")
    assert first_run.unfinished == [
        "customer_summary",
        "daily_sales",
        "dim_customers",
        "stg_orders",
    ]
    assert not warehouse.table("sales.stg_orders").exists()

    original_files = files_below(warehouse.path("sales.stg_customers")) | files_below(
        warehouse.path("raw")
    )
    second_run = jobs.build(source, warehouse, "monday", OnBadRows.QUARANTINE)
    assert statuses(second_run) == {
        "load": "kept",
        "stg_customers": "kept",
    } | dict.fromkeys(first_run.unfinished, "built")
    assert (
        files_below(warehouse.path("sales.stg_customers"))
        | files_below(warehouse.path("raw"))
        == original_files
    )
    assert to_multiset(
        warehouse.read("sales.quarantine.stg_orders").select("order_id", "failed_tests")
    ) == to_multiset(
        [("3", "not_null(order_amount_usd); accepted_values(order_status)")]
    )
    assert to_multiset(
        warehouse.read("sales.daily_sales").select("order_date", "total_orders")
    ) == to_multiset([("2025-01-01", 1), ("2025-01-02", 1)])


def test_clean_run_clears_previously_quarantined_rows(source_of, warehouse):
    jobs.build(source_of(raw_sales_orders=[BAD_ORDER]), warehouse, "monday")
    assert warehouse.read("sales.quarantine.stg_orders").count() == 1
    jobs.build(source_of(raw_sales_orders=ORDERS), warehouse, "tuesday")
    assert warehouse.read("sales.quarantine.stg_orders").isEmpty()


def test_build_finishes_independent_models_before_raising(
    source_of, warehouse, monkeypatch
):
    source = source_of(raw_customers=CUSTOMERS, raw_sales_orders=ORDERS)
    with stop_before_publishing(
        monkeypatch, "sales.customer_summary"
    ), pytest.RaisesGroup(Stopped):
        jobs.build(source, warehouse, "monday")
    retry_statuses = statuses(jobs.build(source, warehouse, "monday"))
    assert [name for name, status in retry_statuses.items() if status != "kept"] == [
        "customer_summary",
        "dim_customers",
    ]


def test_try_change_rebuilds_only_affected_models_and_preserves_baseline(
    spark, source_of, warehouse, tmp_path
):
    source = source_of(raw_customers=CUSTOMERS, raw_sales_orders=ORDERS)
    jobs.build(source, warehouse, "baseline", OnBadRows.KEEP)
    baseline_files = files_below(warehouse.root)
    sandbox = Warehouse(spark, str(tmp_path / "trial"), f"trial_{warehouse.prefix}")

    card_flag_diff = jobs.try_change(
        {"stg_orders": models.stg_orders_with_card_flag}, source, warehouse, sandbox
    )
    assert dict(card_flag_diff.collect()) == {
        "stg_orders": 0,
        "customer_summary": 0,
        "daily_sales": 0,
        "dim_customers": 0,
    }
    assert to_multiset(
        sandbox.read("sales.stg_orders").select("order_id", "is_credit_card")
    ) == to_multiset([("1", 1), ("2", 0)])
    assert sandbox.table("sales.test_results.dim_customers").exists()
    assert not sandbox.table("sales.stg_customers").exists()

    def build_with_lower_gold_threshold(customers, summary):
        return models.dim_customers(
            customers, summary, models.LoyaltyThresholds(gold_from=Decimal(90))
        )

    threshold_diff = jobs.try_change(
        {"dim_customers": build_with_lower_gold_threshold}, source, warehouse, sandbox
    )
    assert dict(threshold_diff.collect()) == {"dim_customers": 2}
    assert files_below(warehouse.root) == baseline_files


def test_try_change_rejects_unknown_models_and_baseline_as_target(source_of, warehouse):
    with pytest.raises(ValueError, match="stg_refunds"):
        jobs.try_change(
            {"stg_refunds": models.stg_orders}, source_of(), warehouse, warehouse
        )
    with pytest.raises(ValueError, match="folder of its own"):
        jobs.try_change(
            {"stg_orders": models.stg_orders}, source_of(), warehouse, warehouse
        )


def test_partition_failing_audit_keeps_previously_published_rows(spark, warehouse):
    jobs.publish_audited_days(
        models.stg_orders(frame(spark, "raw_sales_orders", ORDERS)), warehouse
    )
    updated_orders = frame(spark, "raw_sales_orders", [*ORDERS, BAD_ORDER]).withColumn(
        "amount_cents", F.lit(700)
    )
    audit = jobs.publish_audited_days(models.stg_orders(updated_orders), warehouse)
    assert to_multiset(audit) == to_multiset(
        [("2025-01-01", 1, 0, "published"), ("2025-01-02", 2, 1, "held")]
    )
    published = warehouse.read(jobs.PUBLISHED_ORDERS_TABLE)
    assert to_multiset(published.select("order_id", "order_amount_usd")) == to_multiset(
        [("1", 7), ("2", 1)]
    )
