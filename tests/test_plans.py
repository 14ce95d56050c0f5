"""Test the physical plan properties that queries need to scale to large tables."""

import pytest

from martwright.operators import checks, skew
from martwright.plans.activity import queries as activity
from martwright.plans.company import queries as company
from martwright.plans.finance import queries as finance
from martwright.plans.ingest import queries as ingest
from martwright.plans.marketing import queries as marketing
from martwright.plans.monitoring import queries as monitoring
from martwright.plans.sales import queries as sales
from martwright.plans.shop import queries as shop
from martwright.sources.raw import FolderSource
from tests.support import to_multiset, get_physical_plan, setting


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query",
    [
        activity.incremental_parity,
        activity.lookback_sizing,
        activity.orders_with_subscription_status,
        activity.subscribers_per_day,
        company.customer_overview,
        finance.daily_agreement,
        ingest.inferred_schema,
        marketing.cohort_revenue,
        monitoring.hot_keys,
        monitoring.orphaned_rows,
        sales.tier_migration,
        shop.product_margins,
        shop.store_daily_performance,
    ],
)
def test_plan_has_no_cartesian_joins_or_python_udfs(spark, sample_folder, query):
    plan = get_physical_plan(query(spark, sample_folder))
    assert [
        node for node in ("Cartesian", "NestedLoop", "Python", "Pandas") if node in plan
    ] == []


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_folder):
    plan = get_physical_plan(sales.negative_revenue_days(spark, sample_folder))
    assert "ReadSchema: struct<order_date:date,status:string,amount_cents:int>" in plan
    assert "Or(LessThan(order_total,0)" in get_physical_plan(
        monitoring.amounts_out_of_range(spark, sample_folder)
    )
    assert "PushedFilters: [Or(Or(Or(IsNull(" in get_physical_plan(
        monitoring.missing_payment_values(spark, sample_folder)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_semi_join_prefilters_unmatched_rows_before_shuffle(spark):
    df = spark.range(5000).selectExpr("-id AS other", "id")
    keys_df = spark.range(0, 6000, 70)
    assert to_multiset(skew.semi_join(df, keys_df)) == to_multiset(
        (-n, n) for n in range(0, 5000, 70)
    )
    assert skew.prefilter_with_bitmap(df, keys_df).count() < 250


def test_deduplication_uses_partial_aggregation_and_one_shuffle(spark, sample_folder):
    plan = get_physical_plan(activity.stg_orders(spark, sample_folder))
    assert "partial_max_by" in plan and plan.count("Exchange") == 1


def test_surrogate_keys_are_hashed_after_aggregation(spark, sample_folder):
    after_shuffle, before_shuffle = get_physical_plan(
        finance.daily_revenue(spark, sample_folder)
    ).split("Exchange")
    assert "revenue_key" in after_shuffle and "md5" not in before_shuffle


def test_history_and_transitions_share_one_shuffle_by_customer(spark, sample_folder):
    plan = get_physical_plan(activity.subscription_transitions(spark, sample_folder))
    assert plan.count("Exchange hashpartitioning(customer_id, 8)") == 1


@pytest.mark.usefixtures("nothing_is_small")
def test_customer_overview_joins_reuse_aggregation_partitioning(spark, sample_folder):
    plan = get_physical_plan(company.customer_overview(spark, sample_folder))
    assert (
        plan.count("Exchange hashpartitioning(customer_id") == 5
        and "Broadcast" not in plan
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_unique_and_foreign_key_checks_share_parent_key_shuffle(spark, sample_folder):
    orders, items = map(
        FolderSource(spark, sample_folder).read, ["raw_shop_orders", "raw_shop_items"]
    )
    suite = {
        "orders": (orders, [checks.Unique("id")]),
        "items": (items, [checks.ForeignKey("order_id", orders, "id")]),
    }
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan = get_physical_plan(checks.run_suite(suite))
    assert plan.count("ReusedExchange") == 1 and plan.count("FileScan") == 2
