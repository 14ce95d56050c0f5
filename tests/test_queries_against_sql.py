"""Compare every query expressible in SQL with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.plans.activity import queries as activity
from martwright.plans.activity import sql as activity_sql
from martwright.plans.company import queries as company
from martwright.plans.company import sql as company_sql
from martwright.plans.finance import queries as finance
from martwright.plans.finance import sql as finance_sql
from martwright.plans.ingest import queries as ingest
from martwright.plans.ingest import sql as ingest_sql
from martwright.plans.marketing import queries as marketing
from martwright.plans.marketing import sql as marketing_sql
from martwright.plans.monitoring import queries as monitoring
from martwright.plans.monitoring import sql as monitoring_sql
from martwright.plans.sales import queries as sales
from martwright.plans.sales import sql as sales_sql
from martwright.plans.shop import queries as shop
from martwright.plans.shop import sql as shop_sql
from martwright.streaming import queries as streams
from martwright.streaming import sql as streams_sql
from tests.support import to_multiset, run_sql

EXPECTED_SQL = {
    shop.build: shop_sql.MART_TOTALS,
    shop.quality_report: shop_sql.TEST_FAILURES,
    shop.stg_customers: shop_sql.STAGED_CUSTOMERS,
    shop.stg_order_items: shop_sql.STAGED_ORDER_ITEMS,
    shop.stg_orders: shop_sql.STAGED_ORDERS,
    shop.locations: shop_sql.LOCATIONS,
    shop.products: shop_sql.PRODUCTS,
    shop.supplies: shop_sql.SUPPLIES,
    shop.order_items: shop_sql.ORDER_ITEMS,
    shop.orders: shop_sql.ORDERS,
    shop.customers: shop_sql.CUSTOMERS,
    shop.product_margins: shop_sql.PRODUCT_MARGINS,
    shop.store_daily_performance: shop_sql.STORE_DAILY_PERFORMANCE,
    activity.stg_orders: activity_sql.CURRENT_ORDERS,
    activity.daily_orders: activity_sql.DAILY_ORDERS,
    activity.incremental_build: activity_sql.INCREMENTAL_DAILY_ORDERS,
    activity.quality_report: activity_sql.TEST_FAILURES,
    activity.lookback_orders: activity_sql.LOOKBACK_ORDERS,
    activity.delete_insert: activity_sql.FACT_AFTER_DELETE_INSERT,
    activity.append_new_columns: activity_sql.FACT_WITH_RETURNED_ORDERS,
    activity.merge_upsert: activity_sql.MERGED_ORDERS,
    activity.recomputed_days: activity_sql.FACT_AFTER_RECOMPUTING_DAYS,
    activity.changed_keys: activity_sql.CHANGED_KEYS,
    activity.incremental_parity: activity_sql.DAILY_PARITY,
    activity.lookback_sizing: activity_sql.MISSED_BY_LOOKBACK,
    activity.revenue_change_trace: activity_sql.REVENUE_CHANGE_BREAKDOWN,
    activity.clustered_customer_totals: activity_sql.CUSTOMER_TOTALS,
    activity.stg_customers: activity_sql.STAGED_EXTRACTS,
    activity.customer_snapshot: activity_sql.HISTORY_WITH_DELETES,
    activity.history_by_update_time: activity_sql.HISTORY_BY_UPDATE_TIME,
    activity.history_by_comparison: activity_sql.HISTORY_BY_COMPARISON,
    activity.current_subscribers: activity_sql.CURRENT_SUBSCRIBERS,
    activity.extract_changes: activity_sql.EXTRACT_CHANGES,
    activity.orders_with_subscription_status: activity_sql.ORDERS_WITH_SUBSCRIPTION_STATUS,
    activity.subscribers_per_day: activity_sql.SUBSCRIBERS_PER_DAY,
    activity.subscription_transitions: activity_sql.SUBSCRIPTION_TRANSITIONS,
    sales.build_and_restart: sales_sql.BUILD_STATUSES,
    sales.card_flag_trial: sales_sql.ORDERS_WITH_CARD_FLAG,
    sales.quality_report: sales_sql.TEST_FAILURES,
    sales.stg_customers: sales_sql.STAGED_CUSTOMERS,
    sales.stg_orders: sales_sql.STAGED_ORDERS,
    sales.customer_summary: sales_sql.CUSTOMER_SUMMARY,
    sales.dim_customers: sales_sql.CUSTOMER_DIMENSION,
    sales.daily_sales: sales_sql.DAILY_SALES,
    sales.quarantined_orders: sales_sql.QUARANTINED_ORDERS,
    sales.negative_revenue_days: sales_sql.NEGATIVE_REVENUE_DAYS,
    sales.audited_publish: sales_sql.PUBLISHED_DAYS,
    sales.tier_migration: sales_sql.TIER_MIGRATION,
    finance.build: finance_sql.REVENUE,
    finance.quality_report: finance_sql.TEST_FAILURES,
    finance.stg_transactions: finance_sql.STAGED_TRANSACTIONS,
    finance.daily_revenue: finance_sql.DAILY_REVENUE,
    finance.revenue_versions: finance_sql.REVENUE_VERSIONS,
    finance.signed_refunds: finance_sql.REVENUE_WITH_SIGNED_REFUNDS,
    finance.negative_without_refund: finance_sql.NEGATIVE_WITHOUT_REFUND,
    finance.constraint_violations: finance_sql.CONSTRAINT_VIOLATIONS,
    finance.refund_count_backfill: finance_sql.BACKFILLED_REFUND_COUNTS,
    finance.sorted_export: finance_sql.NUMBERED_REVENUE,
    finance.legacy_reconciliation: finance_sql.MATCH_COUNTS,
    finance.unmatched_days: finance_sql.UNMATCHED_DAYS,
    finance.matched_days: finance_sql.MATCHED_DAYS,
    finance.discrepancy_causes: finance_sql.DISCREPANCY_CAUSES,
    finance.daily_agreement: finance_sql.DAILY_MATCH_RATE,
    finance.differing_rows: finance_sql.DIFFERING_ROWS,
    marketing.build: marketing_sql.REVENUE_BY_SEGMENT,
    marketing.quality_report: marketing_sql.TEST_FAILURES,
    marketing.segment_totals: marketing_sql.SEGMENT_TOTALS,
    marketing.stg_segments: marketing_sql.STAGED_SEGMENTS,
    marketing.cohort_revenue: marketing_sql.COHORT_REVENUE,
    ingest.typed_load: ingest_sql.TYPED_ORDERS,
    ingest.rejected_records: ingest_sql.REJECTED_RECORDS,
    ingest.strict_load: ingest_sql.FILE_STATUSES,
    ingest.evolving_load: ingest_sql.ORDERS_OF_ALL_LAYOUTS,
    ingest.inferred_schema: ingest_sql.INFERRED_TYPES,
    monitoring.source_freshness: monitoring_sql.SOURCE_FRESHNESS,
    monitoring.freshness_gaps: monitoring_sql.FRESHNESS_GAPS,
    monitoring.missing_payment_values: monitoring_sql.MISSING_PAYMENT_VALUES,
    monitoring.repeated_keys: monitoring_sql.DUPLICATE_KEYS,
    monitoring.unlisted_values: monitoring_sql.UNACCEPTED_VALUES,
    monitoring.orphaned_rows: monitoring_sql.ORPHANED_ROWS,
    monitoring.unbalanced_amounts: monitoring_sql.UNBALANCED_AMOUNTS,
    monitoring.amounts_out_of_range: monitoring_sql.AMOUNTS_OUT_OF_RANGE,
    activity.maintained_fact_audit: activity_sql.DRIFTED_CUSTOMER_DAYS,
    activity.set_aside_actions: activity_sql.QUARANTINE_ACTIONS,
    company.landed_loads: company_sql.LANDED_LOADS,
    company.strictly_published_marts: company_sql.STRICT_PUBLISH_STATUSES,
    company.published_layers: company_sql.PUBLISHED_LAYERS,
    company.customer_overview: company_sql.CUSTOMER_OVERVIEW,
    streams.daily_orders: activity_sql.DAILY_ORDERS,
    streams.customer_history: streams_sql.CUSTOMER_HISTORY,
    streams.csv_ingest: streams_sql.INGESTED_DAYS,
    streams.daily_revenue: streams_sql.REVENUE_OF_LATEST_PAYMENTS,
    streams.segment_revenue: streams_sql.SEGMENT_REVENUE,
    streams.customer_tiers: streams_sql.CUSTOMER_TIERS,
    streams.quality_monitor: streams_sql.HOURLY_QUALITY,
}


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since query planning dominates their runtime on small tables."""

    def run_query(query):
        result = query(spark, folder)
        return result.columns, result.collect()

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in dict.fromkeys(selected)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query",
    EXPECTED_SQL,
    ids=lambda query: f"{query.__module__.split('.')[-2]}.{query.__name__}",
)
def test_query_matches_reference_sql(query, folder, results):
    columns, rows = results[query].result()
    expected_columns, expected_rows = run_sql(folder, EXPECTED_SQL[query])
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
