"""Test reports and analyses against hand-computed results on small inputs with nulls, ties and boundary values."""

from decimal import Decimal

import pytest

from martwright.plans.activity import queries as activity
from martwright.plans.company import queries as company
from martwright.plans.finance import queries as finance
from martwright.plans.marketing import queries as marketing
from martwright.plans.sales import queries as sales
from martwright.plans.shop import queries as shop
from tests.support import to_multiset

JAN = "2025-01-01"
FEB = "2025-02-01"
MAR = "2025-03-01"
APR = "2025-04-01"
JUST_BEFORE = "2025-04-20 23:59:59.999999"
ON_THE_DOT = "2025-04-21 00:00"


@pytest.fixture
def result(spark, source_of):
    return lambda query, **tables: to_multiset(query(spark, source_of(**tables).folder))


def make_payment(
    customer, transaction_date, amount_cents, status="completed", currency="USD"
):
    return "t", customer, transaction_date, amount_cents, currency, None, status, JAN


def make_order_version(
    order_id, order_date, amount, loaded_at, customer="a", updated_at=None
):
    return (
        order_id,
        customer,
        order_date,
        "pending",
        amount,
        updated_at or loaded_at,
        loaded_at,
    )


def test_product_margins_share_rank_on_ties_and_are_null_without_price(result):
    prices = {"bun": 300, "tea": 200, "jam": 100, "gift": None}
    order_times = {"late": "2025-01-31 23:59:59.999999", "early": FEB, "undated": None}
    order_items = [("late", sku) for sku in ("bun", "bun", "tea", "jam", "gift", "BUN")]
    assert result(
        shop.product_margins,
        raw_products=[{"sku": sku, "price": price} for sku, price in prices.items()],
        raw_supplies=[
            *[("a", "", 50, True, "bun")] * 2,
            ("b", "", 100, None, "bun"),
            ("c", "", None, True, "tea"),
        ],
        raw_shop_orders=[
            {"id": order_id, "ordered_at": ordered_at}
            for order_id, ordered_at in order_times.items()
        ],
        raw_shop_items=[
            ("i", *item)
            for item in [
                *order_items,
                ("early", "jam"),
                ("undated", "jam"),
                ("gone", "jam"),
            ]
        ],
    ) == to_multiset(
        [
            (JAN, "bun", 2, 6, 4, 2, 2, 1),
            (JAN, "tea", 1, 2, 0, 0, 2, 1),
            (JAN, "jam", 1, 1, 0, 0, 1, 3),
            (JAN, "gift", 1, None, 0, 0, None, None),
            (FEB, "jam", 1, 1, 0, 0, 1, 1),
        ]
    )


def test_first_order_is_lowest_id_on_earliest_date_across_stores(result):
    assert result(
        shop.store_daily_performance,
        raw_products=[
            {"sku": product_type, "type": product_type}
            for product_type in ("food", "beverage", "Food")
        ],
        raw_shop_orders=[
            ("a", "ann", f"{JAN} 08:00", "quay", 0, 100, 500),
            ("B", "ann", f"{JAN} 20:00", None, 0, None, None),
            ("c", None, f"{JAN} 09:00", "quay", 0, 100, 300),
            ("0", "ann", None, "quay", 0, 100, 900),
        ],
        raw_shop_items=[
            ("1", "a", "food"),
            ("2", "a", "food"),
            ("3", "a", "beverage"),
            ("4", "c", "Food"),
        ],
    ) == to_multiset(
        [("quay", JAN, 2, 1, 0, 1, 1, 8, 2), (None, JAN, 1, 1, 1, 0, 0, 0, 0)]
    )


def test_tier_migration_handles_exact_thresholds_and_downgrades(result):
    order_amounts = [
        ("2024-12-31", 7499),
        ("2025-01-31", 1),
        (FEB, 6250),
        (FEB, 6250),
        (APR, -20000),
        (None, 9),
        (MAR, None),
    ]
    orders = [
        ("o", "a", day, " Completed ", cents, None) for day, cents in order_amounts
    ]
    transitions = [
        (JAN, "Bronze", "Silver"),
        (FEB, "Silver", "Gold"),
        (MAR, "Gold", "Gold"),
        (APR, "Gold", "Prospect"),
    ]
    assert result(
        sales.tier_migration,
        raw_customers=[{"id": customer_id} for customer_id in "abc"],
        raw_sales_orders=[
            *orders,
            ("o", "b", JAN, "returned", 9000, None),
            ("o", "A", JAN, "completed", 9000, None),
        ],
    ) == to_multiset(
        [
            *((*transition, 1) for transition in transitions),
            *((month, "Prospect", "Prospect", 2) for month, _, _ in transitions),
        ]
    )


def test_cohort_uses_earliest_valid_month_and_counts_inactive_customers(result):
    cohort_months = [
        ("a", "2025-03"),
        ("a", "2025-02"),
        ("a", "2025-1"),
        ("b", "2025-02"),
    ]
    cohort_months += [("c", "2025-13"), (None, "2025-02")]
    payments = [
        ("a", "2025-01-31", 100),
        ("a", APR, 300),
        ("a", "2025-04-30", -100),
        ("b", MAR, None),
        ("c", APR, 900),
    ]
    assert result(
        marketing.cohort_revenue,
        raw_segments=[
            (customer, None, None, month) for customer, month in cohort_months
        ],
        raw_transactions=[make_payment(*row) for row in payments],
    ) == to_multiset([(FEB, -1, 2, 1, 1, 1), (FEB, 2, 2, 1, 2, 3)])


def test_matched_days_keeps_duplicate_legacy_rows_and_excludes_null_join_keys(result):
    assert result(
        finance.matched_days,
        raw_transactions=[
            *[make_payment("a", JAN, 100)] * 2,
            make_payment("a", JAN, None),
            make_payment(None, JAN, 1),
        ],
        raw_legacy_revenue=[
            *[(JAN, "a", "1.99", 1)] * 2,
            (JAN, "a", None, None),
            (JAN, None, 1, 1),
            (FEB, "a", 1, 1),
        ],
    ) == to_multiset(
        [
            *[("a", JAN, Decimal("1.99"), 2, Decimal("-0.01"), 1, 2)] * 2,
            ("a", JAN, None, 2, None, None, 2),
        ]
    )


def test_classifies_discrepancy_by_first_matching_cause(result):
    payments = [
        make_payment("a", JAN, 1000, currency="usd"),
        make_payment("a", JAN, 100, " Refunded"),
    ]
    payments += [make_payment("a", JAN, 400, "failed")]
    ambiguous_payments = [
        make_payment("tie", JAN, 100, "refunded"),
        make_payment("tie", JAN, 200, "failed", "EUR"),
    ]
    legacy_amounts = [
        ("a", amount) for amount in ("15.01", "15.02", "13.01", 11, 9, None)
    ] + [("tie", 1), ("tie", 7)]
    assert result(
        finance.discrepancy_causes,
        raw_transactions=payments + ambiguous_payments,
        raw_legacy_revenue=[(JAN, *row, 1) for row in legacy_amounts],
    ) == to_multiset(
        [
            ("refund_sign", 2, Decimal("-3.99")),
            ("failed_omitted", 1, -4),
            ("both", 1, -6),
            ("currency", 1, 4),
            ("unexplained", 1, Decimal("0.02")),
        ]
    )


def test_rolling_match_rate_covers_seven_calendar_days(result):
    jan_7, jan_8 = "2025-01-07", "2025-01-08"
    assert result(
        finance.daily_agreement,
        raw_transactions=[
            make_payment("a", JAN, 100),
            make_payment("a", jan_7, 100),
            make_payment("a", jan_8, 100),
        ],
        raw_legacy_revenue=[
            (JAN, "a", "1.01", 1),
            (JAN, "a", "1.02", 1),
            (jan_7, None, 1, 1),
            (jan_8, "a", None, 1),
            (None, "a", 1, 1),
        ],
    ) == to_multiset(
        [
            (JAN, 0, 0, 2, 1, 1 / 2),
            (jan_7, 1, 1, 0, 0, 1 / 4),
            (jan_8, 0, 0, 1, 0, 1 / 3),
        ]
    )


def test_attributes_revenue_change_to_added_moved_and_repriced_orders(result):
    assert result(
        activity.revenue_change_trace,
        raw_order_versions=[
            make_order_version("repriced", JAN, 10, JUST_BEFORE),
            make_order_version("repriced", JAN, None, ON_THE_DOT),
            make_order_version("moved", JAN, 20, JUST_BEFORE),
            make_order_version("moved", None, 25, ON_THE_DOT),
            make_order_version("overtaken", JAN, 40, JUST_BEFORE),
            make_order_version("overtaken", FEB, 99, ON_THE_DOT, updated_at=APR),
            make_order_version("added", JAN, 80, ON_THE_DOT, customer=None),
        ],
    ) == to_multiset([(JAN, 70, 80, 0, 20, -10, 120), (None, 0, 0, 25, 0, 0, 25)])


def test_lookback_misses_only_versions_dated_before_window_start(result):
    late_version = make_order_version("late", "2025-03-08", 1, "2025-04-02")
    assert result(
        activity.lookback_sizing,
        raw_order_versions=[
            make_order_version("mark", "2025-03-10", 1, APR),
            make_order_version("same day", JAN, 1, f"{APR} 23:59"),
            late_version,
            late_version,
            make_order_version("late", "2025-03-09", 1, "2025-04-03"),
            make_order_version("ancient", JAN, 1, "2025-04-03"),
            make_order_version("undated", None, 1, "2025-04-03"),
        ],
    ) == to_multiset(
        [(0, 3, 2, 0.6), (1, 2, 2, 0.4), *((days, 1, 1, 0.2) for days in range(2, 31))]
    )


def test_compares_each_extract_with_previous_extract(result):
    march_extract = [
        (customer_id, "Ann", None, "active", JAN, MAR)
        for customer_id in ("changed", "silent", "touched", "undated", "away")
    ]
    updates = [
        ("changed", "ann", FEB),
        ("silent", None, JAN),
        *[("touched", "Ann", FEB)] * 2,
        ("undated", "Al", None),
    ]
    april_extract = [
        (customer_id, name, None, "active", updated_at, APR)
        for customer_id, name, updated_at in updates
    ]
    assert result(
        activity.extract_changes,
        raw_customer_extracts=[
            *march_extract,
            *april_extract,
            ("away", "", "", "", JAN, "2025-05-01"),
        ],
    ) == to_multiset(
        [
            (f"{MAR} 00:00:00", 5, 0, 0, 5, 0, 0, 0, 0),
            (f"{APR} 00:00:00", 4, 1, 1, 0, 1, 1, 2, 1),
            ("2025-05-01 00:00:00", 1, 0, 0, 1, 4, 0, 0, 0),
        ]
    )


def test_status_duration_starts_at_first_consecutive_record_with_that_status(result):
    status_histories = {
        "a": [
            ("active", JAN),
            ("active", "2025-01-20"),
            ("paused", "2025-01-20"),
            (None, f"{FEB} 12:00"),
        ],
        "b": [("active", "2025-01-31"), ("paused", None), (None, FEB), ("Active", MAR)],
    }
    extracts = [
        (customer_id, None, None, *status_record, f"2025-04-0{day}")
        for customer_id, history in status_histories.items()
        for day, status_record in enumerate(history, 1)
    ]
    assert result(
        activity.subscription_transitions, raw_customer_extracts=extracts * 2
    ) == to_multiset(
        [(FEB, "active", None, 2, 2, (31.5 + 1) / 2), (MAR, None, "Active", 1, 1, 28)]
    )


def test_customer_overview_avoids_join_fanout_across_domains(result):
    assert result(
        company.customer_overview,
        raw_customers=[{"id": customer_id} for customer_id in "abc"],
        raw_shop_orders=[
            {"id": order_id, "customer": "a", "order_total": 100} for order_id in "12"
        ],
        raw_sales_orders=[
            *[("o", "a", None, "COMPLETED ", 200, None)] * 2,
            ("p", "a", JAN, "pending", 900, None),
        ],
        raw_order_versions=[
            make_order_version("1", JAN, 9, JAN),
            make_order_version("1", JAN, 5, FEB, "b"),
            make_order_version("2", None, 9, JAN),
        ],
        raw_transactions=[
            *[make_payment("a", JAN, -300, "failed")] * 2,
            make_payment("a", None, 900),
            make_payment("c", JAN, None),
        ],
    ) == to_multiset(
        [
            ("a", 2, 4, None, -6),
            ("b", None, None, 5, None),
            ("c", None, None, None, None),
        ]
    )


def test_incremental_parity_flags_orders_before_cutoff_and_stale_rows_from_date_changes(
    result,
):
    assert result(
        activity.incremental_parity,
        raw_order_versions=[
            make_order_version("moves", "2025-01-10", 1, JUST_BEFORE),
            make_order_version("moves", "2025-01-11", 1, ON_THE_DOT),
            make_order_version("on cutoff", "2025-01-07", None, ON_THE_DOT),
            make_order_version("before cutoff", "2025-01-06", None, ON_THE_DOT),
            make_order_version("nobody's", FEB, 9, JUST_BEFORE, customer=None),
        ],
    ) == to_multiset(
        [
            ("2025-01-06", 0, 1, 0, 0, False),
            ("2025-01-07", 1, 1, 0, 0, True),
            ("2025-01-10", 1, 0, 1, 0, False),
            ("2025-01-11", 1, 1, 1, 1, True),
        ]
    )


def test_primary_key_check_counts_every_duplicate_and_ignores_null_keys(result):
    columns = [
        "customer_id",
        "transaction_date",
        "transaction_count",
        "net_revenue_usd",
    ]
    constraints = [*(f"not_null_{name}" for name in columns), "primary_key"]
    expected_violations = {
        "unfiltered": [1, 0, 0, 1, 0],
        "filtered": [0] * 5,
        "legacy": [0, 2, 1, 0, 2],
    }
    assert result(
        finance.constraint_violations,
        raw_transactions=[
            make_payment("a", JAN, 1),
            make_payment(None, JAN, 1),
            make_payment(None, JAN, 2),
            make_payment("b", JAN, None),
        ],
        raw_legacy_revenue=[
            *[(JAN, "a", 1, 1), (None, "a", 1, 1)] * 2,
            (JAN, "A", 1, None),
        ],
    ) == to_multiset(
        (candidate, name, count, not any(counts))
        for candidate, counts in expected_violations.items()
        for name, count in zip(constraints, counts)
    )
