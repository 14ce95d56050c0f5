import pytest

from martwright.operators.contracts import ContractBreach
from martwright.plans.finance import jobs as finance
from martwright.plans.finance import ledger, models, queries
from martwright.plans.marketing import jobs as marketing
from martwright.plans.marketing.models import segment_totals
from tests.support import to_multiset, files_below


def make_payment(
    transaction_id, customer_id, amount_cents, status, updated_at="2025-01-01 12:00"
):
    return (
        transaction_id,
        customer_id,
        "2025-01-01",
        amount_cents,
        "USD",
        "card",
        status,
        updated_at,
    )


PAYMENTS = [
    make_payment("1", "a", 2550, "completed"),
    make_payment("2", "b", 6000, " Refunded"),
    make_payment("3", None, 1, "failed"),
]
LEGACY_ROWS = [("2025-01-01", "a", "25.50", 1), ("2025-01-01", "b", "-60.00", 1)]
PUBLISHED_TABLES = (
    finance.REVENUE_TABLE,
    finance.REVENUE_V1_TABLE,
    finance.REVENUE_V2_TABLE,
)


def test_build_publishes_each_version_with_its_own_schema(source_of, warehouse):
    finance.build(source_of(raw_transactions=PAYMENTS), warehouse)
    current_columns, v1_columns, v2_columns = (
        set(warehouse.read(name).columns) for name in PUBLISHED_TABLES
    )
    assert current_columns == set(models.REVENUE_CONTRACT.columns)
    assert current_columns ^ v1_columns == {"refund_count"}
    assert current_columns ^ v2_columns == {
        "net_revenue_usd",
        "net_amount_usd",
        "refund_rate",
    }
    assert warehouse.read(finance.TEST_RESULTS).count() == 27
    quarantined_df = warehouse.read(finance.QUARANTINE).select(
        "transaction_id", "failed_tests"
    )
    assert to_multiset(quarantined_df) == to_multiset([("3", "not_null(customer_id)")])


@pytest.mark.parametrize(("negate_refunds", "discrepancies"), [(False, 1), (True, 0)])
def test_ledger_reconciles_only_when_refunds_are_negated(
    source_of, warehouse, negate_refunds, discrepancies
):
    source = source_of(raw_transactions=PAYMENTS, raw_legacy_revenue=LEGACY_ROWS)
    finance.build(source, warehouse, negate_refunds)
    counts = dict(ledger.reconcile_published(source, warehouse).collect())
    assert counts == {
        "in_legacy_only": 0,
        "in_new_only": 0,
        "in_both": 2,
        "value_discrepancies": discrepancies,
    }


def test_failed_finance_run_preserves_published_tables_and_skips_marketing(
    source_of, warehouse
):
    finance.build(source_of(raw_transactions=PAYMENTS), warehouse)
    files_before = [files_below(warehouse.path(name)) for name in PUBLISHED_TABLES]
    null_timestamp_source = source_of(
        raw_transactions=[make_payment("4", "c", 1, "completed", updated_at=None)]
    )
    with pytest.raises(ContractBreach, match="last_updated_at"):
        marketing.build_after_finance(null_timestamp_source, warehouse)
    assert [
        files_below(warehouse.path(name)) for name in PUBLISHED_TABLES
    ] == files_before
    assert not files_below(warehouse.path("marketing"))


def test_marketing_ranks_segments_and_rejects_incompatible_schema(source_of, warehouse):
    segments = [("a", "trial", "ads", "2024-12"), ("a", "standard", "ads", "2024-13")]
    source = source_of(raw_transactions=PAYMENTS, raw_segments=segments)
    totals = segment_totals(marketing.build_after_finance(source, warehouse)).collect()
    assert [(row.total_revenue, row.revenue_rank) for row in totals] == [
        (60.0, 1),
        (25.5, 2),
        (25.5, 2),
    ]
    assert totals[0].segment is None
    assert warehouse.read(marketing.TEST_RESULTS).count() == 10
    with pytest.raises(ContractBreach, match=r"net_revenue_usd \(missing\)"):
        marketing.build(source, warehouse, finance.REVENUE_V2_TABLE)


def test_only_current_schema_satisfies_revenue_contract(spark, odd_folder):
    verdicts_df = queries.schema_verdicts(spark, odd_folder)
    violations_df = verdicts_df.where(
        "verdict <> 'ok' AND NOT (candidate = 'legacy' AND verdict = 'missing')"
    )
    assert dict(verdicts_df.groupBy("candidate").count().collect()) == {
        "current": 9,
        "v1": 9,
        "v2": 11,
        "legacy": 11,
    }
    assert to_multiset(violations_df) == to_multiset(
        [
            ("v1", "refund_count", "bigint", None, "missing"),
            ("v2", "net_revenue_usd", "double", None, "missing"),
            ("v2", "net_amount_usd", None, "double", "extra"),
            ("v2", "refund_rate", None, "double", "extra"),
            ("legacy", "transaction_count", "bigint", "int", "wrong_type"),
            ("legacy", "revenue_date", None, "date", "extra"),
            ("legacy", "total_revenue_usd", None, "decimal(16,2)", "extra"),
        ]
    )
