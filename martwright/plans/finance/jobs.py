"""The finance build job and the migration that backfills `refund_count` in the revenue fact table."""

from pyspark.sql import DataFrame

from martwright.operators import checks, contracts, incremental
from martwright.operators.checks import (
    AcceptedValues,
    ExpressionIsTrue,
    NotNull,
    Unique,
)
from martwright.plans.finance import models
from martwright.session import run_concurrently
from martwright.sources.raw import Source, land
from martwright.sources.warehouse import Partition, Table, Warehouse, register_view

REVENUE_TABLE = "finance.revenue"
REVENUE_V1_TABLE = "finance.revenue_v1"
REVENUE_V2_TABLE = "finance.revenue_v2"
QUARANTINE = "finance.quarantine"
TEST_RESULTS = "finance.test_results"

REQUIRED_COLUMN_TESTS = [NotNull(name) for name in models.REQUIRED_COLUMNS]
NEGATIVE_WITHOUT_REFUND_TEST = ExpressionIsTrue(
    "net_revenue_usd >= 0 OR refund_count > 0",
    "negative_without_refund",
    "net_revenue_usd",
)
DAILY_NOT_NULL_TESTS = [
    NotNull(name) for name in (*models.CUSTOMER_DAY_KEY, "net_revenue_usd")
]
_KEY_TESTS = [NotNull("revenue_key"), Unique("revenue_key", long_key=True)]


def build_payment_tests(amount_col: str) -> list[checks.Check]:
    """Build the data quality tests shared by raw and staged payments."""
    return [
        *map(NotNull, ["transaction_id", *models.CUSTOMER_DAY_KEY, amount_col]),
        Unique("transaction_id"),
        AcceptedValues("status", models.STATUSES),
    ]


def build(
    source: Source, warehouse: Warehouse, negate_refunds: bool = False
) -> DataFrame:
    """Stage raw payments, build the daily rollup, and publish the revenue fact table and its versions.

    Payments missing a required value are quarantined, and the results of all 27 tests are stored. Publishing runs
    last and enforces the contracts, so a failed or interrupted run leaves the published tables unchanged.
    """
    raw = land(source, warehouse, ["raw_transactions"]).read("raw_transactions")
    staged = register_view(models.stg_transactions(raw), "finance_stg_transactions")
    valid, quarantined = checks.quarantine(staged, REQUIRED_COLUMN_TESTS)
    daily, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.store(
                "finance.daily_revenue", models.daily_revenue(valid, negate_refunds)
            ),
            lambda: warehouse.store(QUARANTINE, quarantined),
        ],
    )
    suite = {
        "source": (raw, build_payment_tests("amount_cents")),
        "staged": (staged, [*build_payment_tests("amount_usd"), NotNull("is_refund")]),
        "daily": (daily, [*_KEY_TESTS, *DAILY_NOT_NULL_TESTS]),
        "revenue": (
            models.revenue(daily),
            [
                *_KEY_TESTS,
                *map(NotNull, models.CUSTOMER_DAY_KEY),
                NEGATIVE_WITHOUT_REFUND_TEST,
            ],
        ),
        "revenue_v1": (models.revenue_v1(daily), _KEY_TESTS),
        "revenue_v2": (models.revenue_v2(daily), _KEY_TESTS),
    }
    warehouse.store(TEST_RESULTS, checks.run_suite(suite))
    publish(daily, warehouse)
    return warehouse.read(REVENUE_TABLE)


def publish(stored_daily: DataFrame, warehouse: Warehouse) -> None:
    """Publish the fact table and both versions from the same stored rollup, enforcing each table's contract."""
    contracts.publish(
        warehouse,
        {
            REVENUE_TABLE: (models.revenue(stored_daily), models.REVENUE_CONTRACT),
            REVENUE_V1_TABLE: (
                models.revenue_v1(stored_daily),
                models.REVENUE_V1_CONTRACT,
            ),
            REVENUE_V2_TABLE: (
                models.revenue_v2(stored_daily),
                models.REVENUE_V2_CONTRACT,
            ),
        },
    )


def backfill_refund_count(fact_table: Table, transactions: DataFrame) -> set[Partition]:
    """Backfill missing `refund_count` values, enforce NOT NULL, and return the backfilled partitions. Idempotent."""
    counts = models.daily_revenue(models.filter_valid_transactions(transactions))
    backfilled_partitions = incremental.backfill_column(
        fact_table, "refund_count", counts, models.CUSTOMER_DAY_KEY
    )
    incremental.enforce_not_null(fact_table, "refund_count")
    return backfilled_partitions
