"""Reconciliation of the legacy revenue ledger with the revenue fact table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import TOTAL_TYPE, total, sum_if
from martwright.operators import contracts, reconcile
from martwright.operators.reconcile import ONE_CENT
from martwright.plans.finance import jobs, models
from martwright.plans.finance.models import CUSTOMER_DAY_KEY
from martwright.sources.raw import Source, land
from martwright.sources.warehouse import Warehouse

LEDGER_CONTRACT = contracts.Contract(
    {
        "customer_id": "string",
        "transaction_date": "date",
        "net_revenue_usd": TOTAL_TYPE,
        "transaction_count": "bigint",
    },
    primary_key=CUSTOMER_DAY_KEY,
)
"""The columns shared by the legacy ledger and the fact table."""


def to_ledger_schema(df: DataFrame) -> DataFrame:
    """Select and cast the columns of the rollup or published fact table to match `LEDGER_CONTRACT`."""
    return df.select(
        *[
            F.col(name).cast(data_type)
            for name, data_type in LEDGER_CONTRACT.columns.items()
        ]
    )


def stg_legacy(raw: DataFrame) -> DataFrame:
    """Convert the legacy ledger to the `LEDGER_CONTRACT` schema, without cleaning that would hide its errors."""
    renamed = raw.withColumnsRenamed(
        {"revenue_date": "transaction_date", "total_revenue_usd": "net_revenue_usd"}
    )
    return to_ledger_schema(renamed)


def reconcile_published(
    source: Source, warehouse: Warehouse, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Load the ledger, compare it with the published fact table without modifying either, and store match counts."""
    legacy = stg_legacy(
        land(source, warehouse, ["raw_legacy_revenue"]).read("raw_legacy_revenue")
    )
    fact = to_ledger_schema(
        contracts.read_published(warehouse, jobs.REVENUE_TABLE, models.REVENUE_CONTRACT)
    )
    counts = reconcile.summarize_matches(
        reconcile.join_for_comparison(legacy, fact, CUSTOMER_DAY_KEY),
        "net_revenue_usd",
        tolerance,
    )
    return warehouse.store("finance.reconciliation", counts)


def compare_matched_rows(legacy: DataFrame, fact: DataFrame) -> DataFrame:
    """Return both sides' revenue and transaction counts for matched rows. `revenue_diff` is legacy minus new."""
    return reconcile.join_for_comparison(
        legacy, fact, CUSTOMER_DAY_KEY, "inner"
    ).selectExpr(
        *CUSTOMER_DAY_KEY,
        "legacy.net_revenue_usd AS legacy_net_revenue_usd",
        "new.net_revenue_usd AS new_net_revenue_usd",
        f"CAST(legacy.net_revenue_usd - new.net_revenue_usd AS {TOTAL_TYPE}) AS revenue_diff",
        "legacy.transaction_count AS legacy_count",
        "new.transaction_count AS new_count",
    )


def classify_discrepancies(
    legacy: DataFrame, transactions: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Aggregate revenue discrepancies by the first legacy accounting rule that would explain them."""
    is_not_failed = ~F.col("status").eqNullSafe("failed")
    revenue_aggs_by_cause = {
        "refund_sign": total("signed_usd"),
        "failed_omitted": sum_if(is_not_failed, "amount_usd"),
        "both": sum_if(is_not_failed, "signed_usd"),
    }
    candidate_totals = (
        models.filter_valid_transactions(transactions)
        .withColumn("signed_usd", models.signed_amount())
        .groupBy(*CUSTOMER_DAY_KEY)
        .agg(
            total("amount_usd").alias("net_revenue_usd"),
            F.bool_or(F.lower("currency") != "usd").alias("has_foreign_currency"),
            *[agg_expr.alias(name) for name, agg_expr in revenue_aggs_by_cause.items()],
        )
    )
    legacy_revenue = F.col("legacy.net_revenue_usd")

    def differs_from_legacy(revenue_col: str) -> Column:
        return reconcile.exceeds_tolerance(
            legacy_revenue, F.col("new")[revenue_col], tolerance
        )

    cause = F.coalesce(
        *[F.when(~differs_from_legacy(name), name) for name in revenue_aggs_by_cause],
        F.when(F.col("new.has_foreign_currency"), "currency").otherwise("unexplained"),
    )
    return (
        reconcile.join_for_comparison(
            legacy, candidate_totals, CUSTOMER_DAY_KEY, "inner"
        )
        .where(differs_from_legacy("net_revenue_usd"))
        .groupBy(cause.alias("cause"))
        .agg(
            F.count("*").alias("pairs"),
            total(legacy_revenue - F.col("new.net_revenue_usd")).alias(
                "total_diff_usd"
            ),
        )
    )


def compute_daily_match_rate(
    legacy: DataFrame, fact: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return the daily match counts and the trailing 7-day match rate."""
    daily_counts = (
        reconcile.join_for_comparison(
            legacy.dropna(subset=["transaction_date"]), fact, CUSTOMER_DAY_KEY
        )
        .groupBy(F.col("transaction_date").alias("revenue_date"))
        .agg(*reconcile.build_match_count_aggs("net_revenue_usd", tolerance))
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    trailing_week = Window.orderBy(F.unix_date("revenue_date")).rangeBetween(-6, 0)
    matching_count = F.sum(F.expr("in_both - value_discrepancies")).over(trailing_week)
    total_count = F.sum(F.expr("in_both + in_legacy_only + in_new_only")).over(
        trailing_week
    )
    return daily_counts.withColumn("week_agreement", matching_count / total_count)
