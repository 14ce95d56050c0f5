"""Finance queries over a folder of raw tables. All writes go to a scratch warehouse."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import date_literal
from martwright.operators import checks, contracts, reconcile
from martwright.plans.finance import jobs, ledger, models
from martwright.plans.finance.models import CUSTOMER_DAY_KEY
from martwright.session import create_literal_df
from martwright.sources import layouts
from martwright.sources.raw import FolderSource, land
from martwright.sources.warehouse import Warehouse, register_view

logger = logging.getLogger(__name__)


def stg_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the view of payments with dollar amounts, normalized codes and a refund flag."""
    raw = FolderSource(spark, folder).read("raw_transactions")
    return register_view(models.stg_transactions(raw), "finance_stg_transactions")


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the view of valid payments aggregated by customer and day, using exact decimals."""
    return register_view(
        models.daily_revenue(
            models.filter_valid_transactions(stg_transactions(spark, folder))
        ),
        "finance_daily_revenue",
    )


def build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the finance build and return the published revenue fact table."""
    return jobs.build(FolderSource(spark, folder), Warehouse.scratch(spark))


def signed_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue fact table with refunds subtracted, regardless of their sign in the source."""
    return models.revenue(
        models.daily_revenue(
            models.filter_valid_transactions(stg_transactions(spark, folder)),
            negate_refunds=True,
        )
    )


def revenue_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both versions of the fact table and return their union, filling missing columns with null."""
    warehouse = Warehouse.scratch(spark)
    jobs.publish(
        warehouse.store("finance.daily_revenue", daily_revenue(spark, folder)),
        warehouse,
    )
    published = contracts.read_consistent_snapshot(warehouse, jobs.REVENUE_TABLE)
    v1 = published[jobs.REVENUE_V1_TABLE].withColumn("version_no", F.lit(1))
    v2 = published[jobs.REVENUE_V2_TABLE].withColumn("version_no", F.lit(2))
    *leading_cols, last_col = models.REVENUE_CONTRACT.columns
    combined = v1.unionByName(v2, allowMissingColumns=True)
    return combined.select(
        "version_no", *leading_cols, "net_amount_usd", "refund_rate", last_col
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test the raw payments, staged payments and daily rollup without quarantining rows, and store the failures."""
    raw = FolderSource(spark, folder).read("raw_transactions")
    staged = models.stg_transactions(raw)
    suite = {
        "source": (raw, jobs.build_payment_tests("amount_cents")),
        "staged": (staged, jobs.build_payment_tests("amount_usd")),
        "daily": (
            models.daily_revenue(staged),
            [*jobs.DAILY_NOT_NULL_TESTS, jobs.NEGATIVE_WITHOUT_REFUND_TEST],
        ),
    }
    return Warehouse.scratch(spark).store(
        "finance.quality_report", checks.run_suite(suite)
    )


def negative_without_refund(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer-days with negative net revenue and no refunds."""
    violations = jobs.NEGATIVE_WITHOUT_REFUND_TEST.violations(
        models.revenue(daily_revenue(spark, folder))
    )
    return violations.select(*CUSTOMER_DAY_KEY, "net_revenue_usd", "refund_count")


def schema_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check four tables against the revenue contract, publish those that pass, and return per-column results."""
    daily = daily_revenue(spark, folder)
    warehouse = Warehouse.scratch(spark)
    candidates = {
        "current": models.revenue(daily),
        "v1": models.revenue_v1(daily),
        "v2": models.revenue_v2(daily),
        "legacy": FolderSource(spark, folder).read_as_stored("raw_legacy_revenue"),
    }
    results = []
    for name, df in candidates.items():
        results += [
            {"candidate": name, **result._asdict()}
            for result in models.REVENUE_CONTRACT.compare(df)
        ]
        try:
            contracts.publish(
                warehouse, {jobs.REVENUE_TABLE: (df, models.REVENUE_CONTRACT)}
            )
        except contracts.ContractBreach as exc:
            logger.info("Refused the candidate %s: %s", name, exc)
    schema = "candidate string, column_name string, expected_type string, actual_type string, verdict string"
    return create_literal_df(spark, results, schema)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Check three revenue tables against the not-null and primary key constraints, and write only those that pass."""
    warehouse = Warehouse.scratch(spark)
    legacy, fact = _load_ledgers(spark, folder)
    unfiltered = ledger.to_ledger_schema(
        models.daily_revenue(stg_transactions(spark, folder))
    )
    candidates = {"unfiltered": unfiltered, "filtered": fact, "legacy": legacy}
    test_results = checks.run_suite(
        {
            name: (df, ledger.LEDGER_CONTRACT.constraints())
            for name, df in candidates.items()
        }
    )
    constraint_results = warehouse.store(
        "finance.constraint_results",
        test_results.selectExpr(
            "model_name AS candidate",
            "if(test_name = 'not_null', 'not_null_' || column_name, test_name) AS constraint_name",
            "failures AS violations",
            "max(failures) OVER (PARTITION BY model_name) = 0 AS accepted",
        ),
    )
    for (name,) in sorted(
        constraint_results.where("accepted").select("candidate").distinct().collect()
    ):
        warehouse.store("finance.ledger", candidates[name])
    return constraint_results


def refund_count_backfill(
    spark: SparkSession, folder: str, added_on: date = date(2025, 4, 1)
) -> DataFrame:
    """Write the fact table with `refund_count` from `added_on` onward, backfill earlier days, and enforce NOT NULL."""
    fact = models.revenue(daily_revenue(spark, folder))
    fact = fact.select(
        *CUSTOMER_DAY_KEY, "transaction_count", "net_revenue_usd", "refund_count"
    )
    table = Warehouse.scratch(spark).table(
        jobs.REVENUE_TABLE, partition_by="transaction_date"
    )
    predates_column = F.col("transaction_date") < date_literal(added_on)
    table.write(fact.where(predates_column).drop("refund_count"))
    table.write(fact.where(~predates_column), replacing=())
    backfilled_partitions = jobs.backfill_refund_count(
        table, stg_transactions(spark, folder)
    )
    return table.read().withColumn(
        "backfilled",
        F.col("transaction_date").cast("string").isin(backfilled_partitions),
    )


def sorted_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact table sorted by date and customer, and return its rows numbered in file order."""
    sort_cols = ["transaction_date", "customer_id"]
    fact = models.revenue(daily_revenue(spark, folder)).select(
        *sort_cols, "transaction_count", "net_revenue_usd"
    )
    export = layouts.write_sorted(
        fact, Warehouse.scratch(spark).path("finance.revenue_export"), sort_cols
    )
    return layouts.add_row_number_in_file_order(export, "row_no")


def legacy_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the revenue fact table, reconcile it with the legacy ledger, and return the match counts."""
    warehouse = Warehouse.scratch(spark)
    raw = land(
        FolderSource(spark, folder),
        warehouse,
        ["raw_transactions", "raw_legacy_revenue"],
    )
    daily = models.daily_revenue(
        models.filter_valid_transactions(
            models.stg_transactions(raw.read("raw_transactions"))
        )
    )
    warehouse.store(jobs.REVENUE_TABLE, models.revenue(daily))
    return ledger.reconcile_published(raw, warehouse)


def unmatched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer-days present only in the ledger or only in the fact table."""
    return reconcile.get_unmatched_rows(
        reconcile.join_for_comparison(*_load_ledgers(spark, folder), CUSTOMER_DAY_KEY)
    )


def matched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compare legacy and new revenue for each customer-day present in both tables."""
    return ledger.compare_matched_rows(*_load_ledgers(spark, folder))


def discrepancy_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue discrepancies by likely cause: refund sign, omitted failed payments or currency conversion."""
    legacy = ledger.stg_legacy(FolderSource(spark, folder).read("raw_legacy_revenue"))
    return ledger.classify_discrepancies(legacy, stg_transactions(spark, folder))


def daily_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily match counts and trailing 7-day match rate between the ledger and the fact table."""
    return ledger.compute_daily_match_rate(*_load_ledgers(spark, folder))


def differing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that differ between the ledger and the fact table, compared without join keys or tolerance."""
    return reconcile.compare_rows(*_load_ledgers(spark, folder))


def _load_ledgers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    legacy = ledger.stg_legacy(FolderSource(spark, folder).read("raw_legacy_revenue"))
    return legacy, ledger.to_ledger_schema(daily_revenue(spark, folder))
