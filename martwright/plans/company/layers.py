"""Expose the finance and marketing models to SQL users, with one schema of named tables or views per layer."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from martwright.functions.times import timestamp_literal
from martwright.operators import contracts
from martwright.plans.finance import models as finance
from martwright.plans.marketing import models as marketing
from martwright.session import materialize
from martwright.sources.raw import Source
from martwright.sources.warehouse import Warehouse

LAYERS = ("raw", "staging", "intermediate", "marts")
REVENUE_VERSIONS = {
    "revenue_v1": (finance.revenue_v1, finance.REVENUE_V1_CONTRACT),
    "revenue_v2": (finance.revenue_v2, finance.REVENUE_V2_CONTRACT),
}

# The catalog stores views as SQL text. Tests compare these three against the DataFrame models of the same names.
_STG_TRANSACTIONS = f"""
    SELECT transaction_id, customer_id, transaction_date, CAST(amount_cents * 0.01BD AS {AMOUNT_TYPE}) AS amount_usd,
        currency, lower(trim(payment_method)) AS payment_method, lower(trim(t.status)) AS status, updated_at,
        lower(trim(t.status)) <=> 'refunded' AS is_refund
    FROM {{transactions}} t
"""
_STG_SEGMENTS = r"""
    SELECT customer_id, segment, acquisition_channel,
        try_cast(regexp_substr(cohort_month, r'\A(?!0000)\d\d\d\d-\d\d\z') AS date) AS cohort_month
    FROM {segments}
"""
_DAILY_REVENUE = f"""
    SELECT md5(concat_ws('-', customer_id, string(transaction_date))) AS revenue_key, customer_id, transaction_date,
        count(*) AS transaction_count, count_if(is_refund) AS refund_count,
        CAST(sum(if(is_refund, 0, amount_usd)) AS {TOTAL_TYPE}) AS gross_revenue_usd,
        CAST(sum(if(is_refund, amount_usd, 0)) AS {TOTAL_TYPE}) AS refund_amount_usd,
        CAST(sum(amount_usd) AS {TOTAL_TYPE}) AS net_revenue_usd, max(updated_at) AS last_updated_at
    FROM {{staged}}
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount_usd IS NOT NULL
    GROUP BY customer_id, transaction_date
"""

_NET_AMOUNT_EXPRS = {"amount_cents": "amount_cents * 0.01BD"} | {
    name: name for name in ("amount_usd", "net_revenue_usd", "net_amount_usd")
}


def publish(
    source: Source,
    target: Warehouse,
    updated_before: date | None = None,
    retire: Collection[str] = (),
) -> None:
    """Replace the raw tables, their downstream views and the marts, and retire the revenue versions in `retire`.

    The marts are published last and only after contract validation, so a rejected or aborted run leaves them readable.
    """
    if unknown_versions := set(retire) - set(REVENUE_VERSIONS):
        raise ValueError(
            f"Only versions of the revenue fact can be retired, not {', '.join(sorted(unknown_versions))}."
        )
    transactions = source.read("raw_transactions")
    if updated_before:
        transactions = transactions.where(
            F.col("updated_at") < timestamp_literal(updated_before)
        )
    target.store("raw.transactions", transactions)
    target.store("raw.segments", source.read("raw_segments"))
    target.view(
        "staging.stg_transactions", _STG_TRANSACTIONS, transactions="raw.transactions"
    )
    segments = target.view(
        "staging.stg_segments", _STG_SEGMENTS, segments="raw.segments"
    )
    daily_revenue = materialize(
        target.view(
            "intermediate.daily_revenue",
            _DAILY_REVENUE,
            staged="staging.stg_transactions",
        )
    )

    revenue_models = {
        "revenue": (finance.revenue, finance.REVENUE_CONTRACT),
        **REVENUE_VERSIONS,
    }
    active_models = {
        name: revenue_models[name] for name in revenue_models if name not in retire
    }
    contracts.publish(
        target,
        {
            f"marts.{name}": (model(daily_revenue), contract)
            for name, (model, contract) in active_models.items()
        },
    )
    revenue = contracts.read_published(
        target, "marts.revenue", finance.REVENUE_CONTRACT
    )
    target.store(
        "marts.revenue_by_segment", marketing.revenue_by_segment(revenue, segments)
    )
    for name in retire:
        target.retire(f"marts.{name}")


def build_catalog_inventory(target: Warehouse) -> DataFrame:
    """List each layer's catalog tables and views with their `kind`, row count and USD total, using plain SQL."""
    spark, queries = target.spark, []
    for layer in LAYERS:
        for relation in spark.catalog.listTables(target.prefix + layer):
            if relation.isTemporary:
                continue
            name, kind = f"{relation.database}.{relation.name}", (
                "view" if relation.tableType == "VIEW" else "table"
            )
            amount_sql = next(
                (
                    _NET_AMOUNT_EXPRS[column]
                    for column in spark.table(name).columns
                    if column in _NET_AMOUNT_EXPRS
                ),
                "NULL",
            )
            queries.append(
                f"SELECT '{layer}' AS layer, '{relation.name}' AS relation_name, '{kind}' AS kind, "
                f"count(*) AS row_count, CAST(sum(CAST({amount_sql} AS {TOTAL_TYPE})) AS {TOTAL_TYPE}) AS total_usd FROM {name}"
            )
    return spark.sql(" UNION ALL ".join(queries))
