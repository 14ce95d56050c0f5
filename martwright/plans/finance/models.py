"""Staged payments, their daily rollup, and the published versions of the revenue fact table with their contracts.

Revenue includes payments of every status, and currencies are not converted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import (
    TOTAL_TYPE,
    cents_to_dollars,
    safe_ratio,
    total,
    sum_if,
)
from martwright.functions.text import clean_lower, surrogate_key
from martwright.operators.contracts import Contract

# Accepted payment statuses.
STATUSES = ("completed", "refunded", "pending", "failed")

CUSTOMER_DAY_KEY = ["customer_id", "transaction_date"]
REQUIRED_COLUMNS = [*CUSTOMER_DAY_KEY, "amount_usd"]
_MONEY_COLUMNS = ("gross_revenue_usd", "refund_amount_usd", "net_revenue_usd")

REVENUE_CONTRACT = Contract(
    {
        "revenue_key": "string",
        "customer_id": "string",
        "transaction_date": "date",
        "transaction_count": "bigint",
        "refund_count": "bigint",
        "gross_revenue_usd": "double",
        "refund_amount_usd": "double",
        "net_revenue_usd": "double",
        "last_updated_at": "timestamp_ntz",
    },
    primary_key=["revenue_key"],
    long_key=True,
)
REVENUE_V1_CONTRACT = REVENUE_CONTRACT.revised(drop=["refund_count"])
REVENUE_V2_CONTRACT = REVENUE_CONTRACT.revised(
    drop=["net_revenue_usd"], add={"net_amount_usd": "double", "refund_rate": "double"}
)


def stg_transactions(raw: DataFrame) -> DataFrame:
    """Convert amounts to dollars and normalize status and payment method. Refunds keep the processor's sign."""
    status = clean_lower("status")
    return raw.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        cents_to_dollars("amount_cents").alias("amount_usd"),
        "currency",
        clean_lower("payment_method").alias("payment_method"),
        status.alias("status"),
        "updated_at",
        status.eqNullSafe("refunded").alias("is_refund"),
    )


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Return staged payments with a non-null customer, date and amount."""
    return transactions.dropna(subset=REQUIRED_COLUMNS)


def signed_amount() -> Column:
    """Return the staged payment amount with refunds always negative, regardless of the processor's sign."""
    return F.when(F.col("is_refund"), -F.abs("amount_usd")).otherwise(
        F.col("amount_usd")
    )


def daily_revenue(transactions: DataFrame, negate_refunds: bool = False) -> DataFrame:
    """Aggregate staged payments by customer and day using exact decimals. Net revenue is gross plus refunds."""
    if negate_refunds:
        transactions = transactions.withColumn("amount_usd", signed_amount())
    is_refund = F.col("is_refund")
    daily = transactions.groupBy(*CUSTOMER_DAY_KEY).agg(
        F.count("*").alias("transaction_count"),
        F.count_if(is_refund).alias("refund_count"),
        sum_if(~is_refund, "amount_usd").alias("gross_revenue_usd"),
        sum_if(is_refund, "amount_usd").alias("refund_amount_usd"),
        total("amount_usd").alias("net_revenue_usd"),
        F.max("updated_at").alias("last_updated_at"),
    )
    return daily.select(surrogate_key(*CUSTOMER_DAY_KEY).alias("revenue_key"), "*")


def revenue(daily: DataFrame) -> DataFrame:
    """Cast the daily rollup to the `REVENUE_CONTRACT` schema."""
    return daily.withColumns(
        {name: F.col(name).cast("double") for name in _MONEY_COLUMNS}
    )


def revenue_v1(daily: DataFrame) -> DataFrame:
    """Return revenue in the v1 schema, kept for consumers that have not migrated yet."""
    return revenue(daily).drop("refund_count")


def revenue_v2(daily: DataFrame) -> DataFrame:
    """Return revenue in the v2 schema, which renames net revenue to `net_amount_usd` and adds `refund_rate`."""
    renamed = revenue(daily).withColumnRenamed("net_revenue_usd", "net_amount_usd")
    refund_rate = safe_ratio(F.col("refund_count"), F.col("transaction_count")).alias(
        "refund_rate"
    )
    return renamed.select(
        *renamed.drop("last_updated_at").columns, refund_rate, "last_updated_at"
    )


def exact_net_revenue() -> Column:
    """Cast published net revenue back to decimal to avoid floating-point error in sums and comparisons."""
    return F.col("net_revenue_usd").cast(TOTAL_TYPE)
