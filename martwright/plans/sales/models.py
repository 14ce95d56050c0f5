"""Staging models and marts for web sales."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import cents_to_dollars, total, sum_if
from martwright.functions.text import clean_lower, clean_upper, full_name

# Accepted order statuses, and loyalty tiers from highest to lowest.
ORDER_STATUSES = ("completed", "returned", "pending", "cancelled")
TIERS = ("Gold", "Silver", "Bronze", "Prospect")


@dataclass(frozen=True)
class LoyaltyThresholds:
    """Minimum lifetime spend, in dollars, for the Gold and Silver tiers."""

    gold_from: Decimal = Decimal(200)
    silver_from: Decimal = Decimal(75)

    def tier(self, spend: Column) -> Column:
        """Map spend to a loyalty tier. Below Silver, positive spend is Bronze and anything else is Prospect."""
        return (
            F.when(spend >= F.lit(self.gold_from), "Gold")
            .when(spend >= F.lit(self.silver_from), "Silver")
            .when(spend > 0, "Bronze")
            .otherwise("Prospect")
        )


DEFAULT_LOYALTY_THRESHOLDS = LoyaltyThresholds()


def is_completed() -> Column:
    """Return a predicate matching completed staged orders, which count as revenue."""
    return F.col("order_status") == "completed"


def stg_customers(raw: DataFrame) -> DataFrame:
    """Stage customers with a full name and a normalised country code. First and last names are unchanged."""
    return raw.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "signup_date",
        clean_upper("country").alias("country_code"),
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Stage web orders with dollar amounts and a normalised status and payment method.

    Duplicates are retained so that the tests can detect them.
    """
    return raw.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "order_date",
        clean_lower("status").alias("order_status"),
        cents_to_dollars("amount_cents").alias("order_amount_usd"),
        clean_lower("payment_method").alias("payment_method"),
    )


def stg_orders_with_card_flag(raw: DataFrame) -> DataFrame:
    """Stage web orders with an `is_credit_card` flag (1 or 0), as a proposed replacement for `stg_orders`."""
    return stg_orders(raw).withColumn(
        "is_credit_card", F.col("payment_method").eqNullSafe("credit_card").cast("int")
    )


def customer_summary(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders by customer. Customers with no completed orders are omitted."""
    spend = total("order_amount_usd")
    return (
        orders.where(is_completed())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_completed_orders"),
            spend.alias("lifetime_spend_usd"),
            F.try_divide(spend.cast("double"), F.count("order_amount_usd")).alias(
                "average_order_value_usd"
            ),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("most_recent_order_date"),
        )
    )


def dim_customers(
    customers: DataFrame,
    summary: DataFrame,
    loyalty: LoyaltyThresholds = DEFAULT_LOYALTY_THRESHOLDS,
) -> DataFrame:
    """Return every customer with their order summary and tier. Null measures become 0; null dates stay null."""
    attributes = customers.select(
        "customer_id", "full_name", "email", "country_code", "signup_date"
    )
    measures = (
        "total_completed_orders",
        "lifetime_spend_usd",
        "average_order_value_usd",
    )
    return (
        attributes.join(summary, "customer_id", "left")
        .withColumns({name: F.zeroifnull(name) for name in measures})
        .withColumn("customer_tier", loyalty.tier(F.col("lifetime_spend_usd")))
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and returns by day, with exact distinct order and customer counts across all statuses."""
    return orders.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_ordering_customers"),
        sum_if(is_completed(), "order_amount_usd").alias("gross_revenue_usd"),
        sum_if(F.col("order_status") == "returned", "order_amount_usd").alias(
            "returned_amount_usd"
        ),
        F.count_if(is_completed()).alias("completed_orders_count"),
    )
