"""Marketing models: staged segments, and revenue by segment, channel and cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import TOTAL_TYPE, total
from martwright.functions.times import calendar_months_between, parse_month
from martwright.operators.skew import skew_join
from martwright.plans.finance.models import exact_net_revenue

# Accepted values for a customer's segment.
SEGMENTS = ("premium", "standard", "trial")


def stg_segments(raw_segments: DataFrame) -> DataFrame:
    """Parse `cohort_month` as the first day of the month. Invalid values become null."""
    return raw_segments.withColumn("cohort_month", parse_month(F.col("cohort_month")))


def revenue_by_segment(revenue: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each customer-day to all of the customer's segment rows, keeping unmatched days with null segment columns.

    A customer has at most one revenue row per day but any number of segment rows, so the segments side is salted.
    """
    return skew_join(segments, revenue, ["customer_id"], "right", fans_out=True).select(
        "transaction_date",
        "customer_id",
        "segment",
        "acquisition_channel",
        "cohort_month",
        "transaction_count",
        "gross_revenue_usd",
        "refund_amount_usd",
        "net_revenue_usd",
        "refund_count",
    )


def segment_totals(mart: DataFrame) -> DataFrame:
    """Rank segment and channel pairs by exact net revenue, descending. Only the aggregated rows are sorted."""
    totals = mart.groupBy("segment", "acquisition_channel").agg(
        total(exact_net_revenue()).alias("total_revenue"),
        F.count("*").alias("customer_days"),
    )
    return (
        totals.withColumn(
            "revenue_rank",
            F.rank().over(Window.orderBy(F.desc("total_revenue"))).cast("bigint"),
        )
        .orderBy(F.desc("total_revenue"))
        .withColumn("total_revenue", F.col("total_revenue").cast("double"))
    )


def cohort_revenue(revenue: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate paying customers and revenue by cohort and months since acquisition.

    A customer with multiple cohorts is assigned to the earliest.
    """
    customer_cohorts = (
        segments.dropna(subset=["customer_id", "cohort_month"])
        .groupBy("customer_id")
        .agg(F.min("cohort_month").alias("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    customer_months = revenue.groupBy(
        "customer_id", F.trunc("transaction_date", "month").alias("month")
    ).agg(total(exact_net_revenue()).alias("net_revenue_usd"))
    months_since = calendar_months_between(F.col("cohort_month"), F.col("month")).alias(
        "months_since"
    )
    cohort_months = (
        customer_months.join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            total("net_revenue_usd").alias("net_revenue_usd"),
        )
    )
    running_total = F.sum("net_revenue_usd").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_months.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "net_revenue_usd",
        running_total.cast(TOTAL_TYPE).alias("cumulative_usd"),
    )
