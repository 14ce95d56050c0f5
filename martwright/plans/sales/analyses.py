"""Analyses of staged web orders that are not materialized in a mart."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import sum_if
from martwright.functions.times import date_literal
from martwright.plans.sales.models import (
    DEFAULT_LOYALTY_THRESHOLDS,
    LoyaltyThresholds,
    is_completed,
)


def tier_migration(
    customers: DataFrame,
    orders: DataFrame,
    first_month: date,
    num_months: int,
    thresholds: LoyaltyThresholds = DEFAULT_LOYALTY_THRESHOLDS,
) -> DataFrame:
    """Count customers by loyalty tier transition between the start and end of each month."""
    month_starts = [
        F.add_months(date_literal(first_month), month)
        for month in range(num_months + 1)
    ]
    spend_before = [
        F.sum(F.when(F.col("order_date") < start, F.col("order_amount_usd")))
        for start in month_starts
    ]
    customer_spend = (
        orders.where(is_completed())
        .groupBy("customer_id")
        .agg(F.array(*spend_before).alias("spend_before"))
    )
    tiers = [
        thresholds.tier(F.col("spend_before")[month]) for month in range(num_months + 1)
    ]
    transitions = [
        F.struct(
            month_starts[month].alias("tier_month"),
            tiers[month].alias("from_tier"),
            tiers[month + 1].alias("to_tier"),
        )
        for month in range(num_months)
    ]
    return (
        customers.join(customer_spend, "customer_id", "left")
        .select(F.inline(F.array(*transitions)))
        .groupBy("tier_month", "from_tier", "to_tier")
        .agg(F.count("*").alias("customers"))
    )


def revenue_baseline(orders: DataFrame, outlier_factor: float = 3.0) -> DataFrame:
    """Return daily revenue with its least-squares fit on a linear trend and one intercept per weekday.

    A day is an outlier if its absolute residual exceeds both one cent and `outlier_factor` times the RMSE.
    Centring dates and revenue within each weekday eliminates the intercepts and leaves a single slope, so the fit
    has a closed-form solution. The windows run over aggregated data with one row per day.
    """
    revenue = F.zeroifnull(sum_if(is_completed(), "order_amount_usd"))
    daily_revenue = (
        orders.dropna(subset=["order_date"])
        .groupBy("order_date")
        .agg(revenue.alias("gross_revenue_usd"))
    )

    day_number = F.unix_date("order_date")
    gross = F.col("gross_revenue_usd").cast("double")
    weekday_window = Window.partitionBy(F.dayofweek("order_date"))
    global_window = Window.partitionBy()
    centred = daily_revenue.withColumns(
        {
            "offset": day_number - F.avg(day_number).over(weekday_window),
            "level": F.avg(gross).over(weekday_window),
        }
    )
    offset = F.col("offset")
    weekday_mean = F.col("level")
    slope = F.try_divide(
        F.sum(offset * (gross - weekday_mean)).over(global_window),
        F.sum(offset * offset).over(global_window),
    )
    fitted = centred.select(
        *daily_revenue.columns,
        (weekday_mean + offset * F.zeroifnull(slope)).alias("expected_usd")
    )

    abs_residual = F.abs(gross - F.col("expected_usd"))
    rmse = F.sqrt(F.avg(abs_residual * abs_residual).over(global_window))
    return fitted.withColumn(
        "is_outlier", (abs_residual > 0.01) & (abs_residual > outlier_factor * rmse)
    )
