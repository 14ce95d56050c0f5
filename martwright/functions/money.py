"""Exact monetary arithmetic. Amounts remain decimals unless a published data contract requires doubles."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import quoted

AMOUNT_TYPE = "decimal(16,2)"
TOTAL_TYPE = "decimal(28,2)"
PRECISE_TOTAL_TYPE = "decimal(28,6)"

_CENTS_TO_DOLLARS = f"CAST({{cents}} * 0.01BD AS {AMOUNT_TYPE})"


def cents_to_dollars(column_name: str) -> Column:
    """Convert a column of integer cents to exact decimal dollars."""
    return F.expr(_CENTS_TO_DOLLARS.format(cents=quoted(column_name)))


def register_sql_functions(spark: SparkSession) -> None:
    """Register `cents_to_dollars(cents)` as a temporary SQL function in the session."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION cents_to_dollars(cents BIGINT) RETURNS {AMOUNT_TYPE} "
        f"RETURN {_CENTS_TO_DOLLARS.format(cents='cents')}"
    )


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return F.zeroifnull(total(amount))


def sum_if(condition: Column, amount_col: str) -> Column:
    """Sum the amounts of rows matching `condition`. Other rows contribute 0."""
    return total(F.when(condition, F.col(amount_col)).otherwise(0))


def safe_ratio(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    """Divide two counts, rounding the exact quotient half up. Return 0 if `denominator` is not positive."""
    scale = 10**digits
    numerator = numerator.cast("decimal(20,0)")
    denominator = denominator.cast("decimal(20,0)")
    scaled_ratio = F.call_function(
        "div", numerator * (2 * scale) + denominator, denominator * 2
    )
    return F.when(denominator > 0, scaled_ratio / scale).otherwise(0.0)
