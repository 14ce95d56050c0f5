"""Transformations from the subscriber order version log to the customer-day fact table.

Revenue includes orders of every status, including returns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import PRECISE_TOTAL_TYPE, sum_or_zero
from martwright.functions.text import surrogate_key
from martwright.functions.times import timestamp_literal
from martwright.operators.relations import get_latest_records
from martwright.operators.skew import skew_join
from martwright.session import with_size_stats

LOOKBACK_DAYS = 3
CUSTOMER_DAY_KEY = ["customer_id", "order_date"]
VERSION_ORDER = ["updated_at", "loaded_at"]


def stg_order_versions(raw_df: DataFrame) -> DataFrame:
    """Map every raw order version to the staging schema. The status is not normalized."""
    return raw_df.selectExpr(
        "id AS order_id",
        "customer_id",
        "order_date",
        "status AS order_status",
        f"CAST(amount AS {PRECISE_TOTAL_TYPE}) AS gross_amount_usd",
        "updated_at",
        "loaded_at",
    )


def loaded_before(cutoff: date) -> Column:
    """Return a predicate for versions loaded before `cutoff`."""
    return F.col("loaded_at") < timestamp_literal(cutoff)


def get_current_orders(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order."""
    return get_latest_records(versions, ["order_id"], VERSION_ORDER)


def get_current_orders_matching(versions: DataFrame, condition: Column) -> DataFrame:
    """Filter to orders with any version matching `condition`, then deduplicate to the latest version of each."""
    order_ids_df = with_size_stats(
        versions.where(condition).select("order_id").distinct()
    )
    return get_current_orders(skew_join(versions, order_ids_df, ["order_id"], "semi"))


def quarantine_reason() -> Column:
    """Return an order's quarantine reason (`no_customer`, `no_date` or `both`), or null if it is valid."""
    no_customer = F.isnull("customer_id")
    no_date = F.isnull("order_date")
    return (
        F.when(no_customer & no_date, "both")
        .when(no_customer, "no_customer")
        .when(no_date, "no_date")
    )


def compute_quarantine_actions(
    quarantined_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return newly and previously quarantined orders with their `reason` and `row_action` (added, kept or released).

    `quarantined_df` holds the orders already in quarantine, and `incoming_df` holds the latest version of every order
    that may have changed.
    """
    record = F.struct(*incoming_df.columns)
    previous_df = quarantined_df.select("order_id", record.alias("before"))
    released_df = incoming_df.where(F.isnull(quarantine_reason())).join(
        previous_df, "order_id", "semi"
    )
    updates_df = (
        incoming_df.where(F.isnotnull(quarantine_reason()))
        .unionByName(released_df)
        .select("order_id", record.alias("now"))
    )
    merged_df = previous_df.join(updates_df, "order_id", "full").withColumn(
        "now", F.coalesce("now", "before")
    )
    action = (
        F.when(F.isnull("reason"), "released")
        .when(F.isnull("before"), "added")
        .otherwise("kept")
    )
    states_df = merged_df.select("now.*", "before").withColumn(
        "reason", quarantine_reason()
    )
    return states_df.withColumn("row_action", action).drop("before")


def filter_valid_orders(orders_df: DataFrame) -> DataFrame:
    """Drop orders with a null customer ID or order date."""
    return orders_df.dropna(subset=CUSTOMER_DAY_KEY)


def daily_orders(orders_df: DataFrame, *further_measures: Column) -> DataFrame:
    """Build the fact table by aggregating current orders per customer and day."""
    daily_df = (
        filter_valid_orders(orders_df)
        .groupBy(*CUSTOMER_DAY_KEY)
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("gross_amount_usd")
            .cast(PRECISE_TOTAL_TYPE)
            .alias("total_revenue_usd"),
            F.max("updated_at").alias("last_updated_at"),
            *further_measures,
        )
    )
    return daily_df.select(
        surrogate_key(*CUSTOMER_DAY_KEY).alias("customer_order_key"), "*"
    )


def get_old_and_new_orders(versions: DataFrame, since: date) -> DataFrame:
    """Return each order's latest version loaded before `since` (`old`, null if none) and current version (`new`)."""
    record = F.struct(*versions.drop("order_id").columns)
    sort_key = F.struct(*VERSION_ORDER)
    return versions.groupBy("order_id").agg(
        F.max_by(record, F.when(loaded_before(since), sort_key)).alias("old"),
        F.max_by(record, sort_key).alias("new"),
    )


def revenue_change_breakdown(versions: DataFrame, since: date) -> DataFrame:
    """Break down daily revenue changes since an earlier load: old + added + moved in - moved out + repriced = new."""
    is_added = F.isnull("old")
    has_date_changed = ~is_added & ~F.equal_null("old.order_date", "new.order_date")
    change_type = (
        F.when(is_added, "added").when(has_date_changed, "moved").otherwise("stayed")
    )
    unpivoted_df = (
        get_old_and_new_orders(
            versions.select(
                "order_id", "order_date", "gross_amount_usd", *VERSION_ORDER
            ),
            since,
        )
        .withColumn("change", change_type)
        .selectExpr("change", "stack(2, false, old, true, new) AS (is_new, state)")
        .where(F.isnotnull("state"))
    )
    amount = F.col("state.gross_amount_usd")
    is_new = F.col("is_new")
    change_type = F.col("change")
    return unpivoted_df.groupBy(F.col("state.order_date").alias("order_date")).agg(
        sum_or_zero(F.when(~is_new, amount)).alias("old_usd"),
        sum_or_zero(F.when(change_type == "added", amount)).alias("added_usd"),
        sum_or_zero(F.when((change_type == "moved") & is_new, amount)).alias(
            "moved_in_usd"
        ),
        sum_or_zero(F.when((change_type == "moved") & ~is_new, amount)).alias(
            "moved_out_usd"
        ),
        sum_or_zero(
            F.when(change_type == "stayed", F.when(is_new, amount).otherwise(-amount))
        ).alias("repriced_usd"),
        sum_or_zero(F.when(is_new, amount)).alias("new_usd"),
    )


def lookback_sizing(versions: DataFrame, max_lookback_days: int = 30) -> DataFrame:
    """Count the late-arriving versions and orders that a daily run would miss for each lookback length.

    Lateness is the number of days by which a version's order date trails the high-water mark, which is the latest
    order date loaded on any previous day.
    """
    dated_df = versions.selectExpr(
        "order_id", "order_date", "loaded_at", "date(loaded_at) AS load_day"
    ).dropna()
    # This unpartitioned window processes only one row per load date.
    prior_days_window = Window.orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = (
        dated_df.groupBy("load_day")
        .agg(F.max("order_date").alias("latest"))
        .select("load_day", F.max("latest").over(prior_days_window).alias("high_mark"))
    )
    days_late = F.least(
        F.greatest(F.datediff("high_mark", "order_date"), F.lit(0)),
        F.lit(max_lookback_days + 1),
    )
    lateness_df = (
        skew_join(dated_df, with_size_stats(watermarks_df), ["load_day"])
        .select("order_id", "loaded_at", days_late.alias("days_late"))
        .distinct()
    )
    # Most versions arrive on time and only need a total count, so they are not grouped by order ID.
    lateness = F.col("days_late")
    histogram_df = (
        lateness_df.groupBy(
            F.when(lateness > 0, F.col("order_id")).alias("order_id"), "days_late"
        )
        .agg(F.count("*").alias("versions"))
        .withColumn(
            "is_worst", lateness == F.max(lateness).over(Window.partitionBy("order_id"))
        )
        .groupBy("days_late")
        .agg(
            F.sum("versions").alias("versions"), F.count_if("is_worst").alias("orders")
        )
    )

    lookbacks_df = versions.sparkSession.range(
        max_lookback_days + 2, numPartitions=1
    ).selectExpr("int(id) AS days_late")
    following_window = Window.orderBy("days_late").rowsBetween(
        1, Window.unboundedFollowing
    )
    missed_rows = F.zeroifnull(F.sum("versions").over(following_window))
    return (
        lookbacks_df.join(histogram_df, "days_late", "left")
        .select(
            F.col("days_late").alias("lookback_days"),
            missed_rows.alias("missed_rows"),
            F.zeroifnull(F.sum("orders").over(following_window)).alias("missed_orders"),
            F.zeroifnull(
                missed_rows / F.sum("versions").over(Window.partitionBy())
            ).alias("missed_share"),
        )
        .where(F.col("lookback_days") <= max_lookback_days)
    )
