"""Subscriber extract staging, SCD Type 2 snapshot configurations, and the models built on them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.text import clean_lower
from martwright.functions.times import SECONDS_PER_DAY, seconds_between
from martwright.operators.history import TimestampStrategy, Snapshot
from martwright.operators.linking import find_connected_components

TRACKED_COLUMNS = ("customer_name", "email", "subscription_status")

SNAPSHOT_CONFIG = Snapshot("customer_id", TimestampStrategy())
SNAPSHOT_CONFIG_WITHOUT_DELETES = Snapshot(
    "customer_id", TimestampStrategy(), close_deleted=False
)


def stg_extracts(raw: DataFrame) -> DataFrame:
    """Rename the raw extract columns to the domain's column names."""
    return raw.withColumnsRenamed({"id": "customer_id", "name": "customer_name"})


def summarize_extract_changes(extracts: DataFrame) -> DataFrame:
    """Count each extract's duplicate rows, customers with a null `updated_at`, and changes since the previous extract.

    `silent` counts customers whose tracked values changed without a later `updated_at`, which the timestamp strategy
    would miss. `touched` counts customers with a later `updated_at` but unchanged values.
    """
    deduplicated = extracts.groupBy(*extracts.columns).agg(F.count("*").alias("copies"))
    customer_window = Window.partitionBy("customer_id").orderBy("extracted_at")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    change_flags = deduplicated.select(
        "extracted_at",
        "copies",
        "updated_at",
        F.lag("extracted_at").over(customer_window).alias("seen_before_at"),
        (tracked_values != F.lag(tracked_values).over(customer_window)).alias(
            "differs"
        ),
        F.coalesce(
            F.col("updated_at") > F.lag("updated_at").over(customer_window),
            F.lit(False),
        ).alias("advanced"),
    )
    change_counts = change_flags.groupBy(
        "extracted_at", "seen_before_at", "differs", "advanced"
    ).agg(
        F.count("*").alias("ids"),
        F.sum("copies").alias("rows"),
        F.count_if(F.isnull("updated_at")).alias("undated"),
    )

    # Only a few rows remain per pair of extracts, so the unpartitioned windows below are cheap.
    previous_extract_window = Window.orderBy("extract_no").rangeBetween(-1, -1)
    with_previous = change_counts.withColumn(
        "extract_no", F.dense_rank().over(Window.orderBy("extracted_at"))
    ).withColumns(
        {
            "preceding_at": F.max("extracted_at").over(previous_extract_window),
            "preceding_ids": F.zeroifnull(F.sum("ids").over(previous_extract_window)),
        }
    )
    retained_count_sql = "if(seen_before_at = preceding_at, ids, 0)"
    measures = {
        "customers": "sum(ids)",
        "repeated_rows": "sum(rows - ids)",
        "undated": "sum(undated)",
        "added": f"sum(ids - {retained_count_sql})",
        "removed": f"max(preceding_ids) - sum({retained_count_sql})",
        "changed": f"sum(if(differs AND advanced, {retained_count_sql}, 0))",
        "silent": f"sum(if(differs AND NOT advanced, {retained_count_sql}, 0))",
        "touched": f"sum(if(NOT differs AND advanced, {retained_count_sql}, 0))",
    }
    return with_previous.groupBy("extracted_at").agg(
        *[F.expr(measure).alias(name) for name, measure in measures.items()]
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count subscription status transitions by month, with the mean number of days spent in the previous status."""
    customer_window = Window.partitionBy("customer_id").orderBy("version_no")
    status = F.struct("subscription_status")
    status_starts = history.withColumn(
        "starts_spell", ~status.eqNullSafe(F.lag(status).over(customer_window))
    ).where("starts_spell")
    transitions = status_starts.select(
        "customer_id",
        F.trunc(F.col("valid_from").cast("date"), "month").alias("change_month"),
        F.lag("subscription_status").over(customer_window).alias("from_status"),
        F.col("subscription_status").alias("to_status"),
        seconds_between(
            F.lag("valid_from").over(customer_window), F.col("valid_from")
        ).alias("seconds"),
    )
    return (
        transitions.dropna(subset=["seconds"])
        .groupBy("change_month", "from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("customer_id").alias("customers"),
            (F.sum("seconds").cast("double") / F.count("*") / SECONDS_PER_DAY).alias(
                "mean_days"
            ),
        )
    )


def linked_accounts(extracts: DataFrame) -> DataFrame:
    """Group accounts into connected components by any email they ever shared, ignoring case and surrounding spaces."""
    emails = extracts.select(
        "customer_id", F.nullif(clean_lower("email"), F.lit("")).alias("email")
    )
    return find_connected_components(emails, "customer_id", "email")
