"""Feed freshness checks and load gap detection."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.times import hours_between, timestamp_literal


@dataclass(frozen=True)
class Thresholds:
    """Warning and error thresholds for a feed, in hours without a load."""

    warn_after_hours: float = 12
    error_after_hours: float = 24

    def __post_init__(self) -> None:
        if not 0 < self.warn_after_hours <= self.error_after_hours:
            raise ValueError(
                "The warning threshold must be positive and no greater than the error threshold."
            )

    def status(self, hours_since_load: Column) -> Column:
        """Classify the time since a load as pass, warn or error. Null is an error."""
        return (
            F.when(hours_since_load <= self.warn_after_hours, "pass")
            .when(hours_since_load <= self.error_after_hours, "warn")
            .otherwise("error")
        )


def freshness(
    feed: DataFrame, loaded_at_col: str, as_of: datetime, thresholds: Thresholds
) -> DataFrame:
    """Return one row with the latest load time (`newest_at`), its `age_hours` at `as_of`, and the freshness `status`."""
    age_hours = hours_between(F.col("newest_at"), timestamp_literal(as_of))
    latest_load = feed.agg(F.max(loaded_at_col).alias("newest_at"))
    return latest_load.select(
        "newest_at",
        age_hours.alias("age_hours"),
        thresholds.status(age_hours).alias("status"),
    )


def find_load_gaps(
    feed: DataFrame, loaded_at_col: str, thresholds: Thresholds
) -> DataFrame:
    """Return the gaps between consecutive load times that exceed the warning threshold.

    No such gap fits inside a time bucket of half the warning threshold. The feed is therefore aggregated to the
    first and last load time per bucket, so only a few rows per day need sorting.
    """
    bucket = F.floor(
        hours_between(timestamp_literal("1970-01-01"), F.col(loaded_at_col))
        / (thresholds.warn_after_hours / 2)
    )
    bucket_bounds = (
        feed.dropna(subset=[loaded_at_col])
        .groupBy(bucket.alias("period"))
        .agg(
            F.min(loaded_at_col).alias("gap_end"), F.max(loaded_at_col).alias("last_at")
        )
    )
    gaps = bucket_bounds.select(
        F.lag("last_at").over(Window.orderBy("period")).alias("gap_start"), "gap_end"
    )
    gap_hours = hours_between(F.col("gap_start"), F.col("gap_end"))
    return gaps.where(gap_hours > thresholds.warn_after_hours).select(
        "gap_start",
        "gap_end",
        gap_hours.alias("gap_hours"),
        thresholds.status(gap_hours).alias("status"),
    )
