"""Freshness checks for source feeds, run before downstream builds."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.operators.checks import ChecksFailed
from martwright.operators.freshness import Thresholds, freshness
from martwright.operators.relations import union_with_label
from martwright.sources.raw import Source

FRESHNESS_COLUMNS = {
    "raw_shop_orders": "ordered_at",
    "raw_order_versions": "updated_at",
    "raw_customer_extracts": "updated_at",
    "raw_transactions": "updated_at",
}
"""Maps each monitored feed to the timestamp column whose maximum determines its freshness."""

FRESHNESS_THRESHOLD_OVERRIDES = {
    "raw_customer_extracts": Thresholds(12 * 24 + 12, 12 * 24 + 24)
}
"""Thresholds for non-daily feeds. Extracts arrive every twelve days, with the default grace period added on top."""


def build_freshness_report(
    source: Source,
    as_of: datetime,
    thresholds: Thresholds,
    feeds: Iterable[str] = tuple(FRESHNESS_COLUMNS),
) -> DataFrame:
    """Return each feed's latest timestamp, age in hours at `as_of`, and status (pass, warn or error)."""
    reports = {
        name: freshness(source.read(name), FRESHNESS_COLUMNS[name], as_of, thresholds)
        for name in feeds
    }
    return union_with_label(reports, "source_table")


def assert_fresh(
    source: Source, feed: str, as_of: datetime, thresholds: Thresholds
) -> str:
    """Return the feed's status, or raise `ChecksFailed` if it is `error` to prevent building on stale data."""
    result = build_freshness_report(source, as_of, thresholds, [feed]).head()
    if result.status == "error":
        raise ChecksFailed(
            f"{feed} is stale at {as_of}: its newest row is from {result.newest_at}."
        )
    return result.status
