"""SCD Type 2 history: one row per key and validity interval, from `valid_from` (inclusive) to `valid_to` (exclusive).

Any number of full extracts is applied in one shuffle by key, so a backfill costs one pass rather than one per
extract. A key has at most one row per extract, so every window partition is bounded by the number of extracts.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.times import date_literal, ceil_to_day, timestamp_literal
from martwright.operators.checks import ChecksFailed
from martwright.operators.skew import skew_join
from martwright.sources.warehouse import Table, Warehouse

EXTRACTED_AT = "extracted_at"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_INVALID_KEY_MESSAGE = "An extract has a null key, or two different rows for one key."

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TimestampStrategy:
    """Open a version at each newer update timestamp, even if no values changed. Null timestamps are ignored."""

    column: str = "updated_at"

    def opens(self, window: WindowSpec) -> Column:
        previous_max = F.max(self.column).over(window.rowsBetween(*_PRECEDING_ROWS))
        return F.coalesce(F.col(self.column) > previous_max, F.isnotnull(self.column))

    def opens_at(self) -> Column:
        return F.col(self.column)


@dataclass(frozen=True)
class CheckColumnsStrategy:
    """Open a version at the extract timestamp when any of `columns` changes. The comparison is null-safe."""

    columns: Sequence[str]

    def opens(self, window: WindowSpec) -> Column:
        values = F.struct(*self.columns)
        return ~values.eqNullSafe(F.lag(values).over(window))

    def opens_at(self) -> Column:
        return F.col(EXTRACTED_AT)


@dataclass(frozen=True)
class Snapshot:
    """SCD Type 2 settings. With `close_deleted`, a key missing from an extract is treated as deleted at that time."""

    key: str
    strategy: TimestampStrategy | CheckColumnsStrategy
    close_deleted: bool = True

    def versions(
        self, extracts: DataFrame, latest: DataFrame | None = None
    ) -> DataFrame:
        """Apply `extracts` (one distinct row per key and `extracted_at`) to the `latest` version of each key.

        Returns those versions, closed if superseded or deleted, plus the new ones, with the extracts' columns,
        `version_no`, `valid_from`, `valid_to` and `is_latest`. A timestamp earlier than the key's previous version
        boundary is clamped to it, so versions never overlap. The query fails on a null key or on conflicting rows
        for a key within one extract.
        """
        source_cols = [name for name in extracts.columns if name != EXTRACTED_AT]
        key_window = Window.partitionBy(self.key).orderBy(EXTRACTED_AT)
        preceding_window = key_window.rowsBetween(*_PRECEDING_ROWS)
        island_window = Window.partitionBy(self.key, "_presence")

        # Gaps and islands: `_presence` numbers each run of consecutive extracts that contain the key.
        # The last row of an island carries its end time.
        is_missing_next = ~F.col("_next_extract").eqNullSafe(
            F.lead(EXTRACTED_AT).over(key_window)
        )
        records = (
            self._sightings(extracts, latest)
            .withColumn(
                "_ends_at",
                F.coalesce("valid_to", F.when(is_missing_next, F.col("_next_extract"))),
            )
            .withColumn("_presence", F.count("_ends_at").over(preceding_window))
        )
        opens_version = F.isnotnull("version_no") | self.strategy.opens(
            island_window.orderBy(EXTRACTED_AT)
        )
        flagged_df = records.withColumns(
            {"_opens": opens_version, "_ends_at": F.max("_ends_at").over(island_window)}
        )

        is_last_in_island = ~F.col("_presence").eqNullSafe(
            F.lead("_presence").over(key_window)
        )
        events = flagged_df.where("_opens").withColumns(
            {
                "_opened_at": F.coalesce("valid_from", self.strategy.opens_at()),
                "_deleted_at": F.when(is_last_in_island, F.col("_ends_at")),
            }
        )
        previous_event_at = F.max(F.greatest("_opened_at", "_deleted_at")).over(
            preceding_window
        )
        next_valid_from = F.lead("valid_from").over(key_window)
        deleted_at = F.when(
            F.isnotnull("_deleted_at"), F.greatest("_deleted_at", "valid_from")
        )
        version_offset = F.zeroifnull(F.first("version_no").over(key_window) - 1)
        return events.withColumn(
            "valid_from", F.greatest("_opened_at", previous_event_at)
        ).select(
            *source_cols,
            (version_offset + F.row_number().over(key_window)).alias("version_no"),
            "valid_from",
            F.coalesce(deleted_at, next_valid_from).alias("valid_to"),
            next_valid_from.isNull().alias("is_latest"),
        )

    def _sightings(self, extracts: DataFrame, latest: DataFrame | None) -> DataFrame:
        """Union stored versions with deduplicated extract rows, adding the next extract each key is expected in.

        Stored versions have a null `extracted_at`, so they sort before all extracts. Collecting rows by key
        deduplicates them before the shuffle, validates the key, and partitions the data for every later window.
        """
        null_ts = F.lit(None).cast("timestamp_ntz")
        null_scd_cols = {
            "version_no": F.lit(None).cast("bigint"),
            "valid_from": null_ts,
            "valid_to": null_ts,
        }
        df = extracts.withColumns(null_scd_cols)
        if latest is not None:
            df = df.unionByName(latest, allowMissingColumns=True)
        by_key = df.groupBy(self.key).agg(
            F.collect_set(F.struct(*df.drop(self.key).columns)).alias("_rows")
        )
        timestamps = F.col("_rows")[EXTRACTED_AT]
        is_valid = F.isnotnull(self.key) & (
            F.size(F.array_distinct(timestamps)) == F.size(timestamps)
        )
        deduped_df = by_key.where(
            F.isnull(F.assert_true(is_valid, _INVALID_KEY_MESSAGE))
        ).select(self.key, F.inline("_rows"))
        if not self.close_deleted:
            return deduped_df.withColumn("_next_extract", null_ts)
        all_timestamps = extracts.agg(
            F.sort_array(F.collect_set(EXTRACTED_AT))
        ).scalar()
        next_ts = F.get(
            all_timestamps,
            F.zeroifnull(F.array_position(all_timestamps, F.col(EXTRACTED_AT))).cast(
                "int"
            ),
        )
        return deduped_df.withColumn("_next_extract", next_ts)


@dataclass(frozen=True)
class StoredHistory:
    """An SCD Type 2 history persisted between runs.

    Each run overwrites the latest version of every key and appends the versions it superseded. The cost of a run
    therefore depends on the size of its extracts, not on the length of the history.
    """

    warehouse: Warehouse
    name: str
    snapshot: Snapshot

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.name, partition_by=["is_latest", "run_no"])

    def read(self) -> DataFrame:
        return self._as_of(self.table.notes().get("run_no", 0)).drop("is_latest")

    def current(self) -> DataFrame:
        """Return the open version of every key that has one."""
        return self._latest(self.table.notes().get("run_no", 0)).where(
            F.isnull("valid_to")
        )

    def apply(self, extracts: DataFrame) -> list[str]:
        """Apply the full extracts that are newer than the last one applied. Exact duplicate rows are dropped.

        Raises `ChecksFailed` if an extract has a null key or conflicting rows for a key. Late-arriving extracts
        (unapplied but older than the last one applied) are skipped; their timestamps are logged and returned.
        """
        metadata = self.table.notes()
        applied = metadata.get("applied", [])
        last_run = metadata.get("run_no", 0)
        unapplied = sorted(set(get_extract_timestamps(extracts)).difference(applied))
        late_arrivals = [ts for ts in unapplied if applied and ts < applied[-1]]
        if late_arrivals:
            logger.warning(
                "%s lacks extracts that came too late: %s.",
                self.name,
                ", ".join(late_arrivals),
            )
        if last_run and unapplied == late_arrivals:
            return late_arrivals

        pending = (
            extracts.where(F.col(EXTRACTED_AT) > timestamp_literal(applied[-1]))
            if applied
            else extracts
        )
        versions = self.snapshot.versions(
            pending, self._latest(last_run) if last_run else None
        )
        try:
            staged = self.table.draft(
                versions.withColumn("run_no", F.lit(last_run + 1)),
                {"true"},
                gather=False,
            )
        except Exception as error:
            if _INVALID_KEY_MESSAGE in str(error):
                raise ChecksFailed(_INVALID_KEY_MESSAGE) from error
            raise
        staged.publish(
            applied=applied + unapplied[len(late_arrivals) :], run_no=last_run + 1
        )
        return late_arrivals

    def _as_of(self, run_no: int) -> DataFrame:
        """Return the history as of `run_no`, ignoring rows from a later run that was interrupted while publishing."""
        is_older_version = ~F.col("is_latest") & (F.col("run_no") < run_no)
        return (
            self.table.read()
            .where(is_older_version | (F.col("run_no") == run_no))
            .drop("run_no")
        )

    def _latest(self, run_no: int) -> DataFrame:
        return self._as_of(run_no).where("is_latest").drop("is_latest")


def get_extract_timestamps(extracts: DataFrame) -> list[str]:
    """Return the distinct extract timestamps as sorted strings. Raises `ChecksFailed` if any is null."""
    distinct_df = extracts.select(EXTRACTED_AT).distinct()
    timestamps = [
        ts for (ts,) in distinct_df.select(F.col(EXTRACTED_AT).cast("string")).collect()
    ]
    if None in timestamps:
        raise ChecksFailed(f"An extract has a null {EXTRACTED_AT}.")
    return sorted(timestamps)


def join_as_of(facts: DataFrame, history: DataFrame, key: str, at: str) -> DataFrame:
    """Point-in-time join each fact to the version valid at its `at` timestamp. Unmatched facts get nulls.

    Each fact is compared only with versions of its own key, and skewed keys are salted.
    """
    is_active = (F.col("valid_from") <= F.col(at)) & (
        F.isnull("valid_to") | (F.col(at) < F.col("valid_to"))
    )
    return skew_join(facts, history, [key], "left", also=is_active)


def count_active_versions_per_day(
    history: DataFrame, group_col: str, first_day: date, last_day: date
) -> DataFrame:
    """Count the `versions` active at 00:00 on each `day`, grouped by `group_col`. Zero counts are omitted.

    Uses a running sum of +1 on a version's first day and -1 after its last, to avoid exploding versions by day.
    """
    start = date_literal(first_day)
    stop = F.date_add(date_literal(last_day), 1)
    intervals = history.select(
        group_col,
        F.greatest(ceil_to_day(F.col("valid_from")), start).alias("enters"),
        F.least(ceil_to_day(F.col("valid_to")), stop).alias("leaves"),
    ).where(F.col("enters") < F.col("leaves"))
    deltas = intervals.selectExpr(
        group_col, "stack(2, enters, 1, leaves, -1) AS (day, step)"
    )
    daily_deltas = deltas.groupBy(group_col, "day").agg(F.sum("step").alias("step"))

    window = Window.partitionBy(group_col).orderBy("day")
    counts = daily_deltas.withColumns(
        {"versions": F.sum("step").over(window), "until": F.lead("day").over(window)}
    )
    days = F.sequence("day", F.date_sub("until", 1))
    return counts.where(F.col("versions") > 0).select(
        F.explode(days).alias("day"), group_col, "versions"
    )
