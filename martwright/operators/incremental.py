"""Incremental updates to stored, partitioned tables.

Each strategy has a pure DataFrame transformation and a variant that applies it to a `Table`. The latter is
idempotent, and reads and writes only the affected partitions.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import date_literal, is_in_period
from martwright.operators import checks
from martwright.session import cached
from martwright.sources.warehouse import StagedWrite, Partition, Table

EPOCH_DATE = date(1970, 1, 1)


def list_partition_dates(table: Table) -> list[date]:
    """The days held by a table that is partitioned by day, found without reading a row."""
    return sorted(
        date.fromisoformat(day) for day in table.partitions() if day is not None
    )


def get_lookback_cutoff(table: Table, lookback_days: int) -> date:
    """Return the first date the next run must process: the latest partition date minus the lookback."""
    partition_dates = list_partition_dates(table)
    return (
        partition_dates[-1] - timedelta(days=lookback_days)
        if partition_dates
        else EPOCH_DATE
    )


def filter_to_lookback_window(
    df: DataFrame, target: DataFrame, date_col: str, lookback_days: int
) -> DataFrame:
    """Keep the rows on or after the lookback cutoff, for a target that is a DataFrame rather than a stored table."""
    cutoff = target.agg(
        F.coalesce(F.date_sub(F.max(date_col), lookback_days), date_literal(EPOCH_DATE))
    )
    return df.where(F.col(date_col) >= cutoff.scalar())


def read_partitions_or_empty(
    table: Table, partitions: set[Partition] | None, template_df: DataFrame
) -> DataFrame:
    """Read the given partitions, or return an empty DataFrame with `template_df`'s schema if the table is missing."""
    return table.read(partitions) if table.exists() else template_df.limit(0)


def delete_insert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Union the batch with the target rows whose key is not in it. Columns missing on either side are null-filled."""
    unmatched_df = target.join(batch.select(*key), list(key), "anti").select(
        *target.columns
    )
    return unmatched_df.unionByName(batch, allowMissingColumns=True)


def stage_delete_insert(
    table: Table, batch: DataFrame, key: Sequence[str]
) -> StagedWrite:
    """Stage a `delete_insert` for the partitions present in the batch. The key must determine the partition."""
    with cached(batch) as batch:
        partitions = table.partitions_of(batch)
        return table.draft(
            delete_insert(
                read_partitions_or_empty(table, partitions, batch), batch, key
            ),
            partitions,
        )


def merge(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the batch: update matching rows with its values, including nulls, and insert the rest.

    Columns missing from the batch keep their target values.
    """
    target_only_cols = [name for name in target.columns if name not in batch.columns]
    if target_only_cols:
        batch = batch.join(target.select(*key, *target_only_cols), list(key), "left")
    return delete_insert(target, batch, key)


def merge_into(table: Table, batch: DataFrame, key: Sequence[str]) -> None:
    """Upsert into a table with `merge`, moving rows between partitions as needed. Rejects null or duplicate keys."""
    with cached(batch) as batch:
        checks.enforce_suite(
            {"batch": (batch, [checks.Unique(*key), *map(checks.NotNull, key)])}
        )
        partitions, existing_df = _find_affected_partitions(table, batch, key)
        table.write(merge(existing_df, batch, key), partitions)


def _find_affected_partitions(
    table: Table, batch: DataFrame, key: Sequence[str]
) -> tuple[set[Partition], DataFrame]:
    """Return the partitions that contain the batch's keys or will receive its rows, along with their existing rows.

    Only the key columns are scanned in all other partitions.
    """
    matched_df = read_partitions_or_empty(table, None, batch).join(
        batch.select(*key).distinct(), list(key), "semi"
    )
    partitions = table.partitions_of(
        matched_df.unionByName(batch, allowMissingColumns=True)
    )
    return partitions, read_partitions_or_empty(table, partitions, batch)


def stage_date_range_overwrite(
    table: Table, df: DataFrame, start: date, end: date
) -> StagedWrite:
    """Stage an overwrite of the date partitions in [`start`, `end`). Those with no new rows will be dropped."""
    stale_partitions = {
        str(day) for day in list_partition_dates(table) if start <= day < end
    }
    return table.draft(
        df.where(is_in_period(table.partition_by[0], start, end)), stale_partitions
    )


def with_row_action(
    after_df: DataFrame,
    before_df: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    on_match: str,
) -> DataFrame:
    """Add `row_action` to `after_df`, recording the batch's effect on each row: kept, inserted, or `on_match`."""
    action = F.when(F.col("_was_stored"), on_match).otherwise("inserted")
    actions = (
        batch.select(*key)
        .join(
            before_df.select(*key, F.lit(True).alias("_was_stored")), list(key), "left"
        )
        .select(*key, action.alias("row_action"))
    )
    return (
        after_df.join(actions, list(key), "left")
        .fillna({"row_action": "kept"})
        .select(*after_df.columns, "row_action")
    )


def compute_change_set(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff two DataFrames, returning the key, `row_action` (insert, update or delete) and `old` and `new` structs."""
    values = F.struct(*[name for name in new_df.columns if name not in key])
    joined_df = old_df.select(*key, values.alias("old")).join(
        new_df.select(*key, values.alias("new")), list(key), "full"
    )
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return joined_df.where(~F.equal_null("old", "new")).select(
        *key, action.alias("row_action"), "old", "new"
    )


def backfill_column(
    table: Table, column: str, source_df: DataFrame, key: Sequence[str]
) -> set[Partition]:
    """Backfill nulls in a table column from `source_df`, which must have at most one row per key.

    Rewrites and returns only the partitions that contain nulls. The operation is idempotent.
    """
    partitions = table.partitions_of(table.read().where(F.isnull(column)))
    if partitions:
        existing_df = table.read(partitions)
        if table.partition_by and table.partition_by[0] in key:
            source_df = table.within(source_df, partitions)
        joined_df = existing_df.join(
            source_df.select(*key, F.col(column).alias("_fill")), list(key), "left"
        )
        table.write(
            joined_df.withColumn(column, F.coalesce(column, "_fill")).select(
                *existing_df.columns
            ),
            partitions,
        )
    return partitions


def enforce_not_null(table: Table, column: str) -> None:
    """Validate that a table column has no nulls, then add a not-null constraint for future writes."""
    checks.enforce_suite({table.path: (table.read(), [checks.NotNull(column)])})
    table.annotate(required=sorted({*table.notes().get("required", []), column}))
