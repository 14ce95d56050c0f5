"""Idempotent micro-batch sinks. Writes are keyed by batch ID, so a replayed batch overwrites only its own output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import to_sql_literal
from martwright.operators.relations import get_latest_records
from martwright.sources.warehouse import StagedWrite, Table, Warehouse

BATCH_ID = "batch_id"
IS_CURRENT = "is_current"

_MONTH = "month"
_COMPACTED_BATCH_ID = -1


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table that is upserted by `key` without rewriting existing data.

    Each batch appends its changed rows to `<name>_changes`, where a row that is not `is_current` is a tombstone for
    its key. The view `name` returns the latest row per key. With `day`, each batch is also partitioned by that
    column's month, and `fold` clusters the files by day so that `on_days` can skip unrelated files.
    """

    warehouse: Warehouse
    name: str
    key: Sequence[str]
    day: str | None = None

    @property
    def table(self) -> Table:
        layout = ([BATCH_ID, _MONTH], [self.day]) if self.day else ([BATCH_ID], [])
        return self.warehouse.table(f"{self.name}_changes", *layout)

    def draft(self, changes: DataFrame, batch_id: int) -> StagedWrite:
        flagged_df = (
            changes
            if IS_CURRENT in changes.columns
            else changes.withColumn(IS_CURRENT, F.lit(True))
        )
        output_df = flagged_df.withColumn(BATCH_ID, _batch_id_literal(batch_id))
        if self.day:
            output_df = output_df.withColumn(_MONTH, F.trunc(self.day, "month"))
        return self.table.draft(output_df, {str(batch_id)}, gather=False)

    def on_days(self, df: DataFrame) -> DataFrame:
        """Return all stored changes for the dates present in `df`."""
        days = df.select(F.col(self.day).cast("string")).dropna().distinct().collect()
        dates = [f"DATE {to_sql_literal(day)}" for (day,) in days] or ["NULL"]
        months = [f"trunc({date}, 'month')" for date in dates]
        return self.table.read().where(
            f"{_MONTH} IN ({', '.join(months)}) AND {self.day} IN ({', '.join(dates)})"
        )

    def publish(self, staged_write: StagedWrite) -> None:
        staged_write.publish()
        if not self.warehouse.has(self.name):
            columns = ", ".join(
                name
                for name in staged_write.schema.names
                if name not in (BATCH_ID, IS_CURRENT, _MONTH)
            )
            rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {BATCH_ID} DESC)"
            query = f"SELECT {columns} FROM (SELECT *, {rank_sql} AS age FROM {{changes}}) WHERE age = 1 AND {IS_CURRENT}"
            self.warehouse.view(self.name, query, changes=self.table.name)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        self.publish(self.draft(changes, batch_id))

    def resolve(self, changes: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding tombstones. `changes` must include every stored row for its keys."""
        return get_latest_records(changes, self.key, [BATCH_ID]).where(IS_CURRENT)

    def fold(self) -> None:
        """Compact all batches into one to keep reads fast and the partition count low."""
        if batch_ids := self.table.partitions():
            self.table.write(
                self.resolve(self.table.read(batch_ids)).withColumn(
                    BATCH_ID, _batch_id_literal(_COMPACTED_BATCH_ID)
                ),
                batch_ids,
            )


def append_idempotent(
    warehouse: Warehouse, name: str, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a batch to a table as its own partition, overwriting that partition on replay."""
    warehouse.table(name, BATCH_ID).write(
        batch_df.withColumn(BATCH_ID, _batch_id_literal(batch_id)), {str(batch_id)}
    )


def accumulate_idempotent(
    table: Table, increments_df: DataFrame, combine_fn: Callable, batch_id: int
) -> None:
    """Merge a batch's totals into a small aggregate table. `combine_fn` reduces rows from both to one row per key."""
    totals_df = combine_fn(increments_df)
    if table.exists():
        existing_df = table.read()
        if not existing_df.where(F.col(BATCH_ID) >= batch_id).isEmpty():
            return
        totals_df = combine_fn(existing_df.drop(BATCH_ID).unionByName(totals_df))
    table.write(totals_df.withColumn(BATCH_ID, _batch_id_literal(batch_id)))


def append_deduplicated(
    warehouse: Warehouse,
    name: str,
    batch_df: DataFrame,
    date_column: str,
    batch_id: int,
) -> DataFrame:
    """Append and return the distinct rows not seen in earlier batches, scanning only this batch's date partitions."""
    table = warehouse.table(name, [BATCH_ID, date_column])
    table_by_date = warehouse.table(name, date_column)
    new_df = batch_df.distinct()
    if table.exists():
        existing_df = table_by_date.read(table_by_date.partitions_of(batch_df)).where(
            F.col(BATCH_ID) < batch_id
        )
        new_df = new_df.subtract(existing_df.drop(BATCH_ID))
    staged_write = table.draft(
        new_df.withColumn(BATCH_ID, _batch_id_literal(batch_id)), {str(batch_id)}
    )
    staged_write.publish()
    return staged_write.read()


def _batch_id_literal(batch_id: int) -> Column:
    return F.lit(batch_id).cast("long")
