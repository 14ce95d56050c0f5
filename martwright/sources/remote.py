"""JDBC source for remote SQL warehouses, and source lookup by target name."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate, pairwise
from os.path import commonprefix
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from martwright.sources.raw import CatalogSource, FolderSource, Source

SPLIT_COLUMNS = {
    "raw_customers": "signup_date",
    "raw_shop_orders": "ordered_at",
    "raw_shop_items": "id",
    "raw_sales_orders": "order_date",
    "raw_order_versions": "loaded_at",
    "raw_customer_extracts": "updated_at",
    "raw_transactions": "updated_at",
    "raw_legacy_revenue": "revenue_date",
    "raw_segments": "customer_id",
    "raw_csv_lines": "line_no",
}
"""The default partition column for parallel JDBC reads of each growing table. Targets can override it."""

_BISECTIONS_PER_PARTITION = 8


@dataclass(frozen=True)
class JdbcSource(Source):
    """Source backed by a SQL warehouse schema, read over parallel JDBC connections.

    `splits` defines how each table's read is partitioned: either a numeric, date, timestamp or ID column to split
    into ranges with similar row counts, or SQL predicates that together select each row exactly once.
    `options` are passed to Spark's JDBC reader; use them to supply credentials.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str
    connections: int = 8
    splits: Mapping[str, str | list[str]] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_as_stored(self, name: str) -> DataFrame:
        table = f"{self.schema}.{name}"
        partition_spec = self.splits.get(name, SPLIT_COLUMNS.get(name))
        predicates = (
            self._even_ranges(table, partition_spec)
            if isinstance(partition_spec, str)
            else partition_spec
        )
        return self._reader().jdbc(self.url, table, predicates=predicates)

    def _even_ranges(self, table: str, column: str) -> list[str] | None:
        """Build range predicates for similarly sized partitions, pushing the row counts down to the warehouse."""
        columns_by_lower_name = {
            name.lower(): name for name in self._reader().jdbc(self.url, table).columns
        }
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted_col = dialect.quoteIdentifier(
            columns_by_lower_name.get(column.lower(), column)
        )

        def to_sql_literal(value: Any) -> str:
            if isinstance(value, str):
                return dialect.compileValue(value)
            return f"'{value}'" if isinstance(value, date) else str(value)

        def get_range_stats(*bounds: tuple[str, Any]) -> RangeStats:
            predicate = " AND ".join(
                [
                    "1 = 1",
                    *(
                        f"{quoted_col} {op} {to_sql_literal(value)}"
                        for op, value in bounds
                    ),
                ]
            )
            aggregates = f"MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest, COUNT({quoted_col}) AS filled"
            return RangeStats(
                *self._reader()
                .jdbc(
                    self.url,
                    f"(SELECT {aggregates} FROM {table} WHERE {predicate}) span",
                )
                .head()
            )

        if not (
            boundaries := list(
                map(
                    to_sql_literal,
                    compute_partition_bounds(get_range_stats, self.connections),
                )
            )
        ):
            return None
        inner_predicates = [
            f"{quoted_col} >= {start} AND {quoted_col} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{quoted_col} < {boundaries[0]} OR {quoted_col} IS NULL",
            *inner_predicates,
            f"{quoted_col} >= {boundaries[-1]}",
        ]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            **{"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        )


class RangeStats(NamedTuple):
    """The observed minimum, maximum and non-null row count for a range of column values."""

    lowest: Any
    highest: Any
    rows: int


def compute_partition_bounds(
    get_range_stats: Callable[..., RangeStats], num_partitions: int
) -> list[Any]:
    """Return ascending boundaries that split a column into at most `num_partitions` ranges with similar row counts.

    `get_range_stats` returns the `RangeStats` within bounds such as `(">=", 5)`. The range with the most rows is
    bisected until all are small enough or the iteration limit is reached. Bisecting between the observed minimum
    and maximum prevents common prefixes and outlying sentinel values from producing empty partitions.
    """
    ranges, unsplittable = [get_range_stats()], set()
    target_rows = ranges[0].rows / num_partitions
    for _ in range(_BISECTIONS_PER_PARTITION * (num_partitions - 1)):
        oversized = [
            stats
            for stats in ranges
            if stats.rows > target_rows / 4
            and stats.lowest != stats.highest
            and stats not in unsplittable
        ]
        if not oversized:
            break
        largest = max(oversized, key=lambda stats: stats.rows)
        midpoint, index = _midpoint(largest.lowest, largest.highest), ranges.index(
            largest
        )
        halves = [
            get_range_stats(
                (">=", largest.lowest), (op, midpoint), ("<=", largest.highest)
            )
            for op in ("<=", ">")
        ]
        if all(half.rows for half in halves):
            ranges[index : index + 1] = halves
        else:
            unsplittable.add(largest)
    end_offsets = accumulate(stats.rows for stats in ranges)
    partition_ids = [
        (end - stats.rows / 2) // (target_rows or 1)
        for stats, end in zip(ranges, end_offsets)
    ]
    return [
        stats.lowest
        for stats, (prev_id, current_id) in zip(ranges[1:], pairwise(partition_ids))
        if current_id > prev_id
    ]


def _midpoint(lowest: Any, highest: Any) -> Any:
    """Return a split point in `[lowest, highest)`. Strings are split at the first differing character."""
    if not isinstance(lowest, str):
        return lowest + (highest - lowest) // 2
    prefix = commonprefix([lowest, highest])
    low, high = (ord(text[len(prefix) :][:1] or " ") for text in (lowest, highest))
    midpoint = prefix + chr((low + high + 1) // 2)
    return midpoint if midpoint.isprintable() and midpoint != highest else lowest


_SOURCE_TYPES = {"folder": FolderSource, "catalog": CatalogSource, "jdbc": JdbcSource}


def source_for_target(
    spark: SparkSession, targets: Mapping[str, Mapping[str, Any]], target: str
) -> Source:
    """Create the source for `target` from its configured `kind` (folder, catalog or jdbc) and settings."""
    if target not in targets:
        raise LookupError(
            f"Unknown target {target!r}; choose from {', '.join(sorted(targets))}."
        )
    settings = dict(targets[target])
    return _SOURCE_TYPES[settings.pop("kind")](spark, **settings)
