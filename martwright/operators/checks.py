"""Data quality checks. A check passes when it finds no violations in a table.

To add a custom check, subclass `RowCheck` (or `Check`, if rows cannot be validated independently). It then works
with `run_suite`, `enforce_suite` and `flag_invalid_rows` like the built-in checks.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.relations import union_all
from martwright.operators.skew import prefilter_with_bitmap, semi_join, skew_join
from martwright.session import (
    run_concurrently,
    is_broadcastable,
    literal_array,
    with_size_stats,
)

# Size of the duplicate-hash bitmap, in 64-bit words. Only non-zero words are broadcast.
_DUPLICATE_BITMAP_WORDS = 1 << 20


class ChecksFailed(Exception):
    """Raised when a table fails required checks."""


class Check(ABC):
    """A data quality check on one table. `name` and `column` identify it in reports."""

    name: str
    column: str | None

    @property
    def label(self) -> str:
        return f"{self.name}({self.column})" if self.column else self.name

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per violation."""

    @abstractmethod
    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a column named `flag_col` that is true for failing rows."""

    def failures(self, df: DataFrame) -> DataFrame:
        """Return rows whose `failures` sum to the reported failure count. By default, each violation counts as one."""
        return self.violations(df).select(F.lit(1).alias("failures"))


class RowCheck(Check):
    """A check that validates each row independently. `run_suite` evaluates all of a table's row checks in one scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows. A null result passes."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.where(self.fails())

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, self.fails())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that a column has no nulls. Empty strings and zeros pass."""

    column: str
    name: str = "not_null"

    def fails(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class ExpressionIsTrue(RowCheck):
    """Check that a SQL condition is true or null for every row."""

    condition: str
    name: str
    column: str | None = None

    def fails(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class Equals(RowCheck):
    """Check that a column equals a SQL expression wherever both are non-null."""

    column: str
    expression: str
    name: str = "equals"

    def fails(self) -> Column:
        return F.col(self.column) != F.expr(self.expression)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every non-null value is in `values`. Violations are the distinct unexpected values."""

    column: str
    values: Sequence[object]
    name: str = "accepted_values"

    def violations(self, df: DataFrame) -> DataFrame:
        return (
            df.where(self._is_unlisted())
            .select(F.col(self.column).alias("value_field"))
            .distinct()
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, self._is_unlisted())

    def _is_unlisted(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


class Unique(Check):
    """Check that a key is unique. Violations are the duplicate keys with their `row_count`; null keys pass.

    Set `long_key` for keys such as UUIDs to shuffle their hashes instead and compare full keys only where a hash is
    duplicated. This gives the same result at the cost of a second scan of the key columns.
    """

    def __init__(self, *key: str, name: str = "unique", long_key: bool = False):
        self.key = list(key)
        self.name = name
        self.column = ", ".join(key)
        self.long_key = long_key

    def violations(self, df: DataFrame) -> DataFrame:
        if self.long_key and not is_broadcastable(df):
            df = _find_duplicate_candidates(df, self.key)
        return _count_rows_by_key(df, self.key).where(F.col("row_count") > 1)

    def failures(self, df: DataFrame) -> DataFrame:
        return self.violations(df).select(*self.key, F.lit(1).alias("failures"))

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        duplicate_keys = with_size_stats(
            self.violations(df).select(*self.key, F.lit(True).alias(flag_col))
        )
        return skew_join(df, duplicate_keys, self.key).select(*df.columns, flag_col)


@dataclass(frozen=True)
class ForeignKey(Check):
    """Check that every non-null value references a key in the parent table. Violations are the orphaned rows."""

    column: str
    parent: DataFrame
    parent_column: str
    name: str = "relationship"

    def violations(self, df: DataFrame) -> DataFrame:
        return skew_join(
            df, with_size_stats(self._missing_keys(df)), [self.column], "semi"
        ).select(*df.columns)

    def failures(self, df: DataFrame) -> DataFrame:
        return self._missing_keys(df)

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        missing_keys = with_size_stats(
            self._missing_keys(df).select(self.column, F.lit(True).alias(flag_col))
        )
        return skew_join(df, missing_keys, [self.column]).select(*df.columns, flag_col)

    def _missing_keys(self, df: DataFrame) -> DataFrame:
        """Return keys missing from the parent, with their row counts as `failures`. Only distinct keys are shuffled."""
        child_keys = _count_rows_by_key(df, [self.column]).withColumnRenamed(
            "row_count", "failures"
        )
        # Using the parent's counts keeps this shuffle identical to its `Unique` check's, so `run_suite` reuses it.
        parent_keys = _count_rows_by_key(self.parent, [self.parent_column]).where(
            F.col("row_count") > 0
        )
        return child_keys.join(
            parent_keys.select(F.col(self.parent_column).alias(self.column)),
            self.column,
            "anti",
        )


@dataclass(frozen=True)
class _EvaluatedKeyCheck(Check):
    """A key check precomputed for one table. `found` holds the failing keys and their `failures` counts."""

    found: DataFrame
    name: str
    column: str

    @property
    def keys(self) -> DataFrame:
        return self.found.drop("failures")

    def violations(self, df: DataFrame) -> DataFrame:
        return self.keys

    def failures(self, df: DataFrame) -> DataFrame:
        return self.found

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return skew_join(
            df, self.keys.withColumn(flag_col, F.lit(True)), self.keys.columns
        ).select(*df.columns, flag_col)


def _count_rows_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    return (
        df.where(reduce(and_, map(F.isnotnull, key)))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"))
    )


def _find_duplicate_candidates(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the key of every row with a duplicate key, plus a few false positives."""
    hashed_df = df.select(*key, F.xxhash64(*key).alias("_hash"))
    duplicate_hashes = (
        _count_rows_by_key(hashed_df, ["_hash"])
        .where(F.col("row_count") > 1)
        .select("_hash")
    )
    return prefilter_with_bitmap(hashed_df, duplicate_hashes, _DUPLICATE_BITMAP_WORDS)


Suite = Mapping[str, tuple[DataFrame, Sequence[Check]]]
"""Tables and their checks, keyed by model name."""


def run_suite(suite: Suite) -> DataFrame:
    """Run a suite as one query, returning model_name, test_name, column_name, failures and status for each check."""
    check_metadata, failure_dfs = [], []
    for model_name, (df, checks) in suite.items():
        row_checks = {}
        for check in checks:
            check_no = len(check_metadata)
            check_metadata.append(
                {
                    "model_name": model_name,
                    "test_name": check.name,
                    "column_name": check.column,
                }
            )
            if isinstance(check, RowCheck):
                row_checks[check_no] = check.fails()
            else:
                failure_dfs.append(
                    check.failures(df).select(
                        F.lit(check_no).alias("check_no"), "failures"
                    )
                )
        if row_checks:
            failure_dfs.append(_row_failures(df, row_checks))

    # Add a zero-count row per check so that passing checks still appear in the report.
    spark = failure_dfs[0].sparkSession
    zero_counts = spark.range(len(check_metadata), numPartitions=1).selectExpr(
        "int(id) AS check_no", "0 AS failures"
    )
    metadata_array = literal_array(
        check_metadata, "model_name string, test_name string, column_name string"
    )
    return (
        union_all([zero_counts, *failure_dfs])
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("names", metadata_array[F.col("check_no")])
        .selectExpr("names.*", "failures", "if(failures > 0, 'fail', 'pass') AS status")
    )


def _row_failures(df: DataFrame, conditions: Mapping[int, Column]) -> DataFrame:
    """Return one row per input row and failed check. The pushed-down filter lets Parquet statistics skip valid data."""
    failed_check_no = F.explode(
        F.array(
            *[F.when(condition, check_no) for check_no, condition in conditions.items()]
        )
    )
    invalid_df = df.where(reduce(or_, conditions.values()))
    return invalid_df.select(
        failed_check_no.alias("check_no"), F.lit(1).alias("failures")
    ).dropna()


def enforce_suite(suite: Suite) -> None:
    """Run a suite and raise `ChecksFailed`, listing the failed checks, if any fail."""
    require_passed(run_suite(suite))


def require_passed(results: DataFrame) -> None:
    """Raise `ChecksFailed`, listing the failed checks, if the results of `run_suite` contain any."""
    failed = results.where(F.col("failures") > 0).collect()
    if failed:
        raise ChecksFailed(
            "; ".join(
                f"{row.model_name} fails {row.test_name}({row.column_name}): {row.failures}"
                for row in failed
            )
        )


@contextmanager
def sharing_repeated_keys(df: DataFrame, checks: Sequence[Check]) -> Iterator[None]:
    """Cache the duplicate keys of `df` within the block, so suite runs and row flagging compute them only once."""
    cached_dfs = [
        check.violations(df).persist() for check in checks if isinstance(check, Unique)
    ]
    try:
        yield
    finally:
        for cached_df in cached_dfs:
            cached_df.unpersist()


def precompute_key_checks(df: DataFrame, checks: Sequence[Check]) -> list[Check]:
    """Return `checks` with key checks precomputed for reuse by `run_suite` and `bad_rows`. Valid only for `df`."""

    def precompute(check: Check) -> Check:
        if not isinstance(check, Unique | ForeignKey):
            return check
        return _EvaluatedKeyCheck(
            with_size_stats(check.failures(df)), check.name, check.column
        )

    return run_concurrently(
        df.sparkSession, [partial(precompute, check) for check in checks]
    )


def bad_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row that fails any check, once. Call `precompute_key_checks` first to avoid shuffling valid rows."""
    invalid_key_dfs = [
        check.keys for check in checks if isinstance(check, _EvaluatedKeyCheck)
    ]
    other_checks = [
        check for check in checks if not isinstance(check, _EvaluatedKeyCheck)
    ]
    remaining_df, quarantined_df = (
        quarantine(df, other_checks) if other_checks else (df, df.limit(0))
    )
    invalid_dfs = [quarantined_df]
    for index, invalid_keys in enumerate(invalid_key_dfs):
        invalid_df = semi_join(remaining_df, invalid_keys)
        for seen_keys in invalid_key_dfs[:index]:
            invalid_df = skew_join(invalid_df, seen_keys, seen_keys.columns, "anti")
        invalid_dfs.append(invalid_df)
    return union_all(invalid_df.select(*df.columns) for invalid_df in invalid_dfs)


def flag_invalid_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add `is_sound` (true if the row passes every check) and `failed_tests` (the labels of the checks it fails)."""
    flagged_df, flags = df, []
    for index, check in enumerate(checks):
        flag_col = f"_fails_{index}"
        flagged_df = check.mark(flagged_df, flag_col)
        flags.append(F.col(flag_col).eqNullSafe(True))
    labels = F.concat_ws(
        "; ", *[F.when(flag, check.label) for flag, check in zip(flags, checks)]
    )
    return flagged_df.select(
        *df.columns,
        (~reduce(or_, flags)).alias("is_sound"),
        labels.alias("failed_tests"),
    )


def quarantine(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows. The invalid rows include `failed_tests`."""
    flagged_df = flag_invalid_rows(df, checks)
    return flagged_df.where("is_sound").select(*df.columns), flagged_df.where(
        "NOT is_sound"
    ).drop("is_sound")
