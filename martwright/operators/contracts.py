"""Schema contracts: the columns, types and constraints that a published table guarantees to its consumers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators import checks
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse


class ContractBreach(Exception):
    """Raised when a table violates its contract."""


class ColumnComparison(NamedTuple):
    """The result of comparing one column against a contract: ok, missing, extra or wrong_type."""

    column_name: str
    expected_type: str | None
    actual_type: str | None
    verdict: str


class PrimaryKey(checks.Unique):
    """A uniqueness constraint that counts every row with a duplicate key as a failure."""

    def __init__(self, *key: str, long_key: bool = False):
        super().__init__(*key, name="primary_key", long_key=long_key)

    def failures(self, df: DataFrame) -> DataFrame:
        return self.violations(df).select(
            *self.key, F.col("row_count").alias("failures")
        )


@dataclass(frozen=True)
class Contract:
    """A table's lower-case column names, SQL types and primary key. Only `nullable` columns may contain nulls.

    `long_key` only affects how uniqueness is checked; see `checks.Unique`.
    """

    columns: Mapping[str, str]
    primary_key: Sequence[str]
    nullable: Sequence[str] = ()
    long_key: bool = False

    def revised(
        self, drop: Sequence[str] = (), add: Mapping[str, str] | None = None
    ) -> Self:
        """Return a copy with columns dropped or added, for another version of the same table."""
        retained_columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in drop
        }
        return replace(self, columns={**retained_columns, **(add or {})})

    def compare(self, df: DataFrame) -> list[ColumnComparison]:
        """Compare the schema to the contract without reading data. Ignores column order, nullability and name case."""
        actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
        comparisons = []
        for name in {**self.columns, **actual_types}:
            if name not in actual_types:
                verdict = "missing"
            elif name not in self.columns:
                verdict = "extra"
            else:
                verdict = (
                    "ok" if actual_types[name] == self.columns[name] else "wrong_type"
                )
            comparisons.append(
                ColumnComparison(
                    name, self.columns.get(name), actual_types.get(name), verdict
                )
            )
        return comparisons

    def require_schema(self, df: DataFrame, table_name: str) -> None:
        """Raise `ContractBreach`, listing the mismatched columns, if the schema differs from the contract."""
        mismatches = [
            f"{result.column_name} ({result.verdict})"
            for result in self.compare(df)
            if result.verdict != "ok"
        ]
        if mismatches:
            raise ContractBreach(
                f"{table_name} breaks its contract: {', '.join(mismatches)}"
            )

    def constraints(self) -> list[checks.Check]:
        """Return the not-null and primary key checks, since Parquet does not enforce constraints."""
        not_null_checks = [
            checks.NotNull(name) for name in self.columns if name not in self.nullable
        ]
        return [*not_null_checks, PrimaryKey(*self.primary_key, long_key=self.long_key)]


def publish(
    warehouse: Warehouse, tables: Mapping[str, tuple[DataFrame, Contract]]
) -> None:
    """Validate and overwrite the named tables. If any violates its contract, nothing is written.

    Schemas are validated first, then constraints. All tables are staged before any becomes visible. The first table
    is published last and records which folders of the others belong to the same snapshot. Each DataFrame is
    evaluated more than once, so derive it from a stored table.
    """
    for name, (df, contract) in tables.items():
        contract.require_schema(df, name)
    try:
        checks.enforce_suite(
            {
                name: (df, contract.constraints())
                for name, (df, contract) in tables.items()
            }
        )
    except checks.ChecksFailed as error:
        raise ContractBreach(str(error)) from error
    writes = [
        partial(warehouse.table(name).draft, df) for name, (df, _) in tables.items()
    ]
    primary, *others = run_concurrently(warehouse.spark, writes)
    for staged in others:
        staged.publish()
    primary.publish(
        published_with={
            staged.table.name: staged.folders[0] for staged in (primary, *others)
        }
    )


def read_consistent_snapshot(
    warehouse: Warehouse, first_table_name: str
) -> dict[str, DataFrame]:
    """Read all tables from one `publish` call, keyed by name. They stay consistent if a later call was interrupted."""
    folders = warehouse.table(first_table_name).notes()["published_with"]
    return {
        name: warehouse.spark.read.parquet(f"{warehouse.path(name)}/{folder}")
        for name, folder in folders.items()
    }


def read_published(warehouse: Warehouse, name: str, contract: Contract) -> DataFrame:
    """Read another domain's table and validate its schema against the contract the consumer expects."""
    df = warehouse.read(name)
    contract.require_schema(df, name)
    return df
