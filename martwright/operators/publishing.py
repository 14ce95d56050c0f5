"""Write-audit-publish: a mart is published only if it and all of its dependencies pass their data quality checks."""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators import checks
from martwright.session import run_concurrently, create_literal_df
from martwright.sources import files
from martwright.sources.warehouse import StagedWrite, Table, Warehouse

PUBLISHED = "published"
FAILED = "failed"
HELD = "held"

AUDIT_SCHEMA = "model_name string, draft_rows bigint, bad_rows bigint, status string"


@dataclass(frozen=True)
class PublishCandidate:
    """A staged mart, the checks it must pass, and the names of the candidates it depends on."""

    draft: StagedWrite
    tests: Sequence[checks.Check]
    needs: Sequence[str] = ()


class StagedWriteLog:
    """Tracks a build's tested, unpartitioned staged writes in the metadata of its test results table.

    A retry of the same run can reuse them as long as its `inputs` have the same file paths. Warehouse files are
    immutable, and source files must not change during a run. Reuse is disabled without a `run_id`.
    """

    def __init__(
        self, results_table: Table, run_id: str | None, inputs: Iterable[DataFrame]
    ):
        self._results, self._origin = results_table, None
        if run_id:
            paths = sorted(path for df in inputs for path in df.inputFiles())
            self._origin = hashlib.sha256(
                "\n".join([run_id, *paths]).encode()
            ).hexdigest()

    def store(
        self, results_df: DataFrame, staged_writes: Mapping[str, StagedWrite]
    ) -> None:
        """Overwrite the results table with `results_df` and record the locations of the tested staged writes."""
        staged_results = self._results.draft(results_df)
        locations = {
            name: [staged.table.name, *staged.folders]
            for name, staged in staged_writes.items()
        }
        staged_results.publish(
            origin=[self._origin, *staged_results.folders], tested=locations
        )

    def drafts(self) -> dict[str, StagedWrite]:
        """Return this run's tested staged writes, or `{}` if the inputs or results changed or a folder is missing."""
        metadata = self._results.notes()
        spark = self._results.spark
        if not (self._origin and metadata) or metadata.get("origin") != [
            self._origin,
            *self._results.folders(),
        ]:
            return {}
        staged_writes = {}
        for name, (table_name, folder) in metadata["tested"].items():
            table = self._results.warehouse.table(table_name)
            if not files.list_relative_paths(spark, table.path, f"{folder}/_SUCCESS"):
                return {}
            schema = spark.read.parquet(f"{table.path}/{folder}").schema
            staged_writes[name] = StagedWrite(
                table, schema, [folder], None, table.notes().get("write_id")
            )
        return staged_writes


def audit_and_publish(
    candidates: Mapping[str, PublishCandidate], warehouse: Warehouse, audit_table: str
) -> DataFrame:
    """Publish passing candidates, then write and return each candidate's `draft_rows`, `bad_rows` and `status`.

    A candidate with invalid rows is marked `failed`, and one that depends on a failed candidate is marked `held`.
    In both cases the previously published version stays in place.
    """

    def count_rows(name: str) -> dict:
        staged_df = candidates[name].draft.read()
        invalid_df = checks.bad_rows(staged_df, candidates[name].tests)
        return {
            "model_name": name,
            "draft_rows": staged_df.count(),
            "bad_rows": invalid_df.count(),
        }

    results = run_concurrently(
        warehouse.spark, [partial(count_rows, name) for name in candidates]
    )
    failed = {result["model_name"] for result in results if result["bad_rows"]}
    for result, candidate in zip(results, candidates.values()):
        result["status"] = (
            FAILED
            if result["bad_rows"]
            else HELD if failed & set(candidate.needs) else PUBLISHED
        )
        if result["status"] == PUBLISHED:
            candidate.draft.publish()
    return warehouse.store(
        audit_table, create_literal_df(warehouse.spark, results, AUDIT_SCHEMA)
    )


def assert_all_published(audit_df: DataFrame) -> None:
    """Raise `ChecksFailed` listing any marts with an audit status of `failed` or `held`."""
    if unpublished := audit_df.where(F.col("status") != PUBLISHED).collect():
        raise checks.ChecksFailed(
            ", ".join(f"{row.model_name} {row.status}" for row in unpublished)
        )
