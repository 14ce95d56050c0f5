"""Test helpers for building small tables from Python values and comparing results as multisets."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from martwright.sources.raw import SCHEMAS
from martwright.sources.warehouse import StagedWrite

_TYPES = {
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(16,2)": (pa.decimal128(16, 2), lambda value: Decimal(str(value))),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts.

    Missing dict keys become nulls. Dates, timestamps and decimals may be passed as strings.
    """
    rows, columns = list(rows), {}
    for position, column in enumerate(schema.split(", ")):
        name, type_name = column.split()
        arrow_type, convert = _TYPES[type_name]
        values = [
            row.get(name) if isinstance(row, dict) else row[position] for row in rows
        ]
        columns[name] = pa.array(
            [None if value is None else convert(value) for value in values], arrow_type
        )
    return pa.table(columns)


def frame(spark, schema, rows):
    """Create a DataFrame from `rows`. `schema` is a DDL string or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def _normalize_value(value):
    if isinstance(value, float):
        return Decimal(f"{value:.13g}")
    return str(value) if isinstance(value, date) else value


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset.

    Dates and timestamps become strings, and doubles are rounded to 13 significant digits.
    """
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_sql(folder, sql):
    """Run a DuckDB query over a folder of raw tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sql_rows(folder, sql):
    return run_sql(folder, sql)[1]


def get_physical_plan(df):
    """Return the physical plan as a string, with expression IDs removed."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the total shuffle write bytes of its Spark jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def files_by_partition(table):
    """Return the table's active data files, grouped by partition value."""
    files = {}
    for path in map(Path, table.read().inputFiles()):
        files.setdefault(path.parent.name.partition("=")[2], set()).add(path)
    return files


def files_below(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at_statement(monkeypatch, spark, pattern):
    """Simulate a crash mid-publish, just before a SQL statement matching `pattern` runs."""
    original_sql = spark.sql

    def run_or_fail(statement):
        if re.search(pattern, statement):
            raise Stopped(statement)
        return original_sql(statement)

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_or_fail)
        yield


@contextmanager
def stop_before_publishing(monkeypatch, table_name):
    """Simulate a crash after the write to `table_name` is staged but before it is published."""
    original_publish = StagedWrite.publish

    def publish_or_fail(staged_write, **kwargs):
        if staged_write.table.path.endswith("/" + table_name.replace(".", "/")):
            raise Stopped(table_name)
        original_publish(staged_write, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(StagedWrite, "publish", publish_or_fail)
        yield
