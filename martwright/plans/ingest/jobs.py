"""Jobs that load CSV files into a raw table. Each fully overwrites the table and `<table>_rejects`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.skew import skew_join
from martwright.session import run_concurrently, materialize
from martwright.sources import csv_files
from martwright.sources.raw import LEGACY_COLUMN_NAMES
from martwright.sources.warehouse import Warehouse


def load_typed(
    lines: DataFrame, schema: str, warehouse: Warehouse, table: str
) -> DataFrame:
    """Load valid records from files whose header matches the schema, and return the table."""
    return _write_parsed_records(
        materialize(csv_files.parse_with_schema(lines, schema)), warehouse, table
    )


def load_evolving(
    lines: DataFrame, schema: str, warehouse: Warehouse, table: str
) -> DataFrame:
    """Load valid records with schema evolution, allowing added, dropped, renamed or reordered columns."""
    return _write_parsed_records(
        materialize(csv_files.parse_by_name(lines, schema, LEGACY_COLUMN_NAMES)),
        warehouse,
        table,
    )


def load_strict(
    lines: DataFrame, schema: str, warehouse: Warehouse, table: str
) -> DataFrame:
    """Load only fully valid files and return the table. `<table>_files` records why files were rejected."""
    parsed = materialize(csv_files.parse_with_schema(lines, schema))
    file_statuses = warehouse.store(
        f"{table}_files", _get_file_statuses(lines, parsed, schema)
    )
    loaded_files = file_statuses.where(F.col("status") == "loaded").select(
        "file_name", F.lit(True).alias("_is_loaded")
    )
    flagged = skew_join(parsed, loaded_files, ["file_name"])
    return _write_parsed_records(
        flagged.where(F.col("_is_loaded") | F.isnotnull("reason")).drop("_is_loaded"),
        warehouse,
        table,
    )


def load_folder(
    folder: str,
    schema: str | None,
    warehouse: Warehouse,
    table: str,
    loader: Callable[..., DataFrame] = load_typed,
) -> DataFrame:
    """Write the lines of all files under `folder` to `<table>_lines`, then run `loader` on them.

    If no `schema` is given, it is inferred from all records.
    """
    lines = warehouse.store(
        f"{table}_lines", csv_files.read_lines(warehouse.spark, folder)
    )
    return loader(lines, schema or csv_files.infer_schema(lines), warehouse, table)


def _write_parsed_records(
    parsed: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    accepted, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.store(table, csv_files.get_accepted_records(parsed)),
            lambda: warehouse.store(
                f"{table}_rejects", csv_files.get_rejected_records(parsed)
            ),
        ],
    )
    return accepted


def _get_file_statuses(lines: DataFrame, parsed: DataFrame, schema: str) -> DataFrame:
    reason = F.col("reason")
    counts = parsed.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_if(reason.isin(csv_files.BAD_QUOTING, csv_files.BAD_FIELD_COUNT)).alias(
            "bad_shape"
        ),
        F.count_if(reason == csv_files.BAD_VALUE).alias("bad_value"),
    )
    return (
        lines.select("file_name")
        .distinct()
        .join(csv_files.get_matching_headers(lines, schema), "file_name", "left")
        .join(counts, "file_name", "left")
        .fillna(0)
        .withColumn("header_ok", F.isnotnull("names"))
        .selectExpr(
            "file_name",
            "header_ok",
            "records",
            "if(header_ok, bad_shape, NULL) AS bad_shape",
            "if(header_ok, bad_value, NULL) AS bad_value",
            "if(header_ok AND bad_shape + bad_value = 0, 'loaded', 'refused') AS status",
        )
    )
