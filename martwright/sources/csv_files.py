"""CSV file ingestion. Multiline fields are not supported.

Parsing operates on a lines DataFrame (`file_name`, 1-based `line_no`, `line`), which `read_lines` builds from a
folder. Records are joined to their file's header, so large files are processed in parallel and a malformed line
never affects the next one.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import DataStreamReader

from martwright.functions.csv import (
    field_at,
    parse_value,
    split_record,
    strip_carriage_return,
)
from martwright.functions.text import quoted
from martwright.operators.skew import add_row_number_by_block, skew_join
from martwright.session import materialize, with_size_stats

# Rejection reasons in order of precedence; only the first match is reported.
BAD_HEADER = "bad_header"
BAD_QUOTING = "bad_quoting"
BAD_FIELD_COUNT = "bad_field_count"
BAD_VALUE = "bad_value"

LINES_PER_PART = 1_000_000
_PART_PATH_PATTERN = r"/file=([^/]+)/after=([0-9]+)/part-[^/]+\z"

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read text files under `folder` recursively, tagging each line with its `file_name` and `block` offset."""
    text_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def with_positions(text_df: DataFrame) -> DataFrame:
    """Add a `position` sort key to `scan_text` output. Tasks read each block sequentially, preserving line order."""
    return text_df.withColumn("position", F.monotonically_increasing_id())


def number_lines(positioned_df: DataFrame) -> DataFrame:
    """Convert `with_positions` output to a lines DataFrame, reassembling files split by `write_lines`.

    The input must be materialized or cached because a second scan may split the files differently, for example
    after the cluster loses executors.
    """
    numbered_df = add_row_number_by_block(
        positioned_df, ["file_name"], "block", "position", "line_no"
    )
    encoded_name, line_offset = (
        F.nullif(F.regexp_extract("file_name", _PART_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return numbered_df.select(
        F.coalesce(
            F.url_decode(F.translate(encoded_name, "~", "%")), "file_name"
        ).alias("file_name"),
        (F.col("line_no") + F.zeroifnull(line_offset.cast("long"))).alias("line_no"),
        "line",
    )


def write_lines(
    lines: DataFrame, folder: str, part_lines: int = LINES_PER_PART
) -> None:
    """Write a lines DataFrame as text to a new folder, preserving file names and line numbers when read back.

    To avoid writing a large file in a single task, each file becomes a folder of sorted parts, partitioned by
    line offset. Gaps in the line numbers are filled with empty lines.
    """
    encoded_name = F.translate(
        F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    line_offset = F.col("line_no") - 1 - F.pmod(F.col("line_no") - 1, F.lit(part_lines))
    parts_df = lines.where(F.col("line_no") > 0).withColumns(
        {"file": encoded_name, "after": line_offset}
    )
    prev_line_no = F.coalesce(
        F.lag("line_no").over(Window.partitionBy("file", "after").orderBy("line_no")),
        "after",
    )
    padded_line = F.concat(
        F.repeat(F.lit("\n"), (F.col("line_no") - prev_line_no - 1).cast("int")), "line"
    )
    sorted_df = parts_df.withColumn("text", padded_line).sortWithinPartitions(
        "file", "after", "line_no"
    )
    sorted_df.select("file", "after", "text").write.partitionBy("file", "after").text(
        folder
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder` into a lines DataFrame."""
    return number_lines(materialize(with_positions(scan_text(spark.read, folder))))


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's lowercase column `names`, skipping files with a missing, empty or badly quoted header."""
    headers_df = _split_fields(lines.where(F.col("line_no") == 1))
    return headers_df.select(
        "file_name", F.transform("fields", lambda name: F.lower(name)).alias("names")
    ).dropna()


def parse_records(lines: DataFrame) -> DataFrame:
    """Split non-empty data lines into `fields`, which is null if the quoting is malformed."""
    return _split_fields(lines.where(F.col("line_no") > 1))


def _split_fields(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    # A generator is evaluated once per row; a plain column would be re-evaluated by every filter that uses it.
    fields = F.explode(F.array(split_record(strip_carriage_return(line))))
    return lines.where(~line.isin("", "\r")).select("*", fields.alias("fields"))


def get_matching_headers(lines: DataFrame, schema: str) -> DataFrame:
    """Return the headers that list exactly the columns of `schema`, in order and ignoring case."""
    expected_names = [name.lower() for name in StructType.fromDDL(schema).names]
    return parse_headers(lines).where(F.col("names") == F.lit(expected_names))


def parse_with_schema(lines: DataFrame, schema: str) -> DataFrame:
    """Parse records from files whose header matches `schema`, and reject records from all other files.

    Every record is returned with a rejection `reason`, which is null if it was accepted. Split the result with
    `get_accepted_records` and `get_rejected_records`.
    """
    return _parse(lines, get_matching_headers(lines, schema), schema, {})


def parse_by_name(
    lines: DataFrame, schema: str, legacy_names: Mapping[str, str]
) -> DataFrame:
    """Parse like `parse_with_schema`, but resolve columns by name in any layout and fill missing ones with null."""
    return _parse(lines, parse_headers(lines), schema, legacy_names)


def _parse(
    lines: DataFrame,
    valid_headers_df: DataFrame,
    schema: str,
    legacy_names: Mapping[str, str],
) -> DataFrame:
    target_schema = StructType.fromDDL(schema)

    def get_index(name: str) -> Column:
        return F.nullifzero(F.array_position("names", name.lower())).cast("int") - 1

    indexes = [
        F.coalesce(get_index(name), get_index(legacy_names.get(name, name)))
        for name in target_schema.names
    ]
    layouts_df = valid_headers_df.select(
        "file_name", F.size("names").alias("width"), F.array(*indexes).alias("indexes")
    )

    # Project raw values, typed values and the reason separately so each field is extracted and cast only once.
    text_exprs = {}
    value_exprs = {}
    cast_failures = []
    record_fields = []
    for position, field in enumerate(target_schema):
        text_col = f"text_{position}"
        value_col = f"value_{position}"
        text_exprs[text_col] = field_at(F.col("fields"), F.col("indexes")[position])
        value_exprs[value_col] = parse_value(F.col(text_col), field.dataType)
        cast_failures.append(F.isnotnull(text_col) & F.isnull(value_col))
        record_fields.append(F.col(value_col).alias(field.name))
    reason = (
        F.when(F.isnull("width"), BAD_HEADER)
        .when(F.isnull("fields"), BAD_QUOTING)
        .when(F.size("fields") != F.col("width"), BAD_FIELD_COUNT)
        .when(reduce(or_, cast_failures), BAD_VALUE)
    )
    typed_df = (
        parse_records(skew_join(lines, with_size_stats(layouts_df), ["file_name"]))
        .withColumns(text_exprs)
        .withColumns(value_exprs)
    )
    parsed_df = typed_df.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        F.struct(*record_fields).alias("record"),
    )
    return parsed_df.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return accepted records as `file_name` followed by the typed columns."""
    return parsed_df.where(F.isnull("reason")).select("file_name", "record.*")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records with their raw line and rejection reason."""
    return parsed_df.where(F.isnotnull("reason")).select(
        "file_name", "line_no", "line", "reason"
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """For each file and column, count the non-empty values and infer the narrowest type that fits them.

    Records whose field count differs from the header's are ignored. Columns with no values default to string.
    """
    return _check_type_compatibility(lines).select(
        "file_name",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        _narrowest_type(),
        "filled",
    )


def infer_schema(lines: DataFrame) -> str:
    """Infer a merged DDL schema, giving each named column the narrowest type that fits its values in all files."""
    column_types_df = (
        _check_type_compatibility(lines)
        .where(F.col("column_name") != "")
        .groupBy("column_name")
        .agg(
            F.min("index").alias("index"),
            *[F.every(name).alias(name) for name in INFERRED_TYPES],
        )
        .select("index", "column_name", _narrowest_type())
    )
    return ", ".join(
        f"{quoted(name)} {INFERRED_TYPES.get(type_name, StringType()).simpleString()}"
        for _, name, type_name in sorted(column_types_df.collect())
    )


def _narrowest_type() -> Column:
    return F.coalesce(
        *[F.when(F.col(name), name) for name in INFERRED_TYPES], F.lit("string")
    ).alias("inferred_type")


def _check_type_compatibility(lines: DataFrame) -> DataFrame:
    """For each file and column, count non-empty values (`filled`) and flag each type that can parse them all."""
    columns_df = parse_headers(lines).select(
        "file_name",
        F.size("names").alias("width"),
        F.posexplode("names").alias("index", "column_name"),
    )
    values_df = parse_records(lines).select(
        "file_name",
        F.size("fields").alias("width"),
        F.posexplode("fields").alias("index", "text"),
    )
    type_checks = [
        F.every(parse_value(F.col("text"), dtype).isNotNull()).alias(name)
        for name, dtype in INFERRED_TYPES.items()
    ]
    # Pre-aggregate by each record's field count so only one row per file, width and column is joined to the headers.
    stats_df = (
        values_df.where(F.col("text") != "")
        .groupBy("file_name", "width", "index")
        .agg(F.count("*").alias("filled"), *type_checks)
    )
    return columns_df.join(stats_df, ["file_name", "width", "index"], "left").fillna(
        {"filled": 0}
    )
