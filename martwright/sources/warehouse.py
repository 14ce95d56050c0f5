"""Tables and views in the Spark catalog, updated using the write-audit-publish pattern.

Each layer is a schema, so SQL reads `finance.revenue` like any other table. Spark stages each write in a new folder
that is not registered in the catalog, where it can be audited. Publishing points the table, or the changed partitions,
at that folder. A job that fails or is stopped before publishing leaves the table unchanged, a job may read the table
that it is overwriting, and unaffected partitions are not rewritten.

The folder names begin with an underscore, which Spark's readers skip, so a scan of the parent folder never picks up
staged or superseded rows. Files are never deleted; `Table.unused_folders` lists what a retention job may remove.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import re
import threading
import uuid
import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martwright.functions.text import quoted, to_sql_literal
from martwright.session import (
    SMALL_INPUT_TASKS,
    is_broadcastable,
    make_scratch_path,
    get_shuffle_partitions,
)
from martwright.sources import files

Partition = str | None
"""A value of a table's first partition column, as a string."""

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_PROPERTY = "martwright.notes"
_CATALOG_LOCK = threading.RLock()

# Used unless the session configures a codec. Spark's default, Snappy, cannot compress UUIDs or hashed keys.
_CODEC = "zstd"


class TableNotFound(LookupError):
    """Raised when no table or view has been published under the given name."""


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables named `layer.table`. Warehouses that share a catalog each need a unique schema `prefix`.

    Without a metastore, the catalog is lost when the session ends. In that case, unless `is_scratch` is set, each
    definition is also persisted next to its data and registered again when a later session looks it up.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    is_scratch: bool = False
    _own_schemas: set[str] = dataclasses.field(
        default_factory=set, compare=False, repr=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(
            spark,
            make_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
            is_scratch=True,
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name.replace('.', '/')}"

    def sql_name(self, name: str) -> str:
        """Return the two-part catalog identifier, sanitized to lowercase letters, digits and underscores."""
        layer, _, table_name = name.partition(".")
        flat_name = table_name.replace(".", "__")
        safe_name = re.sub(r"[^a-z0-9_]", "_", flat_name.lower())
        return f"{self.prefix}{layer}.{safe_name}" + (
            "" if safe_name == flat_name else f"_{zlib.crc32(flat_name.encode()):x}"
        )

    def table(
        self,
        name: str,
        partition_by: str | Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> Table:
        """Return a handle to the named table. Only writers need to specify partitioning and clustering."""
        partition_by = [partition_by] if isinstance(partition_by, str) else partition_by
        return Table(self, name, tuple(partition_by), tuple(cluster_by))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named table and return the stored rows."""
        staged_write = self.table(name).draft(rows)
        staged_write.publish()
        return staged_write.read()

    def view(self, name: str, query: str, **sources: str) -> DataFrame:
        """Create or replace a view. Each `{placeholder}` in the query refers to one of the `sources`."""
        self._create_view(name, query, sources)
        self.save_definition(name, {"query": query, "sources": sources})
        return self.spark.table(self.sql_name(name))

    def retire(self, name: str) -> None:
        """Drop a table from the catalog without deleting its files."""
        if self.has(name):
            drop_external_table(self.spark, self.sql_name(name))
            self.save_definition(name, {})

    def has(self, name: str) -> bool:
        """Return whether the table or view exists, registering it from its saved definition if needed."""
        with _CATALOG_LOCK:
            self._claim_schema(name)
            if self.spark.catalog.tableExists(self.sql_name(name)):
                return True
            definition = self.saves_definitions() and files.read_last_entry(
                self.spark, f"{self.path(name)}/_definitions"
            )
            if definition and "query" in definition:
                self._create_view(name, **definition)
            elif definition:
                table = self.table(name, definition["partition_by"])
                StagedWrite(
                    table,
                    StructType.fromJson(definition["schema"]),
                    definition["folders"],
                    None,
                ).enter(definition["notes"], {})
            return bool(definition)

    def attach(self) -> list[str]:
        """Register every saved definition in this session's catalog and return their SQL identifiers."""
        folders = files.list_relative_paths(
            self.spark, self.root, "{*/*,*/*/*}/_definitions"
        )
        names = (
            folder.removesuffix("/_definitions").replace("/", ".") for folder in folders
        )
        return [self.sql_name(name) for name in names if self.has(name)]

    def saves_definitions(self) -> bool:
        return (
            not self.is_scratch
            and self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )

    def save_definition(self, name: str, definition: dict[str, Any]) -> None:
        if self.saves_definitions():
            files.append_entry(
                self.spark, f"{self.path(name)}/_definitions", definition
            )

    def _create_view(self, name: str, query: str, sources: dict[str, str]) -> None:
        self._claim_schema(name)
        view_sql = query.format(
            **{
                key: self.table(source).required_name()
                for key, source in sources.items()
            }
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {view_sql}")

    def _claim_schema(self, name: str) -> None:
        """Create the layer's schema, or verify that the existing one does not belong to another warehouse."""
        layer = name.partition(".")[0]
        if layer not in self._own_schemas:
            schema = self.prefix + layer
            location = files.qualify_path(self.spark, self.path(layer))
            if not self.spark.catalog.databaseExists(schema):
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {to_sql_literal(location)}"
                )
            elif (
                unquote(self.spark.catalog.getDatabase(schema).locationUri) != location
            ):
                raise ValueError(
                    f"The schema {schema} is not at {location}. Give this warehouse a prefix of its own."
                )
            self._own_schemas.add(layer)


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by low-cardinality columns such as a date or run number.

    With `cluster_by`, the files in each partition hold sorted, non-overlapping ranges of those columns.
    """

    warehouse: Warehouse
    name: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def path(self) -> str:
        return self.warehouse.path(self.name)

    @property
    def sql_name(self) -> str:
        return self.warehouse.sql_name(self.name)

    def exists(self) -> bool:
        return self.warehouse.has(self.name)

    def required_name(self) -> str:
        if not self.exists():
            raise TableNotFound(f"No table is published at {self.path}.")
        return self.sql_name

    def notes(self) -> dict[str, Any]:
        """Return the job metadata that is persisted between runs as a table property."""
        properties = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name}").collect()
            if self.exists()
            else []
        )
        return json.loads(dict(properties).get(_METADATA_PROPERTY, "{}"))

    def partition_names(self) -> list[str]:
        """Return the partition names in the catalog, such as `day=2025-04-01/run_no=3`."""
        return [
            name
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        ]

    def partitions(self) -> set[Partition]:
        """Return the values of the first partition column that have data."""
        return (
            set(map(_first_partition_value, self.partition_names()))
            if self.exists()
            else set()
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `rows`, or `{None}` for an unpartitioned table."""
        if not self.partition_by:
            return {None}
        values_df = (
            rows.select(self.partition_by[0])
            .distinct()
            .select(F.col(self.partition_by[0]).cast("string"))
        )
        return {value for (value,) in values_df.collect()}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the published rows, optionally filtered to `partitions`, preserving the written column order."""
        df = self.spark.table(self.required_name())
        notes = self.notes()
        if partitions is not None and (
            partition_by := self.partition_by or notes.get("partition_by")
        ):
            df = self.warehouse.table(self.name, partition_by).within(df, partitions)
        return df.select(*map(quoted, notes.get("columns", df.columns)))

    def within(self, rows: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Filter `rows` to the given `partitions`."""
        field = rows.schema[self.partition_by[0]]
        in_partitions = F.col(field.name).isin(
            [F.lit(value).cast(field.dataType) for value in partitions if value]
        )
        return rows.where(
            in_partitions | F.isnull(field.name)
            if None in partitions
            else in_partitions
        )

    def draft(
        self,
        rows: DataFrame,
        replacing: Collection[Partition] | None = None,
        gather: bool = True,
    ) -> StagedWrite:
        """Write `rows` to a staging folder that is not yet visible to readers.

        Publishing overwrites the whole table or, given `replacing`, only those partitions and the ones present in
        `rows`. A partial overwrite adds any new columns to the table, and they read as null in the retained rows.
        Disable `gather` to skip repartitioning when there are few enough partitions for every task to write to each.
        """
        notes = self.notes()
        if replacing is not None and notes:
            self._require_compatible(notes["partition_by"], rows.schema)
        for column in notes.get("required", []):
            null_error = F.raise_error(F.lit(f"The required column {column} is null."))
            rows = rows.withColumn(column, F.coalesce(column, null_error))

        folder = f"_writes/{uuid.uuid4().hex}"
        output_df = self._gathered(rows) if gather else rows
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
        output_df.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{folder}", compression=codec
        )
        if not self.partition_by:
            return StagedWrite(self, rows.schema, [folder], None, notes.get("write_id"))
        pattern = "/".join([folder, *(f"{column}=*" for column in self.partition_by)])
        partition_folders = files.list_relative_paths(self.spark, self.path, pattern)
        return StagedWrite(
            self, rows.schema, partition_folders, replacing, notes.get("write_id")
        )

    def write(
        self,
        rows: DataFrame,
        replacing: Collection[Partition] | None = None,
        **notes: Any,
    ) -> None:
        """Stage `rows` and publish them immediately."""
        self.draft(rows, replacing).publish(**notes)

    def annotate(self, **notes: Any) -> None:
        """Update the table's metadata without changing its data."""
        self.spark.sql(
            f"ALTER TABLE {self.required_name()} SET {_properties_clause(self.notes() | notes)}"
        )
        self.save_definition()

    def save_definition(self) -> None:
        if self.warehouse.saves_definitions():
            notes = self.notes()
            layout = {
                "schema": self.read().schema.jsonValue(),
                "folders": self.folders(),
            }
            self.warehouse.save_definition(
                self.name,
                {**layout, "partition_by": notes["partition_by"], "notes": notes},
            )

    def folders(self) -> list[str]:
        """Return the data folders referenced by the catalog, relative to `path`."""
        paths = (
            unquote(uri).rpartition("/")[0]
            for uri in self.spark.table(self.required_name()).inputFiles()
        )
        return sorted({path[path.rindex("_writes/") :] for path in paths})

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded or unpublished writes. Call only while no job is writing to the table."""
        active_folders, unused = self.folders() if self.exists() else [], []
        for write_folder in files.list_relative_paths(
            self.spark, self.path, "_writes/*"
        ):
            depth = max(
                (
                    folder.count("/") - 1
                    for folder in active_folders
                    if folder.startswith(write_folder)
                ),
                default=0,
            )
            data_folders = files.list_relative_paths(
                self.spark, self.path, write_folder + "/*=*" * depth
            )
            unused += sorted(set(data_folders).difference(active_folders))
        return [f"{self.path}/{folder}" for folder in unused]

    def retyped_columns(self, schema: StructType) -> list[str]:
        """Return the existing columns whose data type differs in `schema`."""
        new_types = {field.name: field.dataType.simpleString() for field in schema}
        return [
            name
            for name, dtype in self.spark.table(self.sql_name).dtypes
            if new_types.get(name, dtype) != dtype
        ]

    def _require_compatible(self, partition_by: list[str], schema: StructType) -> None:
        """Raise unless an incremental write matches the existing partitioning and column types."""
        if tuple(partition_by) != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {', '.join(partition_by) or 'nothing'}."
            )
        if mismatched_columns := self.retyped_columns(schema):
            raise TypeError(
                f"Changing the type of {', '.join(mismatched_columns)} needs a full rebuild of the table."
            )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to limit the files per partition, splitting large partitions across tasks."""
        if self.cluster_by:
            sort_columns = [*self.partition_by, *self.cluster_by]
            return rows.repartitionByRange(
                get_shuffle_partitions(self.spark), *sort_columns
            ).sortWithinPartitions(*sort_columns)
        if not self.partition_by:
            return rows
        if is_broadcastable(rows):
            return rows.repartition(SMALL_INPUT_TASKS, *self.partition_by)
        return rows.hint("rebalance", *self.partition_by)


@dataclass(frozen=True)
class StagedWrite:
    """A write that is not yet visible to readers. Audit it with `read`, then `publish` or abandon it."""

    table: Table
    schema: StructType
    folders: list[str]
    replacing: Collection[Partition] | None
    follows: str | None = None

    def read(self) -> DataFrame:
        paths = [f"{self.table.path}/{folder}" for folder in self.folders]
        reader = self.table.spark.read
        if paths and self.table.partition_by:
            reader = reader.option(
                "basePath", paths[0].rsplit("/", len(self.table.partition_by))[0]
            )
        return (
            reader.schema(self.schema)
            .parquet(*paths)
            .select(*map(quoted, self.schema.names))
        )

    def only(self, partitions: Collection[Partition]) -> StagedWrite:
        """Return a copy of this staged write that overwrites only the given partitions."""
        folders = [
            folder
            for folder in self.folders
            if _first_partition_value(_partition_name(folder)) in partitions
        ]
        return dataclasses.replace(self, folders=folders, replacing=partitions)

    def publish(self, **notes: Any) -> None:
        """Make the rows visible, then record `notes`, so a job interrupted in between redoes the work on retry."""
        previous_notes = self.table.notes()
        if previous_notes.get("write_id") != self.follows:
            raise RuntimeError(
                f"{self.table.path} was changed by another writer since this draft was begun."
            )
        self.enter(notes | {"write_id": uuid.uuid4().hex}, previous_notes)
        self.table.save_definition()

    def enter(self, notes: dict[str, Any], previous_notes: dict[str, Any]) -> None:
        """Register the staged folders in the catalog. `previous_notes` is the existing table's metadata, if any.

        Stale partitions are dropped last, so a job that restarts with the old metadata can still find them.
        """
        table, sql = self.table, self.table.spark.sql
        retained_columns = (
            previous_notes["columns"]
            if previous_notes and self.replacing is not None
            else []
        )
        layout = {
            "columns": list(dict.fromkeys(retained_columns + self.schema.names)),
            "partition_by": list(table.partition_by),
        }
        notes = previous_notes | notes | layout
        if retained_columns or self._has_shape_of(previous_notes, layout):
            self._alter()
        else:
            if previous_notes:
                drop_external_table(table.spark, table.sql_name)
            previous_notes = layout if table.partition_by else notes
            self._create(previous_notes)
        stale_partitions = self._point_partitions() if table.partition_by else []
        if notes != previous_notes:
            sql(f"ALTER TABLE {table.sql_name} SET {_properties_clause(notes)}")
        if stale_partitions:
            sql(
                f"ALTER TABLE {table.sql_name} DROP {', '.join(map(_partition_clause, stale_partitions))}"
            )

    def _has_shape_of(
        self, previous_notes: dict[str, Any], layout: dict[str, Any]
    ) -> bool:
        if any(previous_notes.get(key) != value for key, value in layout.items()):
            return False
        return not self.table.retyped_columns(self.schema)

    def _location(self) -> str:
        folder = (
            self.table.path
            if self.table.partition_by
            else f"{self.table.path}/{self.folders[0]}"
        )
        return (
            f"LOCATION {to_sql_literal(files.qualify_path(self.table.spark, folder))}"
        )

    def _create(self, notes: dict[str, Any]) -> None:
        table = self.table
        columns = _columns_clause(self.schema.fields)
        partitioning = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        clauses = f"USING parquet {partitioning} {self._location()} {_properties_clause(notes)}"
        table.spark.sql(f"CREATE TABLE {table.sql_name} {columns} {clauses}")

    def _alter(self) -> None:
        spark = self.table.spark
        name = self.table.sql_name
        if not self.table.partition_by:
            spark.sql(f"ALTER TABLE {name} SET {self._location()}")
            return
        existing_columns = spark.table(name).columns
        if new_fields := [
            field for field in self.schema if field.name not in existing_columns
        ]:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS {_columns_clause(new_fields)}")

    def _point_partitions(self) -> list[str]:
        """Update the locations of overwritten partitions, add new ones, and return the stale partitions to drop."""
        table = self.table
        root = files.qualify_path(self.table.spark, self.table.path)
        existing = set(table.partition_names())
        locations = {
            _partition_name(folder): f"LOCATION {to_sql_literal(f'{root}/{folder}')}"
            for folder in self.folders
        }
        for partition in sorted(existing & set(locations)):
            table.spark.sql(
                f"ALTER TABLE {table.sql_name} {_partition_clause(partition)} SET {locations[partition]}"
            )
        if add_clauses := [
            f"{_partition_clause(name)} {locations[name]}"
            for name in locations
            if name not in existing
        ]:
            table.spark.sql(f"ALTER TABLE {table.sql_name} ADD {' '.join(add_clauses)}")
        unwritten = existing - set(locations)
        return [
            name
            for name in unwritten
            if self.replacing is None or _first_partition_value(name) in self.replacing
        ]


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a temporary view and return a DataFrame that reads from it."""
    with _CATALOG_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


def drop_external_table(spark: SparkSession, sql_name: str) -> None:
    """Drop an external table. Raise for a managed table, because dropping it would delete its files."""
    if spark.catalog.getTable(sql_name).tableType != "EXTERNAL":
        raise ValueError(
            f"{sql_name} is not an external table, so it was not published from here."
        )
    spark.sql(f"DROP TABLE {sql_name}")


def _columns_clause(fields: list[StructField]) -> str:
    return f"({', '.join(f'{quoted(field.name)} {field.dataType.simpleString()}' for field in fields)})"


def _properties_clause(notes: dict[str, Any]) -> str:
    return (
        f"TBLPROPERTIES ('{_METADATA_PROPERTY}' = {to_sql_literal(json.dumps(notes))})"
    )


def _partition_name(folder: str) -> str:
    return folder.split("/", 2)[2]


def _parse_partition_values(name: str) -> dict[str, Partition]:
    pairs = (part.split("=", 1) for part in name.split("/"))
    return {
        column: None if value == _NULL_PARTITION else unquote(value)
        for column, value in pairs
    }


def _first_partition_value(name: str) -> Partition:
    return next(iter(_parse_partition_values(name).values()))


def _partition_clause(name: str) -> str:
    values = _parse_partition_values(name).items()
    return f"PARTITION ({', '.join(f'{column} = {to_sql_literal(value or _NULL_PARTITION)}' for column, value in values)})"
