from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.session import materialize, make_scratch_path
from martwright.sources import layouts
from martwright.sources.warehouse import TableNotFound, Warehouse, register_view
from tests.support import (
    to_multiset,
    files_below,
    files_by_partition,
    frame,
    get_physical_plan,
)

SCHEMA = "day date, n int"
EXISTING_ROWS = [("2025-01-01", 1), ("2025-01-02", 2), (None, 3)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("layer.days", partition_by="day")
    table.write(frame(spark, SCHEMA, EXISTING_ROWS))
    return table


def test_reading_unpublished_table_raises(spark, warehouse):
    warehouse.table("layer.draft").draft(frame(spark, SCHEMA, EXISTING_ROWS))
    with pytest.raises(TableNotFound):
        warehouse.read("layer.draft")


def test_read_by_name_returns_written_schema_and_rows(warehouse, table):
    stored_df = warehouse.read("layer.days")
    assert stored_df.dtypes == [("day", "date"), ("n", "int")]
    assert to_multiset(stored_df) == to_multiset(EXISTING_ROWS)
    assert table.partitions() == {"2025-01-01", "2025-01-02", None}


def test_filter_on_partition_column_prunes_partitions(table):
    assert (
        "PartitionFilters: [isnotnull(day), (day > 2025-01-01)]"
        in get_physical_plan(table.read().where("day > '2025-01-01'"))
    )


def test_table_can_be_overwritten_from_itself_with_same_or_new_schema(warehouse, table):
    table.write(table.read().withColumn("n", -F.col("n")).dropna())
    assert to_multiset(table.read()) == to_multiset(
        [("2025-01-01", -1), ("2025-01-02", -2)]
    )
    warehouse.store(table.name, table.read().selectExpr("string(n) AS `the n`"))
    assert to_multiset(warehouse.read(table.name)) == to_multiset([("-1",), ("-2",)])


def test_reads_by_name_or_path_exclude_drafts_and_superseded_rows(spark, warehouse):
    for rows in (EXISTING_ROWS[:1], EXISTING_ROWS):
        warehouse.store("layer.whole", frame(spark, SCHEMA, rows))
    table = warehouse.table("layer.whole")
    table.draft(frame(spark, SCHEMA, EXISTING_ROWS))
    location = (
        spark.sql(f"DESCRIBE EXTENDED {table.sql_name}")
        .where("col_name = 'Location'")
        .head()
        .data_type
    )
    assert (
        to_multiset(spark.sql(f"SELECT * FROM {table.sql_name}"))
        == to_multiset(spark.read.parquet(location))
        == to_multiset(EXISTING_ROWS)
    )
    assert (
        spark.read.schema(SCHEMA)
        .parquet(table.path, recursiveFileLookup=True)
        .isEmpty()
    )


def test_attach_restores_tables_views_and_metadata_to_catalog(spark, warehouse, table):
    table.write(
        frame(spark, SCHEMA, [("2025-01-02", 20)]),
        replacing={None},
        owner="it's \\ ours",
    )
    warehouse.view("layer.total", "SELECT sum(n) AS n FROM {days}", days=table.name)
    warehouse.store("layer.old", frame(spark, SCHEMA, EXISTING_ROWS))
    warehouse.retire("layer.old")
    new_warehouse = Warehouse(spark, warehouse.root, f"later_{warehouse.prefix}")
    assert new_warehouse.attach() == [
        new_warehouse.sql_name("layer.days"),
        new_warehouse.sql_name("layer.total"),
    ]
    assert to_multiset(
        spark.table(new_warehouse.sql_name("layer.total"))
    ) == to_multiset([(21,)])
    assert new_warehouse.table(table.name).notes() == table.notes()


def test_rejects_prefix_conflicts_and_retiring_managed_tables(
    spark, warehouse, table, tmp_path
):
    assert Warehouse(spark, warehouse.root, warehouse.prefix).has(table.name)
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).read(table.name)
    spark.range(1).write.saveAsTable(warehouse.sql_name("layer.managed"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.retire("layer.managed")


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, table):
    original_files = files_by_partition(table)["2025-01-01"]
    table.write(
        frame(spark, SCHEMA, [("2025-01-02", 20)]), replacing={"2025-01-02", None}
    )
    assert to_multiset(table.read()) == to_multiset(
        [("2025-01-01", 1), ("2025-01-02", 20)]
    )
    assert files_by_partition(table)["2025-01-01"] == original_files


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.write(
            table.read().withColumn(
                "n", F.when(F.col("n") == 2, F.raise_error("lost")).otherwise(0)
            )
        )
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_schema_evolution_fills_missing_columns_with_null_and_rejects_type_changes(
    spark, table
):
    table.write(
        frame(spark, "day date, note string", [("2025-01-03", "new")]), replacing=()
    )
    assert to_multiset(table.read({"2025-01-01", "2025-01-03"})) == to_multiset(
        [("2025-01-01", 1, None), ("2025-01-03", None, "new")]
    )
    with pytest.raises(TypeError, match="type of n"):
        table.write(frame(spark, "day date, n string", []), replacing=())


def test_partial_write_rejects_mismatched_partitioning(spark, warehouse, table):
    with pytest.raises(ValueError, match="partitioned by day"):
        warehouse.table("layer.days").write(
            frame(spark, SCHEMA, EXISTING_ROWS), replacing=()
        )


def test_metadata_is_published_with_data_and_preserved_across_commits(spark, table):
    table.write(frame(spark, SCHEMA, []), replacing=(), run_no=4)
    table.annotate(owner="finance")
    assert (table.notes()["run_no"], table.notes()["owner"]) == (4, "finance")
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_superseded_folders_are_listed_but_never_removed(spark, table):
    original_files = files_below(table.path)
    assert table.unused_folders() == []
    table.write(frame(spark, SCHEMA, EXISTING_ROWS[:1]), replacing={"2025-01-01"})
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "day=2025-01-01"
    ]
    table.write(frame(spark, SCHEMA, EXISTING_ROWS[1:]), replacing={"2025-01-02", None})
    (unused_folder,) = table.unused_folders()
    assert not any(unused_folder in path for path in table.read().inputFiles())
    assert original_files.items() <= files_below(table.path).items()


def test_publish_fails_after_concurrent_write(spark, table):
    stale_draft = table.draft(frame(spark, SCHEMA, []))
    table.write(frame(spark, SCHEMA, EXISTING_ROWS * 2))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_draft.publish()
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS * 2)


def test_registered_view_is_queryable_from_sql(spark):
    register_view(frame(spark, SCHEMA, EXISTING_ROWS), "exposed_days")
    assert to_multiset(spark.sql("SELECT sum(n) FROM exposed_days")) == to_multiset(
        [(6,)]
    )


def test_materialize_writes_to_shared_scratch_dir(spark):
    scratch_dir = Path(make_scratch_path(spark, "any").removeprefix("file:")).parent
    assert all(
        str(scratch_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "any")


def test_write_clustered_colocates_customer_rows_and_sorts_by_date(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "string(id % 40) AS customer", "date_from_unix_date(int(id * 37 % 101)) AS day"
    )
    clustered_df = layouts.write_clustered(
        df, str(tmp_path / "fact"), "customer", ["day"]
    )
    parts = [
        pq.read_table(path).to_pydict()
        for path in (tmp_path / "fact").rglob("*.parquet")
    ]
    assert len(parts) > 1
    assert all(part["day"] == sorted(part["day"]) for part in parts)
    assert sum(len(set(part["customer"])) for part in parts) == 40
    assert "Exchange" not in get_physical_plan(clustered_df.groupBy("customer").count())


def test_write_clustered_overwrites_existing_table(spark, tmp_path):
    for num_rows in (5, 3):
        layouts.write_clustered(
            spark.range(num_rows).selectExpr("id", "-id AS n"),
            str(tmp_path),
            "id",
            ["n"],
            "rerun",
        )
    assert to_multiset(spark.table("rerun")) == to_multiset([(0, 0), (1, -1), (2, -2)])


def test_sorted_files_and_row_numbers_follow_global_sort_order(spark, tmp_path):
    names = [f"{letter}{number}" for number in range(90) for letter in "aZ～\U0001f600"]
    sorted_df = layouts.write_sorted(
        frame(spark, "name string", zip(names)), str(tmp_path / "export"), ["name"]
    )
    part_files = sorted((tmp_path / "export").glob("*.parquet"))
    assert len(part_files) > 1
    assert [
        name for path in part_files for name in pq.read_table(path)["name"].to_pylist()
    ] == sorted(names)
    assert to_multiset(
        layouts.add_row_number_in_file_order(sorted_df, "row_no")
    ) == to_multiset(enumerate(sorted(names), 1))
