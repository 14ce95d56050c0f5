from datetime import date

import pytest
from pyspark.errors import PySparkException

from martwright.operators import incremental
from martwright.operators.checks import ChecksFailed
from tests.support import to_multiset, files_below, files_by_partition, frame

SCHEMA = "id string, day date, n int"
FIRST = "2025-01-01"
SECOND = "2025-01-02"
THIRD = "2025-01-03"
EXISTING_ROWS = [("a", FIRST, 1), ("b", SECOND, 2), ("c", SECOND, None)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("t.rows", partition_by="day")
    table.write(frame(spark, SCHEMA, EXISTING_ROWS))
    return table


def test_lookback_cutoff_is_derived_from_existing_partitions(warehouse, table):
    assert incremental.get_lookback_cutoff(table, 3) == date(2024, 12, 30)
    assert incremental.get_lookback_cutoff(warehouse.table("t.none", "day"), 3) == date(
        1970, 1, 1
    )


def test_delete_insert_is_idempotent_and_skips_unaffected_partitions(spark, table):
    original_files = files_by_partition(table)[FIRST]
    batch = frame(spark, SCHEMA, [("b", SECOND, 20), ("d", THIRD, 4)])
    for _ in range(2):
        incremental.stage_delete_insert(table, batch, ["id", "day"]).publish()
        assert to_multiset(table.read()) == to_multiset(
            [("a", FIRST, 1), ("b", SECOND, 20), ("c", SECOND, None), ("d", THIRD, 4)]
        )
    assert files_by_partition(table)[FIRST] == original_files


def test_merge_moves_rows_between_partitions_and_overwrites_with_nulls(spark, table):
    original_files = files_by_partition(table)[SECOND]
    batch = frame(spark, SCHEMA, [("a", THIRD, None), ("d", None, 4)])
    for _ in range(2):
        incremental.merge_into(table, batch, ["id"])
        assert to_multiset(table.read()) == to_multiset(
            [("a", THIRD, None), *EXISTING_ROWS[1:], ("d", None, 4)]
        )
    assert files_by_partition(table)[SECOND] == original_files
    assert FIRST not in table.partitions()


def test_merge_preserves_columns_missing_from_batch(spark, table):
    incremental.merge_into(
        table,
        frame(spark, "id string, note string", [("a", "seen"), ("d", "new")]),
        ["id"],
    )
    assert to_multiset(table.read()) == to_multiset(
        [
            ("a", FIRST, 1, "seen"),
            ("b", SECOND, 2, None),
            ("c", SECOND, None, None),
            ("d", None, None, "new"),
        ]
    )


@pytest.mark.parametrize("keys", [["a", "a"], [None]], ids=["repeated", "null"])
def test_merge_rejects_duplicate_or_null_keys(spark, table, keys):
    with pytest.raises(ChecksFailed):
        incremental.merge_into(
            table, frame(spark, SCHEMA, [(key, FIRST, 9) for key in keys]), ["id"]
        )
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_date_range_overwrite_drops_empty_partitions_and_ignores_dates_outside_range(
    spark, table
):
    original_files = files_by_partition(table)[FIRST]
    batch = frame(
        spark, SCHEMA, [("x", FIRST, 9), ("y", THIRD, 9), ("z", "2025-01-04", 9)]
    )
    for _ in range(2):
        incremental.stage_date_range_overwrite(
            table, batch, date(2025, 1, 2), date(2025, 1, 4)
        ).publish()
        assert to_multiset(table.read()) == to_multiset(
            [("a", FIRST, 1), ("y", THIRD, 9)]
        )
    assert files_by_partition(table)[FIRST] == original_files


def test_not_null_can_be_enforced_only_after_backfill(spark, table):
    with pytest.raises(ChecksFailed):
        incremental.enforce_not_null(table, "n")

    original_files = files_by_partition(table)[FIRST]
    backfill_df = frame(spark, "id string, n int", [("b", 99), ("c", 3)])
    incremental.backfill_column(table, "n", backfill_df, ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [*EXISTING_ROWS[:2], ("c", SECOND, 3)]
    )
    assert files_by_partition(table)[FIRST] == original_files
    files_after_backfill = files_below(table.path)
    incremental.backfill_column(table, "n", backfill_df, ["id"])
    assert files_below(table.path) == files_after_backfill

    incremental.enforce_not_null(table, "n")
    table.write(frame(spark, SCHEMA, [("d", THIRD, 4)]), replacing=())
    with pytest.raises(PySparkException, match="required column n"):
        table.write(frame(spark, SCHEMA, [("e", THIRD, None)]), replacing=())
