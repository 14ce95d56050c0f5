import pytest

from martwright.operators import contracts
from martwright.operators.contracts import Contract, ContractBreach
from tests.support import (
    Stopped,
    to_multiset,
    files_below,
    frame,
    stop_before_publishing,
)

CONTRACT = Contract(
    {"id": "string", "total": "bigint", "note": "string"},
    primary_key=["id"],
    nullable=["note"],
)
SCHEMA = "id string, total bigint, note string"


def test_schema_comparison_ignores_order_and_case_but_flags_narrower_types(spark):
    assert CONTRACT.compare(frame(spark, "TOTAL int, ID string, more date", [])) == [
        ("id", "string", "string", "ok"),
        ("total", "bigint", "int", "wrong_type"),
        ("note", "string", None, "missing"),
        ("more", None, "date", "extra"),
    ]


def test_schema_violation_reports_columns_without_reading_rows(spark, warehouse):
    unreadable_df = spark.range(1).selectExpr(
        "string(raise_error('a row was read')) AS id", "1 AS total"
    )
    with pytest.raises(ContractBreach, match=r"total \(wrong_type\), note \(missing\)"):
        contracts.publish(warehouse, {"t.a": (unreadable_df, CONTRACT)})


@pytest.mark.parametrize(
    "rows",
    [[("a", None, "x")], [("a", 1, "x"), ("a", 2, "y")]],
    ids=["null", "repeated key"],
)
def test_violation_in_one_table_prevents_all_writes(spark, warehouse, rows):
    initial_df = frame(spark, SCHEMA, [("a", 1, None)])
    updated_df = frame(spark, SCHEMA, [("b", 2, None)])
    contracts.publish(
        warehouse, {"t.a": (initial_df, CONTRACT), "t.b": (initial_df, CONTRACT)}
    )
    files_before = files_below(warehouse.root)
    with pytest.raises(ContractBreach, match="t.b fails"):
        contracts.publish(
            warehouse,
            {
                "t.a": (updated_df, CONTRACT),
                "t.b": (frame(spark, SCHEMA, rows), CONTRACT),
            },
        )
    assert files_below(warehouse.root) == files_before
    assert to_multiset(
        contracts.read_published(warehouse, "t.a", CONTRACT)
    ) == to_multiset(initial_df)


@pytest.mark.parametrize("stopped_at", ["t.a", "t.b", "t.c"])
def test_snapshot_read_is_consistent_after_interrupted_publish(
    spark, warehouse, monkeypatch, stopped_at
):
    def publish(total):
        df = frame(spark, SCHEMA, [("a", total, None)])
        contracts.publish(
            warehouse, dict.fromkeys(["t.a", "t.b", "t.c"], (df, CONTRACT))
        )

    def read_totals():
        return [
            df.head().total
            for df in contracts.read_consistent_snapshot(warehouse, "t.a").values()
        ]

    publish(1)
    with stop_before_publishing(monkeypatch, stopped_at), pytest.raises(Stopped):
        publish(2)
    assert read_totals() == [1, 1, 1]
    publish(3)
    assert read_totals() == [3, 3, 3]
