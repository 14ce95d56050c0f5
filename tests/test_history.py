import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from martwright.functions.times import timestamp_literal
from martwright.operators.checks import ChecksFailed
from martwright.operators.history import (
    CheckColumnsStrategy,
    TimestampStrategy,
    Snapshot,
    StoredHistory,
    count_active_versions_per_day,
    join_as_of,
)
from martwright.sources.warehouse import Table
from tests.support import (
    Stopped,
    to_multiset,
    files_below,
    frame,
    get_physical_plan,
    stop_at_statement,
    stop_before_publishing,
)

SCHEMA = (
    "id string, status string, updated_at timestamp_ntz, extracted_at timestamp_ntz"
)
SNAPSHOT_CONFIGS = {
    "update time": Snapshot("id", TimestampStrategy()),
    "update time, no deletes": Snapshot("id", TimestampStrategy(), close_deleted=False),
    "columns": Snapshot("id", CheckColumnsStrategy(["status"])),
    "columns, no deletes": Snapshot(
        "id", CheckColumnsStrategy(["status"]), close_deleted=False
    ),
}


def day(number):
    return None if number is None else datetime(2025, 1, 1) + timedelta(days=number - 1)


EXTRACT_TIMES = [day(number) for number in (5, 10, 15, 20, 25, 30)]


def generate_random_extracts():
    """Generate extracts with inserted and deleted keys and tied, out-of-order, future or null update times."""
    rng = random.Random(5)
    return [
        (
            f"k{key}",
            rng.choice(["a", "a", "b", None]),
            day(rng.choice([None, 1, 7, 10, 12, 22, 40])),
            extracted_at,
        )
        for key in range(400)
        for extracted_at in EXTRACT_TIMES
        if rng.random() < 0.7
    ]


def brute_force_history(rows, rules):
    """Compute the SCD Type 2 history by brute force, as (id, status, updated_at, version_no, valid_from, valid_to) rows."""
    row_lookup = {
        (key, extracted_at): (status, updated_at)
        for key, status, updated_at, extracted_at in rows
    }
    history = []
    for key in {row[0] for row in rows}:
        versions, last_change_at = [], datetime.min
        for extracted_at in EXTRACT_TIMES:
            current = versions[-1] if versions and versions[-1][-1] is None else None
            if (key, extracted_at) not in row_lookup:
                if current and rules.close_deleted:
                    current[-1] = last_change_at = max(last_change_at, extracted_at)
                continue
            status, updated_at = row_lookup[key, extracted_at]
            if isinstance(rules.strategy, CheckColumnsStrategy):
                changed_at = (
                    extracted_at if not current or status != current[1] else None
                )
            else:
                changed_at = (
                    updated_at
                    if updated_at and (not current or updated_at > current[2])
                    else None
                )
            if changed_at:
                last_change_at = max(last_change_at, changed_at)
                if current:
                    current[-1] = last_change_at
                versions.append(
                    [key, status, updated_at, len(versions) + 1, last_change_at, None]
                )
        history += versions
    return history


@pytest.mark.parametrize("rules", SNAPSHOT_CONFIGS.values(), ids=SNAPSHOT_CONFIGS)
def test_full_and_incremental_history_match_brute_force(spark, warehouse, rules):
    rows = generate_random_extracts()
    extracts_df = frame(spark, SCHEMA, rows)
    expected = brute_force_history(rows, rules)
    assert to_multiset(rules.versions(extracts_df).drop("is_latest")) == to_multiset(
        expected
    )

    history = StoredHistory(warehouse, "t.history", rules)
    for cutoff_day in (10, 15, 30):
        history.apply(
            extracts_df.union(extracts_df).where(
                F.col("extracted_at") <= timestamp_literal(day(cutoff_day))
            )
        )
    assert to_multiset(history.read()) == to_multiset(expected)
    assert to_multiset(history.current()) == to_multiset(
        version for version in expected if version[-1] is None
    )


def test_reinserted_key_does_not_overlap_its_closed_version(spark):
    rows = [
        ("a", "active", day(1), day(5)),
        ("b", "x", None, day(10)),
        ("a", "back", day(2), day(15)),
    ]
    versions_df = SNAPSHOT_CONFIGS["update time"].versions(frame(spark, SCHEMA, rows))
    assert to_multiset(
        versions_df.select("status", "valid_from", "valid_to")
    ) == to_multiset([("active", day(1), day(10)), ("back", day(10), None)])


@pytest.fixture
def stored(spark, warehouse):
    history = StoredHistory(warehouse, "t.history", SNAPSHOT_CONFIGS["update time"])
    history.apply(frame(spark, SCHEMA, [("a", "active", day(1), day(5))]))
    return history


def test_apply_skips_replayed_and_late_extracts_and_reports_late_ones(
    spark, warehouse, stored
):
    files_before = files_below(warehouse.root)
    late_extract_times = stored.apply(
        frame(
            spark,
            SCHEMA,
            [("a", "active", day(1), day(5)), ("b", "old", day(1), day(2))],
        )
    )
    assert files_below(warehouse.root) == files_before and late_extract_times == [
        str(day(2))
    ]


@pytest.mark.parametrize("key", ["a", None], ids=["two versions", "null"])
def test_extract_with_duplicate_or_null_key_is_rejected(spark, stored, key):
    with pytest.raises(ChecksFailed):
        stored.apply(
            frame(
                spark,
                SCHEMA,
                [("a", "x", day(6), day(10)), (key, "y", day(7), day(10))],
            )
        )
    assert stored.read().count() == 1


def test_interrupted_run_leaves_history_readable_and_can_be_retried(
    spark, stored, monkeypatch
):
    extract_df = frame(spark, SCHEMA, [("a", "cancelled", day(7), day(10))])
    with stop_before_publishing(monkeypatch, "t.history"), pytest.raises(Stopped):
        stored.apply(extract_df)
    with stop_at_statement(monkeypatch, spark, "SET TBLPROPERTIES"), pytest.raises(
        Stopped
    ):
        stored.apply(extract_df)
    assert to_multiset(stored.read().select("status", "valid_to")) == to_multiset(
        [("active", None)]
    )
    stored.apply(extract_df)
    assert to_multiset(stored.read().select("status", "valid_to")) == to_multiset(
        [("active", day(7)), ("cancelled", None)]
    )


def test_apply_shuffles_once_by_key_and_not_on_write(
    spark, stored, monkeypatch, nothing_is_small
):
    plans, original_draft = [], Table.draft
    monkeypatch.setattr(
        Table, "_gathered", lambda *_: pytest.fail("The write was shuffled.")
    )
    monkeypatch.setattr(
        Table,
        "draft",
        lambda *args, **kwargs: plans.append(get_physical_plan(args[1]))
        or original_draft(*args, **kwargs),
    )
    stored.apply(frame(spark, SCHEMA, [("a", "cancelled", day(7), day(10))]))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plans[0]) == ["id"]


@pytest.fixture
def periods(spark):
    just_after_midnight = day(2) + timedelta(microseconds=1)
    rows = [
        ("a", "x", day(2), day(4)),
        ("a", "y", day(4), day(4)),
        ("a", None, day(4), None),
        ("b", "x", just_after_midnight, day(5)),
    ]
    return frame(
        spark,
        "id string, status string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        rows,
    )


def test_as_of_join_includes_valid_from_and_excludes_valid_to(spark, periods):
    facts_df = frame(
        spark,
        "id string, at timestamp_ntz",
        [("a", day(1)), ("a", day(4)), ("b", day(5)), (None, day(3))],
    )
    assert to_multiset(
        join_as_of(facts_df, periods, "id", "at").select("id", "at", "valid_from")
    ) == to_multiset(
        [
            ("a", day(1), None),
            ("a", day(4), day(4)),
            ("b", day(5), None),
            (None, day(3), None),
        ]
    )


def test_active_versions_are_counted_at_midnight(periods):
    assert to_multiset(
        count_active_versions_per_day(
            periods, "status", date(2025, 1, 1), date(2025, 1, 5)
        )
    ) == to_multiset(
        [
            ("2025-01-02", "x", 1),
            ("2025-01-03", "x", 2),
            ("2025-01-04", "x", 1),
            ("2025-01-04", None, 1),
            ("2025-01-05", None, 1),
        ]
    )
