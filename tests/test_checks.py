from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martwright.operators import checks
from martwright.operators.checks import (
    AcceptedValues,
    ChecksFailed,
    Equals,
    ForeignKey,
    ExpressionIsTrue,
    NotNull,
    Unique,
)
from martwright.operators.contracts import PrimaryKey
from martwright.operators.freshness import Thresholds, freshness, find_load_gaps
from martwright.plans.monitoring.queries import InRange
from tests.support import to_multiset, frame, get_physical_plan, measure_shuffle_bytes

SCHEMA = "id string, status string, cents int, parent string"
ROWS = [
    ("sound", "open", 5, "p"),
    ("nulls", None, None, None),
    ("twin", "open", 5, "p"),
    ("twin", "odd", 5, "gone"),
    (None, "odd", -1, "gone"),
    (None, "", 11, "p"),
]


@pytest.fixture
def rows(spark):
    return frame(spark, SCHEMA, ROWS)


@pytest.fixture
def declared(spark):
    return [
        NotNull("id"),
        Unique("id"),
        AcceptedValues("status", ["open"]),
        ExpressionIsTrue("cents >= 0", "non_negative"),
        Equals("cents", "2 + 3"),
        ForeignKey(
            "parent", frame(spark, "key string", [("p",), ("p",), (None,)]), "key"
        ),
        InRange("cents", 0, 10),
    ]


def test_report_counts_failures_per_check(rows, declared):
    assert to_multiset(
        checks.run_suite(
            {"m": (rows, declared), "empty": (rows.limit(0), declared[:1])}
        )
    ) == to_multiset(
        [
            ("m", "not_null", "id", 2, "fail"),
            ("m", "unique", "id", 1, "fail"),
            ("m", "accepted_values", "status", 2, "fail"),
            ("m", "non_negative", None, 1, "fail"),
            ("m", "equals", "cents", 2, "fail"),
            ("m", "relationship", "parent", 2, "fail"),
            ("m", "in_range", "cents", 2, "fail"),
            ("empty", "not_null", "id", 0, "pass"),
        ]
    )


def test_row_checks_share_a_single_table_scan(warehouse, rows, declared):
    row_checks = [check for check in declared if isinstance(check, checks.RowCheck)]
    assert (
        get_physical_plan(
            checks.run_suite({"m": (warehouse.store("t.rows", rows), row_checks)})
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_quarantine_lists_all_failed_checks_per_row(request, rows, declared, size):
    if size == "large":
        request.getfixturevalue("nothing_is_small")
    valid_df, quarantined_df = checks.quarantine(rows, declared)
    assert to_multiset(valid_df) == to_multiset(ROWS[:2])
    assert sorted(row.failed_tests for row in quarantined_df.collect()) == [
        "not_null(id); accepted_values(status); equals(cents); in_range(cents)",
        "not_null(id); accepted_values(status); non_negative; equals(cents); relationship(parent); in_range(cents)",
        "unique(id)",
        "unique(id); accepted_values(status); relationship(parent)",
    ]


@pytest.mark.parametrize("size", ["small", "large"])
def test_precomputed_checks_give_same_report_and_return_each_bad_row_once(
    request, rows, declared, size
):
    if size == "large":
        request.getfixturevalue("nothing_is_small")
    declared = [*declared, PrimaryKey("id")]
    precomputed = checks.precompute_key_checks(rows, declared)
    assert to_multiset(checks.run_suite({"m": (rows, precomputed)})) == to_multiset(
        checks.run_suite({"m": (rows, declared)})
    )
    assert to_multiset(checks.bad_rows(rows, precomputed)) == to_multiset(ROWS[2:])
    key_checks = [
        check for check in precomputed if check.name in ("unique", "relationship")
    ]
    assert to_multiset(checks.bad_rows(rows, key_checks)) == to_multiset(ROWS[2:5])
    assert to_multiset(checks.quarantine(rows, key_checks)[0]) == to_multiset(
        [*ROWS[:2], ROWS[5]]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_long_keys_are_shuffled_only_for_duplicate_candidates_and_not_after_precomputing(
    spark,
):
    keys_df = spark.range(50_000).selectExpr(
        "if(id < 49990, md5(string(id % 49980)), null) AS id"
    )
    plain_df = Unique("id").violations(keys_df)
    hashed_df = Unique("id", long_key=True).violations(keys_df)
    full_key_shuffle_bytes = measure_shuffle_bytes(spark, plain_df.collect)
    assert measure_shuffle_bytes(spark, hashed_df.collect) < full_key_shuffle_bytes / 2
    assert (
        to_multiset(hashed_df) == to_multiset(plain_df)
        and len(to_multiset(hashed_df)) == 10
    )

    invalid_df = checks.bad_rows(
        keys_df, checks.precompute_key_checks(keys_df, [Unique("id")])
    )
    assert (
        measure_shuffle_bytes(spark, invalid_df.collect) < full_key_shuffle_bytes / 10
    )
    assert invalid_df.count() == 20


@pytest.mark.usefixtures("nothing_is_small")
def test_long_key_hash_collisions_are_not_reported_as_duplicates(rows, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("long") % 1
    )
    assert to_multiset(Unique("id", long_key=True).violations(rows)) == to_multiset(
        [("twin", 2)]
    )


def test_enforce_suite_raises_only_on_failures(rows):
    checks.enforce_suite({"m": (rows.where("id = 'sound'"), [Unique("id")])})
    with pytest.raises(ChecksFailed, match=r"m fails unique\(id\): 1"):
        checks.enforce_suite({"m": (rows, [Unique("id"), Unique("id", "status")])})


@pytest.mark.parametrize(
    ("newest", "status"),
    [
        ("2025-03-10 13:00:00", "pass"),
        ("2025-03-09 12:00:00", "pass"),
        ("2025-03-09 11:59:59.999999", "warn"),
        ("2025-03-09 00:00:00", "warn"),
        ("2025-03-08 23:59:59.999999", "error"),
        (None, "error"),
    ],
)
def test_freshness_thresholds_are_inclusive(spark, newest, status):
    feed_df = frame(spark, "at timestamp_ntz", [(newest,), (None,)])
    assert (
        freshness(feed_df, "at", datetime(2025, 3, 10), Thresholds()).head().status
        == status
    )


def test_load_gaps_are_reported_only_above_the_threshold(spark):
    load_times = [
        "2025-01-01 00:00",
        "2025-01-01 12:00",
        "2025-01-02 00:00:00.000001",
        "2025-01-03 01:00:00.000001",
    ]
    gaps_df = find_load_gaps(
        frame(spark, "at timestamp_ntz", zip([*load_times, *load_times, None])),
        "at",
        Thresholds(),
    )
    assert to_multiset(gaps_df.select("gap_start", "status")) == to_multiset(
        [("2025-01-01 12:00:00", "warn"), (load_times[2], "error")]
    )


def test_warn_threshold_cannot_exceed_error_threshold():
    with pytest.raises(ValueError):
        Thresholds(warn_after_hours=30, error_after_hours=24)
