from decimal import Decimal

import pytest

from martwright.operators import reconcile
from tests.support import to_multiset, frame

SCHEMA = "key string, usd decimal(16,2)"


@pytest.fixture
def legacy(spark):
    rows = [
        ("same", 5),
        ("cent", "100.01"),
        ("off", -60),
        ("off", -60),
        ("unknown", None),
        ("old", None),
        (None, 1),
    ]
    return frame(spark, SCHEMA, rows)


@pytest.fixture
def new(spark):
    return frame(
        spark,
        SCHEMA,
        [("same", 5), ("cent", 100), ("off", 60), ("unknown", 3), (None, 1)],
    )


def test_summary_tolerates_one_cent_differences_and_nulls_and_counts_duplicates(
    legacy, new
):
    assert dict(
        reconcile.summarize_matches(
            reconcile.join_for_comparison(legacy, new, ["key"]), "usd"
        ).collect()
    ) == {
        "in_legacy_only": 2,
        "in_new_only": 1,
        "in_both": 5,
        "value_discrepancies": 2,
    }


def test_null_join_keys_never_match(legacy, new):
    assert to_multiset(
        reconcile.get_unmatched_rows(
            reconcile.join_for_comparison(legacy, new, ["key"])
        )
    ) == to_multiset(
        [
            ("in_legacy_only", "old", None),
            ("in_legacy_only", None, 1),
            ("in_new_only", None, 1),
        ]
    )


def test_row_comparison_is_exact_and_counts_duplicates(legacy, new):
    assert reconcile.compare_rows(legacy, legacy).isEmpty()
    assert to_multiset(
        reconcile.compare_rows(legacy, legacy.distinct())
    ) == to_multiset([("off", -60, 2, 1)])
    assert ("cent", Decimal("100.01"), 1, 0) in to_multiset(
        reconcile.compare_rows(legacy, new)
    )
