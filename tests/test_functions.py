import csv
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
)

from martwright.functions import money, text, times
from martwright.functions.csv import parse_value, split_record, strip_carriage_return
from tests.support import frame


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, inputs):
        rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
        return [
            value
            for (value,) in frame(spark, schema, rows).select(expression).collect()
        ]

    return evaluate_expression


def test_cents_to_dollars_is_exact_in_python_and_sql(spark, evaluate):
    money.register_sql_functions(spark)
    cents = [1, -199, 9_999_999_999_999_999, None]
    dollars = [Decimal("0.01"), Decimal("-1.99"), Decimal("99999999999999.99"), None]
    assert evaluate(money.cents_to_dollars("c"), "c bigint", cents) == dollars
    assert evaluate(F.expr("cents_to_dollars(c)"), "c bigint", cents) == dollars


def test_safe_ratio_rounds_exact_value_half_up_and_returns_zero_for_zero_denominator(
    evaluate,
):
    ratio = money.safe_ratio(F.col("n"), F.col("d"))
    counts = [(57, 800), (1, 3), (2, 3), (1, 0), (2**62, 2**62)]
    assert evaluate(ratio, "n bigint, d bigint", counts) == [
        0.0713,
        0.3333,
        0.6667,
        0.0,
        1.0,
    ]


def test_surrogate_keys_match_known_hashes(evaluate):
    natural_keys = [("c_101", "2026-08-01"), ("c_105", "2026-08-06")]
    assert evaluate(text.surrogate_key("c", "d"), "c string, d date", natural_keys) == [
        "e606b4263e45e16f4e50039b06a20e0b",
        "61311c71f7bd38510f47ca6a9cf7fbd8",
    ]


def test_surrogate_key_distinguishes_null_positions_and_empty_strings(evaluate):
    keys = evaluate(
        text.surrogate_key("a", "b"),
        "a string, b string",
        [("x", None), (None, "x"), ("x", "")],
    )
    assert None not in keys and len(set(keys)) == 3


def test_text_cleaning_trims_only_ascii_spaces(evaluate):
    codes = [" méx ", "\tus\u00a0", None]
    assert evaluate(text.clean_upper("s"), "s string", codes) == [
        "MÉX",
        "\tUS\u00a0",
        None,
    ]
    names = [(" Ann ", " Lee"), ("", "Lee"), ("Ann", None)]
    assert evaluate(text.full_name("a", "b"), "a string, b string", names) == [
        "Ann Lee",
        " Lee",
        None,
    ]


def test_parse_month_accepts_only_valid_yyyy_mm(evaluate):
    months = [
        "2026-06",
        "2026-13",
        "2026-6",
        "2026-06\n",
        " 2026-06",
        "2026-06-01",
        "0000-01",
        None,
    ]
    expected = ["2026-06-01", *[None] * 7]
    assert (
        evaluate(times.parse_month(F.col("m")).cast("string"), "m string", months)
        == expected
    )


def test_time_functions_ignore_daylight_saving(evaluate):
    dst_gap_times = ["2025-03-09 02:30:00"]
    hour_start = times.start_of_hour(F.col("t")).cast("string")
    assert evaluate(hour_start, "t timestamp_ntz", dst_gap_times) == [
        "2025-03-09 02:00:00"
    ]
    elapsed_hours = times.hours_between(
        times.timestamp_literal("2025-03-09"), F.col("t")
    )
    assert evaluate(
        elapsed_hours, "t timestamp_ntz", [*dst_gap_times, "2025-03-10 00:00:00"]
    ) == [2.5, 24.0]


def test_split_record_round_trips_csv_writer_output(evaluate):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a, "\\é\t', k=rng.randrange(6)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(300)
    ]
    records.append(['",' * 50_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(
            split_record(F.col("line")), "line string", buffer.getvalue().splitlines()
        )
        == records
    )


def test_split_record_returns_null_for_malformed_quoting(evaluate):
    # These malformed records are synthetic test data.
    malformed_lines = ['"open,b', 'a"b,c', '"a"b,c', '"a" ,c', ' "a",c', 'a,"', '"""']
    assert evaluate(split_record(F.col("line")), "line string", malformed_lines) == [
        None
    ] * len(malformed_lines)


def test_only_one_trailing_carriage_return_is_stripped(evaluate):
    lines = ["a\r", "a\r\r", "a\rb"]
    assert evaluate(strip_carriage_return(F.col("line")), "line string", lines) == [
        "a",
        "a\r",
        "a\rb",
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            ["-2147483648", "007", "-0"],
            ["2147483648", "+1", " 1", "1\n", "1.0", "١"],
        ),
        (DecimalType(16, 2), ["12", "-0.25"], [".5", "1.", "1e3", "NaN", "9" * 15]),
        (BooleanType(), ["True", "FALSE"], ["yes", "1", "t", "true "]),
        (
            DateType(),
            ["2024-02-29"],
            ["2025-02-29", "2025-1-1", "2025-01", "2025-01-01T00:00:00"],
        ),
        (
            TimestampNTZType(),
            ["2025-01-01", "2025-01-01T23:59:59.9"],
            ["2025-01-01 24:00:00", "2025-01-01 10:00"],
        ),
    ],
)
def test_parse_value_enforces_strict_formats(evaluate, data_type, readable, unreadable):
    is_parsed = evaluate(
        parse_value(F.col("s"), data_type).isNotNull(),
        "s string",
        readable + unreadable,
    )
    assert is_parsed == [True] * len(readable) + [False] * len(unreadable)
