"""Validate approximate aggregates and ML predictions against exact results, brute force or held-out labels."""

import hashlib
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.operators import sketches
from martwright.plans.marketing import queries as marketing
from martwright.plans.marketing.models import SEGMENTS
from martwright.plans.monitoring import queries as monitoring
from martwright.plans.sales import queries as sales
from martwright.plans.sales.sql import CUSTOMER_DIMENSION, DAILY_SALES
from tests.support import to_multiset, sql_rows


@pytest.fixture(params=["large_sample_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_active_customer_estimates_are_within_five_percent(spark, folder):
    customers_by_day = defaultdict(set)
    for day, customer_id in sql_rows(
        folder, "SELECT order_date, customer_id FROM raw_sales_orders"
    ):
        customers_by_day[day].add(customer_id)
    customers_by_day.pop(None, None)
    exact_counts = {
        (end_date, window_days): len(
            set().union(
                *(
                    customers_by_day[day]
                    for day in customers_by_day
                    if 0 <= (end_date - day).days < window_days
                )
            )
            - {None}
        )
        for end_date in customers_by_day
        for window_days in (1, 7, 30)
    }
    estimates = {
        (day, window_days): count
        for day, window_days, count in sales.active_customers(spark, folder).collect()
    }
    assert estimates == approx_estimate(exact_counts)


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, folder):
    profile = monitoring.source_profile(spark, folder).collect()
    assert len(profile) == 24
    for table, column, *metrics in profile:
        ((row_count, non_null_count, distinct_count),) = sql_rows(
            folder,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}",
        )
        assert metrics == [
            row_count,
            row_count - non_null_count,
            approx_estimate(distinct_count),
        ]


def test_hot_keys_are_exactly_those_with_at_least_five_percent_of_rows(spark, folder):
    key_columns = {
        "raw_order_versions": "customer_id",
        "raw_transactions": "customer_id",
        "raw_shop_orders": "customer",
        "raw_shop_items": "sku",
    }
    reference_sql = " UNION ALL ".join(
        f"""SELECT '{table}', {key}, count({key}) AS n, (SELECT count(*) FROM {table}) AS total
            FROM {table} GROUP BY {key} HAVING n * 20 >= total"""
        for table, key in key_columns.items()
    )
    assert to_multiset(monitoring.hot_keys(spark, folder)) == to_multiset(
        sql_rows(folder, reference_sql)
    )


def test_heavy_hitters_are_found_regardless_of_distribution_across_partitions(spark):
    key_expr = "CASE WHEN id < 5000 THEN 'first' WHEN id % 19 = 0 THEN 'spread' WHEN id % 23 = 0 THEN 'light' END"
    df = spark.range(100_000, numPartitions=13).selectExpr(
        f"coalesce({key_expr}, string(id)) AS k"
    )
    assert to_multiset(sketches.find_heavy_hitters(df, "k", 0.05)) == to_multiset(
        [("first", 5000, 100_000), ("spread", 5000, 100_000)]
    )


def test_spend_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    spends_by_country_sql = f"SELECT country_code, list(lifetime_spend_usd) FROM ({CUSTOMER_DIMENSION}) GROUP BY 1"
    spends = dict(sql_rows(folder, spends_by_country_sql))
    rows = sales.spend_percentiles(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (country, pct) for country in spends for pct in (25, 50, 75, 90, 99)
    )
    for country, pct, customer_count, spend in rows:
        assert customer_count == len(spends[country]) and spend in spends[country]
        assert (
            100 * sum(other < spend for other in spends[country])
            <= (pct + 1) * customer_count
        )
        assert (
            100 * sum(other <= spend for other in spends[country])
            >= (pct - 1) * customer_count
        )


def assert_is_least_squares_fit(rows):
    design_matrix = np.array(
        [[(day - rows[0][0]).days, *np.eye(7)[day.weekday()]] for day, *_ in rows]
    )
    gross_revenue = np.array([float(row.gross_revenue_usd) for row in rows])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, gross_revenue)[0]
    abs_residuals = np.abs(gross_revenue - fitted)
    assert [row.expected_usd for row in rows] == pytest.approx(
        list(fitted), rel=1e-9, abs=1e-4
    )
    assert [row.is_outlier for row in rows] == list(
        abs_residuals > max(0.01, 3 * np.sqrt(np.mean(abs_residuals**2)))
    )


def test_revenue_baseline_is_the_least_squares_fit(spark, folder):
    rows = sales.revenue_baseline(spark, folder).collect()
    daily_revenue_sql = f"SELECT order_date, coalesce(gross_revenue_usd, 0) FROM ({DAILY_SALES}) WHERE order_date IS NOT NULL"
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        sql_rows(folder, daily_revenue_sql)
    )
    if rows:
        assert_is_least_squares_fit(rows)


@pytest.mark.parametrize(
    ("days", "outliers"),
    [(3, []), (31, ["2025-01-16"])],
    ids=["no trend to fit", "a month"],
)
def test_revenue_baseline_flags_duplicate_load_as_outlier(
    spark, source_of, days, outliers
):
    orders = [
        ("o", "c", f"2025-01-{day:02}", "completed", 9000 + 50 * day, None)
        for day in range(1, days + 1)
    ]
    rows = sales.revenue_baseline(
        spark, source_of(raw_sales_orders=orders + orders[15:16]).folder
    ).collect()
    assert_is_least_squares_fit(rows)
    assert [str(row.order_date) for row in rows if row.is_outlier] == outliers


def test_every_paying_customer_is_assigned_a_split_and_predicted_segment(spark, folder):
    customer_labels = sql_rows(
        folder,
        f"""SELECT customer_id, CASE WHEN count(DISTINCT segment) = 1 THEN min(segment) END
            FROM raw_transactions LEFT JOIN (FROM raw_segments WHERE segment IN {SEGMENTS}) USING (customer_id)
            WHERE customer_id IS NOT NULL AND amount_cents IS NOT NULL GROUP BY customer_id""",
    )
    expected = [
        (
            customer_id,
            (
                "unlabelled"
                if not label
                else (
                    "test"
                    if hashlib.md5(customer_id.encode()).hexdigest() < "4"
                    else "train"
                )
            ),
            label,
        )
        for customer_id, label in customer_labels
    ]
    rows = marketing.segment_prediction(spark, folder).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert {row.predicted_segment for row in rows} <= set(SEGMENTS)


@pytest.mark.parametrize("tables", ["sample_folder", "large_sample_folder"])
def test_held_out_accuracy_is_no_worse_than_nearest_median_baseline(
    request, spark, tables
):
    folder = request.getfixturevalue(tables)
    mean_amounts = dict(
        sql_rows(
            folder,
            "SELECT customer_id, avg(amount_cents) FROM raw_transactions GROUP BY 1",
        )
    )
    rows = marketing.segment_prediction(spark, folder).collect()
    train_rows, test_rows = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    medians = {
        segment: statistics.median(
            mean_amounts[row.customer_id]
            for row in train_rows
            if row.known_segment == segment
        )
        for segment in SEGMENTS
    }
    baseline_accuracy = statistics.mean(
        min(
            medians,
            key=lambda segment: abs(medians[segment] - mean_amounts[row.customer_id]),
        )
        == row.known_segment
        for row in test_rows
    )
    assert (
        statistics.mean(row.predicted_segment == row.known_segment for row in test_rows)
        >= baseline_accuracy
        > 0.6
    )


@pytest.mark.parametrize("customers", [90, 240, 450])
def test_regression_separates_segments_with_identical_mean_amounts(
    spark, source_of, customers
):
    payment_counts = {"trial": 1, "standard": 4, "premium": 16}
    segments = [
        {"customer_id": f"c{i}", "segment": SEGMENTS[i % 3]} for i in range(customers)
    ]
    payments = [
        row | {"amount_cents": 500}
        for row in segments
        for _ in range(payment_counts[row["segment"]])
    ]
    source = source_of(raw_transactions=payments, raw_segments=segments)
    predictions_df = marketing.segment_prediction(spark, source.folder)
    assert predictions_df.where(
        F.col("predicted_segment") != F.col("known_segment")
    ).isEmpty()


def test_prediction_is_null_without_training_data(spark, source_of):
    source = source_of(raw_transactions=[{"customer_id": "c", "amount_cents": 1}])
    assert to_multiset(
        marketing.segment_prediction(spark, source.folder)
    ) == to_multiset([("c", "unlabelled", None, None)])
