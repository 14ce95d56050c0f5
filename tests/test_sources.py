import operator
import uuid
from bisect import bisect
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from martwright.sources.raw import SCHEMAS, CatalogSource, FolderSource, land
from martwright.sources.remote import (
    JdbcSource,
    RangeStats,
    compute_partition_bounds,
    source_for_target,
)
from tests.support import to_multiset, frame

ORDERS = [
    (f"o{day}", "c1", f"2025-01-{day:02}", " Completed", day, None)
    for day in range(1, 21)
] + [(None,) * 6]
PAYMENTS = [
    {"transaction_id": f"t{hour}", "updated_at": f"2025-01-01 {hour:02}:30:00.5"}
    for hour in range(12)
]


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory):
    """Seed an in-memory Derby database in the test JVM and return its JDBC URL. No port is opened."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for name, rows in {
        "raw_sales_orders": ORDERS,
        "raw_transactions": PAYMENTS,
        "raw_customers": [],
    }.items():
        frame(spark, name, rows).write.jdbc(f"{url};create=true", f"app.{name}")
    return url


def test_source_casts_to_declared_schema_and_accepts_legacy_column_names(
    spark, tmp_path
):
    file_schema = "ID int, USER_ID int, order_date string, status string, amount_cents bigint, payment_method string, x int"
    df = frame(spark, file_schema, [(1, 2, "2025-01-03", "pending", 4, None, 5)])
    df.write.parquet(str(tmp_path / "raw_sales_orders.parquet"))
    orders = FolderSource(spark, str(tmp_path)).read("raw_sales_orders")
    assert ", ".join(map(" ".join, orders.dtypes)) == SCHEMAS["raw_sales_orders"]
    assert to_multiset(orders) == to_multiset(
        [("1", "2", "2025-01-03", "pending", 4, None)]
    )


def test_missing_column_raises(spark):
    frame(spark, "raw_segments", []).drop("segment").createOrReplaceGlobalTempView(
        "raw_segments"
    )
    with pytest.raises(AnalysisException, match="segment"):
        CatalogSource(spark, "global_temp").read("raw_segments")


def test_landing_jdbc_tables_preserves_rows_and_types(spark, warehouse, database_url):
    targets = {
        "dev": {"kind": "folder", "folder": "x"},
        "prod": {"kind": "jdbc", "url": database_url, "schema": "app"},
    }
    tables = {
        "raw_sales_orders": ORDERS,
        "raw_transactions": PAYMENTS,
        "raw_customers": [],
    }
    land(source_for_target(spark, targets, "prod"), warehouse, tables)
    for name, rows in tables.items():
        landed = warehouse.read(f"raw.{name}")
        original = frame(spark, name, rows)
        assert landed.dtypes == original.dtypes
        assert to_multiset(landed) == to_multiset(original)


def test_jdbc_reads_are_partitioned_by_range_or_predicates(spark, database_url):
    range_df = JdbcSource(spark, database_url, "app", connections=4).read(
        "raw_sales_orders"
    )
    predicates = ['"amount_cents" < 5', '"amount_cents" >= 5', '"amount_cents" IS NULL']
    predicate_source = JdbcSource(
        spark, database_url, "app", splits={"raw_sales_orders": predicates}
    )
    assert range_df.rdd.getNumPartitions() == 4
    assert predicate_source.read("raw_sales_orders").rdd.getNumPartitions() == 3
    assert (
        to_multiset(range_df)
        == to_multiset(predicate_source.read("raw_sales_orders"))
        == to_multiset(ORDERS)
    )


def test_jdbc_reads_partition_uuid_keys_evenly(spark, database_url):
    items = spark.range(400).selectExpr(
        "md5(string(id)) AS id", "'o' AS order_id", "'s' AS sku"
    )
    items.write.option("createTableColumnTypes", "id VARCHAR(36)").jdbc(
        database_url, "app.raw_shop_items"
    )
    jdbc_df = JdbcSource(spark, database_url, "app", connections=4).read(
        "raw_shop_items"
    )
    assert to_multiset(jdbc_df) == to_multiset(items)
    assert list(
        to_multiset(jdbc_df.selectExpr("spark_partition_id()")).values()
    ) == pytest.approx([100] * 4, abs=30)


@pytest.mark.parametrize(
    "values",
    [
        [f"cu_{number:09}" for number in range(4000)],
        [
            date(1, 1, 1),
            date(9999, 12, 31),
            *(date(2025, 1, 1) + timedelta(number % 200) for number in range(3998)),
        ],
        [number**3 for number in range(4000)],
    ],
    ids=["common prefix", "placeholder dates", "lopsided"],
)
def test_partition_bounds_follow_data_distribution(values):
    def get_range_stats(*predicates):
        comparators = {">=": operator.ge, "<=": operator.le, ">": operator.gt}
        in_range = [
            value
            for value in values
            if all(comparators[op](value, bound) for op, bound in predicates)
        ]
        return RangeStats(
            min(in_range, default=None), max(in_range, default=None), len(in_range)
        )

    bounds = compute_partition_bounds(get_range_stats, 4)
    assert list(
        Counter(bisect(bounds, value) for value in values).values()
    ) == pytest.approx([1000] * 4, abs=250)


@pytest.mark.parametrize(
    "span", [RangeStats(None, None, 0), RangeStats("same", "same", 9)]
)
def test_empty_or_constant_column_has_no_partition_bounds(span):
    assert compute_partition_bounds(lambda: span, 4) == []


def test_jdbc_source_repr_hides_connection_details(spark):
    # The URL and password are dummy test values.
    assert "secret" not in repr(
        JdbcSource(spark, "jdbc:x://secret", "app", options={"password": "secret"})
    )


def test_unknown_target_error_lists_available_targets(spark):
    with pytest.raises(LookupError, match="choose from dev"):
        source_for_target(spark, {"dev": {}}, "prod")
