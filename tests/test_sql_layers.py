"""Test the views and tables exposed to SQL consumers through the catalog."""

import pytest
from pyspark.errors import AnalysisException

from martwright.plans.company import layers
from martwright.plans.finance import queries as finance
from martwright.plans.marketing import queries as marketing
from martwright.plans.sales import jobs as sales_jobs
from martwright.plans.sales.models import stg_orders
from martwright.sources.raw import FolderSource
from martwright.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    to_multiset,
    files_below,
    frame,
    stop_before_publishing,
)


def test_views_and_marts_match_models_under_unprefixed_names(
    spark, odd_folder, tmp_path
):
    target = Warehouse(spark, str(tmp_path))
    layers.publish(FolderSource(spark, odd_folder), target)
    models = {
        "staging.stg_transactions": finance.stg_transactions,
        "staging.stg_segments": marketing.stg_segments,
        "intermediate.daily_revenue": finance.daily_revenue,
        "marts.revenue": finance.build,
        "marts.revenue_by_segment": marketing.build,
    }
    for name, model in models.items():
        published = spark.sql(f"SELECT * FROM {name}")
        expected = model(spark, odd_folder)
        assert published.dtypes == expected.dtypes and to_multiset(
            published
        ) == to_multiset(expected)
    assert not any(
        path.suffix == ".parquet" for path in files_below(target.path("staging"))
    )


def test_interrupted_publish_keeps_marts_readable_and_retry_drops_retired_version(
    spark, source_of, warehouse, monkeypatch
):
    def publish(cents, **options):
        payment = (
            "t",
            "a",
            "2025-01-01",
            cents,
            "USD",
            "cash",
            "completed",
            "2025-01-01",
        )
        layers.publish(source_of(raw_transactions=[payment]), warehouse, **options)

    def read_revenue(name):
        return to_multiset(
            spark.sql(f"SELECT gross_revenue_usd FROM {warehouse.prefix}marts.{name}")
        )

    publish(100)
    with stop_before_publishing(monkeypatch, "marts.revenue_v2"), pytest.raises(
        Stopped
    ):
        publish(200, retire=["revenue_v1"])
    assert (
        read_revenue("revenue")
        == read_revenue("revenue_v1")
        == read_revenue("revenue_by_segment")
        == to_multiset([(1,)])
    )
    publish(200, retire=["revenue_v1"])
    assert (
        read_revenue("revenue")
        == read_revenue("revenue_v2")
        == read_revenue("revenue_by_segment")
        == to_multiset([(2,)])
    )
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        read_revenue("revenue_v1")


def test_partition_failing_audit_keeps_previous_rows_and_rerun_adds_no_duplicates(
    spark, warehouse
):
    for cents, customer in [(100, "a"), (200, None)]:
        rows = [
            ("1", "a", "2025-01-01", "pending", cents, None),
            ("2", customer, "2025-01-02", "pending", cents, None),
        ]
        sales_jobs.publish_audited_days(
            stg_orders(frame(spark, "raw_sales_orders", rows)), warehouse
        )
    published = spark.table(warehouse.sql_name(sales_jobs.PUBLISHED_ORDERS_TABLE))
    assert to_multiset(published.select("order_id", "order_amount_usd")) == to_multiset(
        [("1", 2), ("2", 1)]
    )
    assert (
        spark.read.schema(published.schema)
        .parquet(warehouse.path(sales_jobs.PUBLISHED_ORDERS_TABLE))
        .isEmpty()
    )
