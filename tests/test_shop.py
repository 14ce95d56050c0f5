from decimal import Decimal

import pytest

from martwright.plans.shop import jobs, models
from martwright.sources.raw import FolderSource
from tests.support import Stopped, to_multiset, stop_before_publishing

MARTS = ("locations", "products", "supplies", "order_items", "orders", "customers")


@pytest.fixture
def staged(source_of, warehouse):
    source = source_of(
        raw_customers=[{"id": "regular"}, {"id": "once"}, {"id": "never"}],
        raw_csv_lines=[
            ("stores/s.csv", 1, "ID,NAME,OPENED_AT,TAX_RATE\r"),
            ("stores/s.csv", 2, "1,Quay,2016-09-01T00:00:00,0.2\r"),
            ("stores/s.csv", 3, "2,Yard,2079-10-27T23:59:59.9999,n/a\r"),
        ],
        raw_products=[
            ("toast", "Toast", "food", 1100, None),
            ("tea", "Tea", "beverage", 400, None),
        ],
        raw_supplies=[
            ("bun", "", 450, True, "toast"),
            ("cup", "", 350, False, "tea"),
            ("leaf", "", 500, True, "tea"),
        ],
        raw_shop_orders=[
            ("b-both", "regular", "2025-01-01 08:00", "1", 1500, 100, 1600),
            ("a-food", "regular", "2025-01-01 23:59:59.999999", "1", 1100, 0, 1100),
            ("0-undated", "regular", None, "1", None, None, 5),
            ("empty", "once", "2025-01-02", "2", 0, 0, 0),
        ],
        raw_shop_items=[
            ("1", "b-both", "toast"),
            ("2", "b-both", "tea"),
            ("3", "a-food", "toast"),
            ("4", "gone", "x"),
        ],
    )
    return jobs.StagingModels(source, warehouse)


def test_opening_timestamps_are_truncated_to_day(staged):
    assert to_multiset(staged.locations) == to_multiset(
        [("1", "Quay", 0.2, "2016-09-01"), ("2", "Yard", None, "2079-10-27")]
    )


def test_item_cost_is_sum_of_product_supply_costs(staged):
    items = staged.item_mart()
    assert to_multiset(
        items.select("order_item_id", "supply_cost", "is_food_item")
    ) == to_multiset(
        [
            ("1", Decimal("4.50"), True),
            ("2", Decimal("8.50"), False),
            ("3", Decimal("4.50"), True),
            ("4", None, None),
        ]
    )


def test_orders_have_item_counts_and_are_numbered_by_date_then_id(staged):
    columns = [
        "order_id",
        "count_food_items",
        "count_drink_items",
        "is_drink_order",
        "customer_order_number",
    ]
    assert to_multiset(
        models.orders(staged.orders, staged.priced_items()).select(*columns)
    ) == to_multiset(
        [
            ("a-food", 1, 0, False, 1),
            ("b-both", 1, 1, True, 2),
            ("0-undated", None, None, None, 3),
            ("empty", None, None, None, 1),
        ]
    )


def test_customer_is_returning_with_multiple_orders_and_has_null_metrics_without_orders(
    staged,
):
    customers = models.customers(staged.customers, staged.orders)
    assert to_multiset(
        customers.select(
            "customer_id", "count_lifetime_orders", "lifetime_spend", "customer_type"
        )
    ) == to_multiset(
        [
            ("regular", 3, Decimal("27.05"), "returning"),
            ("once", 1, 0, "new"),
            ("never", None, None, "new"),
        ]
    )


def test_interrupted_build_can_be_rerun(spark, warehouse, odd_folder, monkeypatch):
    source = FolderSource(spark, odd_folder)
    jobs.build(source, warehouse)
    expected = {name: to_multiset(warehouse.read(f"shop.{name}")) for name in MARTS}
    with stop_before_publishing(monkeypatch, "shop.orders"), pytest.raises(Stopped):
        jobs.build(source, warehouse)
    jobs.build(source, warehouse)
    assert {
        name: to_multiset(warehouse.read(f"shop.{name}")) for name in MARTS
    } == expected
    assert warehouse.read(jobs.TEST_RESULTS).count() == 27
    assert all(spark.catalog.tableExists(f"shop_stg_{name}") for name in MARTS)
