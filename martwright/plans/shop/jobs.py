"""Build job for the shop's staging views, six marts and data quality tests."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import TOTAL_TYPE, register_sql_functions, total
from martwright.operators import checks
from martwright.operators.checks import (
    AcceptedValues,
    Equals,
    ForeignKey,
    NotNull,
    Unique,
)
from martwright.operators.publishing import (
    PublishCandidate,
    StagedWriteLog,
    audit_and_publish,
)
from martwright.operators.relations import union_with_label
from martwright.plans.shop import models
from martwright.session import run_concurrently
from martwright.sources.raw import Source
from martwright.sources.warehouse import StagedWrite, Warehouse, register_view

SOURCES = (
    "raw_customers",
    "raw_csv_lines",
    "raw_products",
    "raw_supplies",
    "raw_shop_orders",
    "raw_shop_items",
)
TEST_RESULTS = "shop.test_results"
PUBLISH_AUDIT = "shop.publish_audit"

ORDER_TOTAL_TEST = Equals("order_total", "subtotal + tax_paid", "total_adds_up")
ITEMS_SUBTOTAL_TEST = Equals("subtotal", "order_items_subtotal", "items_add_up")
LIFETIME_SPEND_TEST = Equals(
    "lifetime_spend", "lifetime_spend_pretax + lifetime_tax_paid", "spend_adds_up"
)

# Items, orders and customers describe the same sales, so they are published together, and only with valid supply costs.
_MART_DEPENDENCIES = dict.fromkeys(
    ["order_items", "orders", "customers"], ("supplies", "order_items", "orders")
)

# The amount column to sum for each mart in the build summary.
_SUMMARY_AMOUNT_COLUMNS = {
    "locations": None,
    "products": "product_price",
    "supplies": "supply_cost",
    "order_items": "product_price",
    "orders": "order_total",
    "customers": "lifetime_spend",
}


@dataclass
class StagingModels:
    """Staging models for a source. Each is registered as the view `shop_stg_<name>` on first access."""

    source: Source
    warehouse: Warehouse

    @cached_property
    def customers(self) -> DataFrame:
        return register_view(
            models.stg_customers(self.source.read("raw_customers")),
            "shop_stg_customers",
        )

    @cached_property
    def locations(self) -> DataFrame:
        """Staged locations. Stores arrive as CSV, so they are loaded into the raw layer first."""
        stores = self.warehouse.store(
            "raw.raw_stores", models.raw_stores(self.source.read("raw_csv_lines"))
        )
        return register_view(models.stg_locations(stores), "shop_stg_locations")

    @cached_property
    def order_items(self) -> DataFrame:
        return register_view(
            models.stg_order_items(self.source.read("raw_shop_items")),
            "shop_stg_order_items",
        )

    @cached_property
    def orders(self) -> DataFrame:
        return register_view(
            models.stg_orders(self.source.read("raw_shop_orders")), "shop_stg_orders"
        )

    @cached_property
    def products(self) -> DataFrame:
        return register_view(
            models.stg_products(self.source.read("raw_products")), "shop_stg_products"
        )

    @cached_property
    def supplies(self) -> DataFrame:
        return register_view(
            models.stg_supplies(self.source.read("raw_supplies")), "shop_stg_supplies"
        )

    def priced_items(self) -> DataFrame:
        return models.priced_items(self.order_items, self.products, self.supplies)

    def item_mart(self) -> DataFrame:
        return models.order_items(
            self.order_items, self.orders, self.products, self.supplies
        )


def build_test_suite(
    staging: StagingModels, marts: Mapping[str, DataFrame]
) -> checks.Suite:
    """Build the shop's suite of 27 tests.

    Order IDs are tested on their full values, reusing the shuffle that the items' foreign key test already requires.
    """

    def with_primary_key_tests(
        df: DataFrame, key: str, *extra_tests: checks.Check, long_key: bool = False
    ) -> tuple[DataFrame, list[checks.Check]]:
        return df, [
            NotNull(key, "key_not_null"),
            Unique(key, name="key_unique", long_key=long_key),
            *extra_tests,
        ]

    return {
        "stg_customers": with_primary_key_tests(staging.customers, "customer_id"),
        "stg_locations": with_primary_key_tests(staging.locations, "location_id"),
        "stg_products": with_primary_key_tests(staging.products, "product_id"),
        "stg_supplies": with_primary_key_tests(staging.supplies, "supply_uuid"),
        "stg_orders": with_primary_key_tests(
            staging.orders, "order_id", ORDER_TOTAL_TEST
        ),
        "stg_order_items": with_primary_key_tests(
            staging.order_items,
            "order_item_id",
            NotNull("order_id", "order_id_not_null"),
            ForeignKey("order_id", staging.orders, "order_id", "order_exists"),
            long_key=True,
        ),
        "order_items": with_primary_key_tests(
            marts["order_items"],
            "order_item_id",
            ForeignKey("order_id", marts["orders"], "order_id", "order_exists"),
            long_key=True,
        ),
        "orders": with_primary_key_tests(
            marts["orders"],
            "order_id",
            ForeignKey(
                "customer_id", staging.customers, "customer_id", "customer_exists"
            ),
            ORDER_TOTAL_TEST,
            ITEMS_SUBTOTAL_TEST,
        ),
        "customers": with_primary_key_tests(
            marts["customers"],
            "customer_id",
            LIFETIME_SPEND_TEST,
            AcceptedValues("customer_type", ["new", "returning"], "type_accepted"),
        ),
    }


def build(
    source: Source,
    warehouse: Warehouse,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Write, test and publish drafts of the six `shop` marts, and return each draft's row count and total amount.

    All test results are stored, and failures do not drop rows. If `strict`, marts with invalid rows and their
    dependents are not published; `PUBLISH_AUDIT` records which. The build is safe to rerun, even after an interruption.

    A non-strict retry with the same `run_id` publishes the drafts that the run has already tested, unless their
    sources have since been reloaded. A strict retry rebuilds from scratch, because the same drafts would fail again.
    """
    register_sql_functions(warehouse.spark)
    staging = StagingModels(source, warehouse)
    builders = {
        "locations": lambda: staging.locations,
        "products": lambda: staging.products,
        "supplies": lambda: staging.supplies,
        "order_items": lambda: staging.item_mart(),
        "orders": lambda: models.orders(staging.orders, staging.priced_items()),
        "customers": lambda: models.customers(staging.customers, staging.orders),
    }

    def write_draft(name: str) -> tuple[str, StagedWrite]:
        return name, warehouse.table(f"shop.{name}").draft(builders[name]())

    write_log = StagedWriteLog(
        warehouse.table(TEST_RESULTS), run_id, map(source.read, SOURCES)
    )
    tested_drafts = {} if strict else write_log.drafts()
    drafts = tested_drafts or dict(
        run_concurrently(
            warehouse.spark, [partial(write_draft, name) for name in builders]
        )
    )
    marts = {name: draft.read() for name, draft in drafts.items()}
    suite = {
        model: (
            df,
            (
                checks.precompute_key_checks(df, tests)
                if strict and model in marts
                else tests
            ),
        )
        for model, (df, tests) in build_test_suite(staging, marts).items()
    }
    if not tested_drafts:
        write_log.store(checks.run_suite(suite), drafts)
    if strict:
        candidates = {
            name: PublishCandidate(
                drafts[name],
                _get_row_tests(suite, name),
                _MART_DEPENDENCIES.get(name, ()),
            )
            for name in drafts
        }
        audit_and_publish(candidates, warehouse, PUBLISH_AUDIT)
    else:
        run_concurrently(warehouse.spark, [draft.publish for draft in drafts.values()])
    return union_with_label(
        {
            name: _summarize_mart(mart, _SUMMARY_AMOUNT_COLUMNS[name])
            for name, mart in marts.items()
        },
        "mart",
    )


def _get_row_tests(suite: checks.Suite, mart_name: str) -> list[checks.Check]:
    """Return the tests for a mart and its staging model, deduplicated by label.

    The staging tests also apply because the mart has one row per staging row.
    """
    tests = [
        check
        for model in (f"stg_{mart_name}", mart_name)
        if model in suite
        for check in suite[model][1]
    ]
    return list({check.label: check for check in tests}.values())


def _summarize_mart(mart: DataFrame, amount_column: str | None) -> DataFrame:
    amount_total = (
        total(amount_column) if amount_column else F.lit(None).cast(TOTAL_TYPE)
    )
    return mart.agg(F.count("*").alias("row_count"), amount_total.alias("total_usd"))
