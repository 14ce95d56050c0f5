"""Staging models and marts for the shop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.csv import field_at
from martwright.functions.money import TOTAL_TYPE, cents_to_dollars, total, sum_or_zero
from martwright.functions.text import surrogate_key
from martwright.operators.relations import get_earliest_records
from martwright.operators.skew import add_row_number, skew_join
from martwright.sources import csv_files

# Product types classified as food and drink (exact match).
FOOD_TYPE = "food"
DRINK_TYPE = "beverage"


def raw_stores(lines: DataFrame) -> DataFrame:
    """Parse well-formed four-field records from the store CSV files. Invalid timestamps and tax rates become null."""
    store_id, name, opened_at, tax_rate = (
        field_at(F.col("fields"), index) for index in range(4)
    )
    starts_with_date = opened_at.rlike(r"\A\s*(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    is_numeric = tax_rate.rlike(r"\A[\s0-9.eE+-]+\z")
    return (
        csv_files.parse_records(lines.where(F.col("file_name").startswith("stores/")))
        .where(F.size("fields") == 4)
        .select(
            store_id.alias("id"),
            name.alias("name"),
            F.when(starts_with_date, opened_at.try_cast("timestamp_ntz")).alias(
                "opened_at"
            ),
            F.when(is_numeric, tax_rate.try_cast("double")).alias("tax_rate"),
        )
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Stage customers with their point-of-sale display name."""
    return raw.selectExpr("id AS customer_id", "name AS customer_name")


def stg_locations(raw: DataFrame) -> DataFrame:
    """Stage stores with their opening date."""
    return raw.selectExpr(
        "id AS location_id",
        "name AS location_name",
        "tax_rate",
        "date(opened_at) AS opened_date",
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Stage order items, one row per unit sold, with their order and product IDs."""
    return raw.selectExpr("id AS order_item_id", "order_id", "sku AS product_id")


def stg_orders(raw: DataFrame) -> DataFrame:
    """Stage point-of-sale orders with their order date and amounts in both cents and dollars."""
    amount_columns = ("subtotal", "tax_paid", "order_total")
    return raw.select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        F.col("customer").alias("customer_id"),
        *[F.col(name).alias(f"{name}_cents") for name in amount_columns],
        *[cents_to_dollars(name).alias(name) for name in amount_columns],
        F.col("ordered_at").cast("date").alias("order_date"),
    )


def stg_products(
    raw: DataFrame, food_type: str = FOOD_TYPE, drink_type: str = DRINK_TYPE
) -> DataFrame:
    """Stage products with dollar prices and non-null food and drink flags."""
    return raw.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("description").alias("product_description"),
        cents_to_dollars("price").alias("product_price"),
        F.col("type").eqNullSafe(food_type).alias("is_food_item"),
        F.col("type").eqNullSafe(drink_type).alias("is_drink_item"),
    )


def stg_supplies(raw: DataFrame) -> DataFrame:
    """Stage supply costs per product. The surrogate key excludes cost, so a relisted supply has a duplicate key."""
    return raw.select(
        surrogate_key("id", "sku").alias("supply_uuid"),
        F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"),
        F.col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"),
    )


def unit_costs(supplies: DataFrame) -> DataFrame:
    """Compute the total and perishable supply cost per unit of each product."""
    return supplies.groupBy("product_id").agg(
        total("supply_cost").alias("supply_cost"),
        total(F.when(F.col("is_perishable_supply"), F.col("supply_cost"))).alias(
            "perishable_cost"
        ),
    )


def priced_items(
    items: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Enrich items with product attributes and supply cost, leaving nulls where the product or cost is unknown."""
    product_attributes = products.select(
        "product_id", "product_name", "product_price", "is_food_item", "is_drink_item"
    )
    costs = unit_costs(supplies).select("product_id", "supply_cost")
    return skew_join(
        skew_join(items, product_attributes, ["product_id"]), costs, ["product_id"]
    )


def order_items(
    items: DataFrame, staged_orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Build the item mart of priced items with order dates. Orders are joined first, while the rows are narrow."""
    items_with_date = skew_join(
        items, staged_orders.select("order_id", "order_date"), ["order_id"]
    )
    return priced_items(items_with_date, products, supplies).select(
        "order_item_id",
        "order_id",
        "product_id",
        "order_date",
        "product_name",
        "product_price",
        "is_food_item",
        "is_drink_item",
        "supply_cost",
    )


def with_item_totals(staged_orders: DataFrame, priced_items_df: DataFrame) -> DataFrame:
    """Add item cost, subtotal, counts and food and drink flags to each order. All are null for orders without items."""
    item_totals = priced_items_df.groupBy("order_id").agg(
        total("supply_cost").alias("order_cost"),
        total("product_price").alias("order_items_subtotal"),
        F.count_if("is_food_item").alias("count_food_items"),
        F.count_if("is_drink_item").alias("count_drink_items"),
        F.count("*").alias("count_order_items"),
        (F.count_if("is_food_item") > 0).alias("is_food_order"),
        (F.count_if("is_drink_item") > 0).alias("is_drink_order"),
    )
    return staged_orders.join(item_totals, "order_id", "left")


def orders(staged_orders: DataFrame, priced_items_df: DataFrame) -> DataFrame:
    """Build the order mart with item totals, numbering each customer's orders by date (nulls last), then ID."""
    row_number_column = "customer_order_number"
    numbered_orders = add_row_number(
        staged_orders,
        ["customer_id"],
        [F.asc_nulls_last("order_date"), "order_id"],
        row_number_column,
    )
    mart = with_item_totals(numbered_orders, priced_items_df)
    return mart.select(*mart.drop(row_number_column).columns, row_number_column)


def customers(staged_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the customer mart from one row per order. Customers without orders have null measures and type `new`."""
    lifetime_metrics = orders.groupBy("customer_id").agg(
        F.count("*").alias("count_lifetime_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        total("subtotal").alias("lifetime_spend_pretax"),
        total("tax_paid").alias("lifetime_tax_paid"),
        total("order_total").alias("lifetime_spend"),
    )
    customer_type = F.when(F.col("count_lifetime_orders") > 1, "returning").otherwise(
        "new"
    )
    return staged_customers.join(lifetime_metrics, "customer_id", "left").withColumn(
        "customer_type", customer_type
    )


def product_margins(
    item_mart: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Compute monthly sales, supply costs and margin for each known product, ranked by margin within each month."""
    monthly_sales = (
        item_mart.dropna(subset=["order_date"])
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "product_id")
        .agg(F.count("*").alias("items_sold"))
    )
    units = F.col("items_sold")
    revenue = units * F.col("product_price")
    cost = units * F.zeroifnull("supply_cost")
    margins = (
        monthly_sales.join(products, "product_id")
        .join(unit_costs(supplies), "product_id", "left")
        .select(
            *monthly_sales.columns,
            revenue.cast(TOTAL_TYPE).alias("revenue_usd"),
            cost.cast(TOTAL_TYPE).alias("supply_cost_usd"),
            (units * F.zeroifnull("perishable_cost"))
            .cast(TOTAL_TYPE)
            .alias("perishable_cost_usd"),
            (revenue - cost).cast(TOTAL_TYPE).alias("margin_usd"),
        )
    )
    rank = F.rank().over(
        Window.partitionBy("order_month").orderBy(F.desc_nulls_last("margin_usd"))
    )
    return margins.withColumn(
        "margin_rank", F.when(F.isnotnull("margin_usd"), rank.cast("bigint"))
    )


def store_daily_performance(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, first-time orders, food and drink orders, revenue and tax by store and day.

    Accepts the order mart or the output of `with_item_totals`, since first orders are found without row numbers.
    """
    dated_orders = orders.dropna(subset=["order_date"]).withColumn(
        "store_day", F.struct("location_id", "order_date")
    )
    customer_orders = dated_orders.select(
        "customer_id", "order_date", "order_id", "store_day"
    ).dropna(subset=["customer_id"])
    first_order_counts = (
        get_earliest_records(
            customer_orders, ["customer_id"], by=["order_date", "order_id"]
        )
        .groupBy("store_day")
        .agg(F.count("*").alias("first_orders"))
    )
    daily_metrics = dated_orders.groupBy("store_day").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if("is_food_order").alias("food_orders"),
        F.count_if("is_drink_order").alias("drink_orders"),
        sum_or_zero("order_total").alias("revenue_usd"),
        sum_or_zero("tax_paid").alias("tax_usd"),
    )
    return daily_metrics.join(first_order_counts, "store_day", "left").select(
        "store_day.*",
        "order_count",
        "customers",
        F.zeroifnull("first_orders").alias("first_orders"),
        "food_orders",
        "drink_orders",
        "revenue_usd",
        "tax_usd",
    )
