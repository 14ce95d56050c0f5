"""DuckDB reference SQL over the raw tables, used by the tests to validate the shop queries."""

from martwright.plans.ingest.sql import SPLIT_LINES

STAGED_CUSTOMERS = "SELECT id AS customer_id, name AS customer_name FROM raw_customers"

STAGED_ORDER_ITEMS = (
    "SELECT id AS order_item_id, order_id, sku AS product_id FROM raw_shop_items"
)

STAGED_ORDERS = """
    SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
           o.subtotal AS subtotal_cents, o.tax_paid AS tax_paid_cents, o.order_total AS order_total_cents,
           (o.subtotal * 0.01)::DECIMAL(16, 2) AS subtotal, (o.tax_paid * 0.01)::DECIMAL(16, 2) AS tax_paid,
           (o.order_total * 0.01)::DECIMAL(16, 2) AS order_total, ordered_at::DATE AS order_date
    FROM raw_shop_orders o
"""

LOCATIONS = f"""
    SELECT nullif(fields[1], '') AS location_id, nullif(fields[2], '') AS location_name,
           CASE WHEN isfinite(TRY_CAST(fields[4] AS DOUBLE)) THEN TRY_CAST(fields[4] AS DOUBLE) END AS tax_rate,
           TRY_CAST(fields[3] AS TIMESTAMP)::DATE AS opened_date
    FROM ({SPLIT_LINES}) WHERE file_name LIKE 'stores/%' AND line_no > 1 AND len(fields) = 4
"""

PRODUCTS = """
    SELECT sku AS product_id, name AS product_name, type AS product_type, description AS product_description,
           (price * 0.01)::DECIMAL(16, 2) AS product_price,
           type IS NOT DISTINCT FROM 'food' AS is_food_item, type IS NOT DISTINCT FROM 'beverage' AS is_drink_item
    FROM raw_products
"""

SUPPLIES = """
    SELECT md5(id || '-' || sku) AS supply_uuid, id AS supply_id, sku AS product_id, name AS supply_name,
           (cost * 0.01)::DECIMAL(16, 2) AS supply_cost, perishable AS is_perishable_supply
    FROM raw_supplies
"""

ORDER_ITEMS = f"""
    SELECT i.id AS order_item_id, i.order_id, i.sku AS product_id, o.ordered_at::DATE AS order_date,
           p.product_name, p.product_price, p.is_food_item, p.is_drink_item,
           (SELECT sum(cost * 0.01) FROM raw_supplies s WHERE s.sku = i.sku)::DECIMAL(28, 2) AS supply_cost
    FROM raw_shop_items i
    LEFT JOIN raw_shop_orders o ON o.id = i.order_id
    LEFT JOIN ({PRODUCTS}) p ON p.product_id = i.sku
"""

ORDERS = f"""
    SELECT o.*, i.* EXCLUDE (order_id),
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
               AS customer_order_number
    FROM ({STAGED_ORDERS}) o
    LEFT JOIN (
        SELECT order_id, sum(supply_cost)::DECIMAL(28, 2) AS order_cost,
               sum(product_price)::DECIMAL(28, 2) AS order_items_subtotal,
               count(*) FILTER (is_food_item) AS count_food_items, count(*) FILTER (is_drink_item) AS count_drink_items,
               count(*) AS count_order_items,
               count_food_items > 0 AS is_food_order, count_drink_items > 0 AS is_drink_order
        FROM ({ORDER_ITEMS}) GROUP BY order_id) i USING (order_id)
"""

CUSTOMERS = """
    SELECT c.id AS customer_id, c.name AS customer_name, nullif(count(o.id), 0) AS count_lifetime_orders,
           min(ordered_at)::DATE AS first_order_date, max(ordered_at)::DATE AS last_order_date,
           sum(subtotal * 0.01)::DECIMAL(28, 2) AS lifetime_spend_pretax,
           sum(tax_paid * 0.01)::DECIMAL(28, 2) AS lifetime_tax_paid,
           sum(order_total * 0.01)::DECIMAL(28, 2) AS lifetime_spend,
           if(count(o.id) > 1, 'returning', 'new') AS customer_type
    FROM raw_customers c LEFT JOIN raw_shop_orders o ON o.customer = c.id
    GROUP BY c.id, c.name
"""

MART_TOTALS = f"""
    SELECT mart, row_count, (cents * 0.01)::DECIMAL(28, 2) AS total_usd
    FROM (
        SELECT 'locations', count(*), NULL FROM ({LOCATIONS})
        UNION ALL SELECT 'products', count(*), sum(price) FROM raw_products
        UNION ALL SELECT 'supplies', count(*), sum(cost) FROM raw_supplies
        UNION ALL SELECT 'order_items', count(*), sum(price) FROM raw_shop_items LEFT JOIN raw_products USING (sku)
        UNION ALL SELECT 'orders', count(*), sum(order_total) FROM raw_shop_orders
        UNION ALL SELECT 'customers', (SELECT count(*) FROM raw_customers), sum(order_total)
                  FROM raw_shop_orders WHERE customer IN (SELECT id FROM raw_customers)
    ) marts(mart, row_count, cents)
"""

TEST_FAILURES = f"""
    WITH key_values(source, key) AS (
        SELECT 'customers', id FROM raw_customers
        UNION ALL SELECT 'orders', id FROM raw_shop_orders
        UNION ALL SELECT 'order_items', id FROM raw_shop_items
        UNION ALL SELECT 'locations', location_id FROM ({LOCATIONS})
        UNION ALL SELECT 'products', sku FROM raw_products
        UNION ALL SELECT 'supplies', id || '-' || sku FROM raw_supplies),
    key_counts AS (SELECT source, key, count(*) AS n FROM key_values GROUP BY ALL),
    models AS (
        SELECT model, replace(model, 'stg_', '') AS source
        FROM unnest(['stg_customers', 'customers', 'stg_orders', 'orders', 'stg_order_items', 'order_items',
                     'stg_locations', 'stg_products', 'stg_supplies']) names(model)),
    results(model_name, test_name, failures) AS (
        SELECT model, 'key_not_null', coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT
        FROM models LEFT JOIN key_counts USING (source) GROUP BY model
        UNION ALL SELECT model, 'key_unique', count(key) FILTER (n > 1)
        FROM models LEFT JOIN key_counts USING (source) GROUP BY model
        UNION ALL SELECT 'stg_order_items', 'order_id_not_null', count(*) FROM raw_shop_items WHERE order_id IS NULL
        UNION ALL SELECT unnest(['stg_order_items', 'order_items']), 'order_exists', count(order_id)
        FROM raw_shop_items i ANTI JOIN raw_shop_orders o ON o.id = i.order_id
        UNION ALL SELECT 'orders', 'customer_exists', count(customer)
        FROM raw_shop_orders o ANTI JOIN raw_customers c ON c.id = o.customer
        UNION ALL SELECT unnest(['stg_orders', 'orders']), 'total_adds_up', count(*)
        FROM raw_shop_orders WHERE order_total <> subtotal + tax_paid
        UNION ALL SELECT 'orders', 'items_add_up', count(*) FROM ({ORDERS}) WHERE subtotal <> order_items_subtotal
        UNION ALL SELECT 'customers', 'spend_adds_up', count(*)
        FROM ({CUSTOMERS}) WHERE lifetime_spend <> lifetime_spend_pretax + lifetime_tax_paid
        UNION ALL SELECT 'customers', 'type_accepted', 0)
    SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
"""

PRODUCT_MARGINS = """
    WITH costs AS (
        SELECT sku, sum(cost) AS unit_cost, sum(cost) FILTER (perishable) AS perishable_cost
        FROM raw_supplies GROUP BY sku),
    margins AS (
        SELECT date_trunc('month', ordered_at)::DATE AS order_month, sku AS product_id, count(*) AS items_sold,
               (sum(price) * 0.01)::DECIMAL(28, 2) AS revenue_usd,
               (coalesce(sum(unit_cost), 0) * 0.01)::DECIMAL(28, 2) AS supply_cost_usd,
               (coalesce(sum(perishable_cost), 0) * 0.01)::DECIMAL(28, 2) AS perishable_cost_usd,
               (revenue_usd - supply_cost_usd)::DECIMAL(28, 2) AS margin_usd
        FROM raw_shop_items i JOIN raw_products USING (sku) LEFT JOIN costs USING (sku)
        JOIN raw_shop_orders o ON o.id = i.order_id AND ordered_at IS NOT NULL
        GROUP BY order_month, sku)
    SELECT *, CASE WHEN margin_usd IS NOT NULL THEN
               1 + (SELECT count(*) FROM margins b WHERE b.order_month = m.order_month AND b.margin_usd > m.margin_usd)
           END AS margin_rank
    FROM margins m
"""

STORE_DAILY_PERFORMANCE = f"""
    SELECT location_id, order_date, count(*) AS order_count, count(DISTINCT customer_id) AS customers,
           count(customer_id) FILTER (customer_order_number = 1) AS first_orders,
           count(*) FILTER (is_food_order) AS food_orders, count(*) FILTER (is_drink_order) AS drink_orders,
           coalesce(sum(order_total), 0)::DECIMAL(28, 2) AS revenue_usd,
           coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_usd
    FROM ({ORDERS}) WHERE order_date IS NOT NULL GROUP BY location_id, order_date
"""
