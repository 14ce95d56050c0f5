"""The monitoring results stated in DuckDB SQL over the raw tables. The tests hold the queries to them."""

from martwright.plans.shop.sql import CUSTOMERS, ORDERS

SOURCE_FRESHNESS = """
    SELECT *, (epoch_us(TIMESTAMP '2025-05-01 12:00:00') - epoch_us(newest_at)) / 3600e6 AS age_hours,
           CASE WHEN age_hours IS NULL OR age_hours > 24 THEN 'error' WHEN age_hours > 12 THEN 'warn' ELSE 'pass' END
               AS status
    FROM (
        SELECT 'raw_shop_orders', max(ordered_at) FROM raw_shop_orders
        UNION ALL SELECT 'raw_order_versions', max(updated_at) FROM raw_order_versions
        UNION ALL SELECT 'raw_customer_extracts', max(updated_at) FROM raw_customer_extracts
        UNION ALL SELECT 'raw_transactions', max(updated_at) FROM raw_transactions
    ) feeds(source_table, newest_at)
"""

FRESHNESS_GAPS = """
    WITH times(source_table, gap_end) AS (
        SELECT 'raw_shop_orders', ordered_at FROM raw_shop_orders
        UNION SELECT 'raw_order_versions', loaded_at FROM raw_order_versions),
    neighbours AS (
        SELECT source_table, lag(gap_end) OVER (PARTITION BY source_table ORDER BY gap_end) AS gap_start, gap_end
        FROM times)
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours,
           if(gap_hours > 24, 'error', 'warn') AS status
    FROM neighbours WHERE gap_hours > 12
"""

MISSING_PAYMENT_VALUES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, transaction_id, customer_id, transaction_date, amount_cents, updated_at
        FROM raw_transactions WHERE {column} IS NULL"""
    for column in ("transaction_id", "customer_id", "transaction_date", "amount_cents")
)

DUPLICATE_KEYS = """
    SELECT *, count(*) AS row_count
    FROM (
        SELECT 'raw_shop_items', id FROM raw_shop_items
        UNION ALL SELECT 'raw_supplies', id || '-' || sku FROM raw_supplies
        UNION ALL SELECT 'raw_sales_orders', id FROM raw_sales_orders
        UNION ALL SELECT 'raw_transactions', transaction_id FROM raw_transactions
        UNION ALL SELECT 'raw_segments', customer_id FROM raw_segments
    ) key_values(source_table, key_value)
    WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""

UNACCEPTED_VALUES = """
    SELECT 'order_status' AS check_name, lower(trim(status, ' ')) AS value_field FROM raw_sales_orders
    WHERE value_field NOT IN ('completed', 'returned', 'pending', 'cancelled')
    UNION SELECT 'raw_transaction_status', status FROM raw_transactions
    WHERE status NOT IN ('completed', 'refunded', 'pending', 'failed')
    UNION SELECT 'transaction_status', lower(trim(status, ' ')) AS cleaned FROM raw_transactions
    WHERE cleaned NOT IN ('completed', 'refunded', 'pending', 'failed')
    UNION SELECT 'segment', segment FROM raw_segments WHERE segment NOT IN ('premium', 'standard', 'trial')
"""

ORPHANED_ROWS = """
    SELECT 'item_order' AS check_name, i.id AS child_id, order_id AS missing_key
    FROM raw_shop_items i ANTI JOIN raw_shop_orders o ON o.id = order_id WHERE order_id IS NOT NULL
    UNION ALL SELECT 'order_customer', o.id, customer
    FROM raw_shop_orders o ANTI JOIN raw_customers c ON c.id = customer WHERE customer IS NOT NULL
"""

UNBALANCED_AMOUNTS = f"""
    SELECT check_name, row_id, stated::DECIMAL(28, 2) AS stated_usd, computed::DECIMAL(28, 2) AS computed_usd
    FROM (
        SELECT 'order_total', order_id, order_total, subtotal + tax_paid FROM ({ORDERS})
        UNION ALL SELECT 'items_subtotal', order_id, subtotal, order_items_subtotal FROM ({ORDERS})
        UNION ALL SELECT 'customer_spend', customer_id, lifetime_spend, lifetime_spend_pretax + lifetime_tax_paid
        FROM ({CUSTOMERS})
    ) amounts(check_name, row_id, stated, computed)
    WHERE stated <> computed
"""

AMOUNTS_OUT_OF_RANGE = """
    SELECT source_table, row_id, amount_cents, if(amount_cents > highest, 'above', 'below') AS side
    FROM (
        SELECT 'raw_shop_orders', id, order_total, 0, 20000 FROM raw_shop_orders
        UNION ALL SELECT 'raw_sales_orders', id, amount_cents, 0, 30000 FROM raw_sales_orders
        UNION ALL SELECT 'raw_transactions', transaction_id, amount_cents, 1, 30000 FROM raw_transactions
    ) amounts(source_table, row_id, amount_cents, lowest, highest)
    WHERE amount_cents NOT BETWEEN lowest AND highest
"""
