"""DuckDB reference SQL over the raw tables, used by the tests to verify the cross-domain queries."""

from martwright.plans.activity.sql import CURRENT_ORDERS

from martwright.plans.marketing.sql import REVENUE_BY_SEGMENT
from martwright.plans.shop.sql import CUSTOMERS, LOCATIONS, ORDERS

CUSTOMER_OVERVIEW = f"""
    SELECT id AS customer_id,
           (SELECT sum(order_total * 0.01) FROM raw_shop_orders WHERE customer = c.id)::DECIMAL(28, 2) AS shop_usd,
           (SELECT sum(amount_cents * 0.01) FROM raw_sales_orders
            WHERE customer_id = c.id AND lower(trim(status, ' ')) = 'completed')::DECIMAL(28, 2) AS sales_usd,
           (SELECT sum(gross_amount_usd) FROM ({CURRENT_ORDERS})
            WHERE customer_id = c.id AND order_date IS NOT NULL)::DECIMAL(28, 2) AS activity_usd,
           (SELECT sum(amount_cents * 0.01) FROM raw_transactions
            WHERE customer_id = c.id AND transaction_date IS NOT NULL)::DECIMAL(28, 2) AS finance_usd
    FROM raw_customers c
"""

LANDED_LOADS = """
    SELECT source_table, 1 + (load_time >= '2025-04-29 12:00')::INT + (load_time >= '2025-04-30 12:00')::INT AS run_no,
           load_time::DATE AS load_date, count(*) AS landed_rows,
           min(load_time) AS first_loaded_at, max(load_time) AS last_loaded_at
    FROM (
        SELECT 'raw_order_versions', loaded_at FROM raw_order_versions
        UNION ALL SELECT 'raw_customer_extracts', extracted_at FROM raw_customer_extracts
        UNION ALL SELECT 'raw_transactions', updated_at FROM raw_transactions) feeds(source_table, load_time)
    GROUP BY ALL
"""

_MART_STATUSES = f"""
    WITH drafts(model_name, is_bad) AS (
        SELECT 'locations', location_id IS NULL OR count(*) OVER (PARTITION BY location_id) > 1 FROM ({LOCATIONS})
        UNION ALL SELECT 'products', false FROM raw_products
        UNION ALL SELECT 'supplies', count(*) OVER (PARTITION BY id || '-' || sku) > 1 FROM raw_supplies
        UNION ALL SELECT 'order_items', count(*) OVER (PARTITION BY id) > 1 OR order_id IS NULL
                         OR order_id NOT IN (SELECT id FROM raw_shop_orders) FROM raw_shop_items
        UNION ALL SELECT 'orders', order_total <> subtotal + tax_paid OR subtotal <> order_items_subtotal
                         OR customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM raw_customers)
                  FROM ({ORDERS})
        UNION ALL SELECT 'customers', lifetime_spend <> lifetime_spend_pretax + lifetime_tax_paid FROM ({CUSTOMERS})
        UNION ALL SELECT 'stg_segments', customer_id || segment || acquisition_channel IS NULL
                         OR count(*) OVER (PARTITION BY customer_id) > 1
                         OR segment NOT IN ('premium', 'standard', 'trial') FROM raw_segments
        UNION ALL SELECT 'revenue_by_segment', false FROM ({REVENUE_BY_SEGMENT})),
    models(model_name, needs) AS (
        SELECT unnest(['order_items', 'orders', 'customers']), ['supplies', 'order_items', 'orders']
        UNION ALL SELECT unnest(['locations', 'products', 'supplies', 'stg_segments']), []
        UNION ALL SELECT 'revenue_by_segment', ['stg_segments']),
    counts AS (
        SELECT model_name, needs, count(d.model_name) AS draft_rows, count(*) FILTER (is_bad) AS bad_rows
        FROM models LEFT JOIN drafts d USING (model_name) GROUP BY ALL)
    SELECT model_name, draft_rows, bad_rows,
           CASE WHEN bad_rows > 0 THEN 'failed'
                WHEN list_has_any(needs, (SELECT list(model_name) FROM counts WHERE bad_rows > 0)) THEN 'held'
                ELSE 'published' END AS status
    FROM counts
"""

STRICT_PUBLISH_STATUSES = f"SELECT *, if(status = 'published', draft_rows, 0) AS published_rows FROM ({_MART_STATUSES})"

PUBLISHED_LAYERS = """
    WITH runs(run_no) AS (VALUES (1), (2)),
    seen AS (FROM runs JOIN raw_transactions ON run_no = 2 OR updated_at < '2025-04-21'),
    days AS (
        SELECT run_no, customer_id, transaction_date, sum(amount_cents) AS cents FROM seen
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount_cents IS NOT NULL GROUP BY ALL),
    contents(grain, run_no, cents) AS (
        SELECT 'payments', run_no, amount_cents FROM seen
        UNION ALL SELECT 'segments', run_no, NULL FROM runs, raw_segments
        UNION ALL SELECT 'days', run_no, cents FROM days
        UNION ALL SELECT 'segment days', run_no, cents FROM days LEFT JOIN raw_segments USING (customer_id)),
    relations(layer, relation_name, kind, grain) AS (VALUES
        ('raw', 'transactions', 'table', 'payments'), ('raw', 'segments', 'table', 'segments'),
        ('staging', 'stg_transactions', 'view', 'payments'), ('staging', 'stg_segments', 'view', 'segments'),
        ('intermediate', 'daily_revenue', 'view', 'days'), ('marts', 'revenue', 'table', 'days'),
        ('marts', 'revenue_v1', 'table', 'days'), ('marts', 'revenue_v2', 'table', 'days'),
        ('marts', 'revenue_by_segment', 'table', 'segment days'))
    SELECT run_no, layer, relation_name, kind, count(c.grain) AS row_count,
           (sum(cents)::BIGINT * 0.01)::DECIMAL(28, 2) AS total_usd
    FROM (FROM runs, relations WHERE run_no = 1 OR relation_name <> 'revenue_v1')
    LEFT JOIN contents c USING (grain, run_no) GROUP BY ALL
"""
