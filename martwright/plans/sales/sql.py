"""Reference DuckDB SQL over the raw tables, used by the tests to verify the web sales queries."""

from martwright.plans.report_sql import (
    failing_rows_sql,
    not_null_sql,
    unique_sql,
    build_report_sql,
    accepted_values_sql,
)

TIER_TEMPLATE = "if({spend} >= 200, 'Gold', if({spend} >= 75, 'Silver', if({spend} > 0, 'Bronze', 'Prospect')))"
_STATUSES = ("completed", "returned", "pending", "cancelled")

STAGED_CUSTOMERS = """
    SELECT id AS customer_id, first_name, last_name, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
           email, signup_date, upper(trim(country, ' ')) AS country_code
    FROM raw_customers
"""

STAGED_ORDERS = """
    SELECT id AS order_id, customer_id, order_date, lower(trim(status, ' ')) AS order_status,
           (amount_cents * 0.01)::DECIMAL(16, 2) AS order_amount_usd, lower(trim(payment_method, ' ')) AS payment_method
    FROM raw_sales_orders
"""

CUSTOMER_SUMMARY = f"""
    SELECT customer_id, count(order_id) AS total_completed_orders,
           sum(order_amount_usd)::DECIMAL(28, 2) AS lifetime_spend_usd,
           lifetime_spend_usd::DOUBLE / count(order_amount_usd) AS average_order_value_usd,
           min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date
    FROM ({STAGED_ORDERS}) WHERE order_status = 'completed' GROUP BY customer_id
"""

CUSTOMER_DIMENSION = f"""
    SELECT c.customer_id, full_name, email, country_code, signup_date, count(order_id) AS total_completed_orders,
           coalesce(sum(order_amount_usd), 0)::DECIMAL(28, 2) AS lifetime_spend_usd,
           coalesce(avg(order_amount_usd), 0) AS average_order_value_usd,
           min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date,
           {TIER_TEMPLATE.format(spend="lifetime_spend_usd")} AS customer_tier
    FROM ({STAGED_CUSTOMERS}) c
    LEFT JOIN ({STAGED_ORDERS}) o ON o.customer_id = c.customer_id AND order_status = 'completed'
    GROUP BY c.customer_id, full_name, email, country_code, signup_date
"""

DAILY_SALES = f"""
    SELECT order_date, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS total_ordering_customers,
           sum(if(order_status = 'completed', order_amount_usd, 0))::DECIMAL(28, 2) AS gross_revenue_usd,
           sum(if(order_status = 'returned', order_amount_usd, 0))::DECIMAL(28, 2) AS returned_amount_usd,
           count(*) FILTER (order_status = 'completed') AS completed_orders_count
    FROM ({STAGED_ORDERS}) GROUP BY order_date
"""

NEGATIVE_REVENUE_DAYS = f"SELECT order_date, gross_revenue_usd FROM ({DAILY_SALES}) WHERE gross_revenue_usd < 0"

ORDERS_WITH_CARD_FLAG = f"SELECT *, if(payment_method = 'credit_card', 1, 0) AS is_credit_card FROM ({STAGED_ORDERS})"

_TESTED_ORDERS = f"""
    SELECT *, coalesce(order_status IN {_STATUSES} AND count(order_id) OVER (PARTITION BY order_id) = 1
                       AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_amount_usd IS NOT NULL,
                       false) AS is_good
    FROM ({STAGED_ORDERS})
"""

BUILD_STATUSES = f"""
    WITH orders AS ({_TESTED_ORDERS}),
    customers AS (SELECT email IS NOT NULL AND country IS NOT NULL AS is_good FROM raw_customers),
    days AS (
        SELECT sum(if(order_status = 'completed', order_amount_usd, 0)) >= 0 AS is_good
        FROM orders WHERE orders.is_good GROUP BY order_date),
    models(model_name, good_rows, bad_rows, is_blocked) AS (
        SELECT 'stg_customers', count(*) FILTER (is_good), count(*) FILTER (NOT is_good), false FROM customers
        UNION ALL SELECT 'stg_orders', count(*) FILTER (is_good), count(*) FILTER (NOT is_good), false FROM orders
        UNION ALL SELECT 'customer_summary',
                         count(DISTINCT customer_id) FILTER (is_good AND order_status = 'completed'), 0,
                         count(*) FILTER (NOT is_good) > 0 FROM orders
        UNION ALL SELECT 'daily_sales', count(*) FILTER (is_good), count(*) FILTER (NOT is_good),
                         EXISTS (FROM orders WHERE NOT is_good) FROM days
        UNION ALL SELECT 'dim_customers', count(*) FILTER (is_good), 0,
                         count(*) FILTER (NOT is_good) > 0 OR EXISTS (FROM orders WHERE NOT is_good) FROM customers)
    SELECT 1 AS attempt, model_name, if(is_blocked, 'skipped', if(bad_rows > 0, 'failed', 'built')) AS status,
           if(is_blocked, NULL, good_rows) AS good_rows, if(is_blocked, NULL, bad_rows) AS bad_rows
    FROM models
    UNION ALL SELECT 2, model_name, if(is_blocked OR bad_rows > 0, 'built', 'kept'), good_rows, bad_rows FROM models
"""

PUBLISHED_DAYS = f"""
    SELECT order_date, count(*) AS row_count, count(*) FILTER (NOT is_good) AS bad_rows,
           if(bad_rows = 0, 'published', 'held') AS status, if(bad_rows = 0, row_count, 0) AS published_rows,
           if(bad_rows = 0, sum(order_amount_usd), 0)::DECIMAL(28, 2) AS published_usd
    FROM ({_TESTED_ORDERS}) GROUP BY order_date
"""

QUARANTINED_ORDERS = f"""
    SELECT * EXCLUDE (is_good), concat_ws('; ',
               if(order_id IS NULL, 'not_null(order_id)', NULL),
               if(customer_id IS NULL, 'not_null(customer_id)', NULL),
               if(order_date IS NULL, 'not_null(order_date)', NULL),
               if(order_status IS NULL, 'not_null(order_status)', NULL),
               if(order_amount_usd IS NULL, 'not_null(order_amount_usd)', NULL),
               if(count(order_id) OVER (PARTITION BY order_id) > 1, 'unique(order_id)', NULL),
               if(order_status NOT IN {_STATUSES}, 'accepted_values(order_status)', NULL)) AS failed_tests
    FROM ({_TESTED_ORDERS}) WHERE NOT is_good
"""

TEST_FAILURES = build_report_sql(
    not_null_sql("stg_customers", STAGED_CUSTOMERS, "email", "country_code"),
    not_null_sql(
        "stg_orders",
        STAGED_ORDERS,
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "order_amount_usd",
    ),
    unique_sql("stg_orders", STAGED_ORDERS, "order_id"),
    accepted_values_sql("stg_orders", STAGED_ORDERS, "order_status", *_STATUSES),
    not_null_sql(
        "customer_summary", CUSTOMER_SUMMARY, "customer_id", "lifetime_spend_usd"
    ),
    not_null_sql("daily_sales", DAILY_SALES, "order_date", "gross_revenue_usd"),
    failing_rows_sql(
        "daily_sales", "non_negative", "gross_revenue_usd", NEGATIVE_REVENUE_DAYS
    ),
    not_null_sql("dim_customers", CUSTOMER_DIMENSION, "email"),
)

TIER_MIGRATION = f"""
    WITH customer_months AS (
        SELECT id, unnest(generate_series(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 MONTH))::DATE AS tier_month
        FROM raw_customers),
    spends AS (
        SELECT tier_month, sum(order_amount_usd) FILTER (order_date < tier_month) AS at_start,
               sum(order_amount_usd) FILTER (order_date < tier_month + INTERVAL 1 MONTH) AS at_end
        FROM customer_months LEFT JOIN ({STAGED_ORDERS}) ON customer_id = id AND order_status = 'completed'
        GROUP BY id, tier_month)
    SELECT tier_month, {TIER_TEMPLATE.format(spend="at_start")} AS from_tier, {TIER_TEMPLATE.format(spend="at_end")} AS to_tier,
           count(*) AS customers
    FROM spends GROUP BY ALL
"""
