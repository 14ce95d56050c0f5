"""Reference DuckDB SQL over the raw tables, used by the tests to verify the streaming queries' final results."""

from martwright.plans.activity.sql import STAGED_EXTRACTS
from martwright.plans.finance.sql import (
    IS_VALID_TRANSACTION,
    ROLLUP_TEMPLATE,
    STAGED_TRANSACTIONS,
)
from martwright.plans.ingest.sql import TYPED_ORDERS
from martwright.plans.sales.sql import TIER_TEMPLATE

CUSTOMER_HISTORY = f"""
    SELECT customer_id, customer_name, email, subscription_status, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
    FROM (FROM ({STAGED_EXTRACTS}) WHERE updated_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY extracted_at) = 1)
"""

_LATEST_PAYMENTS = f"""
    FROM ({STAGED_TRANSACTIONS})
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1 AND {IS_VALID_TRANSACTION}
"""

REVENUE_OF_LATEST_PAYMENTS = ROLLUP_TEMPLATE.format(
    payments=_LATEST_PAYMENTS, money="DOUBLE"
)

SEGMENT_REVENUE = f"""
    SELECT transaction_date, segment, count(*) AS transaction_count, count(*) FILTER (is_refund) AS refund_count,
           sum(amount_usd)::DECIMAL(28, 2) AS net_revenue_usd
    FROM ({STAGED_TRANSACTIONS}) LEFT JOIN raw_segments USING (customer_id) WHERE {IS_VALID_TRANSACTION} GROUP BY ALL
"""

CUSTOMER_TIERS = f"""
    SELECT customer_id, count(id) FILTER (is_completed) AS total_completed_orders,
           coalesce(sum(amount_cents * 0.01) FILTER (is_completed), 0)::DECIMAL(28, 2) AS lifetime_spend_usd,
           max(order_date) FILTER (is_completed) AS most_recent_order_date,
           {TIER_TEMPLATE.format(spend="lifetime_spend_usd")} AS customer_tier
    FROM (SELECT DISTINCT *, lower(trim(status, ' ')) = 'completed' AS is_completed FROM raw_sales_orders)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

HOURLY_QUALITY = """
    SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) AS row_count,
           count(*) - count(DISTINCT v) AS repeated_rows,
           count(*) - count(customer_id) AS null_customers, count(*) - count(order_date) AS null_dates,
           count(*) FILTER (order_date < loaded_at::DATE - 3) AS late_rows,
           CASE WHEN greatest(repeated_rows, null_customers, null_dates) > 0 THEN 'fail'
                WHEN late_rows > 0 THEN 'warn' ELSE 'pass' END AS status
    FROM raw_order_versions v GROUP BY load_hour
"""

INGESTED_DAYS = f"""
    SELECT order_date, count(*) AS records, count(DISTINCT file_name) AS files,
           coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
    FROM ({TYPED_ORDERS}) GROUP BY order_date
"""
