"""Marketing's results stated in DuckDB SQL over the raw tables. The tests hold the queries to them."""

from martwright.plans.finance.sql import DAILY_REVENUE, REVENUE
from martwright.plans.report_sql import (
    not_null_sql,
    unique_sql,
    build_report_sql,
    accepted_values_sql,
)

STAGED_SEGMENTS = """
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(cohort_month, '[0-9]{4}-[0-9]{2}') AND cohort_month >= '0001'
             THEN TRY_CAST(cohort_month || '-01' AS DATE) END AS cohort_month)
    FROM raw_segments
"""

REVENUE_BY_SEGMENT = f"""
    SELECT transaction_date, customer_id, s.* EXCLUDE (customer_id), transaction_count, COLUMNS('_usd$'), refund_count
    FROM ({REVENUE}) LEFT JOIN ({STAGED_SEGMENTS}) s USING (customer_id)
"""

TEST_FAILURES = build_report_sql(
    not_null_sql("source", "FROM raw_segments", "customer_id"),
    unique_sql("source", "FROM raw_segments", "customer_id"),
    accepted_values_sql(
        "source", "FROM raw_segments", "segment", "premium", "standard", "trial"
    ),
    not_null_sql(
        "stg_segments", STAGED_SEGMENTS, "customer_id", "segment", "acquisition_channel"
    ),
    unique_sql("stg_segments", STAGED_SEGMENTS, "customer_id"),
    not_null_sql(
        "revenue_by_segment",
        REVENUE_BY_SEGMENT,
        "customer_id",
        "transaction_date",
        "net_revenue_usd",
    ),
)

SEGMENT_TOTALS = f"""
    SELECT segment, acquisition_channel, sum(net_revenue_usd)::DOUBLE AS total_revenue, count(*) AS customer_days,
           rank() OVER (ORDER BY sum(net_revenue_usd) DESC) AS revenue_rank
    FROM ({DAILY_REVENUE}) LEFT JOIN raw_segments USING (customer_id)
    GROUP BY segment, acquisition_channel ORDER BY revenue_rank
"""

COHORT_REVENUE = f"""
    WITH members AS (
        SELECT customer_id, min(cohort_month) AS cohort, count(*) OVER (PARTITION BY min(cohort_month)) AS cohort_size
        FROM ({STAGED_SEGMENTS}) WHERE customer_id IS NOT NULL AND cohort_month IS NOT NULL GROUP BY customer_id),
    months AS (
        SELECT cohort AS cohort_month, datediff('month', cohort, transaction_date)::INTEGER AS months_since,
               cohort_size, count(DISTINCT customer_id) AS active_customers,
               sum(net_revenue_usd)::DECIMAL(28, 2) AS net_revenue_usd
        FROM members JOIN ({DAILY_REVENUE}) USING (customer_id) GROUP BY ALL)
    SELECT *, (sum(net_revenue_usd) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(28, 2)
               AS cumulative_usd
    FROM months
"""
