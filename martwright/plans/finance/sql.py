"""DuckDB reference SQL over the raw tables, used by the tests to verify the finance queries."""

from martwright.plans.report_sql import (
    failing_rows_sql,
    not_null_sql,
    unique_sql,
    build_report_sql,
    accepted_values_sql,
)

STAGED_TRANSACTIONS = """
    SELECT transaction_id, customer_id, transaction_date, (amount_cents * 0.01)::DECIMAL(16, 2) AS amount_usd, currency,
           lower(trim(payment_method, ' ')) AS payment_method, lower(trim(t.status, ' ')) AS status, updated_at,
           lower(trim(t.status, ' ')) IS NOT DISTINCT FROM 'refunded' AS is_refund
    FROM raw_transactions t
"""

IS_VALID_TRANSACTION = "customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount_usd IS NOT NULL"
_VALID_TRANSACTIONS = (
    f"SELECT * FROM ({STAGED_TRANSACTIONS}) WHERE {IS_VALID_TRANSACTION}"
)

ROLLUP_TEMPLATE = """
    SELECT md5(customer_id || '-' || transaction_date) AS revenue_key, customer_id, transaction_date,
           count(*) AS transaction_count, count(*) FILTER (is_refund) AS refund_count,
           coalesce(sum(amount_usd) FILTER (NOT is_refund), 0)::{money} AS gross_revenue_usd,
           coalesce(sum(amount_usd) FILTER (is_refund), 0)::{money} AS refund_amount_usd,
           sum(amount_usd)::{money} AS net_revenue_usd, max(updated_at) AS last_updated_at
    FROM ({payments}) GROUP BY customer_id, transaction_date
"""

DAILY_REVENUE = ROLLUP_TEMPLATE.format(
    payments=_VALID_TRANSACTIONS, money="DECIMAL(28, 2)"
)

_UNFILTERED_DAILY_REVENUE = ROLLUP_TEMPLATE.format(
    payments=STAGED_TRANSACTIONS, money="DECIMAL(28, 2)"
)

REVENUE = ROLLUP_TEMPLATE.format(payments=_VALID_TRANSACTIONS, money="DOUBLE")

REVENUE_WITH_SIGNED_REFUNDS = ROLLUP_TEMPLATE.format(
    payments=f"SELECT * REPLACE (if(is_refund, -abs(amount_usd), amount_usd) AS amount_usd) FROM ({_VALID_TRANSACTIONS})",
    money="DOUBLE",
)

REVENUE_VERSIONS = f"""
    SELECT version_no, revenue_key, customer_id, transaction_date, transaction_count,
           if(version_no = 2, r.refund_count, NULL) AS refund_count, gross_revenue_usd, refund_amount_usd,
           if(version_no = 1, r.net_revenue_usd, NULL) AS net_revenue_usd,
           if(version_no = 2, r.net_revenue_usd, NULL) AS net_amount_usd,
           if(version_no = 2, ((20000 * r.refund_count + transaction_count) // (2 * transaction_count)) / 10000, NULL)
               AS refund_rate,
           last_updated_at
    FROM (SELECT unnest([1, 2]) AS version_no, * FROM ({REVENUE})) r
"""

NEGATIVE_WITHOUT_REFUND = f"""
    SELECT customer_id, transaction_date, net_revenue_usd, refund_count
    FROM ({REVENUE}) WHERE net_revenue_usd < 0 AND refund_count = 0
"""

BACKFILLED_REFUND_COUNTS = f"""
    SELECT customer_id, transaction_date, transaction_count, net_revenue_usd, refund_count,
           transaction_date < DATE '2025-04-01' AS backfilled
    FROM ({REVENUE})
"""

NUMBERED_REVENUE = f"""
    SELECT row_number() OVER (ORDER BY transaction_date, customer_id) AS row_no,
           transaction_date, customer_id, transaction_count, net_revenue_usd
    FROM ({REVENUE})
"""

_RAW_TRANSACTIONS = "FROM raw_transactions"
_STATUSES = ("completed", "refunded", "pending", "failed")
_UNFILTERED_NEGATIVE_WITHOUT_REFUND = (
    f"FROM ({_UNFILTERED_DAILY_REVENUE}) WHERE net_revenue_usd < 0 AND refund_count = 0"
)

TEST_FAILURES = build_report_sql(
    not_null_sql(
        "source",
        _RAW_TRANSACTIONS,
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount_cents",
    ),
    unique_sql("source", _RAW_TRANSACTIONS, "transaction_id"),
    accepted_values_sql("source", _RAW_TRANSACTIONS, "status", *_STATUSES),
    not_null_sql(
        "staged",
        STAGED_TRANSACTIONS,
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount_usd",
    ),
    unique_sql("staged", STAGED_TRANSACTIONS, "transaction_id"),
    accepted_values_sql("staged", STAGED_TRANSACTIONS, "status", *_STATUSES),
    not_null_sql(
        "daily",
        _UNFILTERED_DAILY_REVENUE,
        "customer_id",
        "transaction_date",
        "net_revenue_usd",
    ),
    failing_rows_sql(
        "daily",
        "negative_without_refund",
        "net_revenue_usd",
        _UNFILTERED_NEGATIVE_WITHOUT_REFUND,
    ),
)

_LEDGER_CTES = f"""
    legacy AS (
        SELECT customer_id, revenue_date AS transaction_date, total_revenue_usd::DECIMAL(28, 2) AS net_revenue_usd,
               transaction_count::BIGINT AS transaction_count
        FROM raw_legacy_revenue),
    fact AS (SELECT customer_id, transaction_date, net_revenue_usd, transaction_count FROM ({DAILY_REVENUE}))
"""

UNMATCHED_DAYS = f"""
    WITH {_LEDGER_CTES}
    SELECT 'in_legacy_only' AS match_status, * FROM legacy ANTI JOIN fact USING (customer_id, transaction_date)
    UNION ALL SELECT 'in_new_only', * FROM fact ANTI JOIN legacy USING (customer_id, transaction_date)
"""

MATCHED_DAYS = f"""
    WITH {_LEDGER_CTES}
    SELECT customer_id, transaction_date,
           legacy.net_revenue_usd AS legacy_net_revenue_usd, fact.net_revenue_usd AS new_net_revenue_usd,
           (legacy.net_revenue_usd - fact.net_revenue_usd)::DECIMAL(28, 2) AS revenue_diff,
           legacy.transaction_count AS legacy_count, fact.transaction_count AS new_count
    FROM legacy JOIN fact USING (customer_id, transaction_date)
"""

_MATCH_STATUSES = f"""
    SELECT transaction_date, match_status FROM ({UNMATCHED_DAYS})
    UNION ALL SELECT transaction_date, 'in_both' FROM ({MATCHED_DAYS})
    UNION ALL SELECT transaction_date, 'value_discrepancies' FROM ({MATCHED_DAYS}) WHERE abs(revenue_diff) > 0.01
"""

MATCH_COUNTS = f"""
    SELECT match_status, (SELECT count(*) FROM ({_MATCH_STATUSES}) s WHERE s.match_status = n.match_status) AS row_count
    FROM unnest(['in_legacy_only', 'in_new_only', 'in_both', 'value_discrepancies']) n(match_status)
"""

DAILY_MATCH_RATE = f"""
    WITH days AS (
        SELECT transaction_date AS revenue_date,
               count(*) FILTER (match_status = 'in_legacy_only') AS in_legacy_only,
               count(*) FILTER (match_status = 'in_new_only') AS in_new_only,
               count(*) FILTER (match_status = 'in_both') AS in_both,
               count(*) FILTER (match_status = 'value_discrepancies') AS value_discrepancies
        FROM ({_MATCH_STATUSES}) WHERE transaction_date IS NOT NULL GROUP BY transaction_date)
    SELECT *, (SELECT sum(in_both - value_discrepancies) / sum(in_both + in_legacy_only + in_new_only)
               FROM days w WHERE d.revenue_date - w.revenue_date BETWEEN 0 AND 6) AS week_agreement
    FROM days d
"""

DIFFERING_ROWS = f"""
    WITH {_LEDGER_CTES}
    SELECT customer_id, transaction_date, net_revenue_usd, transaction_count,
           count(*) FILTER (side = 'legacy') AS legacy_rows, count(*) FILTER (side = 'new') AS new_rows
    FROM (SELECT 'legacy' AS side, * FROM legacy UNION ALL SELECT 'new', * FROM fact)
    GROUP BY ALL HAVING legacy_rows <> new_rows
"""

DISCREPANCY_CAUSES = f"""
    WITH readings AS (
        SELECT customer_id, transaction_date AS revenue_date, sum(amount_usd) AS net,
               sum(if(is_refund, amount_usd + abs(amount_usd), 0)) AS refund_effect,
               sum(if(status = 'failed', amount_usd, 0)) AS failure_effect,
               count(*) FILTER (lower(currency) <> 'usd') AS foreign_rows
        FROM ({_VALID_TRANSACTIONS}) GROUP BY ALL),
    pairs AS (
        SELECT *, total_revenue_usd - net AS diff
        FROM raw_legacy_revenue JOIN readings USING (customer_id, revenue_date))
    SELECT CASE WHEN abs(diff + refund_effect) <= 0.01 THEN 'refund_sign'
                WHEN abs(diff + failure_effect) <= 0.01 THEN 'failed_omitted'
                WHEN abs(diff + refund_effect + failure_effect) <= 0.01 THEN 'both'
                WHEN foreign_rows > 0 THEN 'currency' ELSE 'unexplained' END AS cause,
           count(*) AS pairs, sum(diff)::DECIMAL(28, 2) AS total_diff_usd
    FROM pairs WHERE abs(diff) > 0.01 GROUP BY cause
"""

_CONSTRAINTS_TEMPLATE = """
    SELECT '{candidate}',
           'not_null_' || unnest(['customer_id', 'transaction_date', 'net_revenue_usd', 'transaction_count']),
           count(*) - unnest([count(customer_id), count(transaction_date), count(net_revenue_usd),
                              count(transaction_count)])
    FROM {rows}
    UNION ALL SELECT '{candidate}', 'primary_key', count(*)
    FROM (FROM {rows} WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY customer_id, transaction_date) > 1)
"""

CONSTRAINT_VIOLATIONS = f"""
    WITH {_LEDGER_CTES}, unfiltered AS ({_UNFILTERED_DAILY_REVENUE})
    SELECT *, sum(violations) OVER (PARTITION BY candidate) = 0 AS accepted
    FROM (
        {_CONSTRAINTS_TEMPLATE.format(candidate="unfiltered", rows="unfiltered")}
        UNION ALL {_CONSTRAINTS_TEMPLATE.format(candidate="filtered", rows="fact")}
        UNION ALL {_CONSTRAINTS_TEMPLATE.format(candidate="legacy", rows="legacy")}
    ) results(candidate, constraint_name, violations)
"""
