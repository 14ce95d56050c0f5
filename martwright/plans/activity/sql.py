"""Subscriber activity stated in DuckDB SQL over the raw tables. The tests hold the queries to it."""

from martwright.plans.report_sql import not_null_sql, unique_sql, build_report_sql

_ORDERS_AS_OF_TEMPLATE = """
    SELECT id AS order_id, customer_id, order_date, status AS order_status,
           amount::DECIMAL(28, 6) AS gross_amount_usd, updated_at
    FROM raw_order_versions WHERE {loads}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) = 1
"""

_FACT_AS_OF_TEMPLATE = f"""
    SELECT md5(customer_id || '-' || order_date) AS customer_order_key, customer_id, order_date,
           count(*) AS total_orders, sum(gross_amount_usd)::DECIMAL(28, 6) AS total_revenue_usd,
           max(updated_at) AS last_updated_at
    FROM ({_ORDERS_AS_OF_TEMPLATE}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id, order_date
"""

_BEFORE_LAST_RUN = "loaded_at < '2025-04-21'"
_CUTOFF_TEMPLATE = (
    "(SELECT coalesce(max(order_date) - 3, DATE '1970-01-01') FROM {target})"
)
_TOTALS_COLUMNS = "customer_id, order_date, total_orders, total_revenue_usd"

CURRENT_ORDERS = _ORDERS_AS_OF_TEMPLATE.format(loads="true")

DAILY_ORDERS = _FACT_AS_OF_TEMPLATE.format(loads="true")

_INCREMENTAL_RUN_TEMPLATE = f"""
    WITH batch AS (FROM ({_FACT_AS_OF_TEMPLATE}) WHERE order_date >= {_CUTOFF_TEMPLATE})
    FROM batch UNION ALL FROM {{target}} ANTI JOIN batch USING (customer_id, order_date)
"""

INCREMENTAL_DAILY_ORDERS = f"""
    WITH run_1 AS ({_FACT_AS_OF_TEMPLATE.format(loads="loaded_at < '2025-04-01'")}),
    run_2 AS ({_INCREMENTAL_RUN_TEMPLATE.format(target="run_1", loads="loaded_at < '2025-04-11'")}),
    run_3 AS ({_INCREMENTAL_RUN_TEMPLATE.format(target="run_2", loads=_BEFORE_LAST_RUN)})
    FROM ({_INCREMENTAL_RUN_TEMPLATE.format(target="run_3", loads="true")})
"""

_FACT_CTES = f"""
    target AS ({_FACT_AS_OF_TEMPLATE.format(loads=_BEFORE_LAST_RUN)}),
    rebuilt AS ({DAILY_ORDERS}),
    batch AS (FROM rebuilt WHERE order_date >= {_CUTOFF_TEMPLATE.format(target="target")})
"""

LOOKBACK_ORDERS = f"""
    WITH {_FACT_CTES}
    FROM (SELECT *, {_CUTOFF_TEMPLATE.format(target="target")} AS cutoff_date FROM ({CURRENT_ORDERS}))
    WHERE customer_id IS NOT NULL AND order_date >= cutoff_date
"""

FACT_AFTER_DELETE_INSERT = f"""
    WITH {_FACT_CTES}
    SELECT {_TOTALS_COLUMNS}, 'replaced' AS row_action FROM batch SEMI JOIN target USING (customer_id, order_date)
    UNION ALL SELECT {_TOTALS_COLUMNS}, 'inserted' FROM batch ANTI JOIN target USING (customer_id, order_date)
    UNION ALL SELECT {_TOTALS_COLUMNS}, 'kept' FROM target ANTI JOIN batch USING (customer_id, order_date)
"""

FACT_WITH_RETURNED_ORDERS = f"""
    SELECT {_TOTALS_COLUMNS}, CASE WHEN row_action <> 'kept' THEN (
               SELECT count(*) FROM ({CURRENT_ORDERS}) o
               WHERE o.customer_id = f.customer_id AND o.order_date = f.order_date AND order_status = 'returned')
           END AS returned_orders
    FROM ({FACT_AFTER_DELETE_INSERT}) f
"""

FACT_AFTER_RECOMPUTING_DAYS = f"""
    WITH {_FACT_CTES}
    SELECT {_TOTALS_COLUMNS}, true AS recomputed FROM rebuilt WHERE order_date BETWEEN '2025-04-10' AND '2025-04-24'
    UNION ALL SELECT {_TOTALS_COLUMNS}, false FROM target WHERE order_date NOT BETWEEN '2025-04-10' AND '2025-04-24'
"""

CHANGED_KEYS = f"""
    WITH {_FACT_CTES}
    SELECT customer_id, order_date,
           CASE WHEN target.total_orders IS NULL THEN 'insert'
                WHEN rebuilt.total_orders IS NULL THEN 'delete' ELSE 'update' END AS row_action,
           target.total_orders AS old_orders, target.total_revenue_usd AS old_revenue_usd,
           rebuilt.total_orders AS new_orders, rebuilt.total_revenue_usd AS new_revenue_usd
    FROM target FULL JOIN rebuilt USING (customer_id, order_date)
    WHERE old_orders IS DISTINCT FROM new_orders OR old_revenue_usd IS DISTINCT FROM new_revenue_usd
"""

DAILY_PARITY = f"""
    SELECT order_date, count(*) FILTER (NOT is_rebuilt) AS incremental_rows,
           count(*) FILTER (is_rebuilt) AS rebuilt_rows,
           coalesce(sum(total_revenue_usd) FILTER (NOT is_rebuilt), 0)::DECIMAL(28, 6) AS incremental_revenue_usd,
           coalesce(sum(total_revenue_usd) FILTER (is_rebuilt), 0)::DECIMAL(28, 6) AS rebuilt_revenue_usd,
           incremental_rows = rebuilt_rows AND incremental_revenue_usd = rebuilt_revenue_usd AS matches
    FROM (SELECT {_TOTALS_COLUMNS}, false AS is_rebuilt FROM ({FACT_AFTER_DELETE_INSERT})
          UNION ALL SELECT {_TOTALS_COLUMNS}, true FROM ({DAILY_ORDERS}))
    GROUP BY order_date
"""

MERGED_ORDERS = f"""
    WITH target AS ({_ORDERS_AS_OF_TEMPLATE.format(loads=_BEFORE_LAST_RUN)}),
    batch AS ({_ORDERS_AS_OF_TEMPLATE.format(loads=f"NOT {_BEFORE_LAST_RUN}")})
    SELECT *, if(order_id IN (SELECT order_id FROM target), 'updated', 'inserted') AS row_action FROM batch
    UNION ALL SELECT *, 'kept' FROM target ANTI JOIN batch USING (order_id)
"""

REVENUE_CHANGE_BREAKDOWN = f"""
    WITH orders AS (
        SELECT was.order_id IS NULL AS is_added,
               NOT is_added AND was.order_date IS DISTINCT FROM now.order_date AS has_moved,
               was.order_date AS old_date, now.order_date AS new_date,
               coalesce(was.gross_amount_usd, 0) AS old_amount, coalesce(now.gross_amount_usd, 0) AS new_amount
        FROM ({CURRENT_ORDERS}) now LEFT JOIN ({_ORDERS_AS_OF_TEMPLATE.format(loads=_BEFORE_LAST_RUN)}) was USING (order_id)),
    entries(order_date, old_usd, added_usd, moved_in_usd, moved_out_usd, repriced_usd, new_usd) AS (
        SELECT old_date, old_amount, 0, 0, if(has_moved, old_amount, 0), 0, 0 FROM orders WHERE NOT is_added
        UNION ALL SELECT new_date, 0, if(is_added, new_amount, 0), if(has_moved, new_amount, 0), 0,
                         if(is_added OR has_moved, 0, new_amount - old_amount), new_amount FROM orders)
    SELECT order_date, sum(COLUMNS('_usd$'))::DECIMAL(28, 2) FROM entries GROUP BY order_date
"""

MISSED_BY_LOOKBACK = """
    WITH versions AS (SELECT DISTINCT *, loaded_at::DATE AS load_day FROM raw_order_versions WHERE order_date NOTNULL),
    marked AS (
        SELECT id, (SELECT max(order_date) FROM versions e WHERE e.load_day < v.load_day) - order_date AS days_late
        FROM versions v),
    missed AS (
        SELECT days::INTEGER AS lookback_days, count(id) AS missed_rows, count(DISTINCT id) AS missed_orders
        FROM range(31) lengths(days) LEFT JOIN marked ON days_late > days GROUP BY days)
    SELECT *, missed_rows / greatest((SELECT count(*) FROM versions), 1) AS missed_share FROM missed
"""

CUSTOMER_TOTALS = f"""
    SELECT customer_id, count(*) AS order_days, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           sum(total_orders)::BIGINT AS total_orders, sum(total_revenue_usd)::DECIMAL(28, 6) AS total_revenue_usd
    FROM ({DAILY_ORDERS}) GROUP BY customer_id
"""

STAGED_EXTRACTS = """
    SELECT id AS customer_id, name AS customer_name, email, subscription_status, updated_at, extracted_at
    FROM raw_customer_extracts
"""

# Every customer in every extract, whether present or not.
_EXTRACT_PRESENCE_CTES = f"""
    extracts AS (
        SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS extract_no
        FROM raw_customer_extracts GROUP BY extracted_at),
    roll_call AS (
        FROM (SELECT id AS customer_id, unnest((SELECT list(extracted_at) FROM extracts)) AS extracted_at
              FROM raw_customer_extracts GROUP BY id)
        JOIN extracts USING (extracted_at)
        LEFT JOIN (SELECT *, count(*) AS copies FROM ({STAGED_EXTRACTS}) GROUP BY ALL)
            USING (customer_id, extracted_at))
"""

HISTORY_WITH_DELETES = f"""
    WITH RECURSIVE {_EXTRACT_PRESENCE_CTES},
    states(customer_id, extract_no, event, event_at, open_updated_at) AS (
        SELECT DISTINCT customer_id, 0::BIGINT, NULL::VARCHAR, NULL::TIMESTAMP, NULL::TIMESTAMP FROM roll_call
        UNION ALL
        SELECT s.customer_id, r.extract_no,
               CASE WHEN r.copies IS NULL AND s.open_updated_at IS NOT NULL THEN 'close'
                    WHEN r.updated_at > coalesce(s.open_updated_at, '-infinity') THEN 'open' END AS happened,
               greatest(s.event_at, CASE happened WHEN 'close' THEN r.extracted_at WHEN 'open' THEN r.updated_at END),
               CASE happened WHEN 'close' THEN NULL WHEN 'open' THEN r.updated_at ELSE s.open_updated_at END
        FROM states s JOIN roll_call r ON r.customer_id = s.customer_id AND r.extract_no = s.extract_no + 1)
    SELECT customer_id, count(*) FILTER (event = 'open') OVER timeline AS version_no, customer_name, email,
           subscription_status, updated_at, event_at AS valid_from, lead(event_at) OVER timeline AS valid_to
    FROM states JOIN roll_call USING (customer_id, extract_no) WHERE event IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY extract_no) QUALIFY event = 'open'
"""

HISTORY_BY_UPDATE_TIME = f"""
    WITH extracts AS (SELECT DISTINCT * FROM ({STAGED_EXTRACTS}) WHERE updated_at IS NOT NULL)
    SELECT customer_id, customer_name, email, subscription_status, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
    FROM extracts x
    WHERE NOT EXISTS (
        FROM extracts e
        WHERE e.customer_id = x.customer_id AND e.extracted_at < x.extracted_at AND e.updated_at >= x.updated_at)
"""

_STATE_CHANGE_CTES = """
    steps AS (
        SELECT *, lag(state) OVER timeline AS state_before,
               coalesce(updated_at > lag(updated_at) OVER timeline, false) AS advanced
        FROM (SELECT *, CASE WHEN copies > 0 THEN [customer_name, email, subscription_status] END AS state
              FROM roll_call)
        WINDOW timeline AS (PARTITION BY customer_id ORDER BY extract_no))
"""

HISTORY_BY_COMPARISON = f"""
    WITH {_EXTRACT_PRESENCE_CTES}, {_STATE_CHANGE_CTES}
    SELECT customer_id, customer_name, email, subscription_status, extracted_at AS valid_from,
           lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extract_no) AS valid_to
    FROM steps WHERE state IS DISTINCT FROM state_before QUALIFY copies > 0
"""

EXTRACT_CHANGES = f"""
    WITH {_EXTRACT_PRESENCE_CTES}, {_STATE_CHANGE_CTES}
    SELECT extracted_at, count(state) AS customers, sum(copies - 1)::BIGINT AS repeated_rows,
           count(state) FILTER (updated_at IS NULL) AS undated,
           count(state) FILTER (state_before IS NULL) AS added,
           count(state_before) FILTER (state IS NULL) AS removed,
           count(state_before) FILTER (copies > 0 AND state IS DISTINCT FROM state_before AND advanced) AS changed,
           count(state_before) FILTER (copies > 0 AND state IS DISTINCT FROM state_before AND NOT advanced) AS silent,
           count(state_before) FILTER (state IS NOT DISTINCT FROM state_before AND advanced) AS touched
    FROM steps GROUP BY extracted_at
"""

CURRENT_SUBSCRIBERS = f"""
    WITH {_EXTRACT_PRESENCE_CTES}
    SELECT customer_id, customer_name, email, subscription_status, updated_at
    FROM roll_call r
    WHERE updated_at IS NOT NULL AND NOT EXISTS (
        FROM roll_call gap WHERE gap.customer_id = r.customer_id AND gap.extract_no > r.extract_no AND copies IS NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, extract_no) = 1
"""

ORDERS_WITH_SUBSCRIPTION_STATUS = f"""
    SELECT order_id, o.customer_id, gross_amount_usd, updated_at, subscription_status, valid_from
    FROM ({CURRENT_ORDERS}) o
    ASOF LEFT JOIN ({HISTORY_BY_UPDATE_TIME}) h ON o.customer_id = h.customer_id AND updated_at >= valid_from
"""

SUBSCRIBERS_PER_DAY = f"""
    SELECT midnight::DATE AS status_date, subscription_status, count(*) AS customers
    FROM (SELECT *, unnest(generate_series(DATE '2025-03-01', DATE '2025-05-01', INTERVAL 1 DAY)) AS midnight
          FROM ({HISTORY_WITH_DELETES}))
    WHERE valid_from <= midnight AND (valid_to IS NULL OR valid_to > midnight) GROUP BY ALL
"""

SUBSCRIPTION_TRANSITIONS = f"""
    WITH history AS ({HISTORY_BY_UPDATE_TIME}),
    moves AS (
        SELECT a.customer_id, b.valid_from AS moved_at,
               a.subscription_status AS from_status, b.subscription_status AS to_status,
               (SELECT coalesce(max(valid_to) FILTER (e.subscription_status IS DISTINCT FROM a.subscription_status),
                                min(valid_from))
                FROM history e WHERE e.customer_id = a.customer_id AND e.valid_from <= a.valid_from) AS since
        FROM history a JOIN history b ON b.customer_id = a.customer_id AND b.valid_from = a.valid_to
        WHERE a.subscription_status IS DISTINCT FROM b.subscription_status)
    SELECT date_trunc('month', moved_at)::DATE AS change_month, from_status, to_status, count(*) AS transitions,
           count(DISTINCT customer_id) AS customers, avg(epoch_us(moved_at) - epoch_us(since)) / 86400e6 AS mean_days
    FROM moves GROUP BY ALL
"""

_TESTED_MODELS = (
    ("raw_order_versions", "FROM raw_order_versions", "id, loaded_at", ["id"]),
    ("raw_customer_extracts", "FROM raw_customer_extracts", "id, extracted_at", ["id"]),
    (
        "stg_orders",
        CURRENT_ORDERS,
        "order_id",
        ["order_id", "customer_id", "order_date"],
    ),
    (
        "stg_customers",
        f"SELECT DISTINCT * FROM ({STAGED_EXTRACTS})",
        "customer_id, extracted_at",
        ["customer_id"],
    ),
    (
        "daily_orders",
        DAILY_ORDERS,
        "customer_order_key",
        ["customer_order_key", "customer_id", "order_date"],
    ),
)

TEST_FAILURES = build_report_sql(
    *(unique_sql(model, rows, key) for model, rows, key, _ in _TESTED_MODELS),
    *(
        not_null_sql(model, rows, *required)
        for model, rows, _, required in _TESTED_MODELS
    ),
)

DRIFTED_CUSTOMER_DAYS = f"""
    SELECT customer_id, order_date,
           CASE WHEN r.total_orders IS NULL THEN 'stale' WHEN s.total_orders IS NULL THEN 'missing'
                ELSE 'different' END AS finding,
           s.total_orders AS stored_orders, s.total_revenue_usd AS stored_revenue_usd,
           r.total_orders AS rebuilt_orders, r.total_revenue_usd AS rebuilt_revenue_usd
    FROM ({INCREMENTAL_DAILY_ORDERS}) s FULL JOIN ({DAILY_ORDERS}) r USING (customer_id, order_date)
    WHERE order_date BETWEEN '2025-03-01' AND '2025-04-30'
      AND (s.total_orders IS DISTINCT FROM r.total_orders OR s.total_revenue_usd IS DISTINCT FROM r.total_revenue_usd)
"""

QUARANTINE_ACTIONS = """
    WITH states AS (
        SELECT run_no, id AS order_id, customer_id, order_date, amount::DECIMAL(28, 6) AS gross_amount_usd, updated_at,
               CASE WHEN customer_id IS NULL THEN if(order_date IS NULL, 'both', 'no_customer')
                    WHEN order_date IS NULL THEN 'no_date' END AS reason
        FROM (VALUES (1, '2025-04-01'), (2, '2025-04-11'), (3, '2025-04-21'), (4, 'infinity')) runs(run_no, run_at)
        JOIN raw_order_versions ON loaded_at < run_at::TIMESTAMP
        QUALIFY row_number() OVER (PARTITION BY run_no, id ORDER BY updated_at DESC, loaded_at DESC) = 1),
    changes AS (SELECT *, lag(reason) OVER (PARTITION BY order_id ORDER BY run_no) AS earlier FROM states)
    SELECT run_no, order_id,
           CASE WHEN reason IS NULL THEN 'released' WHEN earlier IS NULL THEN 'added' ELSE 'kept' END AS row_action,
           reason, customer_id, order_date, gross_amount_usd, updated_at
    FROM changes WHERE coalesce(reason, earlier) IS NOT NULL
"""
