"""The results of the CSV loads stated in DuckDB SQL over the raw tables. The tests hold the queries to them."""

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

SPLIT_LINES = f"""
    SELECT file_name, line_no, line,
           CASE WHEN regexp_full_match(record || ',', '(?:(?:{_FIELD_PATTERN}),)*') THEN
               list_transform(
                   regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1),
                   lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS fields
    FROM (SELECT *, regexp_replace(line, '\\r$', '') AS record FROM raw_csv_lines)
    WHERE record <> ''
"""

_FILE_CTES = f"""
    lines AS ({SPLIT_LINES}),
    headers AS (
        SELECT file_name, list_transform(fields, lambda f: lower(f)) AS names
        FROM lines WHERE line_no = 1 AND fields IS NOT NULL),
    records AS (SELECT * FROM lines LEFT JOIN headers USING (file_name) WHERE line_no > 1)
"""

_EXPECTED_HEADER = (
    "['id', 'customer_id', 'order_date', 'status', 'amount_cents', 'payment_method']"
)
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_ORDER_RECORD_CTES = f"""
    {_FILE_CTES},
    named AS (
        SELECT *, coalesce(len(fields) = len(names), false) AS has_shape,
               nullif(fields[list_position(names, 'id')], '') AS id,
               nullif(fields[coalesce(list_position(names, 'customer_id'), list_position(names, 'user_id'))], '')
                   AS customer_id,
               nullif(fields[list_position(names, 'order_date')], '') AS date_text,
               nullif(fields[list_position(names, 'status')], '') AS status,
               nullif(fields[list_position(names, 'amount_cents')], '') AS amount_text,
               nullif(fields[list_position(names, 'payment_method')], '') AS payment_method,
               nullif(fields[list_position(names, 'coupon_code')], '') AS coupon_code
        FROM records WHERE file_name LIKE 'orders/%'),
    typed AS (
        SELECT *,
               CASE WHEN regexp_full_match(date_text, '{_DATE_PATTERN}') AND date_text >= '0001'
                    THEN TRY_CAST(date_text AS DATE) END AS order_date,
               CASE WHEN regexp_full_match(amount_text, '-?[0-9]+')
                    THEN TRY_CAST(amount_text AS INTEGER) END AS amount_cents,
               (date_text IS NULL) = (order_date IS NULL)
                   AND (amount_text IS NULL) = (amount_cents IS NULL) AS has_values
        FROM named)
"""

TYPED_ORDERS = f"""
    WITH {_ORDER_RECORD_CTES}
    SELECT file_name, id, customer_id, order_date, status, amount_cents, payment_method
    FROM typed WHERE names = {_EXPECTED_HEADER} AND has_shape AND has_values
"""

REJECTED_RECORDS = f"""
    WITH {_ORDER_RECORD_CTES}
    SELECT file_name, line_no, line,
           CASE WHEN names IS DISTINCT FROM {_EXPECTED_HEADER} THEN 'bad_header' WHEN fields IS NULL THEN 'bad_quoting'
                WHEN NOT has_shape THEN 'bad_field_count' WHEN NOT has_values THEN 'bad_value' END AS reason
    FROM typed WHERE reason IS NOT NULL
"""

ORDERS_OF_ALL_LAYOUTS = f"""
    WITH {_ORDER_RECORD_CTES}
    SELECT file_name, id, customer_id, order_date, status, amount_cents, payment_method, coupon_code
    FROM typed WHERE has_shape AND has_values
"""

FILE_STATUSES = f"""
    WITH {_ORDER_RECORD_CTES},
    files AS (
        SELECT DISTINCT file_name, coalesce(names = {_EXPECTED_HEADER}, false) AS header_ok
        FROM raw_csv_lines LEFT JOIN headers USING (file_name) WHERE file_name LIKE 'orders/%'),
    counted AS (
        SELECT file_name, header_ok, count(has_shape) AS records,
               CASE WHEN header_ok THEN count(*) FILTER (NOT has_shape) END AS bad_shape,
               CASE WHEN header_ok THEN count(*) FILTER (has_shape AND NOT has_values) END AS bad_value,
               coalesce(sum(amount_cents), 0)::BIGINT AS cents
        FROM files LEFT JOIN typed USING (file_name) GROUP BY file_name, header_ok)
    SELECT file_name, header_ok, records, bad_shape, bad_value,
           CASE WHEN bad_shape = 0 AND bad_value = 0 THEN 'loaded' ELSE 'refused' END AS status,
           CASE WHEN status = 'loaded' THEN cents ELSE 0 END AS loaded_cents
    FROM counted
"""

INFERRED_TYPES = f"""
    WITH {_FILE_CTES},
    columns AS (
        SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers),
    cells AS (
        SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
        FROM records WHERE len(fields) = len(names))
    SELECT file_name, column_no::INTEGER AS column_no, column_name,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL) THEN 'int'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
                WHEN NOT bool_and(cell >= '0001' AND TRY_CAST(cell[:10] AS DATE) IS NOT NULL) THEN 'string'
                WHEN bool_and(regexp_full_match(cell, '{_DATE_PATTERN}')) THEN 'date'
                WHEN bool_and(regexp_full_match(cell, '{_DATE_PATTERN}([T ]([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}([.][0-9]+)?)?'))
                    THEN 'timestamp'
                ELSE 'string' END AS inferred_type,
           count(cell) AS filled
    FROM columns LEFT JOIN (SELECT * FROM cells WHERE cell <> '') USING (file_name, column_no)
    GROUP BY file_name, column_no, column_name
"""
