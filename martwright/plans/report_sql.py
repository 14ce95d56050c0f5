"""Shared DuckDB SQL builders for each domain's data quality test report."""


def failing_rows_sql(model: str, test_name: str, column: str, query: str) -> str:
    """Build a test that counts each row returned by `query` as a failure."""
    return f"SELECT '{model}', '{test_name}', '{column}', count(*) FROM ({query})"


def not_null_sql(model: str, query: str, *columns: str) -> str:
    """Build a not-null test for each column."""
    tests = [
        failing_rows_sql(
            model, "not_null", name, f"FROM ({query}) WHERE {name} IS NULL"
        )
        for name in columns
    ]
    return " UNION ALL ".join(tests)


def unique_sql(model: str, query: str, key: str) -> str:
    """Build a test that counts duplicated key values. `key` is a comma-separated list of columns."""
    duplicates_sql = f"FROM (SELECT {key} FROM ({query})) WHERE COLUMNS(*) IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
    return failing_rows_sql(model, "unique", key, duplicates_sql)


def accepted_values_sql(
    model: str, query: str, column: str, *accepted_values: str
) -> str:
    """Build a test that counts the distinct values not in `accepted_values`."""
    invalid_values_sql = f"SELECT DISTINCT {column} FROM ({query}) WHERE {column} NOT IN {accepted_values}"
    return failing_rows_sql(model, "accepted_values", column, invalid_values_sql)


def build_report_sql(*tests: str) -> str:
    """Union the test queries into one report with a pass/fail status per test."""
    return f"""
        SELECT *, if(failures = 0, 'pass', 'fail') AS status
        FROM ({" UNION ALL ".join(tests)}) results(model_name, test_name, column_name, failures)
    """
