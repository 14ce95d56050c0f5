"""Text normalization and surrogate keys. Trimming removes only ASCII spaces, not tabs or non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column_name: str) -> str:
    """Backtick-quote an arbitrary column name, such as one from a file header, so Spark can resolve it."""
    return "`" + column_name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_lower(column: Column | str) -> Column:
    """Trim and lowercase a value, such as a status code."""
    return F.lower(F.trim(column))


def clean_upper(column: Column | str) -> Column:
    """Trim and uppercase a value, such as a country code."""
    return F.upper(F.trim(column))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the trimmed first and last names with a space. Return null if either is null."""
    return F.concat(F.trim(first_name), F.lit(" "), F.trim(last_name))


def concat_key(*columns: str, null_token: str = "_null_") -> Column:
    """Concatenate the columns into a hyphen-separated string, replacing nulls with `null_token`."""
    return F.concat_ws(
        "-",
        *[F.coalesce(F.col(name).cast("string"), F.lit(null_token)) for name in columns]
    )


def surrogate_key(*columns: str, null_token: str = "_null_") -> Column:
    """Return the MD5 hex digest of `concat_key`. Values containing hyphens can collide, so join on the natural key."""
    return F.md5(concat_key(*columns, null_token=null_token))
