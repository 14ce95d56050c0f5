"""Strict parsing of single-line CSV records and their field values.

Spark's CSV reader repairs malformed quoting, and its casts accept whitespace, signs and partial dates. Loads
that quarantine bad records need to detect these errors, so each format is validated with an explicit regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# An RFC 4180 field. Possessive quantifiers keep stack usage constant regardless of field length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Accepted formats for typed values.
_BOOLEAN = r"(?i:true|false)"
_INTEGER = r"-?[0-9]+"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r"(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?"

_TYPE_PATTERNS = (
    (BooleanType, _BOOLEAN),
    (IntegralType, _INTEGER),
    (FractionalType, _NUMBER),
    (DateType, _DATE),
    ((TimestampNTZType, TimestampType), _TIMESTAMP),
)


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    terminated_record = F.concat(record, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated_record, F.lit(f"({_FIELD}),"), 1)
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        terminated_record.rlike(rf"\A(?:(?:{_FIELD}),)*+\z"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, or return null if it does not match the type's format or is out of range."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    raise TypeError(f"A CSV field cannot hold a {data_type.simpleString()}.")
