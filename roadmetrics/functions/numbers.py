"""Strict numeric parsing, where anything but a plain finite number becomes null, and rounding for stable ranking."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Stricter than Spark's casts, which also accept NaN, hexadecimal, type suffixes and control characters.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(_finite_or_null_sql(value))


def round_for_ranking(mean_col: str) -> Column:
    """Round off floating-point error, so that equal means tie regardless of summation order."""
    return F.round(mean_col, 10)


def parse_field(field: str, data_type: str) -> Column:
    """Parse a text field as the SQL type ``data_type``, returning null if it is empty or malformed.

    Spaces around numbers are ignored. Non-empty strings are returned unchanged.
    """
    return expr(parse_field_sql(field, data_type))


def parse_field_sql(field: str, data_type: str) -> str:
    """Return ``parse_field`` as a SQL string, for use in view definitions."""
    if data_type == "string":
        return f"nullif({field}, '')"
    cast_expr = f"try_cast({field} AS {data_type})"
    if data_type == "double":
        return f"IF({field} RLIKE r'{DECIMAL_PATTERN}', {_finite_or_null_sql(cast_expr)}, NULL)"
    return f"IF({field} RLIKE r'{INTEGER_PATTERN}', {cast_expr}, NULL)"


def _finite_or_null_sql(value: str) -> str:
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"
