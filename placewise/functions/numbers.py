"""Numeric parsing for messy source data. Anything that is not a finite number becomes null.

The functions take column names and build a single SQL expression, which keeps query planning
fast for wide tables with one column per place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from placewise.functions.text import empty_as_null, quoted

# A decimal in ASCII digits with optional sign, point, exponent and surrounding whitespace.
# A plain cast would also accept 'NaN', 'Infinity', '1d' and hexadecimal forms.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"


def _finite_or_null_sql(value_sql: str) -> str:
    # x % Infinity is x for finite values and NaN otherwise. Unlike a conditional that checks and
    # then returns the value, this evaluates the expression only once.
    return f"nanvl({value_sql} % double('Infinity'), NULL)"


def _parse_double_sql(name: str) -> str:
    column = quoted(name)
    # Fast path: a string that starts with 1-9 and ends with a digit cannot be one of the extra
    # formats the cast accepts, so nearly all values skip the regex. Values with a comma are
    # excluded because a failed cast is even slower than the regex.
    starts_with_nonzero_digit = f"{column} >= '1' AND {column} < ':'"
    ends_with_digit = f"contains('0123456789', substr({column}, -1))"
    return f"""CASE
        WHEN ({starts_with_nonzero_digit} AND {ends_with_digit} AND NOT contains({column}, ','))
          OR {column} RLIKE r'{DECIMAL_PATTERN}'
        THEN try_cast({column} AS DOUBLE) END"""


def finite_or_null(name: str) -> Column:
    """Cast the numeric column ``name`` to double, replacing NaN and infinities with null."""
    return F.expr(_finite_or_null_sql(f"double({quoted(name)})"))


def read_double(name: str) -> Column:
    """Parse the string column ``name`` as a double; '1,200', '12%', 'NaN' etc. become null."""
    return F.expr(_finite_or_null_sql(_parse_double_sql(name)))


def read_int(name: str) -> Column:
    """Parse a string column as a 32-bit int, truncating toward zero; null if invalid or too big."""
    return F.expr(f"try_cast({_parse_double_sql(name)} AS INT)")


def is_number(name: str) -> Column:
    """Check whether :func:`read_double` returns a value. Intended for mostly non-numeric text."""
    return F.col(quoted(name)).rlike(DECIMAL_PATTERN) & read_double(name).isNotNull()


def read_as(field: StructField, dtype: str) -> Column:
    """Convert a string or already typed source column to 'string', 'int' or 'double'."""
    if isinstance(field.dataType, StringType):
        return {"string": empty_as_null, "int": read_int, "double": read_double}[dtype](
            field.name
        )
    return (
        finite_or_null(field.name)
        if dtype == "double"
        else F.col(quoted(field.name)).try_cast(dtype)
    )


def round_two_decimals(value: Column | str) -> Column:
    """Round ``value`` to two decimals, with ties away from zero.

    Rounds to six decimals first, so that a mean of 2.675 computed as 2.67499999... gives 2.68.
    """
    return F.round(F.round(value, 6), 2)


def format_decimal(value: Column | str, scale: int = 4) -> Column:
    """Format a number as a locale-independent string such as '-0.1230', preserving nulls."""
    return F.round(value, scale).cast(f"decimal(18, {scale})").cast("string")
