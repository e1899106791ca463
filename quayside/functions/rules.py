"""Field rules of a validation step.

A rule maps a field (a Column and its Spark type) to a Boolean Column that is true
when the row is invalid. Built-in rules are written so that they are never NULL:
a NULL predicate would drop a row from both the accepted and the rejected output.

Rule names are case-sensitive, as in dataflow documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Rule = Callable[[Column, T.DataType], Column]

# Lowest and highest accepted driver age (both pass).
MIN_AGE = 18
MAX_AGE = 100

# A decimal literal with optional sign, fraction and surrounding whitespace or control
# characters; group 1 is the signed integer part. This is how a lenient string-to-int
# cast reads ages such as ' 17 ', '+17', '017' and '17.9'.
_LENIENT_INT = r"^[\x00-\x20]*([+-]?[0-9]+)(?:\.[0-9]+)?[\x00-\x20]*$"

_NESTED = (T.ArrayType, T.MapType, T.StructType)


def lenient_int(text: Column) -> Column:
    """Integer part of a decimal literal held as text, or NULL.

    '17', ' 17 ', '+17', '017' and '17.9' give 17; '100.5' gives 100; 'abc', '',
    '1e3' and values outside the 32-bit range give NULL. The result never raises,
    whatever the session's ANSI setting.
    """
    digits = F.regexp_extract(text, _LENIENT_INT, 1)
    return digits.try_cast("int")


# Variant type names of JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def variant_is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def variant_text(v: Column) -> Column:
    """A JSON value as text: a string's content, other values as their JSON text."""
    return F.try_variant_get(v, "$", "string")


def age_value(c: Column, dtype: T.DataType) -> Column:
    """The number an age field is compared as: numeric columns as they are, text
    through :func:`lenient_int`, and a JSON value as a number when it is one, through
    :func:`lenient_int` when it is a string, else as no age."""
    if isinstance(dtype, T.StringType):
        return lenient_int(c)
    if isinstance(dtype, T.VariantType):
        is_string = F.schema_of_variant(c) == F.lit("STRING")
        return F.when(variant_is_number(c), F.try_variant_get(c, "$", "double")).when(
            is_string, lenient_int(variant_text(c)).cast("double"))
    if isinstance(dtype, T.NumericType) or isinstance(dtype, T.NullType):
        return c
    raise ValueError(f"validAge needs a numeric or string field, not {dtype.simpleString()}")


def not_null(c: Column, dtype: T.DataType) -> Column:
    """Fails NULL. The empty string passes."""
    return c.isNull()


def not_empty(c: Column, dtype: T.DataType) -> Column:
    """Fails NULL, '' and values made only of U+0020 spaces.

    Tab, no-break space and other whitespace pass. Numbers and booleans are read as
    their text and pass; nested values cannot be checked.
    """
    if isinstance(dtype, _NESTED):
        raise ValueError(f"notEmpty cannot check a {dtype.simpleString()} field")
    if isinstance(dtype, T.StringType):
        text = c
    elif isinstance(dtype, T.VariantType):
        text = variant_text(c)
    else:
        text = c.cast("string")
    return c.isNull() | (F.trim(text) == F.lit(""))


def valid_age(c: Column, dtype: T.DataType) -> Column:
    """Fails a present age below 18 or above 100; 18, 100 and NULL pass.

    NaN fails, since Spark orders NaN above every number.
    """
    n = age_value(c, dtype)
    return n.isNotNull() & ((n < F.lit(MIN_AGE)) | (n > F.lit(MAX_AGE)))


# The rules a dataflow document may name.
RULES: dict[str, Rule] = {
    "notNull": not_null,
    "notEmpty": not_empty,
    "validAge": valid_age,
}
