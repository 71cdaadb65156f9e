"""Parse numbers and missing values from manually entered text.

Spark's casts are too permissive for financial data ('1d' and 'NaN' are valid doubles), so every
cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.schema import MISSING_TOKENS

_DIGITS = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *+[+-]?{_DIGITS} *+\z"
_NUMBER = rf"\A *+[+-]?(?:{_DIGITS}(?:[eE][+-]?[0-9]++)?|(?i:infinity|inf)) *+\z"


def is_numeric(text: Column) -> Column:
    """Check for an ASCII decimal, scientific notation or infinity, optionally signed or padded."""
    return (text != "") & text.rlike(_NUMBER)


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero; null if invalid, infinite or out of range.

    Scientific notation is cast to double first, so '1e-999999999' is never expanded into digits.
    """
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(decimal_type)).when(
        is_numeric(text), text.try_cast("double").try_cast(decimal_type)
    )


def to_whole_number(text: Column) -> Column:
    """Parse an integer ('25.0' becomes 25); null if fractional, invalid or out of range."""
    number = to_decimal(text, "decimal(38,28)")
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.cast("int")).when(
        number == F.floor(number), number.try_cast("int")
    )


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value tokens such as 'N/A' with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)
