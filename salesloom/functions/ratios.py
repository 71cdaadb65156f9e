"""Ratio expressions with exact rounding that return null on division by zero.

Arguments are column names or SQL expressions of decimal or integer type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def percent(part: str, total: str) -> Column:
    """Return `part` as an unrounded percentage of `total`.

    Both are scaled to integer cents, which doubles represent exactly. Equal fractions therefore
    produce identical doubles, so percentages can safely be compared and checked for ties.
    """
    return ratio(f"({part}) * 10000", f"({total}) * 100")


def rounded_ratio(
    numerator: str, denominator: str, *, half_even: bool = False
) -> Column:
    """Divide and round to two decimal places. Ties round away from zero, or to even if `half_even`.

    Floating-point division is inexact at ties, and Spark reduces a quotient of high-precision
    decimals to six places before it can be rounded. Near a rounding midpoint, an exact
    multiplication therefore determines the rounding direction.
    """
    num, denom = f"({numerator})", f"({denominator})"
    hundredths = f"(try_divide(double({num}), double({denom})) * 100)"
    floored = f"floor({hundredths})"
    midpoint_cmp = (
        f"signum({num} * 200BD - ({floored} * 2BD + 1) * {denom}) * signum({denom})"
    )
    tie_rounds_up = f"{floored} % 2 != 0" if half_even else f"{floored} >= 0"
    # Adding zero normalizes -0.0 to 0.0.
    return F.expr(
        f"""if(abs({hundredths} - rint({hundredths})) < 0.49, rint({hundredths}) + 0,
               {floored} + int({midpoint_cmp} > if({tie_rounds_up}, -1, 0))) / 100"""
    )


def rounded_percent(part: str, total: str, *, half_even: bool = False) -> Column:
    """Return `part` as a percentage of `total`, rounded like `rounded_ratio`."""
    return rounded_ratio(f"({part}) * 100", total, half_even=half_even)
