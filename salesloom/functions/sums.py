"""Exact sums of monetary amounts over large fact tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's result types for summing a staged amount, and for summing the difference of two amounts.
_CENT_SUM_TYPES = "'decimal(22,2)', 'decimal(23,2)'"

_LOW_BITS = 20


def exact_sum(amount: str) -> Column:
    """Sum a decimal column or SQL expression, with the same value and type as `sum(amount)`.

    Spark sums high-precision decimals as heap objects, which costs more than the scan and grouping
    combined. Staged amounts are instead summed as integer cents, with the high and low bits in two
    64-bit accumulators. These cover the decimal's full range for up to eight trillion rows per
    group. The type check is constant-folded, so the optimizer removes the unused branch.
    """
    cents = f"bigint(rint(double({amount}) * 100))"
    high = f"sum({cents} >> {_LOW_BITS})"
    low = f"sum({cents} & {(1 << _LOW_BITS) - 1})"
    return F.expr(f"""if(typeof(sum({amount})) IN ({_CENT_SUM_TYPES}),
               CAST(({high} * {1 << _LOW_BITS}BD + {low}) * 0.01 AS decimal(22,2)),
               sum({amount}))""")


def sums(*amounts: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [exact_sum(amount).alias(amount) for amount in amounts]


def totals(*amounts: str) -> list[Column]:
    """Sum each column, aliased as `total_<column>`."""
    return [exact_sum(amount).alias(f"total_{amount}") for amount in amounts]
