"""DataFrame helpers shared across operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesloom.errors import MissingColumnsError


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing all of them."""
    existing_columns = set(df.columns)
    missing_columns = [
        column for column in required_columns if column not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(missing_columns)


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column whose expression is evaluated exactly once per row.

    The optimiser inlines a projected expression into every downstream filter that references it,
    which repeats expensive work. It cannot inline across a generator, so the value is exploded
    from a single-element array.
    """
    return df.select("*", F.explode(F.array(expression)).alias(name))


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all ranking, comparison and rounding."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.expr(f"double({name})") for name in decimal_columns})
