"""The eleven derived columns, computed once per fact and reused by all downstream stages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions import labels
from salesloom.functions.dates import calendar_columns, year_month
from salesloom.functions.ratios import rounded_percent


def with_derived_columns(
    facts_df: DataFrame,
    age_bands: Mapping[str, int] = labels.AGE_BANDS,
    cities: Sequence[str] = labels.CITIES_FILED_AS_STATES,
) -> DataFrame:
    """Add calendar attributes, profit and margin, the age band and the two geography flags.

    `week_num` is the ISO week, but `sale_year` is the calendar year: 2016-01-03 is week 53 of 2016.
    A null cost gives a null profit; it is never treated as zero. The flags do not filter rows, so
    rows excluded from the clean table can be audited first.
    """
    profit_sql = f"try_cast(revenue - cost AS {_profit_type(facts_df)})"
    return facts_df.select(
        "*",
        *calendar_columns("week_start_date"),
        year_month("week_start_date"),
        F.weekofyear("week_start_date").alias("week_num"),
        F.expr(profit_sql).alias("gross_profit"),
        rounded_percent(profit_sql, "revenue", half_even=True).alias("margin_pct"),
        labels.age_band(bands=age_bands).alias("age_band"),
        labels.geo_flag(cities=cities).alias("geo_flag"),
        labels.state_flag().alias("state_flag"),
    )


def _profit_type(facts_df: DataFrame) -> str:
    """Return revenue's decimal type widened by one digit, capped at 18 so it fits in a long."""
    revenue_type = facts_df.schema["revenue"].dataType
    return f"decimal({min(revenue_type.precision + 1, 18)},{revenue_type.scale})"
