"""Monthly revenue time series, the input to every trend model.

A series has key columns, `month`, `year_month`, exact `monthly_revenue`, and a one-based
`month_index`. Its length is bounded by the number of months, regardless of the fact row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import month_start, year_month
from salesloom.functions.sums import exact_sum

SERIES_LEVEL_KEYS = ("series_level", "country")


def with_month_index(monthly_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a chronological `month_index` to each series, with no gaps for missing months."""
    month_window = Window.partitionBy(*keys).orderBy("year_month")
    return monthly_df.withColumn("month_index", F.row_number().over(month_window))


def build_observed_series(clean_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build one series per key, covering only the months in which that key had sales."""
    return with_month_index(
        _aggregate_monthly_revenue(clean_df, keys).select("*", year_month()), keys
    )


def build_overall_and_country_series(clean_df: DataFrame) -> DataFrame:
    """Build one series for all sales and one per country, keyed by `SERIES_LEVEL_KEYS`."""
    series_level = F.expr("if(grouping(country) = 1, 'all', 'country') AS series_level")
    monthly_df = (
        _aggregate_monthly_revenue(clean_df, ["country"])
        .groupingSets([["country", "month"], ["month"]], "country", "month")
        .agg(series_level, F.sum("monthly_revenue").alias("monthly_revenue"))
    )
    return with_month_index(monthly_df.select("*", year_month()), SERIES_LEVEL_KEYS)


def build_zero_filled_series(
    clean_df: DataFrame, keys: Sequence[str], *, skip_latest: bool = False
) -> DataFrame:
    """Build one series per key over all months with any sales, filling missing revenue with 0.

    `skip_latest` drops the latest month, which is usually incomplete in an extract, and any keys
    with sales only in that month. Each row also has the series length, `n_months`.
    """
    revenue_by_key_df = (
        _aggregate_monthly_revenue(clean_df, keys)
        .groupBy(*keys)
        .agg(
            F.expr(
                "map_from_entries(collect_list((month, monthly_revenue))) AS by_month"
            )
        )
    )
    # Derive the calendar from the same aggregate so Spark can reuse its shuffle.
    calendar_df = revenue_by_key_df.selectExpr(
        "explode(map_keys(by_month)) AS month"
    ).selectExpr(
        f"slice(sort_array(collect_set(month)), 1, "
        f"greatest(size(collect_set(month)) - {int(skip_latest)}, 0))"
    )
    return (
        revenue_by_key_df.withColumn("calendar", calendar_df.scalar())
        .filter("arrays_overlap(map_keys(by_month), calendar)")
        .select("*", F.posexplode_outer("calendar").alias("position", "month"))
        .select(
            *keys,
            "month",
            year_month(),
            F.expr("zeroifnull(by_month[month]) AS monthly_revenue"),
            F.expr("position + 1 AS month_index"),
            F.expr("size(calendar) AS n_months"),
        )
    )


def _aggregate_monthly_revenue(clean_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return clean_df.groupBy(*keys, month_start()).agg(
        exact_sum("revenue").alias("monthly_revenue")
    )
