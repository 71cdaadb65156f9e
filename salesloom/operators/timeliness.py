"""Monthly completeness and timeliness checks: missing weeks and late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import month_start, utc_date, weeks_in_month, year_month
from salesloom.functions.ratios import percent, ratio
from salesloom.functions.sums import exact_sum

# Month-end close is at 00:00 UTC on this day of the following month.
CLOSING_DAY = 15


def month_completeness(clean: DataFrame, week_starts_on: str = "Sunday") -> DataFrame:
    """Flag months with missing weeks per country, and extrapolate their revenue to a full month."""
    monthly = clean.groupBy("country", month_start()).agg(
        F.count_distinct("week_start_date").cast("int").alias("weeks_reported"),
        exact_sum("revenue").alias("monthly_revenue"),
    )
    run_rate = ratio(
        "monthly_revenue * greatest(weeks_expected, weeks_reported)", "weeks_reported"
    )
    return monthly.withColumn(
        "weeks_expected", weeks_in_month("month", week_starts_on)
    ).select(
        "country",
        year_month(),
        "weeks_reported",
        "weeks_expected",
        F.expr("weeks_reported < weeks_expected AS is_partial"),
        "monthly_revenue",
        run_rate.alias("run_rate_revenue"),
    )


def late_arrival_report(clean: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Compare revenue at month-end close with final revenue, by country and month."""
    with_dates = clean.select(
        "*", month_start(), utc_date("loaded_at").alias("load_date")
    )
    is_late = F.expr(f"load_date >= date_add(last_day(week_start_date), {closing_day})")
    monthly = (
        with_dates.withColumn("late", is_late)
        .groupBy("country", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("late").alias("late_rows"),
            exact_sum("if(late, 0, revenue)").alias("revenue_at_close"),
            exact_sum("revenue").alias("final_revenue"),
            F.max(F.datediff("load_date", "week_start_date")).alias("max_lag_days"),
        )
    )
    return monthly.select(
        "country",
        year_month(),
        "row_count",
        "late_rows",
        "revenue_at_close",
        "final_revenue",
        percent("final_revenue - revenue_at_close", "final_revenue").alias(
            "late_revenue_pct"
        ),
        "max_lag_days",
    )
