"""Standard reports over clean facts.

Totals are kept as exact decimals. Margin is always total profit divided by total revenue, never a
mean of row-level margins. Facts with a null cost contribute revenue but no profit, so total profit
may differ from total revenue minus total cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import calendar_columns, month_start, year_month
from salesloom.functions.ratios import rounded_percent, rounded_ratio
from salesloom.functions.sums import totals

STATE_PRODUCT_KEYS = ("state", "country", "product_category", "sub_category")
DEMOGRAPHIC_SEGMENT_KEYS = (
    "age_band",
    "customer_gender",
    "product_category",
    "sub_category",
)


def margin_pct() -> Column:
    """Return `total_gross_profit` as a rounded percentage of `total_revenue`."""
    return rounded_percent("total_gross_profit", "total_revenue").alias("margin_pct")


def _sum_and_count_aggs(measure: str) -> list[Column]:
    """Return the sum and count for a mean. Both are exactly additive across groups and loads."""
    return [*totals(measure), F.expr(f"count({measure}) AS {measure}_rows")]


def _mean(measure: str) -> Column:
    return rounded_ratio(f"total_{measure}", f"{measure}_rows").alias(f"avg_{measure}")


def _revenue_per_unit() -> Column:
    return rounded_ratio("total_revenue", "total_quantity").alias("revenue_per_unit")


def state_month_sums(clean_df: DataFrame) -> DataFrame:
    """Return the additive sums and counts used by `state_financials`."""
    return clean_df.groupBy(*STATE_PRODUCT_KEYS, month_start()).agg(
        *totals("revenue", "cost", "gross_profit", "quantity"),
        *_sum_and_count_aggs("unit_price"),
        *_sum_and_count_aggs("unit_cost"),
    )


def state_metric_columns() -> list[Column | str]:
    """Return the report metrics to select from the output of `state_month_sums`."""
    return [
        "total_revenue",
        "total_cost",
        "total_gross_profit",
        "total_quantity",
        margin_pct(),
        _mean("unit_price"),
        _mean("unit_cost"),
    ]


def state_financials(clean_df: DataFrame) -> DataFrame:
    """Return monthly totals, margin and mean unit amounts by state and product."""
    return state_month_sums(clean_df).select(
        *STATE_PRODUCT_KEYS, *calendar_columns(), year_month(), *state_metric_columns()
    )


def subcategory_scoreboard(clean_df: DataFrame) -> DataFrame:
    """Rank sub-categories by revenue, overall and within their category. Ties share a rank."""
    products_df = clean_df.groupBy("sub_category", "product_category").agg(
        *totals("revenue", "cost", "gross_profit", "quantity")
    )
    rank_window = Window.orderBy(F.desc("total_revenue"))
    return products_df.select(
        "*",
        margin_pct(),
        _revenue_per_unit(),
        F.rank().over(rank_window).alias("revenue_rank_overall"),
        F.rank()
        .over(rank_window.partitionBy("product_category"))
        .alias("revenue_rank_in_cat"),
    )


def monthly_trend(clean_df: DataFrame) -> DataFrame:
    """Return monthly totals with growth rates and a three-month rolling mean.

    Months without sales are omitted and the windows are row-based, so after a gap the year-over-year
    comparison looks back twelve reported months rather than twelve calendar months.
    """
    monthly_df = clean_df.groupBy(month_start()).agg(
        *totals("revenue", "gross_profit", "quantity")
    )
    month_window = Window.orderBy("month")
    rolling_window = month_window.rowsBetween(-2, 0)
    lagged_df = monthly_df.select(
        "*",
        F.lag("total_revenue", 1).over(month_window).alias("month_ago"),
        F.lag("total_revenue", 12).over(month_window).alias("year_ago"),
        F.sum("total_revenue").over(rolling_window).alias("recent_revenue"),
        F.count("*").over(rolling_window).alias("recent_months"),
    )
    return lagged_df.select(
        year_month(),
        *calendar_columns(),
        F.expr("total_revenue AS monthly_revenue"),
        F.expr("total_gross_profit AS monthly_gross_profit"),
        F.expr("total_quantity AS monthly_quantity"),
        margin_pct(),
        F.expr("month_ago AS prior_month_revenue"),
        rounded_percent("total_revenue - month_ago", "month_ago").alias(
            "mom_growth_pct"
        ),
        rounded_percent("total_revenue - year_ago", "year_ago").alias("yoy_growth_pct"),
        rounded_ratio("recent_revenue", "recent_months").alias("rolling_3mo_avg"),
    )


def demographic_summary(clean_df: DataFrame) -> DataFrame:
    """Return revenue, profit and prices by age band, gender and product.

    Each fact row counts as one transaction.
    """
    segments_df = clean_df.groupBy(*DEMOGRAPHIC_SEGMENT_KEYS).agg(
        F.count("*").alias("transaction_count"),
        *totals("revenue", "gross_profit", "quantity"),
        *_sum_and_count_aggs("unit_price"),
    )
    summary_df = segments_df.select(
        "*", margin_pct(), _mean("unit_price"), _revenue_per_unit()
    )
    return summary_df.drop("total_unit_price", "unit_price_rows")


def country_summary(clean_df: DataFrame) -> DataFrame:
    """Return product metrics by country, with each product's share of its country's revenue."""
    products_df = clean_df.groupBy("country", "product_category", "sub_category").agg(
        F.count("*").alias("transaction_count"),
        *totals("revenue", "gross_profit", "quantity"),
    )
    country_revenue = F.sum("total_revenue").over(Window.partitionBy("country"))
    summary_df = products_df.withColumn("country_revenue", country_revenue).select(
        "*",
        margin_pct(),
        _revenue_per_unit(),
        rounded_ratio("total_revenue", "transaction_count").alias(
            "avg_transaction_value"
        ),
        rounded_percent("total_revenue", "country_revenue").alias(
            "pct_of_country_revenue"
        ),
    )
    return summary_df.drop("country_revenue")


def kpi_summary(clean_df: DataFrame) -> DataFrame:
    """Return the top-level KPIs as a single row. States are counted by name, ignoring country.

    Facts are pre-aggregated because three distinct counts make Spark expand each row four times.
    """
    grouped_df = clean_df.groupBy("country", "state", "sub_category").agg(
        F.count("*").alias("row_count"),
        *totals("revenue", "gross_profit", "quantity"),
        *_sum_and_count_aggs("unit_price"),
    )
    margin = rounded_percent("sum(total_gross_profit)", "sum(total_revenue)")
    return grouped_df.agg(
        F.zeroifnull(F.sum("row_count")).alias("total_rows"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_gross_profit").alias("total_gross_profit"),
        margin.alias("overall_margin_pct"),
        F.round(F.sum("total_quantity")).alias("total_units"),
        rounded_ratio("sum(total_unit_price)", "sum(unit_price_rows)").alias(
            "avg_unit_price"
        ),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("state").alias("states"),
        F.count_distinct("sub_category").alias("sub_categories"),
    )
