"""Revenue analysis of clean sales by market: drill-downs, growth, concentration and penetration."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import calendar_columns, month_start, year_month
from salesloom.functions.ratios import percent, ratio
from salesloom.functions.sums import sums, totals
from salesloom.operators.running_totals import sqrt_bucket, filter_by_running_total
from salesloom.schema import MARKET_COLUMNS
from salesloom.sources.storage import materialize

# The month of the upward level shift in sales.
SHIFT_MONTH = date(2015, 8, 1)

_SHIFT_DIMENSIONS = (
    "country",
    "state",
    "product_category",
    "sub_category",
    "customer_gender",
)
_CUSTOMER_SEGMENT_KEYS = (
    "sheet_id",
    "customer_gender",
    "customer_age",
    "product_category",
    "sub_category",
)


def calendar_drilldown(clean_df: DataFrame) -> DataFrame:
    """Return totals for every combination of calendar and geographic hierarchy levels.

    The twelve grouping sets are rolled up from the finest grain, which avoids expanding each fact
    row twelve times.
    """
    period_columns = ("sale_year", "sale_quarter", "sale_month")
    monthly_df = clean_df.groupBy(*MARKET_COLUMNS, month_start()).agg(
        F.count("*").alias("row_count"), *totals("revenue", "gross_profit")
    )
    grouping_sets = [
        [*period_columns[:time_depth], *MARKET_COLUMNS[:geo_depth]]
        for time_depth in range(4)
        for geo_depth in range(3)
    ]
    time_level = F.expr("""CASE WHEN grouping(sale_month) = 0 THEN 'month'
                WHEN grouping(sale_quarter) = 0 THEN 'quarter'
                WHEN grouping(sale_year) = 0 THEN 'year'
                ELSE 'all' END AS time_level""")
    geo_level = F.expr("""CASE WHEN grouping(state) = 0 THEN 'state'
                WHEN grouping(country) = 0 THEN 'country'
                ELSE 'all' END AS geo_level""")
    metric_columns = ("row_count", "total_revenue", "total_gross_profit")
    return (
        monthly_df.select("*", *calendar_columns())
        .groupingSets(grouping_sets, *period_columns, *MARKET_COLUMNS)
        .agg(
            time_level, geo_level, *(F.sum(name).alias(name) for name in metric_columns)
        )
        .select(
            "time_level", "geo_level", *period_columns, *MARKET_COLUMNS, *metric_columns
        )
        .withColumn("margin_pct", percent("total_gross_profit", "total_revenue"))
    )


def state_monthly_growth(clean_df: DataFrame) -> DataFrame:
    """Return monthly growth rates and rolling means for each market and sub-category.

    Missing months between the first and last month of a series are filled with zero revenue.
    """
    keys = (*MARKET_COLUMNS, "sub_category")
    window = Window.partitionBy(*keys).orderBy("month")
    monthly_df = clean_df.groupBy(*keys, month_start()).agg(*sums("revenue"))
    exploded_df = monthly_df.withColumn(
        "next_month", F.lead("month").over(window)
    ).selectExpr(
        "*",
        "explode(sequence(0, coalesce(int(months_between(next_month, month)), 1) - 1)) AS step",
    )
    gap_filled_df = exploded_df.selectExpr(
        *keys,
        "add_months(month, step) AS month",
        "if(step = 0, revenue, 0) AS monthly_revenue",
    )
    lagged_df = gap_filled_df.select(
        "*",
        F.lag("monthly_revenue", 1).over(window).alias("month_ago"),
        F.lag("monthly_revenue", 12).over(window).alias("year_ago"),
        F.expr("avg(double(monthly_revenue))")
        .over(window.rowsBetween(-2, 0))
        .alias("rolling"),
    )
    return lagged_df.select(
        *keys,
        year_month(),
        "monthly_revenue",
        percent("monthly_revenue - month_ago", "month_ago").alias("mom_growth_pct"),
        percent("monthly_revenue - year_ago", "year_ago").alias("yoy_growth_pct"),
        F.col("rolling").alias("rolling_3mo_avg"),
    )


def top_sub_categories_per_state(clean_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` sub-categories by revenue per market and quarter. Ties may add rows."""
    quarter = F.trunc("week_start_date", "quarter").alias("quarter")
    sales_df = clean_df.groupBy(*MARKET_COLUMNS, quarter, "sub_category").agg(
        *totals("revenue")
    )
    quarter_window = Window.partitionBy(*MARKET_COLUMNS, "quarter")
    ranked_df = sales_df.select(
        "*",
        F.rank()
        .over(quarter_window.orderBy(F.desc("total_revenue")))
        .alias("revenue_rank"),
        F.sum("total_revenue").over(quarter_window).alias("market_revenue"),
    )
    return ranked_df.filter(F.col("revenue_rank") <= top_n).select(
        *MARKET_COLUMNS,
        F.year("quarter").alias("sale_year"),
        F.quarter("quarter").alias("sale_quarter"),
        "sub_category",
        "total_revenue",
        "revenue_rank",
        percent("total_revenue", "market_revenue").alias("share_pct"),
    )


def state_concentration(clean_df: DataFrame) -> DataFrame:
    """Return each state's share of country revenue, cumulative share and the Herfindahl index."""
    country_window = Window.partitionBy("country")
    rank_window = country_window.orderBy(F.desc("total_revenue"), "state")
    states_df = clean_df.groupBy(*MARKET_COLUMNS).agg(*totals("revenue"))
    ranked_df = states_df.select(
        "*",
        F.sum("total_revenue").over(country_window).alias("country_revenue"),
        F.sum("total_revenue").over(rank_window).alias("running_revenue"),
        F.row_number().over(rank_window).alias("state_position"),
    )
    return ranked_df.withColumn(
        "share_pct", percent("total_revenue", "country_revenue")
    ).select(
        *MARKET_COLUMNS,
        "total_revenue",
        "share_pct",
        "state_position",
        percent("running_revenue", "country_revenue").alias("cumulative_share_pct"),
        F.sum(F.pow("share_pct", 2)).over(country_window).alias("country_hhi"),
    )


def segment_concentration(clean_df: DataFrame, share_pct: int = 80) -> DataFrame:
    """Count the fewest customer segments needed to reach `share_pct` of each market's revenue.

    A large market's segment count scales with the number of dealers, so segments are never all
    sorted in one task. Only the top revenue bucket and the one where the running total crosses the
    target are sorted.
    """
    segments_df = clean_df.groupBy(*MARKET_COLUMNS, *_CUSTOMER_SEGMENT_KEYS).agg(
        *sums("revenue")
    )
    revenues_df = materialize(
        segments_df.select(*MARKET_COLUMNS, "revenue"), "segment-revenues"
    )
    # Shortfall against the target after all larger segments, scaled by 100 to stay exact. Keep the
    # largest segment and the group of tied segments that crosses the target.
    shortfall = f"({share_pct} * revenue_total - 100 * revenue_before)"
    crosses_target = f"{shortfall} > 0 AND {shortfall} <= 100 * revenue"
    boundary_df = filter_by_running_total(
        revenues_df.selectExpr("*", "-revenue AS negated", "1 AS segments"),
        MARKET_COLUMNS,
        order=["negated"],
        band=sqrt_bucket("negated"),
        weights=("segments", "revenue"),
        wanted=f"segments_before = 0 OR ({crosses_target})",
    ).withColumn("each", F.expr("-negated"))
    min_segments = f"segments_before + {shortfall} div (100 * each) + int({shortfall} % (100 * each) > 0)"
    return boundary_df.groupBy(*MARKET_COLUMNS).agg(
        F.max("segments_total").alias("segments"),
        F.max("revenue_total").alias("total_revenue"),
        F.expr(
            f"max(if({crosses_target}, {min_segments}, NULL)) AS segments_for_{share_pct}_pct"
        ),
        percent("max(each)", "max(revenue_total)").alias("top_segment_pct"),
    )


def revenue_per_capita(clean_df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Return each state's revenue per capita and its headroom against the country average.

    States that appear in only one input are kept. States without a positive population get null
    per-capita metrics and are excluded from the country average.
    """
    sales_df = clean_df.groupBy(*MARKET_COLUMNS).agg(*sums("revenue"))
    states_df = (
        sales_df.unionByName(
            population_df.select(*MARKET_COLUMNS, "population"),
            allowMissingColumns=True,
        )
        .groupBy(*MARKET_COLUMNS)
        .agg(
            F.max("population").alias("population"),
            F.zeroifnull(F.sum("revenue")).alias("total_revenue"),
        )
    )
    has_population = F.col("population") > 0
    over_country = "OVER (PARTITION BY country, population > 0)"
    country_per_capita = ratio(
        f"sum(total_revenue) {over_country}", f"sum(population) {over_country}"
    )
    return states_df.select(
        "*",
        F.when(has_population, ratio("total_revenue", "population")).alias(
            "revenue_per_head"
        ),
        F.when(has_population, country_per_capita).alias("country_per_head"),
    ).withColumn(
        "revenue_headroom", F.expr("population * country_per_head - total_revenue")
    )


def level_shift_drivers(
    clean_df: DataFrame, shift_month: date = SHIFT_MONTH
) -> DataFrame:
    """Attribute the level shift in mean monthly revenue to the labels of five dimensions.

    Means cover all months of each period, including those in which the label had no sales. The
    result is empty unless there is data on both sides of the shift.
    """
    cube_df = materialize(
        clean_df.groupBy(*_SHIFT_DIMENSIONS, month_start()).agg(*sums("revenue")),
        "shift-cube",
    ).withColumn("earlier", F.col("month") < F.lit(shift_month))
    period_aggs = [
        F.expr("sum(if(earlier, revenue, 0)) AS before"),
        F.expr("sum(if(earlier, 0, revenue)) AS after"),
    ]
    monthly_df = cube_df.groupBy("month", "earlier").agg(*sums("revenue"))
    overall_df = monthly_df.agg(
        F.expr("count_if(earlier) AS months_before"),
        F.expr("count_if(NOT earlier) AS months_after"),
        *period_aggs,
    )
    labels_df = (
        cube_df.unpivot(
            ["earlier", "revenue"], list(_SHIFT_DIMENSIONS), "dimension", "label"
        )
        .groupBy("dimension", "label")
        .agg(*period_aggs)
        .withColumn("whole", overall_df.select(F.struct("*")).scalar())
        .filter("whole.months_before > 0 AND whole.months_after > 0")
    )
    # Keep shifts as numerators over the means' common denominator, so a zero shift is exactly zero.
    label_shift = "after * whole.months_before - before * whole.months_after"
    overall_shift = (
        "whole.after * whole.months_before - whole.before * whole.months_after"
    )
    return labels_df.select(
        "dimension",
        "label",
        ratio("before", "whole.months_before").alias("mean_before"),
        ratio("after", "whole.months_after").alias("mean_after"),
        ratio(label_shift, "whole.months_before * whole.months_after").alias("shift"),
        percent(label_shift, overall_shift).alias("shift_share_pct"),
        F.expr("before = 0 AS is_new"),
    )
