"""Purchasing analysis by customer cohort, defined by age band and gender."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import month_start, year_month
from salesloom.functions.ratios import percent
from salesloom.functions.sums import exact_sum, sums, totals
from salesloom.operators.joins import join_null_safe
from salesloom.schema import MARKET_COLUMNS
from salesloom.sources.storage import materialize

_COHORT_KEYS = ("age_band", "customer_gender")


def cohort_gender_share(clean_df: DataFrame) -> DataFrame:
    """Rank age bands by revenue and compute each gender's revenue share within the band."""
    band_window = Window.partitionBy("age_band")
    cohorts_df = clean_df.groupBy(*_COHORT_KEYS).agg(*totals("revenue", "gross_profit"))
    with_band_totals_df = cohorts_df.select(
        "*",
        F.sum("total_revenue").over(band_window).alias("cohort_revenue"),
        (F.row_number().over(band_window.orderBy("customer_gender")) == 1).alias(
            "opens_band"
        ),
    )
    # Each band has one row per gender, so count only its first row when ranking bands.
    higher_band_count_sql = """count_if(opens_band) OVER () - count_if(opens_band) OVER (
                         ORDER BY cohort_revenue RANGE UNBOUNDED PRECEDING)"""
    return with_band_totals_df.select(
        *_COHORT_KEYS,
        "total_revenue",
        percent("total_gross_profit", "total_revenue").alias("margin_pct"),
        "cohort_revenue",
        percent("total_revenue", "cohort_revenue").alias("gender_share_pct"),
        F.expr(f"int(1 + {higher_band_count_sql}) AS cohort_rank"),
    )


def cross_sell_targets(clean_df: DataFrame) -> DataFrame:
    """Flag products with an above-average margin and a below-average share of a cohort's spend."""
    return _compute_cohort_product_shares(clean_df).selectExpr(
        *_COHORT_KEYS,
        "sub_category",
        "total_revenue",
        "own_share / overall_share AS affinity",
        "product_margin_pct",
        "is_target",
    )


def cross_sell_uplift(clean_df: DataFrame) -> DataFrame:
    """Estimate the uplift of each cross-sell target and rank the targets by incremental profit.

    Revenue uplift is the extra amount the cohort would spend on the product if the product's share
    of its current spend matched the overall share. Profit uplift applies the product's margin.
    """
    uplift_df = (
        _compute_cohort_product_shares(clean_df)
        .filter("is_target")
        .withColumn(
            "extra_revenue",
            F.expr("cohort_revenue * (overall_share - own_share) / 100"),
        )
        .withColumn("extra_profit", F.expr("extra_revenue * product_margin_pct / 100"))
    )
    rank = F.rank().over(Window.orderBy(F.desc("extra_profit")))
    return uplift_df.select(
        *_COHORT_KEYS,
        "sub_category",
        "extra_revenue",
        "extra_profit",
        rank.alias("profit_rank"),
    )


def _compute_cohort_product_shares(clean_df: DataFrame) -> DataFrame:
    """Compute each product's share of cohort revenue, along with its overall share and margin.

    Every cohort is paired with the full catalogue, because a product it never bought is the
    strongest target. The catalogue is attached as a single array through a scalar subquery, and
    its size is bounded by the allow-list.
    """
    sales_df = materialize(
        clean_df.groupBy(*_COHORT_KEYS, "sub_category").agg(
            *sums("revenue"), F.zeroifnull(exact_sum("gross_profit")).alias("profit")
        ),
        "cohort-sales",
    )
    products_df = sales_df.groupBy("sub_category").agg(*sums("revenue", "profit"))
    catalogue_df = products_df.select(
        "sub_category",
        percent("revenue", "sum(revenue) OVER ()").alias("overall_share"),
        percent("profit", "revenue").alias("product_margin_pct"),
        percent("sum(profit) OVER ()", "sum(revenue) OVER ()").alias(
            "overall_margin_pct"
        ),
    ).select(F.collect_list(F.struct("*")))
    cohorts_df = sales_df.groupBy(*_COHORT_KEYS).agg(
        F.sum("revenue").alias("cohort_revenue"),
        F.expr("map_from_entries(collect_list((sub_category, revenue))) AS bought"),
    )
    is_target = F.expr(
        "own_share < overall_share AND product_margin_pct > overall_margin_pct"
    )
    return (
        cohorts_df.withColumn("catalogue", catalogue_df.scalar())
        .select("*", F.inline_outer("catalogue"))
        .withColumn("total_revenue", F.expr("zeroifnull(bought[sub_category])"))
        .withColumn("own_share", percent("total_revenue", "cohort_revenue"))
        .withColumn("is_target", is_target)
    )


def cohort_lifetime_value(clean_df: DataFrame) -> DataFrame:
    """Compute lifetime value by age band, gender and first purchase month (`start_month`).

    A buyer is identified by sheet, market, gender and age. Each cohort has one row per month up to
    the latest month in the data, with that month's `active_buyers` and the cumulative revenue and
    profit divided by the cohort size (`buyers`). Facts with a null cost contribute no profit.
    """
    buyer_keys = ["sheet_id", *_COHORT_KEYS, "customer_age", *MARKET_COLUMNS]
    cohort_keys = [*_COHORT_KEYS, "start"]
    monthly_df = (
        clean_df.groupBy(*buyer_keys, month_start())
        .agg(*sums("revenue", "gross_profit"))
        .withColumn("start", F.min("month").over(Window.partitionBy(*buyer_keys)))
        .groupBy(*cohort_keys, "month")
        .agg(F.count("*").alias("active_buyers"), *sums("revenue", "gross_profit"))
    )
    monthly_df = materialize(monthly_df, "cohort-months")
    month_spine_df = (
        monthly_df.filter("month = start")
        .withColumn("latest", monthly_df.select(F.max("month")).scalar())
        .selectExpr(
            *cohort_keys,
            "active_buyers AS buyers",
            "posexplode(sequence(start, latest, INTERVAL 1 MONTH)) AS (months_since, month)",
        )
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("months_since")

    def cumulative_per_buyer(amount_col: str) -> Column:
        return F.zeroifnull(F.sum(amount_col).over(cumulative_window)).cast(
            "double"
        ) / F.col("buyers")

    return join_null_safe(
        month_spine_df, monthly_df, [*cohort_keys, "month"], "left"
    ).select(
        *_COHORT_KEYS,
        year_month("start").alias("start_month"),
        "months_since",
        "buyers",
        F.zeroifnull("active_buyers").alias("active_buyers"),
        cumulative_per_buyer("revenue").alias("revenue_per_buyer"),
        cumulative_per_buyer("gross_profit").alias("profit_per_buyer"),
    )
