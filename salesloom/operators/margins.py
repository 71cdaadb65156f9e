"""Profitability analysis of clean sales: margins, prices and costs by market and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.ratios import percent, ratio
from salesloom.functions.sums import exact_sum, sums, totals
from salesloom.operators.joins import join_lookup, join_null_safe
from salesloom.operators.running_totals import exact_percentiles
from salesloom.schema import BUSINESS_KEY, MARKET_COLUMNS

_COUNTRY_PRODUCT_KEYS = ("country", "sub_category")
_HAS_UNIT_AMOUNTS = "cost IS NOT NULL AND quantity > 0"


def margin_matrix(clean_df: DataFrame) -> DataFrame:
    """Return the margin by country and category, with the gap to the category's best country."""
    margins_df = (
        clean_df.groupBy("country", "product_category")
        .agg(*totals("revenue", "gross_profit"))
        .withColumn("margin_pct", percent("total_gross_profit", "total_revenue"))
    )
    sort_key = "struct(-margin_pct AS negated_margin, country)"
    best_in_category = F.expr(
        f"""min(if(country IS NULL OR margin_pct IS NULL, NULL, {sort_key}))
            OVER (PARTITION BY product_category)"""
    )
    return margins_df.withColumn("best", best_in_category).selectExpr(
        *margins_df.columns,
        "coalesce(total_gross_profit < 0, false) AS is_loss",
        "best.country AS best_country",
        "-best.negated_margin - margin_pct AS gap_points",
    )


def loss_making_pricing_audit(clean_df: DataFrame) -> DataFrame:
    """Find products sold below cost in a market, with the price rise needed to break even."""
    products_df = (
        clean_df.filter("cost IS NOT NULL")
        .groupBy(*MARKET_COLUMNS, "sub_category")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(cost > revenue) AS below_cost_rows"),
            *totals("revenue", "cost"),
        )
        .withColumn("gross_loss", F.expr("total_cost - total_revenue"))
    )
    loss_window = Window.partitionBy("country").orderBy(F.desc("gross_loss"))
    return products_df.filter("gross_loss > 0").select(
        "*",
        percent("gross_loss", "total_revenue").alias("break_even_rise_pct"),
        F.rank().over(loss_window).alias("loss_rank"),
    )


def revenue_margin_quadrants(clean_df: DataFrame) -> DataFrame:
    """Classify each sub-category as high or low against the median revenue and median margin."""
    totals_df = clean_df.groupBy("sub_category").agg(*sums("revenue", "gross_profit"))
    products_df = totals_df.select(
        "sub_category",
        F.col("revenue").cast("double").alias("total_revenue"),
        percent("gross_profit", "revenue").alias("margin_pct"),
    )
    return products_df.selectExpr(
        "*",
        "median(total_revenue) OVER () AS median_revenue",
        "median(margin_pct) OVER () AS median_margin_pct",
    ).selectExpr(
        "*",
        "if(total_revenue >= median_revenue, 'high', 'low') AS revenue_side",
        """CASE WHEN margin_pct >= median_margin_pct THEN 'high'
                WHEN margin_pct < median_margin_pct THEN 'low' END AS margin_side""",
    )


def margin_gap_decomposition(clean_df: DataFrame) -> DataFrame:
    """Decompose each country's margin gap to the portfolio into mix, price and cost effects.

    The country's units are valued at global prices and costs, then at local prices, and finally at
    local prices and costs. The margin change at each step is one component of the gap.
    """
    amounts_df = _aggregate_unit_amounts(clean_df).withColumn(
        "portfolio_margin_pct",
        percent("sum(revenue - cost) OVER ()", "sum(revenue) OVER ()"),
    )
    standard_cost = "sum(units * global_cost)"
    margins_df = amounts_df.groupBy("country", "portfolio_margin_pct").agg(
        percent("sum(revenue - cost)", "sum(revenue)").alias("country_margin_pct"),
        F.expr(
            f"100 * (1 - {standard_cost} / sum(units * global_price)) AS at_global_prices"
        ),
        F.expr(f"100 * (1 - {standard_cost} / sum(revenue)) AS at_local_prices"),
    )
    return margins_df.selectExpr(
        "country",
        "portfolio_margin_pct",
        "country_margin_pct",
        "at_global_prices - portfolio_margin_pct AS mix_points",
        "at_local_prices - at_global_prices AS price_points",
        "country_margin_pct - at_local_prices AS cost_points",
    )


def unit_economics(clean_df: DataFrame) -> DataFrame:
    """Return per-unit revenue, cost and profit by country and product, indexed to global values."""
    prices_df = exact_percentiles(
        clean_df.filter(_HAS_UNIT_AMOUNTS), _COUNTRY_PRODUCT_KEYS, "unit_price", [50]
    )
    return join_null_safe(
        _aggregate_unit_amounts(clean_df), prices_df, _COUNTRY_PRODUCT_KEYS, "left"
    ).select(
        *_COUNTRY_PRODUCT_KEYS,
        "units",
        ratio("revenue", "units").alias("revenue_per_unit"),
        ratio("cost", "units").alias("cost_per_unit"),
        ratio("revenue - cost", "units").alias("profit_per_unit"),
        ratio("revenue", "units * global_price").alias("price_index"),
        ratio("cost", "units * global_cost").alias("cost_index"),
        ratio("p50 + p50_upper", "2").alias("median_unit_price"),
    )


def unit_price_outliers(clean_df: DataFrame, iqr_factor: int = 3) -> DataFrame:
    """Find facts priced over `iqr_factor` IQRs outside their market and product's quartiles."""
    keys = (*MARKET_COLUMNS, "sub_category")
    percentiles_df = exact_percentiles(clean_df, keys, "unit_price", [25, 75])
    quartiles_df = percentiles_df.selectExpr(*keys, "p25 AS q1", "p75 AS q3")
    return (
        join_lookup(clean_df, quartiles_df, keys)
        .filter(
            f"unit_price NOT BETWEEN q1 - {iqr_factor} * (q3 - q1) AND q3 + {iqr_factor} * (q3 - q1)"
        )
        .select(*BUSINESS_KEY, "unit_price", "q1", "q3")
    )


def _aggregate_unit_amounts(clean_df: DataFrame) -> DataFrame:
    """Aggregate sales with a cost by country and product, adding the global unit price and cost."""
    totals_df = (
        clean_df.filter(_HAS_UNIT_AMOUNTS)
        .groupBy(*_COUNTRY_PRODUCT_KEYS)
        .agg(exact_sum("quantity").alias("units"), *sums("revenue", "cost"))
    )
    over_product = "OVER (PARTITION BY sub_category)"
    return totals_df.select(
        "*",
        ratio(f"sum(revenue) {over_product}", f"sum(units) {over_product}").alias(
            "global_price"
        ),
        ratio(f"sum(cost) {over_product}", f"sum(units) {over_product}").alias(
            "global_cost"
        ),
    )
