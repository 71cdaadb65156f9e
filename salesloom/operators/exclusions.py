"""Reports on the rows excluded by the data quality rules and their revenue impact.

`flagged_df` is the output of `with_rule_flags`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import month_start, year_month
from salesloom.functions.ratios import percent, rounded_percent
from salesloom.functions.sums import exact_sum
from salesloom.operators.cleaning import is_eligible, with_scope_flag
from salesloom.schema import FACT_COLUMNS

RULE_FLAGS = ("no_state", "city_as_state", "no_revenue", "out_of_scope")

# An exclusion rate this high suggests bad input; zero suggests that the rules were not applied.
SUSPICIOUS_EXCLUSION_PCT = 80


def exclusion_rate() -> Column:
    """Return `excluded_rows` as a percentage of `staged_rows`."""
    return rounded_percent("excluded_rows", "staged_rows").alias("exclusion_rate_pct")


def exclusion_alert(threshold_pct: int = SUSPICIOUS_EXCLUSION_PCT) -> Column:
    """Return 'none_excluded' or 'most_excluded' if the unrounded rate is suspicious, else null."""
    return F.expr(f"""CASE WHEN excluded_rows = 0 THEN 'none_excluded'
                 WHEN 100 * excluded_rows >= {threshold_pct} * staged_rows THEN 'most_excluded'
            END AS alert""")


def dq_audit(flagged_df: DataFrame) -> DataFrame:
    """Aggregate excluded row counts and revenue by market, product and exclusion reason."""
    keys = ("state", "country", "sub_category", "geo_flag", "state_flag")
    return (
        flagged_df.filter("audited")
        .groupBy(*keys, "exclusion_reason")
        .agg(F.count("*").alias("row_count"), exact_sum("revenue").alias("revenue"))
        .select(
            *keys,
            "row_count",
            F.round("revenue", 2).alias("revenue_affected"),
            "exclusion_reason",
        )
    )


def excluded_rows(flagged_df: DataFrame, source_col: str = "sheet_id") -> DataFrame:
    """Return the facts excluded from the clean table, with their measures and rule flags."""
    return flagged_df.filter("excluded").select(
        source_col, *FACT_COLUMNS, *RULE_FLAGS, "audited"
    )


def row_counts(staged_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return a single row comparing the row counts of the staging and clean tables."""
    combined_df = staged_df.selectExpr("true AS is_staged").union(
        clean_df.selectExpr("false")
    )
    counts_df = combined_df.selectExpr(
        "count_if(is_staged) AS staged_rows", "count_if(NOT is_staged) AS clean_rows"
    )
    return counts_df.withColumn(
        "excluded_rows", F.expr("staged_rows - clean_rows")
    ).select("*", exclusion_rate())


def row_count_listing(counts_df: DataFrame) -> DataFrame:
    """Unpivot `row_counts` into three rows: staged, clean, and excluded with its exclusion rate."""
    return counts_df.selectExpr("""stack(3, 'stg_sales_raw', staged_rows, double(NULL),
                    'sales_clean', clean_rows, double(NULL),
                    'excluded_rows', excluded_rows, exclusion_rate_pct)
           AS (table_name, row_count, exclusion_rate_pct)""")


def revenue_reconciliation(flagged_df: DataFrame) -> DataFrame:
    """Split each month's staged rows and revenue into 'clean', 'audited' and 'unlogged'."""
    outcome = F.expr(
        "if(NOT excluded, 'clean', if(audited, 'audited', 'unlogged')) AS outcome"
    )
    totals_df = flagged_df.groupBy(month_start(), outcome).agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(exact_sum("revenue")).alias("total_revenue"),
    )
    return totals_df.select(
        year_month(),
        "outcome",
        "row_count",
        "total_revenue",
        F.expr("sum(row_count) OVER (PARTITION BY month) AS staged_rows"),
        F.expr("sum(total_revenue) OVER (PARTITION BY month) AS staged_revenue"),
    )


def sheet_exclusion_alerts(flagged_df: DataFrame) -> DataFrame:
    """Compute each sheet's exclusion rate and add an alert if it is suspicious."""
    counts_df = flagged_df.groupBy("sheet_id").agg(
        F.count("*").alias("staged_rows"),
        F.count_if(~F.col("excluded")).alias("clean_rows"),
        F.count_if("excluded").alias("excluded_rows"),
    )
    return counts_df.select("*", exclusion_rate(), exclusion_alert())


def scope_change_impact(staged_df: DataFrame, allow_list_df: DataFrame) -> DataFrame:
    """Compute clean revenue and margin if each sub-category alone were moved in or out of scope."""
    sales_df = staged_df.withColumn("eligible", is_eligible()).selectExpr(
        "sub_category",
        "if(eligible, revenue, NULL) AS revenue",
        "if(eligible, gross_profit, NULL) AS profit",
    )
    products_df = (
        sales_df.unionByName(
            allow_list_df.select("sub_category"), allowMissingColumns=True
        )
        .filter("sub_category IS NOT NULL")
        .groupBy("sub_category")
        .agg(
            F.count("revenue").alias("eligible_rows"),
            F.zeroifnull(exact_sum("revenue")).alias("eligible_revenue"),
            F.zeroifnull(exact_sum("profit")).alias("eligible_profit"),
        )
    )

    def total_if_toggled(amount_col: str) -> Column:
        return F.expr(
            f"sum(if(in_scope, {amount_col}, 0)) OVER () + if(in_scope, -1, 1) * {amount_col}"
        )

    impact_df = with_scope_flag(products_df, allow_list_df).withColumns(
        {
            "revenue_if_flipped": total_if_toggled("eligible_revenue"),
            "profit_if_flipped": total_if_toggled("eligible_profit"),
        }
    )
    return impact_df.select(
        "sub_category",
        "in_scope",
        "eligible_rows",
        "eligible_revenue",
        "revenue_if_flipped",
        percent("profit_if_flipped", "revenue_if_flipped").alias(
            "margin_pct_if_flipped"
        ),
    )
