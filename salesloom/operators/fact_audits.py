"""Read-only data quality audits of staged facts, run before any rows are filtered out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.labels import CITY_AS_STATE, NO_STATE
from salesloom.functions.ratios import rounded_percent, rounded_ratio
from salesloom.functions.sums import sums
from salesloom.schema import BUSINESS_KEY, DIMENSIONS, MEASURES

# A measure is flagged when its rounded null rate exceeds this percentage.
NULL_RATE_LIMIT_PCT = 5

# Allow a one-cent rounding difference between an amount and quantity times its unit amount.
AMOUNT_TOLERANCE = "0.01"
_UNIT_AMOUNT_COLUMNS = {"revenue": "unit_price", "cost": "unit_cost"}

# The SQL predicate for each row count metric in the profile.
_COUNT_CONDITIONS = {
    "total_rows": "true",
    "null_states": f"state_flag = '{NO_STATE}'",
    "city_states": f"geo_flag = '{CITY_AS_STATE}'",
    "zero_revenue_rows": "revenue <=> 0",
    "null_margin_rows": "gross_profit IS NULL OR revenue = 0",
    **{f"null_{measure}": f"{measure} IS NULL" for measure in MEASURES},
}


def fact_profile(
    staged_df: DataFrame, source: Sequence[str] | None = ("sheet_id",)
) -> DataFrame:
    """Compute the audit metrics by country, product and age band in a single scan of the facts.

    `keys` counts distinct business keys, which are prefixed with the `source` columns. It is the
    only metric that requires shuffling the facts, so it is left null when `source` is None.
    """
    metrics_df = staged_df.withColumns(
        {
            name: F.expr(f"bigint({condition})")
            for name, condition in _COUNT_CONDITIONS.items()
        }
    )
    sum_exprs = [
        *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS),
        *sums("revenue", "gross_profit"),
    ]
    if source is not None:
        metrics_df = metrics_df.groupBy(
            *source, *DIMENSIONS, "week_start_date", "age_band"
        ).agg(*sum_exprs)
    return metrics_df.groupBy(
        "country", "product_category", "sub_category", "age_band"
    ).agg(
        *sum_exprs,
        F.expr("bigint(NULL)" if source is None else "count(*)").alias("keys"),
        F.min("week_start_date").alias("first_week"),
        F.max("week_start_date").alias("last_week"),
        F.min("customer_age").alias("min_age"),
        F.max("customer_age").alias("max_age"),
    )


def health_audit(
    staged_df: DataFrame, source: Sequence[str] | None = ("sheet_id",)
) -> DataFrame:
    """Return a one-row summary of row count, ranges, duplicate keys, flagged rows and totals."""
    return summarise_health(fact_profile(staged_df, source))


def summarise_health(profile_df: DataFrame) -> DataFrame:
    """Aggregate a `fact_profile` into the one-row `health_audit` summary."""

    def sum_or_zero(name: str) -> Column:
        return F.zeroifnull(F.sum(name)).alias(name)

    totals_df = profile_df.agg(
        sum_or_zero("total_rows"),
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
        F.min("min_age").alias("min_age"),
        F.max("max_age").alias("max_age"),
        F.expr("if(count(*) = 0, 0, sum(total_rows - keys)) AS duplicate_rows"),
        *map(
            sum_or_zero,
            ("null_states", "city_states", "zero_revenue_rows", "null_margin_rows"),
        ),
        F.count_distinct("sub_category").alias("sub_categories"),
        sum_or_zero("revenue").alias("total_revenue"),
        sum_or_zero("gross_profit").alias("total_gross_profit"),
    )
    margin = rounded_percent("total_gross_profit", "total_revenue", half_even=True)
    has_positive_revenue = F.col("total_revenue") > 0
    return totals_df.withColumn(
        "overall_margin_pct", F.when(has_positive_revenue, margin).otherwise(0.0)
    )


def audit_report(profile_df: DataFrame, columns: int) -> DataFrame:
    """Build the full audit report from a materialized `fact_profile`.

    `columns` is the number of columns in the fact table. Each output row is an `item` in a
    `section`: 'health', 'null_pct', or row counts by 'country', 'product_category' and 'age_band'.
    Its value is in `figure` or `week_value`, and it is `flagged` if there are duplicate keys or a
    measure's null rate exceeds the threshold.
    """
    health_df = summarise_health(profile_df).withColumn("columns", F.lit(columns))
    stack_args = (
        (
            f"'{name}', double(NULL), {name}"
            if dtype == "date"
            else f"'{name}', double({name}), date(NULL)"
        )
        for name, dtype in health_df.dtypes
    )
    health_section_df = health_df.selectExpr(
        "'health' AS section",
        f"stack({len(health_df.columns)}, {', '.join(stack_args)}) AS (item, figure, week_value)",
    )
    null_rate_exprs = (
        rounded_percent(f"sum(null_{name})", "sum(total_rows)", half_even=True).alias(
            name
        )
        for name in MEASURES
    )
    null_rates_df = profile_df.agg(F.lit("null_pct").alias("section"), *null_rate_exprs)
    value_counts_df = (
        profile_df.unpivot(
            "total_rows", ["country", "product_category", "age_band"], "section", "item"
        )
        .filter("item IS NOT NULL OR section = 'age_band'")
        .groupBy("section", "item")
        .agg(F.sum("total_rows").cast("double").alias("figure"))
    )
    other_sections_df = null_rates_df.unpivot(
        "section", list(MEASURES), "item", "figure"
    ).unionByName(value_counts_df)
    flag_condition = f"""(section = 'null_pct' AND figure > {NULL_RATE_LIMIT_PCT})
        OR (section = 'health' AND item = 'duplicate_rows' AND figure > 0)"""
    report_df = health_section_df.unionByName(
        other_sections_df, allowMissingColumns=True
    )
    return report_df.withColumn("flagged", F.expr(f"({flag_condition}) IS TRUE"))


def sheet_ratios(staged_df: DataFrame) -> DataFrame:
    """Compute each sheet's margin and revenue per unit; null if returns net the divisor to zero."""
    sheet_totals_df = staged_df.groupBy("sheet_id").agg(
        *sums("revenue", "gross_profit", "quantity")
    )
    return sheet_totals_df.select(
        "sheet_id",
        rounded_percent("gross_profit", "revenue").alias("margin_pct"),
        rounded_ratio("revenue", "quantity").alias("revenue_per_unit"),
    )


def null_rate_audit(
    facts_df: DataFrame,
    source: Sequence[str] = ("sheet_id",),
    threshold_pct: float = NULL_RATE_LIMIT_PCT,
) -> DataFrame:
    """Compute each measure's null rate per source and overall (rollup rows have a null source)."""
    counts_df = facts_df.groupBy(*source).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.isnull(measure)).alias(measure) for measure in MEASURES),
    )
    if source:
        counts_df = counts_df.rollup(*source).agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("row_count", *MEASURES)
            )
        )
    return (
        counts_df.unpivot(
            [*source, "row_count"], list(MEASURES), "column_name", "null_rows"
        )
        .select(*source, "column_name", "row_count", "null_rows")
        .withColumn(
            "null_pct", rounded_percent("null_rows", "row_count", half_even=True)
        )
        .withColumn("flagged", F.col("null_pct") > threshold_pct)
    )


def duplicate_keys(facts_df: DataFrame) -> DataFrame:
    """Find duplicate business keys and count the distinct `versions` of their measures.

    The facts are scanned once, and exact duplicates are combined map-side before the shuffle.
    """
    versions_df = facts_df.groupBy(*BUSINESS_KEY, *MEASURES).agg(
        F.count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    key_stats_df = versions_df.groupBy(*BUSINESS_KEY).agg(
        F.expr("sum(copies) - 1 AS extra_rows"),
        F.count("*").alias("versions"),
        F.expr("sum(revenue * copies) AS total_revenue"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return key_stats_df.filter("extra_rows > 0")


def dimension_domains(
    facts_df: DataFrame,
    dimensions: Sequence[str] = ("country", "product_category", "sub_category"),
) -> DataFrame:
    """List the distinct non-null values of each string dimension, numbered in code point order."""
    combinations_df = facts_df.groupBy(*dimensions).count()
    value_counts_df = (
        combinations_df.unpivot("count", list(dimensions), "dimension", "label")
        .filter("label IS NOT NULL")
        .groupBy("dimension", "label")
        .agg(F.sum("count").alias("row_count"))
    )
    dimension_window = Window.partitionBy("dimension")
    return value_counts_df.select(
        "dimension",
        "label",
        F.row_number()
        .over(dimension_window.orderBy("label"))
        .cast("bigint")
        .alias("sort_position"),
        "row_count",
        F.count("*").over(dimension_window).alias("domain_size"),
    )


def age_band_coverage(staged_df: DataFrame) -> DataFrame:
    """Count the facts in each age band, largest first. Implausible ages fall in the null band."""
    bands_df = staged_df.groupBy("age_band").agg(
        F.count("*").alias("row_count"),
        F.min("customer_age").alias("min_age"),
        F.max("customer_age").alias("max_age"),
    )
    return bands_df.orderBy(F.desc("row_count"), "age_band")


def measure_consistency(facts_df: DataFrame) -> DataFrame:
    """Reconcile revenue and cost against quantity times their unit amounts, for each sheet."""
    diffs_df = facts_df.selectExpr(
        "sheet_id",
        *(
            f"abs({amount_col} - quantity * {unit_col}) AS {amount_col}"
            for amount_col, unit_col in _UNIT_AMOUNT_COLUMNS.items()
        ),
    )
    checks = []
    for diff_col in _UNIT_AMOUNT_COLUMNS:
        mismatch_sql = f"if({diff_col} > {AMOUNT_TOLERANCE}, {diff_col}, NULL)"
        checks.append(f"""struct('{diff_col}' AS amount_name,
                       count({diff_col}) AS checked_rows,
                       count_if({diff_col} IS NULL) AS skipped_rows,
                       count({mismatch_sql}) AS mismatched_rows,
                       zeroifnull(sum({mismatch_sql})) AS total_gap,
                       zeroifnull(max({mismatch_sql})) AS max_gap)""")
    sheet_checks_df = diffs_df.groupBy("sheet_id").agg(
        F.array(*map(F.expr, checks)).alias("checks")
    )
    return sheet_checks_df.select("sheet_id", F.inline("checks"))
