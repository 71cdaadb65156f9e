"""Queries that expose individual report and model outputs for dashboard tiles.

Spark prunes any computations and source columns that a tile does not need.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.models import demographic, trend
from salesloom.models.series import build_observed_series
from salesloom.operators.common import decimals_to_doubles
from salesloom.operators.reports import demographic_summary, monthly_trend
from salesloom.plans import exports
from salesloom.plans.warehouse import Warehouse, build_sorted_report
from salesloom.queries import reports, trends
from salesloom.queries.inputs import allow_list, read_clean_sales, read_facts_to_store
from salesloom.sources.storage import scratch_path

_PRODUCT = ("sub_category", "product_category", "total_revenue")
_MONTH = ("year_month", "monthly_revenue")


def rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's overall revenue rank."""
    return reports.subcategory_scoreboard(spark, data_dir).select(
        *_PRODUCT, "revenue_rank_overall"
    )


def rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue rank within its category."""
    return reports.subcategory_scoreboard(spark, data_dir).select(
        *_PRODUCT, "revenue_rank_in_cat"
    )


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    monthly_df = reports.monthly_trend(spark, data_dir)
    return monthly_df.select(*_MONTH, "prior_month_revenue", "mom_growth_pct")


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth, using a lag of 12 reported months."""
    return reports.monthly_trend(spark, data_dir).select(*_MONTH, "yoy_growth_pct")


def rolling_3mo_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling average of revenue over the current and two preceding months."""
    return reports.monthly_trend(spark, data_dir).select(*_MONTH, "rolling_3mo_avg")


def country_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's percentage share of each country's revenue."""
    summary_df = reports.country_summary(spark, data_dir)
    return summary_df.select("country", *_PRODUCT, "pct_of_country_revenue")


def report_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state report in dashboard sort order: market, month, product."""
    return decimals_to_doubles(
        build_sorted_report(read_clean_sales(spark, data_dir), "state_financials")
    )


def view_publish_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse and query the country view by name, as a SQL user would."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.set_up(read_facts_to_store(spark, data_dir), allow_list(spark, data_dir))
    return decimals_to_doubles(spark.table("vw_country_summary"))


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard reports and read the state report back from CSV."""
    exported_reports = exports.export_reports(
        read_clean_sales(spark, data_dir), scratch_path(spark, "exports")
    )
    return decimals_to_doubles(exported_reports["state_financials"])


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend model's input: monthly revenue with a time index."""
    monthly_df = build_observed_series(read_clean_sales(spark, data_dir))
    return decimals_to_doubles(monthly_df.select(*_MONTH, "month_index"))


def slope_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend's slope with its standard error and p-value."""
    return trends.trend_regression(spark, data_dir).select(
        "slope", "slope_se", "p_value"
    )


def fit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend's p-value and R-squared with significance and goodness-of-fit labels."""
    fit_df = trends.trend_regression(spark, data_dir)
    return fit_df.select("p_value", "significant", "r2", "fit_label")


def trend_report_with_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stakeholder trend report as string columns with a trailing summary row."""
    return trend.trend_report(monthly_trend(read_clean_sales(spark, data_dir)))


def complete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographic segments with complete data for the model."""
    return demographic.complete_segments(reports.demographic_summary(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the complete segments as input for the demographic model."""
    summary_df = demographic_summary(read_clean_sales(spark, data_dir))
    return decimals_to_doubles(demographic.encode_segments(summary_df))


def coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographic model's coefficients and fit metrics without exporting them."""
    return (
        _build_demographic_model(spark, data_dir)
        .coefficient_report()
        .drop("coef_rank", "direction")
    )


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the demographic model's features by absolute coefficient value."""
    report_df = _build_demographic_model(spark, data_dir).coefficient_report()
    return report_df.select("feature", "abs_coef", "coef_rank")


def coefficient_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient bar chart data. `direction` determines each bar's color."""
    report_df = _build_demographic_model(spark, data_dir).coefficient_report()
    return report_df.select("feature", "coefficient", "direction")


def fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-sample R-squared and mean absolute error for the trend and demographic models."""
    trend_df = trends.trend_regression(spark, data_dir).selectExpr(
        "'trend' AS model", "r2", "mae"
    )
    demographic_df = _build_demographic_model(spark, data_dir).fit_metrics()
    return trend_df.unionByName(
        demographic_df.withColumn("model", F.lit("demographic"))
    )


def model_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trend and demographic models to CSV and read back the demographic export."""
    output_dir = scratch_path(spark, "exports")
    exports.export_trend_model(
        monthly_trend(read_clean_sales(spark, data_dir)), output_dir
    )
    return exports.export_demographic_model(
        _build_demographic_model(spark, data_dir), output_dir
    )


def _build_demographic_model(
    spark: SparkSession, data_dir: str
) -> demographic.DemographicModel:
    return demographic.DemographicModel(
        demographic_summary(read_clean_sales(spark, data_dir))
    )
