"""CSV exports for dashboards and stakeholders. Each overwrites its folder under `output_path`."""

from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.errors import SalesloomError
from salesloom.functions.sums import exact_sum
from salesloom.models.demographic import DemographicModel
from salesloom.models.trend import trend_report
from salesloom.plans.warehouse import build_sorted_report
from salesloom.session import run_concurrently
from salesloom.sources.csv_files import write_csv

# Maps each exported report to its revenue column.
EXPORTED_REPORTS = {
    "state_financials": "total_revenue",
    "subcategory_scoreboard": "total_revenue",
    "monthly_trend": "monthly_revenue",
    "demographic_summary": "total_revenue",
}
TREND_EXPORT = "regression_time_series"
DEMOGRAPHIC_EXPORT = "regression_demographics"


def export_reports(clean: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Write the four dashboard reports in their views' sort order, and read them back.

    The facts are scanned twice rather than four times: the scoreboard and the monthly trend are
    additive, so they are rolled up from the state report's totals.
    """

    def write_reports(df: DataFrame, *names: str) -> dict[str, DataFrame]:
        writes = [
            partial(write_csv, build_sorted_report(df, name), f"{output_path}/{name}")
            for name in names
        ]
        return dict(zip(names, run_concurrently(clean.sparkSession, *writes)))

    reports = write_reports(clean, "state_financials", "demographic_summary")
    state_totals = reports["state_financials"].selectExpr(
        "product_category",
        "sub_category",
        "make_date(sale_year, sale_month, 1) AS week_start_date",
        *(
            f"total_{name} AS {name}"
            for name in ("revenue", "cost", "gross_profit", "quantity")
        ),
    )
    return reports | write_reports(
        state_totals, "subcategory_scoreboard", "monthly_trend"
    )


def sum_clean_revenue(clean: DataFrame) -> Decimal:
    """Return the exact total revenue of the clean facts, computed independently of the reports."""
    return clean.agg(F.zeroifnull(exact_sum("revenue"))).first()[0]


def reconcile_export_totals(
    exports: dict[str, DataFrame], expected_revenue: Decimal
) -> DataFrame:
    """Return each export's row count and revenue, raising if it differs from `expected_revenue`."""
    summaries = [
        df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(EXPORTED_REPORTS[name])).alias("total_revenue"),
        )
        for name, df in exports.items()
    ]
    totals = reduce(DataFrame.unionByName, summaries).toArrow()
    if mismatches := [
        row for row in totals.to_pylist() if row["total_revenue"] != expected_revenue
    ]:
        raise SalesloomError(
            f"These exports disagree with the clean revenue of {expected_revenue}: {mismatches}"
        )
    return summaries[0].sparkSession.createDataFrame(totals)


def export_trend_model(monthly: DataFrame, output_path: str) -> DataFrame:
    """Write the trend model's report as a single file, and read it back."""
    return write_csv(
        trend_report(monthly), f"{output_path}/{TREND_EXPORT}", single_file=True
    )


def export_demographic_model(model: DemographicModel, output_path: str) -> DataFrame:
    """Write the four coefficients in rank order, and read them back."""
    coefficients = model.coefficient_report().drop("coef_rank", "direction")
    return write_csv(
        coefficients, f"{output_path}/{DEMOGRAPHIC_EXPORT}", single_file=True
    )
