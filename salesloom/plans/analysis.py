"""The analysis job: builds the warehouse, four reports and two models from fact files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.errors import SalesloomError
from salesloom.models.demographic import DemographicModel
from salesloom.models.trend import trend_regression
from salesloom.operators.cleaning import filter_in_scope
from salesloom.operators.exclusions import exclusion_alert
from salesloom.operators.reports import kpi_summary
from salesloom.plans import exports
from salesloom.plans.fact_reload import read_fact_files
from salesloom.plans.handover import format_metrics
from salesloom.plans.warehouse import CLEAN_TABLE, Warehouse
from salesloom.session import run_concurrently

log = logging.getLogger(__name__)

# Maps each export to its row count column in the run summary.
_ROW_COUNT_NAMES = {
    "state_financials": "state_rows",
    "subcategory_scoreboard": "scoreboard_rows",
    "monthly_trend": "month_rows",
    "demographic_summary": "demographic_rows",
}


def run_analysis(
    spark: SparkSession,
    input_path: str,
    allow_list: DataFrame,
    warehouse_path: str,
    output_path: str,
    layout: str = "fact-csv",
    database: str | None = None,
    *,
    require_scope: bool = False,
) -> DataFrame:
    """Stage the input, overwrite every table and export, and return a one-row run summary.

    Fails before making any changes if the input is missing. With `require_scope`, also fails after
    staging if the allow-list matches none of the facts, which indicates the wrong list was given.
    """
    warehouse = Warehouse(spark, warehouse_path, database)
    staged = warehouse.stage_judged(read_fact_files(spark, input_path, layout))
    if (
        require_scope
        and filter_in_scope(staged, allow_list).isEmpty()
        and not staged.isEmpty()
    ):
        raise SalesloomError(
            "No staged sub-category is on the allow-list. Is it the right list?"
        )
    warehouse.rebuild_from_staging(allow_list)
    return export_analysis(warehouse, output_path)


def export_analysis(warehouse: Warehouse, output_path: str) -> DataFrame:
    """Log the warehouse's KPIs, write its six exports, and return a one-row summary.

    The models are fitted on the exported reports to avoid another scan of the facts.
    """
    spark = warehouse.spark
    clean = warehouse.table(CLEAN_TABLE)
    reports, counts, kpis, revenue = run_concurrently(
        spark,
        lambda: exports.export_reports(clean, output_path),
        lambda: warehouse.row_counts().select("*", exclusion_alert()).first(),
        lambda: kpi_summary(clean).first(),
        lambda: exports.sum_clean_revenue(clean),
    )
    log.log(
        logging.WARNING if counts.alert else logging.INFO,
        "Rows: %s",
        format_metrics(counts),
    )
    log.info("Key figures: %s", format_metrics(kpis))
    monthly = reports["monthly_trend"]
    demographic, trend, export_row_counts, _ = run_concurrently(
        spark,
        lambda: _fit_and_export_demographics(
            reports["demographic_summary"], output_path
        ),
        lambda: trend_regression(monthly).first(),
        lambda: dict(
            row[:2]
            for row in exports.reconcile_export_totals(reports, revenue).collect()
        ),
        lambda: exports.export_trend_model(monthly, output_path),
    )
    metrics = [
        ("staged_rows", "bigint", counts.staged_rows),
        ("clean_rows", "bigint", counts.clean_rows),
        ("total_revenue", "double", kpis.total_revenue),
        ("total_gross_profit", "double", kpis.total_gross_profit),
        *(
            (name, "bigint", export_row_counts[report])
            for report, name in _ROW_COUNT_NAMES.items()
        ),
        ("trend_slope", "double", trend and trend.slope),
        ("trend_r2", "double", trend and trend.r2),
        ("demographic_r2", "double", demographic.fit.r2),
    ]
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(
        *(F.lit(value).cast(dtype).alias(name) for name, dtype, value in metrics)
    )


def _fit_and_export_demographics(
    summary: DataFrame, output_path: str
) -> DemographicModel:
    model = DemographicModel(summary)
    exports.export_demographic_model(model, output_path)
    return model
