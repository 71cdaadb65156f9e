"""The end-to-end pipeline, from input sheets and workbooks to exported reports and models.

The work directory holds the folder load's outputs, `warehouse/` and `exports/`. The fact CSV is the
checkpoint between the load and analysis steps. Once it is complete and audited, a marker file
records a fingerprint of its source files. A rerun on the same files finds the marker and skips the
load step; any other set of files triggers a full rebuild.
"""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.sums import exact_sum, totals
from salesloom.plans.analysis import run_analysis
from salesloom.plans.folder_etl import (
    MIXED_SOURCE_KEYS,
    read_landing_sheets,
    load_sheets,
    read_file_table_sheets,
)
from salesloom.plans.warehouse import Warehouse
from salesloom.sources import storage
from salesloom.sources.landing import read_landing_folder, find_skipped_files
from salesloom.sources.sheets import FILE_COLUMNS

log = logging.getLogger(__name__)


def run_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    allow_list: DataFrame,
    work_dir: str,
    *,
    guess_dates: bool = False,
    require_scope: bool = False,
) -> Warehouse:
    """Run the pipeline on a landing folder containing a mix of CSV sheets and workbooks.

    With `guess_dates`, dates are inferred from headers in any locale and affected facts are flagged.
    """
    file_tables = [
        read_landing_folder(spark, landing_dir),
        find_skipped_files(spark, landing_dir),
    ]
    _load_if_needed(
        file_tables,
        lambda: read_landing_sheets(spark, landing_dir),
        work_dir,
        guess_dates,
    )
    return _analyse(allow_list, work_dir, require_scope)


def run_sheets_to_reports(
    csv_files: DataFrame,
    workbook_files: DataFrame | None,
    allow_list: DataFrame,
    work_dir: str,
    *,
    guess_dates: bool = False,
) -> Warehouse:
    """Run the pipeline on file tables and return the published warehouse."""
    file_tables = [table for table in (csv_files, workbook_files) if table is not None]
    _load_if_needed(
        file_tables,
        lambda: read_file_table_sheets(csv_files, workbook_files),
        work_dir,
        guess_dates,
    )
    return _analyse(allow_list, work_dir, require_scope=False)


def sales_by_file_kind(clean: DataFrame) -> DataFrame:
    """Aggregate this job's clean table by country and month, with row counts per file kind."""
    by_month = clean.groupBy("country", "year_month")
    return by_month.agg(
        F.expr("count_if(file_kind = 'csv') AS csv_rows"),
        F.expr("count_if(file_kind = 'workbook') AS workbook_rows"),
        *totals("revenue", "gross_profit", "quantity"),
    )


def sales_on_guessed_dates(clean: DataFrame) -> DataFrame:
    """Aggregate this job's clean table by country and month, with subtotals for guessed dates."""
    return clean.groupBy("country", "year_month").agg(
        F.count("*").alias("row_count"),
        *totals("revenue", "gross_profit"),
        F.count_if("date_guessed").alias("guessed_rows"),
        F.zeroifnull(exact_sum("if(date_guessed, revenue, NULL)")).alias(
            "guessed_revenue"
        ),
    )


def _load_if_needed(
    file_tables: list[DataFrame],
    read_sheets: Callable[[], DataFrame],
    work_dir: str,
    guess_dates: bool,
) -> None:
    files = reduce(
        DataFrame.union, (table.select(*FILE_COLUMNS) for table in file_tables)
    )
    marker_path = f"{work_dir}/facts/_MADE_FROM_{_fingerprint_files(files)}{'_GUESSING' * guess_dates}"
    if storage.exists(files.sparkSession, marker_path):
        log.info("These files were reshaped before; going on from %s/facts", work_dir)
    else:
        load_sheets(
            read_sheets(),
            work_dir,
            MIXED_SOURCE_KEYS,
            audit=True,
            guess_dates=guess_dates,
        )
        storage.publish_text(files.sparkSession, marker_path, "")


def _analyse(allow_list: DataFrame, work_dir: str, require_scope: bool) -> Warehouse:
    spark = allow_list.sparkSession
    output_dirs = (f"{work_dir}/warehouse", f"{work_dir}/exports")
    run_analysis(
        spark,
        f"{work_dir}/facts",
        allow_list,
        *output_dirs,
        require_scope=require_scope,
    )
    return Warehouse(spark, output_dirs[0])


def _fingerprint_files(files: DataFrame) -> str:
    """Compute an order-independent fingerprint of the files without reading their content."""
    file_count, hash_sum = files.agg(
        F.count("*"), F.sum(F.xxhash64(*FILE_COLUMNS).cast("decimal(20,0)"))
    ).first()
    return f"{file_count}_{int(hash_sum or 0) % 2**64:016x}"
