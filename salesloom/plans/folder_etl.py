"""Convert incoming CSV sheets and workbooks to the fact CSV, and report all dropped data.

`files` is a file table (`file_id`, `file_name`, `received_at`, `content`). Each file is read and
decoded once. Output is written to `facts/` and `quarantine/`. Auditing adds `audit/` and
`losses/`, and date guessing adds `guessed_headers/`.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesloom.operators import week_dates
from salesloom.operators.date_guessing import guessed_headers, with_guessed_dates
from salesloom.operators.reshape import unpivot_sheets, pivot_measures
from salesloom.operators.sheet_losses import (
    DROPPED_CELL_COLUMNS,
    count_cells_by_outcome,
    dropped_cell_report,
)
from salesloom.plans.handover import audit_and_export, format_metrics, export_facts
from salesloom.session import run_concurrently
from salesloom.sources.csv_files import write_csv
from salesloom.sources.landing import read_landing_folder, find_skipped_files
from salesloom.sources.large_files import read_sheet_blocks, sheet_blocks
from salesloom.sources.sheets import (
    FILE_COLUMNS,
    decode_csv_sheets,
    decode_workbooks,
    is_accepted,
    is_workbook_name,
    reject_skipped_files,
    refused_files,
)
from salesloom.sources.storage import materialize

log = logging.getLogger(__name__)

MIXED_SOURCE_KEYS = ("file_kind", "file_id")

# Larger CSV sheets are split into blocks and decoded in parallel, with identical results.
MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class FolderEtlResult:
    """A load's outputs, read back from storage, and its metrics.

    `health`, `audit` and `losses` are set only when auditing is enabled.
    """

    facts: DataFrame
    quarantine: DataFrame
    counts: Row
    health: Row | None = None
    audit: DataFrame | None = None
    losses: DataFrame | None = None


def csv_sheets(files: DataFrame) -> DataFrame:
    """Decode CSV files into materialized sheets with parsed week dates, scanning each file once.

    The scan only splits large files into blocks, which are then repartitioned and decoded.
    """
    text = F.col("content").cast("string")
    is_large = F.octet_length("content") > MAX_WHOLE_FILE_BYTES
    parts = files.select(
        *FILE_COLUMNS,
        F.when(~is_large, text).alias("content"),
        F.explode_outer(F.when(is_large, sheet_blocks(text))).alias("block"),
    )
    decoded = week_dates.parse_csv_week_dates(decode_csv_sheets(parts, "block"))
    materialized = materialize(decoded, "sheets", bulky=True)
    small_sheets = materialized.filter("block IS NULL").drop("block")
    blocks = materialized.filter("block IS NOT NULL").selectExpr(
        *FILE_COLUMNS, "block AS content"
    )
    block_count = blocks.count()
    if not block_count:
        return small_sheets
    return small_sheets.unionByName(
        _parse_csv_blocks(blocks.repartition(-(-block_count // _BLOCKS_PER_TASK)))
    )


def read_workbook_sheets(files: DataFrame) -> DataFrame:
    """Decode workbooks into materialized sheets with parsed week dates."""
    decoded = week_dates.parse_workbook_week_dates(decode_workbooks(files))
    return materialize(decoded, "workbooks", bulky=True)


def read_file_table_sheets(
    csv_files: DataFrame, workbook_files: DataFrame | None
) -> DataFrame:
    """Return the union of CSV and workbook sheets, each identified by `MIXED_SOURCE_KEYS`."""
    if workbook_files is None:
        return _with_file_kind(csv_sheets(csv_files), "csv")
    csv_df, workbook_df = run_concurrently(
        csv_files.sparkSession,
        lambda: csv_sheets(csv_files),
        lambda: read_workbook_sheets(workbook_files),
    )
    return _with_file_kind(csv_df, "csv").unionByName(
        _with_file_kind(workbook_df, "workbook")
    )


def read_landing_sheets(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read every file in a landing folder, as in `read_file_table_sheets`.

    Unsupported files are validated as CSV and rejected.
    """
    files = read_landing_folder(spark, landing_path)
    text_files = files.filter(~is_workbook_name())
    is_large = F.col("length") > MAX_WHOLE_FILE_BYTES
    sheets = read_file_table_sheets(
        text_files.filter(~is_large), files.filter(is_workbook_name())
    )
    if not text_files.filter(is_large).select("path").isEmpty():
        is_large_csv = F.expr(f"""_metadata.file_size > {MAX_WHOLE_FILE_BYTES}
                AND NOT endswith(lower(_metadata.file_name), '.xlsx')""")
        blocks = read_sheet_blocks(spark, [landing_path], only=is_large_csv)
        sheets = sheets.unionByName(_with_file_kind(_parse_csv_blocks(blocks), "csv"))
    kind = F.when(is_workbook_name(), "workbook").otherwise("csv")
    skipped = reject_skipped_files(find_skipped_files(spark, landing_path)).withColumn(
        "file_kind", kind
    )
    return sheets.unionByName(skipped, allowMissingColumns=True)


def sheets_to_facts(
    sheets: DataFrame, source: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Reshape sheets with parsed week dates into facts, keeping the `source` columns."""
    return pivot_measures(unpivot_sheets(sheets, source), source)


def run_folder_etl(
    spark: SparkSession, landing_path: str, output: str, *, guess_dates: bool = False
) -> FolderEtlResult:
    """Load and audit all CSV sheets and workbooks in a landing folder."""
    sheets = read_landing_sheets(spark, landing_path)
    return load_sheets(
        sheets, output, MIXED_SOURCE_KEYS, audit=True, guess_dates=guess_dates
    )


def load_sheets(
    sheets: DataFrame,
    output: str,
    source: Sequence[str] = ("file_id",),
    *,
    audit: bool = False,
    guess_dates: bool = False,
) -> FolderEtlResult:
    """Load sheets into `output`, overwriting any previous load.

    Data quality issues do not fail the load. With `guess_dates`, dates are also inferred for week
    headers that match no supported format.
    """
    spark = sheets.sparkSession
    if guess_dates:
        sheets = _with_logged_guesses(sheets, f"{output}/guessed_headers")

    def build_facts() -> DataFrame:
        facts = pivot_measures(
            unpivot_sheets(sheets, source), source, count_voided=audit
        )
        return (
            materialize(facts, "facts")
            if audit
            else export_facts(facts, f"{output}/facts")
        )

    def build_file_reports() -> list:
        extra_columns = (column for column in source if column not in FILE_COLUMNS)
        file_stats = materialize(
            count_cells_by_outcome(sheets, *extra_columns), "file-log"
        )
        return [
            file_stats,
            write_csv(refused_files(file_stats), f"{output}/quarantine"),
            _log_drop_counts(file_stats),
        ]

    facts, (file_stats, quarantine, counts) = run_concurrently(
        spark, build_facts, build_file_reports
    )
    if not audit:
        return FolderEtlResult(facts, quarantine, counts)
    # Check for duplicate keys across files: a segment and week in two files is double-counted.
    audited, drop_report = run_concurrently(
        spark,
        lambda: audit_and_export(
            facts.drop("voided_amounts"), f"{output}/facts", source=()
        ),
        lambda: _store_dropped_cell_report(
            dropped_cell_report(file_stats, facts, list(source)), f"{output}/losses"
        ),
    )
    report = write_csv(audited.report, f"{output}/audit")
    return FolderEtlResult(
        audited.facts, quarantine, counts, audited.health, report, drop_report
    )


def _parse_csv_blocks(blocks: DataFrame) -> DataFrame:
    return week_dates.parse_csv_block_week_dates(decode_csv_sheets(blocks))


def _with_file_kind(sheets: DataFrame, kind: str) -> DataFrame:
    return sheets.withColumn("file_kind", F.lit(kind))


def _with_logged_guesses(sheets: DataFrame, path: str) -> DataFrame:
    guesses = guessed_headers(sheets)
    file_names = sheets.select("file_id", "file_name").distinct()
    # Force a sort-merge join: headers compress so well that Spark's file-based size estimate
    # would lead it to broadcast millions of rows.
    write_csv(file_names.join(guesses.hint("merge"), "file_id"), path)
    return with_guessed_dates(sheets, guesses)


def _log_drop_counts(file_stats: DataFrame) -> Row:
    counts = file_stats.agg(
        F.count_if(is_accepted()).alias("accepted_files"),
        F.count_if(~is_accepted()).alias("refused_files"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in (*DROPPED_CELL_COLUMNS, "null_key_rows")
        ),
        F.expr("count_if(missing_measures != '') AS files_lacking_measures"),
    ).first()
    log.log(
        logging.WARNING if any(counts[1:]) else logging.INFO,
        "Sheets: %s",
        format_metrics(counts),
    )
    return counts


def _store_dropped_cell_report(report: DataFrame, path: str) -> DataFrame:
    stored_report = write_csv(report, path)
    files_without_facts, nulled_amounts = stored_report.selectExpr(
        "count_if(fact_rows = 0)", "sum(voided_amounts)"
    ).first()
    if files_without_facts:
        log.warning("%d accepted files give no fact; see %s", files_without_facts, path)
    if nulled_amounts:
        log.warning(
            "%d amounts are infinite or too large, and were left empty", nulled_amounts
        )
    return stored_report
