"""Write, read and audit the fact CSV that reshaping jobs produce for downstream analysis."""

import logging
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesloom.errors import MissingColumnsError, SalesloomError
from salesloom.functions.cells import to_whole_number
from salesloom.functions.csv_text import csv_fields
from salesloom.functions.dates import parse_date_strict
from salesloom.operators.derive import with_derived_columns
from salesloom.operators.fact_audits import audit_report, fact_profile, summarise_health
from salesloom.operators.reshape import scrub_infinities
from salesloom.schema import FACT_COLUMNS
from salesloom.session import run_concurrently
from salesloom.sources.csv_files import read_csv_header, read_csv_as_strings, write_csv
from salesloom.sources.fact_lines import (
    DATE_FORMAT,
    NUMBER_COLUMNS,
    numeric_parse_outcomes,
    split_valid_and_rejected,
)
from salesloom.sources.landing import file_metadata_columns
from salesloom.sources.storage import exists, materialize, require_input

log = logging.getLogger(__name__)

# Optional lineage columns that may accompany the fact columns.
_SOURCE_COLUMN_TYPES = {
    "sheet_id": "bigint",
    "file_kind": "string",
    "file_id": "bigint",
    "date_guessed": "boolean",
}

# Maximum number of audit rows to log. The least frequent labels are omitted first.
_LOGGED_AUDIT_ROWS = 200


class AuditedFacts(NamedTuple):
    """Exported facts read back from storage, their `health_audit` and the full `audit_report`."""

    facts: DataFrame
    health: Row
    report: DataFrame


def export_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write facts with their derived columns as CSV, and read them back."""
    return write_csv(with_derived_columns(facts), path)


def validate_exported_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a fact CSV, as `validate_fact_lines` does for dealer files.

    Columns are matched by name. Invalid values never fail the read: infinite, missing or
    unparseable numbers become null, and an age of '30.0' becomes 30. Records with an invalid date
    or field count are returned with a `reason`, their `file_name` and their `line_text`.
    """
    require_input(spark, path)
    if exists(spark, f"{path}/_temporary"):
        raise SalesloomError(f"The job that writes {path} has not finished.")
    header = read_csv_header(spark, path)
    missing_columns = [name for name in FACT_COLUMNS if name not in header]
    if missing_columns:
        raise MissingColumnsError(missing_columns)
    _, file_name, _ = file_metadata_columns()
    raw_df = read_csv_as_strings(spark, path, header).select(
        "*", file_name, F.struct("*").alias("text")
    )
    lineage_columns = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in _SOURCE_COLUMN_TYPES.items()
        if name in header
    }
    typed_df = scrub_infinities(raw_df).withColumns(
        {
            **lineage_columns,
            "customer_age": to_whole_number(F.col("customer_age")),
            "week_start_date": parse_date_strict(F.col("week_start_date"), DATE_FORMAT),
        }
    )
    reason = (
        F.when(
            F.array_size(csv_fields(F.col("malformed"))) < len(header), "too_few_fields"
        )
        .when(F.isnotnull("malformed"), "too_many_fields")
        .when(F.col("text.week_start_date") == "week_start_date", "header")
        .when(F.isnull("week_start_date"), "bad_date")
    )
    line_text = F.coalesce(
        "malformed", F.to_csv(F.col("text").dropFields("malformed"), {"escape": '"'})
    )
    return typed_df.select(
        *lineage_columns,
        *FACT_COLUMNS,
        numeric_parse_outcomes({name: F.col("text")[name] for name in NUMBER_COLUMNS}),
        "file_name",
        F.when(reason.isNotNull(), line_text).alias("line_text"),
        reason.alias("reason"),
    )


def read_exported_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact CSV, dropping the records that `validate_exported_facts` rejects.

    Derived columns are recomputed rather than parsed, so they stay consistent with the base
    columns even if the file was edited manually or produced by another tool.
    """
    facts, _ = split_valid_and_rejected(validate_exported_facts(spark, path))
    return with_derived_columns(facts)


def source_columns(facts: DataFrame) -> list[str]:
    """Return the columns of `facts` that identify the source sheet or file."""
    return [
        name for name in ("sheet_id", "file_kind", "file_id") if name in facts.columns
    ]


def audit_facts(facts: DataFrame, source: Sequence[str]) -> tuple[Row, DataFrame]:
    """Compute and log the health summary and full audit report in one pass over the facts."""
    derived = with_derived_columns(facts.select(*source, *FACT_COLUMNS))
    profile = materialize(fact_profile(derived, source), "fact-profile")
    report = audit_report(profile, columns=len(derived.columns) - len(source))
    health, _ = run_concurrently(
        facts.sparkSession, summarise_health(profile).first, lambda: _log_audit(report)
    )
    return health, report


def audit_and_export(
    facts: DataFrame, path: str, source: Sequence[str]
) -> AuditedFacts:
    """Audit facts and export them regardless of the audit results.

    `facts` is scanned twice, so it should be materialized or otherwise cheap to read.
    """
    exported, audit_results = run_concurrently(
        facts.sparkSession,
        lambda: export_facts(facts, path),
        lambda: audit_facts(facts, source),
    )
    return AuditedFacts(exported, *audit_results)


def format_metrics(metrics: Row) -> str:
    """Format a row of metrics as a single log line."""
    return ", ".join(f"{name}={value}" for name, value in metrics.asDict().items())


def _log_audit(report: DataFrame) -> None:
    is_label = F.col("section").isin("country", "product_category")
    rows = report.orderBy(is_label, F.desc("figure")).take(_LOGGED_AUDIT_ROWS)
    for section, section_rows in groupby(
        sorted(rows, key=lambda row: row.section), lambda row: row.section
    ):
        items = ", ".join(
            f"{row.item}={row.week_value or row.figure}" for row in section_rows
        )
        log.info("Audit, %s: %s", section, items)
    for row in rows:
        if row.flagged:
            log.warning("Audit, %s: %s is %s", row.section, row.item, row.figure)
