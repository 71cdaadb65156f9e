"""Decode incoming CSV files and workbooks into a common schema.

A dealer sheet has a junk first row, a header in the second, and then one row per segment and
measure with one column per week. Both decoders return one row per file:

- `file_id`, `file_name`, `received_at`: unchanged from the input;
- `status`: 'accepted', or the rejection reason;
- `missing_columns`: the missing required headers, comma-separated;
- `header`, `records`, `data_rows`: the cell text and record count, null for rejected files.

A large file's records may be split across several rows. An invalid file never fails the job.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.csv_text import csv_fields, csv_records
from salesloom.kernels.xlsx import decode_workbook_batches
from salesloom.operators.common import with_column_once
from salesloom.schema import SHEET_HEADERS

ACCEPTED = "accepted"
FILE_COLUMNS = ("file_id", "file_name", "received_at")


def is_accepted() -> Column:
    """Return whether a decoded sheet passed all checks."""
    return F.col("status") == ACCEPTED


def is_workbook_name() -> Column:
    """Return whether `file_name` ends in .xlsx (case-insensitive)."""
    return F.lower("file_name").endswith(".xlsx")


def decode_csv_sheets(files: DataFrame, *kept: str) -> DataFrame:
    """Decode CSV sheets, rejecting invalid ones as 'bad_suffix', 'no_header' or 'missing_columns'.

    Files without an extension are treated as CSV, because some exports omit it. `kept` names
    additional columns of `files` to pass through.
    """
    is_csv_name = F.expr(
        "NOT contains(file_name, '.') OR endswith(lower(file_name), '.csv')"
    )
    lines = F.when(is_csv_name, csv_records(F.col("content").cast("string")))
    file_error = F.when(~is_csv_name, "bad_suffix").when(
        F.size("lines") < 2, "no_header"
    )
    validated = _validate_headers(
        with_column_once(files, "lines", lines),
        file_error,
        header=csv_fields(F.get("lines", 1)),
        records=F.slice("lines", 3, F.size("lines")),
        kept=kept,
    )
    return validated.withColumn("records", F.transform("records", csv_fields))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode the first worksheet of each .xlsx workbook on the executors.

    Files are rejected for the same reasons as CSV sheets, or as 'unreadable'. `serials` is aligned
    with `header` and holds the Excel date serial of each header that is stored as a number.
    """
    candidates = files.select(
        *FILE_COLUMNS, F.when(is_workbook_name(), F.col("content")).alias("content")
    )
    decoded = candidates.mapInArrow(
        partial(decode_workbook_batches, label_headers=frozenset(SHEET_HEADERS)),
        "file_id bigint, file_name string, received_at timestamp, "
        "header array<string>, serials array<string>, records array<array<string>>",
    )
    file_error = (
        F.when(~is_workbook_name(), "bad_suffix")
        .when(F.isnull("header"), "unreadable")
        .when(F.size("header") == 0, "no_header")
    )
    return _validate_headers(
        decoded, file_error, F.col("header"), F.col("records"), kept=("serials",)
    )


def reject_skipped_files(skipped_files: DataFrame) -> DataFrame:
    """Convert `find_skipped_files` output to sheets rejected as empty or for a 'hidden_name'."""
    empty_sheets = decode_csv_sheets(
        skipped_files.withColumn("content", F.lit("")), "hidden"
    )
    status = F.when(F.col("hidden"), "hidden_name").when(
        is_workbook_name(), "unreadable"
    )
    return empty_sheets.withColumn("status", status.otherwise(F.col("status"))).drop(
        "hidden"
    )


def _validate_headers(
    files: DataFrame,
    file_error: Column,
    header: Column,
    records: Column,
    kept: tuple[str, ...],
) -> DataFrame:
    """Check required headers and set each file's status. Any `file_error` takes precedence."""
    missing_headers = F.when(
        file_error.isNull(), F.array_except(F.lit(list(SHEET_HEADERS)), header)
    )
    checked = with_column_once(files, "absent", missing_headers)
    is_complete = F.size("absent") == 0
    is_incomplete = F.size("absent") > 0
    return checked.select(
        *FILE_COLUMNS,
        *kept,
        F.coalesce(
            file_error, F.when(is_incomplete, "missing_columns"), F.lit(ACCEPTED)
        ).alias("status"),
        F.when(is_incomplete, F.array_join("absent", ",")).alias("missing_columns"),
        F.when(is_complete, header).alias("header"),
        F.when(is_complete, records).alias("records"),
    ).withColumn("data_rows", F.array_size("records").cast("bigint"))


def summarize_file_validation(sheets: DataFrame) -> DataFrame:
    """Return each file's status, with week column and data row counts for accepted files."""
    week_headers = F.filter("header", lambda name: ~name.isin(*SHEET_HEADERS))
    return sheets.select(
        "file_id",
        "file_name",
        "status",
        "missing_columns",
        F.array_size(week_headers).alias("week_columns"),
        "data_rows",
    )


def header_mapping(sheets: DataFrame) -> DataFrame:
    """Return the position and target column of each required header in each accepted sheet."""
    header_to_column = F.map_from_arrays(
        F.lit(list(SHEET_HEADERS)), F.lit(list(SHEET_HEADERS.values()))
    )
    required_headers = sheets.select(
        "*", F.explode(F.when(is_accepted(), header_to_column)).alias("name", "column")
    )
    return required_headers.selectExpr(
        "file_id",
        "int(array_position(header, name)) AS column_no",
        "name AS header_name",
        "column AS column_name",
    )


def refused_files(sheets: DataFrame) -> DataFrame:
    """Return the files to quarantine, each with its rejection `reason`."""
    return sheets.filter(~is_accepted()).select(
        *FILE_COLUMNS, F.col("status").alias("reason"), "missing_columns"
    )
