"""Date parsing for the week columns of decoded sheets.

Adds two arrays aligned with `header`: `numeric_cells`, the numeric cell count of each week column,
and `week_dates`. No shuffle is needed when a file is held in a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.cells import is_numeric
from salesloom.functions.dates import serial_date, parse_date_strict
from salesloom.operators.common import with_column_once
from salesloom.operators.joins import join_lookup
from salesloom.schema import SHEET_HEADERS
from salesloom.sources.storage import materialize

# The formats of week headers in CSV sheets, in order of preference.
HEADER_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy")


def parse_csv_week_dates(
    sheets: DataFrame, formats: Sequence[str] = HEADER_FORMATS
) -> DataFrame:
    """Infer one `date_format` per sheet and parse its headers using only that format.

    A format is skipped only if more than half of the sheet's numeric cells are under headers it
    cannot parse, so empty columns do not affect the choice. The last format is the fallback.
    """
    with_format = _count_numeric_cells(sheets).withColumn(
        "date_format", _select_date_format(formats)
    )
    return _with_week_dates(with_format, formats)


def parse_csv_block_week_dates(
    blocks: DataFrame, formats: Sequence[str] = HEADER_FORMATS
) -> DataFrame:
    """Like `parse_csv_week_dates`, for sheets read in blocks. One format is inferred per file."""
    counted = materialize(_count_numeric_cells(blocks), "sheet-blocks", bulky=True)
    header_counts = (
        counted.selectExpr("file_id", "inline(arrays_zip(header, numeric_cells))")
        .groupBy("file_id", "header")
        .agg(F.sum("numeric_cells").alias("numeric_cells"))
    )
    inferred_formats = (
        header_counts.groupBy("file_id")
        .agg(F.expr("collect_list((header, numeric_cells)) AS tallies"))
        .select("file_id", "tallies.header", "tallies.numeric_cells")
        .select("file_id", _select_date_format(formats).alias("date_format"))
    )
    return _with_week_dates(
        join_lookup(counted, inferred_formats, ["file_id"], "left"), formats
    )


def parse_workbook_week_dates(sheets: DataFrame) -> DataFrame:
    """Parse each header independently: numbers as serial dates and text as yyyy-MM-dd."""
    dates = F.zip_with(
        "serials",
        "header",
        lambda serial, name: F.coalesce(
            serial_date(serial), parse_date_strict(name, "yyyy-MM-dd")
        ),
    )
    counted = _count_numeric_cells(sheets).withColumn(
        "date_format", F.lit(None).cast("string")
    )
    return with_column_once(counted, "week_dates", dates).drop("serials")


def week_headers(dated_sheets: DataFrame) -> DataFrame:
    """Return one row per week column of each accepted sheet, with its 1-based header position."""
    headers = dated_sheets.select(
        "*", F.posexplode_outer("header").alias("position", "week_raw")
    )
    weeks = headers.filter(~F.col("week_raw").isin(*SHEET_HEADERS)).selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "week_raw",
        "numeric_cells[position] AS numeric_cells",
        "date_format",
        "week_dates[position] AS week_start_date",
    )
    by_week_column = weeks.groupBy(weeks.drop("numeric_cells").columns)
    return by_week_column.agg(F.sum("numeric_cells").alias("numeric_cells")).select(
        weeks.columns
    )


def undated_cells(dates: Column) -> Column:
    """Count a sheet's numeric cells that are dropped because their entry in `dates` is null."""
    return _total(
        F.zip_with(dates, "numeric_cells", lambda date, n: F.nvl2(date, F.lit(0), n))
    )


def _parse_header_dates(date_format: str) -> Column:
    return F.transform("header", lambda name: parse_date_strict(name, date_format))


def _select_date_format(formats: Sequence[str]) -> Column:
    total_cells = _total(F.col("numeric_cells"))
    candidates = [
        F.when(2 * undated_cells(_parse_header_dates(fmt)) <= total_cells, fmt)
        for fmt in formats[:-1]
    ]
    return F.coalesce(*candidates, F.lit(formats[-1]))


def _with_week_dates(sheets: DataFrame, formats: Sequence[str]) -> DataFrame:
    date_exprs = [
        F.when(F.col("date_format") == fmt, _parse_header_dates(fmt)) for fmt in formats
    ]
    return with_column_once(sheets, "week_dates", F.coalesce(*date_exprs))


def _count_numeric_cells(sheets: DataFrame) -> DataFrame:
    def count_in_column(name: Column, position: Column) -> Column:
        numeric_records = F.filter(
            "records", lambda record: is_numeric(F.get(record, position))
        )
        return (
            F.when(name.isin(*SHEET_HEADERS), 0)
            .otherwise(F.size(numeric_records))
            .cast("bigint")
        )

    return sheets.withColumn("numeric_cells", F.transform("header", count_in_column))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.expr("0L"), lambda total, count: total + count)
