"""Unpivot wide sheets into a long-format cell table, then pivot the cells into facts.

A *cell table* has one row per non-blank week cell: a source id, the six dimensions and
`measure_name` as strings, `week_raw`, `week_start_date` and `cell_text`. Building it needs no
shuffle; pivoting it into facts needs one.
"""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.cells import (
    is_numeric,
    null_if_missing,
    to_decimal,
    to_whole_number,
)
from salesloom.operators.common import require_columns
from salesloom.schema import (
    DIMENSIONS,
    MEASURE_LABELS,
    MEASURES,
    SHEET_AMOUNT_TYPE,
    SHEET_HEADERS,
)

ROW_LABEL_COLUMNS = (*DIMENSIONS, "measure_name")

# Facts with a null state are kept so that the audit can report them. The clean table drops them.
NULLABLE_KEYS = ("state",)

# Supported date formats for the week column names of a wide table.
_WEEK_NAME_FORMATS = ("w_%Y_%m_%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%m/%d/%Y")

# Cells are summed with extra precision and scale, and the sum is rounded once.
_CELL_AMOUNT_TYPE = "decimal(32,12)"


def standardise_column_names(wide_df: DataFrame) -> DataFrame:
    """Rename headers such as 'Customer Age' and 'Unit Price' to their snake_case columns."""
    return wide_df.withColumnsRenamed(SHEET_HEADERS | MEASURE_LABELS)


def week_columns(wide_df: DataFrame) -> list[str]:
    """Return all column names except `sheet_id` and the row labels, which are required."""
    id_columns = ("sheet_id", *ROW_LABEL_COLUMNS)
    require_columns(wide_df, id_columns)
    return [column for column in wide_df.columns if column not in id_columns]


def week_cells(wide_df: DataFrame) -> Column:
    """Return each row's week cells as an array of strings."""
    escaped_names = (column.replace("`", "``") for column in week_columns(wide_df))
    cells_sql = ", ".join(f"string(`{column}`)" for column in escaped_names)
    return F.expr(f"CAST(array({cells_sql}) AS array<string>)")


def week_date_at(wide_df: DataFrame, position_column: str) -> Column:
    """Return the date parsed from the column name at a `week_cells` position, or null if none."""
    dates = [_parse_column_name_date(column) for column in week_columns(wide_df)]
    return F.get(_constant_array(dates, "date"), position_column)


def unpivot_wide_table(wide_df: DataFrame) -> DataFrame:
    """Unpivot sheets that share a schema into a cell table, parsing dates from column names."""
    exploded_df = wide_df.select(
        "sheet_id",
        *ROW_LABEL_COLUMNS,
        F.posexplode(week_cells(wide_df)).alias("position", "cell_text"),
    )
    return exploded_df.filter("cell_text IS NOT NULL").select(
        "sheet_id",
        *ROW_LABEL_COLUMNS,
        F.get(_constant_array(week_columns(wide_df), "string"), "position").alias(
            "week_raw"
        ),
        week_date_at(wide_df, "position").alias("week_start_date"),
        "cell_text",
    )


def unpivot_sheets(
    sheets_df: DataFrame, source_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Unpivot decoded files, each with its own column order and `week_dates`, into a cell table.

    If the input has `week_guessed`, `date_guessed` flags the cells whose date was inferred.
    """
    has_guess_flags = "week_guessed" in sheets_df.columns
    label_positions = {
        f"{column}_place": F.array_position("header", name).cast("int")
        for name, column in SHEET_HEADERS.items()
    }
    records_df = sheets_df.withColumns(label_positions).withColumn(
        "record", F.explode_outer("records")
    )
    labelled_df = records_df.withColumns(
        {
            column: null_if_missing(F.try_element_at("record", f"{column}_place"))
            for column in ROW_LABEL_COLUMNS
        }
    )
    exploded_df = labelled_df.select(
        "*", F.posexplode_outer("record").alias("position", "cell_text")
    )
    return exploded_df.filter(
        f"cell_text != '' AND position + 1 NOT IN ({', '.join(label_positions)})"
    ).select(
        *source_columns,
        *ROW_LABEL_COLUMNS,
        F.get("header", "position").alias("week_raw"),
        F.get("week_dates", "position").alias("week_start_date"),
        "cell_text",
        *(
            [F.get("week_guessed", "position").alias("date_guessed")]
            if has_guess_flags
            else []
        ),
    )


def numeric_cells(cells: DataFrame) -> DataFrame:
    """Filter to numeric cells and add `cell_value`. Zeros, negatives and infinities are kept."""
    text = F.col("cell_text")
    return cells.filter(is_numeric(text)).withColumn(
        "cell_value", text.try_cast("double")
    )


def has_required_keys(nullable_keys: Sequence[str] = NULLABLE_KEYS) -> Column:
    """Check that the measure name and all dimensions, except `nullable_keys`, are non-null."""
    required_columns = (
        column for column in ROW_LABEL_COLUMNS if column not in nullable_keys
    )
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in required_columns))


def pivot_measures(
    cells: DataFrame,
    source_columns: Sequence[str] = ("sheet_id",),
    nullable_keys: Sequence[str] = NULLABLE_KEYS,
    *,
    count_voided: bool = False,
) -> DataFrame:
    """Pivot numeric cells into one fact per source, segment and week.

    Duplicate cells are summed, including unit amounts. A measure is null if it has no cells, or if
    its sum is infinite or overflows. An unknown measure creates a fact row but populates no column.
    Segments are grouped by exact text; the age is cast only after aggregation.

    A fact is `date_guessed` if any of its cells is. With `count_voided`, `voided_amounts` counts
    the measures that are null despite having cells.
    """
    valid_df = numeric_cells(cells).filter(
        has_required_keys(nullable_keys) & F.isnotnull("week_start_date")
    )
    extra_aggs = []
    if "date_guessed" in cells.columns:
        extra_aggs.append(F.bool_or("date_guessed").alias("date_guessed"))
    if count_voided:
        presence_flags = (
            F.bool_or(F.col("measure_name") == label) for label in MEASURE_LABELS
        )
        voided_flags = (
            has_cells & _sum_measure(label).isNull()
            for has_cells, label in zip(presence_flags, MEASURE_LABELS)
        )
        extra_aggs.append(
            sum(flag.cast("int") for flag in voided_flags).alias("voided_amounts")
        )
    return sum_cells(valid_df, source_columns, *extra_aggs)


def sum_cells(
    cells: DataFrame, source_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Apply the `pivot_measures` aggregation and any `extra_aggs`, without filtering the cells."""
    amounts_df = cells.withColumn(
        "amount", to_decimal(F.col("cell_text"), _CELL_AMOUNT_TYPE)
    )
    measure_aggs = [
        _sum_measure(label).alias(measure) for label, measure in MEASURE_LABELS.items()
    ]
    facts = amounts_df.groupBy(*source_columns, *DIMENSIONS, "week_start_date").agg(
        *measure_aggs, *extra_aggs
    )
    return facts.withColumn("customer_age", to_whole_number(F.col("customer_age")))


def scrub_infinities(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Cast string or float amounts to decimal. Infinite, invalid and overflowing ones become null.

    Applied to facts reloaded from CSV, since all downstream steps expect decimals.
    """
    casts = {
        name: to_decimal(F.col(name).cast("string"), SHEET_AMOUNT_TYPE)
        for name in columns
    }
    return df.withColumns(casts)


def _sum_measure(measure_label: str) -> Column:
    """Sum one measure. An infinite cell has a null `amount`, which makes the whole sum null."""
    measure_filter = f"FILTER (WHERE measure_name = '{measure_label}')"
    total = f"try_cast(try_sum(amount) {measure_filter} AS {SHEET_AMOUNT_TYPE})"
    return F.expr(f"if(bool_or(amount IS NULL) {measure_filter}, NULL, {total})")


def _parse_column_name_date(column: str) -> str | None:
    for date_format in _WEEK_NAME_FORMATS:
        try:
            return datetime.strptime(column, date_format).date().isoformat()
        except ValueError:
            continue
    return None


def _constant_array(values: list[str | None], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as one JSON string and constant-folded."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
