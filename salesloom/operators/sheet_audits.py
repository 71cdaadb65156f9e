"""Audits of wide sheets: what the reshape drops, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.cells import is_numeric
from salesloom.operators.reshape import (
    ROW_LABEL_COLUMNS,
    has_required_keys,
    sum_cells,
    week_cells,
    week_columns,
    week_date_at,
)
from salesloom.schema import DIMENSIONS, FACT_COLUMNS, MEASURE_LABELS
from salesloom.sources.storage import materialize

_MEASURE_BITS = {label: 1 << index for index, label in enumerate(MEASURE_LABELS)}


def reshape_counters(wide: DataFrame) -> DataFrame:
    """Return row, cell and fact counts that reconcile each sheet with its reshaped output.

    Facts are counted without being built: a segment's populated weeks are packed into 64-bit
    bitmasks, so one mask per 64 weeks is shuffled instead of one row per fact.
    """
    num_weeks = len(week_columns(wide))
    segment_counts = (
        _unpivot_non_blank_cells(wide)
        .groupBy("sheet_id", *DIMENSIONS, F.expr("position div 64"))
        .agg(
            F.count_if("opens_row").alias("raw_rows"),
            F.count("cell_text").alias("filled"),
            F.count_if("is_number").alias("numbers"),
            F.expr("count_if(is_number AND NOT keyed) AS keyless"),
            F.expr(
                "bit_or(if(is_number AND keyed, shiftleft(1L, position % 64), 0L)) AS weeks"
            ),
        )
    )
    return segment_counts.groupBy("sheet_id").agg(
        F.expr("sum(raw_rows) AS raw_rows"),
        F.expr(f"sum(raw_rows * {num_weeks}) AS total_cells"),
        F.expr("sum(numbers) AS long_rows"),
        F.expr(f"sum(raw_rows * {num_weeks} - filled) AS blank_cells"),
        F.expr("sum(filled - numbers) AS junk_cells"),
        F.expr("sum(keyless) AS null_key_cells"),
        F.expr("sum(bit_count(weeks)) AS fact_rows"),
    )


def reshape_with_drop_counts(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reshape a wide table in one scan, returning materialized facts and one row of drop counts.

    Each row or cell that produces no fact is counted under a single drop reason. `sheets_lacking`
    maps each measure to the number of sheets with no value for it. Dropped cells have their labels
    nulled before the pivot, so they add only a few rows per sheet to its shuffle.
    """
    cells = _unpivot_non_blank_cells(wide).withColumn(
        "week_start_date", week_date_at(wide, "position")
    )
    is_valid = F.expr("is_number AND keyed AND week_start_date IS NOT NULL")
    masked_columns = (*ROW_LABEL_COLUMNS, "week_start_date", "cell_text")
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {bit}" for label, bit in _MEASURE_BITS.items()
    )
    pivoted = sum_cells(
        cells.withColumns(
            {name: F.when(is_valid, F.col(name)) for name in masked_columns}
        ),
        ["sheet_id", "is_number", "keyed"],
        F.expr("count(is_number) AS cells"),
        F.expr("count_if(opens_row) AS opened_rows"),
        F.expr(f"bit_or(CASE measure_name {when_clauses} ELSE 0 END) AS measures"),
    )
    materialized = materialize(pivoted, "facts")
    facts = materialized.filter("week_start_date IS NOT NULL").select(
        "sheet_id", *FACT_COLUMNS
    )
    return facts, _sum_drop_counts(materialized, len(week_columns(wide)))


def missing_measures(wide: DataFrame) -> DataFrame:
    """Return the expected measures with no value in each sheet, and how many rows list them."""
    measure_counts = [
        F.expr(f"""struct('{label}' AS measure_name,
                       count_if(opens_row AND measure_name = '{label}') AS listed_rows,
                       {_measure_count_sql(label)} AS found)""")
        for label in MEASURE_LABELS
    ]
    sheet_counts = (
        _unpivot_non_blank_cells(wide)
        .groupBy("sheet_id")
        .agg(F.array(*measure_counts).alias("tallies"))
    )
    return (
        sheet_counts.select("sheet_id", F.inline("tallies"))
        .filter("found = 0")
        .drop("found")
    )


def rejected_cell_profile(cells: DataFrame) -> DataFrame:
    """Profile the non-numeric values in a cell table by frequency and date range."""
    return (
        cells.filter(~is_numeric(F.col("cell_text")))
        .groupBy("measure_name", "cell_text")
        .agg(
            F.count("*").alias("cells"),
            F.count_distinct("sheet_id").alias("sheets"),
            F.min("week_start_date").alias("first_week"),
            F.max("week_start_date").alias("last_week"),
        )
    )


def _sum_drop_counts(pivoted: DataFrame, num_weeks: int) -> DataFrame:
    sum_cells_where = "sum(cells) FILTER (WHERE {})".format
    count_exprs = {
        "raw_rows": "sum(opened_rows)",
        "null_key_rows": "sum(opened_rows) FILTER (WHERE NOT keyed)",
        "blank_cells": f"sum(opened_rows) * {num_weeks} - sum(cells)",
        "junk_cells": sum_cells_where("NOT is_number"),
        "null_key_cells": sum_cells_where("is_number AND NOT keyed"),
        "undated_cells": sum_cells_where(
            "is_number AND keyed AND week_start_date IS NULL"
        ),
        "kept_cells": sum_cells_where("week_start_date IS NOT NULL"),
    }
    sheet_counts = pivoted.groupBy("sheet_id").agg(
        F.bit_or("measures").alias("measures"),
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
    )
    missing_counts = (
        f"'{label}', count_if(measures & {bit} = 0)"
        for label, bit in _MEASURE_BITS.items()
    )
    return sheet_counts.selectExpr(
        *(f"zeroifnull(sum({name})) AS {name}" for name in count_exprs),
        f"map({', '.join(missing_counts)}) AS sheets_lacking",
    )


def _measure_count_sql(measure_label: str) -> str:
    return f"count_if(is_number AND keyed AND measure_name = '{measure_label}')"


def _unpivot_non_blank_cells(wide: DataFrame) -> DataFrame:
    """Unpivot the non-blank cells, always keeping each row's first cell so rows can be counted."""
    cells = wide.select(
        "sheet_id",
        *ROW_LABEL_COLUMNS,
        has_required_keys().alias("keyed"),
        F.posexplode_outer(week_cells(wide)).alias("position", "cell_text"),
    )
    return cells.withColumns(
        {
            "opens_row": F.expr("coalesce(position, 0) = 0"),
            "is_number": is_numeric(F.col("cell_text")),
        }
    ).filter("opens_row OR cell_text IS NOT NULL")
