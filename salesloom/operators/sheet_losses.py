"""Loaded and dropped counts for the non-blank cells of each input sheet.

Counts are computed on the decoded sheet's arrays, so individual cells are not exploded or shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.cells import is_numeric, null_if_missing
from salesloom.operators.common import with_column_once
from salesloom.operators.reshape import NULLABLE_KEYS
from salesloom.operators.week_dates import undated_cells
from salesloom.schema import MEASURE_LABELS, SHEET_HEADERS
from salesloom.sources.sheets import FILE_COLUMNS, is_accepted

# A cell is counted under the first drop reason that applies. If none applies, it is loaded.
DROPPED_CELL_COLUMNS = (
    "junk_cells",
    "undated_cells",
    "null_key_cells",
    "unknown_measure_cells",
)
COUNT_COLUMNS = (*DROPPED_CELL_COLUMNS, "loaded_cells", "null_key_rows")


def count_cells_by_outcome(dated_sheets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per file with its identifiers, `extra_columns`, status and `COUNT_COLUMNS`.

    Only cells in week columns are counted, excluding blanks and missing-value tokens.
    `null_key_rows` counts the rows containing `null_key_cells`, and `missing_measures` lists the
    measures with no loaded cell. All metrics are null for a rejected file.
    """
    positions = {
        column: F.array_position("header", name).cast("int") - 1
        for name, column in SHEET_HEADERS.items()
    }
    sheets = dated_sheets.withColumns(positions).withColumn(
        "is_week", F.transform("header", lambda name: ~name.isin(*SHEET_HEADERS))
    )
    sheets = with_column_once(sheets, "undated", undated_cells(F.col("week_dates")))
    records = sheets.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    )
    week_values = F.zip_with(
        "record",
        "is_week",
        lambda text, is_week: F.when(is_week, null_if_missing(text)),
    )
    dated_values = F.filter(
        "record",
        lambda text, index: is_numeric(text) & F.get("week_dates", index).isNotNull(),
    )
    required_keys = [
        null_if_missing(F.get("record", name))
        for name in positions
        if name not in NULLABLE_KEYS
    ]
    group_columns = [*extra_columns, *FILE_COLUMNS, "status", "missing_columns"]
    record_counts = records.select(
        *group_columns,
        F.expr("if(record_no = 0, undated, 0) AS undated"),
        F.array_size(F.array_compact(week_values)).alias("filled"),
        F.array_size(dated_values).alias("dated"),
        (F.size(F.array_compact(F.array(*required_keys))) == len(required_keys)).alias(
            "keyed"
        ),
        F.get("record", "measure_name").alias("measure"),
    )

    def count_dated_cells(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("dated"))))

    has_keys = F.col("keyed")
    is_known_measure = F.col("measure").isin(*MEASURE_LABELS)
    missing_measures = (
        F.when(count_dated_cells(has_keys & (F.col("measure") == name)) == 0, name)
        for name in MEASURE_LABELS
    )
    metrics = {
        "junk_cells": F.expr("zeroifnull(sum(filled - dated - undated))"),
        "undated_cells": F.expr("zeroifnull(sum(undated))"),
        "null_key_cells": count_dated_cells(~has_keys),
        "unknown_measure_cells": count_dated_cells(has_keys & ~is_known_measure),
        "loaded_cells": count_dated_cells(has_keys & is_known_measure),
        "null_key_rows": F.expr("count_if(dated > 0 AND NOT keyed)"),
        "missing_measures": F.concat_ws(",", *missing_measures),
    }
    return record_counts.groupBy(*group_columns).agg(
        *(F.when(is_accepted(), metric).alias(name) for name, metric in metrics.items())
    )


def dropped_cell_report(
    cell_counts: DataFrame, facts: DataFrame, source_keys: list[str]
) -> DataFrame:
    """Add each accepted file's `fact_rows` and `voided_amounts` to `count_cells_by_outcome` rows."""
    fact_counts = facts.groupBy(*source_keys).agg(
        F.count("*").alias("fact_rows"), F.sum("voided_amounts").alias("voided_amounts")
    )
    return cell_counts.join(fact_counts, source_keys, "left").select(
        *source_keys,
        "file_name",
        is_accepted().alias("accepted"),
        *COUNT_COLUMNS,
        "missing_measures",
        *(
            F.when(is_accepted(), F.zeroifnull(name)).alias(name)
            for name in fact_counts.columns[-2:]
        ),
    )
