"""Parse the lines of dealer fact CSV files into typed facts and rejected lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.cells import null_if_missing, to_decimal, to_whole_number
from salesloom.functions.csv_text import csv_fields
from salesloom.functions.dates import parse_date_strict
from salesloom.operators.common import with_column_once
from salesloom.schema import DIMENSIONS, FACT_COLUMNS, MEASURES, STAGED_AMOUNT_TYPE

DATE_FORMAT = "yyyy-MM-dd"
NUMBER_COLUMNS = ("customer_age", *MEASURES)

# Numeric parse outcomes. Malformed values, overflows and fractional ages are 'rejected'.
PARSE_OUTCOMES = ("missing", "infinite", "rejected", "loaded")

# Columns retained only for rejected lines.
_LINE_COLUMNS = ("file_name", "received_at", "line_text")


def validate_fact_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines in one pass, adding `FACT_COLUMNS`, `outcomes` and a rejection `reason`.

    A line is valid if it has exactly the twelve declared fields and a valid week. Any other invalid
    value, including infinity, only nulls its own field. Only rejected lines retain their raw text.
    """
    with_fields = with_column_once(lines, "fields", csv_fields(F.col("line_text")))
    with_week = with_column_once(
        with_fields,
        "week",
        parse_date_strict(_get_field("week_start_date"), DATE_FORMAT),
    )
    reason = (
        F.when(F.col("line_text") == "", "empty_line")
        .when(F.size("fields") < len(FACT_COLUMNS), "too_few_fields")
        .when(F.size("fields") > len(FACT_COLUMNS), "too_many_fields")
        .when(_get_field("week_start_date") == "week_start_date", "header")
        .when(F.isnull("week"), "bad_date")
    )
    measure_fields = F.slice("fields", -len(MEASURES), len(MEASURES))
    amounts = F.transform(
        measure_fields, lambda text: to_decimal(text, STAGED_AMOUNT_TYPE)
    )
    typed = with_week.withColumn("amounts", amounts).withColumns(
        {
            **{
                dimension: null_if_missing(_get_field(dimension))
                for dimension in DIMENSIONS
            },
            "customer_age": to_whole_number(_get_field("customer_age")),
            "week_start_date": F.col("week"),
            **{
                measure: F.get("amounts", index)
                for index, measure in enumerate(MEASURES)
            },
            "reason": reason,
            "line_text": F.when(reason.isNotNull(), F.col("line_text")),
        }
    )
    outcomes = numeric_parse_outcomes(
        {name: _get_field(name) for name in NUMBER_COLUMNS}
    )
    return typed.select(*lines.columns, *FACT_COLUMNS, outcomes, "reason")


def parse_fact_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split numbered lines into typed facts and rejected lines with a `reason`."""
    return split_valid_and_rejected(validate_fact_lines(lines))


def split_valid_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated lines into facts and rejected lines with their file, text and `reason`."""
    facts = validated.filter("reason IS NULL").drop(
        *_LINE_COLUMNS, "outcomes", "reason"
    )
    rejected = validated.filter("reason IS NOT NULL").drop(*FACT_COLUMNS, "outcomes")
    if "line_no" in validated.columns:
        # A header is expected on the first line, but is an error anywhere else.
        rejected = rejected.filter("NOT (reason = 'header' AND line_no = 1)")
    return facts, rejected


def numeric_parse_outcomes(raw_fields: Mapping[str, Column]) -> Column:
    """Build the `outcomes` struct by comparing each raw field with its same-named typed column."""
    outcomes = (
        F.when(F.isnotnull(name), "loaded")
        .when(null_if_missing(text).isNull(), "missing")
        .when(text.rlike(r"\A *[+-]?(?i:inf|infinity) *\z"), "infinite")
        .otherwise("rejected")
        .alias(name)
        for name, text in raw_fields.items()
    )
    return F.struct(*outcomes).alias("outcomes")


def value_accounts(validated: DataFrame, file_column: str = "file_id") -> DataFrame:
    """Count parse outcomes and sum the loaded values for each file and numeric column."""
    valid_filter = "FILTER (WHERE reason IS NULL)"
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count(*) {valid_filter} AS fact_rows"),
            F.expr("count_if(reason = 'bad_date') AS bad_date_lines"),
            *(
                F.expr(
                    f"count_if(outcomes.{name} = '{outcome}') {valid_filter} AS {outcome}_values"
                )
                for outcome in PARSE_OUTCOMES
            ),
            F.expr(f"double(zeroifnull(sum({name}) {valid_filter})) AS loaded_total"),
        )
        for name in NUMBER_COLUMNS
    )
    file_stats = validated.groupBy(file_column).agg(
        F.array(*column_stats).alias("accounts")
    )
    return file_stats.select(file_column, F.inline("accounts"))


def _get_field(column: str) -> Column:
    return F.get("fields", FACT_COLUMNS.index(column))
