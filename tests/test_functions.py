"""Tests for column expressions. The invalid and malformed strings are synthetic."""

import csv
import io
import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesloom.functions import cells, dates, statistics
from salesloom.functions.csv_text import csv_fields, csv_records
from salesloom.functions.ratios import rounded_ratio
from salesloom.operators.derive import with_derived_columns
from tests.support.rows import fact, make_df, make_staged_df, make_texts_df, values
from tests.support.slow_models import t_p_value


def assert_maps_values(spark, column_fn, expected: dict):
    rows = (
        make_texts_df(spark, expected)
        .select("text", column_fn(F.col("text")))
        .collect()
    )
    assert dict(rows) == expected


def test_is_numeric_accepts_only_plain_ascii_numbers(spark):
    valid = [
        "0",
        "-3.5",
        "+7",
        ".5",
        "5.",
        "1e3",
        "2.5E-1",
        " 18 ",
        "inf",
        "-Infinity",
        "+INF",
    ]
    invalid = [
        "",
        " ",
        ".",
        "1,234",
        "$5",
        "NaN",
        "1d",
        "1f",
        "0x10",
        "１２",
        "1 2",
        "5\n",
        "\t5",
        "1e",
    ]
    assert_maps_values(
        spark,
        cells.is_numeric,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_to_decimal_rounds_half_away_from_zero_and_nulls_invalid_or_overflowing_values(
    spark,
):
    expected = {
        "19.995": Decimal("20.00"),
        "-19.995": Decimal("-20.00"),
        "1.9995e1": Decimal("20.00"),
        " 18 ": Decimal(18),
        "9999999999.99": Decimal("9999999999.99"),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        **dict.fromkeys(["9999999999.995", "1e+16", "1e999999999999", "9" * 500]),
        **dict.fromkeys(["inf", "tbd", None]),
    }
    assert_maps_values(
        spark, lambda text: cells.to_decimal(text, "decimal(12,2)"), expected
    )


def test_to_whole_number_accepts_only_integers_in_range(spark):
    expected = {
        "25": 25,
        "25.0": 25,
        " 25 ": 25,
        "2.5e1": 25,
        "-1": -1,
        "2147483647": 2**31 - 1,
    }
    invalid = ["31.5", "25.0000000000000000001", "40s", "inf", "2147483648", "", None]
    assert_maps_values(spark, cells.to_whole_number, expected | dict.fromkeys(invalid))


def test_missing_tokens_match_exactly(spark):
    unchanged = {text: text for text in ["na", "NA ", "NaN", "NULL", " "]}
    missing = dict.fromkeys(["", "NA", "N/A", "null", "None", "nan", None])
    assert_maps_values(spark, cells.null_if_missing, unchanged | missing)


def test_parse_date_strict_requires_exact_format_match(spark):
    invalid = [
        "2015-3-1",
        "2015-02-30",
        " 2015-03-01",
        "+12015-03-01",
        "2015-03-01 00:00:00",
    ]
    expected = {"2015-03-01": date(2015, 3, 1), **dict.fromkeys(invalid)}
    assert_maps_values(
        spark, lambda text: dates.parse_date_strict(text, "yyyy-MM-dd"), expected
    )


def test_parse_date_strict_preserves_date_for_midnight_in_dst_gap(spark):
    expected = {"2015-10-18 00:00:00": date(2015, 10, 18)}
    assert_maps_values(
        spark,
        lambda text: dates.parse_date_strict(text, "yyyy-MM-dd HH:mm:ss"),
        expected,
    )


def test_parses_excel_serial_dates(spark):
    expected = {"42064": date(2015, 3, 1), "42064.75": date(2015, 3, 1)}
    assert_maps_values(
        spark,
        dates.serial_date,
        expected | dict.fromkeys(["-1", "9999999", "wk 3", ""]),
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2016, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    df = make_df(spark, [fact(loaded_at=ts) for ts in timestamps])
    assert values(df, dates.utc_date("loaded_at")) == [
        (ts.date(),) for ts in timestamps
    ]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.lists(st.text(alphabet='a é,"\r\n\\', max_size=6), min_size=1, max_size=5)
    ),
    st.sampled_from(["\n", "\r\n"]),
)
@example([['"x",\n' * 50_000, "y" * 200_000]], "\n")
def test_csv_write_and_parse_round_trip(spark, records, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    df = make_texts_df(spark, ["\ufeff" + buffer.getvalue()])
    assert (
        df.select(F.transform(csv_records(F.col("text")), csv_fields)).first()[0]
        == records
    )


def test_quote_in_unquoted_csv_field_is_literal(spark):
    expected = {'5" nail,1\n\nx,"y"': [['5" nail', "1"], ["x", "y"]]}
    assert_maps_values(
        spark, lambda text: F.transform(csv_records(text), csv_fields), expected
    )


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**7), 10**7), st.integers(-(10**12), 10**12)),
        min_size=1,
    )
)
def test_rounded_ratio_is_exact_at_and_near_ties(spark, cases):
    pairs = [
        (
            Decimal(multiplier * (2 * floor_hundredths + 1) + offset).scaleb(-6),
            Decimal(200 * multiplier).scaleb(-6),
        )
        for floor_hundredths, multiplier in cases
        for offset in (-1, 0, 1)
    ]
    columns = [pa.array(column, pa.decimal128(28, 6)) for column in zip(*pairs)]
    df = spark.createDataFrame(pa.table(columns, ["a", "b"]))

    def compute_expected_ratios(numerator: Decimal, denominator: Decimal) -> tuple:
        if not denominator:
            return None, None
        hundredths = 100 * Fraction(numerator) / Fraction(denominator)
        half_away_from_zero = math.copysign(
            math.floor(abs(hundredths) + Fraction(1, 2)), hundredths
        )
        return half_away_from_zero / 100, round(hundredths) / 100

    actual = values(
        df, rounded_ratio("a", "b"), rounded_ratio("a", "b", half_even=True)
    )
    assert actual == [compute_expected_ratios(a, b) for a, b in pairs]


def test_row_margins(spark):
    amounts = [
        (800, 799),
        (800, 797),
        (800, 801),
        (0, 5),
        (5, None),
        (-8, -6),
        (10**6, 10**6 + 1),
    ]
    df = make_staged_df(
        spark, [fact(revenue=revenue, cost=cost) for revenue, cost in amounts]
    )
    margins = [margin for (margin,) in values(df, "margin_pct")]
    assert margins == [0.12, 0.38, -0.12, None, None, 25.0, 0.0]
    assert math.copysign(1, margins[-1]) == 1


def test_margin_does_not_overflow_for_extreme_amounts(spark):
    df = make_staged_df(spark, [fact(revenue="0.01", cost="-9999999999.99")])
    assert values(df, "gross_profit", "margin_pct") == [(1e10, 1e14)]


def test_calendar_columns_at_year_boundary(spark):
    weeks = [date(2014, 12, 28), date(2014, 12, 29), date(2016, 1, 3), None]
    df = make_staged_df(spark, [fact(week_start_date=week) for week in weeks])
    assert values(
        df, "sale_year", "sale_quarter", "month_name", "year_month", "week_num"
    ) == [
        (2014, 4, "December", "2014-12", 52),
        (2014, 4, "December", "2014-12", 1),
        (2016, 1, "January", "2016-01", 53),
        (None,) * 5,
    ]


def test_age_band_upper_bounds_are_inclusive(spark):
    band_by_age = {
        0: None,
        1: "17-24",
        24: "17-24",
        25: "25-34",
        64: "55-64",
        65: "65+",
        120: "65+",
    }
    band_by_age |= {121: None, None: None}
    df = make_staged_df(spark, [fact(customer_age=age) for age in band_by_age])
    assert dict(values(df, "customer_age", "age_band")) == band_by_age


def test_age_bands_and_cities_are_configurable(spark):
    facts_df = make_df(
        spark, [fact(state="O'Hare", customer_age=9), fact(state="Miami")]
    )
    derived_df = with_derived_columns(
        facts_df, age_bands={"child's": 17, "adult": 99}, cities=["O'Hare"]
    )
    assert values(derived_df, "age_band", "geo_flag") == [
        ("child's", "City Filed as State"),
        ("adult", "Clean"),
    ]


@pytest.mark.parametrize(
    ("t", "degrees"), [(0, 5), (2.1213, 3), (-1, 1), (9.5, 18), (40, 77)]
)
def test_student_t_p_value_matches_reference(spark, t, degrees):
    p_value = (
        spark.range(1)
        .select(statistics.student_t_p_value(f"{t}D", str(degrees)))
        .first()[0]
    )
    assert p_value == pytest.approx(t_p_value(t, degrees), rel=1e-9, abs=0)


def test_student_t_critical_95_has_five_percent_p_value(spark):
    for degrees, critical_value in values(
        spark.range(1, 60), "id", statistics.student_t_critical_95("id")
    ):
        assert t_p_value(critical_value, degrees) == pytest.approx(0.05, abs=2e-4)
