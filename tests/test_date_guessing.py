"""Tests for inferring dates from week headers in unknown locales."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from salesloom.operators.date_guessing import guess_week_dates
from salesloom.operators.week_dates import week_headers
from salesloom.plans.folder_etl import csv_sheets, load_sheets
from salesloom.queries.ingest import guessed_week_dates, week_header_dates
from salesloom.queries.inputs import read_locale_files
from tests.support.compare import assert_same_rows
from tests.support.files import sheet
from tests.support.rows import make_files_df, values

WEEKS = [date(2015, 3, 1), date(2015, 3, 8)]

# The same two weeks in different export formats. Most headers are ambiguous in isolation.
LOCALE_WEEK_HEADERS = [
    "01.03.2015,08.03.2015",
    "01/03/2015,08/03/2015",
    "3/1/15,3/8/15",
    "1-3-15 0:00,8-3-15 0:00",
    "15/03/01,15/03/08",
    "2015. 03. 01.,2015. 03. 08.",
    "2015年3月1日,2015年3月8日",
    "２０１５/３/１,２０１５/３/８",
    "١/٣/٢٠١٥,٨/٣/٢٠١٥",
    "1/3/2558,8/3/2558",
    "20150301,20150308",
    "01032015,08032015",
    "42064,42071.0",
    "2015-W09-7,2015-W10-7",
    "2015-03-01T00:00:00+01:00,2015-03-08T00:00:00.000Z",
    "01-Mar-15,08-Mar-15",
    '"Sunday, March 1st, 2015","Sunday, March 8th, 2015"',
    "1. März 2015,8. MÄRZ 2015",
    "dim. 1 mars 2015,dim. 8 mars 2015",
    "1 de marzo de 2015,8 de marzo de 2015",
    "2015 mrt 1,2015 mrt 8",
    "w_2015_03_01,3/8/2015 12:00:00 AM",
]


def guesses(spark, *headers: str) -> list[list[tuple]]:
    files_df = make_files_df(
        spark, *(("s.csv", sheet(weeks, "1,1")) for weeks in headers)
    )
    rows = (
        guess_week_dates(week_headers(csv_sheets(files_df)))
        .orderBy("column_no")
        .collect()
    )
    return [
        [
            (r.week_start_date, r.date_source or r.gap_date)
            for r in rows
            if r.file_id == file_id
        ]
        for file_id in range(1, len(headers) + 1)
    ]


def test_all_export_formats_parse_to_same_weeks(spark):
    parsed_weeks = [
        [week for week, _ in sheet_weeks]
        for sheet_weeks in guesses(spark, *LOCALE_WEEK_HEADERS)
    ]
    assert dict(zip(LOCALE_WEEK_HEADERS, parsed_weeks)) == dict.fromkeys(
        LOCALE_WEEK_HEADERS, WEEKS
    )


def test_resolves_ambiguous_header_from_unambiguous_headers(spark):
    for sheet_weeks in guesses(
        spark, "1/3/2015,2015-03-08,2015-03-15", "3/1/2015,2015-03-08,2015-03-15"
    ):
        assert sheet_weeks[0] == (date(2015, 3, 1), "guessed")


def test_weekly_sequence_corrects_mistyped_header_and_day_month_swap(spark):
    expected_weeks = [*WEEKS, date(2015, 3, 15)]
    mistyped_sheet, *other_sheets = guesses(
        spark,
        "3/1/2015,3/8/2015,15/3/2015",
        "01.03.2015,03.08.2015,15.03.2015",
        "01.03.2015,3/8/15,15 MA\u0308RZ 2015",
    )
    assert mistyped_sheet == list(zip(expected_weeks, ["listed", "listed", "guessed"]))
    assert [[week for week, _ in headers] for headers in other_sheets] == [
        expected_weeks,
        expected_weeks,
    ]


def test_suggests_date_only_for_gap_in_weekly_sequence(spark):
    gap, no_gap, no_dates = guesses(
        spark,
        "2015-03-01,wk 10,3/15/2015,Notes,2015-03-29,Total 2015",
        "2015-03-01,31/02/2015,2015-03-08",
        "Notes,99999999999999999999-1-1,2015-W60,Q1 2015",
    )
    assert gap == [
        (date(2015, 3, 1), "listed"),
        (None, date(2015, 3, 8)),
        (date(2015, 3, 15), "guessed"),
        (None, None),
        (date(2015, 3, 29), "listed"),
        (None, None),
    ]
    assert no_gap[1] == (None, None)
    assert set(no_dates) == {(None, None)}


def test_guess_dates_loads_facts_with_unlisted_date_format(spark, tmp_path):
    sheets = csv_sheets(
        make_files_df(spark, ("s.csv", sheet(LOCALE_WEEK_HEADERS[0], "1,2")))
    )
    assert load_sheets(sheets, str(tmp_path)).counts.undated_cells == 2
    result = load_sheets(sheets, str(tmp_path), guess_dates=True)
    assert result.counts.undated_cells == 0
    assert sorted(values(result.facts, "week_start_date", "revenue")) == list(
        zip(WEEKS, [1, 2])
    )


def test_guessed_dates_are_independent_of_column_order(spark, medium_dir):
    headers_df = week_headers(csv_sheets(read_locale_files(spark, medium_dir)))
    reordered_df = headers_df.withColumn("column_no", F.expr("column_no * 37 % 101"))
    columns = ("file_id", "week_raw", "week_start_date")
    assert_same_rows(
        *(values(guess_week_dates(df), *columns) for df in (headers_df, reordered_df))
    )


def test_guessing_preserves_listed_dates_and_adds_only_valid_weeks(spark, medium_dir):
    columns = ("file_id", "column_no", "week_start_date")
    listed = set(values(week_header_dates(spark, medium_dir).select(*columns).dropna()))
    guessed = set(
        values(guessed_week_dates(spark, medium_dir).select(*columns).dropna())
    )
    weeks = {week for _, _, week in listed}
    assert listed < guessed
    assert all(
        (week - min(weeks)) % timedelta(7) == timedelta(0) for _, _, week in guessed
    )
    assert all(min(weeks) <= week <= max(weeks) for _, _, week in guessed)
