"""Tests for ingesting sheets, workbooks and fact lines. The malformed files are synthetic."""

from collections import Counter
from datetime import date
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesloom.errors import MissingColumnsError, MissingInputError
from salesloom.kernels import xlsx
from salesloom.operators import reshape
from salesloom.operators.week_dates import parse_csv_block_week_dates, week_headers
from salesloom.plans import folder_etl
from salesloom.plans.folder_etl import (
    csv_sheets,
    sheets_to_facts,
    load_sheets,
    read_workbook_sheets,
)
from salesloom.plans.sheet_etl import run_sheet_etl
from salesloom.queries import fact_steps, ingest
from salesloom.schema import FACT_COLUMNS
from salesloom.session import with_settings
from salesloom.sources.csv_files import write_csv
from salesloom.sources.fact_lines import parse_fact_lines
from salesloom.sources.large_files import (
    read_numbered_lines,
    read_sheet_blocks,
    sheet_blocks,
)
from salesloom.sources.sheets import (
    decode_csv_sheets,
    decode_workbooks,
    summarize_file_validation,
)
from tests.support import slow_ingest as slow
from tests.support.compare import assert_same_rows
from tests.support.files import (
    LABEL_HEADERS,
    SEGMENT,
    SMALL_SHEET,
    split_csv_cells,
    sheet,
    workbook,
)
from tests.support.rows import make_files_df, make_texts_df, values


@pytest.fixture(scope="module")
def slow_csv(medium_dir):
    return [slow.read_csv_sheet(file) for file in slow.table(medium_dir, "sheet_files")]


@pytest.fixture(scope="module")
def slow_workbooks(medium_dir):
    return [
        slow.read_workbook(file) for file in slow.table(medium_dir, "workbook_files")
    ]


def accepted(sheets):
    return [ref_sheet for ref_sheet in sheets if ref_sheet.status == "accepted"]


def test_file_validation_matches_reference(spark, medium_dir, slow_csv):
    expected = [
        (ref_sheet.file["file_id"], ref_sheet.file["file_name"], ref_sheet.status)
        + (
            (
                ",".join(ref_sheet.absent)
                if ref_sheet.status == "missing_columns"
                else None
            ),
        )
        + (
            (len(ref_sheet.weeks), len(ref_sheet.records))
            if ref_sheet.status == "accepted"
            else (None, None)
        )
        for ref_sheet in slow_csv
    ]
    assert_same_rows(ingest.sheet_file_check(spark, medium_dir).collect(), expected)


def test_required_and_renamed_columns_match_reference(spark, medium_dir, slow_csv):
    incomplete_sheets = [
        ref_sheet for ref_sheet in slow_csv if ref_sheet.status == "missing_columns"
    ]
    missing_columns = [
        (ref_sheet.file["file_id"], name)
        for ref_sheet in incomplete_sheets
        for name in ref_sheet.absent
    ]
    assert_same_rows(
        fact_steps.required_columns(spark, medium_dir).collect(), missing_columns
    )
    column_mappings = [
        (ref_sheet.file["file_id"], ref_sheet.header.index(name) + 1, name, column)
        for ref_sheet in accepted(slow_csv)
        for name, column in zip(slow.REQUIRED_HEADERS, reshape.ROW_LABEL_COLUMNS)
    ]
    assert_same_rows(
        fact_steps.rename_columns(spark, medium_dir).collect(), column_mappings
    )


def test_week_dates_match_reference(spark, medium_dir, slow_csv):
    expected = [
        (
            ref_sheet.file["file_id"],
            col_idx + 1,
            ref_sheet.header[col_idx],
            ref_sheet.numbers_below(col_idx),
        )
        + (ref_sheet.date_format, ref_sheet.dates[col_idx])
        for ref_sheet in accepted(slow_csv)
        for col_idx in ref_sheet.weeks
    ]
    assert_same_rows(ingest.week_header_dates(spark, medium_dir).collect(), expected)
    numeric_cell_counts = Counter()
    for _, _, header, count, _, week in expected:
        numeric_cell_counts[header, week] += count
    populated_headers = [
        (*key, count) for key, count in numeric_cell_counts.items() if count
    ]
    assert_same_rows(
        fact_steps.parse_week_dates(spark, medium_dir).collect(), populated_headers
    )


@pytest.mark.parametrize(
    ("scan", "etl", "sheets"),
    [
        (fact_steps.wide_csv_scan, ingest.csv_sheet_folder_etl, "slow_csv"),
        (fact_steps.wide_excel_scan, ingest.workbook_folder_etl, "slow_workbooks"),
    ],
)
def test_cells_and_facts_match_reference(spark, medium_dir, request, scan, etl, sheets):
    sheets = request.getfixturevalue(sheets)
    expected_cells = [
        (ref_sheet.file["file_id"], *labels, ref_sheet.header[col_idx], text)
        for ref_sheet in sheets
        for labels, col_idx, text in ref_sheet.cells()
    ]
    assert_same_rows(scan(spark, medium_dir).collect(), expected_cells)
    assert_same_rows(
        etl(spark, medium_dir).collect(),
        [fact for ref_sheet in sheets for fact in ref_sheet.facts()],
    )


@pytest.mark.parametrize("query", [ingest.staging_load, fact_steps.fact_csv_scan])
def test_staged_lines_match_reference(spark, medium_dir, query):
    expected = slow.stage_lines(slow.table(medium_dir, "fact_lines"))
    assert_same_rows(query(spark, medium_dir).collect(), expected)


def test_every_line_except_first_header_is_staged_or_rejected(spark, medium_dir):
    lines = slow.table(medium_dir, "fact_lines")
    staged_keys = {row[:2] for row in slow.stage_lines(lines)}
    expected_rejected_keys = {
        (line["file_id"], line["line_no"]) for line in lines if line["line_no"] > 1
    } - staged_keys
    rejected_df = fact_steps.rejected_fact_lines(spark, medium_dir)
    assert_same_rows(values(rejected_df, "file_id", "line_no"), expected_rejected_keys)


def test_malformed_lines_are_rejected_with_a_reason(spark):
    valid_line = f"{SEGMENT},2015-03-01,inf,2,19.995,tbd,"
    expected_reasons = {
        ",".join(FACT_COLUMNS): "header",
        "": "empty_line",
        valid_line[:-1]: "too_few_fields",
        valid_line + ",": "too_many_fields",
        valid_line.replace("03-01", "02-30"): "bad_date",
    }
    lines_df = make_texts_df(spark, [valid_line, *expected_reasons]).selectExpr(
        "1 AS file_id", "2 AS line_no", "text AS line_text"
    )
    facts_df, rejected_df = parse_fact_lines(lines_df)
    assert values(facts_df, *FACT_COLUMNS[-5:]) == [(None, 2, 20, None, None)]
    assert dict(values(rejected_df, "line_text", "reason")) == expected_reasons


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name, count in {"a.csv": 900, "b.csv": 3}.items():
        (tmp_path / name).write_text(
            "".join(f"{name}:{line_no}\n" for line_no in range(1, count + 1))
        )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = values(
            read_numbered_lines(spark, [str(tmp_path)]).drop("file_id", "received_at")
        )
    assert len(lines) == 903
    assert all(text == f"{name}:{line_no}" for name, line_no, text in lines)


def test_block_and_whole_file_reads_produce_same_facts(spark, tmp_path):
    # In isolation, the early blocks would infer a different date format than the whole file.
    single_line_records = [f"{SEGMENT},Cost,{n}," for n in range(20)]
    multiline_records = [
        f'F,30,Boats,Oars,"a\r\n\r\n""{n % 7}""\nb",Aland,Revenue,,{n}'
        for n in range(60)
    ]
    content = "\r\n".join(
        [
            "\ufeffjunk",
            "",
            f"{LABEL_HEADERS},2015-03-01,3/8/2015",
            *single_line_records,
            *multiline_records,
        ]
    )
    (tmp_path / "large.csv").write_bytes(content.encode())
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        disk_blocks_df = read_sheet_blocks(spark, [str(tmp_path)], lines_per_block=7)
    files_df = make_files_df(spark, ("large.csv", content))
    expected_df = sheets_to_facts(csv_sheets(files_df)).drop("file_id")
    assert expected_df.count() == 7
    block_col = F.explode(
        sheet_blocks(F.col("content").cast("string"), records_per_block=7)
    )
    for blocks_df in (disk_blocks_df, files_df.withColumn("content", block_col)):
        assert blocks_df.count() > 10
        facts_df = sheets_to_facts(
            parse_csv_block_week_dates(decode_csv_sheets(blocks_df))
        ).drop("file_id")
        assert_same_rows(facts_df.collect(), expected_df.collect())


def test_large_files_are_loaded_or_quarantined_like_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_etl, "MAX_WHOLE_FILE_BYTES", 1000)
    large_csv = sheet("2015-03-01,Total", *["1,1"] * 5000)
    files = {
        "small.csv": sheet("3/1/2015", "7"),
        "a+b [1] 5%.csv": large_csv,
        "large.bak": large_csv,
    }
    (tmp_path / "landing").mkdir()
    for name, content in files.items():
        (tmp_path / "landing" / name).write_text(content)
    (tmp_path / "landing" / "long.xlsx").write_bytes(
        workbook(split_csv_cells(large_csv)[:-1])
    )
    result = folder_etl.run_folder_etl(
        spark, str(tmp_path / "landing"), str(tmp_path / "out"), guess_dates=True
    )
    assert sorted(values(result.facts, "revenue")) == [(7,), (4999,), (5000,)]
    assert values(result.quarantine, "file_name", "reason") == [
        ("large.bak", "bad_suffix")
    ]
    assert (*result.counts[:4], result.health.total_rows) == (3, 1, 0, 9999, 3)


def test_small_sheet_produces_expected_facts(spark):
    cells_df = reshape.unpivot_sheets(
        csv_sheets(make_files_df(spark, ("s.csv", SMALL_SHEET)))
    )
    assert reshape.numeric_cells(cells_df).count() == 17
    facts_df = reshape.pivot_measures(cells_df, ["file_id"])
    assert_same_rows(
        values(facts_df, "sub_category", "revenue", "cost"),
        [
            ("Helmets", 100.0, 60.0),
            ("Helmets", 300.0, None),
            ("Road Bikes", 400.0, 410.0),
        ]
        + [
            ("Caps", 20.0, None),
            ("Caps", 30.0, None),
            ("Socks", 10.0, None),
            ("Socks", None, None),
        ]
        + [("Touring Bikes", 500.0, None), ("Touring Bikes", 0.0, None)],
    )
    assert reshape.pivot_measures(cells_df, ["file_id"], nullable_keys=()).count() == 8


def test_infinite_or_overflowing_sums_are_null(spark):
    weeks = ",".join(f"2015-03-0{day}" for day in range(1, 7))
    content = sheet(
        weeks, "inf,9e11,1e13,1e30,0.0000004,123456789012.123456", "5,9e11,-1e13,5,4e-7"
    )
    facts_df = sheets_to_facts(
        csv_sheets(make_files_df(spark, ("s.csv", content)))
    ).orderBy("week_start_date")
    revenues = [
        row.revenue if row.revenue is None else str(row.revenue)
        for row in facts_df.collect()
    ]
    assert revenues == [None, None, "0.000000", None, "0.000001", "123456789012.123456"]


def test_differently_formatted_ages_produce_separate_facts(spark):
    content = (
        sheet("2015-03-01", "1")
        + f"\n{SEGMENT.replace('30', '30.0')},Revenue,2,surplus"
    )
    facts_df = sheets_to_facts(csv_sheets(make_files_df(spark, ("s.csv", content))))
    assert sorted(values(facts_df, "customer_age", "revenue")) == [(30, 1), (30, 2)]


def test_csv_validation_reports_first_failed_check(spark):
    valid_csv = sheet("2015-03-01,Notes", "1,2")
    files_df = make_files_df(
        spark,
        ("no suffix", valid_csv),
        (
            "LOUD.CSV",
            '\ufeff"two\nlines"\r\n\r\n' + valid_csv.partition("\n")[2] + "\r\n\r\n",
        ),
        ("old.csv.bak", ""),
        ("empty.csv", ""),
        ("junk only.csv", "junk\n\n"),
        (
            "misspelt.csv",
            valid_csv.replace("State", "state").replace("Customer Age", "Age"),
        ),
        ("header only.csv", f"junk\n{LABEL_HEADERS}"),
    )
    validation_df = (
        summarize_file_validation(decode_csv_sheets(files_df))
        .orderBy("file_id")
        .drop("file_id", "file_name")
    )
    assert values(validation_df) == [
        ("accepted", None, 2, 1),
        ("accepted", None, 2, 1),
        ("bad_suffix", None, None, None),
        ("no_header", None, None, None),
        ("no_header", None, None, None),
        ("missing_columns", "Customer Age,State", None, None),
        ("accepted", None, 0, 0),
    ]


def test_date_format_is_rejected_only_if_over_half_of_numeric_cells_are_undated(spark):
    weeks = "2015-03-01 00:00:00,2015-03-08,3/15/2015"
    cases = [["1,1,"], ["1,1,", ",1,x"], ["1,1,1", ",,1"], [",,"]]
    files_df = make_files_df(spark, *(("s.csv", sheet(weeks, *rows)) for rows in cases))
    dated_headers_df = (
        week_headers(csv_sheets(files_df))
        .filter("week_start_date IS NOT NULL")
        .orderBy("file_id")
    )
    assert values(dated_headers_df, "date_format", "column_no") == [
        ("yyyy-MM-dd HH:mm:ss", 8),
        ("yyyy-MM-dd", 9),
        ("M/d/yyyy", 10),
        ("yyyy-MM-dd HH:mm:ss", 8),
    ]


def test_workbook_and_equivalent_csv_produce_same_facts(spark):
    serial_date_csv = SMALL_SHEET.replace("2014-12-28", "42001").replace(
        "Sales extract", ""
    )
    workbook_df = read_workbook_sheets(
        make_files_df(spark, ("s.XLSX", workbook(split_csv_cells(serial_date_csv))))
    )
    csv_df = csv_sheets(make_files_df(spark, ("s.csv", SMALL_SHEET)))
    assert_same_rows(
        sheets_to_facts(workbook_df).collect(), sheets_to_facts(csv_df).collect()
    )


def test_parses_workbook_cell_types(spark):
    cells = [
        "><f>2*3</f><v>6</v>",
        't="e"><v>#REF!</v>',
        't="inlineStr"><is><r><t>1</t></r><r><t>2</t></r><rPh><t>9</t></rPh></is>',
        't="str"><f>A1</f><v> 7 </v>',
        't="b"><v>1</v>',
        "><v>148.19999999999999</v>",
    ]
    padding = [""] * 30
    header = [
        *LABEL_HEADERS.split(","),
        *padding,
        *(str(40602 + 7 * week) for week in range(6)),
    ]
    content = workbook(
        [["junk"], header, [*SEGMENT.split(","), "Revenue", *padding, *cells]],
        properties='<workbookPr date1904="1"/>',
    )
    facts_df = sheets_to_facts(
        read_workbook_sheets(make_files_df(spark, ("s.xlsx", content)))
    )
    assert sorted(values(facts_df, "week_start_date", "revenue")) == [
        (date(2015, 3, 1), 6),
        (date(2015, 3, 15), 12),
        (date(2015, 3, 22), 7),
        (date(2015, 4, 5), 148.2),
    ]


def test_only_numeric_header_cells_are_parsed_as_serial_dates(spark):
    year_text_cell = 't="inlineStr"><is><t>2015</t></is>'
    rows = [
        ["junk"],
        [*LABEL_HEADERS.split(","), year_text_cell, "42064"],
        [*SEGMENT.split(","), "Revenue", "1", "2"],
    ]
    facts_df = sheets_to_facts(
        read_workbook_sheets(make_files_df(spark, ("s.xlsx", workbook(rows))))
    )
    assert values(facts_df, "week_start_date", "revenue") == [(date(2015, 3, 1), 2)]


def test_large_worksheet_is_read_in_blocks_but_fully_rejected_if_last_row_is_corrupt(
    spark,
):
    content = workbook(
        [*split_csv_cells(sheet("42064", *["1"] * 4500)), ['t="s"><v>9999999</v>']]
    )
    _, _, first_block = next(xlsx.read_first_sheet_blocks(content, ()))
    assert len(first_block) == 2000
    decoded_df = decode_workbooks(make_files_df(spark, ("s.xlsx", content)))
    assert values(decoded_df, "status") == [("unreadable",)]


def test_invalid_workbooks_are_rejected_without_failing_the_job(spark):
    valid_xlsx = workbook(split_csv_cells(sheet("42064", "5")))
    files_df = make_files_df(
        spark,
        ("good.xlsx", valid_xlsx),
        ("good.xlsx.tmp", valid_xlsx),
        ("cut.xlsx", valid_xlsx[:-40]),
        ("empty.xlsx", b""),
        ("bad index.xlsx", workbook([["junk"], ['t="s"><v>99</v>']])),
        ("bad markup.xlsx", workbook([["junk"], ["><v>"]])),
        ("one row.xlsx", workbook([["junk"]])),
        (
            "stateless.xlsx",
            workbook(split_csv_cells(sheet("42064", "5").replace("State", ""))),
        ),
    )
    statuses = [
        row.status for row in decode_workbooks(files_df).orderBy("file_id").collect()
    ]
    assert statuses == [
        "accepted",
        "bad_suffix",
        *["unreadable"] * 4,
        "no_header",
        "missing_columns",
    ]


def test_folder_load_quarantines_files_reports_counts_and_overwrites_output(
    spark, tmp_path
):
    load_sheets(
        csv_sheets(make_files_df(spark, ("old.csv", SMALL_SHEET))), str(tmp_path)
    )
    files_df = make_files_df(
        spark, ("a.csv", sheet("2015-03-01,Total", "1,1", "2,")), ("b.txt", "")
    )
    result = load_sheets(csv_sheets(files_df), str(tmp_path))
    assert values(result.facts, "revenue", "year_month", "age_band") == [
        (3, "2015-03", "25-34")
    ]
    assert values(result.quarantine, "file_name", "reason") == [("b.txt", "bad_suffix")]
    incremented_counters = {
        name for name, count in result.counts.asDict().items() if count == 1
    }
    assert incremented_counters == {
        "accepted_files",
        "refused_files",
        "undated_cells",
        "files_lacking_measures",
    }
    assert sum(result.counts) == 4


def write_wide_sheet(path, header: str, *rows: str) -> str:
    records = [[text or None for text in row.split(",")] for row in rows]
    table = pa.table(
        [pa.array(column, pa.string()) for column in zip(*records)], header.split(",")
    )
    pq.write_table(table.append_column("sheet_id", pa.array([1] * len(rows))), path)
    return str(path)


def test_sheet_etl_reports_dropped_cells_and_still_writes_output(spark, tmp_path):
    source_path = write_wide_sheet(
        tmp_path / "wide.parquet",
        f"{LABEL_HEADERS},w_2015_03_01,3/8/2015,No. `sold`",
        f"{SEGMENT},Revenue,5,x,2",
        f"{SEGMENT.replace('30', '30.0')},Revenue,6,7,",
        f"{SEGMENT.replace('F', '')},Cost,1,,",
    )
    result = run_sheet_etl(spark, source_path, str(tmp_path / "new" / "facts"))
    assert sorted(values(result.facts, "revenue", "week_num")) == [
        (5, 9),
        (6, 9),
        (7, 10),
    ]
    assert result.losses.asDict() == {
        "raw_rows": 3,
        "null_key_rows": 1,
        "blank_cells": 3,
        "junk_cells": 1,
        "null_key_cells": 1,
        "undated_cells": 1,
        "kept_cells": 3,
        "sheets_lacking": {
            "Cost": 1,
            "Quantity": 1,
            "Revenue": 0,
            "Unit Cost": 1,
            "Unit Price": 1,
        },
    }
    assert result.health.duplicate_rows == 1


def test_sheet_etl_raises_before_writing_on_invalid_input(spark, tmp_path):
    output_dir = tmp_path / "facts"
    with pytest.raises(MissingInputError):
        run_sheet_etl(spark, str(tmp_path / "nowhere"), str(output_dir))
    source_path = write_wide_sheet(
        tmp_path / "wide.parquet",
        LABEL_HEADERS.partition(",State")[0],
        "F,30,Boats,Oars",
    )
    with pytest.raises(MissingColumnsError, match="state, country, measure_name"):
        run_sheet_etl(spark, source_path, str(output_dir))
    assert not output_dir.exists()


def test_csv_file_round_trip_is_lossless(spark, tmp_path):
    special_chars = ' \t,"\r\n\\#\x00\ufeffé\U0001f6f6NA'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    df = make_texts_df(spark, [*texts, None]).selectExpr(
        "text AS a", "1 AS b", "text AS c"
    )
    assert Counter(write_csv(df, str(tmp_path)).collect()) == Counter(df.collect())
