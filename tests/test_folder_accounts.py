"""Check that every landed file and cell is accounted for. The malformed files are synthetic."""

import csv
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesloom import cli
from salesloom.functions.csv_text import csv_records
from salesloom.operators.cleaning import build_allow_list
from salesloom.plans import folder_etl
from salesloom.plans.end_to_end import run_landing_folder
from salesloom.plans.warehouse import CLEAN_TABLE
from salesloom.queries import ingest, jobs
from salesloom.schema import FACT_COLUMNS, MEASURES
from salesloom.sources.large_files import read_sheet_blocks
from salesloom.streaming.sheet_ingest import SheetIngest
from tests.support import slow_ingest as slow
from tests.support.compare import assert_same_rows
from tests.support.files import LABEL_HEADERS, sheet
from tests.support.rows import values
from tests.test_jobs import read_exported_rows, reference_clean_sales

AGE_BAND_UPPER_BOUNDS = {
    "17-24": 24,
    "25-34": 34,
    "35-44": 44,
    "45-54": 54,
    "55-64": 64,
    "65+": 120,
}


@pytest.fixture(scope="module")
def sheets(medium_dir):
    sources = [
        ("csv", "sheet_files", slow.read_csv_sheet),
        ("workbook", "workbook_files", slow.read_workbook),
    ]
    return [
        (file_type, reader(file))
        for file_type, table_name, reader in sources
        for file in slow.table(medium_dir, table_name)
    ]


def test_block_reads_preserve_records_with_arbitrary_quoting(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ",", "a", "b", "\n", "\n", "\r\n", "\r"]
    files = {
        f"{n}.csv": "x" + "".join(rng.choices(tokens, k=n % 90)) for n in range(300)
    }
    files["never closed.csv"] = 'junk\nheader\n"open\n' + "a,b\n" * 200
    files["always open at a cut.csv"] = '5" nails\nheader\nx\n' + '"a\nb"\n' * 200
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    records_col = csv_records(F.col("content"))
    whole_files_df = spark.createDataFrame(
        files.items(), "file_name string, content string"
    )
    expected = dict(whole_files_df.select("file_name", records_col).collect())
    blocks_by_file = defaultdict(list)
    blocks_df = read_sheet_blocks(spark, [str(tmp_path)], lines_per_block=2)
    for name, records in blocks_df.select("file_name", records_col).collect():
        blocks_by_file[name].append(records)
    for name, records in expected.items():
        assert {tuple(block[:2]) for block in blocks_by_file[name]} == {
            tuple(records[:2])
        }, repr(files[name])
        assert sorted(
            record for block in blocks_by_file[name] for record in block[2:]
        ) == sorted(records[2:])
    assert (
        max(len(block) for blocks in blocks_by_file.values() for block in blocks) < 10
    )


def test_end_to_end_run_accounts_for_all_files_and_large_sheet_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_etl, "MAX_WHOLE_FILE_BYTES", 1000)
    records = ['F,30,Boats,Sea Kayaks,"North\nShore",Aland,Revenue,1'] * 5000
    files = {
        "nails.csv": "\n".join(['5" nails', f"{LABEL_HEADERS},2015-03-01", *records]),
        "local.csv": sheet("08.03.2015", "7"),
        "_north.csv": sheet("2015-03-01", "1"),
        "empty.csv": "",
        "empty.xlsx": "",
        ".later/a.csv": sheet("2015-03-01", "1"),
    }
    landing_dir = tmp_path / "landing"
    work_dir = tmp_path / "work"
    (landing_dir / ".later").mkdir(parents=True)
    for name, content in files.items():
        (landing_dir / name).write_text(content)
    allow_list = build_allow_list(spark, ["Sea Kayaks"])
    warehouse = run_landing_folder(
        spark, str(landing_dir), allow_list, str(work_dir), guess_dates=True
    )
    assert sorted(values(warehouse.table(CLEAN_TABLE), "revenue", "date_guessed")) == [
        (7, True),
        (5000, False),
    ]
    expected_quarantine = {"_north.csv": "hidden_name", "a.csv": "hidden_name"}
    expected_quarantine |= {"empty.csv": "no_header", "empty.xlsx": "unreadable"}
    assert {
        row["file_name"]: row["reason"]
        for row in read_exported_rows(work_dir / "quarantine")
    } == expected_quarantine
    assert len(read_exported_rows(work_dir / "losses")) == len(files)
    (guessed_header,) = read_exported_rows(work_dir / "guessed_headers")
    assert (guessed_header["file_name"], guessed_header["week_start_date"]) == (
        "local.csv",
        "2015-03-08",
    )

    for _ in range(2):
        assert (
            cli.main(
                [
                    "watch",
                    "--input",
                    str(landing_dir),
                    "--output",
                    f"{work_dir}/live",
                    "--guess-dates",
                ]
            )
            == 0
        )
    job = SheetIngest(spark, f"{work_dir}/live")
    assert sorted(values(job.facts.read(), "revenue")) == [(7,), (5000,)]
    assert sorted(values(job.quarantine.read(), "file_name", "reason")) == sorted(
        expected_quarantine.items()
    )
    assert values(job.guesses.read(), "week_raw") == [("08.03.2015",)]


def reference_loss_counts(ref_sheet: slow.Sheet) -> tuple:
    outcome_counts, loaded_measures, null_key_rows = Counter(), set(), 0
    for record in ref_sheet.records:
        prev_null_key_cells = outcome_counts["null key"]
        for labels, col_idx, text in slow.Sheet(
            ref_sheet.file, "accepted", ref_sheet.header, [record]
        ).cells():
            drop_reasons = {
                "missing": slow.text_or_none(text) is None,
                "junk": slow.number(text) is None,
                "undated": ref_sheet.dates[col_idx] is None,
                "null key": None in (*labels[:4], *labels[5:]),
                "unknown": labels[6] not in slow.MEASURE_NAMES,
            }
            outcome = next(
                (reason for reason, applies in drop_reasons.items() if applies),
                "loaded",
            )
            outcome_counts[outcome] += 1
            loaded_measures |= {labels[6]} if outcome == "loaded" else set()
        null_key_rows += outcome_counts["null key"] > prev_null_key_cells
    facts = ref_sheet.amounts().values()
    value_groups = [
        measures[name]
        for measures in facts
        for name in slow.MEASURE_NAMES
        if measures[name]
    ]
    return (
        *(
            outcome_counts[outcome]
            for outcome in ("junk", "undated", "null key", "unknown", "loaded")
        ),
        null_key_rows,
        ",".join(name for name in slow.MEASURE_NAMES if name not in loaded_measures),
        len(facts),
        sum(slow.amount(group, 18, 6) is None for group in value_groups),
    )


def test_loss_report_matches_reference(spark, medium_dir, sheets):
    expected = [
        (file_type, ref_sheet.file["file_id"])
        + (
            (True, *reference_loss_counts(ref_sheet))
            if ref_sheet.status == "accepted"
            else (False, *[None] * 9)
        )
        for file_type, ref_sheet in sheets
    ]
    assert_same_rows(ingest.landing_loss_report(spark, medium_dir).collect(), expected)


def test_folder_audit_matches_reference(spark, medium_dir, sheets):
    def compute_percent(part, total) -> Decimal:
        return (100 * Decimal(part) / total).quantize(Decimal("0.01"), ROUND_HALF_EVEN)

    facts_pdf = pd.DataFrame(
        [row[1:] for _, ref_sheet in sheets for row in ref_sheet.facts()],
        columns=FACT_COLUMNS,
    )
    revenue_cost_pdf = facts_pdf.dropna(subset=["revenue", "cost"])
    revenue = facts_pdf.revenue.sum()
    profit = (revenue_cost_pdf.revenue - revenue_cost_pdf.cost).sum()
    age_bands = [
        next(
            (
                band
                for band, max_age in AGE_BAND_UPPER_BOUNDS.items()
                if 1 <= age <= max_age
            ),
            None,
        )
        for age in facts_pdf.customer_age
    ]
    sections = {
        "health": {
            "total_rows": len(facts_pdf),
            "columns": 23,
            "min_age": facts_pdf.customer_age.min(),
            "max_age": facts_pdf.customer_age.max(),
            "duplicate_rows": facts_pdf.duplicated(FACT_COLUMNS[:7]).sum(),
            "null_states": facts_pdf.state.isna().sum(),
            "city_states": facts_pdf.state.isin(["Chicago", "Miami"]).sum(),
            "zero_revenue_rows": (facts_pdf.revenue == 0).sum(),
            "null_margin_rows": len(facts_pdf) - (revenue_cost_pdf.revenue != 0).sum(),
            "sub_categories": facts_pdf.sub_category.nunique(),
            "total_revenue": revenue,
            "total_gross_profit": profit,
            "overall_margin_pct": compute_percent(profit, revenue),
        },
        "null_pct": {
            name: compute_percent(int(facts_pdf[name].isna().sum()), len(facts_pdf))
            for name in MEASURES
        },
        "country": Counter(facts_pdf.country),
        "product_category": Counter(facts_pdf.product_category),
        "age_band": Counter(age_bands),
    }
    thresholds = {
        ("health", "duplicate_rows"): 0,
        **{("null_pct", name): 5 for name in MEASURES},
    }
    expected = [
        (
            section,
            metric,
            float(value),
            None,
            bool(value > thresholds.get((section, metric), value)),
        )
        for section, metrics in sections.items()
        for metric, value in metrics.items()
    ]
    for metric, agg_fn in (("first_week", min), ("last_week", max)):
        expected.append(
            ("health", metric, None, agg_fn(facts_pdf.week_start_date), False)
        )
    assert_same_rows(ingest.audited_folder_etl(spark, medium_dir).collect(), expected)


def test_tolerant_reload_value_counts_match_reference(spark, medium_dir):
    lines_by_file, expected = defaultdict(list), []
    for line in slow.table(medium_dir, "fact_lines"):
        lines_by_file[line["file_id"]].append(
            (next(csv.reader([line["line_text"]]), []), slow.stage_lines([line]))
        )
    for file_id, lines in lines_by_file.items():
        facts = [(fields, staged[0][2:]) for fields, staged in lines if staged]
        complete_line_count = sum(
            len(fields) == 12 and fields[6] != "week_start_date" for fields, _ in lines
        )
        for col_idx in (1, 7, 8, 9, 10, 11):
            loaded_values = [
                typed_row[col_idx]
                for _, typed_row in facts
                if typed_row[col_idx] is not None
            ]
            raw_values = [fields[col_idx] for fields, _ in facts]
            missing_count = sum(slow.text_or_none(text) is None for text in raw_values)
            infinite_count = sum(
                value.is_infinite()
                for value in filter(None, map(slow.number, raw_values))
            )
            counts = (
                missing_count,
                infinite_count,
                len(facts) - missing_count - infinite_count - len(loaded_values),
                len(loaded_values),
            )
            row_prefix = (
                file_id,
                FACT_COLUMNS[col_idx],
                len(facts),
                complete_line_count - len(facts),
            )
            expected.append((*row_prefix, *counts, float(sum(loaded_values))))
    assert_same_rows(ingest.tolerant_fact_reload(spark, medium_dir).collect(), expected)


def test_revenue_on_guessed_dates_matches_reference(spark, medium_dir):
    headers = {
        row[:2]: row for row in ingest.guessed_week_dates(spark, medium_dir).collect()
    }
    facts, guessed_flags = [], []
    for ref_sheet in map(
        slow.read_csv_sheet, slow.table(medium_dir, "locale_sheet_files")
    ):
        if ref_sheet.status != "accepted":
            continue
        strict_dates = ref_sheet.dates
        ref_sheet.dates = {
            col_idx: headers[ref_sheet.file["file_id"], col_idx + 1].week_start_date
            for col_idx in ref_sheet.weeks
        }
        guessed_keys = {
            (*labels[:6], ref_sheet.dates[col_idx])
            for labels, col_idx, text in ref_sheet.cells()
            if ref_sheet.dates[col_idx] != strict_dates[col_idx]
            and labels[6]
            and slow.number(text) is not None
        }
        facts += ref_sheet.facts()
        guessed_flags += [key in guessed_keys for key in ref_sheet.amounts()]
    sales_pdf = reference_clean_sales(facts, medium_dir).assign(
        guessed=pd.Series(guessed_flags)
    )
    expected = [
        (
            *key,
            len(group),
            group.revenue.sum(),
            group.profit.sum() if group.profit.count() else None,
        )
        + (int(group.guessed.sum()), group.revenue[group.guessed].sum())
        for key, group in sales_pdf.groupby(["country", "year_month"])
    ]
    assert 0.5 < sales_pdf.guessed.mean() < 1
    assert_same_rows(jobs.date_fallback_run(spark, medium_dir).collect(), expected)
