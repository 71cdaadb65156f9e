"""End-to-end tests for the jobs and the CLI, with inputs and outputs on disk."""

import csv
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest

from salesloom import cli
from salesloom.errors import MissingInputError, SalesloomError
from salesloom.operators.cleaning import build_allow_list
from salesloom.plans import end_to_end
from salesloom.plans.exports import reconcile_export_totals, export_reports
from salesloom.plans.fact_store import FactStore
from salesloom.plans.handover import export_facts, read_exported_facts
from salesloom.plans.warehouse import (
    CLEAN_TABLE,
    REJECTED_LINES_TABLE,
    VIEW_SORT_KEYS,
    Warehouse,
)
from salesloom.queries import jobs
from salesloom.queries.definitions import load_sql_definition
from salesloom.queries.inputs import allow_list, read_clean_sales, read_staged_facts
from salesloom.schema import FACT_COLUMNS, MEASURES
from salesloom.session import with_settings
from salesloom.sources import storage
from salesloom.sources.csv_files import write_csv
from salesloom.sources.tables import read_table
from salesloom.streaming.sheet_ingest import SheetIngest
from tests.support import slow_ingest, slow_models
from tests.support.compare import assert_same_rows
from tests.support.files import SEGMENT, SMALL_SHEET, split_csv_cells, workbook
from tests.support.rows import fact, make_df, make_staged_df, values
from tests.support.spark import stopping_at

EXPORTS = [
    "demographic_summary",
    "monthly_trend",
    "regression_demographics",
    "regression_time_series",
    "state_financials",
    "subcategory_scoreboard",
]


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    (landing_dir / "later").mkdir(parents=True)
    (landing_dir / "first sheet.csv").write_text(SMALL_SHEET)
    (landing_dir / "later" / "book.xlsx").write_bytes(
        workbook(split_csv_cells(SMALL_SHEET))
    )
    (landing_dir / "my notes.txt").write_text("not a sheet")
    return landing_dir


def read_exported_rows(export_dir: Path) -> list[dict]:
    """Read the rows of every CSV file in a directory, in file name order."""
    rows = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def reference_clean_sales(facts: list[tuple], data_dir: str) -> pd.DataFrame:
    rows = pd.DataFrame([row[-12:] for row in facts], columns=FACT_COLUMNS)
    rows = rows.astype(dict.fromkeys(MEASURES, float))
    allowed = [
        row["sub_category"]
        for row in slow_ingest.table(data_dir, "allowed_sub_categories")
    ]
    has_valid_state = rows.state.notna() & ~rows.state.isin(["Chicago", "Miami"])
    rows = rows[has_valid_state & (rows.revenue > 0) & rows.sub_category.isin(allowed)]
    return rows.assign(
        year_month=[f"{week:%Y-%m}" for week in rows.week_start_date],
        profit=rows.revenue - rows.cost,
        age_band=[
            str(min(max((age - 5) // 10, 1.0), 6.0)) if 1 <= age <= 120 else None
            for age in rows.customer_age
        ],
    ).fillna(
        dict.fromkeys(
            ["customer_gender", "product_category", "age_band"], slow_models.NULL
        )
    )


def test_analysis_summary_matches_brute_force(spark, medium_dir):
    facts = slow_ingest.stage_lines(slow_ingest.table(medium_dir, "fact_lines"))
    rows = reference_clean_sales(facts, medium_dir)
    product_keys = ["product_category", "sub_category"]
    groupings = [
        ["state", "country", "year_month", *product_keys],
        product_keys,
        ["year_month"],
        ["age_band", "customer_gender", *product_keys],
    ]
    fit = slow_models.fit_line(rows.groupby("year_month").revenue.sum().to_numpy())
    segments, _ = slow_models.fit_demographic_model(rows)
    expected = (
        (len(facts), len(rows), rows.revenue.sum(), rows.profit.sum())
        + tuple(len(rows.drop_duplicates(keys)) for keys in groupings)
        + (
            fit["slope"],
            fit["r2"],
            slow_models.r2_and_mae(segments.revenue, segments.fitted)[0],
        )
    )
    assert_same_rows(jobs.analysis_run(spark, medium_dir).collect(), [expected])


def test_sheets_to_reports_matches_brute_force(spark, medium_dir):
    source_dfs = []
    for table, reader in [
        ("sheet_files", slow_ingest.read_csv_sheet),
        ("workbook_files", slow_ingest.read_workbook),
    ]:
        facts = [
            row
            for f in slow_ingest.table(medium_dir, table)
            for row in reader(f).facts()
        ]
        source_dfs.append(
            reference_clean_sales(facts, medium_dir).assign(
                is_csv=table == "sheet_files"
            )
        )
    sum_columns = ("revenue", "profit", "quantity")
    expected = [
        (*key, int(group.is_csv.sum()), int((~group.is_csv).sum()))
        + tuple(group[c].sum() if group[c].count() else None for c in sum_columns)
        for key, group in pd.concat(source_dfs).groupby(["country", "year_month"])
    ]
    assert_same_rows(jobs.sheets_to_reports_run(spark, medium_dir).collect(), expected)


def test_restart_resumes_from_fact_csv_until_inputs_change(spark, landing, tmp_path):
    work_dir = tmp_path / "work"

    def run_pipeline() -> Warehouse:
        return end_to_end.run_landing_folder(
            spark, str(landing), build_allow_list(spark), str(work_dir)
        )

    with stopping_at(f"{CLEAN_TABLE}/_schema"):
        run_pipeline()
    fact_files = sorted((work_dir / "facts").iterdir())
    assert values(run_pipeline().row_counts()) == [(18, 8, 10, 55.56)]
    assert sorted((work_dir / "facts").iterdir()) == fact_files
    assert sorted(path.name for path in (work_dir / "exports").glob("*/")) == EXPORTS
    rejected = [
        (row["file_name"], row["reason"])
        for row in read_exported_rows(work_dir / "quarantine")
    ]
    assert rejected == [("my notes.txt", "bad_suffix")]
    (landing / "third").write_text(SMALL_SHEET)
    assert values(run_pipeline().row_counts()) == [(27, 12, 15, 55.56)]


def test_views_are_registered_sorted_and_replaced(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.set_up(
        make_df(spark, [fact(country="Replaced")]), allow_list(spark, odd_dir)
    )
    warehouse.set_up(
        read_table(spark, odd_dir, "weekly_facts"), allow_list(spark, odd_dir)
    )
    assert spark.table(CLEAN_TABLE).columns == read_staged_facts(spark, odd_dir).columns
    assert spark.table(CLEAN_TABLE).count() == read_clean_sales(spark, odd_dir).count()
    new_session = spark.newSession()
    Warehouse(new_session, str(tmp_path)).publish_views()
    views = {
        name: new_session.sql(f"SELECT * FROM vw_{name}").collect()
        for name in VIEW_SORT_KEYS
    }
    counts = [row.row_count for row in views["dq_audit"]]
    assert counts == sorted(counts, reverse=True)
    sort_keys = [
        (r.country is None, r.country, -r.total_revenue)
        for r in views["country_summary"]
    ]
    assert sort_keys == sorted(sort_keys)
    with pytest.raises(SalesloomError, match="No view"):
        warehouse.view("vw_nothing")


def test_allow_list_change_does_not_require_restaging(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="sales_test")
    facts_df = make_df(spark, [fact(sub_category="Oars"), fact(sub_category="Hats")])
    oars_allow_list = build_allow_list(spark, ["Oars"])
    warehouse.set_up(facts_df, oars_allow_list.union(oars_allow_list))
    assert values(spark.table("sales_test.allowed_sub_categories")) == [("Oars",)]
    warehouse.rebuild_from_staging(build_allow_list(spark, ["Hats"]))
    assert values(spark.table("sales_test.sales_clean"), "sub_category") == [("Hats",)]
    assert values(warehouse.view("dq_audit"), "sub_category") == [("Oars",)]
    new_session_df = spark.newSession().table("sales_test.vw_dq_audit")
    assert values(new_session_df, "sub_category") == [("Oars",)]
    warehouse.rebuild_from_staging(
        spark.table("allowed_sub_categories").union(oars_allow_list)
    )
    assert warehouse.table(CLEAN_TABLE).count() == 2


def test_partially_written_table_cannot_be_read(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with stopping_at(f"{CLEAN_TABLE}/_schema"):
        warehouse.publish_clean(
            make_staged_df(spark, [fact()]), build_allow_list(spark, ["Sea Kayaks"])
        )
    with pytest.raises(MissingInputError):
        warehouse.table(CLEAN_TABLE)


def test_exports_are_sorted_across_part_files(spark, odd_dir, tmp_path):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_reports(read_clean_sales(spark, odd_dir), str(tmp_path))
    assert len(list((tmp_path / "state_financials").glob("*.csv"))) > 1
    state_keys = [
        (
            not row["country"],
            row["country"],
            row["state"],
            row["year_month"],
            row["sub_category"],
        )
        for row in read_exported_rows(tmp_path / "state_financials")
    ]
    segment_keys = [
        (
            not row["age_band"],
            row["age_band"],
            not row["customer_gender"],
            row["customer_gender"],
        )
        + (-float(row["total_revenue"]),)
        for row in read_exported_rows(tmp_path / "demographic_summary")
    ]
    ranks = [
        int(r["revenue_rank_overall"])
        for r in read_exported_rows(tmp_path / "subcategory_scoreboard")
    ]
    months = [
        row["year_month"] for row in read_exported_rows(tmp_path / "monthly_trend")
    ]
    for sort_keys in (state_keys, segment_keys, ranks, months):
        assert sort_keys == sorted(sort_keys)


def test_reconciliation_raises_on_revenue_mismatch(spark):
    exports = {
        "state_financials": spark.sql("SELECT 10.00 AS total_revenue"),
        "monthly_trend": spark.sql("SELECT 10.00 AS monthly_revenue"),
    }
    assert reconcile_export_totals(exports, Decimal(10)).count() == 2
    with pytest.raises(SalesloomError, match="disagree"):
        reconcile_export_totals(exports, Decimal("10.01"))
    exports["monthly_trend"] = spark.sql("SELECT 10.01 AS monthly_revenue")
    with pytest.raises(SalesloomError, match="disagree.*monthly_trend"):
        reconcile_export_totals(exports, Decimal(10))


def test_incomplete_fact_export_is_rejected(spark, tmp_path):
    export_facts(make_df(spark, [fact()]).drop("loaded_at"), str(tmp_path))
    assert read_exported_facts(spark, str(tmp_path)).count() == 1
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(SalesloomError, match="not finished"):
        read_exported_facts(spark, str(tmp_path))


def test_temporary_scratch_deletes_only_files_created_in_its_context(spark):
    existing_df = storage.materialize(spark.range(3), "earlier")
    with storage.temporary_scratch(spark):
        with storage.temporary_scratch(spark):
            pass
        (scratch_file,) = storage.materialize(
            spark.range(1).coalesce(1), "inside"
        ).inputFiles()
        assert storage.exists(spark, scratch_file)
    assert not storage.exists(spark, scratch_file)
    assert existing_df.count() == 3


def command(*args) -> int:
    return cli.main([str(arg) for arg in args])


def test_load_then_analyse_single_sheet(spark, landing, tmp_path, capsys):
    warehouse = tmp_path / "warehouse"
    output = tmp_path / "exports"
    assert (
        command("load", "--input", landing / "first sheet.csv", "--output", tmp_path)
        == 0
    )
    facts = tmp_path / "facts"
    assert (
        command(
            "analyse", "--input", facts, "--warehouse", warehouse, "--output", output
        )
        == 0
    )
    growth = [
        row["mom_growth_pct"] for row in read_exported_rows(output / "monthly_trend")
    ]
    assert growth == ["", "263.64", "-25.0"]
    assert command("view", "dq_audit", "--warehouse", warehouse) == 0
    assert "Excluded: city as state" in capsys.readouterr().out


def test_analyse_dealer_files_with_custom_allow_list(spark, tmp_path):
    lines = [",".join(FACT_COLUMNS), f"{SEGMENT},2015-03-01,6,1,10,6,10", "cut,short"]
    (tmp_path / "facts.csv").write_text("\n".join(lines))
    (tmp_path / "scope.txt").write_text("Sea Kayaks\n")
    path_args = [
        "--input",
        tmp_path / "facts.csv",
        "--allow-list",
        tmp_path / "scope.txt",
    ]
    path_args += [
        "--warehouse",
        tmp_path / "warehouse",
        "--output",
        tmp_path / "exports",
    ]
    assert command("analyse", "--layout", "dealer-csv", *path_args) == 0
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert values(warehouse.table(CLEAN_TABLE), "line_no", "margin_pct") == [(2, 40)]
    assert values(
        warehouse.table(REJECTED_LINES_TABLE), "file_name", "line_no", "reason"
    ) == [("facts.csv", 3, "too_few_fields")]


def test_recomputes_derived_columns_and_audits_external_fact_csv(
    spark, tmp_path, capsys
):
    lines = [",".join([*FACT_COLUMNS, "margin_pct", "age_band"])]
    lines += [f"{SEGMENT.replace('30', '0')},2015-03-01,6.0,1.0,1e1,,10.0,99.0,nan"] * 2
    (tmp_path / "facts.csv").write_bytes("\r\n".join(lines).encode())
    facts_df = read_exported_facts(spark, str(tmp_path / "facts.csv"))
    assert values(facts_df, "revenue", "margin_pct", "age_band") == [(10, 40, None)] * 2
    assert command("audit", "--input", tmp_path / "facts.csv") == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "duplicate_rows|1" in stdout
    assert "|null_pct|unit_cost|100.0|NULL|true|" in stdout


def test_analyse_coerces_malformed_numbers_and_quarantines_bad_lines(spark, tmp_path):
    # The malformed records are synthetic.
    bad_date = f"{SEGMENT},2015-02-30,1,1,1,1,1,x"
    truncated = f"{SEGMENT},2015-03-01"
    lines = [
        ",".join([*FACT_COLUMNS, "margin_pct"]),
        bad_date,
        truncated,
        f"{truncated},1,1,1,1,1,x,y",
    ]
    lines += [f"{SEGMENT.replace('30', '30.0')},2015-03-01,inf,NA,10,-inf,tbd,inf"]
    (tmp_path / "facts.csv").write_text("\n".join(lines))
    (tmp_path / "scope.txt").write_text("Sea Kayaks\n")
    path_args = ["--input", tmp_path / "facts.csv", "--output", tmp_path / "out"]
    analyse_args = ["analyse", *path_args, "--warehouse", tmp_path / "warehouse"]
    assert command(*analyse_args, "--allow-list", tmp_path / "scope.txt") == 0
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert values(warehouse.table(CLEAN_TABLE), "customer_age", *MEASURES) == [
        (30, None, None, 10, None, None)
    ]
    assert sorted(
        values(
            warehouse.table(REJECTED_LINES_TABLE), "reason", "file_name", "line_text"
        )
    ) == [
        ("bad_date", "facts.csv", bad_date),
        ("too_few_fields", "facts.csv", truncated),
        ("too_many_fields", "facts.csv", lines[3]),
    ]
    assert command("reload", *path_args) == 0
    value_counts_df = spark.read.parquet(str(tmp_path / "out" / "value_accounts"))
    assert values(value_counts_df.where("column_name = 'cost'")) == [
        ("facts.csv", "cost", 1, 1, 0, 1, 0, 0, 0)
    ]


def test_analyse_fails_when_allow_list_matches_no_rows(spark, tmp_path, capsys):
    export_facts(make_df(spark, [fact()]).drop("loaded_at"), str(tmp_path / "facts"))
    path_args = [
        "--warehouse",
        tmp_path / "warehouse",
        "--output",
        tmp_path / "exports",
    ]
    assert command("analyse", "--input", tmp_path / "facts", *path_args) == 1
    assert "allow-list" in capsys.readouterr().err
    assert not (tmp_path / "exports").exists()


def test_missing_input_fails_before_writing_output(spark, tmp_path, capsys):
    path_args = [
        "--input",
        tmp_path / "absent",
        "--warehouse",
        tmp_path,
        "--output",
        tmp_path,
    ]
    assert command("analyse", *path_args) == 1
    assert "Input not found" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_revise_seeds_fact_store_only_once(spark, odd_dir, empty_dir, odd_db, tmp_path):
    options = ["--facts", f"{odd_dir}/weekly_facts.parquet", "--output", tmp_path]
    for data_dir in (odd_dir, empty_dir):
        assert (
            command("revise", "--input", f"{data_dir}/fact_revisions.parquet", *options)
            == 0
        )
    expected = odd_db.sql(load_sql_definition("fact_revision_upsert")).to_arrow_table()
    assert_same_rows(FactStore(spark, str(tmp_path)).read().toArrow(), expected)


def test_watch_ingests_each_file_exactly_once(spark, landing, tmp_path):
    args = ["watch", "--input", landing, "--output", tmp_path / "job"]
    assert command(*args) == 0
    (landing / "later" / "first sheet.csv").write_text(SMALL_SHEET)
    assert command(*args) == 0
    assert SheetIngest(spark, str(tmp_path / "job")).facts.read().count() == 18


def test_query_command_writes_all_rows(spark, odd_dir, tmp_path):
    options = ["--data", odd_dir, "--output", tmp_path, "--single-file"]
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert command("query", "age_band_coverage", *options) == 0
    counts = [int(row["row_count"]) for row in read_exported_rows(tmp_path)]
    assert (len(counts), len(list(tmp_path.glob("*.csv")))) == (7, 1)
    assert counts == sorted(counts, reverse=True)


def test_write_csv_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "ledger.csv").write_text("kept")
    for path in ("theirs", "theirs/ledger.csv"):
        with pytest.raises(SalesloomError, match="Refusing to replace"):
            write_csv(spark.range(1), str(tmp_path / path))
    assert (tmp_path / "theirs" / "ledger.csv").read_text() == "kept"
    write_csv(spark.range(5), str(tmp_path / "ours"))
    assert write_csv(spark.range(2), f"{tmp_path}/ours/").count() == 2
    (tmp_path / "ours" / "remarks.txt").write_text("added by hand")
    with pytest.raises(SalesloomError, match="Refusing to replace"):
        write_csv(spark.range(1), str(tmp_path / "ours"))


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: f"{tmp_path}/shared/")
    assert storage.scratch_path(spark, "x").startswith(f"{tmp_path}/shared/salesloom-")
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SalesloomError, match="spark.checkpoint.dir"):
        storage.scratch_path(spark, "x")
