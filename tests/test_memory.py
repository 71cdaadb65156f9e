"""Tests that task memory and broadcast sizes stay bounded as the input grows."""

import pytest

from salesloom.plans.folder_etl import csv_sheets, load_sheets
from salesloom.queries.catalog import discover_queries
from salesloom.queries.inputs import allow_list
from salesloom.sources.tables import read_table
from salesloom.streaming import job
from salesloom.streaming.dedup import FactDeduplication
from salesloom.streaming.scoreboard import RevisedScoreboard
from tests.support.files import sheet
from tests.support.rows import fact, make_files_df, make_df, values
from tests.support.spark import plans_run, filter_write_plans


def test_inferred_headers_are_logged_without_broadcast(spark, tmp_path):
    files_df = make_files_df(spark, ("a.csv", sheet("01.03.2015,08.03.2015", "1,2"), 5))
    with plans_run(spark) as plans:
        load_sheets(csv_sheets(files_df), str(tmp_path), guess_dates=True)
    (plan,) = filter_write_plans(plans, "guessed_headers")
    assert "Broadcast" not in plan
    log_df = spark.read.csv(f"{tmp_path}/guessed_headers", header=True)
    expected = [("a.csv", "2015-03-01"), ("a.csv", "2015-03-08")]
    assert sorted(values(log_df, "file_name", "week_start_date")) == expected


def test_ledger_seed_rebalances_partitions(spark, odd_dir, tmp_path):
    scoreboard = RevisedScoreboard(spark, str(tmp_path), allow_list(spark, odd_dir))
    with plans_run(spark) as plans:
        scoreboard.seed(read_table(spark, odd_dir, "weekly_facts"))
    (plan,) = filter_write_plans(plans, "ledger")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan


def test_batch_over_broadcast_limit_returns_only_matching_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(job, "MAX_BROADCAST_KEYS", 0)
    dedup = FactDeduplication(spark, str(tmp_path))
    existing_df = make_df(spark, [fact(state=state) for state in (None, "a", "b")])
    dedup.commit(dedup.prepare(existing_df), "first")
    batch_df = make_df(spark, [fact(state=state) for state in (None, None, "b", "c")])
    candidates_df = job.read_candidate_rows(
        dedup.table, batch_df, ["sheet_id", "state"]
    )
    assert values(candidates_df.sort("state"), "state") == [(None,), ("b",)]


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("clean_table_publish", "sales_clean"),
        ("view_publish_scan", "sales_clean"),
        ("warehouse_setup", "sales_clean"),
        ("fact_revision_upsert", r"fact-store-\w+/data"),
        ("fact_repair_run", "sales_clean"),
    ],
)
def test_partitioned_facts_are_written_without_sort(spark, odd_dir, name, folder):
    with plans_run(spark) as plans:
        discover_queries()[name](spark, odd_dir)
    (plan,) = filter_write_plans(plans, folder)
    assert "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
