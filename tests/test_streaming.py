"""Tests that streams match batch results given out-of-order micro-batches and failed commits."""

import random
import shutil
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesloom.operators.common import decimals_to_doubles
from salesloom.queries.definitions import load_sql_definition
from salesloom.queries.inputs import allow_list
from salesloom.queries.streams import stream_sheet_ingest
from salesloom.schema import BUSINESS_KEY, FACT_COLUMNS
from salesloom.session import with_settings
from salesloom.sources.tables import read_table, stream_table
from salesloom.sources.versioned import MAX_FOLDERS
from salesloom.streaming.dedup import FactDeduplication
from salesloom.streaming.job import read_candidate_rows
from salesloom.streaming.running_reports import ExclusionMonitor, MonthlyRevenue
from salesloom.streaming.scoreboard import RevisedScoreboard
from salesloom.streaming.sheet_ingest import SheetIngest
from tests.support import slow_ingest as slow
from tests.support.compare import assert_same_rows
from tests.support.rows import fact, make_df
from tests.support.spark import count_scanned_rows, stopping_at


def run_with_restarts(
    spark, make_job, data_dir: str, table: str, work_dir: Path, fail_at: str
):
    """Stream shuffled rows as three files, restarting after the first and an injected failure."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    source_dir = work_dir / f"{table}.parquet"
    source_dir.mkdir()
    stream = stream_table(spark, str(work_dir), table, files_per_batch=1)
    pq.write_table(rows.take(shuffled_indices[0::3]), source_dir / "0.parquet")
    make_job().catch_up(stream)
    for part in (1, 2):
        pq.write_table(
            rows.take(shuffled_indices[part::3]), source_dir / f"{part}.parquet"
        )
    with stopping_at(fail_at):
        make_job().catch_up(stream)
    job = make_job()
    job.catch_up(stream)
    return job


@pytest.mark.parametrize(
    ("report", "definition"),
    [
        (MonthlyRevenue, "stream_clean_monthly_revenue"),
        (ExclusionMonitor, "stream_exclusion_monitor"),
    ],
)
def test_running_reports(spark, odd_dir, odd_db, tmp_path, report, definition):
    def make_job():
        return report(spark, str(tmp_path / "job"), allow_list(spark, odd_dir))

    job = run_with_restarts(
        spark, make_job, odd_dir, "weekly_facts", tmp_path, "report/commits"
    )
    expected = odd_db.sql(load_sql_definition(definition)).to_arrow_table()
    assert_same_rows(decimals_to_doubles(job.read()).toArrow(), expected)


def test_deduplication(spark, odd_dir, odd_db, tmp_path):
    def make_job():
        return FactDeduplication(spark, str(tmp_path / "job"))

    job = run_with_restarts(
        spark, make_job, odd_dir, "weekly_facts", tmp_path, "facts/commits"
    )
    expected = odd_db.sql(load_sql_definition("stream_dedup_facts")).to_arrow_table()
    assert_same_rows(job.read().toArrow(), expected)
    columns = ["sheet_id", *FACT_COLUMNS]
    assert_same_rows(
        job.distinct_facts().select(columns).toArrow(), expected.select(columns)
    )


def test_revised_scoreboard(spark, odd_dir, odd_db, tmp_path):
    def make_job():
        job = RevisedScoreboard(
            spark, str(tmp_path / "job"), allow_list(spark, odd_dir)
        )
        job.seed(read_table(spark, odd_dir, "weekly_facts"))
        return job

    job = run_with_restarts(
        spark, make_job, odd_dir, "fact_revisions", tmp_path, "ledger/commits"
    )
    job.commit(read_table(spark, odd_dir, "fact_revisions"), "everything-again")
    expected = odd_db.sql(
        load_sql_definition("stream_revised_scoreboard")
    ).to_arrow_table()
    assert_same_rows(decimals_to_doubles(job.read()).toArrow(), expected)


def test_sheet_ingest(spark, medium_dir, tmp_path):
    def make_job():
        return SheetIngest(spark, str(tmp_path / "job"))

    job = run_with_restarts(
        spark, make_job, medium_dir, "sheet_files", tmp_path, "quarantine/commits"
    )
    sheets = [
        slow.read_csv_sheet(file) for file in slow.table(medium_dir, "sheet_files")
    ]
    assert_same_rows(
        job.facts.read().collect(), [row for sheet in sheets for row in sheet.facts()]
    )
    rejected = [
        (sheet.file["file_id"], sheet.status)
        for sheet in sheets
        if sheet.status != "accepted"
    ]
    assert_same_rows(
        job.quarantine.read().select("file_id", "reason").collect(), rejected
    )


def test_sheet_ingest_totals_match_brute_force(spark, medium_dir):
    monthly_facts = defaultdict(list)
    for file in slow.table(medium_dir, "sheet_files"):
        for row in slow.read_csv_sheet(file).facts():
            monthly_facts[row[0], f"{row[7]:%Y-%m}"].append((row[10], row[8], row[9]))

    def sum_non_null(amounts) -> float | None:
        non_null = [amount for amount in amounts if amount is not None]
        return float(sum(non_null)) if non_null else None

    expected = [
        (*key, len(facts), *map(sum_non_null, zip(*facts)))
        for key, facts in monthly_facts.items()
    ]
    assert_same_rows(stream_sheet_ingest(spark, medium_dir).collect(), expected)


def test_replaying_committed_batch_is_idempotent(spark, odd_dir, tmp_path):
    class FailAfterCommitMonitor(ExclusionMonitor):
        def commit(self, batch, change_id):
            super().commit(batch, change_id)
            raise OSError("stopped by the test")

    source_dir = tmp_path / "weekly_facts.parquet"
    source_dir.mkdir()
    for name in ("0.parquet", "1.parquet"):
        shutil.copy(f"{odd_dir}/weekly_facts.parquet", source_dir / name)
    stream = stream_table(spark, str(tmp_path), "weekly_facts", files_per_batch=1)
    job_args = spark, str(tmp_path / "job"), allow_list(spark, odd_dir)
    with pytest.raises(Exception, match="stopped by the test"):
        FailAfterCommitMonitor(*job_args).catch_up(stream)
    job = ExclusionMonitor(*job_args)
    job.catch_up(stream)
    staged_count = sum(day.staged_rows for day in job.read().collect())
    assert staged_count == 2 * read_table(spark, odd_dir, "weekly_facts").count()


def test_small_late_batch_uses_data_skipping_and_file_count_stays_bounded(
    spark, tmp_path
):
    job = FactDeduplication(spark, str(tmp_path))
    late_batch = job.prepare(make_df(spark, [fact(sheet_id=31_416)]))
    job.commit(
        late_batch.withColumn("sheet_id", F.expr("explode(sequence(1L, 200000L))")),
        "month",
    )
    large_files = set(job.table.read().inputFiles())
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            0
            < count_scanned_rows(
                read_candidate_rows(job.table, late_batch, BUSINESS_KEY)
            )
            < 20_000
        )
    for batch_id in range(50):
        job.table.append(
            late_batch.withColumn("section", F.lit("2015-03")), f"batch-{batch_id}"
        )
    files = set(job.table.read().inputFiles())
    assert large_files < files and len(files - large_files) <= MAX_FOLDERS
    assert job.table.read().count() == 200_050
