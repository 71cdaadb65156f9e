"""Tests that incremental table updates are idempotent and lose no data when a commit fails."""

from datetime import date
from itertools import permutations

import pytest

from salesloom.errors import SalesloomError
from salesloom.plans.fact_store import FactStore
from salesloom.plans.sheet_reload import SheetStore
from salesloom.plans.state_report import IncrementalStateReport
from salesloom.queries.incremental import latest_sheet_reload
from salesloom.sources import storage
from salesloom.sources.versioned import VersionedTable
from tests.support import slow_ingest as slow
from tests.support.compare import assert_same_rows
from tests.support.files import sheet
from tests.support.rows import (
    REVISION_SCHEMA,
    fact,
    make_files_df,
    make_df,
    make_revision,
    make_staged_df,
    values,
)
from tests.support.spark import stopping_at

APRIL_WEEK = date(2015, 4, 5)


def list_partition_files(table: VersionedTable, month: str) -> list[str]:
    return sorted(table.read([month]).inputFiles())


def test_commits_are_atomic_idempotent_and_isolated(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, period string", partition_by="period"
    )
    assert table.read().isEmpty()
    df = spark.sql("VALUES (1, '2015-01'), (2, '2015-02'), (3, NULL) AS t(id, period)")
    table.append(df, "first")
    table.append(df, "first")
    snapshot = table.read()
    with stopping_at("commits"):
        table.replace(df.limit(0))
    assert table.read().count() == 3
    table.replace(df.limit(0), partitions=["2015-01", None])
    assert values(table.read()) == [(2, "2015-02")]
    assert snapshot.count() == 3
    assert len(table.unused_folders()) == 2
    table.append(df)
    table.compact(["2015-02"])
    assert len(list_partition_files(table, "2015-02")) == 1
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="named with"):
        table.append(df, "../elsewhere")


def test_reading_legacy_table_layout_raises(spark, tmp_path):
    storage.publish_text(spark, f"{tmp_path}/commits/000000000001.first.json", "[]")
    with pytest.raises(SalesloomError, match="older layout"):
        VersionedTable(spark, str(tmp_path), "id bigint").read()


def test_concurrent_write_aborts_stale_commit(spark, tmp_path):
    class TableWithConcurrentWrite(VersionedTable):
        def _write(self, df):
            VersionedTable(spark, self.path, "id bigint").append(spark.range(2))
            return super()._write(df)

    table = TableWithConcurrentWrite(spark, str(tmp_path), "id bigint")
    with pytest.raises(SalesloomError, match="Another job"):
        table.append(spark.range(5))
    assert table.read().count() == 2


def test_only_one_concurrent_writer_can_commit_a_given_table_version(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    original_publish = storage.publish_text

    def publish_after_concurrent_commit(*args):
        monkeypatch.undo()
        table.append(spark.range(2), "rival")
        original_publish(*args)

    monkeypatch.setattr(storage, "publish_text", publish_after_concurrent_commit)
    with pytest.raises(SalesloomError, match="Another job"):
        table.append(spark.range(5), "own")
    table.append(spark.range(5), "own")
    assert table.read().count() == 7
    assert table.has_applied("rival") and table.has_applied("own")


def test_revision_merge_is_order_independent(spark, tmp_path):
    batches = [
        [
            make_revision(9, 1, state=None, revenue=1),
            make_revision(4, 2, state="New", revenue=4),
        ],
        [
            make_revision(2, 3, withdrawn=True, state=None),
            make_revision(5, 1, withdrawn=True, state="New"),
        ],
        [make_revision(1, 3, state=None, revenue=3)] * 2,
    ]
    for index, permutation in enumerate(list(permutations(batches))[::2]):
        store = FactStore(spark, f"{tmp_path}/{index}")
        store.load(make_df(spark, [fact(state=None)] * 2 + [fact(state="Kept")] * 2))
        for batch in permutation:
            store.merge(make_df(spark, batch, REVISION_SCHEMA))
        expected = [("Kept", None), ("Kept", None), ("New", 4)]
        assert sorted(values(store.read(), "state", "revision_id")) == expected


def test_revising_one_sheet_across_all_months_does_not_rewrite_files(spark, tmp_path):
    weeks = [date(2015, month, 7) for month in range(1, 13)]
    store = FactStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            [
                fact(sheet_id=n, week_start_date=week)
                for n in range(5)
                for week in weeks
            ],
        )
    )
    initial_files = sorted(store.table.read().inputFiles())
    revision_rows = [
        make_revision(n, 1, sheet_id=3, week_start_date=week, revenue=1)
        for n, week in enumerate(weeks)
    ]
    store.merge(make_df(spark, revision_rows, REVISION_SCHEMA))
    assert sorted(store.table.read().inputFiles()) == initial_files
    merged = sorted(values(store.read(), "sheet_id", "revenue"))
    assert merged == [(n, 1 if n == 3 else 100) for n in range(5) for _ in weeks]
    store.purge()
    assert store.table.read().count() == 48
    assert sorted(values(store.read(), "sheet_id", "revenue")) == merged


def test_merge_recovers_from_failed_commit_and_preserves_other_partitions(
    spark, tmp_path
):
    store = FactStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            [fact(), fact(), fact(state="Gone"), fact(week_start_date=APRIL_WEEK)],
        )
    )
    april_files = list_partition_files(store.table, "2015-04")
    revision_rows = [
        make_revision(1, 1, revenue=None),
        make_revision(2, 1, withdrawn=True, state="Gone"),
    ]
    revisions = make_df(spark, revision_rows, REVISION_SCHEMA)
    with stopping_at("commits"):
        store.merge(revisions)
    assert store.read().count() == 4
    for _ in range(2):
        FactStore(spark, str(tmp_path)).merge(revisions)
        assert_same_rows(
            values(store.read(), "revenue", "revision_id"), [(None, 1), (100.0, None)]
        )
    assert list_partition_files(store.table, "2015-04") == april_files


def test_loads_are_idempotent_and_update_only_affected_partitions(spark, tmp_path):
    report = IncrementalStateReport(spark, str(tmp_path))
    first_load = make_staged_df(
        spark,
        [fact(unit_price=1), fact(unit_price=2), fact(week_start_date=APRIL_WEEK)],
    )
    second_load = make_staged_df(spark, [fact(unit_price=9, cost=None)])
    report.apply_load(1, first_load)
    april_files = list_partition_files(report.table, "2015-04")
    with stopping_at("commits"):
        report.apply_load(2, second_load)
    for load_no, load in [(2, second_load), (1, first_load), (2, second_load)]:
        report.apply_load(load_no, load)
    columns = (
        "year_month",
        "total_revenue",
        "margin_pct",
        "avg_unit_price",
        "last_load",
    )
    assert sorted(values(report.read(), *columns)) == [
        ("2015-03", 300, 26.67, 4, 2),
        ("2015-04", 100, 40, 50, 1),
    ]
    assert list_partition_files(report.table, "2015-04") == april_files


def test_sheet_reload_replaces_all_facts_for_that_sheet_only(spark, tmp_path):
    files_df = make_files_df(
        spark,
        ("a.csv", sheet("2015-03-01,2015-03-08", "1,2"), 5),
        ("b.csv", sheet("2015-03-01", "10"), 5),
        ("c.csv", sheet("2015-03-01", "100"), 5),
        ("a.csv", sheet("2015-03-08", "7"), 5),
        ("b.csv", sheet("2015-03-01", "20"), 4),
        ("b.csv", "refused", 9),
        ("c.csv", sheet("2015-03-01"), 6),
    )
    store = SheetStore(spark, str(tmp_path))
    store.load(files_df.filter("file_id <= 3"))
    initial_files = set(store.facts.read().inputFiles())
    with stopping_at("ledger/commits"):
        store.load(files_df)
    store.load(files_df)
    assert sorted(values(store.summary().drop("first_week", "last_week"))) == [
        ("a.csv", 4, 2, 1, 7),
        ("b.csv", 2, 2, 1, 10),
        ("c.csv", 7, 2, 0, None),
    ]
    assert initial_files <= set(store.facts.read().inputFiles())
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    store.load(files_df)
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun
    assert sorted(values(store.read(), "file_name", "revenue")) == [
        ("a.csv", 7),
        ("b.csv", 10),
    ]
    store.purge()
    assert sorted(values(store.facts.read(), "revenue")) == [(7,), (10,)]


def test_latest_sheets_match_brute_force(spark, medium_dir):
    versions = {}
    for file in sorted(
        slow.table(medium_dir, "sheet_files"),
        key=lambda f: (f["received_at"], f["file_id"]),
    ):
        parsed_sheet = slow.read_csv_sheet(file)
        if parsed_sheet.status == "accepted":
            versions.setdefault(file["file_name"], []).append(parsed_sheet)
    expected = []
    for file_name, sheets in versions.items():
        facts = sheets[-1].facts()
        weeks = [row[7] for row in facts]
        revenues = [row[10] for row in facts if row[10] is not None]
        expected.append(
            (file_name, sheets[-1].file["file_id"], len(sheets), len(facts))
            + (float(sum(revenues)) if revenues else None,)
            + (min(weeks, default=None), max(weeks, default=None))
        )
    assert_same_rows(latest_sheet_reload(spark, medium_dir).collect(), expected)
