"""Scalability tests for query plans and the fallbacks used when size limits are exceeded."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesloom.functions.sums import exact_sum
from salesloom.operators import joins
from salesloom.operators.reshape import unpivot_wide_table, pivot_measures
from salesloom.operators.revisions import get_latest_revisions
from salesloom.plans import folder_etl
from salesloom.plans.folder_etl import csv_sheets, sheets_to_facts
from salesloom.queries.catalog import discover_queries
from salesloom.queries.definitions import load_sql_definition
from salesloom.session import with_settings
from salesloom.sources.large_files import sheet_blocks
from salesloom.sources.storage import materialize
from salesloom.sources.tables import read_table
from salesloom.streaming import job
from salesloom.streaming.dedup import FactDeduplication
from tests.support.compare import assert_same_rows
from tests.support.rows import fact, make_df, values
from tests.support.spark import get_executed_plan, planned, scans_of

QUERIES = discover_queries()
NO_BROADCAST_OR_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize(
    "name",
    [
        "dq_audit",
        "state_financials",
        "subcategory_scoreboard",
        "monthly_trend",
        "demographic_summary",
        "country_summary",
        "kpi_summary",
        "calendar_drilldown",
        "trend_regression",
        "state_product_trends",
        "chow_break_test",
        "duplicate_keys",
        "health_audit",
    ],
)
def test_reports_use_single_scan_without_joins_or_python_udfs(spark, medium_dir, name):
    plan = planned(QUERIES[name](spark, medium_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python|MapInArrow", plan)
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert re.search(r"HashAggregate.*partial_", pre_shuffle_plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, medium_dir):
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = planned(QUERIES["state_concentration"](spark, medium_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert "GreaterThan(revenue,0.00)" in pushed_filters
    assert "In(sub_category," in pushed_filters
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "sub_category",
        "state",
        "country",
        "revenue",
    }


def test_reshape_uses_single_shuffle_without_python_udfs(spark, medium_dir):
    from_table = pivot_measures(
        unpivot_wide_table(read_table(spark, medium_dir, "sheet_rows"))
    )
    from_files = sheets_to_facts(
        csv_sheets(read_table(spark, medium_dir, "sheet_files"))
    )
    for plan in map(planned, (from_table, from_files)):
        assert plan.count("Exchange") == 1
        assert not re.search("Python|MapInArrow", plan)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("sheet_to_facts_etl", "sheet_rows"),
        ("csv_sheet_folder_etl", "sheet_files"),
        ("landing_loss_report", "workbook_files"),
        ("analysis_run", "fact_lines"),
        ("demographic_regression", "weekly_facts"),
    ],
)
def test_job_scans_input_once(spark, odd_dir, name, table):
    with scans_of(spark, f"{table}.parquet") as scans:
        QUERIES[name](spark, odd_dir).collect()
    assert len(scans) == 1


@pytest.mark.parametrize("name", ["heavy_revenue_segments", "forecast_backtest"])
def test_derived_totals_and_calendars_reuse_exchange(spark, medium_dir, name):
    assert "ReusedExchange" in get_executed_plan(QUERIES[name](spark, medium_dir))


def test_superseded_revisions_are_dropped_before_shuffle(spark, medium_dir):
    plan = planned(
        get_latest_revisions(read_table(spark, medium_dir, "fact_revisions"))
    )
    assert re.search("WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])


@pytest.mark.parametrize(
    ("amount_type", "amounts", "as_cents"),
    [
        ("decimal(12,2)", ["9999999999.99", "0.29", "-1.15", "4503599627.37"], True),
        ("decimal(18,6)", ["999999999999.999999", "0.000001", "-1.15"], False),
    ],
)
def test_exact_sum_matches_decimal_sum(spark, amount_type, amounts, as_cents):
    raw_df = spark.range(1000).select(F.explode(F.lit(amounts)).alias("text"))
    decimal_df = raw_df.select(F.col("text").cast(amount_type).alias("amount"))
    total_df = decimal_df.select(exact_sum("amount").alias("total"))
    assert total_df.first().total == 1000 * sum(map(Decimal, amounts))
    assert total_df.dtypes == decimal_df.select(F.sum("amount").alias("total")).dtypes
    assert ("rint" in planned(total_df)) == as_cents


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amount", ["9999999999.99", "-9999999999.99"])
def test_exact_sum_avoids_int64_overflow(spark, ansi, amount):
    with with_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.range(20_000_000).selectExpr(
            f"CAST({amount} AS decimal(12,2)) AS amount"
        )
        assert df.select(exact_sum("amount")).first()[0] == 20_000_000 * Decimal(amount)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_avoids_hot_key_skew(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 5000) AS key"
    )
    facts = materialize(skewed_df, "skewed")
    lookup = spark.range(0, 5000, 2).selectExpr("nullif(id, 0) AS key", "-id AS found")
    with with_settings(
        spark, NO_BROADCAST_OR_AQE_SETTINGS | {"spark.sql.files.minPartitionNum": "8"}
    ):
        joined = joins.join_lookup(facts, lookup, ["key"], how)
        partition_counts = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.isnull("key")))
            .collect()
        )
        expected = joins.join_null_safe(facts, lookup, ["key"], how)
        assert_same_rows(joined.toArrow(), expected.toArrow())
    assert max(hot_key_count for _, hot_key_count in partition_counts) <= 20_000 / 8


@pytest.mark.parametrize(
    "name",
    [
        "unit_price_outliers",
        "segment_concentration",
        "duplicate_keys",
        "fact_revision_upsert",
    ],
)
def test_results_are_unchanged_above_broadcast_limit(
    spark, odd_dir, odd_db, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with with_settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        actual = QUERIES[name](spark, odd_dir).toArrow()
    assert_same_rows(actual, odd_db.sql(load_sql_definition(name)).to_arrow_table())


@pytest.mark.parametrize(
    "name",
    [
        "week_header_dates",
        "csv_sheet_folder_etl",
        "latest_sheet_reload",
        "stream_sheet_ingest",
    ],
)
def test_splitting_sheets_into_blocks_preserves_results(
    spark, medium_dir, monkeypatch, name
):
    expected = QUERIES[name](spark, medium_dir).toArrow()
    monkeypatch.setattr(folder_etl, "MAX_WHOLE_FILE_BYTES", 20)
    monkeypatch.setattr(
        folder_etl, "sheet_blocks", lambda content: sheet_blocks(content, 4)
    )
    assert_same_rows(QUERIES[name](spark, medium_dir).toArrow(), expected)


def test_deduplicates_batches_above_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(job, "MAX_BROADCAST_KEYS", 0)
    dedup = FactDeduplication(spark, str(tmp_path))
    for change_id, states in {
        "first": [None, "a"],
        "second": [None, None, "b"],
    }.items():
        dedup.commit(
            dedup.prepare(make_df(spark, [fact(state=state) for state in states])),
            change_id,
        )
    assert_same_rows(
        values(dedup.read(), "state", "deliveries"), [(None, 3), ("a", 1), ("b", 1)]
    )
