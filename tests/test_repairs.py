"""Tests for repairing staged facts, using synthetic data quality errors."""

import re

import pytest

from salesloom.operators.cleaning import build_allow_list
from salesloom.operators.repairs import REPAIR_STEPS, repair_facts
from salesloom.plans.fact_repair import (
    REPAIR_LOG_TABLE,
    REPAIRED_TABLE,
    run_fact_repair,
)
from salesloom.plans.warehouse import CLEAN_TABLE, Warehouse
from salesloom.queries.inputs import allow_list, read_clean_sales, read_facts_to_store
from salesloom.sources.storage import materialize
from tests.support.compare import assert_same_rows
from tests.support.rows import fact, make_df, values
from tests.support.spark import plans_run, scans_of, filter_write_plans


def test_each_repair_step_is_applied_and_logged(spark, tmp_path):
    cases = [
        dict(sub_category="sea kayaks ", product_category="Hats"),
        dict(product_category=None),
        dict(product_category="BOATS"),
        dict(revenue=None, cost=None, quantity=0.5, unit_price=0.05, unit_cost=-0.05),
        dict(revenue=None, quantity=9e9, unit_price=2),
        dict(cost=None, unit_cost=None),
        dict(sub_category=None, product_category="Hats"),
    ]
    rows = [fact(sheet_id=99)] * 5 + [
        fact(sheet_id=n, **case) for n, case in enumerate(cases)
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    facts_df = make_df(spark, rows).drop("loaded_at")
    changes_df, metrics = run_fact_repair(
        warehouse, facts_df, build_allow_list(spark, ["Sea Kayaks"])
    )
    columns = (
        "sheet_id",
        "old.product_category",
        "revenue",
        "cost",
        *REPAIR_STEPS,
        "was_clean",
        "is_clean",
    )
    assert sorted(values(changes_df, *columns)) == [
        (0, "Hats", 100, 60, True, True, False, False, True),
        (1, None, 100, 60, False, True, False, True, True),
        (2, "BOATS", 100, 60, True, False, False, True, True),
        (3, "Boats", 0.03, -0.03, False, False, True, False, True),
    ]
    assert set(values(changes_df, "product_category", "sub_category")) == {
        ("Boats", "Sea Kayaks")
    }
    assert tuple(map(float, metrics)) == (8, 10, 800, 900.03)
    assert (
        warehouse.table(REPAIRED_TABLE).count(),
        warehouse.table(CLEAN_TABLE).count(),
    ) == (12, 10)


def test_repair_is_idempotent(spark, odd_dir):
    facts_df = read_facts_to_store(spark, odd_dir)
    is_changed = " OR ".join(REPAIR_STEPS)
    repaired_df = materialize(repair_facts(facts_df), "repaired")
    assert repaired_df.count() == facts_df.count()
    assert not repaired_df.filter(is_changed).isEmpty()
    assert (
        repair_facts(repaired_df.select(facts_df.columns)).filter(is_changed).isEmpty()
    )


def test_canonical_spellings_and_categories_are_computed_in_one_scan(spark, odd_dir):
    with scans_of(spark, "weekly_facts.parquet") as scans:
        repair_facts(read_facts_to_store(spark, odd_dir))
    assert len(scans) == 1


def test_category_mode_counts_duplicates_and_spelling_variants_but_ignores_nulls(spark):
    # (sub-category, category, row count, expected sub-category, expected category)
    cases = [
        ("Oars", "Boats", 3, "Oars", "Gear"),
        ("Oars", "Gear", 2, "Oars", "Gear"),
        ("oars ", "gear", 2, "Oars", "Gear"),
        ("Oars", None, 9, "Oars", "Gear"),
        ("", "Gear", 1, "", "Boats"),
        ("", "Boats", 1, "", "Boats"),
        ("Ropes", None, 2, "Ropes", None),
        (None, "BOATS", 1, None, "Boats"),
        (None, None, 2, None, None),
    ]
    expanded = [case for case in cases for _ in range(case[2])]
    rows = [
        fact(sub_category=sub, product_category=cat, state=None)
        for sub, cat, *_ in expanded
    ]
    repaired = values(
        repair_facts(make_df(spark, rows)), "sub_category", "product_category"
    )
    assert_same_rows(repaired, [case[3:] for case in expanded])


def test_measures_are_scanned_only_for_the_three_table_writes(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with plans_run(spark) as plans:
        run_fact_repair(
            warehouse, read_facts_to_store(spark, odd_dir), allow_list(spark, odd_dir)
        )
    scans = [plan for plan in plans if re.search(r"ReadSchema: .*revenue:", plan)]
    assert len(scans) == 3
    assert all(
        filter_write_plans(scans, name)
        for name in (REPAIRED_TABLE, REPAIR_LOG_TABLE, CLEAN_TABLE)
    )


@pytest.mark.parametrize("source", ["table", "link", "cache"])
def test_repaired_table_can_be_repaired_in_place(spark, tmp_path, source):
    warehouse = Warehouse(spark, str(tmp_path))
    allowed_df = build_allow_list(spark, ["Sea Kayaks"])
    rows = [
        fact(),
        fact(),
        fact(state=None),
        fact(sub_category="sea kayaks", revenue=None),
    ]
    run_fact_repair(warehouse, make_df(spark, rows).drop("loaded_at"), allowed_df)
    facts_df = warehouse.table(REPAIRED_TABLE)
    expected = facts_df.toArrow()
    if source == "link":
        (tmp_path / "latest").symlink_to(tmp_path / REPAIRED_TABLE)
        facts_df = spark.read.parquet(f"{tmp_path}/latest")
    elif source == "cache":
        facts_df = warehouse.table(REPAIRED_TABLE).cache()
    changes_df, metrics = run_fact_repair(warehouse, facts_df, allowed_df)
    facts_df.unpersist()
    assert changes_df.isEmpty()
    assert tuple(metrics) == (3, 3, 300, 300)
    assert_same_rows(warehouse.table(REPAIRED_TABLE).toArrow(), expected)


@pytest.mark.parametrize("database", [None, "repairs"])
def test_repair_metrics_match_clean_table_totals(
    spark, odd_dir, empty_dir, tmp_path, database
):
    warehouse = Warehouse(spark, str(tmp_path), database)
    for data_dir in (odd_dir, empty_dir):
        facts_df = read_facts_to_store(spark, data_dir)
        allowed_df = allow_list(spark, data_dir)
        metrics = run_fact_repair(warehouse, facts_df, allowed_df).effect
        tables = {
            "before": read_clean_sales(spark, data_dir),
            "after": warehouse.table(CLEAN_TABLE),
        }
        for phase, clean_df in tables.items():
            totals = clean_df.selectExpr("count(*)", "zeroifnull(sum(revenue))").first()
            assert (
                metrics[f"clean_rows_{phase}"],
                metrics[f"clean_revenue_{phase}"],
            ) == totals
