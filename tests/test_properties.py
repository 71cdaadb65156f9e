"""Property-based tests that check invariants on generated fact rows."""

from collections import defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.models.trend import trend_residuals
from salesloom.operators import reports
from salesloom.operators.cleaning import build_allow_list, clean_facts, with_rule_flags
from salesloom.operators.exclusions import excluded_rows
from salesloom.operators.reshape import (
    ROW_LABEL_COLUMNS,
    unpivot_wide_table,
    pivot_measures,
)
from salesloom.schema import BUSINESS_KEY, FACT_COLUMNS, MEASURE_LABELS
from tests.support.compare import assert_same_rows
from tests.support.rows import fact, make_staged_df

WEEKS = [date(2014, 12, 7) + timedelta(weeks=5 * step) for step in range(16)]
COLUMNS = ("sheet_id", *FACT_COLUMNS)
HYPOTHESIS_SETTINGS = settings(max_examples=3, deadline=None)

amounts = st.none() | st.decimals(-(10**6), 10**6, places=2)


def facts(revenue=amounts):
    return st.builds(
        fact,
        sheet_id=st.integers(1, 2),
        customer_age=st.integers(-1, 130),
        sub_category=st.sampled_from(["Oars", "Hats", "oars"]),
        state=st.sampled_from([None, "North", "Miami", "Miami "]),
        country=st.sampled_from(["Aland", "Borland"]),
        week_start_date=st.sampled_from(WEEKS),
        revenue=revenue,
        cost=amounts,
        quantity=amounts,
    )


sales_strategy = st.lists(facts(st.decimals("0.01", 10**6, places=2)), min_size=15)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        facts(), min_size=15, unique_by=lambda row: tuple(map(row.get, BUSINESS_KEY))
    )
)
def test_facts_round_trip_through_wide_format(spark, rows):
    cells_by_key = defaultdict(dict)
    for row in rows:
        for label, measure in MEASURE_LABELS.items():
            measure_row = {**row, "measure_name": label}
            key = tuple(measure_row[name] for name in ("sheet_id", *ROW_LABEL_COLUMNS))
            cells_by_key[key][row["week_start_date"]] = row[measure]
    records = [(*key, *map(cells.get, WEEKS)) for key, cells in cells_by_key.items()]
    sheet_ids, *columns = zip(*records)
    arrays = [
        pa.array([None if v is None else str(v) for v in c], pa.string())
        for c in columns
    ]
    column_names = [
        "sheet_id",
        *ROW_LABEL_COLUMNS,
        *(f"w_{week:%Y_%m_%d}" for week in WEEKS),
    ]
    wide_df = spark.createDataFrame(pa.table([list(sheet_ids), *arrays], column_names))
    actual = pivot_measures(unpivot_wide_table(wide_df)).collect()
    assert_same_rows(actual, [tuple(map(row.get, COLUMNS)) for row in rows])


@HYPOTHESIS_SETTINGS
@given(st.lists(facts(), min_size=15))
def test_every_fact_is_either_clean_or_quarantined(spark, rows):
    staged_df = make_staged_df(spark, rows)
    allowed_df = build_allow_list(spark, ["Oars", "Hats"])
    clean_df = clean_facts(staged_df, allowed_df).select(*COLUMNS)
    excluded_df = excluded_rows(with_rule_flags(staged_df, allowed_df)).select(*COLUMNS)
    assert_same_rows(
        clean_df.union(excluded_df).collect(), staged_df.select(*COLUMNS).collect()
    )


@HYPOTHESIS_SETTINGS
@given(sales_strategy)
def test_revenue_totals_reconcile_across_reports(spark, rows):
    clean_df = make_staged_df(spark, rows)
    revenue = sum(row["revenue"] for row in rows)
    assert (
        sum(row.monthly_revenue for row in reports.monthly_trend(clean_df).collect())
        == revenue
    )
    for report in (
        reports.state_financials,
        reports.subcategory_scoreboard,
        reports.demographic_summary,
        reports.country_summary,
        reports.kpi_summary,
    ):
        assert sum(row.total_revenue for row in report(clean_df).collect()) == revenue


@HYPOTHESIS_SETTINGS
@given(sales_strategy)
def test_country_shares_sum_to_100_regardless_of_partitioning(spark, rows):
    summary = reports.country_summary(make_staged_df(spark, rows)).collect()
    shuffled = reports.country_summary(
        make_staged_df(spark, rows[::-1]).repartition(5)
    ).collect()
    assert_same_rows(shuffled, summary, tolerance=0)
    for country in {row.country for row in summary}:
        shares = [
            row.pct_of_country_revenue for row in summary if row.country == country
        ]
        assert sum(shares) == pytest.approx(100, abs=0.0051 * len(shares))


@HYPOTHESIS_SETTINGS
@given(sales_strategy)
def test_residuals_sum_to_zero_within_rounding(spark, rows):
    monthly_rows = trend_residuals(
        reports.monthly_trend(make_staged_df(spark, rows))
    ).collect()
    assert 200 * abs(sum(row.residual for row in monthly_rows)) <= len(monthly_rows)
