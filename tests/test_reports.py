"""Tests for data quality rules, audits and reports on small, hand-verifiable datasets."""

import unicodedata
from collections import Counter
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.operators import (
    cohorts,
    exclusions,
    fact_audits,
    margins,
    markets,
    reports,
)
from salesloom.operators.cleaning import (
    build_allow_list,
    clean_facts,
    with_rule_flags,
    with_scope_flag,
)
from salesloom.operators.derive import with_derived_columns
from salesloom.operators.label_audits import TEXT_DIMENSIONS
from salesloom.operators.running_totals import exact_percentiles
from salesloom.plans.folder_etl import csv_sheets, sheets_to_facts
from salesloom.plans.warehouse import build_sorted_report
from salesloom.queries.quality import label_variants
from salesloom.sources.storage import materialize
from tests.support.compare import assert_same_rows
from tests.support.files import SMALL_SHEET
from tests.support.rows import (
    fact,
    make_files_df,
    make_df,
    make_monthly_facts,
    make_staged_df,
    values,
)
from tests.support.slow_ingest import table


@pytest.fixture(scope="module")
def small_staged(spark):
    facts = sheets_to_facts(
        csv_sheets(make_files_df(spark, ("small.csv", SMALL_SHEET)))
    )
    return materialize(with_derived_columns(facts), "small-sheet")


@pytest.fixture(scope="module")
def small_clean(spark, small_staged):
    return clean_facts(small_staged, build_allow_list(spark))


def test_small_sheet_row_counts(small_staged, small_clean):
    assert values(exclusions.row_counts(small_staged, small_clean)) == [
        (9, 4, 5, 55.56)
    ]


def test_small_sheet_audit_has_one_row_per_reason(spark, small_staged):
    audit = exclusions.dq_audit(with_rule_flags(small_staged, build_allow_list(spark)))
    assert sorted(values(audit, "exclusion_reason", "revenue_affected")) == [
        ("Excluded: city as state", 20),
        ("Excluded: no state", 30),
        ("Excluded: sub-category not in scope", 500),
        ("Flagged: zero revenue", 0),
    ]


def test_small_sheet_scoreboard_ranks_ties_and_includes_revenue_with_null_cost(
    small_clean,
):
    assert values(build_sorted_report(small_clean, "subcategory_scoreboard")) == [
        ("Helmets", "Accessories", 400, 60, 40, 5, 10.0, 80.0, 1, 1),
        ("Road Bikes", "Bikes", 400, 410, -10, None, -2.5, None, 1, 1),
        ("Socks", "Clothing", 10, None, None, None, None, None, 3, 1),
    ]


def test_small_sheet_trend_uses_row_offsets_not_calendar_months(small_clean):
    columns = (
        "prior_month_revenue",
        "mom_growth_pct",
        "yoy_growth_pct",
        "rolling_3mo_avg",
    )
    assert values(
        build_sorted_report(small_clean, "monthly_trend"), "year_month", *columns
    ) == [
        ("2014-12", None, None, None, 110.0),
        ("2015-01", 110, 263.64, None, 255.0),
        ("2016-01", 400, -25.0, None, 270.0),
    ]


def test_calendar_growth_treats_missing_months_as_zero(spark):
    growth = markets.state_monthly_growth(
        make_staged_df(spark, make_monthly_facts([30, None, 60]))
    )
    assert values(
        growth.orderBy("year_month"), "mom_growth_pct", "rolling_3mo_avg"
    ) == [
        (None, 30),
        (-100, 15),
        (None, 30),
    ]


@pytest.mark.parametrize("max_inline", [0, 1, 1000])
def test_scope_flag_matches_for_inlined_and_joined_allow_list(spark, max_inline):
    allow_list = build_allow_list(spark, ["Oars", "Hats"])
    facts = make_df(spark, [fact(sub_category=name) for name in ("Oars", "oars", None)])
    flagged = with_scope_flag(facts, allow_list.union(allow_list), max_inline).orderBy(
        "sub_category"
    )
    assert values(flagged, "sub_category", "in_scope") == [
        (None, None),
        ("Oars", True),
        ("oars", False),
    ]


def test_empty_allow_list_excludes_all_rows(spark):
    flagged = with_rule_flags(
        make_staged_df(spark, [fact()]), build_allow_list(spark, [])
    )
    assert values(flagged, "excluded", "audited") == [(True, True)]


def test_ranks_tie_on_exact_sums(spark):
    rows = [fact(sub_category="a", revenue=0.1), fact(sub_category="a", revenue=0.2)]
    rows += [fact(sub_category="b", revenue=0.3), fact(sub_category="c", revenue=0.29)]
    scoreboard = reports.subcategory_scoreboard(make_staged_df(spark, rows))
    assert dict(values(scoreboard, "sub_category", "revenue_rank_overall")) == {
        "a": 1,
        "b": 1,
        "c": 3,
    }


def test_tied_cohorts_share_a_rank_and_leave_a_gap(spark):
    sales = [(20, "F", 1), (20, "M", 9), (30, "F", 10), (40, "F", 2), (40, None, 3)]
    rows = [fact(customer_age=a, customer_gender=g, revenue=r) for a, g, r in sales]
    ranks = values(
        cohorts.cohort_gender_share(make_staged_df(spark, rows)),
        "age_band",
        "cohort_rank",
    )
    assert dict(ranks) == {"17-24": 1, "25-34": 1, "35-44": 3}


def test_margin_ties_are_broken_by_country_name(spark):
    sales = [("B", 0.3, 0.2), ("A", 2.1, 1.4), (None, 1, 0)]
    rows = [
        fact(country=country, revenue=revenue, cost=cost)
        for country, revenue, cost in sales
    ]
    matrix = margins.margin_matrix(make_staged_df(spark, rows)).filter(
        "country IS NOT NULL"
    )
    assert values(matrix, "best_country", "gap_points") == [("A", 0), ("A", 0)]


def test_null_rate_of_exactly_five_percent_is_not_flagged(spark):
    rows = [fact(cost=None, revenue=None), fact(revenue=None), *[fact()] * 18]
    audit = fact_audits.null_rate_audit(make_df(spark, rows)).filter(
        "sheet_id = 1 AND null_rows > 0"
    )
    assert sorted(values(audit, "null_pct", "flagged")) == [(5.0, False), (10.0, True)]


def test_health_margin_is_zero_without_positive_revenue(spark):
    health = fact_audits.health_audit(
        make_staged_df(spark, [fact(revenue=-5)] * 2)
    ).first()
    assert (health.overall_margin_pct, health.duplicate_rows) == (0, 1)


def test_label_variants_match_brute_force(spark, odd_dir):
    facts = table(odd_dir, "weekly_facts")
    expected = []
    for dimension in TEXT_DIMENSIONS:
        counts = Counter(row[dimension] for row in facts if row[dimension] is not None)
        canonical = {}
        for label in sorted(counts, key=lambda label: (-counts[label], label)):
            normalized = unicodedata.normalize("NFKC", label.strip(" ")).casefold()
            if canonical.setdefault(normalized, label) != label:
                revenues = [row["revenue"] for row in facts if row[dimension] == label]
                non_null = [revenue for revenue in revenues if revenue is not None]
                revenue = float(sum(non_null)) if non_null else None
                expected.append(
                    (dimension, label, counts[label], revenue, canonical[normalized])
                )
    assert_same_rows(label_variants(spark, odd_dir).collect(), expected)


def test_alerts_use_unrounded_exclusion_rate(spark):
    rows = [fact(sheet_id=1), fact(sheet_id=2), *[fact(sheet_id=2, state=None)] * 4]
    rows += [fact(sheet_id=3), *[fact(sheet_id=3, state=None)] * 3]
    flagged = with_rule_flags(
        make_staged_df(spark, rows), build_allow_list(spark, ["Sea Kayaks"])
    )
    alerts = dict(
        values(exclusions.sheet_exclusion_alerts(flagged), "sheet_id", "alert")
    )
    assert alerts == {1: "none_excluded", 2: "most_excluded", 3: None}


def test_shift_shares_are_null_when_total_is_unchanged(spark):
    rows = make_monthly_facts([0.1, 0.2], date(2015, 6, 1), state="Old")
    rows += make_monthly_facts([0.15], date(2015, 8, 1), state="New")
    shifts = markets.level_shift_drivers(make_staged_df(spark, rows)).filter(
        "dimension = 'state'"
    )
    assert sorted(values(shifts, "label", "shift_share_pct", "is_new")) == [
        ("New", None, True),
        ("Old", None, False),
    ]
    assert markets.level_shift_drivers(make_staged_df(spark, rows[:2])).isEmpty()


def test_segment_concentration_threshold_is_inclusive(spark):
    sales = {"Even": [1] * 10, "Exact": [80, 20], "Short": [79.99, 20.01], "Lone": [3]}
    rows = [
        fact(state=state, sheet_id=sheet_id, revenue=revenue)
        for state, revenues in sales.items()
        for sheet_id, revenue in enumerate(revenues)
    ]
    concentration = markets.segment_concentration(make_staged_df(spark, rows))
    segment_counts = values(concentration, "state", "segments_for_80_pct")
    assert dict(segment_counts) == {"Even": 8, "Exact": 1, "Short": 2, "Lone": 1}


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(-9, 9) | st.integers(-(10**11), 10**11), min_size=1, max_size=40
        ),
        min_size=8,
    )
)
def test_exact_percentiles_match_numpy(spark, groups):
    rows = [
        fact(sheet_id=group, unit_price=f"{cents}e-2")
        for group, prices in enumerate(groups)
        for cents in prices
    ]
    actual = exact_percentiles(
        make_df(spark, rows), ["sheet_id"], "unit_price", [25, 50, 75]
    )
    for row, prices in zip(actual.orderBy("sheet_id").collect(), groups, strict=True):
        quartiles = np.percentile(prices, [25, 75], method="inverted_cdf")
        assert [100 * row.p25, 100 * row.p75] == quartiles.tolist()
        assert 50 * (row.p50 + row.p50_upper) == np.median(prices)
