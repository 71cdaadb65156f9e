"""Tests comparing sketch, sampling and bootstrap estimates with exact values."""

import math
from collections import Counter

import numpy as np
import pytest

from salesloom.operators.sampling import margin_bootstrap_interval, stratified_sample
from salesloom.operators.sketches import active_segments, segment_sketches
from salesloom.queries import estimates
from salesloom.queries.inputs import read_clean_sales
from salesloom.schema import DIMENSIONS, FACT_COLUMNS
from tests.support import slow_models as slow
from tests.support.rows import fact, make_staged_df, values


@pytest.fixture(scope="module")
def rows(medium_dir):
    return slow.clean_rows(medium_dir)


def test_active_segments_are_within_five_percent(spark, medium_dir, rows):
    period_dfs = [rows.assign(period=rows.year_month), rows.assign(period="all")]
    exact_counts = {
        slow.key_of(key): len(group.drop_duplicates(["sheet_id", *DIMENSIONS]))
        for df in period_dfs
        for key, group in df.groupby(["country", "period"])
    }
    approx_counts = {
        row[:2]: row[2]
        for row in values(estimates.approx_active_segments(spark, medium_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_segments_differing_only_in_null_position_are_distinct(spark):
    facts = [fact(customer_gender=None, product_category="x")]
    facts += [fact(customer_gender="x", product_category=None)] * 3
    counts_df = active_segments(segment_sketches(make_staged_df(spark, facts)))
    assert dict(values(counts_df, "period", "active_segments")) == {
        "2015-03": 2,
        "all": 2,
    }


def test_margin_quantile_rank_error_is_within_one_percent(spark, medium_dir, rows):
    with_cost_df = rows.dropna(subset="cost")
    margins = 100 * with_cost_df.gross_profit / with_cost_df.revenue
    groups = margins.groupby([with_cost_df.country, with_cost_df.sub_category])
    margins_by_key = {slow.key_of(key): np.sort(group) for key, group in groups}
    actual = estimates.approx_margin_quantiles(spark, medium_dir).collect()
    assert {row[:2]: row.n_rows for row in actual} == {
        key: len(m) for key, m in margins_by_key.items()
    }
    for row in actual:
        sorted_margins = margins_by_key[row[:2]]
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * row.n_rows), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row.n_rows), row.n_rows)
            assert (
                sorted_margins[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_margins[max_rank - 1] + 1e-9
            )


def test_sample_has_exact_stratum_sizes_and_is_subset_of_input(spark, odd_dir):
    clean_df = read_clean_sales(spark, odd_dir)
    facts = clean_df.select("sheet_id", *FACT_COLUMNS).collect()
    stratum_sizes = Counter((row.country, row.sub_category) for row in facts)
    sample = estimates.stratified_fact_sample(spark, odd_dir).collect()
    sample_sizes = Counter((row.country, row.sub_category) for row in sample)
    assert sample_sizes == {
        stratum: min(size, 200) for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[:-2] for row in sample) <= Counter(map(tuple, facts))
    for row in sample:
        stratum = row.country, row.sub_category
        assert row[-2:] == (
            stratum_sizes[stratum],
            stratum_sizes[stratum] / sample_sizes[stratum],
        )
    assert Counter(stratified_sample(clean_df.repartition(7)).collect()) == Counter(
        sample
    )


def test_weighted_sample_estimates_total_revenue(spark, medium_dir, rows):
    sample = stratified_sample(read_clean_sales(spark, medium_dir), size=30).toPandas()
    strata = (
        rows.groupby(["country", "sub_category"]).revenue.agg(["size", "var"]).fillna(0)
    )
    sample_sizes = strata["size"].clip(upper=30)
    std_error = math.sqrt(
        (
            strata["size"]
            * (strata["size"] - sample_sizes)
            * strata["var"]
            / sample_sizes
        ).sum()
    )
    estimate = sample.revenue.astype(float) @ sample.sample_weight
    assert abs(estimate - rows.revenue.sum()) <= 4 * std_error


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    revenues = [1] * 6 + [2, 3, 4, 5]
    facts = [
        fact(country=str(stratum), revenue=y)
        for stratum in range(1000)
        for y in revenues
    ]
    sample_df = stratified_sample(make_staged_df(spark, facts), size=3)
    revenue_counts = Counter(y for (y,) in values(sample_df, "revenue"))
    assert revenue_counts == pytest.approx(
        {1: 1800, 2: 300, 3: 300, 4: 300, 5: 300}, abs=60
    )


def test_bootstrap_matches_normal_approximation_for_large_groups(
    spark, medium_dir, rows
):
    intervals_df = estimates.margin_bootstrap_interval(spark, medium_dir)
    actual = {row[:2]: row for row in intervals_df.collect()}
    groups = rows.fillna({"gross_profit": 0}).groupby(["country", "product_category"])
    assert len(actual) == len(groups)
    for key, group in groups:
        row, margin = (
            actual[slow.key_of(key)],
            group.gross_profit.sum() / group.revenue.sum(),
        )
        assert (row.n_rows, row.margin_pct) == (len(group), pytest.approx(100 * margin))
        assert row.low_pct <= row.high_pct
        squared_residuals = (group.gross_profit - margin * group.revenue) ** 2
        if (
            len(group) >= 1000
            and squared_residuals.max() < squared_residuals.sum() / 10
        ):
            std_error = 100 * math.sqrt(squared_residuals.sum()) / group.revenue.sum()
            assert row.low_pct == pytest.approx(
                100 * margin - 1.96 * std_error, abs=0.7 * std_error
            )
            assert row.high_pct == pytest.approx(
                100 * margin + 1.96 * std_error, abs=0.7 * std_error
            )


def test_bootstrap_resamples_duplicates_independently_regardless_of_partitioning(spark):
    facts_df = make_staged_df(
        spark, [fact(cost=0), fact(cost=100)] * 5000 + [fact(country="Lone")]
    )
    actual = sorted(
        values(margin_bootstrap_interval(facts_df), "country", "low_pct", "high_pct")
    )
    assert actual == [
        ("Aland", pytest.approx(49.02, abs=0.25), pytest.approx(50.98, abs=0.25)),
        ("Lone", 40, 40),
    ]
    repartitioned_result_df = margin_bootstrap_interval(facts_df.repartition(3))
    assert (
        sorted(values(repartitioned_result_df, "country", "low_pct", "high_pct"))
        == actual
    )
