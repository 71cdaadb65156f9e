"""Tests that compare regressions with NumPy and evaluate trained models on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesloom.errors import SalesloomError
from salesloom.models import clusters, costs, least_squares, sparse_equations
from salesloom.models.adjusted_margins import mix_adjusted_state_margins
from salesloom.models.clusters import state_mix_clusters
from salesloom.models.demographic import ENCODED_FEATURES, FEATURES, DemographicModel
from salesloom.models.elasticity import price_elasticity
from salesloom.models.indicators import FACTORS, one_hot_revenue_regression
from salesloom.operators.reports import demographic_summary
from salesloom.queries import regressions, report_steps
from salesloom.queries.inputs import read_clean_sales
from tests.support import slow_models as slow
from tests.support.compare import assert_same_rows
from tests.support.rows import fact, make_staged_df, values

RECENT_WEEK = date(2016, 5, 1)


@pytest.fixture(scope="module")
def rows(odd_dir):
    return slow.clean_rows(odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        regressions.demographic_regression,
        report_steps.coefficient_report,
        report_steps.coefficient_ranking,
        report_steps.coefficient_chart_series,
        report_steps.model_csv_export,
    ],
)
def test_demographic_coefficients_match_numpy(spark, odd_dir, rows, query):
    segments, coefs = slow.fit_demographic_model(rows)
    r2, mae = slow.r2_and_mae(segments.revenue, segments.fitted)
    expected = pd.DataFrame(
        {"feature": FEATURES, "coefficient": coefs.round(4)}
    ).assign(
        abs_coef=np.abs(coefs).round(4),
        coef_rank=lambda pdf: pdf.abs_coef.rank(ascending=False).astype(int),
        direction=np.where(coefs >= 0, "positive", "negative"),
        model_r2=round(r2, 4),
        model_mae=round(mae, 2),
    )
    actual = query(spark, odd_dir)
    expected_sorted = expected.sort_values("coef_rank")[actual.columns]
    assert values(actual) == list(expected_sorted.itertuples(index=False, name=None))


def test_demographic_predictions_match_numpy(spark, odd_dir, rows):
    segments, _ = slow.fit_demographic_model(rows)
    expected = segments.assign(residual=segments.revenue - segments.fitted)
    actual = regressions.demographic_predictions(spark, odd_dir).collect()
    assert_same_rows(actual, map(slow.key_of, expected.itertuples(index=False)), 1e-7)


def test_fit_metrics_cover_both_models(spark, odd_dir, rows):
    trend_fit = slow.fit_line(rows.groupby("year_month").revenue.sum().to_numpy())
    segments, _ = slow.fit_demographic_model(rows)
    expected = [
        ("trend", trend_fit["r2"], trend_fit["mae"]),
        ("demographic", *slow.r2_and_mae(segments.revenue, segments.fitted)),
    ]
    assert_same_rows(report_steps.fit_metrics(spark, odd_dir).collect(), expected)


def test_label_encoding_treats_null_as_none_string(spark, odd_dir):
    encoded_df = report_steps.label_encode(spark, odd_dir)
    codes = dict(values(encoded_df, "customer_gender", "gender_enc"))
    assert (codes["F"], codes["M"], codes["None"], codes[None]) == (0, 1, 2, 2)
    for feature, column in ENCODED_FEATURES.items():
        encoding = {
            (code, label or "None")
            for label, code in values(encoded_df, column, feature)
        }
        assert encoding == set(enumerate(sorted({label for _, label in encoding})))


def test_collinear_features_get_minimum_norm_coefficients(spark):
    facts = [
        fact(customer_gender="F", product_category="a", quantity=1, revenue=10),
        fact(customer_gender="M", product_category="b", quantity=3, revenue=70),
    ]
    model = DemographicModel(demographic_summary(make_staged_df(spark, facts)))
    assert list(model.line.coefficients.values()) == pytest.approx([0, 10, 10, 20])
    ranked = [feature for (feature,) in values(model.coefficient_report(), "feature")]
    assert ranked == [
        "total_quantity",
        "gender_enc",
        "product_category_enc",
        "age_band_enc",
    ]


def test_constant_revenue_gives_perfect_fit(spark):
    facts_df = make_staged_df(
        spark, [fact(customer_age=n, quantity=n, revenue=0.1) for n in (20, 30, 40)]
    )
    report_df = DemographicModel(demographic_summary(facts_df)).coefficient_report()
    assert set(values(report_df, "coefficient", "direction", "model_r2")) == {
        (0, "positive", 1)
    }
    assert set(values(one_hot_revenue_regression(facts_df), "model_r2")) == {(1,)}


def test_solver_handles_widely_different_feature_scales():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 2, 50), rng.normal(size=50) * 1e11])
    solution = least_squares.minimum_norm_solution(x.T @ x, x.T @ (x @ [3e9, 2]))
    assert solution == pytest.approx([3e9, 2])


def reference_one_hot_regression(rows: pd.DataFrame) -> list[tuple]:
    rows = rows.dropna(subset="quantity").replace(slow.NULL, "None")
    dummies = pd.get_dummies(rows[list(FACTORS)], prefix_sep="=", drop_first=True)
    features = dummies.assign(quantity=rows.quantity)
    coefs, intercept, fitted = slow.least_squares(features, rows.revenue)
    terms = [
        *(name.split("=") for name in dummies),
        ("quantity", None),
        ("intercept", None),
    ]
    r2, _ = slow.r2_and_mae(rows.revenue, fitted)
    return [
        (*term, float(coef), len(rows), r2)
        for term, coef in zip(terms, [*coefs, intercept])
    ]


def test_one_hot_regression_matches_numpy(spark, odd_dir, rows):
    actual = regressions.one_hot_revenue_regression(spark, odd_dir).collect()
    assert_same_rows(actual, reference_one_hot_regression(rows), 1e-7)


def test_one_hot_regression_with_collinear_labels(spark):
    sales = [("F", "a", 1, 10), ("F", "a", 1, 12), ("M", "b", 3, 71), ("U", "c", 2, 5)]
    columns = ("customer_gender", "product_category", "quantity", "revenue")
    facts_df = make_staged_df(
        spark, [fact(**dict(zip(columns, sale))) for sale in sales]
    )
    pdf = facts_df.toPandas().astype({"quantity": float, "revenue": float})
    assert_same_rows(
        one_hot_revenue_regression(facts_df).collect(),
        reference_one_hot_regression(pdf),
        1e-7,
    )


@pytest.fixture(scope="module")
def many_labels(spark):
    rng = np.random.default_rng(0)
    facts = [
        fact(
            product_category=f"c{n % 5000}",
            sub_category=f"s{n % 5000}",
            state=f"m{rng.integers(6)}",
            customer_gender="FM"[rng.integers(2)],
            week_start_date=date(2015, rng.integers(1, 5), 1),
            quantity=rng.integers(1, 9),
            revenue=rng.integers(70, 500),
        )
        for n in range(20_000)
    ]
    return make_staged_df(spark, facts)


def to_pandas(facts_df) -> pd.DataFrame:
    return facts_df.toPandas().astype(
        dict.fromkeys(["quantity", "revenue", "gross_profit"], float)
    )


def test_one_hot_regression_with_5000_labels_matches_within_estimator(many_labels):
    pdf = to_pandas(many_labels).assign(
        male=lambda df: 1.0 * (df.customer_gender == "M")
    )
    groups = pdf.groupby("product_category")[["male", "quantity", "revenue"]]
    demeaned = (
        pdf[["male", "quantity", "revenue"]] - groups.transform("mean")
    ).to_numpy()
    slopes = np.linalg.lstsq(demeaned[:, :2], demeaned[:, 2])[0]
    effects = groups.mean() @ [*-slopes, 1]
    expected = [
        ("product_category", label, value - effects.iloc[0])
        for label, value in effects[1:].items()
    ]
    expected += [("customer_gender", "M", slopes[0]), ("quantity", None, slopes[1])]
    actual = values(
        one_hot_revenue_regression(many_labels), "feature", "label", "coefficient"
    )
    assert_same_rows(actual, [*expected, ("intercept", None, effects.iloc[0])], 1e-7)


@pytest.mark.parametrize("seed", range(3))
def test_many_imbalanced_collinear_labels_get_minimum_norm_coefficients(spark, seed):
    rng = np.random.default_rng(seed)
    facts = []
    for _ in range(70):
        labels = dict(
            customer_gender=f"g{rng.integers(60)}",
            product_category=f"c{rng.integers(60)}",
        )
        measures = dict(quantity=rng.integers(1, 9), revenue=rng.integers(1, 500))
        facts += [
            fact(**labels, **measures, customer_age=rng.integers(20, 50))
        ] * rng.integers(1, 40)
    clean_df = make_staged_df(spark, facts)
    assert_same_rows(
        one_hot_revenue_regression(clean_df).collect(),
        reference_one_hot_regression(to_pandas(clean_df)),
        1e-5,
    )


def test_non_convergence_is_reported(spark, odd_dir, monkeypatch, caplog):
    monkeypatch.setattr(sparse_equations, "_SPARE_STEPS", -1000)
    with pytest.raises(SalesloomError, match="did not converge"):
        regressions.one_hot_revenue_regression(spark, odd_dir)
    monkeypatch.setattr(clusters, "_MAX_STEPS", 1)
    regressions.state_mix_clusters(spark, odd_dir)
    assert "did not converge" in caplog.text


def test_elasticity_of_constant_and_unit_elastic_demand(spark):
    prices = [1, 2, 4, 5, 8, 10, 16, 20, 40, 80]
    facts = [
        fact(country="Exact", unit_price=price, quantity=80 / price) for price in prices
    ]
    facts += [
        fact(country="Constant", unit_price=price, quantity=3) for price in prices
    ]
    facts += [
        fact(country="One price", unit_price=3.3, quantity=price) for price in prices
    ]
    facts += [fact(country="Few", unit_price=price) for price in prices[1:]]
    fits = price_elasticity(make_staged_df(spark, facts)).drop("sub_category", "n_rows")
    assert_same_rows(
        fits.collect(), [("Exact", -1.0, 0.0, 1.0), ("Constant", 0.0, 0.0, 1.0)], 1e-7
    )


def reference_adjusted_margins(rows: pd.DataFrame) -> list[tuple]:
    with_cost = rows.dropna(subset="cost")
    weight = with_cost.revenue.to_numpy()
    margin = 100 * with_cost.gross_profit.to_numpy() / weight
    factors = [
        with_cost.country + "|" + with_cost.state,
        with_cost.sub_category,
        with_cost.year_month,
    ]
    codes = [pd.factorize(factor)[0] for factor in factors]
    mean_margin = np.average(margin, weights=weight)
    effects = np.zeros((3, len(with_cost)))
    for _ in range(2000):
        for effect, code in zip(effects, codes):
            residual = margin - mean_margin - effects.sum(0)
            effect += (
                np.bincount(code, weight * residual) / np.bincount(code, weight)
            )[code]
    markets = with_cost.assign(adjusted=mean_margin + effects[0]).groupby(
        ["country", "state"]
    )
    return [
        (*slow.key_of(key), group.revenue.sum())
        + (100 * group.gross_profit.sum() / group.revenue.sum(), group.adjusted.iloc[0])
        for key, group in markets
    ]


def test_adjusted_margins_match_backfitting(spark, odd_dir, rows):
    actual = regressions.mix_adjusted_state_margins(spark, odd_dir)
    assert_same_rows(actual.collect(), reference_adjusted_margins(rows), 1e-7)


@pytest.mark.parametrize("fetched", [0, sparse_equations.MAX_FETCHED_ENTRIES])
def test_adjusted_margins_with_5000_products(spark, monkeypatch, many_labels, fetched):
    monkeypatch.setattr(sparse_equations, "MAX_FETCHED_ENTRIES", fetched)
    actual = mix_adjusted_state_margins(many_labels).collect()
    assert_same_rows(actual, reference_adjusted_margins(to_pandas(many_labels)), 1e-7)


def test_adjusted_margins_are_equal_when_only_product_mix_differs(spark):
    sales = [
        ("A", "rich", 900),
        ("A", "poor", 100),
        ("B", "rich", 100),
        ("B", "poor", 900),
    ]
    facts = [
        fact(
            state=state,
            sub_category=product,
            revenue=y,
            cost=y // 2 if product == "rich" else y,
        )
        for state, product, y in sales
    ]
    adjusted_df = mix_adjusted_state_margins(make_staged_df(spark, facts))
    margins = values(adjusted_df, "raw_margin_pct", "adjusted_margin_pct")
    assert_same_rows(margins, [(45.0, 25.0), (5.0, 25.0)])


def test_clusters_are_compact_and_deterministic(spark, odd_dir, rows):
    actual = regressions.state_mix_clusters(spark, odd_dir).toPandas()
    actual = (
        actual.fillna({"country": slow.NULL})
        .set_index(["country", "state"])
        .sort_index()
    )
    revenue = rows.pivot_table(
        "revenue", ["country", "state"], "sub_category", "sum", fill_value=0
    )
    shares = revenue.div(revenue.sum(axis=1), axis=0).loc[actual.index].to_numpy()
    centroids = np.array(
        [shares[actual.cluster_id == cluster].mean(0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert len(actual) == len(revenue)
    assert actual.distance.to_numpy() == pytest.approx(distances.min(1), abs=1e-9)
    assert (actual.distance**2).sum() <= 0.85 * ((shares - shares.mean(0)) ** 2).sum()
    rerun = state_mix_clusters(
        read_clean_sales(spark, odd_dir).repartition(5)
    ).toPandas()
    rerun = (
        rerun.fillna({"country": slow.NULL})
        .set_index(["country", "state"])
        .sort_index()
    )
    assert rerun.cluster_id.equals(actual.cluster_id)


@pytest.mark.parametrize("products", ["a", "aab", "aaaaaaaabcd"])
def test_up_to_k_distinct_product_mixes_get_separate_clusters(spark, products):
    facts = [fact(state=str(i), sub_category=name) for i, name in enumerate(products)]
    actual = values(
        state_mix_clusters(make_staged_df(spark, facts)), "cluster_id", "distance"
    )
    assert set(actual) == {(cluster, 0) for cluster in range(len(set(products)))}


def test_cost_imputation_beats_constant_ratio_baseline_on_holdout(spark, medium_dir):
    rows = slow.clean_rows(medium_dir)
    training = rows[rows.cost.notna() & (rows.week_start_date < str(RECENT_WEEK))]
    scored = regressions.cost_imputation(spark, medium_dir).toPandas()
    holdout = scored[scored.row_role == "holdout"].astype(
        {"cost": float, "revenue": float}
    )
    baseline = holdout.revenue * training.cost.sum() / training.revenue.sum()
    assert len(scored) == len(rows) - len(training)
    assert np.isfinite(scored.predicted_cost).all()
    assert scored[scored.row_role == "imputed"].cost.isna().all()
    model_error = (holdout.predicted_cost - holdout.cost).abs().sum()
    assert model_error <= 0.7 * (baseline - holdout.cost).abs().sum()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_loss_risk_auc_and_calibration_on_holdout(spark, data_root, size):
    scored = regressions.loss_risk_model(spark, str(data_root / size)).toPandas()
    rows = slow.clean_rows(str(data_root / size))
    labelled = scored.dropna(subset="is_loss").astype({"is_loss": bool})
    assert len(scored) == (rows.week_start_date >= str(RECENT_WEEK)).sum()
    assert scored.loss_probability.between(0, 1).all()
    assert slow.area_under_roc(labelled.is_loss, labelled.loss_probability) >= 0.8
    assert labelled.loss_probability.mean() == pytest.approx(
        labelled.is_loss.mean(), abs=0.02
    )


def test_loss_model_is_robust_to_heavily_duplicated_row(spark, medium_dir, tmp_path):
    clean_df = read_clean_sales(spark, medium_dir)
    duplicates_df = make_staged_df(spark, [fact(cost=99)]).withColumn(
        "n", F.expr("explode(sequence(1, 20000))")
    )
    costs.fit_loss_model(clean_df.unionByName(duplicates_df.drop("n")), str(tmp_path))
    labelled = (
        costs.score_loss_risk(clean_df, str(tmp_path))
        .dropna(subset="is_loss")
        .toPandas()
    )
    assert slow.area_under_roc(labelled.is_loss, labelled.loss_probability) >= 0.8
    assert labelled.loss_probability.mean() == pytest.approx(
        labelled.is_loss.mean(), abs=0.03
    )


def test_holdout_costs_do_not_leak_into_model(spark, odd_dir, tmp_path):
    clean_df = read_clean_sales(spark, odd_dir)
    perturbed_df = clean_df.withColumn(
        "cost",
        F.when(F.col("week_start_date") >= RECENT_WEEK, 1).otherwise(F.col("cost")),
    )
    scores = []
    for facts_df in (clean_df, perturbed_df):
        costs.fit_loss_model(facts_df, str(tmp_path))
        scores.append(
            costs.score_loss_risk(facts_df, str(tmp_path)).drop("is_loss").collect()
        )
    assert_same_rows(*scores, tolerance=1e-6)


@pytest.mark.parametrize("training", [[], [fact(cost=50)]])
def test_models_score_unseen_categories(spark, tmp_path, training):
    unseen_row = fact(
        week_start_date=RECENT_WEEK,
        country=None,
        sub_category="New",
        quantity=0,
        unit_price=None,
    )
    df = make_staged_df(spark, [*training, unseen_row])
    costs.fit_cost_model(df, str(tmp_path / "cost"))
    costs.fit_loss_model(df, str(tmp_path / "loss"))
    predicted = costs.impute_costs(df, str(tmp_path / "cost")).first().predicted_cost
    assert predicted == (50 if training else 100)
    assert (
        0
        <= costs.score_loss_risk(df, str(tmp_path / "loss")).first().loss_probability
        <= 1
    )
