"""Cost imputation and loss risk scoring for sales whose cost is not yet known.

Both models are trained on rows with known costs before a cutoff week, saved, and loaded for
scoring. A scored row's cost is never a model input, so later costed rows are a leakage-free holdout.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.models.least_squares import LinearModel
from salesloom.operators.joins import fingerprint, join_materialised
from salesloom.schema import BUSINESS_KEY, MEASURES
from salesloom.sources.storage import (
    checkpoint_preserving_partitions,
    claim_output,
    write_parquet,
)

log = logging.getLogger(__name__)

TRAIN_BEFORE = date(2016, 5, 1)

# Shrinkage strength: at this row count, a group's mean and its parent's have equal weight.
_PRIOR_WEIGHT_ROWS = 20

# Cap the cost-to-revenue ratio so a single data entry error cannot skew a mean.
_MAX_COST_RATIO = 3

_PROFILE_SCHEMA = "level string, sub_category string, country string, cost_ratio double, log_price double"
_LEVEL_KEYS = {"country": ("sub_category", "country"), "product": ("sub_category",)}
_LOG_PRICE = (
    "coalesce(ln(try_divide(double(revenue), double(quantity))), ln(unit_price))"
)

_RISK_FEATURES = {
    "usual_cost": "cost_ratio",
    "price_gap": "gap",
    "discount_depth": "pow(least(gap, 0), 2)",
}
_MAX_FIT_ITERATIONS = 200


def fit_cost_model(
    sales: DataFrame, path: str, train_before: date = TRAIN_BEFORE
) -> None:
    """Save the expected cost ratio and log price per product and country, plus fallback levels.

    Estimates for low-volume products are shrunk towards a prior based on the product's sales across
    countries and the country's overall cost level.
    """
    cells = (
        sales.filter(_is_training_row(train_before))
        .selectExpr(
            "sub_category",
            "country",
            f"least(greatest(double(cost) / double(revenue), 0), {_MAX_COST_RATIO}) AS ratio",
            f"{_LOG_PRICE} AS price",
        )
        .groupBy("sub_category", "country")
        .agg(
            F.count("*").alias("n"),
            F.sum("ratio").alias("ratios"),
            F.count("price").alias("priced"),
            F.sum("price").alias("prices"),
        )
    )
    over_product = "OVER (PARTITION BY sub_category)"
    over_country = "OVER (PARTITION BY country)"
    expected_ratio_sum = f"sum(n * product_ratio) {over_country}"
    profiles = (
        cells.selectExpr("*", "sum(ratios) OVER () / sum(n) OVER () AS overall_ratio")
        .selectExpr(
            "*",
            f"(sum(ratios) {over_product} + overall_ratio) / (sum(n) {over_product} + 1) AS product_ratio",
            f"try_divide(sum(prices) {over_product}, sum(priced) {over_product}) AS product_price",
        )
        .selectExpr(
            "*",
            f"""product_ratio * (sum(ratios) {over_country} + {_PRIOR_WEIGHT_ROWS})
                / ({expected_ratio_sum} + {_PRIOR_WEIGHT_ROWS}) AS prior_ratio""",
        )
    )
    smoothed_ratio = (
        f"(ratios + {_PRIOR_WEIGHT_ROWS} * prior_ratio) / (n + {_PRIOR_WEIGHT_ROWS})"
    )
    smoothed_price = f"(prices + {_PRIOR_WEIGHT_ROWS} * product_price) / (priced + {_PRIOR_WEIGHT_ROWS})"
    levels = profiles.selectExpr(
        f"""stack(3, 'country', sub_category, country, {smoothed_ratio}, {smoothed_price},
                     'product', sub_category, string(NULL), product_ratio, product_price,
                     'overall', string(NULL), string(NULL), overall_ratio, double(NULL))
            AS (level, sub_category, country, cost_ratio, log_price)"""
    )
    write_parquet(levels.distinct(), path, replace=True)


def impute_costs(
    sales: DataFrame, path: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the cost of each row outside the training set, labelled 'imputed' or 'holdout'."""
    return _with_cost_profile(
        sales.filter(~_is_training_row(train_before)), path
    ).selectExpr(
        *BUSINESS_KEY,
        "quantity",
        "revenue",
        "cost",
        "if(cost IS NULL, 'imputed', 'holdout') AS row_role",
        "double(revenue) * cost_ratio AS predicted_cost",
    )


def fit_loss_model(
    sales: DataFrame,
    path: str,
    train_before: date = TRAIN_BEFORE,
    max_training_rows: int = 50_000_000,
) -> None:
    """Fit and save a distributed logistic regression that predicts sales below cost.

    Features are based on the product's expected cost ratio in that country and the sale's deviation
    from the expected price. Duplicate rows count as one sale. If there are more than
    `max_training_rows` costed rows, roughly that many are sampled by a hash of their values.
    """
    fit_cost_model(sales, f"{path}/profile", train_before)
    costed = sales.filter(_is_training_row(train_before)).select(
        *BUSINESS_KEY, *MEASURES
    )
    uniform_hash = F.shiftrightunsigned(fingerprint(costed.columns), 11) / 2.0**53
    sampled = costed.filter(
        uniform_hash * costed.count() < max_training_rows
    ).distinct()
    examples = _with_risk_features(sampled, path).selectExpr(
        *_RISK_FEATURES, "double(cost > revenue) AS label", "1D AS weight"
    )
    # A pseudocount of 0.5 per class keeps the odds finite when either or both classes are absent.
    prior = sales.sparkSession.range(2, numPartitions=1).selectExpr(
        "1D", "0D", "0D", "id", "0.5D"
    )
    features = array_to_vector(F.array(*_RISK_FEATURES)).alias("features")
    training_data = checkpoint_preserving_partitions(
        examples.union(prior).select(features, "label", "weight")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, tol=1e-5, maxIter=_MAX_FIT_ITERATIONS
    )
    model = estimator.fit(training_data)
    if model.summary.totalIterations >= _MAX_FIT_ITERATIONS:
        log.warning("The loss model did not converge in %d steps", _MAX_FIT_ITERATIONS)
    claim_output(sales.sparkSession, f"{path}/classifier")
    model.write().overwrite().save(f"{path}/classifier")


def score_loss_risk(
    sales: DataFrame, path: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return the loss probability and any known outcome for each row on or after the cutoff."""
    model = LogisticRegressionModel.load(f"{path}/classifier")
    weights = dict(zip(_RISK_FEATURES, model.coefficients.toArray().tolist()))
    log_odds = LinearModel(model.intercept, weights).prediction()
    scoring_data = sales.filter(F.col("week_start_date") >= F.lit(train_before))
    return _with_risk_features(scoring_data, path).select(
        *BUSINESS_KEY,
        "quantity",
        "revenue",
        F.expr("cost > revenue AS is_loss"),
        (1 / (1 + F.exp(-log_odds))).alias("loss_probability"),
    )


def _is_training_row(train_before: date) -> Column:
    return F.isnotnull("cost") & (F.col("week_start_date") < F.lit(train_before))


def _with_cost_profile(sales: DataFrame, path: str) -> DataFrame:
    """Add `cost_ratio` and `log_price` from the most specific profile level that matches each row.

    If the model is empty, `cost_ratio` defaults to 1.0 (break-even).
    """
    profiles = sales.sparkSession.read.schema(_PROFILE_SCHEMA).parquet(path)
    for level, join_keys in _LEVEL_KEYS.items():
        level_profiles = profiles.filter(F.col("level") == level).selectExpr(
            *join_keys, f"cost_ratio AS {level}_ratio", f"log_price AS {level}_price"
        )
        sales = join_materialised(sales, level_profiles, join_keys, "left")
    overall_ratio = profiles.filter("level = 'overall'").select("cost_ratio").scalar()
    return sales.withColumns(
        {
            "cost_ratio": F.coalesce(
                "country_ratio", "product_ratio", overall_ratio, F.lit(1.0)
            ),
            "log_price": F.coalesce("country_price", "product_price"),
        }
    )


def _with_risk_features(sales: DataFrame, path: str) -> DataFrame:
    price_gap_sql = f"least(greatest(coalesce({_LOG_PRICE} - log_price, 0), -1), 1)"
    return (
        _with_cost_profile(sales, f"{path}/profile")
        .withColumn("gap", F.expr(price_gap_sql))
        .withColumns({name: F.expr(sql) for name, sql in _RISK_FEATURES.items()})
    )
