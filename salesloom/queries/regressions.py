"""Queries that model the drivers of revenue, quantity, margin and cost."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.models import (
    adjusted_margins,
    clusters,
    costs,
    demographic,
    elasticity,
    indicators,
)
from salesloom.operators.common import decimals_to_doubles
from salesloom.operators.reports import demographic_summary
from salesloom.plans.exports import export_demographic_model
from salesloom.queries.inputs import read_clean_sales
from salesloom.sources.storage import scratch_path


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographic model's label encodings for age band, gender and category."""
    return demographic.build_label_encodings(
        demographic_summary(read_clean_sales(spark, data_dir))
    )


def demographic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the demographic model, export its coefficients, and return them ranked."""
    model = demographic.DemographicModel(
        demographic_summary(read_clean_sales(spark, data_dir))
    )
    export_demographic_model(model, scratch_path(spark, "exports"))
    return model.coefficient_report()


def demographic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted revenue for each demographic segment."""
    model = demographic.DemographicModel(
        demographic_summary(read_clean_sales(spark, data_dir))
    )
    return decimals_to_doubles(model.predictions())


def one_hot_revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fact-level revenue on quantity and one-hot encoded age band, gender and category."""
    return indicators.one_hot_revenue_regression(read_clean_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand by product and country."""
    return elasticity.price_elasticity(read_clean_sales(spark, data_dir))


def mix_adjusted_state_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust state margins for product mix and seasonality to make them comparable."""
    clean_df = read_clean_sales(spark, data_dir)
    return decimals_to_doubles(adjusted_margins.mix_adjusted_state_margins(clean_df))


def state_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into four clusters by product mix."""
    return decimals_to_doubles(
        clusters.state_mix_clusters(read_clean_sales(spark, data_dir))
    )


def cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the cost model, then impute costs for all facts outside the training set."""
    clean_df = read_clean_sales(spark, data_dir)
    model_path = scratch_path(spark, "cost-model")
    costs.fit_cost_model(clean_df, model_path)
    return costs.impute_costs(clean_df, model_path)


def loss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the loss risk model, then score facts from the most recent weeks."""
    clean_df = read_clean_sales(spark, data_dir)
    model_path = scratch_path(spark, "loss-model")
    costs.fit_loss_model(clean_df, model_path)
    return costs.score_loss_risk(clean_df, model_path)
