"""Linear regression of revenue by demographic segment. `summary_df` is `demographic_summary`.

Categorical features are label-encoded in alphabetical order. This limits the model to four
coefficients, but their signs are only meaningful alongside `build_label_encodings`. For per-label
effects, see `salesloom.models.indicators`.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from salesloom.functions.statistics import r_squared
from salesloom.models.least_squares import fit_linear_model
from salesloom.operators.reports import DEMOGRAPHIC_SEGMENT_KEYS
from salesloom.sources.storage import materialize

# Maps each encoded feature to its source column.
ENCODED_FEATURES = {
    "age_band_enc": "age_band",
    "gender_enc": "customer_gender",
    "product_category_enc": "product_category",
}
FEATURES = (*ENCODED_FEATURES, "total_quantity")

# Placeholder label for null categorical values.
NULL_LABEL = "None"


def label_sql(column: str) -> str:
    """Return a SQL expression that replaces nulls in the column with `NULL_LABEL`."""
    return f"coalesce({column}, '{NULL_LABEL}')"


def complete_segments(summary_df: DataFrame) -> DataFrame:
    """Drop segments with a null revenue or quantity."""
    return summary_df.dropna(subset=["total_revenue", "total_quantity"])


def build_label_encodings(summary_df: DataFrame) -> DataFrame:
    """Return each feature's labels with segment counts and zero-based codes in code point order."""
    stack_args = ", ".join(
        f"'{name}', {label_sql(column)}" for name, column in ENCODED_FEATURES.items()
    )
    label_counts_df = (
        complete_segments(summary_df)
        .selectExpr(f"stack({len(ENCODED_FEATURES)}, {stack_args}) AS (feature, label)")
        .groupBy("feature", "label")
        .agg(F.count("*").alias("segments"))
    )
    code = F.row_number().over(Window.partitionBy("feature").orderBy("label")) - 1
    return label_counts_df.select("feature", "label", code.alias("code"), "segments")


def encode_segments(summary_df: DataFrame) -> DataFrame:
    """Label-encode the complete segments, materializing them so the summary is computed once."""
    columns = (*DEMOGRAPHIC_SEGMENT_KEYS, "total_revenue", "total_quantity")
    segments_df = materialize(
        complete_segments(summary_df).select(*columns), "segments"
    )
    distinct_label_aggs = (
        F.expr(f"sort_array(collect_set({label_sql(column)}))").alias(feature)
        for feature, column in ENCODED_FEATURES.items()
    )
    encoding_exprs = (
        f"int(array_position(labels.{feature}, {label_sql(column)}) - 1) AS {feature}"
        for feature, column in ENCODED_FEATURES.items()
    )
    labelled_df = segments_df.withColumn(
        "labels", segments_df.select(F.struct(*distinct_label_aggs)).scalar()
    )
    return labelled_df.selectExpr(*columns, *encoding_exprs)


class DemographicModel:
    """Unweighted least-squares fit of segment revenue on three encoded features and quantity."""

    def __init__(self, summary_df: DataFrame):
        self.segments = encode_segments(summary_df)
        self.line = fit_linear_model(self.segments, FEATURES, "total_revenue")

    def predictions(self) -> DataFrame:
        """Return the actual revenue, predicted revenue and residual for each segment."""
        return (
            self.segments.withColumn("predicted_revenue", self.line.prediction())
            .withColumn("residual", F.expr("total_revenue - predicted_revenue"))
            .drop(*ENCODED_FEATURES)
        )

    def fit_metrics(self) -> DataFrame:
        """Return one row with the unrounded in-sample `r2` and `mae`, both null if no segments."""
        variance_sql = (
            "if(min(total_revenue) = max(total_revenue), 0, var_pop(total_revenue))"
        )
        r2 = r_squared("avg(residual * residual)", variance_sql)
        return self.predictions().agg(
            r2.alias("r2"), F.expr("avg(abs(residual)) AS mae")
        )

    @cached_property
    def fit(self) -> Row:
        """The cached result row of `fit_metrics`."""
        return self.fit_metrics().first()

    def coefficient_report(self) -> DataFrame:
        """Rank unstandardised coefficients by magnitude, with fit metrics. Empty if no segments."""
        coefficients = F.lit(list(self.line.coefficients.values()))
        coefficient_map = F.map_from_arrays(F.lit(list(FEATURES)), coefficients)
        single_row_df = self.segments.sparkSession.range(1, numPartitions=1)
        coefficients_df = single_row_df.filter(F.lit(self.fit.mae is not None)).select(
            F.explode(coefficient_map).alias("feature", "weight"),
            F.bround(F.lit(self.fit.r2).cast("double"), 4).alias("model_r2"),
            F.bround(F.lit(self.fit.mae).cast("double"), 2).alias("model_mae"),
        )
        ranked_df = coefficients_df.withColumn(
            "coefficient", F.bround("weight", 4)
        ).selectExpr(
            "feature",
            "coefficient",
            "abs(coefficient) AS abs_coef",
            "row_number() OVER (ORDER BY abs(coefficient) DESC, feature) AS coef_rank",
            "if(coefficient >= 0, 'positive', 'negative') AS direction",
            "model_r2",
            "model_mae",
        )
        return ranked_df.orderBy("coef_rank")
