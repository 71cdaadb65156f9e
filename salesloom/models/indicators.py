"""Regression of fact-level revenue on one-hot encoded age band, gender and category, plus quantity.

Feature vectors are never built. Fact rows with the same labels form one weighted row of the design
matrix, so a single aggregation is enough. An effect is estimated for every label, which keeps the
equations well conditioned even if a baseline label is rare. Each coefficient is a label's effect
minus its baseline's effect.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from salesloom.functions.sums import sums
from salesloom.models.demographic import label_sql
from salesloom.models.sparse_equations import SparseNormalEquations
from salesloom.sources.storage import materialize

FACTORS = ("age_band", "customer_gender", "product_category")

_DESIGN_ROW_TYPE = """struct<names: array<struct<feature: string, label: string>>, values: array<double>,
    weight: double, pull: double, squares: double>"""
_REPORT_SCHEMA = (
    "feature string, label string, coefficient double, n_rows bigint, model_r2 double"
)


def one_hot_revenue_regression(clean_df: DataFrame) -> DataFrame:
    """Fit the regression and return one row per term.

    Each factor's baseline is its first label in code point order. Any number of labels is
    supported. Collinear terms get the minimum-norm coefficients.
    """
    cells = materialize(_aggregate_by_factors(clean_df), "label-cells")
    global_stats = cells.selectExpr(
        "sum(n) AS n",
        "double(sum(quantity)) / sum(n) AS quantity",
        "double(sum(revenue)) / sum(n) AS revenue",
        "min(least_quantity) < max(most_quantity) AS quantity_varies",
        "min(least_revenue) < max(most_revenue) AS revenue_varies",
    ).first()
    if not global_stats.n:
        return clean_df.sparkSession.createDataFrame([], _REPORT_SCHEMA)
    design_df = _build_design_rows(cells, global_stats)
    terms_pdf = _collect_term_sums(design_df)
    total_sum_squares = terms_pdf.squares[terms_pdf.feature == "quantity"].item()
    equations = SparseNormalEquations(
        design_df, terms_pdf.id.to_numpy(), terms_pdf.diagonal.to_numpy()
    )
    effects = equations.solve(terms_pdf.moment.to_numpy(), total_sum_squares)
    r2 = (
        min(effects @ terms_pdf.moment / total_sum_squares, 1.0)
        if global_stats.revenue_varies
        else 1.0
    )
    report_pdf = _effects_to_coefficients(
        terms_pdf, equations, effects, global_stats
    ).assign(n_rows=global_stats.n, model_r2=r2)
    return clean_df.sparkSession.createDataFrame(report_pdf, _REPORT_SCHEMA)


def _aggregate_by_factors(clean_df: DataFrame) -> DataFrame:
    """Compute the count, sums, ranges and sums of squares for each label combination (cell)."""
    return (
        clean_df.where("quantity IS NOT NULL")
        .groupBy(*(F.expr(f"{label_sql(factor)} AS {factor}") for factor in FACTORS))
        .agg(
            F.count("*").alias("n"),
            *sums("quantity", "revenue"),
            *(F.min(name).alias(f"least_{name}") for name in ("quantity", "revenue")),
            *(F.max(name).alias(f"most_{name}") for name in ("quantity", "revenue")),
            F.regr_sxx("revenue", "quantity").alias("qq"),
            F.regr_sxy("revenue", "quantity").alias("qy"),
            F.regr_syy("revenue", "quantity").alias("yy"),
        )
    )


def _build_design_rows(cells: DataFrame, global_stats: Row) -> DataFrame:
    """Build two centred design rows per cell: one for its means, one for within-cell variation.

    `pull` is the row's weighted revenue; `squares` is its contribution to the total sum of squares.
    """

    def centred_mean_sql(name: str) -> str:
        return (
            f"(double({name}) / n - {global_stats[name]!r}D)"
            if global_stats[f"{name}_varies"]
            else "0D"
        )

    quantity_term = "named_struct('feature', 'quantity', 'label', string(NULL))"
    label_terms = ", ".join(
        f"named_struct('feature', '{name}', 'label', {name})" for name in FACTORS
    )
    q = centred_mean_sql("quantity")
    y = centred_mean_sql("revenue")
    cell_means_sql = f"array({label_terms}, {quantity_term}), array(1D, 1D, 1D, {q}), n * 1D, n * {y}, n * {y} * {y}"
    within_cell_sql = f"array({quantity_term}), array(1D), qq, qy, yy"
    design_df = cells.selectExpr(
        f"inline(array(CAST(({cell_means_sql}) AS {_DESIGN_ROW_TYPE}), CAST(({within_cell_sql}) AS {_DESIGN_ROW_TYPE})))"
    )
    return design_df.withColumn(
        "terms", F.expr("transform(names, name -> xxhash64(name))")
    )


def _collect_term_sums(design_df: DataFrame) -> pd.DataFrame:
    """Collect each term's X'WX `diagonal` and X'Wy `moment` to the driver, sorted by `id`."""
    return (
        design_df.selectExpr(
            "weight", "pull", "squares", "inline(arrays_zip(terms, names, values))"
        )
        .groupBy(F.col("terms").alias("id"), "names.feature", "names.label")
        .agg(
            F.expr("sum(weight * values * values) AS diagonal"),
            F.expr("sum(pull * values) AS moment"),
            F.sum("squares").alias("squares"),
        )
        .toArrow()
        .sort_by("id")
        .to_pandas()
    )


def _effects_to_coefficients(
    terms_pdf: pd.DataFrame,
    equations: SparseNormalEquations,
    effects: np.ndarray,
    global_stats: Row,
) -> pd.DataFrame:
    """Convert the effects to minimum-norm contrasts against the baselines, plus an intercept."""
    labels_pdf = terms_pdf[terms_pdf.feature != "quantity"].sort_values(
        ["feature", "label"]
    )
    label_indices = labels_pdf.index.to_numpy()
    baseline_indices = (
        labels_pdf.index.to_series()
        .groupby(labels_pdf.feature)
        .transform("first")
        .to_numpy()
    )

    def to_contrasts(vector: np.ndarray) -> np.ndarray:
        return vector - np.bincount(
            label_indices, vector[baseline_indices], len(vector)
        )

    def apply_metric(vector: np.ndarray) -> np.ndarray:
        contrasts = to_contrasts(vector)
        return contrasts - np.bincount(
            baseline_indices, contrasts[label_indices], len(vector)
        )

    effects = equations.shortest(effects, apply_metric)
    slope = effects[terms_pdf.feature == "quantity"].item()
    intercept = (
        global_stats.revenue
        + effects[np.unique(baseline_indices)].sum()
        - slope * global_stats.quantity
    )
    report_pdf = terms_pdf[["feature", "label"]].assign(
        coefficient=to_contrasts(effects)
    )
    report_pdf.loc[len(report_pdf)] = ["intercept", None, intercept]
    return report_pdf.drop(np.unique(baseline_indices)).sort_values(
        ["feature", "label"]
    )
