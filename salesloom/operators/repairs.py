"""Repairs for staged facts whose correct values can be inferred from other rows or columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesloom.operators.joins import join_lookup, join_materialised
from salesloom.operators.label_audits import (
    PRODUCT_HIERARCHY,
    TEXT_DIMENSIONS,
    label_counts,
    label_variants,
    misfiled_categories,
)
from salesloom.sources.storage import materialize

# Repair steps in execution order. Each also names the flag column marking the rows it changed.
REPAIR_STEPS = ("relabelled", "recategorised", "filled")

# Maps each imputable amount column to the unit amount column it is derived from.
_UNIT_AMOUNT_COLUMNS = {"cost": "unit_cost", "revenue": "unit_price"}

REPAIRABLE_COLUMNS = (*TEXT_DIMENSIONS, *_UNIT_AMOUNT_COLUMNS)


def repair_facts(facts: DataFrame) -> DataFrame:
    """Repair facts, adding REPAIR_STEPS flags and an `old` struct of original REPAIRABLE_COLUMNS.

    Label variants are normalised to their canonical label. Each sub-category is assigned its most
    frequent category. Missing revenue or cost is imputed as quantity times the unit amount, unless
    it overflows the column type. Rows are never merged or dropped, and the repair is idempotent.
    """
    counts_df = materialize(label_counts(facts).drop("total_revenue"), "label-counts")
    variants_df, variant_dims = _materialise_label_variants(counts_df)
    # Carry original values through the joins as flat columns, so `old` is only built where needed.
    df = facts.withColumns({f"old_{name}": F.col(name) for name in REPAIRABLE_COLUMNS})
    df = _with_canonical_labels(df, variants_df, variant_dims)
    is_relabelled = " OR ".join(
        f"{name} IS DISTINCT FROM old_{name}" for name in TEXT_DIMENSIONS
    )
    df = df.withColumn("relabelled", F.expr(is_relabelled))

    normalised_counts_df = _with_canonical_labels(
        counts_df, variants_df, variant_dims.intersection(PRODUCT_HIERARCHY)
    )
    miscategorised_df = misfiled_categories(normalised_counts_df, counted=True)
    category_lookup_df = miscategorised_df.select(
        "sub_category", "usual_category"
    ).distinct()
    category = F.coalesce("usual_category", "product_category")
    imputed_amounts = {
        name: F.coalesce(
            name,
            (F.col("quantity") * F.col(unit_column)).try_cast(
                facts.schema[name].dataType
            ),
        )
        for name, unit_column in _UNIT_AMOUNT_COLUMNS.items()
    }
    is_filled = " OR ".join(
        f"{name} IS DISTINCT FROM old_{name}" for name in _UNIT_AMOUNT_COLUMNS
    )
    old_values = F.struct(
        *(F.col(f"old_{name}").alias(name) for name in REPAIRABLE_COLUMNS)
    ).alias("old")
    return (
        join_lookup(df, category_lookup_df, ["sub_category"], "left")
        .withColumn("recategorised", ~category.eqNullSafe(F.col("product_category")))
        .withColumns({"product_category": category, **imputed_amounts})
        .select(
            *facts.columns,
            "relabelled",
            "recategorised",
            F.expr(is_filled).alias("filled"),
            old_values,
        )
    )


def _materialise_label_variants(counts_df: DataFrame) -> tuple[DataFrame, set[str]]:
    """Return the materialised label variants and the set of dimensions that contain them."""
    observation = Observation()
    variants_df = label_variants(counts_df, counted=True)
    observed_df = variants_df.observe(
        observation, F.collect_set("dimension").alias("dimensions")
    )
    materialised_df = materialize(observed_df, "label-variants")
    return materialised_df, set(observation.get["dimensions"])


def _with_canonical_labels(
    df: DataFrame, variants_df: DataFrame, dimensions: Iterable[str]
) -> DataFrame:
    for dimension in sorted(dimensions):
        lookup_df = variants_df.filter(F.col("dimension") == dimension)
        df = join_materialised(
            df,
            lookup_df.selectExpr(f"label AS {dimension}", "usual_label"),
            [dimension],
            "left",
        )
        df = df.withColumn(dimension, F.coalesce("usual_label", dimension)).drop(
            "usual_label"
        )
    return df
