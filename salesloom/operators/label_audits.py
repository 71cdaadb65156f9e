"""Audits for inconsistent labels, which split totals because reports group by exact text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.sums import sums, totals

TEXT_DIMENSIONS = (
    "country",
    "state",
    "product_category",
    "sub_category",
    "customer_gender",
)
PRODUCT_HIERARCHY = ("sub_category", "product_category")


def label_counts(
    facts: DataFrame, dimensions: Sequence[str] = TEXT_DIMENSIONS
) -> DataFrame:
    """Return `row_count` and `total_revenue` for each combination of labels.

    Both audits accept this output, with or without revenue, when `counted=True`, which lets them
    share a single scan.
    """
    return facts.groupBy(*dimensions).agg(
        F.count("*").alias("row_count"), *totals("revenue")
    )


def label_variants(
    facts: DataFrame,
    dimensions: Sequence[str] = TEXT_DIMENSIONS,
    *,
    counted: bool = False
) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, padding or Unicode form."""
    counts_df = facts if counted else label_counts(facts, dimensions)
    metric_columns = counts_df.drop(*dimensions).columns
    unpivoted_df = counts_df.unpivot(
        metric_columns, list(dimensions), "dimension", "label"
    )
    labels_df = _roll_up_counts(unpivoted_df, ("dimension", "label"))
    variant_window = Window.partitionBy(
        "dimension", F.collate(F.trim("label"), "UNICODE_CI")
    )
    canonical_label = F.first("label").over(
        variant_window.orderBy(F.desc("row_count"), "label")
    )
    return labels_df.withColumn("usual_label", canonical_label).filter(
        "label != usual_label"
    )


def misfiled_categories(facts: DataFrame, *, counted: bool = False) -> DataFrame:
    """Count facts whose category, even if null, differs from their sub-category's most frequent."""
    non_null_df = facts.filter("sub_category IS NOT NULL")
    counts_df = (
        _roll_up_counts(non_null_df, PRODUCT_HIERARCHY)
        if counted
        else label_counts(non_null_df, PRODUCT_HIERARCHY)
    )
    frequency_window = Window.partitionBy("sub_category").orderBy(
        F.isnull("product_category"), F.desc("row_count"), "product_category"
    )
    mapped_df = counts_df.withColumn(
        "usual_category", F.first("product_category").over(frequency_window)
    )
    return mapped_df.filter("product_category IS DISTINCT FROM usual_category")


def _roll_up_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    revenue_aggs = sums("total_revenue") if "total_revenue" in counts_df.columns else []
    return counts_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *revenue_aggs
    )
