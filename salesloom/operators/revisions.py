"""Dealer revisions to previously reported facts.

The latest revision for a business key is the one with the greatest `revised_at`, with ties broken
by `revision_id`. It replaces all rows for that key, or deletes them if it is a withdrawal. Key
comparison is null-safe.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import month_start, year_month
from salesloom.functions.sums import exact_sum
from salesloom.operators.cleaning import clean_facts, with_rule_flags
from salesloom.operators.derive import with_derived_columns
from salesloom.operators.joins import join_lookup, split_unmatched
from salesloom.schema import BUSINESS_KEY, MEASURES

REVISION_COLUMNS = (*BUSINESS_KEY, *MEASURES, "revision_id", "revised_at", "withdrawn")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each business key.

    Spark keeps only the top row per key in each task before shuffling, so even a heavily revised
    key shuffles at most one row per task.
    """
    recency_window = Window.partitionBy(*BUSINESS_KEY).orderBy(
        F.desc("revised_at"), F.desc("revision_id")
    )
    ranked_df = revisions.withColumn("place", F.row_number().over(recency_window))
    return ranked_df.filter("place = 1").drop("place")


def filter_unrevised_facts(facts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the facts whose business key has no revision."""
    unmatched_df, candidates_df = split_unmatched(facts, revisions, BUSINESS_KEY)
    revised_keys_df = revisions.select(*BUSINESS_KEY).distinct()
    return unmatched_df.unionByName(
        join_lookup(candidates_df, revised_keys_df, BUSINESS_KEY, "left_anti")
    )


def clean_contributions(revisions: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Return each revision's clean-table contribution: `row_count` (0 or 1) and `revenue`."""
    return with_rule_flags(with_derived_columns(revisions), allow_list).selectExpr(
        *BUSINESS_KEY,
        "revision_id",
        "revised_at",
        "if(withdrawn OR excluded, 0L, 1L) AS row_count",
        "if(withdrawn OR excluded, 0, revenue) AS revenue",
    )


def restatement_impact(
    staged_df: DataFrame, revisions: DataFrame, allow_list: DataFrame
) -> DataFrame:
    """Compare clean row counts and revenue by country and month, before and after revisions.

    Facts and latest revisions are unioned and aggregated rather than joined, so hot keys are
    combined map-side.
    """
    reported_df = clean_facts(staged_df, allow_list).selectExpr(
        *BUSINESS_KEY, "revenue AS old_revenue"
    )
    restated_df = clean_contributions(get_latest_revisions(revisions), allow_list)
    key_totals_df = (
        reported_df.unionByName(restated_df, allowMissingColumns=True)
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.count("old_revenue").alias("old_rows"),
            F.zeroifnull(exact_sum("old_revenue")).alias("old_revenue"),
            F.max("row_count").alias("new_rows"),
            F.max("revenue").alias("new_revenue"),
        )
    )
    monthly_df = key_totals_df.groupBy("country", month_start()).agg(
        F.sum("old_rows").alias("rows_before"),
        F.sum(F.coalesce("new_rows", "old_rows")).alias("rows_after"),
        F.sum("old_revenue").alias("revenue_before"),
        F.sum(F.coalesce("new_revenue", "old_revenue")).alias("revenue_after"),
    )
    return monthly_df.filter("rows_before > 0 OR rows_after > 0").select(
        "country",
        year_month(),
        "rows_before",
        "rows_after",
        "revenue_before",
        "revenue_after",
        F.expr("revenue_after - revenue_before AS revenue_change"),
    )
