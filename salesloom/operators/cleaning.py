"""The four data quality rules applied to staged facts (facts with their derived columns).

A fact is clean if it has a state, that state is not a city, its revenue is positive and its
sub-category is on the allow-list. Strings are matched exactly and rows are not deduplicated.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.labels import CITY_AS_STATE, GEO_CLEAN, HAS_STATE, NO_STATE
from salesloom.operators.joins import join_lookup

# The default allow-list, covering a bicycle retailer's product range.
DEFAULT_SUB_CATEGORIES = (
    "Bike Racks",
    "Bottles and Cages",
    "Caps",
    "Cleaners",
    "Fenders",
    "Gloves",
    "Helmets",
    "Hydration Packs",
    "Jerseys",
    "Mountain Bikes",
    "Road Bikes",
    "Shorts",
    "Socks",
    "Tires and Tubes",
    "Vests",
)

# Maximum allow-list size to inline in the query plan as an IN predicate instead of joining.
MAX_INLINE_ALLOW_LIST = 1000


def build_allow_list(
    spark: SparkSession, sub_categories: Iterable[str] = DEFAULT_SUB_CATEGORIES
) -> DataFrame:
    """Build an allow-list DataFrame from sub-category names."""
    names = F.lit(sorted(set(sub_categories))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(names).alias("sub_category")
    )


def with_scope_flag(
    facts_df: DataFrame,
    allow_list_df: DataFrame,
    max_inline: int = MAX_INLINE_ALLOW_LIST,
) -> DataFrame:
    """Add `in_scope`: whether `sub_category` is on the allow-list (null for a null sub-category).

    A short list becomes an IN predicate, which Spark pushes down to the scan. A long one is joined.
    """
    names_df = allow_list_df.select("sub_category").dropna()
    head_rows = names_df.take(max_inline + 1)
    sub_category = F.col("sub_category")
    if 0 < len(head_rows) <= max_inline:
        return facts_df.withColumn(
            "in_scope", sub_category.isin([row[0] for row in head_rows])
        )
    lookup_df = names_df.distinct().withColumn("in_scope", F.lit(True))
    joined_df = join_lookup(facts_df, lookup_df, ["sub_category"], "left")
    return joined_df.withColumn(
        "in_scope", F.when(sub_category.isNotNull(), F.isnotnull("in_scope"))
    )


def is_eligible() -> Column:
    """Return a predicate for the three rules that do not depend on the allow-list."""
    return F.expr(
        f"state_flag = '{HAS_STATE}' AND geo_flag = '{GEO_CLEAN}' AND revenue > 0"
    )


def filter_in_scope(facts_df: DataFrame, allow_list_df: DataFrame) -> DataFrame:
    """Return the facts whose sub-category is on the allow-list."""
    return with_scope_flag(facts_df, allow_list_df).filter("in_scope").drop("in_scope")


def filter_out_of_scope(facts_df: DataFrame, allow_list_df: DataFrame) -> DataFrame:
    """Return the facts with a non-null sub-category that is not on the allow-list."""
    return (
        with_scope_flag(facts_df, allow_list_df).filter("NOT in_scope").drop("in_scope")
    )


def clean_facts(staged_df: DataFrame, allow_list_df: DataFrame) -> DataFrame:
    """Return the staged facts that pass all four data quality rules."""
    return filter_in_scope(staged_df.filter(is_eligible()), allow_list_df)


def with_rule_flags(staged_df: DataFrame, allow_list_df: DataFrame) -> DataFrame:
    """Flag each staged fact with the data quality rules it fails.

    `no_state`, `city_as_state`, `no_revenue`, `out_of_scope` and `excluded` are never null.
    `exclusion_reason` is the first matching reason reported by the audit view. These reasons are
    narrower than the rules: returns, null revenue and null sub-categories are excluded without a
    reason, and `audited` is false for them.
    """
    flagged_df = with_scope_flag(staged_df, allow_list_df).selectExpr(
        "*",
        f"state_flag = '{NO_STATE}' AS no_state",
        f"geo_flag = '{CITY_AS_STATE}' AS city_as_state",
        "(revenue > 0) IS NOT TRUE AS no_revenue",
        "in_scope IS NOT TRUE AS out_of_scope",
    )
    with_reason_df = flagged_df.selectExpr(
        "*",
        "no_state OR city_as_state OR no_revenue OR out_of_scope AS excluded",
        """CASE WHEN no_state THEN 'Excluded: no state'
                WHEN city_as_state THEN 'Excluded: city as state'
                WHEN revenue = 0 THEN 'Flagged: zero revenue'
                WHEN NOT in_scope THEN 'Excluded: sub-category not in scope'
           END AS exclusion_reason""",
    )
    return with_reason_df.withColumn("audited", F.isnotnull("exclusion_reason")).drop(
        "in_scope"
    )
