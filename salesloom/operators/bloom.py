"""Row predicate backed by Spark's built-in Bloom filter.

The optimiser uses this filter to prune the inputs of inner joins, but PySpark does not expose it,
so its two Catalyst expressions are constructed through the JVM gateway.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.session import with_settings
from salesloom.sources.storage import materialize

# The filter is copied to every task, so cap its size at the cost of more false positives.
MAX_FILTER_BYTES = 16 * 1024 * 1024

# Gives a false positive rate of about 1%.
_BITS_PER_VALUE = 10


def might_contain(build_df: DataFrame, hash_col: Column) -> Column:
    """Return a predicate testing whether a row's 64-bit `hash_col` value may occur in `build_df`.

    False positives are possible, but false negatives are not. The result is deterministic across
    scans and never null.
    """
    spark = build_df.sparkSession
    num_items = max(build_df.count(), 1)
    num_bits = min(num_items * _BITS_PER_VALUE, MAX_FILTER_BYTES * 8)
    conf_overrides = {
        "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(num_items),
        "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(num_bits),
    }
    jvm_sql = spark._jvm.org.apache.spark.sql

    def to_expressions(*columns: Column) -> list:
        return [spark._jsparkSession.expression(column._jc) for column in columns]

    def to_column(expression) -> Column:
        return Column(jvm_sql.classic.ExpressionUtils.column(expression))

    bloom_agg = jvm_sql.catalyst.expressions.aggregate.BloomFilterAggregate(
        *to_expressions(hash_col, F.expr(f"{num_items}L"), F.expr(f"{num_bits}L"))
    ).toAggregateExpression()
    with with_settings(spark, conf_overrides):
        bloom_df = materialize(
            build_df.agg(to_column(bloom_agg).alias("bloom")), "bloom-filter"
        )
    predicate = jvm_sql.catalyst.expressions.BloomFilterMightContain(
        *to_expressions(bloom_df.scalar(), hash_col)
    )
    return F.coalesce(to_column(predicate), F.lit(False))
