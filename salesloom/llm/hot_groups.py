"""Joins, running totals and quantiles for skewed groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.operators.joins import join_null_safe
from salesloom.sources.storage import materialize

# Maximum number of tasks that the rows of a single key are distributed across.
NUM_SALTS = 1024


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with unique keys, salting the join with a hash of `salt_columns`.

    Lookup rows are replicated only for salts that occur with their key, so a rare key needs one
    copy. The join is null-safe, nothing is broadcast, and `rows` is read twice.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_columns), F.lit(NUM_SALTS))
    )
    salted_lookup = join_null_safe(
        salted.select(*keys, "salt").distinct(), lookup, keys
    )
    return join_null_safe(salted, salted_lookup, [*keys, "salt"], how).drop("salt")


class SortedGroups:
    """Rows with a `weight` column, ordered within each group.

    Range partitioning splits each group into task-sized partitions, and the rows are materialized
    with their partition ID as `band`. One window then runs over the partition totals, and a second
    within each partition.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        partitioned = rows.repartitionByRange(*keys, *order)
        self._banded = materialize(
            partitioned.withColumn("band", F.spark_partition_id()), "bands"
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows, read from the materialized copy."""
        return self._banded.drop("band")

    def with_running_weight(self) -> DataFrame:
        """Add `weight_before`, the cumulative weight of the preceding rows in the group."""
        return self._running(self._bands().drop("band_weight", "group_weight"))

    def quantile_rows(self, quantile: Column) -> DataFrame:
        """Return the row of each group where the cumulative weight reaches `goal`.

        `goal` is `quantile` times the group's total weight, and `quantile` may depend on the keys.
        Only the partition that contains the quantile is sorted.
        """
        band_stats = self._bands().withColumn("goal", quantile * F.col("group_weight"))
        target_bands = band_stats.filter(
            "band_start < goal AND goal <= band_start + band_weight"
        )
        rows = self._running(target_bands.drop("band_weight", "group_weight"))
        return rows.filter("weight_before < goal AND goal <= weight_before + weight")

    def _bands(self) -> DataFrame:
        group_window = Window.partitionBy(*self.keys)
        weight_sum = F.sum("band_weight")
        band_stats = self._banded.groupBy(*self.keys, "band").agg(
            F.sum("weight").alias("band_weight")
        )
        band_start = weight_sum.over(group_window.orderBy("band")) - F.col(
            "band_weight"
        )
        return band_stats.withColumns(
            {"group_weight": weight_sum.over(group_window), "band_start": band_start}
        )

    def _running(self, band_stats: DataFrame) -> DataFrame:
        band_window = Window.partitionBy(*self.keys, "band").orderBy(*self.order)
        running_weight = F.sum("weight").over(
            band_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = self._banded.join(band_stats, [*self.keys, "band"])
        weight_before = F.col("band_start") + running_weight - F.col("weight")
        return rows.withColumn("weight_before", weight_before).drop(
            "band", "band_start"
        )
