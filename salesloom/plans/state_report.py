"""Update the state report incrementally with each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.dates import year_month
from salesloom.operators.reports import (
    STATE_PRODUCT_KEYS,
    state_metric_columns,
    state_month_sums,
)
from salesloom.sources.storage import materialize
from salesloom.sources.versioned import VersionedTable

_KEYS = (*STATE_PRODUCT_KEYS, "year_month")
_TOTAL_COLUMNS = (
    "total_revenue",
    "total_cost",
    "total_gross_profit",
    "total_quantity",
    "total_unit_price",
    "total_unit_cost",
)
_COUNT_COLUMNS = ("unit_price_rows", "unit_cost_rows")
_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in _KEYS),
        *(f"{total} decimal(28,6)" for total in _TOTAL_COLUMNS),
        *(f"{count} bigint" for count in _COUNT_COLUMNS),
        "last_load int",
    ]
)


class IncrementalStateReport:
    """Stores sums and counts rather than ratios, so loads merge without rereading earlier facts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SCHEMA, partition_by="year_month")

    def apply_load(self, load_no: int, clean_df: DataFrame) -> None:
        """Merge clean facts into the affected month partitions. Idempotent per `load_no`."""
        change_id = f"load-{load_no}"
        if self.table.has_applied(change_id):
            return
        sums = state_month_sums(clean_df).select(
            *STATE_PRODUCT_KEYS, year_month(), *_TOTAL_COLUMNS, *_COUNT_COLUMNS
        )
        increment = materialize(
            sums.withColumn("last_load", F.lit(load_no)), "load-sums"
        )
        affected_months = self.table.partitions_of(increment)
        merged = (
            self.table.read(affected_months)
            .unionByName(increment)
            .groupBy(*_KEYS)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in (*_TOTAL_COLUMNS, *_COUNT_COLUMNS)
                ),
                F.max("last_load").alias("last_load"),
            )
        )
        self.table.replace(
            merged.hint("rebalance", "year_month"), affected_months, change_id
        )

    def read(self) -> DataFrame:
        """Return the same report as a full rebuild, plus the last load that updated each row."""
        return self.table.read().select(*_KEYS, *state_metric_columns(), "last_load")
