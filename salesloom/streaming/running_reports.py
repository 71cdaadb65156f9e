"""Reports maintained as streaming aggregations over incoming facts.

The state store holds one row per report group, so it grows with the date range rather than the
number of facts. Each micro-batch overwrites the whole report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesloom.functions.dates import month_start, utc_date, year_month
from salesloom.functions.sums import totals
from salesloom.operators.cleaning import clean_facts, with_rule_flags
from salesloom.operators.derive import with_derived_columns
from salesloom.operators.exclusions import exclusion_alert, exclusion_rate
from salesloom.operators.reports import margin_pct
from salesloom.session import with_settings
from salesloom.sources.versioned import VersionedTable
from salesloom.streaming.job import StreamingJob

# A streaming query's settings are fixed at startup. With a cluster's thousands of shuffle
# partitions, each would commit a state store in every batch for a report of a few hundred rows.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


class StreamingReport(StreamingJob):
    """Base class for streaming aggregations written to a table with the subclass's `schema`."""

    output_mode = "complete"
    schema: str

    def __init__(self, spark: SparkSession, path: str, allow_list: DataFrame):
        super().__init__(spark, path)
        self.allow_list = allow_list
        self.table = VersionedTable(spark, f"{path}/report", self.schema)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        with with_settings(stream.sparkSession, _STATE_PARTITION_SETTINGS):
            return super().start(stream, interval)

    def commit(self, batch: DataFrame, change: str) -> None:
        # Omit the change ID: overwriting is idempotent, and a replayed batch must be evaluated
        # for its state to be saved.
        self.table.replace(batch)

    def read(self) -> DataFrame:
        """Return the report as of the latest micro-batch."""
        return self.table.read()


class MonthlyRevenue(StreamingReport):
    """Revenue, profit and margin of clean facts by country, category and month."""

    schema = (
        "country string, product_category string, year_month string, row_count bigint, "
        "total_revenue decimal(28,6), total_gross_profit decimal(28,6), "
        "total_quantity decimal(28,6), margin_pct double"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        monthly_df = (
            clean_facts(with_derived_columns(stream), self.allow_list)
            .groupBy("country", "product_category", month_start())
            .agg(
                F.count("*").alias("row_count"),
                *totals("revenue", "gross_profit", "quantity"),
            )
        )
        return monthly_df.select("*", year_month(), margin_pct()).drop("month")


class ExclusionMonitor(StreamingReport):
    """Failed row counts per rule and UTC load date, with a flag for suspicious days."""

    schema = (
        "load_date date, staged_rows bigint, no_state_rows bigint, city_rows bigint, "
        "no_revenue_rows bigint, out_of_scope_rows bigint, excluded_rows bigint, "
        "exclusion_rate_pct double, suspicious boolean"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        daily_df = (
            with_rule_flags(with_derived_columns(stream), self.allow_list)
            .groupBy(utc_date("loaded_at").alias("load_date"))
            .agg(
                F.count("*").alias("staged_rows"),
                F.count_if("no_state").alias("no_state_rows"),
                F.count_if("city_as_state").alias("city_rows"),
                F.count_if("no_revenue").alias("no_revenue_rows"),
                F.count_if("out_of_scope").alias("out_of_scope_rows"),
                F.count_if("excluded").alias("excluded_rows"),
            )
        )
        alerts_df = daily_df.select("*", exclusion_rate(), exclusion_alert())
        return alerts_df.withColumn("suspicious", F.isnotnull("alert")).drop("alert")
