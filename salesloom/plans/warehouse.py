"""The warehouse: the staging, allow-list and clean tables, and six named views over them."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesloom.errors import SalesloomError
from salesloom.operators import exclusions, reports
from salesloom.operators.cleaning import clean_facts, with_rule_flags
from salesloom.operators.derive import with_derived_columns
from salesloom.session import run_concurrently
from salesloom.sources import storage
from salesloom.sources.fact_lines import validate_fact_lines, split_valid_and_rejected

STAGING_TABLE = "stg_sales_raw"
ALLOW_LIST_TABLE = "allowed_sub_categories"
CLEAN_TABLE = "sales_clean"
EXCLUDED_ROWS_TABLE = "excluded_rows"
REJECTED_LINES_TABLE = "rejected_lines"

_REPORT_BUILDERS = {
    "state_financials": reports.state_financials,
    "subcategory_scoreboard": reports.subcategory_scoreboard,
    "monthly_trend": reports.monthly_trend,
    "demographic_summary": reports.demographic_summary,
    "country_summary": reports.country_summary,
}

# Sort order for each view; a "-" prefix means descending. The view's remaining keys break ties.
_PRODUCT_KEYS = ("sub_category", "product_category")
VIEW_SORT_KEYS = {
    "dq_audit": ("-row_count", "country", "state", "sub_category", "exclusion_reason"),
    "state_financials": ("country", "state", "year_month", *_PRODUCT_KEYS),
    "subcategory_scoreboard": ("revenue_rank_overall", *_PRODUCT_KEYS),
    "monthly_trend": ("year_month",),
    "demographic_summary": (
        "age_band",
        "customer_gender",
        "-total_revenue",
        *_PRODUCT_KEYS,
    ),
    "country_summary": ("country", "-total_revenue", *_PRODUCT_KEYS),
}


def sort_for_view(df: DataFrame, name: str) -> DataFrame:
    """Sort a report by its view's sort keys, with nulls last."""

    def sort_key(column: str) -> Column:
        descending = column.startswith("-")
        return F.desc_nulls_last(column[1:]) if descending else F.asc_nulls_last(column)

    return df.orderBy(*map(sort_key, VIEW_SORT_KEYS[name]))


def build_sorted_report(clean_df: DataFrame, name: str) -> DataFrame:
    """Build the named report from clean facts, sorted by its view's sort keys."""
    return sort_for_view(_REPORT_BUILDERS[name](clean_df), name)


class Warehouse:
    """Parquet tables under one location, queryable by name from SQL in this session.

    Views are named `vw_<report>`. If `database` is set, the tables and materialized copies of the
    views are also registered in the catalog, for dashboards that connect through other sessions.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location
        self.database = database

    def set_up(self, facts: DataFrame, allow_list: DataFrame) -> None:
        """Stage facts with their derived columns, and rebuild the other tables and the views."""
        self.replace_table(STAGING_TABLE, with_derived_columns(facts))
        self.rebuild_from_staging(allow_list)

    def stage_lines(self, lines: DataFrame) -> DataFrame:
        """Validate fact CSV lines and overwrite the staging and rejected-lines tables."""
        return self.stage_judged(validate_fact_lines(lines))

    def stage_judged(self, validated_lines: DataFrame) -> DataFrame:
        """Overwrite the staging and rejected-lines tables from already validated lines.

        The lines are materialized first so that each is parsed only once.
        """
        facts, rejected = split_valid_and_rejected(
            storage.materialize(validated_lines.drop("outcomes"), "judged-lines")
        )
        staged, _ = run_concurrently(
            self.spark,
            lambda: self.replace_table(STAGING_TABLE, with_derived_columns(facts)),
            lambda: self.replace_table(
                REJECTED_LINES_TABLE, rejected.hint("rebalance")
            ),
        )
        return staged

    def rebuild_from_staging(self, allow_list: DataFrame) -> None:
        """Rebuild the allow-list, clean table and views. A scope change needs no restaging."""
        self.publish_clean(
            self.table(STAGING_TABLE), self.publish_allow_list(allow_list)
        )
        self.publish_views()
        if self.database:
            for name in VIEW_SORT_KEYS:
                self.replace_table(f"vw_{name}", self.view(name))

    def publish_allow_list(self, allow_list: DataFrame) -> DataFrame:
        """Overwrite the allow-list table, deduplicating by sub-category.

        The new list often derives from the stored one, so it is materialized before the overwrite.
        """
        sub_categories = allow_list.select("sub_category").dropna().distinct()
        return self.replace_table(
            ALLOW_LIST_TABLE, storage.materialize(sub_categories, "allow-list")
        )

    def publish_clean(self, staged: DataFrame, allow_list: DataFrame) -> DataFrame:
        """Overwrite the clean table, which is partitioned by year."""
        return self.replace_table(
            CLEAN_TABLE, clean_facts(staged, allow_list), "sale_year"
        )

    def publish_excluded(
        self, staged: DataFrame, allow_list: DataFrame, source: str = "sheet_id"
    ) -> DataFrame:
        """Overwrite the table of all rows excluded from the clean table."""
        excluded = exclusions.excluded_rows(with_rule_flags(staged, allow_list), source)
        return self.replace_table(EXCLUDED_ROWS_TABLE, excluded)

    def publish_views(self) -> None:
        """Register the tables and six reports as temp views. Also used to reopen a warehouse."""
        tables = {
            name: self.table(name)
            for name in (STAGING_TABLE, ALLOW_LIST_TABLE, CLEAN_TABLE)
        }
        views = {
            f"vw_{name}": build_sorted_report(tables[CLEAN_TABLE], name)
            for name in _REPORT_BUILDERS
        }
        for name, df in {
            **tables,
            **views,
            "vw_dq_audit": self.view("dq_audit"),
        }.items():
            df.createOrReplaceTempView(name)

    def view(self, name: str) -> DataFrame:
        """Return a view by its report name, without the `vw_` prefix."""
        if name not in VIEW_SORT_KEYS:
            raise SalesloomError(
                f"No view {name!r}. The views are: {', '.join(VIEW_SORT_KEYS)}"
            )
        if name in _REPORT_BUILDERS:
            return build_sorted_report(self.table(CLEAN_TABLE), name)
        flagged = with_rule_flags(
            self.table(STAGING_TABLE), self.table(ALLOW_LIST_TABLE)
        )
        return sort_for_view(exclusions.dq_audit(flagged), name)

    def row_counts(self) -> DataFrame:
        """Return staged, clean and excluded counts and the exclusion rate from stored tables."""
        return exclusions.row_counts(self.table(STAGING_TABLE), self.table(CLEAN_TABLE))

    def table(self, name: str) -> DataFrame:
        """Read a stored table, preserving its original column order."""
        schema_path = self._schema_path(name)
        storage.require_input(self.spark, schema_path)
        schema = StructType.fromJson(
            json.loads(storage.read_text(self.spark, schema_path))
        )
        df = self.spark.read.schema(schema).parquet(f"{self.location}/{name}")
        return df.selectExpr(*schema.names)

    def replace_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back.

        The schema file is written last. It records the column order and acts as a commit marker,
        so a partially written table cannot be read by mistake.
        """
        path = f"{self.location}/{name}"
        storage.claim_output(self.spark, path)
        options = {
            "format": "parquet",
            "mode": "overwrite",
            "partitionBy": partition_by,
        }
        with storage.without_sorting(df.sparkSession, partition_by):
            if self.database:
                self.spark.sql(
                    "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self.database]
                )
                df.write.saveAsTable(f"{self.database}.{name}", path=path, **options)
            else:
                df.write.save(path, **options)
        storage.publish_text(self.spark, self._schema_path(name), df.schema.json())
        return self.table(name)

    def _schema_path(self, name: str) -> str:
        return f"{self.location}/{name}/_schema.json"
