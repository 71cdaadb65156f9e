"""Repair the staged facts, log every change, and republish the clean table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from salesloom.functions.sums import exact_sum
from salesloom.operators.cleaning import is_eligible, with_scope_flag
from salesloom.operators.derive import with_derived_columns
from salesloom.operators.repairs import REPAIRABLE_COLUMNS, REPAIR_STEPS, repair_facts
from salesloom.plans.handover import format_metrics
from salesloom.plans.warehouse import Warehouse
from salesloom.session import run_concurrently
from salesloom.sources.storage import list_matching_names, materialize

log = logging.getLogger(__name__)

REPAIRED_TABLE = "sales_repaired"
REPAIR_LOG_TABLE = "repair_log"


class RepairResult(NamedTuple):
    """The stored change log, and the clean row count and revenue before and after the repair."""

    changes: DataFrame
    effect: Row


def run_fact_repair(
    warehouse: Warehouse, facts: DataFrame, allow_list: DataFrame
) -> RepairResult:
    """Overwrite the repaired facts, repair log and clean table, leaving staged facts unchanged.

    The log contains each changed row as returned by `repair_facts`, plus the `was_clean` and
    `is_clean` flags.
    """
    flagged = _with_clean_flags(
        repair_facts(_snapshot_if_needed(facts, warehouse)), allow_list
    )

    def republish() -> Row:
        repaired, observed_metrics = _store_repaired(warehouse, flagged, facts.columns)
        warehouse.publish_clean(with_derived_columns(repaired), allow_list)
        return observed_metrics

    # Reapplying the stored lookups for both writes is cheaper than materializing all rows.
    changes, metrics = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_table(
            REPAIR_LOG_TABLE, flagged.filter(" OR ".join(REPAIR_STEPS))
        ),
        republish,
    )
    log.info("Repair: %s", format_metrics(metrics))
    return RepairResult(changes, metrics)


def _snapshot_if_needed(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the facts, materialized first if they may read from a table this job overwrites.

    Part files are compared by name, which is unique regardless of the path used to reach them.
    Cached DataFrames report no input files, so they are assumed to overlap.
    """
    pattern = f"{warehouse.location}/{{{REPAIRED_TABLE},{REPAIR_LOG_TABLE}}}/part-*"
    target_files = set(list_matching_names(warehouse.spark, pattern))
    input_files = {path.rpartition("/")[2] for path in facts.inputFiles()}
    conflicting_files = target_files & input_files if input_files else target_files
    return materialize(facts, "facts-to-repair") if conflicting_files else facts


def _store_repaired(
    warehouse: Warehouse, flagged: DataFrame, columns: list[str]
) -> tuple[DataFrame, Row]:
    """Overwrite the repaired facts, collecting clean row counts and revenue during the write."""
    observation = Observation()
    rows = flagged.selectExpr(
        *columns, "was_clean", "is_clean", "old.revenue AS old_revenue"
    )
    observed = rows.observe(
        observation,
        F.count_if("was_clean").alias("clean_rows_before"),
        F.count_if("is_clean").alias("clean_rows_after"),
        F.zeroifnull(exact_sum("if(was_clean, old_revenue, NULL)")).alias(
            "clean_revenue_before"
        ),
        F.zeroifnull(exact_sum("if(is_clean, revenue, NULL)")).alias(
            "clean_revenue_after"
        ),
    )
    repaired = warehouse.replace_table(REPAIRED_TABLE, observed.select(columns))
    return repaired, Row(**observation.get)


def _with_clean_flags(repaired: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Add `was_clean` and `is_clean` by applying the clean table's rules to old and new values."""
    rows = repaired.withColumn("new", F.struct(*REPAIRABLE_COLUMNS))
    for flag_column, struct_column in (("was_clean", "old"), ("is_clean", "new")):
        unpacked = rows.withColumns(
            {name: F.col(struct_column)[name] for name in REPAIRABLE_COLUMNS}
        )
        is_clean = F.coalesce(is_eligible() & F.col("in_scope"), F.lit(False)).alias(
            flag_column
        )
        rows = with_scope_flag(with_derived_columns(unpacked), allow_list).select(
            *rows.columns, is_clean
        )
    return rows.drop("new")
