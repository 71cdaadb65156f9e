"""Helpers for injecting job failures and inspecting Spark query plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from salesloom.sources import storage


@contextmanager
def stopping_at(path_fragment: str) -> Iterator[None]:
    """Fail just before a marker is published to a matching path, and assert the block raises."""
    original_publish = storage.publish_text

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if path_fragment in path:
            raise OSError("stopped by the test")
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def planned(rows: DataFrame) -> str:
    """Return the physical plan without running the query."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return planned(rows)


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of each query and write in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    plans = []
    listener_bus.waitUntilEmpty()
    last_execution = status_store.executionsList().lastOption()
    last_id = last_execution.get().executionId() if last_execution.isDefined() else -1
    yield plans
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > last_id
    ):
        plans.append(execution.physicalPlanDescription())


def filter_write_plans(plans: list[str], path_fragment: str) -> list[str]:
    """Return the plans that write to a path matching `path_fragment`."""
    return [
        plan
        for plan in plans
        if re.search(rf"Arguments: file:\S*/{path_fragment}\b", plan)
    ]


@contextmanager
def scans_of(spark: SparkSession, name: str) -> Iterator[list[str]]:
    """Yield a list populated on exit with one entry per scan of the named file or directory."""
    scans = []
    with plans_run(spark) as plans:
        yield scans
    for plan in plans:
        scans += re.findall(rf"Location: .*/{re.escape(name)}]", plan)


def count_scanned_rows(rows: DataFrame) -> int:
    """Run the query and count the rows output by its Parquet scans. AQE must be disabled."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if "parquet" in node.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def max_shuffle_rows(rows: DataFrame) -> int:
    """Run the query and return the row count of its largest shuffle. AQE must be disabled."""
    rows.collect()
    max_rows = 0
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
    return max_rows
