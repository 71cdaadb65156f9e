"""Tests that every query handles empty input tables."""

import pytest

from salesloom.queries.catalog import discover_queries
from salesloom.queries.definitions import list_sql_queries, load_sql_definition
from salesloom.schema import MEASURES
from tests.support.compare import assert_same_rows, connect

# Skip the step-by-step queries, which run the same code as the end-to-end ones.
QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if not query.__module__.endswith("_steps")
}
EMPTY_HEALTH = {
    "columns": 23.0,
    **dict.fromkeys(["first_week", "last_week", "min_age", "max_age"]),
    **dict.fromkeys(
        ["total_rows", "duplicate_rows", "null_states", "city_states"], 0.0
    ),
    **dict.fromkeys(["zero_revenue_rows", "null_margin_rows", "sub_categories"], 0.0),
    **dict.fromkeys(["total_revenue", "total_gross_profit", "overall_margin_pct"], 0.0),
}
EXPECTED_ROWS_WITHOUT_SQL = {
    "analysis_run": [(0, 0, None, None, 0, 0, 0, 0, None, None, None)],
    "audited_folder_etl": [
        *(
            ("health", metric, value, None, False)
            for metric, value in EMPTY_HEALTH.items()
        ),
        *(("null_pct", measure, None, None, False) for measure in MEASURES),
    ],
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    if name in list_sql_queries():
        expected = connect(empty_dir).sql(load_sql_definition(name)).to_arrow_table()
    else:
        expected = EXPECTED_ROWS_WITHOUT_SQL.get(name, [])
    assert_same_rows(QUERIES[name](spark, empty_dir).toArrow(), expected)
