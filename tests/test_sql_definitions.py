"""Check queries against their SQL definitions with nulls, duplicates, dirty text and a hot key."""

import pytest

from salesloom.queries.catalog import discover_queries
from salesloom.queries.definitions import list_sql_queries, load_sql_definition
from tests.support.compare import assert_same_rows

QUERIES = discover_queries()

# Maps each query to the queries that return a subset of the columns in its SQL definition.
COMPONENT_QUERIES = {
    "sheet_to_facts_etl": ["pivot_measures", "fact_csv_sink"],
    "fact_csv_export": ["gross_profit", "row_margin"],
    "clean_table_publish": ["sales_clean"],
    "health_audit": ["health_totals", "health_flag_counts", "value_ranges"],
    "row_count_validation": ["scalar_count_join"],
    "warehouse_setup": ["row_count_union"],
    "subcategory_scoreboard": ["rank_overall", "rank_in_category"],
    "monthly_trend": ["mom_growth", "yoy_growth", "rolling_3mo_avg"],
    "country_summary": ["country_revenue_share", "view_publish_scan"],
    "state_financials": ["report_ordering", "report_csv_export"],
    "trend_residuals": ["month_index"],
}


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(spark, odd_dir, odd_db, name):
    expected = odd_db.sql(load_sql_definition(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_dir).toArrow(), expected)


def test_complete_segments_excludes_null_quantities(spark, odd_dir, odd_db):
    expected = odd_db.sql(
        load_sql_definition("demographic_summary") + " WHERE total_quantity NOT NULL"
    )
    actual = QUERIES["complete_segments"](spark, odd_dir)
    assert_same_rows(actual.toArrow(), expected.to_arrow_table())


def test_health_totals_reports_fact_column_count(spark, odd_dir):
    assert QUERIES["health_totals"](spark, odd_dir).first().total_columns == 23
