"""Builders for edge-case and empty data folders derived from the smallest test dataset."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from salesloom.schema import DIMENSIONS, MEASURES
from salesloom.sources.tables import SCHEMAS
from tests.support.rows import fact, make_revision

TABLES = (*SCHEMAS, "sheet_rows")

# Synthetic edge cases: unusual strings, boundary values, rounding ties and a heavily duplicated key.
EDGE_CASE_FACTS = [
    *(
        fact(state=state)
        for state in ("", " ", "NA", "chicago", "Miami ", 'a,"b"\r\nc\\', "#1")
    ),
    *(fact(country=country) for country in ("Ａ", "\U0001d400", "é", "é")),
    *(fact(customer_age=age) for age in (-1, 0, 1, 24, 25, 64, 65, 120, 121)),
    fact(**dict.fromkeys([*DIMENSIONS, *MEASURES])),
    fact(customer_gender="None"),
    fact(state="Half", revenue=800, cost=799),
    fact(state="Minus half", revenue=800, cost=801),
    fact(state="No cost", country="Costless", cost=None),
    fact(state="No units", product_category="Unitless", quantity=0),
    fact(state="No quantity", customer_gender="X", quantity=None),
    fact(state="Free", sub_category="Hull Wax", cost=0, unit_price=-5),
    fact(week_start_date=date(2016, 1, 3), loaded_at=datetime(2016, 2, 15, tzinfo=UTC)),
    fact(
        week_start_date=date(2016, 1, 3),
        loaded_at=datetime(2016, 2, 14, 23, 59, 59, tzinfo=UTC),
    ),
    fact(
        week_start_date=date(2015, 12, 27), loaded_at=datetime(2016, 1, 1, tzinfo=UTC)
    ),
    *[fact(sheet_id=77, state="Hot", week_start_date=date(2015, 9, 6))] * 2000,
]
EDGE_CASE_REVISIONS = [
    make_revision(-1, 1, revenue=5, **dict.fromkeys(DIMENSIONS)),
    make_revision(-2, 2, withdrawn=True, state="Half"),
    make_revision(-3, 2, state="Half", revenue=7),
    make_revision(-4, 1, withdrawn=True, state="Free", sub_category="Hull Wax"),
    make_revision(-5, 2, state="Free", sub_category="Hull Wax", revenue=9),
    make_revision(-6, 3, sheet_id=77, state="Hot", week_start_date=date(2015, 9, 6)),
]


def write_edge_case_folder(source: Path, target: Path) -> str:
    """Copy the tables, injecting edge-case rows, duplicates and random nulls."""
    extra_rows = {
        "weekly_facts": EDGE_CASE_FACTS,
        "fact_revisions": EDGE_CASE_REVISIONS,
        "sheet_rows": [],
    }
    rng = random.Random(5)
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        if name in extra_rows:
            rows = table.to_pylist()
            nullable_columns = [
                column for column in (*DIMENSIONS, *MEASURES) if column in rows[0]
            ]
            for row in rng.sample(rows, len(rows) // 6):
                row[rng.choice(nullable_columns)] = None
            rows += rng.sample(rows, len(rows) // 10) + extra_rows[name]
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


def write_empty_folder(source: Path, target: Path) -> str:
    """Write empty tables with the source schemas, copying only the allow-list in full."""
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        output_table = table if name == "allowed_sub_categories" else table.slice(0, 0)
        pq.write_table(output_table, target / f"{name}.parquet")
    return str(target)
