"""Builders for synthetic fact rows and small test DataFrames."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.derive import with_derived_columns
from salesloom.schema import MEASURES

_FACT_FIELDS = [
    ("sheet_id", pa.int64()),
    ("customer_gender", pa.string()),
    ("customer_age", pa.int32()),
    ("product_category", pa.string()),
    ("sub_category", pa.string()),
    ("state", pa.string()),
    ("country", pa.string()),
    ("week_start_date", pa.date32()),
    *((measure, pa.decimal128(12, 2)) for measure in MEASURES),
]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FACT_SCHEMA = pa.schema([*_FACT_FIELDS, ("loaded_at", _TIMESTAMP_TYPE)])
REVISION_SCHEMA = pa.schema(
    [
        ("revision_id", pa.int64()),
        *_FACT_FIELDS,
        ("withdrawn", pa.bool_()),
        ("revised_at", _TIMESTAMP_TYPE),
    ]
)
FILE_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("received_at", _TIMESTAMP_TYPE),
        ("content", pa.binary()),
    ]
)


def fact(**values) -> dict:
    """Build a fact row from valid defaults, overridden by `values`."""
    row = {
        "sheet_id": 1,
        "customer_gender": "F",
        "customer_age": 30,
        "product_category": "Boats",
        "sub_category": "Sea Kayaks",
        "state": "North",
        "country": "Aland",
        "week_start_date": date(2015, 3, 1),
        "cost": 60,
        "quantity": 2,
        "revenue": 100,
        "unit_cost": 30,
        "unit_price": 50,
        "loaded_at": datetime(2015, 3, 9, tzinfo=UTC),
        **values,
    }
    return row | {
        name: Decimal(str(row[name])) for name in MEASURES if row[name] is not None
    }


def make_revision(
    revision_id: int, day: int, withdrawn: bool = False, **values
) -> dict:
    """Build a revision of `fact(**values)` dated the given day of January 2016."""
    revised_at = datetime(2016, 1, day, tzinfo=UTC)
    return fact(
        **values, revision_id=revision_id, withdrawn=withdrawn, revised_at=revised_at
    )


def make_monthly_facts(
    revenues: Iterable, start_month: date = date(2015, 1, 1), **values
) -> list[dict]:
    """Build one fact per month from `start_month`, skipping months whose revenue is None or 0."""
    monthly_revenues = enumerate(
        revenues, start=12 * start_month.year + start_month.month - 1
    )
    return [
        fact(
            week_start_date=date(month // 12, month % 12 + 1, 7),
            revenue=revenue,
            **values
        )
        for month, revenue in monthly_revenues
        if revenue
    ]


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = FACT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` with the given Arrow schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a fact DataFrame with the derived columns added."""
    return with_derived_columns(make_df(spark, rows))


def make_files_df(spark: SparkSession, *files: tuple) -> DataFrame:
    """Create a files DataFrame from (name, content[, day received]) tuples, with IDs from 1."""
    rows = [
        {
            "file_id": file_id,
            "file_name": name,
            "received_at": datetime(2016, 1, *(day or [1]), tzinfo=UTC),
            "content": content.encode() if isinstance(content, str) else content,
        }
        for file_id, (name, content, *day) in enumerate(files, start=1)
    ]
    return make_df(spark, rows, FILE_SCHEMA)


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a single string column named `text`."""
    return spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns of a small DataFrame as tuples in row order, converting decimals to floats."""
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*(columns or "*")).collect()
    ]
