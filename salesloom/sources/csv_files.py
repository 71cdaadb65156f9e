"""Readers and writers for CSV directories that round-trip losslessly.

Quotes are escaped by doubling for spreadsheet compatibility, and whitespace is preserved. A null
is written as an empty field and an empty string as a pair of quotes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from salesloom.sources.storage import claim_output

# Multiline CSV files are not splittable on read, so keep each file small.
_MAX_ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader maps empty fields to this sentinel and then maps the sentinel to null. With the default
# `nullValue` (an empty string), quoted empty strings would also be read as null.
_NULL_ON_READ = "\x00null\x00"


def write_csv(rows: DataFrame, path: str, *, single_file: bool = False) -> DataFrame:
    """Overwrite the CSV directory at `path` with `rows` and read it back.

    Missing directories are created. Sort order is preserved: part file names follow the row order.
    `single_file` writes from a single task, so use it only for small results.
    """
    claim_output(rows.sparkSession, path)
    if single_file:
        writer = rows.coalesce(1).write
    else:
        writer = rows.write.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
    writer.options(**_DIALECT).mode("overwrite").csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, failing if a header or value does not match the schema."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=_NULL_ON_READ,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_csv_as_strings(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read all fields as strings, capturing records with the wrong field count in `malformed`."""
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, "malformed")]
    )
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, columnNameOfCorruptRecord="malformed", columnPruning=False)
        .csv(path, multiLine=True, nullValue=_NULL_ON_READ, enforceSchema=False)
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV directory."""
    return spark.read.options(**_DIALECT).csv(path).columns
