"""The input tables of a data folder, each stored as `NAME.parquet` (one file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.schema import fact_ddl
from salesloom.sources.storage import repartition_if_few_files

# Maximum files per micro-batch, so that a failure reprocesses one batch, not the whole backlog.
FILES_PER_BATCH = 10_000

# `sheet_rows` has no declared schema, because its week columns vary between extracts.
SCHEMAS = {
    "weekly_facts": f"sheet_id bigint, {fact_ddl()}, loaded_at timestamp",
    "fact_revisions": (
        f"revision_id bigint, sheet_id bigint, {fact_ddl()}, "
        "withdrawn boolean, revised_at timestamp"
    ),
    "fact_lines": "file_id bigint, line_no bigint, line_text string",
    "sheet_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "locale_sheet_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "workbook_files": "file_id bigint, file_name string, received_at timestamp, content binary",
    "allowed_sub_categories": "sub_category string",
    "state_populations": "state string, country string, population bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table, with its declared schema if it has one.

    Set `spread` to repartition a small input whose rows will be parsed or written, not just summed.
    """
    path = table_path(data_dir, name)
    df = (spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read).parquet(
        path
    )
    return repartition_if_few_files(df, path) if spread else df


def stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options. By default Spark skips files a week older than the newest one."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    spread: bool = False,
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **stream_options(files_per_batch)
    )
    # A streaming source path must be a folder or a glob; this glob also matches a single file.
    df = reader.parquet(table_path(data_dir, f"{{{name}}}"))
    return repartition_if_few_files(df, table_path(data_dir, name)) if spread else df
