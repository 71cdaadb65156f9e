"""Read landing folders into the same schemas as the file tables of a data folder."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.sources.storage import list_files, require_input, get_file_count_and_size
from salesloom.sources.tables import FILES_PER_BATCH, stream_options

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark's readers skip files and folders with these names, which mark incomplete writes.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(^|/)(\.|_(?!metadata|common_metadata|[^/]*=))|\._COPYING_(/|$)"
)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read one row per file: `file_metadata_columns`, `path`, `length` and `content`.

    Use `find_skipped_files` to list the files that Spark skips.
    """
    require_input(spark, folder)
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files.select(*file_metadata_columns(), "path", "length", "content")


def find_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return metadata for files that are empty or `hidden` (name starts with '_' or '.').

    The folder is walked only if it contains more files than Spark reads.
    """
    all_files_read = (
        get_file_count_and_size(spark, folder)[0]
        == read_landing_folder(spark, folder).count()
    )
    skipped = [
        (path, mtime_ms, bool(_HIDDEN_PATH_PATTERN.search(path)))
        for path, length, mtime_ms in (
            () if all_files_read else list_files(spark, folder)
        )
        if not length or _HIDDEN_PATH_PATTERN.search(path)
    ]
    files = spark.createDataFrame(
        skipped, "path string, changed bigint, hidden boolean"
    )
    return (files.coalesce(1) if skipped else files.limit(0)).selectExpr(
        "xxhash64(path, changed) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "timestamp_millis(changed) AS received_at",
        "hidden",
    )


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the `file_metadata_columns` and `content` of existing and newly arriving files.

    A stream reads each path once, so a redelivered sheet must land in a new subfolder.
    """
    require_input(spark, folder)
    files = spark.readStream.schema(_BINARY_FILE_SCHEMA).load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        **stream_options(files_per_batch)
    )
    return files.select(*file_metadata_columns(), "content")


def file_metadata_columns() -> list[Column]:
    """Return the `file_id`, `file_name` and `received_at` columns for a row's source file.

    The ID is stable across reads and changes when the file is redelivered.
    """
    return [
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "file_id"
        ),
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        F.expr("_metadata.file_modification_time AS received_at"),
    ]
