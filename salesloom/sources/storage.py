"""Utilities for the cluster's file system and the shared scratch folder.

Only markers and manifests are read and written directly; data always goes through Spark's readers
and writers. Spark may overwrite only the paths that `claim_output` allows.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from salesloom.errors import MissingInputError, SalesloomError
from salesloom.session import with_settings

# An input with few files is repartitioned for parallelism only up to this size per core.
_MAX_REPARTITION_BYTES_PER_CORE = 128 * 1024 * 1024

# Spark decodes up to 4,096 rows of a row group per batch, regardless of row size. Sheets are mostly
# blank and highly compressible, so row groups must be small for a batch to fit in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}

# Large binary values do not benefit from Parquet encodings, but compress well at Zstandard level 1.
_PLAIN_ZSTD_OPTIONS = {
    "parquet.writer.version": "v1",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

# A task writes up to this many partitions concurrently before falling back to sorting the rest.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "48"}

# Spark reads that setting at both planning and execution time, so these writes must not overlap.
_partitioned_write_lock = Lock()

# Allowed output folder entries: part files, markers, partitions, and a model's data and metadata.
_OUTPUT_FILE_GLOB = "{part-*,_*,.*,*=*,data,metadata}"

# The folder of the innermost `temporary_scratch` block.
_scratch_scope: ContextVar[str] = ContextVar("own_scratch")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    return len(_glob_status(spark, pattern)) > 0


def require_input(spark: SparkSession, path: str) -> None:
    """Raise `MissingInputError` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of all paths that match a glob pattern."""
    return [status.getPath().getName() for status in _glob_status(spark, pattern)]


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of a path or glob pattern."""
    fs, _ = _resolve_hadoop_path(spark, path)
    summaries = [
        fs.getContentSummary(status.getPath()) for status in _glob_status(spark, path)
    ]
    return sum(s.getFileCount() for s in summaries), sum(
        s.getLength() for s in summaries
    )


def list_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's relative path, size in bytes and modification time in ms."""
    fs, _ = _resolve_hadoop_path(spark, path)
    stack = [
        ("" if root.isDirectory() else root.getPath().getName(), root)
        for root in _glob_status(spark, path)
    ]
    while stack:
        relative_path, status = stack.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            stack += [
                (f"{relative_path}/{child.getPath().getName()}", child)
                for child in children
            ]
        else:
            yield relative_path, status.getLen(), status.getModificationTime()


def repartition_if_few_files(rows: DataFrame, path: str) -> DataFrame:
    """Repartition Parquet rows just read from `path` across all cores before expensive work.

    A Parquet row group is read by a single task, so a table of one or two files would leave most
    cores idle. Large tables and tables with many files are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    if not fs.exists(hadoop_path):
        return rows
    summary = fs.getContentSummary(hadoop_path)
    should_repartition = (
        summary.getFileCount() < cores
        and summary.getLength() <= cores * _MAX_REPARTITION_BYTES_PER_CORE
    )
    return (
        rows.repartition(cores, "_metadata.row_index") if should_repartition else rows
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file.

    If several jobs publish the same path, all but one get `FileExistsError`. This requires a file
    system that supports exclusive creation, such as HDFS or a mounted file system.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.getUri().getScheme() == "file":
        # A local rename would overwrite a concurrent writer's file, whereas a hard link fails.
        link_path, source_path = (
            fs.pathToFile(p).toPath() for p in (hadoop_path, temp_path)
        )
        published = False
        with suppress(Py4JJavaError):
            published = (
                spark._jvm.java.nio.file.Files.createLink(link_path, source_path)
                is not None
            )
        fs.delete(temp_path, False)
    else:
        published = fs.rename(temp_path, hadoop_path)
    if not published:
        error_class = FileExistsError if fs.exists(hadoop_path) else OSError
        raise error_class(f"Could not publish {path}")


def claim_output(spark: SparkSession, path: str) -> None:
    """Ensure that writing to `path` can only overwrite this library's own earlier output.

    A new or empty folder is claimed with a hidden sibling marker. Any other folder must have that
    marker and contain only job output, so a mistyped path cannot cause data loss.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    marker = f"{hadoop_path.getParent()}/.{hadoop_path.getName()}.salesloom"
    is_claimed = fs.exists(_resolve_hadoop_path(spark, marker)[1])
    if fs.exists(hadoop_path):
        output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_OUTPUT_FILE_GLOB)
        owned_count = (
            len(fs.listStatus(hadoop_path, output_filter)) if is_claimed else 0
        )
        if len(fs.listStatus(hadoop_path)) > owned_count:
            raise SalesloomError(
                f"Refusing to replace {path}: salesloom did not write all of it."
            )
    if not is_claimed:
        with suppress(FileExistsError):
            publish_text(spark, marker, "")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, in the shared folder named by `spark.checkpoint.dir`.

    All scratch paths of one application lie under one folder, so they can be expired together.
    """
    app_folder = (
        f"{_get_scratch_root(spark)}/salesloom-{spark.sparkContext.applicationId}"
    )
    return f"{_scratch_scope.get(app_folder)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for the `with` block and delete it on exit.

    Results may still read from scratch, so they must be written or collected inside the block.
    Blocks may be nested. Other threads inherit the folder only if started by `run_concurrently`.
    """
    folder = scratch_path(spark, "run")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not sc.master.startswith("local"):
        raise SalesloomError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="salesloom-"))
    return (folder or sc.getCheckpointDir()).rstrip("/")


@contextmanager
def without_sorting(spark: SparkSession, partition_by: str | None) -> Iterator[None]:
    """Enable concurrent output writers, one per partition, for writes in the `with` block.

    By default a task first sorts its rows by partition, which buffers them all uncompressed.
    """
    if not partition_by:
        yield
        return
    with _partitioned_write_lock, with_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        yield


def write_parquet(
    rows: DataFrame, path: str, *, replace: bool = False, **options
) -> DataFrame:
    """Write a new Parquet folder, or `replace` an existing one, and read it back."""
    if replace:
        claim_output(rows.sparkSession, path)
    rows.write.options(**options).parquet(
        path, mode="overwrite" if replace else "error"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_binary_parquet(rows: DataFrame, path: str) -> None:
    """Write a new Parquet folder with options tuned for large binary values."""
    rows.write.options(**_SMALL_ROW_GROUP_OPTIONS, **_PLAIN_ZSTD_OPTIONS).parquet(path)


def materialize(rows: DataFrame, prefix: str, *, bulky: bool = False) -> DataFrame:
    """Write rows to scratch for reuse. Unlike a cache, the copy survives executor loss.

    Set `bulky` to use small row groups when each row holds a whole sheet.
    """
    options = _SMALL_ROW_GROUP_OPTIONS if bulky else {}
    return write_parquet(rows, scratch_path(rows.sparkSession, prefix), **options)


@contextmanager
def temporary_table(rows: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Materialize rows with Zstandard and delete them on exit. Other scratch data is unaffected."""
    folder = scratch_path(rows.sparkSession, prefix)
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
    try:
        yield write_parquet(rows, folder, compression="zstd")
    finally:
        fs.delete(hadoop_path, True)


class PartitionedScratchStore:
    """Scratch storage for large rows, in individually deletable partitions by integer `part`."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = scratch_path(spark, prefix)
        self._schema = None

    def add(self, rows: DataFrame) -> None:
        """Append rows. Every call must use the same schema."""
        self._schema = rows.schema
        writer = rows.write.options(**_SMALL_ROW_GROUP_OPTIONS, **_PLAIN_ZSTD_OPTIONS)
        with without_sorting(self._spark, "part"):
            writer.parquet(self._folder, mode="append", partitionBy="part")

    def rows(self, part: int | None = None) -> DataFrame:
        """Return the currently stored rows, optionally filtered to one partition."""
        rows = self._spark.read.schema(self._schema).parquet(self._folder)
        return rows if part is None else rows.filter(f"part = {part:d}")

    def remove(self, part: int) -> None:
        """Delete a partition to free disk space."""
        fs, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/part={part:d}"
        )
        fs.delete(hadoop_path, True)


class RangePartitionedScratchStore:
    """Scratch storage for packed rows, partitioned by key range and deletable in key order."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = scratch_path(spark, prefix)
        self._written: dict[int, str] = {}

    def add(self, rows: DataFrame, low: int, high: int) -> None:
        """Write the rows of a key range. Ranges must not overlap."""
        path = f"{self._folder}/low={low:d}/high={high:d}"
        write_binary_parquet(rows, path)
        self._written[high] = path

    def rows(self, schema: str) -> DataFrame:
        """Return the rows with their `low` and `high` columns, which support partition pruning."""
        return self._spark.read.schema(schema).parquet(self._folder)

    def remove_up_to(self, key: int) -> None:
        """Delete the ranges that end at or below `key` to free disk space."""
        for high in [high for high in self._written if high <= key]:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._written.pop(high))
            fs.delete(hadoop_path, True)


def checkpoint_preserving_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint rows, preserving partitions and their order so that a seeded fit is repeatable."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()
