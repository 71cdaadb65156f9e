"""Read and write web archives stored as ZIP packages in the WACZ layout.

A package contains WARC files as ZIP_STORED members, plus CDXJ indexes with each record's offset.
Packages are read in place, without extraction, in three steps. First, tasks parse each package's
central directory. Next, tasks read the indexes, and Spark groups the offsets into byte ranges of a
few megabytes. Finally, tasks read those ranges, so a large package is processed in parallel.

Packages are opened through PyArrow and can be on any filesystem it supports: a shared mount, HDFS,
S3, GCS or Azure.
"""

import gzip
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesloom.llm import zip_directory
from salesloom.llm.corpus import materialize_in_small_batches
from salesloom.llm.hot_groups import join_salted
from salesloom.llm.warc_records import format_record, parse_records, split_payload
from salesloom.operators.joins import join_lookup
from salesloom.sources.storage import materialize

# Approximate sizes of the byte ranges a task reads and of the row batches it emits.
RANGE_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20

# Maps output columns to the WARC header fields they are copied from.
_RECORD_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Errors caused by corrupt data. Storage failures raise other errors, which trigger a task retry.
_CORRUPT_FILE_ERRORS = (
    ValueError,
    EOFError,
    OverflowError,
    gzip.BadGzipFile,
    zlib.error,
)


def list_packages(
    spark: SparkSession, directory: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list `package` paths under `directory` without reading file contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select(F.col("path").alias("package"))


def read_records(packages: DataFrame) -> DataFrame:
    """Return one row per WARC record for each distinct, non-null `package` path.

    The columns are `package`, `record_id`, `record_type`, `url`, `date`, `page_id`, `refers_to`,
    `declared_digest`, `http_header`, `payload` and `error`. Missing fields are null. Revisit
    records have an empty payload; see `resolve_revisits`.

    Indexes only provide split points, so unindexed records are read too. A deflated or unindexed
    member is streamed by a single task. Corrupt data does not fail the job: the package, or the
    rest of the affected range, is replaced by a row with `error` set and null record fields.
    """
    paths = packages.select("package").dropna().distinct()
    member_schema = "name string, method int, offset long, length long"
    members = materialize(
        _map_packages(paths, zip_directory.members, member_schema), "zip-members"
    )
    columns = [*_RECORD_FIELDS, "http_header"]
    record_schema = (
        ", ".join(f"{column} string" for column in columns) + ", payload binary"
    )
    records = _map_packages(
        _split_into_byte_ranges(members), _read_records_in_range, record_schema
    )
    corrupt_packages = members.where("error IS NOT NULL").select("package", "error")
    return records.unionByName(corrupt_packages, allowMissingColumns=True)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from each revisit's referenced record, else null.

    `records` is scanned several times. The join is salted to avoid skew when many revisits refer
    to the same record.
    """
    originals = (
        records.where("record_type != 'revisit' AND record_id IS NOT NULL")
        .select(
            F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
        )
        .dropDuplicates(["refers_to"])
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved = join_salted(
        records.where(is_revisit), originals, ["refers_to"], ["record_id"], "left"
    )
    return resolved.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    package_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive `page_id`, `url` and `html`, and return each new `package` and its `records` count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    ID becomes a response record and the others become revisits. Null HTML is written as an empty
    payload, and payloads are never truncated. A page without a URL gets a URN, and a page without
    an ID is always a response. Duplicate rows are all written with the same record ID. Empty input
    produces no packages.

    Each task attempt writes to unique filenames. Read only the returned packages, since
    `output_dir` may also contain orphaned files from failed attempts.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    pages_with_revisits = join_lookup(
        hashed_pages, originals, ["digest"], "left"
    ).select(
        *hashed_pages.columns,
        F.expr("if(page_id > first_id, first_id, null) AS revisits"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        remaining_pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_page in remaining_pages:
            package = f"{output_dir}/pages-{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                package, chain([first_page], remaining_pages), date, package_bytes
            )
            yield pa.record_batch({"package": [package], "records": [record_count]})

    return materialize_in_small_batches(
        pages_with_revisits.mapInArrow(write_partition, "package string, records long"),
        "packages",
    )


def _split_into_byte_ranges(members: DataFrame) -> DataFrame:
    """Split each WARC member at the first indexed record in every RANGE_BYTES interval."""
    location_columns = ["package", "method", "offset", "length"]
    indexes = members.where(F.col("name").rlike(r"(?i)\.cdxj?(\.gz)?$")).select(
        *location_columns
    )
    index_entry = F.from_json(
        F.regexp_extract("line", r" (\{.*)", 1), "filename string, offset string"
    )
    split_offsets = (
        _map_packages(indexes, _read_index_lines, "line string")
        .select("package", index_entry.alias("entry"))
        .selectExpr(
            "package",
            "substring_index(entry.filename, '/', -1) AS filename",
            "try_cast(entry.offset AS long) AS start",
        )
        .groupBy("package", "filename", F.expr(f"start div {RANGE_BYTES}"))
        .agg(F.min("start").alias("start"))
        .groupBy("package", "filename")
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
    )
    # Indexes identify members by basename, so their offsets are unusable if it is not unique.
    is_splittable = (
        F.count("*").over(Window.partitionBy("package", "filename")) == 1
    ) & (F.col("method") == zip_directory.STORED)
    valid_offsets_expr = "filter(coalesce(starts, array()), start -> usable AND start > 0 AND start < length)"
    return (
        members.where(F.col("name").rlike(r"(?i)\.warc(\.gz)?$"))
        .withColumn("filename", F.substring_index("name", "/", -1))
        .withColumn("usable", is_splittable)
        .join(split_offsets, ["package", "filename"], "left")
        .withColumn("cuts", F.expr(valid_offsets_expr))
        .selectExpr(
            "*",
            "inline(arrays_zip(array(0L) || cuts, cuts || array(length))) AS (a, b)",
        )
        .selectExpr("package", "method", "offset + a AS offset", "b - a AS length")
    )


def _map_packages(
    requests: DataFrame, read: Callable[..., Iterator[tuple]], ddl: str
) -> DataFrame:
    """Distribute requests across the cluster and call `read(file, *other_columns)` for each."""
    schema = StructType.fromDDL(f"package string, {ddl}, error string")
    # Request rows are small but expensive to process, so set the partition count explicitly.
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    process_requests = partial(
        _process_read_requests, read=read, row_type=pa.struct(to_arrow_schema(schema))
    )
    return requests.repartition(num_partitions, *requests.columns).mapInArrow(
        process_requests, schema
    )


def _process_read_requests(
    batches: Iterable[pa.RecordBatch],
    read: Callable[..., Iterator[tuple]],
    row_type: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    def read_rows(package: str, *args) -> Iterator[tuple]:
        file_system, path = _resolve_filesystem(package)
        with file_system.open_input_file(path) as file:
            try:
                yield from ((package, *row, None) for row in read(file, *args))
            except _CORRUPT_FILE_ERRORS as error:
                yield package, *[None] * (len(row_type) - 2), str(error)

    rows, buffered_bytes = [], 0
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in read_rows(*request.values()):
            rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _read_index_lines(file: pa.NativeFile, *location: int) -> Iterator[tuple]:
    return (
        (line.decode(errors="replace"),)
        for line in zip_directory.open_range(file, *location)
    )


def _read_records_in_range(file: pa.NativeFile, *location: int) -> Iterator[tuple]:
    for fields, block in parse_records(zip_directory.open_range(file, *location)):
        yield *map(fields.get, _RECORD_FIELDS.values()), *split_payload(fields, block)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _write_package(
    package: str, pages: Iterator[dict], date: str, max_bytes: int
) -> int:
    """Write pages until `max_bytes` is reached or none remain, and return the record count."""
    file_system, path = _resolve_filesystem(package)
    file_system.create_dir(path.rpartition("/")[0])
    entries = []
    offsets = [0]
    checksum = hashlib.sha256()
    with file_system.open_output_stream(path) as file, zipfile.ZipFile(
        file, "w"
    ) as zip_file:
        with zip_file.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                url, record = _build_page_record(date=date, **page)
                compressed = gzip.compress(record, compresslevel=1, mtime=0)
                checksum.update(compressed)
                offsets.append(offsets[-1] + archive.write(compressed))
                entries.append((url, page["digest"]))
                if offsets[-1] >= max_bytes:
                    break
        index_lines = (
            _format_index_line(*entry, *span, date)
            for entry, span in zip(entries, pairwise(offsets))
        )
        index = "".join(sorted(index_lines)).encode()
        zip_file.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, compresslevel=1)
        contents = [
            (_ARCHIVE, offsets[-1], checksum),
            (_INDEX, len(index), hashlib.sha256(index)),
        ]
        resources = [
            dict(
                name=name.split("/")[1],
                path=name,
                bytes=size,
                hash=f"sha256:{sha.hexdigest()}",
            )
            for name, size, sha in contents
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(manifest))
    return len(entries)


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    revisits: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return a page's target URI and WARC record, with an ID derived from page ID and digest."""

    def make_record_id(source_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{source_page_id}:{digest}').urn}>"

    target_uri = (
        quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else f"urn:page:{page_id}"
    )
    is_response = revisits is None
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if is_response else _REVISIT_PROFILE,
        "WARC-Refers-To": None if is_response else make_record_id(revisits),
        "Content-Type": "application/http; msgtype=response",
    }
    header = _HTTP_HEADER.format(len(payload)).encode()
    return target_uri, format_record(
        fields, header + payload if is_response else header
    )


def _format_index_line(url: str, digest: str, start: int, end: int, date: str) -> str:
    """Format a CDXJ line: a SURT-style URL key, a numeric timestamp and JSON metadata."""
    host, _, path = url.lower().partition("://")[2].partition("/")
    url_key = f"{','.join(reversed(host.split('.')))})/{path}" if host else url
    metadata = {
        "url": url,
        "digest": f"sha256:{digest}",
        "offset": start,
        "length": end - start,
    }
    metadata["filename"] = _ARCHIVE.split("/")[1]
    return f"{url_key} {''.join(filter(str.isdigit, date))} {json.dumps(metadata)}\n"
