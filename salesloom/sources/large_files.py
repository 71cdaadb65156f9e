"""Parallel readers for text files of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.functions.csv_text import (
    closes_quotes,
    csv_records,
    ends_in_quotes,
    rest_of_record,
)
from salesloom.operators.joins import join_lookup
from salesloom.sources.landing import file_metadata_columns
from salesloom.sources.sheets import FILE_COLUMNS
from salesloom.sources.storage import materialize

LINES_PER_BLOCK = 2000


def read_numbered_lines(
    spark: SparkSession,
    paths: Sequence[str],
    line_sep: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Read text files as rows of file metadata, `line_no` (1-based) and `line_text`.

    Lines are not shuffled: each task numbers its own input split, and per-split line counts give
    the offsets. The lines are materialized first, because a second read might use different splits.
    `only` is a predicate on `_metadata`; files that do not match it are not read.
    """
    raw_lines = spark.read.text(list(paths), lineSep=line_sep, recursiveFileLookup=True)
    indexed_lines = (raw_lines if only is None else raw_lines.filter(only)).select(
        *file_metadata_columns(),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(indexed_lines, "lines")
    splits = lines.groupBy("file_id", "split_start").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = splits.select(
        "file_id", "split_start", (last_line_no - F.col("last_position")).alias("shift")
    )
    return join_lookup(lines, offsets, ["file_id", "split_start"]).selectExpr(
        *FILE_COLUMNS, "position + shift AS line_no", "line_text"
    )


def read_sheet_blocks(
    spark: SparkSession,
    paths: Sequence[str],
    lines_per_block: int = LINES_PER_BLOCK,
    only: Column | None = None,
) -> DataFrame:
    """Read CSV sheets that are too large for one task into a file table with one row per block.

    Each block is a self-contained sheet: a junk record, the file's header, and consecutive data
    records. The blocks contain exactly the records that `csv_records` finds in the whole file. A
    block exceeds `lines_per_block` only to keep a single record intact.
    """
    sorted_lines = F.expr("sort_array(collect_list((line_no, line_text))).line_text")
    chunks = (
        read_numbered_lines(spark, paths, "\n", only)
        .groupBy(
            *FILE_COLUMNS, F.expr(f"(line_no - 1) div {lines_per_block} AS stretch")
        )
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text"))
    )
    chunks = materialize(chunks, "stretches", bulky=True)
    return _prepend_headers(
        materialize(_reassemble_split_records(chunks), "blocks", bulky=True)
    )


def sheet_blocks(content: Column, records_per_block: int = LINES_PER_BLOCK) -> Column:
    """Split a large sheet held in one value into an array of blocks, as in `read_sheet_blocks`."""

    def split_into_blocks(records: Column) -> Column:
        preamble = F.slice(records, 1, 2)
        last_index = F.greatest(F.size(records), F.lit(3))
        block_starts = F.sequence(F.lit(3), last_index, F.lit(records_per_block))
        return F.transform(
            block_starts,
            lambda start: F.concat_ws(
                "\n", preamble, F.slice(records, start, records_per_block)
            ),
        )

    # Wrap the records in a single-element array so that `csv_records` is evaluated only once.
    return F.flatten(F.transform(F.array(csv_records(content)), split_into_blocks))


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk of lines starts inside a quoted field (`in_quotes`).

    Each chunk's end state is computed for both start states, and these transitions are folded in
    file order. An unclosed quote is a literal, so no field is open after the last closing quote.
    """
    text = F.col("text")
    transition = F.struct(
        "stretch",
        ends_in_quotes(text, starts_in_quotes=False).alias("from_outside"),
        ends_in_quotes(text, starts_in_quotes=True).alias("from_inside"),
    )
    file_transitions = chunks.groupBy("file_id").agg(
        F.sort_array(F.collect_list(transition)).alias("outcomes"),
        F.max(F.when(closes_quotes(text), F.col("stretch")).otherwise(-1)).alias(
            "last_close"
        ),
    )
    states_sql = """aggregate(outcomes, array(false), (states, next) -> array_append(
        states, if(element_at(states, -1), next.from_inside, next.from_outside)))"""
    states = file_transitions.selectExpr(
        "*", f"posexplode({states_sql}) AS (stretch, open)"
    )
    return states.selectExpr(
        "file_id", "bigint(stretch)", "open AND stretch <= last_close AS in_quotes"
    )


def _reassemble_split_records(chunks: DataFrame) -> DataFrame:
    """Move the tail of each record that crosses a chunk boundary to the chunk where it starts."""
    record_tail = F.when(F.col("in_quotes"), rest_of_record(F.col("text"))).otherwise(
        ""
    )
    boundaries = (
        join_lookup(chunks, _resolve_quote_states(chunks), ["file_id", "stretch"])
        .select(
            "file_id",
            "stretch",
            F.length(record_tail).alias("carried"),
            F.length("text").alias("size"),
        )
        .selectExpr(
            "file_id",
            "stretch",
            "carried",
            """max(if(carried < size, stretch, NULL)) OVER (PARTITION BY file_id ORDER BY stretch
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_block""",
        )
    )
    fragments = join_lookup(chunks, boundaries, ["file_id", "stretch"]).selectExpr(
        *FILE_COLUMNS,
        "stretch",
        """stack(2, earlier_block, left(text, carried), stretch, substr(text, carried + 1))
           AS (block_no, text)""",
    )
    block_text = F.expr(
        "array_join(sort_array(collect_list((stretch, text))).text, '') AS text"
    )
    return (
        fragments.filter("text != ''")
        .groupBy(*FILE_COLUMNS, "block_no")
        .agg(block_text)
    )


def _prepend_headers(blocks: DataFrame) -> DataFrame:
    """Prepend to each block any of the file's first two records that are in earlier blocks."""
    leading_records = F.posexplode(F.slice(csv_records(F.col("text")), 1, 2)).alias(
        "place", "record"
    )
    preambles = (
        blocks.select("file_id", "block_no", leading_records)
        .withColumn(
            "rank",
            F.expr("row_number() OVER (PARTITION BY file_id ORDER BY block_no, place)"),
        )
        .filter("rank <= 2")
        .groupBy("file_id")
        .agg(F.expr("sort_array(collect_list((rank, block_no, record))) AS preamble"))
    )
    missing_preamble = F.expr(
        "filter(preamble, each -> each.block_no < block_no).record"
    )
    return (
        join_lookup(blocks, preambles, ["file_id"], "left")
        .filter("block_no >= zeroifnull(array_max(preamble.block_no))")
        .select(
            *FILE_COLUMNS, F.concat_ws("\n", missing_preamble, "text").alias("content")
        )
    )
