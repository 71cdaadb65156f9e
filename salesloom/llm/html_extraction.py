"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page into a layout tree and its text blocks.
2. Align each distinct layout with its host's most common layout using simple tree matching.
   Matched nodes share a *slot*.
3. Aggregate over the host's pages to measure how much of each slot's text is constant, recurring or
   unique.
4. Induce a wrapper per layout. It selects the region with the most unique text, since ads also
   vary, and excludes lists of authored entries such as reader comments. Markup that identifies
   such boilerplate is also used, which helps for hosts with a single page.
5. Within the region, drop a block as template only if it is constant, or one of a recurring set,
   across pages with different articles. Near-duplicates never count as evidence, however numerous.

No step collects a whole host in one task: trees are matched pairwise, and the rest is aggregation.
"""

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.corpus import SMALL_BATCH_CONF
from salesloom.llm.dom import read_page
from salesloom.llm.hot_groups import join_salted
from salesloom.llm.words import slice_by_text_bytes
from salesloom.llm.wrappers import (
    MIN_VARYING_SHARE,
    TEMPLATE_SHARE,
    Node,
    Slot,
    Wrapper,
    align_layout,
    induce_wrapper,
)
from salesloom.operators.common import with_column_once
from salesloom.operators.joins import join_lookup, join_materialised
from salesloom.session import with_settings
from salesloom.sources.storage import materialize, scratch_path, write_parquet

# A block is constant if it appears in the same slot on this fraction of its host's distinct pages.
CONSTANT_SHARE = 0.8

_BLOCK_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "link_chars": pa.int32(),
        "in_furniture": pa.bool_(),
        "text": pa.string(),
    }
)
_HASH_LIST_TYPE = pa.list_(pa.int64())
_FLAG_LIST_TYPE = pa.list_(pa.bool_())
_PAGE_SCHEMA = (
    "page_id long, url string, site long, layout string, "
    "blocks array<struct<node: int, link_chars: int, in_furniture: boolean, text: string>>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `host` and `text` for each row of `page_id`, `url` and `html`.

    The text contains the content blocks in page order, one per line, with character references
    decoded and whitespace collapsed to single spaces.

    Null, empty or boilerplate-only HTML yields an empty text. Malformed markup is repaired, and
    pages are never truncated. A page whose URL is null or has no host is treated as its own site.
    Duplicate pages count once for template detection and get identical text. Ties go to the
    smallest layout and the first region. Empty input returns an empty DataFrame.
    """
    parsed = _parse_pages(pages)
    outlines = materialize(_distinct_outlines(parsed), "page-outlines")
    layouts = materialize(_align_layouts(parsed, outlines), "layouts")
    wrappers = materialize(
        _induce_wrappers(layouts, _compute_slot_statistics(outlines, layouts)),
        "wrappers",
    )
    template_blocks = materialize(
        _find_template_blocks(_find_article_blocks(outlines, wrappers)), "template"
    )
    return _remove_template_blocks(parsed, wrappers, template_blocks).select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        F.array_join("content.text", "\n").alias("text"),
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host, or null. Suitable as the host for the quality rules."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/:?#]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into layouts and blocks, materializing the result to avoid parsing twice."""
    url = F.col("url").cast("string")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    site = F.xxhash64(F.coalesce(extract_host(url), html)).alias("site")
    raw_pages = pages.select(
        F.col("page_id").cast("long"), url, site, html.alias("text")
    )
    parsed = raw_pages.mapInArrow(_parse_page_batches, _PAGE_SCHEMA)
    parsed = parsed.withColumn("layout_id", F.xxhash64("site", "layout"))
    with with_settings(pages.sparkSession, SMALL_BATCH_CONF):
        return write_parquet(
            parsed, scratch_path(pages.sparkSession, "pages"), compression="zstd"
        )


def _parse_page_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        layouts, blocks = zip(*map(read_page, batch["text"].to_pylist()))
        result = batch.drop_columns("text").append_column(
            "layout", pa.array(map(json.dumps, layouts))
        )
        yield result.append_column("blocks", pa.array(blocks, pa.list_(_BLOCK_TYPE)))


def _distinct_outlines(parsed: DataFrame) -> DataFrame:
    """Replace block text with hashes and deduplicate pages that differ only in boilerplate."""
    outline_expr = """transform(blocks, b -> named_struct('node', b.node, 'text_hash', xxhash64(b.text),
        'chars', length(b.text), 'link_chars', b.link_chars))"""
    content_hash_expr = (
        "xxhash64(nullif(filter(blocks, b -> NOT b.in_furniture).text, array()))"
    )
    return (
        parsed.selectExpr(
            "site",
            "layout_id",
            f"{outline_expr} AS outline",
            f"{content_hash_expr} AS essence",
        )
        .groupBy("site", "layout_id", "essence")
        .agg(F.min("outline").alias("outline"))
        .drop("essence")
    )


def _align_layouts(parsed: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return each distinct layout with its nodes' `slots` and its `site_pages` count."""
    page_counts = outlines.groupBy("layout_id").agg(F.count("*").alias("pages"))
    layouts = (
        parsed.select("layout_id", "site", "layout")
        .distinct()
        .join(page_counts, "layout_id")
    )
    layouts = materialize(layouts, "distinct-layouts")
    sites = layouts.groupBy("site").agg(
        F.expr("max(struct(pages, -length(layout), layout)).layout AS reference"),
        F.sum("pages").alias("site_pages"),
    )
    passthrough_columns = ["layout_id", "layout", "site_pages"]

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, record_slots = [], []
            for layout, reference, site in zip(
                batch["layout"], batch["reference"], batch["site"]
            ):
                tree = Node.parse(layout.as_py())
                slots.append(
                    align_layout(tree, Node.parse(reference.as_py()), site.as_py())
                )
                record_slots.append(
                    [
                        slot
                        for slot, node in zip(slots[-1], tree.walk())
                        if node.is_record
                    ]
                )
            result = batch.select(passthrough_columns).append_column(
                "slots", pa.array(slots, _HASH_LIST_TYPE)
            )
            yield result.append_column(
                "record_slots", pa.array(record_slots, _HASH_LIST_TYPE)
            )

    schema = (
        "layout_id long, layout string, site_pages long, "
        "slots array<long>, record_slots array<long>"
    )
    return join_salted(layouts, sites, ["site"], ["layout_id"]).mapInArrow(
        align_batches, schema
    )


def _compute_slot_statistics(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute the statistics of each `slot` as a `figures` struct matching `wrappers.Slot`."""
    # Sentinel blocks count the pages that contain a slot (hash 0) or have records in it (hash 1).
    sentinel_expr = "slot -> named_struct('slot', slot, 'text_hash', {}L, 'chars', 0, 'link_chars', 0)"
    blocks_expr = f"""sort_array(
        transform(outline, b -> struct(slots[b.node] AS slot, b.text_hash, b.chars, b.link_chars))
        || transform(slots, {sentinel_expr.format(0)}) || transform(record_slots, {sentinel_expr.format(1)}))"""
    # Drop adjacent duplicates instead of using array_distinct, which is quadratic for structs.
    dedup_expr = "inline(filter(blocks, (block, at) -> block IS DISTINCT FROM get(blocks, at - 1)))"
    stats_expr = """struct(
        max(pages) AS pages,
        max(pages) / max(site_pages) AS page_share,
        sum(chars * pages) / max(pages) AS chars,
        sum(link_chars * pages) / max(pages) AS linked,
        sum(if(pages > 1, chars * pages, 0)) / max(pages) AS recurring,
        sum(if(is_constant, chars * pages, 0)) / max(pages) AS constant,
        sum(chars - link_chars) / max(pages) AS fresh,
        collect_list(if(is_constant AND chars > 0, text_hash, null)) AS constants,
        3 * sum(if(text_hash = 1, pages, 0)) > max(pages) AS holds_records)"""
    pages = join_materialised(outlines, layouts.drop("layout"), ["layout_id"])
    return (
        with_column_once(pages, "blocks", F.expr(blocks_expr))
        .selectExpr("site_pages", dedup_expr)
        .groupBy("slot", "text_hash", "chars", "link_chars", "site_pages")
        .agg(F.count("*").alias("pages"))
        .withColumn(
            "is_constant",
            F.expr(f"pages > 1 AND pages >= {CONSTANT_SHARE} * site_pages"),
        )
        .groupBy("slot")
        .agg(F.expr(stats_expr).alias("figures"))
    )


def _induce_wrappers(layouts: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Return each layout's `slots` and the fields of its induced `wrappers.Wrapper`."""
    layout_slots = layouts.select(
        "layout_id", F.explode(F.array_distinct("slots")).alias("slot")
    )
    layout_stats = (
        join_salted(layout_slots, slot_stats, ["slot"], ["layout_id"])
        .groupBy("layout_id")
        .agg(F.collect_list(F.struct("slot", "figures")).alias("known"))
    )

    def build_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = []
            for layout, slots, stats in zip(
                batch["layout"], batch["slots"], batch["known"]
            ):
                stats_by_slot = {
                    entry["slot"]: Slot(**entry["figures"]) for entry in stats.as_py()
                }
                wrappers.append(
                    induce_wrapper(
                        Node.parse(layout.as_py()), slots.as_py(), stats_by_slot
                    )
                )
            types = (
                _FLAG_LIST_TYPE,
                _FLAG_LIST_TYPE,
                _FLAG_LIST_TYPE,
                _HASH_LIST_TYPE,
                pa.bool_(),
            )
            result = batch.select(["layout_id", "slots"])
            for name, values, dtype in zip(Wrapper._fields, zip(*wrappers), types):
                result = result.append_column(name, pa.array(values, dtype))
            yield result

    schema = (
        "layout_id long, slots array<long>, region array<boolean>, suspect array<boolean>, "
        "heading array<boolean>, constants array<long>, mostly_copies boolean"
    )
    return layouts.join(layout_stats, "layout_id").mapInArrow(build_wrappers, schema)


def _find_article_blocks(outlines: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return the content region blocks of each `page` that has an original article.

    A page qualifies if it has enough non-heading text that no other page has in the same slot.
    """
    region_blocks_expr = """inline(transform(filter(outline, b -> region[b.node]), b -> struct(
        slots[b.node] AS slot, xxhash64(slots[b.node], b.text_hash) AS block, b.chars,
        heading[b.node] AS is_heading)))"""
    pages = join_materialised(outlines, wrappers, ["layout_id"])
    pages = with_column_once(pages, "page", F.xxhash64("layout_id", "outline"))
    blocks = materialize(
        pages.selectExpr("page", region_blocks_expr).distinct(), "region-blocks"
    )
    shared_blocks = (
        blocks.groupBy("block").agg(F.count("*").alias("pages")).filter("pages > 1")
    )
    original_pages = (
        join_lookup(blocks, shared_blocks, ["block"], "left")
        .groupBy("page")
        .agg(
            F.expr("sum(if(pages IS NULL AND NOT is_heading, chars, 0)) AS own"),
            F.sum("chars").alias("total"),
        )
        .filter(F.col("own") >= MIN_VARYING_SHARE * F.col("total"))
    )
    return blocks.join(original_pages, "page", "left_semi")


def _find_template_blocks(blocks: DataFrame) -> DataFrame:
    """Return each recurring `block` that is constant in its slot or in a mostly recurring slot."""
    blocks = materialize(blocks, "original-blocks")
    page_counts = blocks.groupBy("slot", "block", "chars").agg(
        F.count("*").alias("pages")
    )
    shared_blocks = materialize(page_counts.filter("pages > 1"), "shared-blocks")
    slot_totals = blocks.groupBy("slot").agg(
        F.count_distinct("page").alias("slot_pages"), F.sum("chars").alias("slot_chars")
    )
    recurring_chars = shared_blocks.groupBy("slot").agg(
        F.expr("sum(chars * pages) AS recurring")
    )
    is_constant = F.col("pages") >= CONSTANT_SHARE * F.col("slot_pages")
    is_recurring_slot = F.col("recurring") > TEMPLATE_SHARE * F.col("slot_chars")
    candidates = join_lookup(
        shared_blocks, slot_totals.join(recurring_chars, "slot"), ["slot"]
    )
    return candidates.filter(is_constant | is_recurring_slot).select("block")


def _remove_template_blocks(
    parsed: DataFrame, wrappers: DataFrame, template_blocks: DataFrame
) -> DataFrame:
    """Return pages with `content`: the content region's blocks, excluding `template_blocks`.

    Where pages are mostly duplicates, a page that would be left nearly empty keeps its full region.
    """
    region_blocks_expr = """transform(filter(blocks, b -> region[b.node]), b -> struct(b.text, if(
        suspect[b.node] OR array_contains(constants, xxhash64(b.text)),
        xxhash64(slots[b.node], xxhash64(b.text)), null) AS block))"""
    pages = join_materialised(parsed.drop("layout"), wrappers, ["layout_id"])
    pages = pages.selectExpr(
        "page_id", "url", "mostly_copies", f"{region_blocks_expr} AS whole"
    )
    pages = pages.withColumn("suspects", F.array_compact("whole.block"))
    pages = pages.withColumn("suspects_id", F.xxhash64("suspects"))
    candidates = pages.select(
        "suspects_id", F.explode("suspects").alias("block")
    ).distinct()
    blocks_to_drop = (
        join_materialised(
            materialize(candidates, "suspects"), template_blocks, ["block"], "left_semi"
        )
        .groupBy("suspects_id")
        .agg(F.collect_list("block").alias("dropped"))
    )
    remaining_expr = "filter(whole, b -> array_contains(dropped, b.block) IS NOT TRUE)"
    count_chars = "aggregate({}, 0L, (total, b) -> total + length(b.text))".format
    is_duplicate = f"mostly_copies AND {count_chars('rest')} < {MIN_VARYING_SHARE} * {count_chars('whole')}"
    return (
        join_lookup(pages, blocks_to_drop, ["suspects_id"], "left")
        .withColumn("rest", F.expr(remaining_expr))
        .withColumn("content", F.expr(f"if({is_duplicate}, whole, rest)"))
    )
