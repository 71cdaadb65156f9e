"""Balanced sharding that groups documents with similar metadata using a k-d tree.

Each document is a point in metadata space, weighted by its size in bytes. Nodes are split along
their widest dimension at the weighted median until each leaf holds one shard. A node covering an
odd number of shards is split at the corresponding quantile instead. All nodes at the same level are
split together using only DataFrame operations, and document text is never shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from salesloom.llm.corpus import DOCUMENT_KEY_COLUMNS, with_document_keys
from salesloom.llm.hot_groups import SortedGroups
from salesloom.operators.joins import join_lookup
from salesloom.sources.storage import claim_output, materialize

# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 16

# Duplicate texts are co-located as long as their total size is at most this fraction of a shard.
_MAX_GROUP_SHARE = 0.02

# A tree node covers `leaves` consecutive shards, starting at `shard`.
_NODE_KEY_COLUMNS = ["shard", "leaves"]


def assign_shards(
    documents: DataFrame,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str | Column] = ("lang", "source"),
) -> DataFrame:
    """Return the document key, `size`, `text_crc32`, `shard` and `slot` for each input row.

    Specify either the number of `shards` or `target_bytes` per shard. `size` is the UTF-8 length of
    the text plus ROW_OVERHEAD_BYTES, and its logarithm is added to `dimensions`. Numeric dimensions
    preserve ordering; other types are hashed and preserve only equality. `slot` is the zero-based
    position within a shard, ordered by `doc_id`.

    Duplicate texts share a shard unless their total size exceeds both the largest document and 2%
    of a shard. Shard sizes deviate from the mean by at most roughly that threshold, even when many
    documents have identical metadata, because ties are broken by hash.

    Null text is treated as empty, and null metadata as a distinct value. Documents are never split,
    so very large or very few documents can leave shards empty. Duplicate rows share a shard but get
    separate slots. Empty input produces empty output.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "Give a positive value for exactly one of shards and target_bytes."
        )
    features = materialize(
        _compute_document_features(documents, dimensions), "shard-rows"
    )
    total_bytes, max_document_bytes = features.selectExpr(
        "zeroifnull(sum(size))", "zeroifnull(max(size))"
    ).first()
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    features = _assign_points(
        features, max(max_document_bytes, _MAX_GROUP_SHARE * total_bytes / shards)
    )
    points = features.groupBy("point").agg(
        F.sum("size").alias("weight"), F.min("place").alias("place")
    )
    point_shards = _build_partition_tree(points, shards, len(dimensions) + 1)
    sharded_rows = (
        features.drop("place")
        .join(point_shards, "point")
        .drop("point")
        .withColumn("weight", F.lit(1))
    )
    ranked_rows = SortedGroups(
        materialize(sharded_rows, "placed"), ["shard"], DOCUMENT_KEY_COLUMNS
    ).with_running_weight()
    return ranked_rows.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "size", "text_crc32", "shard", "weight_before AS slot"
    )


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write documents as Parquet, partitioned into `shard=N` directories and sorted by slot.

    Any existing `shard` column is replaced.
    """
    keyed_documents = with_document_keys(
        documents.drop("shard"), F.struct("*").alias("document")
    ).drop("text")
    shard_lookup = assignment.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.min("shard").alias("shard")
    )
    sharded_documents = join_lookup(
        keyed_documents, shard_lookup, DOCUMENT_KEY_COLUMNS
    ).orderBy("shard", *DOCUMENT_KEY_COLUMNS)
    claim_output(documents.sparkSession, path)
    sharded_documents.select("document.*", "shard").write.parquet(
        path, "overwrite", partitionBy="shard"
    )


def _compute_document_features(
    documents: DataFrame, dimensions: Sequence[str | Column]
) -> DataFrame:
    """Compute each document's size, checksum and coordinate vector (`place`)."""
    columns = [F.col(dim) if isinstance(dim, str) else dim for dim in dimensions]
    coordinates = [
        (
            column if isinstance(field.dataType, NumericType) else F.xxhash64(column)
        ).cast("double")
        for column, field in zip(columns, documents.select(*columns).schema)
    ]
    metadata_vector = F.array(*coordinates).cast("array<double>").alias("given")
    size = F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
    return with_document_keys(documents, metadata_vector).select(
        *DOCUMENT_KEY_COLUMNS,
        size.alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.array_append("given", F.log(size)).alias("place"),
    )


def _assign_points(features: DataFrame, max_group_bytes: float) -> DataFrame:
    """Assign one `point` per distinct text, or one per document in oversized duplicate groups."""
    groups = features.groupBy("text_hash").agg(
        (F.sum("size") > max_group_bytes).alias("heavy")
    )
    # Safe to broadcast: the size threshold allows at most 50 oversized groups per shard.
    oversized_groups = F.broadcast(materialize(groups.filter("heavy"), "heavy-groups"))
    point_id = F.when(F.col("heavy"), F.xxhash64(*DOCUMENT_KEY_COLUMNS)).otherwise(
        F.col("text_hash")
    )
    return (
        features.join(oversized_groups, "text_hash", "left")
        .withColumn("point", point_id)
        .drop("heavy")
    )


def _build_partition_tree(points: DataFrame, shards: int, dimensions: int) -> DataFrame:
    """Map each `point` to a `shard`. Each broadcast holds at most one small row per shard."""
    points = materialize(
        points.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)}), "points"
    )
    extents = [
        F.expr(f"max(place[{axis}]) - min(place[{axis}])") for axis in range(dimensions)
    ]
    # Normalize widths by the corpus-wide extent. On a tie, split along the first dimension.
    widths = F.array(
        *(
            F.nanvl(F.coalesce(extent / (global_extent or 1.0), F.lit(0.0)), F.lit(1.0))
            for extent, global_extent in zip(extents, points.agg(*extents).first())
        )
    )
    split_axis = (
        (F.array_position(widths, F.array_max(widths)) - 1).cast("int").alias("axis")
    )
    for _ in range((shards - 1).bit_length()):
        projected_points = (
            points.join(
                F.broadcast(points.groupBy(*_NODE_KEY_COLUMNS).agg(split_axis)),
                _NODE_KEY_COLUMNS,
            )
            .withColumn("value", F.get("place", F.col("axis")))
            .drop("axis")
        )
        points = _split_nodes(
            SortedGroups(projected_points, _NODE_KEY_COLUMNS, ["value", "point"])
        )
    return points.select("point", "shard")


def _split_nodes(nodes: SortedGroups) -> DataFrame:
    """Assign each point to a child node. The median goes to the side with most of its weight."""
    medians = nodes.quantile_rows(F.expr("(leaves div 2) / leaves")).selectExpr(
        *_NODE_KEY_COLUMNS,
        "struct(value, point) AS median",
        "weight_before + weight / 2 > goal AS goes_right",
    )
    in_right_child = (
        "(struct(value, point) > median OR (point = median.point AND goes_right))"
    )
    return nodes.rows.join(
        F.broadcast(materialize(medians, "medians")), _NODE_KEY_COLUMNS, "left"
    ).selectExpr(
        "point",
        "weight",
        "place",
        f"int(if({in_right_child}, shard + leaves div 2, shard)) AS shard",
        f"int(if({in_right_child}, leaves - leaves div 2, greatest(leaves div 2, 1))) AS leaves",
    )
