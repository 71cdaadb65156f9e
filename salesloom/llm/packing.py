"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each task tokenizes its documents and packs them in arrival order, with a fixed limit on open
windows (bins). Each piece goes to the best-fitting window. If none has room, the fullest is closed
and replaced. Windows still open at the end are merged with the leftovers of a few other tasks,
longest piece first. Only those leftovers are shuffled.

A document is split if it is longer than a window, or to fill a window that would otherwise close
with too much padding. This keeps padding low even if all documents share a length that fits poorly.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesloom.llm.corpus import with_document_keys, materialize_in_small_batches
from salesloom.llm.tokenizer import Encoder, TokenizerFile

# Number of tasks whose leftovers are combined into one merge group.
MERGE_FAN_IN = 8

_ID_TYPE = np.dtype("<u4")

_PIECE_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)

# Sequence id bit layout, high to low: task number, merged-leftovers flag, counter.
_TASK_SHIFT = 32
_MERGED_FLAG = 1 << 31


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into the first `length` token ids and the remainder."""
        nbytes = length * _ID_TYPE.itemsize
        tail = self._replace(start=self.start + length, length=self.length - length)
        return self._replace(length=length, ids=self.ids[:nbytes]), tail._replace(
            ids=self.ids[nbytes:]
        )


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class OpenWindows:
    """Best-fit bin packer with at most `limit` open windows, sorted by remaining capacity."""

    def __init__(self, capacity: int, limit: int, max_room: float):
        self._capacity = capacity
        self._limit = limit
        self._max_room = max_room
        self._open: list[_Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Assign pieces to windows, yielding each window's pieces when it closes."""
        sort_key = attrgetter("room")
        for piece in pieces:
            at_limit = len(self._open) == self._limit
            if at_limit and self._open[-1].room < piece.length < self._capacity:
                fullest = self._open.pop(0)
                if fullest.room > self._max_room:
                    head, piece = piece.split(fullest.room)
                    fullest.pieces.append(head)
                yield fullest.pieces
            index = bisect_left(self._open, piece.length, key=sort_key)
            window = (
                self._open.pop(index)
                if index < len(self._open)
                else _Window(self._capacity)
            )
            window.pieces.append(piece)
            window.room -= piece.length
            if window.room:
                insort(self._open, window, key=sort_key)
            else:
                yield window.pieces

    def leftovers(self) -> list[list[Piece]]:
        """Return the pieces of each window that is still open."""
        return [window.pieces for window in self._open]


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    *,
    end_id: int,
    capacity: int = 4096,
    open_windows: int = 128,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and return one row per packed piece.

    Each piece has a `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    `ids` as little-endian 32-bit integers, a `sequence_id` and its `offset` in that sequence. Every
    token belongs to exactly one piece, and a sequence's pieces are contiguous. Except for the last
    sequence of each merge group, the unused fraction of `capacity` is at most `max_padding`.

    A null or empty text produces only `end_id`. A long text fills whole sequences, and the
    remainder is packed normally. Duplicate rows and rows with a null id are all packed. Best-fit
    ties go to the least recently modified window. Empty input produces empty output. The packing is
    materialized as it is computed, so reads are repeatable even after executor loss.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError(
            "The capacity and the number of open windows must be positive."
        )
    max_room = max_padding * capacity

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = OpenWindows(capacity, open_windows, max_room)
        encoder = None
        seq_ids = iter(())
        for batch in batches:
            if encoder is None:
                encoder = Encoder(tokenizer)
                seq_ids = count(batch["task"][0].as_py() << _TASK_SHIFT)
            for chunk, ids in encoder.encode(batch):
                pieces = _split_into_pieces(
                    chunk["doc_id"].to_pylist(), ids, end_id, capacity
                )
                yield _rows(packer.pack(pieces), seq_ids)
        yield _rows(packer.leftovers(), seq_ids, leftover=True)

    def merge_leftovers(key: tuple, rows: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in Piece._fields),
        ]
        pieces = [
            Piece(**row)
            for row in rows.select(Piece._fields).sort_by(sort_keys).to_pylist()
        ]
        seq_ids = count(key[0].as_py() << _TASK_SHIFT | _MERGED_FLAG)
        return pa.table(_rows(_repack_pieces(pieces, capacity, max_room), seq_ids))

    schema = from_arrow_schema(_PIECE_ARROW_SCHEMA)
    texts = with_document_keys(documents, F.spark_partition_id().alias("task")).drop(
        "text_hash"
    )
    packed = materialize_in_small_batches(
        texts.mapInArrow(pack_partition, schema), "packed", bulky=True
    )
    merge_group = F.expr(f"shiftright(sequence_id, {_TASK_SHIFT}) div {MERGE_FAN_IN}")
    leftovers = packed.where(F.col("leftover") == F.lit(True)).withColumn(
        "tasks", merge_group
    )
    merged = leftovers.groupBy("tasks").applyInArrow(merge_leftovers, schema)
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def training_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to capacity, `n_tokens` and `offsets`.

    The offsets mark the start of each piece, as needed to build an attention mask.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, _ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * _ID_TYPE.itemsize, padding).alias(
                "ids"
            ),
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _repack_pieces(
    pieces: list[Piece], capacity: int, max_room: float
) -> Iterator[list[Piece]]:
    """Run best-fit packing with no limit on open windows, then merge the underfilled ones."""
    packer = OpenWindows(capacity, len(pieces), max_room)
    merger = OpenWindows(capacity, 1, max_room)
    yield from packer.pack(pieces)
    for window in packer.leftovers():
        within_padding_limit = (
            capacity - sum(piece.length for piece in window) <= max_room
        )
        yield from [window] if within_padding_limit else merger.pack(window)
    yield from merger.leftovers()


def _split_into_pieces(
    doc_ids: list, ids: pa.LargeListArray, end_id: int, capacity: int
) -> Iterator[Piece]:
    ends = ids.offsets.to_numpy()[1:]
    tokens = np.insert(ids.values.to_numpy().astype(_ID_TYPE, copy=False), ends, end_id)
    for doc_id, doc_token_ids in zip(
        doc_ids, np.split(tokens, ends + np.arange(1, len(ends) + 1))
    ):
        for start in range(0, len(doc_token_ids), capacity):
            chunk = doc_token_ids[start : start + capacity]
            yield Piece(doc_id, start, len(chunk), len(doc_token_ids), chunk.tobytes())


def _rows(
    windows: Iterable[list[Piece]], seq_ids: Iterator[int], *, leftover: bool = False
) -> pa.RecordBatch:
    rows = []
    for pieces, sequence_id in zip(windows, seq_ids):
        offset = 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset, leftover))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_PIECE_ARROW_SCHEMA))
    )
