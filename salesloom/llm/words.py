"""Vectorized tokenization and token hashing on the byte buffers of an Arrow column."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Supported token patterns. ALPHANUMERIC expects ASCII letters to be lowercased.
NON_BLANK = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Process text in slices of roughly this size so the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Flattened tokens for a batch of texts: text `i` has `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.diff(lengths_to_offsets(token_values)[self.bounds])

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return each span of consecutive tokens as a list of strings."""
        span_ids, positions = expand_runs(lengths)
        tokens = self.values.take(starts[span_ids] + positions).cast(
            pa.string(), safe=False
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), tokens)


def split_words(texts: pa.Array, pattern: str, *, lower: bool = False) -> Words:
    """Tokenize with NON_BLANK or ALPHANUMERIC, first lowercasing ASCII letters if `lower` is set."""
    data, offsets = text_bytes(texts)
    if lower:
        data = data.lower()
    token_regex = re.compile(pattern)
    lookup_table = bytes(
        token_regex.match(chr(byte)) is not None for byte in range(256)
    )
    in_token = np.frombuffer(data.translate(lookup_table), np.bool_)
    is_token_start = in_token.copy()
    is_token_start[1:] &= ~in_token[:-1]
    text_starts = offsets[offsets < len(data)]
    is_token_start[text_starts] = in_token[text_starts]
    token_bytes = np.frombuffer(data, np.uint8)[in_token]
    values = split_at_offsets(token_bytes, np.flatnonzero(is_token_start[in_token]))
    return Words(values, np.searchsorted(np.flatnonzero(is_token_start), offsets))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and text boundary offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.LargeBinaryArray:
    """Split a byte array at the given start offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def ngram_hashes(hashes: np.ndarray, max_order: int) -> list[np.ndarray]:
    """Return a signed hash of the n-gram ending at each position, for n from 0 to `max_order`.

    The empty n-gram hashes to 0. Callers must skip n-grams that cross a text boundary.
    """
    grams = [np.zeros_like(hashes)]
    for _ in range(max_order):
        grams.append(_extend_hashes(np.roll(grams[-1], 1), hashes))
    return [gram.view(np.int64) for gram in grams]


def row_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash each row of a token hash matrix as one n-gram, consistent with `ngram_hashes`."""
    initial = np.zeros(len(hashes), np.uint64)
    return reduce(_extend_hashes, hashes.view(np.uint64).T, initial).view(np.int64)


def _extend_hashes(grams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    mixed = (grams + hashes) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def slice_by_cost(
    batch: pa.RecordBatch, costs: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive batch slices. Each may exceed `limit` by less than its last row's cost."""
    slice_ids = lengths_to_offsets(costs)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with roughly `max_bytes` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from slice_by_cost(batch, sizes, max_bytes)
