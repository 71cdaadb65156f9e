"""Hash words and n-grams to 64-bit keys, and assign them to partitions and buckets.

An n-gram's key starts with 8 bits from its second-to-last word, followed by 8 bits from its last
two words. N-grams that are scored together therefore have nearby keys, which compress well when
sorted, and a key range spans only a few of the model's files.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesloom.llm.words import row_hashes, text_bytes

# Inclusive lower and upper bounds of a range of model keys.
KeyRange = tuple[int, int]

START = 0x243F6A8885A308D3
END = 0x13198A2E03707344

# Masks for the key bits derived from the second-to-last word, and from the last two words.
WORD_BITS, _PAIR_BITS = -1 << 56, -1 << 48

# Hashing is vectorized for words up to this many bytes; longer words are hashed individually.
_SHORT_WORD_BYTES = 32

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def tokenize_with_padding(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word keys, padded with start and end tokens, and the text offsets."""
    # Pad with placeholder words, which are replaced by START and END after hashing.
    texts = texts.cast(pa.string()).fill_null("")
    content, offsets = text_bytes(
        pc.binary_join_element_wise(" ." * (order - 1), texts, ". ", " ")
    )
    byte_values = np.frombuffer(content, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = word_boundaries[::2] + 1
    tokens = _hash_words(content, starts, word_boundaries[1::2] - word_boundaries[::2])
    text_offsets = np.searchsorted(starts, offsets)
    tokens[text_offsets[:-1, None] + np.arange(order - 1)] = START
    tokens[text_offsets[1:] - 1] = END
    return tokens, text_offsets


def ngrams_ending_at(tokens: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a matrix whose rows are the `length` tokens ending at each index in `ends`."""
    return np.column_stack(
        [tokens[ends - offset] for offset in reversed(range(length))]
    )


def ngram_keys(words: np.ndarray) -> np.ndarray:
    """Compute the n-gram key for each row of a matrix of word keys."""
    if words.shape[1] == 1:
        return words[:, 0]
    bigram_keys = (words[:, -2] & WORD_BITS) | (row_hashes(words[:, -2:]) & ~WORD_BITS)
    return (
        bigram_keys
        if words.shape[1] == 2
        else (bigram_keys & _PAIR_BITS) | (row_hashes(words) & ~_PAIR_BITS)
    )


def assign_partitions(words: np.ndarray, num_partitions: int) -> np.ndarray:
    """Partition n-grams by their second-to-last word, co-locating them with their suffixes.

    Unigrams are partitioned by the word itself.
    """
    return ((words[:, -2:][:, 0] >> 56) + 128) * num_partitions >> 8


def partition_key_range(partition_id: int, num_partitions: int) -> KeyRange:
    """Return the inclusive range of n-gram keys covered by a partition."""
    start, stop = (
        (-(-256 * i // num_partitions) - 128) << 56
        for i in (partition_id, partition_id + 1)
    )
    return start, stop - 1


def indices_in_range(gram_keys: np.ndarray, keys: KeyRange) -> np.ndarray:
    """Return the indices of the `gram_keys` that fall within the inclusive range `keys`."""
    return np.flatnonzero((gram_keys >= keys[0]) & (gram_keys <= keys[1]))


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket keys by the bits below `WORD_BITS`, so that frequent words do not cause skew."""
    return ((keys >> 24) & 0xFFFFFFFF) * buckets >> 32


def _hash_words(content: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))
    keys = sizes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys = _mix64(
        keys + (uint64_view[starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip"))
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        chunks = uint64_view[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        keys[pending] = _mix64(keys[pending] + chunks)
        pending = pending[remaining_bytes > 8]
    long_words = (
        content[start : start + size]
        for start, size in zip(starts[pending], sizes[pending])
    )
    keys[pending] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(pending)
    )
    return keys.view(np.int64)


def _mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place. Each input bit flips about half the output bits."""
    keys ^= keys >> 30
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys
