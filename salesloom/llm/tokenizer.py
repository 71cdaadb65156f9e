"""Batch tokenization using a tokenizer file from the `tokenizers` library.

Subword tokenizers do not merge across words, and a batch has about 12 times as many words as
distinct words. Texts are therefore split at word boundaries, each distinct fragment is encoded
once, and the token IDs are reassembled. If this changes the IDs of a probe text, the encoder falls
back to encoding whole texts.
"""

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesloom.errors import SalesloomError
from salesloom.llm.words import split_at_offsets, text_bytes, slice_by_text_bytes

_PROBE_TEXT = (
    "It's 7 o'clock.\nÉtés  chauds,\n\n 2024!! Naïve\u00a0 x7y a.b <tag> ΟΔΟΣ  \tend. "
)

# Alphabetic fragments are batched into a single tokenizer call, separated by a digit.
_PLAIN_FRAGMENT = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_FRAGMENT_SEPARATOR = "7"
_FRAGMENTS_PER_CALL = 200

_SLICE_BYTES = 4 << 20
_MAX_CACHE_ENTRIES = 300_000


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition that is serialized with tasks, so executors need no file access."""

    name: str
    definition: str

    @property
    def version(self) -> str:
        """The name plus a content hash, so editing the file changes the version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )


def read_tokenizer(name: str, directory: str | None = None) -> TokenizerFile:
    """Read `name`.json from `directory`, defaulting to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SalesloomError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return TokenizerFile(name, Path(directory, f"{name}.json").read_text("utf-8"))


class Encoder:
    """Per-task tokenizer wrapper with special tokens, padding and truncation disabled."""

    def __init__(self, file: TokenizerFile):
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids(_FRAGMENT_SEPARATOR)[-1:]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        self._known = pa.array([], pa.large_string())
        self._known_ids = self._each(self._known)
        self.splits_at_words = self._gathered(pa.array([probe])).to_pylist() == [
            self._ids(probe)
        ]

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, pa.LargeListArray]]:
        """Yield batch slices with the token IDs of each `text`. Null text produces no tokens."""
        encode_texts = self._gathered if self.splits_at_words else self._each
        for chunk in slice_by_text_bytes([batch], _SLICE_BYTES):
            yield chunk, encode_texts(chunk["text"].fill_null(""))
        # Workers are reused, and would otherwise keep their peak memory through later stages.
        pa.default_memory_pool().release_unused()

    def _gathered(self, texts: pa.Array) -> pa.LargeListArray:
        fragments, text_offsets = _split_into_fragments(texts)
        dict_encoded = fragments.view(pa.large_string()).dictionary_encode()
        token_ids = self._looked_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            token_ids.offsets.to_numpy()[text_offsets], token_ids.values
        )

    def _looked_up(self, fragments: pa.Array) -> pa.LargeListArray:
        """Encode distinct fragments, caching those seen first as they tend to be most frequent."""
        cache_indices = (
            pc.index_in(fragments, self._known).fill_null(-1).to_numpy().copy()
        )
        is_plain = pc.match_substring_regex(fragments, _PLAIN_FRAGMENT).to_numpy(False)
        plain_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_plain, ~is_plain)
        )
        cache_misses = np.concatenate([plain_misses, other_misses])
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        encoded_misses = self._many_at_once(fragments.take(plain_misses)), self._each(
            fragments.take(other_misses)
        )
        token_ids = pa.concat_arrays([self._known_ids, *encoded_misses])
        if len(self._known) < _MAX_CACHE_ENTRIES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, fragments.take(cache_misses)]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _many_at_once(self, words: pa.Array) -> pa.LargeListArray:
        batched_texts = (
            _FRAGMENT_SEPARATOR.join(
                words[start : start + _FRAGMENTS_PER_CALL].to_numpy(False)
            )
            + _FRAGMENT_SEPARATOR
            for start in range(0, len(words), _FRAGMENTS_PER_CALL)
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(self._ids, batched_texts)), np.uint32
        )
        is_separator = np.isin(token_ids, self._divider)
        if is_separator.sum() != len(words):
            return self._each(words)
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return pa.LargeListArray.from_arrays(offsets, token_ids[~is_separator])

    def _each(self, texts: pa.Array) -> pa.LargeListArray:
        return pa.array(
            map(self._ids, texts.to_numpy(False)), pa.large_list(pa.uint32())
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_into_fragments(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts at word boundaries and return the fragments and each text's offset into them.

    Splits occur before the last space in a whitespace run, before a newline that follows a visible
    ASCII character, and before common punctuation that follows an ASCII or Latin-1 letter.
    """
    content, offsets = text_bytes(texts)

    def match_bytes(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(b in byte_values for b in range(256))), np.bool_
        )

    data = np.frombuffer(content, np.uint8)
    may_be_space = match_bytes(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
    is_letter = match_bytes(bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)))
    is_boundary = np.zeros(len(data), np.bool_)
    is_boundary[:-1] = (data[:-1] == 0x20) & ~may_be_space[1:]
    is_boundary[1:] |= (data[1:] == 0x0A) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_punctuation = match_bytes(b".,!?;:#*$%&")
    is_boundary[1:] |= is_punctuation[1:] & is_letter[:-1]
    is_boundary[2:] |= (
        is_punctuation[2:] & (data[:-2] == 0xC3) & ((data[1:-1] | 0x20) != 0xB7)
    )
    is_boundary[offsets[offsets < len(data)]] = True
    fragment_starts = np.flatnonzero(is_boundary)
    return split_at_offsets(data, fragment_starts), np.searchsorted(
        fragment_starts, offsets
    )
