"""Vectorized tokenization and hashing for batches of texts, run inside tasks without a Python loop over the words.

Arrow batches are processed in slices of a few megabytes, so a task's memory use depends only on its longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding their first element, is at most `limit`."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(weights)])
    )


def slice_text_batches(
    arrow_batches: Iterator[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    *,
    least_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `slice_bytes` of `text`, counting each row as at least `least_bytes`."""
    for batch in arrow_batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), least_bytes
        )
        yield from (batch[part] for part in slice_by_weight(sizes, slice_bytes))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply a kernel that returns one value per text as an Arrow UDF. Null texts are passed as empty strings."""

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        parts = slice_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays([kernel(texts[part]) for part in parts])

    return apply(text)


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def pack_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Like `as_list_array`, but pack each list into one binary value, so Spark does no per-element work."""
    offsets = pa.py_buffer(
        np.append(0, np.cumsum(counts) * values.itemsize).astype(np.int32)
    )
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def unpack_binary_array(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Unpack the values of all rows into one flat array."""
    return np.frombuffer(b"".join(as_numpy(packed)), dtype)


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, given the segment lengths."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    return np.arange(counts.sum()) + np.repeat(starts - start_offsets(counts), counts)


def count_distinct_pairs(
    group_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of small integers, and the count of each pair."""
    keys, counts = np.unique(group_ids.astype(np.int64) << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_numpy(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = first * _ODD_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed + second.astype(np.uint64, copy=False)


def hash_ngrams(
    hashes: np.ndarray, group_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each n-gram of `width` words that lies within a single group."""
    count = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:count]
    for shift in range(1, width):
        ngram_hashes = combine(ngram_hashes, hashes[shift : shift + count])
    starts = np.flatnonzero(
        group_ids[:count] == group_ids[width - 1 : width - 1 + count]
    )
    return ngram_hashes[starts], starts


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    vocabulary: pa.Array  # the distinct words
    ids: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # index of the text that each word belongs to
    counts: np.ndarray  # word count of each text

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts))

    def look_up(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry into one value per word."""
        return as_numpy(vocabulary_values)[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_ids,
        np.bincount(text_ids, minlength=len(texts)),
    )
