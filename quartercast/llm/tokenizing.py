"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from quartercast.llm import batches

SEQUENCE_TOKENS = 4096
ID_BYTES = 4
WORD_CACHE_SIZE = 500_000  # per Python worker; about 80 MB
MAX_CACHED_WORD_LENGTH = 40

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,;:!?#*$%&]*)")
_PROBE_TEXT = f" Two  words,\tthen\n\nit's 12 3 more . {_LETTERS}.,;:!?#*$%& "


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [array("I", encoding.ids).tobytes() for encoding in encodings]


class _CachedWordEncoder:
    """Word-by-word encoder for tokenizers that split on whitespace and discard it. Several times faster than `_encode`.

    Previously seen words are read from a cache. On a cache miss, a word of Latin letters is normalized with a
    precomputed translation table and passed directly to the tokenizer's model. This bypasses the normalizer and
    pre-tokenizer, which cost more than the model itself.
    """

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, bytes]) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.remembered = cache
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = tokenizer.normalizer.normalize_str
        self.spelling = {
            ord(letter): "".join(part for part, _ in split(normalize(letter)))
            for letter in _LETTERS
        }

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Check that this encoder matches the tokenizer's output on a probe text that exercises every fast path."""
        if tokenizer.pre_tokenizer is None or tokenizer.normalizer is None:
            return False
        [encoded] = cls(tokenizer, {}).encode(pa.array([_PROBE_TEXT]))
        return (
            array("I", encoded).tolist()
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def _learn(self, word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            ids = array(
                "I", self.tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        elif match[2]:
            return b"".join(
                [
                    self.remembered.get(part) or self._learn(part)
                    for part in match.groups()
                ]
            )
        else:
            ids = array(
                "I",
                [
                    token.id
                    for token in self.model.tokenize(word.translate(self.spelling))
                ],
            ).tobytes()
        if (
            len(self.remembered) < WORD_CACHE_SIZE
            and len(word) <= MAX_CACHED_WORD_LENGTH
        ):
            self.remembered[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = batches.split_words(texts)
        get_cached = self.remembered.get
        encoded_vocab = [
            get_cached(word) or self._learn(word)
            for word in batches.as_numpy(words.vocabulary).tolist()
        ]
        encoded_words = pa.array(encoded_vocab, pa.binary()).take(words.ids)
        return pc.binary_join(
            batches.as_list_array(encoded_words, words.counts), b""
        ).to_pylist()


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split the result into chunks of at most `max_tokens`.

    Returns one row per chunk: `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document), `length`,
    and `ids` as little-endian uint32 values. `tokenizer_path` is a local `tokenizers` file, which is loaded and
    broadcast to the executors. Each input row is treated as a separate document, even if its id is null or duplicated.
    A null or empty text produces only `end_id`.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_cache = _CachedWordEncoder.suits(tokenizer)
    # Workers reuse broadcast values, so the word cache persists across tasks.
    state_bc = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].fill_null("")
        encoded = (
            _CachedWordEncoder(*state_bc.value).encode(texts)
            if use_cache
            else _encode(state_bc.value[0], texts.to_pylist())
        )
        documents = [ids + end_bytes for ids in encoded]
        token_counts = np.array([len(ids) // ID_BYTES for ids in documents])
        n_chunks = -(-token_counts // max_tokens)
        row_idx = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_idx = batches.concat_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = chunk_idx * max_tokens
        stops = np.minimum(starts + max_tokens, token_counts[row_idx])
        ids = [
            documents[row][start:stop]
            for row, start, stop in zip(row_idx, starts * ID_BYTES, stops * ID_BYTES)
        ]
        columns = [
            batch["doc_id"].take(row_idx),
            chunk_idx.astype(np.int32),
            starts,
            stops - starts,
            ids,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def tokenize_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs one task per core
        return map(tokenize_batch, batches.slice_text_batches(arrow_batches))

    input_df = docs.select(col("doc_id").cast("long"), "text")
    return input_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
