"""Quality filtering with count-based heuristics and a likelihood ratio of trusted text to the raw corpus.

Unigrams and bigrams are hashed into buckets. Their counts give one multinomial for the trusted documents and one for
the whole corpus (as in Xie et al., 2023). A document's `log_ratio` is the log-likelihood ratio of the two, divided by
its number of n-grams. It is compared with a fixed threshold, so no random sampling is involved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quartercast.llm import batches
from quartercast.llm.columns import text_or_empty
from quartercast.llm.frames import with_struct_fields

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def _ngram_buckets(
    hashes: np.ndarray, text_indices: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each unigram and bigram."""
    bigrams, positions = batches.hash_ngrams(hashes, text_indices, 2)
    return (np.append(hashes, bigrams) % buckets).astype(np.int64), np.append(
        text_indices, text_indices[positions]
    )


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams of all texts per hash bucket. Each partition is pre-aggregated before the shuffle."""

    def count_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for rows in batches.slice_text_batches(arrow_batches):
            words = batches.split_words(rows["text"])
            totals += np.bincount(
                _ngram_buckets(words.hashes(), words.owners, buckets)[0],
                minlength=buckets,
            )
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ngrams": totals[nonempty_buckets]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        bucket_counts["bucket"].to_numpy(), bucket_counts["ngrams"].to_numpy(), buckets
    )


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    *,
    buckets: int = 1 << 17,
    smoothing: float = 3.0,
) -> np.ndarray:
    """Return, per bucket, the log ratio of its probability in the `trusted` texts to that in the `raw` texts.

    Both multinomials get the same additive smoothing, equal to `smoothing` trusted n-grams per bucket, so an n-gram too
    rare to be expected in the trusted texts is neutral. If either table has no words, all log ratios are 0.
    """
    trusted_counts = count_ngrams(trusted, buckets)
    raw_counts = count_ngrams(raw, buckets)
    if not (trusted_counts.any() and raw_counts.any()):
        return np.zeros(buckets)
    return np.log(
        (trusted_counts + smoothing)
        / (raw_counts * trusted_counts.sum() / raw_counts.sum() + smoothing)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    deduped_text_indices, *_ = batches.count_distinct_pairs(
        text_indices, lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _in_repeated_window(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    window_hashes, positions = batches.hash_ngrams(hashes, text_indices, REPEAT_WINDOW)
    repeat_starts = positions[
        pd.Index(batches.combine(window_hashes, text_indices[positions])).duplicated(
            keep=False
        )
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return is_repeated


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_log_ratio: float = -0.2,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add count metrics computed over each full text, plus `log_ratio`, `base_failed` and `kept`.

    The counts are `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`, the non-blank lines
    that duplicate an earlier line; and `n_repeat_words`, the words in any 8-gram that the text contains more than once.
    `base_failed` flags texts with too few words or too many repeated words. `kept` flags the remaining texts whose
    `log_ratio` is at least `min_log_ratio`.

    Rows are evaluated independently, so duplicates get identical results and no row is dropped. A null text is treated
    as empty: all metrics are 0, and it fails. A value exactly at a threshold passes.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = batches.split_words(texts)
        ratios = broadcast_ratios.value
        hashes = words.hashes()
        counts = [
            words.counts,
            words.totals(words.look_up(pc.utf8_length(words.vocabulary))),
            words.totals(
                words.look_up(
                    pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
                )
            ),
            _count_duplicate_lines(texts),
            words.totals(_in_repeated_window(hashes, words.owners)),
        ]
        buckets, text_indices = _ngram_buckets(hashes, words.owners, len(ratios))
        log_ratio = np.bincount(text_indices, ratios[buckets], len(texts)) / np.maximum(
            2 * words.counts - 1, 1
        )
        return batches.as_struct(
            **{name: n.astype(np.int64) for name, n in zip(COUNT_COLUMNS, counts)},
            log_ratio=log_ratio,
        )

    result_schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "log_ratio double"]
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("log_ratio") >= min_log_ratio),
    }
    return with_struct_fields(
        docs, batches.map_texts(compute_metrics, result_schema)
    ).withColumns(flag_columns)
