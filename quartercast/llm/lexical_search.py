"""Ranked lexical search by pipelined term partitioning (Moffat et al., 2007), using integer BM25 scores.

Terms are partitioned into tiers (the `owner` column) by document frequency. Queries (items) are batched into *bundles*
that pass through the tiers, rarest terms first, with a sparse accumulator: the partial score of each document matched
so far. Each tier is cogrouped with the incoming bundles and adds the contributions of its terms. The last tier holds
the terms that occur in nearly every document, and selects the top documents instead of emitting dense accumulators.

Every posting list is also split by *shard*, a few megabytes of documents, and a bundle has one accumulator per shard.
This bounds the size of each cogroup however common a term is. Nothing is pruned, and integer addition is exact in any
order, so the ranking does not depend on the partitioning. The texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    row_number,
    sequence,
    struct,
)

from quartercast.llm import batches
from quartercast.llm.columns import text_or_empty
from quartercast.operators.skew import lookup_join, add_global_row_number
from quartercast.scratch import materialize_as_table

TERM_TIER_CUTOFFS = (
    1 / 256,
    1 / 16,
)  # document frequency ratios above which a term moves to the next tier
ITEMS_PER_BUNDLE = 256
SHARD_DOCUMENTS = 8192
SHARD_BYTES = 4 << 20
MAX_CONTRIBUTIONS_PER_STEP = 1 << 19  # score contributions accumulated per chunk
TERM_MARKS = (
    1 << 24
)  # size in bits of the filter used to skip indexing terms that occur in no query

# UTF-8 byte lookup: lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_TERM_TRANSLATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)
_POSTING_DTYPE = np.dtype([("document", "<u2"), ("occurrences", "<u4")])
_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "documents": pa.int64(),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)
_INDEX_SCHEMA = "shard long, term string, documents long, postings binary, doc_ids array<long>, lengths array<long>"
_ACCUMULATOR_SCHEMA = "shard long, bundle long, cells binary, scores binary"


class _CorpusStats(NamedTuple):
    documents: int  # number of documents with at least one term
    terms: int  # total number of terms, including repeats


def _split_terms(texts: pa.Array) -> batches.TokenizedTexts:
    texts = pa.concat_arrays([texts])  # Copy so that the buffer holds only these texts
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(_TERM_TRANSLATION_TABLE[np.frombuffer(data, np.uint8)])
    return batches.split_words(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
    )


def _term_filter_bits(terms: pa.Array) -> np.ndarray:
    return (batches.hash_strings(terms) % TERM_MARKS).astype(np.int64)


def _count_item_terms(items: DataFrame) -> DataFrame:
    """Return the term frequency (`repeats`) and term filter bit index (`mark`) for each `item_no` and `term`."""

    def count_terms(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_text_batches(arrow_batches):
            tokens = _split_terms(batch["text"])
            row_indices, term_ids, term_freqs = batches.count_distinct_pairs(
                tokens.owners, tokens.ids
            )
            term_columns = {
                "term": tokens.vocabulary.take(term_ids),
                "mark": _term_filter_bits(tokens.vocabulary)[term_ids],
            }
            yield pa.record_batch(
                {
                    "item_no": batch["item_no"].take(row_indices),
                    **term_columns,
                    "repeats": term_freqs,
                }
            )

    partial_counts = items.select("item_no", "text").mapInArrow(
        count_terms, "item_no long, term string, mark long, repeats long"
    )
    return partial_counts.groupBy("item_no", "term", "mark").agg(
        F.sum("repeats").alias("repeats")
    )


def _broadcast_term_filter(item_terms: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap (`TERM_MARKS` bits) of the query terms. False positives are harmless."""
    bitmap_words = item_terms.groupBy(expr("mark div 64").alias("word")).agg(
        expr("bit_or(1L << mark % 64) AS bits")
    )
    collected = bitmap_words.toArrow()
    bitmap = np.zeros(TERM_MARKS // 64, np.int64)
    bitmap[collected["word"].to_numpy()] = collected["bits"].to_numpy()
    return item_terms.sparkSession.sparkContext.broadcast(bitmap)


def _build_shard_index(
    rows: pa.RecordBatch, shard: int, bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a metadata row (null term) listing the documents by ascending id, then a postings row per filtered term."""
    rows = rows.sort_by("doc_id")
    tokens = _split_terms(rows["text"])
    metadata = {"doc_ids": rows["doc_id"].to_pylist(), "lengths": tokens.counts}
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "documents": np.count_nonzero(tokens.counts), **metadata}],
        _INDEX_ARROW_SCHEMA,
    )

    bit_indices = _term_filter_bits(tokens.vocabulary)
    passes_filter = (bitmap[bit_indices // 64] >> bit_indices % 64 & 1).astype(bool)[
        tokens.ids
    ]
    term_ids, doc_indices, term_freqs = batches.count_distinct_pairs(
        tokens.ids[passes_filter], tokens.owners[passes_filter]
    )
    postings = np.rec.fromarrays([doc_indices, term_freqs], dtype=_POSTING_DTYPE)
    unique_term_ids, doc_freqs = np.unique(term_ids, return_counts=True)
    packed = batches.pack_binary_array(postings, doc_freqs)
    nulls = pa.nulls(len(unique_term_ids), pa.list_(pa.int64()))
    columns = [
        np.full(len(unique_term_ids), shard),
        tokens.vocabulary.take(unique_term_ids),
        doc_freqs,
        packed,
        nulls,
        nulls,
    ]
    yield pa.record_batch(columns, schema=_INDEX_ARROW_SCHEMA)


def _build_inverted_index(
    docs: DataFrame, term_filter: Broadcast, shard_documents: int
) -> DataFrame:
    def index_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shards = batches.slice_text_batches(
            arrow_batches, SHARD_BYTES, least_bytes=SHARD_BYTES // shard_documents
        )
        for shard, rows in enumerate(shards, TaskContext.get().partitionId() << 32):
            yield from _build_shard_index(rows, shard, term_filter.value)

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(index_partition, _INDEX_SCHEMA)


def _build_term_requests(
    item_terms: DataFrame,
    postings: DataFrame,
    corpus: _CorpusStats,
    owner_shares: Sequence[float],
    bundle_items: int,
) -> DataFrame:
    """For each `term` and `bundle`, return the tier (`owner`) and each query's `slot` and `weight` (`askers`)."""
    doc_freq = col("holders")
    item_no = col("item_no")
    doc_freqs = postings.groupBy("term").agg(F.sum("documents").alias("holders"))
    idf = floor(1000 * log((2 * corpus.documents + 2) / (2 * doc_freq + 1)))
    tier = sum(
        ((doc_freq > cutoff * corpus.documents).cast("int") for cutoff in owner_shares),
        lit(0),
    )
    query_entry = struct(
        (item_no % bundle_items).alias("slot"), (idf * col("repeats")).alias("weight")
    )
    weighted = lookup_join(
        item_terms, materialize_as_table(doc_freqs), ["term"]
    ).filter(idf > 0)
    grouped = weighted.groupBy(
        "term", floor(item_no / bundle_items).alias("bundle"), tier.alias("owner")
    )
    return grouped.agg(collect_list(query_entry).alias("askers"))


def _accumulate_scores(
    accumulator: pa.Table, tier_rows: pa.Table, corpus: _CorpusStats, bundle_items: int
) -> tuple[np.ndarray, pa.Array]:
    """Add one tier's contributions for one bundle and shard. Return the `[slot, document]` scores and document ids."""
    metadata, tier_rows = (
        tier_rows.filter(predicate(tier_rows["postings"]))
        for predicate in (pc.is_null, pc.is_valid)
    )
    lengths = metadata["lengths"][0].as_py()
    length_norms = np.array(
        [
            100 - 25 + 25 * length * corpus.documents // corpus.terms
            for length in lengths
        ]
    )
    scores = np.zeros(bundle_items * len(lengths), np.int64)
    scores[batches.unpack_binary_array(accumulator["cells"], np.int32)] = (
        batches.unpack_binary_array(accumulator["scores"], np.int64)
    )

    postings = batches.unpack_binary_array(tier_rows["postings"], _POSTING_DTYPE)
    counts = tier_rows["documents"].to_numpy()
    doc_indices = postings["document"].astype(np.int64)
    term_freqs = postings["occurrences"].astype(np.int64)
    saturated_tf = (
        1_000_000_000
        * term_freqs
        // (1000 * term_freqs + 12 * length_norms[doc_indices])
    )

    query_entries = tier_rows["askers"].combine_chunks()
    slots, weights = (field.to_numpy() for field in query_entries.flatten().flatten())
    term_indices = pc.list_parent_indices(query_entries).to_numpy()
    starts = batches.start_offsets(counts)[term_indices]
    counts = counts[term_indices]
    for chunk in batches.slice_by_weight(counts, MAX_CONTRIBUTIONS_PER_STEP):
        posting_indices = batches.concat_ranges(starts[chunk], counts[chunk])
        flat_indices = (
            np.repeat(slots[chunk] * len(lengths), counts[chunk])
            + doc_indices[posting_indices]
        )
        np.add.at(
            scores,
            flat_indices,
            np.repeat(weights[chunk], counts[chunk]) * saturated_tf[posting_indices],
        )
    return scores.reshape(bundle_items, -1), metadata["doc_ids"][0].values


def _top_k_per_slot(scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot and document indices of each slot's `top` positive scores. Ties go to the earlier document."""
    kth = max(scores.shape[1] - top, 0)
    threshold = np.maximum(np.partition(scores, kth, axis=1)[:, kth, None], 1)
    is_above = scores > threshold
    is_tied = scores == threshold
    return np.nonzero(
        is_above
        | is_tied
        & (is_tied.cumsum(axis=1) <= top - is_above.sum(axis=1, keepdims=True))
    )


def _score_bundles(
    tiered_index: DataFrame,
    num_tiers: int,
    corpus: _CorpusStats,
    bundle_items: int,
    top: int,
) -> DataFrame:
    """Score every bundle against each tier in turn, and return each item's top documents per shard."""

    def update_accumulator(
        key: tuple[pa.Scalar, ...], accumulator: pa.Table, tier_rows: pa.Table
    ) -> pa.Table:
        scores = _accumulate_scores(accumulator, tier_rows, corpus, bundle_items)[
            0
        ].ravel()
        nonzero_indices = np.flatnonzero(scores).astype(np.int32)
        sparse = {
            "cells": [nonzero_indices.tobytes()],
            "scores": [scores[nonzero_indices].tobytes()],
        }
        return pa.table(
            {"shard": [key[0].as_py()], "bundle": [key[1].as_py()], **sparse}
        )

    def select_top_documents(
        key: tuple[pa.Scalar, ...], accumulator: pa.Table, tier_rows: pa.Table
    ) -> pa.Table:
        scores, doc_ids = _accumulate_scores(
            accumulator, tier_rows, corpus, bundle_items
        )
        slots, doc_indices = _top_k_per_slot(scores, top)
        item_nos = key[1].as_py() * bundle_items + slots
        return pa.table(
            {
                "item_no": item_nos,
                "doc_id": doc_ids.take(doc_indices),
                "score": scores[slots, doc_indices],
            }
        )

    def cogroup_with_tier(accumulators: DataFrame, tier: int):
        tier_rows = tiered_index.filter(col("owner") == tier).drop("owner", "term")
        return accumulators.groupBy("shard", "bundle").cogroup(
            tier_rows.toDF(*tier_rows.columns).groupBy("shard", "bundle")
        )

    accumulators = tiered_index.sparkSession.createDataFrame(
        [], _ACCUMULATOR_SCHEMA
    ).limit(0)
    for tier in range(num_tiers - 1):
        accumulators = cogroup_with_tier(accumulators, tier).applyInArrow(
            update_accumulator, _ACCUMULATOR_SCHEMA
        )
    return cogroup_with_tier(accumulators, num_tiers - 1).applyInArrow(
        select_top_documents, "item_no long, doc_id long, score long"
    )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    top: int = 20,
    owner_shares: Sequence[float] = TERM_TIER_CUTOFFS,
    bundle_items: int = ITEMS_PER_BUNDLE,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Return the `top` documents scoring above 0 for each item (`item_id`, `text`): item_id, rank, doc_id and score.

    A term is a run of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. Let `N` be the
    number of documents, `L` their total length in terms, `df` a term's document frequency, and `tf` its frequency in a
    document of length `n`. Each occurrence of the term in the item adds `w * (10**9 * tf // (1000 * tf + 12 * m))` to
    that document's score, where `w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))` and `m = 75 + 25 * n * N // L`.

    Ties are broken by ascending `doc_id`, nulls last. Rows of `docs` are not deduplicated; those with a null text or
    no terms are excluded from both results and corpus statistics. Rows of `items` with the same id, null included, are
    merged into one item made of their distinct texts. Items without matches produce no rows, and the result is empty
    if either input is. Other columns are ignored. The remaining parameters control partitioning and do not affect the
    result.
    """
    if (
        top < 1
        or not 1 <= shard_documents <= 1 << 15
        or not 1 <= bundle_items <= 1 << 15
    ):
        raise ValueError(
            "top must be positive, and shard_documents and bundle_items between 1 and 32,768"
        )
    item_texts = items.select(
        struct("item_id").alias("item"), text_or_empty().alias("text")
    ).distinct()
    item_lookup = add_global_row_number(
        item_texts.select("item").distinct(), ["item"], "item_no"
    )
    item_lookup = item_lookup.withColumn("item_no", col("item_no") - 1)
    item_terms = materialize_as_table(
        _count_item_terms(lookup_join(item_texts, item_lookup, ["item"]))
    )

    index = materialize_as_table(
        _build_inverted_index(docs, _broadcast_term_filter(item_terms), shard_documents)
    )
    postings = index.filter(isnotnull("term"))
    shard_metadata = index.filter(isnull("term"))
    shard_length = aggregate(
        "lengths", lit(0).cast("long"), lambda acc, length: acc + length
    )
    corpus = _CorpusStats(
        *shard_metadata.agg(F.sum("documents"), F.sum(shard_length).alias("terms"))
        .fillna(0)
        .first()
    )

    requests = materialize_as_table(
        _build_term_requests(item_terms, postings, corpus, owner_shares, bundle_items)
    )
    last_bundle = requests.agg(F.max("bundle")).first()[0]
    num_tiers = len(owner_shares) + 1
    shard_metadata = shard_metadata.withColumn(
        "bundle", explode(sequence(lit(0), lit(last_bundle).cast("long")))
    )
    shard_metadata = shard_metadata.withColumn(
        "owner", explode(lit(list(range(num_tiers))))
    )
    tiered_index = lookup_join(postings, requests, ["term"]).unionByName(
        shard_metadata, allowMissingColumns=True
    )

    rank_window = Window.partitionBy("item_no").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = _score_bundles(
        tiered_index, num_tiers, corpus, bundle_items, top
    ).withColumn("rank", row_number().over(rank_window))
    hits = lookup_join(
        materialize_as_table(ranked.filter(col("rank") <= top)),
        item_lookup,
        ["item_no"],
    )
    return hits.select("item.item_id", "rank", "doc_id", "score")
