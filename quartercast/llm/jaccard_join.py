"""Jaccard similarity self-join on word shingles, with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Deduplicate identical texts and compute a MinHash signature for each.
2. Generate candidates from texts that match on an LSH band, and group them into bounded-size tiles (see `tiles`).
3. Compare signatures incrementally within each tile. A pair is pruned once its posterior probability of reaching the
   threshold falls below the tolerance.
4. Join the full texts for the remaining pairs only, and verify them by comparing their complete shingle sets.
5. Emit link counts and a spanning forest per tile instead of pairs, then cluster with connected components.

Texts in oversized buckets first go through steps 3 and 4 against one central text, their *anchor*. Those that pass step
3 form a *family*, and those similar enough in step 4 form its *core*. Jaccard distance satisfies the triangle
inequality, so all texts in a core are linked and their links are only counted. The remaining members are compared with
the whole family once rather than once per band, using their few differences from the family's common shingles rather
than their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from quartercast.llm import minhash
from quartercast.llm.batches import map_texts
from quartercast.llm.columns import text_key, text_or_empty
from quartercast.llm.frames import with_struct_fields_by_text
from quartercast.llm.tiles import MAX_TEXTS_PER_BLOCK, LshBuckets, map_tiles
from quartercast.operators.components import connected_components
from quartercast.operators.skew import lookup_join, salted_join, unique_column_name
from quartercast.scratch import materialize_as_table

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5
FALSE_NEGATIVE_TOLERANCE = 1e-7


def _row_key(text_hash: Column, doc_id: Column) -> Column:
    """Build a non-null join key from a text hash and ID. Unlike `text_key`, it distributes duplicate texts evenly."""
    return concat(text_hash, coalesce(doc_id.cast("string"), lit("")).cast("binary"))


def _compute_text_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct text with its minimum `doc_id`, `copies` count, signature and a unique `node` ID."""
    signature_struct = map_texts(
        lambda texts: minhash.compute_signatures(texts, shingle_words),
        "signature binary, shingles long",
    )
    deduplicated = (
        docs.select(
            text_key().alias("text_key"), "doc_id", signature_struct.alias("signed")
        )
        .groupBy("text_key", "signed.signature", "signed.shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    nodes = materialize_as_table(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )
    return nodes.withColumn("row_key", _row_key(col("text_key"), col("doc_id")))


def _prune_tiles(
    tiles: DataFrame, find_pairs: minhash.PairFinder, plan: minhash.ComparisonPlan
) -> DataFrame:
    """Return the tile rows that still belong to a candidate pair after pruning."""
    candidates = map_tiles(
        tiles,
        lambda tile: minhash.rows_to_verify(tile, find_pairs(tile, plan)),
        tiles.schema,
    )
    return materialize_as_table(candidates)


def _join_texts(
    candidates: DataFrame,
    docs: DataFrame,
    join_fn: Callable[..., DataFrame] = salted_join,
) -> DataFrame:
    """Add `text` to each candidate. Deduplication sorts the texts, so `join_fn` first filters to the required ones."""
    keyed = docs.select(
        _row_key(text_key(), col("doc_id")).alias("row_key"),
        text_or_empty().alias("text"),
    )
    candidate_texts = join_fn(
        keyed,
        materialize_as_table(candidates.select("row_key").distinct()),
        ["row_key"],
        "left_semi",
    )
    return candidates.join(candidate_texts.dropDuplicates(["row_key"]), "row_key").drop(
        "row_key"
    )


def _find_cores(
    docs: DataFrame, anchor_candidates: DataFrame, plan: minhash.ComparisonPlan
) -> DataFrame:
    """Return each `node` that matches its anchor, with its `core` (smallest member node) and `links` within that core."""
    candidates = _join_texts(anchor_candidates, docs, lookup_join)
    schema = "node long, anchor long, copies long"
    matches = materialize_as_table(
        map_tiles(candidates, lambda tile: minhash.match_to_anchor(tile, plan), schema)
    )
    totals = matches.groupBy("anchor").agg(
        F.min("node").alias("core"), F.sum("copies").alias("total")
    )
    cores = lookup_join(matches, totals, ["anchor"]).selectExpr(
        "node", "core", "total - copies AS links"
    )
    return materialize_as_table(cores.filter("links > 0"))


def _summarize_links(
    docs: DataFrame, buckets: LshBuckets, core_similarity: float
) -> DataFrame:
    """Return (node, root, links) rows covering both the links within cores and those verified in tiles."""
    plan = buckets.plan
    empty_df = buckets.texts.limit(0)
    families = empty_df.selectExpr("node", "node AS family")
    cores = empty_df.selectExpr("node", "node AS core", "0L AS links")
    if not buckets.crowded.isEmpty():
        anchor_candidates = _prune_tiles(
            buckets.anchor_tiles(), minhash.hopeful_pairs, plan
        )
        families = anchor_candidates.filter(col("role") == minhash.RIGHT).selectExpr(
            "node", "-1 - anchor AS family"
        )
        cores = _find_cores(
            docs, anchor_candidates, plan._replace(threshold=core_similarity)
        )
    candidates = _join_texts(
        _prune_tiles(buckets.tiles(families, cores), minhash.open_pairs, plan), docs
    )
    verified = map_tiles(
        candidates,
        lambda tile: minhash.summarize_links(tile, plan),
        "node long, root long, links long",
    )
    summaries = verified.unionByName(cores.withColumnRenamed("core", "root"))
    return materialize_as_table(
        summaries.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )


def _find_duplicate_clusters(
    docs: DataFrame,
    plan: minhash.ComparisonPlan,
    block_texts: int,
    *,
    count_links: bool,
) -> DataFrame:
    """Map each distinct text to `head`, the `doc_id` and `text_key` of its cluster's representative.

    Also returns `n_links` if `count_links` is set. A link to the anchor is enough for cluster membership, but counting
    a text as linked to the whole core requires it to be within half the threshold distance of the anchor.
    """
    texts = _compute_text_signatures(docs, plan.shingle_words)
    core_similarity = (1 + plan.threshold) / 2 if count_links else plan.threshold
    summaries = _summarize_links(
        docs, LshBuckets(texts, plan, block_texts), core_similarity
    )
    roots = connected_components(summaries.filter("root < node"))

    sort_key = struct(isnull("doc_id").alias("is_anonymous"), "doc_id", "text_key")
    linked = materialize_as_table(
        summaries.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
        .join(texts, "node")
        .select(
            "node",
            "links",
            coalesce("root", "node").alias("root"),
            sort_key.alias("own"),
        )
    )
    representatives = linked.groupBy("root").agg(F.min("own").alias("head"))
    clusters = texts.join(
        lookup_join(linked, representatives, ["root"]), "node", "left"
    ).select(
        "text_key",
        coalesce("head", sort_key).alias("head"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    return clusters if count_links else clusters.drop("n_links")


def jaccard_join(
    docs: DataFrame,
    *,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = FALSE_NEGATIVE_TOLERANCE,
    block_texts: int = MAX_TEXTS_PER_BLOCK,
) -> DataFrame:
    """Add `class_id` and `n_links`, the number of other rows with a Jaccard similarity of at least `threshold`.

    `class_id` is the smallest `doc_id` in the row's cluster (connected component), or null if all its IDs are null.
    Every link is verified against the 64-bit hashes of all shingles. The false negative rate is on the order of
    `tolerance` for pairs exactly at the threshold, and far lower for more similar pairs. `block_texts` bounds the work
    per task and does not affect the result.

    All rows are preserved, and duplicate rows are linked like any other identical texts. A text shorter than a shingle
    is a single shingle. Null texts and texts without words are all treated as identical. `docs` is read multiple times.
    """
    plan = minhash.plan_comparison(threshold, shingle_words, tolerance)
    clusters = _find_duplicate_clusters(docs, plan, block_texts, count_links=True)
    per_text = clusters.select(
        "text_key", col("head.doc_id").alias("class_id"), "n_links"
    )
    return with_struct_fields_by_text(docs, per_text, lambda row: row)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = FALSE_NEGATIVE_TOLERANCE,
    block_texts: int = MAX_TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one unmodified row per `jaccard_join` cluster: the one with the smallest `doc_id`.

    Null IDs sort last, and ties are broken by text hash. Among rows with the same ID and text, an arbitrary one is kept.
    """
    plan = minhash.plan_comparison(threshold, shingle_words, tolerance)
    clusters = _find_duplicate_clusters(docs, plan, block_texts, count_links=False)
    key_col = unique_column_name("_row_key", docs)
    representative_key = _row_key(col("text_key"), col("head.doc_id"))
    representatives = clusters.filter("text_key = head.text_key").select(
        representative_key.alias(key_col)
    )
    deduplicated = docs.withColumn(
        key_col, _row_key(text_key(), col("doc_id"))
    ).dropDuplicates([key_col])
    return deduplicated.join(representatives, key_col, "left_semi").drop(key_col)
