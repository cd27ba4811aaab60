from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from quartercast.llm import minhash
from quartercast.llm.jaccard_join import drop_near_duplicates, jaccard_join
from quartercast.llm.tiles import LshBuckets
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_passthrough_preserved,
    documents,
    make_sentence,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    cluster = [
        apply_random_edits(make_sentence(1, 150), 1 + seed % 4, seed)
        for seed in range(70)
    ]
    chain_words = make_sentence(2, 400).split()
    chain = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)
    ]  # Only adjacent windows are linked
    short_text_words = make_sentence(3, 14).split()
    near_threshold = [
        " ".join(short_text_words),
        " ".join(short_text_words[:12]),
        " ".join(short_text_words[3:]),
    ]  # Share 8 and 7 of 10 shingles
    shared_prefix_texts = [
        f"{make_sentence(4, 60)} {make_sentence(seed, 30)}" for seed in range(100, 130)
    ]
    extreme_length_texts = ["a b", "a  b", "a c", apply_random_edits(LONG_TEXT, 99, 0)]
    texts = [
        *cluster,
        *[cluster[0]] * 60,
        *chain,
        *near_threshold,
        *shared_prefix_texts,
        *extreme_length_texts,
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_links_and_components_match_brute_force_with_tiled_buckets(
    spark, no_broadcast, set_conf, rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    result_df = jaccard_join(
        documents(spark, rows).withColumn("n_links", lit("old")), block_texts=8
    )
    assert_rows(
        result_df.select("doc_id", "class_id", "n_links"),
        plain.similarity_components(rows),
    )
    assert_passthrough_preserved(result_df, result_df.take(3), "class_id", "n_links")


def test_keeps_exactly_one_row_per_component(spark, rows):
    result_df = drop_near_duplicates(documents(spark, rows), threshold=0.6)
    canonical_ids = {
        class_id for _, class_id, _ in plain.similarity_components(rows, 0.6)
    }
    assert_rows(
        result_df.select("doc_id"), [*((doc_id,) for doc_id in canonical_ids), (9005,)]
    )  # Two different texts share this ID
    assert set(collect_sorted_rows(result_df, "doc_id", "text")) <= set(rows)
    assert_passthrough_preserved(result_df, result_df.take(3))


@pytest.fixture
def tiled(monkeypatch) -> list:
    """Capture the output of ``LshBuckets.tiles`` for each join a test runs."""
    captured, original_tiles = [], LshBuckets.tiles

    def capture_tiles(buckets, *groups):
        captured.append(original_tiles(buckets, *groups))
        return captured[-1]

    monkeypatch.setattr(LshBuckets, "tiles", capture_tiles)
    return captured


def test_large_tight_cluster_is_counted_without_pairwise_comparison(spark, tiled):
    original = make_sentence(5, 400)
    cluster = [(seed, apply_random_edits(original, 1, seed)) for seed in range(3000)]
    result_df = jaccard_join(
        documents(spark, [*cluster, *cluster[:5], (-1, make_sentence(6, 400))])
    )
    assert_rows(
        result_df.groupBy("class_id", "n_links").count(), [(-1, 0, 1), (0, 3004, 3005)]
    )
    assert tiled[0].isEmpty()


def test_no_missing_or_spurious_links_at_cluster_core_boundaries(spark, tiled):
    original = make_sentence(7, 400)
    variant = apply_random_edits(
        original, 7, 999
    )  # Seeds a second cluster that shares buckets and some links with the first
    texts = [apply_random_edits(original, 1 + seed % 12, seed) for seed in range(72)]
    texts += [
        apply_random_edits(variant, 1 + seed % 3, seed) for seed in range(100, 130)
    ]
    rows = list(enumerate([original, *texts, *texts[:9]]))
    docs_df = documents(spark, rows)
    expected = plain.similarity_components(rows)

    assert_rows(
        jaccard_join(docs_df, block_texts=8).select("doc_id", "class_id", "n_links"),
        expected,
    )
    assert_rows(
        drop_near_duplicates(docs_df, block_texts=8).select("doc_id"),
        list({row[1:2] for row in expected}),
    )
    assert not any(tiles_df.filter("core != node").isEmpty() for tiles_df in tiled)


def test_loose_cluster_is_tiled_once_across_all_bands(spark, tiled):
    cluster = [
        (seed, apply_random_edits(make_sentence(7, 200), 2, seed))
        for seed in range(240)
    ]
    result_df = jaccard_join(documents(spark, cluster), block_texts=60)
    assert_rows(
        result_df.select("doc_id", "class_id", "n_links"),
        plain.similarity_components(cluster),
    )
    assert tiled[0].count() <= 240 * (240 // 60 + 1)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_posterior_matches_beta_distribution_tail():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**22 * (1 - similarity) ** 10
    assert minhash.posterior_at_least(0.8, 22, 32) == pytest.approx(
        density[similarity > 0.8].sum() / density.sum()
    )


def test_prunes_pair_at_first_step_with_posterior_below_tolerance():
    plan = minhash.plan_comparison(0.8, 5, tolerance=1e-7)
    min_matches = plan.min_matches[0]
    assert (
        minhash.posterior_at_least(0.8, min_matches - 1, 32)
        < 1e-7
        <= minhash.posterior_at_least(0.8, min_matches, 32)
    )

    signatures = np.zeros((4, minhash.NUM_HASHES), np.uint16)
    signatures[1, min_matches:32] = signatures[2, min_matches - 1 : 32] = signatures[
        3, 64:
    ] = 1
    _, right_indices = minhash.prune_pairs(
        signatures, np.zeros(3, int), np.arange(1, 4), plan.min_matches
    )
    assert right_indices.tolist() == [1]
    with pytest.raises(ValueError, match="cannot find"):
        minhash.plan_comparison(0.01, 5, tolerance=1e-7)


def test_signature_match_counts_have_binomial_mean_and_variance():
    texts = [
        " ".join(make_sentence(seed, 54).split()[:size])
        for seed in range(2000)
        for size in (54, 44)
    ]
    signatures = (
        minhash.compute_signatures(pa.array(texts), 5).field("signature").to_pylist()
    )
    hash_values = np.frombuffer(b"".join(signatures), np.uint16).reshape(
        -1, 2, minhash.NUM_HASHES
    )
    match_counts = (hash_values[:, 0] == hash_values[:, 1]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128 * 0.8, abs=0.4)
    assert match_counts.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.12)
