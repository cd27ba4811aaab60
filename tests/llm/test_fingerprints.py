from __future__ import annotations

import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from quartercast.llm import fingerprints
from quartercast.llm.fingerprints import (
    estimate_containment,
    distinct_shingles,
    merge_sketches,
    merge_sketches_by_key,
    estimate_jaccard,
    compute_sketch,
)
from tests.building import create_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_passthrough_preserved,
    documents,
    make_sentence,
)

WORDS = plain.split_words(LONG_TEXT)


def slice_text(start: int, stop: int) -> str:
    return " ".join(WORDS[start:stop])


def compute_sketch_estimates(spark, pairs: list[tuple], k: int) -> list[tuple]:
    sketches_df = create_df(spark, pairs, "a string, b string").select(
        compute_sketch("a", k).alias("a"), compute_sketch("b", k).alias("b")
    )
    return sketches_df.select(
        estimate_jaccard("a", "b", k),
        estimate_containment("a", "b", k),
        distinct_shingles("a", k),
    ).collect()


def compute_exact_metrics(text_a: str, text_b: str) -> tuple:
    a = plain.shingles(text_a)
    b = plain.shingles(text_b)
    return plain.jaccard(a, b), len(a & b) / len(a), len(a)


def test_short_text_estimates_are_exact(spark):
    pairs = [
        (slice_text(0, 40), slice_text(20, 70)),
        (slice_text(5, 20), slice_text(0, 50)),
        ("a b", "a\tb"),
        ("x " * 99, "x x"),
    ]
    assert compute_sketch_estimates(spark, pairs, k=128) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_long_text_estimates_are_within_sampling_error(spark):
    overlapping = (slice_text(0, 9000), slice_text(3000, 12000))
    nested = (slice_text(0, 4000), slice_text(0, 12000))
    pairs = [overlapping, nested, (LONG_TEXT, make_sentence(1, 9000))]
    for (similarity, containment, distinct_count), pair in zip(
        compute_sketch_estimates(spark, pairs, k=512), pairs
    ):
        assert (similarity, containment) == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.07
        )
        assert distinct_count == pytest.approx(
            compute_exact_metrics(*pair)[2], rel=0.14
        )


def test_handles_missing_text_and_text_too_short_to_estimate_containment(spark):
    pairs = [(None, " "), (None, "a"), ("a", ""), ("a b c d e", LONG_TEXT)]
    assert compute_sketch_estimates(spark, pairs, k=4) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    chunks = [
        (key, slice_text(start, start + 104))
        for key in (1, None, None)
        for start in range(0, 2000, 100)
    ]
    sketches_df = documents(spark, [*chunks, (2, None)]).withColumn(
        "sketch", when(isnotnull("text"), compute_sketch("text"))
    )
    merged_col = merge_sketches(
        compute_sketch(lit(slice_text(0, 904))),
        compute_sketch(lit(slice_text(900, 2004))),
    )
    full_sketch, merged_sketch = (
        spark.range(1)
        .select(compute_sketch(lit(slice_text(0, 2004))), merged_col)
        .first()
    )
    assert len(full_sketch) == fingerprints.SKETCH_SIZE
    assert merged_sketch == full_sketch
    assert collect_sorted_rows(merge_sketches_by_key(sketches_df, ["doc_id"])) == [
        (None, full_sketch),
        (1, full_sketch),
        (2, []),
    ]
    assert merge_sketches_by_key(sketches_df.limit(0), ["doc_id"]).collect() == []


def test_sketch_holds_bottom_k_hashes_and_round_trips_through_fingerprint(spark):
    sketch_col = col("sketch")
    result_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "sketch", compute_sketch("text")
    )
    round_trip_col = fingerprints.from_fingerprint(
        fingerprints.to_fingerprint(sketch_col)
    )
    result_df = result_df.select(
        sketch_col, round_trip_col, fingerprints.hash_shingles("text")
    )
    assert "Python" not in get_physical_plan(result_df)
    for sketch, restored, hashes in result_df.collect():
        assert sketch == restored == sorted(set(hashes))[:128]


def test_equal_texts_have_equal_fingerprints_in_edge_case_rows(spark):
    result_df = fingerprints.with_fingerprints(
        documents(spark, EDGE_CASE_ROWS).withColumn("sketch", lit("old"))
    )
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_passthrough_preserved(
        result_df, rows, "sketch", "fingerprint", "distinct_shingles"
    )
    fingerprint_by_words = {
        (*plain.split_words(row.text),): row.fingerprint for row in rows
    }
    assert len({row.fingerprint for row in rows}) == len(fingerprint_by_words)
    assert fingerprint_by_words[()] == ""


def test_compares_two_text_columns_in_same_row(spark):
    rows = [
        (1, slice_text(0, 24), slice_text(0, 44)),
        (2, None, None),
        (3, slice_text(0, 24), None),
    ]
    docs_df = fingerprints.with_fingerprints(
        create_df(spark, rows, "doc_id long, text string, whole_text string")
    )
    similarity_df = fingerprints.with_sketch_similarity(
        fingerprints.with_fingerprints(docs_df, prefix="whole_"), "whole"
    )
    assert collect_sorted_rows(
        similarity_df, "doc_id", "near_whole", "contained_in_whole"
    ) == [(1, 0.5, 1), (2, 1, 1), (3, 0, 0)]
