from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from quartercast.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_log_ratios,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passthrough_preserved,
    documents,
    junk,
    make_sentence,
)

EIGHT_WORDS = "a b c d e f g h"
TEXT_AT_THRESHOLD = f"{EIGHT_WORDS} i {make_sentence(1, 42)} {EIGHT_WORDS} i"  # 18 of 60 words are repeated
EDGE_CASE_TEXTS = [
    *[
        make_sentence(2, 19),
        make_sentence(3, 20),
        TEXT_AT_THRESHOLD,
        f"{EIGHT_WORDS} i {make_sentence(1, 41)} {EIGHT_WORDS} i",
    ],
    *["x " * 8, "x " * 9, EIGHT_WORDS, EIGHT_WORDS],
    "same\nsame \n\n\nsame\n \n \nsame\r\nsame",
    "#*$%&|<>^ \x0b\x0c\x1c\x85  é🐻",
]


def ngrams(text: str | None) -> list:
    return [*plain.split_words(text), *pairwise(plain.split_words(text))]


def test_counts_match_reference_on_edge_cases(spark):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]
    ).withColumn("kept", lit("old"))
    result_df = apply_quality_rules(
        docs_df, fit_log_ratios(documents(spark, []), docs_df)
    )
    rows = result_df.collect()
    assert_passthrough_preserved(
        result_df, rows, *COUNT_COLUMNS, "log_ratio", "base_failed", "kept"
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            *(row[name] for name in COUNT_COLUMNS),
            row.base_failed,
        ) == plain.quality_counts(row.text)
        assert (row.log_ratio, row.kept) == (0, not row.base_failed)
    assert [row.kept for row in sorted(rows[:4])] == [False, True, True, False]


def test_log_ratio_matches_multinomial_likelihood_ratio_and_determines_kept_flag(spark):
    good_texts = [make_sentence(seed, 30, "ba ke") for seed in range(60)]
    texts = [*good_texts, *map(junk, good_texts[:20]), None]
    trusted_df = documents(spark, enumerate(good_texts[:30]))
    raw_df = documents(spark, enumerate(texts))
    log_ratios = fit_log_ratios(trusted_df, raw_df.repartition(3), buckets=1 << 21)

    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (good_texts[:30], texts)
    )
    size_ratio = trusted_counts.total() / raw_counts.total()
    for row in apply_quality_rules(raw_df, log_ratios).collect():
        terms = [
            math.log((trusted_counts[ngram] + 3) / (raw_counts[ngram] * size_ratio + 3))
            for ngram in ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(sum(terms) / max(1, len(terms)))
        assert row.kept == (row.text in good_texts)
        assert row.base_failed == (row.text is None)


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df)).collect()
        == []
    )
