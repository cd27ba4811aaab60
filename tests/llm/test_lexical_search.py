"""Test the pipelined search against a pure-Python implementation of the scoring formula. All texts are synthetic."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict

import pytest

from quartercast.llm import lexical_search, queries
from quartercast.llm.lexical_search import rank_documents
from tests.building import create_df
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_sentence,
    with_passthrough_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def reference_ranking(docs: list[tuple], items: list[tuple], top_k: int) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    num_docs = len(doc_term_freqs)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    terms_by_item = defaultdict(list)
    for item_id, text in set(items):
        terms_by_item[item_id] += terms(text)

    def compute_bm25(query_terms: list[str], tf: Counter) -> int:
        length_norm = 75 + 25 * tf.total() * num_docs // total_length
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in tf
        }
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * length_norm))
            for t in query_terms
            if t in tf
        )

    hits = []
    for item_id, query_terms in terms_by_item.items():
        scored_docs = [
            (doc_id, score)
            for doc_id, tf in doc_term_freqs
            if (score := compute_bm25(query_terms, tf)) > 0
        ]
        scored_docs.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [
            (item_id, rank, *hit) for rank, hit in enumerate(scored_docs[:top_k], 1)
        ]
    return hits


def create_items_df(spark, rows):
    return with_passthrough_columns(create_df(spark, rows, "item_id long, text string"))


DOCS = [
    *[(seed, f"The {make_sentence(seed, 5 + seed % 40)}") for seed in range(150)],
    *[(500 - i, "The same tie, word for word") for i in range(30)],
    (None, "The same tie, word for word"),
    (600, "ÉCOLE école snake_case x1 A-B"),
    *EDGE_CASE_ROWS,
]
ITEMS = [
    *[(seed, make_sentence(seed, 8)) for seed in range(12)],
    *[
        (20, "tie tie WORD"),
        (20, "tie tie WORD"),
        (21, "the"),
        (22, "école Snake b 日本語"),
    ],
    *[
        (23, None),
        (24, " ... "),
        (25, "unheard"),
        (26, "bär"),
        (26, "x1"),
        (None, "case"),
        (27, LONG_TEXT),
    ],
]


@pytest.mark.parametrize(
    "division",
    [
        {},
        {"owner_shares": ()},
        {
            "owner_shares": (0.006, 0.02, 0.05, 0.5),
            "bundle_items": 3,
            "shard_documents": 16,
        },
    ],
    ids=["default", "one owner", "fine"],
)
def test_ranking_matches_reference_for_any_partitioning(spark, no_broadcast, division):
    ranked_df = rank_documents(
        documents(spark, DOCS).repartition(3),
        create_items_df(spark, ITEMS),
        top=7,
        **division,
    )
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(ranked_df, reference_ranking(DOCS, ITEMS, 7))


def test_saturated_term_filter_preserves_ranking_and_null_ids_rank_last(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "TERM_MARKS", 64)
    ranked_df = rank_documents(
        documents(spark, DOCS), create_items_df(spark, ITEMS), top=40
    )
    assert_rows(ranked_df, reference_ranking(DOCS, ITEMS, 40))


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs_df = documents(spark, [(doc_id, "the") for doc_id in range(600)])
    assert rank_documents(docs_df, create_items_df(spark, [(1, "the")])).collect() == []


@pytest.mark.parametrize(
    ("docs", "items"), [([], ITEMS), (DOCS, []), ([(1, None), (2, "?")], ITEMS)]
)
def test_empty_documents_or_items_return_no_hits(spark, docs, items):
    assert (
        rank_documents(documents(spark, docs), create_items_df(spark, items)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    assert_matches_sql(
        queries.ranked_documents(spark, str(dataset_dir)),
        queries.RANKED_DOCUMENTS_SQL,
        dataset_dir,
    )
