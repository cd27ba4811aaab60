"""Tests for the built-in queries and the corpus pipeline on full sample tables, edge-case rows and empty tables."""

from __future__ import annotations

import hashlib
import json
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quartercast.llm import queries, recipes
from quartercast.llm.__main__ import main
from quartercast.scratch import materialize_as_table
from tests.comparing import assert_rows, collect_by_key, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    junk,
    make_paragraphs,
    with_passthrough_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def table(tables_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {doc_id: text for doc_id, text, *_ in table(sample, "documents")}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_line_quality_is_accurate_on_held_out_labels_without_leakage(
    spark, sample, texts, tmp_path
):
    result_df = queries.line_quality(spark, sample)
    labels = table(sample, "labels")
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert all(rows_by_id[doc_id].held_out == is_held_out(doc_id) for doc_id in texts)
    is_correct = [
        rows_by_id[doc_id].predicted == quality
        for doc_id, quality, _ in labels
        if is_held_out(doc_id)
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id), 0) for doc_id, quality, _ in labels
    ]
    text_only_docs = [
        (doc_id, text, None, None, None) for doc_id, text in reversed(texts.items())
    ]
    modified_dir = write_corpus(
        tmp_path, documents=text_only_docs, labels=flipped_labels
    )
    assert collect_sorted_rows(
        queries.line_quality(spark, modified_dir)
    ) == collect_sorted_rows(result_df)


def test_toxicity_is_accurate_on_held_out_texts_standalone_and_embedded_in_clean_text(
    spark, data_dir, tmp_path
):
    tables_dir = str(data_dir / "sf0.1")
    labels = table(tables_dir, "labels")
    toxic_by_id = {doc_id: is_toxic for doc_id, _, is_toxic in labels}
    labelled_docs = [
        row for row in table(tables_dir, "documents") if row[0] in toxic_by_id
    ]
    held_out_texts = {
        doc_id: text for doc_id, text, *_ in labelled_docs if is_held_out(doc_id)
    }
    clean_words = " ".join(
        text for doc_id, text in held_out_texts.items() if not toxic_by_id[doc_id]
    ).split()

    def embed_in_clean_text(doc_id: int) -> tuple:
        rng = random.Random(doc_id)
        start = rng.randrange(len(clean_words) - 5000)
        insert_at = rng.randrange(5000)
        words = clean_words[start : start + 5000]
        return (
            ~doc_id,
            " ".join([*words[:insert_at], held_out_texts[doc_id], *words[insert_at:]]),
            None,
            None,
            None,
        )

    train_labels = [row for row in labels if not is_held_out(row[0])]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*labelled_docs, *map(embed_in_clean_text, held_out_texts)],
        labels=train_labels,
    )
    rejected_by_id = dict(
        collect_sorted_rows(
            queries.toxicity_scores(spark, corpus_dir), "doc_id", "rejected"
        )
    )
    standalone_confusion = Counter(
        (toxic_by_id[doc_id], rejected_by_id[doc_id]) for doc_id in held_out_texts
    )
    embedded_confusion = Counter(
        (toxic_by_id[doc_id], rejected_by_id[~doc_id]) for doc_id in held_out_texts
    )
    for confusion in (standalone_confusion, embedded_confusion):
        assert confusion[1, True] >= 0.9 * (confusion[1, True] + confusion[1, False])
        assert confusion[0, True] <= 0.01 * confusion[0, False]


def test_archived_pages_match_sql_and_python_references(spark, sample, tmp_path):
    pages = table(sample, "pages")
    duplicate_pages = [(-1 - page_id, None, html) for page_id, _, html in pages[:9]]
    tables_dir = write_corpus(
        tmp_path, pages=[*pages, *duplicate_pages, (999, "", None)]
    )
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{tables_dir}/pages.parquet'")
    result_df = queries.archived_pages(spark, tables_dir).checkpoint()
    assert_rows(result_df, connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall())

    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(table(tables_dir, "pages")):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert_rows(result_df, expected)


def test_near_duplicate_classes_match_all_pairs_reference(spark, data_dir, tmp_path):
    tables_dir = str(data_dir / "sf0.001")
    expected = plain.similarity_components(
        [row[:2] for row in table(tables_dir, "documents")]
    )
    main(
        [
            "near_duplicate_classes",
            "--tables",
            tables_dir,
            "--output",
            str(tmp_path / "classes"),
        ]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "classes")), expected)


def test_domain_mix_matches_target_weights(spark, sample):
    tokens_by_domain = Counter()
    for row in queries.domain_mix(spark, sample).collect():
        tokens_by_domain.update(
            {
                domain: probability * row.rate * row.n_tokens
                for domain, probability in json.loads(row.posterior).items()
            }
        )
    weights = {
        domain: tokens / tokens_by_domain["de"]
        for domain, tokens in tokens_by_domain.items()
    }
    assert weights == pytest.approx(
        {"de": 1, "es": 1, "fr": 1, **recipes.DOMAIN_WEIGHTS}, rel=0.01
    )


def test_quality_verdicts_match_reference_counts_and_labels(spark, sample, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample).collect()
    }
    assert all(
        rows_by_id[doc_id][1:7] == plain.quality_counts(text)
        for doc_id, text in texts.items()
    )
    is_correct = [
        rows_by_id[doc_id].kept == quality
        for doc_id, quality, _ in table(sample, "labels")
        if not rows_by_id[doc_id].base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_personal_data_spans_include_reference_matches(spark, sample, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data_spans(spark, sample).collect()
    }
    for doc_id, text in texts.items():
        spans = plain.find_seed_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert rows_by_id[doc_id].spans.startswith(serialized_spans)


def test_line_deduplication_keeps_first_occurrence_and_removes_only_similar_lines(
    spark, sample, texts
):
    deduped_texts = dict(
        collect_sorted_rows(queries.deduplicated_lines(spark, sample), "doc_id", "text")
    )
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    buckets = defaultdict(list)
    assert all(
        deduped_texts[doc_id] == deduped_texts[first_id_by_text[text]]
        for doc_id, text in texts.items()
    )
    for text, doc_id in first_id_by_text.items():
        for line in filter(str.strip, set(text.split("\n"))):
            tokens = re.sub(r"\S*[0-9]\S*", "<*>", line).split()
            buckets[(len(tokens), *tokens[:2])].append((doc_id, line, tokens))

    required_removals = 0
    for bucket in buckets.values():
        for doc_id, line, tokens in bucket:
            overlaps = [
                (other_id, [a for a, b in zip(tokens, other_tokens) if a == b])
                for other_id, _, other_tokens in bucket
            ]
            earlier_matches = [
                shared
                for other_id, shared in overlaps
                if other_id < doc_id and len(shared) >= 0.65 * len(tokens)
            ]
            exact_match_ids = {
                other_id for other_id, shared in overlaps if shared == tokens
            }
            must_remove = any(
                len(shared) - shared.count("<*>") >= 10 for shared in earlier_matches
            )
            must_remove |= len(exact_match_ids) >= 10 and doc_id > min(exact_match_ids)
            is_removed = line not in deduped_texts[doc_id].split("\n")
            required_removals = required_removals + must_remove
            assert is_removed if must_remove else earlier_matches or not is_removed, (
                doc_id,
                line,
            )
    assert required_removals > 100


def test_packed_sequence_count_reaches_lower_bound(spark, sample, texts):
    result_df = queries.packed_sequences(spark, sample)
    expected_pieces = plain.token_pieces(texts.items(), plain.get_tokenizer_path())
    assert_rows(result_df.drop("sequence_id", "offset"), expected_pieces)
    assert plain.count_sequences(result_df.collect()) == math.ceil(
        sum(piece[3] for piece in expected_pieces) / 4096
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {seed: make_paragraphs(seed, 6) for seed in range(40)}
    # Synthetic text with one insult appended.
    toxic_texts = {
        seed: f"{make_paragraphs(seed, 6)} Idiot." for seed in range(100, 120)
    }
    junk_texts = {seed: junk(make_paragraphs(seed, 6)) for seed in range(200, 230)}
    with_footer = {
        seed: f"{text}\nPage {seed} of our site" for seed, text in clean_texts.items()
    }
    same_lines = {50: clean_texts[1], 51: f"{clean_texts[2]} More."}
    rewrapped = {
        52: clean_texts[1].replace("\n", " "),
        53: f"{clean_texts[2]} More.".replace("\n", " "),
    }
    copied_lines = {
        54: "\n".join(clean_texts[seed].splitlines()[0] for seed in (5, 6, 7))
    }
    rows = [
        *{
            **with_footer,
            **toxic_texts,
            **junk_texts,
            **same_lines,
            **rewrapped,
            **copied_lines,
        }.items(),
        *EDGE_CASE_ROWS,
    ]
    labels = [
        (seed, int(seed < 200), int(seed in toxic_texts))
        for seed in [*clean_texts, *toxic_texts, *junk_texts]
        if seed % 4
    ]
    documents = [
        (doc_id, text, None if doc_id == 3 else "en", None, None)
        for doc_id, text in rows
    ]
    tables_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=[*labels, (None, None, None), (9001, None, 0)],
    )

    docs_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_table(
            stage(spark, with_passthrough_columns(docs_df), tables_dir)
        )
        assert tuple(docs_df.columns) == recipes.DOCUMENT_COLUMNS
        stage_outputs.append(docs_df.collect())
    after_toxicity_filter, after_line_dedup, after_doc_dedup, after_mixing = (
        Counter(row.doc_id for row in stage_rows) for stage_rows in stage_outputs
    )

    assert (
        after_toxicity_filter
        == after_line_dedup + Counter([54])
        == Counter(doc_id for doc_id, _ in rows if doc_id not in toxic_texts)
    )
    assert {
        row.doc_id: row.text for row in stage_outputs[1] if row.doc_id in clean_texts
    } == {**clean_texts, 0: with_footer[0]}
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1] if row.text)
    remaining_duplicates = {
        row.doc_id: row.text for row in stage_outputs[1] if row.doc_id in range(50, 54)
    }
    assert remaining_duplicates == {**same_lines, **rewrapped}
    assert after_line_dedup - after_doc_dedup == Counter(
        [50, 51, 52, 53, 9002, 9003, 9005, None]
    )
    assert all(after_mixing[seed] >= 1 for seed in clean_texts)
    assert sum(after_mixing[seed] for seed in junk_texts) < len(junk_texts) / 2
    packed_df = corpus_pipeline.pack_sequences(
        spark, with_passthrough_columns(docs_df), tables_dir
    )
    expected_pieces = plain.token_pieces(
        [row[:2] for row in stage_outputs[3]], plain.get_tokenizer_path()
    )
    assert_rows(packed_df.drop("sequence_id", "offset", "copy"), expected_pieces)
    assert (
        max(
            copy
            for _, _, copy in collect_by_key(packed_df, ["doc_id", "piece", "copy"])
        )
        == max(after_mixing.values())
        > 1
    )


def test_pipeline_writes_sequences_with_token_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    rows = [(seed, make_paragraphs(seed, 30)) for seed in range(9)]
    tables_dir = write_corpus(
        tmp_path, documents=[(*row, "en", None, None) for row in rows]
    )
    corpus_pipeline.write_sequences(spark, tables_dir, str(tmp_path / "sequences"))
    written_checksums = [
        (piece.doc_id, zlib.crc32(row.ids[4 * piece.offset :][: 4 * piece.length]))
        for row in spark.read.parquet(str(tmp_path / "sequences")).collect()
        for piece in row.pieces
    ]
    assert sorted(written_checksums) == [
        (piece[0], piece[-1])
        for piece in plain.token_pieces(rows, plain.get_tokenizer_path())
    ]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archived_pages,
        queries.domain_mix,
        queries.document_fingerprints,
    ],
)
def test_handles_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
