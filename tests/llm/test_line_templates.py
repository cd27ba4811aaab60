from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import array_join, col, lit

from quartercast.llm import line_templates
from quartercast.llm.line_templates import drop_recurring_lines
from quartercast.scratch import materialize_as_table
from tests.building import create_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_passthrough_preserved,
    documents,
    make_paragraphs,
    make_sentence,
)

PASSAGE = make_sentence(7000, 62)
DISTINCT_LONG_TEXT = make_paragraphs(888, 1500)


def name(seed: int) -> str:
    return make_sentence(seed, 1)[:-1]


def make_boilerplate(seed: int) -> dict[str, str]:
    """Return synthetic boilerplate lines mapped to their expected templates."""
    day = ("Monday", "Tuesday", "Friday")[seed % 3]
    return {
        f"Posted by {name(seed)} on {day} in the general forum": "Posted by <*> on <*> in the general forum",
        f"Posted by our staff, who do not answer {name(seed)}": "Posted by our staff, who do not answer <*>",
        f"20{seed:02}  views since\tv{seed}.0": "<*> views since <*>",
        "Home": "Home",
        f"{PASSAGE.rpartition(' ')[0]} {name(seed)}": " ".join(
            [*PASSAGE.split()[:-1], "<*>"]
        ),
    }


@pytest.fixture(scope="module")
def cleaned(spark):
    page_lines = [
        [
            f"Posted by {make_sentence(seed, 7)}",
            "",
            *make_boilerplate(seed),
            make_sentence(seed, 9),
            "",
        ]
        for seed in range(12)
    ]
    pages = enumerate(map("\n".join, page_lines))
    shared_line_rows = [
        (100 + seed, f"Only nine texts have this line\n{make_sentence(100 + seed, 9)}")
        for seed in range(9)
    ]
    duplicate_rows = [(200 + seed, shared_line_rows[0][1]) for seed in range(40)]
    other_rows = [
        (300, "again\n" * 50),
        (301, "Home"),
        (None, f"{LONG_TEXT}\nHome\nHome"),
    ]
    rows = [
        *pages,
        *shared_line_rows,
        *duplicate_rows,
        *other_rows,
        (302, f"{DISTINCT_LONG_TEXT}\nHome\nHome"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows).withColumns(
        {"before": col("text"), "removed_templates": lit("old")}
    )
    result_df = drop_recurring_lines(docs_df)
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows)
    assert "Python" not in get_physical_plan(result_df)
    assert_passthrough_preserved(result_df, result_rows, "before", "removed_templates")
    return result_rows


def test_removes_recurring_template_lines_and_preserves_line_order(cleaned):
    pages = [row for row in cleaned if row.doc_id in range(12)]
    assert len(pages) == 12
    for row in pages:
        assert (
            row.text
            == f"Posted by {make_sentence(row.doc_id, 7)}\n\n{make_sentence(row.doc_id, 9)}\n"
        )
        assert row.removed_templates == list(make_boilerplate(row.doc_id).values())


def test_removes_only_lines_shared_across_distinct_texts(cleaned):
    changed_rows = {
        (row.doc_id, row.text)
        for row in cleaned
        if row.text != row.before and row.doc_id not in range(12)
    }
    shared_line_rows = {(100 + seed, make_sentence(100 + seed, 9)) for seed in range(9)}
    duplicate_rows = {(200 + seed, make_sentence(100, 9)) for seed in range(40)}
    assert changed_rows == {
        (301, ""),
        (302, DISTINCT_LONG_TEXT),
        (None, ""),
        (9004, ""),
        *shared_line_rows,
        *duplicate_rows,
    }
    assert all(row.removed_templates == [] for row in cleaned if row.text == row.before)


def test_document_frequency_threshold_decreases_with_line_length(spark):
    rows, expected = [], []
    for length, min_docs in {
        1: 10,
        2: 10,
        3: 7,
        6: 4,
        9: 3,
        10: 2,
        51: 2,
        400: 2,
    }.items():
        for num_docs in (min_docs - 1, min_docs, min_docs + 1):
            line = make_sentence(100 * length + num_docs, length)
            for doc_id in range(len(rows), len(rows) + num_docs):
                unique_line = make_sentence(50_000 + doc_id, 12)
                rows += [(doc_id, f"{line}\n{unique_line}\n{line}")] * 2
                expected += [
                    (doc_id, unique_line) if num_docs >= min_docs else rows[-1]
                ] * 2
    assert (
        collect_sorted_rows(
            drop_recurring_lines(documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def replace_words(line: str, positions, replacement: str) -> str:
    return " ".join(
        replacement if position in positions else word
        for position, word in enumerate(line.split())
    )


def test_similarity_is_measured_per_token(spark, no_broadcast):
    rows, expected = [], []

    def add_case(line: str, positions, is_removed: bool = True) -> None:
        doc_id = len(rows)
        rows.append((doc_id, replace_words(line, positions, "x" * (doc_id + 1))))
        expected.append(
            (doc_id, "", replace_words(line, positions, "<*>"))
            if is_removed
            else (*rows[-1], "")
        )

    # Synthetic lines in the same parse tree leaf, with words deliberately replaced.
    edited_per_quarter, at_threshold, below_threshold, shifted_edits = (
        f"Same start {make_sentence(seed, 98)}" for seed in range(4)
    )
    for i in range(12):
        add_case(edited_per_quarter, (10, 35, 60, 85))
        add_case(below_threshold, range(2, 74, 2), is_removed=False)
        add_case(shifted_edits, range(2 + i % 4, 100, 4))
    for _ in range(2):
        add_case(at_threshold, range(31, 100, 2))
    result_df = drop_recurring_lines(documents(spark, rows)).withColumn(
        "removed", array_join("removed_templates", "|")
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed") == expected


def test_removes_line_similar_to_cluster_member_but_not_to_template(spark):
    # Synthetic lines, with words deliberately replaced.
    cluster = [replace_words(PASSAGE, [2], "x" * (i + 1)) for i in range(6)]
    member = replace_words(PASSAGE, range(3, 62, 3), "near")
    lines = [*cluster, member, replace_words(member, range(4, 62, 3), "far")]
    assert collect_sorted_rows(
        drop_recurring_lines(documents(spark, enumerate(lines))), "text"
    ) == [("",)] * len(lines)


def test_numeric_tokens_do_not_count_toward_line_length(spark):
    rows = [
        (seed, " ".join(str(seed * position) for position in range(60)))
        for seed in range(9)
    ]
    assert (
        collect_sorted_rows(
            drop_recurring_lines(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_keep_first_preserves_lines_of_first_text(spark, no_broadcast):
    duplicate_rows = [(9, "Menu\nnine")] * 900
    rows = [
        (None, "Menu\nnobody"),
        (5, "Menu\nfive"),
        (3, "Menu\nthree"),
        (8, "Menu\nthree"),
        *duplicate_rows,
    ]
    result_df = drop_recurring_lines(
        documents(spark, rows), min_documents=4, keep_first=True
    )
    expected = [
        (None, "nobody"),
        (3, "Menu\nthree"),
        (5, "five"),
        (8, "Menu\nthree"),
        *[(9, "nine")] * 900,
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected
    assert "_salt" in result_df.columns


@pytest.mark.parametrize("logs", [1, 2])
def test_similar_lines_in_long_logs_avoid_pairwise_comparison(spark, monkeypatch, logs):
    """The template of these synthetic logs has six constant words, so it needs four texts to count as recurring."""
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize_as_table(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    def make_log_line(line_number: int) -> str:
        user = "".join("abcdefghij"[int(digit)] for digit in str(line_number))
        return f"Worker started the job for user {user} {name(line_number % 9)}"

    monkeypatch.setattr(
        "quartercast.llm.line_templates.materialize_as_table", materialize_and_count
    )
    rows = [
        (log_id, "\n".join(map(make_log_line, range(log_id, 20_000, logs))))
        for log_id in range(logs)
    ]
    assert (
        collect_sorted_rows(
            drop_recurring_lines(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )
    assert max(row_counts) <= 2 * 20_000


def test_near_duplicates_of_first_text_can_be_preserved(spark, no_broadcast):
    original = make_paragraphs(1, 8)
    unrelated = make_paragraphs(2, 8)
    text_with_quote = f"{unrelated}\n{original.splitlines()[3]}"
    rows = [
        (1, original),
        (2, f"{original} More."),
        (2, f"{original} More."),
        (3, text_with_quote),
        (None, f"So: {original}"),
    ]
    result_df = drop_recurring_lines(
        documents(spark, rows), keep_first=True, spare_copies_from=0.5
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[4],
        *rows[:3],
        (3, unrelated),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_small_vocabulary_candidates_have_full_recall_and_few_false_positives(spark):
    rng = np.random.default_rng(0)
    cells = rng.integers(-(2**63), 2**63, (12, 6))[
        np.arange(12), rng.integers(0, 6, (1000, 12))
    ]
    forms_df = line_templates._select_candidate_forms(
        create_df(spark, enumerate(cells.tolist()), "form long, cells array<long>"),
        0.65,
    )
    templates_df = forms_df.selectExpr(
        "form AS template", "cells AS constants", "probes"
    )
    candidate_pairs = set(
        map(
            tuple,
            line_templates._find_candidate_pairs(forms_df, templates_df)
            .select("form", "template")
            .collect(),
        )
    )
    similar_pairs = set(
        map(tuple, np.argwhere((cells[:, None] == cells).sum(axis=2) >= 8).tolist())
    )
    assert similar_pairs <= candidate_pairs
    assert len(cells) < len(similar_pairs) and len(candidate_pairs) < 2 * len(
        similar_pairs
    )


def test_split_and_regex_match_tokenization_agree(spark):
    lines = [
        "",
        " ",
        "a b",
        "  a   b ",
        "a\tb\vc\fd\r",
        "a1 b 2",
        "<*> b",
        "a b  c\x85",
        "\U0001f600 ٣",
    ]
    lines_df = create_df(spark, enumerate(lines), "number int, line string")
    tokens_df = lines_df.select("number", line_templates._tokenize_line(col("line")))
    expected = [
        [re.sub("(?s).*[0-9].*", "<*>", word) for word in re.findall(r"(?a)\S+", line)]
        for line in lines
    ]
    assert dict(tokens_df.collect()) == dict(enumerate(expected))


def test_cells_are_partitioned_by_form_only_and_signatures_are_computed_once(
    spark, no_broadcast
):
    cells_df = materialize_as_table(
        create_df(
            spark, [(1, [2, 4, 6]), (2, [2, 4, 8])], "form long, cells array<long>"
        )
    )
    candidates_df = line_templates._select_candidate_forms(cells_df, 0.65)
    assert not re.search(
        r"hashpartitioning\(form#\d+L, overlap", get_physical_plan(candidates_df)
    )

    forms_df = materialize_as_table(candidates_df)
    pairs_df = line_templates._find_candidate_pairs(
        forms_df,
        forms_df.selectExpr("form AS template", "cells AS constants", "probes"),
    )
    assert (
        get_physical_plan(pairs_df).count("aggregate(")
        == 2 * line_templates.SIGNATURE_WORDS
    )
    assert collect_sorted_rows(pairs_df, "form", "template") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
