"""Tests for personal data detection and redaction. All addresses, numbers and handles are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from quartercast.llm import personal_data
from quartercast.llm.personal_data import find_personal_data, redact
from tests.building import create_df
from tests.comparing import get_physical_plan
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_passthrough_preserved,
    documents,
    make_sentence,
)

EDGE_CASE_TEXTS = [
    "🐻 é a.b@c.test_d@e.test,x@y @z.test a@@b.test",
    "1.2.3.4.5 256.1.1.1.1 000255.01.0.00 1.2.3 1.2.3.1000",
    "4111 1111-1111 1111, 4111111111111112, 4111 1111 1111 1111 1, 0000000000000, 000000000000, 4111  1111 1111 1111",
    "+1 (555) 010-0000. +12345678 +123456789 +1234567890123456 +4222222222222 +192.0.2.123456",
    f"{LONG_TEXT} last@end.test",
    "a@b.test " * 3000,
]


def get_discovered_identifiers(result_df) -> set[str]:
    spans = [(row.text, span) for row in result_df.collect() for span in row.spans]
    return {
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    }


def test_seed_spans_match_reference_on_edge_cases_and_random_strings(spark):
    rng = random.Random(0)
    fragments = [
        *"a@.+-() \né_",
        "@b.c",
        "1",
        "0",
        "25",
        "255.",
        "1.",
        "+1",
        "0000",
        "4242",
        "4242 4242",
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + random_texts),
        *EDGE_CASE_ROWS,
        (None, EDGE_CASE_TEXTS[0]),
    ]
    result_df = find_personal_data(
        documents(spark, rows).withColumn("spans", lit("old")), turns=0
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows)
    assert "Python" not in get_physical_plan(result_df)
    assert_passthrough_preserved(result_df, result_rows, "spans")
    for row in result_rows:
        assert [
            span[:3] for span in row.spans if span.kind != "identifier"
        ] == plain.find_seed_spans(row.text)


def test_redacts_spans_without_hanging_or_overflowing_on_long_character_runs(spark):
    long_runs = f"{'7' * 300_000} {'a' * 300_000} {'1 ' * 100_000}x"
    expected_by_text = {
        f"{long_runs} a@b{'.c' * 50_000}": f"{long_runs} [EMAIL]",
        "é 192.0.2.1@x.test, +4222222222222!": "é [EMAIL], [PHONE]!",
    }
    result_df = find_personal_data(
        documents(spark, enumerate([*expected_by_text, None])), turns=0
    )
    assert dict(result_df.select("text", redact()).collect()) == {
        **expected_by_text,
        None: None,
    }


def make_context_rows() -> list[tuple]:
    lines = [
        *(f"Please write to user{i}@mail.test" for i in range(20)),
        *(f"Please write to handle_{i}" for i in range(6)),
        # This context can only be learned from the handles above, so it needs a second iteration.
        *(f"Signed in as handle_{i}" for i in range(6)),
        "Signed in as ghost_99",
        *(f"Released in build-{i}" for i in range(30)),
        *(f"Released in user{i}@mail.test" for i in range(5)),
        *["Seen just once: lonely@mail.test", "Seen just once: serial-123456"],
        *(f"Badge number: BN-{i}000" for i in range(6)),
    ]
    rows = [
        (doc_id, f"{make_sentence(doc_id, 8)}\n{line}\n{make_sentence(-doc_id - 1, 8)}")
        for doc_id, line in enumerate(lines)
    ]
    return rows + [row for row in rows if "lonely" in row[1]] * 600


def test_high_confidence_contexts_discover_identifiers_iteratively(spark, no_broadcast):
    docs_df = documents(spark, make_context_rows())
    handles = {f"handle_{i}" for i in range(6)}
    assert (
        get_discovered_identifiers(
            find_personal_data(docs_df, turns=1, min_confidence=0.5)
        )
        == handles
    )
    assert get_discovered_identifiers(
        find_personal_data(docs_df, turns=2, min_confidence=0.5)
    ) == handles | {"ghost_99"}


def test_contexts_use_whole_tokens_regardless_of_length_or_distance(spark):
    padding, long_word = " " * 200, "w" * 200
    templates = {
        "padded": f"Write to{padding}VALUE",
        "before": f"a{long_word} VALUE",
        "after": f"VALUE {long_word}a",
    }
    near_misses = [f"b{long_word} other_1", f"other_2 {long_word}b"]
    seed_lines = [
        template.replace("VALUE", f"user{i}@mail.test")
        for template in templates.values()
        for i in range(10)
    ]
    lines = [
        *seed_lines,
        *near_misses,
        *(
            template.replace("VALUE", f"{name}_1")
            for name, template in templates.items()
        ),
    ]
    result_df = find_personal_data(documents(spark, enumerate(lines)), turns=1)
    assert get_discovered_identifiers(result_df) == {f"{name}_1" for name in templates}


def test_high_entropy_keys_bootstrap_context_for_keys_with_same_shape(spark):
    rng = random.Random(1)
    high_entropy_keys = [
        "".join(rng.sample("0123456789abcdef" * 2, 32)) for _ in range(5)
    ]
    low_entropy_keys = ["".join(rng.choices("0123abc", k=32)) for _ in range(100)]
    lines = [
        f'secret = "{key}"'
        for key in [*high_entropy_keys, *low_entropy_keys[:90], "open-77"]
    ] + [f"commit {key}" for key in low_entropy_keys[90:]]
    docs_df = documents(
        spark,
        [
            (doc_id, f"{make_sentence(doc_id, 8)} {line}")
            for doc_id, line in enumerate(lines)
        ],
    )
    assert get_discovered_identifiers(find_personal_data(docs_df, turns=0)) == set(
        high_entropy_keys
    )
    assert get_discovered_identifiers(find_personal_data(docs_df, turns=1)) == {
        *high_entropy_keys,
        *low_entropy_keys[:90],
    }
    assert get_discovered_identifiers(find_personal_data(docs_df)) == {
        *high_entropy_keys,
        *low_entropy_keys[:90],
        "open-77",
    }


def reference_bootstrap(
    edges: set[tuple], min_confidence: float, min_support: int
) -> dict[int, float]:
    confidences = {value: 1.0 for _, value, _, is_seed in edges if is_seed}
    shape_by_value = {value: shape for _, value, shape, _ in edges}
    while True:
        previous = dict(confidences)
        for pattern, value, shape, _ in edges:
            pattern_values = [
                other for edge_pattern, other, _, _ in edges if edge_pattern == pattern
            ]
            same_shape_values = [
                other for other in previous if shape_by_value[other] == shape
            ]
            for supporting_values, population in (
                (set(pattern_values) & set(previous), pattern_values),
                (set(pattern_values) & set(same_shape_values), same_shape_values),
            ):
                score = sum(previous[other] for other in supporting_values) / (
                    len(population) + 1
                )
                if score >= min_confidence and len(supporting_values) >= min_support:
                    confidences[value] = max(confidences.get(value, 0), 0.95 * score)
        if len(confidences) == len(previous):
            return confidences


def test_bootstrap_confidences_match_reference(spark):
    rng = random.Random(2)
    pattern_value_pairs = [
        (value // 6 + rng.randrange(2), value) for value in range(90) for _ in range(3)
    ]
    edges = {
        (pattern, value, value // 9, value < 7 or value % 11 == 0)
        for pattern, value in pattern_value_pairs
    }
    expected = reference_bootstrap(edges, 0.27, 3)
    assert 20 < len(expected) < 90
    edges_df = create_df(
        spark, edges, "pattern long, value long, shape long, is_seed boolean"
    )
    assert dict(
        personal_data._bootstrap_confidences(edges_df, None, 0.27, 3).collect()
    ) == pytest.approx(expected)


def test_known_values_are_used_as_additional_seeds(spark):
    known_values_df = create_df(
        spark, [*((f"bn-{i}000",) for i in range(5)), (None,)], "value string"
    )
    expected = {value for i in range(6) for value in (f"handle_{i}", f"BN-{i}000")}
    assert (
        get_discovered_identifiers(
            find_personal_data(
                documents(spark, make_context_rows()), known_values_df, turns=1
            )
        )
        == expected
    )


def test_handles_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
