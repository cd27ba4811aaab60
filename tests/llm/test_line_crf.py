from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quartercast.llm.line_crf import (
    LineCrf,
    fit_line_crf,
    forward_backward,
    negative_log_likelihood,
    score_lines,
)
from quartercast.llm.optimize import sigmoid
from tests.building import create_df
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ROW,
    assert_passthrough_preserved,
    documents,
    junk,
    make_paragraphs,
)

LABELS_SCHEMA = "doc_id long, quality int"
COUNTS = np.array([1, 5, 2])


@pytest.fixture(scope="module")
def model(spark) -> LineCrf:
    texts = [make_paragraphs(seed, 1 + seed % 9, 4 + seed % 17) for seed in range(200)]
    rows = [(seed, text if seed % 3 else junk(text)) for seed, text in enumerate(texts)]
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(200)),
        (None, 1),
        (9001, 0),
        (9002, None),
        (1, 0),
        (777, 1),
    ]
    return fit_line_crf(
        documents(spark, rows + EDGE_CASE_ROWS), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_marginals_and_likelihood_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))
    labels = rng.integers(0, 2, 8)
    marginals, loss = [], 0.0
    for doc_emissions, doc_labels in zip(
        np.split(emissions, [1, 6]), np.split(labels, [1, 6])
    ):
        paths = np.array(list(product((0, 1), repeat=len(doc_emissions))))
        potentials = np.exp(
            paths @ doc_emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals.extend(potentials @ paths / potentials.sum())
        loss -= np.log(
            potentials[(paths == doc_labels).all(axis=1)][0] / potentials.sum()
        )
    assert sigmoid(
        emissions + sum(forward_backward(emissions, transitions, COUNTS))
    ) == pytest.approx(marginals)
    model = LineCrf(np.ones(1), transitions)
    assert negative_log_likelihood(model, emissions[:, None], labels, COUNTS)[
        0
    ] == pytest.approx(loss)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8, 3))
    labels = rng.integers(0, 2, 8)
    params = rng.normal(size=7)

    def loss_and_gradient(weights):
        return negative_log_likelihood(
            LineCrf(weights[:3], weights[3:].reshape(2, 2)), features, labels, COUNTS
        )

    numerical_gradient = [
        (loss_and_gradient(params + step)[0] - loss_and_gradient(params - step)[0])
        / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss_and_gradient(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_detects_low_quality_lines_and_weights_score_by_line_length(spark, model):
    text = "\n".join(
        [
            make_paragraphs(500, 3),
            junk(make_paragraphs(501, 2, words=40)),
            make_paragraphs(502, 2),
        ]
    )
    [row] = score_lines(documents(spark, [(1, text)]), model).collect()
    assert row.line_labels == [True, True, True, False, False, True, True]
    lengths = [len("".join(plain.split_words(line))) for line in text.split("\n")]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_ambiguous_line_takes_label_of_adjacent_lines(spark, model):
    context = make_paragraphs(503, 2)
    rows = [(1, f"{context}\n\n{context}"), (2, f"{junk(context)}\n\n{junk(context)}")]
    scored_rows = score_lines(documents(spark, rows), model).orderBy("doc_id").collect()
    assert [row.line_labels[2] for row in scored_rows] == [True, False]


def test_handles_edge_case_rows(spark, model):
    result_df = score_lines(
        documents(spark, EDGE_CASE_ROWS).withColumn("score", lit("old")), model
    )
    rows = result_df.collect()
    assert_passthrough_preserved(result_df, rows, "line_scores", "line_labels", "score")
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (not plain.split_words(row.text))
        for row in rows
    )
    assert all(len(row.line_scores) == (row.text or "").count("\n") + 1 for row in rows)
    assert len({row.score for row in rows if row.text == DUPLICATE_ROW[1]}) == 1


def test_handles_empty_training_and_scoring_input(spark, model):
    untrained_model = fit_line_crf(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_lines(documents(spark, [(1, "a\nb")]), untrained_model).first().score
        == 0.5
    )
    assert score_lines(documents(spark, []), model).collect() == []
