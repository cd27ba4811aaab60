from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quartercast.llm.mixing import (
    replicate_rows,
    fit_domain_model,
    mix_to_targets,
    predict_domains,
)
from tests.building import create_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passthrough_preserved,
    documents,
    make_sentence,
)

SYLLABLES = {"law": "ba ke di mo", "sport": "zu xi qo wy"}
LABELLED_SCHEMA = "text string, domain string"
SCORED_SCHEMA = "doc_id long, n_tokens long, posterior map<string, double>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_sentence(seed, 50, syllables), domain)
        for domain, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    return fit_domain_model(
        create_df(
            spark,
            [*rows, (None, "law"), ("", "unseen"), ("stray", None)],
            LABELLED_SCHEMA,
        )
    )


def totals(rows, domains: str, weight_column: str) -> np.ndarray:
    return np.array(
        [
            sum(
                row[weight_column] * row.n_tokens * row.posterior[domain]
                for row in rows
            )
            for domain in domains
        ]
    )


def test_posteriors_are_confident_for_single_domain_texts_and_uncertain_for_mixed_texts(
    spark, model
):
    law_text, sport_text = (
        make_sentence(99, 20, syllables) for syllables in SYLLABLES.values()
    )
    scored_df = predict_domains(
        documents(
            spark, enumerate([law_text, sport_text, f"{law_text} {sport_text}", None])
        ),
        model,
    )
    law_posteriors = [
        row.posterior["law"] for row in scored_df.orderBy("doc_id").collect()
    ]
    assert model.domains == ("law", "sport")
    assert law_posteriors == [
        pytest.approx(1),
        pytest.approx(0, abs=1e-6),
        pytest.approx(0.5, abs=0.4),
        0.5,
    ]


def test_soft_memberships_reach_targets_with_non_negative_rates(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([2, 0.7, 0.5], 3000).tolist()
    token_counts = rng.integers(1, 500, 3000).tolist()
    docs_df = create_df(
        spark,
        [
            (doc_id, token_counts[doc_id], dict(zip("abc", posteriors[doc_id])))
            for doc_id in range(3000)
        ],
        SCORED_SCHEMA,
    )
    rows = mix_to_targets(
        docs_df, {"a": 3, "b": 3, "c": 4, "absent": 5}, total_tokens=500_000
    ).collect()
    assert totals(rows, "abc", "rate") == pytest.approx(
        [150_000, 150_000, 200_000], rel=0.002
    )
    assert totals(rows, "abc", "copies") == pytest.approx(
        [150_000, 150_000, 200_000], rel=0.04
    )
    assert min(row.rate for row in rows) == 0
    assert all(abs(row.copies - row.rate) < 1 for row in rows)


def test_unclipped_rates_match_closed_form_least_squares_solution(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.6, 0.5, 0.4], 400)
    token_counts = rng.integers(1, 500, 400)
    rows = [
        (
            doc_id,
            int(token_counts[doc_id]),
            dict(zip("abc", posteriors[doc_id].tolist())),
        )
        for doc_id in range(400)
    ]
    mixed_df = mix_to_targets(
        create_df(spark, rows, SCORED_SCHEMA), dict.fromkeys("abc", 1), tolerance=1e-4
    )
    multipliers = np.linalg.solve(
        (posteriors.T * token_counts) @ posteriors,
        token_counts.sum() / 3 - token_counts @ posteriors,
    )
    assert [
        rate for _, rate in collect_sorted_rows(mixed_df, "doc_id", "rate")
    ] == pytest.approx(1 + posteriors @ multipliers, abs=1e-3)
    assert collect_sorted_rows(mixed_df.select("on_target").distinct()) == [(True,)]


def test_infeasible_targets_return_closest_mix(spark, caplog):
    rows = [
        (1, 990, {"a": 1.0}),
        (2, 10, {"b": 1.0}),
        (3, 50, {"c": 1.0}),
        (4, 7, {"free": 1.0}),
        (5, None, None),
    ]
    mixed_df = mix_to_targets(
        create_df(spark, rows, SCORED_SCHEMA),
        {"a": 1, "b": 1, "c": 0},
        total_tokens=1980,
        max_rate=3,
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "rate") == [
        (1, 1),
        (2, 3),
        (3, 0),
        (4, 1),
        (5, 1),
    ]
    assert collect_sorted_rows(replicate_rows(mixed_df), "doc_id") == [
        (1,),
        (2,),
        (2,),
        (2,),
        (4,),
        (5,),
    ]
    assert "closest mix" in caplog.text
    assert collect_sorted_rows(mixed_df.select("on_target").distinct()) == [(False,)]
    with pytest.raises(ValueError, match="negative"):
        mix_to_targets(mixed_df, {"a": -1})


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"rate": lit("old"), "posterior": lit(1)}
    )
    scored_df = predict_domains(docs_df, model)
    result_df = mix_to_targets(scored_df, {"law": 1, "sport": 1})
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert "Python" not in get_physical_plan(scored_df) + get_physical_plan(result_df)
    assert_passthrough_preserved(
        result_df, rows, "n_tokens", "posterior", "rate", "copies", "on_target"
    )
    assert all(
        row.n_tokens == len(plain.split_words(row.text)) and 0 <= row.rate <= 10
        for row in rows
    )
    assert all(sum(row.posterior.values()) == pytest.approx(1) for row in rows)


def test_handles_empty_tables(spark, model):
    no_domains_df = predict_domains(
        documents(spark, [(1, "a b")]),
        fit_domain_model(create_df(spark, [], LABELLED_SCHEMA)),
    )
    assert collect_sorted_rows(
        mix_to_targets(no_domains_df, {"law": 1}), "n_tokens", "rate", "copies"
    ) == [(2, 1.0, 1)]
    assert (
        mix_to_targets(
            predict_domains(documents(spark, []), model), {"law": 1}
        ).collect()
        == []
    )
