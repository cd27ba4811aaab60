"""Resample a corpus to target domain weights under soft domain assignments, using built-in Spark functions.

A naive Bayes classifier, fitted on a labelled table, gives every document a posterior over the domains. A document
sampled `rate` times on average then contributes `rate * n_tokens * posterior[d]` tokens to domain `d`. The rates are
fitted by least squares so that these expected totals match the targets, using accelerated projected gradient descent
(Beck and Teboulle, 2009). Each step is one aggregation over all documents and collects only one total per domain.
NumPy handles just those totals and the model's count table on the driver; no Python runs on the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    map_values,
    pmod,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from quartercast.llm.columns import doubles, indices, let, words
from quartercast.llm.frames import with_struct_fields
from quartercast.operators.skew import unique_column_name
from quartercast.scratch import materialize_as_table

log = logging.getLogger(__name__)

MAX_DOMAINS = 64
UNIFORM_SHARE = 0.1  # uniform smoothing weight in each domain's word distribution, so no word has zero probability


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    log_priors: np.ndarray  # [domain]
    log_likelihoods: np.ndarray  # [domain, word bucket]


def _hash_bucket(word: Column, buckets: int) -> Column:
    return pmod(F.hash(word), lit(buckets))


def fit_domain_model(labelled: DataFrame, buckets: int = 1 << 13) -> DomainModel:
    """Fit multinomial naive Bayes on the hashed words of all (text, domain) rows.

    Rows with a null domain or no words are ignored, so an empty table gives a model with no domains.
    """
    exploded = labelled.filter(isnotnull("domain")).select(
        "domain", explode(words()).alias("word")
    )
    bucket_counts = exploded.groupBy(
        "domain", _hash_bucket(col("word"), buckets).alias("bucket")
    ).count()
    rows = sorted(
        bucket_counts.groupBy("domain")
        .agg(collect_list(array("bucket", "count")))
        .take(MAX_DOMAINS + 1)
    )
    if len(rows) > MAX_DOMAINS:
        raise ValueError(f"the labelled table has more than {MAX_DOMAINS} domains")

    counts = np.array(
        [np.bincount(*np.transpose(pairs), buckets) for _, pairs in rows]
    ).reshape(len(rows), buckets)
    totals = counts.sum(axis=1)
    likelihoods = (1 - UNIFORM_SHARE) * counts / totals[
        :, None
    ] + UNIFORM_SHARE / buckets
    return DomainModel(
        tuple(domain for domain, _ in rows),
        np.log(totals / totals.sum()),
        np.log(likelihoods).round(3),
    )


def predict_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add `n_tokens`, the word count, and `posterior`, a map from each domain to its probability.

    Naive Bayes wrongly assumes independent words, so the log-likelihood is divided by the square root of the word
    count. A null or empty text has no tokens and gets the prior. Rows are scored independently, without a shuffle.
    """

    def logit(buckets: Column, log_prior: float, log_likelihoods: np.ndarray) -> Column:
        def sum_log_likelihoods(table: Column) -> Column:
            return aggregate(buckets, lit(0.0), lambda acc, bucket: acc + table[bucket])

        temperature = sqrt(greatest(size(buckets), lit(1)))
        return let(doubles(log_likelihoods), sum_log_likelihoods) / temperature + float(
            log_prior
        )

    def softmax(logits: Column) -> Column:
        def to_probability(domain_logit: Column) -> Column:
            return 1 / aggregate(
                logits, lit(0.0), lambda acc, other: acc + exp(other - domain_logit)
            )

        return map_from_arrays(
            lit(list(model.domains)).cast("array<string>"),
            transform(logits, to_probability),
        )

    def predict(buckets: Column) -> Column:
        logits = array(
            *[
                logit(buckets, *params)
                for params in zip(model.log_priors, model.log_likelihoods)
            ]
        )
        posterior = let(logits.cast("array<double>"), softmax)
        return struct(
            size(buckets).cast("long").alias("n_tokens"), posterior.alias("posterior")
        )

    word_buckets = transform(
        words(), lambda word: _hash_bucket(word, model.log_likelihoods.shape[1])
    )
    return with_struct_fields(docs, let(word_buckets, predict))


def _domain_probability(domain: str) -> Column:
    return coalesce(try_element_at("posterior", lit(domain)), lit(0.0))


def _sampling_rate(
    steps: Sequence[np.ndarray], domains: Sequence[str], max_rate: float
) -> Column:
    """Return a document's sampling rate after `steps`, each a momentum followed by one update per domain.

    The rate depends only on the document's posterior and these few coefficients, so it is recomputed, not stored.
    """
    if not steps:
        return lit(1.0)

    def replay_steps(probabilities: Column) -> Column:
        def apply_step(rates: Column, step: Column) -> Column:
            update = sum(probabilities[i] * step[i + 1] for i in range(len(domains)))
            unclipped = rates[0] + step[0] * (rates[0] - rates[1]) + update
            return array(
                least(greatest(unclipped, lit(0.0)), lit(float(max_rate))), rates[0]
            )

        return aggregate(array(*map(doubles, steps)), doubles([1, 1]), apply_step)[0]

    return let(array(*map(_domain_probability, domains)), replay_steps)


def expected_tokens(
    docs: DataFrame, domains: Sequence[str], rate: Column
) -> np.ndarray:
    """Return the expected token count per domain when documents are sampled at `rate`."""
    weighted = docs.select("posterior", (rate * col("n_tokens")).alias("drawn"))
    totals = [
        coalesce(F.sum(col("drawn") * _domain_probability(domain)), lit(0.0))
        for domain in domains
    ]
    return np.array(weighted.agg(*totals).first() if domains else [])


def _optimize_sampling_rates(
    docs: DataFrame,
    baseline_tokens: Mapping[str, float],
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
) -> tuple[list[np.ndarray], bool]:
    """Return the steps that minimise the sum of `(total - target) ** 2 / baseline`, and whether the targets are met.

    With this weighting, and distances between rates weighted by tokens, the curvature is at most 1, so the step size
    is 1 and no line search is needed. Momentum restarts whenever the loss increases. The totals converge, so they
    either reach the targets or plateau.
    """
    domains = list(baseline_tokens)
    baseline = np.array(list(baseline_tokens.values()))
    steps = []
    steps_since_restart = 0
    totals = baseline
    prev_totals = baseline
    max_error = tolerance * np.where(targets > 0, targets, baseline)
    while True:
        momentum = steps_since_restart / (steps_since_restart + 3)
        steps.append(
            np.append(
                momentum,
                (targets - totals - momentum * (totals - prev_totals)) / baseline,
            ).round(9)
        )
        prev_totals = totals
        totals = expected_tokens(
            docs, domains, _sampling_rate(steps, domains, max_rate)
        )
        if (abs(totals - targets) <= max_error).all():
            return steps, True
        if (abs(totals - prev_totals) <= max_error / 10).all():
            log.warning(
                "the closest mix for %s has %s tokens instead of %s",
                domains,
                totals.round(),
                targets.round(),
            )
            return steps, False
        steps_since_restart = (
            steps_since_restart + 1
            if ((totals - targets) ** 2 - (prev_totals - targets) ** 2) @ (1 / baseline)
            < 0
            else 0
        )


def mix_to_targets(
    docs: DataFrame,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = 10.0,
    tolerance: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Add `rate` (0 to `max_rate`), `copies` and `on_target` to rows with `doc_id`, `n_tokens` and `posterior`.

    `total_tokens` is split among the domains in `weights` in proportion to their weights, and defaults to their current
    total. Domains with no tokens are excluded, and unlisted domains have no target. Fitting stops when every total is
    within `tolerance` of its target; infeasible targets give the closest mix, with `on_target` false on all rows.
    `copies` is the rate after unbiased stochastic rounding, seeded by a hash of the row.

    Every row is kept, and duplicate rows get identical results. A null `n_tokens` counts as 0, and a null posterior
    leaves the rate at 1. The input is materialized once, so drop unneeded columns first.
    """
    if (
        not all(
            0 <= value < math.inf for value in (*weights.values(), total_tokens or 0)
        )
        or tolerance <= 0
    ):
        raise ValueError(
            "weights and total_tokens must be finite and not negative, and the tolerance positive"
        )
    docs = materialize_as_table(docs)
    domain_tokens = zip(weights, expected_tokens(docs, list(weights), lit(1.0)))
    baseline_tokens = {
        domain: tokens for domain, tokens in domain_tokens if tokens >= 0.5
    }
    domain_weights = np.array([weights[domain] for domain in baseline_tokens], float)
    targets = (
        domain_weights
        / (domain_weights.sum() or 1)
        * (sum(baseline_tokens.values()) if total_tokens is None else total_tokens)
    )
    steps, on_target = (
        _optimize_sampling_rates(docs, baseline_tokens, targets, max_rate, tolerance)
        if baseline_tokens
        else ([], True)
    )

    row_hash = xxhash64(lit(seed), "doc_id", "n_tokens", map_values("posterior"))
    uniform_draw = shiftrightunsigned(row_hash, 32) / 2.0**32
    with_rate = docs.withColumn(
        "rate", _sampling_rate(steps, list(baseline_tokens), max_rate)
    )
    return with_rate.withColumns(
        {
            "copies": floor(col("rate") + uniform_draw).cast("int"),
            "on_target": lit(on_target),
        }
    )


def replicate_rows(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    copy_index_col = unique_column_name("_copy", mixed)
    return mixed.withColumn(copy_index_col, explode(indices(col("copies")))).drop(
        copy_index_col
    )
