"""Cluster a bounded sample of texts into themes by term co-occurrence.

Each theme is a multinomial over terms, and the mixture is fitted by expectation maximisation (Nigam et al., 2000).
"""

from __future__ import annotations

from operator import itemgetter

import numpy as np

NUM_RESTARTS = 8  # EM converges to a local optimum, so keep the best of several runs
TOLERANCE = 1e-6


def _run_em(
    text_ids: np.ndarray, term_ids: np.ndarray, resp: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run EM to convergence from responsibilities `resp[theme, text]`. Return the final log posterior and `resp`."""
    prev_log_posterior = -np.inf
    while True:
        counts = 1 + np.array(
            [np.bincount(term_ids, theme_resp[text_ids]) for theme_resp in resp]
        )
        log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
        log_likelihoods = np.array(
            [
                np.bincount(text_ids, theme_log_probs[term_ids])
                for theme_log_probs in log_probs
            ]
        )
        log_evidence = np.logaddexp.reduce(log_likelihoods)
        log_posterior, resp = log_evidence.sum() + log_probs.sum(), np.exp(
            log_likelihoods - log_evidence
        )
        if log_posterior - prev_log_posterior <= TOLERANCE * abs(log_posterior):
            return log_posterior, resp
        prev_log_posterior = log_posterior


def cluster_texts(
    text_ids: np.ndarray, term_ids: np.ndarray, num_themes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster texts, where text `text_ids[i]` contains term `term_ids[i]`.

    Returns the distinct text ids and the theme of each. Themes are numbered by descending size, starting at 0.
    """
    unique_ids, text_ids = np.unique(text_ids, return_inverse=True)
    if not len(unique_ids):
        return unique_ids, unique_ids
    initial_resps = np.random.default_rng(0).dirichlet(
        np.ones(num_themes), (NUM_RESTARTS, len(unique_ids))
    )
    _, resp = max(
        (_run_em(text_ids, term_ids, initial.T) for initial in initial_resps),
        key=itemgetter(0),
    )
    assignments = resp.argmax(axis=0)
    themes_by_size = np.argsort(
        -np.bincount(assignments, minlength=num_themes), kind="stable"
    )
    return unique_ids, np.argsort(themes_by_size)[assignments]
