"""Tests that vectorized training of multiple runs avoids wasting steps on padding."""

from __future__ import annotations

import re

import numpy as np
from quartercast.functions import kernels
from quartercast.operators.series import build_training_series
from quartercast.operators.trials import trial_grid
from tests.building import store


def test_last_batch_is_padded_only_to_largest_remainder():
    batches = kernels._plan_batches(np.array([206, 203, 150]), 100)
    assert [sample_weights.shape for _, _, sample_weights in batches] == [
        (3, 100),
        (3, 100),
        (2, 6),
    ]


def test_batched_shuffle_matches_individual_shuffle_for_each_length():
    counts = np.array([90, 90, 41, 1])
    for count, indices in zip(counts, kernels._shuffle_indices(counts, [7, 3])):
        np.testing.assert_array_equal(
            indices[:count], np.random.default_rng([7, 3]).random(count).argsort()
        )
        assert not indices[count:].any()
