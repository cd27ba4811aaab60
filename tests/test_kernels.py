from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from quartercast.functions import kernels
from tests import brute_force

LOOK_BACK = 3
TOLERANCE = (
    1e-12  # Allows for rounding differences from summation order in matrix products
)


def init_training_states(*seeds: int) -> np.ndarray:
    weights = np.stack([kernels.initial_weights(LOOK_BACK, seed) for seed in seeds])
    return np.hstack([weights, np.zeros_like(weights), np.zeros_like(weights)])


def run_training(
    states: np.ndarray, series: list[np.ndarray], batch_size: int, epochs: range
) -> np.ndarray:
    *_, final_states = kernels.train(
        states, series, LOOK_BACK, batch_size, epochs, kernels.LEARNING_RATE, seed=7
    )
    return final_states.reshape(len(series), -1).astype(np.float64)


def make_sine_wave(length: int) -> np.ndarray:
    return 0.5 + 0.5 * np.sin(np.arange(length) / 3)


def test_initial_weights_are_glorot_uniform_with_zero_biases():
    weights = kernels.initial_weights(25, seed=1)
    gate_rows = weights[:-5].reshape(12, 26)
    assert np.abs(gate_rows).max() == pytest.approx(np.sqrt(6 / (25 + 16)), rel=0.02)
    assert not gate_rows[:, -1].any()
    assert weights[-1] == 0


def test_outputs_match_reference_gate_equations():
    weights = np.random.default_rng(0).normal(size=kernels.weight_count(LOOK_BACK))
    values = make_sine_wave(20)
    inputs, _ = brute_force.build_lagged_samples(np.append(values, 0), LOOK_BACK)
    expected = brute_force.predictor_from_flat_weights(weights)(inputs)
    np.testing.assert_allclose(
        kernels.network_outputs(weights, values), expected, rtol=1e-12
    )


def test_large_weights_do_not_overflow():
    with np.errstate(all="raise"):
        assert np.isfinite(
            kernels.network_outputs(
                np.full(kernels.weight_count(LOOK_BACK), -1e6), make_sine_wave(5)
            )
        ).all()


def test_gradient_matches_finite_differences():
    weights = np.random.default_rng(0).normal(size=kernels.weight_count(LOOK_BACK))
    inputs, labels = brute_force.build_lagged_samples(make_sine_wave(13), LOOK_BACK)
    inputs_with_bias = np.column_stack([inputs, np.ones(10)])
    analytic_gradient = kernels.compute_gradient(
        weights[None], inputs_with_bias[None], labels[None], np.full((1, 10), 0.1)
    )[0]
    np.testing.assert_allclose(
        analytic_gradient,
        brute_force.numeric_gradient(weights, inputs, labels),
        atol=1e-7,
    )


def test_training_matches_reference_adam_with_shuffling_and_partial_last_batch():
    inputs, labels = brute_force.build_lagged_samples(make_sine_wave(26), LOOK_BACK)
    weights = kernels.initial_weights(LOOK_BACK, 1)
    first_moment = 0
    second_moment = 0
    step = 0
    for epoch in range(4):
        order = np.random.default_rng([7, epoch]).random(len(labels)).argsort()
        for batch in (order[:10], order[10:20], order[20:]):
            gradient = brute_force.numeric_gradient(
                weights, inputs[batch], labels[batch]
            )
            step = step + 1
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            weights = weights - 0.001 * np.sqrt(1 - 0.999**step) / (
                1 - 0.9**step
            ) * first_moment / (np.sqrt(second_moment) + 1e-7)
    [state] = run_training(init_training_states(1), [make_sine_wave(26)], 10, range(4))
    np.testing.assert_allclose(state[: len(weights)], weights, atol=1e-6)


@pytest.mark.parametrize("batch_size", [1, 10, 100])
def test_stacked_training_matches_individual_training(batch_size):
    series = [make_sine_wave(length) for length in (150, 64, 63, 4)]
    stacked_states = run_training(
        init_training_states(0, 1, 2, 3), series, batch_size, range(3)
    )
    for seed, values in enumerate(series):
        [individual_state] = run_training(
            init_training_states(seed), [values], batch_size, range(3)
        )
        np.testing.assert_allclose(
            individual_state, stacked_states[seed], rtol=0, atol=TOLERANCE
        )


def test_resumed_training_matches_uninterrupted_training():
    checkpoint = run_training(
        init_training_states(0), [make_sine_wave(50)], 10, range(3)
    )
    uninterrupted = run_training(
        init_training_states(0), [make_sine_wave(50)], 10, range(8)
    )
    np.testing.assert_array_equal(
        run_training(checkpoint, [make_sine_wave(50)], 10, range(3, 8)), uninterrupted
    )


def test_bulk_tanh_matches_numpy_and_is_independent_of_other_elements():
    values = np.concatenate(
        [np.linspace(-6, 6, 100_001), [1e-100, 1e6, -1e100, np.inf, -np.inf, np.nan]]
    )
    results = values.copy()
    kernels.bulk_tanh(results, out=results)
    np.testing.assert_allclose(results, np.tanh(values), rtol=1e-15)
    small_values = values[np.abs(values) < 1]
    np.testing.assert_array_equal(
        kernels.bulk_tanh(small_values, out=small_values), results[np.abs(values) < 1]
    )


def test_training_with_bulk_tanh_matches_training_with_numpy_tanh(monkeypatch):
    fitted = run_training(
        init_training_states(0, 1),
        [make_sine_wave(400), make_sine_wave(90)],
        10,
        range(100),
    )
    monkeypatch.setattr(kernels, "bulk_tanh", np.tanh)
    expected = run_training(
        init_training_states(0, 1),
        [make_sine_wave(400), make_sine_wave(90)],
        10,
        range(100),
    )
    np.testing.assert_allclose(fitted, expected, rtol=0, atol=TOLERANCE)


def test_fast_sigmoid_matches_logistic_function():
    values = np.concatenate(
        [
            np.linspace(-6, 6, 100_001),
            [1e-100, 700, -700, 1e100, np.inf, -np.inf, np.nan],
        ]
    )
    results = values.copy()
    kernels.fast_sigmoid(results, out=results)
    np.testing.assert_allclose(results, 1 / (1 + np.exp(-values)), rtol=0, atol=1e-15)


@pytest.mark.parametrize("spread", [0.3, 3, 30])
def test_training_forward_pass_matches_inference_with_dirty_scratch_buffer(spread):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, spread, (50, kernels.weight_count(LOOK_BACK)))
    inputs = rng.random((50, 1, 4))
    scratch = kernels._allocate_scratch_buffer(weights, 80)
    scratch.fill(np.nan)
    gradient = kernels.compute_gradient(
        weights, inputs, np.zeros((50, 1)), np.full((50, 1), 0.5), scratch
    )
    np.testing.assert_allclose(
        gradient[:, -1:], kernels.forward(weights, inputs), rtol=0, atol=1e-14 * spread
    )


def test_adam_step_does_not_copy_weights():
    state = np.zeros((3, 400, 317))
    gradient = np.ones((400, 317))
    tracemalloc.start()
    kernels._adam_step(state, gradient, np.full((400, 1), 0.001))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < gradient.nbytes / 4


def test_training_state_stores_standard_adam_moments():
    inputs, labels = brute_force.build_lagged_samples(make_sine_wave(13), LOOK_BACK)
    weights = kernels.initial_weights(LOOK_BACK, 1)
    inputs_with_bias = np.column_stack([inputs, np.ones(10)])
    [gradient] = kernels.compute_gradient(
        weights[None], inputs_with_bias[None], labels[None], np.full((1, 10), 0.1)
    )
    _, first_moment, second_moment = run_training(
        init_training_states(1), [make_sine_wave(13)], 10, range(1)
    ).reshape(3, -1)
    np.testing.assert_allclose(
        [first_moment, second_moment],
        [0.1 * gradient, 0.001 * gradient**2],
        rtol=TOLERANCE,
    )
