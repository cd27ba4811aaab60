"""NumPy kernels that run inside Spark tasks: forward pass, backpropagation, Adam and a ridge solver.

The forecast model is a four-unit LSTM layer followed by one linear output. It processes its `look_back`
inputs as a single time step from a zero state, so the forget gate and the recurrent weights
have no effect and only the input, candidate and output gates are needed.

Weights are stored as one flat vector: twelve gate rows, each with `look_back` weights and a bias, then four
output weights and the output bias. A training *state* is that vector followed by Adam's first and second moments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

UNITS = 4
GATE_ROWS = 3 * UNITS

# Adam (Kingma and Ba, 2015).
LEARNING_RATE = 0.001
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7


class _RationalApproximation:
    """Coefficients of `constant + numerator(u) / denominator(u)`, highest power first, omitting the denominator's leading 1."""

    def __init__(
        self, constant: float, numerator: Sequence[float], denominator: Sequence[float]
    ) -> None:
        # Store as arrays so NumPy does not have to convert a Python scalar on every operation.
        self.constant = np.array(constant)
        self.numerator = list(map(np.array, numerator))
        self.denominator = list(map(np.array, denominator))


# Rational approximations in u = x * x, interpolated at Chebyshev nodes and accurate to double precision: tanh(x) / x
# and (sigmoid(x) - 1/2) / x for |x| up to the limit, and tanh(x) / x for the cell state, where |x| never exceeds 1.
_APPROXIMATION_LIMIT = 2
_TANH = _RationalApproximation(
    0.021765420492366645,
    (15.443445825187426, 2615.1802529112706, 100541.91197732548, 775679.806773472),
    (314.87452487976475, 21686.276221455588, 372972.63332837686, 792938.4454635497),
)
_SIGMOID = _RationalApproximation(
    0.008854875369690762,
    (9.549113203755441, 2177.9791225693752, 75207.08650757761),
    (453.2715616931306, 35975.72505559033, 311874.7958221211),
)
_CELL_TANH = _RationalApproximation(
    0.03541950147876305,
    (9.549113203755441, 544.4947806423438, 4700.442906723601),
    (113.31789042328265, 2248.4828159743956, 4873.043684720642),
)

_ACTIVATION_ROWS = (
    GATE_ROWS + 3 * UNITS
)  # per sample: gates, cell state, hidden state and hidden state gradient


def weight_count(look_back: int) -> int:
    return GATE_ROWS * (look_back + 1) + UNITS + 1


def initial_weights(look_back: int, seed: int) -> np.ndarray:
    """Return Glorot-uniform weights and zero biases. The fan-out includes all four LSTM gates."""
    rng = np.random.default_rng(seed)
    gates = np.zeros((GATE_ROWS, look_back + 1))
    gates[:, :-1] = rng.uniform(-1, 1, (GATE_ROWS, look_back)) * np.sqrt(
        6 / (look_back + 4 * UNITS)
    )
    dense = rng.uniform(-1, 1, UNITS) * np.sqrt(6 / (UNITS + 1))
    return np.concatenate([gates.ravel(), dense, [0.0]])


def initialize_state(
    checkpoint: np.ndarray | None, look_back: int, seed: int
) -> np.ndarray:
    """Build a full training state from an existing state, from weights only, or from `seed` if `checkpoint` is None."""
    initial_values = (
        initial_weights(look_back, seed) if checkpoint is None else checkpoint
    )
    return np.concatenate(
        [initial_values, np.zeros(3 * weight_count(look_back) - len(initial_values))]
    )


def split_inputs_and_labels(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Extract each sample's last value as its label and overwrite it in place with the bias input 1."""
    labels = samples[..., -1].copy()
    samples[..., -1] = 1
    return samples, labels


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the gate rows, output weights and output bias in stacked flat weight vectors."""
    gate_rows = weights[:, : -UNITS - 1].reshape(len(weights), GATE_ROWS, -1)
    return gate_rows, weights[:, None, -UNITS - 1 : -1], weights[:, -1:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (np.tanh(values * 0.5) + 1) * 0.5


def _evaluate_rational(
    approximation: _RationalApproximation, squares: np.ndarray
) -> np.ndarray:
    """Evaluate both polynomials with Horner's rule. This needs only one division, which costs as much as five other operations."""
    numerator = squares * approximation.numerator[0]
    for coefficient in approximation.numerator[1:-1]:
        numerator += coefficient
        numerator *= squares
    numerator += approximation.numerator[-1]
    denominator = squares + approximation.denominator[0]
    for coefficient in approximation.denominator[1:]:
        denominator *= squares
        denominator += coefficient
    numerator /= denominator
    numerator += approximation.constant
    return numerator


def _approximate_activation(
    exact: Callable,
    approximation: _RationalApproximation,
    offset: float,
    values: np.ndarray,
    out: np.ndarray,
) -> np.ndarray:
    """Compute `offset + x * approximation(x * x)`, falling back to `exact` for values beyond `_APPROXIMATION_LIMIT`."""
    squares = np.square(values)
    [out_of_range] = (squares > _APPROXIMATION_LIMIT**2).ravel().nonzero()
    exact_results = exact(values.take(out_of_range))
    squares.put(out_of_range, 0)
    np.multiply(values, _evaluate_rational(approximation, squares), out=out)
    if offset:
        out += offset
    out.put(out_of_range, exact_results)
    return out


def bulk_tanh(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute `np.tanh` to within rounding error, optimized for large arrays. Each output depends only on its own input.

    Without AVX-512, `np.tanh` costs about as much as fifty additions and takes more than half of a training step.
    """
    return _approximate_activation(np.tanh, _TANH, 0, values, out)


def fast_sigmoid(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute the logistic function to within rounding error, using the same approach as `bulk_tanh`."""
    return _approximate_activation(_sigmoid, _SIGMOID, 0.5, values, out)


def _compute_gate_inputs(
    weights: np.ndarray, inputs: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Compute the gate pre-activations with shape `[gate, unit, network, sample]`, so each gate is contiguous in memory."""
    np.matmul(
        _unpack_weights(weights)[0],
        inputs.swapaxes(1, 2),
        out=out.reshape(GATE_ROWS, *inputs.shape[:2]).swapaxes(0, 1),
    )
    return out


def _apply_output_layer(weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    _, dense_w, dense_b = _unpack_weights(weights)
    return (dense_w @ hidden.swapaxes(0, 1))[:, 0] + dense_b


def forward(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass, mapping inputs `[network, sample, input]` to outputs `[network, sample]`."""
    gates = np.empty((3, UNITS, *inputs.shape[:2]), inputs.dtype)
    input_gate, candidate, output_gate = _compute_gate_inputs(weights, inputs, gates)
    return _apply_output_layer(
        weights,
        _sigmoid(output_gate) * np.tanh(_sigmoid(input_gate) * np.tanh(candidate)),
    )


def _allocate_scratch_buffer(weights: np.ndarray, sample_count: int) -> np.ndarray:
    """Allocate a buffer for `compute_gradient` that fits up to `weights.size` weights and `sample_count` samples."""
    return np.empty(_ACTIVATION_ROWS * sample_count + weights.size)


def compute_gradient(
    weights: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    scratch: np.ndarray | None = None,
) -> np.ndarray:
    """Return the gradient of each network's `sum(sample_weights * error ** 2)`, as a view of `scratch` if provided."""
    scratch = (
        _allocate_scratch_buffer(weights, labels.size) if scratch is None else scratch
    )
    activations = scratch[: _ACTIVATION_ROWS * labels.size].reshape(
        -1, UNITS, *labels.shape
    )
    input_gate, candidate, output_gate, cell, hidden, d_hidden = activations
    gates = _compute_gate_inputs(weights, inputs, activations[:3])
    fast_sigmoid(input_gate, out=input_gate)
    bulk_tanh(candidate, out=candidate)
    np.multiply(input_gate, candidate, out=cell)
    cell_tanh = np.multiply(
        cell, _evaluate_rational(_CELL_TANH, np.square(cell)), out=cell
    )
    np.multiply(fast_sigmoid(output_gate, out=output_gate), cell_tanh, out=hidden)
    d_output = 2 * sample_weights * (_apply_output_layer(weights, hidden) - labels)

    gradient = scratch[-weights.size :].reshape(weights.shape)
    d_gate_rows, d_dense_w, d_dense_b = _unpack_weights(gradient)
    np.matmul(d_output[:, None], hidden.transpose(1, 2, 0), out=d_dense_w)
    d_output.sum(axis=1, keepdims=True, out=d_dense_b)

    d_hidden[:] = _unpack_weights(weights)[1].transpose(2, 0, 1)
    d_hidden *= d_output
    d_candidate = np.subtract(
        output_gate, np.multiply(hidden, cell_tanh, out=cell_tanh), out=cell_tanh
    )
    d_candidate *= d_hidden
    d_candidate *= input_gate

    # Overwrite each gate with the loss gradient for its pre-activation, so the working set fits in the CPU cache.
    d_hidden *= hidden
    np.multiply(np.subtract(1, output_gate, out=output_gate), d_hidden, out=output_gate)
    d_input = np.multiply(d_candidate, candidate, out=d_hidden)
    np.multiply(np.subtract(1, input_gate, out=input_gate), d_input, out=input_gate)
    np.subtract(
        d_candidate, np.multiply(d_input, candidate, out=candidate), out=candidate
    )
    np.matmul(
        gates.reshape(GATE_ROWS, *labels.shape).swapaxes(0, 1), inputs, out=d_gate_rows
    )
    return gradient


def _shuffle_indices(counts: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Return a zero-padded permutation of `range(count)` per network, determined only by its count and the seed.

    Only the longest permutation needs a sort. The others are derived from it by filtering out indices that are too large.
    """
    unique_counts, inverse_indices = np.unique(counts, return_inverse=True)
    longest_permutation = (
        np.random.default_rng(seed).random(unique_counts[-1]).argsort(kind="stable")
    )
    in_range = longest_permutation < unique_counts[:, None]
    permutations = np.zeros(in_range.shape, longest_permutation.dtype)
    permutations[np.arange(len(longest_permutation)) < unique_counts[:, None]] = (
        np.broadcast_to(longest_permutation, in_range.shape)[in_range]
    )
    return permutations[inverse_indices]


def _plan_batches(
    counts: np.ndarray, batch_size: int
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield the number of active networks, the batch slice and the per-sample loss weights for each step of an epoch.

    Batches smaller than the step's largest are padded with zero-weight samples.
    """
    for start in range(0, counts[0], batch_size):
        sizes = np.minimum(counts[counts > start] - start, batch_size)[:, None]
        max_size = sizes[0, 0]
        yield len(sizes), slice(start, start + max_size), (
            np.arange(max_size) < sizes
        ) / sizes


def _adam_step(state: np.ndarray, gradient: np.ndarray, step_sizes: np.ndarray) -> None:
    """Update weights and moments in place, reusing `gradient` as scratch space.

    The moments are exponentially decayed sums without their `1 - beta` factors. `step_sizes` includes those factors
    and the bias correction.
    """
    weights, first_moment, second_moment = state
    first_moment *= BETA_1
    first_moment += gradient
    second_moment *= BETA_2
    second_moment += np.square(gradient, out=gradient)
    update = np.sqrt(second_moment, out=gradient)
    update += EPSILON / (1 - BETA_2) ** 0.5
    np.divide(first_moment, update, out=update)
    update *= step_sizes
    weights -= update


def _run_adam_steps(
    state: np.ndarray,
    samples: np.ndarray,
    order: np.ndarray,
    batches: Sequence[tuple[int, slice, np.ndarray]],
    completed_steps: np.ndarray,
    learning_rate: float,
) -> None:
    """Run one Adam step per batch, updating `state` in place. `order[network, position]` indexes into `samples`."""
    unique_steps, inverse_indices = np.unique(completed_steps, return_inverse=True)
    timesteps = unique_steps + np.arange(1, len(batches) + 1)[:, None]
    step_sizes = (
        learning_rate
        * np.sqrt((1 - BETA_2**timesteps) / (1 - BETA_2))
        * (1 - BETA_1)
        / (1 - BETA_1**timesteps)
    )
    records = samples.view(f"V{samples[0].nbytes}")[
        :, 0
    ]  # view each sample as one element so fetching it takes a single copy
    scratch = _allocate_scratch_buffer(state[0], batches[0][2].size)
    state[1] *= 1 / (1 - BETA_1)
    state[2] *= 1 / (1 - BETA_2)
    for step, (active_count, batch_slice, sample_weights) in enumerate(batches):
        batch = records[order[:active_count, batch_slice].ravel()].view(samples.dtype)
        inputs, labels = split_inputs_and_labels(
            batch.reshape(*sample_weights.shape, -1)
        )
        gradient = compute_gradient(
            state[0, :active_count], inputs, labels, sample_weights, scratch
        )
        _adam_step(
            state[:, :active_count],
            gradient,
            step_sizes[step, inverse_indices[:active_count], None],
        )
    state[1] *= 1 - BETA_1
    state[2] *= 1 - BETA_2


def _warm_up_blas() -> None:
    """Run one larger matrix multiplication. Until it has done so, OpenBLAS is up to 4x slower for some small shapes."""
    np.matmul(np.ones((96, 96)), np.ones((96, 96)))


def train(
    states: np.ndarray,
    series: Sequence[np.ndarray],
    look_back: int,
    batch_size: int,
    epochs: range,
    learning_rate: float,
    seed: int,
) -> Iterator[np.ndarray]:
    """Train one network per series in lockstep and yield a view of their states after each epoch.

    A single network is too small to use NumPy efficiently, so operations are vectorized across networks. The series
    must be sorted by descending length, so the networks with batches remaining in an epoch form a prefix of the stack.
    Each network's result is independent of the others. Matrix multiplication may round differently depending on the
    stack's shape, so training uses double precision, where the effect on weights and scores is negligible.
    """
    state = np.array(
        states.reshape(len(series), 3, -1).swapaxes(0, 1), dtype=np.float64, order="C"
    )
    lengths = np.array([len(values) for values in series])
    offsets = (lengths.cumsum() - lengths)[:, None]
    samples = sliding_window_view(
        np.concatenate(series, dtype=np.float64), look_back + 1
    )
    counts = lengths - look_back
    batches = list(_plan_batches(counts, batch_size))

    _warm_up_blas()
    for epoch in epochs:
        order = offsets + _shuffle_indices(counts, [seed, epoch])
        _run_adam_steps(
            state,
            samples,
            order,
            batches,
            epoch * np.ceil(counts / batch_size),
            learning_rate,
        )
        yield state.swapaxes(0, 1)


def train_chunk(
    state: np.ndarray,
    values: np.ndarray,
    look_back: int,
    batch_size: int,
    epoch: int,
    completed_steps: int,
    seed: int,
) -> np.ndarray:
    """Return one network's state after a single pass over `values`. For a full series, this equals one epoch of `train`."""
    stacked_state = np.array(state.reshape(3, 1, -1), dtype=np.float64)
    counts = np.array([len(values) - look_back])
    batch_size = min(batch_size, counts[0])
    batches = list(_plan_batches(counts, batch_size))
    order = _shuffle_indices(counts, [seed, epoch])
    samples = sliding_window_view(values, look_back + 1)
    _run_adam_steps(
        stacked_state,
        samples,
        order,
        batches,
        np.array([completed_steps], float),
        LEARNING_RATE,
    )
    return stacked_state.ravel()


def network_outputs(
    weights: np.ndarray | None, values: np.ndarray
) -> np.ndarray | None:
    """Return one network's prediction for each sliding input window over `values`, in double precision."""
    if weights is None:
        return None
    sample_width = (len(weights) - UNITS - 1) // GATE_ROWS
    inputs, _ = split_inputs_and_labels(
        sliding_window_view(np.append(values, 0), sample_width).copy()
    )
    return forward(weights[None], inputs[None])[0]


def roll_forward(weights: np.ndarray, values: np.ndarray, steps: int) -> np.ndarray:
    """Forecast `steps` values autoregressively from the input window `values`, feeding each prediction back as input."""
    series = np.append(values, np.zeros(steps))
    for step in range(steps):
        [series[len(values) + step]] = network_outputs(
            weights, series[step : len(values) + step]
        )
    return series[len(values) :]


def network_squared_error(
    state: np.ndarray, values: np.ndarray, look_back: int
) -> float:
    """Return a network's sum of squared errors over all samples in `values`."""
    if len(values) <= look_back:
        return 0.0
    errors = (
        network_outputs(state[: weight_count(look_back)], values[:-1])
        - values[look_back:]
    )
    return float(errors @ errors)


def normal_equations(values: np.ndarray, look_back: int) -> np.ndarray:
    """Return the flattened `[X'X | X'y]` for the samples in `values`. Results can be summed across blocks."""
    inputs, labels = split_inputs_and_labels(
        sliding_window_view(values, look_back + 1).copy()
    )
    return (inputs.T @ np.column_stack([inputs, labels])).ravel()


def solve_ridge(equations: np.ndarray, look_back: int, penalty: float) -> np.ndarray:
    """Solve ridge regression from flattened normal equations. Return the weights followed by the unpenalized intercept."""
    system = equations.reshape(look_back + 1, -1)
    return np.linalg.solve(
        system[:, :-1] + np.diag([penalty] * look_back + [0]), system[:, -1]
    )


def linear_squared_error(
    coefficients: np.ndarray, values: np.ndarray, look_back: int
) -> float:
    """Return a linear model's sum of squared errors over all samples in `values`."""
    if len(values) <= look_back:
        return 0.0
    errors = (
        np.correlate(values[:-1], coefficients[:-1])
        + coefficients[-1]
        - values[look_back:]
    )
    return float(errors @ errors)
