"""Arrow UDFs that wrap the NumPy kernels. Columns that are not passed to a UDF never leave the JVM.

Each row holds a whole block of a series, so one kernel call covers hundreds of samples. Spark's higher-order
functions could express the forward pass, but they are interpreted per element and were far slower in benchmarks.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from quartercast.functions import kernels
from quartercast.settings import SEED

# Pickle the task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(kernels)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STACK_SAMPLES = 8192  # per vectorized update: large enough to amortize Python overhead, small enough for CPU cache

_ARROW_TYPES = {"double": pa.float64(), "array<double>": pa.list_(pa.float64())}


def _iter_rows(batch: Sequence[pa.Array]) -> Iterator[tuple]:
    return zip(*[column.to_numpy(zero_copy_only=False) for column in batch])


def apply_row_kernel(
    kernel: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply a kernel to the given columns of each row, passing arrays as NumPy vectors."""

    @arrow_udf(return_type)
    def apply(*batch: pa.Array) -> pa.Array:
        return pa.array(
            [kernel(*row) for row in _iter_rows(batch)], _ARROW_TYPES[return_type]
        )

    return apply(*columns)


def predict_outputs(weights: Column | str, values: Column | str) -> Column:
    """Return the network's prediction for each sliding input window of `values`, or null if `weights` is null."""
    return apply_row_kernel(kernels.network_outputs, "array<double>", weights, values)


def forecast_recursively(
    weights: Column | str, values: Column | str, steps: int
) -> Column:
    """Forecast `steps` values from the input window `values`, feeding each prediction back in as an input."""
    return apply_row_kernel(
        kernels.roll_forward, "array<double>", weights, values, lit(steps)
    )


def sum_squared_errors(weights: Column | str, values: Column | str) -> Column:
    """Return the network's sum of squared errors over the samples in `values`, using the row's `look_back`."""
    return apply_row_kernel(
        kernels.network_squared_error, "double", weights, values, "look_back"
    )


class TrainingRun(NamedTuple):
    """The input columns for training one network."""

    train_values: np.ndarray
    look_back: int
    batch_size: int
    stops: np.ndarray  # ascending epoch counts at which to snapshot the network
    state: (
        np.ndarray | None
    )  # a training state to resume from, weights only, or null to initialize new weights
    epochs_done: int
    seed: int  # for weight initialization


def _group_runs_into_stacks(
    runs: Sequence[TrainingRun],
) -> Iterator[tuple[int, Sequence[int]]]:
    """Yield (batch size, run indices) for each stack of runs that can be trained together, longest series first."""
    indices_by_config = defaultdict(list)
    for index, run in sorted(
        enumerate(runs), key=lambda entry: -len(entry[1].train_values)
    ):
        # Any batch size above the sample count gives one batch per epoch, so cap it to reduce padding.
        batch_size = int(min(run.batch_size, max(128, len(run.train_values))))
        indices_by_config[
            batch_size, run.look_back, run.epochs_done, tuple(run.stops)
        ].append(index)
    for (batch_size, *_), run_indices in indices_by_config.items():
        stack_count = min(
            len(run_indices),
            math.ceil(len(run_indices) * batch_size / MAX_STACK_SAMPLES),
        )
        for stack in np.array_split(run_indices, stack_count):
            yield batch_size, stack


def _train_stack(
    stack: Sequence[TrainingRun], batch_size: int, learning_rate: float
) -> Iterator[np.ndarray]:
    """Train a stack of runs and yield their states, indexed `[run, value]`, at each epoch count in `stops`."""
    first_run = stack[0]
    initial_states = np.stack(
        [kernels.initialize_state(run.state, run.look_back, run.seed) for run in stack]
    )
    if first_run.epochs_done in first_run.stops:
        yield initial_states
    epochs = range(first_run.epochs_done, first_run.stops[-1])
    series = [run.train_values for run in stack]
    epoch_states = kernels.train(
        initial_states,
        series,
        first_run.look_back,
        batch_size,
        epochs,
        learning_rate,
        SEED,
    )
    for epochs_done, states in enumerate(epoch_states, first_run.epochs_done + 1):
        if epochs_done in first_run.stops:
            yield states.copy().reshape(initial_states.shape)


def train_networks(
    learning_rate: float = kernels.LEARNING_RATE, *, keep_moments: bool
) -> Column:
    """Train each row's `TrainingRun` and return its state, or only its weights, at each epoch count in `stops`."""

    @arrow_udf("array<array<double>>")
    def train(*batch: pa.Array) -> pa.Array:
        runs = [TrainingRun(*row) for row in _iter_rows(batch)]
        snapshots = [[] for _ in runs]
        for batch_size, run_indices in _group_runs_into_stacks(runs):
            for states in _train_stack(
                [runs[index] for index in run_indices], batch_size, learning_rate
            ):
                for index, state in zip(run_indices, states):
                    snapshots[index].append(
                        state if keep_moments else state[: len(state) // 3]
                    )
        return pa.array(snapshots, pa.list_(_ARROW_TYPES["array<double>"]))

    return train(*TrainingRun._fields)


class ChunkPass(NamedTuple):
    """A training pass over one chunk of a long series or, if `values` is null, the initial state of a run."""

    values: np.ndarray | None
    look_back: int
    batch_size: int
    epoch: int
    updates: int  # number of Adam steps before this pass
    is_wanted: bool
    state: np.ndarray | None  # same as `TrainingRun.state`
    seed: int


def train_chunks_sequentially(
    arrow_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on (run, visit, `ChunkPass` fields) rows in order, emitting the state after each `is_wanted` row."""
    state = None
    for batch in arrow_batches:
        snapshots = []
        for chunk_pass in map(
            ChunkPass._make, _iter_rows(batch.select(ChunkPass._fields).columns)
        ):
            if chunk_pass.values is None:
                state = kernels.initialize_state(
                    chunk_pass.state, chunk_pass.look_back, chunk_pass.seed
                )
            else:
                settings = (
                    chunk_pass.look_back,
                    chunk_pass.batch_size,
                    chunk_pass.epoch,
                    chunk_pass.updates,
                )
                state = kernels.train_chunk(state, chunk_pass.values, *settings, SEED)
            if chunk_pass.is_wanted:
                snapshots.append(state)
        states = pa.array(snapshots, _ARROW_TYPES["array<double>"])
        yield batch.select(["run", "visit"]).filter(batch["is_wanted"]).append_column(
            "state", states
        )
