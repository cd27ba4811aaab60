"""A single network pooled across all companies, used as a fallback for those without their own model.

It is trained by federated averaging (McMahan et al., 2017): a copy of the shared network is trained on each block of
each series for a few epochs, and Spark averages the copies. Samples stay on the executors; only the averaged state is
collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, sequence, size

from quartercast.functions import kernels
from quartercast.functions.measures import unscaled_rmse
from quartercast.functions.network import vector_literal
from quartercast.functions.udfs import sum_squared_errors, train_networks
from quartercast.learning.fitting import as_models, average_states, block_samples
from quartercast.operators.samples import slice_holdout
from quartercast.operators.series import Series
from quartercast.scratch import materialize
from quartercast.settings import SEED


@dataclass(frozen=True)
class PooledSchedule:
    """Training schedule for the pooled model.

    Each pass is one Spark job, so the defaults use few passes and a higher learning rate than per-company training.
    """

    look_back: int = 15
    batch_size: int = 32
    passes: int = 4
    epochs_per_pass: int = 10
    learning_rate: float = 0.005


DEFAULT_SCHEDULE = PooledSchedule()


def _fit_shared_state(blocks: DataFrame, schedule: PooledSchedule) -> Column:
    state = vector_literal(kernels.initial_weights(schedule.look_back, SEED))
    sample_count = blocks.agg(F.sum(block_samples())).first()[0]
    if not sample_count:
        return state
    train_blocks = blocks.filter(block_samples() > 0).withColumns(
        {
            "train_samples": lit(sample_count),
            "batch_size": lit(schedule.batch_size),
            "seed": lit(SEED),
        }
    )
    for epoch in range(
        0, schedule.passes * schedule.epochs_per_pass, schedule.epochs_per_pass
    ):
        run_columns = {
            "state": state,
            "epochs_done": lit(epoch),
            "stops": lit([epoch + schedule.epochs_per_pass]),
        }
        trained_state = train_networks(schedule.learning_rate, keep_moments=True)[0]
        trained = train_blocks.withColumns(run_columns).withColumn(
            "state", trained_state
        )
        state = vector_literal(average_states(trained, key=[]).first().state)
    return state


def _naive_squared_error() -> Column:
    """Return the sum of squared errors of the naive (last value) forecast over the block's test samples."""
    values = col("test_values")
    look_back = col("look_back")
    label_indices = sequence(look_back, size(values) - 1)
    return aggregate(
        label_indices,
        lit(0.0),
        lambda acc, i: acc + F.pow(values[i] - values[i - 1], 2),
    )


def fit_pooled_model(
    series: Series, schedule: PooledSchedule = DEFAULT_SCHEDULE
) -> tuple[DataFrame, DataFrame]:
    """Fit the pooled model and return it twice: as a single row, and per company with its test and naive RMSE."""
    series = series.reaching_back(schedule.look_back)
    blocks = materialize(
        slice_holdout(series.blocks.withColumn("look_back", lit(schedule.look_back)))
    )
    state = _fit_shared_state(blocks, schedule)
    model = blocks.sparkSession.range(1, numPartitions=1).select(
        lit(schedule.look_back).alias("look_back"), state.alias("state")
    )
    errors = {
        "test_rmse": sum_squared_errors(state, "test_values"),
        "naive_rmse": _naive_squared_error(),
    }
    scores = (
        blocks.filter(size("test_values") > 0)
        .withColumns(errors)
        .groupBy("company", "look_back", "span", "test_samples")
        .agg(
            *[unscaled_rmse(F.sum(name), "test_samples").alias(name) for name in errors]
        )
    )
    return as_models(model), as_models(scores.withColumn("state", state)).drop(
        "look_back", "span"
    )
