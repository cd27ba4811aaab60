"""Conversions between a model table's weight columns and the flat vector used by the kernels.

`kernel` has twelve rows of `look_back` weights, oldest input first: four units each for the input gate, the candidate
and the output gate. `bias` follows the same order, and `dense_w` and `dense_b` are the output layer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    split,
    transform,
    zip_with,
)

from quartercast.functions.kernels import GATE_ROWS, UNITS


def vector_literal(values: Iterable[float]) -> Column:
    """Build an array literal from a single string, because `lit` makes one JVM call per element."""
    return split(lit(",".join(str(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def flatten_weights() -> Column:
    """Concatenate the row's weight columns into a flat vector."""
    gate_rows = zip_with("kernel", "bias", lambda row, bias: concat(row, array(bias)))
    return concat(flatten(gate_rows), "dense_w", array("dense_b"))


def unflatten_weights(flat_weights: Column) -> dict[str, Column]:
    """Split a flat vector into the four weight columns, using the row's `look_back`."""
    look_back = col("look_back")
    row_width = look_back + 1
    gates_end = row_width * GATE_ROWS
    row_ends = sequence(row_width, gates_end, row_width)
    return {
        "kernel": transform(
            row_ends, lambda end: F.slice(flat_weights, end - look_back, look_back)
        ),
        "bias": transform(row_ends, lambda end: element_at(flat_weights, end)),
        "dense_w": F.slice(flat_weights, gates_end + 1, UNITS),
        "dense_b": flat_weights[gates_end + UNITS],
    }
