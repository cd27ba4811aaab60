"""Task-local LSH of unit vectors to E8 lattice cells (Conway and Sloane, 1982; Jégou et al., 2008).

Each hash table randomly projects a vector onto one or more groups of eight coordinates and decodes each group to its
nearest lattice point. Together, these points define the vector's *home* cell. Its *probes* are the nearest neighbouring
cells, each obtained by shifting one of the points by one of the lattice's 240 shortest vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

LATTICE_DIMENSION = 8
THRESHOLD_NOISE = 0.2  # Per-coordinate standard deviation, in lattice units, between two vectors at the threshold
PROBES_PER_GROUP = 4
UNRELATED_VECTORS_PER_CELL = 256  # Expected number of unrelated vectors per home cell above which a group is added
SIGN_WORDS = 2  # 64-bit words per sign signature
CALIBRATION_PAIRS = 4000
SEED = 13


def shortest_vectors() -> np.ndarray:
    """Return the 240 shortest E8 vectors, which are the offsets from a cell to the cells that share a face with it."""
    basis = np.eye(LATTICE_DIMENSION)
    integer_vectors = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(LATTICE_DIMENSION), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_vectors = [
        coords
        for coords in product((0.5, -0.5), repeat=LATTICE_DIMENSION)
        if sum(coords) % 2 == 0
    ]
    return np.array([*integer_vectors, *half_integer_vectors])


_NEIGHBOUR_OFFSETS = shortest_vectors()


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row to the nearest integer point with an even sum.

    If the sum is odd, the coordinate with the largest rounding error is rounded in the opposite direction.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_cols = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        errors[np.arange(len(odd_rows)), max_error_cols] < 0, -1, 1
    )
    return rounded


def decode(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: the closer of its integer and half-integer candidates."""
    integer_points = _round_to_even_sum(points)
    half_integer_points = _round_to_even_sum(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer_points, half_integer_points)


def _compute_cell_ids(
    points: np.ndarray, num_probes: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the 64-bit IDs of the home cell and each probe cell for every row of projected coordinates."""
    lattice_points = decode(points.reshape(-1, LATTICE_DIMENSION)).reshape(points.shape)
    hash_coeffs = rng.integers(-(2**63), 2**63, points.shape[1] + 1)
    home_ids = (2 * lattice_points).astype(np.int64) @ hash_coeffs[1:] + hash_coeffs[0]
    id_offsets = (
        hash_coeffs[1:].reshape(-1, LATTICE_DIMENSION)
        @ (2 * _NEIGHBOUR_OFFSETS).astype(np.int64).T
    ).ravel()
    probe_scores = (
        (points - lattice_points).reshape(-1, LATTICE_DIMENSION) @ _NEIGHBOUR_OFFSETS.T
    ).reshape(len(points), -1)
    probe_indices = np.argpartition(-probe_scores, num_probes, axis=1)[:, :num_probes]
    return np.column_stack([home_ids, home_ids[:, None] + id_offsets[probe_indices]])


def _project(
    unit_vectors: np.ndarray, output_dim: int, scale: float, rng: np.random.Generator
) -> np.ndarray:
    """Apply a Gaussian random projection.

    Both operands are quantized to binary fixed point, so the product is exact and identical across batches and tasks.
    """
    projection = np.rint(
        rng.normal(size=(unit_vectors.shape[1], output_dim)) * scale * 2**10
    )
    return np.rint(unit_vectors * 2**24) @ projection / 2**34


class LshPlan(NamedTuple):
    """LSH parameters for a given cosine similarity `threshold`."""

    threshold: float
    tables: int
    groups: int
    probes: int

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell IDs of shape `(vectors, tables, 1 + probes)`, home cell first. IDs differ by vector dimension."""
        scale = THRESHOLD_NOISE / math.sqrt(2 - 2 * self.threshold)
        rngs = [
            np.random.default_rng([SEED, unit_vectors.shape[1], table])
            for table in range(1, self.tables + 1)
        ]
        projections = [
            _project(unit_vectors, LATTICE_DIMENSION * self.groups, scale, rng)
            for rng in rngs
        ]
        return np.stack(
            [
                _compute_cell_ids(points, self.probes, rng)
                for points, rng in zip(projections, rngs)
            ],
            axis=1,
        )

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return random-hyperplane sign bits (SimHash; Charikar, 2002), packed into shape `(vectors, SIGN_WORDS)`."""
        sign_bits = (
            _project(
                unit_vectors,
                64 * SIGN_WORDS,
                1.0,
                np.random.default_rng([SEED, unit_vectors.shape[1]]),
            )
            > 0
        )
        return np.packbits(sign_bits, axis=1).view(np.uint64)

    @property
    def max_sign_flips(self) -> float:
        """Hamming distance cutoff for sign bits, exceeded by about one in a million pairs at the threshold."""
        num_bits = 64 * SIGN_WORDS
        flip_probability = math.acos(self.threshold) / math.pi
        return (
            num_bits * flip_probability
            + 5 * math.sqrt(num_bits * flip_probability * (1 - flip_probability))
            + 2
        )


def first_shared_cell(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each pair, return the smallest cell ID that is one vector's home cell and the other's home or probe cell."""
    min_cell_ids = np.full(len(left), np.iinfo(np.int64).max)
    for table in cells.swapaxes(0, 1):
        for home_indices, probe_indices in ((left, right), (right, left)):
            home_ids = table[home_indices, 0]
            collides = np.logical_or.reduce(
                [cell_ids[probe_indices] == home_ids for cell_ids in table.T]
            )
            np.minimum(min_cell_ids, home_ids, out=min_cell_ids, where=collides)
    return min_cell_ids


def _plan_for_groups(threshold: float, num_groups: int, recall: float) -> LshPlan:
    """Build a plan with `num_groups` groups per table and enough tables to reach `recall` at the threshold.

    Under a Gaussian projection, the difference between two vectors is Gaussian regardless of the data. The per-table
    collision probability is therefore estimated from simulated differences, without reading any rows.
    """
    rng = np.random.default_rng(SEED)
    shape = (CALIBRATION_PAIRS, LATTICE_DIMENSION * num_groups)
    num_probes = PROBES_PER_GROUP * num_groups
    points = rng.uniform(0, 2, shape)
    cells = _compute_cell_ids(
        np.vstack([points, points + rng.normal(0, THRESHOLD_NOISE, shape)]),
        num_probes,
        rng,
    )
    pair_indices = np.arange(CALIBRATION_PAIRS)
    num_collisions = np.count_nonzero(
        first_shared_cell(
            cells[:, None], pair_indices, pair_indices + len(pair_indices)
        )
        < np.iinfo(np.int64).max
    )
    num_tables = math.ceil(
        math.log(1 - recall)
        / math.log(1 - max(num_collisions, 1) / (CALIBRATION_PAIRS + 1))
    )
    return LshPlan(threshold, num_tables, num_groups, num_probes)


def _collision_probability(
    cosines: np.ndarray | float, threshold: float
) -> np.ndarray | float:
    """Approximate the probability that one group decodes two vectors with this cosine to the same lattice point."""
    variance = THRESHOLD_NOISE**2 * (1 - cosines) / (1 - threshold)
    return (1 + 2 * math.pi * variance) ** (-LATTICE_DIMENSION / 2)


def plan_lsh(
    threshold: float,
    num_vectors: int,
    recall: float,
    unrelated_cosines: Sequence[float] = (),
) -> LshPlan:
    """Choose enough groups to separate unrelated vectors and enough tables to reach `recall` at the threshold.

    The initial plan assumes that unrelated vectors are orthogonal, but many models produce embeddings in a narrow cone,
    which leads to oversized cells. Given `unrelated_cosines` from a sample of unlinked pairs, groups are added as long
    as the savings from smaller cells outweigh the cost of the extra tables. Recall is the same either way.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    collision_probs = _collision_probability(
        np.asarray(unrelated_cosines, float), threshold
    )

    def estimate_cost(candidate: LshPlan) -> float:
        unrelated_per_cell = (
            num_vectors
            * np.sum(collision_probs**candidate.groups)
            / max(len(collision_probs), 1)
        )
        return (
            candidate.tables
            * (candidate.probes + 1)
            * (1 + unrelated_per_cell / UNRELATED_VECTORS_PER_CELL)
        )

    min_groups = math.log(UNRELATED_VECTORS_PER_CELL / max(num_vectors, 1)) / math.log(
        _collision_probability(0, threshold)
    )
    plan = _plan_for_groups(threshold, max(1, math.ceil(min_groups)), recall)
    while estimate_cost(
        finer_plan := _plan_for_groups(threshold, plan.groups + 1, recall)
    ) < estimate_cost(plan):
        plan = finer_plan
    return plan
