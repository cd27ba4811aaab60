"""Test lattice LSH against a brute-force all-pairs comparison on synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quartercast.functions.graphs import least_connected
from quartercast.llm import embedding_dedup, lattice, queries
from quartercast.llm.embedding_dedup import link_embeddings
from tests.building import create_df
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpus import PASSTHROUGH_COLUMNS, with_passthrough_columns

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(unit_vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input vector."""
    noise = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count: int, seed: int, dim: int = 48) -> np.ndarray:
    return l2_normalize(np.random.default_rng(seed).normal(size=(count, dim)))


def make_vector_cluster(count: int, cosine: float, seed: int) -> np.ndarray:
    return rotate_to_cosine(
        np.repeat(random_unit_vectors(1, seed), count, axis=0), cosine, seed + 1000
    )


def create_embeddings_df(spark, rows, element_type: str = "double"):
    return with_passthrough_columns(
        create_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = least_connected(np.argwhere(adjacency), len(vectors)).tolist()
    return [
        (i, int(degree) - 1, component_ids[i], component_ids[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_decode_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    shortest_vectors = lattice.shortest_vectors()
    decoded = lattice.decode(points)
    assert len(np.unique(shortest_vectors, axis=0)) == 240
    assert (np.square(shortest_vectors).sum(axis=1) == 2).all()
    assert (decoded.sum(axis=1) % 2 == 0).all()
    assert (np.isin(decoded % 1, (0, 0.5)) & (decoded % 1 == decoded[:, :1] % 1)).all()
    assert ((points - decoded) @ shortest_vectors.T <= 1 + 1e-12).all()


def compute_collision_rate(
    lsh_plan: lattice.LshPlan, left: np.ndarray, right: np.ndarray
) -> float:
    cells = lsh_plan.cells(np.vstack([left, right]))
    indices = np.arange(len(left))
    return np.mean(
        lattice.first_shared_cell(cells, indices, indices + len(indices))
        < np.iinfo(np.int64).max
    )


@pytest.mark.parametrize("vectors", [1000, 10**8, 10**11])
def test_lsh_plan_meets_recall_with_few_false_positives_for_any_table_size(vectors):
    lsh_plan = lattice.plan_lsh(0.95, vectors, 0.99)
    unit_vectors = random_unit_vectors(1500, 1)
    assert (
        compute_collision_rate(
            lsh_plan, unit_vectors, rotate_to_cosine(unit_vectors, 0.95, 2)
        )
        >= 0.97
    )
    assert compute_collision_rate(
        lsh_plan, unit_vectors, random_unit_vectors(1500, 3)
    ) <= max(100 / vectors, 0.002)
    np.testing.assert_array_equal(
        lsh_plan.cells(unit_vectors)[7:8], lsh_plan.cells(unit_vectors[7:8])
    )


def test_anisotropic_vectors_get_finer_cells_at_same_recall():
    def plan_from_sample(*sample: np.ndarray) -> lattice.LshPlan:
        return lattice.plan_lsh(
            0.95,
            10**7,
            0.99,
            embedding_dedup._unlinked_pair_cosines(list(sample), 0.95),
        )

    cluster = make_vector_cluster(
        1000, math.sqrt(0.7), 13
    )  # Pairwise cosine similarity is about 0.7
    default_plan = plan_from_sample()
    finer_plan = plan_from_sample(cluster)
    assert (
        plan_from_sample(random_unit_vectors(1000, 14))
        == plan_from_sample(make_vector_cluster(1000, 0.995, 15))
        == default_plan
    )
    assert (
        compute_collision_rate(finer_plan, cluster, rotate_to_cosine(cluster, 0.95, 16))
        >= 0.97
    )
    assert (
        compute_collision_rate(finer_plan, cluster[1:], cluster[:-1])
        < compute_collision_rate(default_plan, cluster[1:], cluster[:-1]) / 4
    )


def test_links_pairs_just_above_threshold_and_none_just_below(spark):
    unit_vectors = random_unit_vectors(1200, 4)
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_to_cosine(unit_vectors[:600], 0.95 + 1e-9, 5),
            rotate_to_cosine(unit_vectors[600:], 0.95 - 1e-9, 6),
        ]
    )
    actual = collect_sorted_rows(
        link_embeddings(create_embeddings_df(spark, enumerate(vectors.tolist()))),
        *RESULT_COLUMNS,
    )
    expected = brute_force_dedup(vectors)
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 0


@pytest.mark.parametrize("block_vectors", [512, 16])
def test_clusters_chains_and_duplicates_match_brute_force_for_any_block_size(
    spark, no_broadcast, block_vectors
):
    angles = np.arange(25) * 0.2
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((25, 46))])
    clusters = [
        make_vector_cluster(150, 0.995, 7),
        make_vector_cluster(40, 0.97, 7),
        make_vector_cluster(60, 0.975, 8),
        make_vector_cluster(5, 0.99, 9),
    ]
    vectors = np.vstack(
        [
            random_unit_vectors(200, 10),
            chain,
            *clusters,
            clusters[0][:9],
            7 * clusters[2][:3],
            chain[[0] * 20],
        ]
    )
    vectors = np.random.default_rng(11).permutation(vectors)
    embeddings_df = create_embeddings_df(
        spark, enumerate(vectors.tolist())
    ).repartition(3)
    assert_rows(
        link_embeddings(
            embeddings_df, recall=1 - 1e-7, block_vectors=block_vectors
        ).select(RESULT_COLUMNS),
        brute_force_dedup(vectors),
    )


def test_tight_cluster_produces_no_tiles(spark):
    rows = [
        (i, 1, i, vector)
        for i, vector in enumerate(make_vector_cluster(3000, 0.995, 12).tolist())
    ]
    lsh_plan = lattice.plan_lsh(0.95, len(rows), 0.99)
    vectors_df = create_df(
        spark, rows, "node long, copies long, key long, vector array<double>"
    )
    hashed_df = embedding_dedup._hash_vectors(
        vectors_df,
        embedding_dedup._sample_unit_vectors(vectors_df, len(rows)),
        lsh_plan,
    )
    assert embedding_dedup._tiles(hashed_df, lsh_plan, 512).count() == 0


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    invalid_rows = [(i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    linked_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (21, [1e-300, -0.0]),
        (None, [2.0, 0.1]),
    ]
    singleton_rows = [
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
        (32, [1.0] * 5000),
    ]
    result_df = link_embeddings(
        create_embeddings_df(spark, [*invalid_rows, *linked_rows, *singleton_rows])
    )
    assert result_df.columns == [
        "vec_id",
        "embedding",
        *PASSTHROUGH_COLUMNS,
        *RESULT_COLUMNS[1:],
    ]
    expected_unlinked = [
        (vec_id, 0, vec_id, True) for vec_id, _ in [*invalid_rows, *singleton_rows]
    ]
    assert_rows(
        result_df.select(RESULT_COLUMNS),
        [
            *expected_unlinked,
            *[(vec_id, 3, 20, vec_id == 20) for vec_id, _ in linked_rows],
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(create_embeddings_df(spark, [], "float")).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    rows = collect_sorted_rows(
        spark.read.parquet(f"{dataset_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    assert_rows(
        queries.embedding_components(spark, dataset_dir), brute_force_dedup(vectors)
    )
