"""Near-duplicate detection for embeddings, using multi-table, multi-probe LSH on the E8 lattice.

1. Deduplicate identical vectors, then compute each vector's cells (see `lattice`) and a 128-bit sign signature.
2. Pair each vector with those whose home cell is among its cells. Oversized cells are split into blocks, and each pair
   of blocks (a *tile*) is a unit of work, so no cell is truncated or processed entirely by one task.
3. Shuffle only the sign bits to all tiles. Full vectors are joined only to tiles where their signs are close to another
   vector's, and the cosine is verified in double precision. A pair that shares several cells is counted only in the
   one with the smallest ID.
4. Emit link counts and a spanning forest per tile instead of pairs, then cluster with connected components.

Large clusters of near duplicates skip pairwise comparison. Vectors within half the threshold angle of a cluster's
centroid form a *core*: the triangle inequality guarantees that they are all linked, so their links are only counted.
Centroids come from a sample of `SAMPLE_VECTORS` vectors, which is also used to estimate the similarity of unrelated
vectors and hence the cell granularity. Both uses are only optimizations: every vector is hashed, and all candidate
pairs outside the cores are verified in their tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    signum,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quartercast.functions.graphs import least_connected
from quartercast.llm import batches, lattice
from quartercast.llm.columns import indices
from quartercast.operators.components import connected_components
from quartercast.operators.skew import lookup_join, unique_column_name
from quartercast.scratch import materialize_as_table
from quartercast.session import get_shuffle_partitions

COSINE_THRESHOLD = 0.95
TARGET_RECALL = 0.99
BLOCK_VECTORS = 512
SAMPLE_VECTORS = 2048
MIN_ANCHOR_GROUP_SIZE = (
    8  # Counted in sampled vectors, which bounds the number of anchors
)
SLICE_VECTORS = 2048
NO_CORE = -1
ROUNDING_TOLERANCE = (
    1e-12  # Margin that keeps core members within the half angle despite rounding
)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of the same dimension, avoiding overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    dimensions = pc.list_value_length(batch["vector"])
    return (
        batch.filter(pc.equal(dimensions, dimension))
        for dimension in dimensions.unique().sort()
    )


def _sample_unit_vectors(vectors: DataFrame, num_vectors: int) -> list[np.ndarray]:
    """Sample up to `SAMPLE_VECTORS` vectors and return one matrix of unit vectors per dimension."""
    # Downsample first: the limit alone would send up to `SAMPLE_VECTORS` rows from every partition to a single task.
    downsampled = vectors.filter(
        pmod(xxhash64("key"), lit(max(1, num_vectors // SAMPLE_VECTORS))) == 0
    )
    sample = (
        downsampled.orderBy("key")
        .select("vector")
        .limit(SAMPLE_VECTORS)
        .toArrow()
        .combine_chunks()
    )
    return [
        _normalize_vectors(group["vector"])
        for batch in sample.to_batches()
        for group in _group_by_dimension(batch)
    ]


def _unlinked_pair_cosines(sample: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return the cosine similarities of the sampled pairs that fall below `threshold`."""
    cosines = np.concatenate(
        [
            [],
            *(
                (matrix @ matrix.T)[np.tri(len(matrix), k=-1, dtype=bool)]
                for matrix in sample
            ),
        ]
    )
    return cosines[cosines < threshold]


def _anchors(sample: list[np.ndarray], threshold: float) -> list[np.ndarray]:
    """Return the normalized centroids of the sample's large clusters, largest first within each dimension."""
    anchors = []
    for unit_vectors in sample:
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        degrees = adjacency.sum(axis=1)
        while degrees.max() >= MIN_ANCHOR_GROUP_SIZE:
            cluster_mask = adjacency[degrees.argmax()].copy()
            centroid = unit_vectors[cluster_mask].sum(axis=0)
            anchors.append(centroid / np.linalg.norm(centroid))
            degrees -= adjacency[:, cluster_mask].sum(axis=1)
            adjacency[:, cluster_mask] = False
    return anchors


def _hash_vectors(
    vectors: DataFrame, sample: list[np.ndarray], plan: lattice.LshPlan
) -> DataFrame:
    """Return one row per `node` with its `copies`, `core`, `signs` and `cells` (ordered by hash table)."""
    anchors = vectors.sparkSession.sparkContext.broadcast(
        _anchors(sample, plan.threshold)
    )
    min_core_cosine = math.sqrt((1 + plan.threshold) / 2) + ROUNDING_TOLERANCE

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = _normalize_vectors(batch["vector"])
        core_ids = np.full(len(batch), NO_CORE, np.int32)
        for core_id, anchor in enumerate(anchors.value):
            if len(anchor) == unit_vectors.shape[1]:
                core_ids[
                    (core_ids == NO_CORE) & (unit_vectors @ anchor >= min_core_cosine)
                ] = core_id
        cells = plan.cells(unit_vectors)
        signs = plan.signs(unit_vectors)
        hash_columns = {
            "core": core_ids,
            "signs": batches.pack_binary_array(
                signs.ravel(), np.full(len(batch), lattice.SIGN_WORDS)
            ),
            "cells": batches.as_list_array(
                cells.ravel(), np.full(len(batch), cells[0].size)
            ),
        }
        return pa.record_batch(
            {"node": batch["node"], "copies": batch["copies"], **hash_columns}
        )

    def hash_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches:
            for start in range(0, len(batch), SLICE_VECTORS):
                yield from map(
                    hash_batch, _group_by_dimension(batch.slice(start, SLICE_VECTORS))
                )

    schema = "node long, copies long, core int, signs binary, cells array<long>"
    return vectors.select("node", "copies", "vector").mapInArrow(hash_partition, schema)


def _tiles(hashed: DataFrame, plan: lattice.LshPlan, block_vectors: int) -> DataFrame:
    """Assign each vector to its tiles in each of its cells, returning one row per vector and tile.

    Members of a cell's largest core are paired only with vectors outside that core. `side` is 0 in a tile that compares
    a block with itself, and otherwise identifies which of the two blocks the row belongs to.
    """
    exploded = hashed.select(
        "node", "core", "signs", posexplode("cells").alias("place", "cell")
    )
    in_core = col("core") != NO_CORE
    cell_size = F.sum("count")
    main_core = F.max(when(in_core, struct("count", "core")))
    main_core_size = coalesce(main_core["count"], lit(0))
    cell_layout = (
        exploded.groupBy("cell", "core")
        .count()
        .groupBy("cell")
        .agg(
            main_core["core"].alias("main"),
            ceil(main_core_size / block_vectors).alias("core_blocks"),
            ceil((cell_size - main_core_size) / block_vectors).alias("other_blocks"),
            ((cell_size > 2 * block_vectors) | (main_core_size == cell_size)).alias(
                "is_special"
            ),
        )
    )
    layout_overrides = materialize_as_table(
        cell_layout.filter("is_special").drop("is_special")
    )
    members = lookup_join(exploded, layout_overrides, ["cell"], "left").fillna(
        {"core_blocks": 0, "other_blocks": 1}
    )

    in_main_core = col("core").eqNullSafe(col("main"))
    paired_block = col("met")
    core_blocks = col("core_blocks")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    block = when(in_main_core, other_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, other_blocks)
    )
    num_paired_blocks = when(in_main_core, other_blocks).otherwise(
        other_blocks + core_blocks
    )
    return members.withColumn("met", explode(indices(num_paired_blocks))).select(
        xxhash64(
            "cell", least(block, paired_block), greatest(block, paired_block)
        ).alias("tile"),
        signum(block - paired_block).cast("byte").alias("side"),
        (col("place") % (plan.probes + 1) == 0).alias("is_home"),
        *["cell", "node", "core", "signs"],
    )


def _iter_complete_tiles(
    arrow_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile with at least two rows. The input must be sorted by tile."""
    pending = []
    for batch in arrow_batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = [0, *(np.flatnonzero(np.diff(rows["tile"].to_numpy())) + 1).tolist()]
        yield from (
            rows[start:stop] for start, stop in pairwise(offsets) if stop - start > 1
        )
        pending = [rows[offsets[-1] :]]
    yield from (rows for rows in pending if len(rows) > 1)


def _map_tiles(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch | None],
    schema: StructType | str,
) -> DataFrame:
    """Call `kernel` with each tile and the indices of the rows whose home cell is the tile's cell."""

    def process_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _iter_complete_tiles(arrow_batches):
            home_indices = np.flatnonzero(batches.as_numpy(tile["is_home"]))
            if len(home_indices) and (result := kernel(tile, home_indices)) is not None:
                yield result

    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        process_partition, schema
    )


def _select_pairs_to_verify(
    tile: pa.RecordBatch, home_indices: np.ndarray, is_similar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs this tile must verify, out of those set in the `[home row, row]` mask `is_similar`."""
    node, side, core, is_home = (
        batches.as_numpy(tile[name]) for name in ("node", "side", "core", "is_home")
    )
    left, right = np.nonzero(is_similar)
    left = home_indices[left]
    should_verify = (side[left] == -side[right]) & (
        (core[left] == NO_CORE) | (core[left] != core[right])
    )
    should_verify &= ~is_home[right] | (node[left] < node[right])
    return left[should_verify], right[should_verify]


def _summarize_links(
    vectors: DataFrame, hashed: DataFrame, plan: lattice.LshPlan, block_vectors: int
) -> DataFrame:
    """Return (node, root, links) rows covering both the links within cores and those verified in tiles."""

    def filter_candidates(
        tile: pa.RecordBatch, home_indices: np.ndarray
    ) -> pa.RecordBatch | None:
        signs = batches.unpack_binary_array(tile["signs"], np.uint64).reshape(
            len(tile), -1
        )
        is_similar = (
            sum(np.bitwise_count(word[home_indices, None] ^ word) for word in signs.T)
            <= plan.max_sign_flips
        )
        if np.count_nonzero(is_similar) == len(home_indices):
            return None
        return tile.drop_columns("signs").take(
            np.flatnonzero(
                np.bincount(
                    np.ravel(_select_pairs_to_verify(tile, home_indices, is_similar))
                )
            )
        )

    def verify_candidates(
        tile: pa.RecordBatch, home_indices: np.ndarray
    ) -> pa.RecordBatch:
        unit_vectors = _normalize_vectors(tile["vector"])
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = _select_pairs_to_verify(
            tile,
            home_indices,
            unit_vectors[home_indices] @ unit_vectors.T >= plan.threshold,
        )
        is_first_cell = (
            lattice.first_shared_cell(plan.cells(unit_vectors), left, right)
            == tile["cell"][0].as_py()
        )
        edges = np.column_stack([left, right])[is_first_cell]
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, edges.ravel(), copies[edges[:, ::-1]].ravel())
        order = np.argsort(nodes)
        roots = nodes[order][least_connected(np.argsort(order)[edges], len(tile))]
        return pa.record_batch(
            {"node": nodes[order], "root": roots, "links": link_counts[order]}
        ).filter(link_counts[order] > 0)

    tiles = _tiles(hashed, plan, block_vectors)
    candidates = materialize_as_table(
        _map_tiles(tiles, filter_candidates, tiles.drop("signs").schema)
    )
    candidate_vectors = candidates.join(
        vectors.select("node", "copies", "vector"), "node"
    )

    core_members = hashed.filter(col("core") != NO_CORE).select(
        "node", "core", "copies"
    )
    cores = materialize_as_table(
        core_members.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("all")
        )
    )
    core_links = lookup_join(core_members, cores, ["core"]).select(
        "node", "root", col("all") - col("copies")
    )
    summaries = _map_tiles(
        candidate_vectors, verify_candidates, "node long, root long, links long"
    ).union(core_links)
    return materialize_as_table(
        summaries.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )


def _vector_key(vector: Column) -> Column:
    """Return a 128-bit hash key for a vector, or null if it cannot be normalized."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    key = struct(
        xxhash64(vector).alias("high"), xxhash64(size(vector), vector).alias("low")
    )
    return when(is_finite & exists(vector, lambda value: value != 0), key)


def link_embeddings(
    df: DataFrame,
    *,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to a DataFrame with an integer `vec_id` and an array `embedding`.

    Two rows are linked only if their cosine similarity is at least `threshold`. A pair exactly at the threshold is
    found with probability of about `recall` regardless of table size, and more similar pairs with higher probability.
    `component_id` is the smallest ID in the row's connected component, and `kept` flags the rows with that ID.
    `block_vectors` bounds the work per task.

    All input rows and columns are preserved, and empty input gives empty output. Identical vectors, including those in
    duplicate rows, are linked to each other. Vectors that are null, empty or all zero, or that have a null or
    non-finite element, are never linked, nor are vectors of different dimensions. Null IDs sort last.
    """
    key_col = unique_column_name("_vector_key", df)
    match_col = unique_column_name("_found", df)
    keyed = df.withColumn(key_col, _vector_key(col("embedding")))
    valid = keyed.select(
        col(key_col).alias("key"), col("embedding").alias("vector"), "vec_id"
    ).dropna(subset="key")
    deduplicated = valid.groupBy("key", "vector").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    vectors = materialize_as_table(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )

    num_vectors = vectors.count()
    sample = _sample_unit_vectors(vectors, num_vectors)
    plan = lattice.plan_lsh(
        threshold, num_vectors, recall, _unlinked_pair_cosines(sample, threshold)
    )
    hashed = materialize_as_table(_hash_vectors(vectors, sample, plan))

    summaries = _summarize_links(vectors, hashed, plan, block_vectors)
    linked = materialize_as_table(
        summaries.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(summaries.filter("root < node")), "node", "left")
        .join(vectors.drop("vector"), "node", "right")
        .selectExpr(
            "key",
            "vec_id",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = materialize_as_table(
        linked.groupBy("root").agg(F.min("vec_id").alias("head"))
    )
    match_struct = struct("n_links", "head").alias(match_col)
    matches = materialize_as_table(
        lookup_join(linked, representatives, ["root"]).select(
            col("key").alias(key_col), match_struct
        )
    )

    component_id = coalesce(col(match_col)["head"], "vec_id")
    n_links = coalesce(col(match_col)["n_links"], lit(0))
    output_columns = {
        "n_links": n_links,
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("vec_id")),
    }
    return (
        lookup_join(keyed, matches, [key_col], "left")
        .withColumns(output_columns)
        .drop(key_col, match_col)
    )
