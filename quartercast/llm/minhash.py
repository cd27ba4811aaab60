"""Task-level steps of the Jaccard similarity join: MinHash signatures, Bayesian pruning and exact verification.

A task processes *tiles*: bounded groups of texts from one bucket, sorted by tile and role. In a tile of `BOTH` rows,
each row is compared with the rows after it. Otherwise each `LEFT` row is compared with each `RIGHT` row. Pairs are
held only as bounded-length index arrays and never leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quartercast.functions.graphs import least_connected
from quartercast.llm import batches

NUM_HASHES = 128
VALUE_BYTES = (
    2  # collisions between such short hash values can only delay pruning a pair
)
HASHES_PER_STEP = 32  # hash values compared between consecutive posterior checks
PAIR_BATCH_SIZE = 1 << 15
BOTH, LEFT, RIGHT = range(3)
ANY_BAND = -1  # band of a tile that is responsible for all of its pairs


def posterior_at_least(threshold: float, matches: int, compared: int) -> float:
    """Return P(similarity >= threshold) given that `matches` of `compared` hash values match, under a uniform prior.

    The posterior is Beta(matches + 1, compared - matches + 1), whose tail is a binomial sum.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


class ComparisonPlan(NamedTuple):
    threshold: float
    shingle_words: int
    band_values: int
    min_matches: tuple[
        int, ...
    ]  # minimum matching hash values a pair needs to survive each pruning step

    @property
    def bands(self) -> int:
        return NUM_HASHES // self.band_values


Pairs = Iterator[tuple[np.ndarray, np.ndarray]]  # batches of left and right row indices
PairFinder = Callable[[pa.RecordBatch, ComparisonPlan], Pairs]


def plan_comparison(
    threshold: float, shingle_words: int, tolerance: float
) -> ComparisonPlan:
    """Choose pruning cutoffs and the widest LSH bands with a false negative rate within `tolerance` at `threshold`."""
    widths = [
        width
        for width in range(1, 17)
        if (1 - threshold**width) ** (NUM_HASHES // width) <= tolerance
    ]
    if not (widths and 0 < threshold <= 1):
        raise ValueError(
            f"{NUM_HASHES} hashes cannot find a similarity of {threshold} with a tolerance of {tolerance}"
        )

    def find_min_matches(compared: int) -> int:
        passing = (
            count
            for count in range(compared)
            if posterior_at_least(threshold, count, compared) >= tolerance
        )
        return next(passing, compared)

    return ComparisonPlan(
        threshold,
        shingle_words,
        max(widths),
        tuple(
            map(
                find_min_matches,
                range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP),
            )
        ),
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the shingle count per text. Short texts are padded to one shingle."""
    words = batches.split_words(texts)
    counts = np.maximum(words.counts, width)
    padded = np.zeros(counts.sum(), np.uint64)
    padded[batches.concat_ranges(batches.start_offsets(counts), words.counts)] = (
        words.hashes()
    )
    return (
        batches.hash_ngrams(padded, np.repeat(np.arange(len(texts)), counts), width)[0],
        counts - width + 1,
    )


def compute_signatures(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's MinHash `signature` and its number of `shingles`."""
    hashes, counts = _hash_shingles(texts, shingle_words)
    keys = (hashes >> 32).astype(np.uint32) | 1
    starts = batches.start_offsets(counts)
    multipliers = (
        batches.hash_strings(pa.array(map(str, range(NUM_HASHES)))).astype(np.uint32)
        | 1
    )
    min_hashes = np.column_stack(
        [np.minimum.reduceat(keys * multiplier, starts) for multiplier in multipliers]
    )
    signatures = pa.array(
        [row.tobytes() for row in (min_hashes >> 1).astype(f"<u{VALUE_BYTES}")],
        pa.binary(),
    )
    return batches.as_struct(signature=signatures, shingles=counts)


def rebatch_by_tile(
    arrow_batches: Iterator[pa.RecordBatch], target_shingles: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about `target_shingles` shingles without splitting a tile."""
    pending = []
    for batch in arrow_batches:
        rows = pa.concat_batches([*pending, batch])
        starts = _tile_starts(rows)
        weights = np.add.reduceat(rows["shingles"].to_numpy(), starts)
        boundaries = [*starts.tolist(), len(rows)]
        chunks = batches.slice_by_weight(weights, target_shingles)
        *complete, last = (
            rows[boundaries[chunk.start] : boundaries[chunk.stop]] for chunk in chunks
        )
        yield from complete
        pending = [last]
    yield from pending


def _tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    tiles = rows["tile"].to_numpy()
    return np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1]))


def _generate_candidate_pairs(rows: pa.RecordBatch) -> Pairs:
    starts = _tile_starts(rows)
    roles = rows["role"].to_numpy()
    sizes = np.diff(starts, append=len(rows))
    row_indices = np.arange(len(rows))
    ends = np.repeat(starts + sizes, sizes)
    right_counts = np.repeat(
        np.add.reduceat(roles == RIGHT, starts, dtype=np.int64), sizes
    )
    pair_counts = np.select(
        [roles == BOTH, roles == LEFT], [ends - row_indices - 1, right_counts]
    )
    for chunk in batches.slice_by_weight(pair_counts, PAIR_BATCH_SIZE):
        yield np.repeat(row_indices[chunk], pair_counts[chunk]), batches.concat_ranges(
            ends[chunk] - pair_counts[chunk], pair_counts[chunk]
        )


def prune_pairs(
    values: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare MinHash `values[row, hash]` in steps, dropping each pair as soon as it falls below `min_matches`."""
    matches = np.zeros(len(left), np.int64)
    for start, cutoff in zip(range(0, NUM_HASHES, HASHES_PER_STEP), min_matches):
        matches += (
            values[left, start : start + HASHES_PER_STEP]
            == values[right, start : start + HASHES_PER_STEP]
        ).sum(axis=1)
        keep_mask = matches >= cutoff
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def _signature_values(rows: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        b"".join(batches.as_numpy(rows["signature"])), f"<u{VALUE_BYTES}"
    ).reshape(-1, NUM_HASHES)


def hopeful_pairs(rows: pa.RecordBatch, plan: ComparisonPlan) -> Pairs:
    """Return the candidate pairs that survive pruning."""
    values = _signature_values(rows)
    return (
        prune_pairs(values, left, right, plan.min_matches)
        for left, right in _generate_candidate_pairs(rows)
    )


def open_pairs(rows: pa.RecordBatch, plan: ComparisonPlan) -> Pairs:
    """Yield the candidate pairs that survive pruning and are not resolved elsewhere.

    Their rows differ in `core`, and `band` is either `ANY_BAND` or the first band in which they collide.
    """
    values = _signature_values(rows)
    banded = (
        values[:, : plan.bands * plan.band_values]
        .reshape(len(rows), plan.bands, -1)
        .astype(np.uint64)
    )
    *_, band_keys = accumulate(np.moveaxis(banded, 2, 0), batches.combine)
    bands = rows["band"].to_numpy()
    cores = rows["core"].to_numpy()
    for left, right in _generate_candidate_pairs(rows):
        cores_differ = cores[left] != cores[right]
        left = left[cores_differ]
        right = right[cores_differ]
        is_owned = bands[left] == ANY_BAND
        same_band = np.flatnonzero(~is_owned & (bands[left] == bands[right]))
        first_shared_band = (
            band_keys[left[same_band]] == band_keys[right[same_band]]
        ).argmax(axis=1)
        is_owned[same_band] = first_shared_band == bands[left[same_band]]
        yield prune_pairs(values, left[is_owned], right[is_owned], plan.min_matches)


def rows_to_verify(rows: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
    """Return the rows that appear in at least one pair."""
    is_paired = np.zeros(len(rows), bool)
    for left, right in pairs:
        is_paired[left] = is_paired[right] = True
    return rows.filter(is_paired)


def _diff_from_majority(
    text_indices: np.ndarray, shingle_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each text's symmetric difference from the set of shingles that most of the texts contain.

    Returns the shingle IDs concatenated in text order and their count per text. Two texts differ exactly where their
    diffs do, and among near-duplicates the diffs are a small fraction of the shingles.
    """
    is_majority = np.bincount(shingle_ids) > num_texts / 2
    majority_ids = np.flatnonzero(is_majority)
    in_majority = is_majority[shingle_ids]
    is_missing = np.ones((num_texts, len(majority_ids)), bool)
    is_missing[
        text_indices[in_majority],
        np.searchsorted(majority_ids, shingle_ids[in_majority]),
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    text_indices = np.append(text_indices[~in_majority], missing_rows)
    shingle_ids = np.append(shingle_ids[~in_majority], majority_ids[missing_cols])
    return shingle_ids[np.argsort(text_indices, kind="stable")], np.bincount(
        text_indices, minlength=num_texts
    )


def _verify_pairs(
    rows: pa.RecordBatch, pairs: Pairs, plan: ComparisonPlan
) -> Iterator[np.ndarray]:
    hashes, counts = _hash_shingles(rows["text"], plan.shingle_words)
    encoded = pa.array(hashes).dictionary_encode()
    text_indices, shingle_ids, _ = batches.count_distinct_pairs(
        np.repeat(np.arange(len(rows)), counts), encoded.indices.to_numpy()
    )
    set_sizes, (diff_ids, diff_sizes) = np.bincount(text_indices), _diff_from_majority(
        text_indices, shingle_ids, len(rows)
    )
    starts = batches.start_offsets(diff_sizes)
    in_left_diff = np.zeros(len(encoded.dictionary), bool)
    for left, right in pairs:
        overlap = np.zeros(len(left), np.int64)
        for row, first, count in zip(
            *np.unique(left, return_index=True, return_counts=True)
        ):
            left_diff = diff_ids[starts[row] : starts[row] + diff_sizes[row]]
            right_rows = right[first : first + count]
            in_left_diff[left_diff] = True
            hits = np.flatnonzero(
                in_left_diff[
                    diff_ids[
                        batches.concat_ranges(
                            starts[right_rows], diff_sizes[right_rows]
                        )
                    ]
                ]
            )
            overlap[first : first + count] = np.diff(
                np.searchsorted(hits, np.cumsum(diff_sizes[right_rows])), prepend=0
            )
            in_left_diff[left_diff] = False
        num_differing = diff_sizes[left] + diff_sizes[right] - 2 * overlap
        total_size = set_sizes[left] + set_sizes[right]
        yield np.column_stack([left, right])[
            (total_size - num_differing) / (total_size + num_differing)
            >= plan.threshold
        ]


def match_to_anchor(rows: pa.RecordBatch, plan: ComparisonPlan) -> pa.RecordBatch:
    """Return `node` and `copies` for each right row that meets the threshold with the left row, its `anchor`."""
    left, right = np.concatenate(
        list(_verify_pairs(rows, hopeful_pairs(rows, plan), plan))
    ).T
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    return pa.record_batch(
        {"node": nodes[right], "anchor": nodes[left], "copies": copies[right]}
    )


def summarize_links(rows: pa.RecordBatch, plan: ComparisonPlan) -> pa.RecordBatch:
    """Verify the unresolved pairs by exact Jaccard similarity and return one row per linked `node`.

    `root` is the smallest node in its connected component under these links, and `links` counts the documents it is
    directly linked to.
    """
    nodes, node_of_row = np.unique(rows["node"].to_numpy(), return_inverse=True)
    node_indices = np.arange(len(nodes))
    copies = rows["copies"].to_numpy()
    roots = node_indices
    links = np.zeros(len(nodes), np.int64)
    for pairs in _verify_pairs(rows, open_pairs(rows, plan), plan):
        np.add.at(links, node_of_row[pairs].ravel(), copies[pairs[:, ::-1]].ravel())
        roots = least_connected(roots[node_of_row[pairs]], len(nodes))[roots]
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": links}
    ).filter(links > 0)
