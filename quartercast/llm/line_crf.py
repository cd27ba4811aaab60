"""Document quality scoring with a linear-chain conditional random field over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Its emission score is a linear function of its own features and those of the
previous and next lines, and transition weights couple adjacent labels. Forward-backward gives each line's probability
of being good; the document's score is their mean, weighted by line length.

Labels exist only for whole documents, and lines inherit them. Such sequences contain no label changes, so training
concatenates short segments from different documents. This gives the model examples of good text followed by bad, so
it learns to locate the boundary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, size, transform, xxhash64

from quartercast.llm import batches
from quartercast.llm.columns import indices
from quartercast.llm.frames import sample_labelled_documents, with_struct_fields
from quartercast.llm.optimize import minimize, sigmoid

NUM_LINE_FEATURES = 11
LINES_PER_SEGMENT = 8  # consecutive lines from one document in a training sequence
_PLAIN_WORD_PATTERN = r"^\pP?\pL[\pL\pM'’-]*\pP?$"


class LineCrf(NamedTuple):
    evidence: (
        np.ndarray
    )  # emission weights for the good label, one per column of `add_neighbour_features`
    transitions: np.ndarray  # indexed by [current label, next label], with 1 for good


class _LineFeatures(NamedTuple):
    features: np.ndarray  # [line, feature]
    lengths: np.ndarray  # total characters in the words of each line
    counts: np.ndarray  # number of lines in each text


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    words = batches.split_words(lines)
    lengths = words.totals(words.look_up(pc.utf8_length(words.vocabulary)))

    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[words.owners]
    ngram_hashes, positions = batches.hash_ngrams(words.hashes(), words.owners, 4)
    is_duplicate_ngram, repeats_previous_word = np.zeros((2, len(words.ids)), bool)
    is_duplicate_ngram[positions] = pd.Index(
        batches.combine(ngram_hashes, text_indices[positions])
    ).duplicated(keep=False)
    repeats_previous_word[1:] = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)

    def word_fraction(word_mask: np.ndarray) -> np.ndarray:
        return words.totals(word_mask) / (
            words.counts + 1
        )  # The +1 smoothing down-weights very short lines

    def fraction_matching(pattern: str) -> np.ndarray:
        return word_fraction(
            words.look_up(pc.match_substring_regex(words.vocabulary, pattern))
        )

    features = [
        words.counts == 0,
        np.log1p(words.counts) / 4,
        np.log1p(lengths / np.maximum(words.counts, 1)) / 2,
        fraction_matching(_PLAIN_WORD_PATTERN),
        fraction_matching(r"^\PL+$"),
        fraction_matching(r"[\pP\pS]{2}"),
        word_fraction(words.look_up(pc.utf8_is_upper(words.vocabulary))),
        word_fraction(is_duplicate_ngram),
        word_fraction(repeats_previous_word),
        batches.as_numpy(pc.match_substring_regex(lines, r"^\s*\pP?\p{Lu}")),
        batches.as_numpy(pc.match_substring_regex(lines, r"[\pL\pN][.!?。]\pP?\s*$")),
    ]
    return _LineFeatures(
        np.column_stack(features),
        lengths,
        pc.list_value_length(lines_per_text).to_numpy(),
    )


def add_neighbour_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Stack a bias term with the current, previous and next line's features, clamping at sequence boundaries."""
    line_indices = np.arange(len(features))
    starts = batches.start_offsets(line_counts)
    prev_indices = np.maximum(line_indices - 1, np.repeat(starts, line_counts))
    next_indices = np.minimum(
        line_indices + 1, np.repeat(starts + line_counts - 1, line_counts)
    )
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )


def _emission_scores(inputs: np.ndarray, model: LineCrf) -> np.ndarray:
    """Compute each line's emission score. Unlike matmul, einsum starts no threads and is independent of batching."""
    return np.einsum("lf,f->l", inputs, model.evidence)


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    """Return each line's log-odds of being good given the preceding lines, vectorized across sequences."""
    messages = np.zeros(len(emissions))
    positions = batches.start_offsets(line_counts)
    remaining = line_counts
    for _ in range(line_counts.max(initial=1) - 1):
        positions = positions[remaining > 1]
        remaining = remaining[remaining > 1] - 1
        belief = messages[positions] + emissions[positions]
        to_bad, to_good = np.logaddexp(
            transitions[0, :, None], transitions[1, :, None] + belief
        )
        positions = positions + 1
        messages[positions] = to_good - to_bad
    return messages


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, line_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward and backward messages. Adding both to its emission gives its marginal log-odds."""
    return (
        _forward_messages(emissions, transitions, line_counts),
        _forward_messages(emissions[::-1], transitions.T, line_counts[::-1])[::-1],
    )


def negative_log_likelihood(
    model: LineCrf, inputs: np.ndarray, labels: np.ndarray, line_counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss on labelled sequences and its gradient (emission weights first, then transitions)."""
    emissions = _emission_scores(inputs, model)
    transitions = model.transitions
    forward, backward = forward_backward(emissions, transitions, line_counts)
    ends = np.cumsum(line_counts) - 1
    edges = np.delete(np.arange(len(labels)), ends)
    left_belief = (forward + emissions)[edges]
    right_belief = (emissions + backward)[edges + 1]

    log_partition = np.logaddexp(
        transitions[0, 0], transitions[1, 0] + left_belief
    ).sum()
    log_partition += np.logaddexp(0, (forward + emissions)[ends]).sum()
    pair_scores = transitions.reshape(4, 1) + [
        np.zeros(len(edges)),
        right_belief,
        left_belief,
        left_belief + right_belief,
    ]
    pair_odds = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_pairs = (pair_odds / pair_odds.sum(axis=0)).sum(axis=1)
    observed_pairs = np.bincount(2 * labels[edges] + labels[edges + 1], minlength=4)

    loss = (
        log_partition
        - (emissions * labels).sum()
        - transitions.ravel() @ observed_pairs
    )
    emission_gradient = np.einsum(
        "l,lf->f", sigmoid(forward + emissions + backward) - labels, inputs
    )
    return loss, np.append(emission_gradient, expected_pairs - observed_pairs)


def _sample_training_segments(sample: DataFrame, max_lines: int) -> pa.Table:
    """Return line segments in pseudo-random order, with flattened `features` and the document's `good` label."""

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        return batches.as_list_array(
            lines.features.ravel(), lines.counts * NUM_LINE_FEATURES
        )

    width = LINES_PER_SEGMENT * NUM_LINE_FEATURES
    featurized = sample.select(
        "good", batches.map_texts(extract_flat_features, "array<double>").alias("lines")
    )
    segment_indices = indices(ceil(size("lines") / width).cast("int"))
    segments = transform(
        segment_indices, lambda i: F.slice("lines", i * width + 1, width)
    )
    exploded = featurized.select("good", explode(segments).alias("features"))
    return (
        exploded.orderBy(xxhash64("features"), "good")
        .limit(max_lines // LINES_PER_SEGMENT)
        .toArrow()
    )


def fit_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5_000,
    max_lines: int = 80_000,
    l2_penalty: float = 0.3,
) -> LineCrf:
    """Fit the CRF on documents that `labels` (doc_id, quality) marks as good (1) or bad (0).

    Uses at most `max_lines` lines from at most `max_documents` documents. Without labels, every line scores 0.5.
    """
    binary_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("good")
    )
    segments = _sample_training_segments(
        sample_labelled_documents(
            docs.select("doc_id", "text"), binary_labels, max_documents
        ),
        max_lines,
    )
    segment_lengths = (
        pc.list_value_length(segments["features"]).to_numpy() // NUM_LINE_FEATURES
    )
    line_labels = np.repeat(segments["good"].to_numpy(), segment_lengths).astype(int)

    # Alternate sequences of one and three segments, so that training covers both short documents and label changes.
    segment_indices = np.arange(len(segments))
    line_counts = np.bincount(
        segment_indices // 4 * 2 + (segment_indices % 4 > 0), segment_lengths
    ).astype(int)
    inputs = add_neighbour_features(
        pc.list_flatten(segments["features"]).to_numpy().reshape(-1, NUM_LINE_FEATURES),
        line_counts,
    )

    def unpack_weights(weights: np.ndarray) -> LineCrf:
        return LineCrf(weights[:-4], weights[-4:].reshape(2, 2))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            unpack_weights(weights), inputs, line_labels, line_counts
        )
        return (
            loss + l2_penalty / 2 * weights @ weights,
            gradient + l2_penalty * weights,
        )

    return unpack_weights(minimize(objective, inputs.shape[1] + 4))


def score_lines(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Add `line_scores` (the probability that each `\\n`-separated line is good), `line_labels` and `score`.

    Each row is scored independently from its full text, so duplicate rows and nulls in other columns need no special
    handling. A null text or a text without words scores 0. A line with a probability of exactly 0.5 is labelled good.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, lengths, line_counts = _extract_line_features(texts)
        emissions = _emission_scores(
            add_neighbour_features(features, line_counts), model
        )
        probabilities = sigmoid(
            emissions + sum(forward_backward(emissions, model.transitions, line_counts))
        )
        weighted_sum, total_length = np.add.reduceat(
            [probabilities * lengths, lengths],
            batches.start_offsets(line_counts),
            axis=1,
        )
        return batches.as_struct(
            line_scores=batches.as_list_array(probabilities, line_counts),
            line_labels=batches.as_list_array(probabilities >= 0.5, line_counts),
            score=weighted_sum / np.maximum(total_length, 1),
        )

    result_schema = (
        "line_scores array<double>, line_labels array<boolean>, score double"
    )
    return with_struct_fields(docs, batches.map_texts(score_batch, result_schema))
