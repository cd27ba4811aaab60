"""Toxicity classification with a classifier chain (Read et al., 2011).

Categories are predicted sequentially by logistic regression models. Each model's features are the counts of the
selected words and stems, plus the probabilities of the preceding categories. During training those probabilities are
out-of-fold: they come from models that excluded the document from both fitting and feature selection. Later models
therefore rely on earlier ones only to the extent that they generalize to unseen text.

Long texts are split into overlapping windows that cover the full text, and a text's score is the maximum over its
windows, in both training and inference. Features are not normalized by length, so surrounding non-toxic text does not
dilute a toxic passage.

Categories come from label columns, from user-supplied seed words, or from clustering the toxic texts into *themes* by
the co-occurrence of discriminative terms.

Spark extracts the terms and counts them per category and fold. Model fitting needs only the bounded table of selected
terms per sampled document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from quartercast.llm import batches
from quartercast.llm.columns import text_key, text_or_empty
from quartercast.llm.frames import with_struct_fields
from quartercast.llm.optimize import minimize, sigmoid
from quartercast.llm.themes import cluster_texts
from quartercast.scratch import materialize_as_table

STEM_LENGTHS = (
    3,
    5,
    7,
)  # word prefix lengths; prefixes generalize to inflections and compounds
WINDOW_STRIDE = 150  # in words; the window size is twice the stride

# A term is discriminative if its association with a category is significant at p = 0.001 (G-test), and it is at least
# `MIN_LIFT` times as frequent in that category's documents as in the others.
MIN_G_STATISTIC = 10.83
MIN_LIFT = 2.5


class ToxicityClassifierChain(NamedTuple):
    categories: tuple[str, ...]
    terms: list[
        str
    ]  # vocabulary shared by the classifiers: stems, and whole words suffixed with `$`
    links: tuple[
        np.ndarray, ...
    ]  # one weight vector per category: term weights, then dense feature weights


class _SparseFeatures(NamedTuple):
    """Classifier input for a batch of texts, in COO format: window `owners[i]`, term `columns[i]`, value `strengths[i]`."""

    owners: np.ndarray
    columns: np.ndarray
    strengths: np.ndarray
    dense: (
        np.ndarray
    )  # [window, feature]: intercept, then the probabilities of the preceding categories
    windows: np.ndarray  # number of windows per text

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        num_windows, num_dense = self.dense.shape
        term_scores = np.bincount(
            self.owners, weights[self.columns] * self.strengths, num_windows
        )
        return term_scores + (self.dense * weights[-num_dense:]).sum(axis=1)

    def greatest(self, window_values: np.ndarray) -> np.ndarray:
        """Return the maximum value over each text's windows."""
        return np.maximum.reduceat(window_values, batches.start_offsets(self.windows))

    def followed_by(self, probabilities: np.ndarray) -> _SparseFeatures:
        return self._replace(dense=np.column_stack([self.dense, probabilities]))


class _TrainingSet(NamedTuple):
    """Features, labels and fold assignments of the training texts."""

    terms: list[str]
    ratios: (
        np.ndarray
    )  # [category, held-out fold, term]; the last fold index holds nothing out
    labels: np.ndarray  # [category, text]; NaN where unknown
    folds: np.ndarray  # fold index per text
    inputs: _SparseFeatures


def _tokenize_and_stem(texts: pa.Array) -> tuple[batches.TokenizedTexts, pa.Array]:
    """Return the lowercased words and their terms: the whole-word vocabulary, followed by its stems of each length."""
    words = batches.split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " "))
    )
    full_words = pc.binary_join_element_wise(words.vocabulary, "$", "")
    return words, pa.concat_arrays(
        [
            full_words,
            *(
                pc.utf8_slice_codeunits(full_words, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
    )


def _find_term_occurrences(
    words: batches.TokenizedTexts, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and term id of each occurrence of a term with a non-null id."""
    ids_per_word = (
        term_ids.fill_null(-1)
        .to_numpy()
        .reshape(len(STEM_LENGTHS) + 1, -1)[:, words.ids]
    )
    return np.nonzero(ids_per_word >= 0)[1], ids_per_word[ids_per_word >= 0]


def _extract_distinct_terms(
    arrow_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with a `terms` column listing its distinct terms."""
    for batch in batches.slice_text_batches(arrow_batches):
        words, terms = _tokenize_and_stem(batch["text"])
        encoded = terms.dictionary_encode()
        positions, term_ids = _find_term_occurrences(words, encoded.indices)
        text_ids, term_ids, _ = batches.count_distinct_pairs(
            words.owners[positions], term_ids
        )
        term_lists = batches.as_list_array(
            encoded.dictionary.take(term_ids),
            np.bincount(text_ids, minlength=len(batch)),
        )
        yield batch.drop_columns("text").append_column("terms", term_lists)


def _count_selected_terms(texts: pa.Array, selected_terms: list[str]) -> pa.Array:
    """Return a list of windows per text, each with its distinct term ids (`columns`) and their `counts`."""
    words, terms = _tokenize_and_stem(texts)
    positions, term_ids = _find_term_occurrences(
        words, pc.index_in(terms, pa.array(selected_terms, pa.string()))
    )
    window_counts = np.maximum(-(-words.counts // WINDOW_STRIDE) - 1, 1)
    text_ids = words.owners[positions]
    stride_idx = (
        positions - batches.start_offsets(words.counts)[text_ids]
    ) // WINDOW_STRIDE
    local_idx = np.append(stride_idx - 1, stride_idx)
    text_ids = np.tile(text_ids, 2)
    term_ids = np.tile(term_ids, 2)
    in_bounds = (local_idx >= 0) & (local_idx < window_counts[text_ids])
    window_ids = batches.start_offsets(window_counts)[text_ids] + local_idx
    window_ids, term_ids, counts = batches.count_distinct_pairs(
        window_ids[in_bounds], term_ids[in_bounds]
    )

    terms_per_window = np.bincount(window_ids, minlength=window_counts.sum())
    fields = {"columns": term_ids.astype(np.int32), "counts": counts.astype(np.int16)}
    list_arrays = {
        name: batches.as_list_array(values, terms_per_window)
        for name, values in fields.items()
    }
    return batches.as_list_array(batches.as_struct(**list_arrays), window_counts)


def _build_term_features(occurrences: pa.Array) -> _SparseFeatures:
    """Build sparse features from per-window term counts, using log-scaled term frequencies."""
    term_ids, counts = occurrences.flatten().flatten()
    window_ids = pc.list_parent_indices(term_ids).to_numpy()
    log_tf = np.log2(1.0 + counts.flatten().to_numpy())
    window_counts = pc.list_value_length(occurrences).to_numpy()
    return _SparseFeatures(
        window_ids,
        term_ids.flatten().to_numpy(),
        log_tf,
        np.ones((len(term_ids), 1)),
        window_counts,
    )


def add_seed_word_labels(
    labelled_docs: DataFrame,
    seed_words: Mapping[str, Sequence[str]],
    label_col: str = "toxic",
) -> DataFrame:
    """Add a label column per category to documents that have only an overall 0/1 label in `label_col`.

    A toxic document belongs to each category whose seed words it contains. If it contains no seed words at all, its
    category labels are null (unknown). A non-toxic document gets 0 for every category, regardless of its words.
    """
    matches = {
        category: text_or_empty().rlike(
            rf"(?iu)\b(?:{'|'.join(map(re.escape, seeds))})\b"
        )
        for category, seeds in seed_words.items()
    }
    label = col(label_col).cast("int")
    any_match = array_max(array(*matches.values()))
    return labelled_docs.withColumns(
        {
            name: when(label == 0, 0).when((label > 0) & any_match, match.cast("int"))
            for name, match in matches.items()
        }
    )


def _label_counts_agg(num_categories: int, num_folds: int) -> Column:
    """Build an aggregate that counts positive and negative rows in the remaining folds, per category and held-out fold.

    Fold index `num_folds` does not exist, so holding it out counts all rows.
    """

    def count_label(category: int, held_out: int, label: bool) -> Column:
        has_label = col("labels")[category] == label
        return sum(
            count_if(has_label & (col("fold") == fold))
            for fold in range(num_folds)
            if fold != held_out
        )

    return array(
        *[
            struct(
                count_label(category, held_out, True).alias("ones"),
                count_label(category, held_out, False).alias("zeros"),
            )
            for category in range(num_categories)
            for held_out in range(num_folds + 1)
        ]
    )


def _select_terms(
    sample: DataFrame, num_categories: int, num_folds: int, max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return the selected terms and their log-count ratios as `[category, held-out fold, term]`, 0 where not selected."""
    label_counts = _label_counts_agg(num_categories, num_folds)
    totals = sample.agg(label_counts).first()[0]
    schema = "fold long, labels array<boolean>, terms array<string>"
    doc_terms = sample.select("fold", "labels", "text").mapInArrow(
        _extract_distinct_terms, schema
    )
    occurrences = doc_terms.select("fold", "labels", explode("terms").alias("term"))
    term_counts = occurrences.groupBy("term").agg(label_counts.alias("all"))
    candidates = term_counts.select(
        "term", posexplode("all").alias("fit", "tally")
    ).select("term", "fit", "tally.*")

    def entropy(first: Column, second: Column) -> Column:
        parts = [
            count * log(F.greatest(count, lit(1)))
            for count in (first + second, first, second)
        ]
        return parts[0] - parts[1] - parts[2]

    n_pos, n_neg = col("ones"), col("zeros")
    total_pos, total_neg = (
        lit([total[name] for total in totals])[col("fit")] for name in ("ones", "zeros")
    )
    conditional_entropy = entropy(n_pos, n_neg) + entropy(
        total_pos - n_pos, total_neg - n_neg
    )
    g_statistic = 2 * (entropy(total_pos, total_neg) - conditional_entropy)
    prior = 1 / (total_pos + total_neg + 1)
    log_ratio = log(
        (n_pos / (total_pos + 1) + prior) / (n_neg / (total_neg + 1) + prior)
    )
    selected = (
        candidates.filter(
            (n_pos > 1)
            & (log_ratio >= math.log(MIN_LIFT))
            & (g_statistic >= MIN_G_STATISTIC)
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("fit").orderBy(g_statistic.desc(), "term")
            ),
        )
        .filter(col("place") <= max_terms)
        .select("term", "fit", log_ratio.alias("ratio"))
        .toArrow()
    )
    terms, term_ids = np.unique(selected["term"].to_numpy(), return_inverse=True)
    ratios = np.zeros((len(totals), len(terms)))
    ratios[selected["fit"].to_numpy(), term_ids] = selected["ratio"].to_numpy()
    return terms.tolist(), ratios.reshape(num_categories, num_folds + 1, len(terms))


def _fit_classifier(
    features: _SparseFeatures, labels: np.ndarray, ratios: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression on the texts with a non-NaN label, max-pooling over each text's windows.

    Terms are scaled by their log-count ratio (Wang and Manning, 2012), so the L2 penalty shrinks the most
    discriminative terms the least.
    """
    is_labelled = ~np.isnan(labels)
    targets = np.nan_to_num(labels)
    scales = np.concatenate([ratios, [10.0], np.full(features.dense.shape[1] - 1, 5.0)])
    init_weights = np.zeros(len(scales))
    init_weights[len(ratios)] = np.log(
        (targets.sum() + 0.1) / (is_labelled.sum() - targets.sum() + 1)
    )  # toxicity is rare

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        window_log_odds = features.log_odds(init_weights + params * scales)
        log_odds = features.greatest(window_log_odds)
        is_max = window_log_odds == np.repeat(log_odds, features.windows)
        num_ties = np.add.reduceat(
            is_max, batches.start_offsets(features.windows), dtype=np.int64
        )
        errors = is_max * np.repeat(
            is_labelled * (sigmoid(log_odds) - targets) / num_ties, features.windows
        )
        term_gradient = np.bincount(
            features.columns, errors[features.owners] * features.strengths, len(ratios)
        )
        gradient = np.append(
            term_gradient, np.einsum("t,ti->i", errors, features.dense)
        )
        loss = (np.logaddexp(0, log_odds) - targets * log_odds)[is_labelled].sum()
        return (
            loss + penalty / 2 * params @ params,
            gradient * scales + penalty * params,
        )

    return init_weights + minimize(objective, len(scales)) * scales


def _build_training_set(
    labelled_docs: DataFrame,
    categories: Sequence[str],
    max_documents: int,
    max_terms: int,
    num_folds: int,
) -> _TrainingSet:
    labels_agg = array(*[F.max(col(name).cast("int")) > 0 for name in categories])
    deduplicated = labelled_docs.groupBy(text_or_empty().alias("text")).agg(
        labels_agg.alias("labels")
    )
    keyed = deduplicated.withColumns(
        {"key": text_key(), "fold": pmod(xxhash64("text"), lit(num_folds))}
    )
    materialized = materialize_as_table(keyed)
    sample = materialized.join(
        broadcast(materialized.select("key").orderBy("key").limit(max_documents)), "key"
    )
    terms, ratios = _select_terms(sample, len(categories), num_folds, max_terms)

    occurrences_type = "array<struct<columns: array<int>, counts: array<short>>>"
    occurrences = batches.map_texts(
        lambda texts: _count_selected_terms(texts, terms), occurrences_type
    )
    table = (
        sample.withColumn("occurrences", occurrences)
        .drop("text")
        .toArrow()
        .sort_by("key")
    )
    features = _build_term_features(table["occurrences"].combine_chunks())
    labels = (
        pc.list_flatten(table["labels"])
        .cast(pa.float64())
        .to_numpy()
        .reshape(-1, len(categories))
    )
    return _TrainingSet(terms, ratios, labels.T, table["fold"].to_numpy(), features)


def _add_theme_labels(train_set: _TrainingSet, themes: int) -> _TrainingSet:
    """Cluster the last category's positive texts into themes and prepend the themes as new categories.

    Positive texts with no discriminative terms get NaN (unknown) theme labels.
    """
    features = train_set.inputs
    overall_labels = train_set.labels[-1]
    ratios = train_set.ratios[-1]
    text_ids = np.repeat(np.arange(len(overall_labels)), features.windows)[
        features.owners
    ]
    is_toxic_term = (overall_labels[text_ids] == 1) & (ratios[-1, features.columns] > 0)
    text_ids, term_ids, _ = batches.count_distinct_pairs(
        text_ids[is_toxic_term], features.columns[is_toxic_term]
    )
    clustered_ids, assignments = cluster_texts(text_ids, term_ids, themes)

    theme_labels = np.tile(np.where(overall_labels == 0, 0, np.nan), (themes, 1))
    theme_labels[:, clustered_ids] = np.arange(themes)[:, None] == assignments
    all_ratios = np.concatenate([np.tile(ratios, (themes, 1, 1)), train_set.ratios])
    return train_set._replace(
        ratios=all_ratios, labels=np.concatenate([theme_labels, train_set.labels])
    )


def _fit_classifiers(train_set: _TrainingSet, penalty: float) -> tuple[np.ndarray, ...]:
    classifiers, features = [], train_set.inputs
    for labels, (*ratios_per_fold, ratios) in zip(train_set.labels, train_set.ratios):
        classifiers.append(_fit_classifier(features, labels, ratios, penalty))
        if len(classifiers) < len(train_set.labels):
            oof_probs = np.zeros(len(features.dense))
            for fold, fold_ratios in enumerate(ratios_per_fold):
                is_held_out = train_set.folds == fold
                weights = _fit_classifier(
                    features,
                    np.where(is_held_out, np.nan, labels),
                    fold_ratios,
                    penalty,
                )
                np.copyto(
                    oof_probs,
                    sigmoid(features.log_odds(weights)),
                    where=np.repeat(is_held_out, features.windows),
                )
            features = features.followed_by(oof_probs)
    return tuple(classifiers)


def fit_toxicity_chain(
    labelled_docs: DataFrame,
    categories: Sequence[str],
    *,
    themes: int = 0,
    max_documents: int = 20_000,
    max_terms: int = 1_000,
    folds: int = 3,
    penalty: float = 1.0,
) -> ToxicityClassifierChain:
    """Fit a classifier chain, in the order of `categories`, on rows with a `text` and a 0/1 column per category.

    If `themes` is set, the last category's positive texts are clustered into that many themes, which are prepended to
    the chain as `theme_1`, `theme_2` and so on, largest first. A single overall label is therefore enough for a chain.

    At most `max_documents` distinct texts are used, and each model selects at most `max_terms` terms. A null label
    excludes the row from that category only. Duplicate texts count once, with the maximum of their labels. A category
    with no positive labels, or an empty theme, gets a low probability for every text.
    """
    train_set = _build_training_set(
        labelled_docs, categories, max_documents, max_terms, folds
    )
    if themes:
        train_set = _add_theme_labels(train_set, themes)
    category_names = (*[f"theme_{i + 1}" for i in range(themes)], *categories)
    return ToxicityClassifierChain(
        category_names, train_set.terms, _fit_classifiers(train_set, penalty)
    )


def _prediction_column(chain: ToxicityClassifierChain, threshold: float) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        features = _build_term_features(_count_selected_terms(texts, chain.terms))
        for weights in chain.links:
            features = features.followed_by(sigmoid(features.log_odds(weights)))
        probabilities = features.greatest(features.dense[:, -len(chain.links) :]).T
        prob_columns = {
            f"p_{category}": values
            for category, values in zip(chain.categories, probabilities)
        }
        return batches.as_struct(
            **prob_columns, rejected=probabilities.max(axis=0) >= threshold
        )

    fields = [f"`p_{category}` double" for category in chain.categories]
    return batches.map_texts(predict, ", ".join([*fields, "rejected boolean"]))


def score_toxicity(
    docs: DataFrame, chain: ToxicityClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a `p_<category>` probability per category, and a `rejected` flag set if any is at least `threshold`.

    Each row is scored independently on its full text, so duplicates get identical results. A null text is treated as
    empty and gets the same probabilities as any text with no selected terms.
    """
    return with_struct_fields(docs, _prediction_column(chain, threshold))


def drop_toxic(
    docs: DataFrame, chain: ToxicityClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would reject, without adding any columns."""
    return docs.filter(~_prediction_column(chain, threshold)["rejected"])
