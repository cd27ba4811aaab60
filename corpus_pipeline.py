"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Its result is materialized as
Parquet in the cluster's shared directory, so losing an executor never recomputes an earlier stage. Every stage ignores
columns outside the `documents` schema and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from quartercast.llm import (
    jaccard_join,
    line_templates,
    mixing,
    packing,
    recipes,
    toxicity,
)
from quartercast.llm.recipes import DOCUMENT_COLUMNS, read_table
from quartercast.scratch import materialize_result, temporary_tables
from quartercast.session import create_session

# Well below the near-duplicate threshold, so estimation error cannot cause lines to be stripped from a near-duplicate.
NEAR_COPY_MIN_SIMILARITY = 0.5


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return recipes.repartition_if_small(docs).select(*DOCUMENT_COLUMNS)


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity classifier chain trained on the labelled documents in `sf_dir`.

    Each row is scored independently by the most toxic window of its full text, so duplicate rows get the same result.
    Null or empty text is treated as having no indicative words. Nulls in other columns are ignored.
    """
    classifier = recipes.fit_toxicity_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(_prepare_documents(docs), classifier)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines matching recurring templates, drop documents left without words, and recompute `n_chars`.

    A template is retained in the first document that contains it and in that document's near-duplicates. Otherwise they
    would be reduced to their edits, and the next stage would no longer detect them as duplicates. Null and empty texts
    are unchanged, duplicate rows get identical results, and null ids sort last.
    """
    cleaned = line_templates.drop_recurring_lines(
        _prepare_documents(docs),
        keep_first=True,
        spare_copies_from=NEAR_COPY_MIN_SIMILARITY,
    )
    remaining = cleaned.filter(
        (size("removed_templates") == 0) | col("text").rlike(r"\S")
    )
    return remaining.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, comparing full texts.

    Null ids sort last, and duplicate rows collapse to one. Null texts and texts without words count as duplicates of
    each other.
    """
    return jaccard_join.drop_near_duplicates(_prepare_documents(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the target domain mix at its current size. A document sampled twice yields two identical rows.

    Domains are predicted from the full text, so a null `lang` or `source` has no effect. Null or empty text has no
    tokens and is sampled at the average document's rate. Duplicate rows are sampled the same number of times.
    """
    model = recipes.fit_domain_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    mixed = mixing.mix_to_targets(
        mixing.predict_domains(_prepare_documents(docs), model),
        recipes.get_domain_weights(model),
    )
    return mixing.replicate_rows(mixed).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each piece a position in a sequence. The output key is (doc_id, piece, copy).

    Long texts are split into pieces, and null or empty text yields only the end-of-document token. Rows with duplicate
    or null ids are all packed and are distinguished by `copy`.
    """
    return recipes.add_copy_number(recipes.build_packing_plan(_prepare_documents(docs)))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_recurring_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Callable]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_result(spark, stage, spark, docs, sf_dir)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packing plan. Intermediate tables are cleaned up."""
    return materialize_result(spark, _apply_stages, spark, sf_dir, STAGES)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Like `run`, but write the training sequences with their token ids to a new directory."""
    with temporary_tables(spark):
        pieces = recipes.tokenize_documents(
            _prepare_documents(_apply_stages(spark, sf_dir, STAGES[:-1]))
        )
        packing.assemble_sequences(packing.pack_pieces(pieces)).write.parquet(output)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder with the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    write_sequences(create_session("corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
