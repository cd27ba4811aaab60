"""Production configurations for the operators that need a model or a target, given a directory of corpus tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) for a subset
of the documents, `pages` (page_id, url, html), `benchmark` (item_id, text), `conversations` (conv_id, turn, role, text)
and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, when

from quartercast.llm import mixing, packing, tokenizing, toxicity
from quartercast.llm.frames import sample_labelled_documents
from quartercast.operators.skew import estimate_size_bytes, add_group_row_number
from quartercast.scratch import materialize_as_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MAX_LABELLED_DOCUMENTS = 20_000  # maximum training sample size
REPARTITION_BYTES_RANGE = (
    4 << 20,
    64 << 20,
)  # tables in this range benefit from several tasks but often have one split

TOXIC_THEMES = 2

NOISE_DOMAIN = "noise"
DOMAIN_WEIGHTS = {
    "en": 4.0,
    NOISE_DOMAIN: 0.1,
}  # other languages default to a weight of 1

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores. Large tables already have enough splits and are not shuffled."""
    min_bytes, max_bytes = REPARTITION_BYTES_RANGE
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        min_bytes <= estimate_size_bytes(df) <= max_bytes
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def fit_toxicity_classifier(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityClassifierChain:
    """Fit a classifier chain that predicts themes clustered from the toxic texts, then the overall `toxic` label."""
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"),
        labels.select("doc_id", "toxic"),
        MAX_LABELLED_DOCUMENTS,
    )
    return toxicity.fit_toxicity_chain(
        sample, ["toxic"], themes=TOXIC_THEMES, max_documents=MAX_LABELLED_DOCUMENTS
    )


def fit_domain_model(docs: DataFrame, labels: DataFrame) -> mixing.DomainModel:
    """Fit a domain model, using the language as the domain of documents labelled good and `NOISE_DOMAIN` otherwise."""
    texts = docs.select("doc_id", "text", "lang")
    quality = labels.select("doc_id", "quality")
    domain = when(col("quality") > 0, col("lang")).otherwise(NOISE_DOMAIN)
    return mixing.fit_domain_model(
        sample_labelled_documents(texts, quality, MAX_LABELLED_DOCUMENTS).withColumn(
            "domain", domain
        )
    )


def get_domain_weights(model: mixing.DomainModel) -> dict[str, float]:
    return {domain: DOMAIN_WEIGHTS.get(domain, 1.0) for domain in model.domains}


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks of token ids. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenizing.tokenize_and_chunk(
        docs, tokenizer_path, end_id=END_OF_DOCUMENT_ID
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk a position in a training sequence, replacing its token ids with a checksum."""
    return packing.pack_pieces(
        tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def add_copy_number(plan: DataFrame) -> DataFrame:
    """Add a 1-based `copy` column to distinguish the chunks of a document that was sampled more than once."""
    keyed = materialize_as_table(plan).withColumn("drawn", struct("doc_id", "piece"))
    return add_group_row_number(
        keyed, "drawn", ["sequence_id", "offset"], "copy"
    ).select(*plan.columns, "copy")
