"""Predefined corpus queries. Each takes a session and a table directory (see `recipes`) and processes the full table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    map_keys,
    map_values,
    sha2,
    struct,
    to_json,
    transform,
)

from quartercast.llm import (
    line_crf,
    mixing,
    personal_data,
    quality_rules,
    recipes,
    toxicity,
    warc_captures,
    warc_files,
)
from quartercast.llm.conversation_repair import (
    plan_repairs,
    repair_report,
    repaired_turns,
)
from quartercast.llm.embedding_dedup import link_embeddings
from quartercast.llm.fingerprints import with_fingerprints
from quartercast.llm.jaccard_join import jaccard_join
from quartercast.llm.lexical_search import rank_documents
from quartercast.llm.line_templates import drop_recurring_lines
from quartercast.llm.recipes import read_documents, read_table
from quartercast.operators.sieve import bloom_semi_join
from quartercast.scratch import new_scratch_path

GOOD_SCORE_THRESHOLD = 0.7

# DuckDB SQL equivalent of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN nullif(first_id, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM firsts
"""

# DuckDB SQL equivalent of `ranked_documents`.
RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark
), occurrences AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS n
    FROM occurrences WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM postings
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * documents // terms))))::BIGINT AS score
    FROM occurrences JOIN postings USING (term), corpus WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with the line CRF. Labels for a quarter of the ids are `held_out` for evaluation."""
    docs = _read_texts(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = line_crf.fit_line_crf(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return line_crf.score_lines(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
        F.size("line_labels").alias("n_lines"),
        F.size(array_remove("line_labels", True)).alias("n_bad_lines"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back as captures, and report how each page is stored."""
    archive_dir = new_scratch_path(spark, "archives")
    warc_files.write_archives(
        read_table(spark, folder, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    size = length("payload").cast("long")
    digest = sha2("payload", 256)
    payload_stats = struct(size.alias("payload_bytes"), digest.alias("payload_digest"))
    records = (
        warc_files.read_records(spark, archive_dir)
        .withColumn("payload", payload_stats)
        .drop("target_uri", "date")
    )
    captures = warc_captures.resolve_revisits(warc_captures.assemble_captures(records))

    def extract_page_id(metadata_col: str) -> Column:
        return warc_files.extract_field_value(
            get(metadata_col, 0)["fields"], "page-id"
        ).cast("long")

    return captures.withColumn(
        "stored", coalesce("original.response.payload", "response.payload")
    ).select(
        extract_page_id("metadata").alias("page_id"),
        "stored.*",
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and estimated number of distinct shingles."""
    return with_fingerprints(_read_texts(spark, folder)).drop("text", "sketch")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of similarity links."""
    return jaccard_join(_read_texts(spark, folder)).drop("text")


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling count for the target mix, most likely `domain`, and posterior as JSON."""
    docs = read_documents(spark, folder)
    model = recipes.fit_domain_model(docs, read_table(spark, folder, "labels"))
    scored = mixing.predict_domains(docs, model).select(
        "doc_id", "source", "n_tokens", "posterior"
    )
    domain_probs = arrays_zip(
        map_values("posterior").alias("share"), map_keys("posterior").alias("domain")
    )
    output_columns = {
        "domain": array_max(domain_probs)["domain"],
        "posterior": to_json("posterior"),
    }
    return mixing.mix_to_targets(scored, recipes.get_domain_weights(model)).withColumns(
        output_columns
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is rejected."""
    docs = _read_texts(spark, folder)
    return toxicity.score_toxicity(
        docs, recipes.fit_toxicity_classifier(docs, read_table(spark, folder, "labels"))
    ).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and whether it is kept. All texts labelled good form the reference corpus."""
    docs = _read_texts(spark, folder)
    good_labels = read_table(spark, folder, "labels").filter("quality > 0")
    log_ratios = quality_rules.fit_log_ratios(
        bloom_semi_join(docs, good_labels, ["doc_id"]), docs
    )
    results = quality_rules.apply_quality_rules(docs, log_ratios)
    return results.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's seed span count per kind, a digest of the seed spans, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return personal_data.find_personal_data(_read_texts(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.SEED_KINDS
        ],
        sha2(format_spans(filter_spans(*personal_data.SEED_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove recurring lines found in an earlier document, and report their count and newline-separated templates."""
    cleaned = drop_recurring_lines(_read_texts(spark, folder), keep_first=True)
    return cleaned.withColumns(
        {
            "n_removed_lines": F.size("removed_templates"),
            "removed_templates": array_join("removed_templates", "\n"),
        }
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk with its position in a training sequence."""
    return recipes.build_packing_plan(_read_texts(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 lexical matches for each benchmark item, as candidates for benchmark contamination."""
    return rank_documents(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's errors, with the cost and audit trail of its minimum-cost repair."""
    return repair_report(plan_repairs(read_table(spark, folder, "conversations")))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turns of all conversations after repair."""
    return repaired_turns(plan_repairs(read_table(spark, folder, "conversations")))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether it is the representative to keep."""
    return link_embeddings(read_table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )
