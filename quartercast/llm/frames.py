"""DataFrame helpers for adding results and labels to documents with arbitrary extra columns and duplicate texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from quartercast.llm.columns import text_key
from quartercast.operators.skew import lookup_join, unique_column_name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct expression once per row and expand its fields into top-level columns."""
    struct_col = unique_column_name("_result", df)
    df = df.withColumn(struct_col, struct_expr)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def with_struct_fields_by_text(
    docs: DataFrame, per_text: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join `per_text` on `text_key` and add the fields of the struct returned by `build_struct` as columns.

    `build_struct` receives the matching row as a struct, or null if there is none. Heavily duplicated texts are salted
    in the join to avoid skew.
    """
    key_col = unique_column_name("_text_key", docs)
    match_col = unique_column_name("_found", docs)
    lookup = per_text.select(
        col("text_key").alias(key_col),
        struct(*per_text.drop("text_key").columns).alias(match_col),
    )
    joined = lookup_join(
        docs.withColumn(key_col, text_key()), lookup, [key_col], "left"
    )
    return with_struct_fields(joined, build_struct(col(match_col))).drop(
        key_col, match_col
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled documents by a hash of `doc_id`, returning the columns of both inputs.

    Labels that are null or match no document are ignored, and conflicting labels resolve to the maximum. Documents are
    deduplicated by `doc_id`. Only the sampled texts are shuffled.
    """
    label_cols = labels.drop("doc_id").columns
    valid_labels = (
        labels.dropna(how="all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*[F.max(name).alias(name) for name in label_cols])
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_docs = docs.join(broadcast(sampled_labels), "doc_id")
    min_row = F.min(struct(*labelled_docs.drop("doc_id").columns))
    return (
        labelled_docs.groupBy("doc_id")
        .agg(min_row.alias("row"))
        .select("doc_id", "row.*")
    )
