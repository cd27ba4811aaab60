"""Bottom-k sketches of word shingles (Broder, 1997), implemented with built-in Spark functions.

A sketch is a sorted array of the `k` smallest distinct 64-bit shingle hashes of a text. One sketch estimates the number
of distinct shingles, and two with the same `k` estimate Jaccard similarity and containment. All three estimates are
exact for fewer than `k` shingles. Sketches can be merged to obtain the sketch of a union.

A text shorter than the shingle width is a single shingle. Null texts and texts without words have an empty sketch, and
null sketches are treated as empty. The column functions are row-wise, so other columns and duplicates have no effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    collect_list,
    concat,
    conv,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quartercast.llm.columns import indices, let, words
from quartercast.operators.skew import unique_column_name

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
MERGE_FAN_IN = 1024


def _or_empty(sketch: Column | str) -> Column:
    return coalesce(sketch, array().cast("array<long>"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def hash_shingles(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """Hash each shingle of `width` consecutive words, in text order."""

    def hash_token_windows(tokens: Column) -> Column:
        num_shingles = greatest(size(tokens) - width + 1, least(size(tokens), lit(1)))
        return transform(
            indices(num_shingles),
            lambda start: xxhash64(*[get(tokens, start + i) for i in range(width)]),
        )

    return let(words(text), hash_token_windows)


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text."""
    return _bottom_k(hash_shingles(text, width), k)


def merge_sketches(*sketches: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge sketches. For chunks of a text that overlap by `width - 1` words, this gives the full text's sketch."""
    return _bottom_k(concat(*map(_or_empty, sketches)), k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged sketch per group of `keys`, including null keys, e.g. per chunked document or per source.

    Distinct sketches are combined by tree aggregation, using fewer hash buckets at each level, so that no step collects
    many more than `MERGE_FAN_IN` sketches, even for a group of a trillion rows.
    """
    bucket_col = unique_column_name("_branch", df)
    merged = (
        df.select(*keys, _or_empty(column).alias(column))
        .distinct()
        .withColumn(bucket_col, xxhash64(column))
    )
    for level in (3, 2, 1, 0):
        grouped = merged.groupBy(
            *keys, pmod(bucket_col, lit(MERGE_FAN_IN**level)).alias(bucket_col)
        )
        merged = grouped.agg(_bottom_k(flatten(collect_list(column)), k).alias(column))
    return merged.drop(bucket_col)


def distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count as `k - 1` divided by the fraction of the hash range a full sketch spans."""
    hashes = _or_empty(hashes)
    return when(size(hashes) < k, size(hashes)).otherwise(
        (k - 1) / (get(hashes, k - 1) / 2.0**64 + 0.5)
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's sketch found in both inputs, or 1 if both are empty."""
    union = merge_sketches(left, right, k=k)
    intersection = array_intersect(
        union, array_intersect(_or_empty(left), _or_empty(right))
    )
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query`'s shingles found in `reference`, over the hash range both sketches cover.

    Returns 1 if `query` is empty, and null if `reference` is so much larger that no hash of `query` is in that range.
    """
    query, reference = _or_empty(query), _or_empty(reference)
    max_hash = coalesce(get(reference, k - 1), lit(2**63 - 1))
    num_in_range = let(
        max_hash, lambda limit: size(F.filter(query, lambda value: value <= limit))
    )
    return when(size(query) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(query, reference)), num_in_range)
    )


def to_fingerprint(hashes: Column | str) -> Column:
    """Serialize a sketch to a string of 16 lowercase hex digits per hash."""
    return lower(
        array_join(
            transform(_or_empty(hashes), lambda value: lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Deserialize a sketch from the output of `to_fingerprint`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda hex_hash: conv(hex_hash, 16, -10).cast("long"))


def with_fingerprints(
    docs: DataFrame,
    *,
    prefix: str = "",
    k: int = SKETCH_SIZE,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add `sketch`, `fingerprint` and `distinct_shingles`, computed from `text`. `prefix` applies to all four columns.

    All rows are preserved, and identical texts get identical fingerprints. The fingerprint is an empty string if the
    text is null or has no words.
    """
    sketch_col = f"{prefix}sketch"
    derived_columns = {
        f"{prefix}fingerprint": to_fingerprint(sketch_col),
        f"{prefix}distinct_shingles": distinct_shingles(sketch_col, k),
    }
    return docs.withColumn(
        sketch_col, compute_sketch(f"{prefix}text", k, width)
    ).withColumns(derived_columns)


def with_sketch_similarity(
    docs: DataFrame, other: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Add `near_<other>` (Jaccard) and `contained_in_<other>` (containment), comparing `sketch` to `<other>_sketch`."""
    sketch_cols = "sketch", f"{other}_sketch"
    estimates = {
        f"near_{other}": estimate_jaccard(*sketch_cols, k),
        f"contained_in_{other}": estimate_containment(*sketch_cols, k),
    }
    return docs.withColumns(estimates)
