"""PII detection: match seed entities by format, then bootstrap further identifiers from the seeds' contexts.

E-mail addresses, IP addresses, card numbers, phone numbers and random-looking keys are seeds. Any other token that
could be an identifier is a candidate. A mention's context patterns are the two tokens before it, the two after it, the
pair around it, and all tokens from the preceding word on. Patterns and distinct values form a bipartite graph, over
which confidence is propagated iteratively (after Brin, 1998, and Agichtein and Gravano, 2000).

A pattern is scored by the confidence of the values it extracts. A few seeds are not enough to establish that, so it is
also reliable for values of one *shape* if it matches most of the accepted values with that shape. A value gets a
slightly discounted score from its best pattern and, once accepted, supports its other patterns in the next iteration.

Only built-in Spark functions are used, and mention extraction takes roughly linear time in the text length.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from quartercast.llm.columns import let, cumulative_sums, text_key
from quartercast.llm.frames import with_struct_fields_by_text
from quartercast.operators.skew import lookup_join
from quartercast.scratch import materialize_as_table

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_KINDS, DISCOVERED_KIND)
RANDOM_KEY_PATTERN = r"\A(?=.*[A-Za-z])[A-Za-z0-9]{32,}\z"
RANDOM_KEY_MIN_SYMBOLS = (
    16  # minimum distinct characters for such a key to count as a seed
)
TRUST = (
    0.95  # fraction of its best pattern's confidence that a discovered value inherits
)


class _PiiFormat(NamedTuple):
    hint: str  # cheap prefilter regex; `pattern` cannot match unless this does
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The look-behinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and
# stack overflows on very long runs of letters or digits.
_PII_FORMATS = {
    "email": _PiiFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": _PiiFormat(r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": _PiiFormat("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": _PiiFormat(r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    DISCOVERED_KIND: _PiiFormat(
        "[0-9@_]", r"(?<![\w@.+-])(?=[A-Za-z.+-]*+[0-9@_])[\w@.+-]{5,}[A-Za-z0-9]"
    ),
}


def _hash_context_patterns(before: Column, after: Column) -> Column:
    """Hash the context patterns around a mention. A pattern must contain a word and never crosses a line break."""

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(
            regexp_replace(lower(text), "[0-9]+", "0"), lit(r"\p{L}+|\S"), 0
        )

    def truncate_to_two_words(line: Column) -> Column:
        return regexp_extract(line, r"\A(?:\P{L}*+\p{L}*+){2}", 0)

    left = reverse(
        tokenize(
            reverse(truncate_to_two_words(reverse(substring_index(before, "\n", -1))))
        )
    )
    right = tokenize(truncate_to_two_words(substring_index(after, "\n", 1)))

    def build_patterns(sides: Column) -> Column:
        window = [
            get(sides[0], 1),
            get(sides[0], 0),
            lit("\t"),
            get(sides[1], 0),
            get(sides[1], 1),
        ]
        word_distance = array_position(
            transform(sides[0], lambda token: token.rlike(r"\p{L}")), True
        ).cast("int")
        prefix_pattern = concat_ws(
            " ", reverse(F.slice(sides[0], 1, word_distance)), lit("\t")
        )
        trigram_patterns = [
            concat_ws(" ", *window[start : start + 3]) for start in range(3)
        ]
        return array(*trigram_patterns, when(word_distance > 2, prefix_pattern))

    valid_patterns = F.filter(
        let(array(left, right), build_patterns), lambda pattern: pattern.rlike(r"\p{L}")
    )
    return transform(valid_patterns, lambda pattern: xxhash64(pattern))


def _hash_value_shape(value: Column) -> Column:
    """Hash a value's length, its punctuation, and whether it contains letters and digits."""
    punctuation = regexp_replace(value, "[A-Za-z0-9]+", "")
    return xxhash64(
        length(value), punctuation, value.rlike("[A-Za-z]"), value.rlike("[0-9]")
    )


def _is_random_key(value: Column) -> Column:
    num_distinct_chars = size(
        array_distinct(regexp_extract_all(lower(value), lit("."), 0))
    )
    return value.rlike(RANDOM_KEY_PATTERN) & (
        num_distinct_chars >= RANDOM_KEY_MIN_SYMBOLS
    )


def _find_format_matches(kind: str) -> Column:
    """Return the valid matches of one PII format in `text`, with offsets derived from the match and gap lengths."""
    pii_format = _PII_FORMATS[kind]
    text = col("text")

    def locate_matches(segments: Column) -> Column:
        values, gaps = segments[0], segments[1]
        ends = cumulative_sums(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )

        def build_mention(end: Column, i: Column) -> Column:
            fields = struct(
                lit(KINDS.index(kind)).alias("kind_no"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                xxhash64(lower(values[i])).alias("value"),
                _hash_value_shape(values[i]).alias("shape"),
                _is_random_key(values[i]).alias("is_random"),
                _hash_context_patterns(gaps[i], gaps[i + 1]).alias("patterns"),
            )
            return when(pii_format.is_valid(values[i]), fields)

        return array_compact(transform(ends, build_mention))

    segments = array(
        regexp_extract_all(text, lit(pii_format.pattern), 0),
        split(text, pii_format.pattern),
    )
    return when(text.rlike(pii_format.hint), let(segments, locate_matches)).otherwise(
        array()
    )


def _is_seed() -> Column:
    return col("kind_no") < len(SEED_KINDS)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the seed mentions of each distinct text, plus the candidates that do not overlap a seed."""
    prefiltered = docs.filter(col("text").rlike(_PII_FORMATS[DISCOVERED_KIND].hint))
    mentions = prefiltered.select(text_key().alias("text_key"), "text")
    mentions = mentions.select(
        "text_key", inline(concat(*map(_find_format_matches, KINDS)))
    ).distinct()
    # This ordering places a candidate after exactly those seeds that start before it ends.
    window = Window.partitionBy("text_key").orderBy(
        when(_is_seed(), col("start")).otherwise(col("end") - 0.5)
    )
    covered_to = F.max(when(_is_seed(), col("end")).otherwise(0)).over(window)
    return mentions.withColumn("covered_to", covered_to).filter(
        _is_seed() | (col("covered_to") <= col("start"))
    )


def _build_pattern_value_edges(
    mentions: DataFrame, known_values: DataFrame | None
) -> DataFrame:
    """Return the distinct edges (pattern, value, shape, is_seed). A value with no context has a null pattern."""
    is_seed = _is_seed() | col("is_random")
    if known_values is not None:
        known_hashes = known_values.select(
            xxhash64(lower("value")).alias("value"), lit(True).alias("listed")
        )
        mentions = lookup_join(mentions, known_hashes.distinct(), ["value"], "left")
        is_seed = is_seed | isnotnull("listed")
    pattern = explode_outer("patterns").alias("pattern")
    return mentions.select(
        pattern, "value", "shape", is_seed.alias("is_seed")
    ).distinct()


def _score_candidates(
    edges: DataFrame, accepted: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Return one row per candidate and reliable pattern that extracts it, with the resulting `confidence`."""
    stats = materialize_as_table(
        lookup_join(edges, accepted.drop("shape"), ["value"], "left")
        .groupBy("pattern", "shape")
        .agg(
            F.sum(col("confidence").cast("decimal(12,10)")).alias("belief"),
            F.count("confidence").alias("support"),
            F.count("*").alias("out_of"),
        )
    )

    def extract_candidates(pattern_stats: DataFrame, *join_keys: str) -> DataFrame:
        # Smooth with one pseudo-negative so that a pattern with few values cannot get a perfect score.
        score = col("belief").cast("double") / (col("out_of") + 1)
        reliable = pattern_stats.filter(
            (score >= min_confidence) & (col("support") >= min_support)
        )
        confidences = materialize_as_table(
            reliable.select(*join_keys, (TRUST * score).alias("confidence"))
        )
        return lookup_join(edges.filter("NOT is_seed"), confidences, join_keys).select(
            "value", "shape", "confidence"
        )

    overall_stats = stats.groupBy("pattern").agg(
        *[F.sum(name).alias(name) for name in ("belief", "support", "out_of")]
    )
    shape_counts = accepted.groupBy("shape").agg(F.count("*").alias("out_of"))
    shape_stats = lookup_join(
        stats.filter(col("support") >= min_support).drop("out_of"),
        shape_counts,
        ["shape"],
    )
    return extract_candidates(overall_stats, "pattern").union(
        extract_candidates(shape_stats, "pattern", "shape")
    )


def _bootstrap_confidences(
    edges: DataFrame, turns: int | None, min_confidence: float, min_support: int
) -> DataFrame:
    """Return the `confidence` of each accepted `value`, iterating until none is added or at most `turns` times."""
    seeds = edges.filter("is_seed").select(
        "value", "shape", lit(1.0).alias("confidence")
    )
    accepted = materialize_as_table(seeds.distinct())
    max_confidence = F.max("confidence").alias("confidence")
    for _ in islice(count(), turns):
        prev_count = accepted.count()
        candidates = _score_candidates(edges, accepted, min_confidence, min_support)
        accepted = materialize_as_table(
            accepted.union(candidates).groupBy("value", "shape").agg(max_confidence)
        )
        if accepted.count() == prev_count:
            break
    return accepted.drop("shape")


def find_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    *,
    turns: int | None = None,
    min_confidence: float = 0.7,
    min_support: int = 4,
) -> DataFrame:
    """Add `spans`, an array of (kind, start, end, confidence) structs sorted by `KINDS` order and then by start.

    Offsets are in code points, end exclusive. Seeds are the leftmost non-overlapping matches of each format that pass
    its validation, and have confidence 1. Seeds of different kinds may overlap. Candidates are runs of six or more
    ASCII letters, digits and `_@.+-` that contain a digit, `@` or `_`. Candidates listed in the `value` column of
    `known_values` (case-insensitive) are additional seeds. A pattern needs `min_support` accepted values and a mean
    confidence of `min_confidence` to discover others. Every occurrence of an accepted candidate is reported, with the
    kind `identifier`. Bootstrapping runs until it finds no new values, or for at most `turns` iterations if given.

    Every row is kept, and a null or empty text has no spans. The graph counts distinct values, so duplicate texts add
    no evidence.
    """
    mentions = materialize_as_table(_extract_mentions(docs))
    accepted = _bootstrap_confidences(
        materialize_as_table(_build_pattern_value_edges(mentions, known_values)),
        turns,
        min_confidence,
        min_support,
    )

    spans = sort_array(collect_list(struct("kind_no", "start", "end", "confidence")))
    spans_by_text = (
        lookup_join(mentions, accepted, ["value"])
        .groupBy("text_key")
        .agg(spans.alias("spans"))
    )

    def decode_kind(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind_no"]].alias("kind")
        return struct(
            kind,
            *[span[field].alias(field) for field in ("start", "end", "confidence")],
        )

    def build_result(matched: Column) -> Column:
        return struct(
            coalesce(transform(matched["spans"], decode_kind), array()).alias("spans")
        )

    return with_struct_fields_by_text(docs, spans_by_text, build_result)


def redact(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Nested spans get no placeholder."""

    def redact_span(state: Column, span: Column) -> Column:
        gap = substr(text, state["end"] + 1, span["start"] - state["end"])
        redacted = concat(state["done"], gap, lit("["), upper(span["kind"]), lit("]"))
        next_state = struct(redacted.alias("done"), span["end"].alias("end"))
        return when(span["end"] > state["end"], next_state).otherwise(state)

    sorted_spans = array_sort(
        spans, lambda first, second: first["start"] - second["start"]
    )
    initial_state = struct(lit("").alias("done"), lit(0).alias("end"))
    return aggregate(
        sorted_spans,
        initial_state,
        redact_span,
        lambda state: concat(state["done"], substr(text, state["end"] + 1)),
    )
