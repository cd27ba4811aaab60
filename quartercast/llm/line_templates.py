"""Line deduplication with a log-template tree, based on Drain (He et al., 2017) and built from native Spark functions.

Tokens containing a digit are masked as variables up front, and lines that are equal after masking share one *form*.
The tree has a fixed depth: a line is routed to a leaf by its token count, then by its leading tokens. Within a leaf,
similarity is the fraction of positions with the same token.

Drain compares each line with the templates already in its leaf, which is order-dependent and cannot be distributed.
Here templates are generated in three steps, and each form is assigned the first one that recurs:

1. Forms with the same frequent tokens are grouped into a *family*. Its template has the majority token at each
   position, or a wildcard. This handles large families without pairwise comparisons.
2. Each remaining form builds a template by majority vote with all forms similar to it. For the instances of a
   non-recurring template, such as the lines of one long log, only a single representative does so.
3. Any other form is its own template.

Candidates are found by prefix filtering, which has no false negatives: a form that may differ from a template in `d`
positions shares one of its `d + 1` rarest tokens with it. With a small vocabulary no token is rare, so most forms are
paired in step 2. Bitmap signatures (Sandes et al., 2020) prune such pairs inside the join, before they are shuffled or
materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quartercast.llm import fingerprints
from quartercast.llm.columns import indices, let, text_key, words
from quartercast.llm.frames import with_struct_fields_by_text
from quartercast.operators.sieve import bloom_prefilter
from quartercast.operators.skew import lookup_join, salted_join
from quartercast.scratch import materialize_as_table

WILDCARD_TOKEN = "<*>"
RECURRING_WORDS = 20  # minimum of (template word count x distinct texts) for a recurrence to be considered significant
COPY_SKETCH_SIZE = 64
SIGNATURE_WORDS = 4  # 64-bit words per signature; enough to distinguish lines of about a hundred tokens


def _tokenize_line(line: Column) -> Column:
    """Tokenize a line. Most lines contain only digit-free words and spaces, where splitting is faster than matching."""
    is_plain = line.rlike(
        r"\A(?>[^0123456789\t\x0B\f\r]*)\z"
    )  # Without ranges, Java compiles the class to one lookup table
    masked = regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", WILDCARD_TOKEN)
    return when(is_plain, array_remove(split(line, " "), "")).otherwise(words(masked))


def _min_document_frequency(word_count: Column, min_documents: int) -> Column:
    """Return how many distinct texts must contain a template. Only short ones match by chance and need over two."""
    length_based_min = greatest(
        ceil(try_divide(lit(RECURRING_WORDS), word_count)), lit(2)
    )
    return when(word_count > 2, least(length_based_min, lit(min_documents))).otherwise(
        min_documents
    )


def _parse_lines(keyed_docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line, with its `leaf` and `form` hashes and its count of digit-free `words`."""
    lines = keyed_docs.select(
        "text_key", "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokens = col("tokens")
    constant_tokens = when(
        array_contains(tokens, WILDCARD_TOKEN), array_remove(tokens, WILDCARD_TOKEN)
    ).otherwise(tokens)
    return (
        lines.filter(col("line").rlike(r"\S"))
        .withColumn("tokens", _tokenize_line(col("line")))
        .withColumn("leaf", xxhash64(size(tokens), F.slice(tokens, 1, leading_tokens)))
        .withColumn("form", xxhash64(tokens))
        .withColumn("words", size(constant_tokens))
        .drop("line", "tokens")
    )


def _aggregate_forms(lines: DataFrame) -> DataFrame:
    """Return each form with its count of distinct `texts` and the location of one example line."""
    per_text = lines.groupBy("leaf", "form", "words", "text_key").agg(
        F.min("line_no").alias("line_no")
    )
    example = F.min(struct("text_key", "line_no")).alias("example")
    forms = per_text.groupBy("leaf", "form", "words").agg(
        count("*").alias("texts"), example
    )
    return forms.select("leaf", "form", "words", "texts", "example.*")


def _add_token_hashes(forms: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Compute token hashes (`cells`) for the forms in leaves with multiple forms and multiple texts.

    Each hash covers the token's leaf, position and content. It is odd for a word and even for a wildcard.
    """
    text_hash = xxhash64("text_key")
    is_shared = (count("*") > 1) & (
        (F.max("texts") > 1) | (F.min(text_hash) < F.max(text_hash))
    )
    shared_leaves = (
        forms.groupBy("leaf").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    eligible_forms = salted_join(forms, shared_leaves, ["leaf"], "left_semi")
    per_text = eligible_forms.groupBy("text_key").agg(
        collect_list(struct("leaf", "form", "line_no")).alias("wanted")
    )

    def attach_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("line", lines[entry["line_no"]])
        )

    def hash_token(token: Column, position: Column) -> Column:
        return shiftleft(xxhash64("leaf", position, token), 1) + (
            token != WILDCARD_TOKEN
        ).cast("long")

    example_lines = salted_join(keyed_docs, per_text, ["text_key"]).select(
        inline(let(split("text", "\n"), attach_lines))
    )
    return example_lines.distinct().select(
        "form", transform(_tokenize_line(col("line")), hash_token).alias("cells")
    )


def _select_candidate_forms(
    hashed_forms: DataFrame, min_similarity: float
) -> DataFrame:
    """Select the forms that share at least `overlap` token hashes with other forms, as `min_similarity` requires.

    `probes` is the prefix for prefix filtering: enough of the form's rarest shared hashes that any sufficient overlap
    includes one of them. `family` is the smallest form hash among the forms containing its most frequent probe.
    """
    min_overlap = greatest(ceil(size("cells") * min_similarity - 1e-9), lit(1)).cast(
        "int"
    )
    token_hashes = hashed_forms.select("form", explode("cells").alias("cell"))
    token_counts = token_hashes.groupBy("cell").agg(
        count("*").alias("forms"), F.min("form").alias("least")
    )
    shared_tokens = salted_join(
        token_hashes, token_counts.filter(col("forms") > 1), ["cell"]
    )
    rarest_first = sort_array(collect_list(struct("forms", "cell", "least"))).alias(
        "shared"
    )
    # Grouping by form alone enables radix sort and lets the join avoid another shuffle of the token hashes.
    ranked = (
        shared_tokens.groupBy("form")
        .agg(rarest_first)
        .join(hashed_forms.withColumn("overlap", min_overlap), "form")
    )
    slack = size("shared") - col("overlap")
    probes = F.slice("shared.cell", 1, slack + 1)
    family = get("shared", slack)["least"]
    return ranked.filter(slack >= 0).select(
        "form", "overlap", probes.alias("probes"), family.alias("family"), "cells"
    )


def _build_majority_templates(members: DataFrame) -> DataFrame:
    """Compute each template's `constants`: the token hashes found in a majority of its forms, and in at least two."""
    member_counts = members.groupBy("template").agg(count("*").alias("voters"))
    token_hashes = members.select("template", "overlap", explode("cells").alias("cell"))
    repeated_tokens = (
        token_hashes.groupBy("template", "overlap", "cell")
        .count()
        .filter(col("count") > 1)
    )
    majority_tokens = repeated_tokens.join(member_counts, "template").filter(
        2 * col("count") > col("voters")
    )
    return majority_tokens.groupBy("template", "overlap").agg(
        collect_list("cell").alias("constants")
    )


def _bitmap_signature(hashes_col: str, prefix: str) -> dict[str, Column]:
    """Build a bitmap signature as numbered 64-bit columns, in which each token hash sets one bit."""

    def build_word(word_index: int) -> Column:
        def set_bit(acc: Column, token_hash: Column) -> Column:
            is_in_word = (
                pmod(shiftright(token_hash, 7), lit(SIGNATURE_WORDS)) == word_index
            )
            bit = call_function(
                "shiftleft",
                lit(1).cast("long"),
                shiftright(token_hash, 1).bitwiseAND(63).cast("int"),
            )
            return call_function("if", is_in_word, acc.bitwiseOR(bit), acc)

        # Make the word non-nullable, or a join condition would cause Spark to recompute it for a null check.
        return coalesce(aggregate(hashes_col, lit(0).cast("long"), set_bit), lit(0))

    return {
        f"{prefix}{word_index}": build_word(word_index)
        for word_index in range(SIGNATURE_WORDS)
    }


def _find_candidate_pairs(forms: DataFrame, templates: DataFrame) -> DataFrame:
    """Pair forms and templates that share a probe and may overlap enough. A missing bit implies a missing token."""
    form_sig = _bitmap_signature("cells", "own")
    template_sig = _bitmap_signature("constants", "other")
    probe = explode("probes").alias("cell")
    form_probes = forms.withColumns(
        {**form_sig, "spare": size("cells") - col("overlap")}
    ).select("form", "spare", *form_sig, probe)
    template_probes = templates.withColumns(template_sig).select(
        "template", *template_sig, probe
    )
    missing_bits = sum(
        bit_count(col(form_col).bitwiseAND(bitwise_not(template_col)))
        for form_col, template_col in zip(form_sig, template_sig)
    )
    return salted_join(form_probes, template_probes, ["cell"]).filter(
        missing_bits <= col("spare")
    )


def _verify_matches(
    forms: DataFrame, templates: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Keep the `candidate_pairs` whose form shares at least `overlap` token hashes with the template's `constants`."""
    pairs = materialize_as_table(candidate_pairs.select("form", "template").distinct())
    candidates = pairs.join(forms.select("form", "overlap", "cells"), "form")
    joined = salted_join(
        candidates,
        templates.select("template", "constants"),
        ["template"],
        key_source=pairs,
    )
    return joined.filter(size(array_intersect("cells", "constants")) >= col("overlap"))


def _build_template_instances(matches: DataFrame) -> DataFrame:
    """Return each match's `form`, `template`, count of constant `words` and per-token `is_constant` mask."""
    word_count = size(
        F.filter("constants", lambda token_hash: token_hash.bitwiseAND(1) == 1)
    ).alias("words")
    variable_hashes = array_except("cells", "constants")
    is_constant = let(
        variable_hashes,
        lambda variables: transform(
            "cells", lambda token_hash: ~array_contains(variables, token_hash)
        ),
    )
    return materialize_as_table(
        matches.select("form", "template", word_count, is_constant.alias("is_constant"))
    )


def _select_recurring_templates(
    matches: DataFrame, lines: DataFrame, min_documents: int
) -> DataFrame:
    """From the output of `_build_template_instances`, select each form's recurring template found in the most texts."""
    occurrences = lookup_join(
        lines.select("form", "text_key"), matches.drop("is_constant"), ["form"]
    )
    template_counts = occurrences.groupBy("template", "words").agg(
        count_distinct("text_key").alias("texts")
    )
    recurring = template_counts.filter(
        col("texts") >= _min_document_frequency(col("words"), min_documents)
    )
    best = F.max(struct("texts", "words", "template", "is_constant")).alias("best")
    best_per_form = (
        salted_join(matches.drop("words"), recurring, ["template"])
        .groupBy("form")
        .agg(best)
    )
    return materialize_as_table(
        best_per_form.select("form", "best.template", "best.is_constant")
    )


def _match_family_templates(forms: DataFrame) -> DataFrame:
    """Build a template for each family and match all forms against all of these templates."""
    majority_templates = _build_majority_templates(
        forms.withColumnRenamed("family", "template")
    )
    templates = materialize_as_table(
        majority_templates.filter(size("constants") >= col("overlap"))
    )
    form_probes = forms.select("form", explode("probes").alias("cell"))
    template_tokens = templates.select("template", explode("constants").alias("cell"))
    return _verify_matches(
        forms, templates, salted_join(form_probes, template_tokens, ["cell"])
    )


def _select_cluster_centres(
    unassigned_forms: DataFrame, family_matches: DataFrame
) -> DataFrame:
    """Select the unassigned forms that match no family template, plus the smallest one matching each template."""
    matched = family_matches.select("form", "template").join(
        unassigned_forms.select("form"), "form", "left_semi"
    )
    matched = materialize_as_table(matched)
    representatives = matched.groupBy("template").agg(F.min("form").alias("form"))
    return unassigned_forms.join(
        matched.join(representatives, "form", "left_anti"), "form", "left_anti"
    )


def _match_neighbour_templates(forms: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the forms similar to each cluster centre, joined with their majority-vote template."""
    templates = centres.select(
        xxhash64("form").alias("template"), col("cells").alias("constants"), "probes"
    )
    neighbours = materialize_as_table(
        _verify_matches(forms, templates, _find_candidate_pairs(forms, templates)).drop(
            "constants"
        )
    )
    return salted_join(
        neighbours, _build_majority_templates(neighbours).drop("overlap"), ["template"]
    )


def _exclude_first_occurrences(instances: DataFrame) -> DataFrame:
    """Exclude the lines in each template's first text, and add that text's key to the rest as `first_key`."""
    instances = materialize_as_table(instances)
    template_keys = ["step", "template"]
    first = F.min(struct(isnull("doc_id"), "doc_id", "text_key")).alias("first")
    with_first = lookup_join(
        instances, instances.groupBy(*template_keys).agg(first), template_keys
    )
    duplicate_lines = with_first.filter(~col("doc_id").eqNullSafe(col("first.doc_id")))
    return duplicate_lines.select(
        "text_key", "line_no", "is_constant", col("first.text_key").alias("first_key")
    )


def _exclude_near_duplicates(
    duplicate_lines: DataFrame, keyed_docs: DataFrame, min_jaccard: float
) -> DataFrame:
    """Exclude lines whose text is a near duplicate of their first text. Texts are sketched without being shuffled."""
    duplicate_lines = materialize_as_table(duplicate_lines)
    pair_keys = ["text_key", "first_key"]
    pairs = materialize_as_table(duplicate_lines.select(*pair_keys).distinct())
    candidate_docs = bloom_prefilter(
        keyed_docs,
        pairs.select(explode(array(*pair_keys)).alias("text_key")),
        ["text_key"],
    )
    sketch = fingerprints.compute_sketch("text", COPY_SKETCH_SIZE).alias("sketch")
    sketches = materialize_as_table(
        candidate_docs.select("text_key", sketch).distinct()
    )
    first_sketches = sketches.toDF("first_key", "other")
    sketch_pairs = salted_join(
        pairs.join(sketches, "text_key"),
        first_sketches,
        ["first_key"],
        key_source=pairs,
    )
    near_duplicates = sketch_pairs.filter(
        fingerprints.estimate_jaccard("sketch", "other", COPY_SKETCH_SIZE)
        >= min_jaccard
    )
    return duplicate_lines.join(near_duplicates, pair_keys, "left_anti")


def _mask_variable_tokens(line: Column, is_constant: Column) -> Column:
    """Replace variable tokens with the wildcard. If `is_constant` is null, only tokens with a digit are replaced."""
    masked = transform(
        _tokenize_line(line),
        lambda token, i: when(~is_constant[i], WILDCARD_TOKEN).otherwise(token),
    )
    return array_join(masked, " ")


def drop_recurring_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    leading_tokens: int = 2,
    min_similarity: float = 0.65,
    keep_first: bool = False,
    spare_copies_from: float | None = None,
) -> DataFrame:
    """Remove from `text` the lines whose template recurs across distinct texts.

    Two texts are enough for a template of ten or more constant words. Shorter templates need more, in inverse
    proportion to their word count, up to `min_documents` for two words or fewer.

    `removed_templates` lists the removed lines in order, with `<*>` for variable tokens. A line is an instance of a
    template if at least `min_similarity` of its tokens match the template or its cluster centre. With `keep_first`,
    the text with the lowest `doc_id` keeps its instances, so no template is removed from the corpus entirely.
    `spare_copies_from` extends this to texts whose estimated Jaccard similarity to the first is at least that value.
    This leaves near duplicates intact for document-level deduplication, instead of reducing them to their edits.

    Every row is kept, even if no lines remain. Blank lines are preserved, and null and empty texts are unchanged.
    Exact duplicates count as one document and get the same result, and repeats within one text do not count. Null
    `doc_id`s sort last when choosing the first text; texts that tie for first all keep their lines.
    """
    if spare_copies_from is not None and not keep_first:
        raise ValueError("spare_copies_from needs keep_first")
    keyed_docs = docs.select(text_key().alias("text_key"), "doc_id", "text")
    lines = materialize_as_table(_parse_lines(keyed_docs, leading_tokens))
    forms = materialize_as_table(_aggregate_forms(lines))
    candidate_forms = materialize_as_table(
        _select_candidate_forms(
            materialize_as_table(_add_token_hashes(forms, keyed_docs)), min_similarity
        )
    )

    family_matches = _build_template_instances(_match_family_templates(candidate_forms))
    family_templates = _select_recurring_templates(family_matches, lines, min_documents)
    centres = materialize_as_table(
        _select_cluster_centres(
            candidate_forms.join(family_templates, "form", "left_anti"), family_matches
        )
    )
    neighbour_templates = _select_recurring_templates(
        _build_template_instances(_match_neighbour_templates(candidate_forms, centres)),
        lines,
        min_documents,
    )
    recurring_forms = forms.filter(
        col("texts") >= _min_document_frequency(col("words"), min_documents)
    )
    singleton_templates = recurring_forms.select("form", col("form").alias("template"))
    candidate_templates = (
        family_templates.withColumn("step", lit(1))
        .unionByName(neighbour_templates.withColumn("step", lit(2)))
        .unionByName(
            singleton_templates.withColumn("step", lit(3)), allowMissingColumns=True
        )
    )
    earliest = F.min(struct("step", "template", "is_constant")).alias("earliest")
    templates = materialize_as_table(
        candidate_templates.groupBy("form").agg(earliest).select("form", "earliest.*")
    )

    per_line = lookup_join(lines, templates, ["form"]).groupBy(
        "text_key", "line_no", "step", "template", "is_constant"
    )
    lines_to_drop = per_line.agg(F.min("doc_id").alias("doc_id"))
    if keep_first:
        lines_to_drop = _exclude_first_occurrences(lines_to_drop)
    if spare_copies_from is not None:
        lines_to_drop = _exclude_near_duplicates(
            lines_to_drop, keyed_docs, spare_copies_from
        )
    sorted_lines = sort_array(collect_list(struct("line_no", "is_constant")))
    per_text = lines_to_drop.groupBy("text_key").agg(sorted_lines.alias("lines"))

    def rewrite_text(removals: Column) -> Column:
        def remove_lines(original_lines: Column) -> Column:
            retained_indices = array_except(
                indices(size(original_lines)), removals["lines"]["line_no"]
            )
            text = array_join(
                transform(retained_indices, lambda i: original_lines[i]), "\n"
            )
            removed = transform(
                removals["lines"],
                lambda line: _mask_variable_tokens(
                    original_lines[line["line_no"]], line["is_constant"]
                ),
            )
            return struct(text.alias("text"), removed.alias("removed_templates"))

        unchanged = struct(
            "text", array().cast("array<string>").alias("removed_templates")
        )
        return when(removals.isNull(), unchanged).otherwise(
            let(split("text", "\n"), remove_lines)
        )

    return with_struct_fields_by_text(docs, per_text, rewrite_text)
