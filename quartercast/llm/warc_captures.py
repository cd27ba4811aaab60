"""Assemble the WARC records of a crawl into one nested row per capture.

Crawlers differ in the direction of `WARC-Concurrent-To`: the request may reference the response or vice versa, and
metadata may reference either. Related records may also be in different files. Links are therefore resolved by joining
on record IDs in both directions, never by position or URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from quartercast.operators.components import connected_components
from quartercast.operators.skew import lookup_join
from quartercast.scratch import materialize_as_table

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_COLUMNS = {"request": "requests", "metadata": "metadata"}
MAX_COMPANIONS_PER_ROW = 10_000


def _resolve_direct_links(links: DataFrame, assigned: DataFrame) -> DataFrame:
    """Map each `record_id` to the minimum `capture_id` among the assigned records it links to directly."""
    joined = lookup_join(
        links, assigned.withColumnRenamed("record_id", "other"), ["other"]
    )
    return joined.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))


def _drop_assigned_links(
    links: DataFrame, join_key: str, assigned: DataFrame
) -> DataFrame:
    return materialize_as_table(
        lookup_join(
            links,
            assigned.select(col("record_id").alias(join_key)),
            [join_key],
            "left_anti",
        )
    )


def _resolve_transitive_links(links: DataFrame, assigned: DataFrame) -> DataFrame:
    """Extend `_resolve_direct_links` to any depth: each connected component gets its minimum linked `capture_id`."""
    edges = (
        _drop_assigned_links(links, "other", assigned)
        .selectExpr("record_id AS node", "other AS root")
        .filter("root < node")
    )
    roots = connected_components(edges).withColumnRenamed("node", "record_id")
    members = links.select("record_id").distinct().join(roots, "record_id", "left")
    members = materialize_as_table(
        members.withColumn("root", coalesce("root", "record_id"))
    )
    captures_by_root = members.join(
        _resolve_direct_links(links, assigned), "record_id"
    ).groupBy("root")
    return lookup_join(
        members, captures_by_root.agg(F.min("capture_id").alias("capture_id")), ["root"]
    ).drop("root")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each `record_id` to the response (`capture_id`) it links to, through any number of hops."""
    references = records.select(
        "record_id", explode("concurrent_to").alias("other")
    ).dropna()
    reverse_link = struct(
        col("other").alias("record_id"), col("record_id").alias("other")
    )
    links = references.select(inline(array(struct("record_id", "other"), reverse_link)))

    responses = (
        records.filter(col("record_type").isin(*RESPONSE_TYPES))
        .select("record_id")
        .distinct()
    )
    responses = responses.withColumn("capture_id", col("record_id"))
    one_hop = materialize_as_table(_resolve_direct_links(links, responses))
    indirect_links = _drop_assigned_links(links, "record_id", one_hop.union(responses))
    if indirect_links.isEmpty():
        return one_hop
    two_hop = materialize_as_table(_resolve_direct_links(indirect_links, one_hop))
    remaining_links = _drop_assigned_links(indirect_links, "record_id", two_hop)
    return (
        one_hop.union(two_hop)
        if remaining_links.isEmpty()
        else one_hop.union(two_hop).union(
            _resolve_transitive_links(remaining_links, two_hop)
        )
    )


def _assign_companions(records: DataFrame, companions_per_row: int) -> DataFrame:
    """Deduplicate request and metadata records, and give each a `content` hash, a `capture_id` and a `part`."""
    companions = records.filter(col("record_type").isin(*COMPANION_COLUMNS)).drop(
        "concurrent_to"
    )
    deduplicated = companions.withColumn("content", xxhash64(to_json("record")))
    deduplicated = deduplicated.dropDuplicates(["record_id", "content"])
    assigned = lookup_join(
        deduplicated,
        _resolve_capture_ids(records),
        ["record_id"],
        "left",
        key_source=companions,
    )
    assigned = materialize_as_table(assigned.select("capture_id", "content", "record"))

    counts = assigned.filter(isnotnull("capture_id")).groupBy("capture_id").count()
    oversized = counts.select(
        "capture_id", ceil(col("count") / companions_per_row).alias("parts")
    ).filter("parts > 1")
    with_part_counts = lookup_join(
        assigned, materialize_as_table(oversized), ["capture_id"], "left"
    )
    return with_part_counts.withColumn(
        "part", coalesce(pmod("content", "parts"), lit(0)).cast("int")
    )


def assemble_captures(
    records: DataFrame, *, companions_per_row: int = MAX_COMPANIONS_PER_ROW
) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, the arrays `requests` and `metadata`, and `part` 0.

    Each record is stored as a struct of all its columns; `record_id`, `record_type` and `concurrent_to` are required.
    `response` is a response, revisit or resource record, and `capture_id` is its ID. A request or metadata record
    linked to several responses is assigned to the nearest, with ties broken by minimum ID; beyond two hops only the ID
    is used. One linked to no response becomes its own capture with a null `response`. Other record types, such as
    `warcinfo`, are dropped.

    A faulty crawler can link a large share of all records to one response. To handle this skew, a capture with more
    than `companions_per_row` request and metadata records is split into additional rows of about that size, with
    `part` 1, 2 and so on and a null `response`. No record is lost, and no single task collects them all.

    A duplicated response produces two rows; requests and metadata are deduplicated. Null IDs never match. The records
    are materialized once, so drop unneeded columns first.
    """
    materialized = materialize_as_table(records.select(struct("*").alias("record")))
    records = materialized.select(
        "record.record_id", "record.record_type", "record.concurrent_to", "record"
    )
    record_type = col("record_type")

    def compare_content_hashes(left: Column, right: Column) -> Column:
        return (left["content"] > right["content"]).cast("int") - (
            left["content"] < right["content"]
        ).cast("int")

    def filter_by_type(type_name: str) -> Column:
        return F.filter(
            "found.record", lambda record: record["record_type"] == type_name
        )

    orphan_key = when(
        isnull("capture_id"), struct("record.record_id", "content")
    ).alias("stray")
    grouped_companions = materialize_as_table(
        _assign_companions(records, companions_per_row)
        .groupBy("capture_id", "part", orphan_key)
        .agg(
            array_sort(
                collect_list(struct("content", "record")), compare_content_hashes
            ).alias("found")
        )
        .select(
            "capture_id",
            "stray",
            *[
                filter_by_type(name).alias(column)
                for name, column in COMPANION_COLUMNS.items()
            ],
            "part",
        )
    )

    responses = records.filter(record_type.isin(*RESPONSE_TYPES)).selectExpr(
        "record_id AS capture_id", "record AS response"
    )
    is_primary_part = isnull("stray") & (col("part") == 0)
    captures = lookup_join(
        responses,
        grouped_companions.filter(is_primary_part).drop("stray", "part"),
        ["capture_id"],
        "left",
    )
    extra_rows = grouped_companions.filter(~is_primary_part).withColumn(
        "capture_id", coalesce("capture_id", "stray.record_id")
    )
    defaults = {
        column: coalesce(column, array()) for column in COMPANION_COLUMNS.values()
    } | {"part": lit(0)}
    return captures.withColumns(defaults).unionByName(
        extra_rows.drop("stray"), allowMissingColumns=True
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`, the capture holding a revisit's payload, as a struct (capture_id, parts, response, metadata).

    If the original has several `parts`, its `metadata` is too large for one row and is null here; read it from the
    rows with that `capture_id`. `original` is null for non-revisits and for revisits whose original is not in the
    input. The captures are materialized once.
    """
    captures = materialize_as_table(captures.drop("original"))
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    revisits = captures.filter(is_revisit).selectExpr(
        "response.refers_to AS capture_id", "struct(*) AS row"
    )
    referenced_ids = revisits.select("capture_id").distinct()
    referenced_captures = lookup_join(
        captures.filter(~is_revisit), referenced_ids, ["capture_id"], "left_semi"
    )
    num_parts = count_if(col("part") > 0) + 1
    first_part = any_value(when(col("part") == 0, struct("response", "metadata")), True)
    metadata = when(num_parts == 1, first_part["metadata"]).alias("metadata")
    original = struct(
        "capture_id",
        num_parts.alias("parts"),
        first_part["response"].alias("response"),
        metadata,
    )
    originals = referenced_captures.groupBy("capture_id").agg(
        original.alias("original")
    )
    resolved = lookup_join(revisits, originals, ["capture_id"], "left").select(
        "row.*", "original"
    )
    return resolved.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)
