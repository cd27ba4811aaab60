"""Partition the candidate comparisons of the Jaccard join across tasks.

Texts whose signatures match in an LSH band share a *bucket*. Large buckets are split into *blocks*, and each pair of
blocks forms a *tile* processed by one task. This avoids skew without capping bucket sizes.

A large *family* of similar texts would share buckets in every band. To avoid repeating those comparisons, its members
are tiled against each other once, and within their LSH buckets are compared only with texts outside the family.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quartercast.llm import minhash
from quartercast.llm.columns import indices
from quartercast.operators.skew import lookup_join
from quartercast.scratch import materialize_as_table
from quartercast.session import get_shuffle_partitions

MAX_TEXTS_PER_BLOCK = 768
MAX_SHINGLES_PER_BLOCK = 500_000
SHINGLES_PER_CALL = (
    150_000  # target size when batching small tiles into one kernel call
)
TEXT_COLUMNS = ("node", "row_key", "copies", "shingles", "signature")

Placement = Callable[
    [DataFrame], DataFrame
]  # emits one row per text for each `band` and `bucket` it belongs to


def _bucket_size_aggs() -> list[Column]:
    return [count("*").alias("size"), F.sum("shingles").alias("weight")]


def _hash_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks).cast("int")


class LshBuckets:
    """LSH buckets shared by two or more texts. `texts` must have `TEXT_COLUMNS` and one row per `node`."""

    def __init__(
        self,
        texts: DataFrame,
        plan: minhash.ComparisonPlan,
        block_texts: int = MAX_TEXTS_PER_BLOCK,
    ) -> None:
        self.texts = texts
        self.plan = plan
        self.block_texts = block_texts
        self.shared = materialize_as_table(
            self._members(texts)
            .groupBy("bucket")
            .agg(*_bucket_size_aggs())
            .filter("size > 1")
        )
        self.crowded = self.shared.filter(col("size") > block_texts)

    def _members(self, texts: DataFrame) -> DataFrame:
        """Explode each text into one row per `band`, with its `bucket` in that band."""
        band = col("band")
        band_bytes = self.plan.band_values * minhash.VALUE_BYTES
        bucket = xxhash64(
            band, substring("signature", band * band_bytes + 1, band_bytes)
        )
        return texts.withColumn(
            "band", explode(indices(lit(self.plan.bands)))
        ).withColumn("bucket", bucket)

    def _blocks(self, size: Column, weight: Column) -> Column:
        return least(
            size,
            ceil(greatest(size / self.block_texts, weight / MAX_SHINGLES_PER_BLOCK)),
        ).cast("int")

    def _anchors(self) -> DataFrame:
        """Pick an `anchor` for each `node` in an oversized bucket: the text in those buckets with the most collisions.

        Among edited versions of one text, this is the original or a version close to it.
        """
        assignments = self._members(self.texts).select("node", "bucket")
        members = materialize_as_table(
            lookup_join(assignments, self.crowded.drop("weight"), ["bucket"])
        )
        scored = members.join(
            members.groupBy("node").agg(F.sum("size").alias("meetings")), "node"
        )
        best_per_bucket = scored.groupBy("bucket").agg(
            F.max(struct("meetings", "node")).alias("best")
        )
        candidates = lookup_join(
            members, materialize_as_table(best_per_bucket), ["bucket"]
        )
        return candidates.groupBy("node").agg(F.max("best")["node"].alias("anchor"))

    def anchor_tiles(self) -> DataFrame:
        """Build tiles that compare each text in an oversized bucket only with its anchor, which is on the left side."""
        members = materialize_as_table(
            self._anchors().join(self.texts.select(*TEXT_COLUMNS), "node")
        )
        block_counts = members.groupBy("anchor").agg(
            self._blocks(count("*"), F.sum("shingles")).alias("blocks")
        )
        anchors = block_counts.withColumn("node", col("anchor")).join(
            self.texts, "node"
        )

        def assign_tiles(df: DataFrame, block: Column, role: int) -> DataFrame:
            tile = xxhash64("anchor", "block").alias("tile")
            return df.withColumn("block", block).select(
                tile, lit(role).alias("role"), "anchor", *TEXT_COLUMNS
            )

        num_blocks = col("blocks")
        right = assign_tiles(
            lookup_join(members, block_counts, ["anchor"]),
            _hash_block_id(num_blocks),
            minhash.RIGHT,
        )
        return assign_tiles(anchors, explode(indices(num_blocks)), minhash.LEFT).union(
            right
        )

    def tiles(self, families: DataFrame, cores: DataFrame) -> DataFrame:
        """Return one row per text for each tile it belongs to.

        `families` (node, family) have negative ids. `cores` (node, core) are subsets of families whose members do not
        need to be compared with each other. Each core is identified by one of its nodes.
        """

        def bucket_by_family(texts: DataFrame) -> DataFrame:
            bucket_columns = {"band": lit(minhash.ANY_BAND), "bucket": col("family")}
            return texts.join(families, "node").withColumns(bucket_columns)

        cross_family_tiles = self._tiles(
            self._members, self.shared, families.withColumnRenamed("family", "core")
        )
        if families.isEmpty():
            return cross_family_tiles
        family_sizes = (
            bucket_by_family(self.texts).groupBy("bucket").agg(*_bucket_size_aggs())
        )
        return cross_family_tiles.union(
            self._tiles(bucket_by_family, family_sizes, cores)
        )

    def _layout(
        self, assign_buckets: Placement, bucket_sizes: DataFrame, cores: DataFrame
    ) -> DataFrame:
        """Return the largest core (`main`), `core_blocks` and `other_blocks` for each bucket that needs comparisons."""
        core_sizes = (
            assign_buckets(self.texts.join(cores, "node"))
            .groupBy("bucket", "core")
            .agg(*_bucket_size_aggs())
        )
        main_cores = (
            core_sizes.filter("size > 1")
            .groupBy("bucket")
            .agg(F.max(struct("size", "weight", "core")).alias("main"))
        )
        main_size, main_weight = (
            coalesce(f"main.{name}", lit(0)) for name in ("size", "weight")
        )
        layout = bucket_sizes.join(main_cores, "bucket", "left").select(
            "bucket",
            col("main.core").alias("main"),
            self._blocks(main_size, main_weight).alias("core_blocks"),
            self._blocks(col("size") - main_size, col("weight") - main_weight).alias(
                "other_blocks"
            ),
        )
        return materialize_as_table(layout.filter("other_blocks > 0"))

    def _tiles(
        self, assign_buckets: Placement, bucket_sizes: DataFrame, cores: DataFrame
    ) -> DataFrame:
        """Tile the given buckets. Each bucket's largest core gets separate blocks, which are not paired with each other."""
        assignments = assign_buckets(self.texts).select("node", "band", "bucket")
        texts = self.texts.join(cores, "node", "left").withColumn(
            "core", coalesce("core", "node")
        )
        members = lookup_join(
            assignments, self._layout(assign_buckets, bucket_sizes, cores), ["bucket"]
        ).join(texts, "node")

        in_main_core = col("core").eqNullSafe(col("main"))
        core_blocks = col("core_blocks")
        other_blocks = col("other_blocks")
        block = when(
            in_main_core, other_blocks + _hash_block_id(core_blocks)
        ).otherwise(_hash_block_id(other_blocks))
        num_pairs = when(in_main_core, other_blocks).otherwise(
            other_blocks + core_blocks
        )
        paired_block = col("met")
        return members.withColumn("met", explode(indices(num_pairs))).select(
            xxhash64(
                "bucket", least(block, paired_block), greatest(block, paired_block)
            ).alias("tile"),
            when(block == paired_block, minhash.BOTH)
            .when(block < paired_block, minhash.LEFT)
            .otherwise(minhash.RIGHT)
            .alias("role"),
            *["band", "core", *TEXT_COLUMNS],
        )


def map_tiles(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply a kernel to batches of complete tiles. Most tiles have only two rows, so batching amortizes call overhead."""

    def apply_kernel(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(kernel, minhash.rebatch_by_tile(arrow_batches, SHINGLES_PER_CALL))

    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "role").mapInArrow(
        apply_kernel, schema
    )
