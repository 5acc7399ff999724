"""Partition the comparisons of a similarity join into tiles that each fit in one task.

A ``node`` is a distinct text, and its ``weight`` is its processing cost. ``slice_words`` is the
weight budget for one slice of a bucket. A tile is a single slice or a pair of slices.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import list_offsets, slice_by_weight, segment_sums
from rollcall.llm.frames import deduplicate_by_row_key, row_key, store
from rollcall.llm.key_filter import KeyFilter
from rollcall.llm.minhash import SimilarityConfig
from rollcall.llm.texts import SLICE_BYTES, text_column
from rollcall.operators.skew import join_lookup

# Approximate cap on the number of texts per slice, however short they are.
_MAX_TEXTS_PER_SLICE = 512


def text_weight(slice_words: int) -> Column:
    """Return a text's weight: ``words`` clamped between a per-text minimum and ``slice_words``."""
    return F.least(
        F.greatest("words", F.lit(slice_words // _MAX_TEXTS_PER_SLICE + 1)),
        F.lit(slice_words),
    )


def explode_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Explode each node into one row per ``signature`` band, with that band's LSH ``bucket``."""
    band, band_size = F.col("band"), config.band_size
    # The lowest byte of a bucket id holds the band index.
    bucket = (
        F.shiftleft(
            F.xxhash64(F.substring("signature", band * band_size + 1, band_size)), 8
        )
        + band
    )
    bands = F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    return (
        nodes.withColumn("band", bands)
        .withColumn("bucket", bucket)
        .drop("band", "signature")
    )


def find_shared_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``bucket`` containing multiple nodes, with their total weight as ``load``."""
    return (
        explode_lsh_buckets(nodes, config)
        .groupBy("bucket")
        .agg(F.count("*").alias("texts"), F.sum("weight").alias("load"))
        .filter("texts > 1")
        .drop("texts")
    )


def build_bucket_tiles(
    nodes: DataFrame,
    buckets: DataFrame,
    hub_assignments: DataFrame,
    config: SimilarityConfig,
    slice_words: int,
) -> DataFrame:
    """Return the ``members`` of each slice pair (``low``, ``high``) that must be compared.

    Nodes assigned to the same ``hub`` are already known to be in one cluster and share a ``group``.
    In an oversized bucket, the group with the largest total weight is the core. Core slices are
    paired only with non-core slices.
    """
    oversized_buckets = buckets.filter(F.col("load") > slice_words).select("bucket")
    node_hubs = hub_assignments.select("node", "hub")
    core_groups = (
        join_lookup(
            explode_lsh_buckets(nodes.join(node_hubs, "node"), config),
            oversized_buckets,
            ["bucket"],
        )
        .groupBy("bucket", "hub")
        .agg(F.sum("weight").alias("load"))
        .groupBy("bucket")
        .agg(F.max(F.struct("load", "hub")).alias("core"))
    )
    core_load = F.zeroifnull(F.col("core.load"))
    layout = buckets.join(core_groups, "bucket", "left").select(
        "bucket",
        F.col("core.hub").alias("core_hub"),
        F.ceil((F.col("load") - core_load) / slice_words).alias("open_slices"),
        F.ceil(core_load / slice_words).alias("core_slices"),
    )
    node_hash = F.xxhash64("node")
    in_core = F.col("hub") == F.col("core_hub")
    n_noncore_slices = F.col("open_slices")
    n_core_slices = F.col("core_slices")
    other_slice = F.col("other")
    node_slice = F.when(
        in_core, n_noncore_slices + F.pmod(node_hash, n_core_slices)
    ).otherwise(F.pmod(node_hash, n_noncore_slices))
    n_paired_slices = F.when(in_core, n_noncore_slices).otherwise(
        n_noncore_slices + n_core_slices
    )
    signatures = nodes.select("node", "signature")
    tile_assignments = (
        join_lookup(
            explode_lsh_buckets(signatures, config),
            store(layout.filter(n_noncore_slices > 0)),
            ["bucket"],
        )
        .join(signatures.join(node_hubs, "node", "left"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_slices - 1)))
        .withColumns(
            {
                "low": F.least(node_slice, other_slice),
                "high": F.greatest(node_slice, other_slice),
                "far": node_slice > other_slice,
            }
        )
    )
    group = F.coalesce("hub", F.bitwise_not("node")).alias("group")
    return _collect_tile_members(
        tile_assignments,
        ["bucket", "low", "high"],
        F.struct("far", "node", group, "signature"),
    )


def attach_member_texts(
    tiles: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Convert each tile's ``nodes`` to ``members`` structs that include the text, keeping order."""
    tile_nodes = tiles.select("tile", F.posexplode("nodes").alias("place", "node"))
    required_nodes = store(
        nodes.select("node", "row_key", "doc_id", "copies").join(
            tile_nodes.select("node").distinct(), "node", "left_semi"
        )
    )
    # Most texts are not in any tile, so filter them out before the shuffle.
    key = F.xxhash64("row_key").alias("key")
    filtered_docs = KeyFilter(required_nodes.select(key))(
        docs.select(row_key(), text_column()).select("*", key)
    )
    texts = deduplicate_by_row_key(filtered_docs, required_nodes).join(
        required_nodes, "row_key"
    )
    member = F.struct("place", "node", "doc_id", "copies", "text")
    return _collect_tile_members(tile_nodes.join(texts, "node"), ["tile"], member)


def split_batches_by_text_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split :func:`attach_member_texts` batches by text size. Oversized tiles are yielded alone."""
    for batch in batches:
        text_bytes = pc.binary_length(
            batch["members"].flatten().field("text")
        ).to_numpy()
        for row_slice in slice_by_weight(
            segment_sums(text_bytes, list_offsets(batch["members"])), SLICE_BYTES
        ):
            yield batch[row_slice]


def _collect_tile_members(
    df: DataFrame, tile_keys: list[str], member: Column
) -> DataFrame:
    # Tiles cost far more to process than their size suggests, so AQE must not coalesce partitions.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = F.sort_array(F.collect_list(member)).alias("members")
    return df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys).agg(members)
