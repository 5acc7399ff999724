"""Cluster large groups of near-duplicates with one comparison per text instead of one per pair.

Each text in an oversized LSH bucket is compared by exact Jaccard similarity with one hub, a central
text in its group. Texts that meet the threshold become members of that hub and do not need to be
compared with each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import list_offsets, segment_ids
from rollcall.llm.frames import store, working_tables
from rollcall.llm.minhash import SimilarityConfig
from rollcall.llm.texts import TextBatch, to_record_batch
from rollcall.llm.tiles import (
    split_batches_by_text_size,
    explode_lsh_buckets,
    attach_member_texts,
)
from rollcall.operators.skew import join_lookup

_HUB_MEMBER_SCHEMA = pa.schema(dict.fromkeys(["node", "hub", "copies"], pa.int64()))


def find_hub_members(
    docs: DataFrame,
    nodes: DataFrame,
    buckets: DataFrame,
    similarity: SimilarityConfig,
    words_per_slice: int,
    closeness: float,
) -> DataFrame:
    """Return ``node``, ``hub`` and ``copies`` for texts with hub similarity >= ``closeness``."""
    oversized = buckets.where(F.col("load") > words_per_slice)
    if closeness > 1 or oversized.isEmpty():
        return nodes.select("node", F.col("node").alias("hub"), "copies").limit(0)
    with working_tables() as store_result:
        bucket_entries = explode_lsh_buckets(
            nodes.select("node", "weight", "signature"), similarity
        )
        assignments = store(
            _choose_hubs(store(join_lookup(bucket_entries, oversized, ["bucket"])))
        )
        hub_loads = assignments.groupBy("hub").agg(F.sum("weight").alias("load"))
        salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("load") / words_per_slice))
        tiles = store(
            join_lookup(assignments, hub_loads, ["hub"])
            .groupBy("hub", salt)
            .agg(F.array_prepend(F.collect_list("node"), F.col("hub")).alias("nodes"))
            .select(F.monotonically_increasing_id().alias("tile"), "nodes")
        )
        filter_fn = partial(_filter_by_hub_similarity, similarity, closeness)
        tile_texts = attach_member_texts(tiles, nodes, docs)
        return store_result(
            tile_texts.mapInArrow(filter_fn, from_arrow_schema(_HUB_MEMBER_SCHEMA))
        )


def summarize_hub_links(hub_members: DataFrame) -> DataFrame:
    """Return each node's ``root`` and the number of other texts and documents in its hub.

    The root is the minimum node ID among the hub's members.
    """
    hub_totals = hub_members.groupBy("hub").agg(
        F.min("node").alias("root"),
        F.count("*").alias("texts"),
        F.sum("copies").alias("docs"),
    )
    return join_lookup(hub_members, hub_totals, ["hub"]).select(
        "node",
        "root",
        (F.col("texts") - 1).alias("n_texts"),
        (F.col("docs") - F.col("copies")).alias("n_docs"),
    )


def _choose_hubs(bucket_entries: DataFrame) -> DataFrame:
    """Assign each node to the most central ``hub`` that shares an oversized bucket with it.

    Centrality is the total load of a node's buckets, which is higher for texts that are more
    representative of their group.
    """
    centrality = bucket_entries.groupBy("node").agg(F.sum("load").alias("centrality"))
    hubs = (
        bucket_entries.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", "node")).alias("best"))
    )
    return (
        join_lookup(bucket_entries, hubs, ["bucket"])
        .groupBy("node", "weight")
        .agg(F.max("best")["node"].alias("hub"))
    )


def _filter_by_hub_similarity(
    similarity: SimilarityConfig, closeness: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in split_batches_by_text_size(batches):
        members = tiles["members"].flatten()
        offsets = list_offsets(tiles["members"])
        pairs = np.stack([offsets[segment_ids(offsets)], np.arange(len(members))])
        pairs = pairs[:, pairs[0] != pairs[1]]
        hub_idx, match_idx = pairs[
            :, similarity.jaccard(TextBatch(members.field("text")), pairs) >= closeness
        ]
        node = members.field("node")
        copies = members.field("copies")
        columns = {
            "node": node.take(match_idx),
            "hub": node.take(hub_idx),
            "copies": copies.take(match_idx),
        }
        yield to_record_batch(columns, _HUB_MEMBER_SCHEMA)
