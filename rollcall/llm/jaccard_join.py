"""Join documents whose word shingles have a high Jaccard similarity, with Bayesian pruning.

1. Identical texts are deduplicated into one node, so exact duplicates are never compared.
2. Nodes that match on a MinHash band share a bucket. A large bucket is split into slices, and each
   pair of slices forms a tile that can be processed independently.
3. Each tile compares its signatures incrementally and prunes a pair once it is very unlikely to
   reach the threshold (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).
4. The texts of the remaining candidates are joined to their tile, once each, and compared exactly.
5. Each tile emits one row per linked node, and these are merged into classes (connected components)
   across the cluster.

Nothing is capped. :func:`jaccard_join` verifies every link, so its cost for a group of
near-duplicates grows with the number of links. :func:`similarity_classes` and
:func:`drop_near_duplicates` produce the same classes, but first compare such a group with a hub and
skip the pairs for which that comparison is sufficient.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import (
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    string_bytes,
    segment_sums,
)
from rollcall.llm.components import find_local_components, find_connected_components
from rollcall.llm.frames import (
    with_row_key,
    deduplicate_by_row_key,
    row_key,
    store,
    working_tables,
)
from rollcall.llm.hubs import find_hub_members, summarize_hub_links
from rollcall.llm.minhash import SimilarityConfig
from rollcall.llm.texts import (
    Columns,
    TextBatch,
    prepare_documents,
    make_text_udf,
    to_record_batch,
)
from rollcall.llm.tiles import (
    build_bucket_tiles,
    split_batches_by_text_size,
    find_shared_buckets,
    text_weight,
    attach_member_texts,
)
from rollcall.operators.skew import join_lookup

SLICE_WORDS = 2**18

_PAIR_BATCH_SIZE = 2**14
_ROUNDING_MARGIN = 1e-9

_SKETCH_SCHEMA = pa.schema({"words": pa.int64(), "signature": pa.binary()})
_CANDIDATE_SCHEMA = pa.schema(
    {
        "nodes": pa.list_(pa.int64()),
        "left": pa.list_(pa.int32()),
        "right": pa.list_(pa.int32()),
    }
)
_LINK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["node", "root", "doc_id", "n_texts", "n_docs"], pa.int64()),
        "other_doc_id": pa.list_(pa.int64()),
        "jaccard": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """The materialized result of :func:`jaccard_join`.

    Attributes:
        members: The ``doc_id`` and text ``digest`` of every row.
        texts: A ``node`` for each distinct text, with its first row and the ``root`` of its class.
        links: The links found for each tile and node, and for each hub member, the number of other
            members of the same hub.
    """

    members: DataFrame
    texts: DataFrame
    links: DataFrame

    def pairs(self) -> DataFrame:
        """Return each linked pair of distinct texts once, identified by their minimum ids."""
        return self.links.select(
            "doc_id", F.inline(F.arrays_zip("other_doc_id", "jaccard"))
        )

    def classes(self) -> DataFrame:
        """Return each document's ``class_id``, the minimum id in its connected component.

        ``n_links`` counts the other documents similar to it, including exact duplicates, and
        ``n_similar_texts`` counts the other distinct texts among them. ``text_id`` is the minimum
        id with identical text.
        """
        degrees = self.links.groupBy("node").agg(
            F.sum("n_texts").alias("n_texts"), F.sum("n_docs").alias("n_docs")
        )
        classes = self.texts.groupBy("root").agg(
            F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
        )
        text_classes = join_lookup(
            self.texts.join(degrees, "node", "left"), classes, ["root"]
        ).select(
            "digest",
            "class_id",
            (F.zeroifnull("n_docs") + F.col("copies") - 1).alias("n_links"),
            F.zeroifnull("n_texts").alias("n_similar_texts"),
            "class_size",
            F.col("doc_id").alias("text_id"),
        )
        return join_lookup(self.members, text_classes, ["digest"]).drop("digest")

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the join's input rows, keeping the one with the minimum id in each class."""
        representatives = self.texts.where(F.col("node") == F.col("root"))
        return deduplicate_by_row_key(with_row_key(docs), representatives).select(
            "doc.*"
        )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_words: int = SLICE_WORDS,
) -> JaccardJoin:
    """Find the similarity links between all documents, and their connected components.

    Words are compared exactly, and the threshold is inclusive. A text with too few words for a
    shingle is similar only to texts with the same words, so null, empty and blank texts form one
    class. Repeated rows count as exact duplicates. Ids are ordered with nulls last, and ties are
    broken by a hash of the text. ``slice_words`` bounds per-task memory and does not affect the
    result.
    """
    return _run_similarity_join(docs, similarity, slice_words, closeness=inf)


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_words: int = SLICE_WORDS,
) -> DataFrame:
    """Compute the same :meth:`JaccardJoin.classes` as :func:`jaccard_join` with fewer comparisons.

    Jaccard distance obeys the triangle inequality, so texts within half the maximum distance of a
    hub are all linked to each other. Those links are counted exactly without pairwise comparison.
    """
    hub_threshold = (1 + similarity.threshold) / 2 + _ROUNDING_MARGIN
    return _run_similarity_join(docs, similarity, slice_words, hub_threshold).classes()


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_words: int = SLICE_WORDS,
) -> DataFrame:
    """Keep the row with the minimum id in each class that :func:`jaccard_join` would produce.

    Texts linked to the same hub share a class whether or not they are linked to each other, so the
    cost for the near-duplicates of one text is linear in their number rather than quadratic.
    """
    return _run_similarity_join(
        docs, similarity, slice_words, similarity.threshold
    ).keep_one_per_class(docs)


def _run_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, slice_words: int, closeness: float
) -> JaccardJoin:
    """Run the join, treating texts at least ``closeness`` similar to the same hub as linked."""

    def compute_sketches(text_batch: TextBatch) -> Columns:
        signatures = [row.tobytes() for row in similarity.signatures(text_batch)]
        return {"words": np.diff(text_batch.word_offsets), "signature": signatures}

    with working_tables() as persist:
        sketches = persist(
            prepare_documents(docs, row_key())
            .withColumn(
                "sketch", make_text_udf(compute_sketches, _SKETCH_SCHEMA)("text")
            )
            .select(
                "doc_id", "row_key", F.unhex(F.md5("text")).alias("digest"), "sketch.*"
            )
        )
        nodes = _build_nodes(sketches).withColumn("weight", text_weight(slice_words))
        buckets = store(find_shared_buckets(nodes, similarity))
        hub_members = find_hub_members(
            docs, nodes, buckets, similarity, slice_words, closeness
        )
        tiles = build_bucket_tiles(nodes, buckets, hub_members, similarity, slice_words)
        pruned = tiles.mapInArrow(
            partial(_prune_candidates, similarity), from_arrow_schema(_CANDIDATE_SCHEMA)
        )
        candidates = store(pruned.withColumn("tile", F.monotonically_increasing_id()))
        pairs = candidates.drop("nodes").hint("merge")
        with_texts = attach_member_texts(candidates, nodes, docs).join(pairs, "tile")
        verified_links = with_texts.mapInArrow(
            partial(_verify_candidates, similarity), from_arrow_schema(_LINK_SCHEMA)
        )
        implied_links = summarize_hub_links(hub_members)
        links = persist(
            verified_links.unionByName(implied_links, allowMissingColumns=True)
        )
        with_roots = nodes.join(
            find_connected_components(links.select("node", "root")), "node", "left"
        )
        root = F.coalesce("root", "node").alias("root")
        texts = persist(
            with_roots.select("node", root, "digest", "doc_id", "row_key", "copies")
        )
    return JaccardJoin(sketches.select("doc_id", "digest"), texts, links)


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate sketches by text and assign node ids in the order of each text's first row."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    distinct_texts = sketches.groupBy("digest").agg(
        F.min(sort_key).alias("first"),
        F.count("*").alias("copies"),
        F.first("words").alias("words"),
        F.first("signature").alias("signature"),
    )
    sorted_texts = distinct_texts.repartitionByRange("first").sortWithinPartitions(
        "first"
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return store(
        sorted_texts.select(
            node_id,
            "digest",
            "first.doc_id",
            "first.row_key",
            "copies",
            "words",
            "signature",
        )
    )


def _prune_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune each tile's pairs by signature, dropping tiles with no candidates left.

    Each output row holds a tile's remaining ``nodes``, and its pairs as indices into that list.
    """
    for batch in batches:
        tile_sizes = np.diff(list_offsets(batch["members"]))
        for tiles in (
            batch[row_slice]
            for row_slice in slice_by_weight(tile_sizes**2, _PAIR_BATCH_SIZE)
        ):
            members = tiles["members"].flatten()
            offsets = list_offsets(tiles["members"])
            tile_ids = segment_ids(offsets)
            signatures = string_bytes(members.field("signature"))[0].reshape(
                len(members), -1
            )
            bands = tiles["bucket"].to_numpy().astype(np.uint8)[tile_ids]
            groups = members.field("group").to_numpy()
            cross_group_pairs = (
                p.compress(groups[p[0]] != groups[p[1]], axis=1)
                for p in _iter_pair_batches(tiles)
            )
            candidates = [
                similarity.prune(signatures, p, bands[p[0]]) for p in cross_group_pairs
            ]
            pairs = np.concatenate(candidates, axis=1)
            is_paired = np.bincount(pairs.ravel(), minlength=len(members)) > 0
            compact_indices = lengths_to_offsets(is_paired)
            left, right = (
                compact_indices[pairs] - compact_indices[offsets[tile_ids[pairs[0]]]]
            )
            pair_offsets = np.searchsorted(pairs[0], offsets)
            columns = {
                "nodes": to_list_array(
                    members.field("node").filter(is_paired), compact_indices[offsets]
                ),
                "left": to_list_array(left, pair_offsets),
                "right": to_list_array(right, pair_offsets),
            }
            yield to_record_batch(columns, _CANDIDATE_SCHEMA).filter(
                np.diff(pair_offsets) > 0
            )


def _iter_pair_batches(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield batches of member index pairs, within a tile's single slice or across its two."""
    offsets = list_offsets(tiles["members"])
    tile_ids = segment_ids(offsets)
    member_indices = np.arange(offsets[-1])
    in_second_slice = (
        tiles["members"].flatten().field("far").to_numpy(zero_copy_only=False)
    )
    is_single_slice = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    right_starts = np.where(
        is_single_slice[tile_ids],
        member_indices + 1,
        (offsets[1:] - segment_sums(in_second_slice, offsets))[tile_ids],
    )
    pair_counts = np.where(in_second_slice, 0, offsets[1:][tile_ids] - right_starts)
    for chunk in slice_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        counts = pair_counts[chunk]
        yield np.stack(
            [
                np.repeat(member_indices[chunk], counts),
                concat_ranges(right_starts[chunk], counts),
            ]
        )


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in split_batches_by_text_size(batches):
        members = tiles["members"].flatten()
        offsets = list_offsets(tiles["members"])
        pairs = np.stack(
            [tiles[side].flatten().to_numpy() for side in ("left", "right")]
        )
        pairs = pairs + offsets[segment_ids(list_offsets(tiles["left"]))]
        jaccard = similarity.jaccard(TextBatch(members.field("text")), pairs)
        is_linked = jaccard >= similarity.threshold
        yield _build_link_batch(members, pairs[:, is_linked], jaccard[is_linked])


def _build_link_batch(
    members: pa.StructArray, links: np.ndarray, jaccard: np.ndarray
) -> pa.RecordBatch:
    """Build a row per linked member with its degree, outgoing links and minimum connected node."""
    node_ids = members.field("node").to_numpy()
    doc_counts = members.field("copies").to_numpy()
    components = find_local_components(len(node_ids), links)
    min_node_ids = node_ids.copy()
    np.minimum.at(min_node_ids, components, node_ids)
    n_docs = np.zeros(len(node_ids), np.int64)
    np.add.at(n_docs, links.ravel(), doc_counts[links[::-1].ravel()])
    offsets = np.searchsorted(links[0], np.arange(len(node_ids) + 1))
    columns = {
        "node": node_ids,
        "root": min_node_ids[components],
        "doc_id": members.field("doc_id"),
        "n_texts": np.bincount(links.ravel(), minlength=len(node_ids)),
        "n_docs": n_docs,
        "other_doc_id": to_list_array(members.field("doc_id").take(links[1]), offsets),
        "jaccard": to_list_array(jaccard, offsets),
    }
    return to_record_batch(columns, _LINK_SCHEMA).filter(n_docs > 0)
