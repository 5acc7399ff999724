"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, a prefix sum of expected copy counts, shifted by one random offset, assigns each
document an interval. The document is emitted once per integer in its interval, so its copy count is
the expected count rounded up or down. Documents are sorted by size, which keeps the word count
sampled from a source within one document's size of its target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import with_row_key, row_key, store, with_prefix_sum
from rollcall.operators.ranking import rank_by_range_partition, with_rank
from rollcall.operators.skew import join_lookup

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Copy counts use fixed-point arithmetic because integer sums do not depend on partitioning.
_FIXED_POINT_SCALE = 10**15
_INTEGER_DECIMAL_TYPE = "decimal(20,0)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix.

    The word budget, ``volume`` times the total word count, is allocated to sources by weight. Each
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is reallocated
    to the other sources by weight. ``weights`` is either a mapping from source to weight, where
    missing sources get 0, or a sequence assigned round-robin to the sources in code point order.
    Null is treated as a regular source and sorts last.

    A document's ``size`` is its word count, 0 for a null text, and a source without words gets no
    copies. Ties in size are broken by a hash, so the plan depends on ``seed`` but not on row order
    or partitioning. Duplicate rows are planned once per occurrence.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, volume, max_epochs) < 0:
        raise ValueError(
            "there must be weights, and none of the numbers may be negative"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    source = F.col("source").cast("string")
    doc_sizes = store(
        docs.select("doc_id", source, word_count.alias("size"), row_key("source"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _compute_source_targets(
        store(_with_source_weights(sources, weights)), volume, max_epochs
    )

    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_copies = (epochs * _FIXED_POINT_SCALE).cast(_INTEGER_DECIMAL_TYPE)
    sort_keys = [F.desc("size"), F.xxhash64("row_key", F.lit(seed)), "row_key"]
    doc_targets = join_lookup(doc_sizes, targets, ["source"])
    prefix_sums = with_prefix_sum(
        doc_targets, ["source"], sort_keys, expected_copies, "before"
    )
    start = F.col("before") + F.pmod(
        F.xxhash64("source", F.lit(seed)), F.lit(_FIXED_POINT_SCALE)
    )
    copies = _integer_divide(
        start + expected_copies, F.lit(_FIXED_POINT_SCALE)
    ) - _integer_divide(start, F.lit(_FIXED_POINT_SCALE))
    return prefix_sums.select(*doc_targets.columns, copies.alias("copies"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to its copy count from :func:`plan_mix`.

    Rows with the same id, text and source are indistinguishable, so their copies are split evenly.
    """
    totals = plan.groupBy("row_key").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    sampled_keys = store(totals.filter("copies > 0"))
    keyed_docs = with_row_key(docs, "source")
    doc_copies = keyed_docs.join(sampled_keys.filter("rows = 1"), "row_key").select(
        "doc", "copies"
    )
    if not (duplicate_keys := sampled_keys.filter("rows > 1")).isEmpty():
        doc_copies = doc_copies.union(
            _distribute_copies(keyed_docs.join(duplicate_keys, "row_key"))
        )
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return doc_copies.select("doc", explode_copies).select("doc.*")


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Split each key's ``copies`` evenly among its ``rows``, even if they span many partitions."""
    with_ids = store(duplicates.withColumn("serial", F.monotonically_increasing_id()))
    ranked = rank_by_range_partition(with_ids, ["row_key"], ["serial"], "repeat")
    cumulative = F.col("repeat").cast(_INTEGER_DECIMAL_TYPE) * F.col("copies")
    row_count = F.col("rows")
    row_copies = _integer_divide(cumulative, row_count) - _integer_divide(
        cumulative - F.col("copies"), row_count
    )
    return ranked.select("doc", row_copies.alias("copies"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        lookup = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return join_lookup(sources, lookup, ["source"], "left").fillna({"weight": 0.0})
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    ranked = with_rank(sources, [], [F.asc_nulls_last("source")])
    return ranked.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
    )


def _compute_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by weighted max-min fair allocation.

    Increases the words per unit of weight until no further source reaches its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_words = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(cap, words_per_weight * weight).alias("target")
            return sources.select("source", "source_size", target)
        words_per_weight = next_words_per_weight
