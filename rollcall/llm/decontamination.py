"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Document and benchmark template windows are joined on their hashes. Matches with the same relative
offset form an alignment, which is accepted only if its slots are substituted consistently: values
repeated in the item must repeat in the document, and distinct names must stay distinct. The corpus
is scanned once, and only windows that pass a Bloom filter built from the benchmark are shuffled.

Windows that are mostly slots can also match unrelated lists and tables. They count only if their
alignment includes a window that is at least half literal words, or covers the whole item template.

Many items and documents may share boilerplate, such as the opening of a multiple-choice question.
Boilerplate too short to be a leak is matched only for document-item pairs that already have another
match. This gives the same result without generating every pair that shares the boilerplate.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rollcall.llm.frames import with_row_key, row_key, store, working_tables
from rollcall.llm.key_filter import KeyFilter
from rollcall.llm.templates import WINDOW_SCHEMA, iter_window_batches
from rollcall.llm.texts import prepare_documents, text_column, iter_text_slices
from rollcall.operators.skew import join_lookup

_LEAK_KEY = ["row_key", "doc_id", "item_id", "item_key"]
# Windows that occur more often than this in the benchmark may be boilerplate.
_MAX_RARE_FREQUENCY = 4


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark items to documents. All thresholds are inclusive.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        shortest_item: Minimum item length in tokens. Shorter items are ignored because they occur
            in any corpus by chance.
        min_tokens: Number of matched item tokens that is sufficient to report a leak.
        min_coverage: Fraction of matched item tokens that is sufficient to report a leak, even if
            ``min_tokens`` is not reached.
        min_consistency: Minimum fraction of an alignment's slots that must be consistent. Values
            below 1 tolerate two numbers in an item being equal by coincidence.
    """

    window: int = 8
    shortest_item: int = 6
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.85


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``coverage`` is the fraction of the item's tokens that matched, and ``start`` and ``end`` give
    the matched span as code point offsets in the document. A leak is ``reparameterised`` if
    template matches cover tokens that verbatim matches do not. Matching ignores case, whitespace
    and punctuation. Null and empty texts never match, and duplicate rows in either input count
    once.
    """
    with working_tables() as store_result:
        items = benchmark.select("item_id", text_column()).distinct()
        items = items.withColumn("item_key", F.xxhash64("text"))
        all_widths = range(min(config.shortest_item, config.window), config.window + 1)
        item_windows = store(
            _extract_windows(
                items, all_widths, lambda keys: np.arange(len(keys))
            ).where((F.col("width") == config.window) | F.col("whole_text"))
        )
        widths = item_windows.agg(F.collect_set("width")).first()[0]
        doc_windows = _extract_windows(
            prepare_documents(docs, row_key()), widths, KeyFilter(item_windows).passing
        )
        matches = _match_windows(
            doc_windows, item_windows, store(_find_common_windows(item_windows, config))
        )
        return store_result(
            _alignments_to_leaks(_find_alignments(matches, config), config)
        )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report each document's ``contaminated`` flag, leaked item count and highest-coverage leak.

    Ties are broken by the smallest ``item_id``. Leak details are null for clean documents.
    """
    detail_cols = ["item_id", "coverage", "reparameterised", "start", "end"]
    top_leaks = leaks.groupBy("row_key").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct((-F.col("coverage")).alias("rank"), *detail_cols)).alias("leak"),
    )
    return join_lookup(
        docs.select("doc_id", row_key()), top_leaks, ["row_key"], "left"
    ).select(
        "doc_id",
        F.col("leak").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        *(f"leak.{name}" for name in detail_cols),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove documents that contain a leak."""
    leak_keys = leaks.select("row_key").distinct()
    return join_lookup(with_row_key(docs), leak_keys, ["row_key"], "left_anti").select(
        "doc.*"
    )


def _extract_windows(
    df: DataFrame, widths: Sequence[int], key_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return one row per text window selected by ``key_filter``, keeping the non-text columns."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            for row_indices, windows in iter_window_batches(texts, widths, key_filter):
                passthrough = batch.drop_columns("text").take(row_indices)
                names = passthrough.column_names + windows.column_names
                yield pa.record_batch(passthrough.columns + windows.columns, names)

    schema = StructType([*df.drop("text").schema, *from_arrow_schema(WINDOW_SCHEMA)])
    return df.mapInArrow(extract_partition, schema)


def _find_common_windows(item_windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the ``item_key`` and ``key`` of boilerplate windows.

    Items whose common windows alone would meet the leak threshold are excluded.
    """
    common_keys = (
        item_windows.groupBy("key").count().where(F.col("count") > _MAX_RARE_FREQUENCY)
    )
    by_item = (
        join_lookup(item_windows, common_keys, ["key"], "left_semi")
        .select(F.struct("*").alias("item"))
        .groupBy("item.item_key", "item.n_tokens", "item.templated")
        .agg(
            F.when(_identifies_item(), _covered_tokens()).alias("tokens"),
            F.collect_set("item.key").alias("keys"),
        )
        .groupBy("item_key", "n_tokens")
        .agg(
            F.size(_collect_array_union(F.col("tokens"))).alias("found"),
            _collect_array_union(F.col("keys")).alias("keys"),
        )
    )
    return by_item.where(~_is_leak(config)).select(
        "item_key", F.explode("keys").alias("key")
    )


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Join ``doc`` and ``item`` windows on their key, skipping boilerplate-only pairs."""
    docs = doc_windows.select(
        "key", "row_key", "doc_id", F.struct(*WINDOW_SCHEMA.names).alias("doc")
    )
    items = item_windows.select(
        "key", "item_id", "item_key", F.struct("*").alias("item")
    )
    if boilerplate.isEmpty():
        return docs.join(items, "key")
    docs = store(docs)
    matches = store(
        docs.join(items.join(boilerplate, boilerplate.columns, "left_anti"), "key")
    )
    pairs = matches.select("row_key", "item_key").distinct()
    candidates = pairs.join(
        items.join(boilerplate, boilerplate.columns, "left_semi"), "item_key"
    )
    return matches.unionByName(docs.join(candidates, ["row_key", "key"]))


def _find_alignments(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the consistent alignments and the item ``tokens`` that each covers.

    An alignment has at most one match per item window, which bounds the size of the collected
    arrays. Each is evaluated both with and without windows that are mostly slots, so that
    coincidentally repeated numbers in a list cannot mask a match on the surrounding sentences.
    """

    def build_substitution(old: Column, index: Column) -> Column:
        slot = F.col("item.first_slot") + index
        new = F.col("doc.slots")[index]
        return F.struct(slot.alias("slot"), old.alias("old"), new.alias("new"))

    shift = (F.col("doc.position") - F.col("item.position")).alias("shift")
    variants = F.array_distinct(
        F.array(F.lit(False), F.col("item.templated") & _is_mostly_literal())
    )
    matches = matches.withColumn("wordy_only", F.explode(variants))
    alignments = matches.groupBy(*_LEAK_KEY, "item.templated", "wordy_only", shift).agg(
        _covered_tokens().alias("tokens"),
        _identifies_item().alias("identifying"),
        _collect_array_union(F.transform("item.slots", build_substitution)).alias(
            "fills"
        ),
        F.max("item.n_tokens").alias("n_tokens"),
        F.min("doc.start").alias("start"),
        F.max("doc.end").alias("end"),
    )
    changes = F.array_distinct(F.arrays_zip("fills.old", "fills.new"))
    name_changes = F.filter("changes", lambda change: change["old"].bitwiseAND(1) == 1)
    n_value_conflicts = F.size("changes") - _count_distinct(F.col("changes.old"))
    n_name_collisions = F.size(name_changes) - _count_distinct(name_changes["new"])
    n_consistent = F.size("fills") - n_value_conflicts - n_name_collisions
    return alignments.withColumn("changes", changes).where(
        F.col("identifying")
        & (n_consistent >= config.min_consistency * F.size("fills"))
    )


def _alignments_to_leaks(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    token_counts = alignments.groupBy(*_LEAK_KEY, "n_tokens").agg(
        F.size(_collect_array_union(F.col("tokens"))).alias("found"),
        F.size(
            _collect_array_union(F.when(~F.col("templated"), F.col("tokens")))
        ).alias("verbatim"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    n_matched = F.col("found")
    return token_counts.where(_is_leak(config)).select(
        "row_key",
        "doc_id",
        "item_id",
        (n_matched / F.col("n_tokens")).alias("coverage"),
        (n_matched > F.col("verbatim")).alias("reparameterised"),
        "start",
        "end",
    )


def _is_leak(config: MatchConfig) -> Column:
    """Check whether the matched token count (``found``) meets either leak threshold."""
    n_matched = F.col("found")
    return (n_matched >= config.min_tokens) | (
        n_matched / F.col("n_tokens") >= config.min_coverage
    )


def _is_mostly_literal() -> Column:
    """Check whether slots make up at most half of the ``item`` window."""
    return 2 * F.size("item.slots") <= F.col("item.width")


def _covered_tokens() -> Column:
    return _collect_array_union(F.sequence("item.first_token", "item.last_token"))


def _identifies_item() -> Column:
    """Check whether a group of ``item`` windows is specific enough to identify the item.

    The group must include a window that is at least half literal words, or cover the whole
    template and contain at least one literal word.
    """
    covers_template = F.size(_covered_tokens()) == F.max("item.n_tokens")
    has_literal = F.bool_or(F.size("item.slots") < F.col("item.width"))
    return F.bool_or(_is_mostly_literal()) | (covers_template & has_literal)


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _count_distinct(array: Column) -> Column:
    return F.size(F.array_distinct(array))
