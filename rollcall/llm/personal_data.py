"""Detect personal data (PII) by bootstrapping from identifiers that can be validated.

Well-formed emails, IP addresses, card numbers and phone numbers are the seeds. The one or two words
before or after an identifier form a context pattern, such as ``call me _``. Spark scores the
bipartite graph of patterns and identifiers iteratively: a pattern is trusted if it mostly occurs
next to known identifiers, and any other candidate next to it becomes known, which may cause more
patterns to be trusted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import value_counts, window_hashes, window_starts
from rollcall.llm.frames import store, working_tables
from rollcall.llm.identifiers import (
    KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_validated_spans,
)
from rollcall.llm.key_filter import KeyFilter
from rollcall.llm.lexing import tokenize
from rollcall.llm.texts import (
    Columns,
    TextBatch,
    prepare_documents,
    make_text_udf,
    iter_text_slices,
)
from rollcall.operators.skew import join_lookup

_PATTERN_WIDTHS = (1, 2)

_PATTERN_TYPE = pa.struct({"pattern": pa.string(), "key": pa.int64()})
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "patterns": pa.list_(_PATTERN_TYPE),
    }
)
_MENTIONS_SCHEMA = pa.schema({"mentions": pa.list_(_MENTION_TYPE)})


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds that a pattern must meet to be trusted. All thresholds are inclusive.

    Attributes:
        min_support: Minimum number of distinct known identifiers adjacent to the pattern. Duplicate
            documents add no support.
        min_specificity: Minimum fraction of the pattern's occurrences in the whole corpus that are
            adjacent to a candidate. This filters out common words.
        min_confidence: Minimum pattern confidence, defined as the summed confidence of its known
            identifiers of one kind, divided by one plus its total identifier count.
        unknown_weight: Weight of each unknown identifier in that total count.
    """

    min_support: int = 3
    min_specificity: float = 0.1
    min_confidence: float = 0.7
    unknown_weight: float = 0.25


@dataclass(frozen=True)
class PersonalData:
    """The materialized result of :func:`find_personal_data`.

    Attributes:
        spans: Each document's ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points,
            ``confidence``, and a ``validated`` flag. Spans are sorted by kind, with the four
            built-in kinds first, and then by start.
        patterns: Each trusted ``pattern`` with its ``kind``, ``confidence`` and ``support``.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> PersonalData:
    """Find validated identifiers, then discover more until an iteration adds none.

    ``seeds`` may supply the ``value`` and ``kind`` of extra identifiers, such as customer numbers.
    Validated spans are always reported, and discovered spans never overlap them. A discovered value
    is reported wherever it is a candidate. Ties between kinds go to the name that sorts last. Null
    and empty texts have no spans, and duplicate rows each get their own spans.
    """
    with working_tables() as keep:
        mentions_col = make_text_udf(_extract_mentions, _MENTIONS_SCHEMA)("text")[
            "mentions"
        ].alias("mentions")
        doc_mentions = prepare_documents(docs).select("doc_id", mentions_col)
        doc_mentions = store(
            doc_mentions.withColumn("row", F.monotonically_increasing_id())
        )
        mentions = doc_mentions.select("row", F.inline("mentions"))
        graph = store(_build_pattern_graph(mentions, docs, config))

        seed_values = mentions.select("value", "kind")
        if seeds is not None:
            seed_values = seed_values.union(seeds.select("value", "kind"))
        known_values = (
            seed_values.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
        )
        known_values = store(known_values.withColumn("confidence", F.lit(1.0)))
        while True:
            patterns = store(_select_trusted_patterns(graph, known_values, config))
            new_values = store(_discover_identifiers(graph, patterns, known_values))
            if new_values.isEmpty():
                return PersonalData(
                    keep(_build_document_spans(doc_mentions, mentions, known_values)),
                    keep(patterns),
                )
            known_values = store(known_values.unionByName(new_values))


def _extract_mentions(texts: TextBatch) -> Columns:
    """Extract each text's validated spans and candidate spans. Candidates have a null kind."""
    rows = np.flatnonzero(pc.match_substring_regex(texts.strings, PREFILTER_PATTERN))
    candidate_texts = TextBatch(texts.strings.take(rows))
    tokens = tokenize(candidate_texts)
    keys = {
        width: window_hashes(tokens.hashes, width).view(np.int64)
        for width in _PATTERN_WIDTHS
    }

    def iter_patterns(
        text_idx: int, text: str, start: int, end: int
    ) -> Iterator[tuple[str, int]]:
        text_start = candidate_texts.char_offsets[text_idx]
        left_end = tokens.ends.searchsorted(text_start + start, "right")
        right_start = tokens.starts.searchsorted(text_start + end)
        for width in _PATTERN_WIDTHS:
            for first, template in ((left_end - width, "{} _"), (right_start, "_ {}")):
                if (
                    tokens.offsets[text_idx]
                    <= first
                    <= tokens.offsets[text_idx + 1] - width
                ):
                    spans = zip(
                        tokens.starts[first : first + width], tokens.ends[first:]
                    )
                    words = " ".join(
                        text[a - text_start : b - text_start].lower() for a, b in spans
                    )
                    yield template.format(words), keys[width][first]

    mentions = [[] for _ in range(len(texts))]
    for text_idx, (row, text) in enumerate(
        zip(rows, candidate_texts.strings.to_pylist())
    ):
        spans = list(find_validated_spans(text))
        spans += [
            (None, span)
            for span in find_candidate_spans(text, [span for _, span in spans])
        ]
        mentions[row] = [
            (
                kind,
                start,
                end,
                text[start:end],
                list(iter_patterns(text_idx, text, start, end)),
            )
            for kind, (start, end) in spans
        ]
    return {"mentions": pa.array(mentions, pa.list_(_MENTION_TYPE))}


def _build_pattern_graph(
    mentions: DataFrame, docs: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build (``pattern``, ``value``) edges for patterns that could meet the trust thresholds."""
    cooccurrences = mentions.select("value", F.inline("patterns"))
    edges = store(
        cooccurrences.groupBy("pattern", "key", "value").agg(F.count("*").alias("uses"))
    )
    supported_patterns = store(
        edges.groupBy("pattern", "key")
        .agg(F.count("*").alias("values"), F.sum("uses").alias("uses"))
        .filter(F.col("values") >= config.min_support)
    )
    specific_patterns = supported_patterns.join(
        _count_pattern_occurrences(docs, KeyFilter(supported_patterns)), "key"
    ).filter(F.col("uses") >= config.min_specificity * F.col("occurrences"))
    return join_lookup(edges, specific_patterns, ["pattern"], "left_semi").select(
        "pattern", "value"
    )


def _count_pattern_occurrences(docs: DataFrame, wanted: KeyFilter) -> DataFrame:
    """Count corpus-wide occurrences, in any context, of the pattern n-grams in ``wanted``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hits = []
            for _, texts in iter_text_slices([batch]):
                tokens = tokenize(texts)
                for width in _PATTERN_WIDTHS:
                    keys = window_hashes(tokens.hashes, width)[
                        window_starts(tokens.offsets, width)
                    ]
                    hits.append(keys[wanted.passing(keys)].view(np.int64))
            yield pa.record_batch(
                list(value_counts(np.concatenate(hits))), ["key", "count"]
            )

    counts = (
        prepare_documents(docs)
        .select("text")
        .mapInArrow(count_ngrams, "key long, count long")
    )
    return counts.groupBy("key").agg(F.sum("count").alias("occurrences"))


def _select_trusted_patterns(
    graph: DataFrame, known_values: DataFrame, config: BootstrapConfig
) -> DataFrame:
    # Decimal sums are order-independent, so results at the threshold are deterministic.
    evidence = (
        F.sum(F.col("confidence").cast("decimal(13,12)"))
        .cast("double")
        .alias("evidence")
    )
    stats_by_kind = (
        join_lookup(graph, known_values, ["value"], "left")
        .groupBy("pattern", "kind")
        .agg(F.count("kind").alias("known"), F.count("*").alias("values"), evidence)
    )
    pattern_stats = stats_by_kind.groupBy("pattern").agg(
        F.max(F.struct("evidence", "kind")).alias("best"),
        F.sum("known").alias("support"),
        F.sum(F.col("values") - F.col("known")).alias("unknown"),
    )
    weighted_count = F.col("support") + config.unknown_weight * F.col("unknown")
    confidence = F.col("best.evidence") / (weighted_count + 1)
    supported_patterns = pattern_stats.filter(F.col("support") >= config.min_support)
    trusted_patterns = supported_patterns.filter(confidence >= config.min_confidence)
    return trusted_patterns.select(
        "pattern", "best.kind", confidence.alias("confidence"), "support"
    )


def _discover_identifiers(
    graph: DataFrame, patterns: DataFrame, known_values: DataFrame
) -> DataFrame:
    """Return new values next to trusted patterns, with their best pattern's kind and confidence."""
    unknown_edges = graph.join(known_values, "value", "left_anti")
    best_pattern = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        join_lookup(unknown_edges, patterns, ["pattern"])
        .groupBy("value")
        .agg(best_pattern)
        .select("value", "best.*")
    )


def _build_document_spans(
    doc_mentions: DataFrame, mentions: DataFrame, known_values: DataFrame
) -> DataFrame:
    known_mentions = join_lookup(
        mentions, known_values.withColumnRenamed("kind", "learnt"), ["value"]
    )
    kind = F.coalesce("kind", "learnt")
    rank = F.coalesce(
        F.nullifzero(F.array_position(F.lit(list(KINDS)), kind)), F.lit(len(KINDS) + 1)
    )
    is_validated = F.col("kind").isNotNull().alias("validated")
    span = F.struct(kind.alias("kind"), "start", "end", "confidence", is_validated)
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(rank.alias("rank"), span.alias("span")))
    )
    spans_by_row = known_mentions.groupBy("row").agg(
        sorted_spans["span"].alias("spans")
    )
    spans = F.coalesce("spans", F.array()).alias("spans")
    return doc_mentions.join(spans_by_row, "row", "left").select("doc_id", spans)
