"""Named queries that each run one operator with production settings on a directory of tables.

Where some of a query's columns can be expressed in SQL, ``<NAME>_SQL`` is a DuckDB reference
implementation that is not meant to scale. The tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.decontamination import contamination_report, find_leaks
from rollcall.llm.identifiers import KINDS
from rollcall.llm.jaccard_join import similarity_classes
from rollcall.llm.language_model import train_and_score
from rollcall.llm.mixing import plan_mix
from rollcall.llm.personal_data import find_personal_data
from rollcall.llm.pieces import tokenizer_path
from rollcall.llm.quality_classifier import (
    AdditiveModel,
    fit_quality_classifier,
    score_quality,
)
from rollcall.llm.quality_rules import apply_quality_rules, fit_ngram_model
from rollcall.llm.token_counts import count_tokens
from rollcall.llm.token_files import write_token_files
from rollcall.plans.common import output_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    docs = read_corpus_table(spark, tables, "documents")
    model = fit_ngram_model(docs, read_corpus_table(spark, tables, "labels"))
    return apply_quality_rules(docs, model)


QUALITY_COUNTS_SQL = rf"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
         list_filter(string_split(coalesce(text, ''), chr(10)),
                     lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
  FROM documents),
placed AS (SELECT n, unnest(words) AS a, generate_subscripts(words, 1) AS i FROM docs),
windows AS (
  SELECT n, i, a, lead(a) OVER w AS b, lead(a, 2) OVER w AS c
  FROM placed WINDOW w AS (PARTITION BY n ORDER BY i)),
repeated AS (
  SELECT n, i FROM windows WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY n, a, b, c) > 1),
covered AS (SELECT n, count(DISTINCT i + d) AS total FROM repeated, range(3) t(d) GROUP BY n)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(total, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (n)
"""


def quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the quality classifier, holding out one third of the labels."""
    return fit_quality_classifier(docs, labels.filter(~_in_fold(3, 1)))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_corpus_table(spark, tables, "documents")
    model = quality_model(docs, read_corpus_table(spark, tables, "labels"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    held_out = _in_fold(3, 1).alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a trigram model on 6/7 of the corpus and return each document's log10 probability."""
    docs = read_corpus_table(spark, tables, "documents")
    return train_and_score(docs, ~_in_fold(7, 2)).select(
        "doc_id",
        _in_fold(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("add_one_score").alias("base_score"),
        "score",
    )


def production_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix with 1.5x the corpus word count and at most two epochs per source."""
    return plan_mix(docs, SOURCE_WEIGHTS, MIX_VOLUME, MAX_EPOCHS)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    plan = production_mix(read_corpus_table(spark, tables, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT source_size
FROM documents
"""


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with numbers and names changed."""
    docs = read_corpus_table(spark, tables, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, tables, "benchmark"))
    return contamination_report(docs, leaks)


def write_and_verify_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files, read them back, and return each document's offset and checksum."""
    files = write_token_files(docs, folder, tokenizer_path(TRAINING_TOKENIZER), END_ID)
    return files.read(as_bytes=True).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids and return a per-document summary."""
    docs = read_corpus_table(spark, tables, "documents")
    return write_and_verify_tokens(docs, output_folder(spark, output, "token_files"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    docs = read_corpus_table(spark, tables, "documents")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the validated spans."""
    pii_spans = find_personal_data(read_corpus_table(spark, tables, "documents")).spans

    def count_validated(kind: str) -> Column:
        return F.size(F.filter("validated", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii_spans.withColumn(
        "validated", F.filter("spans", lambda span: span["validated"])
    ).select(
        "doc_id",
        *(count_validated(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_format_spans("validated"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("validated")).cast("long").alias("n_discovered"),
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return similarity_classes(read_corpus_table(spark, tables, "documents"))


def _format_spans(spans_col: str) -> Column:
    parts = F.transform(
        spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Always false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
