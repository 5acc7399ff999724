"""Sample a bounded set of labelled documents for training a classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.texts import text_column


def sampling_order() -> list[Column]:
    """Return sort keys that put documents in a deterministic pseudorandom order."""
    return [F.xxhash64("doc_id"), F.col("doc_id")]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``quality`` of at most ``max_rows`` labelled documents.

    Labels other than 0 and 1, and labels with no matching document, are ignored. An id with
    conflicting labels resolves to 0, and an id with several texts uses the first in sort order.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sampling_order())
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", text_column()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
