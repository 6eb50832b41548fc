"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return the distinct ``text`` and ``label`` pairs of at most ``max_docs`` documents.

    Selects the documents with the lowest id hashes among the rows of ``labels`` where
    ``label_col`` is 0 or 1. The limit bounds the broadcast size. Null texts are excluded.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_docs)
    )
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
