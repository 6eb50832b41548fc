"""Queries that run each operator on a full snapshot table with its production settings.

The snapshot directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
When an operator returns full texts or token ids, its query reports their digests, which is
sufficient to compare two runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshgauge.llm import bpe
from meshgauge.llm.chain_crf import ChainCrf
from meshgauge.llm.hamming_search import nearest_codes, sign_codes
from meshgauge.llm.language import fit_language_model, identify_languages
from meshgauge.llm.main_text import extract_main_text
from meshgauge.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from meshgauge.llm.packing import pack, explode_pieces
from meshgauge.llm.quality import PRIOR_LINE_MODEL, fit_line_model, score_quality
from meshgauge.llm.secret_scan import DETECTORS, scan_secrets
from meshgauge.llm.substrings import remove_duplicate_substrings
from meshgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from meshgauge.llm.words import WHITE_SPACE
from meshgauge.session import resolve_hadoop_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level vocabulary from a directory (default ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(Path(tokenizer_dir, "byte_bpe_50k.json"))


def line_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Fit the line model on a snapshot's labels, or return the prior model if it has none."""
    file_system, labels_path = resolve_hadoop_path(spark, f"{data_dir}/labels.parquet")
    if not file_system.exists(labels_path):
        return PRIOR_LINE_MODEL
    return fit_line_model(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the content-share filter."""
    docs = read_table(spark, data_dir, "documents")
    model = line_model(spark, data_dir)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    sequences = pack(
        read_table(spark, data_dir, "documents"), load_standard_vocabulary()
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = load_standard_vocabulary()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, treating each as a repository and its source as the owner."""
    core_kinds = [detector.kind for detector in DETECTORS if detector.core]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in core_kinds),
        F.sha2(format_spans(filter_secrets("kind", *core_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    )
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by sign-bit Hamming distance."""
    codes = sign_codes(read_table(spark, data_dir, "embeddings"))
    return nearest_codes(codes, codes.filter("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
