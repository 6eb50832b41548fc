"""Build packed training sequences from raw documents using the ``meshgauge.llm`` operators.

Each stage consumes the previous stage's output. All but the last preserve the document schema
and recompute ``n_chars`` whenever they modify the text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshgauge.llm.near_duplicates import drop_near_duplicates
from meshgauge.llm.packing import pack
from meshgauge.llm.quality import score_quality
from meshgauge.llm.queries import line_model, read_table, load_standard_vocabulary
from meshgauge.llm.secret_scan import redact, scan_secrets
from meshgauge.llm.substrings import remove_duplicate_substrings
from meshgauge.session import ScratchTables, build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that are null, too short, repetitive or mostly boilerplate."""
    return (
        score_quality(docs_df, line_model(spark, sf_dir))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the smallest ID per group. Rows without an ID are dropped."""
    return drop_near_duplicates(docs_df.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings found in an earlier document, and drop documents that lose all words."""
    return _recompute_n_chars(
        remove_duplicate_substrings(docs_df).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
    )


def redact_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder, preserving all rows and null text."""
    return _recompute_n_chars(redact(scan_secrets(docs_df)))


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and pack them into 1024-token sequences. Null text is treated as empty."""
    return pack(docs_df, load_standard_vocabulary())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents and return the training sequences.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor
    only requires recomputing the current stage.
    """
    docs_df = read_table(spark, sf_dir, "documents")
    checkpoint_df = None
    with ScratchTables(spark) as scratch:
        for _, stage in STAGES:
            docs_df = checkpoint_df = scratch.save(
                stage(spark, docs_df, sf_dir), replacing=checkpoint_df
            )
        return scratch.keep(docs_df)


def _recompute_n_chars(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def main() -> None:
    """Run the pipeline from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "snapshot", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.snapshot).write.parquet(args.output)


if __name__ == "__main__":
    main()
