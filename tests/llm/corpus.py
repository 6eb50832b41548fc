"""Synthetic test documents and the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "\none\n\none\none \none",
    "no\u00a0break\u2003or\u0085next\x1cfield",
    "Ünï çödé 語 😀 e\u0301 \x00 ﬁ İ",
    "a a a a a",
]

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate a single line of random sentences, each up to twelve words long."""
    words = generate_words(rng, n_words)
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def documents(spark, texts, **overrides):
    """Build a documents DataFrame, defaulting to sequential ids from 0 and a single source."""
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": [None] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [text and len(text) or 0 for text in texts],
    }
    return spark.createDataFrame(
        pa.Table.from_pydict(defaults | overrides, DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df, *names):
    """Add wrongly typed columns with the given names, plus one whose name needs quoting."""
    return df.withColumns(
        dict.fromkeys([*names, "odd `name.x"], F.array(F.lit("clash")))
    )


def collect_records(df, *sort_columns):
    """Collect the rows as dictionaries, sorted by the given columns (``doc_id`` by default)."""
    sort_keys = [(name, "ascending") for name in sort_columns or ["doc_id"]]
    return df.toArrow().sort_by(sort_keys).to_pylist()
