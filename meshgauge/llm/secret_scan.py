"""Detect credentials and distinguish live ones from examples by how widely they are shared.

A tutorial key is copied by many owners into many repositories, while a real key is specific to
one owner. The scan therefore counts distinct repositories and owners per candidate hash across
the corpus. Core detectors report every match. The broader detectors are prone to false positives
on checksums and sample keys, so they report only owner-specific values that look random.

Only built-in Spark functions are used. The scan never shuffles or persists the secrets
themselves, only their hashes and positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.llm.columns import unique_name
from meshgauge.operators.joins import lookup
from meshgauge.session import ScratchTables, save_table


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of secret. Spans are the leftmost non-overlapping matches.

    Attributes:
        pattern: A Java regular expression. Each match must also match without its context.
        secret_group: The capture group containing the secret; 0 for the whole match.
        min_length: The minimum secret length. Matches with shorter secrets are dropped.
        core: Whether matches are reported even if they are not classified as live.
        bare: Whether the pattern matches without context that indicates a secret. If so, UUIDs
            and values made of words, such as paths and identifiers, are not classified as live.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 0
    core: bool = False
    bare: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=8,
        core=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", core=True),
    Detector("hex", r"[0-9a-f]{32,}", core=True),
    # Match passwords in URLs and long opaque tokens. The latter cover most vendors' keys.
    Detector(
        "url", r"://[^\s:/@]{1,128}+:([^\s/@]{1,256}+)@", secret_group=1, min_length=8
    ),
    Detector("opaque", r"(?<![\w+/-])[\w+/-]{24,}+={0,2}", bare=True),
)

# Substrings that indicate a placeholder rather than a real secret.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 7

# A word or number in an identifier, plus trailing separators. These are short in random strings.
_NAME_PART = r"(?:(?<![A-Za-z0-9])[A-Z]{2,}|[A-Z]?[a-z]+|[A-Z]|[0-9]+)[^A-Za-z0-9]*"
_MIN_MEAN_NAME_PART_LENGTH = 4
_UUID = r"(?i)(?:^|/)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?:/|$)"

_CHUNK_CHARACTERS = 256

_SECRETS_SCHEMA = "array<struct<kind: string, start: long, end: long, verdict: string>>"


@dataclass(frozen=True)
class OwnershipConfig:
    """Provenance columns and the thresholds at which a value counts as a widely copied example."""

    repository: str = "doc_id"
    owner: str = "source"
    min_example_repositories: int = 5
    min_example_owners: int = 3


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Scan each ``text`` in full and add a ``secrets`` column, replacing any existing one.

    Each secret has a ``kind``, a half-open code point range from ``start`` to ``end``, and a
    ``verdict``: ``example`` if its value is widely copied, otherwise ``live`` if it looks random
    and ``placeholder`` if not. Secrets are ordered by start, then by detector.

    Null or empty texts have no secrets. Identical texts get identical results regardless of
    ``doc_id``. Repository and owner counts ignore duplicate rows and null values.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        matches = scratch.save(_find_matches(docs, ownership, detectors))
        secrets_by_text = save_table(_collect_secrets(matches, ownership, detectors))
    key_col = unique_name()
    secrets_col = unique_name()
    return (
        docs.join(
            secrets_by_text.toDF(key_col, secrets_col),
            _text_key() == F.col(key_col),
            "left",
        )
        .withColumn("secrets", F.coalesce(secrets_col, F.array().cast(_SECRETS_SCHEMA)))
        .drop(key_col, secrets_col)
    )


def redact(scanned: DataFrame, marker: str = "<SECRET>") -> DataFrame:
    """Replace the ``secrets`` in each ``text`` with a marker, merging overlapping spans."""
    chunks_col = unique_name()
    gaps_col = unique_name()
    has_secrets = F.size("secrets") > 0
    # Starts and ends can be sorted independently: there is a gap between secrets wherever the
    # nth end precedes the next start.
    gap_starts = F.array_prepend(F.sort_array(F.col("secrets.end")), 0)
    gap_ends = F.array_append(F.col("secrets.start"), F.length("text"))
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda start, end: F.array(start, end - start)
    )
    gap_texts = F.transform(
        gaps_col, lambda gap: _chunked_substring(F.col(chunks_col), gap[0], gap[1])
    )
    chunk_pattern = F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}")
    chunks_and_gaps = F.struct(
        F.when(has_secrets, F.regexp_extract_all("text", chunk_pattern, 0)).alias(
            chunks_col
        ),
        F.filter(gaps.cast("array<array<int>>"), lambda gap: gap[1] >= 0).alias(
            gaps_col
        ),
    )
    redacted = F.when(has_secrets, F.array_join(gap_texts, marker)).otherwise(
        F.col("text")
    )
    return (
        scanned.select("*", F.inline(F.array(chunks_and_gaps)))
        .withColumn("text", redacted)
        .drop(chunks_col, gaps_col)
    )


def _chunked_substring(chunks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from fixed-size chunks, avoiding a scan from the start of the text."""
    offset_in_chunk = start % _CHUNK_CHARACTERS
    first_chunk, n_chunks = (
        (n / _CHUNK_CHARACTERS).cast("int") + 1
        for n in (start, offset_in_chunk + length)
    )
    return F.substr(
        F.array_join(F.slice(chunks, first_chunk, n_chunks), ""),
        offset_in_chunk + 1,
        length,
    )


def _text_key() -> Column:
    """Build a text's join key. Including the id spreads duplicates across tasks to avoid skew."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def _by_detector(exprs: Sequence[Column]) -> Column:
    """Select the expression for the row's ``detector`` without evaluating the others."""
    return F.coalesce(
        *(F.when(F.col("detector") == i, expr) for i, expr in enumerate(exprs))
    )


def _find_matches(
    docs: DataFrame, ownership: OwnershipConfig, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per match with its length and the preceding gap's length, but no text."""
    matches = [F.regexp_extract_all("text", F.lit(d.pattern), 0) for d in detectors]
    gaps = _by_detector([F.split("text", d.pattern) for d in detectors])
    secret = _by_detector(
        [F.regexp_extract("match", d.pattern, d.secret_group) for d in detectors]
    )
    min_length = _by_detector([F.lit(d.min_length) for d in detectors])
    is_identifier = _by_detector([F.lit(d.bare) for d in detectors]) & _looks_like_name(
        F.col("secret")
    )
    provenance_cols = ["repository", "owner", "detector"]
    return (
        docs.select(
            F.col(ownership.repository).alias("repository"),
            F.col(ownership.owner).alias("owner"),
            "doc_id",
            "text",
        )
        .select("*", F.posexplode_outer(F.array(*matches)).alias("detector", "match"))
        .filter("size(match) > 0")
        .select(
            *provenance_cols, _text_key().alias("text_key"), "match", gaps.alias("gap")
        )
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip("match", "gap")).alias("number", "step"),
        )
        .select(*provenance_cols, "text_key", "number", "step.*")
        .filter("match IS NOT NULL")
        .withColumn("secret", secret)
        .select(
            *provenance_cols,
            "text_key",
            "number",
            F.length("gap").alias("gap"),
            F.length("match").alias("length"),
            F.when(
                F.length("secret") >= min_length, F.unhex(F.sha2("secret", 256))
            ).alias("value"),
            (_looks_random(F.col("secret")) & ~is_identifier).alias("looks_random"),
        )
    )


def _looks_random(secret: Column) -> Column:
    # Each iteration removes all occurrences of one distinct character.
    iterations = F.array_repeat(F.lit(0), _MIN_DISTINCT_CHARACTERS - 1)
    remaining = F.aggregate(
        iterations, secret, lambda acc, _: F.replace(acc, acc.substr(1, 1))
    )
    has_digit_and_letter = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
    return has_digit_and_letter & (remaining != "") & ~secret.rlike(_PLACEHOLDER)


def _looks_like_name(secret: Column) -> Column:
    n_parts = F.length(F.regexp_replace(secret, _NAME_PART, "."))
    return (n_parts <= F.length(secret) / _MIN_MEAN_NAME_PART_LENGTH) | secret.rlike(
        _UUID
    )


def _collect_secrets(
    matches: DataFrame, ownership: OwnershipConfig, detectors: Sequence[Detector]
) -> DataFrame:
    """Classify matches and collect the secrets for each ``text_key`` that has any."""
    ownership_counts = matches.groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
    )
    match_window = Window.partitionBy("text_key", "detector").orderBy("number")
    match_spans = (
        matches.drop("repository", "owner")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
    )
    is_example = (F.col("repositories") >= ownership.min_example_repositories) & (
        F.col("owners") >= ownership.min_example_owners
    )
    verdict = F.when(is_example, "example").when(F.col("looks_random"), "live")
    candidates = (
        lookup(match_spans, ownership_counts, ["value"])
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .withColumn("kind", _by_detector([F.lit(d.kind) for d in detectors]))
        .withColumn("core", _by_detector([F.lit(d.core) for d in detectors]))
    )
    text_window = Window.partitionBy("text_key").orderBy("start")
    max_core_end = F.max(F.when(F.col("core"), F.col("end")).otherwise(0)).over(
        text_window
    )
    secret = F.struct("kind", "start", "end", "verdict").alias("secret")
    sorted_secrets = F.sort_array(F.collect_list(F.struct("start", "detector", secret)))
    return (
        candidates.withColumn("is_news", F.col("end") > max_core_end)
        .filter("core OR verdict = 'live' AND is_news")
        .groupBy("text_key")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
