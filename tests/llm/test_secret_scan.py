"""Test secret spans against Python's regular expressions. All credentials here are fake."""

import hashlib
import random
import re
import string

from meshgauge.llm import queries
from meshgauge.llm.secret_scan import OwnershipConfig, redact, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_records,
    with_conflicting_columns,
)
from tests.support.results import executed_plan

CORE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_core_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            CORE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_core_spans_and_redaction_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        *"=: \"'\n😀é",
        "Token",
        "API_KEY",
        "secret=",
        "toKen=",
        "AKIA",
        "Q7Q7Q7",
        "0a1b" * 4,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret = abcdefghij",
        "é passwd=abcdefgh " * 5000,
        "f" * 100_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "secrets", "match", "value", "owner"
    )
    for text, row in zip(
        texts, collect_records(redact(scan_secrets(docs), "§")), strict=True
    ):
        spans = [
            (secret["kind"], secret["start"], secret["end"])
            for secret in row["secrets"]
        ]
        assert [span for span in spans if span[0] in CORE_RULES] == find_core_spans(
            text
        )
        redacted_offsets = {i for _, start, end in spans for i in range(start, end)}
        remaining_text = text and "".join(
            c for i, c in enumerate(text) if i not in redacted_offsets
        )
        assert (row["text"] and row["text"].replace("§", "")) == remaining_text
        assert ("§" in (row["text"] or "")) == bool(spans)


def test_ownership_separates_examples_from_live_credentials(spark):
    example_key = "xk_Qm7Lp2Vr9Zt4Nw8Hs3Jd6Fy1"
    live_key = "xk_Bc5Tg0Ux3Ki8Oe2Ra7Mz4Wq9"
    rows = [(f"{example_key} token=Zr8Kq2Lm5v", f"owner{n % 3}") for n in range(5)]
    rows += [(f"{live_key} token=Hy6Tn3Wc9d", "one owner")] * 5
    rows += [("db://me:Pw7Gx4Ve2s@host password=changeme " + "Long" * 9, None)]
    rows += [(f"secret={live_key}", None)]
    docs = documents(
        spark, [text for text, _ in rows], source=[owner for _, owner in rows]
    )
    scanned_rows = collect_records(scan_secrets(docs))
    findings = [
        [(s["kind"], s["verdict"]) for s in row["secrets"]] for row in scanned_rows
    ]
    assert findings[:5] == [[("assign", "example")]] * 5
    assert findings[5:10] == [[("opaque", "live"), ("assign", "live")]] * 5
    assert findings[10:] == [
        [("url", "live"), ("assign", "placeholder")],
        [("assign", "live")],
    ]


def test_redacts_random_tokens_but_preserves_paths_and_identifiers(spark):
    clean = [
        "See https://news.test/2024/03/how-to-bake-sourdough-bread-at-home for more.",
        "/usr/lib/python3/dist-packages/numpy/core",
        "test_parse_utf8_input_with_bom_and_more MAXIMUM_LENGTH_OF_UTF8_NAMES",
        "AbstractBase64EncodingFactoryBeanProvider",
        "Order 9f3e4c67-e89b-42d3-a456-426614174b0d has shipped.",
    ]
    rng = random.Random(2)
    alphabets = (string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase)
    tokens = [
        "".join(rng.choices(alphabet + string.digits, k=40))
        for alphabet in alphabets * 100
    ]
    rows = collect_records(redact(scan_secrets(documents(spark, clean + tokens))))
    assert [row["text"] for row in rows[: len(clean)]] == clean
    assert sum(row["text"] == "<SECRET>" for row in rows) >= 0.98 * len(tokens)


def test_redacts_multi_megabyte_texts_and_secrets(spark):
    filler = "wörd 😀\n" * 2_000_000
    blob = "Zx8Qw2Lm9Rt4" * 500_000
    (row,) = collect_records(
        redact(scan_secrets(documents(spark, [f"{filler}{blob} end"])))
    )
    assert row["text"].removeprefix(filler)[:100] == "<SECRET> end"


def test_duplicate_rows_do_not_inflate_repository_count(spark):
    texts = ["é token=Zr8Kq2Lm5v x", "token=Zr8Kq2Lm5v"] * 2 + ["token=Zr8Kq2Lm5v"]
    docs = documents(spark, texts, doc_id=[1, 1, 1, 1, None], source=list("abcde"))
    scanned_df = scan_secrets(docs, OwnershipConfig(min_example_repositories=2))
    findings = [
        (row["text"], *row["secrets"][0].values())
        for row in collect_records(redact(scanned_df), "text")
    ]
    leading_span = ("assign", 0, 16, "live")
    inner_span = ("assign", 2, 18, "live")
    assert (
        findings
        == [("<SECRET>", *leading_span)] * 3 + [("é <SECRET> x", *inner_span)] * 2
    )


def test_query_reports_core_spans_without_python_udfs(spark, medium_snapshot):
    result = queries.secret_spans(spark, medium_snapshot)
    docs = collect_records(queries.read_table(spark, medium_snapshot, "documents"))
    for doc, row in zip(docs, collect_records(result), strict=True):
        spans = find_core_spans(doc["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in CORE_RULES
        )
    assert not re.search("Python|Arrow|Pandas", executed_plan(result))
