"""Each pipeline stage handles its injected test cases and leaves clean documents unchanged."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from meshgauge.llm.queries import load_standard_vocabulary
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    collect_records,
    with_conflicting_columns,
)


def unpack_texts(sequences):
    token_bytes = load_standard_vocabulary().tokens.to_pylist()
    tokens_by_doc = defaultdict(list)
    for sequence in collect_records(sequences, "sequence_id"):
        ids = np.frombuffer(sequence["tokens"], "<u4").tolist()
        for p in sequence["pieces"]:
            tokens_by_doc[p["doc_id"]] += enumerate(
                ids[p["offset"] :][: p["length"]], p["start"]
            )
    return {
        doc_id: b"".join(
            token_bytes[token] for _, token in sorted(indexed_tokens)[:-1]
        ).decode()
        for doc_id, indexed_tokens in tokens_by_doc.items()
    }


def test_each_stage_handles_its_injected_cases(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean, passage, text_a, text_b, text_c = (
        generate_prose(rng, n) for n in (2000, 60, 80, 80, 80)
    )
    texts = {
        1: clean,
        2: clean,
        3: f"{clean} And one more.",
        4: generate_prose(rng, 100).replace(" ", " | "),
        5: f"{text_a}\n{passage}",
        6: f"{passage}\n{text_b}",
        7: passage,
        # The password is fake.
        8: f"{text_c} password=Zr8Kq2Lm5v then.",
        **dict(enumerate(EDGE_CASE_TEXTS, 9)),
    }
    docs = documents(
        spark, texts.values(), doc_id=list(texts), source=[None] * len(texts)
    )
    conflicting_df = with_conflicting_columns(
        docs.union(docs), "kept", "secrets", "tokens"
    )
    conflicting_df.write.parquet(str(tmp_path / "documents.parquet"))

    inputs = {}

    def with_input_capture(name, stage):
        def run(spark, docs, folder):
            inputs[name] = collect_records(docs)
            return stage(
                spark,
                with_conflicting_columns(docs, "n_removed", "secrets", "version"),
                folder,
            )

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [with_input_capture(*s) for s in corpus_pipeline.STAGES],
    )
    output_texts = unpack_texts(corpus_pipeline.run(spark, str(tmp_path)))

    assert output_texts == {
        1: clean,
        5: texts[5],
        6: text_b,
        8: f"{text_c} <SECRET> then.",
    }
    assert {row["doc_id"] for row in inputs["near_dedup"]} == {1, 2, 3, 5, 6, 7, 8}
    assert [row["doc_id"] for row in inputs["substring_dedup"]] == [1, 5, 6, 7, 8]
    for row in (row for rows in list(inputs.values())[1:] for row in rows):
        assert list(row) == DOCUMENT_SCHEMA.names and row["n_chars"] == len(row["text"])


def test_every_stage_handles_empty_input(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(label_schema.empty_table(), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
