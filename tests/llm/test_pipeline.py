"""Tests for the corpus pipeline. The credential and the corrupted texts are synthetic test data."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from barlake.scratch import CHECKPOINT_DIR
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights are reserved by nobody."


def write_corpus(spark, corpus_dir, texts, labels):
    rows = [
        (doc_id, text, None, "made up", None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_tokenizer):
    clean_texts = {doc_id: generate_text(60 + doc_id, doc_id) for doc_id in range(40)}
    corrupted_texts = {
        doc_id: generate_text(20 + doc_id, doc_id).replace(" ", "### ")
        for doc_id in range(40, 80)
    }
    injected_texts = {
        100: f"{generate_text(80, 100)}\n{FOOTER}",
        101: f"{generate_text(80, 101)}\n{FOOTER}",
        102: f"{clean_texts[30]} Again.",
        103: f"{generate_text(80, 103)} password=madeup12345",
    }
    labels = [(doc_id, int(doc_id in clean_texts)) for doc_id in range(0, 80, 2)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean_texts | corrupted_texts | injected_texts | {200: None, 201: ""},
        labels,
    )
    expected = [clean_texts | injected_texts]
    expected.append(expected[-1] | {101: generate_text(80, 101)})
    expected.append(
        {doc_id: text for doc_id, text in expected[-1].items() if doc_id != 102}
    )
    expected.append(expected[-1] | {103: f"{generate_text(80, 103)} [REDACTED]"})

    docs = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected):
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.schema == input_df.schema
        assert values(docs.filter("doc_id < 200"), "doc_id", "text", "n_chars") == [
            (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
        ]
    expected_lengths = [
        (
            doc_id,
            len(library_tokenizer.encode(text or "", add_special_tokens=False)) + 1,
        )
        for doc_id, text in values(docs, "doc_id", "text")
    ]
    assert (
        values(corpus_pipeline.run(spark, corpus_dir), "doc_id", "length")
        == expected_lengths
    )


def test_resumes_after_failure_without_packing_duplicates(
    spark, tmp_path, monkeypatch, library_tokenizer
):
    def fail(*_):
        raise RuntimeError("power cut")

    texts = {
        1: generate_text(50, 1),
        2: generate_text(50, 1),
        3: generate_text(50, 1),
        4: generate_text(70, 2),
    }
    stages = corpus_pipeline.STAGES
    corpus_dir = write_corpus(spark, tmp_path, texts, [])
    output_dir = str(tmp_path / "output")
    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="power cut"):
        corpus_pipeline.run_pipeline(spark, corpus_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    [sequence] = corpus_pipeline.run_pipeline(spark, corpus_dir, output_dir).collect()

    # Line deduplication empties both duplicates; the first is kept and packed as a single end-of-text token.
    assert sequence.doc_ids == [4, 1, 2]
    long_doc_tokens, short_doc_tokens = (
        library_tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        for doc_id in (4, 1)
    )
    assert sequence.ids == [*long_doc_tokens, 0, *short_doc_tokens, 0, 0]


def test_all_stages_handle_edge_case_rows(spark, tmp_path, library_tokenizer):
    rows = make_edge_case_rows()
    without_blank_duplicates = [row for row in rows if row[0] not in (2, 3)]
    corpus_dir = write_corpus(spark, tmp_path, {}, [(None, 1), (4, None)])
    docs = input_df = with_conflicting_columns(
        make_df(spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    for (name, stage), expected_rows in zip(
        corpus_pipeline.STAGES,
        [rows, rows, without_blank_duplicates, without_blank_duplicates],
    ):
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.dtypes == input_df.dtypes
        assert Counter(values(docs, "doc_id", "text")) == Counter(expected_rows)
    token_counts = Counter()
    for doc_id, text in without_blank_duplicates:
        token_counts[doc_id] += (
            len(library_tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    assert (
        dict(
            values(
                corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
                .groupBy("doc_id")
                .sum("length")
            )
        )
        == token_counts
    )


def test_empty_corpus_returns_no_sequences_and_cleans_up_temp_tables(
    spark, tmp_path, vocabularies
):
    def list_checkpoints():
        return {
            path.name for path in Path(spark.conf.get(CHECKPOINT_DIR)).glob("*/sc*/*")
        }

    initial_checkpoints = list_checkpoints()
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [])).collect()
        == []
    )
    assert {
        name.rpartition("-")[0] for name in list_checkpoints() - initial_checkpoints
    } == {name for name, _ in corpus_pipeline.STAGES}
