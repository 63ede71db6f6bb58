"""Integration tests checking that each stage's output feeds the next. The secret token is fake."""

from __future__ import annotations

import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duebook.llm.queries import PACKING_TOKENIZER
from duebook.llm.steps import load_or_compute_step
from duebook.llm.tables import read_corpus_table, vocabulary_file
from duebook.plans.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_ids,
    generate_text,
)

QUESTION = generate_text(9, 25)
CONFLICTING_COLUMNS = ["kept", "input", "row", "row_key", "n_words", "length"]
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)


def write_tables(data_dir, rows):
    docs = [
        {"doc_id": doc_id, "text": text, **dict.fromkeys(CONFLICTING_COLUMNS, "own")}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    clean = [
        (1, generate_text(1, 200)),
        (None, generate_text(2, 60)),
        (2, generate_text(3, 30_000)),
    ]
    duplicates = [(3, apply_random_edits(generate_text(1, 200), 1, 3)), clean[0]]
    contaminated = [(4, f"{generate_text(4, 40)} {QUESTION}")]
    with_secret = [(5, f"{generate_text(5, 40)} token=abc123xyz end")]
    low_quality = assign_ids([*EDGE_CASE_TEXTS, "again and " * 50], 10)
    data_dir = write_tables(
        tmp_path, clean + duplicates + contaminated + with_secret + low_quality
    )
    final_rows = [*clean, (5, f"{generate_text(5, 40)} [REDACTED] end")]
    expected = [
        clean + duplicates + contaminated + with_secret,
        clean + contaminated + with_secret,
        clean + with_secret,
        final_rows,
    ]

    docs_df = read_corpus_table(spark, data_dir, "documents")
    input_dtypes = docs_df.dtypes
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(
            docs_df.drop("lang", "n_chars"),
            [(*row, *["own"] * len(CONFLICTING_COLUMNS)) for row in rows],
        )
    assert docs_df.where("n_chars = length(text)").count() == len(final_rows)

    tokenizer = Tokenizer.from_file(str(vocabulary_file(PACKING_TOKENIZER)))
    expected_pieces = []
    for doc_id, text in final_rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected_pieces += [
            (doc_id, start, zlib.crc32(ids[start : start + 4096]))
            for start in range(0, len(ids), 4096)
        ]
    plan_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_same_rows(plan_df.select("doc_id", "start", "ids_crc32"), expected_pieces)


def test_empty_corpus_produces_empty_packing_plan(spark, tmp_path):
    plan_df = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert "sequence_id" in plan_df.columns and plan_df.collect() == []


def test_interrupted_step_is_recomputed_and_completed_step_is_reloaded(spark, tmp_path):
    scratch_files = []

    def compute_numbers():
        df = materialize(spark.range(3))
        scratch_files.extend(Path(urlparse(uri).path) for uri in df.inputFiles())
        return df

    def write_and_interrupt(df, output_dir):
        df.write.parquet(output_dir)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        load_or_compute_step(
            spark, str(tmp_path), "numbers", compute_numbers, write_and_interrupt
        )
    for compute in (compute_numbers, pytest.fail):
        result_df = load_or_compute_step(spark, str(tmp_path), "numbers", compute)
        assert_same_rows(result_df, [(0,), (1,), (2,)])
    assert scratch_files and not any(file.exists() for file in scratch_files)


def test_shards_contain_token_ids_of_all_rows_after_redaction(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    rows = [
        (1, generate_text(1, 2000)),
        (None, generate_text(2, 60)),
        (2, "same"),
        (2, "same"),
        (2, "other"),
    ]
    data_dir = write_tables(tmp_path, [*rows, (3, None), (4, "a token=abc123xyz b")])
    corpus_pipeline.main([data_dir, f"{data_dir}/out", "--shards", "2"], spark)
    assert "secret_scan: 7 rows" in capsys.readouterr().out

    tokenizer = Tokenizer.from_file(str(vocabulary_file(PACKING_TOKENIZER)))
    expected = []
    for doc_id, text in [*rows, (3, ""), (4, "a [REDACTED] b")]:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        ]
    (shards_dir,) = (tmp_path / "out").glob("shards-*")
    actual = [
        (
            piece.doc_id,
            np.frombuffer(sequence.ids, "<u4", piece.length, 4 * piece.offset).tolist(),
        )
        for sequence in spark.read.parquet(str(shards_dir)).collect()
        for piece in sequence.pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
