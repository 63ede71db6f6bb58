"""Tests for tokenization and sequence packing against full-text encoding and exhaustive search."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
)
from duebook.llm.queries import packing_plan
from duebook.llm.tables import vocabulary_file
from duebook.llm.tokens import token_pieces
from duebook.llm.words import WordCache
from tests.llm.texts import EDGE_CASE_TEXTS, assign_ids, generate_text


def compute_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)} | {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(compute_min_bins(rest, capacity, candidate) for candidate in candidates)


def collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(
            previous.length or 0 for previous in sequences[row.sequence_id]
        )
        assert row.offset + (row.length or 0) <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(0, 12), max_size=7), st.sampled_from([12, 13]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    sizes = np.array(lengths, np.int64)
    bin_ids, _ = best_fit_decreasing(np.arange(len(sizes)), sizes, capacity)
    assert sorted(sizes[bin_ids == bin_id].sum() for bin_id in set(bin_ids)) == sorted(
        loads
    )
    assert (
        lower_bound(sizes, capacity)
        <= compute_min_bins(lengths, capacity)
        <= len(loads)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(10, 51), 100) == 10
    assert lower_bound(np.full(10, 34), 100) == 5


def test_exchanges_reduce_sequence_count_and_partition_stats_are_correct(spark):
    rng = random.Random(3)
    lengths = [rng.randint(15, 60) for _ in range(900)] + [100, 0, None]
    pieces_df = spark.createDataFrame(
        [(n, "own", "own") for n in lengths], "length long, row string, offset string"
    )
    baseline = collect_sequences(
        pack_pieces(pieces_df, 100, 60, max_exchanges=0).collect(), 100
    )
    packed_rows = pack_pieces(pieces_df, 100, 60).collect()
    assert len(collect_sequences(packed_rows, 100)) < len(baseline)
    assert sorted(row.length or 0 for row in packed_rows) == sorted(
        length or 0 for length in lengths
    )
    assert {row.row for row in packed_rows} == {"own"}
    for partition in {row.pack_partition for row in packed_rows}:
        partition_rows = [row for row in packed_rows if row.pack_partition == partition]
        bound = lower_bound(np.array([row.length or 0 for row in partition_rows]), 100)
        partition_stats = {
            (row.partition_sequences, row.partition_bound) for row in partition_rows
        }
        assert partition_stats == {(len(collect_sequences(partition_rows, 100)), bound)}


def test_rejects_oversized_piece(spark):
    with pytest.raises(Exception, match="between 0 and 8"):
        pack_pieces(spark.range(10).toDF("length"), 8)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(docs_of, name):
    tricky_text = "It's ΟΔΟΣ İ \u0301x <|endoftext|>a <|ENDOFTEXT|> 12,5\x1c\x85'S\n'll"
    texts = [
        *EDGE_CASE_TEXTS,
        tricky_text,
        tricky_text,
        generate_text(1, 2000),
        "a " * 63,
        "a " * 64,
        "x" * 20_000,
    ]
    pieces_df = token_pieces(
        docs_of(assign_ids(texts), "piece", "ids"), vocabulary_file(name), 1, 64
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 64
        for offset, length, doc_id, piece_index in sequence.pieces:
            pieces_by_doc[doc_id][piece_index] = ids[offset : offset + length]
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert pieces_by_doc[doc_id] == {
            start // 64: ids[start : start + 64] for start in range(0, len(ids), 64)
        }


@pytest.mark.parametrize("capacity_bytes", [0, 10_000])
def test_word_cache_returns_all_values_even_when_full(spark, capacity_bytes):
    cache = WordCache(spark, lambda: pc.utf8_upper, capacity_bytes)
    for words in ([], ["a", "b"], ["c", "b", "d", "a"], [], ["d", "c"]):
        actual = cache.values(pa.array(words, pa.large_string())).to_pylist()
        assert actual == [word.upper() for word in words]


def test_handles_duplicate_rows_null_ids_and_empty_input(docs_of):
    packed_rows = packing_plan(
        docs_of([(1, "a b"), (1, "a b"), (None, None)])
    ).collect()
    assert [
        [row.length for row in rows]
        for rows in collect_sequences(packed_rows, 4096).values()
    ] == [[3, 3, 1]]
    assert packing_plan(docs_of([])).collect() == []


@pytest.mark.parametrize("rare", ["\x02", "\x01"])
def test_token_ids_match_full_text_encoding_for_arbitrary_characters(docs_of, rare):
    # Fuzz input: control characters, combining accents, unusual whitespace and a special token.
    parts = [*"abZ9'.é\u0301ΣİK\u00a0\u2003\x1c😀   \n", "'s", "<|endoftext|>", rare]
    texts = [
        "".join(random.Random(size).choices(parts, k=size))
        for size in (*range(40), 30_000)
    ]
    vocab_path = vocabulary_file("word_bpe_49k.json")
    pieces_df = token_pieces(
        docs_of(list(enumerate(texts))), vocab_path, 1, 10**6
    ).orderBy("doc_id")
    encodings = Tokenizer.from_file(str(vocab_path)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = [np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces_df.collect()]
    assert actual == [[*encoding.ids, 1] for encoding in encodings]


def test_token_ids_match_full_text_encoding_for_punctuation_after_letters(docs_of):
    # Fuzz input, including combining marks that compose with the preceding character.
    parts = [
        *string.punctuation,
        *"aJst" * 5,
        "'ll",
        "\u0338",
        "\u030c",
        "<|endoftext|>",
        " ",
    ]
    texts = [
        "".join(random.Random(size).choices(parts, k=size))
        for size in (*range(60), 30_000)
    ]
    vocab_path = vocabulary_file("word_bpe_49k.json")
    pieces = token_pieces(docs_of(assign_ids(texts)), vocab_path, 1, 10**6).collect()
    encodings = Tokenizer.from_file(str(vocab_path)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    }
    assert actual == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
