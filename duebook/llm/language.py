"""Language identification using unigram models marginalised over all segmentations.

Each language assigns a probability to every subword piece in a fixed, public byte-level vocabulary.
A text's likelihood is the product of its piece probabilities, summed over all segmentations, which
the forward algorithm computes in a single pass. The probabilities are trained with expectation
maximisation (Kudo, "Subword Regularization", 2018); the vocabulary itself is never updated.

Texts are normalised to lowercase words, each with a leading space. Pieces never cross a word
boundary, so the likelihood factorises over words: training runs on word counts, and inference
scores each distinct word once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, struct, when, xxhash64

from duebook.llm.batches import (
    iter_chunk_slices,
    chunked_text_udf,
    offsets_to_parent_indices,
    to_raw_bytes,
    run_start_mask,
    make_struct_array,
)
from duebook.llm.columns import with_struct_fields
from duebook.llm.words import LOWERCASE_LETTERS_TABLE, WordCache, Words, split_words
from duebook.plans.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_SMOOTHING = 0.01
# Size budget per lattice, measured as word bytes times the number of languages.
_LATTICE_CELLS = 2**19
_TEXT_CELLS = 2**24

# One entry per depth: node keys (``parent * 256 + byte``) and the id of the piece ending at each
# node, or -1 if there is none.
Trie = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has shape (pieces, languages)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: Trie


def read_pieces(rank_file: Path) -> list[bytes]:
    """Read the vocabulary pieces from a ``tiktoken`` rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(rank_file).read_bytes().splitlines()
    ]


def train_language_model(
    labelled_docs: DataFrame,
    pieces: list[bytes],
    docs_per_language: int | None = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows where either is null.

    Languages with more than ``docs_per_language`` rows are downsampled by text hash to roughly that
    many whole documents; None disables sampling. Priors are computed before sampling. Only expected
    piece counts are collected to the driver: at most vocabulary size times ``MAX_LANGUAGES``.
    """
    spark = labelled_docs.sparkSession
    labelled_docs = labelled_docs.select("text", "lang").dropna()
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    trie, vocab_size = build_trie(pieces)
    languages = list(doc_counts)
    priors = np.array(list(doc_counts.values()), float)
    log_probabilities = np.full((vocab_size, len(doc_counts)), -np.log(vocab_size))
    if not doc_counts:
        return LanguageModel(languages, priors, log_probabilities, trie)

    language_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
    examples = labelled_docs.select("text", language_idx.alias("language"))
    if docs_per_language is not None:
        doc_count = lit(list(doc_counts.values()))[col("language")]
        examples = examples.where(pmod(xxhash64("text"), doc_count) < docs_per_language)
    word_counts = materialize(
        examples.mapInArrow(_count_words, "language long, word string, uses long")
        .groupBy("language", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    for _ in range(iterations):
        broadcast_model = spark.sparkContext.broadcast((trie, log_probabilities))
        expected_counts = (
            word_counts.mapInArrow(
                partial(_expected_piece_counts, model=broadcast_model),
                "cell long, uses double",
            )
            .groupBy("cell")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        broadcast_model.unpersist()
        counts = np.full(log_probabilities.shape, _SMOOTHING)
        counts.flat[expected_counts["cell"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        log_probabilities = np.log(counts / counts.sum(axis=0))
    return LanguageModel(
        languages, np.log(priors / priors.sum()), log_probabilities, trie
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each ``text``, and its posterior ``score``.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Ties are broken by language sort order. Only ``text`` is read, duplicate
    rows get the same prediction, and no shuffle is required.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return with_struct_fields(docs, undetermined)
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        (model.trie, model.log_probabilities)
    )
    word_cache = WordCache(
        spark, lambda: partial(word_likelihoods, *broadcast_model.value)
    )
    predict_fn = partial(
        _predict,
        memo=word_cache,
        languages=model.languages,
        log_priors=model.log_priors,
    )
    chunk_bytes = _TEXT_CELLS // max(len(model.languages), 4)
    predict_udf = chunked_text_udf(
        predict_fn, "lang_pred string, score double", chunk_bytes
    )
    has_letter = col("text").rlike(r"\p{L}")
    return with_struct_fields(
        docs, when(has_letter, predict_udf("text")).otherwise(undetermined)
    )


def build_trie(pieces: list[bytes]) -> tuple[Trie, int]:
    """Build a trie of all single bytes and the pieces that can occur within a word.

    Returns the trie and the number of pieces it contains.
    """
    vocab = {piece for piece in pieces if piece and b" " not in piece[1:]}
    vocab |= {bytes([byte]) for byte in range(256)}
    piece_to_id = {piece: i for i, piece in enumerate(sorted(vocab))}
    trie, parents, depth = [], {b"": 0}, 1
    while vocab := {piece for piece in vocab if len(piece) >= depth}:
        nodes = sorted({piece[:depth] for piece in vocab})
        keys = [parents[node[:-1]] * 256 + node[-1] for node in nodes]
        trie.append(
            (
                np.array(keys, np.int32),
                np.array([piece_to_id.get(node, -1) for node in nodes]),
            )
        )
        parents, depth = {node: i for i, node in enumerate(nodes)}, depth + 1
    return trie, len(piece_to_id)


class _Lattice:
    """Segmentation lattice for a batch of words, with one edge per piece occurrence."""

    def __init__(self, trie: Trie, words: pa.Array) -> None:
        word_bytes, offsets = to_raw_bytes(words)
        data = np.insert(word_bytes, offsets, ord(" "))
        offsets = offsets + np.arange(len(offsets))
        starts = np.arange(offsets[-1])
        nodes = np.zeros(offsets[-1], np.int32)
        edges = []
        for depth, (keys, piece_ids) in enumerate(trie):
            lookup_keys = pa.array(nodes * 256 + data[starts + depth])
            nodes = (
                pc.index_in(lookup_keys, value_set=pa.array(keys))
                .fill_null(-1)
                .to_numpy()
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            is_terminal = piece_ids[nodes] >= 0
            edges.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + depth + 1,
                    piece_ids[nodes[is_terminal]],
                )
            )
        starts, ends, self.piece = map(np.concatenate, zip(*edges))
        self.word = offsets_to_parent_indices(offsets)[starts]
        self.source, self.target = starts + self.word, ends + self.word
        state_offsets = offsets + np.arange(len(offsets))
        self.first = state_offsets[:-1]
        self.last = state_offsets[1:] - 1
        self._size = state_offsets[-1]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log total weight of all paths from the start of the word to each state."""
        return self._sweep(
            self.source, self.target, self.target - self.first[self.word], weights
        )

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log total weight of all paths from each state to the end of the word."""
        return self._sweep(
            self.target, self.source, self.last[self.word] - self.source, weights
        )

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        step: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Accumulate path weights in log space, one byte per step, vectorised across all words."""
        order = np.argsort(step * self._size + target)
        state_scores = np.zeros((self._size, *weights.shape[1:]))
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(step[order])), len(order)]
        ):
            edges = order[start:end]
            target_states = target[edges]
            run_starts = np.flatnonzero(run_start_mask(target_states))
            path_scores = state_scores.take(source[edges], axis=0) + weights.take(
                edges, axis=0
            )
            state_scores[target_states[run_starts]] = np.logaddexp.reduceat(
                path_scores, run_starts
            )
        return state_scores


def word_likelihoods(
    trie: Trie, log_probabilities: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return a list of per-language log-likelihoods for each word."""
    num_languages = log_probabilities.shape[1]
    lattices = (
        _Lattice(trie, words[chunk])
        for chunk in iter_chunk_slices(words, _LATTICE_CELLS // num_languages)
    )
    scores = [
        lattice.forward(log_probabilities.take(lattice.piece, axis=0))[lattice.last]
        for lattice in lattices
    ]
    return pa.FixedSizeListArray.from_arrays(
        np.concatenate(scores).ravel(), num_languages
    )


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LOWERCASE_LETTERS_TABLE)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], 4 * 2**20):
            words = _split_lowercase_words(batch["text"][chunk])
            language_idx = np.repeat(
                batch["language"][chunk].to_numpy(), np.diff(words.bounds)
            )
            keys = words.ids.astype(np.int64) * MAX_LANGUAGES + language_idx
            keys, counts = np.unique(keys, return_counts=True)
            word_strings = words.vocabulary.take(keys // MAX_LANGUAGES).cast(
                pa.string()
            )
            yield pa.record_batch(
                {"language": keys % MAX_LANGUAGES, "word": word_strings, "uses": counts}
            )


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the expected counts per (piece, language) over a partition's words (the E-step)."""
    trie, log_probabilities = model.value
    expected_counts = np.zeros(log_probabilities.size)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["word"], _LATTICE_CELLS // 4):
            lattice = _Lattice(trie, batch["word"][chunk])
            language_idx = batch["language"][chunk].to_numpy()[lattice.word]
            word_counts = batch["uses"][chunk].to_numpy()[lattice.word]
            flat_idx = lattice.piece * log_probabilities.shape[1] + language_idx
            weights = log_probabilities.ravel()[flat_idx]
            log_alpha = lattice.forward(weights)
            log_beta = lattice.backward(weights)
            edge_scores = log_alpha[lattice.source] + weights + log_beta[lattice.target]
            np.add.at(
                expected_counts,
                flat_idx,
                word_counts
                * np.exp(edge_scores - log_alpha[lattice.last][lattice.word]),
            )
    flat_idx = np.flatnonzero(expected_counts)
    yield pa.record_batch({"cell": flat_idx, "uses": expected_counts[flat_idx]})


def _predict(
    texts: pa.Array, memo: WordCache, languages: list[str], log_priors: np.ndarray
) -> pa.Array:
    words = _split_lowercase_words(texts)
    word_scores = (
        memo.values(words.vocabulary).flatten().to_numpy().reshape(-1, len(languages))
    )
    text_idx = offsets_to_parent_indices(words.bounds)
    log_likelihoods = [
        np.bincount(text_idx, column.take(words.ids), len(texts))
        for column in word_scores.T
    ]
    scores = np.stack(log_likelihoods, axis=1) + log_priors
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return make_struct_array(
        lang_pred=pa.array(languages).take(scores.argmax(axis=1)), score=posterior
    )
