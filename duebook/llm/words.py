"""Vectorized word splitting and shingling for text batches, avoiding a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from duebook.llm.batches import sizes_to_offsets, from_raw_bytes, to_raw_bytes

_ASCII_LETTERS = string.ascii_letters.encode()
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(allowed_ascii: bytes) -> bytes:
    return bytes(
        b if b >= 128 or b in allowed_ascii else ord(" ") for b in range(256)
    ).lower()


# Byte translation tables for split_words. All lowercase A-Z; the last two also replace ASCII
# characters outside their character set with spaces.
LOWERCASE_TABLE = bytes(range(256)).lower()
LOWERCASE_LETTERS_TABLE = _build_translation_table(_ASCII_LETTERS)
LOWERCASE_ALPHANUMERICS_TABLE = _build_translation_table(
    _ASCII_LETTERS + string.digits.encode()
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of the word at each position."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.ids
        ]


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """Split texts on ASCII whitespace after applying the optional byte translation ``table``."""
    if table:
        data, offsets = to_raw_bytes(texts)
        texts = from_raw_bytes(
            data.tobytes().translate(table), offsets, pa.large_string()
        )
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = word_lists.value_lengths().fill_null(0).to_numpy()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(word_counts)
    )


def chain(so_far: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence's running 64-bit hash with its next element."""
    return (so_far ^ (so_far >> np.uint64(32))) * _GOLDEN_RATIO + following


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash the ``shingle_size`` words starting at each position.

    Hashes of shingles that extend past the end of a text are invalid.
    """
    hashes = word_hashes
    for offset in range(1, shingle_size):
        hashes = chain(hashes, np.roll(word_hashes, -offset))
    return hashes


class WordCache:
    """Cache the results of an expensive per-word function across tasks in each Python worker.

    ``compute_factory`` is called once per worker and returns the function, which maps an array of
    words to an array of values. The cache fills up to ``capacity_bytes`` and never evicts, since
    frequent words tend to appear early. Misses are recomputed, so caching never affects results.
    """

    def __init__(
        self,
        spark: SparkSession,
        compute_factory: Callable[[], Callable[[pa.Array], pa.Array]],
        capacity_bytes: int = 48 * 2**20,
    ) -> None:
        # A worker retains its copy of a broadcast value for as long as its tasks reference it.
        self._per_worker = spark.sparkContext.broadcast({})
        self._prepare = compute_factory
        self._capacity_bytes = capacity_bytes

    def values(self, unique_words: pa.Array) -> pa.Array:
        """Return the value for each of ``unique_words``, computing any cache misses."""
        cache = self._per_worker.value
        if not cache:
            compute = self._prepare()
            cache.update(
                compute=compute, words=unique_words, values=compute(unique_words)
            )
        input_positions = (
            pc.index_in(cache["words"], value_set=unique_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_positions >= 0)
        miss_positions = np.delete(
            np.arange(len(unique_words)), input_positions[hit_indices]
        )
        new_words = unique_words.take(miss_positions)
        new_values = cache["compute"](new_words)
        results = pa.concat_arrays([cache["values"].take(hit_indices), new_values])
        if cache["words"].nbytes + cache["values"].nbytes < self._capacity_bytes:
            cache.update(
                words=pa.concat_arrays([cache["words"], new_words]),
                values=pa.concat_arrays([cache["values"], new_values]),
            )
        return results.take(
            np.argsort(np.concatenate([input_positions[hit_indices], miss_positions]))
        )
