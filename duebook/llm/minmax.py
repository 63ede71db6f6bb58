"""Shingling, min-max hash signatures, and exact Jaccard similarity checks.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and
the maximum of a set under each permutation. For two sets, each value collides with probability
equal to their Jaccard similarity, so a signature needs half as many permutations as standard
MinHash. The two collisions are also negatively correlated, which reduces the estimator's variance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from duebook.llm.batches import (
    sizes_to_offsets,
    make_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)
from duebook.llm.words import LOWERCASE_TABLE, chain, shingle_hashes, split_words

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings.

    Two texts are near-duplicates if their shingle sets have a Jaccard similarity of at least
    ``percent``. Each LSH band has ``band_rows`` signature values, and the number of bands is chosen
    so that a pair exactly at the threshold shares no bucket with probability at most
    ``miss_probability``. The false negative rate is much lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_probability: float = 1e-6
    seed: int = 0

    @property
    def bands(self) -> int:
        """The number of LSH bands.

        Always even: half use minima and half use maxima, so rows within a band are independent.
        """
        band_miss_probability = max(
            1 - (self.percent / 100) ** self.band_rows, self.miss_probability
        )
        return 2 * math.ceil(math.log(self.miss_probability, band_miss_probability) / 2)

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = split_words(texts, LOWERCASE_TABLE)
        hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        starts = words.bounds[:-1]
        shingles = shingle_hashes(hashes, self.shingle_words)
        for num_words in range(1, self.shingle_words):
            short_text_starts = starts[word_counts == num_words]
            shingles[short_text_starts] = reduce(
                chain, (hashes[short_text_starts + i] for i in range(num_words))
            )
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        shingles = shingles[concat_ranges(starts, shingle_counts)].view(np.int64)
        offsets = sizes_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(offsets_to_parent_indices(offsets), shingles)
        return make_list_array(
            sizes_to_offsets(distinct_mask)[offsets], shingles[distinct_mask]
        )

    def signatures(self, sets: pa.ListArray) -> np.ndarray:
        """Return the signature matrix, one column per set: per-permutation minima, then maxima."""
        offsets = sets.offsets.to_numpy()
        nonempty_idx = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_idx].astype(np.int64)
        values = sets.values.to_numpy()
        values = (values >> 32).astype(np.uint32)
        num_permutations = self.bands * self.band_rows // 2
        permutations = np.random.default_rng(self.seed).integers(
            0, 2**32, (num_permutations, 2), np.uint32
        )
        extrema = np.zeros((2, num_permutations, len(sets)), np.uint64)
        permuted = np.empty_like(values)
        for i, (multiplier, increment) in enumerate(permutations):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            extrema[0, i, nonempty_idx] = np.minimum.reduceat(permuted, starts)
            extrema[1, i, nonempty_idx] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * num_permutations, len(sets))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return a :data:`SKETCH_SCHEMA` struct for each text.

        It holds the shingle set's size, its 128-bit fingerprint, and one LSH bucket per band.
        """
        sets = self.shingle_sets(texts)
        offsets = sets.offsets.to_numpy()
        values = sets.values.to_numpy()
        banded_signatures = self.signatures(sets).reshape(
            self.bands, self.band_rows, len(sets)
        )
        band_ids = np.arange(1, self.bands + 1, dtype=np.uint64)[:, None]
        buckets = (
            reduce(chain, banded_signatures.swapaxes(0, 1), band_ids)
            .T.ravel()
            .view(np.int64)
        )
        digests = [
            xxhash.xxh3_128_digest(values[start:end])
            for start, end in pairwise(offsets)
        ]
        return make_struct_array(
            n_shingles=np.diff(offsets).astype(np.int64),
            fingerprint=pa.array(digests, pa.binary()),
            buckets=make_list_array(np.arange(len(sets) + 1) * self.bands, buckets),
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return edges from each ``component`` to the smallest component id it is connected to.

        The tile's sets, typically a few hundred, are compared by exact Jaccard similarity. At most
        one edge is emitted per set, regardless of how many pairs are similar.
        """
        component_ids = tile["component"].to_numpy()
        sets = tile["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        intersections = _intersection_sizes(
            sets.flatten().to_numpy(), sizes, component_ids
        )
        adjacency = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        adjacency |= component_ids[:, None] == component_ids
        roots = component_ids
        while (
            (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
            < roots
        ).any():
            roots = new_roots
        return pa.table(
            {
                "node": component_ids[roots < component_ids],
                "root": roots[roots < component_ids],
            }
        )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, component_ids: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between sets in different components using a matrix product."""
    order = np.argsort(shingles)
    set_idx = offsets_to_parent_indices(sizes_to_offsets(sizes))[order]
    is_run_start = run_start_mask(shingles[order])
    shingle_ids = np.cumsum(is_run_start) - 1
    is_cross_component = np.zeros(len(shingles), bool)
    is_cross_component[
        shingle_ids[run_start_mask(component_ids[set_idx]) & ~is_run_start]
    ] = True
    set_idx = set_idx[is_cross_component[shingle_ids]]
    column_idx = np.cumsum(is_run_start[is_cross_component[shingle_ids]]) - 1

    intersections = np.zeros((len(sizes), len(sizes)))
    num_columns = int(is_cross_component.sum())
    chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(column_idx, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[set_idx[chunk], column_idx[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
