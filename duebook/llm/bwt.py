"""Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array of strings.

They are built column by column, as in Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP
construction for very large collections of strings" (2016). Pass ``j`` inserts each string's suffix
of length ``j``. It reads the previous pass's file sequentially while writing the next one, and
computes the next column's insert positions in the same scan. Neither file is ever fully in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from duebook.llm.batches import sizes_to_offsets, offsets_to_parent_indices

# Start-of-string sentinel. Symbols 0-255 are bytes, and 256-511 are reserved for the caller.
START = 512
_SYMBOLS = np.arange(START + 2, dtype=np.uint16)
_NO_LIMIT = np.iinfo(np.int16).max
# A suffix is identified by the index of its preceding symbol in the concatenated symbol array.
_RECORD = np.dtype([("suffix", "<u4"), ("symbol", "<u2"), ("lcp", "<i2")])


@dataclass(frozen=True)
class SuffixBlock:
    """Consecutive rows of the suffix array. Equal suffixes are ordered by string index."""

    string: np.ndarray
    offset: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray


@dataclass(frozen=True)
class _SuffixInsertions:
    """The suffixes to insert, sorted by position (``place``), and their LCP with each neighbour."""

    place: np.ndarray
    suffix: np.ndarray
    lcp_before: np.ndarray
    lcp_after: np.ndarray

    def within(self, start: int, end: int) -> slice:
        return slice(*np.searchsorted(self.place, [start, end]))


def sorted_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    file_factory: Callable[[], BinaryIO],
    block_size: int = 2**17,
) -> Iterator[SuffixBlock]:
    """Yield all suffixes, including empty ones, in sorted order and in blocks of ``block_size``.

    String ``i`` is ``data[offsets[i]:offsets[i + 1]]``, with symbols below :data:`START`. Runtime
    scales with the total size times the longest string's length, so strings should be short.
    """
    symbols = np.insert(data.astype(np.uint16), offsets[:-1], START)
    num_strings = len(offsets) - 1
    string_starts = offsets + np.arange(num_strings + 1)
    insertions = _SuffixInsertions(
        np.arange(num_strings),
        string_starts[1:] - 1,
        *np.zeros((2, num_strings), np.int16),
    )
    with file_factory() as input_file, file_factory() as output_file:
        num_records = 0
        while len(insertions.place):
            num_records += len(insertions.place)
            builder = _InsertionBuilder(insertions)
            for start in range(0, num_records, block_size):
                records, is_new = _merge_block(
                    input_file,
                    insertions,
                    symbols,
                    start,
                    min(start + block_size, num_records),
                )
                output_file.write(records.view(np.uint8))
                builder.scan(records, is_new, start)
            insertions = builder.finish(symbols, num_strings)
            input_file, output_file = output_file, input_file
            input_file.seek(0)
            output_file.seek(0)
        parent_indices = offsets_to_parent_indices(string_starts)
        while chunk := input_file.read(block_size * _RECORD.itemsize):
            records = np.frombuffer(chunk, _RECORD)
            string_indices = parent_indices[records["suffix"]]
            suffix_offsets = records["suffix"] - string_starts[string_indices]
            yield SuffixBlock(
                string_indices, suffix_offsets, records["symbol"], records["lcp"]
            )


def _merge_block(
    input_file: BinaryIO,
    insertions: _SuffixInsertions,
    symbols: np.ndarray,
    start: int,
    end: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows ``[start, end)`` of the next file and a mask of the newly inserted rows."""
    in_block = insertions.within(start, end)
    successor_in_block = insertions.within(start - 1, end - 1)
    positions = insertions.place[in_block] - start
    is_new = np.zeros(end - start, bool)
    is_new[positions] = True
    packed = np.empty(end - start, np.uint64)
    packed[~is_new] = np.frombuffer(
        input_file.read((len(packed) - len(positions)) * packed.itemsize), "u8"
    )
    records = packed.view(_RECORD)
    records["suffix"][positions] = insertions.suffix[in_block]
    records["symbol"][positions] = symbols[insertions.suffix[in_block]]
    records["lcp"][positions] = insertions.lcp_before[in_block]
    records["lcp"][insertions.place[successor_in_block] + 1 - start] = (
        insertions.lcp_after[successor_in_block]
    )
    return records, is_new


class _InsertionBuilder:
    """Computes the next pass's insertions by scanning the blocks of the current pass.

    Suffixes preceded by the same symbol keep their relative order when it is prepended (LF
    mapping). An extended suffix's position therefore follows from its symbol's rank, and its LCP
    with a neighbour is one more than the minimum LCP between the two occurrences of the symbol.
    """

    def __init__(self, insertions: _SuffixInsertions) -> None:
        self._column = insertions
        self._rank, self._before, self._after = np.zeros(
            (3, len(insertions.place)), np.int64
        )
        self._seen = np.zeros(START + 1, np.int64)
        # Per symbol: the minimum LCP since its last occurrence (-1 if not yet seen), and the index
        # of the pending insertion, if any, whose lcp_after depends on its next occurrence.
        self._least_since, self._waiting = np.full((2, START + 1), -1)

    def scan(self, records: np.ndarray, is_new: np.ndarray, block_start: int) -> None:
        bwt = records["symbol"].copy()
        lcp = np.append(records["lcp"], np.full(2, _NO_LIMIT, np.int16))
        symbol_order = np.argsort(bwt, kind="stable")
        bucket_offsets = np.searchsorted(bwt.take(symbol_order), _SYMBOLS)

        def lcp_with_previous(sorted_indices: np.ndarray) -> np.ndarray:
            rows = symbol_order[sorted_indices]
            is_first = sorted_indices == bucket_offsets[bwt[rows]]
            min_lcp = _range_minima(
                lcp,
                np.where(is_first, 0, symbol_order[sorted_indices - 1] + 1),
                rows + 1,
            )
            return 1 + np.where(
                is_first, np.minimum(min_lcp, self._least_since[bwt[rows]]), min_lcp
            )

        block_symbols = np.flatnonzero(np.diff(bucket_offsets))
        pending_symbols = block_symbols[self._waiting[block_symbols] >= 0]
        self._after[self._waiting[pending_symbols]] = lcp_with_previous(
            bucket_offsets[pending_symbols]
        )
        self._waiting[pending_symbols] = -1

        sorted_indices = np.flatnonzero(is_new.take(symbol_order))
        new_symbols = bwt[symbol_order[sorted_indices]]
        insertion_indices = np.searchsorted(
            self._column.place, block_start + symbol_order[sorted_indices]
        )
        self._rank[insertion_indices] = (
            self._seen[new_symbols] + sorted_indices - bucket_offsets[new_symbols]
        )
        self._before[insertion_indices] = lcp_with_previous(sorted_indices)
        is_last = sorted_indices + 1 == bucket_offsets[new_symbols + 1]
        self._after[insertion_indices[~is_last]] = lcp_with_previous(
            sorted_indices[~is_last] + 1
        )
        self._waiting[new_symbols[is_last]] = insertion_indices[is_last]

        self._seen += np.diff(bucket_offsets)
        self._least_since = np.minimum(self._least_since, lcp.min())
        tail_starts = symbol_order[bucket_offsets[block_symbols + 1] - 1] + 1
        self._least_since[block_symbols] = _range_minima(
            lcp, tail_starts, np.full_like(tail_starts, len(bwt) + 1)
        )

    def finish(self, symbols: np.ndarray, num_strings: int) -> _SuffixInsertions:
        preceding_symbols = symbols[self._column.suffix]
        positions = (
            num_strings + sizes_to_offsets(self._seen)[preceding_symbols] + self._rank
        )
        active_indices = np.flatnonzero(preceding_symbols != START)
        order = active_indices[np.argsort(positions[active_indices])]
        suffixes = self._column.suffix[order] - 1
        return _SuffixInsertions(
            positions[order], suffixes, self._before[order], self._after[order]
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ranges are reversed so ``reduceat`` skips the gaps."""
    return np.minimum.reduceat(values, np.column_stack([starts, ends])[::-1].ravel())[
        ::2
    ][::-1]
