"""Vectorised work on the texts inside a task: Arrow in, Arrow out, a bounded chunk at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def chunked_text_udf(
    kernel: Callable[..., pa.Array], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that applies ``kernel`` to chunks of about ``chunk_bytes`` of whole texts.

    Its first argument is the text, which the kernel gets with null as empty. Further arguments are
    cut into the same chunks. The kernel returns one value per text.

    Unless the session has its own limit on Arrow batches, it is given a small one. Spark's default
    leaves hundreds of megabytes of buffers outside the heap, in the JVM and in every worker.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, _BATCH_BYTES)

    def apply(*columns: pa.Array) -> pa.Array:
        texts = columns[0].cast(pa.large_string()).fill_null("")
        arguments = (texts, *columns[1:])
        results = [
            kernel(*(of[rows] for of in arguments))
            for rows in iter_chunk_slices(texts, chunk_bytes)
        ]
        # Workers outlive their tasks, and would otherwise keep the most that any of them needed.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return pa.concat_arrays(results)

    apply.__name__ = getattr(kernel, "func", kernel).__name__.lstrip("_")
    return arrow_udf(apply, schema)


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Consecutive slices that exceed ``chunk_bytes`` by less than their last text."""
    chunk_of = to_raw_bytes(texts)[1][:-1] // chunk_bytes
    cuts = np.flatnonzero(np.diff(chunk_of)) + 1
    return (slice(low, high) for low, high in pairwise([0, *cuts.tolist(), len(texts)]))


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each text in them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_raw_bytes(
    data: bytes | np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of :func:`raw_bytes`, for a large string or large binary ``kind``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches begins, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For every element, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks the first element, and each that differs from the one before in any of ``keys``."""
    heads = np.ones(len(keys[0]), bool)
    heads[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return heads


def union_spans(
    owner: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each owner's spans that overlap or touch. All lie on one line, sorted by start."""
    reach = np.maximum.accumulate(ends)
    opens = run_start_mask(owner)
    opens[1:] |= starts[1:] > reach[:-1]
    return owner[opens], starts[opens], reach[np.roll(opens, -1)]


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def group_into_lists(
    owner: np.ndarray, count: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """One list for each of ``count`` owners, from values that are sorted by owner."""
    return make_list_array(
        sizes_to_offsets(np.bincount(owner, minlength=count)), values
    )
