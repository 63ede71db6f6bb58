"""Bin packing of pieces into fixed-length sequences, with per-partition optimality bounds.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. Dual feasible functions give a lower bound on its sequence count; a partition that
reaches the bound is provably optimal and is not repacked. Partitions with an optimality gap go
through exchange rounds: small groups of partitions pool and repack the pieces from their
underfilled sequences, then redistribute the result if it uses fewer sequences.

Packing uses only row ids and lengths. The full rows are joined to their placements once at the end.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from duebook.llm.columns import nest_input, unnest_input
from duebook.plans.frames import union_by_name
from duebook.plans.scratch import materialize, materialize_with_count

_PLACEMENT_SCHEMA = (
    "row long, length long, pack_partition long, sequence_id long, offset long,"
    " partition_sequences long, partition_bound long"
)
_HAS_GAP = "partition_sequences > partition_bound"
_PARTITIONS_PER_EXCHANGE = 4
_ROUNDING_ORDERS = np.arange(1, 21)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 50_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign each row to a sequence whose total ``length`` is at most ``capacity``.

    Adds an arbitrary ``sequence_id`` and an ``offset``, with pieces laid out contiguously from 0.
    Also adds ``pack_partition``, its sequence count ``partition_sequences``, and
    ``partition_bound``, a lower bound for any packing of that partition's pieces. Exchange rounds
    stop when fewer than two partitions have an optimality gap, when a round makes no improvement,
    or after ``max_exchanges`` rounds.

    Rows are hash-partitioned on a generated row id, about ``pieces_per_partition`` per partition,
    which avoids key skew and gives duplicate rows separate placements. A null length is treated as
    0, and an out-of-range length raises an error. Empty input returns no rows.
    """
    length = coalesce(col("length").cast("long"), lit(0))
    validated_length = when(length.between(0, capacity), length).otherwise(
        raise_error(f"a piece's length must lie between 0 and {capacity}")
    )
    indexed_pieces, num_pieces = materialize_with_count(
        nest_input(pieces, row=monotonically_increasing_id(), length=validated_length)
    )
    partition_id = pmod(
        xxhash64("row"), max(math.ceil(num_pieces / pieces_per_partition), 1)
    )
    placements = materialize(
        indexed_pieces.select("row", "length", partition_id.alias("pack_partition"))
        .groupBy("pack_partition")
        .applyInArrow(
            lambda partition: _pack_partition(partition, capacity), _PLACEMENT_SCHEMA
        )
    )
    placements = _reduce_optimality_gaps(placements, capacity, max_exchanges).drop(
        "length"
    )
    return unnest_input(indexed_pieces.join(placements, "row"), *placements.columns[1:])


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and each piece's position."""
    sorted_parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _reduce_optimality_gaps(
    placements: DataFrame, capacity: int, max_exchanges: int
) -> DataFrame:
    optimal_placements = []
    prev_num_sequences = math.inf
    for attempt in range(max_exchanges):
        summary = _summarize_packing(placements)
        if summary.gaps < 2 or summary.sequences >= prev_num_sequences:
            break
        prev_num_sequences = summary.sequences_with_gap
        optimal_placements.append(placements.where(f"NOT {_HAS_GAP}"))
        num_groups = math.ceil(summary.gaps / _PARTITIONS_PER_EXCHANGE)
        placements = materialize(
            placements.where(_HAS_GAP)
            .groupBy(pmod(xxhash64("pack_partition", lit(attempt)), num_groups))
            .applyInArrow(
                lambda partitions: _repack_partitions(partitions, capacity),
                _PLACEMENT_SCHEMA,
            )
        )
    return union_by_name([*optimal_placements, placements])


def _summarize_packing(placements: DataFrame) -> Row:
    partition_stats = placements.select(
        "pack_partition", "partition_sequences", "partition_bound"
    )
    return (
        partition_stats.distinct()
        .selectExpr(
            f"count_if({_HAS_GAP}) AS gaps",
            "sum(partition_sequences) AS sequences",
            f"sum(partition_sequences) FILTER (WHERE {_HAS_GAP}) AS sequences_with_gap",
        )
        .first()
    )


def _pack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    placements = {name: partition[name].to_numpy() for name in partition.column_names}
    sequence_ids, offsets = best_fit_decreasing(
        placements["row"], placements["length"], capacity
    )
    return _with_packing_bounds(
        {**placements, "sequence_id": sequence_ids, "offset": offsets}, capacity
    )


def _repack_partitions(partitions: pa.Table, capacity: int) -> pa.Table:
    placements = {
        name: partitions[name].to_numpy().copy() for name in partitions.column_names
    }
    sequence_idx = np.unique(placements["sequence_id"], return_inverse=True)[1]
    is_underfilled = np.bincount(sequence_idx, placements["length"]) < capacity
    repack_mask = is_underfilled[sequence_idx]
    sequence_ids, offsets = best_fit_decreasing(
        placements["row"][repack_mask], placements["length"][repack_mask], capacity
    )
    new_sequences, new_sequence_idx = np.unique(sequence_ids, return_inverse=True)
    if len(new_sequences) >= is_underfilled.sum():
        return partitions
    partition_ids = np.unique(placements["pack_partition"])
    placements["pack_partition"][repack_mask] = partition_ids[
        new_sequence_idx % len(partition_ids)
    ]
    placements["sequence_id"][repack_mask], placements["offset"][repack_mask] = (
        sequence_ids,
        offsets,
    )
    return _with_packing_bounds(placements, capacity)


def _with_packing_bounds(placements: dict[str, np.ndarray], capacity: int) -> pa.Table:
    sequence_counts, lower_bounds = np.empty((2, len(placements["row"])), np.int64)
    for partition_id in np.unique(placements["pack_partition"]):
        in_partition = placements["pack_partition"] == partition_id
        sequence_counts[in_partition] = len(
            np.unique(placements["sequence_id"][in_partition])
        )
        lower_bounds[in_partition] = lower_bound(
            placements["length"][in_partition], capacity
        )
    return pa.table(
        {
            **placements,
            "partition_sequences": sequence_counts,
            "partition_bound": lower_bounds,
        }
    )


def best_fit_decreasing(
    row_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id (the row id of the sequence's first piece) and offset.

    Pieces are placed longest first, each in the sequence with the least free space that fits it.
    Bit ``r`` of ``space_bitmap`` is set while some sequence has exactly ``r`` free positions, so
    finding the best fit takes a single bit shift.
    """
    sequence_ids, offsets = np.empty((2, len(row_ids)), np.int64)
    sequences_by_space = defaultdict(list)
    space_bitmap = 0
    order = np.lexsort((row_ids, -lengths))
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_bitmap := space_bitmap >> length:
            free_space = length + (fit_bitmap & -fit_bitmap).bit_length() - 1
            sequence_id = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                space_bitmap ^= 1 << free_space
        else:
            free_space = capacity
            sequence_id = row_ids[piece_idx]
        sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, capacity - free_space
        sequences_by_space[free_space - length].append(sequence_id)
        space_bitmap |= 1 << (free_space - length)
    return sequence_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    A dual feasible function transforms lengths so that any pieces that fit in one sequence still
    fit, so the transformed total also bounds the sequence count. This returns the tightest bound
    from two families in Fekete and Schepers, "New classes of fast lower bounds for bin packing
    problems" (2001). The first ignores lengths below a threshold and counts a full sequence for
    each piece that leaves less free space than that. The second rounds down to multiples of 1 / k.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cum_lengths, cum_counts = (
        np.append(0, np.cumsum(values)) for values in (sizes * counts, counts)
    )
    thresholds = np.arange((capacity + 1) // 2 + 1)
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    threshold_totals = (
        cum_lengths[large_start]
        - cum_lengths[small_end]
        + capacity * (cum_counts[-1] - cum_counts[large_start])
    )

    k = _ROUNDING_ORDERS[:, None]
    quotient, remainder = np.divmod((k + 1) * sizes, capacity)
    rounded_totals = np.where(remainder == 0, k * sizes, quotient * capacity) @ counts
    bounds = np.append(
        -(-threshold_totals // capacity), -(-rounded_totals // (capacity * k[:, 0]))
    )
    return max(int(bounds.max()), min(len(lengths), 1))
