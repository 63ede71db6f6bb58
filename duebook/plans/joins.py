"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from duebook.plans.frames import union_by_name

MAX_BROADCAST_KEYS = 1_000_000
_SALTS_PER_TASK = 4
_TILE_ROWS = 1_000


def lookup_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing skew join optimization.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle.
    An aggregate on the join key would run in the join's stage and pin the hot key to one task.
    Wrapping a key in a no-op expression makes Spark reshuffle the aggregate's few rows instead,
    unless they are small enough to broadcast.
    """
    return df.join(
        summary.withColumn(keys[0], greatest(keys[0], keys[0])), list(keys), how
    )


def salted_lookup_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Run a salted left :func:`lookup_join` that distributes hot keys under any session config.

    Each row is salted by a hash of its ``salt_by`` value, and the aggregate is replicated only for
    the salts that occur for each key. ``df`` is scanned twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        "salt", pmod(xxhash64(salt_by), _SALTS_PER_TASK * num_partitions)
    )
    replicated = salted.select(*keys, "salt").distinct().join(summary, list(keys))
    return lookup_join(salted, replicated, ["salt", *keys]).drop("salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Drop nearly all rows with no match in ``keys_df``, using a broadcast semi join.

    This avoids shuffling a large table for a small batch. If there are too many keys to broadcast,
    all rows are kept, so use it only before a join that drops unmatched rows anyway. Only an
    eight-byte hash of each key is broadcast, regardless of key length. ``on`` lists the key
    columns and defaults to all columns of ``keys_df``.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return df
    on = on or keys_df.columns
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in on))
    broadcast_hashes = broadcast(keys_df.select(key_hash.alias("wanted_hash")))
    return df.join(broadcast_hashes, key_hash == col("wanted_hash"), "left_semi")


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join for reports that output every matching pair.

    A key with few rows can still produce a large fan-out, which Spark cannot detect from the input
    size. Each key's pairs are therefore split into tiles of about a thousand rows from each side.
    The result also includes the per-key row counts ``left_rows`` and ``right_rows``.
    """
    key_counts = (
        union_by_name(
            [
                left.selectExpr(key, "1 AS on_left"),
                right.selectExpr(key, "1 AS on_right"),
            ]
        )
        .groupBy(key)
        .agg(count("on_left").alias("left_rows"), count("on_right").alias("right_rows"))
        .where("left_rows > 0 AND right_rows > 0")
    )

    def assign_tiles(df: DataFrame, side: str, other: str) -> DataFrame:
        side_tiles, other_tiles = (
            ceil(col(f"{s}_rows") / _TILE_ROWS) for s in (side, other)
        )
        return (
            lookup_join(df, key_counts, [key], "inner")
            .withColumn(f"{side}_tile", pmod(xxhash64(*df.columns), side_tiles) + 1)
            .withColumn(f"{other}_tile", explode(sequence(lit(1), other_tiles)))
        )

    tile_keys = [key, "left_tile", "right_tile"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    right_tiled = assign_tiles(right, "right", "left").drop("left_rows", "right_rows")
    return (
        assign_tiles(left, "left", "right")
        .repartition(num_partitions, *tile_keys)
        .join(right_tiled.hint("merge"), tile_keys)
        .drop("left_tile", "right_tile")
    )
