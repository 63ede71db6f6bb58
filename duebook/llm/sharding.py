"""Seeded, uniform shuffling of a table of any size into equal shards.

Uses a two-pass external shuffle. The first pass partitions rows into buckets by a seeded hash, with
enough buckets for each to fit in memory. The second runs one task per bucket, which permutes it
with Spark's ``shuffle`` function (an inside-out Fisher-Yates shuffle) and writes it. The
concatenated buckets form a uniform permutation of the table.

Rows cross the network once, and no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shuffle,
    struct,
    to_json,
    when,
    xxhash64,
)

from duebook.llm.columns import INPUT, nest_input, unnest_input
from duebook.llm.steps import repartition_for_compute
from duebook.plans.scratch import materialize

# Per-row memory overhead in a bucket, on top of the row's own size.
_ROW_OVERHEAD_BYTES = 256
# Duplicate rows share a hash. They are salted if their total size exceeds 1/N of a bucket.
_HASH_GROUPS_PER_BUCKET = 16
_COPIES_PER_BLOCK = 1024


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    row_size: Column,
    seed: int = 0,
    bucket_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add ``shard``, from 0 to ``n_shards - 1``, and ``slot``, contiguous from 0 within the shard.

    Shard row counts differ by at most one. The order depends only on row contents and the
    arguments, not on input partitioning, so task retries are deterministic.

    ``row_size`` is in bytes, with null treated as 0. There is one task per bucket, and each needs
    several times ``bucket_bytes`` of memory. Raise it towards 512 MiB for very large tables.
    Nulls are treated as ordinary values, and each duplicate row gets its own slot. Empty input
    returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_bytes = coalesce(row_size.cast("long"), lit(0)) + _ROW_OVERHEAD_BYTES
    keyed_df = nest_input(df, key=_content_hash(df, seed), weight=row_bytes)
    key_stats_df = materialize(
        keyed_df.groupBy("key").agg(
            count("*").alias("copies"), F.sum("weight").alias("weight")
        )
    )
    n_rows, total_bytes, max_duplicate_bytes = key_stats_df.selectExpr(
        "coalesce(sum(copies), 1)",
        "coalesce(sum(weight), 0)",
        "max(IF(copies > 1, weight, 0))",
    ).first()
    n_buckets = max(n_shards, math.ceil(total_bytes / bucket_bytes))

    skew_threshold = total_bytes / n_buckets / _HASH_GROUPS_PER_BUCKET
    is_hot = (col("copies") > 1) & (col("weight") > skew_threshold)
    records_df = keyed_df.select(INPUT, "key", lit(0).cast("long").alias("copy"))
    key_counts_df = key_stats_df.where(~is_hot).select(
        "key", lit(0).cast("long").alias("copy"), "copies"
    )
    if (max_duplicate_bytes or 0) > skew_threshold:
        hot_keys_df = materialize(key_stats_df.where(is_hot).select("key", "copies"))
        records_df = _salt_hot_rows(records_df, hot_keys_df)
        key_counts_df = key_counts_df.unionByName(
            _explode_copies(hot_keys_df).withColumn("copies", lit(1))
        )

    bucket = pmod(xxhash64("key", "copy"), n_buckets).cast("int").alias("bucket")
    # This unpartitioned window and the broadcast below hold only one row per second-pass task.
    bucket_offset = F.sum("held").over(Window.orderBy("bucket")) - col("held")
    bucket_counts_df = key_counts_df.groupBy(bucket).agg(F.sum("copies").alias("held"))
    offsets_df = bucket_counts_df.select("bucket", bucket_offset.alias("at"))
    shuffled_df = _shuffle_within_buckets(
        records_df.withColumn("bucket", bucket), n_buckets, seed
    )
    sharded_df = shuffled_df.join(broadcast(offsets_df), "bucket").selectExpr(
        INPUT,
        f"int((at + place) * {n_shards}L div {n_rows}L) AS shard",
        f"at + place - (shard * {n_rows}L + {n_shards - 1}) div {n_shards} AS slot",
    )
    return unnest_input(sharded_df, "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``folder`` and read it back.

    Each file contains a contiguous range of slots, in order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def _content_hash(df: DataFrame, seed: int) -> Column:
    """Hash rows with null flags and maps as JSON, as ``xxhash64`` skips nulls and rejects maps."""
    hash_inputs = []
    for i, (_, type_name) in enumerate(df.dtypes):
        column = df[i]
        hash_inputs += [
            column.isNull(),
            to_json(column) if "map<" in type_name else column,
        ]
    return xxhash64(lit(seed), *hash_inputs)


def _salt_hot_rows(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Give each copy of a hot row a distinct salt, aggregating first to avoid shuffling copies."""
    keys_df = hot_keys_df.select("key")
    counts_df = (
        df.join(keys_df, "key", "left_semi").groupBy(INPUT, "key").agg(count("*"))
    )
    salted_df = _explode_copies(counts_df.toDF(INPUT, "key", "copies"))
    return df.join(keys_df, "key", "left_anti").unionByName(salted_df)


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows numbered by ``copy``, in blocks spread across tasks."""
    last_copy = col("copies") - 1
    block_starts = sequence(lit(0), last_copy, lit(_COPIES_PER_BLOCK))
    copy_ids = sequence("block", least(col("block") + _COPIES_PER_BLOCK - 1, last_copy))
    blocks_df = repartition_for_compute(
        counts_df.withColumn("block", explode(block_starts)), "key", "block"
    )
    return blocks_df.withColumn("copy", explode(copy_ids)).drop("block", "copies")


def _shuffle_within_buckets(df: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Permute each bucket and return each record's position within it as ``place``.

    ``shuffle`` adds the partition index to its seed, so bucket n must be partition n. Sorting each
    bucket first makes the result independent of row arrival order.
    """

    def compare_by_hash(left: Column, right: Column) -> Column:
        return when(left["order"] < right["order"], -1).otherwise(
            (left["order"] > right["order"]).cast("int")
        )

    record = struct(struct("key", "copy").alias("order"), INPUT)
    sorted_records = array_sort(collect_list(record), compare_by_hash)
    return (
        df.repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .agg(shuffle(sorted_records[INPUT], seed).alias("rows"))
        .select("bucket", posexplode_outer("rows").alias("place", INPUT))
    )
