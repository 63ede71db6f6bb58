"""Tests that sharding preserves rows, balances shards, and shuffles uniformly and reproducibly."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, octet_length, spark_partition_id

from duebook.llm.sharding import shuffle_into_shards, write_shards
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, assign_ids, uses_python_udf


def assert_shards_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert {counts[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }
    positions = sorted((row.shard, row.slot) for row in rows)
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_shard_files_contain_each_row_once_in_slot_order(docs_of, tmp_path):
    rows = assign_ids([*EDGE_CASE_TEXTS, "x" * 1_000_000, *map(str, range(300))])
    rows += [(None, None), (None, None), rows[9]]
    docs_df = docs_of(rows, "SLOT", "key", "bucket").withColumn(
        "tags", expr("map('a', doc_id)")
    )
    sharded_df = shuffle_into_shards(
        docs_df, 7, octet_length("text"), bucket_bytes=100_000
    )
    assert not uses_python_udf(sharded_df)
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert all(
        (row.key, row.bucket, row.tags) == ("own", "own", {"a": row.doc_id})
        for row in written_rows
    )
    assert_shards_balanced_and_contiguous(written_rows, 7)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert set(np.diff(pq.ParquetFile(file).read(["slot"])["slot"])) <= {1}


def test_shuffle_order_is_uniform_and_depends_only_on_seed(spark):
    def get_shuffled_ids(num_partitions, seed):
        sharded_df = shuffle_into_shards(
            spark.range(0, 6_000, 1, num_partitions), 4, lit(8), seed
        )
        return np.array(
            [
                row_id
                for _, _, row_id in collect_sorted_rows(
                    sharded_df, "shard", "slot", "id"
                )
            ]
        )

    baseline = get_shuffled_ids(1, seed=1)
    assert (baseline == get_shuffled_ids(5, seed=1)).all()
    assert (baseline == get_shuffled_ids(1, seed=2)).mean() < 0.01
    bin_counts = np.histogram2d(baseline, np.arange(len(baseline)), bins=10)[0]
    # The 99.9th percentile of chi-squared with 81 degrees of freedom.
    assert ((bin_counts - 60) ** 2 / 60).sum() < 126
    assert (np.diff(baseline) > 0).mean() == pytest.approx(0.5, abs=0.02)


def test_heavily_duplicated_rows_do_not_skew_partitions(spark):
    skewed_df = spark.range(9_000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id")
    sharded_df = shuffle_into_shards(skewed_df, 6, lit(None)).withColumn(
        "task", spark_partition_id()
    )
    sharded_rows = sharded_df.collect()
    assert len(sharded_rows) == 9_000
    assert_shards_balanced_and_contiguous(sharded_rows, 6)
    duplicates_per_partition = Counter(
        row.task for row in sharded_rows if row.doc_id is None
    )
    assert (
        sum(duplicates_per_partition.values()) == 3_000
        and max(duplicates_per_partition.values()) < 600
    )


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(docs_of, tmp_path, count):
    sharded_df = shuffle_into_shards(docs_of(assign_ids(["a"] * count)), 5, lit(1))
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert len(written_rows) == count
    assert_shards_balanced_and_contiguous(written_rows, 5)
