"""Tests for the skew-resistant primitives against native windows and brute-force references."""

from __future__ import annotations

import itertools
import os
import re
import time
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    xxhash64,
)

from duebook.plans import joins, windows
from duebook.plans.components import find_linked_groups
from duebook.plans.concurrency import run_concurrently
from duebook.plans.matching import match_in_order
from duebook.plans.scratch import (
    CHECKPOINT_DIR,
    materialize,
    new_scratch_folder,
    scratch_scope,
)
from duebook.plans.similarity import match_within_one_edit
from tests.brute_force import (
    edit_distance,
    allocate_in_order,
    find_connected_components,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, collect_sorted_values


def _make_skewed_rows(spark):
    """Build data with a third of the rows in one group, tied timestamps, and nulls in `at` and `mark`."""
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 'hot \"é\\\\', string(pmod(hash(id), IF(id % 3 = 1, 4, 300)))) AS team",
        "IF(id % 7 = 0, NULL, TIMESTAMP_NTZ '2026-03-08 02:30:00'"
        " + make_dt_interval(0, 0, 0, pmod(hash(id, 1), 5) * 0.000001)) AS at",
        "id",
        "CAST(pmod(hash(id, 2), 1000) / 100 - 3 AS decimal(18,2)) AS amount",
        "IF(id % 401 = 0, id, NULL) AS mark",
    )


@pytest.mark.parametrize("slice_rows", [3, 700, 5000])
@pytest.mark.parametrize("groups", [["team"], []])
def test_sliced_measures_match_native_window(spark, configure, groups, slice_rows):
    configure({windows.MIN_SLICE_ROWS: slice_rows})
    df = _make_skewed_rows(spark)
    amount = col("amount")
    actual = windows.with_window_measures(
        df,
        groups,
        ["at", "id"],
        position=windows.row_number(),
        running=windows.running_sum(amount),
        whole=windows.group_sum(amount),
        latest=windows.last_non_null(col("mark")),
        previous=windows.lag(col("id")),
        following=windows.lead(col("id")),
    )
    group_window = Window.partitionBy(*groups)
    ordered_window = group_window.orderBy("at", "id")
    expected = df.select(
        "*",
        row_number().over(ordered_window),
        F.sum(amount).over(ordered_window),
        F.sum(amount).over(group_window),
        last("mark", True).over(ordered_window),
        lag("id").over(ordered_window),
        lead("id").over(ordered_window),
    )
    assert_same_rows(actual, collect_sorted_rows(expected))


def test_skewed_group_is_split_across_tasks(spark, configure, tiny_slices):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered = windows.with_window_measures(
        _make_skewed_rows(spark), ["team"], ["id"], n=windows.row_number()
    )
    rows = collect_sorted_rows(numbered, "team", "n", spark_partition_id())
    partition_ids = [
        partition_id for team, _, partition_id in rows if team.startswith("hot")
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_planning_is_fast_at_max_slice_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": 4096, windows.MIN_SLICE_ROWS: 2})
    numbered = windows.with_window_measures(
        spark.range(1, 40_000), [], ["id"], n=windows.row_number()
    )
    start_time = time.monotonic()
    assert numbered.where("n != id").count() == 0
    assert time.monotonic() - start_time < 120


def test_fifo_matching_equals_sequential_allocation(spark, tiny_slices):
    rng = Random(3)
    items = [
        (
            rng.choice([0, 0, rng.randrange(40)]),
            rng.random() < 0.4,
            n,
            rng.randint(1, 6),
        )
        for n in range(400)
    ]
    expected = [
        (group, *allocation)
        for group in range(40)
        for allocation in allocate_in_order(
            *(
                [item[2:] for item in items if item[:2] == (group, is_source)]
                for is_source in (True, False)
            )
        )
    ]
    df = spark.createDataFrame(
        items, "team int, is_source boolean, item_id long, amount int"
    )
    assert_same_rows(match_in_order(df, ["team"], ["item_id"]), expected)


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    rng = Random(4)
    shuffled = rng.sample(range(1000, 1070), 70)
    memberships = [
        *((node + step, f"rising {node}") for node in range(70) for step in (0, 1)),
        *(
            (node, f"mixed {pair}")
            for pair in itertools.pairwise(shuffled)
            for node in pair
        ),
        *((node, "crowd") for node in range(2000, 2300)),
        *((rng.randrange(3000, 3200), str(rng.randrange(150))) for _ in range(250)),
    ]
    components = find_linked_groups(
        spark.createDataFrame(memberships, "node long, link string"), ["link"]
    )
    assert_same_rows(
        components,
        [
            (n, root)
            for n, root in find_connected_components(memberships).items()
            if n != root
        ],
    )


def test_finds_all_pairs_within_edit_distance_one(spark):
    texts = [
        "".join(word)
        for size in range(5)
        for word in itertools.product("abc", repeat=size)
    ]
    df = spark.createDataFrame([(text,) for text in texts * 2], "text string")
    pairs = ((a, b, edit_distance(a, b)) for a, b in itertools.product(texts, repeat=2))
    assert_same_rows(
        match_within_one_edit(df, df), [pair for pair in pairs if pair[2] <= 1]
    )


def test_tiled_join_emits_each_pair_once_across_multiple_tasks(spark):
    left = spark.range(2100).selectExpr("IF(id < 2, NULL, 'k') AS key", "id AS a")
    right = spark.range(1100).selectExpr(
        "IF(id < 3, string(id), 'k') AS key", "id AS b"
    )
    checksum_aggs = [count("*"), bit_xor(xxhash64("a", "b"))]
    tiled = joins.tiled_join(left, right, "key").withColumn(
        "task", spark_partition_id()
    )
    assert collect_sorted_rows(tiled.agg(*checksum_aggs)) == collect_sorted_rows(
        left.join(right, "key").agg(*checksum_aggs)
    )
    assert tiled.select("task").distinct().count() > 1


def test_prefilter_depends_on_key_count_not_table_size(spark):
    for df in (spark.range(5), spark.range(5_000_000)):
        assert collect_sorted_values(
            joins.prefilter_by_keys(df, spark.range(2)), "id"
        ) == [0, 1]
        assert (
            joins.prefilter_by_keys(df, spark.range(joins.MAX_BROADCAST_KEYS + 1)) is df
        )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    root = spark.conf.get(CHECKPOINT_DIR)
    unscoped_df = materialize(spark.range(3))
    entries_before = set(os.listdir(root))
    with scratch_scope():
        run_concurrently(
            spark, lambda: materialize(unscoped_df), lambda: materialize(unscoped_df)
        )
        assert len(os.listdir(root)) == len(entries_before) + 2
    assert set(os.listdir(root)) == entries_before
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=re.escape(CHECKPOINT_DIR)):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
