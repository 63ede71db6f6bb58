"""Near-duplicate detection using LSH on min-max hash signatures, with exact verification.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are
candidates, and buckets with the same minimum node id are merged into a *candidate group* (the
``crowd`` column). Each group is split into blocks of bounded size, and a task compares the full
shingle sets in a pair of blocks, called a *tile*. Candidate pairs are never materialised as rows:
each tile emits only the edges needed to connect its nodes.

For a large group, the first pass arranges the blocks in a ring and compares adjacent ones. This
takes linear time and connects a cluster of true near-duplicates. If multiple components remain, an
exact bound prunes nodes that share only boilerplate, and nodes outside the largest component are
compared with all remaining nodes. Bucket sizes are therefore never capped, and the cost is
quadratic only when many texts fall just below the similarity threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from duebook.llm.batches import chunked_text_udf
from duebook.llm.columns import expand_struct, nest_input, row_key, unnest_input
from duebook.llm.minmax import SKETCH_SCHEMA, SimilarityConfig
from duebook.llm.steps import repartition_for_compute, releasing_shuffles
from duebook.plans.components import find_connected_components
from duebook.plans.joins import lookup_join, prefilter_by_keys
from duebook.plans.scratch import materialize, materialize_with_count

# Nodes with more shingles than this use proportionally more of a block's capacity.
_SHINGLES_PER_SLOT = 1024
# With this many blocks or fewer, every pair of blocks is adjacent on the ring.
_MAX_COMPLETE_RING_BLOCKS = 3


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 256,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    ``component_id`` is the smallest ``doc_id`` in the component, and ``kept`` is true when it
    equals the row's own id.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared as 64-bit
    hashes. Null texts and texts without words never match. Rows with duplicate ids are evaluated
    independently on their own text, and null ids sort last. Other columns are ignored.
    """
    return _with_representatives(docs, similarity, block_nodes).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 256,
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest ``doc_id`` and preserving all columns.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    representatives = _with_representatives(docs, similarity, block_nodes).where(
        "row_key = leader.row_key"
    )
    distinct_docs = nest_input(docs, row_key=row_key()).dropDuplicates(["row_key"])
    return unnest_input(
        distinct_docs.join(
            representatives.select("row_key").distinct(), "row_key", "left_semi"
        )
    )


def _with_representatives(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return each row's id, key, shingle count and cluster representative (``leader``)."""
    texts = docs.select("doc_id", row_key().alias("row_key"), "text")
    doc_sort_key = struct(isnull("doc_id").alias("unnumbered"), "doc_id", "row_key")
    sketch_udf = chunked_text_udf(similarity.sketches, SKETCH_SCHEMA)
    with releasing_shuffles(docs.sparkSession):
        sketches = materialize(
            texts.select("doc_id", "row_key", expand_struct(sketch_udf("text")))
        )
        nodes = materialize(
            sketches.where("n_shingles > 0")
            .groupBy("fingerprint", "n_shingles")
            .agg(F.min(doc_sort_key).alias("first"), first("buckets").alias("buckets"))
            .withColumn("node", monotonically_increasing_id())
        )
        roots = _find_components(nodes, texts, similarity, block_nodes)
        node_components = materialize(
            _with_component(nodes.select("node", "fingerprint", "first"), roots)
        )
    representatives = node_components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    representative_lookup = lookup_join(
        node_components, representatives, ["component"]
    ).select("fingerprint", "leader")
    return sketches.join(representative_lookup, "fingerprint", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        coalesce("leader", doc_sort_key).alias("leader"),
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node id."""
    candidate_groups = materialize(_candidate_groups(nodes, block_nodes))
    candidate_keys = materialize(
        nodes.join(candidate_groups, "node", "left_semi").select(
            "node", "first.row_key"
        )
    )
    shingles_udf = chunked_text_udf(similarity.shingle_sets, "array<long>")
    shingle_sets = materialize(
        prefilter_by_keys(texts.drop("doc_id"), candidate_keys.select("row_key"))
        .dropDuplicates(["row_key"])
        .join(candidate_keys, "row_key")
        .select("node", shingles_udf("text").alias("shingles"))
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        members = tiles.select("crowd", "tile", "node", "component").join(
            shingle_sets, "node"
        )
        return (
            repartition_for_compute(members, "crowd", "tile")
            .groupBy("crowd", "tile")
            .applyInArrow(
                lambda tile: similarity.spanning_links(tile), "node long, root long"
            )
        )

    roots = find_connected_components(find_edges(_ring_tiles(candidate_groups)))
    large_groups = _with_component(
        candidate_groups.where(col("blocks") > _MAX_COMPLETE_RING_BLOCKS), roots
    )
    unresolved_groups, num_rows = materialize_with_count(
        _filter_multi_component_groups(large_groups, "crowd")
    )
    if not num_rows:
        return roots
    remaining_candidates = materialize(
        unresolved_groups.join(
            _prune_candidates(unresolved_groups, shingle_sets, similarity),
            "node",
            "left_semi",
        )
    )
    return find_connected_components(
        roots.unionByName(find_edges(_remaining_tiles(remaining_candidates)))
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _candidate_groups(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Return one row per candidate group (``crowd``) and member ``node``.

    ``share`` is the fraction of a block the node occupies; ``blocks`` is the group's block count.
    """
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("crowd"), count("*").alias("nodes"))
        .where("nodes > 1")
    )
    block_fraction = (
        greatest(col("n_shingles") / _SHINGLES_PER_SLOT, lit(1.0)) / block_nodes
    )
    members = materialize(
        lookup_join(node_buckets, shared_buckets, ["bucket"], "inner")
        .select("crowd", "node", least(block_fraction, lit(1.0)).alias("share"))
        .distinct()
    )
    block_counts = members.groupBy("crowd").agg(ceil(F.sum("share")).alias("blocks"))
    return lookup_join(members, block_counts, ["crowd"])


def _block_id(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("crowd", "node"), num_blocks)


def _ring_tiles(candidate_groups: DataFrame) -> DataFrame:
    """Assign blocks n and n + 1 to tile n, wrapping around. Up to two blocks form a single tile."""
    block_id = _block_id("blocks")
    adjacent_tiles = array(block_id, pmod(block_id - 1, "blocks"))
    tile_ids = when(col("blocks") <= 2, lit([0])).otherwise(adjacent_tiles)
    return candidate_groups.withColumns(
        {"component": col("node"), "tile": explode(tile_ids)}
    )


def _filter_multi_component_groups(df: DataFrame, group_key: str) -> DataFrame:
    group_flags = df.groupBy(group_key).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return lookup_join(df, group_flags.where("mixed"), [group_key], "left_semi")


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep nodes whose shingle overlap with the union of all other components meets the threshold."""
    node_shingles = (
        shingle_sets.join(members.select("node", "component").distinct(), "node")
        .withColumn("size", size("shingles").cast("long"))
        .select("node", "component", "size", explode("shingles").alias("shingle"))
    )
    overlap_counts = (
        _filter_multi_component_groups(node_shingles, "shingle")
        .groupBy("node", "size")
        .count()
    )
    return overlap_counts.where(100 * col("count") >= similarity.percent * col("size"))


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for all block pairs in a group, except within its largest component (``core``).

    Non-core blocks are numbered first.
    """
    layouts = materialize(
        members.groupBy("crowd", "component")
        .agg(F.sum("share").alias("share"))
        .groupBy("crowd")
        .agg(
            count("*").alias("components"),
            max_by("component", "share").alias("core"),
            ceil(F.max("share")).alias("inside"),
            ceil(F.sum("share") - F.max("share")).alias("outside"),
        )
        .where("components > 1")
    )
    in_core = col("component") == col("core")
    num_non_core_blocks = col("outside")
    block_id = when(in_core, num_non_core_blocks + _block_id("inside")).otherwise(
        _block_id(num_non_core_blocks)
    )
    num_blocks_to_compare = when(in_core, num_non_core_blocks).otherwise(
        num_non_core_blocks + col("inside")
    )
    return (
        members.join(layouts, "crowd")
        .withColumns(
            {
                "own": block_id,
                "other": explode(sequence(lit(0), num_blocks_to_compare - 1)),
            }
        )
        .where("own != other")
        .withColumn(
            "tile",
            expr("least(own, other) * (outside + inside) + greatest(own, other)"),
        )
    )
