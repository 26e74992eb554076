"""Connected components, from an edge list or within groups without materialising all pairs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm.columns import index_range
from clientlens.llm.tasks import Batches, map_groups
from clientlens.operators.joins import look_up
from clientlens.workspace import checkpoint_dataframe

NUM_ANCHORS = 8
# Using this many blocks per tile side reduces row replication when comparing two large sets.
BLOCKS_PER_SIDE = 8
# A member's kind is a two-bit mask of its ``settled`` and ``aloof`` flags.
NUM_MEMBER_KINDS = 4

# Takes a tile's payloads and returns a function that flags which candidates a member is linked to.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, root)`` edges, return each node with its component's minimum as ``root``.

    The minimum node itself gets no row. Alternates large-star and small-star steps (Kiveris et al.,
    2014) until every component is a star. Neither step increases the number of edges.
    """
    node = F.col("node")
    root = F.col("root")
    min_root = F.col("least")

    def normalise_edges(pairs: DataFrame) -> DataFrame:
        endpoints = F.greatest(node, root).alias("node"), F.least(node, root).alias(
            "root"
        )
        return checkpoint_dataframe(
            pairs.filter(node != root).select(*endpoints).distinct()
        )

    def with_min_root(pairs: DataFrame, join_key: str) -> DataFrame:
        min_roots = pairs.groupBy(node.alias(join_key)).agg(F.min(root).alias("least"))
        return look_up(pairs, min_roots, [join_key])

    def is_star_forest(pairs: DataFrame) -> bool:
        endpoints = pairs.select(
            F.posexplode(F.array(root, node)).alias("is_leaf", "end")
        )
        role_counts = endpoints.groupBy("end").agg(
            (F.sum("is_leaf") + 1 - F.min("is_leaf")).alias("n")
        )
        return role_counts.filter(F.col("n") > 1).count() == 0

    edges = normalise_edges(edges)
    while not is_star_forest(edges):
        relinked_node = F.when(root == min_root, node).otherwise(root).alias("node")
        edges = normalise_edges(
            with_min_root(edges, "node").select(relinked_node, min_root.alias("root"))
        )
        new_root = F.coalesce(min_root, root).alias("root")
        edges = normalise_edges(with_min_root(edges, "root").select(node, new_root))
    return edges


def _find_tile_components(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Label members with the first member of their component within the tile as ``root``.

    The breadth-first search only compares against unvisited members, so near duplicates cost one
    comparison each. Members flagged ``settled`` are already known to be connected and get no row.
    """

    def search_tile(batches: Batches) -> Batches:
        tile = pa.concat_batches(list(batches))
        is_similar = compare(tile["payload"])
        in_core, in_independent_set = (
            tile[name].to_numpy(zero_copy_only=False) for name in ("settled", "aloof")
        )

        def get_neighbour_mask(member: int, candidates: np.ndarray) -> np.ndarray:
            is_neighbour = ~(
                in_independent_set[candidates] & in_independent_set[member]
            )
            if len(eligible := np.flatnonzero(is_neighbour)):
                is_neighbour[eligible] = is_similar(member, candidates[eligible])
            return is_neighbour

        roots = np.arange(len(tile))
        unvisited = np.flatnonzero(~in_core)
        core = np.flatnonzero(in_core)
        roots[core] = core[:1]
        while len(unvisited):
            component, unvisited = [unvisited[0]], unvisited[1:]
            for member in component:
                if len(unvisited):
                    is_neighbour = get_neighbour_mask(member, unvisited)
                    component.extend(unvisited[is_neighbour])
                    unvisited = unvisited[~is_neighbour]
            connects_to_core = len(core) and any(
                get_neighbour_mask(member, core).any() for member in component
            )
            roots[component] = core[0] if connects_to_core else component[0]
        output_batch = tile.select(["group", "blocks", "node", "aloof"])
        yield output_batch.append_column("root", tile["node"].take(roots)).filter(
            ~in_core
        )

    schema = "group bigint, blocks bigint, node bigint, aloof boolean, root bigint"
    hashed_tiles = tiles.withColumn("draw", _node_hash())
    return map_groups(
        hashed_tiles,
        ["group", "side", "other_side"],
        search_tile,
        schema,
        "draw",
        "node",
    )


def _node_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("node"), 1)


def _build_anchored_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build one tile per block of a group, replicating the group's anchors to every tile."""
    group_bytes = F.sum(F.octet_length("payload") + block_bytes // 1024)
    member_count = F.count("*")
    num_blocks = F.least(F.ceil(group_bytes / block_bytes), member_count)
    group_stats = members.groupBy("group").agg(
        num_blocks.alias("blocks"),
        F.least(num_blocks, F.ceil(member_count / (2 * NUM_ANCHORS))).alias("tiles"),
        F.greatest(F.min(_node_hash()), 2.0**63 * NUM_ANCHORS / member_count).alias(
            "last_anchor"
        ),
    )
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    assigned_tile = F.array(_node_hash() % F.col("tiles"))
    tile_id = F.explode(
        F.when(_node_hash() <= F.col("last_anchor"), all_tiles).otherwise(assigned_tile)
    )
    tiles = look_up(members, group_stats, ["group"], "inner").withColumn(
        "side", tile_id
    )
    return tiles.withColumns({"other_side": F.col("side"), "settled": F.lit(False)})


def _flag_largest_component(components: DataFrame) -> DataFrame:
    """For groups with multiple tiles, flag the members of the largest component as ``settled``."""
    multi_block_members = components.filter(F.col("blocks") > 1)
    component_sizes = multi_block_members.groupBy("group", "root").agg(
        F.count_distinct("node").alias("n")
    )
    largest_components = component_sizes.groupBy("group").agg(
        F.max(F.struct("n", "root")).root.alias("core"), F.sum("n").alias("n")
    )
    return (
        look_up(
            multi_block_members,
            largest_components.filter(F.col("n") > 2 * NUM_ANCHORS),
            ["group"],
            "inner",
        )
        .groupBy("group", "blocks", "node", "aloof")
        .agg(F.bool_or(F.col("root") == F.col("core")).alias("settled"))
    )


def _build_cross_block_tiles(members: DataFrame, member_flags: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a group, unless both are ``settled`` or both ``aloof``.

    The members of each kind are hashed into buckets (tile sides) of roughly equal size. There is
    one tile for each pair of buckets whose kinds have no bit in common.
    """
    in_core = F.col("settled")
    bucket_counts = F.col("sides")
    kind = in_core.cast("int") + 2 * F.col("aloof").cast("int")

    def estimate_blocks(condition: Column) -> Column:
        return F.ceil(F.max("blocks") * F.count_if(condition) / F.count("*"))

    def get_paired_buckets(num_buckets: Column, other_kind: Column) -> Column:
        num_paired = F.when(kind.bitwiseAND(other_kind) == 0, num_buckets).otherwise(0)
        return F.transform(
            index_range(num_paired), lambda index: NUM_MEMBER_KINDS * index + other_kind
        )

    blocks_per_bucket = F.greatest(
        F.least(estimate_blocks(~in_core), F.lit(BLOCKS_PER_SIDE)), F.lit(1)
    )
    count_exprs = (
        F.ceil(estimate_blocks(kind == k) / blocks_per_bucket).cast("int")
        for k in range(NUM_MEMBER_KINDS)
    )
    unresolved_groups = (
        member_flags.groupBy("group")
        .agg(
            F.array(*count_exprs).alias("sides"), F.bool_and(in_core).alias("connected")
        )
        .filter(~F.col("connected"))
    )
    bucket_id = NUM_MEMBER_KINDS * (_node_hash() % bucket_counts[kind]) + kind
    return (
        look_up(member_flags, unresolved_groups, ["group"], "inner")
        .join(members.drop("aloof"), ["group", "node"])
        .withColumn(
            "met", F.explode(F.flatten(F.transform(bucket_counts, get_paired_buckets)))
        )
        .withColumns(
            {
                "side": F.least(bucket_id, "met"),
                "other_side": F.greatest(bucket_id, "met"),
            }
        )
    )


def link_within_groups(
    members: DataFrame, compare: Comparison, block_bytes: int
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as comparing all pairs per group.

    ``members`` has the columns ``group``, ``node`` and ``payload`` (the input to ``compare``). Each
    group is split into blocks of about ``block_bytes``, and each block is searched together with a
    few of the group's anchors. This connects a cluster of near duplicates in linear time. Members
    outside the group's largest component are then compared with all others, so no edge is missed.

    The optional ``aloof`` column marks an independent set: members known to have no edges between
    them. They are never compared with each other.
    """
    if "aloof" not in members.columns:
        members = members.withColumn("aloof", F.lit(False))
    members = checkpoint_dataframe(members)
    first_pass = checkpoint_dataframe(
        _find_tile_components(_build_anchored_tiles(members, block_bytes), compare)
    )
    second_pass = _find_tile_components(
        _build_cross_block_tiles(
            members, checkpoint_dataframe(_flag_largest_component(first_pass))
        ),
        compare,
    )
    return first_pass.unionByName(second_pass).select("node", "root")
