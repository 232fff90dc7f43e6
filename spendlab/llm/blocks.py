"""Blocking for the similarity join: assign nodes to comparison tiles by shared prefix tokens.

``matches`` has one row per node and shared prefix token. Each candidate node is a *member* of one
or more blocks. Within a block, *probe* nodes are compared with all members, while passive nodes
are compared only with probes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spendlab.llm.tiles import TILE_PART_KEY, TILE_KEY, filter_tile_candidates
from spendlab.operators.joins import lookup_join
from spendlab.sources.workspace import stage


@dataclass(frozen=True)
class TileSize:
    """Approximate limits on the number of ``nodes`` and ``shingles`` on each side of a tile."""

    nodes: int
    shingles: int

    def parts(self, condition: Column) -> Column:
        """Return an aggregate for the number of parts needed by members matching ``condition``."""
        total_shingles = F.sum(when(condition, col("n_shingles")))
        load = greatest(
            count_if(condition) / self.nodes, total_shingles / self.shingles
        )
        return least(ceil(load), count_if(condition))


def assign_blocks(
    matches: DataFrame, threshold: Fraction, max_short_list_size: int
) -> DataFrame:
    """Assign nodes to blocks so that every candidate pair shares at least one block.

    A pair that shares a token with a long posting list is assigned to that list's block. All other
    pairs match only on lists of at most ``max_short_list_size`` nodes, so their matches are counted
    directly here.
    """
    is_short = col("listed") <= max_short_list_size
    pairs = (
        matches.filter(is_short)
        .groupBy("token", "block")
        .agg(collect_set(struct("node", "unindexed", "n_shingles")).alias("entries"))
        .select("block", "entries", explode("entries").alias("a"))
        .select(
            "block",
            "a",
            explode(expr("filter(entries, b -> a.node < b.node)")).alias("b"),
        )
        .groupBy("a", "b")
        .agg(count("*").alias("matches"), F.min("block").alias("block"))
    )
    sizes = col("a.n_shingles"), col("b.n_shingles")
    max_overlap = least(col("matches") + greatest("a.unindexed", "b.unindexed"), *sizes)
    min_union = sizes[0] + sizes[1] - max_overlap
    is_candidate = (
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    candidates = pairs.filter(is_candidate).select("block", inline(array("a", "b")))

    columns = ["block", "node", "n_shingles"]
    return (
        matches.filter(~is_short)
        .select(columns)
        .union(candidates.select(columns))
        .distinct()
    )


def find_large_blocks(members: DataFrame, size: TileSize) -> DataFrame:
    """Return the blocks that must be split into multiple ``parts``."""
    return (
        members.groupBy("block")
        .agg(size.parts(lit(True)).alias("parts"))
        .filter("parts > 1")
    )


def mark_initial_probes(members: DataFrame, large_blocks: DataFrame) -> DataFrame:
    """Mark all members of small blocks, and one hash bucket of each large block, as probes."""
    bucket = pmod(xxhash64("block", "node"), coalesce("parts", lit(1)))
    return lookup_join(members, large_blocks, ["block"], "left").withColumn(
        "probes", bucket == 0
    )


def mark_remaining_probes(
    members: DataFrame, large_blocks: DataFrame, roots: DataFrame
) -> DataFrame:
    """Mark nodes outside each large block's largest connected component as probes.

    Blocks that already form a single component are dropped.
    """
    nodes = lookup_join(
        lookup_join(members, large_blocks, ["block"], "semi"), roots, ["node"], "left"
    )
    nodes = nodes.withColumn("root", coalesce("root", "node"))
    largest_components = (
        nodes.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(max_by("root", "count").alias("main"), count("*").alias("components"))
        .filter("components > 1")
    )
    is_probe = col("root") != col("main")
    return lookup_join(nodes, stage(largest_components), ["block"]).withColumn(
        "probes", is_probe
    )


def assign_tiles(members: DataFrame, size: TileSize) -> DataFrame:
    """Hash-partition each block, probe parts first, and assign members to their part's tiles."""
    is_probe = col("probes")
    part_counts = members.groupBy("block").agg(
        size.parts(is_probe).alias("probing"), size.parts(~is_probe).alias("passive")
    )
    split_blocks = stage(part_counts.filter("probing != 1 OR passive != 0"))
    n_probe = col("probing")
    n_passive = col("passive")
    node_hash = xxhash64("node")
    part = when(is_probe, pmod(node_hash, n_probe)).otherwise(
        n_probe + pmod(node_hash, n_passive)
    )
    n_tiles = n_probe + when(is_probe, n_passive).otherwise(0)
    return (
        lookup_join(members, split_blocks, ["block"], "left")
        .fillna({"probing": 1, "passive": 0})
        .filter(n_probe > 0)
        .withColumn("part", part)
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .select("node", *TILE_PART_KEY)
    )


def filter_tile_assignments(
    assignments: DataFrame, members: DataFrame, matches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each node's prefix-filtered tile assignments (``seats``) and all its ``blocks``."""
    blocks = members.groupBy("node").agg(collect_list("block").alias("blocks"))
    prefixes = matches.groupBy("node").agg(
        collect_set("token").alias("tokens"),
        *(first(name).alias(name) for name in ("n_shingles", "unindexed")),
    )
    return (
        assignments.join(blocks, "node")
        .join(prefixes, "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: filter_tile_candidates(tile, threshold), assignments.schema
        )
        .groupBy("node")
        .agg(collect_list(struct(*TILE_PART_KEY)).alias("seats"))
        .join(blocks, "node")
    )
