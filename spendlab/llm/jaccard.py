"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

1. Deduplicate documents with identical shingle sets into one *node*, keyed by their smallest id.
2. Index a prefix of each node's rarest shingles, with its length chosen by a cost estimate.
3. Group nodes that share prefix tokens into *blocks*, and split blocks into bounded-size *tiles*.
4. Count prefix matches per tile. Only nodes with enough matches have their sets shuffled.
5. Verify the candidate sets in the same tiles, emitting one row per node rather than per pair.
6. Merge the per-tile connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    max_by,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)

from spendlab.llm import blocks
from spendlab.llm.batches import bounded_slices
from spendlab.llm.components import connected_components
from spendlab.llm.frames import share, wrap_input_columns, restore_input_columns
from spendlab.llm.prefixes import ShingleOrder, choose_prefix_length
from spendlab.llm.tiles import LINK_SCHEMA, TILE_KEY, link_tile
from spendlab.operators.joins import lookup_join
from spendlab.sources.workspace import stage


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity criteria and partitioning settings for the Jaccard self-join.

    Shingles have ``width`` words, and documents are linked at a similarity of ``threshold`` or
    more. The other settings only affect performance: the prefix filter requires at most
    ``max_matches`` shared tokens; the frequency sketches have ``2 ** sketch_bits`` counters; nodes
    sharing a token found in more than ``short_list`` prefixes are grouped into a block instead of
    expanded into pairs; and each side of a tile holds about ``tile_nodes`` nodes or
    ``tile_shingles`` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 16
    sketch_bits: int = 21
    short_list: int = 8
    tile_nodes: int = 768
    tile_shingles: int = 500_000

    def __post_init__(self):
        if self.width < 1 or self.max_matches < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and max_matches must be positive, and threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_components(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components by Jaccard similarity.

    Returns one row per id: ``n_shingles``, ``component_id`` (the component's smallest id),
    ``n_links`` (number of directly linked documents) and ``n_rows`` (input rows with that id).
    ASCII letters are lowercased, and shingles are compared by 56-bit hashes. A text shorter than
    the shingle width is one shingle; a null or blank text has none and matches nothing. Long texts
    are not truncated. Rows with the same id are treated as one document, using the largest shingle
    set. Null ids are dropped, other columns are ignored, and empty input produces no rows.

    Exact duplicates need no comparisons. Counting links among near-duplicates requires pairwise
    comparisons, run as matrix products across many tasks. If ``count_links`` is False, ``n_links``
    is omitted and the same components are found in time linear, not quadratic, in cluster size.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    texts = texts.dropna(subset="doc_id")
    order = share(
        docs.sparkSession, ShingleOrder.measure(texts, config.width, config.sketch_bits)
    )
    signatures = stage(_compute_signatures(texts, order, config))
    doc_nodes = stage(_with_nodes(signatures))
    matches = stage(_shared_tokens(_filter_node_signatures(signatures, doc_nodes)))
    search = _LinkSearch(
        texts, doc_nodes.filter("doc_id = node"), matches, order, config
    )

    node_roots = search.roots_and_counts() if count_links else search.roots()
    n_links = (col("copies") - 1 + zeroifnull("n_links")).alias("n_links")
    return lookup_join(doc_nodes, node_roots, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        *([n_links] if count_links else []),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each component with all its columns.

    If several rows share that id, only one with the longest text is kept. Rows with a null id or
    no words match nothing and are kept. See ``jaccard_components`` for the matching rules.
    """
    is_root = col("doc_id") == col("component_id")
    components = jaccard_components(docs, config, count_links=False)
    duplicates = components.filter(~is_root | (col("n_rows") > 1))
    duplicate_ids = stage(duplicates.select("doc_id", is_root.alias("keep_one")))
    wrapped = wrap_input_columns(
        docs, doc_id=col("doc_id").cast("long"), text=col("text")
    )
    result = lookup_join(
        wrapped.drop("text"), duplicate_ids, ["doc_id"], "anti"
    ).select("input")

    repeated_roots = duplicate_ids.filter("keep_one")
    if not repeated_roots.isEmpty():
        longest = max_by("input", struct(length("text"), to_json("input")))
        deduped = (
            lookup_join(wrapped, repeated_roots, ["doc_id"], "semi")
            .groupBy("doc_id")
            .agg(longest)
        )
        result = result.union(deduped.drop("doc_id"))
    return restore_input_columns(result)


class _LinkSearch:
    """Finds similarity links between nodes from their shared prefix tokens."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        matches: DataFrame,
        order: Broadcast,
        config: JaccardJoinConfig,
    ):
        self._texts = texts
        self._nodes = nodes
        self._matches = matches
        self._order = order
        self._threshold = config.ratio
        self._size = blocks.TileSize(config.tile_nodes, config.tile_shingles)
        self._members = stage(
            blocks.assign_blocks(matches, config.ratio, config.short_list)
        )

    def roots_and_counts(self) -> DataFrame:
        """Return ``n_links`` and ``root`` for each linked ``node``; ``root`` is null for roots."""
        links = self._links(self._members.withColumn("probes", lit(True)))
        return stage(
            connected_components(links.select("node", "root"))
            .unionByName(links.select("node", "n_links"), allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("root").alias("root"), F.sum("n_links").alias("n_links"))
        )

    def roots(self) -> DataFrame:
        """Map ``node`` to ``root``, skipping most comparisons between already connected nodes.

        Probing with one part of a large block connects most of its nodes, so only the remaining
        nodes need to probe in a second pass.
        """
        large_blocks = stage(blocks.find_large_blocks(self._members, self._size))
        links = self._links(blocks.mark_initial_probes(self._members, large_blocks))
        roots = connected_components(links.select("node", "root"))
        if large_blocks.isEmpty():
            return roots
        remaining = stage(
            blocks.mark_remaining_probes(self._members, large_blocks, roots)
        )
        if remaining.isEmpty():
            return roots
        return connected_components(
            roots.union(self._links(remaining).select("node", "root"))
        )

    def _links(self, members: DataFrame) -> DataFrame:
        """Prefix-filter each tile, then recompute the candidates' sets and verify them per tile."""
        assignments = blocks.assign_tiles(members, self._size)
        threshold = self._threshold
        filtered = blocks.filter_tile_assignments(
            assignments, self._members, self._matches, threshold
        )
        candidates = stage(filtered.join(self._nodes, "node"))
        candidate_texts = lookup_join(
            self._texts, candidates.select("doc_id"), ["doc_id"], "semi"
        )
        return stage(
            _token_sets(candidate_texts, self._order)
            .join(candidates, ["doc_id", "digest"])
            .select("node", "copies", "n_shingles", "tokens", "blocks", inline("seats"))
            .groupBy(*TILE_KEY)
            .applyInArrow(lambda tile: link_tile(tile, threshold), LINK_SCHEMA)
        )


def _compute_signatures(
    texts: DataFrame, order: Broadcast, config: JaccardJoinConfig
) -> DataFrame:
    """Compute the size, digest and prefix of each text's shingle set."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = config.ratio
        for batch, sets in _iter_token_set_batches(batches, order.value):
            prefixes = [
                tokens[: choose_prefix_length(tokens, ratio, config.max_matches)]
                for tokens in sets
            ]
            with_sizes = batch.append_column(
                "n_shingles", pa.array(map(len, sets), pa.int64())
            )
            yield with_sizes.append_column("prefix", _to_token_list_array(prefixes))

    return texts.mapInArrow(
        map_batches, "doc_id long, digest binary, n_shingles long, prefix array<long>"
    )


def _with_nodes(signatures: DataFrame) -> DataFrame:
    """Assign each document a ``node`` and count the documents sharing it as ``copies``."""
    documents = stage(
        signatures.groupBy("doc_id")
        .agg(
            F.max(struct("n_shingles", "digest")).alias("set"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "set.*", "n_rows")
    )
    duplicate_groups = (
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup_join(
        documents, stage(duplicate_groups), ["digest"], "left"
    ).withColumns(
        {"node": coalesce("node", "doc_id"), "copies": coalesce("copies", lit(1))}
    )


def _filter_node_signatures(signatures: DataFrame, doc_nodes: DataFrame) -> DataFrame:
    """Keep the signatures that represent a node. Most do, so the lookup holds only duplicates."""
    node_digest = when(col("doc_id") == col("node"), col("digest")).otherwise(lit(b""))
    duplicates = doc_nodes.filter("doc_id != node OR n_rows > 1").withColumn(
        "wanted", node_digest
    )
    joined = lookup_join(
        signatures, duplicates.select("doc_id", "wanted"), ["doc_id"], "left"
    )
    return joined.filter("wanted IS NULL OR wanted = digest")


def _shared_tokens(signatures: DataFrame) -> DataFrame:
    """Return the inverted index postings for tokens that appear in at least two prefixes.

    Each row includes its posting list's length as ``listed`` and smallest node as ``block``.
    """
    postings = signatures.select(
        col("doc_id").alias("node"),
        "n_shingles",
        (col("n_shingles") - size("prefix")).alias("unindexed"),
        explode("prefix").alias("token"),
    )
    stats = postings.groupBy("token").agg(
        count("*").alias("listed"), F.min("node").alias("block")
    )
    # Staging the token stats lets Spark split skewed join partitions caused by hot tokens.
    return postings.join(stage(stats.filter("listed > 1")), "token")


def _token_sets(texts: DataFrame, order: Broadcast) -> DataFrame:
    def add_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_token_set_batches(batches, order.value):
            yield batch.append_column("tokens", _to_token_list_array(sets))

    tokenized = texts.mapInArrow(
        add_tokens, "doc_id long, digest binary, tokens array<long>"
    )
    return tokenized.dropDuplicates(["doc_id", "digest"])


def _iter_token_set_batches(
    batches: Iterator[pa.RecordBatch], order: ShingleOrder
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield size-bounded batches of document ids and set digests, each with its token sets."""
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            sets = order.token_sets(batch["text"][row_slice])
            digests = [blake2b(tokens, digest_size=16).digest() for tokens in sets]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "digest": digests}
            ), sets


def _to_token_list_array(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([tokens.view(np.int64) for tokens in sets], pa.list_(pa.int64()))
