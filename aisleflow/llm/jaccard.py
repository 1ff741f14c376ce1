"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A corpus doesn't fit in one tree, so Spark first assigns the sets to candidate *blocks* such that every similar pair
shares a block. Similar sets share one of their rarest shingles (prefix filtering, Chaudhuri et al., 2006), and all sets
with such a shingle are keyed by the most typical of them, the block's *anchor*. Each task then builds the tree for one
*tile*, a size-bounded partition of a block. The tree uses its bounds to find candidate pairs, then verifies them.

A document's set holds its distinct n-grams of ``shingle_words`` words, or its whole text if that is shorter. Words are
split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes. Documents with identical sets
are deduplicated into one *node*, identified by their minimum id, so exact duplicates are never compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from aisleflow.llm.arrays import (
    count_distinct_pairs,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    to_binary_array,
)
from aisleflow.llm.chunks import Chunk, map_chunks, ngram_hashes, materialize_chunks
from aisleflow.llm.columns import unnest_row, nest_row
from aisleflow.llm.count_tree import CountTree, is_similar
from aisleflow.llm.counting import compute_corpus_counts
from aisleflow.operators.components import connected_components
from aisleflow.operators.joins import (
    lookup_join,
    materialize_with_join_hint,
    with_group_totals,
)
from aisleflow.session import materialize, temporary_tables

SHINGLE_WORDS = 5
DEFAULT_THRESHOLD = 0.75
# Session config: approximate number of shingles per tree. Each set adds SET_WEIGHT to account for its point in the tree.
TILE_WEIGHT_SETTING = "spark.aisleflow.llm.tileShingles"
TILE_WEIGHT = 1_000_000
SET_WEIGHT = 2_000
SHINGLE_SET_SCHEMA = """
    doc_id long, n_shingles long, digest binary,
    shared binary, prefix array<long>, n_leading long, reach long, typicality double
"""


@dataclass(frozen=True)
class JaccardJoinResult:
    """``members`` holds the ``doc_id``, ``n_shingles`` and ``node`` of each row with an id and at least one word.

    ``links`` holds one row per similar pair of nodes, with ``a`` < ``b``, plus its ``overlap`` and ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct sets. Rows without an id or words are dropped; duplicate rows share a node.

    The pair count is quadratic in the size of a group. If only the groups are needed, use :func:`near_duplicate_groups`.
    """
    ratio = _as_ratio(threshold)
    with temporary_tables(documents.sparkSession) as persist_result:
        sets = _shingle_sets(documents, ratio, shingle_words)
        nodes = _build_nodes(sets)
        own_tile = col("own")
        other_tile = col("other")
        tile_pairs = _build_candidate_blocks(nodes, ratio).withColumns(
            {"own": _assign_tile("tiles"), "other": _explode_tiles("tiles")}
        )
        # When pairing two different tiles, label each set by its tile so that only cross-tile pairs are compared.
        label = when(own_tile == other_tile, col("node")).otherwise(own_tile)
        tiles = tile_pairs.withColumns(
            {
                "tile": array(
                    least(own_tile, other_tile), greatest(own_tile, other_tile)
                ),
                "label": label,
            }
        )
        edges = _trees(tiles, nodes).applyInArrow(
            lambda tile: _find_all_edges(tile, ratio),
            "a long, b long, overlap long, similarity double",
        )
        linkable = _filter_linkable_sets(sets).select("doc_id", "n_shingles", "digest")
        members = with_group_totals(
            linkable, ["digest"], "doc_id", node=(F.min, col("doc_id"))
        )
        return JaccardJoinResult(
            persist_result(members.drop("digest"), "members"),
            persist_result(edges.distinct(), "links"),
        )


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    The groups match those of :func:`jaccard_join` exactly, but pairs that are already connected aren't compared.
    Texts that are null or have no words match nothing. Rows with a null id also match nothing and get a null group.
    Duplicate rows each get an output row; different texts are assumed to have different ids. Empty input is allowed.
    """
    ratio = _as_ratio(threshold)
    with temporary_tables(documents.sparkSession) as persist_result:
        sets = _shingle_sets(documents, ratio, shingle_words)
        roots = _find_component_roots(_build_nodes(sets), ratio)
        exact_groups = (
            _filter_linkable_sets(sets)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        )
        remapped = exact_groups.join(roots, "node", "left").filter(
            (col("copies") > 1) | col("root").isNotNull()
        )
        digest_roots = remapped.select("digest", coalesce("root", "node").alias("root"))
        rows = lookup_join(
            sets.select("doc_id", "n_shingles", "digest"),
            digest_roots,
            ["digest"],
            "doc_id",
            "left",
        )
        component = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
        return persist_result(
            rows.select("doc_id", "n_shingles", component.alias("component_id")),
            "groups",
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Among rows with the same id, the one that sorts first by value is kept. Rows without an id or words are singletons.
    """
    groups = near_duplicate_groups(documents, threshold, shingle_words)
    is_canonical = F.min("component_id") == col("doc_id")
    id_stats = groups.groupBy("doc_id").agg(
        is_canonical.alias("stays"), count("*").alias("n")
    )
    rows = nest_row(documents, doc_id=col("doc_id"))
    unique_rows = rows.join(
        materialize_with_join_hint(
            id_stats.filter("NOT stays OR n > 1").select("doc_id")
        ),
        "doc_id",
        "anti",
    )
    duplicate_id_rows = rows.join(
        materialize_with_join_hint(id_stats.filter("stays AND n > 1").select("doc_id")),
        "doc_id",
        "semi",
    )
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unnest_row(unique_rows.unionByName(deduplicated))


def _as_ratio(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold has to be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _shingle_sets(
    documents: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Compute the features of each row's shingle set, using corpus-wide document frequencies."""

    def count_doc_freqs(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, shingle_indices = _distinct_shingles(chunk, shingle_words)
        return shingles, np.bincount(shingle_indices)

    with temporary_tables(documents.sparkSession) as persist_result:
        chunks, n_words = materialize_chunks(
            documents.select(col("doc_id").cast("bigint"), "text"), ["doc_id"]
        )
        chunks_with_counts = chunks.join(
            compute_corpus_counts(chunks, count_doc_freqs, n_words), "chunk", "left"
        )
        describe = partial(
            _describe_sets, threshold=threshold, shingle_words=shingle_words
        )
        return persist_result(
            map_chunks(chunks_with_counts, describe, SHINGLE_SET_SCHEMA), "sets"
        )


def _distinct_shingles(
    chunk: Chunk, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct shingles and its sorted distinct (document index, shingle index) pairs."""
    lengths = chunk.lengths
    doc_indices = lengths_to_segment_ids(lengths)
    first_shingle_end = (
        lengths_to_offsets(lengths)[:-1] + np.minimum(lengths, shingle_words) - 1
    )
    is_complete = np.arange(len(doc_indices)) >= first_shingle_end[doc_indices]
    shingles, shingle_indices = np.unique(
        ngram_hashes(chunk.words, lengths, shingle_words)[is_complete],
        return_inverse=True,
    )
    return (
        shingles,
        *count_distinct_pairs(doc_indices[is_complete], shingle_indices)[:2],
    )


def _describe_sets(chunk: Chunk, threshold: Fraction, shingle_words: int) -> dict:
    """Compute each set's digest. Sets with enough shared shingles to reach the threshold also get:

    - ``shared``: the shingles that also occur in other documents;
    - ``prefix``: the rarest shared shingles, enough that any similar set contains at least one;
    - ``n_leading``: the prefix length needed to match a similar set of equal or greater size;
    - ``reach``: the maximum document frequency in the prefix;
    - ``typicality``: the mean log document frequency of the set's shingles.
    """
    shingles, doc_indices, shingle_indices = _distinct_shingles(chunk, shingle_words)
    hashes = shingles[shingle_indices]
    doc_freqs = chunk.unpacked("totals")[shingle_indices]
    sizes = np.bincount(doc_indices, minlength=len(chunk.lengths))
    digests = [
        xxhash.xxh3_128_digest(doc_hashes)
        for doc_hashes in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
    ]

    def compute_prefix_lengths(min_overlap_ratio: Fraction) -> np.ndarray:
        min_overlap = -(
            -sizes * min_overlap_ratio.numerator // min_overlap_ratio.denominator
        )
        return np.maximum(
            segment_sums(doc_freqs > 1, sizes) - np.maximum(min_overlap, 1) + 1, 0
        )

    n_prefix = compute_prefix_lengths(threshold)
    n_leading = compute_prefix_lengths(2 * threshold / (1 + threshold))
    shared_indices = np.flatnonzero((doc_freqs > 1) & (n_prefix > 0)[doc_indices])
    n_shared = np.bincount(doc_indices[shared_indices], minlength=len(sizes))
    by_frequency = shared_indices[
        np.lexsort((doc_freqs[shared_indices], doc_indices[shared_indices]))
    ]
    prefix = by_frequency[
        np.arange(len(shared_indices))
        < np.repeat(lengths_to_offsets(n_shared)[:-1] + n_prefix, n_shared)
    ]
    max_prefix_freq = np.zeros_like(sizes)
    np.maximum.at(max_prefix_freq, doc_indices[prefix], doc_freqs[prefix])
    return {
        "doc_id": chunk.carried("doc_id"),
        "n_shingles": sizes,
        "digest": digests,
        "shared": to_binary_array(hashes[shared_indices], n_shared),
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(n_prefix), hashes[prefix].view(np.int64)
        ),
        "n_leading": n_leading,
        "reach": max_prefix_freq,
        "typicality": segment_sums(np.log(doc_freqs[shared_indices]), n_shared)
        / np.maximum(sizes, 1),
    }


def _filter_linkable_sets(sets: DataFrame) -> DataFrame:
    return sets.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))


def _build_nodes(sets: DataFrame) -> DataFrame:
    """Return one row per distinct set that has a prefix shingle occurring outside its own exact duplicates."""
    feature_aggs = [
        first(name).alias(name) for name in sets.drop("doc_id", "digest").columns
    ]
    by_digest = _filter_linkable_sets(sets).filter(col("reach") > 1).groupBy("digest")
    nodes = by_digest.agg(
        F.min("doc_id").alias("node"), count("*").alias("copies"), *feature_aggs
    )
    n_shared = expr("octet_length(shared) div 8")
    return materialize(
        nodes.filter(col("reach") > col("copies")).withColumn("n_shared", n_shared),
        "nodes",
    )


def _build_candidate_blocks(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``node`` to every ``anchor`` whose block may contain a match, with the block's number of ``tiles``.

    The rarest shingle that a similar pair shares is among the smaller set's leading shingles. From that shingle on, the
    larger set must have enough shingles left to match the smallest set that leads with it (positional filtering, Xiao
    et al., 2008). Common boilerplate therefore only groups documents that it could make similar. Pairs are compared in
    the smaller set's size bucket, which avoids comparing a long compilation with all the short texts it quotes.
    """
    tile_weight = int(
        nodes.sparkSession.conf.get(TILE_WEIGHT_SETTING, str(TILE_WEIGHT))
    )
    size = col("n_shingles")
    min_match_size = call_function(
        "div", size * threshold.numerator, lit(threshold.denominator)
    )
    bucketed = nodes.withColumn(
        "size_class",
        explode(sequence(_size_bucket(min_match_size), _size_bucket(size))),
    )
    is_leading = (col("rank") < col("n_leading")) & (
        col("size_class") == _size_bucket(size)
    )
    anchored = with_group_totals(
        bucketed.select("*", posexplode("prefix").alias("rank", "shingle")),
        ["shingle", "size_class"],
        "node",
        holders=(F.sum, lit(1)),
        least_size=(F.min, when(is_leading, size)),
        most_typical=(
            F.max,
            when(is_leading, struct("typicality", col("node").alias("anchor"))),
        ),
    )
    max_overlap = col("n_shared") - col("rank")
    combined_size = size + col("least_size")
    candidates = anchored.filter(
        (col("holders") > 1) & is_similar(max_overlap, combined_size, threshold)
    )
    # Cap the weight: a pair must be compared in one task regardless of size, so more tiles wouldn't help.
    weight = least(col("n_shared") + SET_WEIGHT, lit(tile_weight / 2))
    members = candidates.select(
        "most_typical.anchor", "node", weight.alias("weight")
    ).distinct()
    weighted = with_group_totals(
        materialize(members, "members"),
        ["anchor"],
        "node",
        total=(F.sum, col("weight")),
    )
    return materialize(
        weighted.withColumn("tiles", ceil(col("total") / tile_weight)), "neighbourhoods"
    )


def _find_component_roots(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``root`` of each ``node`` that is transitively connected to a node with a smaller id.

    A multi-tile block is first hash-partitioned in two independent ways, with its anchor replicated to every tile. This
    connects a large component in linear time, whether its members are similar to each other or only to their original.
    Nodes left outside the block's largest component are then compared against every tile.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _trees(tiles, nodes).applyInArrow(
            lambda tile: _find_spanning_edges(tile, threshold), "a long, b long"
        )

    members = _build_candidate_blocks(nodes, threshold)
    salted = members.withColumn(
        "deal", explode(sequence(lit(1), least("tiles", lit(2))))
    )
    own_tile = array(_assign_tile("tiles", "deal"))
    all_tiles = sequence(lit(0), col("tiles") - 1)
    assigned = salted.withColumn(
        "number", explode(when(expr("node = anchor"), all_tiles).otherwise(own_tile))
    )
    tiles = assigned.withColumns(
        {"tile": array("deal", "number"), "label": col("node")}
    )
    roots = connected_components(find_edges(tiles))
    multi_tile_members = members.filter(col("tiles") > 1)
    if multi_tile_members.isEmpty():
        return roots
    residual_edges = materialize(
        find_edges(_build_residual_tiles(multi_tile_members, roots)), "links"
    )
    return (
        roots
        if residual_edges.isEmpty()
        else connected_components(residual_edges.union(roots))
    )


def _build_residual_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that pair each node outside its block's largest component with every other node in the block."""
    labelled = members.join(roots, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    component_shares = labelled.groupBy("anchor", "label").agg(
        F.sum(expr("tiles * weight / total")).alias("share")
    )
    block_stats = component_shares.groupBy("anchor").agg(
        max_by("label", "share").alias("largest"),
        ceil(F.sum("share") - F.max("share")).alias("outside_tiles"),
    )
    rows = lookup_join(
        labelled, block_stats.filter(col("outside_tiles") > 0), ["anchor"], "node"
    )
    residual_nodes = rows.filter(col("label") != col("largest"))
    residual_side = residual_nodes.select(
        "anchor",
        "node",
        "label",
        _assign_tile("outside_tiles"),
        _explode_tiles("tiles"),
    )
    block_side = rows.select(
        "anchor",
        "node",
        "label",
        _explode_tiles("outside_tiles"),
        _assign_tile("tiles"),
    )
    tile_pairs = (
        residual_side.union(block_side)
        .toDF("anchor", "node", "label", "visiting", "visited")
        .distinct()
    )
    return tile_pairs.withColumn("tile", array("visiting", "visited"))


def _size_bucket(size: Column) -> Column:
    """Return a logarithmic size bucket that increases by one per factor of four."""
    return shiftright(length(F.bin(size)), 1)


def _assign_tile(tiles: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("node", "anchor", *salt_cols), col(tiles))


def _explode_tiles(tiles: str) -> Column:
    return explode(sequence(lit(0), col(tiles) - 1))


def _trees(tiles: DataFrame, nodes: DataFrame) -> GroupedData:
    sets = nodes.select("node", "n_shingles", "shared")
    return (
        tiles.select("anchor", "tile", "node", "label")
        .join(sets, "node")
        .groupBy("anchor", "tile")
    )


def _build_count_tree(tile: pa.Table, threshold: Fraction) -> CountTree:
    return CountTree(
        *from_binary_array(tile["shared"], np.uint64),
        tile["n_shingles"].to_numpy(),
        threshold,
    )


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges from each label in a tile to the minimum label of its connected component."""
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    for left, right, _ in _build_count_tree(tile, threshold).similar_pairs(labels):
        min_label, max_label = sorted(labels[[left, right]])
        labels[labels == max_label] = min_label
    return pa.table(
        {
            "a": initial_labels[initial_labels != labels],
            "b": labels[initial_labels != labels],
        }
    )


def _find_all_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    pairs = _build_count_tree(tile, threshold).similar_pairs(tile["label"].to_numpy())
    left, right, overlap = np.fromiter(pairs, np.dtype((np.int64, 3))).T
    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    min_nodes, max_nodes = np.sort([nodes[left], nodes[right]], axis=0)
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        {"a": min_nodes, "b": max_nodes, "overlap": overlap, "similarity": similarity}
    )
