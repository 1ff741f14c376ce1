from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aisleflow.llm import jaccard, queries
from aisleflow.llm.count_tree import CountTree
from aisleflow.llm.definitions import NEAR_DUPLICATES_SQL
from aisleflow.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    assert_matches_sql,
    documents,
    create_df,
    mutate_text,
    generate_text,
    get_shingles,
    with_conflicting_columns,
    tokenize_text,
)
from tests.support import assert_same_rows

JACCARD_THRESHOLD = Fraction(3, 4)


def similar_pairs(
    sets: list[set], threshold: Fraction = JACCARD_THRESHOLD
) -> dict[tuple[int, int], int]:
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j): len(a & b)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= threshold * len(a | b)
    }


def label_connected_components(
    num_nodes: int, edges: dict[tuple[int, int], int]
) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_overlapping_cluster_texts() -> list[str]:
    """Build two large clusters that share a passage, a chain of near duplicates, and exact duplicates.

    Cluster members fall on both sides of the similarity threshold.
    """
    passage = generate_text(0, 90)
    first, second = (f"{passage} {generate_text(seed, 16)}" for seed in (1, 2))
    cluster_texts = [
        mutate_text(text, seed, seed % 5)
        for text in (first, second)
        for seed in range(45)
    ]
    chain = [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    extended = [
        f"{passage} {generate_text(num_words, num_words)}"
        for num_words in range(4, 60, 4)
    ]
    return [*chain[::2], *cluster_texts, *chain[1::2], *[chain[4]] * 30, *extended]


def build_count_tree(sets: list[set[int]], threshold: Fraction) -> CountTree:
    sizes = np.array([len(tokens) for tokens in sets])
    flat_tokens = np.array(
        [token for tokens in sets for token in sorted(tokens)], np.uint64
    )
    return CountTree(flat_tokens, sizes, sizes, threshold)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sets(st.sampled_from([0, 1, 2, 3, 64, 65, 128, 2**64 - 1]), min_size=1),
        min_size=1,
        max_size=90,
    ),
    st.sampled_from([Fraction(1, 3), JACCARD_THRESHOLD, Fraction(1)]),
)
def test_count_tree_finds_each_similar_pair_once(sets, threshold):
    matches = build_count_tree(sets, threshold).similar_pairs(np.arange(len(sets)))
    sorted_matches = sorted(
        (tuple(sorted(pair)), overlap) for *pair, overlap in matches
    )
    assert sorted_matches == list(similar_pairs(sets, threshold).items())


def test_count_tree_prunes_unrelated_and_already_connected_pairs(monkeypatch):
    rng = np.random.default_rng(0)
    unrelated = [set(rng.integers(2**62, size=200).tolist()) for _ in range(300)]
    near_duplicates = [unrelated[0] | {token} for token in range(300)]
    intersect_calls = []
    original_intersect = np.intersect1d
    monkeypatch.setattr(
        np,
        "intersect1d",
        lambda *args, **kwargs: intersect_calls.append(1)
        or original_intersect(*args, **kwargs),
    )
    labels = np.arange(600)
    for left, right, _ in build_count_tree(
        unrelated + near_duplicates, JACCARD_THRESHOLD
    ).similar_pairs(labels):
        labels[labels == labels[right]] = labels[left]
    assert (len(set(labels)), len(intersect_calls)) == (300, 300)


def test_groups_match_reference_sql(spark, any_corpus):
    assert_matches_sql(
        queries.near_duplicates(spark, any_corpus), any_corpus, NEAR_DUPLICATES_SQL
    )


def test_groups_that_span_many_tiles_are_exact(spark, as_if_large):
    texts = make_overlapping_cluster_texts()
    sets = [get_shingles(tokenize_text(text)) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        label_connected_components(len(sets), similar_pairs(sets)),
    )
    assert_same_rows(near_duplicate_groups(documents(spark, texts)), list(expected))


def test_scales_linearly_for_documents_sharing_only_a_template(
    spark, as_if_large, monkeypatch
):
    template = generate_text(0, 104)
    # A text with up to 23 non-template words matches only the shortest text.
    texts = [
        f"{template} {generate_text(seed, 20 + seed % 8, 10**9)}"
        for seed in range(1, 401)
    ]
    texts.append(f"{template} {generate_text(-1, 10)}")
    tile_row_counts = []
    original_trees = jaccard._trees
    monkeypatch.setattr(
        jaccard,
        "_trees",
        lambda tiles, nodes: tile_row_counts.append(tiles.count())
        or original_trees(tiles, nodes),
    )
    group_sizes_df = (
        near_duplicate_groups(documents(spark, texts)).groupBy("component_id").count()
    )
    assert_same_rows(group_sizes_df.filter("count > 1"), [(0, 201)])
    assert sum(tile_row_counts) < 3 * 201


def test_compilation_is_not_replicated_for_every_quoted_text(spark, monkeypatch):
    quoted = [mutate_text(generate_text(seed // 3, 100), seed, 1) for seed in range(90)]
    tile_rows, original_trees = [], jaccard._trees
    monkeypatch.setattr(
        jaccard,
        "_trees",
        lambda tiles, nodes: tile_rows.extend(tiles.collect())
        or original_trees(tiles, nodes),
    )
    groups_df = near_duplicate_groups(
        documents(spark, [" ".join(quoted), " ".join(quoted[1:]), *quoted])
    )
    assert groups_df.select("component_id").distinct().count() == 1 + 30
    assert sum(row.node < 2 for row in tile_rows) <= 4


def test_jaccard_join_returns_all_links_between_distinct_sets(spark, as_if_large):
    texts = make_overlapping_cluster_texts()
    sets = [get_shingles(tokenize_text(text), 3) for text in texts]
    nodes = [sets.index(shingles) for shingles in sets]
    pairs = {
        pair: overlap
        for pair, overlap in similar_pairs(sets, Fraction(4, 5)).items()
        if set(pair) <= set(nodes)
    }
    result = jaccard_join(documents(spark, texts), threshold=0.8, shingle_words=3)
    assert_same_rows(result.members, list(zip(range(len(sets)), map(len, sets), nodes)))
    assert_same_rows(
        result.links,
        [(a, b, n, n / len(sets[a] | sets[b])) for (a, b), n in pairs.items()],
    )


def test_groups_at_exact_threshold_and_handles_edge_case_rows(spark):
    seven_words = "a b c d e f g"
    six_words = "k l m n o p"
    rows = [
        (5, seven_words),
        (3, f"{seven_words} h"),
        (5, seven_words),
        (None, seven_words),
        (7, six_words),
        (8, f"{six_words} q"),
    ]
    rows += [(1, None), (2, None)]
    expected = [
        (5, 3, 3),
        (3, 4, 3),
        (5, 3, 3),
        (None, 3, None),
        (7, 2, 7),
        (8, 3, 8),
        (1, 0, 1),
        (2, 0, 2),
    ]
    assert_same_rows(near_duplicate_groups(create_df(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 100)
    rows = [
        (2, text),
        (2, text),
        (3, mutate_text(text, 0, 1)),
        (None, text),
        (4, ""),
        (5, ""),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows))
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])
    assert_preserves_conflicting_columns(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert jaccard_join(documents(spark, [])).links.collect() == []
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), threshold=0)
