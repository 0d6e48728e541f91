"""Tests that the LSH forest join finds the same links and clusters as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from galeworks.llm import lsh_forest
from galeworks.llm.components import connected_components
from galeworks.llm.jaccard_join import (
    BlockLayout,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from galeworks.llm.lsh_forest import LSHForest, Tries, similarity_clique_mask, search
from galeworks.runtime import create_small_df
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(rows):
    shingle_sets = {row[:2]: shingles(row[1]) for row in rows}
    scored_pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def brute_force_classes(rows):
    clusters, link_counts = {row[:2]: {row[:2]} for row in rows}, dict.fromkeys(
        (r[:2] for r in rows), 0
    )
    for a, b, _ in brute_force_similar_pairs(rows):
        link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
        clusters |= dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
    return [
        (
            key[0],
            min((i for i, _ in clusters[key] if i is not None), default=None),
            link_counts[key],
        )
        for key in (row[:2] for row in rows)
    ]


def mutate_text(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build borderline near-duplicates, an edit chain, exact duplicates, a shared passage and unique texts."""
    base = generate_text(150, "base")
    chain = [generate_text(100, "chain")]
    for step in range(12):
        chain.append(mutate_text(chain[-1], 2, step))
    texts = [mutate_text(base, seed % 4, seed) for seed in range(60)] + chain
    texts += [base.upper().replace(" ", " \n"), "one two", "One  two", "one two three"]
    texts += [
        f"{generate_text(80, 'passage')} {generate_text(15, seed)}"
        for seed in range(25)
    ]
    texts += [generate_text(40, f"alone {seed}") for seed in range(20)]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def test_clusters_and_link_counts_match_brute_force_across_many_small_tiles(spark):
    rows = (
        make_near_duplicate_corpus()
        + make_edge_case_rows()
        + [(None, generate_text(150, "base"))]
    )
    rows.append((8000, mutate_text(make_edge_case_rows()[6][1], 500, 1)))
    result = cluster_near_duplicates(
        documents(spark, rows, clashing=True), block_texts=7
    )
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(
        brute_force_classes(rows)
    )


def test_cliques_with_exact_duplicates_and_outliers_match_brute_force(spark):
    bases = generate_text(300, "first"), generate_text(120, "second")
    texts = [mutate_text(base, seed % 6, seed) for base in bases for seed in range(70)]
    rows = list(enumerate(texts + texts[::9]))
    rows += [
        rows[1],
        (None, mutate_text(bases[0], 1, "no id")),
        (2, mutate_text(bases[0], 1, "same id")),
    ]
    result = cluster_near_duplicates(
        documents(spark, rows, clashing=True), block_texts=4
    )
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(
        brute_force_classes(rows)
    )


def test_large_clique_links_are_counted_without_tiles(spark, monkeypatch):
    tiles, original_tiles = [], BlockLayout.tiles

    def spy_tiles(layout):
        tiles.append(original_tiles(layout))
        return tiles[-1]

    monkeypatch.setattr(BlockLayout, "tiles", spy_tiles)
    docs = documents(
        spark, [mutate_text(generate_text(200, "base"), 1, seed) for seed in range(400)]
    )
    result = cluster_near_duplicates(docs, block_texts=10).collect()
    assert {(row.class_id, row.n_links) for row in result} == {(0, 399)}
    assert [df.count() for df in tiles] == [0]


@pytest.mark.parametrize("words", [60, 94, 95, 150, 400])
def test_texts_accepted_independently_against_same_witnesses_form_a_clique(words):
    base = generate_text(words, "base")
    texts = [mutate_text(base, 1 + seed % 5, seed) for seed in range(60)]
    texts += [
        f"{base} {generate_text(num_added, num_added)}" for num_added in range(1, 60, 3)
    ]
    texts += [base.rsplit(" ", num_removed)[0] for num_removed in range(1, 50, 3)]
    is_witness = np.arange(8) > 0
    clique = [
        text
        for text in texts
        if similarity_clique_mask(
            pa.array([text, *texts[:7]]), is_witness, LSHForest()
        )[0]
    ]
    assert 1 < len(clique) < len(texts)
    assert (
        len(brute_force_similar_pairs(list(enumerate(clique))))
        == len(clique) * (len(clique) - 1) // 2
    )


def test_links_pair_at_threshold_but_not_just_below(spark):
    words = generate_text(104, 1).split()
    other_words = generate_text(104, 2).split()
    texts = [
        " ".join(tokens)
        for tokens in (words, words[:84], other_words, other_words[:83])
    ]
    assert to_sorted_tuples(find_similar_pairs(documents(spark, texts)).collect()) == [
        (0, 1, 0.8)
    ]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(200, 1)
    rows = [
        (5, text),
        (3, mutate_text(text, 1, 1)),
        (3, mutate_text(text, 1, 1)),
        (None, text),
    ]
    docs = documents(
        spark, rows + [(7, None), (8, ""), (9, ""), (10, "other")], clashing=True
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [3, 7, 8, 9, 10]


def test_search_uses_shorter_prefix_for_many_borderline_pairs(monkeypatch):
    prefixes = []

    class SpyTries(Tries):
        def under_one_node(self, left, right, prefix):
            prefixes.append(prefix)
            return super().under_one_node(left, right, prefix)

    def shortest_prefix(texts):
        search(pa.array(texts), np.ones(len(texts), bool), LSHForest())
        return prefixes[-1]

    monkeypatch.setattr(lsh_forest, "Tries", SpyTries)
    base = generate_text(190, 1)
    assert (
        shortest_prefix([base, mutate_text(base, 1, 1), generate_text(50, 2)])
        == LSHForest().safe_prefix()
        == 5
    )
    assert (
        shortest_prefix(
            [mutate_text(base, 2, seed) for seed in range(80)] + [generate_text(50, 2)]
        )
        < 5
    )


def test_rejects_forest_too_small_for_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).safe_prefix()


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(12), 12)
    pairs = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 150))]
    edges = [{"node": max(pair), "root": min(pair)} for pair in pairs]
    roots = dict(
        connected_components(
            create_small_df(spark, edges, "node int, root int")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
