"""Tests for the Jaccard similarity join and its helpers against an all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from pennytrail.llm import jobs
from pennytrail.llm.components import connected_components
from pennytrail.llm.cores import consensus_set, in_core
from pennytrail.llm.jaccard_join import JaccardJoin
from pennytrail.llm.lsh_forest import LshForest, forest_labels
from pennytrail.llm.shingles import shingle_sets
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
)
from tests.support import create_df, records, read_sample_table


def reference_similar_pairs(texts):
    words = [text.lower().split() for text in texts]
    sets = [
        {tuple(w[pos : pos + 5]) for pos in range(max(len(w) - 4, 1))} for w in words
    ]
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(range(len(sets)), 2)
    )
    similarities = {
        (a, b): n / (len(sets[a]) + len(sets[b]) - n) for a, b, n in overlaps
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_components(texts):
    components = np.arange(len(texts))
    degrees = np.zeros(len(texts), dtype=int)
    for pair in map(list, reference_similar_pairs(texts)):
        degrees[pair] += 1
        components[components == components[pair].max()] = components[pair].min()
    return list(
        zip(range(len(texts)), components.tolist(), degrees.tolist(), strict=True)
    )


def make_near_duplicates():
    """Generate borderline and chained near-duplicates, exact duplicates and shared boilerplate."""
    rng = random.Random(1)
    base_words = make_random_text(1, 120).split()
    chain_words = make_random_text(2, 400).split()
    texts = [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 300, 8)]
    for n in range(150):
        typo_positions = rng.sample(range(len(base_words)), rng.randrange(4))
        texts.append(
            " ".join(
                f"typo{n}" if pos in typo_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    texts += [
        f"{make_random_text(3, 60)} {make_random_text(100 + n, 20)}" for n in range(80)
    ]
    return rng.sample(texts, len(texts))


def test_components_and_degrees_match_reference_across_many_tiles(spark, no_broadcasts):
    texts = make_near_duplicates()
    actual = JaccardJoin(block_sets=16).classes(documents(spark, enumerate(texts)))
    assert sorted(map(tuple, actual.collect())) == reference_components(texts)


def test_deduplicate_keeps_one_document_per_component_in_large_groups(
    spark, no_broadcasts
):
    texts = make_near_duplicates()
    deduplicated = (
        JaccardJoin(block_sets=6)
        .deduplicate(documents(spark, enumerate(texts)))
        .collect()
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {c for _, c, _ in reference_components(texts)}
    )


@pytest.fixture
def moved(monkeypatch):
    """Record how many texts are shuffled to tiles in each `JaccardJoin._verify` call."""
    counts, original_verify = [], JaccardJoin._verify

    def verify_spy(join, tiles, *args):
        counts.append(tiles.selectExpr("sum(size(members))").first()[0] or 0)
        return original_verify(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return counts


def test_counts_edges_within_core_without_pairwise_verification(spark, moved):
    base_text = make_random_text(1, 300)
    texts = [f"{base_text} copy{n % 600}" for n in range(640)]
    texts += [f"{base_text} {make_random_text(n, n)}" for n in (45, 50, 55, 90)]
    actual = JaccardJoin(block_sets=16).classes(documents(spark, enumerate(texts)))
    assert sorted(map(tuple, actual.collect())) == reference_components(texts)
    # For each of its few leaders, a near-duplicate is compared with the single block of
    # non-core sets instead of 38 blocks.
    assert sum(moved) <= 4 * len(texts)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_core_pairs_meet_similarity_threshold(threshold):
    rng = random.Random(4)
    sets = [
        set(rng.sample(range(100), 100 - rng.randrange(14)))
        | set(rng.sample(range(100, 9000), rng.randrange(60)))
        for _ in range(600)
    ]
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    core = list(
        itertools.compress(sets, in_core(arrays, consensus_set(arrays), threshold))
    )
    assert 1 < len(core) < len(sets)
    min_similarity = min(
        len(a & b) / len(a | b) for a, b in itertools.combinations(core, 2)
    )
    assert threshold <= min_similarity < threshold + 0.02


def test_sets_without_consensus_have_no_core():
    sets = [np.array([n], np.uint64) for n in range(3)]
    assert not in_core(sets, consensus_set(sets), 0.8).any()


def test_deduplicate_bounds_shuffle_volume_regardless_of_block_count(spark, moved):
    docs = documents(
        spark, ((n, f"{make_random_text(1, 300)} copy{n}") for n in range(640))
    )
    assert JaccardJoin(block_sets=16).deduplicate(docs).count() == 1
    # Each set has about two leaders. Building every tile for 40 blocks would shuffle it
    # 40 times per leader.
    assert sum(moved) <= 2 * 3 * 640


def test_pairs_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = list(dict.fromkeys(make_near_duplicates()))
    actual = (
        JaccardJoin(block_bytes=20_000)
        .pairs(documents(spark, enumerate(texts)))
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (*pair, s) for pair, s in reference_similar_pairs(texts).items()
    ]


def test_job_matches_reference_components(spark, small_dir):
    texts = (
        read_sample_table(small_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    actual = jobs.near_duplicate_classes(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == reference_components(texts)


def test_prefix_collision_rate_matches_recall_assumption():
    words = [make_random_text(n, 54).split() for n in range(2000)]
    sides = (
        [" ".join(text[span]) for text in words] for span in (slice(5, None), slice(-5))
    )
    forest = LshForest(0.8)
    left, right = (
        forest_labels(shingle_sets(pa.array(side), 5), forest.trees) for side in sides
    )
    depth = forest.shortest_prefix
    matches = (left ^ right) >> 8 * (8 - depth) == 0
    assert matches.mean() == pytest.approx(0.8**depth, abs=0.01)
    assert matches.any(axis=1).all()


def test_dense_nodes_are_searched_only_when_needed_for_recall(spark):
    forest = LshForest(0.8, sparse_node=2)

    def count_searched_trees(n_dense):
        """Count trees searched per set when sets share only the shortest prefix in `n_dense` trees."""
        step = 1 << 8 * (7 - forest.shortest_prefix)
        rows = [
            (n, [n * step] * n_dense + [n << 56] * (forest.trees - n_dense))
            for n in range(1, 6)
        ]
        neighbourhoods = forest.neighbourhoods(
            create_df(spark, "set_id BIGINT, labels ARRAY<BIGINT>", rows)
        )
        return [len(row["leaders"]) for row in neighbourhoods.collect()]

    assert count_searched_trees(3) == []
    assert count_searched_trees(forest.trees) == [forest.trees] * 5


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(200), 200)
    edges = [
        *itertools.pairwise(path),
        *((900, n) for n in range(300, 400)),
        (500, 500),
        (900, 300),
    ]
    actual = connected_components(
        create_df(spark, "a BIGINT, b BIGINT", edges)
    ).collect()
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 900], 300
    )
    assert sorted(map(tuple, actual)) == list(expected.items())


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two words more"),
    ]
    rows += [
        (None, long_text),
        (8, f"{long_text} end"),
        (9, "twin"),
        (9, "twin"),
        (9, "other"),
        (None, "alone"),
    ]
    docs = documents(spark, rows)
    components = [1, 1, 1, 4, 4, 6, 8, 8, 9, 9, 9, None]
    degrees = [2, 2, 2, 1, 1, 0, 1, 1, 1, 1, 0, 0]
    expected = zip((doc_id for doc_id, _ in rows), components, degrees, strict=True)
    actual = map(tuple, JaccardJoin().classes(docs).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduplicated = records(JaccardJoin().deduplicate(docs))
    assert sorted(rows.index((row["doc_id"], row["text"])) for row in deduplicated) == [
        0,
        3,
        5,
        7,
        8,
        10,
        11,
    ]
    assert_colliding_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert JaccardJoin().classes(documents(spark, [])).collect() == []
