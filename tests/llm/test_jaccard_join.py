import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedmark.llm import jaccard_join
from deedmark.llm.arrays import RaggedArray, sizes_to_offsets
from deedmark.llm.components import connected_components
from deedmark.llm.jaccard_join import jaccard_classes, deduplicate_by_class
from deedmark.llm.partenum import PartEnum
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    random_text,
    split_words,
)


def reference_connected_components(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def brute_force_clusters(texts, shingle_words, threshold):
    def build_shingles(text):
        words = split_words(lower_ascii(text))
        return {
            tuple(words[pos : pos + shingle_words])
            for pos in range(max(len(words) - shingle_words + 1, 1))
            if words
        }

    sets = dict(enumerate(map(build_shingles, texts)))
    pairs = combinations((n for n in sets if sets[n]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (n, len(sets[n]), root, degrees[n])
        for n, root in reference_connected_components(sets, edges).items()
    ]


def make_duplicate_variants(rng):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\tWORDS",
        *(random_text(rng, rng.randrange(1, 200)) for _ in range(40)),
    ]
    for size in (12, 25, 60, 150, 400):
        original = random_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(size // 30 + 2))
            for _ in range(40)
        ]
    texts.append(random_text(rng, 120))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    boilerplate = random_text(rng, 60)
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(25))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
def test_similar_sets_share_signatures_within_mismatch_limit(threshold):
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction(threshold))
    for n_shared in [*range(1, 150), *range(150, 3_000, 41)]:
        n_different = int(n_shared / scheme.threshold) - n_shared
        elements = rng.integers(0, 2**64, n_shared + n_different, np.uint64)
        for n_left_only in {0, n_different // 2}:
            pair = elements[: n_shared + n_left_only], elements[n_left_only:]
            sets = RaggedArray(
                np.concatenate(pair), sizes_to_offsets([*map(len, pair)])
            )
            signatures_by_side = [[], []]
            for is_guest in (False, True):
                signatures, max_mismatches = scheme.signatures(sets, is_guest)
                for side in (0, 1):
                    signatures_by_side[side].append(
                        (
                            set(signatures.values[signatures.owners == side]),
                            max_mismatches[side],
                        )
                    )
            assert any(
                a & b and len(a - b) <= i and len(b - a) <= j
                for a, i in signatures_by_side[0]
                for b, j in signatures_by_side[1]
            )


@pytest.mark.parametrize(
    ("length", "threshold", "tile_weight"), [(3, "0.9", 500_000), (5, "0.8", 4_000)]
)
def test_matches_brute_force(spark, monkeypatch, length, threshold, tile_weight):
    monkeypatch.setattr(jaccard_join, "TILE_WEIGHT", tile_weight)
    texts = make_duplicate_variants(random.Random(length))
    clusters = jaccard_classes(
        make_documents_df(spark, list(enumerate(texts))),
        length,
        float(threshold),
        count_links=True,
    )
    assert sorted(map(tuple, clusters.collect())) == brute_force_clusters(
        texts, length, Fraction(threshold)
    )


def test_large_near_duplicate_groups_are_not_fully_replicated_to_every_tile(
    spark, monkeypatch
):
    rng = random.Random(8)
    tiled_bytes = []
    original_tiles = jaccard_join._tiles
    originals = [random_text(rng, 300) for _ in range(2)]
    texts = [
        apply_random_edits(rng, original, rng.randrange(12))
        for original in originals
        for _ in range(150)
    ]

    def spy_on_tiles(members, block, n_replicas, *extra_columns):
        tiled_bytes.append(
            members.agg(F.sum(F.octet_length("shingles") * n_replicas)).first()[0]
        )
        return original_tiles(members, block, n_replicas, *extra_columns)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    monkeypatch.setattr(jaccard_join, "TILE_WEIGHT", 10_000)
    clusters = sorted(
        map(
            tuple,
            jaccard_classes(
                make_documents_df(spark, list(enumerate(texts))), 3, 0.9
            ).collect(),
        )
    )
    assert clusters == [
        row[:3] for row in brute_force_clusters(texts, 3, Fraction("0.9"))
    ]
    assert sum(tiled_bytes) < 8 * sum(n_shingles for _, n_shingles, _ in clusters) / 2


def test_intersection_sizes_count_frequent_and_rare_elements_in_every_chunk():
    rng = random.Random(9)
    sides = [
        [{*rng.sample(range(30), 8), *rng.sample(range(3_000), 20)} for _ in range(n)]
        for n in (600, 100)
    ]
    sides[0][256] = set()
    packed = [
        RaggedArray(
            np.uint64([n for elements in sets for n in elements]),
            sizes_to_offsets([*map(len, sets)]),
        )
        for sets in sides
    ]
    actual = np.vstack(
        [counts for _, counts in jaccard_join._intersection_sizes(*packed)]
    )
    assert actual.tolist() == [
        [len(left & right) for right in sides[1]] for left in sides[0]
    ]


def test_threshold_is_inclusive_and_duplicate_and_null_ids_are_handled(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (2, "a b c d e"),
        (2, "z"),
        (3, "a b c"),
        (None, "a b c d"),
        (4, None),
    ]
    documents = make_documents_df(spark, rows)
    clusters = jaccard_classes(documents, shingle_words=1, threshold=0.8)
    expected = [
        (1, 4, 1),
        (2, 5, 1),
        (2, 5, 1),
        (2, 1, 2),
        (3, 3, 3),
        (None, 4, None),
        (4, 0, 4),
    ]
    assert Counter(map(tuple, clusters.collect())) == Counter(expected)
    assert {
        row.doc_id for row in deduplicate_by_class(documents, clusters).collect()
    } == {1, 3, None, 4}


def test_removes_duplicate_rows(spark):
    rows = [
        (1, "a b", "y"),
        (1, "a b", "x"),
        (1, "c", "z"),
        (2, "a b", "w"),
        (3, None, "v"),
        (3, None, "v"),
    ]
    rows += [(None, "a b", "u")] * 2
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    assignments = [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (None, None),
        (None, None),
    ]
    clusters = spark.createDataFrame(assignments, "doc_id bigint, component_id bigint")
    expected = [(1, "a b", "x"), (1, "c", "z"), (3, None, "v"), *rows[-2:]]
    assert Counter(
        map(tuple, deduplicate_by_class(documents, clusters).collect())
    ) == Counter(expected)


def test_link_counts_include_duplicate_rows_but_not_transitive_matches(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (2, "a b c d e"),
        (3, "b c d e"),
        (None, "a b c d"),
        (4, ""),
        (5, ""),
    ]
    clusters = jaccard_classes(
        make_documents_df(spark, rows), shingle_words=1, threshold=0.8, count_links=True
    )
    actual = clusters.select("doc_id", "component_id", "n_links").collect()
    expected = [
        (1, 1, 2),
        (2, 1, 3),
        (2, 1, 3),
        (3, 1, 2),
        (None, None, 0),
        (4, 4, 0),
        (5, 5, 0),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_connected_components_of_path_star_and_sparse_graphs(spark, out):
    rng = random.Random(6)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((1_000, n) for n in range(300, 600)),
        (7, 7),
        (300, 1_000),
    ]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(200)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), out
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_table(spark, count_links):
    assert (
        jaccard_classes(make_documents_df(spark, []), count_links=count_links).collect()
        == []
    )
