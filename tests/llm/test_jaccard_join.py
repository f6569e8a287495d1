"""Tests that the Jaccard join finds exactly the same links as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridprep.llm import jaccard_join as jaccard
from gridprep.llm import jobs
from gridprep.llm.jaccard_join import drop_near_duplicates, jaccard_join
from gridprep.llm.signature_tree import build_bitmaps, similarity_mask
from tests.llm.corpora import (
    collect_multiset,
    make_corpus_with_duplicates,
    documents,
    replace_random_words,
    generate_text,
    read_stored_texts,
)
from tests.support import collect_sorted_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, shingle_words=5, min_percent=75, **_):
    sets = [shingles(text, shingle_words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    valid_indices = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and sets[i]
    ]
    for left, right in combinations(valid_indices, 2):
        overlap = len(sets[left] & sets[right])
        if 100 * overlap >= min_percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            n_links.update([left, right])
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    return [
        (
            doc_id,
            len(sets[i]),
            min(rows[member][0] for member in components[i]),
            n_links[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_corpus():
    """Extend the corpus with near-threshold variants, sliding windows and short texts sharing a footer."""
    base = generate_text("base", 90)
    chain_words = generate_text("drift", 400).split()
    footer = generate_text("footer", 40)
    texts = [replace_random_words(base, i, i % 4) for i in range(150)]
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 340, 7)]
    texts += [f"{generate_text(i, i % 12)} {footer}" for i in range(40)]
    texts += ["Two Words", "two\nWORDS", "two words more", "É", "é"]
    texts += [
        f"{generate_text('too little in common', 84)} {generate_text(suffix_seed, 20)}"
        for suffix_seed in "ab"
    ]
    return [*make_corpus_with_duplicates(), *enumerate(texts, 1000)]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"tile_weight": 4000, "block_bytes": 20000},
        {"tile_weight": 9000, "shingle_words": 2, "min_percent": 40},
    ],
    ids=["default", "many tiles", "loose"],
)
def test_links_and_components_match_brute_force(cluster_like, options):
    rows = make_near_duplicate_corpus()
    result = jaccard_join(documents(cluster_like, rows), **options)
    assert collect_multiset(result, "*") == Counter(brute_force(rows, **options))


@pytest.mark.parametrize("tile_weight", [300, 700])
def test_skipping_connected_tiles_preserves_components(cluster_like, tile_weight):
    rows = make_near_duplicate_corpus()
    result = jaccard_join(
        documents(cluster_like, rows), count_links=False, tile_weight=tile_weight
    )
    assert collect_multiset(result, "*") == Counter(
        row[:3] for row in brute_force(rows)
    )


def test_shuffle_volume_scales_linearly_with_duplicate_group_size(spark, monkeypatch):
    original_join = jaccard._join_seated
    shuffled_counts = Counter()

    def join_spy(sets, assignments, percent):
        shuffled_counts[sets.count()] += assignments.count()
        return original_join(sets, assignments, percent)

    monkeypatch.setattr(jaccard, "_join_seated", join_spy)
    for size in (1000, 2000):
        docs = documents(
            spark,
            [
                (i, replace_random_words(generate_text("base", 200), i, 2))
                for i in range(size)
            ],
        )
        result = jaccard_join(docs, count_links=False, tile_weight=10_000)
        assert collect_multiset(result, "component_id") == {(0,): size}
    assert shuffled_counts[2000] < 2.3 * shuffled_counts[1000]


def test_job_matches_brute_force(spark, tiny):
    expected = Counter(row[:3] for row in brute_force(read_stored_texts(tiny)))
    assert collect_multiset(jobs.near_duplicate_groups(spark, tiny), "*") == expected


def test_deduplication_keeps_one_document_per_component(spark):
    at_threshold = [(3, "a b c d e f g"), (2, "A b c d e f g h")]
    below_threshold = [(4, "k l m n o p"), (5, "k l m n o p q")]
    edge_cases = [(6, None), (7, None), (8, "x"), (8, "x"), (None, "x"), (None, "x")]
    extra_columns = {name: lit(1) for name in ("component_id", "size", "a.b")}
    docs = documents(spark, at_threshold + below_threshold + edge_cases).withColumns(
        extra_columns
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        None,
        2,
        4,
        5,
        6,
        7,
        8,
    ]


def test_empty_table_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "sides", [(slice(0, 300), slice(0, 300)), (slice(0, 290), slice(290, 300))]
)
def test_tree_pruning_preserves_all_similar_pairs(sides):
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(i % 50, i % 50 + 14), rng.randint(6, 14)))
        for i in range(300)
    ]
    bitmaps = build_bitmaps([np.array(list(tokens)) for tokens in sets])
    mask = similarity_mask(
        bitmaps, np.array([len(tokens) for tokens in sets]), *sides, 75
    )
    expected = np.array(
        [[4 * len(a & b) >= 3 * len(a | b) for b in sets] for a in sets]
    )
    assert mask.any()
    np.testing.assert_array_equal(mask, np.triu(expected, 1)[sides])
