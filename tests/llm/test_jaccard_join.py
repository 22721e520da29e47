import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_id,
    documents,
    prose,
    add_conflicting_columns,
)
from topupwatch.llm import jaccard_join
from topupwatch.llm.jaccard_candidates import _count_shared_shingles, _build_postings
from topupwatch.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_pairs,
    find_similarity_components,
)
from topupwatch.llm.queries import near_duplicate_groups
from topupwatch.llm.shingles import compute_set_digests
from topupwatch.llm.signature_tree import join_sets


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold):
    return {
        (m, n): len(a & b)
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def brute_force_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(roots[n] for n in edge)
        roots = [low if root == high else root for root in roots]
    return roots


def make_near_duplicate_clusters():
    """Build near duplicates around the threshold, a chain, exact duplicates and a shared passage."""
    rng = random.Random(3)
    texts = list(EDGE_CASE_TEXTS) * 2
    for cluster_id, size in enumerate([2, 3, 8, 60]):
        for _ in range(size):
            words = prose(cluster_id, 70).split()[rng.randrange(8) :]
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["the", "of"])
            texts.append(" ".join(words))
    chain_words = prose("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [f"{prose('shared', 40)} {prose(f'own{n}', n)}" for n in range(1, 30)]
    texts += ["a b c d e f g", "a b c d e f g h", "A  b\tC d\ne f g"]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    st.booleans(),
)
def test_traversal_matches_brute_force(sets, threshold, two_sided):
    right_mask = np.arange(len(sets)) % 2 == 1 if two_sided else None
    left, right, overlaps, _ = join_sets(
        pa.array(map(sorted, sets)), right_mask, threshold
    )
    similar_pairs = brute_force_similar_pairs(sets, threshold)
    expected = [
        (*pair, n)
        for pair, n in similar_pairs.items()
        if not two_sided or sum(pair) % 2
    ]
    assert (
        sorted(zip(np.minimum(left, right), np.maximum(left, right), overlaps))
        == expected
    )


def test_traversal_prunes_most_pairs():
    rng = np.random.default_rng(0)
    sets = [
        [0, 1, 2, *unique_hashes]
        for unique_hashes in rng.integers(9, 2**60, (500, 20)).tolist()
        for _ in "ab"
    ]
    matches = join_sets(pa.array(rng.permutation(sets).tolist()), None, Fraction(3, 4))
    assert len(matches.left) == 500 and matches.n_examined < 5000


def test_sample_matches_reference_sql(spark, sample_dir):
    groups = near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, "near_duplicate_groups", sample_dir)


def test_components_match_brute_force_across_small_blocks(spark):
    texts = make_near_duplicate_clusters()
    sets = [shingles(text, 5) for text in texts]
    roots = brute_force_components(
        len(sets), brute_force_similar_pairs(sets, Fraction(3, 4))
    )
    rows = collect_by_id(
        find_similarity_components(documents(spark, texts), block_shingles=1500)
    )
    assert [rows[n][1:3] for n in range(len(texts))] == list(zip(map(len, sets), roots))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, threshold=0.4)]
)
def test_returns_each_similar_pair_of_distinct_sets_exactly_once(spark, similarity):
    texts = make_near_duplicate_clusters()
    sets = [shingles(text, similarity.width) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    similar_pairs = brute_force_similar_pairs(sets, similarity.ratio)
    result = find_similar_pairs(
        documents(spark, texts), similarity, block_shingles=3000
    )
    assert dict(result.members.select("doc_id", "class_id").collect()) == dict(
        enumerate(class_ids)
    )
    expected = [
        (*pair, overlap)
        for pair, overlap in similar_pairs.items()
        if all(class_ids[n] == n for n in pair)
    ]
    assert sorted(row[:3] for row in result.links.collect()) == expected


def make_texts_with_unique_suffixes(n_words):
    return [f"{prose('family', 80)} {n} {prose(n, n_words)}" for n in range(1000)]


def make_edited_copies():
    """Build copies with one edit each, preceded by fragments so the copies get different anchors."""
    rng = random.Random(8)
    words = prose("family", 120).split()
    fragments = [" ".join(words[start : start + 30]) for start in range(0, 120, 20)]
    edit_positions = (rng.randrange(len(words)) for _ in range(1000))
    edited = (
        [*words[:pos], f"own{n}", *words[pos + n % 5 :]]
        for n, pos in enumerate(edit_positions)
    )
    return [*fragments, *map(" ".join, edited)]


@pytest.mark.parametrize(
    ("texts", "n_components"),
    [
        (make_texts_with_unique_suffixes(2), 1),
        (make_edited_copies(), 7),
        (make_texts_with_unique_suffixes(20), 1000),
    ],
    ids=["family", "family with several anchors", "template"],
)
def test_work_is_linear_for_many_overlapping_documents(
    spark, monkeypatch, texts, n_components
):
    assignment_counts = []
    original_traverse = jaccard_join._JaccardJoin.traverse

    def traverse_spy(join, assignments, spanning):
        assignment_counts.append(assignments.count())
        return original_traverse(join, assignments, spanning)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "traverse", traverse_spy)
    result = find_similarity_components(documents(spark, texts), block_shingles=5000)
    assert result.select("component_id").distinct().count() == n_components
    assert sum(assignment_counts) < 1200


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12),
    st.integers(1, 4),
)
def test_candidate_filter_retains_similar_pairs_for_any_batch_size(sets, batch_size):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 16)
    hashed_sets = pa.array([np.sort(hashes[list(shingle_set)]) for shingle_set in sets])
    batches = (
        hashed_sets[start : start + batch_size]
        for start in range(0, len(sets), batch_size)
    )
    shared_counts = Counter()
    for counts in _count_shared_shingles(
        _build_postings(batch, Fraction(3, 4), 1) for batch in batches
    ):
        shared_counts.update(dict(zip(*counts.to_pydict().values())))
    for pair in brute_force_similar_pairs(sets, Fraction(3, 4)):
        for n in pair if sets[pair[0]] != sets[pair[1]] else ():
            assert (
                shared_counts[compute_set_digests(hashed_sets)[n, 0]]
                >= len(sets[n]) * 9 / 80
            )


def test_handles_long_texts_null_ids_duplicate_ids_and_conflicting_columns(spark):
    long_text = prose("long", 150_000)
    short_text = prose("short", 20)
    rows = [
        (4, long_text),
        (2, f"{long_text} more"),
        (7, "x"),
        *((n, short_text) for n in (7, 7, 8, None)),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "component_id", "shingles", "set_key"
    )
    actual = [
        (row.doc_id or 0, row.component_id)
        for row in find_similarity_components(docs).collect()
    ]
    assert sorted(actual) == [(0, None), (2, 2), (4, 2), (7, 7), (7, 7), (7, 7), (8, 7)]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    rows = find_similarity_components(documents(spark, texts)).collect()
    assert sorted(rows) == [(n, 0, n, n) for n in range(len(texts))]
