"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clonetally.llm import jaccard_join
from clonetally.llm.jaccard_join import (
    JaccardJoinParams,
    find_jaccard_components,
    find_jaccard_links,
)
from clonetally.llm.shingle_sets import intersection_sizes, build_shingle_sets
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import (
    VOCABULARY,
    documents,
    lower_ascii,
    with_doc_ids,
    edge_case_rows,
    random_prose,
    split_on_whitespace,
)


def shingles(text, size):
    words = split_on_whitespace(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold_pct):
    for left, right in combinations(set(filter(None, sets)), 2):
        overlap = len(left & right)
        if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
            yield left, right


def min_doc_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def brute_force(rows, shingle_size, threshold_pct):
    sets = [shingles(text, shingle_size) for _, text in rows]
    components = {shingle_set: {shingle_set} for shingle_set in sets}
    for left, right in find_similar_pairs(sets, threshold_pct):
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    for (doc_id, _), shingle_set in zip(rows, sets):
        member_ids = [
            other_id
            for (other_id, _), other in zip(rows, sets)
            if shingle_set and other in components[shingle_set]
        ]
        yield doc_id, len(shingle_set), min_doc_id([doc_id, *member_ids])


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            VOCABULARY[:20], k=rng.randint(0, 2)
        )
    return " ".join(words)


def corpus():
    """Build rows with unrelated texts, exact, near and borderline duplicates, an edit chain and a shared passage."""
    rng = random.Random(2)
    unrelated = [random_prose(rng, rng.randint(1, 200)) for _ in range(60)]
    base = random_prose(rng, 150)
    passage = random_prose(rng, 90)
    edit_chain = [random_prose(rng, 120)]
    while len(edit_chain) < 40:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    near_duplicates = [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(150)
    ]
    with_passage = [
        f"{random_prose(rng, rng.randint(1, 25))} {passage}" for _ in range(40)
    ]
    short_texts = [
        "a b",
        "A  b\n",
        "a b c",
        "a b c d",
        "a b c d a b c d",
        "a b c d a b c d a b c d",
        "a\0 b",
    ]
    texts = [
        *unrelated,
        *unrelated[:9],
        *edit_chain,
        *near_duplicates,
        *with_passage,
        *short_texts,
    ]
    rng.shuffle(texts)
    return [
        *with_doc_ids(texts),
        *edge_case_rows(),
        (-9, edge_case_rows()[5][1] + " end"),
        (None, base),
    ]


@given(
    st.lists(st.text("ab A\n\0é", max_size=14), min_size=1, max_size=6),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_hashing_shingles_preserves_intersection_sizes(texts, size):
    hashes, offsets = build_shingle_sets(pa.array(texts), size)
    hashed = pa.ListArray.from_arrays(offsets, hashes)
    sets = [shingles(text, size) for text in texts]
    assert np.array_equal(
        intersection_sizes(hashed, hashed[1:]),
        np.array([[len(a & b) for b in sets[1:]] for a in sets]),
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinParams(4, 85),
        JaccardJoinParams(4, 85, 1500),
        JaccardJoinParams(2, 50, 4000),
    ],
    ids=str,
)
def test_components_match_brute_force_across_block_sizes(spark, join):
    components_df = find_jaccard_components(documents(spark, corpus()), join)
    assert_same_rows(
        components_df, brute_force(corpus(), join.shingle_words, join.percent)
    )


def test_links_match_brute_force(spark):
    rows = corpus()
    params = JaccardJoinParams(block_shingles=3000)
    sets = [shingles(text, 5) for _, text in rows]
    canonical_ids = {
        shingle_set: min_doc_id(
            doc_id for (doc_id, _), other in zip(rows, sets) if other == shingle_set
        )
        for shingle_set in sets
    }
    expected = [
        (
            *sorted(
                [canonical_ids[a], canonical_ids[b]],
                key=lambda doc_id: (doc_id is None, doc_id or 0),
            ),
            len(a & b),
            len(a | b),
        )
        for a, b in find_similar_pairs(sets, 80)
    ]
    assert_same_rows(find_jaccard_links(documents(spark, rows), params), expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200)]
    rows = with_doc_ids(
        map(" ".join, [words[:20], words[:17], words[100:200], words[100:184]])
    )
    components_df = find_jaccard_components(
        documents(spark, rows), JaccardJoinParams(1, 85)
    )
    assert_same_rows(components_df, [(0, 20, 0), (1, 17, 0), (2, 100, 2), (3, 84, 3)])


def test_near_duplicate_cluster_avoids_comparing_all_block_pairs(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_verify = jaccard_join._Candidates.verify
    base = random_prose(rng, 200)
    rows = with_doc_ids(apply_random_edits(rng, base, 1) for _ in range(2000))

    def verify_spy(self, block_pairs_df, *args):
        pair_counts.append(block_pairs_df.count())
        return original_verify(self, block_pairs_df, *args)

    monkeypatch.setattr(jaccard_join._Candidates, "verify", verify_spy)
    components_df = find_jaccard_components(
        documents(spark, rows), JaccardJoinParams(4, 85, block_shingles=2000)
    )
    assert {row[2] for row in collect_rows(components_df)} == {0}
    assert sum(pair_counts) <= 2 * len(rows) * 200 / 2000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (3, None)], [(1, "alone")]])
def test_handles_input_without_similar_pairs(spark, rows):
    assert_same_rows(
        find_jaccard_components(documents(spark, rows)), brute_force(rows, 5, 80)
    )
