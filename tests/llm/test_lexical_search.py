"""Test ranked lexical search against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clonetally.llm.lexical_search import RankingParams, build_index, search
from clonetally.llm.range_maxima import PostingLists, SparseTables
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    lower_ascii,
    with_doc_ids,
    edge_case_rows,
    random_prose,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(rows, items, top=50):
    docs = [
        (doc_id, Counter(terms)) for doc_id, text in rows if (terms := tokenize(text))
    ]
    n_docs = len(docs)
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)
    length_norms = [50 + 50 * counts.total() * n_docs // n_terms for _, counts in docs]
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in tokenize(text)
        }
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        scored = [
            (
                doc_id,
                sum(
                    w * (10**9 * counts[term] // (1000 * counts[term] + 20 * norm))
                    for term, w in idf.items()
                ),
            )
            for (doc_id, counts), norm in zip(docs, length_norms)
        ]
        ranked = sorted(
            (hit for hit in scored if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(ranked[:top], 1))


def make_items_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def posting_lists(impacts):
    """Build posting lists from a term-document matrix whose rows are sorted by descending posting count."""
    terms, docs = np.nonzero(impacts)
    return PostingLists(np.count_nonzero(impacts, axis=1), docs, impacts[terms, docs])


def random_impacts(seed, n_terms, n_docs, max_impact):
    rng = np.random.default_rng(seed)
    present = (
        rng.random((n_terms, n_docs)) < 1 / np.arange(1, n_terms + 1)[:, None] ** 2
    )
    impacts = rng.integers(1, max_impact + 1, (n_terms, n_docs)) * present
    return impacts[np.argsort(-present.sum(axis=1))]


@given(
    st.lists(
        st.lists(st.integers(1, 99), min_size=1, max_size=40), min_size=1, max_size=5
    )
)
@settings(deadline=None)
def test_sparse_tables_answer_all_range_maximum_queries(impact_lists):
    impact_lists.sort(key=len, reverse=True)
    values, offset = np.concatenate(impact_lists), 0
    tables = SparseTables(values, np.array([len(impacts) for impacts in impact_lists]))
    for impacts in impact_lists:
        starts, ends = (
            offset + indices for indices in np.triu_indices(len(impacts) + 1)
        )
        assert tables.maxima(starts, ends).tolist() == [
            values[a:b].max(initial=0) for a, b in zip(starts, ends)
        ]
        offset += len(impacts)


@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.integers(1, 9),
    st.sampled_from([1, 3, 1000]),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_interval_search_returns_top_k_with_ties(
    seed, n_docs, top_k, max_impact, min_score
):
    impacts = random_impacts(seed, 6, n_docs, max_impact)
    weights = np.array([1, 3, 0, 2])
    term_ids = np.array([5, 0, 2, 1])
    scores = weights @ impacts[term_ids]
    expected = [
        doc
        for doc in np.argsort(-scores, kind="stable")[:top_k]
        if scores[doc] >= min_score
    ]
    top_docs, top_scores = posting_lists(impacts).best(
        term_ids, weights, top_k, min_score
    )
    assert (
        top_docs.tolist() == expected
        and top_scores.tolist() == scores[expected].tolist()
    )


def test_pruning_skips_most_documents():
    postings = posting_lists(random_impacts(1, 12, 100_000, 1000))
    postings.best(np.arange(12), np.arange(1, 13), 10, 1)
    assert postings.documents_scored < 10_000


@pytest.mark.parametrize(
    "only_for_items, sizes", [(True, (2**21, 2**20)), (False, (3000, 150))]
)
def test_ranking_matches_brute_force_across_segment_and_block_sizes(
    spark, only_for_items, sizes
):
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randint(1, 300)) for _ in range(400)]
    rows = [*with_doc_ids([*texts, *[texts[7]] * 30]), *edge_case_rows()]
    edge_case_queries = texts[7], "the", "école STRASSE one", "unheard", "", None
    items = with_doc_ids(
        [*(random_prose(rng, 12) for _ in range(9)), *edge_case_queries]
    )
    items += [
        (None, edge_case_rows()[10][1]),
        items[0],
        (1, "x" * 50_000),
        (20, edge_case_rows()[7][1]),
    ]
    docs_df = documents(spark, rows).repartition(
        3 * spark.sparkContext.defaultParallelism
    )
    index = build_index(
        docs_df,
        make_items_df(spark, items) if only_for_items else None,
        segment_terms=sizes[0],
    )
    hits_df = search(
        index, make_items_df(spark, items), RankingParams(top=7), block_size=sizes[1]
    )
    assert_same_rows(hits_df, brute_force(rows, items, top=7))


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_queries_return_no_hits(spark, rows, items):
    queries_df = make_items_df(spark, items)
    hits_df = search(build_index(documents(spark, rows), queries_df), queries_df)
    assert (
        hits_df.columns == ["item_id", "rank", "doc_id", "score"]
        and collect_rows(hits_df) == []
    )
