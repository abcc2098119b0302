"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from clonetally.llm import anchors, components
from clonetally.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.helpers import assert_same_rows, collect_rows, session_with
from tests.llm.texts import (
    documents,
    lower_ascii,
    with_doc_ids,
    edge_case_rows,
    random_prose,
    split_on_whitespace,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return to_signed_int64(
        int(
            "0"
            + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns),
            2,
        )
    )


def partition(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def group_by_hamming_distance(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return partition(fingerprints, edges)


def brute_force(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = group_by_hamming_distance(set(fingerprints), 3)
    for (doc_id, _), doc_fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, candidate in zip(rows, fingerprints)
            if candidate in groups[doc_fingerprint] and row[0] is not None
        ]
        yield doc_id, doc_fingerprint, min(member_ids, default=None)


def flipped(rng, value, n_bits, bit_positions=range(64)):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))
    )


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )


def test_deduplication_handles_exact_duplicates_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    originals = [random_prose(rng, 1500) for _ in range(6)]
    near_duplicates = [
        f"{text} {random_prose(rng, n_words)}"
        for text in originals[:4]
        for n_words in (1, 3, 10, 60)
    ]
    texts = [
        *near_duplicates,
        *originals,
        "Two  WORDS",
        "two\nwords",
        "a tie in votes",
        *[originals[5]] * 30,
    ]
    rows = [*with_doc_ids(texts), *edge_case_rows()]
    docs_df = documents(spark, rows)
    expected = list(brute_force(rows))
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 3
    assert_same_rows(group_near_duplicates(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    groups = group_by_hamming_distance({row[1] for row in expected}, 3)
    assert deduplicated_df.columns == docs_df.columns
    representatives = [
        (doc_id, groups[fingerprint(text)])
        for doc_id, text in collect_rows(deduplicated_df.select("doc_id", "text"))
    ]
    assert Counter(representatives) == Counter(
        {
            (component_id, groups[doc_fingerprint])
            for _, doc_fingerprint, component_id in expected
        }
    )


def test_grouping_handles_empty_input(spark):
    assert collect_rows(group_near_duplicates(documents(spark, []))) == []


def test_explode_anchors_emits_exactly_the_codewords_within_two_bits(spark):
    anchor_rows = collect_rows(
        anchors.explode_anchors(spark.range(128).toDF("point"), 7)
    )
    codewords = {anchor for _, anchor, _ in anchor_rows}
    assert (
        len(codewords) == 16
        and min((a ^ b).bit_count() for a, b in combinations(codewords, 2)) == 3
    )
    distances = [
        (point, codeword, (point ^ codeword).bit_count())
        for point in range(128)
        for codeword in codewords
    ]
    assert_same_rows(
        anchor_rows,
        [
            (point, codeword, distance <= 1)
            for point, codeword, distance in distances
            if distance <= 2
        ],
    )


@pytest.mark.parametrize("distance", [3, 6])
def test_anchors_find_all_edges_at_distance_threshold(spark, distance):
    rng = random.Random(distance)
    originals = [to_signed_int64(rng.getrandbits(64)) for _ in range(300)]
    fingerprints = {
        *originals,
        *(flipped(rng, value, distance + i % 2) for i, value in enumerate(originals)),
    }
    session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    )
    edges = collect_rows(
        anchors.link_fingerprints(make_fingerprints_df(session, fingerprints), distance)
    )
    assert partition(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_skewed_anchor_is_split_without_losing_connectivity(spark):
    rng = random.Random(3)
    fingerprints = {
        flipped(rng, 12345, rng.randint(0, 7), range(32, 64)) for _ in range(400)
    }
    fingerprints_df = make_fingerprints_df(spark, fingerprints)
    max_cell_rows = (
        anchors.replicate_to_cells(fingerprints_df, 31, tile_rows=25)
        .groupBy("cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    edges = collect_rows(anchors.link_fingerprints(fingerprints_df, 3, tile_rows=25))
    assert max_cell_rows < 100 and len(edges) < 4 * len(fingerprints)
    assert partition(fingerprints, edges) == group_by_hamming_distance(fingerprints, 3)


def test_chain_and_star_components_converge_in_few_passes_with_small_blocks(
    spark, monkeypatch
):
    passes = []
    original_components = components._components
    monkeypatch.setattr(
        components,
        "_components",
        lambda *args, **kwargs: passes.append(1)
        or original_components(*args, **kwargs),
    )
    edges = [(node, node + 1) for node in range(3000) if node != 2000] + [
        (-1, -leaf) for leaf in range(2, 1500)
    ]
    random.Random(4).shuffle(edges)
    roots = collect_rows(
        components.connected_components(spark.createDataFrame(edges), block_links=400)
    )
    assert sorted(Counter(root for _, root in roots).values()) == [1000, 1499, 2001]
    assert (
        len({(node < 0, node > 2000, root) for node, root in roots}) == 3
        and 2 < len(passes) < 12
    )


def test_deduplication_breaks_id_and_text_ties_by_remaining_columns(spark):
    rows = [(1, "the same text", source) for source in "dbeacf"]
    for input_rows in (rows, rows[::-1]):
        docs_df = spark.createDataFrame(
            input_rows, "doc_id bigint, text string, source string"
        )
        assert_same_rows(drop_near_duplicates(docs_df), [min(rows)])
