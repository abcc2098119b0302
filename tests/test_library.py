"""Tests for barcode assignments and candidate pair counts on edge-case library designs."""

import random

import pytest

from clonetally import execution
from clonetally.operators.library import assign_to_library, candidate_pairs
from tests.helpers import (
    STATIC_PLAN_CONF,
    assert_same_rows,
    make_count_table,
    mutate,
    random_bases,
    collect_rows,
    session_with,
    shuffle_row_counts,
)
from tests.models.barcodes import nearest_known

CONSTANT_REGION = random_bases(random.Random(0), 150)


def make_tag_pairs(generator, size):
    first_tags, second_tags = (
        [random_bases(generator, 20) for _ in range(round(size**0.5))] for _ in range(2)
    )
    return [first + second for first in first_tags for second in second_tags]


def make_library_factory(make_barcode):
    return lambda generator, size: [
        make_barcode(lambda length: random_bases(generator, length), i)
        for i in range(size)
    ]


LIBRARY_DESIGNS = {
    "random": make_library_factory(lambda bases, i: bases(26)),
    "constant start": make_library_factory(
        lambda bases, i: CONSTANT_REGION[:20] + bases(20)
    ),
    "constant end": make_library_factory(
        lambda bases, i: bases(20) + CONSTANT_REGION[:20]
    ),
    "constant middle": make_library_factory(
        lambda bases, i: bases(10) + CONSTANT_REGION[:30] + bases(10)
    ),
    "constant ends": make_library_factory(
        lambda bases, i: CONSTANT_REGION[:35] + bases(20) + CONSTANT_REGION[-9:]
    ),
    "either end constant": make_library_factory(
        lambda bases, i: (CONSTANT_REGION[:20] + bases(20))[:: 1 if i % 2 else -1]
    ),
    "a few strains": make_library_factory(
        lambda bases, i: CONSTANT_REGION[i % 5 * 20 :][:20] + bases(20)
    ),
    "all pairs of tags": make_tag_pairs,
}


def make_barcodes_df(spark, barcodes):
    return spark.createDataFrame(zip(set(barcodes)), "barcode string")


@pytest.mark.parametrize("design", LIBRARY_DESIGNS)
def test_candidate_count_scales_with_observed_barcodes_not_library_size(spark, design):
    generator = random.Random(1)
    for size in (300, 1200):
        library = LIBRARY_DESIGNS[design](generator, size)
        observed = [
            mutate(generator, known, generator.randint(1, 3)) for known in library * 3
        ]
        pairs = collect_rows(
            candidate_pairs(
                make_barcodes_df(spark, observed), make_barcodes_df(spark, library)
            )
        )
        assert len(set(observed)) <= len(pairs) == len(set(pairs)) < 3 * len(observed)


def test_unmatched_join_keys_are_not_shuffled_for_large_mixed_length_library(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 20_000)
    session = session_with(spark, STATIC_PLAN_CONF)
    generator = random.Random(3)
    library = [random_bases(generator, 21 + i % 7) for i in range(70)]
    mutated_to_known = {mutate(generator, known, 3): known for known in library}
    counts = dict.fromkeys(
        [*mutated_to_known, *(random_bases(generator, 24) for _ in range(2000))], 1
    )
    assigned_df = assign_to_library(
        make_count_table(session, {"s": counts}), make_barcodes_df(session, library)
    )
    assert max(shuffle_row_counts(assigned_df)) <= len(counts)
    assert_same_rows(
        assigned_df.select("barcode", "known"),
        [(barcode, mutated_to_known.get(barcode)) for barcode in counts],
    )


@pytest.mark.parametrize("broadcast_bytes", [execution.MAX_BROADCAST_BYTES, 0])
def test_assignments_match_brute_force_for_every_design(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", broadcast_bytes)
    generator = random.Random(2)
    library = [
        barcode
        for design in LIBRARY_DESIGNS.values()
        for barcode in design(generator, 12)
    ] + make_tag_pairs(generator, 64)
    library += [CONSTANT_REGION + random_bases(generator, 12) for _ in range(8)]
    library += [
        random_bases(generator, generator.randint(1, 9), "ACé") for _ in range(60)
    ]
    library += [mutate(generator, CONSTANT_REGION[60:85], 2) for _ in range(30)]
    observed = {
        mutate(generator, known, generator.choice([0, 2, 3, 3, 4]))
        for known in library * 2
    } - {""}
    expected = []
    for barcode in observed:
        nearest = nearest_known(barcode, set(library))
        expected.append(
            (
                barcode,
                *{0: (None, "unmatched"), 1: (*nearest, None)}.get(
                    len(nearest), (None, "tied")
                ),
            )
        )
    assigned_df = assign_to_library(
        make_count_table(spark, {"s": dict.fromkeys(observed, 1)}),
        make_barcodes_df(spark, library),
    )
    assert_same_rows(assigned_df.select("barcode", "known", "reason"), expected)
