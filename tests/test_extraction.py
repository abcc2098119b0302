"""Tests for the flank search, using synthetic reads with injected errors."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clonetally.functions import flank_search
from clonetally.operators.extraction import find_barcodes
from clonetally.params import SearchParams
from tests.helpers import assert_same_rows, mutate, random_bases
from tests.models.reads import extract_from_either_strand, reverse_complement

UP = "GTCGACCTGCAGCGTACG"
DN = "AGAGACCTCGTGGACATC"
BARCODE = "CATTGGCAAGCTTCCGATCCGGTT"


def run_both_flank_searches(reads, params):
    """Return the hits for ``(seq, up, dn)`` tuples, asserting that the short- and long-flank searches agree."""
    columns = [pa.array(column, pa.string()) for column in zip(*reads)]
    hits = []
    for max_errors in (-1, 100):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(flank_search, "MAX_ENUMERATED_ERRORS", max_errors)
            hits.append(flank_search.search_batch(*columns, params, True).to_pylist())
    assert hits[0] == hits[1]
    return hits[0]


def assert_matches_enumeration(reads, error_rate, min_overlap):
    for (seq, up, dn), hit in zip(
        reads, run_both_flank_searches(reads, SearchParams(error_rate, min_overlap))
    ):
        strand, best = extract_from_either_strand(
            seq, up, dn, Fraction(str(error_rate)), min_overlap
        )
        expected = best and (
            best.score,
            strand == "-",
            best.start,
            best.start + len(best.barcode),
            *best[2:4],
        )
        assert (hit and tuple(hit.values())) == expected, (seq, up, dn)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ACTNé", max_size=18), min_size=1, max_size=5),
    st.text("ACTNY", min_size=1, max_size=8),
    st.text("ACTNW", min_size=1, max_size=8),
    st.sampled_from([0.0, 0.15, 0.25, 0.4]),
    st.integers(1, 4),
)
def test_tie_breaking_matches_reference_for_repetitive_reads(
    seqs, up, dn, error_rate, min_overlap
):
    assert_matches_enumeration([(seq, up, dn) for seq in seqs], error_rate, min_overlap)


def test_batch_supports_mixed_constructs_and_read_lengths():
    generator = random.Random(5)
    constructs = [
        (UP, DN),
        (UP, "ACACACACACACACACACACAC"),
        (random_bases(generator, 34), "TTTTTTTTTTA"),
    ]
    reads = []
    for _ in range(400):
        up, dn = generator.choice(constructs)
        parts = (
            mutate(generator, part, generator.randrange(4))
            for part in (up, BARCODE, dn)
        )
        seq = random_bases(generator, generator.choice([0, 0, 0, 3, 300])) + "".join(
            parts
        )
        seq = seq[generator.randrange(16) : len(seq) - generator.randrange(16)]
        reads.append((generator.choice([seq, reverse_complement(seq)]), up, dn))
    assert_matches_enumeration(reads, 0.1, 3)


@pytest.mark.parametrize("letters", ["ACGT", "AAAC"])
def test_long_flanks_match_up_to_error_limit(letters):
    generator = random.Random(6)
    up = random_bases(generator, 90, letters)
    dn = random_bases(generator, 70, letters)
    reads = []
    for _ in range(600):
        seq = "".join(
            mutate(generator, part, generator.randrange(13))
            for part in (up, BARCODE, dn)
        )
        seq = f"TTGCA{seq}GGTAC"[
            generator.choice([0, 0, 9, 50, 90]) : -generator.choice([1, 1, 9, 50, 70])
        ]
        reads.append((generator.choice([seq, reverse_complement(seq)]), up, dn))
    hits = run_both_flank_searches(reads, SearchParams())
    assert None in hits and max(hit["up_errors"] for hit in hits if hit) == 9


def test_find_barcodes_on_known_examples(spark):
    expected = [
        (UP + BARCODE + DN, BARCODE, "+", 0),
        (reverse_complement("AA" + UP + BARCODE + DN), BARCODE, "-", 0),
        (UP + DN, "", "+", 0),
        (UP[:8] + "A" + UP[9:] + BARCODE + DN, BARCODE, "+", 1),
        ("TT" + UP[:8] + UP[9:] + BARCODE + DN, BARCODE, "+", 1),
        (UP[-3:] + BARCODE + DN[:3], BARCODE, "+", 0),
        (UP + BARCODE + DN[:2], None, None, None),
        (UP[:8] + "AA" + UP[10:] + BARCODE + DN, None, None, None),
        (DN + BARCODE + UP, None, None, None),
        (reverse_complement(UP + "AA" + DN) + UP + "CC" + DN, "CC", "+", 0),
        ("", None, None, None),
        (None, None, None, None),
    ]
    reads_df = spark.createDataFrame(
        [(row[0], UP, DN) for row in expected], "seq string, up string, dn string"
    )
    assert_same_rows(
        find_barcodes(reads_df).select("seq", "barcode", "strand", "up_errors"),
        expected,
    )
