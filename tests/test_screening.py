"""Tests for screening reads against all constructs, using synthetic, deliberately truncated reads."""

import random
from collections import Counter

import pytest

from clonetally.operators.screening import (
    count_matching_reads,
    has_exact_flanks,
    seed_hits,
    seed_index,
)
from clonetally.params import LengthRange
from tests.helpers import assert_same_rows, mutate, random_bases
from tests.models.reads import IUPAC_CODES, matches_flanks, reverse_complement

READS_SCHEMA = "sample_id string, record_no bigint, seq string"
CONSTRUCTS_SCHEMA = "construct string, up string, dn string"
TEMPLATES_SCHEMA = "template bigint, up string, dn string"
UP = "CAGCCCTCTCATACTTCC"
DN = "CCATGCGAGGCGATAGAG"


def make_flanked_read(generator, up, dn):
    def resolve_iupac_codes(flank):
        return "".join(
            generator.choice(
                IUPAC_CODES.get(letter, "AN." if letter == "N" else letter)
            )
            for letter in flank
        )

    padding = [random_bases(generator, 10) for _ in range(2)]
    seq = (
        resolve_iupac_codes(up)
        + random_bases(generator, generator.choice([19, 20, 35, 60, 61]))
        + resolve_iupac_codes(dn)
    ).join(padding)
    trim_start, trim_end = (
        generator.choice([0, 0, 10, 11, len(flank) + 7, len(flank) + 8])
        for flank in (up, dn)
    )
    seq = mutate(
        generator, seq[trim_start : len(seq) - trim_end], generator.choice([0, 0, 0, 1])
    )
    return generator.choice(
        [seq, reverse_complement(seq), seq + reverse_complement(seq)]
    )


def test_counts_match_brute_force_for_short_ambiguous_and_shared_flanks(spark):
    generator = random.Random(1)
    alphabets = ["ACGT", "ACGT" * 6 + "NRYKMBV", "ACGT" * 4 + ".*[\\U"]
    lengths = [1, 3, 4, 5, 10, 11, 16, 17, 30]
    flanks = [
        random_bases(generator, length, letters)
        for length in lengths
        for letters in alphabets
    ] + ["NNNN"]
    templates = [(f"c{i}", *generator.choices(flanks, k=2)) for i in range(40)]
    templates.append(("twin", *templates[0][1:]))
    reads = [
        (f"s{i % 7}", i, make_flanked_read(generator, *generator.choice(templates)[1:]))
        for i in range(400)
    ]
    reads += [("s0", 400, ""), ("s0", 401, reads[0][2])]
    expected = Counter((sample, None) for sample, _, _ in reads) + Counter(
        (sample, name)
        for sample, _, seq in reads
        for name, up, dn in templates
        if matches_flanks(seq, up, dn)
        or matches_flanks(reverse_complement(seq), up, dn)
    )
    constructs_df = spark.createDataFrame(templates, CONSTRUCTS_SCHEMA)
    counts_df = count_matching_reads(
        spark.createDataFrame(reads, READS_SCHEMA), constructs_df
    )
    assert_same_rows(counts_df, [(*key, n) for key, n in expected.items()])


def test_reads_join_only_templates_with_shared_seed(spark):
    generator = random.Random(2)
    templates = [
        (i, random_bases(generator, 20), random_bases(generator, 20))
        for i in range(2000)
    ]
    reads = [
        ("s", i, make_flanked_read(generator, *templates[i][1:])) for i in range(500)
    ]
    index_df = seed_index(
        spark.createDataFrame(templates, TEMPLATES_SCHEMA), LengthRange(), 3
    )
    assert seed_hits(
        spark.createDataFrame(reads, READS_SCHEMA), index_df
    ).count() < 4 * len(reads)


def test_read_hits_template_once_without_spurious_short_flank_hits(spark):
    generator = random.Random(3)
    decoy_templates = [
        (i, random_bases(generator, 10), random_bases(generator, 10))
        for i in range(1, 200)
    ]
    barcode = "A" * 30
    seqs = [
        UP + barcode + DN,
        UP[-3:] + barcode + DN,
        UP + barcode + DN[:3],
        reverse_complement(UP + barcode + DN),
    ]
    reads = [("s", i, seq) for i, seq in enumerate(seqs)]
    index_df = seed_index(
        spark.createDataFrame([(0, UP, DN), *decoy_templates], TEMPLATES_SCHEMA),
        LengthRange(),
        3,
    )
    hits_df = seed_hits(spark.createDataFrame(reads, READS_SCHEMA), index_df)
    assert_same_rows(
        hits_df.select("record_no", "template"), [(i, 0) for _, i, _ in reads]
    )


def test_counts_deduplicate_records_and_skip_null_record_no_or_seq(spark):
    full_seq = UP + "A" * 30 + DN
    truncated_seq = UP[-3:] + "A" * 30 + DN
    reads = [
        ("s", 1, full_seq),
        ("s", 1, full_seq),
        ("s", 1, truncated_seq),
        ("s", 2, truncated_seq),
        ("s", 3, ""),
        ("s", 4, None),
    ]
    reads += [
        ("s", None, full_seq),
        (None, 1, full_seq),
        ("unnumbered", None, full_seq),
    ]
    constructs_df = spark.createDataFrame(
        [("c", UP, DN), ("unmet", DN, DN)], CONSTRUCTS_SCHEMA
    )
    expected = [("s", None, 3), ("s", "c", 2), (None, None, 1), (None, "c", 1)]
    expected += [("unnumbered", None, 0), ("unnumbered", "c", 0)]
    assert_same_rows(
        count_matching_reads(spark.createDataFrame(reads, READS_SCHEMA), constructs_df),
        expected,
    )
    assert_same_rows(
        count_matching_reads(spark.createDataFrame([], READS_SCHEMA), constructs_df), []
    )
    counts_df = count_matching_reads(
        spark.createDataFrame(reads[:5], READS_SCHEMA), constructs_df.limit(0)
    )
    assert_same_rows(counts_df, [("s", None, 3)])


@pytest.mark.parametrize(
    "shortest, seeding",
    [(5, (5, 1)), (6, (5, 1)), (7, (6, 2)), (8, (6, 2)), (9, (7, 3))],
)
def test_short_flanks_share_sparsest_seeding_that_covers_every_offset(
    spark, shortest, seeding
):
    templates = [(0, UP[:shortest], DN[:10]), (1, UP[:4], DN)]
    index_df = seed_index(
        spark.createDataFrame(templates, TEMPLATES_SCHEMA), LengthRange(), 3
    )
    assert_same_rows(
        index_df.select("size", "step").distinct(), [(10, 8), seeding, (0, 0)]
    )
    seqs = ["A" * offset + UP[:shortest] + "A" * 20 + DN[:3] for offset in range(6)]
    seqs += [reverse_complement(seq) for seq in seqs]
    hits_df = seed_hits(
        spark.createDataFrame(
            [("s", i, seq) for i, seq in enumerate(seqs)], READS_SCHEMA
        ),
        index_df,
    )
    assert_same_rows(
        hits_df.filter("template = 0").select("seq"), [(seq,) for seq in seqs]
    )


def test_exact_flanks_skip_regex_and_other_matches_are_still_found(spark):
    ambiguous_dn = "R" + DN[1:]
    exact_seqs = [
        UP + "A" * 20 + DN,
        "TT" + UP + "A" * 60 + DN + "TT",
        reverse_complement(UP + "A" * 30 + DN),
    ]
    fallback_seqs = [
        UP + "A" * 70 + exact_seqs[0],
        UP + "A" * 30 + DN[:3],
        UP[-3:] + "A" * 30 + DN,
        UP + "T" * 30 + "G" + DN[1:],
    ]
    unmatched_seqs = [
        UP + "A" * 19 + DN,
        UP + "A" * 61 + DN,
        DN + "A" * 30 + DN,
        UP + "T" * 30 + ambiguous_dn,
    ]
    reads_df = spark.createDataFrame(
        [
            ("s", i, seq)
            for i, seq in enumerate(exact_seqs + fallback_seqs + unmatched_seqs)
        ],
        READS_SCHEMA,
    )
    index_df = seed_index(
        spark.createDataFrame([(0, UP, DN), (1, UP, ambiguous_dn)], TEMPLATES_SCHEMA),
        LengthRange(),
        3,
    )
    exact_hits_df = seed_hits(reads_df, index_df).filter(
        has_exact_flanks(LengthRange())
    )
    assert_same_rows(
        exact_hits_df.select("template", "seq"), [(0, seq) for seq in exact_seqs]
    )
    constructs_df = spark.createDataFrame(
        [("plain", UP, DN), ("ambiguous", UP, ambiguous_dn)], CONSTRUCTS_SCHEMA
    )
    counts_df = count_matching_reads(reads_df, constructs_df)
    assert_same_rows(
        counts_df, [("s", None, 11), ("s", "plain", 6), ("s", "ambiguous", 1)]
    )


def test_index_deduplicates_seeds_without_shuffle(spark, capsys):
    index_df = seed_index(
        spark.createDataFrame([(0, "A" * 20, "AC" * 10)], TEMPLATES_SCHEMA),
        LengthRange(),
        3,
    )
    seeds = ["A" * 10, "T" * 10, "AC" * 5, "CA" * 5, "GT" * 5, "TG" * 5]
    assert_same_rows(index_df.selectExpr("string(seed)"), [(seed,) for seed in seeds])
    index_df.explain()
    assert "Exchange" not in capsys.readouterr().out
