"""Tests for read pair overlap detection and merging, using synthetic reads with injected errors."""

import random

from clonetally.operators.pairs import merge_pairs, overlap_pairs
from clonetally.params import MergeParams
from tests.helpers import assert_same_rows, random_bases
from tests.models.reads import merge, reverse_complement, trim_and_repair

PAIRS_SCHEMA = "no int, seq1 string, qual1 string, seq2 string, qual2 string"


def test_noisy_and_repetitive_pairs_match_brute_force_alignment(spark):
    generator, pairs = random.Random(2), []
    for pair_no in range(600):
        fragment = random_bases(
            generator,
            generator.randint(25, 160),
            generator.choice(["ACGT", "ACGT", "AAAAAAAAT"]),
        )
        fields = []
        for strand in (fragment, reverse_complement(fragment)):
            read = (strand + random_bases(generator, 300))[
                : generator.choice([29, 30, 60, 100, 100, 300])
            ]
            fields.append(
                "".join(
                    base if generator.random() > 0.04 else generator.choice("ACGTN")
                    for base in read
                )
            )
            fields.append(random_bases(generator, len(read), "/0>?I"))
        pairs.append((pair_no, *fields))
    pairs_df = spark.createDataFrame(pairs, PAIRS_SCHEMA)
    merged_df = merge_pairs(pairs_df).select(
        "no", "mate_offset", "overlap_len", "mismatches", "seq", "qual", "verdict"
    )
    assert_same_rows(
        merged_df,
        [(pair_no, *(merge(*fields) or [None] * 6)) for pair_no, *fields in pairs],
    )
    cleaned_df = overlap_pairs(pairs_df).select(
        *pairs_df.columns, "insert_size", "repaired_bases", "trimmed_bases"
    )
    assert_same_rows(
        cleaned_df, [(pair_no, *trim_and_repair(*fields)) for pair_no, *fields in pairs]
    )


def test_mismatch_rate_limit_applies_to_short_overlaps(spark):
    r1_seqs = ["TTTTTTGACGCAGCAC", "TTTTTTGTCGCAGCTC", "TTTTTTGTCGCTGCTC"]
    pairs = [
        (pair_no, seq, "#" * 16, reverse_complement("GACGCAGCACAAAAAA"), "I" * 16)
        for pair_no, seq in enumerate(r1_seqs)
    ]
    merged_df = merge_pairs(
        spark.createDataFrame(pairs, PAIRS_SCHEMA), MergeParams(min_overlap=10)
    )
    fragment = "TTTTTTGACGCAGCACAAAAAA"
    assert_same_rows(
        merged_df.select("no", "seq", "repaired_bases"),
        [(0, fragment, 0), (1, fragment, 2), (2, None, 0)],
    )
