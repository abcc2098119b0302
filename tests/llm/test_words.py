"""Test word splitting in Arrow batches, and prefix sums."""

from itertools import accumulate
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clonetally.llm.ordering import with_exclusive_prefix_sum
from clonetally.llm.words import LONG_WORD_BYTES, Words, scramble, iter_text_slices
from tests.helpers import assert_same_rows, session_with
from tests.llm.texts import split_on_whitespace


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("aaaBé😀 \n\t ", max_size=30), max_size=8),
    st.integers(1, 40),
)
def test_slices_preserve_all_words_and_hash_consistently(texts, limit):
    actual, hashes = [], {}
    for text_slice in iter_text_slices(pa.array(texts, pa.string()), limit):
        words = Words(text_slice)
        decoded_words = [word.decode() for word in words.spellings().to_pylist()]
        actual += [
            decoded_words[start:end]
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        assert all(
            hashes.setdefault(word, value) == value
            for word, value in zip(decoded_words, words.hashes())
        )
    assert actual == [split_on_whitespace(text) for text in texts]
    assert len(set(hashes.values())) == len(hashes)


@pytest.mark.parametrize("length", [LONG_WORD_BYTES, LONG_WORD_BYTES + 1, 1_000_000])
def test_long_word_hash_covers_all_bytes_in_bounded_rounds(length):
    word = "x" * length
    variants = [word[:i] + "y" + word[i + 1 :] for i in (0, length // 2, length - 1)]
    words = Words(pa.array([f"a {word} {word}x", " ".join(variants), word]))
    with patch("clonetally.llm.words.scramble", wraps=scramble) as scramble_spy:
        hashes = words.hashes()
    assert scramble_spy.call_count <= LONG_WORD_BYTES // 8
    assert hashes[1] == hashes[-1] and len(set(hashes)) == len(hashes) - 1
    assert words.hashes(5)[1] == Words(pa.array(["xxxxx"])).hashes()[0]


def test_stem_length_is_measured_in_code_points():
    words = [
        "дураки",
        "дурной",
        "да",
        "naïveté",
        "abcdé",
        "abcdeé",
        "😀😀😀😀😀😀",
        "plainly",
        "é",
    ]
    stems = Words(pa.array([" ".join(word[:5] for word in words)]))
    assert Words(pa.array(words)).hashes(5).tolist() == stems.hashes().tolist()
    assert not len(Words(pa.array([" "])).hashes(5))


def test_prefix_sum_carries_across_range_partitions_of_large_group(spark):
    session = session_with(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
    )
    group_sizes = {None: 60, "large": 200, "small": 2}
    rows = [
        (group, i, prefix_sum)
        for group, n in group_sizes.items()
        for i, prefix_sum in enumerate(accumulate([0, *range(n)]))
    ]
    df = session.createDataFrame(rows, "name string, no bigint, expected bigint").drop(
        "expected"
    )
    assert_same_rows(
        with_exclusive_prefix_sum(df, "before", F.col("no"), ["name"], ["no"]), rows
    )
