"""Test benchmark decontamination against a brute-force search for every window at every position."""

import math
import random
import re

import pytest

from clonetally import execution
from clonetally.llm import decontamination
from clonetally.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    lower_ascii,
    with_doc_ids,
    edge_case_rows,
    random_prose,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def window_matches(window, candidate, rule):
    if rule.min_containment == 1:
        return window == candidate
    width = min(len(window), rule.shingle_words)
    shingle_matches = [
        window[i : i + width] == candidate[i : i + width]
        for i in range(len(window) - width + 1)
    ]
    return sum(shingle_matches) >= math.ceil(
        rule.min_containment * len(shingle_matches)
    )


def brute_force(rows, items, rule=OverlapRule()):
    for doc_id, text in rows:
        words, hit_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, item in items:
            item = tokenize(item)
            size = min(len(item), rule.window_words)
            for window in [
                item[i : i + size] for i in range(len(item) - size + 1) if item
            ]:
                for start in range(len(words) - size + 1):
                    if window_matches(window, words[start : start + size], rule):
                        hit_positions.update(range(start, start + size))
                        matched_item_ids.add(item_id)
        starts, ends = sorted(
            i for i in hit_positions if i - 1 not in hit_positions
        ), sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_item_ids - {None}
        ), spans


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_handles_passages_short_items_and_edge_cases(spark):
    rng = random.Random(1)
    passage, other_passage = (
        " ".join(f"{letter}{i}" for i in range(13)) for letter in "qz"
    )
    items = [
        (10, passage),
        (9, passage + " more"),
        (9, "École normale"),
        (None, other_passage),
        (3, "one"),
        (4, None),
        (5, "?!"),
    ]
    items.append((6, "ha " * 11))
    texts = [
        f"{random_prose(rng, 30)} {passage.upper().replace(' ', ', ')} {random_prose(rng, 5)} {passage}",
        passage[: passage.index("q9")],
        passage[passage.index("q3") :],
        passage.replace("q6", "x"),
        other_passage,
        "école normale, ÉCOLE NORMALE",
        "ha " * 25,
        random_prose(rng, 20_000) + " " + passage,
    ]
    rows = [
        *with_doc_ids(texts),
        *edge_case_rows(),
        (None, passage),
        (2, texts[2]),
        (2, "clean under a dirty id"),
    ]
    docs = documents(spark, rows)
    expected = list(brute_force(rows, items))
    assert_same_rows(find_contamination(docs, benchmark(spark, items)), expected)
    clean_docs = drop_contaminated(docs, benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [row for row, report in zip(rows, expected) if not report[2]],
    )


@pytest.mark.parametrize(
    "rule", [OverlapRule(8, 2, 0.7, filter_rows=1), OverlapRule(6, 3, 1.0)]
)
def test_prefix_filter_has_no_false_negatives_on_repetitive_text(spark, rule):
    rng = random.Random(2)
    rows, items = (
        with_doc_ids(
            " ".join(rng.choices("abc", k=rng.randint(min_words, max_words)))
            for _ in range(count)
        )
        for count, min_words, max_words in ((60, 0, 40), (8, 5, 12))
    )
    actual = find_contamination(documents(spark, rows), benchmark(spark, items), rule)
    assert_same_rows(actual, brute_force(rows, items, rule))


def test_heavily_duplicated_row_is_verified_once_and_reported_per_occurrence(
    spark, monkeypatch
):
    passage = " ".join(f"q{i}" for i in range(11))
    rows = [*[(None, f"see {passage}")] * 300, (1, passage), (2, "clean"), (None, None)]
    items = [(7, passage)]
    lookup_row_counts = {}

    def look_up_spy(df, table, keys, weight):
        lookup_row_counts[weight] = df.count()
        return execution.look_up(df, table, keys, weight)

    monkeypatch.setattr(decontamination, "look_up", look_up_spy)
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(execution, "HOT_KEY_ROWS", 100)
    assert_same_rows(
        find_contamination(documents(spark, rows), benchmark(spark, items)),
        brute_force(rows, items),
    )
    assert lookup_row_counts["frequency"] == 2 * 7


def test_empty_tables(spark):
    assert collect_rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, 0, [], [])]
    assert (
        collect_rows(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "a b")]))
        )
        == []
    )
