"""Test temperature-based source mixing."""

import math
import random
from collections import Counter
from functools import reduce
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clonetally.llm.mixing import MixtureConfig, choose_exponent, mix_sources
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    with_doc_ids,
    edge_case_rows,
    random_prose,
    split_on_whitespace,
)
from tests.models import group_by_key

SIZES = np.array([10, 1000, 50_000])
SOURCES = np.array([1, 3, 1])


def weights(exponent):
    powers = np.repeat(SIZES, SOURCES) ** exponent
    return powers / powers.sum()


def with_sources(docs_df):
    source_expr = (
        "CASE WHEN doc_id % 10 < 7 THEN 'web' WHEN doc_id % 10 < 9 THEN '' END"
    )
    return docs_df.withColumn(
        "source", F.expr(f"if(doc_id IN (-1, -2), 'blank', {source_expr})")
    )


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    uncapped = weights(
        choose_exponent(
            SIZES, SOURCES, 1000, MixtureConfig(target_entropy=0.8, max_epochs=100)
        )
    )
    assert -(uncapped * np.log(uncapped)).sum() == pytest.approx(0.8 * math.log(5))
    capped = weights(
        choose_exponent(
            SIZES, SOURCES, 50_000, MixtureConfig(target_entropy=0.8, max_epochs=3)
        )
    )
    assert capped[0] * 50_000 / 10 == pytest.approx(3)
    assert (
        choose_exponent(SIZES, SOURCES, 1000, MixtureConfig(target_entropy=0.01)) == 1
    )
    with pytest.raises(ValueError, match="more than 4.0 epochs"):
        choose_exponent(SIZES, SOURCES, 10**6, MixtureConfig())


def test_each_source_fills_token_quota_with_whole_epochs_and_blocks(spark):
    rng = random.Random(1)
    rows = with_doc_ids(random_prose(rng, rng.randint(5, 30)) for _ in range(600))
    config = MixtureConfig(budget=12_000, target_entropy=0.97, block_tokens=200)
    columns = "source", "doc_id", "weight", "epoch", "block", "position"
    mixed_rows = (
        mix_sources(with_sources(documents(spark, rows)), config)
        .select(*columns)
        .collect()
    )
    token_counts = {doc_id: len(split_on_whitespace(text)) for doc_id, text in rows}
    by_source = group_by_key(mixed_rows, lambda row: row.source)
    source_weights = [sampled[0].weight for sampled in by_source.values()]
    assert sum(source_weights) == pytest.approx(1) and -np.dot(
        source_weights, np.log(source_weights)
    ) == pytest.approx(0.97 * math.log(3))
    for sampled in by_source.values():
        assert (
            0
            <= sampled[0].weight * 12_000
            - sum(token_counts[row.doc_id] for row in sampled)
            < 31
        )
    assert {row.epoch for row in by_source["web"]} == {0} and len(
        by_source["web"]
    ) < 420

    by_epoch = group_by_key(by_source[None], lambda row: row.epoch)
    first, second, last = (
        Counter(row.block for row in sorted(by_epoch[n], key=lambda r: r.position))
        for n in range(3)
    )
    assert first.total() == 60 and first == second and list(first) != list(second)
    assert all(last[block] == first[block] for block in list(last)[:-1])
    assert_same_rows(
        mix_sources(with_sources(documents(spark, rows[::-1])), config).select(
            *columns
        ),
        mixed_rows,
    )


def test_mixture_matches_reading_shuffled_blocks_up_to_quota(spark):
    def signed_hash(*parts):
        unsigned = reduce(
            lambda seed, part: xxh64_intdigest(part, seed), [bytes(4), *parts], 42
        )
        return unsigned - 2**64 * (unsigned >> 63)

    rng = random.Random(2)
    rows = [
        (i, random_prose(rng, rng.randint(5, 30)), "aaaaaaabbc"[i % 10])
        for i in range(400)
    ]
    by_source = group_by_key(rows, lambda row: row[2])
    expected = []
    budget = sum(len(text.split()) for _, text, _ in rows)
    for source, docs in by_source.items():
        n_blocks, candidates = (
            math.ceil(sum(len(text.split()) for _, text, _ in docs) / 100),
            [],
        )
        for epoch, (doc_id, text, _) in (
            (epoch, doc) for epoch in range(4) for doc in docs
        ):
            doc_hash = signed_hash(doc_id.to_bytes(8, "little"), text.encode())
            block_sort_key = signed_hash(
                source.encode(),
                epoch.to_bytes(4, "little"),
                (doc_hash % n_blocks).to_bytes(8, "little"),
            )
            candidates.append(
                (epoch, block_sort_key, doc_hash, len(text.split()), doc_id)
            )
        candidates.sort()
        cumulative_tokens = accumulate(candidate[3] for candidate in candidates)
        expected += [
            (candidate[4], candidate[0])
            for candidate, total in zip(candidates, cumulative_tokens)
            if total <= budget // 3
        ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert_same_rows(
        mix_sources(docs, MixtureConfig(target_entropy=1, block_tokens=100)).select(
            "doc_id", "epoch"
        ),
        expected,
    )


def test_proportional_weights_repeat_edge_case_rows_from_sources_with_tokens(spark):
    docs_df = with_sources(documents(spark, [*edge_case_rows(), (8, "a b c")]))
    total_tokens = 3 + sum(
        len(split_on_whitespace(text)) for _, text in edge_case_rows()
    )
    mixed_df = mix_sources(
        docs_df, MixtureConfig(budget=2 * total_tokens, target_entropy=0)
    )
    expected = 2 * collect_rows(
        docs_df.filter("NOT source <=> 'blank'").drop(
            "weight", "epoch", "block", "position"
        )
    )
    assert_same_rows(mixed_df.drop("weight", "epoch", "block", "position"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(mix_sources(with_sources(documents(spark, [])))) == []
