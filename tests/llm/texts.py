"""Small corpora. All prose and junk here is made up for the tests."""

import random
import re
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = [
    "ba",
    "ken",
    "di",
    "lor",
    "mu",
    "sta",
    "ri",
    "pel",
    "on",
    "ve",
    "tá",
    "gis",
]
VOCABULARY = [
    "the",
    "of",
    "and",
    "a",
    "to",
    *map("".join, product(SYLLABLES, SYLLABLES, ("", "n", "ly"))),
]
ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key score size shard Slot words count document lot weight N_Words a.b secrets passages p_value kept epoch block
    position row rank text_hash recurring copies part set_no pii_kinds
""".split()


def random_prose(generator: random.Random, n_words: int) -> str:
    """Generate random sentences of up to twelve words, with a few sentences per line."""
    words = generator.choices(VOCABULARY, ZIPF_WEIGHTS, k=n_words)
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "".join(
        sentence + generator.choice(" \n") for sentence in sentences
    ).rstrip()


def random_low_quality_text(generator: random.Random, n_words: int) -> str:
    """Generate prose corrupted with symbols, all caps, menu separators or repeated words."""
    corrupt_word = generator.choice(
        [
            lambda word: word + generator.choice("#$%&*") * 3,
            lambda word: word.upper() + "!!",
            lambda word: word + " |",
            lambda word: " ".join([word] * 6),
        ]
    )
    return re.sub(
        r"\S+", lambda match: corrupt_word(match[0]), random_prose(generator, n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank, very short and very long texts, duplicate rows, and duplicate and null IDs."""
    rng = random.Random(99)
    duplicate_text = random_prose(rng, 80)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (-4, "One"),
        (-5, "ÉCOLE Straße İ K 😀 \0 x y"),
        (-6, random_prose(rng, 200_000)),
        (-7, "x" * 50_000),
        (-8, duplicate_text),
        (-8, duplicate_text),
        (-8, random_prose(rng, 70)),
        (None, random_prose(rng, 60)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding columns whose names collide with operator columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    conflicting_columns = [
        F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return docs_df.repartition(2).select(
        "*", *conflicting_columns, F.expr("map('k', 1) AS tags")
    )


def with_doc_ids(texts: Iterable[str]) -> list[tuple[int, str]]:
    return list(enumerate(texts))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
