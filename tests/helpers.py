"""Helpers for building small test inputs and comparing results."""

import math
import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [repr(value) for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(expected)


def make_count_table(
    spark: SparkSession, samples: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Build a count table from a ``{sample_id: {barcode: count}}`` mapping."""
    rows = [
        (sample, barcode, n)
        for sample, counts in samples.items()
        for barcode, n in counts.items()
    ]
    return spark.createDataFrame(rows, "sample_id string, barcode string, n bigint")


def random_bases(rng: random.Random, length: int, alphabet: str = "ACGT") -> str:
    return "".join(rng.choices(alphabet, k=length))


def mutate(
    rng: random.Random, text: str, edits: int = 1, alphabet: str = "ACGT"
) -> str:
    """Apply random substitutions, insertions and deletions to ``text``."""
    for _ in range(edits):
        position = rng.randint(0, len(text))
        n_inserted, n_deleted = rng.choice([(1, 1), (1, 1), (1, 0), (0, 1)])
        text = (
            text[:position]
            + random_bases(rng, n_inserted, alphabet)
            + text[position + n_deleted :]
        )
    return text


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create an isolated session so that the settings do not leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def plan_nodes(df: DataFrame) -> list[str]:
    """Return the operator names in the physical plan, from the top down."""
    return re.findall(
        r"(?m)^[^A-Za-z]*(\w+)", df._jdf.queryExecution().executedPlan().treeString()
    )


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the row count of each shuffle. Its session must use ``STATIC_PLAN_CONF``."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def read_part_files(directory: Path) -> str:
    """Concatenate the contents of all part files under a directory, in path order."""
    return "".join(file.read_text() for file in sorted(directory.rglob("part-*")))
