"""Column expression helpers for regex matches within a string, using only built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, or the given capture group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match (see ``find_matches``) with the corresponding element of the ``replacements`` array."""
    parts = F.split(text, pattern)
    return F.array_join(
        F.zip_with(parts, replacements, lambda part, repl: F.concat_ws("", part, repl)),
        "",
    )


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array. Stride doubling avoids the quadratic cost of appending."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def prefix_scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
        )

    return let(numbers, prefix_scan)
