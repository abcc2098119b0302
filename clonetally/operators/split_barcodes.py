"""Extract split barcodes with a fixed layout from reads.

The layout is contiguous: an anchor (the end of flank ``up``), variable bases, a spacer, the same number of variable
bases, and a second anchor (the start of flank ``dn``). Each anchor allows one mismatch; the spacer must match exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.execution import join_by_size
from clonetally.functions.structs import expand_struct

# Number of flank bases in each anchor, and number of variable bases on each side of the spacer.
ANCHOR_LENGTH = 5
HALF_LENGTH = 20


def _anchors() -> dict[str, Column]:
    return {
        "up": F.right("up", F.lit(ANCHOR_LENGTH)),
        "dn": F.left("dn", F.lit(ANCHOR_LENGTH)),
    }


def add_pattern_template(templates: DataFrame, spacer: str) -> DataFrame:
    """Add ``pattern_template``, which spells out the layout, such as ``CGGTT[20]TCAG[20]TTGGC``."""
    up, dn = _anchors().values()
    barcode_layout = F.lit(f"[{HALF_LENGTH}]{spacer}[{HALF_LENGTH}]")
    return templates.withColumn("pattern_template", F.concat(up, barcode_layout, dn))


def _one_mismatch_regex(anchor: str) -> Column:
    """Build a regex that matches the literal anchor with at most one mismatch."""
    escaped = F.transform(
        F.split(anchor, ""), lambda char: F.format_string(r"\x{%x}", F.ascii(char))
    )

    def with_wildcard_at(pos: Column) -> Column:
        return F.array_join(
            F.transform(escaped, lambda char, i: F.when(i == pos, ".").otherwise(char)),
            "",
        )

    return F.format_string(
        "(?:%s)",
        F.array_join(F.transform(escaped, lambda _, pos: with_wildcard_at(pos)), "|"),
    )


def _patterns(samples: DataFrame, spacer: str, half_length: int) -> DataFrame:
    """Return each sample's two anchors and the regex ``pattern`` for its layout.

    The regex starts with the spacer, its only fixed literal, then checks the left side with a lookbehind and
    matches the right side.
    """
    half_regex = f".{{{half_length:d}}}"
    spacer = re.escape(spacer.upper())
    up_regex = _one_mismatch_regex("up")
    dn_regex = _one_mismatch_regex("dn")
    pattern = F.concat(
        F.lit(f"{spacer}(?<="),
        up_regex,
        F.lit(f"{half_regex}{spacer}){half_regex}"),
        dn_regex,
    )
    return samples.withColumns(_anchors()).select(
        "sample_id", "up", "dn", pattern.alias("pattern")
    )


def find_split_barcodes(
    reads: DataFrame, samples: DataFrame, spacer: str, half_length: int = HALF_LENGTH
) -> DataFrame:
    """Add the leftmost ``barcode`` to the upper-case reads of ``samples``, searching the given strand only.

    Also add the 0-based ``barcode_start`` and the anchor ``mismatches``. All three are null if there is no match.
    """
    length = 2 * half_length + len(spacer)
    start = F.expr(
        f"struct(nullif(regexp_instr(seq, pattern), 0) - 1 - {half_length:d} AS barcode_start)"
    )
    mismatches_sql = (
        "int(substr(seq, barcode_start - length(up) + 1, length(up)) != up)"
        f" + int(substr(seq, barcode_start + {length} + 1, length(dn)) != dn)"
    )
    return (
        join_by_size(reads, _patterns(samples, spacer, half_length), ["sample_id"])
        .select("*", expand_struct(start))
        .selectExpr(
            "*",
            f"substr(seq, barcode_start + 1, {length}) AS barcode",
            f"{mismatches_sql} AS mismatches",
        )
        .drop("up", "dn", "pattern")
    )
