"""Reorient reads of circular constructs so that they all start at the construct's ``anchor``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.execution import join_by_size
from clonetally.functions.dna import reverse_complement
from clonetally.functions.structs import expand_struct

# The anchor's first ten non-overlapping 20-mers vote on a read's origin; at least five must match.
NUM_ANCHORS = 10
ANCHOR_LENGTH = 20
MIN_VOTES = 5


def _origin_votes(seq_col: str) -> Column:
    """Return a sorted array of the origin offsets implied by the anchor k-mers found in ``seq_col``."""
    origin_sql = f"pmod(nullif(instr({seq_col}, piece), 0) - 1 - {ANCHOR_LENGTH} * i, greatest(length({seq_col}), 1))"
    return F.expr(
        f"sort_array(array_compact(transform(pieces, (piece, i) -> {origin_sql})))"
    )


def reorient(reads: DataFrame, constructs: DataFrame) -> DataFrame:
    """Rotate ``seq``, reverse-complementing it first if needed, and add ``outcome`` and ``rotation`` columns.

    The rotation is the upper median of the origin votes. The outcome is ``forward`` or ``reverse`` on success.
    Otherwise it is ``no_anchor`` or ``unplaced``, and the read is unchanged.
    """
    kmers_sql = f"transform(sequence(0, {NUM_ANCHORS - 1}), i -> substr(anchor, i * {ANCHOR_LENGTH} + 1, {ANCHOR_LENGTH}))"
    anchored_constructs = constructs.filter(
        F.length("anchor") >= NUM_ANCHORS * ANCHOR_LENGTH
    )
    anchors = anchored_constructs.selectExpr("construct", f"{kmers_sql} AS pieces")
    try_reverse = F.array_size("forward_votes") < MIN_VOTES
    reoriented_sql = """
        struct(
            CASE WHEN pieces IS NULL THEN 'no_anchor' WHEN origin IS NULL THEN 'unplaced'
                 WHEN flipped IS NULL THEN 'forward' ELSE 'reverse' END AS outcome,
            origin AS rotation,
            coalesce(concat(substr(strand, origin + 1), left(strand, origin)), seq) AS seq)
    """
    return (
        join_by_size(reads, anchors, ["construct"], "left")
        .withColumn("forward_votes", _origin_votes("seq"))
        .withColumn("flipped", F.when(try_reverse, reverse_complement("seq")))
        .withColumn(
            "votes",
            F.when(try_reverse, _origin_votes("flipped")).otherwise(
                F.col("forward_votes")
            ),
        )
        .withColumn(
            "origin",
            F.expr(
                f"if(size(votes) >= {MIN_VOTES}, votes[int(size(votes) div 2)], NULL)"
            ),
        )
        .withColumn("strand", F.coalesce("flipped", "seq"))
        .select(
            *[name for name in reads.columns if name != "seq"],
            expand_struct(F.expr(reoriented_sql)),
        )
    )
