"""Count barcodes against a reference library, allowing up to three edits.

For any split of a library barcode into two segments, one segment has at most one edit. That segment shares a
single-deletion key with the observed barcode's prefix or suffix of the same length, so edit distance only needs to
be computed for pairs that share a key.

The split point is chosen so that both segments are rare in the library: midway between the barcode's longest common
prefix and longest common suffix. A constant region is therefore paired with half of the variable bases. If the
prefix and suffix meet, as in a combinatorial library of two tags, overlapping segments are used. Then either one
segment has at most one edit, or each of the two outer ends does, so those ends together form a third segment.

An observed barcode is split using every segment layout of library barcodes of similar length, which can generate over
a hundred keys. Nearly all of these have no match and are filtered out map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import (
    join_by_size,
    join_skewed,
    look_up,
    materialize,
    materialize_with_sum,
    materialize_with_size_check,
    estimate_num_partitions,
)
from clonetally.operators.neighbours import deletion_keys
from clonetally.params import require

# A prefix or suffix is common if at least this many library barcodes share it.
CROWDING_THRESHOLD = 8
# Common affix lengths vary slightly by chance, so differences of fewer bases than this do not affect the split.
SLACK = 4
# Shorter segments find the same pairs plus a few false positives, so segment lengths can be capped for long barcodes.
MAX_RARE_LETTERS = 24
MAX_OUTER_END_LENGTH = 16
# Maximum number of 64-bit words in the Bloom filter of library keys. Each key sets four bits in a single word.
FILTER_WORDS = 2**20


def verified_library(verdicts: DataFrame) -> DataFrame:
    """Return the non-empty barcodes with at least one true ``is_real`` value and no false ones."""
    consensus = (
        verdicts.filter("barcode != ''")
        .groupBy("barcode")
        .agg(F.bool_and("is_real").alias("is_real"))
    )
    return consensus.filter("is_real").select("barcode")


def _common_affix_lengths(library: DataFrame) -> DataFrame:
    """Compute each barcode's longest common prefix and suffix lengths, accurate to within 2% above 128 bases."""
    sizes = "filter(sequence(0, length(barcode)), size -> size % shiftleft(1, int(log2(greatest(size, 64))) - 6) = 0)"
    affixes = (
        library.selectExpr("barcode", f"explode({sizes}) AS size")
        .selectExpr(
            "*",
            "posexplode(array(left(barcode, size), right(barcode, size))) AS (side, letters)",
        )
        .selectExpr("barcode", "size", "side", "xxhash64(side, letters) AS end")
    )
    common = (
        affixes.groupBy("end")
        .count()
        .filter(F.col("count") >= CROWDING_THRESHOLD)
        .withColumn("is_common", F.lit(True))
    )
    max_length_template = "max(if(is_common AND side = {}, size, 0)) AS common_{}"
    agg_exprs = (
        F.expr(max_length_template.format(side, name))
        for side, name in enumerate(["start", "end"])
    )
    return look_up(affixes, common, ["end"], "count").groupBy("barcode").agg(*agg_exprs)


def choose_segments(library: DataFrame) -> DataFrame:
    """Return two or three segments per barcode, each as a prefix length (``head``) and a suffix length (``tail``)."""
    affix_diff = "common_start - common_end"
    segments_expr = f"""
        stack(3, true, least(cut + lap, common_start + {MAX_RARE_LETTERS}), 0,
                 true, 0, least(length - cut + lap, common_end + {MAX_RARE_LETTERS}),
                 lap > 0, least(cut - lap, {MAX_OUTER_END_LENGTH}), least(length - cut - lap, {MAX_OUTER_END_LENGTH})
        ) AS (is_needed, head, tail)
    """
    return (
        _common_affix_lengths(library)
        .withColumn("length", F.length("barcode"))
        .selectExpr(
            "*",
            f"int(length div 2 + if(abs({affix_diff}) < {SLACK}, 0, ({affix_diff}) div 2)) AS cut",
        )
        .selectExpr("*", f"length - common_start - common_end < {SLACK} AS is_crowded")
        .selectExpr(
            "*", "if(is_crowded, int(least(cut, length - cut) div 3), 0) AS lap"
        )
        .selectExpr("barcode", segments_expr)
        .filter("is_needed")
        .drop("is_needed")
    )


def _segment_keys(segments: DataFrame, alias: str) -> DataFrame:
    """Return each barcode, as ``alias``, with a hashed join key per pair of a segment's head and tail deletion keys."""
    heads = deletion_keys(
        segments.selectExpr(
            f"barcode AS {alias}", "head", "tail", "left(barcode, head) AS barcode"
        )
    )
    tails = heads.selectExpr(
        alias,
        "xxhash64(head, tail, key) AS head_key",
        f"right({alias}, tail) AS barcode",
    )
    return deletion_keys(tails).select(
        alias, F.xxhash64("head_key", "key").alias("key")
    )


def _prefilter_probes(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Filter probes map-side with a broadcast Bloom filter of the index keys. May keep false positives."""
    word = F.pmod(F.shiftright("key", 24), F.lit(FILTER_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
    )
    bloom_filter = F.broadcast(
        index.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    return probes.join(
        bloom_filter,
        (word == F.col("word")) & (F.col("bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def _join_on_key(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join on ``key``. If the index is too large to broadcast, prefilter the probes to reduce the shuffle."""
    index, is_small = materialize_with_size_check(index)
    if is_small:
        return probes.join(F.broadcast(index), "key")
    return join_skewed(materialize(_prefilter_probes(probes, index)), index, ["key"])


def candidate_pairs(
    observed: DataFrame, library: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Return the distinct pairs of ``observed`` and ``known`` barcodes that share a library segment key."""
    segments = materialize(choose_segments(library))
    lengths = f"explode(sequence(length(barcode) - {max_edits:d}, length(barcode) + {max_edits:d})) AS length"
    layouts = segments.selectExpr(lengths, "head", "tail").distinct()
    probes = join_by_size(
        observed.withColumn("length", F.length("barcode")), layouts, ["length"]
    )
    return (
        _join_on_key(
            _segment_keys(probes, "observed"), _segment_keys(segments, "known")
        )
        .filter(f"abs(length(observed) - length(known)) <= {max_edits:d}")
        .select("observed", "known")
        .distinct()
    )


def _near_matches(observed: DataFrame, library: DataFrame, max_edits: int) -> DataFrame:
    """Return the (``barcode``, ``known``) pairs within ``max_edits`` of each other, with their edit ``distance``."""
    # Spark pushes this filter into the join, so false-positive pairs are never shuffled.
    distance = f"levenshtein(observed, known, {max_edits:d}) AS distance"
    candidates = candidate_pairs(observed, library, max_edits).selectExpr(
        "observed AS barcode", "known", distance
    )
    return candidates.filter("distance >= 0")


def assign_to_library(
    counts: DataFrame, library: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Add each barcode's unique nearest ``known`` barcode, or a ``reason`` (``tied`` or ``unmatched``) if it has none.

    Barcodes are deduplicated across samples before the search, and exact library matches skip it.
    """
    require(0 <= max_edits <= 3, "the edit limit must be between 0 and 3")
    counts, n_bases = materialize_with_sum(counts, F.length("barcode"))
    library = materialize(library.select("barcode").distinct())
    observed = (
        counts.select("barcode")
        .repartition(estimate_num_partitions(counts.sparkSession, n_bases), "barcode")
        .distinct()
    )
    near_matches = _near_matches(
        observed.join(library, "barcode", "left_anti"), library, max_edits
    )
    best_matches = (
        near_matches.union(library.selectExpr("barcode", "barcode", "0"))
        .groupBy("barcode")
        .agg(
            F.expr("min((distance, known)).known AS first"),
            F.expr("max((-distance, known)).known AS last"),
        )
    )
    return counts.join(best_matches, "barcode", "left").selectExpr(
        *counts.columns,
        "if(first = last, first, NULL) AS known",
        "CASE WHEN first IS NULL THEN 'unmatched' WHEN first != last THEN 'tied' END AS reason",
    )


def library_counts(assignments: DataFrame) -> DataFrame:
    """Compute read count, exact-match count and fraction of all sample reads per sample and library barcode."""
    totals = assignments.groupBy("sample_id").agg(F.sum("n").alias("total"))
    return (
        assignments.filter("known IS NOT NULL")
        .groupBy("sample_id", "known")
        .agg(
            F.sum("n").alias("reads"),
            F.expr("sum(if(barcode = known, n, 0)) AS n_exact"),
        )
        .transform(join_by_size, totals, ["sample_id"])
        .selectExpr(
            "sample_id",
            "known AS barcode",
            "reads AS n",
            "n_exact",
            "total",
            "reads / total AS freq",
        )
    )
