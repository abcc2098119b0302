"""Extract barcodes from reads.

Each read has an upper-case ``seq`` and its construct's flanks ``up`` and ``dn``. Extraction does not shuffle reads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clonetally.execution import materialize
from clonetally.functions.dna import complement, is_plain_dna, reverse_complement
from clonetally.functions.flank_search import HIT_TYPE, find_approximate_hit
from clonetally.functions.structs import expand_struct
from clonetally.params import SearchParams

FORWARD = "+"
REVERSE = "-"


def _fill_exact_hit(
    reads: DataFrame, text: Column, up: Column, dn: Column, is_reverse: int
) -> DataFrame:
    """Fill a null ``hit`` from the first exact match of ``up`` in ``text`` and the next exact match of ``dn``."""
    hit = f"""
        struct(length(up) + length(dn) AS score, {is_reverse} AS is_reverse,
               up_at + length(up) - 1 AS barcode_start, dn_at - 1 AS barcode_end, 0 AS up_errors, 0 AS dn_errors)
    """
    return (
        reads.withColumn("text", F.when(F.expr("hit IS NULL"), text))
        .withColumn("up_at", F.instr("text", up))
        .withColumn(
            "dn_at",
            F.when(
                F.expr("up_at > 0"),
                F.position(dn, "text", F.expr("up_at + length(up)")),
            ),
        )
        .withColumn("hit", F.expr(f"if(dn_at > 0, {hit}, hit)"))
        .drop("text", "up_at", "dn_at")
    )


def _with_exact_hit(reads: DataFrame, seq: Column, both_strands: bool) -> DataFrame:
    """Add ``hit`` for reads in which both flanks match exactly.

    For the reverse strand, only reverse the read and complement the flanks instead, since they are shorter.
    """
    forward = _fill_exact_hit(
        reads.withColumn("hit", F.lit(None).cast(HIT_TYPE)),
        seq,
        F.col("up"),
        F.col("dn"),
        0,
    )
    return (
        _fill_exact_hit(forward, F.reverse(seq), complement("up"), complement("dn"), 1)
        if both_strands
        else forward
    )


def _extract_barcode_columns(reads: DataFrame, hit: Column) -> DataFrame:
    """Derive ``barcode``, ``strand`` and, if the reads have quality scores, ``barcode_qual`` from a hit."""
    start = "if(is_reverse = 1, length(seq) - barcode_end, barcode_start) + 1"
    is_reverse = F.expr("is_reverse = 1")
    bases = F.expr(f"substr(seq, {start}, barcode_end - barcode_start)")
    columns = {
        "barcode": F.when(is_reverse, reverse_complement(bases)).otherwise(bases),
        "strand": F.when(is_reverse, REVERSE).when(~is_reverse, FORWARD),
    }
    if "qual" in reads.columns:
        qualities = F.expr(f"substr(qual, {start}, barcode_end - barcode_start)")
        columns["barcode_qual"] = F.when(is_reverse, F.reverse(qualities)).otherwise(
            qualities
        )
    return (
        reads.select("*", expand_struct(hit))
        .withColumns(columns)
        .drop("hit", "is_reverse", "barcode_end")
    )


def find_exact_barcodes(reads: DataFrame, both_strands: bool = True) -> DataFrame:
    """Like ``find_barcodes``, but require exact, full-length matches of both flanks. Uses only Spark built-ins."""
    return _extract_barcode_columns(
        _with_exact_hit(reads, F.col("seq"), both_strands), F.col("hit")
    )


def find_barcodes(
    reads: DataFrame, params: SearchParams = SearchParams(), both_strands: bool = True
) -> DataFrame:
    """Extract the sequence between each read's flanks, allowing for errors and truncated flanks.

    Adds ``barcode``, ``barcode_qual``, ``barcode_start``, ``strand``, ``up_errors``, ``dn_errors`` and
    ``score``. All refer to the best-scoring strand and are null unless both flanks are found.

    Exact matches of both flanks have the maximum score, so a substring search is sufficient for those reads.
    Only the remaining reads, and those whose flanks contain ambiguity codes, fall back to approximate matching.
    """
    is_unambiguous = is_plain_dna(F.concat("up", "dn"))
    exact = _with_exact_hit(reads, F.when(is_unambiguous, F.col("seq")), both_strands)
    fallback_cols = [
        F.expr(f"if(hit IS NULL, {name}, NULL)") for name in ("seq", "up", "dn")
    ]
    return _extract_barcode_columns(
        exact,
        F.coalesce("hit", find_approximate_hit(*fallback_cols, params, both_strands)),
    )


def filter_matched(reads: DataFrame) -> DataFrame:
    """Keep reads with an extracted barcode, even if it is empty."""
    return reads.filter("strand IS NOT NULL")


def orient(reads: DataFrame, strand: str = "strand") -> DataFrame:
    """Reverse-complement ``seq`` and reverse ``qual`` for reverse-strand reads, leaving other reads unchanged."""
    is_reverse = F.col(strand) == REVERSE
    return reads.withColumns(
        {
            "seq": F.when(is_reverse, reverse_complement("seq")).otherwise(
                F.col("seq")
            ),
            "qual": F.when(is_reverse, F.reverse("qual")).otherwise(F.col("qual")),
        }
    )


def extraction_counters(
    reads: DataFrame, samples: DataFrame, read_length: str = "length(seq)"
) -> DataFrame:
    """Count input and output reads and bases for each of ``samples``, with zeros for samples without reads."""
    counters = (
        "count(*) AS reads_in",
        f"sum({read_length}) AS bases_in",
        "count(strand) AS reads_matched",
        f"count_if(strand = '{REVERSE}') AS reads_reversed",
        "count_if(strand IS NULL) AS reads_discarded",
        "sum(length(barcode)) AS bases_out",
    )
    sample_stats = reads.groupBy("sample_id").agg(*map(F.expr, counters))
    return samples.select("sample_id").join(sample_stats, "sample_id", "left").fillna(0)


def flank_errors(reads: DataFrame) -> DataFrame:
    """Count matched reads per sample, flank and number of errors."""
    return (
        filter_matched(reads)
        .selectExpr(
            "sample_id", "stack(2, 'up', up_errors, 'dn', dn_errors) AS (flank, errors)"
        )
        .groupBy("sample_id", "flank", "errors")
        .agg(F.count("*").alias("n_reads"))
    )


def frequent_unmatched(reads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each sample's most frequent non-empty unmatched sequences and their share of all such reads.

    Spark applies the rank limit within each partition before the shuffle, so no task sorts a whole sample.
    """
    unmatched = reads.filter("strand IS NULL AND seq != ''")
    counts = materialize(
        unmatched.groupBy("sample_id", "seq").agg(F.count("*").alias("n_reads"))
    )
    totals = counts.groupBy("sample_id").agg(F.sum("n_reads").alias("total"))
    rank = F.row_number().over(
        Window.partitionBy("sample_id").orderBy(F.desc("n_reads"), "seq")
    )
    top_sequences = counts.withColumn("seq_rank", rank).filter(
        F.col("seq_rank") <= top_n
    )
    return top_sequences.join(totals, "sample_id").selectExpr(
        "sample_id", "seq_rank", "seq", "n_reads", "n_reads / total AS share"
    )
