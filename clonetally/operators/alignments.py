"""Base projection, pileup and variant calling for long reads aligned to constructs.

An alignment has ``alignment_id``, ``construct``, ``ref_len``, 1-based ``query_start`` and ``ref_start``, a
``cigar`` list of ``op_len`` and ``op_code``, and the read's ``seq``. Processing stays at the level of CIGAR
steps for as long as possible, and explodes to individual bases only at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import join_by_size
from clonetally.functions.dna import BASES, base_count_conditions
from clonetally.functions.structs import expand_struct
from clonetally.operators.constructs import usable_templates
from clonetally.operators.counts import filter_by_length
from clonetally.params import LengthRange

# CIGAR operations, indexed by op code (0 to 9).
CIGAR_OPERATIONS = "MIDNSHP=XB"
DELETED = "-"


def _is_operation_sql(operations: str) -> str:
    """Build a SQL predicate that matches steps with any of the given CIGAR operations."""
    return f"op_code IN ({', '.join(str(CIGAR_OPERATIONS.index(operation)) for operation in operations)})"


def parse_alignments(alignments: DataFrame) -> DataFrame:
    """Deduplicate alignments, parse each CIGAR into ``steps`` on the construct, and set ``fault`` on invalid rows.

    Each step records its starting ``query_pos`` and ``ref_pos``, computed as running sums over the CIGAR.
    A long read has thousands of steps, so only the first step carries the read sequence through the window.
    """

    def position_sql(start_col: str, consuming_ops: str) -> str:
        window = "PARTITION BY alignment_id ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{start_col} + coalesce(sum(if({_is_operation_sql(consuming_ops)}, op_len, 0)) OVER ({window}), 0)"

    field_error_sql = """
        CASE WHEN seq IS NULL OR ref_len IS NULL OR query_start IS NULL OR ref_start IS NULL OR cigar IS NULL
                  THEN 'missing_field'
             WHEN query_start < 1 OR ref_start < 1 THEN 'start_below_one' END
    """
    step_error_sql = f"""
        CASE WHEN step_no IS NULL THEN NULL
             WHEN (op_len >= 0 AND {_is_operation_sql(CIGAR_OPERATIONS)}) IS NOT TRUE THEN 'bad_step'
             WHEN op_len = 0 OR NOT {_is_operation_sql("M=XI")} THEN NULL
             WHEN query_pos + op_len - 1 > read_len THEN 'beyond_read'
             WHEN ref_pos + if({_is_operation_sql("I")}, 0, op_len - 1) > ref_len THEN 'beyond_construct' END
    """
    steps_sql = f"""
        collect_list((
            step_no, op_code, op_len, try_cast(query_pos AS int) AS query_pos, int(ref_pos) AS ref_pos,
            int(if({_is_operation_sql("I")}, ref_pos, least(ref_pos + op_len - 1, ref_len))) AS last_pos))
        FILTER (WHERE {_is_operation_sql("M=XID")} AND op_len > 0 AND ref_pos BETWEEN 1 AND ref_len)
    """
    return (
        alignments.dropDuplicates(["alignment_id"])
        .selectExpr("*", f"{field_error_sql} AS fault", "length(seq) AS read_len")
        .selectExpr("* EXCEPT (cigar)", "posexplode_outer(cigar) AS (step_no, step)")
        .selectExpr(
            "* EXCEPT (seq, step)",
            "if(step_no > 0, NULL, seq) AS seq",
            "step.op_len",
            "step.op_code",
        )
        .withColumn(
            "query_pos", F.expr(position_sql("query_start", consuming_ops="M=XIS"))
        )
        .withColumn("ref_pos", F.expr(position_sql("ref_start", consuming_ops="M=XDN")))
        .groupBy("alignment_id", "construct")
        .agg(
            F.expr("max(seq) AS seq"),
            F.expr(f"min(coalesce(fault, {step_error_sql})) AS fault"),
            F.expr(f"sort_array({steps_sql}) AS steps"),
        )
    )


def invalid_alignments(parsed: DataFrame) -> DataFrame:
    """Return the ID and failure ``reason`` of each invalid alignment."""
    return parsed.filter("fault IS NOT NULL").selectExpr(
        "alignment_id", "fault AS reason"
    )


def _explode_steps(parsed: DataFrame, operations: str) -> DataFrame:
    """Explode valid alignments into one row per step matching ``operations``, with its array of read ``bases``."""
    return (
        parsed.filter("fault IS NULL")
        .selectExpr("*", "split(seq, '') AS letters")
        .selectExpr("*", "inline(steps)")
        .filter(_is_operation_sql(operations))
        .withColumn(
            "bases",
            F.expr(
                f"if({_is_operation_sql('M=XI')}, slice(letters, query_pos, op_len), NULL)"
            ),
        )
    )


def project_bases(parsed: DataFrame) -> DataFrame:
    """Return each valid alignment's ``bases`` per reference position; insertions precede the aligned base."""
    insertions_sql = f"sort_array(collect_list(struct(step_no, bases)) FILTER (WHERE {_is_operation_sql('I')}))"
    return (
        _explode_steps(parsed, "M=XI")
        .withColumn("bases", F.array_join("bases", ""))
        .groupBy("alignment_id", "ref_pos")
        .agg(
            F.expr(f"array_join({insertions_sql}.bases, '') AS inserted"),
            F.expr(f"max(bases) FILTER (WHERE {_is_operation_sql('M=X')}) AS own"),
        )
        .selectExpr(
            "alignment_id",
            "ref_pos",
            "inserted",
            "posexplode_outer(split(own, '')) AS (i, base)",
        )
        .selectExpr(
            "alignment_id",
            "ref_pos + coalesce(i, 0) AS ref_pos",
            "if(i > 0, base, concat_ws('', inserted, base)) AS bases",
        )
    )


def build_pileup(parsed: DataFrame) -> DataFrame:
    """Count the alignments with each base, a deletion, or a preceding insertion at each construct position."""
    # One element per position that the step covers; null for insertions and deletions.
    bases_sql = f"if({_is_operation_sql('M=X')}, bases, array_repeat(string(NULL), last_pos - ref_pos + 1))"
    # Count consecutive insertions at the same reference position only once.
    deduped_sql = f"filter(steps, (step, i) -> NOT (step.{_is_operation_sql('I')} AND step.ref_pos <=> get(steps, i - 1).ref_pos))"
    return (
        _explode_steps(
            parsed.filter("construct IS NOT NULL").withColumn(
                "steps", F.expr(deduped_sql)
            ),
            "M=XID",
        )
        .selectExpr(
            "construct", "ref_pos", "op_code", f"posexplode({bases_sql}) AS (i, base)"
        )
        .selectExpr(
            "construct", "ref_pos + i AS ref_pos", "op_code", "upper(base) AS letter"
        )
        .groupBy("construct", "ref_pos")
        .agg(
            F.expr(f"count_if(NOT {_is_operation_sql('I')}) AS depth"),
            *[
                F.expr(f"count_if(letter {condition}) AS {name}")
                for name, condition in base_count_conditions().items()
            ],
            F.expr(f"count_if({_is_operation_sql('D')}) AS n_deleted"),
            F.expr(f"count_if({_is_operation_sql('I')}) AS n_inserted"),
        )
    )


def call_variants(
    pileup: DataFrame, constructs: DataFrame, min_reads: int = 2, min_pct: int = 20
) -> DataFrame:
    """Return non-reference alleles that meet ``min_reads`` and ``min_pct``, skipping ambiguous reference bases."""
    alleles = {base: f"n_{base.lower()}" for base in BASES} | {DELETED: "n_deleted"}
    count_cols = [F.col(column).alias(allele) for allele, column in alleles.items()]
    return (
        pileup.unpivot(["construct", "ref_pos", "depth"], count_cols, "allele", "n")
        .filter(
            (F.col("n") >= min_reads) & (F.col("n") * 100 >= F.col("depth") * min_pct)
        )
        .join(constructs.select("construct", "seq"), "construct")
        .withColumn("design_base", F.expr("upper(substr(seq, ref_pos, 1))"))
        .filter(F.col("design_base").isin(*BASES) & F.expr("allele != design_base"))
        .selectExpr(
            "construct",
            "ref_pos",
            "allele",
            "design_base",
            "n",
            "depth",
            "n / depth AS share",
        )
    )


def _with_barcode(
    parsed: DataFrame, constructs: DataFrame, length_range: LengthRange
) -> DataFrame:
    """Keep valid alignments that span the barcode, adding the ``barcode`` and the construct's ``design``."""
    designs = (
        usable_templates(constructs)
        .filter("up_end <= dn_start")
        .select("construct", "up_end", "dn_start")
    )
    designs = designs.join(
        constructs.selectExpr("construct", "seq AS design"), "construct"
    )

    def query_pos_sql(ref_pos: str) -> str:
        covering_sql = f"filter(steps, step -> step.{_is_operation_sql('M=X')} AND {ref_pos} BETWEEN step.ref_pos AND step.last_pos)"
        return f"get(transform({covering_sql}, step -> try_add(step.query_pos, {ref_pos} - step.ref_pos)), 0)"

    barcode_bounds = F.expr(
        f"struct({query_pos_sql('up_end')} AS before, {query_pos_sql('dn_start + 1')} AS after)"
    )
    spanning_reads = (
        join_by_size(parsed.filter("fault IS NULL"), designs, ["construct"])
        .select("*", expand_struct(barcode_bounds))
        .withColumn(
            "barcode", F.expr("upper(substr(seq, before + 1, after - before - 1))")
        )
    )
    return filter_by_length(spanning_reads, length_range).withColumn(
        "design", F.split("design", "")
    )


def _step_events_sql() -> str:
    """Build SQL for a step's depth and variant events: an array of ``pos``, ``design_base``, ``shown`` and ``n``.

    An event with an empty ``shown`` is a depth delta starting at ``pos``; at position 0 it counts the alignment instead.
    """
    depth_deltas = {
        "ref_pos": "1",
        "last_pos + 1L": "-1",
        "0": "int(up_end BETWEEN ref_pos AND last_pos)",
    }
    depth_events = [
        f"(bigint({pos}) AS pos, '' AS design_base, '' AS shown, {n} AS n)"
        for pos, n in depth_deltas.items()
    ]
    ref_base = "upper(get(design, p - ref_pos))"
    read_base = f"coalesce(upper(get(bases, p - ref_pos)), '{DELETED}')"
    variant_events = f"""
        transform(
            filter(sequence(ref_pos, last_pos), p -> {ref_base} != {read_base} AND {ref_base} IN {tuple(BASES)}),
            p -> (bigint(p) AS pos, {ref_base} AS design_base, {read_base} AS shown, 1 AS n))
    """
    return f"concat(array({', '.join(depth_events)}), {variant_events})"


def clone_variants(
    parsed: DataFrame,
    constructs: DataFrame,
    length_range: LengthRange = LengthRange(),
    min_reads: int = 2,
) -> DataFrame:
    """Return each barcode with the variants found in a majority of its alignments, formatted like ``A57G,T90-``.

    Only differences from the design and the two endpoints of each step become rows. Depth is a running sum over
    the endpoints, so a clone's row count is bounded by its construct's length, regardless of its read count.
    """
    clone_key = ["barcode", "construct"]
    depth_sql = "sum(if(shown = '' AND pos > 0, n, 0)) OVER (PARTITION BY barcode, construct ORDER BY pos)"
    variants_sql = f"""
        collect_list((pos, design_base || pos || shown AS name))
        FILTER (WHERE shown != '' AND n >= {min_reads:d} AND 2 * n > depth)
    """
    return (
        _explode_steps(_with_barcode(parsed, constructs, length_range), "M=XD")
        .withColumn("design", F.expr("slice(design, ref_pos, last_pos - ref_pos + 1)"))
        .selectExpr(*clone_key, f"inline({_step_events_sql()})")
        .groupBy(*clone_key, "pos", "design_base", "shown")
        .agg(F.sum("n").alias("n"))
        .withColumn("depth", F.expr(depth_sql))
        .groupBy(clone_key)
        .agg(
            F.expr("sum(if(pos = 0, n, 0)) AS n_alignments"),
            F.expr(f"array_join(sort_array({variants_sql}).name, ',') AS variants"),
        )
        .filter(F.col("n_alignments") >= min_reads)
        .select("construct", "barcode", "n_alignments", "variants")
    )
