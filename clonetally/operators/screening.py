"""Screen reads against all constructs to identify which one a sample comes from.

A read matches a construct if either strand contains both flanks, without errors, around a barcode of valid length.
One flank may be truncated at the end of the read, so the other is complete and includes its longest run of
unambiguous bases. That run is indexed by ``step`` overlapping *seeds* (k-mers) and reads are probed every ``step``
bases, which guarantees a seed hit. A read is compared only with templates for which it contains such a run in full.
Reads are never shuffled unless the index is too large to broadcast.
"""

from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clonetally.execution import join_by_size, materialize
from clonetally.functions.dna import BASES
from clonetally.functions.flank_letters import AMBIGUITY_CODES
from clonetally.params import LengthRange, SearchParams

# (seed length, probe step) pairs, most selective first. The empty seed matches every read.
LONG_SEED_SCHEMES = ((10, 8), (8, 4))
SHORT_SEED_SCHEMES = ((7, 3), (6, 2), (5, 1))
EMPTY_SEED_SCHEME = (0, 0)
# The IUPAC codes that are not self-complementary, and their complements.
IUPAC_COMPLEMENT = ("ACGTRYKMBVDH", "TGCAYRMKVBHD")


def _flank_regex_sql(flank: str) -> str:
    """Return SQL that builds a flank's regex. Every position also matches the space padding at the ends of a read."""
    bases_by_code = {base: base for base in BASES} | AMBIGUITY_CODES
    map_args = ", ".join(
        f"'{code}', '{bases}'" for code, bases in bases_by_code.items()
    )
    accepted = rf"coalesce(try_element_at(map({map_args}), letter), r'\x{{' || hex(ascii(letter)) || '}}')"
    return f"array_join(transform(split({flank}, ''), letter -> if(letter = 'N', '.', '[ ' || {accepted} || ']')), '')"


def _longest_unambiguous_run_sql(flank: str) -> str:
    """Return SQL that extracts a flank's longest run of unambiguous bases."""
    runs_sql = f"split({flank}, '[N{''.join(AMBIGUITY_CODES)}]')"
    return (
        f"array_max(transform({runs_sql}, text -> (length(text), text AS text))).text"
    )


def _choose_seed_schemes(flanks: DataFrame) -> list[tuple[int, int]]:
    """Return the candidate seed schemes.

    Each scheme in use adds probes to every read, so short runs share the most selective scheme that suits them all.
    """
    run_length = F.length("stretch")
    min_seed_size = min(size for size, _ in SHORT_SEED_SCHEMES)
    min_run_length = (
        flanks.filter(run_length >= min_seed_size).agg(F.min(run_length)).first()[0]
        or 0
    )
    short_schemes = [
        (size, step)
        for size, step in SHORT_SEED_SCHEMES
        if min_run_length >= size + step - 1
    ][:1]
    return [*LONG_SEED_SCHEMES, *short_schemes, EMPTY_SEED_SCHEME]


def seed_index(
    templates: DataFrame, lengths: LengthRange, min_overlap: int
) -> DataFrame:
    """Index the seeds of both flanks on both strands of each ``template``, with the ``pattern`` a read must match.

    Seeds come from ``stretch``, the flank's longest unambiguous run. Closing flank rows also set ``opening_stretch``.
    ``plain_closing`` is the closing flank if neither flank has an ambiguous base, otherwise null.
    """
    revcomp_template = "translate(reverse({}), '{}', '{}')"
    revcomp_sql = ", ".join(
        revcomp_template.format(flank, *IUPAC_COMPLEMENT) for flank in ("dn", "up")
    )
    barcode_regex = rf"r'\S{{{lengths.shortest:d},{lengths.longest:d}}}'"
    opening_run = _longest_unambiguous_run_sql("opening")
    closing_run = _longest_unambiguous_run_sql("closing")
    when_sql = (
        "WHEN length(stretch) >= {0} + {1} - 1 THEN struct({0} AS size, {1} AS step)"
    )
    flanks = templates.selectExpr(
        "template", f"stack(2, up, dn, {revcomp_sql}) AS (opening, closing)"
    ).selectExpr(
        "template",
        f"concat({_flank_regex_sql('opening')}, {barcode_regex}, {_flank_regex_sql('closing')}) AS pattern",
        f"length(opening) - {min_overlap:d} AS lead",
        f"length(closing) - {min_overlap:d} AS trail",
        f"if({opening_run} = opening AND {closing_run} = closing, closing, NULL) AS plain_closing",
        f"stack(2, {opening_run}, NULL, {closing_run}, {opening_run}) AS (stretch, opening_stretch)",
    )
    seeded = flanks.selectExpr(
        "*",
        f"inline(array(CASE {' '.join(starmap(when_sql.format, _choose_seed_schemes(flanks)))} END))",
    )
    seeds_sql = "transform(sequence(1, greatest(step, 1)), start -> binary(substr(stretch, start, size)))"
    return seeded.selectExpr("*", f"explode(array_distinct({seeds_sql})) AS seed")


def seed_hits(reads: DataFrame, index: DataFrame) -> DataFrame:
    """Join reads to a materialized ``seed_index`` by seed, keeping hits where the read contains all of ``stretch``.

    One hit is enough to test a pattern, so a closing flank's hit is dropped if the opening flank also has one.
    """
    schemes = [
        f"struct({size} AS size, {step} AS step)"
        for size, step in index["size", "step"].distinct().collect()
    ]
    starts_sql = "if(size = 0, array(1), sequence(1, greatest(octet_length(seq) - size + 1, 1), step))"
    probes = (
        reads.selectExpr("sample_id", "record_no", "seq", "binary(seq) AS bases")
        .selectExpr("*", f"inline(array({', '.join(schemes)}))")
        .selectExpr("*", f"explode({starts_sql}) AS start")
        .selectExpr(
            "sample_id",
            "record_no",
            "seq",
            "xxhash64(substr(bases, start, size)) AS seed",
        )
    )
    hits = join_by_size(probes, index.withColumn("seed", F.xxhash64("seed")), ["seed"])
    return hits.filter(
        "contains(seq, stretch) AND (opening_stretch IS NULL OR NOT contains(seq, opening_stretch))"
    )


def has_exact_flanks(lengths: LengthRange) -> Column:
    """Return a predicate for seed hits with both literal flanks around a barcode: a fast path that skips the regex.

    Only the first occurrence of the opening flank is checked, so a read that fails may still match the regex.
    """
    search_start = f"instr(seq, stretch) + length(stretch) + {lengths.shortest:d}"
    search_len = f"{lengths.longest - lengths.shortest:d} + length(plain_closing)"
    return F.expr(
        f"opening_stretch IS NULL AND contains(substr(seq, {search_start}, {search_len}), plain_closing)"
    )


def count_matching_reads(
    reads: DataFrame,
    templates: DataFrame,
    lengths: LengthRange = LengthRange(),
    min_overlap: int = SearchParams.min_overlap,
) -> DataFrame:
    """Count matching reads (``n_reads``) per sample and matched ``construct``. Reads must be valid and upper-case.

    Constructs with identical flanks are searched once. The row with a null construct holds the sample's total reads.
    """
    templates = materialize(
        templates.select(
            "construct", "up", "dn", F.xxhash64("up", "dn").alias("template")
        )
    )
    index = seed_index(templates.drop("construct").distinct(), lengths, min_overlap)
    match_all = reads.sparkSession.sql(
        "SELECT '' AS pattern, '' AS stretch, 0 AS size, 0 AS step, binary('') AS seed"
    )
    hits = seed_hits(
        reads, materialize(index.unionByName(match_all, allowMissingColumns=True))
    )
    padded_seq_sql = r"concat(space(lead), seq, '\n', seq, space(trail))"
    matches_pattern = F.expr(f"regexp_instr({padded_seq_sql}, pattern) > 0")
    return (
        hits.filter(
            F.col("template").isNull() | has_exact_flanks(lengths) | matches_pattern
        )
        .groupBy("sample_id", "template")
        .agg(F.count_distinct("record_no").alias("n_reads"))
        .join(templates, "template", "left")
        .select("sample_id", "construct", "n_reads")
    )


def compare_with_sheet(match_counts: DataFrame, sheet: DataFrame) -> DataFrame:
    """Compute ``share``, ``in_sheet`` and ``is_best`` per matched or listed construct from ``count_matching_reads``.

    Samples without reads are excluded. The window operates on one row per construct, not per read.
    """
    listed = sheet.filter("construct != ''").selectExpr(
        "sample_id", "construct", "0L AS n_reads", "true AS in_sheet"
    )
    sample_window = Window.partitionBy("sample_id")
    total_reads = F.max(F.expr("if(construct IS NULL, n_reads, 0)")).over(sample_window)
    max_reads = F.max(F.expr("if(construct IS NULL, 0, n_reads)")).over(sample_window)
    output_exprs = (
        "n_reads / total AS share",
        "in_sheet",
        "n_reads = most AND most > 0 AS is_best",
    )
    return (
        match_counts.withColumn("in_sheet", F.lit(False))
        .unionByName(listed)
        .groupBy("sample_id", "construct")
        .agg(F.sum("n_reads").alias("n_reads"), F.bool_or("in_sheet").alias("in_sheet"))
        .withColumns({"total": total_reads, "most": max_reads})
        .filter("construct IS NOT NULL AND total > 0")
        .selectExpr("sample_id", "construct", "n_reads", *output_exprs)
    )
