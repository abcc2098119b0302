"""Queries for error correction and Hamming distance clustering of barcode counts and calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import run_concurrently, materialize
from clonetally.operators import (
    clustering,
    correction,
    error_profile,
    families,
    library,
    neighbours,
)
from clonetally.operators.counts import distinct_calls, stack_cutoffs
from clonetally.operators.diversity import evenness
from clonetally.operators.summaries import stack_tables
from clonetally.params import CorrectionParams
from clonetally.plans.commands import publish_corrections, publish_frequency_tables
from clonetally.queries.inputs import RAW_COUNTS_SQL, output_folder, raw_counts
from clonetally.sources.results import OutputSpec, publish
from clonetally.sources.tables import read_table


def _corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return correction.correct_barcodes(raw_counts(spark, data_dir))


def _corrected_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return correction.correct_calls(
        distinct_calls(read_table(spark, data_dir, "barcode_calls"), *columns)
    )


def correction_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each barcode's correction status (true, error or excluded), parent and depth."""
    return correction.trace_corrections(raw_counts(spark, data_dir))


def correction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven correction summary metrics for each sample."""
    return correction.correction_counters(_corrections(spark, data_dir))


def counts_with_low_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected counts, including low-abundance barcodes that are not errors of another barcode."""
    return correction.counts_with_low_abundance(_corrections(spark, data_dir))


def split_by_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish usable barcodes as ``kept`` and excluded ones as ``low`` and ``error``, and return their union."""
    splits = zip(
        ("kept", "low", "error"),
        correction.split_by_status(materialize(_corrections(spark, data_dir))),
    )
    outputs = {name: OutputSpec(df, "parquet", per_sample=False) for name, df in splits}
    return stack_tables(
        table.read(spark).select(
            "sample_id", "barcode", F.lit(name).alias("part"), "n", "centroid"
        )
        for name, table in publish(output_folder(spark, out_dir), outputs).items()
    )


def count_known_barcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count lab-verified barcodes, including error variants; write unmatched and ambiguous barcodes per sample."""
    known_barcodes = library.verified_library(
        read_table(spark, data_dir, "barcode_labels")
    )
    assignments = materialize(
        library.assign_to_library(raw_counts(spark, data_dir), known_barcodes)
    )
    OutputSpec(assignments.filter("known IS NULL").drop("known")).write(
        f"{output_folder(spark, out_dir)}/unassigned"
    )
    return library.library_counts(assignments)


# DuckDB computes edit distance on bytes, so first map each non-ASCII character to a distinct control character.
# Three edits leave at least one quarter of a barcode intact, so candidates are prefiltered on an exact quarter match.
KNOWN_BARCODE_COUNTS_SQL = rf"""
    WITH counts AS ({RAW_COUNTS_SQL}),
    library AS (SELECT barcode AS known FROM barcode_labels WHERE barcode <> '' GROUP BY ALL HAVING bool_and(is_real)),
    spellings AS (SELECT barcode FROM counts UNION SELECT known FROM library),
    wide AS (SELECT DISTINCT unnest(regexp_extract_all(barcode, '[^\x00-\x7F]')) AS letter FROM spellings),
    stand_ins AS (
        SELECT coalesce(string_agg(letter, ''), '') AS letters, coalesce(string_agg(chr(13 + no::INT), ''), '') AS codes
        FROM (SELECT letter, row_number() OVER () AS no FROM wide)),
    narrow AS (SELECT barcode, translate(barcode, letters, codes) AS bytes FROM spellings, stand_ins),
    quartered AS MATERIALIZED (
        SELECT *, unnest([bytes[length(bytes) * i // 4 + 1:length(bytes) * (i + 1) // 4] FOR i IN range(4)]) AS quarter
        FROM narrow WHERE barcode IN (FROM library)),
    alike AS MATERIALIZED (
        SELECT DISTINCT a.*, b.barcode AS known, b.bytes AS other FROM narrow a, quartered b
        WHERE contains(a.bytes, quarter) AND abs(length(a.bytes) - length(b.bytes)) <= 3),
    near AS (
        SELECT barcode, known, levenshtein(bytes, other) AS distance FROM alike WHERE distance <= 3
        QUALIFY distance = min(distance) OVER (PARTITION BY barcode)),
    assigned AS (SELECT barcode, min(known) AS known FROM near GROUP BY barcode HAVING count(*) = 1)
    SELECT sample_id, known AS barcode, sum(n)::BIGINT AS n, sum(if(barcode = known, n, 0))::BIGINT AS n_exact,
           total::BIGINT AS total, sum(n) / total AS freq
    FROM (SELECT *, sum(n) OVER (PARTITION BY sample_id) AS total FROM counts) JOIN assigned USING (barcode)
    GROUP BY sample_id, known, total
"""


def correct_count_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return corrected counts; publish them per sample with and without low-abundance barcodes, plus metrics."""
    published = publish_corrections(
        raw_counts(spark, data_dir), output_folder(spark, out_dir)
    )
    return published["barcodes_corrected"].read(spark)


def stack_frequency_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish corrected frequencies at cutoffs 2 and 5, per sample and combined, and return the union of both cutoffs."""
    cutoffs = (2, 5)
    corrected = correction.corrected_counts(_corrections(spark, data_dir))
    published = publish_frequency_tables(
        corrected, output_folder(spark, out_dir), cutoffs, stack=True
    )
    return stack_cutoffs(
        {
            cutoff: published[f"all_barcodes_freq_{cutoff}"].read(spark)
            for cutoff in cutoffs
        }
    )


def correction_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true barcodes and reads retained per sample for twelve combinations of correction parameters."""
    sweep_df = correction.sweep_corrections(
        raw_counts(spark, data_dir), (1, 2), (1, 2, 3), (0.01, 0.1)
    )
    group_cols = ["sample_id", "min_centroid", "max_edits", "rate_pct"]
    sweep_df = sweep_df.withColumn("rate_pct", F.expr("int(rint(error_rate * 100))"))
    metrics = correction.correction_counters(sweep_df, group_cols)
    return metrics.select(
        *group_cols,
        "n_true_bcs",
        "reads_used",
        "reads_excluded_low_count",
        "reads_excluded_error",
    )


def shared_deletion_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correction index: each deletion key shared within a sample, with its most abundant barcode."""
    key_index = neighbours.key_owners(raw_counts(spark, data_dir))
    shared_keys = key_index.filter("holders > 1 AND barcode = owner.barcode")
    return shared_keys.selectExpr(
        "sample_id",
        "key AS deletion_key",
        "holders",
        "barcode AS owner",
        "n AS owner_n",
    )


KEY_OWNERS_SQL = f"""
    WITH keys AS (
        SELECT DISTINCT sample_id, barcode, n, barcode[:cut] || barcode[cut + 2:] AS deletion_key
        FROM (SELECT *, unnest(range(length(barcode) + 1)) AS cut FROM ({RAW_COUNTS_SQL})))
    SELECT sample_id, deletion_key, count(*) AS holders, first(barcode ORDER BY n DESC, barcode) AS owner,
           max(n) AS owner_n
    FROM keys GROUP BY ALL HAVING count(*) > 1
"""


def neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcode pairs within a sample that are similar enough for one to be an error of the other."""
    return neighbours.list_neighbours(raw_counts(spark, data_dir))


def neighbour_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the neighbour graph to identify true barcodes at risk of being confused."""
    return families.neighbour_families(raw_counts(spark, data_dir))


def correct_barcode_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each call with its correction status and true barcode."""
    return _corrected_calls(spark, data_dir)


def calibrate_base_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed error rate per reported base quality, using corrected barcodes as the reference."""
    return error_profile.quality_calibration(_corrected_calls(spark, data_dir, "qual"))


def error_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the corrected substitutions, insertions and deletions to check the assumed error rate."""
    return error_profile.single_edit_spectrum(_corrections(spark, data_dir))


def library_evenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the evenness of each sample's read counts across its true barcodes, including singletons."""
    corrections = correction.correct_barcodes(
        raw_counts(spark, data_dir), CorrectionParams(min_centroid=1)
    )
    return evenness(correction.corrected_counts(corrections))


def hamming_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster barcodes within Hamming distance 2 and return each barcode's parent and root."""
    return clustering.cluster_by_hamming(raw_counts(spark, data_dir))


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus sequence, size and impurity of each Hamming cluster."""
    return clustering.cluster_profiles(hamming_clusters(spark, data_dir))


def cluster_base_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bases per position in each Hamming cluster."""
    return clustering.base_counts(hamming_clusters(spark, data_dir))


def compare_clusterers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between error correction and Hamming clustering for each sample."""
    results = run_concurrently(
        spark,
        lambda: _corrections(spark, data_dir),
        lambda: hamming_clusters(spark, data_dir),
    )
    return clustering.method_agreement(*results)
