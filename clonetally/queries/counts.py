"""Queries on uncorrected counts: frequencies, distributions, sequencing depth and overlap between samples."""

from pyspark.sql import DataFrame, SparkSession

from clonetally.execution import materialize
from clonetally.operators import counts, diversity, overlap, sketches
from clonetally.operators.lineages import join_sample_metadata
from clonetally.operators.mixture import fit_noise_and_signal
from clonetally.operators.samples import drop_empty_samples
from clonetally.plans.commands import publish_counts, publish_frequency_tables
from clonetally.queries.inputs import RAW_COUNTS_SQL, output_folder, raw_counts
from clonetally.sources.results import sample_report_output
from clonetally.sources.tables import read_table


def count_extracted_barcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count calls per sample and valid-length barcode; publish the counts, FASTA files and length statistics."""
    calls = read_table(spark, data_dir, "barcode_calls")
    return publish_counts(calls, output_folder(spark, out_dir))["barcode_counts"].read(
        spark
    )


CALL_COUNTS_SQL = """
    SELECT sample_id, barcode, count(DISTINCT call_id) AS n
    FROM barcode_calls WHERE length(barcode) BETWEEN 20 AND 60 GROUP BY ALL
"""


def barcode_length_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute barcode length statistics before and after length filtering; write them as TSV per sample and stage."""
    stats = materialize(
        counts.barcode_stats(
            counts.distinct_calls(read_table(spark, data_dir, "barcode_calls"))
        )
    )
    sample_report_output(stats, "tsv", subfolders=["stage"]).write(
        f"{output_folder(spark, out_dir)}/barcode_stats"
    )
    return stats


BARCODE_LENGTH_STATS_SQL = """
    WITH calls AS (SELECT DISTINCT call_id, sample_id, length(barcode) AS size FROM barcode_calls),
    stages AS (
        SELECT sample_id, 'extracted' AS stage, size FROM calls
        UNION ALL SELECT sample_id, 'filtered', CASE WHEN size BETWEEN 20 AND 60 THEN size END FROM calls)
    SELECT sample_id, stage, count(size) AS num_seqs, coalesce(sum(size), 0)::BIGINT AS sum_len,
           coalesce(min(size), 0)::INT AS min_len, coalesce(avg(size), 0) AS avg_len,
           coalesce(max(size), 0)::INT AS max_len
    FROM stages GROUP BY ALL
"""


def publish_frequencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return within-sample frequencies of barcodes with a count of at least 2, and publish them as CSV per sample."""
    published = publish_frequency_tables(
        raw_counts(spark, data_dir), output_folder(spark, out_dir), cutoffs=2
    )
    return published["barcodes_freq_2"].read(spark)


FREQUENCIES_SQL = f"""
    SELECT *, (sum(n) OVER (PARTITION BY sample_id))::BIGINT AS total, n / total AS freq
    FROM ({RAW_COUNTS_SQL}) QUALIFY n >= 2
"""


def plain_base_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequencies among ACGT-only barcodes, with a pseudocount of 1 to smooth low counts."""
    return counts.add_frequency(
        counts.filter_alphabet(raw_counts(spark, data_dir)), pseudocount=1
    )


PLAIN_BASE_FREQUENCIES_SQL = f"""
    SELECT *, (sum(n) OVER (PARTITION BY sample_id))::BIGINT AS total, n / total AS freq
    FROM (SELECT * REPLACE (n + 1 AS n) FROM ({RAW_COUNTS_SQL}) WHERE regexp_full_match(barcode, '[ACGT]+'))
"""


def samples_with_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata for the samples that have a valid-length barcode and can therefore be corrected."""
    valid_calls = counts.filter_by_length(read_table(spark, data_dir, "barcode_calls"))
    return drop_empty_samples(read_table(spark, data_dir, "sample_meta"), valid_calls)


SAMPLES_WITH_BARCODES_SQL = """
    SELECT * FROM sample_meta
    WHERE sample_id IN (SELECT sample_id FROM barcode_calls WHERE length(barcode) BETWEEN 20 AND 60)
"""


def unique_barcodes_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the barcodes and reads retained at each of five count cutoffs, to help choose one."""
    return counts.cutoff_survival(
        raw_counts(spark, data_dir), cutoffs=(1, 2, 5, 10, 100)
    )


CUTOFF_SURVIVAL_SQL = f"""
    SELECT sample_id, cutoff, count(*) AS num_uniq_bc, sum(n)::BIGINT AS reads_kept, sum(n) / max(total) AS share_kept
    FROM (SELECT *, unnest([1, 2, 5, 10, 100]) AS cutoff
          FROM (SELECT *, sum(n) OVER (PARTITION BY sample_id) AS total FROM ({RAW_COUNTS_SQL})))
    WHERE n >= cutoff GROUP BY ALL
"""


def report_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-sample histogram of counts of at least 5, with a bin width of 10."""
    return counts.count_histogram(
        counts.apply_cutoff(raw_counts(spark, data_dir), 5), bin_width=10
    )


COUNT_HISTOGRAM_SQL = f"""
    SELECT sample_id, n - n % 10 AS bin_start, count(*) AS n_barcodes, sum(n)::BIGINT AS n_reads
    FROM ({RAW_COUNTS_SQL}) WHERE n >= 5 GROUP BY ALL
"""


def rank_by_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's rank-abundance curve."""
    return counts.rank_barcodes(raw_counts(spark, data_dir))


ABUNDANCE_RANKS_SQL = f"""
    SELECT *, row_number() OVER ranked AS abundance_rank,
           sum(n) OVER ranked / sum(n) OVER (PARTITION BY sample_id) AS cumulative_share
    FROM ({RAW_COUNTS_SQL}) WINDOW ranked AS (PARTITION BY sample_id ORDER BY n DESC, barcode)
"""


def rarefaction_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct barcodes at 10% to 100% of each sample's depth; a plateau indicates sufficient depth."""
    return diversity.rarefaction(raw_counts(spark, data_dir))


def downsample_to_equal_depth(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return counts after downsampling every sample above the median read depth to that depth."""
    return diversity.downsample(raw_counts(spark, data_dir), seed=seed)


def shared_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sample overlap on barcodes with a count of at least 2, to detect swapped labels."""
    return overlap.sample_similarity(
        counts.apply_cutoff(raw_counts(spark, data_dir), 2)
    )


SHARED_BARCODES_SQL = f"""
    WITH kept AS (SELECT *, count(*) OVER (PARTITION BY sample_id) AS size FROM ({RAW_COUNTS_SQL}) WHERE n >= 2)
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, a.size AS n_a, b.size AS n_b, count(*) AS n_shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM kept a JOIN kept b ON a.barcode = b.barcode AND a.sample_id < b.sample_id GROUP BY 1, 2, 3, 4
"""


def cross_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads in each sample whose barcodes belong to another experiment."""
    sample_meta = read_table(spark, data_dir, "sample_meta")
    return overlap.count_contaminant_reads(
        join_sample_metadata(raw_counts(spark, data_dir), sample_meta, "experiment")
    )


CONTAMINATION_SQL = f"""
    WITH counts AS (
        SELECT sample_id, experiment, barcode, n, sum(n) OVER (PARTITION BY sample_id) AS total
        FROM ({RAW_COUNTS_SQL}) JOIN sample_meta USING (sample_id) WHERE experiment IS NOT NULL),
    highest AS (
        SELECT barcode, experiment FROM counts GROUP BY barcode, experiment
        QUALIFY sum(n) = max(sum(n)) OVER (PARTITION BY barcode)),
    homes AS (SELECT barcode, min(experiment) AS home_experiment FROM highest GROUP BY barcode HAVING count(*) = 1)
    SELECT sample_id, home_experiment, count(*) AS n_barcodes, sum(n)::BIGINT AS n_reads, sum(n) / max(total) AS share
    FROM counts JOIN homes USING (barcode) WHERE home_experiment <> experiment GROUP BY ALL
"""


def fit_count_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a noise/signal mixture model to each sample's counts and suggest a count cutoff."""
    return fit_noise_and_signal(raw_counts(spark, data_dir))


def approx_unique_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct barcodes per sample, per run and overall."""
    return sketches.estimate_unique_barcodes(
        counts.filter_valid_lines(read_table(spark, data_dir, "count_lines"))
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate per-sample percentiles over counts of at least 2."""
    return sketches.estimate_count_quantiles(
        counts.apply_cutoff(raw_counts(spark, data_dir), 2)
    )


def approx_dominant_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter barcodes (at least 1% of a sample's calls) without counting every barcode."""
    valid_calls = counts.filter_by_length(read_table(spark, data_dir, "barcode_calls"))
    return sketches.estimate_dominant_barcodes(counts.distinct_calls(valid_calls))
