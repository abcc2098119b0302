"""Queries that backfill a streaming job by replaying a table in arrival order, then return the job's final state."""

from pyspark.sql import DataFrame, SparkSession

from clonetally.operators.samples import can_run
from clonetally.queries.inputs import checked_samples, output_folder
from clonetally.sources.tables import read_table
from clonetally.streaming.calls import BarcodeCounts, BarcodeDiscovery, HourlyYield
from clonetally.streaming.reads import MergedPairs, ReadCounts
from clonetally.streaming.replay import replay
from clonetally.streaming.uploads import UploadIngest

DISTINCT_CALLS_SQL = """
    SELECT DISTINCT call_id, sample_id, barcode, called_at, landed_at, length(barcode) BETWEEN 20 AND 60 AS passes,
           to_timestamp(floor(epoch(called_at) / 3600) * 3600) AS hour_start
    FROM barcode_calls
"""


def stream_barcode_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute running counts per sample and barcode, handling late and duplicate calls."""
    job = BarcodeCounts(spark, output_folder(spark, out_dir))
    replay(job, read_table(spark, data_dir, "barcode_calls"))
    return job.tally()


TIMED_CALL_COUNTS_SQL = f"""
    SELECT sample_id, barcode, count(*) AS n, min(called_at) AS first_called_at, max(called_at) AS last_called_at
    FROM ({DISTINCT_CALLS_SQL}) WHERE passes GROUP BY ALL
"""


def stream_hourly_yield(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count calls, usable barcodes and late arrivals per sample and hour during a sequencing run."""
    job = HourlyYield(spark, output_folder(spark, out_dir))
    replay(job, read_table(spark, data_dir, "barcode_calls"))
    return job.tally()


HOURLY_YIELD_SQL = f"""
    SELECT sample_id, hour_start, count(*) AS n_calls, count(*) FILTER (passes) AS n_passed,
           count(*) FILTER (passes AND regexp_full_match(barcode, '[ACGT]+')) AS n_clean,
           count(*) FILTER (epoch_us(landed_at) - epoch_us(called_at) > 3600000000) AS n_late
    FROM ({DISTINCT_CALLS_SQL}) WHERE called_at IS NOT NULL GROUP BY ALL
"""


def stream_barcode_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the barcodes confirmed by a second call each hour, to help decide when to stop sequencing."""
    job = BarcodeDiscovery(spark, output_folder(spark, out_dir))
    replay(job, read_table(spark, data_dir, "barcode_calls"))
    return job.confirmations()


BARCODE_DISCOVERY_SQL = f"""
    WITH confirmed AS (
        SELECT sample_id, hour_start FROM ({DISTINCT_CALLS_SQL}) WHERE passes AND called_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sample_id, barcode ORDER BY called_at) = 2)
    SELECT sample_id, hour_start, count(*) AS n_new,
           (sum(count(*)) OVER (PARTITION BY sample_id ORDER BY hour_start))::BIGINT AS n_so_far
    FROM confirmed GROUP BY sample_id, hour_start
"""


def stream_merge_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge mates that arrive separately, recording when each pair became complete."""
    job = MergedPairs(spark, output_folder(spark, out_dir))
    replay(job, read_table(spark, data_dir, "fastq_records"))
    return job.merged()


def stream_reads_to_frequencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally compute uncorrected barcode frequencies as single-end reads arrive."""
    runnable_samples_df = checked_samples(spark, data_dir).filter(can_run(paired=False))
    job = ReadCounts(spark, output_folder(spark, out_dir), runnable_samples_df)
    replay(job, read_table(spark, data_dir, "fastq_records"))
    return job.frequencies()


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load or reject each uploaded FASTQ file exactly once and return the ingestion ledger."""
    job = UploadIngest(spark, output_folder(spark, out_dir))
    replay(job, read_table(spark, data_dir, "raw_files"))
    return job.ledger()
