"""Incremental tables loaded from ``count_lines`` in two batches: all previous runs, then the latest run."""

from pyspark.sql import DataFrame, SparkSession

from clonetally.params import CorrectionParams
from clonetally.plans.incremental import (
    CumulativeCounts,
    LatestFrequencies,
    split_latest_run,
)
from clonetally.queries.inputs import output_folder
from clonetally.sources.tables import read_table


def merge_topup_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cumulative counts after loading a top-up run twice; the merge is idempotent, so it is counted once."""
    table = CumulativeCounts(spark, output_folder(spark, out_dir))
    previous_runs, top_up_run = split_latest_run(
        read_table(spark, data_dir, "count_lines")
    )
    for batch in (previous_runs, top_up_run, top_up_run):
        table.deliver(batch)
    return table.counts()


CUMULATIVE_COUNTS_SQL = """
    SELECT sample_id, barcode, sum(read_count)::BIGINT AS n, count(DISTINCT run_id) AS n_runs,
           min(counted_at) AS first_counted_at, max(counted_at) AS last_counted_at
    FROM count_lines WHERE barcode <> '' AND read_count > 0 GROUP BY ALL
"""


def upsert_latest_frequencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert frequencies so that each sample's latest run replaces its previous runs, and return the table."""
    table = LatestFrequencies(spark, output_folder(spark, out_dir))
    for batch in split_latest_run(read_table(spark, data_dir, "count_lines")):
        table.deliver(batch)
    return table.frequencies()


LATEST_FREQUENCIES_SQL = """
    WITH lines AS (SELECT * FROM count_lines WHERE barcode <> '' AND read_count > 0),
    newest AS (
        SELECT sample_id, run_id, sum(read_count) AS total FROM lines GROUP BY sample_id, run_id
        QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY max(counted_at) DESC, run_id DESC) = 1)
    SELECT sample_id, barcode, run_id, sum(read_count)::BIGINT AS n, sum(read_count) / max(total) AS freq
    FROM lines JOIN newest USING (sample_id, run_id) GROUP BY ALL HAVING n >= 2
"""


def recorrect_changed_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return corrected counts after a top-up run, recomputing corrections only for the affected samples."""
    table = CumulativeCounts(spark, output_folder(spark, out_dir), CorrectionParams())
    for batch in split_latest_run(read_table(spark, data_dir, "count_lines")):
        table.deliver(batch)
    return table.corrected()
