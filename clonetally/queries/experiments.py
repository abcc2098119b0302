"""Queries for selection experiments, tracking lineages across days, treatments and replicates."""

from pyspark.sql import DataFrame, SparkSession

from clonetally.operators import classifier, lineages, responses
from clonetally.operators.counts import add_frequency
from clonetally.queries.inputs import output_folder, raw_counts
from clonetally.sources.results import OutputSpec
from clonetally.sources.tables import read_table


def _pooled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the counts corrected per experiment, and the sample metadata."""
    sample_meta = read_table(spark, data_dir, "sample_meta")
    return (
        lineages.correct_pooled(raw_counts(spark, data_dir), sample_meta),
        sample_meta,
    )


def pooled_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequencies after pooled correction per experiment, so a lineage has the same barcode in every sample."""
    pooled_counts, _ = _pooled(spark, data_dir)
    return add_frequency(pooled_counts).select(
        "sample_id", "barcode", "experiment", "n", "freq"
    )


def lineage_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lineage's corrected frequency on every day of its time series."""
    return lineages.trajectories(lineages.daily_counts(*_pooled(spark, data_dir)))


def selection_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lineage's enrichment under stress relative to the same-day control."""
    return lineages.enrichment(*_pooled(spark, data_dir))


def replicate_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concordance of lineage abundance between replicates for each day."""
    return lineages.concordance(lineages.daily_counts(*_pooled(spark, data_dir)))


def fit_lineage_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lineage's relative fitness as the slope of its log frequency per day."""
    return lineages.fit_fitness(lineages.daily_counts(*_pooled(spark, data_dir)))


def cluster_lineage_responses(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Cluster each experiment's lineages into four groups by their fitness with and without stress."""
    return responses.group_responses(
        responses.response_points(fit_lineage_fitness(spark, data_dir)), seed=seed
    )


def classify_true_barcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each barcode as a real clone or an artefact, and write evaluation metrics for the held-out labels."""
    scored = classifier.score_barcodes(
        raw_counts(spark, data_dir), read_table(spark, data_dir, "barcode_labels")
    )
    metrics_output = OutputSpec(
        classifier.held_out_quality(scored), "json", per_sample=False
    )
    metrics_output.write(f"{output_folder(spark, out_dir)}/held_out_quality")
    return scored.drop("model")
