"""Sequencing error profiles derived from barcode corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.functions.quality import PHRED_OFFSET, PRINTABLE_PATTERN


def single_edit_spectrum(corrections: DataFrame) -> DataFrame:
    """Count barcodes one edit from their centroid, grouped by sample, edit type and the bases involved.

    ``rate`` is their read count as a fraction of all the sample's reads retained after correction.
    """
    # The first mismatch identifies the inserted or deleted base, wherever it occurred within a homopolymer run.
    first_mismatch = """
        if(levenshtein(centroid, barcode, 1) = 1,
           int(array_position(zip_with(split(centroid, ''), split(barcode, ''), (a, b) -> a <=> b), false)),
           NULL) AS place
    """
    edit_exprs = (
        "CASE WHEN place IS NULL THEN NULL WHEN growth = 0 THEN 'substitution' "
        "WHEN growth > 0 THEN 'insertion' ELSE 'deletion' END AS kind",
        "if(growth > 0, '', substr(centroid, place, 1)) AS from_base",
        "if(growth < 0, '', substr(barcode, place, 1)) AS to_base",
    )
    return (
        corrections.filter("centroid IS NOT NULL")
        .selectExpr("*", first_mismatch, "length(barcode) - length(centroid) AS growth")
        .groupBy("sample_id", *map(F.expr, edit_exprs))
        .agg(F.count("*").alias("n_barcodes"), F.sum("n").alias("n_reads"))
        .selectExpr("*", "n_reads / sum(n_reads) OVER (PARTITION BY sample_id) AS rate")
        .filter("kind IS NOT NULL")
    )


def quality_calibration(calls: DataFrame) -> DataFrame:
    """Compute the base mismatch rate against each call's ``centroid``, per sample and reported quality score.

    Only calls whose barcode, centroid and quality string have equal lengths can be compared without alignment.
    """
    return (
        calls.filter(
            "length(centroid) = length(barcode) AND length(qual) = length(barcode)"
        )
        .filter(F.col("qual").rlike(PRINTABLE_PATTERN))
        .selectExpr(
            "*",
            "barcode != centroid AS differs",
            "posexplode(split(qual, '')) AS (i, code)",
        )
        .filter("code != ''")
        .groupBy("sample_id", F.expr(f"ascii(code) - {PHRED_OFFSET} AS quality"))
        .agg(
            F.count("*").alias("n_bases"),
            F.expr(
                "count_if(differs AND substr(barcode, i + 1, 1) != substr(centroid, i + 1, 1)) AS n_wrong"
            ),
        )
        .selectExpr("*", "n_wrong / n_bases AS error_rate")
    )
