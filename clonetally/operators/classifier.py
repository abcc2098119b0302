"""Score barcodes as real clones or artefacts with a model trained on lab validation results."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.execution import join_by_size, materialize
from clonetally.functions.dna import is_plain_dna
from clonetally.operators.neighbours import most_abundant_neighbours

FEATURES = (
    "log_reads",
    "log_samples",
    "log_peak",
    "has_leader",
    "log_leader_ratio",
    "length_share",
    "is_plain",
)
SCORE_BINS = 10_000
MAX_ITERATIONS = 1000


def barcode_features(counts: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each barcode across all samples: abundance, prevalence and error indicators."""
    pooled = materialize(
        counts.groupBy("barcode").agg(
            F.sum("n").alias("n"),
            F.count("*").alias("samples"),
            F.max("n").alias("peak"),
        )
    )
    top_neighbours = most_abundant_neighbours(pooled, scope=()).selectExpr(
        "barcode", "-leader.minus_n AS leader_n"
    )
    total_reads = pooled.agg(F.sum("n")).first()[0] or 1
    length_shares = pooled.groupBy(F.length("barcode").alias("length")).agg(
        (F.sum("n") / total_reads).alias("length_share")
    )
    barcode_stats = pooled.join(top_neighbours, "barcode").withColumn(
        "length", F.length("barcode")
    )
    return join_by_size(barcode_stats, length_shares, ["length"]).select(
        "barcode",
        F.expr("ln(n) AS log_reads"),
        F.expr("ln(samples) AS log_samples"),
        F.expr("ln(peak) AS log_peak"),
        F.expr("double(leader_n IS NOT NULL) AS has_leader"),
        F.expr("coalesce(ln(leader_n / n), 0) AS log_leader_ratio"),
        "length_share",
        is_plain_dna("barcode").cast("double").alias("is_plain"),
    )


def _fit_scoring_model(training: DataFrame) -> tuple[str, Column]:
    """Return a model name and score column: ``logistic`` regression on ``label``, or ``abundance`` if a class is missing."""
    if training.agg(F.count_distinct("label")).first()[0] < 2:
        return "abundance", F.expr("log_reads / (1 + log_reads)")
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training)
    regression = LogisticRegression(regParam=0.02, maxIter=MAX_ITERATIONS)
    model = regression.fit(examples.selectExpr("features", "double(label) AS label"))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the logistic regression did not converge in {MAX_ITERATIONS} iterations"
        )
    # Round the coefficients for reproducible scores: their last digits depend on task completion order.
    terms = [
        f"{weight:.3f}D * {name}" for name, weight in zip(FEATURES, model.coefficients)
    ]
    return "logistic", F.expr(
        f"1 / (1 + exp(-({model.intercept:.3f}D + {' + '.join(terms)})))"
    )


def score_barcodes(
    counts: DataFrame,
    verdicts: DataFrame,
    holdout_fraction: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Return every barcode with its ``label``, a ``held_out`` flag and a ``score`` from 0 to 1.

    A barcode is labelled if all its ``is_real`` verdicts agree. The holdout split uses only a seeded hash of the barcode.
    ``model`` records which model produced the score, since training requires examples of both classes.
    """
    labels = verdicts.groupBy("barcode").agg(
        F.expr("if(min(is_real) = max(is_real), min(is_real), NULL) AS label")
    )
    split_hash = F.xxhash64(F.lit(seed), "barcode") / 2.0**64 + 0.5
    labelled = barcode_features(counts).join(labels, "barcode", "left")
    labelled = materialize(
        labelled.withColumn(
            "held_out", F.col("label").isNotNull() & (split_hash < holdout_fraction)
        )
    )
    model_name, score = _fit_scoring_model(
        labelled.filter("label IS NOT NULL AND NOT held_out")
    )
    return labelled.select(
        "barcode",
        "label",
        "held_out",
        score.alias("score"),
        F.lit(model_name).alias("model"),
    )


def held_out_quality(scored: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: the ``model``, the barcode count per class, and the ROC AUC.

    The AUC is computed over ``score_bins`` equal-width bins; scores in the same bin count as ties.
    """
    bins = scored.groupBy(
        F.floor(F.col("score") * SCORE_BINS).alias("bin"), "model"
    ).agg(
        F.expr("count_if(held_out AND label) AS real"),
        F.expr("count_if(held_out AND NOT label) AS artefacts"),
    )
    # Mann-Whitney U: for each real barcode, count the artefacts in lower bins plus half of those in the same bin.
    u_statistic_sql = """
        aggregate(
            sort_array(collect_list(struct(bin, real, artefacts))),
            (0D AS below, 0D AS wins),
            (seen, next) -> (seen.below + next.artefacts, seen.wins + next.real * (seen.below + next.artefacts / 2))
        ).wins
    """
    return bins.selectExpr(
        "max(model) AS model",
        f"{SCORE_BINS} AS score_bins",
        "coalesce(sum(real), 0) AS n_real",
        "coalesce(sum(artefacts), 0) AS n_artefacts",
        f"try_divide({u_statistic_sql}, double(sum(real)) * sum(artefacts)) AS binned_roc_auc",
    )
