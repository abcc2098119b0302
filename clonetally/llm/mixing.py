"""Temperature mixing: sampling each source in proportion to a power of its share of the tokens.

Exponent 1 keeps the natural shares and 0 makes all sources equal. In between, a lower exponent raises both the
entropy of the weights and the oversampling of small sources, so either constraint can be solved by bisection.

A source's documents are hashed into blocks, and each epoch reads the blocks in its own pseudorandom order. The
source's token quota is filled with full epochs followed by one partial epoch.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clonetally.execution import broadcast_if_small, look_up, materialize
from clonetally.llm.ordering import with_exclusive_prefix_sum

BISECTION_STEPS = 50
ADDED_COLUMNS = ("weight", "epoch", "block", "position")


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for temperature mixing.

    ``budget`` is the maximum number of tokens and defaults to the corpus size. The weights are flattened until
    their entropy reaches ``target_entropy`` times that of uniform weights, provided no source is read more than
    ``max_epochs`` times. ``block_tokens`` is the approximate block size, and ``seed`` determines the permutations.
    """

    budget: int | None = None
    target_entropy: float = 0.95
    max_epochs: float = 4.0
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.target_entropy <= 1
            or self.block_tokens < 1
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "target_entropy must be from 0 to 1, block_tokens positive and budget not negative"
            )


def _bisect(predicate: Callable[[float], bool], sure: float, wanted: float) -> float:
    """Find the exponent closest to ``wanted`` that satisfies ``predicate``, which must be true at ``sure``."""
    if predicate(wanted):
        return wanted
    for _ in range(BISECTION_STEPS):
        midpoint = (sure + wanted) / 2
        sure, wanted = (midpoint, wanted) if predicate(midpoint) else (sure, midpoint)
    return sure


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: int, config: MixtureConfig
) -> float:
    """Return the sampling exponent for ``source_counts[i]`` sources of ``sizes[i]`` tokens each."""
    if not len(sizes):
        return 1.0
    if budget > config.max_epochs * (sizes @ source_counts):
        raise ValueError(
            f"a budget of {budget} tokens takes more than {config.max_epochs} epochs of the corpus"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy >= config.target_entropy * math.log(source_counts.sum())

    def meets_epoch_limit(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= config.max_epochs

    return max(
        _bisect(meets_entropy_target, sure=0.0, wanted=1.0),
        _bisect(meets_epoch_limit, sure=1.0, wanted=0.0),
    )


def _compute_quotas(doc_tokens: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each non-empty source's ``weight`` and ``repeats``, split into full ``epochs`` and ``rest`` tokens."""
    sources = doc_tokens.groupBy("source").agg(
        F.sum("tokens").alias("size"), F.count("*").alias("n_docs")
    )
    sources = materialize(sources.filter("size > 0"))
    # Safe to collect: T tokens allow fewer than sqrt(2 T) distinct sizes, regardless of the number of sources.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, counts = (column.to_numpy() for column in histogram.columns)
    budget = int(sizes @ counts) if config.budget is None else config.budget
    exponent = choose_exponent(sizes, counts, budget, config)
    weight = F.pow("size", exponent) / float(sizes**exponent @ counts or 1)
    # The factor prevents floating-point error in the weight from rounding down an exact integer quota.
    quota = F.floor(weight * budget * (1 + 2**-50))
    return sources.withColumns({"weight": weight, "quota": quota}).selectExpr(
        "source",
        "n_docs",
        "weight",
        f"ceil(size / {config.block_tokens:d}) AS n_blocks",
        "quota / size AS repeats",
        "int(quota div size) AS epochs",
        "quota % size AS rest",
    )


def _block_sort_key(epoch_col: str, seed: int) -> Column:
    """Return the sort key for a source's blocks within an epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch_col, "block")


def _assign_blocks(df: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Add the source's quota, the ``block``, and the block's sort key in the partial epoch (``turn``)."""
    blocked_docs = look_up(df, quotas, ["source"], "n_docs").withColumn(
        "block", F.pmod("lot", "n_blocks")
    )
    return blocked_docs.withColumn("turn", _block_sort_key("epochs", seed))


def _find_epoch_cutoffs(
    doc_tokens: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """For each source with a partial epoch, find the ``stop`` key (turn, lot) of the first document over quota."""
    blocked_docs = _assign_blocks(doc_tokens, quotas, seed).filter("rest > 0")
    blocks = materialize(
        blocked_docs.groupBy("source", "turn", "rest").agg(
            F.sum("tokens").alias("tokens")
        )
    )
    last_blocks = (
        with_exclusive_prefix_sum(
            blocks, "spent", F.col("tokens"), ["source"], ["turn"]
        )
        .filter("spent <= rest AND rest < spent + tokens")
        .selectExpr("struct(source, turn) AS last_block", "rest - spent AS room")
    )
    cumulative_window = Window.partitionBy("source").orderBy("lot")
    return (
        blocked_docs.join(
            broadcast_if_small(last_blocks), F.expr("struct(source, turn) = last_block")
        )
        .groupBy("source", "turn", "room", "lot")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("filled", F.sum("tokens").over(cumulative_window))
        .filter("filled - tokens <= room AND room < filled")
        .selectExpr("source AS stopped_source", "struct(turn, lot) AS stop")
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row once per ``epoch`` in which it is sampled, with its source's ``weight`` and its ``block``.

    Sorting by the added ``position``, which runs from 0 to about 1, interleaves the sources' blocks evenly.
    ``tokens`` is a row's length, by default its whitespace-separated word count; null and negative lengths count as 0.
    A source falls short of its quota by less than one document, where rows with the same id and text are sampled
    as a unit. Null is treated as its own source, and sources without tokens are dropped. A budget above ``max_epochs``
    of the whole corpus raises ``ValueError``. Texts are not shuffled unless there are too many sources to broadcast.
    """
    tokens = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    sampling_key = F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot")
    doc_tokens = materialize(
        docs.select(
            "source",
            sampling_key,
            F.greatest(tokens, F.lit(0)).cast("long").alias("tokens"),
        )
    )
    quotas = _compute_quotas(doc_tokens, config)
    sampling_plan = quotas.join(
        _find_epoch_cutoffs(doc_tokens, quotas, config.seed),
        F.expr("source <=> stopped_source"),
        "left",
    )
    keyed_docs = docs.drop(*ADDED_COLUMNS).select(
        F.struct("*").alias("document"), "source", sampling_key
    )
    n_epochs_sql = "epochs + int(stop IS NOT NULL AND struct(turn, lot) < stop)"
    progress = F.col("epoch") + _block_sort_key("epoch", config.seed) / 2.0**64 + 0.5
    return (
        _assign_blocks(keyed_docs, sampling_plan, config.seed)
        .selectExpr(
            "*",
            f"explode(if({n_epochs_sql} > 0, sequence(0, {n_epochs_sql} - 1), NULL)) AS epoch",
        )
        .withColumn("position", progress / F.col("repeats"))
        .select("document.*", *ADDED_COLUMNS)
    )
