"""Reference models for lineages in selection experiments, zero-filling the days on which a lineage is not observed."""

import math
import statistics
from functools import cache
from itertools import combinations

from tests.models import group_by_key, table
from tests.models.barcodes import correct, folded, sample_counts, tally


def _sample_metadata(data):
    return {
        row.sample_id: row
        for row in table(data, "sample_meta")
        if row.experiment is not None
    }


@cache
def pooled_correction(data):
    experiments = {
        sample: sample_meta.experiment
        for sample, sample_meta in _sample_metadata(data).items()
    }
    samples = {
        sample: counts
        for sample, counts in sample_counts(data).items()
        if sample in experiments
    }
    pools = tally(
        (experiments[sample], *item)
        for sample, counts in samples.items()
        for item in counts.items()
    )
    labels = {experiment: correct(counts) for experiment, counts in pools.items()}
    rows = []
    for sample, counts in samples.items():
        corrected = folded(counts, labels[experiments[sample]])
        rows += [
            (sample, barcode, experiments[sample], n, n / corrected.total())
            for barcode, n in corrected.items()
        ]
    return rows


def _counts_by(data, *columns):
    metadata = _sample_metadata(data)
    keyed = (
        (tuple(getattr(metadata[row[0]], x) for x in columns), row[1], row[3])
        for row in pooled_correction(data)
    )
    return tally(row for row in keyed if None not in row[0])


def lineage_trajectories(data):
    daily_counts = _counts_by(data, "experiment", "treatment", "replicate", "day_no")
    for series in group_by_key(daily_counts, lambda key: key[:3]).values():
        for key in series:
            total = daily_counts[key].total()
            for barcode in set().union(
                *(daily_counts[other_key] for other_key in series)
            ):
                yield *key, barcode, daily_counts[key][barcode], total, daily_counts[
                    key
                ][barcode] / total


def fit_lineage_fitness(data):
    for key, rows in group_by_key(
        lineage_trajectories(data), lambda row: (*row[:3], row[4])
    ).items():
        if sum(row[5] > 0 for row in rows) >= 2:
            fit = statistics.linear_regression(
                [row[3] for row in rows],
                [math.log((row[5] + 1) / row[6]) for row in rows],
            )
            yield *key, len(rows), sum(row[5] for row in rows), *fit


def response_points(data):
    for key, rows in group_by_key(
        fit_lineage_fitness(data), lambda row: (row[0], row[3])
    ).items():
        slopes = [
            [row[6] for row in rows if row[1] == treatment]
            for treatment in ("control", "stress")
        ]
        if all(slopes):
            yield *key, *map(statistics.fmean, slopes)


def selection_enrichment(data):
    daily_counts = _counts_by(data, "experiment", "day_no", "treatment")
    for (*key, treatment), stress in daily_counts.items():
        if treatment == "stress" and (control := daily_counts.get((*key, "control"))):
            barcodes = stress | control
            depths = stress.total() + len(barcodes), control.total() + len(barcodes)
            for barcode in barcodes:
                fold_change = ((stress[barcode] + 1) / depths[0]) / (
                    (control[barcode] + 1) / depths[1]
                )
                yield *key, barcode, stress[barcode], control[barcode], math.log2(
                    fold_change
                )


def replicate_concordance(data):
    replicates = _counts_by(data, "experiment", "treatment", "day_no", "replicate")
    for (key_a, a), (key_b, b) in combinations(sorted(replicates.items()), 2):
        if key_a[:3] == key_b[:3]:
            xs, ys = (
                [math.log(counts[barcode] + 1) for barcode in a | b]
                for counts in (a, b)
            )
            correlation = (
                statistics.correlation(xs, ys)
                if len(set(xs)) > 1 and len(set(ys)) > 1
                else None
            )
            yield *key_a, key_b[3], len(a | b), len(a & b), correlation
