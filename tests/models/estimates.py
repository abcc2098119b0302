"""Property checks for queries with no single exact result. Each check asserts invariants on a query's output rows."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.models import group_by_key, table
from tests.models.barcodes import passing_calls, sample_counts, tally, valid_count_lines
from tests.models.experiments import response_points
from tests.models.reads import valid_records


def _is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def approx_unique_barcodes(data, rows):
    scopes = defaultdict(list)
    for line in valid_count_lines(data):
        for scope in (
            ("sample", line.sample_id),
            ("run", str(line.run_id)),
            ("all", "all"),
        ):
            scopes[scope].append(line)
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, sum(x.read_count for x in lines)) for key, lines in scopes.items()],
    )
    assert all(
        _is_within_tolerance(row[3], len({line.barcode for line in scopes[row[:2]]}))
        for row in rows
    )


def approx_read_duplication(data, rows):
    groups = group_by_key(
        valid_records(data), lambda record: (record.sample_id, record.mate)
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(records)) for key, records in groups.items()],
    )
    for *key, n, estimate, rate in rows:
        assert 1 <= estimate <= n and _is_within_tolerance(
            estimate, len({record.seq.upper() for record in groups[tuple(key)]})
        )
        assert rate == pytest.approx(1 - estimate / n)


def approx_count_quantiles(data, rows):
    filtered = {
        sample: [n for n in counts.values() if n >= 2]
        for sample, counts in sample_counts(data).items()
    }
    expected = [
        (sample, pct, len(ns))
        for sample, ns in filtered.items()
        for pct in (10, 25, 50, 75, 90, 99)
        if ns
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for sample, pct, size, estimate in rows:
        assert estimate in filtered[sample]
        assert 100 * sum(n < estimate for n in filtered[sample]) <= (pct + 1) * size
        assert 100 * sum(n <= estimate for n in filtered[sample]) >= (pct - 1) * size


def approx_dominant_barcodes(data, rows):
    samples = tally((call.sample_id, call.barcode, 1) for call in passing_calls(data))
    totals = {sample: counts.total() for sample, counts in samples.items()}
    dominant = {
        (s, barcode)
        for s, counts in samples.items()
        for barcode, n in counts.items()
        if 100 * n >= totals[s]
    }
    assert dominant <= {row[:2] for row in rows} and len(rows) == len(
        {row[:2] for row in rows}
    )
    for sample, barcode, total, estimate in rows:
        exact = samples[sample][barcode]
        assert (
            total == totals[sample]
            and 200 * abs(estimate - exact) <= total <= 200 * exact
        )


def downsample_to_equal_depth(data, rows):
    samples = sample_counts(data)
    assert_same_rows(
        [row[:3] for row in rows],
        [(s, *item) for s, counts in samples.items() for item in counts.items()],
    )
    for sample, sample_rows in group_by_key(rows, lambda row: row[0]).items():
        total = samples[sample].total()
        target_depth = min(
            total, statistics.median_low(counts.total() for counts in samples.values())
        )
        assert sum(row[3] for row in sample_rows) == target_depth
        singletons = [row[3] for row in sample_rows if row[2] == 1]
        for n, sampled in [
            *(row[2:] for row in sample_rows),
            (len(singletons), sum(singletons)),
        ]:
            mean = n * target_depth / total
            assert 0 <= sampled <= n and abs(sampled - mean) <= 7 * math.sqrt(mean) + 7


def _log_geometric(ns, weight, mean):
    log_decay = (
        (ns - 1) * math.log1p(-1 / mean) if mean > 1 else np.where(ns == 1, 0, -np.inf)
    )
    return math.log(weight / mean) + log_decay if weight else np.full(len(ns), -np.inf)


def fit_count_mixture(data, rows):
    samples = {
        s: np.array(list(c.values()))
        for s, c in sample_counts(data).items()
        if len(set(c.values())) > 1
    }
    assert_same_rows(
        [row[:2] for row in rows], [(sample, len(ns)) for sample, ns in samples.items()]
    )
    for (
        sample,
        _,
        noise_weight,
        noise_mean,
        signal_mean,
        log_likelihood,
        cutoff,
    ) in rows:
        ns, freqs = np.unique(samples[sample], return_counts=True)
        noise = _log_geometric(ns, noise_weight, noise_mean)
        signal = _log_geometric(ns, 1 - noise_weight, signal_mean)
        assert 1 <= noise_mean <= signal_mean and log_likelihood == pytest.approx(
            np.logaddexp(noise, signal) @ freqs
        )
        assert cutoff == min(ns[signal > noise], default=None)
        grid = np.array(
            [_log_geometric(ns, 1, mean) for mean in np.geomspace(1, ns.max(), 40)]
        )
        mixtures = (
            np.logaddexp(math.log(w) + grid[:, None], math.log(1 - w) + grid)
            for w in np.linspace(0.02, 0.98, 25)
        )
        assert log_likelihood >= 1.001 * max(
            (mixture @ freqs).max() for mixture in mixtures
        )


def assert_stable_clusters(rows, k=4):
    """Assert that ``(experiment, barcode, x, y, group_no)`` rows form converged k-means clusters ordered by mean y."""
    for members in group_by_key(rows, lambda row: row[0]).values():
        points, labels = (
            np.array([row[2:4] for row in members]),
            np.array([row[4] for row in members]) - 1,
        )
        assert set(labels) == set(range(min(k, len(np.unique(points, axis=0)))))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert (
            distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-6
        ).all()
        assert (np.diff(centroids[:, 1]) >= -1e-12).all()


def cluster_lineage_responses(data, rows):
    assert_same_rows([row[:4] for row in rows], response_points(data))
    assert_stable_clusters(rows)


def roc_auc(rows):
    positives, negatives = (
        np.array([row[3] for row in rows if row[2] and row[1] is label])
        for label in (True, False)
    )
    if min(len(positives), len(negatives)) < 10:
        return None
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def classify_true_barcodes(data, rows):
    label_counts = tally(
        (row.barcode, row.is_real, 1)
        for row in table(data, "barcode_labels")
        if row.is_real is not None
    )
    labels = {
        barcode: next(iter(counts))
        for barcode, counts in label_counts.items()
        if len(counts) == 1
    }
    assert_same_rows(
        [row[:2] for row in rows],
        {(line.barcode, labels.get(line.barcode)) for line in valid_count_lines(data)},
    )
    assert all(
        0 <= score <= 1 and (label is not None or held_out is False)
        for _, label, held_out, score in rows
    )
    held_out = [row[2] for row in rows if row[1] is not None]
    assert len(held_out) < 200 or 0.15 <= statistics.fmean(held_out) <= 0.35
