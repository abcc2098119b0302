"""Sequential reference models for barcode correction, clustering and the end-to-end pipelines that use them."""

import math
import re
from collections import Counter, defaultdict, namedtuple
from decimal import Decimal
from functools import cache
from itertools import accumulate, combinations, product

from tests.models import group_by_key, deduplicate_by, reads, table

Label = namedtuple("Label", "barcode n status parent depth centroid")
STATUSES = ("centroid", "corrected", "excluded_low_count", "excluded_error")


@cache
def deletion_keys(barcode):
    return {barcode[:i] + barcode[i + 1 :] for i in range(len(barcode) + 1)}


@cache
def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@cache
def poisson_tail(count, mean):
    return 1 - math.fsum(
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(count)
    )


def rank_by_count(counts):
    return sorted(counts, key=lambda barcode: (-counts[barcode], barcode.encode()))


def correct(counts, minimum=2, max_edits=3, error_rate=0.1):
    """Run error correction and return a mapping from each barcode to its ``Label``."""
    ancestors, labels = {}, {}
    for barcode in rank_by_count(counts):
        n = counts[barcode]
        candidate = next(
            (
                other
                for other in ancestors
                if not deletion_keys(other).isdisjoint(deletion_keys(barcode))
            ),
            None,
        )
        if (
            candidate is not None
            and poisson_tail(n, error_rate * counts[candidate]) > 0.05
        ):
            chain = ancestors[barcode] = [*ancestors[candidate], candidate]
            if max(len(chain), edit_distance(chain[0], barcode)) <= max_edits:
                labels[barcode] = Label(
                    barcode, n, "corrected", candidate, len(chain), chain[0]
                )
            else:
                labels[barcode] = Label(
                    barcode, n, "excluded_error", candidate, len(chain), None
                )
        elif n >= minimum:
            ancestors[barcode], labels[barcode] = [], Label(
                barcode, n, "centroid", None, 0, barcode
            )
        else:
            labels[barcode] = Label(barcode, n, "excluded_low_count", None, None, None)
    return labels


def folded(counts, labels):
    """Sum read counts by centroid, skipping excluded barcodes."""
    centroid_counts = Counter()
    for barcode, n in counts.items():
        if labels[barcode].centroid is not None:
            centroid_counts[labels[barcode].centroid] += n
    return centroid_counts


def tally(rows):
    """Aggregate ``(group, barcode, n)`` rows into barcode counts for each group."""
    groups = defaultdict(Counter)
    for group, barcode, n in rows:
        groups[group][barcode] += n
    return dict(groups)


def valid_count_lines(data):
    return [
        line
        for line in table(data, "count_lines")
        if line.barcode and (line.read_count or 0) > 0
    ]


@cache
def sample_counts(data):
    return tally(
        (line.sample_id, line.barcode, line.read_count)
        for line in valid_count_lines(data)
    )


@cache
def sample_labels(data):
    return {sample: correct(counts) for sample, counts in sample_counts(data).items()}


def frequencies(samples, cutoff):
    totals = {sample: sum(counts.values()) for sample, counts in samples.items()}
    return [
        (s, b, n, totals[s], n / totals[s])
        for s, counts in samples.items()
        for b, n in counts.items()
        if n >= cutoff
    ]


def corrected(samples, minimum=2):
    return {
        sample: folded(counts, correct(counts, minimum))
        for sample, counts in samples.items()
    }


def _totals_by_status(labels):
    """Return barcode counts and read totals per status, both in ``STATUSES`` order."""
    counts = [
        [label.n for label in labels.values() if label.status == status]
        for status in STATUSES
    ]
    return list(map(len, counts)), list(map(sum, counts))


def correction_map(data):
    return [
        (sample, *label)
        for sample, labels in sample_labels(data).items()
        for label in labels.values()
    ]


def correction_stats(data):
    for sample, labels in sample_labels(data).items():
        n, r = _totals_by_status(labels)
        yield sample, sum(n), sum(r), n[0], n[1], r[0] + r[1], r[0], r[1], n[2], r[
            2
        ], n[3], r[3]


def split_by_status(data):
    split_names = dict(zip(STATUSES, ("kept", "kept", "low", "error")))
    return [
        (*row[:2], split_names[row[3]], row[2], row[6]) for row in correction_map(data)
    ]


def nearest_known(barcode, library):
    """Return the closest library barcodes within 3 edits; any such match contains an intact quarter of the barcode."""
    quarters = [
        barcode[len(barcode) * i // 4 : len(barcode) * (i + 1) // 4] for i in range(4)
    ]
    candidates = (
        ref
        for ref in library
        if abs(len(ref) - len(barcode)) <= 3 and any(q in ref for q in quarters)
    )
    distances = {ref: edit_distance.__wrapped__(barcode, ref) for ref in candidates}
    return [
        ref
        for ref, distance in distances.items()
        if distance == min(3, *distances.values())
    ]


@cache
def library_matches(data):
    """Return ``(sample, barcode, n, nearest library barcodes)`` for each barcode in each sample."""
    label_rows = group_by_key(table(data, "barcode_labels"), lambda row: row.barcode)
    library = [
        ref
        for ref, rows in label_rows.items()
        if ref and {row.is_real for row in rows} - {None} == {True}
    ]
    find_nearest = cache(lambda barcode: nearest_known(barcode, library))
    return [
        (s, b, n, find_nearest(b))
        for s, counts in sample_counts(data).items()
        for b, n in counts.items()
    ]


def count_known_barcodes(data):
    assigned = tally(
        (sample, matches[0], n)
        for sample, _, n, matches in library_matches(data)
        if len(matches) == 1
    )
    for sample, counts in assigned.items():
        raw = sample_counts(data)[sample]
        yield from (
            (sample, ref, n, raw[ref], raw.total(), n / raw.total())
            for ref, n in counts.items()
        )


def correct_count_files(data):
    for sample, labels in sample_labels(data).items():
        yield from (
            (sample, *item)
            for item in folded(sample_counts(data)[sample], labels).items()
        )


def counts_with_low_barcodes(data):
    low_count_rows = [
        (*row[:3], True)
        for row in correction_map(data)
        if row[3] == "excluded_low_count"
    ]
    return low_count_rows + [(*row, False) for row in correct_count_files(data)]


def stack_frequency_tables(data):
    return [
        (cutoff, *row)
        for cutoff in (2, 5)
        for row in frequencies(tally(correct_count_files(data)), cutoff)
    ]


def recorrect_changed_samples(data):
    latest_run_id = max((line.run_id for line in valid_count_lines(data)), default=None)
    changed_samples = {
        line.sample_id
        for line in valid_count_lines(data)
        if line.run_id == latest_run_id
    }
    return [(*row, row[0] in changed_samples) for row in correct_count_files(data)]


def correction_parameter_sweep(data):
    for (sample, counts), minimum, edits, pct in product(
        sample_counts(data).items(), (1, 2), (1, 2, 3), (1, 10)
    ):
        n, r = _totals_by_status(correct(counts, minimum, edits, pct / 100))
        yield sample, minimum, edits, pct, n[0], r[0] + r[1], r[2], r[3]


def neighbours(counts):
    return [
        (lower, higher)
        for higher, lower in combinations(rank_by_count(counts), 2)
        if not deletion_keys(higher).isdisjoint(deletion_keys(lower))
    ]


def neighbour_pairs(data):
    for sample, counts in sample_counts(data).items():
        yield from (
            (sample, a, b, counts[a], counts[b], edit_distance(a, b))
            for a, b in neighbours(counts)
        )


def connected_components(counts):
    """Yield ``(barcode, representative, size, total reads)`` describing each barcode's connected component."""
    component_by_barcode = {barcode: frozenset([barcode]) for barcode in counts}
    for a, b in neighbours(counts):
        if b not in component_by_barcode[a]:
            merged = component_by_barcode[a] | component_by_barcode[b]
            component_by_barcode.update(dict.fromkeys(merged, merged))
    for component in set(component_by_barcode.values()):
        member_counts = {barcode: counts[barcode] for barcode in component}
        summary = (
            rank_by_count(member_counts)[0],
            len(member_counts),
            sum(member_counts.values()),
        )
        yield from ((barcode, *summary) for barcode in component)


def neighbour_components(data):
    return [
        (sample, *row)
        for sample, counts in sample_counts(data).items()
        for row in connected_components(counts)
    ]


def error_spectrum(data):
    for sample, labels in sample_labels(data).items():
        assigned_labels = [label for label in labels.values() if label.centroid]
        edits = defaultdict(list)
        for barcode, n, *_, centroid in assigned_labels:
            if edit_distance(centroid, barcode) == 1:
                ref = "".join(Counter(centroid) - Counter(barcode))
                alt = "".join(Counter(barcode) - Counter(centroid))
                edits[
                    (
                        "substitution"
                        if ref and alt
                        else "deletion" if ref else "insertion"
                    ),
                    ref,
                    alt,
                ].append(n)
        total = sum(label.n for label in assigned_labels)
        yield from (
            (sample, *edit, len(counts), sum(counts), sum(counts) / total)
            for edit, counts in edits.items()
        )


def library_evenness(data):
    for sample, counts in corrected(sample_counts(data), minimum=1).items():
        sorted_counts, total = sorted(counts.values(), reverse=True), sum(
            counts.values()
        )
        gini = sum(abs(a - b) for a in sorted_counts for b in sorted_counts) / (
            2 * len(sorted_counts) * total
        )
        half_reads_rank = next(
            i
            for i, cumsum in enumerate(accumulate(sorted_counts), 1)
            if 2 * cumsum >= total
        )
        yield sample, len(sorted_counts), total, sorted_counts.count(1), entropy(
            sorted_counts
        ), gini, half_reads_rank


def rarefaction_curve(data):
    for (sample, counts), pct in product(
        sample_counts(data).items(), range(10, 101, 10)
    ):
        expected_unobserved = math.fsum((1 - pct / 100) ** n for n in counts.values())
        expected_singletons = math.fsum(
            n * pct / 100 * (1 - pct / 100) ** (n - 1) for n in counts.values()
        )
        yield sample, pct, len(counts) - expected_unobserved, len(
            counts
        ) - expected_unobserved - expected_singletons


def passing_calls(data):
    return [
        call
        for call in deduplicate_by(table(data, "barcode_calls"), "call_id")
        if 20 <= len(call.barcode or "") <= 60
    ]


def correct_barcode_calls(data):
    labels = {
        s: correct(counts)
        for s, counts in tally(
            (c.sample_id, c.barcode, 1) for c in passing_calls(data)
        ).items()
    }
    for call in deduplicate_by(table(data, "barcode_calls"), "call_id"):
        label = labels.get(call.sample_id, {}).get(call.barcode)
        yield call.call_id, call.sample_id, call.barcode, label and label.status, label and label.centroid


def calibrate_base_quality(data):
    qualities = {call.call_id: call.qual for call in table(data, "barcode_calls")}
    mismatch_flags = defaultdict(list)
    for call_id, sample, barcode, _, centroid in correct_barcode_calls(data):
        qual = qualities[call_id]
        is_printable = qual and all("!" <= code <= "~" for code in qual)
        if centroid and is_printable and len(centroid) == len(qual) == len(barcode):
            for code, observed_base, expected_base in zip(qual, barcode, centroid):
                mismatch_flags[sample, ord(code) - 33].append(
                    observed_base != expected_base
                )
    return [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in mismatch_flags.items()
    ]


def cluster(counts, max_distance=2):
    """Cluster barcodes by Hamming distance and return a mapping from each barcode to ``(parent, root)``."""
    assignments = {}
    for barcode in rank_by_count(counts):
        candidates = (other for other in assignments if len(other) == len(barcode))
        parent = next(
            (
                other
                for other in candidates
                if sum(map(str.__ne__, other, barcode)) <= max_distance
            ),
            None,
        )
        if parent is not None and counts[barcode] > 1:
            p = Decimal(counts[parent])
            parent = (
                None
                if counts[barcode] > Decimal("0.02") * p + Decimal("0.7") * p.sqrt()
                else parent
            )
        assignments[barcode] = parent, (
            barcode if parent is None else assignments[parent][1]
        )
    return assignments


def entropy(weights):
    total = sum(weights)
    return math.fsum(weight / total * math.log2(total / weight) for weight in weights)


def cluster_members(samples):
    return [
        (s, b, counts[b], *assignment)
        for s, counts in samples.items()
        for b, assignment in cluster(counts).items()
    ]


def _base_weights_by_position(members):
    """Yield each cluster's key, member rows and read counts by position and base."""
    for key, rows in group_by_key(members, lambda row: (row[0], row[4])).items():
        yield key, rows, tally(
            (pos, base, row[2]) for row in rows for pos, base in enumerate(row[1], 1)
        )


def _consensus_centres(members):
    for key, rows, positions in _base_weights_by_position(members):
        consensus = "".join(rank_by_count(weights)[0] for weights in positions.values())
        max_entropy = max(entropy(weights.values()) for weights in positions.values())
        yield *key, consensus, len(rows), sum(row[2] for row in rows), max_entropy


@cache
def hamming_clusters(data):
    return cluster_members(sample_counts(data))


def cluster_centres(data):
    return _consensus_centres(hamming_clusters(data))


def cluster_base_counts(data):
    return base_counts(hamming_clusters(data))


def base_counts(members):
    for key, _, positions in _base_weights_by_position(members):
        for pos, weights in positions.items():
            acgt_counts = [weights[base] for base in "ACGT"]
            yield *key, pos, *acgt_counts, sum(weights.values()) - sum(acgt_counts)


def compare_clusterers(data):
    for sample, members in group_by_key(
        hamming_clusters(data), lambda row: row[0]
    ).items():
        metrics = []
        for _, barcode, n, _, root in members:
            centroid = sample_labels(data)[sample][barcode].centroid
            reads_by_outcome = (
                n * (centroid == root),
                n * (centroid not in (None, root)),
                n * (centroid is None),
            )
            metrics.append(
                (
                    centroid == barcode,
                    root == barcode,
                    centroid == root == barcode,
                    *reads_by_outcome,
                )
            )
        yield sample, *map(sum, zip(*metrics))


def run_pattern_clustering(data):
    return _consensus_centres(
        cluster_members(
            tally((row[0], row[2], 1) for row in reads.extract_by_pattern(data))
        )
    )


def _paired_barcodes(data):
    flanks = reads.sample_flanks(data, paired=True)
    for sample, _, seq, *_ in reads.stream_merge_pairs(data):
        if sample in flanks and (
            hit := reads.extract_from_either_strand(seq, *flanks[sample])[1]
        ):
            yield sample, hit.barcode


def _read_counts(data, paired):
    barcodes = (
        _paired_barcodes(data)
        if paired
        else ((row[0], row[2]) for row in reads.extract_barcodes(data))
    )
    return tally(
        (sample, barcode, 1) for sample, barcode in barcodes if 20 <= len(barcode) <= 60
    )


def run_paired_corrected(data):
    return frequencies(corrected(_read_counts(data, paired=True)), 2)


def run_paired_uncorrected(data):
    return frequencies(_read_counts(data, paired=True), 2)


def run_single_corrected(data):
    return frequencies(corrected(_read_counts(data, paired=False)), 2)


def run_single_uncorrected(data):
    return frequencies(_read_counts(data, paired=False), 2)


def run_single_filtered(data):
    barcode_rows = []
    for sample, _, seq, qual, flanks in reads.first_reads(data):
        seq = re.sub("G{10,}$", "", seq)
        if reads.passes_quality(seq, qual[: len(seq)]) and (
            hit := reads.extract_from_either_strand(seq, *flanks)[1]
        ):
            barcode_rows += [(sample, hit.barcode, 1)] * bool(
                re.fullmatch("[ACGT]{20,60}", hit.barcode)
            )
    return frequencies(corrected(tally(barcode_rows)), 2)


def stream_reads_to_frequencies(data):
    return run_single_uncorrected(data)


def run_keep_singletons(data):
    return frequencies(corrected(_read_counts(data, paired=True), minimum=1), 1)


def resume_stopped_run(data):
    return [
        (cutoff, *row)
        for cutoff in (2, 5)
        for row in run_single_corrected(data)
        if row[2] >= cutoff
    ]


def run_summary_report(data):
    metadata = {
        row.sample_id: (row.experiment, row.treatment)
        for row in table(data, "sample_meta")
    }
    totals = Counter(
        row.sample_id for row in reads.valid_records(data) if row.mate == 1
    )
    extracted = Counter(sample for sample, _ in _paired_barcodes(data))
    samples = _read_counts(data, paired=True)
    for sample in reads.sample_flanks(data, paired=True):
        n, r = _totals_by_status(correct(samples.get(sample, {})))
        pct = 100 * sum(r) / totals[sample] if totals[sample] else None
        sample_meta = metadata.get(sample, (None, None))
        yield sample, *sample_meta, totals[sample], extracted[sample], sum(r), pct, sum(
            n
        ), *n[:2]


def export_result_files(data):
    freq_rows = group_by_key(run_paired_corrected(data), lambda row: row[0])
    counts = _read_counts(data, paired=True)
    files = Counter(
        (row.sample_id, row.mate, row.file_path)
        for row in reads.valid_records(data)
        if row.mate in (1, 2)
    )
    summaries = list(run_summary_report(data))
    for sample, _, _, total, extracted, passed, _, unique, *_ in summaries:
        sizes = [n for key, n in files.items() if key[0] == sample]
        final_counts = [row[2] for row in freq_rows.get(sample, [])]
        yield sample, "read_stats.tsv", len(sizes), sum(sizes)
        yield sample, "barcode_stats.tsv", 1, extracted
        yield sample, "barcodes_filtered_stats.tsv", 1, passed
        yield sample, "barcode_counts.tsv", unique, passed
        yield sample, f"{sample}_stats.csv", 1, total
        if sample in counts:
            yield sample, f"{sample}_2_barcodes_freq.csv", len(final_counts), sum(
                final_counts
            )
            yield sample, f"{sample}_2_uniq_barcodes.csv", min(
                len(final_counts), 1
            ), len(final_counts)
    final_counts = [row[2] for rows in freq_rows.values() for row in rows]
    yield "", "all_stats.csv", len(summaries), sum(row[3] for row in summaries)
    yield "", "all_barcodes_freq_2.csv", len(final_counts), sum(final_counts)
    yield "", "all_uniq_barcodes_2.csv", len(freq_rows), len(final_counts)
