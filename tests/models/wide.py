"""Reference models for multi-column barcode correction."""

import math
import re

from tests.models import group_by_key, table
from tests.models.barcodes import correct, rank_by_count, tally

EXCLUSION_LABELS = ("excluded low count", "excluded error")


def _build_audit_entries(data, count_column="read_count", bc2_thresholds=(2, 3, 0.1)):
    """Return ``(row, corrected bc1, corrected bc2)`` for each row with a positive count."""
    rows = [
        row
        for row in table(data, "wide_counts")
        if (getattr(row, count_column) or 0) > 0
    ]
    unpivoted = (
        (column, getattr(row, column), getattr(row, count_column))
        for row in rows
        for column in ("bc1", "bc2")
    )
    counts = tally(cell for cell in unpivoted if re.fullmatch("[ACGT]+", cell[1] or ""))
    bc1_mapping, bc2_mapping = (
        {
            barcode: label.centroid or label.status.replace("_", " ")
            for barcode, label in labels.items()
        }
        for labels in (
            correct(counts.get("bc1", {})),
            correct(counts.get("bc2", {}), *bc2_thresholds),
        )
    )
    return [(row, bc1_mapping.get(row.bc1), bc2_mapping.get(row.bc2)) for row in rows]


def _sum_column(entries, column):
    return sum(
        value
        for row, *_ in entries
        if (value := getattr(row, column)) and not math.isnan(value)
    )


def wide_correction_audit(data):
    return [
        (r.bc1, r.bc2, r.env_tag, *corrected, r.read_count, r.umi_count, r.scaled_count)
        for r, *corrected in _build_audit_entries(data)
    ]


def correct_wide_table(data):
    for key, entries in group_by_key(
        _build_audit_entries(data), lambda entry: (*entry[1:], entry[0].env_tag)
    ).items():
        if None not in key:
            scaled_count = float(_sum_column(entries, "scaled_count"))
            yield *key, _sum_column(entries, "read_count"), _sum_column(
                entries, "umi_count"
            ), scaled_count


def wide_per_column_thresholds(data):
    for key, entries in group_by_key(
        _build_audit_entries(data, "umi_count", (5, 1, 0.05)), lambda entry: entry[1:]
    ).items():
        if None not in key:
            yield *key, _sum_column(entries, "umi_count"), _sum_column(
                entries, "read_count"
            )


def wide_column_stats(data):
    for index, column in enumerate(("bc1", "bc2"), 1):
        cells = [
            (getattr(entry[0], column), entry[index], entry[0].read_count)
            for entry in _build_audit_entries(data)
        ]
        valid = [cell for cell in cells if cell[1] is not None]
        unchanged = [n for old, new, n in valid if old == new]
        corrected = [n for old, new, n in valid if new not in (old, *EXCLUSION_LABELS)]
        low_count, errors = (
            [n for _, new, n in valid if new == label] for label in EXCLUSION_LABELS
        )
        totals = [
            x
            for rows in (cells, valid)
            for x in (len({c[0] for c in rows} - {None}), sum(c[2] for c in rows))
        ]
        n_centroids = len({cell[1] for cell in valid} - set(EXCLUSION_LABELS))
        retained = sum(unchanged) + sum(corrected), sum(unchanged), sum(corrected)
        yield column, *totals, n_centroids, len(corrected), *retained, len(
            low_count
        ), sum(low_count), len(errors), sum(errors)


def wide_chimeric_pairs(data):
    pair_counts = tally(
        (bc1, bc2, n)
        for bc1, bc2, _, n, *_ in correct_wide_table(data)
        if bc1 not in EXCLUSION_LABELS and bc2 not in EXCLUSION_LABELS
    )
    for bc1, bc2_counts in pair_counts.items():
        top_bc2 = rank_by_count(bc2_counts)[0]
        total = sum(bc2_counts.values())
        yield bc1, top_bc2, len(bc2_counts), total, total - bc2_counts[top_bc2], (
            total - bc2_counts[top_bc2]
        ) / total
