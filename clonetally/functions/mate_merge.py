"""Merge read pairs, assign quality statuses and aggregate per-cycle quality metrics in a single pass per batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clonetally.functions.dna import BASES, COMPLEMENTS
from clonetally.functions.letters import to_char_matrix, group_by_length, text_lengths
from clonetally.functions.mate_overlap import (
    OVERLAP_METRICS,
    MATE_TEXTS,
    REPAIRED_COLUMNS,
    find_overlap_batch,
)
from clonetally.functions.quality import PASS, PHRED_OFFSET
from clonetally.functions.worker_memory import apply_in_slices
from clonetally.params import MergeParams, QualityParams

CYCLE_METRICS = ("n_bases", "quality_codes", "q20", "q30", "gc")
CYCLE_FIELDS = ("stage_no", "cycle_no", *CYCLE_METRICS)
MERGED_TYPES = dict.fromkeys([*OVERLAP_METRICS, "insert_size", "trimmed_bases"], "int")
MERGED_TYPES |= dict.fromkeys(["seq", "qual", "verdict"], "string")
CYCLE_SUMS_TYPE = f"array<struct<{', '.join(f'{name}: int' for name in CYCLE_FIELDS)}>>"


def _get_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return a string array's offsets (each start, then the final end) and its data buffer as bytes."""
    _, offsets, data = pa.concat_arrays(
        [strings.cast(pa.large_string()).fill_null("")]
    ).buffers()
    return np.frombuffer(offsets, np.int64, len(strings) + 1), data.to_pybytes()


def _take_prefixes(
    strings: pa.Array, lengths: np.ndarray, translation: bytes | None = None
) -> pa.Array:
    """Truncate each ASCII string to at most its given length and apply the optional ``translation`` table."""
    offsets, data = _get_offsets_and_bytes(strings)
    bounds = np.append(
        np.column_stack(
            [offsets[:-1], offsets[:-1] + np.clip(lengths, 0, np.diff(offsets))]
        ),
        offsets[-1],
    )
    buffers = [
        None,
        pa.py_buffer(bounds),
        pa.py_buffer(data.translate(translation) if translation else data),
    ]
    segments = pa.Array.from_buffers(pa.large_string(), 2 * len(strings), buffers)
    return segments.take(np.arange(0, len(segments), 2)).cast(pa.string())


def _get_quality_statuses(
    seqs: pa.Array, quals: pa.Array, params: QualityParams
) -> pa.Array:
    """Compute the equivalent of ``quality.quality_status`` for a batch of uppercase reads."""
    offsets, codes = _get_offsets_and_bytes(quals)
    low_quality_idx = np.flatnonzero(
        np.frombuffer(codes, np.uint8) < PHRED_OFFSET + params.min_quality
    )
    lengths = np.diff(offsets)
    n_low_quality = np.diff(np.searchsorted(low_quality_idx, offsets))
    failures = {
        "too_short": lengths < params.min_length,
        "low_quality": n_low_quality * 100 > lengths * params.max_poor_pct,
        "too_many_n": pc.count_substring(seqs, "N").fill_null(0).to_numpy()
        > params.max_n,
    }
    first_failure = np.select(
        list(failures.values()), list(range(len(failures))), len(failures)
    )
    return pa.array([*failures, PASS]).take(
        pa.array(first_failure, mask=seqs.is_null().to_numpy(False))
    )


def _merge_batch(
    mates: tuple[pa.Array, ...], params: MergeParams, quality_params: QualityParams
) -> dict[str, pa.Array]:
    """Merge a batch of read pairs and return the ``MERGED_TYPES`` columns."""
    overlap = dict(
        zip(
            OVERLAP_METRICS + REPAIRED_COLUMNS,
            find_overlap_batch(*mates, params).flatten(),
        )
    )
    seq1, qual1, seq2, qual2 = (
        pc.coalesce(overlap.pop(name), column)
        for name, column in zip(REPAIRED_COLUMNS, mates)
    )
    is_merged = overlap["mate_offset"].is_valid().to_numpy(False)
    len1 = text_lengths(seq1)
    len2 = text_lengths(seq2)
    sizes = (overlap["mate_offset"].fill_null(0).to_numpy() + len2) * is_merged

    def concat_mates(
        mate1: pa.Array, mate2: pa.Array, translation: bytes | None = None
    ) -> pa.Array:
        overhang = pc.ascii_reverse(_take_prefixes(mate2, sizes - len1, translation))
        return pc.if_else(
            is_merged,
            pc.binary_join_element_wise(_take_prefixes(mate1, sizes), overhang, ""),
            None,
        )

    seqs = concat_mates(
        seq1, seq2, bytes.maketrans(BASES.encode(), COMPLEMENTS.encode())
    )
    quals = concat_mates(qual1, qual2)
    return overlap | {
        "repaired_bases": overlap["repaired_bases"].fill_null(0),
        "insert_size": pa.array(sizes, pa.int32(), mask=~is_merged),
        "trimmed_bases": pa.array(
            (np.maximum(len1 - sizes, 0) + np.maximum(len2 - sizes, 0)) * is_merged,
            pa.int32(),
        ),
        "seq": seqs,
        "qual": quals,
        "verdict": _get_quality_statuses(seqs, quals, quality_params),
    }


def _sum_cycles(
    sample_ids: pa.Array, stages: list[tuple[pa.Array, pa.Array]]
) -> pa.Array:
    sample_idx = pc.dictionary_encode(sample_ids).indices.to_numpy().astype(np.int64)
    output_rows = [np.empty(0, np.int64)]
    cycle_sums = [np.empty((len(CYCLE_FIELDS), 0), np.int32)]
    for stage_no, (seqs, quals) in enumerate(stages):
        lengths = text_lengths(seqs)
        for rows in group_by_length(lengths, sample_idx):
            width = lengths[rows].max()
            bases = to_char_matrix(seqs.take(rows), width)
            codes = to_char_matrix(quals.take(rows), width)
            is_gc = (bases == ord("G")) | (bases == ord("C"))
            metrics = (
                bases > 0,
                codes,
                codes >= PHRED_OFFSET + 20,
                codes >= PHRED_OFFSET + 30,
                is_gc,
            )
            sums = [matrix.sum(axis=0, dtype=np.int32) for matrix in metrics]
            cycle_sums.append(
                np.array(
                    [np.full(width, stage_no), np.arange(1, width + 1), *sums], np.int32
                )
            )
            output_rows.append(np.full(width, rows[0]))
    output_rows = np.concatenate(output_rows)
    order = np.argsort(output_rows, kind="stable")
    entries = pa.StructArray.from_arrays(
        [field[order] for field in np.hstack(cycle_sums)], CYCLE_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(output_rows[order], np.arange(len(sample_ids) + 1)), entries
    )


def merged_mates(
    params: MergeParams, quality_params: QualityParams, sum_cycles: bool
) -> Column:
    """Merge the valid, uppercase mates in the ``MATE_TEXTS`` columns into a ``MERGED_TYPES`` struct.

    With ``sum_cycles``, also include ``cycle_sums`` for mate 1 and mate 2 of complete pairs and for passing reads.
    Each row may hold partial sums for many rows of its ``sample_id``, so they are only meaningful once aggregated.
    """
    field_types = MERGED_TYPES | ({"cycle_sums": CYCLE_SUMS_TYPE} if sum_cycles else {})

    def merge_slice(*columns: pa.Array) -> pa.Array:
        mates = columns[: len(MATE_TEXTS)]
        fields = _merge_batch(mates, params, quality_params)
        if sum_cycles:
            is_pair = pc.and_(mates[0].is_valid(), mates[2].is_valid())
            passes_qc = pc.equal(fields["verdict"], PASS)
            stage_columns = [pc.if_else(is_pair, column, None) for column in mates]
            stage_columns += [
                pc.if_else(passes_qc, fields[name], None) for name in ("seq", "qual")
            ]
            fields["cycle_sums"] = _sum_cycles(
                columns[-1], list(zip(stage_columns[0::2], stage_columns[1::2]))
            )
        return pa.StructArray.from_arrays(
            [fields[name] for name in field_types], list(field_types)
        )

    @F.arrow_udf(", ".join(map(" ".join, field_types.items())))
    def merge_mates(*columns: pa.Array) -> pa.Array:
        return apply_in_slices(merge_slice, *columns)

    return merge_mates(*MATE_TEXTS, *["sample_id"] * sum_cycles)
