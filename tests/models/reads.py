"""Reference models for constructs, sample sheet validation, read pair merging and barcode extraction."""

import re
from collections import Counter, namedtuple
from fractions import Fraction
from functools import cache
from itertools import pairwise

from tests.models import group_by_key, table

IUPAC_CODES = dict(
    R="AG", Y="CT", S="GC", W="AT", K="GT", M="AC", B="CGT", D="AGT", H="ACT", V="ACG"
)
Match = namedtuple("Match", "score start end errors")
Hit = namedtuple("Hit", "barcode start up_errors dn_errors score")
Merged = namedtuple("Merged", "offset overlap mismatches seq qual verdict")


def reverse_complement(seq):
    return "".join(
        {"A": "T", "C": "G", "G": "C", "T": "A"}.get(base, base)
        for base in reversed(seq)
    )


def is_valid_record(record):
    if record.seq is None or record.qual is None or len(record.seq) != len(record.qual):
        return False
    return all(33 <= ord(char) <= 126 for char in record.seq + record.qual)


def passes_quality(seq, qual):
    low_quality_count = sum(ord(code) - 33 < 15 for code in qual)
    return (
        len(seq) >= 15
        and 5 * low_quality_count <= 2 * len(seq)
        and seq.upper().count("N") <= 5
    )


def _alignments(flank, seq, start, budget):
    """Yield ``(prefix length, end, score, errors)`` for every alignment of a flank prefix at ``seq[start:]``."""
    stack = [(0, start, 0, 0)]
    while stack:
        prefix_len, end, score, errors = state = stack.pop()
        yield state
        steps = [(1, 0, -2, 1), (0, 1, -2, 1)]
        if prefix_len < len(flank) and end < len(seq):
            is_match = flank[prefix_len] == "N" or seq[end] in IUPAC_CODES.get(
                flank[prefix_len], flank[prefix_len]
            )
            steps.append((1, 1, 1, 0) if is_match else (1, 1, -1, 1))
        for flank_step, seq_step, score_delta, cost in steps:
            if (
                errors + cost <= budget
                and prefix_len + flank_step <= len(flank)
                and end + seq_step <= len(seq)
            ):
                stack.append(
                    (
                        prefix_len + flank_step,
                        end + seq_step,
                        score + score_delta,
                        errors + cost,
                    )
                )


@cache
def _seed_patterns(flank, budget):
    """Return ``(offset, pattern)`` for ``budget + 1`` seeds, so any full-length match contains an exact seed."""
    tokens = [
        "." if symbol == "N" else f"[{re.escape(IUPAC_CODES.get(symbol, symbol))}]"
        for symbol in flank
    ]
    bounds = [len(flank) * i // (budget + 1) for i in range(budget + 2)]
    return [
        (start, re.compile(f"(?s)(?={''.join(tokens[start:end])})"))
        for start, end in pairwise(bounds)
    ]


def _candidate_starts(flank, seq, is_up, budget):
    """Return positions near a seed hit or where the flank may be truncated, or all positions of a short sequence."""
    if len(seq) < 40:
        return range(len(seq) + 1)
    starts = {
        hit.start() - offset
        for offset, seed in _seed_patterns(flank, budget)
        for hit in seed.finditer(seq)
    }
    nearby = {start + shift for start in starts for shift in range(-budget, budget + 1)}
    return [
        pos
        for pos in range(len(seq) + 1)
        if pos in nearby or not is_up and pos + len(flank) + budget >= len(seq)
    ]


def best_match(flank, seq, is_up, rate, min_overlap):
    candidates = [
        (flank, start)
        for start in _candidate_starts(flank, seq, is_up, int(rate * len(flank)))
    ]
    candidates += [
        (flank[-size:], 0) for size in range(min_overlap, len(flank)) if is_up
    ]
    matches = [
        Match(score, start, end, errors)
        for part, start in candidates
        for length, end, score, errors in _alignments(
            part, seq, start, int(rate * len(part))
        )
        if length == len(part)
        or (
            not is_up
            and end == len(seq)
            and length >= min_overlap
            and errors <= rate * length
        )
    ]
    return min(
        matches,
        key=lambda match: (-match.score, match.start, match.end, match.errors),
        default=None,
    )


@cache
def cut(seq, up, dn, rate=Fraction(1, 10), min_overlap=3):
    up_hit = best_match(up, seq, True, rate, min_overlap)
    dn_hit = up_hit and best_match(dn, seq[up_hit.end :], False, rate, min_overlap)
    if not dn_hit:
        return None
    return Hit(
        seq[up_hit.end :][: dn_hit.start],
        up_hit.end,
        up_hit.errors,
        dn_hit.errors,
        up_hit.score + dn_hit.score,
    )


def extract_from_either_strand(seq, *search_args):
    """Return the highest-scoring ``(strand, hit)``, or ``(None, None)`` if neither strand matches."""
    hits = [
        ("+", cut(seq, *search_args)),
        ("-", cut(reverse_complement(seq), *search_args)),
    ]
    return max(
        (pair for pair in hits if pair[1]),
        key=lambda pair: pair[1].score,
        default=(None, None),
    )


def _flanks(construct):
    spans = {}
    for feature in construct.features or []:
        if feature and re.match("BARCODE[0-9]{0,2}(UP|DN)", feature["label"] or ""):
            spans[feature["label"]] = feature["start_pos"], feature["end_pos"]
    for label, (start, end) in spans.items():
        in_bounds = None not in (construct.seq, start, end) and 0 <= start < end <= len(
            construct.seq
        )
        yield label, start, end, construct.seq[start:end].upper() if in_bounds else None


def construct_flanks(data):
    return [
        (row.construct, *flank)
        for row in table(data, "constructs")
        for flank in _flanks(row)
    ]


def flank_templates(data):
    for row in table(data, "constructs"):
        flanks = sorted(
            _flanks(row), key=lambda flank: (flank[1] is not None, flank[1] or 0)
        )[:2]
        if len(flanks) < 2 or None in (flanks[0][3], flanks[1][3]):
            yield row.construct, (
                "too_few_flanks" if len(flanks) < 2 else "bad_flank"
            ), *[None] * 6
        else:
            (_, _, up_end, up), (_, dn_start, _, dn) = flanks
            yield row.construct, "ok", up, dn, up_end, dn_start, f"{up}...{dn}", f"{up[-5:]}[20]TCAG[20]{dn[:5]}"


def usable_constructs(data):
    return {row[0]: row[2:6] for row in flank_templates(data) if row[1] == "ok"}


def check_sample_sheet(data):
    files = {
        (row.sample_id, row.mate, row.file_path) for row in table(data, "fastq_records")
    }
    usable = usable_constructs(data)
    for sample, (row, *others) in group_by_key(
        table(data, "sample_sheet"), lambda row: row.sample_id
    ).items():
        checks = {
            "conflict": any(other != row for other in others),
            "missing_r1": (sample, 1, row.r1) not in files,
            "bad_construct": row.construct not in usable,
            "single": not row.r2,
            "missing_r2": (sample, 2, row.r2) not in files,
            "paired": True,
        }
        status = next(name for name, applies in checks.items() if applies)
        if sample:
            yield sample, status, status in list(checks)[3:], (
                None if status == "conflict" else row.construct
            )


def refuse_unusable_run(data):
    files = {
        (row.sample_id, row.mate, row.file_path) for row in table(data, "fastq_records")
    }
    statuses = dict(row[:2] for row in flank_templates(data))
    statuses |= {
        row.construct: "unreadable_construct"
        for row in table(data, "constructs")
        if row.seq is None
    }
    for sample, (row, *others) in group_by_key(
        table(data, "sample_sheet"), lambda row: row.sample_id
    ).items():
        errors = [
            (f"missing_r{n}", path)
            for n, path in ((1, row.r1), (2, row.r2))
            if (sample, n, path) not in files
        ]
        errors.append((statuses.get(row.construct, "missing_construct"), row.construct))
        for error in (
            [("conflict", None)] if any(other != row for other in others) else errors
        ):
            if sample and error[0] != "ok":
                yield sample, *error


def sample_flanks(data, paired=False):
    usable = usable_constructs(data)
    return {
        sample: usable[construct][:2]
        for sample, status, single_ok, construct in check_sample_sheet(data)
        if (status == "paired" if paired else single_ok)
    }


@cache
def valid_records(data):
    return list(filter(is_valid_record, table(data, "fastq_records")))


def first_reads(data):
    flanks = sample_flanks(data)
    rows = (
        row for row in valid_records(data) if row.mate == 1 and row.sample_id in flanks
    )
    return [
        (row.sample_id, row.record_no, row.seq.upper(), row.qual, flanks[row.sample_id])
        for row in rows
    ]


def match_flanks(data):
    return [
        (sample, rec_no, *hit)
        for sample, rec_no, seq, _, flanks in first_reads(data)
        if (hit := cut(seq, *flanks))
    ]


def extract_barcodes(data):
    for sample, rec_no, seq, qual, flanks in first_reads(data):
        strand, hit = extract_from_either_strand(seq, *flanks)
        if hit:
            barcode_qual = (qual if strand == "+" else qual[::-1])[hit.start :][
                : len(hit.barcode)
            ]
            yield sample, rec_no, hit.barcode, barcode_qual, strand, hit.up_errors, hit.dn_errors


def orient_reads(data):
    for sample, rec_no, seq, qual, flanks in first_reads(data):
        strand, _ = extract_from_either_strand(seq, *flanks)
        yield sample, rec_no, strand, *(
            (reverse_complement(seq), qual[::-1]) if strand == "-" else (seq, qual)
        )


def count_exact_flank_barcodes(data):
    matches = []
    for sample, _, seq, _, (up, dn) in first_reads(data):
        for is_reverse, strand_seq in enumerate((seq, reverse_complement(seq))):
            barcode, dn_match, _ = strand_seq.partition(up)[2].partition(dn)
            if dn_match:
                matches.append((sample, barcode, is_reverse))
                break
    groups = group_by_key(
        (row for row in matches if 20 <= len(row[1]) <= 60), lambda row: row[:2]
    )
    return [
        (*key, len(rows), sum(row[2] for row in rows)) for key, rows in groups.items()
    ]


def extract_by_pattern(data):
    for sample, rec_no, seq, _, (up, dn) in first_reads(data):
        left, right = up[-5:], dn[:5]
        for start in range(len(left), len(seq) - 44 - len(right) + 1):
            comparisons = ((left, seq[start - len(left) :]), (right, seq[start + 44 :]))
            mismatches = [sum(a != b for a, b in zip(*pair)) for pair in comparisons]
            if seq[start + 20 : start + 24] == "TCAG" and max(mismatches) <= 1:
                yield sample, rec_no, seq[start : start + 44], start, sum(mismatches)
                break


def extraction_report(data):
    reads, barcodes = (
        group_by_key(rows, lambda row: row[0])
        for rows in (first_reads(data), extract_barcodes(data))
    )
    for sample in sample_flanks(data):
        inputs, extracted = reads.get(sample, []), barcodes.get(sample, [])
        bases_in, bases_out = (
            sum(len(row[2]) for row in rows) for rows in (inputs, extracted)
        )
        reverse_count = sum(row[4] == "-" for row in extracted)
        yield sample, len(inputs), bases_in, len(extracted), reverse_count, len(
            inputs
        ) - len(extracted), bases_out


def flank_error_histogram(data):
    counts = Counter(
        (row[0], *pair)
        for row in extract_barcodes(data)
        for pair in zip(("up", "dn"), row[5:])
    )
    return [(*key, n) for key, n in counts.items()]


def top_unmatched_reads(data):
    for sample, rows in group_by_key(
        (row for row in orient_reads(data) if row[3] and not row[2]), lambda row: row[0]
    ).items():
        ranked = sorted(
            Counter(row[3] for row in rows).items(),
            key=lambda item: (-item[1], item[0]),
        )
        for rank, (seq, n) in enumerate(ranked[:10], 1):
            yield sample, rank, seq, n, n / len(rows)


def find_overlap(seq1, seq2):
    """Return ``(offset, overlap length, mismatch positions in mate 1)``, or None if there is no valid overlap."""
    seq2_rc = reverse_complement(seq2)
    for offset in [*range(len(seq1)), *range(-1, -len(seq2_rc), -1)]:
        overlap = range(max(offset, 0), min(len(seq1), offset + len(seq2_rc)))
        if (
            len(overlap) >= 30
            and len(
                mismatches := [i for i in overlap if seq1[i] != seq2_rc[i - offset]]
            )
            <= 5
        ):
            return offset, len(overlap), mismatches
    return None


def _should_use_mate_base(base_qual, mate_qual):
    return ord(base_qual) - 33 <= 14 and ord(mate_qual) - 33 >= 30


@cache
def merge(seq1, qual1, seq2, qual2):
    if not (alignment := find_overlap(seq1, seq2)):
        return None
    offset, overlap, mismatches = alignment
    mate2_calls = dict(enumerate(zip(reverse_complement(seq2), qual2[::-1]), offset))
    from_mate2 = [
        i for i in mismatches if _should_use_mate_base(qual1[i], mate2_calls[i][1])
    ]
    base_calls = [
        mate2_calls[i] if i >= len(seq1) or i in from_mate2 else (seq1[i], qual1[i])
        for i in range(offset + len(seq2))
    ]
    seq, qual = map("".join, zip(*base_calls))
    is_low_quality = sum(ord(code) - 33 < 15 for code in qual) > Fraction(2, 5) * len(
        qual
    )
    verdict = (
        "low_quality"
        if is_low_quality
        else "too_many_n" if seq.count("N") > 5 else "pass"
    )
    return Merged(offset, overlap, len(mismatches), seq, qual, verdict)


@cache
def trim_and_repair(seq1, qual1, seq2, qual2):
    if not (alignment := find_overlap(seq1, seq2)):
        return seq1, qual1, seq2, qual2, None, 0, 0
    size, repaired = alignment[0] + len(seq2), 0
    fields = new_seq1, new_qual1, new_seq2, new_qual2 = list(
        map(list, (seq1, qual1, seq2, qual2))
    )
    for i in alignment[2]:
        j = size - 1 - i
        if _should_use_mate_base(qual1[i], qual2[j]):
            new_seq1[i], new_qual1[i], repaired = (
                reverse_complement(seq2[j]),
                qual2[j],
                repaired + 1,
            )
        if _should_use_mate_base(qual2[j], qual1[i]):
            new_seq2[j], new_qual2[j], repaired = (
                reverse_complement(seq1[i]),
                qual1[i],
                repaired + 1,
            )
    return (
        *("".join(field[:size]) for field in fields),
        size,
        repaired,
        len(seq1[size:]) + len(seq2[size:]),
    )


def sound_pairs(data):
    """Yield ``(sample, record_no, (seq1, qual1, seq2, qual2), latest landed_at)`` for each pair of valid mates."""
    for key, mates in group_by_key(
        valid_records(data), lambda row: (row.sample_id, row.record_no)
    ).items():
        if len(mates) == 2:
            r1, r2 = sorted(mates, key=lambda row: row.mate)
            yield *key, (r1.seq.upper(), r1.qual, r2.seq.upper(), r2.qual), max(
                r1.landed_at, r2.landed_at
            )


def merge_read_pairs(data):
    return [
        (sample, rec_no, *merged)
        for sample, rec_no, fields, _ in sound_pairs(data)
        if (merged := merge(*fields))
    ]


def stream_merge_pairs(data):
    for sample, rec_no, fields, completed_at in sound_pairs(data):
        if (merged := merge(*fields)) and merged.verdict == "pass":
            yield sample, rec_no, merged.seq, merged.qual, completed_at


def trim_and_repair_pairs(data):
    return [
        (sample, rec_no, *trim_and_repair(*fields))
        for sample, rec_no, fields, _ in sound_pairs(data)
    ]


def merge_report(data):
    for sample, pairs in group_by_key(sound_pairs(data), lambda pair: pair[0]).items():
        verdicts = Counter(
            (merged := merge(*pair[2])) and merged.verdict for pair in pairs
        )
        repaired, trimmed = zip(*(trim_and_repair(*pair[2])[5:] for pair in pairs))
        verdict_counts = [
            verdicts[verdict] for verdict in (None, "pass", "low_quality", "too_many_n")
        ]
        yield sample, len(pairs), *verdict_counts, sum(map(bool, trimmed)), sum(
            trimmed
        ), sum(repaired)


def insert_size_histogram(data):
    for sample, rows in group_by_key(
        merge_read_pairs(data), lambda row: row[0]
    ).items():
        for size, n in Counter(len(row[5]) for row in rows).items():
            yield sample, size, n, n / len(rows)


def read_quality_report(data):
    reads = [
        (row.sample_id, f"mate{row.mate}", row.seq, row.qual)
        for row in valid_records(data)
    ]
    reads += [
        (sample, "merged", seq, qual)
        for sample, _, seq, qual, _ in stream_merge_pairs(data)
    ]
    for key, rows in group_by_key(reads, lambda row: row[:2]).items():
        bases, qualities = ("".join(row[i] for row in rows) for i in (2, 3))
        counts = [
            sum(ord(code) - 33 >= threshold for code in qualities)
            for threshold in (20, 30)
        ]
        counts.append(sum(base in "GCgc" for base in bases))
        yield *key, len(rows), len(bases), *(
            n / len(bases) if bases else None for n in counts
        )


def run_quality_report(data):
    paired_samples = sample_flanks(data, paired=True)
    reads = [
        (pair[0], f"mate{n}", *pair[2][2 * n - 2 : 2 * n])
        for pair in sound_pairs(data)
        for n in (1, 2)
    ]
    reads += [
        (sample, "merged", seq, qual)
        for sample, _, seq, qual, _ in stream_merge_pairs(data)
    ]
    for key, rows in group_by_key(
        (row for row in reads if row[0] in paired_samples), lambda row: row[:2]
    ).items():
        calls = [
            (pos, base, ord(code) - 33)
            for row in rows
            for pos, (base, code) in enumerate(zip(*row[2:]), 1)
        ]
        for cycle, cycle_calls in {
            0: calls,
            **group_by_key(calls, lambda call: call[0]),
        }.items():
            metrics = zip(
                *(
                    (quality, quality >= 20, quality >= 30, base in "GC")
                    for _, base, quality in cycle_calls
                )
            )
            means = [sum(values) / len(cycle_calls) for values in metrics] or [None] * 4
            yield *key, cycle, len(cycle_calls if cycle else rows), len(
                cycle_calls
            ), *means


def list_mate_faults(data):
    records = table(data, "fastq_records")
    paired_samples = {row.sample_id for row in records if row.mate == 2}
    for key, mates in group_by_key(
        records, lambda row: (row.sample_id, row.record_no)
    ).items():
        ids = {
            row.mate: row.title
            and re.sub(r"/[12]\Z", "", re.split("[ \t]", row.title)[0])
            for row in mates
        }
        if key[0] in paired_samples and (
            ids.get(1) is None or ids.get(1) != ids.get(2)
        ):
            yield *key, (
                f"only_mate{mates[0].mate}" if len(mates) == 1 else "id_mismatch"
            ), ids.get(1), ids.get(2)


def _count_matching_bases(flank, seq, start):
    """Return the overlap length between the read and the flank aligned at ``start``, or 0 on any mismatch."""
    overlap = range(max(start, 0), min(start + len(flank), len(seq)))
    aligned = ((flank[pos - start], seq[pos]) for pos in overlap)
    return len(overlap) * all(
        symbol == "N" or base in IUPAC_CODES.get(symbol, symbol)
        for symbol, base in aligned
    )


@cache
def _longest_unambiguous_segment(flank):
    return max(re.split(f"[N{''.join(IUPAC_CODES)}]", flank), key=len)


def matches_flanks(seq, up, dn):
    if (
        _longest_unambiguous_segment(up) not in seq
        and _longest_unambiguous_segment(dn) not in seq
    ):
        return False
    return any(
        (dn_overlap := _count_matching_bases(dn, seq, end + size)) >= min(3, len(dn))
        and (up_overlap == len(up) or dn_overlap == len(dn))
        for end in range(len(seq))
        if (up_overlap := _count_matching_bases(up, seq, end - len(up)))
        >= min(3, len(up))
        for size in range(20, 61)
    )


def identify_constructs(data):
    templates = group_by_key(usable_constructs(data).items(), lambda item: item[1][:2])
    mate1_records = (row for row in valid_records(data) if row.mate == 1)
    for sample, rows in group_by_key(mate1_records, lambda row: row.sample_id).items():
        declared = {
            row.construct
            for row in table(data, "sample_sheet")
            if row.sample_id == sample and row.construct
        }
        counts = Counter()
        for strands in (
            (row.seq.upper(), reverse_complement(row.seq.upper())) for row in rows
        ):
            for flanks, constructs in templates.items():
                counts.update(
                    name
                    for name, _ in constructs
                    * any(matches_flanks(seq, *flanks) for seq in strands)
                )
        for name in declared | set(counts):
            n = counts[name]
            yield sample, name, n, n / len(rows), name in declared, 0 < n == max(
                counts.values(), default=0
            )


def run_export_reads(data):
    flanks = sample_flanks(data, paired=True)
    titles = {
        (row.sample_id, row.record_no): row.title or ""
        for row in table(data, "fastq_records")
        if row.mate == 1
    }
    for sample, rec_no, *_, seq, qual, verdict in merge_read_pairs(data):
        if sample in flanks and verdict == "pass":
            read_id = re.split("[ \t\r\n]", titles[sample, rec_no].removeprefix("@"))[
                0
            ] or str(rec_no)
            yield sample, "merged_reads", rec_no, read_id, seq, qual
            strand, hit = extract_from_either_strand(seq, *flanks[sample])
            if hit:
                barcode_qual = (qual if strand == "+" else qual[::-1])[hit.start :][
                    : len(hit.barcode)
                ]
                yield sample, "barcodes", rec_no, read_id, hit.barcode, barcode_qual
                if 20 <= len(hit.barcode) <= 60:
                    yield sample, "barcodes_filtered", rec_no, read_id, hit.barcode, None
