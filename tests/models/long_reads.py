"""Per-base reference models for circular reads and alignments."""

from collections import Counter, defaultdict, namedtuple
from functools import cache
from statistics import median_high

from tests.models import group_by_key, deduplicate_by, table
from tests.models.reads import cut, reverse_complement, usable_constructs

# ``own`` maps each construct position to the index of the read base aligned to it.
Placed = namedtuple("Placed", "row own inserted deleted")


def _reorient_read(seq, anchor):
    if len(anchor or "") < 200:
        return "no_anchor", None, seq
    for strand, strand_seq in (
        ("forward", seq or ""),
        ("reverse", reverse_complement(seq or "")),
    ):
        seed_positions = {
            offset: strand_seq.find(anchor[offset : offset + 20])
            for offset in range(0, 200, 20)
        }
        candidate_origins = [
            (pos - offset) % len(strand_seq)
            for offset, pos in seed_positions.items()
            if pos >= 0
        ]
        if len(candidate_origins) >= 5:
            origin = median_high(candidate_origins)
            return strand, origin, strand_seq[origin:] + strand_seq[:origin]
    return "unplaced", None, seq


def reorient_circular_reads(data):
    anchors = {row.construct: row.anchor for row in table(data, "constructs")}
    reads = deduplicate_by(table(data, "circular_reads"), "read_id")
    return [
        (read.read_id, *_reorient_read(read.seq, anchors.get(read.construct)))
        for read in reads
    ]


def circular_read_barcodes(data):
    flanks = usable_constructs(data)
    counts = Counter()
    construct_by_read = {
        read.read_id: read.construct for read in table(data, "circular_reads")
    }
    for read_id, _, rotation, seq in reorient_circular_reads(data):
        if rotation is not None and (construct := construct_by_read[read_id]) in flanks:
            if (hit := cut(seq.upper(), *flanks[construct][:2])) and 20 <= len(
                hit.barcode
            ) <= 60:
                counts[construct, hit.barcode] += 1
    return [(*key, n) for key, n in counts.items()]


def place(row):
    if (
        None in (row.seq, row.ref_len, row.query_start, row.ref_start, row.cigar)
        or min(row.query_start, row.ref_start) < 1
    ):
        return None
    alignment = Placed(row, {}, defaultdict(str), set())
    query_idx = row.query_start - 1
    ref_pos = row.ref_start
    for op in row.cigar:
        op_len, op_code = (op["op_len"], op["op_code"]) if op else (None, None)
        if op_len is None or op_len < 0 or op_code not in range(10):
            return None
        for _ in range(op_len if op_code in (0, 1, 7, 8) else 0):
            if query_idx >= len(row.seq) or ref_pos > row.ref_len:
                return None
            if op_code == 1:
                alignment.inserted[ref_pos] += row.seq[query_idx]
            else:
                alignment.own[ref_pos], ref_pos = query_idx, ref_pos + 1
            query_idx += 1
        if op_code == 2:
            alignment.deleted.update(
                range(ref_pos, min(ref_pos + op_len, row.ref_len + 1))
            )
        ref_pos = ref_pos + op_len * (op_code in (2, 3))
        query_idx = query_idx + op_len * (op_code == 4)
    return alignment


@cache
def _valid_alignments(data):
    return list(
        filter(
            None, map(place, deduplicate_by(table(data, "alignments"), "alignment_id"))
        )
    )


def project_alignments(data):
    for row, aligned, inserted, _ in _valid_alignments(data):
        for pos in {*aligned, *inserted}:
            yield row.alignment_id, pos, inserted.get(pos, "") + (
                row.seq[aligned[pos]] if pos in aligned else ""
            )


def alignment_pileup(data):
    pileup = defaultdict(Counter)
    for row, aligned, inserted, deleted in _valid_alignments(data):
        events = [
            (pos, row.seq[i].upper() if row.seq[i] in "ACGTacgt" else "other")
            for pos, i in aligned.items()
        ]
        for pos, event in (
            events
            + [(pos, "deleted") for pos in deleted]
            + [(pos, "inserted") for pos in inserted]
        ):
            pileup[row.construct, pos][event] += 1
    for key, event_counts in pileup.items():
        counts = [event_counts[event] for event in (*"ACGT", "other", "deleted")]
        if key[0] is not None:
            yield *key, sum(counts), *counts, event_counts["inserted"]


def _reference_bases(data):
    """Return each construct's unambiguous (ACGT) bases, keyed by 1-based position."""
    return {
        row.construct: {
            pos: base.upper()
            for pos, base in enumerate(row.seq or "", 1)
            if base in "ACGTacgt"
        }
        for row in table(data, "constructs")
    }


def construct_variants(data):
    ref_bases = _reference_bases(data)
    for construct, pos, depth, a, c, g, t, _, deleted, _ in alignment_pileup(data):
        for allele, n in zip("ACGT-", (a, c, g, t, deleted)):
            if (
                (ref := ref_bases.get(construct, {}).get(pos)) not in (None, allele)
                and n >= 2
                and 5 * n >= depth
            ):
                yield construct, pos, allele, ref, n, depth, n / depth


def link_barcodes_to_variants(data):
    ref_bases = _reference_bases(data)
    flanks = usable_constructs(data)

    def get_clone_key(alignment):
        up_end, dn_start = flanks.get(alignment.row.construct, (None, None, 1, 0))[2:]
        spans_barcode = (
            up_end <= dn_start
            and up_end in alignment.own
            and dn_start + 1 in alignment.own
        )
        return alignment.row.construct, (
            alignment.row.seq[
                alignment.own[up_end] + 1 : alignment.own[dn_start + 1]
            ].upper()
            if spans_barcode
            else ""
        )

    for (construct, barcode), members in group_by_key(
        _valid_alignments(data), get_clone_key
    ).items():
        if 20 <= len(barcode) <= 60 and len(members) >= 2:
            variants = []
            for pos, ref in ref_bases[construct].items():
                alleles = Counter(
                    m.row.seq[m.own[pos]].upper() for m in members if pos in m.own
                )
                alleles["-"] += sum(pos in m.deleted for m in members)
                variants += [
                    f"{ref}{pos}{alt}"
                    for alt, n in alleles.items()
                    if alt != ref and n >= 2 and 2 * n > alleles.total()
                ]
            yield construct, barcode, len(members), ",".join(variants)
