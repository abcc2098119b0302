"""Small tables full of awkward rows. All reads, names and damaged files here are made up for the tests."""

import gzip
import random
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import mutate, random_bases
from tests.models.reads import reverse_complement

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
FEATURES = pa.list_(
    pa.struct({"label": TEXT, "start_pos": INT, "end_pos": INT, "strand": TEXT})
)
CIGAR = pa.list_(pa.struct({"op_len": INT, "op_code": INT}))
TABLE_COLUMNS = {
    "fastq_records": dict(
        sample_id=TEXT,
        mate=INT,
        record_no=LONG,
        file_path=TEXT,
        title=TEXT,
        seq=TEXT,
        qual=TEXT,
        landed_at=TIME,
    ),
    "sample_sheet": dict(sample_id=TEXT, r1=TEXT, r2=TEXT, construct=TEXT),
    "constructs": dict(construct=TEXT, seq=TEXT, features=FEATURES, anchor=TEXT),
    "sample_meta": dict(
        sample_id=TEXT, experiment=TEXT, treatment=TEXT, replicate=INT, day_no=INT
    ),
    "barcode_calls": dict(
        call_id=LONG,
        sample_id=TEXT,
        barcode=TEXT,
        qual=TEXT,
        called_at=TIME,
        landed_at=TIME,
    ),
    "count_lines": dict(
        sample_id=TEXT, run_id=LONG, barcode=TEXT, read_count=LONG, counted_at=TIME
    ),
    "barcode_labels": dict(barcode=TEXT, is_real=pa.bool_()),
    "wide_counts": dict(
        bc1=TEXT,
        bc2=TEXT,
        env_tag=TEXT,
        read_count=LONG,
        umi_count=LONG,
        scaled_count=pa.float64(),
    ),
    "raw_files": dict(
        file_path=TEXT, sample_id=TEXT, payload=pa.binary(), landed_at=TIME
    ),
    "stat_files": dict(run_name=TEXT, sample_id=TEXT, file_name=TEXT, file_text=TEXT),
    "circular_reads": dict(read_id=LONG, construct=TEXT, seq=TEXT),
    "alignments": dict(
        alignment_id=LONG,
        read_name=TEXT,
        construct=TEXT,
        ref_len=INT,
        query_start=INT,
        ref_start=INT,
        cigar=CIGAR,
        seq=TEXT,
    ),
}
EDGE_CASE_NAMES = ["007", " a/b=c%20 ", 'µ,"4°C"\t~+*', "line\nbreak"]
EDGE_CASE_BARCODES = [
    None,
    "",
    " ",
    "A",
    "C",
    "é",
    "😀",
    "￿",
    "AC",
    "#AC",
    "NaN",
    "null",
    '""',
    "\\",
    "excluded error",
    "ACGTACGTACGTACGTACGT\n",
    " ACGTACGTACGTACGTACGT ",
    'ACGTAC,"GT"\tACGTACGTAC',
    "ACGTACGTAC\r\nGTACGT\rACGT",
    "ACGTACGTACGTACGTACG😀",
    "ACGTACGTACGTACGTACGé",
    "acgtacgtacgtacgtacgt",
    "A" * 19,
    "A" * 60,
    "A" * 61,
    "AC" * 200,
]
FLANKS = {
    "plain.dna": ("GTCGACCTGCAGCGTACGTT", "AGAGACCTCGTGGACATC"),
    "ambiguous.dna": ("CTAGCGNTAAGGRCCGCGTCTA", "GCTGCGAACKCACACTTCCAATAAGGCATT"),
    "short.dna": ("T(CA", "G."),
}
FLANK_START = 220
BASE_TIMESTAMP = datetime(2025, 3, 29, 22, tzinfo=timezone.utc)


def _random_timestamp(rng: random.Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(
        minutes=30 * rng.randrange(12), microseconds=rng.choice([0, 0, -1, 1])
    )


def _make_constructs(rng: random.Random) -> list[tuple]:
    rows = []
    for name, (up, dn) in FLANKS.items():
        seq = (
            random_bases(rng, FLANK_START) + up + "N" * 24 + dn + random_bases(rng, 40)
        )
        dn_start = FLANK_START + len(up) + 24
        features = [
            ("BARCODEUP", 0, 9, "+"),
            None,
            ("BARCODE7DN_old", FLANK_START, FLANK_START + len(up), "-"),
            ("BARCODEUP", dn_start, dn_start + len(dn), None),
            *[
                (label, 1, 5, "+")
                for label in (
                    "BARCODE123UP",
                    " BARCODEUP",
                    "barcodeup",
                    "x\nBARCODEUP",
                    None,
                )
            ],
        ]
        rows.append(
            (name, seq.lower() if name == "short.dna" else seq, features, seq[:200])
        )
    seq = random_bases(rng, 250)
    ranges = {
        "wrapping": (240, 5),
        "empty": (7, 7),
        "overlong": (240, 251),
        "null": (None, 4),
        "tied": (20, 25),
    }
    for name, (start, end) in ranges.items():
        rows.append(
            (
                f"{name}.dna",
                seq,
                [("BARCODEUP", 20, 30, "+"), ("BARCODEDN", start, end, "+")],
                seq[:199],
            )
        )
    two_flanks = [("BARCODEUP", 0, 5, "+"), ("BARCODEDN", 9, 12, "+")]
    return [
        *rows,
        ("one.dna", seq, two_flanks[:1], seq),
        ("bare.dna", seq, None, None),
        ("no seq.dna", None, two_flanks, ""),
    ]


def _make_sample_sheet() -> list[tuple]:
    def row(
        sample: str,
        construct: str | None,
        r1: str | None = "_1.fq.gz",
        r2: str | None = "_2.fq",
    ) -> tuple:
        return sample, r1 and sample + r1, r2 and sample + r2, construct

    valid = [
        row(name, construct)
        for name, construct in zip(EDGE_CASE_NAMES, [*FLANKS, "plain.dna"])
    ]
    return [
        *valid,
        valid[0],
        row("blank", "plain.dna"),
        row("damaged", "plain.dna"),
        row("single", "plain.dna", r2=""),
        row("lone", "plain.dna"),
        row("typo", "plain.dna", r2="_x"),
        row("lost", "plain.dna", r1=None),
        row("twice", "plain.dna"),
        row("twice", "plain.dna", r2=None),
        row("unusable", "wrapping.dna"),
        row("unknown", None),
        row("", "plain.dna"),
        (None, None, None, None),
    ]


def _make_fastq_records(rng: random.Random) -> list[tuple]:
    rows = []
    for sample, construct in {
        row[0]: row[3] for row in _make_sample_sheet() if row[0] is not None
    }.items():
        up, dn = (
            flank.translate(str.maketrans("NRK", "CAT"))
            for flank in FLANKS.get(construct, FLANKS["plain.dna"])
        )
        barcodes = [
            random_bases(rng, length) for length in (0, 19, 20, 24, 24, 24, 60, 61)
        ]
        barcodes += [random_bases(rng, 20) + "TCAG" + random_bases(rng, 20)] * 4
        for record_no in range(1, 90 if sample in EDGE_CASE_NAMES else 12):
            parts = [
                mutate(rng, x, rng.choice([0, 0, 0, 0, 1, 1, 2]))
                for x in (up, rng.choice(barcodes), dn)
            ]
            fragment = random_bases(rng, 6) + "".join(parts) + random_bases(rng, 6)
            fragment = fragment[
                rng.choice([0, 0, 0, 12, 23]) : len(fragment)
                - rng.choice([0, 0, 0, 12, 21])
            ]
            fragment = (
                "T" * 50
                if sample == "blank"
                else rng.choice([fragment, fragment, reverse_complement(fragment)])
            )
            for mate, strand in ((1, fragment), (2, reverse_complement(fragment))):
                length = rng.choice([0, 14, 35, 70, 70, 70, 70, 70, 90, 90, 140])
                bases = (strand + "AGATCGGAAG" + "G" * 140)[:length]
                seq = "".join(
                    base if rng.random() < 0.99 else rng.choice("ACGTN.")
                    for base in bases
                )
                qual = random_bases(
                    rng, length, rng.choice(["III?>0/#", "II@+~!", "II@+~!", "I/"])
                )
                malformed = [
                    (None, qual),
                    (seq, None),
                    (seq, qual + "I"),
                    ("é" + seq, "I" + qual),
                    (seq + "\n", qual + "I"),
                ]
                variants = [
                    (seq.lower(), qual),
                    (seq.replace("G", "N", 6), qual),
                    *[(seq, qual)] * 12,
                ]
                seq, qual = rng.choice(
                    malformed
                    if sample == "damaged" or rng.random() < 0.05
                    else variants
                )
                title = rng.choice(
                    [
                        f"@r{record_no}/{mate} x",
                        f"@r{record_no}\t{mate}",
                        "@r1/1/2",
                        None,
                        "",
                    ]
                )
                if (sample, mate) != ("lone", 2) and rng.random() < 0.97:
                    path = sample + ("_1.fq.gz" if mate == 1 else "_2.fq")
                    rows.append(
                        (
                            sample,
                            mate,
                            record_no,
                            path,
                            title,
                            seq,
                            qual,
                            _random_timestamp(rng),
                        )
                    )
    return rows


def _make_sample_meta() -> list[tuple]:
    grid = product(("heat", "salt "), ("control", "stress"), (1, 2), (0, 3, 7))
    rows = [("_".join(map(str, entry)), *entry) for entry in grid]
    extras = [
        ("heat", "stress", 1, 3),
        ("heat", "stress", 3, 3),
        ("heat", "Stress", None, 3),
        (None, "stress", 1, 0),
    ]
    return (
        rows
        + [(name, *entry) for name, entry in zip(EDGE_CASE_NAMES, extras)]
        + [("", "salt ", "control", None, 9)]
    )


def _random_barcode_with_count(
    rng: random.Random, clones: list[str]
) -> tuple[str | None, int]:
    """Return a random ``(barcode, count)`` using an exact clone barcode, a mutated copy or an edge-case value."""
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_BARCODES), rng.choice([1, 2, 5, 50])
    edits = rng.choice([0, 0, 1, 1, 2])
    count = rng.choice([1, 1, 1, 2, 4] if edits else [1, 3, 20, 100, 700])
    return mutate(rng, rng.choice(clones), edits, "ACGTN"), count


def _make_count_lines(rng: random.Random) -> list[tuple]:
    clones = {
        name: [random_bases(rng, n) for n in (3, 5, 5, 8, 8, 20, 24)]
        for name in ("heat", "salt ", None)
    }
    rows = []
    for sample, experiment, *_ in [*_make_sample_meta(), ("unregistered", None)]:
        run_ids = rng.sample([-4, 1, 2, 10], 2)
        for _ in range(45):
            barcode, count = _random_barcode_with_count(
                rng, clones[experiment if rng.random() < 0.9 else "heat"]
            )
            count = rng.choice([count] * 20 + [0, -3, None])
            rows.append(
                (sample, rng.choice(run_ids), barcode, count, _random_timestamp(rng))
            )
    rows += [
        ("deep", 1, barcode, count, BASE_TIMESTAMP)
        for barcode, count in (("ACGTT", 3 * 10**9), ("ACGTA", 7), ("GGGGG", 2))
    ]
    return (
        rows
        + rows[:30]
        + [
            ("singletons", 1, barcode, 1, BASE_TIMESTAMP)
            for barcode in ("AAAA", "AAAC", "GGTT")
        ]
    )


def _make_barcode_calls(rng: random.Random) -> list[tuple]:
    clones = [random_bases(rng, length) for length in (20, 20, 24, 60)]
    rows = []
    for call_id in range(500):
        barcode, _ = _random_barcode_with_count(rng, clones)
        size = len(barcode or "")
        qual = rng.choice(
            [random_bases(rng, size, "I#~!")] * 8 + [None, "II", " " * size]
        )
        called_at = _random_timestamp(rng) if rng.random() < 0.9 else None
        rows.append(
            (
                call_id,
                rng.choice([*EDGE_CASE_NAMES, ""]),
                barcode,
                qual,
                called_at,
                _random_timestamp(rng),
            )
        )
    return (
        rows
        + rng.choices(rows, k=60)
        + [
            (-1, "short", "ACGT", "IIII", BASE_TIMESTAMP, BASE_TIMESTAMP),
            (-2, "none", None, None, None, BASE_TIMESTAMP),
        ]
    )


def _make_wide_counts(rng: random.Random) -> list[tuple]:
    lineages, strains = (
        [random_bases(rng, length) for _ in range(n)] for length, n in ((8, 6), (5, 2))
    )
    rows = []
    for _ in range(400):
        (bc1, count), (bc2, _) = _random_barcode_with_count(
            rng, lineages
        ), _random_barcode_with_count(rng, strains)
        tag = rng.choice(["AAC", "AAC", "AAG", "", " x,\n", None])
        read_count, umi_count = (
            rng.choice([count] * 8 + [0, -1, None]) for _ in range(2)
        )
        rows.append(
            (
                bc1,
                bc2,
                tag,
                read_count,
                umi_count,
                rng.choice([count / 8, count / 4, None, float("nan")]),
            )
        )
    return rows + rows[:20]


def _make_raw_files(rng: random.Random) -> list[tuple]:
    record = b"@r1 x\nACGT\n+\n@II+\n"
    contents_by_suffix = {
        ".fastq": [
            record * 3,
            record[:-1],
            record.replace(b"\n", b" \t\r\n"),
            b"@e\n\n+\n\n",
            b"@e\n\n+\n",
            record + b"\n",
            record + b" ",
            b"\n\n+\n ",
            record.replace(b"+\n@", b"-\n@"),
            record[:9],
            "@µ\n é😀 \n+r\nI\rI\n".encode(),
        ],
        ".fasta": [
            b">a b\nAC\ngt\n>a\tc\n>\nA>C\n >x\n",
            b"\n \r\n>a\r\nAC \r\n\r\nGT",
            b"ACGT\n>a\nAC\n",
            b" >a\nAC",
            b">",
            b" \n\t\n",
            b">a\rb\nA\rC\n>>\n",
        ],
        ".tsv": [
            b"barcode\tcount\nAC\t3\nAC\t003 \r\n AC\t1\nGG\t0\n\t4\nA\tB\t5\nTT\t1234567890123\nTT\t999999999999",
            "AC\t2\n\nAC\t-1\nAC\t1.0\nAC\t٣\né\t7\t\nA\rC\t1\nAC\t 1\n".encode(),
        ],
        ".fastq.txt": [record],
    }
    rows = []
    for suffix, contents in contents_by_suffix.items():
        contents = [
            *contents,
            b"",
            contents[0] + b"\xff",
            b"\xed\xa0\x80" + contents[0],
        ]
        gzipped = [gzip.compress(content) for content in contents]
        gzipped += [
            gzipped[0] * 2,
            gzipped[0][:-5],
            gzipped[0] + b"junk",
            gzipped[0][:12] + gzipped[0][14:],
            contents[0],
        ]
        for extension, payload in [
            *product([suffix], [*contents, None]),
            *product([f"{suffix}.gz"], [*gzipped, None]),
        ]:
            rows.append(
                (
                    f"in/{len(rows)}{extension}",
                    rng.choice(EDGE_CASE_NAMES[:3]),
                    payload,
                    _random_timestamp(rng),
                )
            )
    return rows


def _make_stat_files(rng: random.Random) -> list[tuple]:
    header = "file\tformat\tnum_seqs\tsum_len\tmin_len\tavg_len\tmax_len"
    line = "a.fq\tFASTQ\t{}\t900\t0\t{}\t151".format
    tsv_texts = [
        f"{header}\n{line(40, '22.5')}\n{line('040', '7')}\n",
        f"{header}\r\n\r\n{line(5 * 10**17, '1.')}\r",
        f"\n{header}\n{line(7, '.5')}\n{line(8, '1e3')}",
        f"{header}\n{line(0, '0.0')}\ncut\t1\n",
        header,
        "",
        None,
        f"{header}\n{line(7, '')}\n{line('7 ', 'NaN')}\n",
        f"{header}\nx\n{line('1' * 19, '3.25')}\r\r\n",
        'num_seqs\tfile\tnum_seqs\tnUnique\n12\t\t13\t5\n12\t"x\t14\t-5\n',
    ]
    csv_texts = [
        "nReads,nUnique,nTrueBCs,nCorrected\n90,12,0,7\n",
        "nUnique,nTrueBCs\n3,x\n3,2\n",
        tsv_texts[0],
        None,
    ]
    contents = {
        "read_stats.tsv": tsv_texts,
        "barcode_stats.tsv": tsv_texts,
        "barcodes_filtered_stats.tsv": tsv_texts,
    }
    contents |= {"correct_stats.csv": csv_texts, "notes.txt": tsv_texts}
    files = [
        (f"run {run}", sample, name)
        for run, sample, name in product(range(10), [*EDGE_CASE_NAMES, ""], contents)
    ]
    rows = [
        (*file, rng.choice(contents[file[2]])) for file in files if rng.random() < 0.8
    ]
    return rows + [("lone", "s", "notes.txt", "text")]


def _make_circular_reads(rng: random.Random, constructs: list[tuple]) -> list[tuple]:
    rows = []
    barcodes = [random_bases(rng, length) for length in (12, 24, 24)] + [
        "ACGTACGTACGTACGTACGTé"
    ]
    for read_id in range(90):
        name, ref_seq, *_ = rng.choice(constructs[:2] * 4 + constructs[:5])
        circular_seq = ref_seq.replace("N" * 24, rng.choice(barcodes)).translate(
            str.maketrans("RK", "AT")
        )
        circular_seq = mutate(rng, circular_seq, rng.choice([0, 2, 6, 14]))
        origin = rng.randrange(len(circular_seq))
        seq = circular_seq[origin:] + circular_seq[:origin]
        seq = rng.choice(
            [seq, reverse_complement(seq)] * 4
            + [seq * 3, seq[:130], seq.lower(), "", None]
        )
        rows.append((read_id, rng.choice([name] * 12 + [None, "unknown"]), seq))
    return rows + rows[:10]


def _make_alignments(rng: random.Random, constructs: list[tuple]) -> list[tuple]:
    rows = []
    for name, ref_seq, *_ in constructs[:3]:
        for _ in range(3):
            clone = list(ref_seq.upper().replace("N" * 24, random_bases(rng, 24)))
            clone[rng.randrange(150, 200)], del_pos = rng.choice(
                "ACGTn"
            ), rng.randrange(200, 215)
            for _ in range(rng.randint(1, 6)):
                start = rng.randrange(100, 190)
                seq, cigar = "tt", [(4, 5), (1, 4)]
                while (
                    ref_pos := start
                    + sum(n for n, code in cigar if code in (0, 2, 3, 7, 8))
                ) < len(clone) - 8:
                    match_weight = 14 if ref_pos < del_pos else 90
                    code = (
                        2
                        if ref_pos == del_pos
                        else rng.choice([0] * match_weight + [7, 8, 1, 1, 2, 3, 6, 9])
                    )
                    n = (
                        1
                        if code in (2, 3)
                        else min(
                            rng.randrange(8),
                            del_pos - ref_pos if ref_pos < del_pos else 8,
                        )
                    )
                    seq += (
                        "".join(clone[ref_pos : ref_pos + n])
                        if code in (0, 7, 8)
                        else "a" * n if code == 1 else ""
                    )
                    cigar.append((n, code))
                rows.append((name, len(ref_seq), 2, start + 1, cigar, seq))
    cigars = [
        [],
        None,
        [None],
        [(None, 0)],
        [(1, None)],
        [(-1, 5)],
        [(1, 10)],
        [(7, 0)],
        [(2, 0), (99, 4)],
        [(99, 4), (1, 1)],
        [(2, 0), (2**31 - 1, 2), (2**31 - 1, 3), (0, 0)],
        [(4, 0), (1, 1)],
        [(3, 0), (2, 1)],
        [(5, 0)],
        [(1, 1), (1, 4), (1, 1), (0, 0), (1, 1), (1, 2), (1, 0)],
        [(1, 1), (1, 3), (1, 1), (1, 8)],
    ]
    rows += [
        (rng.choice(["plain.dna", "unknown"]), 4, 1, 1, cigar, "aCéT-A")
        for cigar in cigars
    ]
    for field_index, value in [*enumerate([None] * 6), (2, 0), (3, 0)]:
        rows.append(
            tuple(
                value if i == field_index else x
                for i, x in enumerate(("plain.dna", 9, 1, 1, [(2, 0)], "AC"))
            )
        )
    rows = [(i, f"read{i // 2}", *row) for i, row in enumerate(rows)]
    return rows + rows[::5]


def _write(folder: Path, name: str, rows: list[tuple]) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(TABLE_COLUMNS[name], row)) for row in rows],
        pa.schema(TABLE_COLUMNS[name]),
    )
    pq.write_table(table, folder / f"{name}.parquet")


def write_empty_tables(folder: Path) -> None:
    for name in TABLE_COLUMNS:
        _write(folder, name, [])


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    constructs = _make_constructs(rng)
    count_lines = _make_count_lines(rng)
    labels = [
        (line[2], rng.choice([True, False, False, None]))
        for line in count_lines[::4]
        if line[2] is not None
    ]
    tables = {
        "fastq_records": _make_fastq_records(rng),
        "sample_sheet": _make_sample_sheet(),
        "constructs": constructs,
        "sample_meta": _make_sample_meta(),
        "barcode_calls": _make_barcode_calls(rng),
        "count_lines": count_lines,
        "barcode_labels": [*labels, ("never counted", True)],
        "wide_counts": _make_wide_counts(rng),
        "raw_files": _make_raw_files(rng),
        "stat_files": _make_stat_files(rng),
        "circular_reads": _make_circular_reads(rng, constructs),
        "alignments": _make_alignments(rng, constructs),
    }
    for name, rows in tables.items():
        _write(folder, name, rng.sample(rows, len(rows)))
