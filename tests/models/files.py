"""Reference models for parsing and validating uploaded files and statistics files."""

import gzip
import re
import zlib

from tests.models import group_by_key, table

HEADERS = (
    "file",
    "num_seqs",
    "sum_len",
    "min_len",
    "avg_len",
    "max_len",
    "nUnique",
    "nReads",
    "nTrueBCs",
    "nCorrected",
)
CAPTIONS = {
    2: ("Total reads", "totals"),
    3: ("Barcodes extracted", "totals"),
    4: ("Barcodes passed size filters", "totals"),
    6: ("Unique Barcodes", "barcodes"),
    7: ("Num True Barcodes", "barcodes"),
    8: ("Barcodes Corrected", "barcodes"),
}


def _decode_lines(file):
    """Return the file's decoded lines, or an error code string if decoding fails."""
    if file.payload is None:
        return "no_payload"
    try:
        text = (
            gzip.decompress(file.payload)
            if file.file_path.endswith(".gz")
            else file.payload
        ).decode()
    except (OSError, EOFError, zlib.error):
        return "bad_gzip"
    except UnicodeDecodeError:
        return "bad_utf8"
    return (
        [line.rstrip(" \t\r") for line in text.removesuffix("\n").split("\n")]
        if text
        else []
    )


def _decode_files(data, suffixes):
    return [
        (file, _decode_lines(file))
        for file in table(data, "raw_files")
        if file.file_path.endswith(suffixes)
    ]


def _readable_files(data, *suffixes):
    """Return ``(file, lines)`` for each decodable file with a matching suffix."""
    return [
        (file, lines)
        for file, lines in _decode_files(data, suffixes)
        if isinstance(lines, list)
    ]


def bad_files(data, *suffixes):
    """Yield ``(file_path, sample_id, reason)`` for each undecodable or malformed file."""
    for file, lines in _decode_files(data, suffixes):
        error_flags = (
            {lines: True}
            if isinstance(lines, str)
            else {
                "cut_record": ".fastq" in suffixes and len(lines) % 4,
                "bad_separator": ".fastq" in suffixes
                and not all(line.startswith("+") for line in lines[2::4]),
                "no_header": ".fasta" in suffixes
                and not next(filter(None, lines), ">").startswith(">"),
            }
        )
        if reason := next(filter(error_flags.get, error_flags), None):
            yield file.file_path, file.sample_id, reason


def bad_count_lines(data):
    for file, lines in _readable_files(data, ".tsv"):
        for line_no, line in enumerate(lines, 1):
            if line and not re.fullmatch("[^\t]+\t(?!0+$)[0-9]{1,12}", line):
                yield file.file_path, file.sample_id, line_no, line, "bad_line"


def _valid_fastq_files(data):
    for file, lines in _readable_files(data, ".fastq", ".fastq.gz"):
        if len(lines) % 4 == 0 and all(line.startswith("+") for line in lines[2::4]):
            yield file, list(zip(lines[0::4], lines[1::4], lines[3::4]))


def parse_fastq_files(data):
    return [
        (f.file_path, record_no, f.sample_id, *record)
        for f, records in _valid_fastq_files(data)
        for record_no, record in enumerate(records, 1)
    ]


def stream_ingest_uploads(data):
    load_stats = {
        f.file_path: ("loaded", len(records), sum(len(r[1]) for r in records))
        for f, records in _valid_fastq_files(data)
    }
    for file in table(data, "raw_files"):
        status = (
            "rejected"
            if file.file_path.endswith((".fastq", ".fastq.gz"))
            else "skipped"
        )
        yield file.file_path, file.sample_id, *load_stats.get(
            file.file_path, (status, 0, 0)
        )


def parse_fasta_files(data):
    for file, lines in _readable_files(data, ".fasta", ".fasta.gz"):
        records = []
        for line in filter(None, lines):
            if line.startswith(">"):
                records.append(
                    [
                        file.file_path,
                        len(records) + 1,
                        file.sample_id,
                        re.split("[ \t]", line[1:])[0],
                        "",
                    ]
                )
            elif not records:
                break
            else:
                records[-1][-1] += line
        yield from records


def parse_count_files(data):
    valid_rows = [
        (file.sample_id, match[1], int(match[2]), file.file_path)
        for file, lines in _readable_files(data, ".tsv")
        for line in lines
        if (match := re.fullmatch("([^\t]+)\t([0-9]{1,12})", line)) and int(match[2])
    ]
    groups = group_by_key(valid_rows, lambda row: row[:2])
    return [
        (*key, sum(row[2] for row in rows), len({row[3] for row in rows}))
        for key, rows in groups.items()
    ]


def _cast_field(name, text):
    if text is None or name == "file":
        return text
    if name == "avg_len":
        return float(text) if re.fullmatch(r"[0-9]{1,18}(\.[0-9]+)?", text) else None
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def load_stat_files(data):
    for file in table(data, "stat_files"):
        if separator := {".tsv": "\t", ".csv": ","}.get(file.file_name[-4:]):
            lines = (
                line.removesuffix("\r") for line in (file.file_text or "").split("\n")
            )
            lines = [line.split(separator) for line in lines if line]
            for row_no, fields in enumerate(lines[1:], 1):
                if len(fields) == len(lines[0]):
                    row = dict(reversed(list(zip(lines[0], fields))))
                    yield file.run_name, file.sample_id, file.file_name, row_no, *(
                        _cast_field(x, row.get(x)) for x in HEADERS
                    )


def combine_stat_files(data):
    rows_by_file = group_by_key(load_stat_files(data), lambda row: row[:3])

    def get_metric(key, file_name, header):
        values = {
            row[4 + HEADERS.index(header)]
            for row in rows_by_file.get((*key, file_name), [])
        }
        return values.pop() if len(values) == 1 else None

    for key in {(file.run_name, file.sample_id) for file in table(data, "stat_files")}:
        total, extracted, passed = (
            get_metric(key, f"{x}_stats.tsv", "num_seqs")
            for x in ("read", "barcode", "barcodes_filtered")
        )
        pct = 100 * passed / total if total and passed is not None else None
        counters = (
            get_metric(key, "correct_stats.csv", header)
            for header in ("nUnique", "nTrueBCs", "nCorrected")
        )
        yield *key, total, extracted, passed, pct, *counters


def report_summary_long(data):
    rows = combine_stat_files(data)
    return [
        (*row[:2], *caption, row[i])
        for row in rows
        for i, caption in CAPTIONS.items()
        if row[i] is not None
    ]
