"""Parsing uploaded files that are held as rows: ``file_path``, ``sample_id`` and the bytes in ``payload``.

A path names one file. A damaged file never fails the job. It gets a ``fault`` and gives no records. Files too large
for a row are read from their paths instead, by ``sequence_files``.

A small payload can unpack to gigabytes, so sequence files are unpacked as a stream and cut into *pieces* of whole
records. Python does no more than that; each piece is decoded, judged and parsed by built-ins.
"""

import gzip
import zlib
from collections.abc import Callable, Iterator
from io import BytesIO
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clonetally.execution import join_by_size, materialize_with_sum
from clonetally.functions.structs import expand_struct
from clonetally.sources.sequence_files import parse_fasta_fields, rtrim_sql

IS_FASTQ = "endswith(file_path, '.fastq') OR endswith(file_path, '.fastq.gz')"
IS_FASTA = "endswith(file_path, '.fasta') OR endswith(file_path, '.fasta.gz')"
IS_COUNTS = "endswith(file_path, '.tsv')"
COUNT_LINE_PATTERN = r"\A[^\t]+\t([0-9]{1,12})\z"
UNPACKED_BYTES_AT_ONCE = 4 * 1024 * 1024
# Parsing puts a record into a row more than once, and a row ends at 2 GB. The longest human chromosome still fits.
MAX_RECORD_BYTES = 256 * 1024 * 1024
# Of several faults, a file is rejected for the first in this list.
ERROR_CODES = (
    "no_payload",
    "bad_gzip",
    "oversized_record",
    "bad_utf8",
    "cut_record",
    "bad_separator",
    "no_header",
)
CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sample_id": pa.string(),
        "piece_no": pa.int64(),
        "records_before": pa.int64(),
        "content": pa.binary(),
        "fault": pa.string(),
        "is_last": pa.bool_(),
    }
)

# From the start of a text to the bytes of the records that are surely whole in it, and their number.
RecordBoundaryFinder = Callable[[bytes], tuple[int, int]]


class _Chunk(NamedTuple):
    records_before: int = 0
    content: bytes | None = None
    fault: str | None = None
    is_last: bool = True


def _find_fastq_boundary(text: bytes) -> tuple[int, int]:
    (n_records, spare_lines), end = divmod(text.count(b"\n"), 4), len(text)
    for _ in range(spare_lines + 1):
        end = text.rfind(b"\n", 0, end)
    return end + 1, n_records


def _find_fasta_boundary(text: bytes) -> tuple[int, int]:
    size = text.rfind(b"\n>") + 1
    return size, text.startswith(b">", 0, size) + text.count(b"\n>", 0, size)


def _iter_chunks(
    file: dict, whole_records: RecordBoundaryFinder, piece_bytes: int, record_bytes: int
) -> Iterator[_Chunk]:
    """A file's text in pieces of about ``piece_bytes``. If it cannot be read to its end, the last one says why."""
    if file["payload"] is None:
        yield _Chunk(fault="no_payload")
        return
    stream = BytesIO(file["payload"])
    held = b""
    records_before = 0
    stream = (
        gzip.GzipFile(fileobj=stream) if file["file_path"].endswith(".gz") else stream
    )
    while (wanted := min(max(piece_bytes, len(held)), record_bytes - len(held))) > 0:
        try:
            chunk = stream.read(wanted)
        except (OSError, EOFError, zlib.error):
            yield _Chunk(fault="bad_gzip")
            return
        held += chunk
        if len(chunk) < wanted:
            yield _Chunk(records_before, held)
            return
        size, n_records = whole_records(held)
        if size:
            yield _Chunk(records_before, held[:size], is_last=False)
            held = held[size:]
            records_before = records_before + n_records
    yield _Chunk(fault="oversized_record")


def _decode(contents: DataFrame) -> DataFrame:
    """Add the ``text`` of each ``content``. Without one, a row that has no ``fault`` yet gets one."""
    decoded = contents.select(
        "*", expand_struct(F.expr("struct(try_validate_utf8(string(content)) AS text)"))
    )
    return decoded.withColumn(
        "fault", F.expr("coalesce(fault, if(text IS NULL, 'bad_utf8', NULL))")
    )


def _split_into_chunks(
    files: DataFrame, whole_records: RecordBoundaryFinder
) -> DataFrame:
    """A row of ``PIECE_SCHEMA`` for every piece, with its ``text``. Each file has at least one."""
    piece_bytes = UNPACKED_BYTES_AT_ONCE
    record_bytes = MAX_RECORD_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for piece_no, piece in enumerate(
                _iter_chunks(file, whole_records, piece_bytes, record_bytes)
            ):
                rows.append((file["file_path"], file["sample_id"], piece_no, *piece))
                size += len(file["file_path"]) + len(piece.content or b"")
                if size >= piece_bytes:
                    yield pa.record_batch(list(zip(*rows)), schema=CHUNK_SCHEMA)
                    rows, size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=CHUNK_SCHEMA)

    return _decode(
        files.select("file_path", "sample_id", "payload").mapInArrow(
            cut, from_arrow_schema(CHUNK_SCHEMA)
        )
    )


def _materialize_parsed_chunks(pieces: DataFrame, parsed: str) -> DataFrame:
    """Store the struct that is ``parsed`` from each piece. A file with a ``fault`` in any of them keeps one row."""
    spoils_others = F.expr("fault IS NOT NULL AND NOT (piece_no = 0 AND is_last)")
    place = "file_path", "sample_id", "piece_no", "records_before", "is_last"
    stored, n_spoiling = materialize_with_sum(
        pieces.select(*place, expand_struct(F.expr(parsed))), spoils_others
    )
    if not n_spoiling:
        return stored
    first_fault = F.min_by(
        "fault", F.array_position(F.lit(list(ERROR_CODES)), F.col("fault"))
    ).alias("verdict")
    spoilt = stored.filter(spoils_others).groupBy("file_path").agg(first_fault)
    kept = join_by_size(stored, spoilt, ["file_path"], "left").filter(
        "verdict IS NULL OR is_last"
    )
    return kept.withColumn("fault", F.coalesce("verdict", "fault")).drop("verdict")


def bad_files(opened: DataFrame) -> DataFrame:
    """The opened files that give no records, with the ``reason``."""
    return opened.filter("fault IS NOT NULL").selectExpr(
        "file_path", "sample_id", "fault AS reason"
    )


def parse_fastq_uploads(files: DataFrame) -> DataFrame:
    """The FASTQ uploads as a stored table: the ``records`` of each piece of a good file, or a bad one's ``fault``."""
    fault = """
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN size(lines) % 4 != 0 THEN 'cut_record'
             WHEN size(filter(lines, (line, i) -> i % 4 = 2 AND NOT startswith(line, '+'))) > 0 THEN 'bad_separator'
        END
    """
    texts = {
        "title": "first_line",
        "seq": "lines[4 * i + 1]",
        "qual": "lines[4 * i + 3]",
    }
    fields = ", ".join(f"{rtrim_sql(line)} AS {name}" for name, line in texts.items())
    record = f"(records_before + i + 1 AS record_no, {fields})"
    records = (
        f"transform(filter(lines, (line, i) -> i % 4 = 0), (first_line, i) -> {record})"
    )
    pieces = (
        _split_into_chunks(files.filter(IS_FASTQ), _find_fastq_boundary)
        .withColumn("parts", F.split("text", "\n"))
        .withColumn(
            "lines",
            F.expr("slice(parts, 1, size(parts) - int(element_at(parts, -1) = ''))"),
        )
        .withColumn("fault", F.expr(fault))
    )
    return _materialize_parsed_chunks(
        pieces, f"struct(fault, if(fault IS NULL, {records}, NULL) AS records)"
    )


def fastq_records(opened: DataFrame) -> DataFrame:
    """One row per record of the good files, numbered from 1 in file order."""
    records = opened.filter("fault IS NULL").select(
        "file_path", "sample_id", F.inline("records")
    )
    return records.select("file_path", "record_no", "sample_id", "title", "seq", "qual")


def parse_fasta_uploads(files: DataFrame) -> DataFrame:
    """The FASTA uploads as a stored table: each good piece's ``text`` less blank lines, or a bad file's ``fault``."""
    lines = (
        rf"array_remove(transform(split(text, '\n'), line -> {rtrim_sql('line')}), '')"
    )
    fault = "coalesce(fault, if(tidy = '' OR startswith(tidy, '>'), NULL, 'no_header'))"
    pieces = _split_into_chunks(files.filter(IS_FASTA), _find_fasta_boundary)
    tidied = pieces.withColumn("tidy", F.array_join(F.expr(lines), "\n"))
    return _materialize_parsed_chunks(tidied, f"struct({fault} AS fault, tidy AS text)")


def extract_fasta_records(opened: DataFrame) -> DataFrame:
    """One row per record of the good files: its ``read_id`` and its lines joined as ``seq``."""
    return (
        opened.filter("fault IS NULL AND text != ''")
        .selectExpr("*", r"posexplode(split(substr(text, 2), '\n>')) AS (i, record)")
        .select(
            "file_path",
            F.expr("records_before + i + 1 AS record_no"),
            "sample_id",
            *parse_fasta_fields("record"),
        )
    )


def parse_count_uploads(files: DataFrame) -> DataFrame:
    """The non-empty lines of count uploads, each with ``barcode`` and ``read_count`` or a ``fault``.

    An unreadable file has one row, without a line.
    """
    read_count = F.regexp_extract("line", COUNT_LINE_PATTERN, 1).try_cast("bigint")
    contents = files.selectExpr(
        "*", "payload AS content", "if(payload IS NULL, 'no_payload', NULL) AS fault"
    )
    return (
        _decode(contents.filter(IS_COUNTS))
        .selectExpr(
            "file_path",
            "sample_id",
            "fault",
            r"posexplode_outer(split(text, '\n')) AS (i, line)",
        )
        .withColumn("line", F.expr(rtrim_sql("line")))
        .filter("line IS NULL OR line != ''")
        .withColumn("read_count", read_count)
        .selectExpr(
            "file_path",
            "sample_id",
            "i + 1 AS line_no",
            "line",
            r"substring_index(line, '\t', 1) AS barcode",
            "read_count",
            "coalesce(fault, if(read_count > 0, NULL, 'bad_line')) AS fault",
        )
    )


def aggregate_uploaded_counts(lines: DataFrame) -> DataFrame:
    """The count table of the good lines, with the number of files behind each count."""
    per_file = lines.filter("fault IS NULL").groupBy(
        "sample_id", "barcode", "file_path"
    )
    per_barcode = per_file.agg(F.sum("read_count").alias("n")).groupBy(
        "sample_id", "barcode"
    )
    return per_barcode.agg(F.sum("n").alias("n"), F.count("*").alias("n_files"))
