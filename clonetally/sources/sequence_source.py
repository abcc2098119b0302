"""Spark data source for FASTQ and FASTA. Scans are planned in ``fastq_files`` and writes in ``results``.

The reader follows a persisted plan of *splits*: record ranges with known offsets in one file, or in both files of a
pair. Partitioning is therefore deterministic across actions, and each line is parsed once.

Write tasks put part files in a hidden staging folder, under names unique to each attempt. The commit moves files from
the attempts Spark accepted into place and discards the rest. Compressed parts use block gzip, so they are splittable.
"""

import gzip
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from posixpath import dirname
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from clonetally.functions.worker_memory import release_unused_memory
from clonetally.sources import block_gzip
from clonetally.sources.filesystem import resolve_arrow_path

# Lines per record for each format. This source reads and writes FASTA with each sequence on a single line.
RECORD_LINES = {"fastq": 4, "fasta": 2}
MATE_COLUMNS = ("file", "title", "seq", "qual")
CHUNK_BYTES = 2 * 1024 * 1024
COMMIT_THREADS = 16

_registered_sessions: WeakSet[SparkSession] = WeakSet()
# Spark rejects the second of two concurrent registrations.
_registration_lock = Lock()


class _RecordCursor:
    """Buffered cursor over one file's records, starting at a position from the scan plan."""

    def __init__(self, stack: ExitStack, position: dict, record_lines: int):
        fs, path = resolve_arrow_path(position["address"])
        self._stream = stack.enter_context(fs.open_input_file(path))
        self._stream.seek(position["first_byte"])
        if path.endswith(".gz"):
            self._stream = gzip.GzipFile(fileobj=self._stream, mode="rb")
        self._name = position["file_path"]
        self._record_lines = record_lines
        self._data = b""
        self._line_ends = np.empty(0, np.int64)
        lines_to_skip = position["lines_to_skip"]
        while lines_to_skip and (n_buffered := self._hold(1)):
            lines_to_skip -= len(self._lines(min(n_buffered, lines_to_skip)))

    def _hold(self, n_lines: int) -> int:
        """Fill the buffer to at least ``n_lines`` lines or until EOF, and return the buffered line count."""
        while len(self._line_ends) < n_lines:
            try:
                chunk = self._stream.read(max(CHUNK_BYTES, len(self._data)))
            except (EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{self._name} cannot be unpacked: {error}") from None
            if not chunk and self._data[-1:] in (b"", b"\n"):
                break
            chunk = chunk or b"\n"
            line_ends = (
                np.flatnonzero(np.frombuffer(chunk, np.uint8) == ord("\n"))
                + len(self._data)
                + 1
            )
            self._data, self._line_ends = self._data + chunk, np.append(
                self._line_ends, line_ends
            )
        return len(self._line_ends)

    def _lines(self, count: int) -> pa.Array:
        offsets = np.append(0, self._line_ends[:count])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        self._data, self._line_ends = (
            self._data[offsets[-1] :],
            self._line_ends[count:] - offsets[-1],
        )
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def ready(self) -> int:
        """Return the buffered record count, refilling if needed: 0 at EOF, or 1 if only a truncated record remains."""
        n_buffered = self._hold(self._record_lines)
        return max(n_buffered // self._record_lines, min(n_buffered, 1))

    def take(self, count: int, first_record: int) -> list[pa.Array]:
        """Read the next ``count`` records as ``MATE_COLUMNS`` arrays, padding with nulls if the file ends early."""
        stride = self._record_lines
        lines = self._lines(min(self._hold(count * stride), count * stride))
        starts = np.arange(0, len(lines) - stride + 1, stride)
        bad_lines = [len(lines)] if len(lines) % stride else []
        if stride == RECORD_LINES["fastq"]:
            bad_lines += starts[
                ~pc.starts_with(lines.take(starts + 2), "+").to_numpy(False)
            ][:1].tolist()
        try:
            decoded = pc.ascii_rtrim(lines.cast(pa.string()), " \t\r\n")
        except pa.ArrowInvalid:
            is_valid = [
                line.decode(errors="ignore").encode() == line
                for line in lines.to_pylist()
            ]
            bad_lines.append(is_valid.index(False))
        if bad_lines:
            kind = "FASTQ" if stride == RECORD_LINES["fastq"] else "FASTA"
            raise ValueError(
                f"malformed {kind} record {first_record + min(bad_lines) // stride} in {self._name}"
            )
        quals = (
            decoded.take(starts + 3)
            if stride == RECORD_LINES["fastq"]
            else pa.nulls(len(starts), pa.string())
        )
        columns = (
            pa.repeat(self._name, len(starts)),
            decoded.take(starts),
            decoded.take(starts + 1),
            quals,
        )
        padding = pa.nulls(count - len(starts), pa.string())
        return [
            pa.concat_arrays([column, padding]) if len(padding) else column
            for column in columns
        ]


@dataclass
class SequenceReader(DataSourceReader):
    """Reads the planned splits for one ``scan``, in partitions of about ``split_bytes``."""

    plan: str
    scan: int
    split_bytes: int
    record_lines: int
    names: list[str]

    def partitions(self) -> list[InputPartition]:
        """Give each large split its own partition and pack small files into shared partitions."""
        fs, path = resolve_arrow_path(self.plan)
        splits = pq.read_table(path, filesystem=fs, filters=[("scan", "=", self.scan)])
        splits = splits.sort_by([("n_bytes", "descending"), ("sample_id", "ascending")])
        sizes = splits["n_bytes"].to_numpy()
        assignments = zip(
            (np.cumsum(sizes) - sizes) // self.split_bytes, splits.to_pylist()
        )
        return [
            InputPartition([split for _, split in group])
            for _, group in groupby(assignments, itemgetter(0))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Read each split's files in lockstep so that both mates of a pair end up in the same row."""
        for split in partition.value:
            with ExitStack() as stack:
                cursors = [
                    pos and _RecordCursor(stack, pos, self.record_lines)
                    for pos in split["places"]
                ]
                start, end = split["first_record"], split["next_record"] or np.inf
                while count := min(
                    end - start, max(cursor.ready() for cursor in cursors if cursor)
                ):
                    columns = [
                        pa.repeat(pa.scalar(split["sample_id"], pa.string()), count),
                        start + np.arange(count),
                    ]
                    null_columns = [pa.nulls(count, pa.string())] * len(MATE_COLUMNS)
                    for cursor in cursors:
                        columns += cursor.take(count, start) if cursor else null_columns
                    release_unused_memory()
                    yield pa.record_batch(columns, self.names)
                    start += count


@dataclass
class PartsCommitMessage(WriterCommitMessage):
    """The part files written by a task, as (staged file name, relative target path) pairs."""

    moves: list[tuple[str, str]]


class SequenceWriter(DataSourceArrowWriter):
    """Writes rows of ``folder``, ``name``, ``seq`` and (FASTQ only) ``qual`` to a folder with no existing output."""

    def __init__(self, uri: str, kind: str, packed: bool):
        self._uri = uri
        self._kind = kind
        self._packed = packed
        self._hidden = f"_attempts-{uuid.uuid4().hex}"

    def _runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[str, pa.Buffer]]:
        """Serialize records and yield ``(folder, buffer)`` for each run of consecutive rows with the same folder."""
        for batch in filter(len, batches):
            folders, names, seqs, *quals = (
                column.cast(pa.string()).fill_null("") for column in batch.columns
            )
            lines = (
                ["@", names, "\n", seqs, "\n+\n", *quals]
                if self._kind == "fastq"
                else [">", names, "\n", seqs]
            )
            _, offsets, data = pc.binary_join_element_wise(*lines, "\n", "").buffers()
            runs = pc.run_end_encode(folders)
            bounds = np.frombuffer(offsets, np.int32)[
                np.append(0, runs.run_ends)
            ].tolist()
            yield from zip(
                runs.values.to_pylist(),
                (data[start:end] for start, end in zip(bounds, bounds[1:])),
            )
            release_unused_memory()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> PartsCommitMessage:
        """Stage one part file for each run of consecutive rows with the same folder."""
        (fs, root), moves = resolve_arrow_path(self._uri), []
        suffix = f".{self._kind}.gz" if self._packed else f".{self._kind}"
        for folder, runs in groupby(self._runs(iterator), itemgetter(0)):
            staged_name = uuid.uuid4().hex
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{len(moves):04d}{suffix}"
            )
            fs.create_dir(f"{root}/{self._hidden}")
            chunks = (chunk for _, chunk in runs)
            with fs.open_output_stream(
                f"{root}/{self._hidden}/{staged_name}"
            ) as stream:
                stream.writelines(block_gzip.pack(chunks) if self._packed else chunks)
            moves.append((staged_name, f"{folder}/{name}" if folder else name))
        return PartsCommitMessage(moves)

    def commit(self, messages: list[PartsCommitMessage]) -> None:
        """Move the accepted part files to their target paths and write ``_SUCCESS``. Roll back on failure."""
        fs, root = resolve_arrow_path(self._uri)
        moves = [move for message in messages for move in message.moves]
        moved_paths = []

        def move_part(move: tuple[str, str]) -> None:
            fs.move(f"{root}/{self._hidden}/{move[0]}", f"{root}/{move[1]}")
            moved_paths.append(f"{root}/{move[1]}")

        _require_empty_dir(self._uri)
        try:
            with ThreadPoolExecutor(COMMIT_THREADS) as pool:
                list(
                    pool.map(
                        fs.create_dir,
                        {root, *(dirname(f"{root}/{target}") for _, target in moves)},
                    )
                )
                list(pool.map(move_part, moves))
            fs.open_output_stream(f"{root}/_SUCCESS").close()
        except OSError:
            for path in moved_paths:
                fs.delete_file(path)
            raise
        self.abort(messages)

    def abort(self, messages: list[PartsCommitMessage | None]) -> None:
        """Delete this write's staging folder and any files left in it."""
        fs, root = resolve_arrow_path(self._uri)
        with suppress(FileNotFoundError):
            fs.delete_dir(f"{root}/{self._hidden}")


def _require_empty_dir(uri: str) -> None:
    fs, root = resolve_arrow_path(uri)
    entries = fs.get_file_info(FileSelector(root, allow_not_found=True))
    if not all(entry.base_name.startswith("_attempts-") for entry in entries):
        raise FileExistsError(f"{uri} already exists and is not empty")


class SequenceSource(DataSource):
    """The ``sequences`` data source. The ``kind`` option selects ``fastq`` or ``fasta``."""

    @classmethod
    def name(cls) -> str:
        return "sequences"

    def reader(self, schema: StructType) -> SequenceReader:
        int_options = (int(self.options[name]) for name in ("scan", "split_bytes"))
        return SequenceReader(
            self.options["plan"],
            *int_options,
            RECORD_LINES[self.options["kind"]],
            schema.names,
        )

    def writer(self, schema: StructType, overwrite: bool) -> SequenceWriter:
        _require_empty_dir(self.options["path"])
        return SequenceWriter(
            self.options["path"], self.options["kind"], self.options["gzip"] == "true"
        )


def register_sequence_source(spark: SparkSession) -> str:
    """Register the source and return its name. Also set the thread's active session, where Spark looks it up."""
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    with _registration_lock:
        if spark not in _registered_sessions:
            spark.dataSource.register(SequenceSource)
            _registered_sessions.add(spark)
    return SequenceSource.name()
