"""Store a corpus as binary files of token ids, encoded so that the most frequent ids take the fewest bytes.

Directory layout:

- ``format.json``: written last. Contains ``id_of_rank``, all token ids in descending order of corpus frequency.
- ``index/``: a Parquet table listing each ``file`` with its ``n_docs``, ``n_tokens`` and ``start`` token offset.
- ``part-*.svb``: a header (``HEADER_FORMAT``), the document ids and lengths as 64-bit integers, then the control
  bytes and data bytes (see ``stream_vbyte``) of the token ranks. All numbers are little-endian.

Each task attempt writes to unique file names, and only files from committed attempts are added to the index.
The directory must be on a file system that both Spark and PyArrow can access from every executor.
"""

import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import materialize
from clonetally.llm import stream_vbyte
from clonetally.llm.ordering import with_exclusive_prefix_sum
from clonetally.llm.tokenizing import CACHE_BYTES, EncoderCache, TextEncoder
from clonetally.llm.words import lengths_to_offsets, chunk_by_size, iter_text_slices
from clonetally.sources.filesystem import Folder

MAGIC = b"TOKSVB01"
# Magic bytes, document count, and number of documents with a null id (these are stored first).
HEADER_FORMAT = "<8sQQ"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
FILE_BYTES = 32 * 1024 * 1024
TOKENS_PER_BATCH = 2**18


def _to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive sequences of lengths ``counts`` and return each as a binary value."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(counts) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _tokenize(
    docs: DataFrame, encoder_cache: EncoderCache, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Return one row per document (``doc_id``, binary ``ids``), plus one row of token ``frequencies`` per task."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.binary(), "frequencies": pa.list_(pa.int64())}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_cache.get()
        frequencies = np.zeros(0, np.int64)
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids.astype(id_type), np.cumsum(counts), end_id)
                frequencies, prev_frequencies = (
                    np.bincount(ids, minlength=len(frequencies)),
                    frequencies,
                )
                frequencies[: len(prev_frequencies)] += prev_frequencies
                doc_ids = batch["doc_id"].slice(offset, len(texts))
                offset = offset + len(texts)
                yield pa.record_batch(
                    [doc_ids, _to_binary_array(ids, counts + 1), [None] * len(texts)],
                    schema,
                )
        yield pa.record_batch([[None], [None], [frequencies]], schema)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition, "doc_id bigint, ids binary, frequencies array<bigint>"
    )


def _rank_ids(tokenized_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Return all token ids sorted by descending frequency, breaking ties by ascending id."""
    totals = (
        tokenized_df.select(F.posexplode("frequencies"))
        .filter("col > 0")
        .groupBy("pos")
        .sum("col")
        .toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.argsort(-frequencies, kind="stable")


def _write_parts(
    sorted_df: DataFrame,
    uri: str,
    id_of_rank: np.ndarray,
    id_type: np.dtype,
    file_bytes: int,
) -> DataFrame:
    """Write each partition's documents to files of about ``file_bytes``, and return one metadata row per file."""
    rank_of_id = np.argsort(id_of_rank).astype(np.uint32)

    def encode_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """For each chunk of documents, yield the null id count and one array per file section."""
        for batch in batches:
            counts = (
                pc.binary_length(batch["ids"]).to_numpy().astype("<i8")
                // id_type.itemsize
            )
            for rows in chunk_by_size(counts, TOKENS_PER_BATCH):
                doc_ids = batch["doc_id"][rows]
                ids = np.frombuffer(b"".join(batch["ids"][rows].to_pylist()), id_type)
                encoded = stream_vbyte.encode(rank_of_id[ids], counts[rows])
                yield doc_ids.null_count, [
                    doc_ids.fill_null(0).to_numpy().astype("<i8"),
                    counts[rows],
                    *encoded,
                ]

    def write_file(
        part_no: int, n_null_ids: int, chunks: list[list[np.ndarray]]
    ) -> pa.RecordBatch:
        task = TaskContext.get()
        file_name = (
            f"part-{task.partitionId():06d}-{part_no:04d}-{task.taskAttemptId()}.svb"
        )
        counts = np.concatenate([chunk[1] for chunk in chunks])
        fs, file_path = _resolve_filesystem(f"{uri}/{file_name}")
        with fs.open_output_stream(file_path) as stream:
            stream.write(struct.pack(HEADER_FORMAT, MAGIC, len(counts), n_null_ids))
            stream.writelines(array for section in zip(*chunks) for array in section)
        row = {"task_no": task.partitionId(), "part_no": part_no, "file": file_name}
        return pa.RecordBatch.from_pylist(
            [{**row, "n_docs": len(counts), "n_tokens": counts.sum()}]
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_no, n_null_ids, chunks, n_bytes = 0, 0, [], 0
        for chunk_null_count, chunk in encode_chunks(batches):
            chunks.append(chunk)
            n_null_ids = n_null_ids + chunk_null_count
            n_bytes = n_bytes + sum(array.nbytes for array in chunk)
            if n_bytes >= file_bytes:
                yield write_file(part_no, n_null_ids, chunks)
                part_no = part_no + 1
                n_null_ids = 0
                chunks = []
                n_bytes = 0
        if chunks:
            yield write_file(part_no, n_null_ids, chunks)

    return sorted_df.mapInArrow(
        write_partition,
        "task_no bigint, part_no bigint, file string, n_docs bigint, n_tokens bigint",
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    file_bytes: int = FILE_BYTES,
    cache_bytes: int = CACHE_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the results to a new directory, sorted by ``doc_id``.

    ``by_word`` selects the faster ``WordEncoder``, which requires a compatible tokenizer; each Python worker then
    caches up to about ``cache_bytes`` of encoded words. A null or empty text produces only ``end_id``, and invalid
    UTF-8 is replaced. Null ids sort first; rows with duplicate ids are all written, ordered by the hash of their
    tokens. Empty input produces a directory with no part files. Only ``doc_id`` and ``text`` are read.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = 1 + max(
        end_id, *TextEncoder(tokenizer_json).tokenizer.get_vocab().values()
    )
    id_type = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    folder = Folder(docs.sparkSession, path)
    folder.create()
    encoder_cache = EncoderCache(
        docs.sparkSession.sparkContext, tokenizer_json, by_word, cache_bytes
    )
    tokenized_df = materialize(
        _tokenize(docs, encoder_cache, end_id, id_type), compression="zstd"
    )
    encoder_cache.release()
    id_of_rank = _rank_ids(tokenized_df, vocab_size)
    doc_tokens_df = tokenized_df.filter("ids IS NOT NULL").select(
        "doc_id", "ids", F.xxhash64("ids").alias("tie")
    )
    sorted_df = doc_tokens_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    parts_df = materialize(
        _write_parts(sorted_df, folder.uri, id_of_rank, id_type, file_bytes)
    )
    index_df = with_exclusive_prefix_sum(
        parts_df, "start", F.col("n_tokens"), [], ["task_no", "part_no"]
    )
    index_df.select("file", "start", "n_docs", "n_tokens").write.parquet(
        f"{folder.path}/index"
    )
    folder.write_json(
        "format.json",
        {"magic": MAGIC.decode(), "end_id": end_id, "id_of_rank": id_of_rank.tolist()},
    )


def read_part(
    content: bytes, id_of_rank: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Decode one part file in chunks, yielding document ids, token counts and concatenated token ids."""
    magic, n_docs, n_null_ids = struct.unpack_from(HEADER_FORMAT, content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    doc_ids, counts = np.frombuffer(content, "<i8", 2 * n_docs, HEADER_BYTES).reshape(
        2, -1
    )
    doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
    control_offsets = lengths_to_offsets(stream_vbyte.count_control_bytes(counts))
    controls, data = np.split(
        np.frombuffer(content, np.uint8, offset=HEADER_BYTES + 16 * n_docs),
        control_offsets[-1:],
    )
    for rows in chunk_by_size(counts, TOKENS_PER_BATCH):
        control = controls[control_offsets[rows.start] : control_offsets[rows.stop]]
        encoded, data = np.split(
            data, [stream_vbyte.DATA_BYTES[control].sum(dtype=np.int64)]
        )
        yield doc_ids[rows], counts[rows], id_of_rank[
            stream_vbyte.decode(control, encoded, counts[rows])
        ]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, and ``ids`` as little-endian uint32."""
    folder = Folder(spark, path)
    uri = folder.uri
    id_of_rank = np.array(folder.read_json("format.json")["id_of_rank"], "<u4")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            fs, file_path = _resolve_filesystem(f"{uri}/{part['file']}")
            with fs.open_input_file(file_path) as stream:
                content, start = stream.read(), part["start"]
            for doc_ids, counts, ids in read_part(content, id_of_rank):
                *starts, start = start + lengths_to_offsets(counts)
                yield pa.record_batch(
                    [doc_ids, starts, _to_binary_array(ids, counts)],
                    ["doc_id", "start", "ids"],
                )

    index_df = spark.read.parquet(f"{folder.path}/index")
    file_per_task_df = index_df.repartitionByRange(max(1, index_df.count()), "start")
    return file_per_task_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )
