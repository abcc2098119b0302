"""Tests for the FASTQ and FASTA data source, using synthetic files, some deliberately corrupted."""

import gzip
import random
from itertools import zip_longest

import pyarrow as pa
import pytest
from pyspark import TaskContext

from clonetally.execution import run_concurrently
from clonetally.sources import block_gzip, sequence_source
from clonetally.sources.fastq_files import read_fastq, read_fastq_pairs
from clonetally.sources.results import fasta_output, fastq_output
from clonetally.sources.sample_sheet import find_read_files
from clonetally.sources.sequence_files import read_fasta
from clonetally.sources.sequence_source import (
    SequenceWriter,
    PartsCommitMessage,
    register_sequence_source,
)
from clonetally.sources.tables import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    plan_nodes,
    random_bases,
    session_with,
    read_part_files,
)
from tests.lab_files import write_fastq

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "37",
    "spark.sql.files.openCostInBytes": "1",
}


def make_read_files_df(spark, *samples):
    rows = [
        (f"s{i}", *(path and str(path) for path in paths), None)
        for i, paths in enumerate(samples)
    ]
    return find_read_files(spark.createDataFrame(rows, SCHEMAS["sample_sheet"]))


def read_sample_records(spark, r1_path, r2_path=None):
    return read_fastq(make_read_files_df(spark, (r1_path, r2_path))).select(
        "mate", "record_no", "title", "seq", "qual"
    )


def test_fastq_record_numbers_are_preserved_across_splits(spark, tmp_path):
    records = [
        (f"@r{i} é", "ACGT"[: i % 5], "@+@I"[i % 2 :][: i % 5]) for i in range(1, 40)
    ]
    text = "".join(
        f"{title}\r\n{seq} \n+\n{qual}\n" for title, seq, qual in records
    ).encode()
    plain_path = tmp_path / "a [1] 4°C%20.fastq"
    gzip_path = tmp_path / "b,c.fastq.gz"
    plain_path.write_bytes(text[:-1])
    gzip_path.write_bytes(gzip.compress(text[:100]) + gzip.compress(text[100:]))
    session = session_with(spark, TINY_SPLITS_CONF)
    records_df = read_sample_records(session, plain_path, gzip_path)
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        records_df,
        [(mate, i, *record) for mate in (1, 2) for i, record in enumerate(records, 1)],
    )


@pytest.mark.parametrize("split", ["900", "3k", "128MB"])
def test_mates_are_paired_across_files_of_different_sizes(
    spark, tmp_path, monkeypatch, split
):
    monkeypatch.setattr(sequence_source, "CHUNK_BYTES", 50)
    generator = random.Random(1)
    samples = []
    expected = []
    layouts = [
        (60, 60, ""),
        (70, 25, ""),
        (20, 65, ""),
        (0, 30, ""),
        (40, 40, ".gz"),
        (30, None, ""),
        (0, 0, ".gz"),
    ]
    for i, (*sizes, suffix) in enumerate(layouts):
        seqs = [
            [
                random_bases(generator, generator.choice([0, 9, 30, 30, 300]))
                for _ in range(n or 0)
            ]
            for n in sizes
        ]
        r1_path = write_fastq(tmp_path / f"{i}a", seqs[0])
        r2_path = write_fastq(tmp_path / f"{i}b{suffix}", seqs[1])
        samples.append((r1_path, None if sizes[1] is None else r2_path))
        expected += [
            (f"s{i}", record_no, *mates)
            for record_no, mates in enumerate(zip_longest(*seqs), 1)
        ]
    pairs_df = read_fastq_pairs(
        make_read_files_df(
            session_with(spark, {"spark.sql.files.maxPartitionBytes": split}), *samples
        )
    )
    assert_same_rows(
        pairs_df.select("sample_id", "record_no", "seq1", "seq2"), expected
    )


@pytest.mark.parametrize(
    "name, pack", [("a.fastq", bytes), ("a.fastq.gz", gzip.compress)]
)
@pytest.mark.parametrize(
    "damaged", [b"@b\nAC\n-\nII\n", b"@b\nAC\n+\n", b"\n", b"@b\nA\xff\n+\nII\n"]
)
def test_malformed_fastq_record_fails_job(spark, tmp_path, damaged, name, pack):
    (tmp_path / name).write_bytes(pack(b"@a\nAC\n+\nII\n" + damaged))
    with pytest.raises(Exception, match="malformed FASTQ record 2 in .*a.fastq"):
        read_sample_records(
            session_with(spark, {"spark.sql.files.maxPartitionBytes": "8"}),
            tmp_path / name,
        ).count()


def test_truncated_gzip_file_fails_job(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"@a\nAC\n+\nII\n" * 9)[:-6])
    with pytest.raises(Exception, match="a.gz cannot be unpacked"):
        read_sample_records(spark, tmp_path / "a.gz").count()


def test_uncompressed_files_use_one_parallel_scan_and_only_large_gzip_is_repartitioned(
    spark, tmp_path
):
    generator = random.Random(1)
    seqs = [random_bases(generator, 100) for _ in range(3000)]
    session = session_with(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    r1_path, r2_path, gzip_path = (
        write_fastq(tmp_path / name, seqs)
        for name in ("a.fastq", "b.fastq", "c.fastq.gz")
    )
    pairs_df = read_fastq_pairs(make_read_files_df(session, (r1_path, r2_path)))
    records_df = read_sample_records(session, r1_path, gzip_path)
    assert (
        plan_nodes(pairs_df)
        == plan_nodes(records_df.filter("mate = 1"))
        == ["Project", "BatchScan"]
    )
    assert pairs_df.selectExpr("spark_partition_id()").distinct().count() > 10
    assert plan_nodes(records_df).count("Exchange") == 1
    assert_same_rows(
        records_df.select("record_no", "seq"), 2 * list(enumerate(seqs, 1))
    )


def compress_block_gzip(text, text_bytes=700):
    return b"".join(block_gzip.pack([text], text_bytes))


def write_compressed_fastq(path, seqs, compress):
    path.write_bytes(compress(write_fastq(path.with_suffix(""), seqs).read_bytes()))
    return path


def compress_with_fake_block_header(text):
    """Yield BGZF data with the bytes of an empty block stored uncompressed in every FASTQ separator line."""
    for record in text.split(b"@read")[1:]:
        head, tail = record.split(b"\n+")
        fake_block = block_gzip._compress_block(b"")
        body = gzip.compress(fake_block, 0)[10:]
        stored_block = (
            block_gzip.BGZF_HEADER + (len(body) + 17).to_bytes(2, "little") + body
        )
        yield block_gzip._compress_block(
            b"@read" + head + b"\n+"
        ) + stored_block + block_gzip._compress_block(tail)


COMPRESSION_CASES = {
    "blocks": compress_block_gzip,
    "blocks larger than a split": lambda text: compress_block_gzip(text, 30_000),
    "no last line feed": lambda text: compress_block_gzip(text[:-1]),
    "two files end to end": lambda text: compress_block_gzip(text[:5001])
    + compress_block_gzip(text[5001:], 90),
    "blocks, then solid": lambda text: compress_block_gzip(text[:9000])
    + gzip.compress(text[9000:]),
    "solid, then blocks": lambda text: gzip.compress(text[:50])
    + compress_block_gzip(text[50:]),
    "solid amid blocks": lambda text: compress_block_gzip(text[:900])
    + gzip.compress(text[900:9000])
    + compress_block_gzip(text[9000:]),
}


@pytest.mark.parametrize("size", [0, 1, block_gzip.MAX_UNCOMPRESSED_BYTES, 200_000])
def test_block_gzip_is_valid_gzip_with_block_sizes_in_headers(size):
    text = random.Random(1).randbytes(size)
    blocks = list(block_gzip.pack([text[:7], pa.py_buffer(text[7:])]))
    assert gzip.decompress(b"".join(blocks)) == text
    assert all(
        int.from_bytes(block[16:18], "little") + 1 == len(block) for block in blocks
    )
    assert (
        blocks[-1].hex() == "1f8b08040000000000ff0600424302001b0003000000000000000000"
    )


def test_line_count_from_fake_header_is_not_contiguous_with_previous_split():
    data = b"".join(compress_with_fake_block_header(b"@read1\nAC\n+\nII\n" * 3))
    file, contiguous_flags = pa.BufferReader(data), []
    for offset in range(1, len(data)):
        before = block_gzip.count_line_feeds(file, 0, offset)
        after = block_gzip.count_line_feeds(file, offset, len(data))
        contiguous_flags.append(after is not None and after[0] == before[1])
        assert not contiguous_flags[-1] or before[2] + after[2] == 12
    assert set(contiguous_flags) == {True, False}


def test_mates_are_paired_for_every_compression_layout(spark, tmp_path):
    generator = random.Random(1)
    samples = []
    expected = []
    for i, compress in enumerate(COMPRESSION_CASES.values()):
        lengths = [
            [*generator.choices([0, 30, 150], k=n), 5] for n in (200, 170 + 9 * i)
        ]
        seqs = [
            [random_bases(generator, length) for length in mate_lengths]
            for mate_lengths in lengths
        ]
        r1_path = write_compressed_fastq(tmp_path / f"{i}a.gz", seqs[0], compress)
        r2_path = write_compressed_fastq(
            tmp_path / f"{i}b.gz", seqs[1], compress_block_gzip
        )
        samples.append((r1_path, r2_path if i % 2 else r2_path.with_suffix("")))
        expected += [
            (f"s{i}", record_no, *mates)
            for record_no, mates in enumerate(zip_longest(*seqs), 1)
        ]
    pairs_df = read_fastq_pairs(
        make_read_files_df(
            session_with(spark, {"spark.sql.files.maxPartitionBytes": "12k"}), *samples
        )
    )
    assert_same_rows(
        pairs_df.select("sample_id", "record_no", "seq1", "seq2"), expected
    )


def test_paired_block_gzip_files_use_one_parallel_scan(spark, tmp_path):
    generator = random.Random(1)
    seqs = [random_bases(generator, 100) for _ in range(3000)]
    session = session_with(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    pairs_df = read_fastq_pairs(
        make_read_files_df(
            session,
            [
                write_compressed_fastq(
                    tmp_path / f"{mate}.gz", seqs, compress_block_gzip
                )
                for mate in "12"
            ],
        )
    )
    assert plan_nodes(pairs_df) == ["Project", "BatchScan"]
    partition_sizes = [
        n
        for _, n in pairs_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == len(seqs) and max(partition_sizes) < len(seqs) / 5


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-99], lambda data: data[:4000] + b"\0\0\0" + data[4003:]],
)
def test_corrupt_block_fails_job(spark, tmp_path, damage):
    generator = random.Random(1)
    seqs = [random_bases(generator, 50) for _ in range(300)]
    path = write_compressed_fastq(
        tmp_path / "a.gz", seqs, lambda text: damage(compress_block_gzip(text))
    )
    with pytest.raises(Exception, match="a.gz cannot be unpacked"):
        read_sample_records(
            session_with(spark, {"spark.sql.files.maxPartitionBytes": "12k"}), path
        ).count()


@pytest.mark.parametrize("ending", ["", ".gz"])
def test_sequences_round_trip_through_standard_format_part_files(
    spark, tmp_path, ending
):
    rows = [("s", "r1 first", "ACGT", "@+II"), ("s", "r2", "", "")]
    rows += [("a/b é", "@", ">A", "++"), ("x" * 300, "r", "A", "I")]
    reads_df = spark.createDataFrame(
        rows, "sample_id string, name string, seq string, qual string"
    )
    for file_format, make_output, n_columns in (
        ("fastq", fastq_output, 4),
        ("fasta", fasta_output, 3),
    ):
        output = make_output(reads_df, "name", gzip=bool(ending))
        assert_same_rows(
            output.write(f"{tmp_path}/{file_format}").read(spark),
            [row[:n_columns] for row in rows],
        )
        names = {file.name for file in (tmp_path / file_format).glob("sample=*/*")}
        assert names and all(name.endswith(f".{file_format}{ending}") for name in names)
    part_file = next(tmp_path.glob("fastq/sample=s/part-*"))
    assert part_file.read_bytes().startswith(block_gzip.BGZF_HEADER if ending else b"@")
    written_df = read_sample_records(spark, part_file)
    assert_same_rows(
        written_df.select("title", "seq", "qual"),
        [("@" + row[1], *row[2:]) for row in rows[:2]],
    )
    assert_same_rows(
        read_fasta(spark, f"{tmp_path}/fasta/sample=s").drop("file_path"),
        [("r1", "ACGT"), ("r2", "")],
    )
    with pytest.raises(Exception, match="already exists"):
        output.write(f"{tmp_path}/fasta")


def test_source_registration_is_thread_safe(spark):
    session = spark.newSession()
    assert (
        run_concurrently(session, *[lambda: register_sequence_source(session)] * 8)
        == ["sequences"] * 8
    )


def write_with_failures(spark, path, failing_attempts):
    """Write 60 records from each of four tasks; the last fails after 50 on its first ``failing_attempts`` attempts."""

    def generate_records(batches):
        task_context = TaskContext.get()
        for row_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            if row_id == 230 and task_context.attemptNumber() < failing_attempts:
                raise OSError("a failure made up for the test")
            yield pa.record_batch(
                {
                    "folder": [f"lane={row_id // 10 % 2}"],
                    "name": [str(row_id)],
                    "seq": ["ACGT" * 20_000],
                }
            )

    session = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    records_df = session.range(0, 240, 1, 4).mapInArrow(
        generate_records, "folder string, name string, seq string"
    )
    records_df.write.format(register_sequence_source(session)).mode("append").save(
        path.as_uri(), kind="fasta", gzip=False
    )


def test_failed_write_commits_nothing_and_task_retry_adds_no_duplicates(
    spark, tmp_path
):
    with pytest.raises(Exception, match="made up for the test"):
        write_with_failures(spark, tmp_path, failing_attempts=9)
    assert not [*tmp_path.rglob("part-*"), *tmp_path.glob("_SUCCESS")]
    write_with_failures(spark, tmp_path, failing_attempts=1)
    assert sorted(
        int(title[1:]) for title in read_part_files(tmp_path).splitlines()[::2]
    ) == list(range(240))


def test_partial_commit_failure_rolls_back_part_files(tmp_path):
    writer = SequenceWriter(tmp_path.as_uri(), "fasta", packed=False)
    (tmp_path / writer._hidden).mkdir()
    (tmp_path / writer._hidden / "draft").write_text(">a\nA\n")
    with pytest.raises(OSError):
        writer.commit(
            [
                PartsCommitMessage(
                    [("draft", "s/part-0.fasta"), ("lost", "s/part-1.fasta")]
                )
            ]
        )
    writer.abort([])
    assert not [file for file in tmp_path.rglob("*") if file.is_file()]
