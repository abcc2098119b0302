"""Test that token files round-trip losslessly."""

import os
import random
import subprocess
import sys
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from clonetally.llm import stream_vbyte, tokenizing
from clonetally.llm.token_files import read_token_files, write_token_files
from clonetally.sources.filesystem import Folder
from tests.helpers import assert_same_rows, collect_rows, session_with
from tests.llm.texts import documents, with_doc_ids, edge_case_rows, random_prose

TEXT_FRAGMENTS = [
    *"aB'sΣİ9.!=< \n\x1c ̸́😀",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_file("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    return tokenizing.WordEncoder(
        tokenizer_json, cache_bytes=2000
    ), tokenizing.TextEncoder(tokenizer_json)


def test_stream_vbyte_control_and_data_byte_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([5])
    )
    assert control.tolist() == [0b11_10_01_00, 0] and data.tolist() == [
        *range(1, 12),
        0,
        0,
        0,
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [0, 255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**32 - 1]
            ),
            max_size=9,
        )
    )
)
def test_stream_vbyte_round_trips_all_byte_widths(sequences):
    values = np.array(sum(sequences, []), np.uint32)
    counts = np.array(list(map(len, sequences)), int)
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(values, counts), counts).tolist()
        == values.tolist()
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=5
    )
)
def test_cached_word_encoder_matches_text_encoder(encoders, texts):
    word_encoding, text_encoding = (
        [array.tolist() for array in encoder.encode(pa.array(texts, pa.string()))]
        for encoder in encoders
    )
    assert word_encoding == text_encoding


def test_worker_reuses_encoder_with_bounded_cache(spark):
    tokenizer_json = Path(tokenizer_file("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    cache = tokenizing.EncoderCache(
        spark.sparkContext, tokenizer_json, by_word=True, cache_bytes=2000
    )
    for i in range(200):
        cache.get().encode(pa.array([f"word{i}"]))
        assert 0 < len(cache.get()._memory) <= 2000 // tokenizing.BYTES_PER_ENTRY + 1
    cache.release()


def test_encoders_unpickle_on_worker_without_package_installed():
    worker_script = "import pickle, sys; sys.modules['clonetally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(tokenizing.EncoderCache),
        check=True,
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, name, by_word
):
    rng = random.Random(1)
    path = f"{tmp_path}/token files"
    rows = [
        *with_doc_ids(random_prose(rng, rng.randint(0, 3000)) for _ in range(60)),
        *edge_case_rows(),
    ]
    session = session_with(spark, {"spark.sql.adaptive.enabled": "false"})
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    write_token_files(
        documents(session, rows),
        path,
        tokenizer_file(name),
        1,
        by_word,
        file_bytes=20_000,
    )
    assert len(list(Path(path).glob("*.svb"))) > 4
    Path(path, "part-000000-0000-999.svb").write_bytes(b"left by a lost executor")

    stored_rows = sorted(
        collect_rows(read_token_files(spark, path)), key=lambda row: row[1]
    )
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, _, ids in stored_rows
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert_same_rows(actual, expected)
    assert [row[0] for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row[1] for row in stored_rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]
    frequencies = Counter(token for _, ids in actual for token in ids)
    ranked_tokens = Folder(spark, path).read_json("format.json")["id_of_rank"]
    assert ranked_tokens == sorted(
        ranked_tokens, key=lambda token: (-frequencies[token], token)
    )


def test_empty_input_writes_readable_output_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        f"{tmp_path}/out",
        tokenizer_file("word_bpe_49k.json"),
        1,
    )
    write_token_files(*args)
    assert collect_rows(read_token_files(spark, f"{tmp_path}/out")) == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
