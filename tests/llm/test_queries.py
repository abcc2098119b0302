"""Test the corpus queries on the provided datasets and the pipeline on a corpus with injected defects."""

import hashlib
import random
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clonetally.execution import materialize
from clonetally.llm import queries
from clonetally.llm.corpus import get_training_labels
from clonetally.llm.line_labels import label_page_lines
from clonetally.llm.line_quality import apply_quality_rules
from tests.helpers import assert_same_rows, collect_rows, session_with
from tests.llm import test_line_quality, test_sharding, test_simhash, test_whitening
from tests.llm.test_token_files import tokenizer_file
from tests.llm.texts import (
    documents,
    random_low_quality_text,
    with_doc_ids,
    edge_case_rows,
    random_prose,
)
from tests.models import group_by_key, table

SCORE_COLUMNS = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
LEADING_COLUMNS = {
    "benchmark_overlap": (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    "quality_rules": (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    "near_duplicate_groups": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "shard_placement": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    "quality_scores": SCORE_COLUMNS,
    "toxicity_scores": SCORE_COLUMNS,
    "token_file_contents": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "secret_spans": "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    "source_mixture": "doc_id:bigint,text:string",
    "pseudonymised_texts": "doc_id:bigint,text:string,n_replaced:bigint",
    "best_matching_documents": "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
    "similar_document_groups": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "whitened_embeddings": (
        "vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,identity_error:double"
    ),
}
SQL = {
    "benchmark_overlap": queries.BENCHMARK_OVERLAP_SQL,
    "best_matching_documents": queries.BEST_MATCHING_DOCUMENTS_SQL,
    "similar_document_groups": queries.SIMILAR_DOCUMENT_GROUPS_SQL,
}


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module", params=["sf0.01", "odd", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "empty":
        path = tmp_path_factory.mktemp("empty_corpus")
        for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
            pq.write_table(
                pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")[:0],
                path / f"{name}.parquet",
            )
        return str(path)
    if request.param == "odd" and not Path(data_dir("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(folder):
    return dict(sorted((row.doc_id, row.text) for row in table(folder, "documents")))


@pytest.fixture(scope="module")
def answer(spark, folder):
    """Yield a function mapping a query name to its sorted rows. Queries run concurrently as they mostly wait."""

    def run_query(name):
        df = getattr(queries, name)(
            session_with(spark, {queries.SECRET_CONFIG_KEY: "made up for the test"}),
            folder,
        )
        assert df.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[name]}")
        return sorted(df.collect(), key=lambda row: row[0] or 0)

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in LEADING_COLUMNS}
        yield lambda name: futures[name].result()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(answer, folder, name):
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {view} AS SELECT * FROM '{folder}/{view}.parquet'"
            )
        assert_same_rows(answer(name), conn.sql(SQL[name]).fetchall())


def test_whitened_embeddings(answer, folder):
    rows = [(row.vec_id, row.embedding) for row in table(folder, "embeddings")]
    test_whitening.assert_whitened(map(tuple, answer("whitened_embeddings")), rows)


def test_quality_rules(answer, folder, texts):
    rows = answer("quality_rules")
    quality_labels = {row.doc_id: row.quality for row in table(folder, "labels")}
    assert [row[1:6] for row in rows] == list(
        map(test_line_quality.counts, texts.values())
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        labeled_rows = [
            row
            for row in rows
            if not row.base_failed and quality_labels.get(row.doc_id) == label
        ]
        assert (
            not texts
            or np.mean([row.kept == label for row in labeled_rows]) > min_recall
        )


def test_near_duplicate_groups(answer, texts):
    groups = test_simhash.brute_force(list(texts.items()))
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(answer("near_duplicate_groups"), expected)


def test_shard_placement(answer, texts):
    rows = answer("shard_placement")
    assert [(row.doc_id, row.law, row.grown_shard) for row in rows] == [
        (doc_id, "bytes", None) for doc_id in texts
    ]
    test_sharding.assert_valid_sharding(
        [(texts[row.doc_id], row.shard, row.slot) for row in rows], 16
    )


@pytest.mark.parametrize(
    "name, label, cut",
    [("quality_scores", "quality", 0.3), ("toxicity_scores", "toxic", 0.5)],
)
def test_scores_predict_held_out_labels(answer, folder, texts, name, label, cut):
    rows = answer(name)
    true_labels = {row.doc_id: getattr(row, label) for row in table(folder, "labels")}
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in texts
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= cut) for row in rows
    )
    negatives, positives = (
        [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row[0]) == value
        ]
        for value in (0, 1)
    )
    assert (
        not texts
        or np.mean(negatives) < 0.1
        and np.mean(positives) > (0.95 if label == "quality" else 0.6)
    )


@pytest.mark.parametrize(
    "name, label", [("quality_scores", "quality"), ("toxicity_scores", "toxic")]
)
def test_held_out_recall_reaches_90_percent_with_more_training_data(
    spark, data_dir, name, label
):
    true_labels = {
        row.doc_id: getattr(row, label) for row in table(data_dir("sf0.1"), "labels")
    }
    rows = collect_rows(
        getattr(queries, name)(spark, data_dir("sf0.1"))
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    negatives, positives = (
        [predicted for doc_id, predicted in rows if true_labels.get(doc_id) == value]
        for value in (0, 1)
    )
    assert np.mean(negatives) < 0.02 and np.mean(positives) >= 0.9


def test_line_model_detects_boilerplate_in_held_out_pages_and_in_documents(
    spark, data_dir, monkeypatch
):
    models, original_fit = [], queries.fit_line_model
    monkeypatch.setattr(
        queries,
        "fit_line_model",
        lambda examples: models.append(original_fit(examples)) or models[0],
    )
    doc_predictions_df = queries.quality_rules(spark, data_dir("sf0.1")).select(
        "doc_id", "is_content"
    )
    pages_df = spark.read.parquet(f"{data_dir('sf0.1')}/pages.parquet")
    held_out_df = label_page_lines(
        pages_df.join(
            queries.sample_by_id(pages_df, "page_id", 2000), "page_id", "left_anti"
        )
    )
    page_predictions_df = apply_quality_rules(
        materialize(held_out_df.withColumnRenamed("is_content", "truth")), models[0]
    )
    lines_by_page = [
        list(zip(text.split("\n"), *labels))
        for text, *labels in collect_rows(
            page_predictions_df["text", "truth", "is_content"]
        )
    ]
    lines = [line for page in lines_by_page for line in page]
    ad_lines = {line for line, label, _ in lines if not label and " " in line}
    assert np.mean([not predicted for _, label, predicted in lines if not label]) >= 0.9
    lines_by_doc = {
        row.doc_id: (row.text or "").split("\n")
        for row in table(data_dir("sf0.1"), "documents")
    }
    ad_predictions = [
        predicted
        for doc_id, predictions in collect_rows(doc_predictions_df)
        for line, predicted in zip(lines_by_doc[doc_id], predictions)
        if line in ad_lines
    ]
    assert np.mean(ad_predictions) < 0.1
    # Articles also contain junk, ads and duplicate lines, so only lines from high-quality documents are known content.
    high_quality_docs = [
        lines_by_doc[row.doc_id]
        for row in table(data_dir("sf0.1"), "labels")
        if row.quality == 1
    ]
    content_lines = {
        line
        for doc_lines in high_quality_docs
        for line in doc_lines
        if doc_lines.count(line) == 1
    } - ad_lines
    first_occurrences = [
        occurrences[0]
        for page in lines_by_page
        for occurrences in group_by_key(page, lambda row: row[0]).values()
    ]
    assert (
        np.mean(
            [
                predicted
                for line, label, predicted in first_occurrences
                if label and line in content_lines
            ]
        )
        >= 0.95
    )


def test_training_labels_exclude_held_out_documents(spark):
    labels_df = spark.range(200).selectExpr(
        "id AS doc_id", "if(id < 190, id % 2, NULL) AS toxic"
    )
    assert_same_rows(
        get_training_labels(labels_df, "toxic"),
        [(doc_id, doc_id % 2) for doc_id in range(190) if not is_held_out(doc_id)],
    )


def test_token_file_contents(answer, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts.values()
    ]
    offsets = accumulate(map(len, ids), initial=0)
    assert_same_rows(
        answer("token_file_contents"),
        zip(texts, offsets, map(len, ids), map(zlib.crc32, ids)),
    )


def test_source_mixture(answer, texts):
    rows = answer("source_mixture")
    total_words = sum(len((text or "").split()) for text in texts.values())
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert (
        0.9 * total_words
        <= sum(len((row.text or "").split()) for row in rows)
        <= total_words
    )


def test_pseudonymised_texts(answer, texts):
    rows = answer("pseudonymised_texts")
    assert any(row.n_replaced for row in rows) == bool(texts)
    for row, text in zip(rows, texts.values(), strict=True):
        assert (row.text != text) == (row.n_replaced > 0) and len(
            row.text or ""
        ) == len(text or "")


def write_tables(spark, folder, doc_rows, label_rows, benchmark_rows):
    source = F.expr(
        "CASE WHEN doc_id % 10 < 8 THEN 'web' WHEN doc_id % 10 = 8 THEN 'books' END"
    )
    documents(spark, doc_rows).withColumn("source", source).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(label_rows, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_prose(rng, rng.randint(50, 400)) for _ in range(300)]
    benchmark_text = random_prose(rng, 24)
    contaminated_texts = [f"{random_prose(rng, 99)} {benchmark_text}" for _ in range(5)]
    low_quality_texts = [random_low_quality_text(rng, 150) for _ in range(100)]
    rows = [
        *with_doc_ids(
            [*clean_texts, *contaminated_texts, *clean_texts[:20], *low_quality_texts]
        ),
        *edge_case_rows(),
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 325)) for doc_id in range(425)],
        [(1, benchmark_text)],
    )
    stage_dfs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:5])
    _, filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        [row[0] for row in collect_rows(df.select("doc_id"))] for df in stage_dfs
    )
    for doc_ids, expected_count in (
        (filtered_ids, 325),
        (deduplicated_ids, 305),
        (decontaminated_ids, 300),
    ):
        assert sorted(
            doc_id for doc_id in doc_ids if doc_id is not None and doc_id >= -3
        ) == list(range(expected_count))
    assert (
        filtered_ids.count(-8),
        deduplicated_ids.count(-8),
        decontaminated_ids.count(None),
    ) == (3, 2, 1)
    assert set(mixed_ids) < set(decontaminated_ids) and mixed_ids.count(8) > 1
    assert sorted(sharded_ids, key=str) == sorted(mixed_ids, key=str)
    assert -6 in decontaminated_ids
    test_sharding.assert_valid_sharding(
        collect_rows(stage_dfs[-1].select("text", "shard", "slot")),
        16,
        interleaved=True,
    )


def test_pipeline_spreads_document_epochs_and_keeps_only_final_checkpoint(
    spark, tmp_path
):
    rng = random.Random(2)
    write_tables(
        spark,
        tmp_path,
        with_doc_ids(random_prose(rng, 60) for _ in range(2000)),
        [],
        [],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "clonetally"
    existing_checkpoints = set(checkpoint_dir.glob("*"))
    assignments = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "slot")
    )
    gaps = [
        np.diff(sorted(slot for _, slot in rows))
        for rows in group_by_key(assignments, lambda row: row[0]).values()
    ]
    assert np.median(np.concatenate(gaps)) > len(assignments) / 16 / 4
    assert len(set(checkpoint_dir.glob("*")) - existing_checkpoints) == 1


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert (
        collect_rows(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "shard", "slot")
        )
        == []
    )
