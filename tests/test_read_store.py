"""Tests for reloading samples into the read store and running the pipeline from stored pairs."""

import pytest

from clonetally.operators import pairs as pairing
from clonetally.operators.samples import can_run, check_samples
from clonetally.params import RunParams
from clonetally.plans.outcomes import pair_outcomes, search_outcomes
from clonetally.plans.read_store import ReadStore
from clonetally.plans.runs import RunInputs
from clonetally.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows, plan_nodes, collect_rows, session_with
from tests.models import reads


def records(spark, *record_specs):
    rows = [
        (sample, mate, record_no, f"r{mate}", None, seq, "II", None)
        for sample, mate, record_no, seq in record_specs
    ]
    return spark.createDataFrame(rows, SCHEMAS["fastq_records"])


@pytest.fixture(scope="module")
def inputs(spark, data_dir, tmp_path_factory):
    table_names = "sample_sheet", "constructs", "fastq_records"
    sheet_df, constructs_df, records_df = (
        read_table(spark, data_dir("built"), name) for name in table_names
    )
    store = ReadStore(spark, tmp_path_factory.mktemp("store"))
    store.load_records(records_df)
    return RunInputs.from_store(sheet_df, constructs_df, store)


def test_reloading_sample_overwrites_only_that_sample(spark, tmp_path):
    store = ReadStore(spark, tmp_path)
    assert not store.exists() and collect_rows(store.pairs()) == []
    store.load_records(
        records(
            spark,
            ("a", 1, 1, "AA"),
            ("a", 1, 2, "CC"),
            ("b", 1, 1, "GG"),
            ("b", 2, 1, "T"),
        )
    )
    mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("sample=b/*")}
    versions = set(collect_rows(store.files()))
    report = store.load_records(
        records(spark, ("a", 2, 1, "ac"), ("a", 3, 5, "AA"), ("b", 0, 1, "AA"))
    )
    stored_df = store.pairs().select("sample_id", "record_no", "seq1", "seq2")
    assert_same_rows(stored_df, [("a", 1, None, "ac"), ("b", 1, "GG", "T")])
    assert_same_rows(report.read(spark), [("a", 0, 0, 0, 1, 0, 0)])
    assert_same_rows(store.report(), [("a", 0, 0, 0, 1, 0, 0), ("b", 1, 0, 0, 0, 0, 1)])
    assert mtimes == {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("sample=b/*")
    }
    assert {row[0] for row in versions.intersection(collect_rows(store.files()))} == {
        "b"
    }


def test_large_sample_is_paired_across_partitions_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(pairing, "PAIRS_PER_CHUNK", 10)
    session = session_with(spark, {"spark.sql.adaptive.enabled": "false"})
    pairs_df = pairing.pivot_mates(
        records(session, *(("a", mate, i, "AA") for mate in (1, 2) for i in range(400)))
    )
    assert plan_nodes(pairs_df).count("Exchange") == 1
    assert (
        max(
            n
            for _, n in collect_rows(
                pairs_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        )
        < 200
    )


@pytest.mark.parametrize("n_pairs", [400, 1600])
def test_partition_size_stays_near_chunk_size_as_table_grows(
    spark, monkeypatch, n_pairs
):
    monkeypatch.setattr(pairing, "PAIRS_PER_CHUNK", 100)
    record_specs = (
        ("a" if i % 4 else "b", mate, i, "AA")
        for mate in (1, 2)
        for i in range(n_pairs)
    )
    partition_ids_df = pairing.pivot_mates(records(spark, *record_specs)).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        n for _, n in collect_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == n_pairs and max(partition_sizes) < 200


@pytest.mark.parametrize(
    "params", [RunParams(), RunParams(trim_poly_g=True, export_reads=True)]
)
def test_stored_pairs_need_no_shuffle_and_merge_in_one_udf_pass(
    spark, data_dir, inputs, params
):
    samples_df = check_samples(inputs.sheet, inputs.constructs, inputs.files).filter(
        can_run(paired=True)
    )
    outcomes_df = pair_outcomes(inputs.read_pairs(samples_df), samples_df, params)
    assert not {"Exchange", "Sort"} & set(plan_nodes(outcomes_df))
    assert (
        plan_nodes(outcomes_df).count("ArrowEvalPython") == 2
    ), "one pass merges, the other searches damaged flanks"
    expected_df = search_outcomes(
        read_table(spark, data_dir("built"), "fastq_records"), samples_df, params
    )
    assert_same_rows(
        outcomes_df.drop("cycle_sums"), collect_rows(expected_df.drop("cycle_sums"))
    )
