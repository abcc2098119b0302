"""Parquet input tables for the built-in queries, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "fastq_records": (
        "sample_id string, mate int, record_no bigint, file_path string, title string, seq string, qual string, "
        "landed_at timestamp"
    ),
    "sample_sheet": "sample_id string, r1 string, r2 string, construct string",
    "constructs": (
        "construct string, seq string, "
        "features array<struct<label: string, start_pos: int, end_pos: int, strand: string>>, anchor string"
    ),
    "sample_meta": "sample_id string, experiment string, treatment string, replicate int, day_no int",
    "barcode_calls": (
        "call_id bigint, sample_id string, barcode string, qual string, called_at timestamp, landed_at timestamp"
    ),
    "count_lines": "sample_id string, run_id bigint, barcode string, read_count bigint, counted_at timestamp",
    "barcode_labels": "barcode string, is_real boolean",
    "wide_counts": "bc1 string, bc2 string, env_tag string, read_count bigint, umi_count bigint, scaled_count double",
    "raw_files": "file_path string, sample_id string, payload binary, landed_at timestamp",
    "stat_files": "run_name string, sample_id string, file_name string, file_text string",
    "circular_reads": "read_id bigint, construct string, seq string",
    "alignments": (
        "alignment_id bigint, read_name string, construct string, ref_len int, query_start int, ref_start int, "
        "cigar array<struct<op_len: int, op_code: int>>, seq string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
