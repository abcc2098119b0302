"""Quality control of read records and read pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import join_by_size, materialize
from clonetally.operators import pairs, records
from clonetally.operators.sketches import estimate_duplication
from clonetally.plans.read_store import ReadStore
from clonetally.queries.inputs import VALID_READS_SQL, output_folder, valid_reads
from clonetally.sources.results import OutputSpec, fastq_output, sample_report_output
from clonetally.sources.tables import read_table

RECORD_KEY = ["sample_id", "mate", "record_no"]


def _valid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.sound_pairs(read_table(spark, data_dir, "fastq_records"))


def check_fastq_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each file's records by validation status and write invalid records to ``quarantine``."""
    validated_df = materialize(
        records.validate_records_compact(read_table(spark, data_dir, "fastq_records"))
    )
    quarantine = OutputSpec(
        validated_df.filter("unsound IS NOT NULL").select("unsound.*"),
        "parquet",
        per_sample=False,
    )
    quarantine.write(f"{output_folder(spark, out_dir)}/quarantine")
    return records.verdict_counts(validated_df)


VALIDATION_STATUS_SQL = """
    CASE WHEN seq IS NULL OR qual IS NULL THEN 'missing' WHEN length(seq) <> length(qual) THEN 'unequal_length'
         WHEN regexp_matches(seq || qual, '[^!-~]') THEN 'bad_character' ELSE 'sound' END
"""
RECORD_STATUS_COUNTS_SQL = f"""
    SELECT sample_id, mate, {VALIDATION_STATUS_SQL} AS verdict, count(*) AS n_records, min(record_no) AS first_record_no
    FROM fastq_records GROUP BY ALL
"""


def store_read_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all records into a read store, reload one sample to simulate redelivery, and return one row per pair."""
    store = ReadStore(spark, output_folder(spark, out_dir))
    records_df = read_table(spark, data_dir, "fastq_records")
    (reload_sample_id,) = (
        store.load_records(records_df).read(spark).agg(F.min("sample_id")).first()
    )
    if reload_sample_id is not None:
        store.load_records(records_df.filter(F.col("sample_id") == reload_sample_id))
    return store.pairs()


STORED_PAIRS_SQL = f"""
    WITH judged AS (SELECT *, {VALIDATION_STATUS_SQL} AS verdict FROM fastq_records)
    SELECT sample_id, record_no,
           a.file_path AS file1, a.title AS title1, a.seq AS seq1, a.qual AS qual1, a.verdict AS verdict1,
           b.file_path AS file2, b.title AS title2, b.seq AS seq2, b.qual AS qual2, b.verdict AS verdict2
    FROM (FROM judged WHERE mate = 1) a FULL JOIN (FROM judged WHERE mate = 2) b USING (sample_id, record_no)
"""


def read_length_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute count and length statistics for each file's valid reads and write them as TSV per sample."""
    stats_df = materialize(records.read_stats(valid_reads(spark, data_dir)))
    sample_report_output(stats_df, "tsv").write(
        f"{output_folder(spark, out_dir)}/read_stats"
    )
    return stats_df


READ_LENGTH_STATS_SQL = f"""
    SELECT sample_id, mate, file_path, count(*) AS num_seqs, sum(length(seq))::BIGINT AS sum_len,
           min(length(seq))::INT AS min_len, avg(length(seq)) AS avg_len, max(length(seq))::INT AS max_len
    FROM ({VALID_READS_SQL}) GROUP BY ALL
"""


def trim_poly_g_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim poly-G tails, a sequencing artifact of short fragments, from valid reads."""
    return records.trim_poly_g(valid_reads(spark, data_dir)).select(
        *RECORD_KEY, "seq", "qual", "trimmed_bases"
    )


POLY_G_TRIMMED_SQL = f"""
    SELECT sample_id, mate, record_no, kept AS seq, left(qual, length(kept)) AS qual,
           (length(seq) - length(kept))::INT AS trimmed_bases
    FROM (SELECT *, regexp_replace(seq, '[Gg]{{10,}}$', '') AS kept FROM ({VALID_READS_SQL}))
"""


def filter_read_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each valid read's quality filter status and export passing reads as FASTQ per sample and mate."""
    reads_df = valid_reads(spark, data_dir)
    read_name = F.coalesce(
        F.regexp_replace("title", r"\A@", ""), F.expr("string(record_no)")
    )
    output = fastq_output(
        records.filter_by_quality(reads_df),
        read_name,
        subfolders=["mate"],
        spread="as_is",
    )
    output.write(f"{output_folder(spark, out_dir)}/filtered_reads")
    return records.add_quality_verdict(reads_df).select(*RECORD_KEY, "verdict")


QUALITY_FILTER_SQL = f"""
    SELECT sample_id, mate, record_no,
           CASE WHEN length(seq) < 15 THEN 'too_short'
                WHEN 5 * len(regexp_extract_all(qual, '[!-/]')) > 2 * length(qual) THEN 'low_quality'
                WHEN len(regexp_extract_all(seq, '[Nn]')) > 5 THEN 'too_many_n' ELSE 'pass' END AS verdict
    FROM ({VALID_READS_SQL})
"""


def quality_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean quality and base composition per read file and sequencing cycle."""
    return records.cycle_profile(valid_reads(spark, data_dir))


QUALITY_BY_CYCLE_SQL = f"""
    WITH cycles AS (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM ({VALID_READS_SQL})),
    bases AS (SELECT sample_id, mate, i, upper(seq[i]) AS base, ascii(qual[i]) - 33 AS quality FROM cycles)
    SELECT sample_id, mate, i::INT AS cycle_no, count(*) AS n_bases, avg(quality) AS mean_quality,
           count(*) FILTER (base = 'A') AS n_a, count(*) FILTER (base = 'C') AS n_c,
           count(*) FILTER (base = 'G') AS n_g, count(*) FILTER (base = 'T') AS n_t,
           count(*) FILTER (base NOT IN ('A', 'C', 'G', 'T')) AS n_other
    FROM bases GROUP BY ALL
"""


def approx_read_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sequence duplication rate of each read file."""
    return estimate_duplication(valid_reads(spark, data_dir))


def audit_mate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sample's two read files pair up record by record."""
    return pairs.audit_pairs(read_table(spark, data_dir, "fastq_records"))


MATE_AUDIT_SQL = r"""
    WITH ids AS (
        SELECT sample_id, mate, record_no, regexp_replace(regexp_extract(title, '^[^ \t]*'), '/[12]$', '') AS id
        FROM fastq_records),
    places AS (
        SELECT sample_id, count(*) AS mates, min(mate) AS first_mate, count(id) = 2 AND min(id) = max(id) AS alike
        FROM ids WHERE mate IN (1, 2) GROUP BY sample_id, record_no),
    repeats AS (SELECT sample_id FROM ids WHERE mate = 1 GROUP BY sample_id, id HAVING count(id) > 1)
    SELECT sample_id, count(*) FILTER (mates = 2) AS n_pairs,
           count(*) FILTER (mates = 1 AND first_mate = 1) AS only_mate1, count(*) FILTER (first_mate = 2) AS only_mate2,
           count(*) FILTER (mates = 2 AND NOT alike) AS id_mismatches,
           (SELECT count(*) FROM repeats WHERE repeats.sample_id = places.sample_id) AS repeated_ids
    FROM places WHERE sample_id IN (SELECT sample_id FROM ids WHERE mate = 2) GROUP BY sample_id
"""


def list_mate_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the record positions in paired-end samples with a missing mate or mismatched read IDs."""
    records_df = read_table(spark, data_dir, "fastq_records")
    paired_samples_df = records_df.filter("mate = 2").select("sample_id").distinct()
    return pairs.find_pairing_errors(
        join_by_size(records_df, paired_samples_df, ["sample_id"], "left_semi")
    ).filter("fault IS NOT NULL")


def merge_read_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge overlapping mates into one read with a filter status; write passing reads as FASTQ per sample."""
    merged_df = pairs.merge_pairs(_valid_pairs(spark, data_dir)).filter(
        "mate_offset IS NOT NULL"
    )
    overlap_columns = ["mate_offset", "overlap_len", "mismatches"]
    merged_df = materialize(
        merged_df.select(*pairs.PAIR_KEY, *overlap_columns, "seq", "qual", "verdict")
    )
    fastq_output(pairs.filter_passing_reads(merged_df), "record_no").write(
        f"{output_folder(spark, out_dir)}/merged_reads"
    )
    return merged_df


def trim_and_repair_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid pairs unmerged, with read-through trimmed and low-quality bases corrected from the mate."""
    cleaned_df = pairs.overlap_pairs(_valid_pairs(spark, data_dir))
    return cleaned_df.select(
        *pairs.PAIR_KEY,
        *pairs.MATE_TEXTS,
        "insert_size",
        "repaired_bases",
        "trimmed_bases",
    )


def merge_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count merged pairs, merge failures by reason and repairs per sample; also write the report as JSON."""
    # With the default thresholds, an overlap always exceeds the minimum read length, so too_short is always zero.
    report_df = materialize(
        pairs.merge_counters(pairs.merge_pairs(_valid_pairs(spark, data_dir))).drop(
            "too_short"
        )
    )
    sample_report_output(report_df, "json").write(
        f"{output_folder(spark, out_dir)}/merge_report"
    )
    return report_df


def insert_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's insert size distribution from the mate overlaps."""
    return pairs.insert_sizes(pairs.overlap_pairs(_valid_pairs(spark, data_dir)))


def read_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield, Q20, Q30 and GC content per sample, for each mate and for the merged, filtered reads."""
    mates_df = (
        valid_reads(spark, data_dir)
        .filter("mate IN (1, 2)")
        .withColumn("stage", F.expr("'mate' || mate"))
    )
    merged_df = pairs.filter_passing_reads(
        pairs.merge_pairs(_valid_pairs(spark, data_dir))
    ).withColumn("stage", F.lit("merged"))
    return records.base_yield(mates_df, "sample_id", "stage").unionByName(
        records.base_yield(merged_df, "sample_id", "stage")
    )
