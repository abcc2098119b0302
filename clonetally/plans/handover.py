"""Export a completed run's results as single files with predictable names, for use in notebooks and spreadsheets.

::

    <id>/read_stats.tsv, barcode_stats.tsv, barcodes_filtered_stats.tsv     sequence counts and lengths
    <id>/barcode_counts.tsv                                                 raw counts, without a header
    <id>/<id>_stats.csv                                                     funnel metrics from reads to true barcodes
    <id>/<id>_<cutoff>_barcodes_freq.csv, <id>_<cutoff>_uniq_barcodes.csv   only for samples with a barcode
    all_stats.csv, all_barcodes_freq_<cutoff>.csv, all_uniq_barcodes_<cutoff>.csv
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import materialize
from clonetally.operators.samples import drop_empty_samples
from clonetally.operators.summaries import METRICS, sample_summary
from clonetally.plans.run_folder import completed_runs, read_results
from clonetally.sources.filesystem import Folder
from clonetally.sources.results import FORMATS, encode_sample_folder
from clonetally.sources.single_files import FileSet, write_single_files

LENGTH_METRICS = ["num_seqs", "sum_len", "min_len", "avg_len", "max_len"]
CAPTIONS = {name: metric.caption for name, metric in METRICS.items()} | {
    "pct_with_barcodes": "Percent with barcodes"
}
# Maps each length filter stage to its statistics file and the sequence file it describes.
BARCODE_STAGES = {
    "extracted": ("barcode_stats.tsv", "barcodes.fastq"),
    "filtered": ("barcodes_filtered_stats.tsv", "barcodes_filtered.fasta"),
}
# Maps each per-cutoff table to its columns and sort expression.
CUTOFF_TABLES = {
    "barcodes_freq": (["barcode", "n", "freq"], "n"),
    "uniq_barcodes": (["num_uniq_bc"], "0"),
}


def file_stem() -> Column:
    """Return ``sample_id`` as a file name stem, escaping unsafe characters as in ``encode_sample_folder``.

    Spaces are preserved except at either end. A leading dot or underscore and the dot of a trailing ``.csv`` are also
    escaped, so no folder is hidden or collides with a combined table. Decode with ``unquote(stem.replace("~", "%"))``.
    """
    stem = F.replace(
        F.translate(encode_sample_folder(), "+", " "), F.lit("*"), F.lit("~2A")
    )
    for pattern, escaped in (
        (r"\A | \z", "~20"),
        (r"\A\.|\.\z|\.(?=csv\z)", "~2E"),
        (r"\A_", "~5F"),
    ):
        stem = F.regexp_replace(stem, pattern, escaped)
    return stem


def _sample_file_path(name_template: str) -> Column:
    """Build the path of a per-sample file, replacing ``{}`` in ``name_template`` with the escaped sample ID."""
    return F.format_string(f"%1$s/{name_template.format('%1$s')}", file_stem())


def _file_sets(spark: SparkSession, run_dir: str) -> list[FileSet]:
    read_table = partial(read_results, spark, run_dir)
    samples = materialize(read_table("extraction_report").select("sample_id"))
    params = completed_runs(spark, run_dir)[-1]["params"]
    null_sample = spark.sql("SELECT string(NULL) AS sample_id")
    read_stats, barcode_stats = (
        materialize(read_table(name)) for name in ("read_stats", "barcode_stats")
    )

    def build_sample_and_combined_sets(
        name: str, combined_name: str, sample_ids: DataFrame, *args: object
    ) -> list[FileSet]:
        return [
            FileSet(_sample_file_path(name), sample_ids, *args),
            FileSet(F.lit(combined_name), null_sample, *args),
        ]

    stats_columns = ["file", *LENGTH_METRICS]
    file_stats = read_stats.withColumnRenamed("file_path", "file")
    counts = read_table("counts")
    file_sets = [
        FileSet(
            _sample_file_path("read_stats.tsv"),
            samples,
            file_stats,
            stats_columns,
            "tsv",
            "-mate",
        ),
        FileSet(
            _sample_file_path("barcode_counts.tsv"),
            samples,
            counts,
            ["barcode", "n"],
            "headerless_tsv",
            "n",
        ),
    ]
    for stage, (name, sequence_file) in BARCODE_STAGES.items():
        df = samples.join(
            barcode_stats.filter(F.col("stage") == stage), "sample_id", "left"
        )
        df = df.fillna(0, LENGTH_METRICS).withColumn("file", F.lit(sequence_file))
        file_sets.append(
            FileSet(_sample_file_path(name), samples, df, stats_columns, "tsv")
        )

    correction_stats = read_table("correct_stats") if params["correct"] else None
    summary = materialize(
        sample_summary(samples, read_stats, barcode_stats, correction_stats)
    )
    summary = summary.withColumnsRenamed(CAPTIONS).select(
        F.col("sample_id").alias("Sample"), "*"
    )
    file_sets += build_sample_and_combined_sets(
        "{}_stats.csv",
        "all_stats.csv",
        samples,
        summary,
        summary.drop("sample_id").columns,
    )

    nonempty_samples = materialize(drop_empty_samples(samples, counts))
    for cutoff in params["cutoffs"]:
        for kind, (columns, sort_expr) in CUTOFF_TABLES.items():
            df = read_table(f"all_{kind}_{cutoff}").withColumn(
                "sample", F.col("sample_id")
            )
            file_names = f"{{}}_{cutoff}_{kind}.csv", f"all_{kind}_{cutoff}.csv"
            file_sets += build_sample_and_combined_sets(
                *file_names,
                nonempty_samples,
                df,
                ["sample", *columns],
                "csv",
                sort_expr,
            )
    return file_sets


def export_results(spark: SparkSession, run_dir: str, out_dir: str) -> DataFrame:
    """Export the published results of the latest completed run in ``run_dir`` at all its cutoffs.

    Return a manifest with ``sample_id`` (null for top-level files), relative ``path`` and ``n_bytes``. Files with the
    same names are overwritten; other files in ``out_dir``, such as an earlier export at another cutoff, are preserved.
    """
    return write_single_files(_file_sets(spark, run_dir), out_dir)


def audit_export(manifest: DataFrame, out_dir: str) -> DataFrame:
    """Read back the files in an export's ``manifest`` and return each file's ``n_rows`` and ``amount`` for reconciliation.

    ``amount`` is the sum of the sequences, counts, total reads or unique barcodes. Names use the unescaped sample ID.
    """
    dfs = []
    for extension in ("csv", "tsv"):
        options = FORMATS[extension][1] | {
            "header": False,
            "multiLine": True,
            "pathGlobFilter": f"*.{extension}",
        }
        source = manifest.sparkSession.read.options(recursiveFileLookup=True, **options)
        source = source.csv(out_dir, "first string, second string, third string")
        dfs.append(
            source.selectExpr(
                "*", "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file"
            )
        )
    depth = (
        Folder(manifest.sparkSession, out_dir)
        .uri.split(":", 1)[1]
        .lstrip("/")
        .count("/")
        + 1
    )
    amount = F.expr(
        r"try_cast(if(file RLIKE r'barcodes_freq(_\d+)?\.csv\z', third, second) AS bigint)"
    )
    file_totals = (
        reduce(DataFrame.union, dfs)
        .groupBy(
            F.regexp_replace("file", rf"\A[^:]*:/+([^/]*/){{{depth}}}", "").alias(
                "path"
            )
        )
        .agg(F.count("*").alias("n_lines"), F.sum(amount).alias("amount"))
    )
    file_name = F.substring_index("path", "/", -1)
    stem = F.substring_index("path", "/", 1)
    has_id_prefix = F.expr("sample_id IS NOT NULL AND endswith(path, '.csv')")
    return manifest.join(file_totals, "path", "left").select(
        F.coalesce("sample_id", F.lit("")).alias("folder"),
        F.when(has_id_prefix, F.overlay(file_name, "sample_id", 1, F.length(stem)))
        .otherwise(file_name)
        .alias("file_name"),
        F.expr(
            "coalesce(n_lines, 0) - int(NOT endswith(path, '/barcode_counts.tsv')) AS n_rows"
        ),
        F.zeroifnull("amount").alias("amount"),
    )
