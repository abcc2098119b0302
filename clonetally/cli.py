"""Command-line interface. Run ``python -m clonetally <command> --help`` to list a command's options."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.operators.counts import count_barcodes, aggregate_count_lines
from clonetally.operators.samples import HAS_ID, UnusableInput, describe_fault
from clonetally.params import (
    ClusterParams,
    CorrectionParams,
    LengthRange,
    RunParams,
    SearchParams,
)
from clonetally.plans import commands
from clonetally.plans.handover import export_results
from clonetally.plans.read_store import ReadStore
from clonetally.plans.runs import (
    RunInputs,
    default_out_dir,
    run_samples,
    run_split_barcodes,
)
from clonetally.session import build_session
from clonetally.sources.construct_files import read_sheet_constructs
from clonetally.sources.results import (
    OutputSpec,
    count_output,
    publish,
    read_count_folder,
)
from clonetally.sources.sample_sheet import read_sample_sheet
from clonetally.sources.sequence_files import read_count_file, read_fasta
from clonetally.sources.stat_files import read_stat_folders

BOOLEAN_FLAG = argparse.BooleanOptionalAction


def _add_sample_sheet_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--samplesheet",
        default="samples.csv",
        help="headed CSV with id, r1, r2 (optional) and construct",
    )
    add(
        "--constructs",
        help="Parquet table of constructs; without it, the sheet names .dna files",
    )
    add(
        "--reads",
        help="store or read table written by load-reads; without it, the sheet's FASTQ files are read",
    )
    add(
        "--outdir",
        help="output folder, to be reused for a restart; without it, named after time and sheet",
    )
    add(
        "--strict",
        action=BOOLEAN_FLAG,
        default=True,
        help="refuse to start if a sample is unusable; otherwise leave it out",
    )


def _add_count_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "path",
        help="a published folder of count files, or with --sample one sample's headerless TSV",
    )
    add("--sample", help="the sample that the file belongs to")
    add("--outdir", required=True, help="output folder")


def _add_correction_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--min-centroid",
        type=int,
        default=CorrectionParams.min_centroid,
        help="reads that make a true barcode",
    )
    add(
        "--max-edits",
        type=int,
        default=CorrectionParams.max_edits,
        help="edits between an error and its centroid",
    )
    add(
        "--correct-error-rate",
        type=float,
        default=CorrectionParams.error_rate,
        help="assumed sequencing error rate",
    )


def _load_run_inputs(spark: SparkSession, options: argparse.Namespace) -> RunInputs:
    sample_sheet = read_sample_sheet(spark, options.samplesheet)
    constructs = (
        spark.read.parquet(options.constructs)
        if options.constructs
        else read_sheet_constructs(sample_sheet)
    )
    if options.reads and (store := ReadStore(spark, options.reads)).exists():
        return RunInputs.from_store(sample_sheet, constructs, store, options.strict)
    if options.reads:
        return RunInputs.from_stored(
            sample_sheet, constructs, options.reads, options.strict
        )
    return RunInputs.from_files(sample_sheet, constructs, options.strict)


def _load_counts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.sample:
        return aggregate_count_lines(
            read_count_file(spark, options.path, options.sample)
        )
    return aggregate_count_lines(read_count_folder(spark, options.path))


def _build_correction_params(options: argparse.Namespace) -> CorrectionParams:
    return CorrectionParams(
        options.min_centroid, options.max_edits, options.correct_error_rate
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute barcode frequencies from a sample sheet and FASTQ files."""
    params = RunParams(
        paired=options.paired_reads,
        correct=options.correct,
        cutoffs=options.barcode_cutoff,
        trim_poly_g=options.trim_poly_g,
        filter_single_reads=options.filter_single_reads,
        plain_bases_only=options.plain_bases_only,
        export_reads=options.export_reads,
        gzip_exports=options.gzip,
        search=SearchParams(options.error_rate, options.min_overlap),
        lengths=LengthRange(options.min_bc_len, options.max_bc_len),
        correction=_build_correction_params(options),
    )
    run_samples(
        _load_run_inputs(spark, options),
        options.outdir,
        params,
        summary=options.summary,
    )


def _cluster(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cluster split barcodes by Hamming distance, starting from a sample sheet and FASTQ files."""
    params = ClusterParams(
        options.max_distance, options.cluster_error_rate, options.z_score
    )
    run_split_barcodes(
        _load_run_inputs(spark, options), options.outdir, options.spacer, params
    )


def _load_reads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store reads paired with their mates so later runs can skip decompression and pairing."""
    if options.as_records:
        commands.publish_reads(read_sample_sheet(spark, options.source), options.outdir)
    elif options.table:
        ReadStore(spark, options.outdir).load_records(
            spark.read.parquet(options.source)
        )
    else:
        ReadStore(spark, options.outdir).load_sheet(
            read_sample_sheet(spark, options.source)
        )


def _identify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Screen each sample's R1 reads against all constructs to detect mislabelled constructs in the sample sheet."""
    inputs = _load_run_inputs(spark, options)
    records = inputs.read(inputs.files.filter(f"mate = 1 AND {HAS_ID}"))
    commands.publish_construct_screen(
        records, inputs.constructs, inputs.sheet, options.outdir
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a completed run's results as single CSV and TSV files, overwriting any previous export."""
    export_results(spark, options.path, options.outdir)


def _count(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the occurrences of each barcode in one sample's FASTA files."""
    barcodes = (
        read_fasta(spark, options.path)
        .select(F.lit(options.sample), "seq")
        .toDF("sample_id", "barcode")
    )
    publish(options.outdir, {"barcode_counts": count_output(count_barcodes(barcodes))})


def _correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct sequencing errors in count files by merging erroneous barcodes into their true barcodes."""
    commands.publish_corrections(
        _load_counts(spark, options), options.outdir, _build_correction_params(options)
    )


def _frequencies(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute per-sample barcode frequencies from count files and apply cutoffs."""
    counts = _load_counts(spark, options)
    commands.publish_frequency_tables(
        counts, options.outdir, options.cutoff, options.pseudocount, options.stack
    )


def _correct_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct each barcode column of a CSV with a header row and aggregate its counts."""
    option_names = (
        "count_column",
        "barcode_columns",
        "other_counts",
        "leave_uncorrected",
        "plain_bases_only",
    )
    settings = {name: getattr(options, name) for name in option_names} | vars(
        _build_correction_params(options)
    )
    commands.publish_wide_correction(
        spark, options.path, options.outdir, options.audit, **settings
    )


def _summarise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Combine the statistics files of previous runs into one summary."""
    commands.publish_stat_summary(
        read_stat_folders(spark, options.path), options.outdir
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Combine the summaries and count histograms of completed runs for plotting."""
    runs = {path: path for path in options.path}
    commands.publish_report(
        spark, runs, options.outdir, options.cutoff, options.bin_width
    )


def _resolve_query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(
            import_module(f"clonetally.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query against a directory of Parquet tables."""
    accepts_out_dir = "out_dir" in signature(options.name).parameters
    result = options.name(
        spark, options.path, **({"out_dir": options.outdir} if accepts_out_dir else {})
    )
    publish(
        options.outdir, {"result": OutputSpec(result, options.format, per_sample=False)}
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands, their options and defaults."""
    parser = argparse.ArgumentParser(
        prog="clonetally", description="DNA barcode analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *option_groups: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.formatter_class = argparse.ArgumentDefaultsHelpFormatter
        subparser.set_defaults(action=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser.add_argument

    add = add_command("run", _run, _add_sample_sheet_options, _add_correction_options)
    add(
        "--paired-reads",
        action=BOOLEAN_FLAG,
        default=True,
        help="merge r1 and r2; otherwise use r1 alone",
    )
    add(
        "--correct", action=BOOLEAN_FLAG, default=True, help="correct sequencing errors"
    )
    add(
        "--barcode-cutoff",
        type=int,
        nargs="+",
        default=RunParams.cutoffs,
        help="reads that a published barcode needs",
    )
    add(
        "--error-rate",
        type=float,
        default=SearchParams.error_rate,
        help="errors allowed per flank letter",
    )
    add(
        "--min-overlap",
        type=int,
        default=SearchParams.min_overlap,
        help="flank letters needed at a read's end",
    )
    add(
        "--min-bc-len",
        type=int,
        default=LengthRange.shortest,
        help="shortest barcode kept",
    )
    add(
        "--max-bc-len",
        type=int,
        default=LengthRange.longest,
        help="longest barcode kept",
    )
    add(
        "--trim-poly-g",
        action=BOOLEAN_FLAG,
        default=False,
        help="cut tails of ten or more G",
    )
    add(
        "--filter-single-reads",
        action=BOOLEAN_FLAG,
        default=False,
        help="apply the quality filter to single-end reads too",
    )
    add(
        "--plain-bases-only",
        action=BOOLEAN_FLAG,
        default=False,
        help="drop barcodes with other letters than ACGT",
    )
    add(
        "--export-reads",
        action=BOOLEAN_FLAG,
        default=False,
        help="publish merged reads and barcodes as FASTQ and FASTA",
    )
    add(
        "--gzip",
        action=BOOLEAN_FLAG,
        default=False,
        help="pack the exported sequence files",
    )
    add(
        "--summary",
        action=BOOLEAN_FLAG,
        default=True,
        help="publish each sample's funnel from reads to true barcodes",
    )

    add = add_command("cluster", _cluster, _add_sample_sheet_options)
    add(
        "--spacer", required=True, help="the fixed bases between a barcode's two halves"
    )
    add(
        "--max-distance",
        type=int,
        default=ClusterParams.max_distance,
        help="substitutions between child and parent",
    )
    add(
        "--cluster-error-rate",
        type=float,
        default=ClusterParams.error_rate,
        help="assumed sequencing error rate",
    )
    add(
        "--z-score",
        type=float,
        default=ClusterParams.z_score,
        help="excess of reads that keeps a barcode apart",
    )

    add = add_command("load-reads", _load_reads)
    add(
        "source",
        help="headed CSV with id, r1, r2 (optional) and construct; with --table, a Parquet read table",
    )
    add(
        "--outdir",
        required=True,
        help="the store; samples that it has already are replaced",
    )
    add(
        "--table",
        action="store_true",
        help="load a read table instead of a sheet's files",
    )
    add(
        "--as-records",
        action="store_true",
        help="write the queries' table fastq_records.parquet instead of a store",
    )

    add_command("identify", _identify, _add_sample_sheet_options)

    add = add_command("export", _export)
    add("path", help="output folder of the run command")
    add("--outdir", required=True, help="folder for the files")

    add = add_command("count", _count)
    add("path", nargs="+", help="plain or gzip FASTA files of extracted barcodes")
    add("--sample", required=True, help="the sample that the files belong to")
    add("--outdir", required=True, help="output folder")

    add_command("correct", _correct, _add_count_options, _add_correction_options)

    add = add_command("frequencies", _frequencies, _add_count_options)
    add(
        "--cutoff",
        type=int,
        nargs="+",
        required=True,
        help="reads that a published barcode needs",
    )
    add("--pseudocount", type=int, default=0, help="reads added to every barcode")
    add(
        "--stack",
        action=BOOLEAN_FLAG,
        default=True,
        help="also publish tables of all samples",
    )

    add = add_command("correct-table", _correct_table, _add_correction_options)
    add("path", help="headed CSV")
    add("--outdir", required=True, help="output folder")
    add("--count-column", default="Count", help="the count that drives the correction")
    add("--barcode-columns", nargs="+", help="without it, all text columns")
    add("--other-counts", nargs="*", help="without it, all numeric columns")
    add(
        "--leave-uncorrected",
        nargs="*",
        default=(),
        help="barcode columns that are only grouped by",
    )
    add(
        "--plain-bases-only",
        action=BOOLEAN_FLAG,
        default=True,
        help="drop barcodes with other letters than ACGT",
    )
    add(
        "--audit",
        action=BOOLEAN_FLAG,
        default=False,
        help="also publish every row before regrouping",
    )

    add = add_command("summarise", _summarise)
    add(
        "path",
        nargs="+",
        help="run folders, each with a subfolder of statistics files per sample",
    )
    add("--outdir", required=True, help="output folder")

    add = add_command("report", _report)
    add("path", nargs="+", help="output folders of the run command")
    add("--outdir", required=True, help="output folder")
    add(
        "--cutoff",
        type=int,
        default=RunParams.cutoffs,
        help="which of the published cutoffs to describe",
    )
    add("--bin-width", type=int, default=10, help="reads per histogram bin")

    add = add_command("query", _query)
    add(
        "name",
        type=_resolve_query,
        help="module and function in clonetally.queries, like counts.rank_by_abundance",
    )
    add("path", help="the folder of tables")
    add("--outdir", required=True, help="output folder")
    add(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="format of the result",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested command and print its output directory."""
    options = build_parser().parse_args(argv)
    options.outdir = options.outdir or default_out_dir(options.samplesheet)
    options.action(spark or build_session(), options)
    print(f"Results are in {options.outdir}", file=sys.stderr)


def launch() -> None:
    """Configure logging and run ``main``, reporting invalid input or options without a traceback."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clonetally").setLevel(logging.INFO)
    try:
        main()
    except UnusableInput as error:
        for fault in error.faults.orderBy("sample_id", "fault").toLocalIterator():
            print(describe_fault(fault), file=sys.stderr)
        sys.exit(
            "clonetally: the run was not started; mend these faults, or leave the samples out with --no-strict"
        )
    except (FileNotFoundError, ValueError) as error:
        sys.exit(f"clonetally: {error}")
