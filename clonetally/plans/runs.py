"""End-to-end pipelines that turn a sample sheet, constructs and reads into a folder of output tables.

Rerunning on the same folder recomputes only the stages whose inputs or settings changed.
Use ``run_folder.read_results`` to load a run's outputs.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cache, partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import (
    Scratch,
    run_concurrently,
    materialize,
    materialize_with_sum,
)
from clonetally.operators import samples
from clonetally.operators.clustering import cluster_by_hamming
from clonetally.operators.correction import correct_barcodes, corrected_counts
from clonetally.operators.counts import (
    add_frequency,
    barcode_stats,
    count_barcodes,
    filter_alphabet,
    filter_by_length,
)
from clonetally.operators.pairs import mate_as_record, validate_mates
from clonetally.operators.summaries import sample_summary
from clonetally.params import ClusterParams, RunParams
from clonetally.plans.commands import (
    cluster_outputs,
    correction_outputs,
    frequency_outputs,
    stacked_output,
)
from clonetally.plans.outcomes import (
    pair_outcomes,
    pattern_outcomes,
    record_reports,
    search_outcomes,
    search_reports,
    sequence_exports,
)
from clonetally.plans.read_store import ReadStore
from clonetally.plans.run_folder import RunFolder, Stage
from clonetally.sources.fastq_files import read_fastq, read_fastq_pairs
from clonetally.sources.results import OutputSpec, count_output, sample_report_output
from clonetally.sources.sample_sheet import find_read_files
from clonetally.sources.tables import SCHEMAS

LOGGER = logging.getLogger(__name__)

# The ``RunParams`` fields that determine a read's outcome.
READ_SETTINGS = (
    "paired",
    "trim_poly_g",
    "filter_single_reads",
    "export_reads",
    "merge",
    "quality",
    "search",
)


@dataclass(frozen=True)
class RunInputs:
    """Input tables and readers for a pipeline run.

    ``files`` lists the read files (``sample_id``, ``mate``, ``file_path``) with columns for change detection.
    ``read`` takes a subset of these rows and returns at least those files' records; it is not called on a restart.
    If the source supports it, ``read_pairs`` returns validated pairs with both mates in one row, so a paired-end
    run avoids shuffling sequence data.
    A ``strict`` run raises ``samples.UnusableInput`` instead of rejecting a sample.
    """

    sheet: DataFrame
    constructs: DataFrame
    files: DataFrame
    read: Callable[[DataFrame], DataFrame]
    strict: bool
    read_pairs: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def from_tables(
        cls,
        sheet: DataFrame,
        constructs: DataFrame,
        records: DataFrame,
        strict: bool = False,
    ) -> "RunInputs":
        """Create inputs from any DataFrame of records. Every run or restart scans it once for per-file checksums."""
        checksum_col = F.bit_xor(F.xxhash64("record_no", "title", "seq", "qual")).alias(
            "version"
        )
        files = records.groupBy("sample_id", "mate", "file_path").agg(
            F.count("*").alias("n_records"), checksum_col
        )
        return cls(sheet, constructs, files, lambda _: records, strict)

    @classmethod
    def from_stored(
        cls, sheet: DataFrame, constructs: DataFrame, path: str, strict: bool = False
    ) -> "RunInputs":
        """Create inputs from a Parquet table of records, detecting changes by file path, size and modification time."""
        records = sheet.sparkSession.read.schema(SCHEMAS["fastq_records"]).parquet(path)
        metadata_hash = F.xxhash64(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
        )
        file_hashes = records.select(
            "sample_id", "mate", "file_path", metadata_hash.alias("stored_in")
        ).distinct()
        files = file_hashes.groupBy("sample_id", "mate", "file_path").agg(
            F.bit_xor("stored_in").alias("version")
        )
        return cls(sheet, constructs, files, lambda _: records, strict)

    @classmethod
    def from_files(
        cls, sheet: DataFrame, constructs: DataFrame, strict: bool = True
    ) -> "RunInputs":
        """Create inputs from the plain or gzipped FASTQ files listed in the sample sheet."""
        files = find_read_files(sheet)
        return cls(
            sheet,
            constructs,
            files,
            read_fastq,
            strict,
            lambda files_df: validate_mates(read_fastq_pairs(files_df)),
        )

    @classmethod
    def from_store(
        cls,
        sheet: DataFrame,
        constructs: DataFrame,
        store: ReadStore,
        strict: bool = False,
    ) -> "RunInputs":
        """Create inputs from a read store. Only accepted samples are read, and only if they were newly loaded."""

        def read_first_mates(files_df: DataFrame) -> DataFrame:
            return mate_as_record(store.pairs(files_df), 1).filter(
                "verdict IS NOT NULL"
            )

        return cls(
            sheet, constructs, store.files(), read_first_mates, strict, store.pairs
        )


@dataclass(frozen=True)
class _AcceptedSamples:
    """Samples that passed validation, with their flanks, their ``files``, and a checksum of both."""

    samples: DataFrame
    files: DataFrame
    checksum: int


def default_out_dir(sheet_path: str) -> str:
    """Build an output folder name from the current timestamp and the sample sheet's file stem."""
    return f"{datetime.now():%Y_%m_%d_%H_%M_%S}_{PurePosixPath(sheet_path).stem}"


def _with_checksum(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and sum its row hashes, truncating each hash to avoid overflow."""
    return materialize_with_sum(
        frame, F.shiftright(F.xxhash64(F.to_json(F.struct("*"))), 20)
    )


def _intermediate_output(frame: DataFrame) -> OutputSpec:
    return OutputSpec(frame, "parquet", per_sample=False)


def _accept_samples(
    folder: RunFolder, inputs: RunInputs, paired: bool
) -> _AcceptedSamples:
    """Validate the sample sheet, report rejected samples with all their errors, and return the accepted ones."""
    files = materialize(inputs.files)
    validated = samples.check_samples(inputs.sheet, inputs.constructs, files)
    validated, n_rejected = materialize_with_sum(validated, ~samples.can_run(paired))
    errors = samples.sample_faults(validated, paired)
    if inputs.strict and n_rejected:
        raise samples.UnusableInput(*materialize_with_sum(errors))
    level = logging.WARNING if n_rejected else logging.INFO
    LOGGER.log(
        level, "Rejected samples: %d; see sample_faults in %s", n_rejected, folder.path
    )
    accepted = validated.filter(samples.can_run(paired)).select("sample_id", "up", "dn")
    input_files = files.filter("mate IN (1, 2)" if paired else "mate = 1").join(
        accepted, "sample_id"
    )
    tables = (
        input_files,
        samples.rejected_samples(inputs.sheet, validated, paired),
        errors,
    )
    materialized = run_concurrently(
        folder.spark, *(partial(_with_checksum, table) for table in tables)
    )
    (input_files, rejected, errors), (checksum, *report_checksums) = zip(*materialized)
    report = {
        "rejected_samples": OutputSpec(rejected, per_sample=False),
        "sample_faults": OutputSpec(errors, per_sample=False),
    }
    folder.stage_in_background("sheet", lambda: report, checksum=report_checksums)
    return _AcceptedSamples(accepted, input_files, checksum)


def _extract(
    folder: RunFolder, inputs: RunInputs, accepted: _AcceptedSamples, params: RunParams
) -> Stage:
    """Write each read's extraction outcome, then publish the read reports and optional sequence exports."""

    def build_outcomes() -> dict[str, OutputSpec]:
        use_pair_reader = params.paired and inputs.read_pairs
        read, search = (
            (inputs.read_pairs, pair_outcomes)
            if use_pair_reader
            else (inputs.read, search_outcomes)
        )
        return {
            "read_outcomes": _intermediate_output(
                search(read(accepted.files), accepted.samples, params)
            )
        }

    def build_exports() -> dict[str, OutputSpec]:
        return sequence_exports(
            folder.read("read_outcomes"), params.lengths, params.gzip_exports
        )

    def build_reports() -> dict[str, OutputSpec]:
        return search_reports(
            folder.read("read_outcomes"), accepted.samples, params.paired
        )

    settings = {name: getattr(params, name) for name in READ_SETTINGS}
    reads_stage = folder.stage(
        "reads", build_outcomes, checksum=accepted.checksum, **settings
    )
    folder.stage_in_background("read_reports", build_reports, after=reads_stage)
    if params.export_reads:
        folder.stage_in_background(
            "sequences",
            build_exports,
            reads_stage,
            lengths=params.lengths,
            gzip=params.gzip_exports,
        )
    return reads_stage


def _count(folder: RunFolder, upstream: Stage, params: RunParams) -> Stage:
    """Write the raw counts and publish them with the length filter statistics."""

    def build_counts() -> dict[str, OutputSpec]:
        barcodes = filter_by_length(folder.read("read_outcomes"), params.lengths)
        barcodes = filter_alphabet(barcodes) if params.plain_bases_only else barcodes
        return {"counts": _intermediate_output(count_barcodes(barcodes))}

    def build_outputs() -> dict[str, OutputSpec]:
        stats = barcode_stats(folder.read("read_outcomes"), params.lengths)
        return {
            "barcode_stats": sample_report_output(stats, "tsv"),
            "barcode_counts": count_output(folder.read("counts")),
        }

    stage = folder.stage(
        "counts",
        build_counts,
        upstream,
        lengths=params.lengths,
        plain_bases_only=params.plain_bases_only,
    )
    folder.stage_in_background("count_files", build_outputs, after=stage)
    return stage


def _correct(folder: RunFolder, upstream: Stage, params: RunParams) -> Stage:
    """Write the barcode corrections and publish the corrected counts."""

    def build_corrections() -> dict[str, OutputSpec]:
        return {
            "corrections": _intermediate_output(
                correct_barcodes(folder.read("counts"), params.correction)
            )
        }

    stage = folder.stage(
        "corrections", build_corrections, upstream, correction=params.correction
    )
    folder.stage_in_background(
        "correction_files",
        lambda: correction_outputs(folder.read("corrections")),
        stage,
    )
    return stage


def _publish_frequencies(folder: RunFolder, upstream: Stage, params: RunParams) -> None:
    """Publish frequencies in one stage per cutoff, so adding a cutoff does not recompute the others."""
    scratch = Scratch()

    @cache
    def get_frequencies() -> DataFrame:
        counts = (
            corrected_counts(folder.read("corrections"))
            if params.correct
            else folder.read("counts")
        )
        with scratch:
            return add_frequency(counts)

    def build_outputs(cutoff: int) -> dict[str, OutputSpec]:
        outputs = frequency_outputs(get_frequencies(), cutoff)
        return outputs | {
            f"all_{name}": stacked_output(output.frame)
            for name, output in outputs.items()
        }

    for cutoff in params.cutoffs:
        folder.stage(
            f"frequencies_{cutoff}",
            partial(build_outputs, cutoff),
            upstream,
            cutoff=cutoff,
        )
    scratch.release()


def _summarise(
    folder: RunFolder, upstream: Stage, samples_df: DataFrame, is_corrected: bool
) -> None:
    """Compute funnel metrics for ``samples_df`` from the published statistics; write them per sample and combined."""
    samples_df, checksum = _with_checksum(samples_df)

    def build_outputs() -> dict[str, OutputSpec]:
        correction_stats = folder.read("correct_stats") if is_corrected else None
        funnel = sample_summary(
            samples_df,
            folder.read("read_stats"),
            folder.read("barcode_stats"),
            correction_stats,
        )
        summary = materialize(samples_df.join(funnel, "sample_id"))
        combined_output = OutputSpec(summary, per_sample=False, order=["sample_id"])
        return {
            "sample_stats": sample_report_output(summary),
            "all_stats": combined_output,
        }

    folder.wait()
    folder.stage("summary", build_outputs, upstream, checksum=checksum)


def run_samples(
    inputs: RunInputs,
    out_dir: str,
    params: RunParams = RunParams(),
    *,
    summary: bool = False,
    register: DataFrame | None = None,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Merge reads, then extract, count and correct barcodes and publish their frequencies for all valid samples.

    With ``summary``, also publish each sample's funnel metrics from reads to true barcodes, joined with the
    sample metadata in ``register``. See ``RunFolder`` for ``on_written``.
    """
    with RunFolder(
        inputs.sheet.sparkSession, out_dir, asdict(params), on_written
    ) as folder:
        accepted = _accept_samples(folder, inputs, params.paired)
        last_stage = _count(folder, _extract(folder, inputs, accepted, params), params)
        if params.correct:
            last_stage = _correct(folder, last_stage, params)
        _publish_frequencies(folder, last_stage, params)
        if summary:
            samples_df = accepted.samples.select("sample_id")
            samples_df = (
                samples_df
                if register is None
                else samples_df.join(register, "sample_id", "left")
            )
            _summarise(folder, last_stage, samples_df, params.correct)


def run_split_barcodes(
    inputs: RunInputs,
    out_dir: str,
    spacer: str,
    params: ClusterParams = ClusterParams(),
) -> None:
    """Extract split barcodes around ``spacer`` from R1 reads, cluster by Hamming distance, and publish the results."""

    def build_outcomes() -> dict[str, OutputSpec]:
        records = inputs.read(accepted.files)
        return {
            "read_outcomes": _intermediate_output(
                pattern_outcomes(records, accepted.samples, spacer)
            )
        }

    def read_barcodes() -> DataFrame:
        return (
            folder.read("read_outcomes").filter("barcode IS NOT NULL").drop("sources")
        )

    def build_reports() -> dict[str, OutputSpec]:
        return record_reports(folder.read("read_outcomes")) | {
            "extracted_barcodes": OutputSpec(read_barcodes())
        }

    def build_clusters() -> dict[str, OutputSpec]:
        return {
            "members": _intermediate_output(
                cluster_by_hamming(count_barcodes(read_barcodes()), params)
            )
        }

    with RunFolder(
        inputs.sheet.sparkSession, out_dir, {"spacer": spacer, **asdict(params)}
    ) as folder:
        accepted = _accept_samples(folder, inputs, paired=False)
        reads_stage = folder.stage(
            "reads", build_outcomes, checksum=accepted.checksum, spacer=spacer
        )
        folder.stage_in_background("read_reports", build_reports, after=reads_stage)
        clusters_stage = folder.stage(
            "clusters", build_clusters, after=reads_stage, clustering=params
        )
        folder.stage(
            "cluster_files",
            lambda: cluster_outputs(folder.read("members")),
            after=clusters_stage,
        )
