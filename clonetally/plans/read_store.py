"""A stored table of read pairs that any number of runs can reuse without joining the mates again.

There is one row per sample and record number. Each mate has ``file``, ``title``, ``seq``, ``qual`` and ``verdict``
columns, suffixed with 1 or 2 and all null if the mate is missing. All records are stored unchanged, even malformed ones.
Reloading a sample overwrites its rows in a single commit and leaves other samples' files untouched.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import materialize
from clonetally.operators.pairs import (
    MATES,
    PAIR_SCHEMA,
    validate_mates,
    pair_counters,
    pivot_mates,
)
from clonetally.operators.samples import HAS_ID, list_read_files, require_read_files
from clonetally.sources.fastq_files import read_fastq_pairs
from clonetally.sources.results import OutputSpec, PublishedTable
from clonetally.sources.sample_sheet import find_read_files
from clonetally.sources.store import SampleStore

SAMPLE_SCHEMA = "sample_id string, files array<struct<mate: int, file_path: string>>, version string"


class ReadStore:
    """A store of read pairs at ``path``, empty until the first load. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        schemas = {"samples": SAMPLE_SCHEMA, "pairs": PAIR_SCHEMA}
        self._store = SampleStore(
            spark, path, schemas, per_sample=("pairs",), spread="as_is"
        )

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._store.state()["commit_no"] > 0

    def _load(self, files: DataFrame, pairs: DataFrame) -> PublishedTable:
        file_list = F.sort_array(F.collect_list(F.struct("mate", "file_path"))).alias(
            "files"
        )
        samples = materialize(
            files.groupBy("sample_id").agg(
                file_list, F.lit(uuid.uuid4().hex).alias("version")
            )
        )
        self._store.replace_samples(samples, {"pairs": validate_mates(pairs)})
        report = OutputSpec(self.report(samples), per_sample=False, order=["sample_id"])
        return report.write(
            f"{self._store.path}/reports/load-{self._store.state()['commit_no']}"
        )

    def load_records(self, records: DataFrame) -> PublishedTable:
        """Load a read table's samples in one shuffle and publish their ``report``. Only mates 1 and 2 are loaded."""
        records = records.filter(F.col("mate").isin(*MATES))
        return self._load(list_read_files(records), pivot_mates(records))

    def load_sheet(self, sheet: DataFrame) -> PublishedTable:
        """Load the FASTQ files listed in a sample sheet, pairing mates on read, and publish their ``report``."""
        files = materialize(find_read_files(sheet.filter(HAS_ID)))
        require_read_files(sheet, files, paired=True)
        return self._load(files, read_fastq_pairs(files))

    def files(self) -> DataFrame:
        """Return the loaded files by ``sample_id`` and ``mate``, with a ``version`` that changes on each reload."""
        return self._store.rows("samples").select(
            "sample_id", F.inline("files"), "version"
        )

    def pairs(self, only: DataFrame | None = None) -> DataFrame:
        """Return the read pairs, optionally filtered to the samples in ``only``. Other samples' files are not opened."""
        return self._store.current("pairs", only, with_samples=False).drop("commit_no")

    def report(self, only: DataFrame | None = None) -> DataFrame:
        """Count complete pairs, unpaired mates and invalid records per non-empty sample, without scanning sequences."""
        return pair_counters(self.pairs(only))
