"""Ingest a stream of uploaded files (``raw_files``) into a reads table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.execution import Scratch, join_by_size
from clonetally.sources.uploads import (
    IS_FASTQ,
    bad_files,
    fastq_records,
    parse_fastq_uploads,
)
from clonetally.streaming.job import StreamJob


class UploadIngest(StreamJob):
    """Loads the records of valid FASTQ files, quarantines invalid files, and logs every file in a ledger.

    All three tables are committed atomically, so the ledger never reports records that were not stored.
    """

    SCHEMAS = {
        "reads": "file_path string, record_no bigint, sample_id string, title string, seq string, qual string",
        "quarantine": "file_path string, sample_id string, reason string, payload binary",
        "ledger": "file_path string, sample_id string, status string, n_records bigint, n_bases bigint",
    }
    PER_SAMPLE = ("reads",)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Return the new rows for all three tables, decompressing and parsing each file only once."""
        parsed = parse_fastq_uploads(batch)
        rejected = join_by_size(
            batch.select("file_path", "payload"), bad_files(parsed), ["file_path"]
        )
        chunks = parsed.selectExpr(
            "file_path",
            "sample_id",
            "if(fault IS NULL, 'loaded', 'rejected') AS status",
            "if(fault IS NULL, records.seq, array()) AS seqs",
        )
        skipped = batch.filter(f"NOT ({IS_FASTQ})").selectExpr(
            "file_path", "sample_id", "'skipped'", "array()"
        )
        agg_exprs = (
            "sum(size(seqs)) AS n_records",
            "sum(aggregate(seqs, 0L, (n, seq) -> n + length(seq))) AS n_bases",
        )
        return {
            "reads": fastq_records(parsed),
            "quarantine": rejected.select(
                "file_path", "sample_id", "reason", "payload"
            ),
            "ledger": chunks.union(skipped)
            .groupBy("file_path", "sample_id", "status")
            .agg(*map(F.expr, agg_exprs)),
        }

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the batch, then release its intermediate tables, since the stream may run for months."""
        with Scratch() as scratch:
            super().commit_batch(batch, batch_id)
        scratch.release()

    def ledger(self) -> DataFrame:
        """Return each file's status (``loaded``, ``rejected`` or ``skipped``) and stored record and base counts."""
        return self.store.rows("ledger").drop("commit_no")

    def reads(self) -> DataFrame:
        """Return the records of all loaded files."""
        return self.store.rows("reads").drop("commit_no")
