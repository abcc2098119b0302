"""Parquet tables with atomic commits, for incremental and streaming jobs.

A commit writes new data folders, then one JSON commit record listing every table's active folders. Readers use the
latest record, so a job that fails midway leaves the previous state intact. Nothing is overwritten or deleted;
folders not referenced by the latest record can be vacuumed. Only one writer at a time is supported.

Appended folders undergo tiered compaction with a merge factor of ``MERGE_EVERY``. After n commits, a table has
about ``MERGE_EVERY`` * log n folders, and each row has been rewritten about log n times.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.sources.filesystem import Folder, escape_glob_path
from clonetally.sources.results import (
    SAMPLE_PARTITION_COLUMN,
    OutputSpec,
    PartitionStrategy,
    publish,
    encode_sample_folder,
)

MERGE_EVERY = 32
COMMIT_FILE_TEMPLATE = "{:012d}.json"
# The partition name Spark uses for a null or empty partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
Tables = Mapping[str, DataFrame]


class TableStore:
    """A store of tables defined by DDL ``schemas``. Each row also records the ``commit_no`` that wrote it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, str],
        per_sample: tuple[str, ...] = (),
        spread: PartitionStrategy = "balanced",
    ):
        self.spark, self.path = spark, str(path)
        self._schemas = schemas
        self._per_sample = per_sample
        self._spread = spread
        self._records = Folder(spark, f"{self.path}/commits")
        self._commits_seen = sum(
            name.endswith(".json") for name in self._records.names()
        )

    def state(self) -> dict:
        """Return the latest commit record. Commit numbers are contiguous, which avoids relisting the commit log."""
        latest_commit_no = self._commits_seen
        while self._records.has(COMMIT_FILE_TEMPLATE.format(latest_commit_no + 1)):
            latest_commit_no += 1
        self._commits_seen = latest_commit_no
        if not latest_commit_no:
            return {"commit_no": 0, "batch_id": None, "folders": {}}
        return self._records.read_json(COMMIT_FILE_TEMPLATE.format(latest_commit_no))

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = f"{self._schemas[name]}, commit_no bigint"
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [escape_glob_path(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def rows(self, name: str, state: dict | None = None) -> DataFrame:
        """Read all rows in a table's active folders as of ``state``, which defaults to the latest commit."""
        return self._read(name, (state or self.state())["folders"].get(name, []))

    def _write(
        self,
        state: dict,
        tables: Tables,
        kept: Mapping[str, list[str]],
        **metadata: object,
    ) -> None:
        """Write the commit that follows ``state``, adding one new folder per table to its ``kept`` folders."""
        commit_no = state["commit_no"] + 1
        folder = f"data/{commit_no}-{uuid.uuid4().hex}"
        outputs, folders = {}, dict(kept)
        for name, df in tables.items():
            commit_no_expr = (
                f"coalesce(commit_no, {commit_no}L)"
                if "commit_no" in df.columns
                else f"{commit_no}L"
            )
            df = df.withColumn("commit_no", F.expr(commit_no_expr))
            outputs[name] = OutputSpec(
                df, "parquet", per_sample=name in self._per_sample, spread=self._spread
            )
            folders[name] = [*kept.get(name, []), f"{folder}/{name}"]
        publish(f"{self.path}/{folder}", outputs)
        record = state | metadata | {"commit_no": commit_no, "folders": folders}
        self._records.write_json(COMMIT_FILE_TEMPLATE.format(commit_no), record)

    def _merge_small_folders(self, name: str) -> None:
        """Compact a table's most recent folders into one, in a separate commit, every ``MERGE_EVERY`` appends."""
        state = self.state()
        n_appends, n_to_merge = state["appends"][name], 1
        while n_appends % MERGE_EVERY == 0:
            n_appends = n_appends // MERGE_EVERY
            n_to_merge = n_to_merge + MERGE_EVERY - 1
        if n_to_merge > 1:
            folders = state["folders"][name]
            merged = self._read(name, folders[-n_to_merge:])
            self._write(
                state, {name: merged}, state["folders"] | {name: folders[:-n_to_merge]}
            )

    def _append(
        self,
        state: dict,
        tables: Tables,
        kept: Mapping[str, list[str]],
        append_only: Collection[str],
    ) -> None:
        """Commit ``tables``, then compact the ``append_only`` tables as needed."""
        self._write(
            state,
            tables,
            kept,
            appends=Counter(state.get("appends")) + Counter(list(append_only)),
        )
        for name in append_only:
            self._merge_small_folders(name)

    def commit(
        self, append: Tables, replace: Tables | None = None, batch_id: int | None = None
    ) -> None:
        """Append to some tables and replace the contents of others in one atomic commit.

        Existing ``commit_no`` values are preserved.
        """
        state = self.state() | {"batch_id": batch_id}
        replace = replace or {}
        self._append(
            state,
            {**append, **replace},
            state["folders"] | dict.fromkeys(replace, []),
            append,
        )


def _parse_commit_no(folder: str) -> int:
    return int(folder.removeprefix("data/").split("-")[0])


class SampleStore(TableStore):
    """A store that replaces all of a sample's rows at once, without rewriting other samples' files.

    The ``samples`` table has one row per sample, whose ``commit_no`` identifies that sample's current rows.
    """

    def current(
        self, name: str, only: DataFrame | None = None, with_samples: bool = True
    ) -> DataFrame:
        """Read a per-sample table's current rows. ``only`` filters the samples; ``with_samples`` joins their columns.

        All other files are pruned. Spark needs a list of paths to plan a scan, so one name per sample is collected.
        """
        state = self.state()
        samples = self.rows("samples", state)
        if only is not None:
            samples = samples.join(only, "sample_id", "left_semi")
        sample_versions = samples.select("commit_no", encode_sample_folder()).collect()
        partitions = {
            (commit_no, f"{SAMPLE_PARTITION_COLUMN}={sample}")
            for commit_no, sample in sample_versions
        }
        commits = {commit_no for commit_no, _ in partitions}
        active_folders = [
            f"{folder}/{entry}"
            for folder in state["folders"].get(name, [])
            if _parse_commit_no(folder) in commits
            for entry in Folder(self.spark, f"{self.path}/{folder}").names()
            if (
                _parse_commit_no(folder),
                unquote(entry).removesuffix(DEFAULT_PARTITION_NAME),
            )
            in partitions
        ]
        df = self._read(name, active_folders)
        return df.join(samples, ["sample_id", "commit_no"]) if with_samples else df

    def replace_samples(self, samples: DataFrame, tables: Tables) -> None:
        """Upsert ``samples`` and replace all of their per-sample rows with those in ``tables``.

        Folders that no longer hold current data for any sample are dropped from the commit record.
        """
        state = self.state()
        unchanged_samples = self.rows("samples", state).join(
            samples, "sample_id", "left_anti"
        )
        commits = {
            row.commit_no
            for row in unchanged_samples.select("commit_no").distinct().collect()
        }
        retained_folders = {
            name: [
                folder
                for folder in folders
                if name not in self._per_sample or _parse_commit_no(folder) in commits
            ]
            for name, folders in state["folders"].items()
            if name != "samples"
        }
        append_only = [name for name in tables if name not in self._per_sample]
        all_samples = unchanged_samples.unionByName(samples, allowMissingColumns=True)
        self._append(
            state, {**tables, "samples": all_samples}, retained_folders, append_only
        )
