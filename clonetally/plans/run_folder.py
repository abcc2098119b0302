"""A run's output folder, which checkpoints completed stages so that a restarted run can reuse them.

::

    <table>/v<attempt>/                     a published table
    _stages/<stage>/v<attempt>.started      marker written before the attempt's tables
    _stages/<stage>/v<attempt>.finished     marker written after the tables, with the settings used
    run-<number>.json                       manifest of a completed run: its parameters and tables

An attempt without a ``finished`` marker is never read or written to again.
"""

import hashlib
import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clonetally.execution import Scratch
from clonetally.sources.filesystem import Folder
from clonetally.sources.results import OutputSpec, PublishedTable, publish

Outputs = Callable[[], Mapping[str, OutputSpec]]
# Increment whenever the published tables or columns change, so that older stages are not reused.
LAYOUT_VERSION = 2


class RunStopped(Exception):
    """Raised when a run is stopped intentionally."""


def stop_during(stage: str) -> Callable[[str], None]:
    """Return an ``on_written`` hook that leaves ``stage`` unfinished, to inspect its files or test a restart."""

    def stop(written_stage: str) -> None:
        if written_stage == stage:
            raise RunStopped(stage)

    return stop


def _read(spark: SparkSession, out_dir: str, table: dict) -> DataFrame:
    return PublishedTable(
        f"{out_dir}/{table['path']}", table["format"], table["schema"]
    ).read(spark)


def completed_runs(spark: SparkSession, out_dir: str) -> list[dict]:
    """Return the manifests of the completed runs in ``out_dir``, oldest first."""
    folder = Folder(spark, out_dir)
    return [
        folder.read_json(name)
        for name in folder.names()
        if name.startswith("run-") and name.endswith(".json")
    ]


def read_results(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a published table with its stored schema, as of the latest completed run.

    An earlier run's table, such as one for another cutoff, is current only if both runs have the same ``basis``:
    the same reads, counts and corrections. Raise ``FileNotFoundError`` if the table is superseded or was never published.
    """
    runs = completed_runs(spark, out_dir)
    runs_with_table = [run for run in runs if table in run["tables"]]
    for run in reversed(runs_with_table):
        if run is runs[-1] or "basis" in run and run["basis"] == runs[-1]["basis"]:
            return _read(spark, out_dir, run["tables"][table])
    if runs_with_table:
        raise FileNotFoundError(
            f"{table} in {out_dir} is superseded by a run with other input or settings"
        )
    raise FileNotFoundError(f"no completed run in {out_dir} has published {table}")


@dataclass(frozen=True)
class Stage:
    """A completed stage. Its ``fingerprint`` covers its own settings and those of its upstream stages."""

    name: str
    fingerprint: str
    after: str | None
    tables: dict[str, dict]
    reused: bool


class RunFolder:
    """Runs stages and publishes their tables to a folder. As a context manager, writes the run manifest if all succeed.

    ``on_written`` is called with a stage's name after its files are written but before it is marked finished; it may
    report progress, or raise to stop the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        params: dict,
        on_written: Callable[[str], None] | None = None,
    ):
        self.spark, self.path = spark, str(path)
        self._params = params
        self._on_written = on_written
        self._stages: list[Stage] = []
        self._pool = ThreadPoolExecutor()
        self._in_background = []

    def stage(
        self,
        name: str,
        build_outputs: Outputs,
        after: Stage | None = None,
        **settings: object,
    ) -> Stage:
        """Publish ``build_outputs()``, or reuse a finished attempt with the same settings and upstream stage.

        Scratch tables created by ``build_outputs`` are released afterwards.
        """
        metadata = {
            "layout": LAYOUT_VERSION,
            "settings": settings,
            "after": after and after.fingerprint,
        }
        metadata = json.loads(json.dumps(metadata, default=asdict))
        metadata["fingerprint"] = hashlib.sha256(
            json.dumps(metadata, sort_keys=True).encode()
        ).hexdigest()
        stage_folder = Folder(self.spark, f"{self.path}/_stages/{name}")
        marker_files = stage_folder.names()
        finished_markers = (
            stage_folder.read_json(file)
            for file in marker_files
            if file.endswith(".finished")
        )
        tables = next(
            (
                marker["tables"]
                for marker in finished_markers
                if marker["fingerprint"] == metadata["fingerprint"]
            ),
            None,
        )
        reused = tables is not None
        if not reused:
            attempt = f"v{1 + sum(file.endswith('.started') for file in marker_files)}"
            stage_folder.write_json(f"{attempt}.started", metadata)
            with Scratch() as scratch:
                published = publish(
                    self.path,
                    {
                        f"{table}/{attempt}": output
                        for table, output in build_outputs().items()
                    },
                )
            scratch.release()
            tables = {
                path.split("/")[0]: asdict(table) | {"path": path}
                for path, table in published.items()
            }
            if self._on_written:
                self._on_written(name)
            stage_folder.write_json(
                f"{attempt}.finished", metadata | {"tables": tables}
            )
        stage = Stage(name, metadata["fingerprint"], metadata["after"], tables, reused)
        self._stages.append(stage)
        return stage

    def stage_in_background(
        self,
        name: str,
        build_outputs: Outputs,
        after: Stage | None = None,
        **settings: object,
    ) -> None:
        """Run a stage in a background thread without blocking subsequent stages."""
        run_stage = inheritable_thread_target(self.spark)(self.stage)
        self._in_background.append(
            self._pool.submit(run_stage, name, build_outputs, after, **settings)
        )

    def wait(self) -> None:
        """Wait for the background stages and re-raise the first error, if any."""
        for future in self._in_background:
            future.result()

    def read(self, table: str) -> DataFrame:
        """Read a table from a completed stage of this run."""
        return _read(self.spark, self.path, self._tables()[table])

    def _tables(self) -> dict[str, dict]:
        return {
            name: table
            for stage in self._stages
            for name, table in stage.tables.items()
        }

    def __enter__(self) -> "RunFolder":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._pool.shutdown()
        if exc_type is None:
            self.wait()
            stage_statuses = {
                stage.name: "reused" if stage.reused else "computed"
                for stage in self._stages
            }
            upstream_fingerprints = sorted(
                {stage.after for stage in self._stages if stage.after}
            )
            manifest = {
                "params": self._params,
                "stages": stage_statuses,
                "basis": upstream_fingerprints,
                "tables": self._tables(),
            }
            run_number = len(completed_runs(self.spark, self.path)) + 1
            Folder(self.spark, self.path).write_json(
                f"run-{run_number:04d}.json", manifest
            )
