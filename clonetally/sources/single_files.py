"""Write text tables as single files with fixed names, for tools that cannot read a folder of part files.

Spark formats, sorts and writes the lines as part files in parallel. Only the final concatenation uses a single task
for each file; it streams bytes without holding rows in memory. Each file is staged, then renamed once complete.
"""

import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from posixpath import dirname
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.execution import materialize, materialize_with_sum, new_scratch_path
from clonetally.sources.filesystem import Folder, resolve_arrow_path
from clonetally.sources.results import FORMATS, OutputSpec

COPY_BUFFER_BYTES = 8 * 1024 * 1024
FILES_PER_TASK = 32


class FileSet(NamedTuple):
    """Files that share a schema: one per row of ``owners``, at the relative ``path``, even if no ``rows`` match.

    ``path`` is derived from ``sample_id`` in both ``owners`` and ``rows``. The selected ``columns`` are written in
    a delimited ``format``, sorted by sample and then by the numeric ``priority`` expression, descending.
    """

    path: Column
    owners: DataFrame
    rows: DataFrame
    columns: Sequence[str]
    format: str = "csv"
    priority: str = "0"

    def headers(self) -> DataFrame:
        """Return the ``sample_id``, ``path`` and ``header`` of each file."""
        options = FORMATS[self.format][1]
        header = (
            options.get("sep", ",").join(self.columns) + "\n"
            if options["header"]
            else ""
        )
        return self.owners.select(
            "sample_id", self.path.alias("path"), F.lit(header).alias("header")
        )

    def lines(self) -> DataFrame:
        """Serialize each row as ``value``, with the target file's ``file_key`` and the sort key ``place``."""
        line = F.to_csv(
            F.struct(*(f"`{name}`" for name in self.columns)),
            _stringify_options(FORMATS[self.format][1]),
        )
        sort_key = F.expr(f"struct(sample_id, -bigint({self.priority}) AS later)")
        return self.rows.select(
            F.md5(self.path).alias("file_key"),
            sort_key.alias("place"),
            line.alias("value"),
        )


def _stringify_options(options: dict) -> dict[str, str]:
    return {
        name: str(value).lower() for name, value in options.items() if name != "header"
    }


def _concatenate_parts(parts_uri: str, out_uri: str, file_spec: dict) -> int:
    """Concatenate the header and parts into a hidden staging file, rename it to the target and return its size."""
    (source_fs, parts_root), (target_fs, out_root) = resolve_arrow_path(
        parts_uri
    ), resolve_arrow_path(out_uri)
    entries = source_fs.get_file_info(
        FileSelector(
            f"{parts_root}/file_key={file_spec['file_key']}", allow_not_found=True
        )
    )
    parts = [entry for entry in entries if entry.base_name.startswith("part-")]
    target_path = f"{out_root}/{file_spec['path']}"
    staging_path = f"{dirname(target_path)}/.draft-{uuid.uuid4().hex}"
    target_fs.create_dir(dirname(target_path))
    with target_fs.open_output_stream(staging_path) as stream:
        try:
            stream.write(file_spec["header"].encode())
            for part in sorted(
                parts, key=lambda entry: (len(entry.base_name), entry.base_name)
            ):
                with source_fs.open_input_stream(part.path) as source:
                    shutil.copyfileobj(source, stream, COPY_BUFFER_BYTES)
            size = stream.tell()
        except OSError:
            target_fs.delete_file(staging_path)
            raise
    target_fs.move(staging_path, target_path)
    return size


def write_single_files(file_sets: Sequence[FileSet], out_dir: str) -> DataFrame:
    """Write the files, overwriting existing ones, and return their ``sample_id``, ``path`` and ``n_bytes``."""
    spark = file_sets[0].rows.sparkSession
    parts_dir = new_scratch_path(spark, "parts")
    lines = reduce(
        DataFrame.union, (file_set.lines() for file_set in file_sets)
    ).orderBy("file_key", "place", "value")
    OutputSpec(
        lines.drop("place"),
        "text",
        per_sample=False,
        subfolders=["file_key"],
        spread="as_is",
    ).write(parts_dir)
    parts_uri = Folder(spark, parts_dir).uri
    out_uri = Folder(spark, out_dir).uri

    def assemble_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [
                _concatenate_parts(parts_uri, out_uri, file_spec)
                for file_spec in batch.to_pylist()
            ]
            yield batch.select(["sample_id", "path"]).append_column(
                "n_bytes", pa.array(sizes, pa.int64())
            )

    files, n_files = materialize_with_sum(
        reduce(DataFrame.union, (file_set.headers() for file_set in file_sets))
    )
    n_partitions = max(spark.sparkContext.defaultParallelism, n_files // FILES_PER_TASK)
    partitioned_files = files.withColumn("file_key", F.md5("path")).repartition(
        n_partitions, "file_key"
    )
    return materialize(
        partitioned_files.mapInArrow(
            assemble_files, "sample_id string, path string, n_bytes bigint"
        )
    )
