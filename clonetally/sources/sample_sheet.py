"""Read the sample sheet, a CSV with header columns ``id``, ``r1``, ``r2`` (optional) and ``construct``."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clonetally.params import require
from clonetally.sources.filesystem import file_info
from clonetally.sources.results import read_csv_with_header

LISTING_THREADS = 16


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the sample sheet as ``sample_id``, ``r1``, ``r2`` and ``construct``. Columns are resolved by name."""
    sheet = read_csv_with_header(spark, path)
    missing_cols = [
        name for name in ("id", "r1", "construct") if name not in sheet.columns
    ]
    require(
        not missing_cols,
        f"the sample sheet {path} has no column {', '.join(missing_cols)}",
    )
    r2_expr = "r2" if "r2" in sheet.columns else "string(NULL) AS r2"
    return sheet.selectExpr("id AS sample_id", "r1", r2_expr, "construct")


def find_existing_files(paths_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` values that point to existing files, with their ``FileInfo`` fields.

    Spark needs a list of paths to plan a scan, so only the paths are collected to the driver.
    """
    paths = [
        row.file_path
        for row in paths_df.select("file_path")
        .filter("file_path != ''")
        .distinct()
        .collect()
    ]
    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        infos = pool.map(partial(file_info, paths_df.sparkSession), paths)
    existing_files = [
        {"file_path": path, **info._asdict()}
        for path, info in zip(paths, infos)
        if info
    ]
    schema = pa.schema(
        dict.fromkeys(["file_path", "uri", "address", "version"], pa.string())
        | {"size": pa.int64()}
    )
    return paths_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(existing_files, schema)
    )


def find_read_files(sheet: DataFrame) -> DataFrame:
    """Return the sheet's existing read files as ``sample_id``, ``mate``, ``file_path`` and the ``FileInfo`` fields."""
    paths_df = sheet.selectExpr(
        "sample_id", "stack(2, 1, r1, 2, r2) AS (mate, file_path)"
    ).distinct()
    return paths_df.join(find_existing_files(paths_df), "file_path")
