"""Load and parse earlier runs' statistics files as ``run_name``, ``sample_id``, ``file_name`` and ``file_text``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_KEY = ["run_name", "sample_id", "file_name"]

# Maps each output column to its source header name and data type.
COLUMNS = {
    "source_file": ("file", "string"),
    "num_seqs": ("num_seqs", "bigint"),
    "sum_len": ("sum_len", "bigint"),
    "min_len": ("min_len", "bigint"),
    "avg_len": ("avg_len", "double"),
    "max_len": ("max_len", "bigint"),
    "n_unique": ("nUnique", "bigint"),
    "n_reads": ("nReads", "bigint"),
    "n_true_bcs": ("nTrueBCs", "bigint"),
    "n_corrected": ("nCorrected", "bigint"),
}
NUMBER_PATTERNS = {
    "bigint": r"\A[0-9]{1,18}\z",
    "double": r"\A[0-9]{1,18}(\.[0-9]+)?\z",
}


def read_stat_folders(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the ``*stats.tsv`` and ``*stats.csv`` files under ``path``, laid out as ``<run>/<sample>/<file>``."""
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*stats.[tc]sv"
    )
    if files.select("path").isEmpty():
        raise FileNotFoundError(
            f"no statistics files are under {path}; the output of 'run' is summed up by 'report'"
        )
    key_exprs = [
        f"element_at(split(path, '/'), {i - len(FILE_KEY)}) AS {name}"
        for i, name in enumerate(FILE_KEY)
    ]
    return files.selectExpr(
        *key_exprs, "try_validate_utf8(string(content)) AS file_text"
    )


def parse_stat_files(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse each line whose field count matches its file's header into a typed row. Headers may list any columns.

    Missing columns and malformed numbers become null. With ``keep_empty``, a file with no valid data lines
    produces one row with a null ``line_no``.
    """

    def build_column_expr(name: str, header: str, data_type: str) -> str:
        field = f"get(fields, int(array_position(header, '{header}')) - 1)"
        if data_type in NUMBER_PATTERNS:
            field = f"CAST(regexp_substr({field}, r'{NUMBER_PATTERNS[data_type]}') AS {data_type})"
        return f"{field} AS {name}"

    separator = r"CASE WHEN endswith(file_name, '.tsv') THEN '\t' WHEN endswith(file_name, '.csv') THEN ',' END"
    lines = rf"transform(array_remove(split(file_text, r'\r?\n|\r\z'), ''), line -> split(line, {separator}))"
    valid_lines = F.expr(
        "filter(transform(lines, (fields, i) -> struct(i AS line_no, fields)),"
        " line -> line.line_no > 0 AND array_size(line.fields) = array_size(lines[0]))"
    )
    return (
        files.selectExpr(*FILE_KEY, f"{lines} AS lines")
        .select(
            *FILE_KEY,
            F.get("lines", 0).alias("header"),
            F.inline_outer(valid_lines) if keep_empty else F.inline(valid_lines),
        )
        .selectExpr(
            *FILE_KEY,
            "line_no",
            *[build_column_expr(name, *spec) for name, spec in COLUMNS.items()],
        )
    )
