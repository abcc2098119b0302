"""Read FASTA and count files of any size by path.

Uncompressed files are split into byte ranges and read in parallel. A gzip file is not splittable, so one task reads it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.params import require


def rtrim_sql(line: str) -> str:
    """Build SQL that strips trailing spaces, tabs and carriage returns. Most lines have none and skip the trim."""
    needs_trim = " OR ".join(
        f"endswith({line}, '{char}')" for char in (" ", r"\t", r"\r")
    )
    return rf"if({needs_trim}, trim(TRAILING ' \t\r' FROM {line}), {line})"


def parse_fasta_fields(record: str) -> list[Column]:
    """Extract ``read_id`` and ``seq`` from a FASTA record whose leading ``>`` has been removed."""
    return [
        F.regexp_extract(record, r"\A[^ \t\n]*", 0).alias("read_id"),
        F.regexp_replace(record, r"\A[^\n]*+\n?|\n", "").alias("seq"),
    ]


def _require_headers(raw_records: DataFrame) -> None:
    """Validate that each file's first raw record (the text before the first delimiter) is blank or starts with '>'."""
    flagged = raw_records.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS first_byte",
        "monotonically_increasing_id() AS piece_no",
        r"value RLIKE r'\A\s*+(>|\z)' AS is_header",
    )
    files = (
        flagged.filter("first_byte = 0")
        .groupBy("file_path")
        .agg(F.min_by("is_header", "piece_no").alias("good"))
    )
    invalid = files.filter("NOT good").agg(F.count("*"), F.min("file_path")).first()
    require(
        not invalid[0],
        f"{invalid[0]} of the files do not start with a FASTA header line, among them {invalid[1]}",
    )


def read_fasta(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read FASTA files at or under ``path`` as ``file_path``, ``read_id`` and ``seq``. Raise on non-FASTA input."""
    raw_records = spark.read.text(path, lineSep="\n>", recursiveFileLookup=True)
    _require_headers(raw_records)
    # After splitting, only the first record in each file still has its leading '>'.
    record = F.regexp_replace("value", r"\A\s*+>|(?<![ \t\r])[ \t\r]++(?=\n|\z)", "")
    records = raw_records.filter(F.col("value").rlike(r"\S")).select(
        "_metadata.file_path", record.alias("record")
    )
    return records.select("file_path", *parse_fasta_fields("record"))


def read_count_file(spark: SparkSession, path: str, sample_id: str) -> DataFrame:
    """Read one sample's headerless ``barcode<TAB>count`` file as ``sample_id``, ``barcode`` and ``read_count``."""
    counts = spark.read.csv(
        path, "barcode string, read_count bigint", sep="\t", escape='"', mode="FAILFAST"
    )
    return counts.select(F.lit(sample_id).alias("sample_id"), "*")
