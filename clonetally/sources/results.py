"""Write tables and sequences to files and read them back.

Per-sample output is partitioned into one ``sample=<id>`` folder per sample. A large sample is written by many tasks
as multiple part files; for sorted output, file name order matches row order. Existing output is never overwritten.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clonetally.execution import run_concurrently, join_by_size
from clonetally.sources.fastq_files import read_sequence_parts
from clonetally.sources.filesystem import Folder
from clonetally.sources.sequence_source import RECORD_LINES, register_sequence_source

SAMPLE_PARTITION_COLUMN = "sample"
MAX_FOLDER_NAME_LENGTH = 200
# Marker for truncated folder names (never occurs in an encoded ID), and the lookup table mapping them to full IDs.
TRUNCATION_MARKER = "~~"
LONG_IDS_PATH = "_long_ids/table"
PartitionStrategy = Literal["balanced", "by_sample", "as_is"]

_LOSSLESS_TEXT_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Maps each format to its Spark data source and options.
FORMATS = {
    "csv": ("csv", {**_LOSSLESS_TEXT_OPTIONS, "header": True}),
    "tsv": (
        "csv",
        {**_LOSSLESS_TEXT_OPTIONS, "header": True, "sep": "\t", "extension": "tsv"},
    ),
    "headerless_tsv": (
        "csv",
        {**_LOSSLESS_TEXT_OPTIONS, "header": False, "sep": "\t", "extension": "tsv"},
    ),
    "json": ("json", {"ignoreNullFields": False}),
    "parquet": ("parquet", {}),
    "text": ("text", {}),
}
# An unquoted empty field is always read as null; overriding nullValue preserves a quoted "" as an empty string.
_DELIMITED_READ_OPTIONS = {
    "multiLine": True,
    "nullValue": "\0",
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def encode_sample_folder() -> Column:
    """Encode ``sample_id`` as a filesystem-safe folder name: URL-encoded, with ``%`` replaced by ``~``.

    Names over the length limit fall back to a prefix of the ID plus its hash.
    """
    encoded, prefix = (
        f"replace(url_encode({expr}), '%', '~')"
        for expr in ("sample_id", "left(sample_id, 12)")
    )
    truncated = f"concat({prefix}, '{TRUNCATION_MARKER}', md5(sample_id))"
    too_long = f"3 * octet_length(sample_id) > {MAX_FOLDER_NAME_LENGTH} AND length({encoded}) > {MAX_FOLDER_NAME_LENGTH}"
    return F.expr(
        f"if({too_long}, {truncated}, {encoded}) AS {SAMPLE_PARTITION_COLUMN}"
    )


def _decode_sample_folder() -> Column:
    return F.expr(
        f"url_decode(replace(coalesce({SAMPLE_PARTITION_COLUMN}, ''), '~', '%'))"
    )


@dataclass(frozen=True)
class PublishedTable:
    """A reference to a written table. ``schema`` is a DDL string."""

    path: str
    format: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its declared schema. Every file's header must match the schema's column names."""
        schema = StructType.fromDDL(self.schema)
        if self.format in RECORD_LINES:
            part_files = spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            ).select(
                F.regexp_extract(
                    "path", f".*/{SAMPLE_PARTITION_COLUMN}=([^/]*)", 1
                ).alias(SAMPLE_PARTITION_COLUMN),
                F.col("_metadata.file_path").alias("address"),
                F.col("length").alias("size"),
            )
            return read_sequence_parts(
                self._with_sample_id(part_files), self.format
            ).select(schema.names)
        source, options = FORMATS[self.format]
        reader = spark.read.format(source).options(
            **options, **(_DELIMITED_READ_OPTIONS if source == "csv" else {})
        )
        if self.format != "headerless_tsv":
            return reader.load(self.path, schema=schema, recursiveFileLookup=True)
        file_schema = StructType(
            [field for field in schema if field.name != "sample_id"]
        )
        df = reader.load(
            self.path, schema=file_schema.add(SAMPLE_PARTITION_COLUMN, "string")
        )
        return self._with_sample_id(df).select(schema.names)

    def _with_sample_id(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        if not Folder(spark, self.path).has(LONG_IDS_PATH):
            return df.withColumn("sample_id", _decode_sample_folder())
        joined = join_by_size(
            df,
            spark.read.parquet(f"{self.path}/{LONG_IDS_PATH}"),
            [SAMPLE_PARTITION_COLUMN],
            "left",
        )
        return joined.withColumn(
            "sample_id", F.coalesce("sample_id", _decode_sample_folder())
        )


@dataclass(frozen=True)
class OutputSpec:
    """A DataFrame and its write options.

    When ``order`` is not set, ``spread`` controls how per-sample output is partitioned across write tasks:
    ``balanced`` rebalances it into a few evenly sized files; ``by_sample`` suits reports with a few rows per sample;
    ``as_is`` skips the shuffle, for data where each partition already holds only a few samples.
    """

    frame: DataFrame
    format: str = "csv"
    per_sample: bool = True
    order: Sequence[Column | str] = ()
    subfolders: Sequence[str] = ()
    spread: PartitionStrategy = "balanced"
    gzip: bool = False

    def _save(self, df: DataFrame, partition_cols: list[str], path: str) -> None:
        if self.format in RECORD_LINES:
            spark = df.sparkSession
            subfolders = (F.concat(F.lit(f"{name}="), name) for name in partition_cols)
            records = df.select(
                F.concat_ws("/", *subfolders).alias("folder"),
                *df.drop(*partition_cols).columns,
            )
            writer = (
                records.sortWithinPartitions("folder")
                .write.format(register_sequence_source(spark))
                .mode("append")
            )
            writer.save(Folder(spark, path).uri, kind=self.format, gzip=self.gzip)
        else:
            source, options = FORMATS[self.format]
            codec_options = {"compression": "gzip"} if self.gzip else {}
            df.write.format(source).options(**options, **codec_options).partitionBy(
                *partition_cols
            ).save(path)

    def write(self, path: str) -> PublishedTable:
        """Write the table to ``path``, which must not already exist."""
        df = self.frame
        partition_cols = list(self.subfolders)
        id_in_path_only = self.per_sample and self.format in (
            "headerless_tsv",
            *RECORD_LINES,
        )
        if self.per_sample:
            df = df.select("*", encode_sample_folder())
            partition_cols = [SAMPLE_PARTITION_COLUMN, *partition_cols]
            df = df.drop("sample_id") if id_in_path_only else df
        if self.order:
            df = df.orderBy(*partition_cols, *self.order)
        elif partition_cols and self.spread == "balanced":
            df = df.hint("rebalance", *partition_cols)
        elif partition_cols and self.spread == "by_sample":
            df = df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, *partition_cols
            )
        self._save(df, partition_cols, path)
        if id_in_path_only and Folder(df.sparkSession, path).has_match(
            f"*{TRUNCATION_MARKER}*"
        ):
            id_lookup = (
                self.frame.select("sample_id")
                .distinct()
                .select("*", encode_sample_folder())
            )
            id_lookup.filter(
                F.col(SAMPLE_PARTITION_COLUMN).contains(TRUNCATION_MARKER)
            ).write.parquet(f"{path}/{LONG_IDS_PATH}")
        published_df = (
            self.frame.drop(*self.subfolders)
            if self.format in RECORD_LINES
            else self.frame
        )
        return PublishedTable(
            path, self.format, published_df.schema.toNullable().toDDL()
        )


def publish(
    out_dir: str, outputs: Mapping[str, OutputSpec]
) -> dict[str, PublishedTable]:
    """Write all outputs concurrently, each to ``<out_dir>/<name>``."""
    spark = next(iter(outputs.values())).frame.sparkSession
    writes = [
        partial(output.write, f"{out_dir}/{name}") for name, output in outputs.items()
    ]
    return dict(zip(outputs, run_concurrently(spark, *writes)))


def sample_report_output(
    metrics: DataFrame, format: str = "csv", subfolders: Sequence[str] = ()
) -> OutputSpec:
    """Build an output spec for a report with a few rows per sample, written as one small file per sample."""
    return OutputSpec(metrics, format, subfolders=subfolders, spread="by_sample")


def count_output(counts: DataFrame) -> OutputSpec:
    """Build an output spec for per-sample ``barcode<TAB>count`` files, sorted by descending count."""
    return OutputSpec(
        counts.select("sample_id", "barcode", "n"),
        "headerless_tsv",
        order=[F.desc("n"), "barcode"],
    )


def read_count_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read published count files as ``sample_id``, ``barcode`` and ``read_count``."""
    return PublishedTable(
        path, "headerless_tsv", "sample_id string, barcode string, read_count bigint"
    ).read(spark)


def _replace_line_breaks(name: Column | str) -> Column:
    return F.regexp_replace(F.concat_ws("", name), r"[\r\n]", " ").alias("name")


def fastq_output(
    reads: DataFrame,
    name: Column | str,
    subfolders: Sequence[str] = (),
    spread: PartitionStrategy = "balanced",
    gzip: bool = False,
) -> OutputSpec:
    """Build an output spec for ``seq`` and ``qual`` as per-sample four-line FASTQ (.fastq or .fastq.gz part files)."""
    records = reads.select(
        "sample_id", *subfolders, _replace_line_breaks(name), "seq", "qual"
    )
    return OutputSpec(records, "fastq", subfolders=subfolders, spread=spread, gzip=gzip)


def fasta_output(
    reads: DataFrame, name: Column | str, seq: str = "seq", gzip: bool = False
) -> OutputSpec:
    """Build an output spec for sequences as per-sample two-line FASTA (.fasta or .fasta.gz part files)."""
    return OutputSpec(
        reads.select("sample_id", _replace_line_breaks(name), F.col(seq).alias("seq")),
        "fasta",
        gzip=gzip,
    )


def read_csv_with_header(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV files with a common header: all columns as strings, or the ``schema`` columns by name, cast to type."""
    options = {
        **FORMATS["csv"][1],
        **_DELIMITED_READ_OPTIONS,
        "lineSep": None,
        "mode": "PERMISSIVE",
    }
    read_csv = partial(spark.read.csv, path, recursiveFileLookup=True, **options)
    if schema is None:
        return read_csv()
    if all(name.startswith(("_", ".")) for name in Folder(spark, path).names()):
        # An empty table is published as a folder with no data files, so there is no header to read.
        return read_csv(schema=schema)
    return read_csv().select(
        [F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )
