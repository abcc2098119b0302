"""Helpers for reading, keying, sampling and filtering documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import join_by_size
from clonetally.functions.structs import expand_struct
from clonetally.sources.filesystem import file_size

FOLDS = 5
ROW_GROUP_BYTES = 64 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory.

    The tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text),
    ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, html).
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is a single file too small for multiple row groups."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = file_size(spark, f"{data_dir}/documents.parquet")
    if size_bytes is not None and size_bytes < ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Return a composite key that distinguishes documents with null or duplicate IDs. It sorts by ID, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def serialize_non_text_columns() -> Column:
    """Serialize all columns except ``text`` to JSON for exact comparison, with microsecond timestamp precision."""
    ts_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    options = {
        "timestampFormat": ts_format,
        "timestampNTZFormat": ts_format,
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    }
    return F.to_json(F.struct("*").dropFields("text"), options)


def with_struct_fields(
    docs: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add an expensive struct's fields, listed in ``field_names``, as columns, replacing any with the same names."""
    return docs.drop(*field_names).select("*", expand_struct(struct))


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(
        F.struct("*").alias("document"), document_key().alias("key")
    )
    return join_by_size(keyed_docs, keys.select("key"), ["key"], how).select(
        "document.*"
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents whose ``document_key`` appears in the ``key`` column of ``keys`` (left semi join)."""
    return _join_on_document_key(docs, keys, "left_semi")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``document_key`` appears in the ``key`` column of ``keys`` (left anti join)."""
    return _join_on_document_key(docs, keys, "left_anti")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        0
    )


def get_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for rows outside the holdout set whose ``label_column`` is 0 or 1."""
    training_labels = labels.filter(~held_out() & F.col(label_column).isin(0, 1))
    return training_labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    )


def sample_by_id(df: DataFrame, id_column: str, max_ids: int) -> DataFrame:
    """Return the rows for at most ``max_ids`` IDs, sampled by hash. Only IDs are sorted; null IDs are excluded."""
    sampled_ids = df.select(id_column).orderBy(F.xxhash64(id_column)).limit(max_ids)
    return df.join(F.broadcast(sampled_ids), id_column, "left_semi")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` labelled IDs, sampled by ID hash.

    Null labels and labels with no matching document are ignored. If an ID has conflicting labels, the lowest is used.
    """
    sampled_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
