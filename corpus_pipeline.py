"""Process raw documents into balanced shards of training text.

Each stage takes the session, the previous stage's output, and the directory with the ``labels`` and ``benchmark``
tables. All stages but the last preserve the input columns. Empty input produces empty output, and extra columns
pass through regardless of name, except that the last stage overwrites ``shard`` and ``slot``. No stage truncates
a text or drops it because of its length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import Scratch, materialize
from clonetally.llm.corpus import read_documents, read_table, get_training_labels
from clonetally.llm.decontamination import drop_contaminated
from clonetally.llm.mixing import mix_sources
from clonetally.llm.quality_classifier import drop_poor_quality, fit_quality_model
from clonetally.llm.sharding import shard_documents, write_shards
from clonetally.llm.simhash import drop_near_duplicates
from clonetally.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop the documents it rejects, including null and blank texts."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    return drop_poor_quality(docs, fit_quality_model(docs, labels))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Duplicate rows form one cluster, as do blank texts.

    Ties on ID and text go to the row whose remaining columns sort first.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones by repeating rows, IDs included. Null is a separate source."""
    return mix_sources(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    ).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` (one of 16) and a ``slot`` within it. Identical texts, even nulls, share a shard.

    Slot order preserves the mixture: a document repeated n times appears once in each of n equal segments of its
    shard, and every contiguous range of a shard contains the sources at their target weights.
    """
    return shard_documents(docs, shards=16, interleave=True)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_target_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    A stage's input and intermediate tables are released once its result is written, so at most two results coexist.
    """
    docs = read_documents(spark, sf_dir)
    scratch = Scratch()
    for _, stage in STAGES:
        with scratch as previous_scratch:
            result = stage(spark, docs, sf_dir)
        with Scratch() as scratch:
            docs = materialize(result)
        previous_scratch.release()
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the shards."""
    parser = argparse.ArgumentParser(
        description="From raw documents to balanced shards of training text."
    )
    parser.add_argument(
        "path",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("--outdir", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.path), args.outdir)


if __name__ == "__main__":
    main()
