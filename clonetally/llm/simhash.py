"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clonetally.execution import look_up, materialize
from clonetally.llm.anchors import link_fingerprints
from clonetally.llm.components import connected_components
from clonetally.llm.corpus import (
    document_key,
    filter_by_keys,
    serialize_non_text_columns,
    without,
)
from clonetally.llm.words import Words, map_texts, lengths_to_offsets, concat_ranges

SEED = 42
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hashes of all space-joined shingles as one flat array, and the shingle count per text."""
    buffer = np.frombuffer(words.data, np.uint8).copy()
    buffer[words.ends] = ord(" ")
    joined = buffer[words.inside | np.roll(words.inside, 1)].tobytes()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), counts
    )
    spans = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    return (
        np.fromiter(
            (xxh64_intdigest(joined[start:end], SEED) for start, end in spans), "<u8"
        ),
        counts,
    )


def fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes."""
    hashes, counts = _shingle_hashes(Words(texts, lower=True), shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its cluster's smallest key, null for singletons)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint = map_texts(
        partial(fingerprint_batch, shingle_words=shingle_words), "bigint"
    )
    rows = materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    clustered = materialize(
        distinct.join(components, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    leaders = clustered.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("members")
    )
    leader_lookup = look_up(clustered, leaders, ["root"], "members").select(
        "fingerprint", "leader", "copies"
    )
    return look_up(rows, leader_lookup, ["fingerprint"], "copies")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Texts are ASCII-lowercased and split on whitespace; a text shorter than a shingle yields a single shingle.
    Fingerprints match if their Hamming distance is at most ``max_distance``. Tied bits are 0. A null or blank text
    has fingerprint 0 and is matched like any other. Duplicate rows are all returned. Rows with a null id are matched
    too, but ``component_id`` is null only if the component has no other id. Only ``doc_id`` and ``text`` are read.
    """
    clusters = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    return clusters.selectExpr(
        "key.doc_id", "fingerprint", "coalesce(leader, key).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id and preserving all columns.

    Ties are broken by the smaller text hash, then by the sort order of ``serialize_non_text_columns``.
    """
    clustered = _cluster_by_fingerprint(docs, shingle_words, max_distance).filter(
        "leader IS NOT NULL"
    )
    duplicate_keys = materialize(
        clustered.groupBy("key", "leader").count().filter("key != leader OR count > 1")
    )
    tied_leaders = filter_by_keys(docs, duplicate_keys.filter("key = leader")).select(
        document_key().alias("key"),
        F.struct("*").alias("document"),
        serialize_non_text_columns().alias("rest"),
    )
    deduplicated_leaders = tied_leaders.groupBy("key").agg(
        F.min_by("document", "rest").alias("document")
    )
    return without(docs, duplicate_keys).union(
        deduplicated_leaders.select("document.*")
    )
