"""Exact BM25 ranking over a whole corpus, using a document-partitioned inverted index.

Each task indexes its input texts into *segments* of bounded size, so neither texts nor postings are shuffled, and the
posting list of a term found in every document is distributed like the documents. Query blocks are then broadcast to
all segments, where ``range_maxima`` finds the top documents without scoring the others. A pilot fraction of the
segments is searched first: its k-th best scores are lower bounds that let the remaining segments prune nearly
everything, increasingly so as the corpus grows.

Terms are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. Scores are integers, so
they do not depend on summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from clonetally.execution import materialize, materialize_with_sum
from clonetally.llm.range_maxima import DOCUMENT_BITS, PostingLists
from clonetally.llm.words import ALPHANUMERIC, Words, map_texts, iter_text_slices

FILTER_BITS = 22
PILOT_FRACTION = 1 / 32
IMPACT_SCALE = 10**6
SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, doc_lengths array<bigint>, n_terms bigint, "
    "terms array<binary>, list_lengths array<bigint>, documents binary, frequencies binary"
)


@dataclass(frozen=True)
class RankingParams:
    """The number of results per query, and BM25's k1 and b in hundredths."""

    top: int = 50
    k1_percent: int = 200
    b_percent: int = 50

    def __post_init__(self):
        if self.top < 1 or self.k1_percent < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be positive, k1_percent not negative and b_percent from 0 to 100"
            )


@dataclass(frozen=True, eq=False)
class SearchIndex:
    """Materialized ``segments`` in ``n_parts`` partitions, covering ``n_docs`` documents with ``n_terms`` total tokens."""

    segments: DataFrame
    n_parts: int
    n_docs: int
    n_terms: int


def _tokenize(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, lower=True)


def _hash_to_filter_slots(words: Words) -> np.ndarray:
    return (words.hashes() >> 64 - FILTER_BITS).astype(np.int32)


def _build_term_filter(queries: DataFrame) -> np.ndarray:
    """Build a fixed-size packed bitmap with a bit set for the hash of each query term."""

    def extract_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    [np.unique(_hash_to_filter_slots(_tokenize(texts)))], ["slot"]
                )

    bitmap = np.zeros(2**FILTER_BITS, bool)
    bitmap[
        queries.select("text")
        .mapInArrow(extract_slots, "slot int")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    return np.packbits(bitmap)


def _to_list_row(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_segment(chunks: list[tuple[pa.Table, pa.Array]]) -> pa.RecordBatch:
    """Build an inverted index segment from (documents, indexed tokens) chunks. Documents are numbered in id order."""
    docs = pa.concat_tables(table for table, _ in chunks).combine_chunks()
    encoded_terms = pa.concat_arrays([terms for _, terms in chunks]).dictionary_encode()
    doc_order = pc.sort_indices(docs["doc_id"]).to_numpy()
    doc_indices = np.repeat(np.argsort(doc_order), docs["n_indexed"].to_numpy())
    occurrences = (
        encoded_terms.indices.to_numpy().astype(np.int64) << DOCUMENT_BITS | doc_indices
    )
    postings, frequencies = np.unique(occurrences, return_counts=True)
    lengths = np.bincount(postings >> DOCUMENT_BITS)
    term_order, posting_order = (
        np.argsort(-sizes, kind="stable")
        for sizes in (lengths, np.repeat(lengths, lengths))
    )
    return pa.record_batch(
        {
            "doc_ids": _to_list_row(docs["doc_id"].chunk(0).take(doc_order)),
            "doc_lengths": _to_list_row(docs["length"].chunk(0).take(doc_order)),
            "n_terms": [pc.sum(docs["length"]).as_py()],
            "terms": _to_list_row(
                encoded_terms.dictionary.take(term_order).cast(pa.binary())
            ),
            "list_lengths": _to_list_row(lengths[term_order]),
            "documents": [
                (postings[posting_order] % 2**DOCUMENT_BITS).astype("<u4").tobytes()
            ],
            "frequencies": [frequencies[posting_order].astype("<u4").tobytes()],
        }
    )


def build_index(
    docs: DataFrame, for_queries: DataFrame | None = None, segment_terms: int = 2**21
) -> SearchIndex:
    """Index the full text of every row, in segments of about ``segment_terms`` tokens.

    If ``for_queries`` (a DataFrame with a ``text`` column) is given, posting lists those queries cannot use are
    omitted, and the index is valid only for them. Every row is a document, including duplicates and rows with a null
    id. Null texts and texts without terms are excluded from the index and its statistics.
    """
    if not 0 < segment_terms <= 2 ** (DOCUMENT_BITS - 1):
        raise ValueError(f"segment_terms must be from 1 to {2 ** (DOCUMENT_BITS - 1)}")
    packed_filter = None if for_queries is None else _build_term_filter(for_queries)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_filter = (
            None if packed_filter is None else np.unpackbits(packed_filter).view(bool)
        )
        chunks, size = [], 0
        for batch in batches:
            ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], min(segment_terms, 2**20)):
                words = _tokenize(texts)
                positions = (
                    np.arange(len(words))
                    if term_filter is None
                    else np.flatnonzero(term_filter[_hash_to_filter_slots(words)])
                )
                doc_stats = {
                    "length": np.diff(words.bounds),
                    "n_indexed": np.diff(np.searchsorted(positions, words.bounds)),
                }
                rows = pa.table({"doc_id": ids[: len(texts)], **doc_stats}).filter(
                    doc_stats["length"] > 0
                )
                ids = ids[len(texts) :]
                if len(rows):
                    chunks.append((rows, words.spellings().take(positions)))
                    size += len(rows) + len(positions)
                if size >= segment_terms:
                    yield _build_segment(chunks)
                    chunks, size = [], 0
        if chunks:
            yield _build_segment(chunks)

    observation = Observation()
    metrics = (
        "max(part) + 1 AS n_parts",
        "sum(size(doc_ids)) AS n_docs",
        "sum(n_terms) AS n_terms",
    )
    segments = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index_partition, SEGMENT_SCHEMA
    )
    materialized = materialize(
        segments.withColumn("part", F.spark_partition_id()).observe(
            observation, *map(F.expr, metrics)
        )
    )
    return SearchIndex(
        materialized, **{name: total or 0 for name, total in observation.get.items()}
    )


def _weight_query_terms(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return one numbered row per ``item_id``, with its ``terms`` found in the index and their positive IDF ``weights``."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return pa.ListArray.from_arrays(
            words.bounds, words.spellings().cast(pa.binary())
        )

    query_terms = queries.select(
        "item_id", F.explode(map_texts(extract_terms, "array<binary>")).alias("term")
    ).distinct()
    idf = F.floor(
        1000 * F.log(float(2 * index.n_docs + 2) / (2 * F.sum("holders") + 1))
    )
    doc_frequencies = index.segments.selectExpr(
        "inline(arrays_zip(terms, list_lengths)) AS (term, holders)"
    )
    return (
        query_terms.join(
            doc_frequencies.groupBy("term")
            .agg(idf.alias("weight"))
            .filter("weight > 0"),
            "term",
        )
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("term", "weight")).alias("own"))
        .selectExpr("item_id", "own.term AS terms", "own.weight AS weights")
        .withColumn("query_no", F.monotonically_increasing_id())
    )


def _load_posting_lists(
    segment: pa.StructScalar, n_docs: int, n_terms: int, params: RankingParams
) -> PostingLists:
    """Load a segment's posting lists, converting term frequencies to BM25 impacts using the given corpus statistics."""
    doc_indices, frequencies = (
        np.frombuffer(segment[name].as_buffer(), "<u4").astype(np.int64)
        for name in ("documents", "frequencies")
    )
    scaled_lengths = [
        params.b_percent * length * n_docs // n_terms
        for length in segment["doc_lengths"].as_py()
    ]
    length_norms = params.k1_percent * (
        100 - params.b_percent + np.array(scaled_lengths, np.int64)
    )
    impacts = (
        IMPACT_SCALE
        * 10_000
        * frequencies
        // (10_000 * frequencies + length_norms[doc_indices])
    )
    return PostingLists(segment["list_lengths"].values.to_numpy(), doc_indices, impacts)


def _retrieve_candidates(
    index: SearchIndex,
    partition_filter: str,
    query_block: Broadcast,
    params: RankingParams,
) -> DataFrame:
    """Return each query's top documents per selected segment, skipping those below the task's running k-th best score."""
    n_docs, n_terms = index.n_docs, index.n_terms

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = query_block.value
        terms = queries["terms"]
        weights = queries["weights"].values.to_numpy()
        top_scores = np.repeat(queries["floor"].to_numpy()[:, None], params.top, axis=1)
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            postings = _load_posting_lists(segment, n_docs, n_terms, params)
            term_ids = (
                pc.index_in(terms.values, segment["terms"].values)
                .fill_null(-1)
                .cast("int64")
                .to_numpy()
            )
            hits = [np.empty((3, 0), np.int64)]
            for query_idx, (start, end) in enumerate(
                pairwise(terms.offsets.to_pylist())
            ):
                matched = start + np.flatnonzero(term_ids[start:end] >= 0)
                if len(matched):
                    top_docs, scores = postings.best(
                        term_ids[matched],
                        weights[matched],
                        params.top,
                        top_scores[query_idx, 0],
                    )
                    top_scores[query_idx] = np.sort(
                        np.append(top_scores[query_idx], scores)
                    )[-params.top :]
                    hits.append([np.full(len(top_docs), query_idx), top_docs, scores])
            query_indices, top_docs, scores = np.hstack(hits)
            columns = [
                queries["query_no"].take(query_indices),
                segment["doc_ids"].values.take(top_docs),
                scores,
            ]
            yield pa.record_batch(columns, ["query_no", "doc_id", "score"])

    return index.segments.filter(partition_filter).mapInArrow(
        search_segments, "query_no bigint, doc_id bigint, score bigint"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates with their ``rank``. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy("query_no").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _search_block(
    index: SearchIndex, queries: DataFrame, params: RankingParams
) -> DataFrame:
    """Materialize the ranking for a query block, using score thresholds from the pilot partitions to prune the rest."""
    sc = queries.sparkSession.sparkContext
    block = queries.select("query_no", "terms", "weights").toArrow()

    def search_partitions(
        partition_filter: str, min_scores: np.ndarray, *prior_results: DataFrame
    ) -> DataFrame:
        columns = {name: block[name].combine_chunks() for name in block.column_names}
        broadcast_block = sc.broadcast(
            pa.record_batch({**columns, "floor": min_scores})
        )
        candidates = reduce(
            DataFrame.union,
            prior_results,
            _retrieve_candidates(index, partition_filter, broadcast_block, params),
        )
        ranked = materialize(_select_top_k(candidates, params.top))
        broadcast_block.unpersist()
        return ranked

    n_pilot_parts = max(
        sc.defaultParallelism, math.ceil(index.n_parts * PILOT_FRACTION)
    )
    pilot_results = search_partitions(
        f"part < {n_pilot_parts}", np.ones(len(block), np.int64)
    )
    if n_pilot_parts >= index.n_parts:
        return pilot_results
    kth_hits = pilot_results.filter(F.col("rank") == params.top).toArrow()
    min_scores = (
        kth_hits["score"]
        .take(pc.index_in(block["query_no"], kth_hits["query_no"].combine_chunks()))
        .fill_null(1)
    )
    return search_partitions(
        f"part >= {n_pilot_parts}", min_scores.to_numpy(), pilot_results.drop("rank")
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    params: RankingParams = RankingParams(),
    block_size: int = 2**20,
) -> DataFrame:
    """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` for each query's top documents scoring above 0.

    For N documents with L total tokens, a term with document frequency df weighs floor(1000 ln((2N + 2) / (2 df + 1))).
    A document of length n with term frequency tf scores that weight times tf / (tf + k1 (1 - b + b n N / L)) in
    millionths, where the length normalization is rounded down to hundredths and the ratio to whole millionths.

    ``queries`` has ``item_id`` and ``text`` columns. All rows with the same id, including null, form one query whose
    terms are deduplicated; a query with no indexed terms returns no rows. Ties are broken by ascending ``doc_id``,
    nulls last. Queries are broadcast in blocks of about ``block_size`` terms plus result rows, so any number of
    queries is supported.
    """
    weighted_queries, total_size = materialize_with_sum(
        _weight_query_terms(index, queries), F.size("terms") + params.top
    )
    n_blocks = max(1, math.ceil(total_size / block_size))
    block_no = F.pmod(F.xxhash64("query_no"), n_blocks)
    results = [
        _search_block(index, weighted_queries.filter(block_no == i), params)
        for i in range(n_blocks)
    ]
    return (
        reduce(DataFrame.union, results)
        .join(weighted_queries, "query_no")
        .select("item_id", "rank", "doc_id", "score")
    )
