"""Queries that run each corpus operator on a directory's full ``documents`` table with production parameters."""

import os
import string
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clonetally.execution import run_concurrently, materialize, new_scratch_path
from clonetally.llm import pseudonyms
from clonetally.llm.corpus import (
    held_out,
    sample_labelled_documents,
    read_documents,
    read_table,
    sample_by_id,
    get_training_labels,
)
from clonetally.llm.decontamination import find_contamination
from clonetally.llm.jaccard_join import JaccardJoinParams, find_jaccard_components
from clonetally.llm.lexical_search import RankingParams, build_index, search
from clonetally.llm.line_labels import label_document_lines, label_page_lines
from clonetally.llm.line_quality import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_line_model,
    find_recurring_lines,
    with_recurrence,
)
from clonetally.llm.mixing import mix_sources
from clonetally.llm.quality_classifier import (
    MIN_QUALITY,
    fit_quality_model,
    score_quality,
)
from clonetally.llm.sharding import build_shard_manifest
from clonetally.llm.simhash import group_near_duplicates
from clonetally.llm.token_files import read_token_files, write_token_files
from clonetally.llm.toxicity import fit_toxicity_model, score_toxicity
from clonetally.llm.whitening import (
    scaled_squared_deviation,
    fit_whitening,
    quantize_embeddings,
    whiten,
)

SECRET_CONFIG_KEY = "spark.clonetally.pseudonym.secret"
INSECURE_DEFAULT_KEY = "not a secret"


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from ``benchmark`` items, and summarise the matching items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


LOWER_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
WORDS_SQL = rf"regexp_extract_all({LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS (SELECT doc_id, {WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::TEXT AS item, {WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM items WHERE size > 0),
    stretches AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
               unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)),
    hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM stretches JOIN windows USING (phrase))
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def quality_rules(
    spark: SparkSession, data_dir: str, max_examples: int = 2000
) -> DataFrame:
    """Return each document's quality rule counts and whether it passes the filter.

    The line model is trained on at most ``max_examples`` rows of ``pages`` and as many labelled documents.
    """
    docs = read_documents(spark, data_dir)
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    recurrence, labelled_pages, labelled_docs = run_concurrently(
        spark,
        lambda: find_recurring_lines(docs),
        lambda: materialize(
            label_page_lines(
                sample_by_id(
                    read_table(spark, data_dir, "pages"), "page_id", max_examples
                )
            )
        ),
        lambda: materialize(sample_labelled_documents(docs, labels, max_examples)),
    )
    page_examples = with_recurrence(
        labelled_pages, find_recurring_lines(labelled_pages)
    )
    doc_examples = with_recurrence(
        label_document_lines(labelled_docs, labelled_pages), recurrence
    )
    results = apply_quality_rules(
        docs, fit_line_model(page_examples.unionByName(doc_examples)), recurrence
    )
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "content_share", "is_content"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = group_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts.

    ``law`` is always "bytes". This strategy does not define resharding to 17 shards, so ``grown_shard`` is null.
    """
    return build_shard_manifest(read_documents(spark, data_dir), shards=16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _select_predictions(
    scored_docs: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. Labels in the 20% holdout set are never read."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return _select_predictions(score_quality(docs, model), MIN_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. Labels in the 20% holdout set are never read."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return _select_predictions(score_toxicity(docs, model), 0.5, "p_value", "passages")


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "give tokenizer_dir, or set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    tokenizer_file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    path = out_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), path, tokenizer_file, end_id=1, by_word=True
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same total size, downsampling large sources and upsampling small ones."""
    return mix_sources(read_documents(spark, data_dir))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text, using the secret set under ``SECRET_CONFIG_KEY`` in the session config."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    pseudonymised = pseudonyms.pseudonymise(
        read_documents(spark, data_dir), secret or INSECURE_DEFAULT_KEY
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(pii_kinds)) AS n_replaced", "pii_kinds"
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each ``benchmark`` item."""
    queries = read_table(spark, data_dir, "benchmark")
    index = build_index(read_documents(spark, data_dir), for_queries=queries)
    return search(index, queries, RankingParams(top=50, k1_percent=200, b_percent=50))


BEST_MATCHING_DOCUMENTS_SQL = f"""
    WITH docs AS (SELECT doc_id, {WORDS_SQL} AS words, len(words) AS n FROM documents WHERE n > 0),
    corpus AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM docs),
    postings AS (SELECT *, count(*) AS tf FROM (SELECT doc_id, n, unnest(words) AS term FROM docs) GROUP BY ALL),
    weights AS (
        SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM postings, corpus GROUP BY term),
    scores AS (
        SELECT item_id, doc_id,
               sum(weight * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms))))::BIGINT AS score
        FROM (SELECT DISTINCT item_id, unnest({WORDS_SQL}) AS term FROM benchmark)
        JOIN postings USING (term) JOIN weights USING (term), corpus GROUP BY ALL)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and the smallest id in its component at 85% Jaccard similarity."""
    return find_jaccard_components(
        read_documents(spark, data_dir), JaccardJoinParams(shingle_words=4, percent=85)
    )


SIMILAR_DOCUMENT_GROUPS_SQL = rf"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
                                      FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]) AS shingles
        FROM (SELECT doc_id, regexp_extract_all({LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other_id FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM sets
        UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id)
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(origin) AS component_id
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding using the top 4 components, fitted on distinct points quantized to 256 steps."""
    points = materialize(
        quantize_embeddings(read_table(spark, data_dir, "embeddings"), steps=256)
    )
    distinct_points = materialize(points.select("point").distinct())
    model = fit_whitening(distinct_points, "point", n_components=4)
    components = F.arrays_zip(
        "whitened",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"),
    )
    return (
        whiten(points, "point", model)
        .select(
            "vec_id",
            scaled_squared_deviation(distinct_points).alias("deviation"),
            components.alias("figures"),
        )
        .selectExpr("vec_id", "deviation", "posexplode(figures) AS (place, figure)")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{model.n}L AS n",
            "deviation",
            "figure.*",
        )
        .withColumn("identity_error", F.lit(model.identity_error))
    )
