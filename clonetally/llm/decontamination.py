"""Finding benchmark passages in documents by a prefix-filtered set join, with built-in functions only.

Every window of a benchmark item is a set of word shingles, each at a fixed offset. A stretch of a document
that contains enough of them must contain one of the window's rarest few, its *prefix*. So the join is on
those alone; length and position rule out more candidates, and the rest are verified on the words themselves.

The corpus is read once and is never shuffled. Only its shingles that may be the benchmark's are kept.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clonetally.execution import look_up, materialize
from clonetally.llm.corpus import document_key, text_or_empty, without

# Words are runs of letters, digits and anything beyond ASCII.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


@dataclass(frozen=True)
class OverlapRule:
    """When a stretch of a document counts as a passage of the benchmark.

    A window is ``window_words`` consecutive words of an item; a shorter item is one window. It occurs in an
    equally long stretch that has ``min_containment`` of its shingles in their places; 1 means word for word.
    The Bloom filter of the benchmark's shingles has at most ``filter_rows`` rows, and affects only speed.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0
    filter_rows: int = 2**20

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words, self.filter_rows) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "sizes must be positive, and min_containment above 0 and at most 1"
            )


def _split_words() -> Column:
    """The words with A to Z in lower case. Splitting at one character is far faster than at a class of them."""
    plain = string.ascii_lowercase + " " * len(SEPARATORS)
    spaced = F.translate(text_or_empty(), string.ascii_uppercase + SEPARATORS, plain)
    return F.array_remove(F.split(spaced, " "), "").alias("words")


def _runs(words: str, length: str) -> str:
    """SQL for all runs of ``length`` consecutive elements."""
    return f"transform(sequence(1, size({words}) - {length} + 1), i -> slice({words}, i, {length}))"


def _build_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Each distinct window: its ``size``, its ``shingles`` of ``width`` words, how many are ``needed``, its items."""
    return (
        benchmark.select("item_id", _split_words())
        .filter("size(words) > 0")
        .selectExpr(
            "item_id",
            f"explode({_runs('words', f'least(size(words), {rule.window_words:d})')}) AS words",
        )
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("width", F.least(F.size("words"), F.lit(rule.shingle_words)))
        .selectExpr(
            "item_ids",
            "width",
            "size(words) AS size",
            f"transform({_runs('words', 'width')}, shingle -> array_join(shingle, ' ')) AS shingles",
        )
        .withColumn(
            "needed", F.ceil(F.round(F.size("shingles") * rule.min_containment, 9))
        )
    )


def _hash_shingles(
    places: DataFrame, widths: list[int], rule: OverlapRule
) -> DataFrame:
    """Add the ``hash`` of the ``width`` words from ``place`` on, and its row of the Bloom filter."""
    words = [F.get("words", F.col("place") + step) for step in range(max(widths))]
    hashed = F.coalesce(
        *[
            F.when(F.col("width") == width, F.xxhash64(*words[:width]))
            for width in widths
        ]
    )
    return places.withColumn("hash", hashed).withColumn(
        "filter_row", F.pmod("hash", F.lit(rule.filter_rows))
    )


def _build_postings(
    docs: DataFrame, windows: DataFrame, rule: OverlapRule
) -> DataFrame:
    """The ``place`` of each ``shingle`` that passes the Bloom filter, and one ``opening`` row per document."""
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [rule.shingle_words]
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (40, 46, 52)
    )
    shingles = windows.selectExpr(
        "width",
        "explode(transform(shingles, s -> split(s, ' '))) AS words",
        "0 AS place",
    )
    bloom = (
        _hash_shingles(shingles, widths, rule)
        .groupBy("filter_row")
        .agg(F.expr(f"bit_or({bits}) AS set_bits"))
    )
    passes = f"set_bits | {bits} = set_bits AND place + width <= size(words)"
    opening = f"place = 0 AND width = {widths[0]}"
    places = (
        docs.select(document_key().alias("key"), _split_words())
        .selectExpr("*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS place")
        .withColumn("width", F.explode(F.lit(widths)))
    )
    return (
        _hash_shingles(places, widths, rule)
        .join(F.broadcast(bloom), "filter_row", "left")
        .filter(f"{opening} OR {passes}")
        .selectExpr(
            "key",
            "bigint(size(words)) AS n_words",
            "place",
            f"{opening} AS opening",
            f"if({passes}, array_join(slice(words, place + 1, width), ' '), NULL) AS shingle",
        )
    )


def _explode_prefix_shingles(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """The windows once for each prefix shingle that the corpus has, with its ``offset`` and ``frequency``."""
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("shingles").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        windows.selectExpr("*", "posexplode(shingles) AS (offset, shingle)")
        .join(frequencies, "shingle", "left")
        .withColumn("rarity", F.row_number().over(rarest_first))
        .filter("rarity <= size(shingles) - needed + 1 AND frequency IS NOT NULL")
        .drop("rarity", "width")
    )


def _find_occurrences(
    windows: DataFrame, postings: DataFrame, rule: OverlapRule
) -> DataFrame:
    """The words from ``start`` to ``end`` of the document ``key`` in which a window of ``item_ids`` occurs.

    A repeated row is verified once, however many ``copies`` of it there are, so no task gets more than one text's
    postings for a key.
    """
    postings = postings.filter("shingle IS NOT NULL")
    reach = max(rule.window_words - rule.shingle_words, 0)
    within_reach = (
        Window.partitionBy("key").orderBy("place").rangeBetween(-reach, reach)
    )
    distinct = postings.groupBy("key", "n_words", "place", "shingle").agg(
        F.count("*").alias("copies")
    )
    return (
        look_up(
            distinct,
            _explode_prefix_shingles(windows, postings),
            ["shingle"],
            "frequency",
        )
        .withColumn(
            "nearby", F.collect_set(F.struct("place", "shingle")).over(within_reach)
        )
        .withColumn("start", F.col("place") - F.col("offset"))
        .filter("size <= n_words AND start BETWEEN 0 AND n_words - size")
        .filter(
            "size(filter(nearby, other -> other.shingle = get(shingles, other.place - start))) >= needed"
        )
        .selectExpr("key", "copies", "start", "start + size AS end", "item_ids")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, the ``n_hit`` words in passages, ``item_ids`` and ``spans``.

    ``spans`` are the passages as word numbers (``start``, ``end`` excluded), merged where they touch. Null and
    empty texts have no words, and items without words no windows; an empty benchmark hits nothing. An item
    with a null id hits words but is not listed, and a repeated id is listed once. Repeated documents are
    reported as often as they occur. No other column is read.
    """
    windows = materialize(_build_windows(benchmark, rule))
    postings = materialize(_build_postings(docs, windows, rule))
    earlier = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        _find_occurrences(windows, postings, rule)
        .withColumn("item_id", F.explode_outer("item_ids"))
        .withColumn("covered", F.max("end").over(earlier))
        .groupBy("key", "copies")
        .agg(
            F.expr("sum(greatest(end - greatest(start, covered), 0)) AS n_hit"),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
            F.expr(
                "sort_array(collect_list(start) FILTER (WHERE covered IS NULL OR covered < start)) AS start"
            ),
            F.expr(
                "sort_array(collect_list(covered) FILTER (WHERE covered < start)) || array(max(end)) AS end"
            ),
        )
    )
    return look_up(postings.filter("opening"), hits, ["key"], "copies").selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(arrays_zip(start, end), array()) AS spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``find_contamination`` finds no passage."""
    windows = materialize(_build_windows(benchmark, rule))
    found = _find_occurrences(
        windows, materialize(_build_postings(docs, windows, rule)), rule
    )
    return without(docs, found.select("key").distinct())
