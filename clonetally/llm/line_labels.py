"""Label lines as content or boilerplate, using HTML markup or document-level labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.llm.expressions import find_matches

INVISIBLE_HTML_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
# Page sections that can be labelled from their markup: articles are content and the rest are boilerplate.
SECTION_PATTERN = r"""(?is)<(article|nav|aside|footer)\b.*?(?:</\1>|\z)|<div\b[^<>]*class=["']ad["'].*?(?:</div>|\z)"""
LINE_BREAK_PATTERN = r"(?i)</?(?:p|br|li|tr|div|h[1-6])\b[^<>]*>|\n"
# The most common HTML entities. The ampersand comes last to avoid double unescaping.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def label_page_lines(pages: DataFrame) -> DataFrame:
    """Extract the ``text`` of recognized sections from each page's ``html``, with an ``is_content`` label per line.

    Line order is preserved. Text outside these sections cannot be labelled and is dropped, as are null pages.
    """

    def label_section(section: Column) -> Column:
        text = F.regexp_replace(
            F.regexp_replace(section, LINE_BREAK_PATTERN, "\n"), "<[^<>]*>", ""
        )
        for entity, character in HTML_ENTITIES.items():
            text = F.replace(text, F.lit(entity), F.lit(character))
        is_content = F.startswith(
            F.lower(F.left(section, F.lit(8))), F.lit("<article")
        ).alias("is_content")
        return F.transform(
            find_matches(text, r"\S[^\n]*"),
            lambda line: F.struct(line.alias("line"), is_content),
        )

    lines = F.flatten(
        F.transform(
            find_matches(
                F.regexp_replace("html", INVISIBLE_HTML_PATTERN, ""), SECTION_PATTERN
            ),
            label_section,
        )
    )
    labelled_pages = pages.select(F.explode(F.array(lines)).alias("lines")).filter(
        "size(lines) > 0"
    )
    return labelled_pages.selectExpr(
        r"array_join(lines.line, '\n') AS text",
        "lines.is_content",
        "false AS is_vetted",
    )


def label_document_lines(examples: DataFrame, reference_labels: DataFrame) -> DataFrame:
    """Return each document's ``text`` with per-line ``is_content`` labels derived from its ``label``.

    No line of a negative example is content. Every line of a positive example is, unless ``reference_labels``, the
    line labels of other texts, marks it as boilerplate.
    """
    lines_expr = r"posexplode(split(text, '\n')) AS (line_no, line)"
    boilerplate = (
        reference_labels.selectExpr("is_content", lines_expr)
        .filter("NOT is_content[line_no]")
        .groupBy("line")
        .count()
    )
    texts = (
        examples.groupBy("text")
        .agg(F.min("label").alias("label"))
        .withColumn("text_hash", F.xxhash64("text"))
    )
    labels = (
        texts.selectExpr("text_hash", "label", lines_expr)
        .join(boilerplate, "line", "left")
        .groupBy("text_hash")
        .agg(
            F.expr(
                "sort_array(collect_list((line_no, label = 1 AND count IS NULL AS own))).own AS is_content"
            )
        )
    )
    return texts.join(labels, "text_hash").selectExpr(
        "text", "is_content", "true AS is_vetted"
    )
