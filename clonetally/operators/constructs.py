"""Extract barcode flanking sequences from annotated constructs.

A construct has a name (``construct``), a ``seq`` and a list of ``features``, each with a ``label`` and
0-based ``start_pos`` and exclusive ``end_pos``. All transformations here are row-wise and need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clonetally.functions.structs import expand_struct

# Label prefix that identifies a feature as a flank; any suffix is allowed.
FLANK_LABEL_PATTERN = r"BARCODE[0-9]{0,2}(UP|DN)"

STATUS_OK = "ok"


def _with_flanks(constructs: DataFrame, label_pattern: str) -> DataFrame:
    """Add ``flanks``: one entry per flank label, ordered by first occurrence, with the coordinates of its last."""
    flank_features = F.filter(
        "features", lambda feature: feature["label"].rlike(rf"\A(?:{label_pattern})")
    )
    flanks_sql = """
        transform(
            transform(array_distinct(marked.label), name -> element_at(filter(marked, f -> f.label = name), -1)),
            (f, i) -> named_struct(
                'start_pos', f.start_pos, 'mention', i, 'label', f.label, 'end_pos', f.end_pos,
                'flank', CASE WHEN 0 <= f.start_pos AND f.start_pos < f.end_pos AND f.end_pos <= length(seq)
                              THEN upper(substr(seq, f.start_pos + 1, f.end_pos - f.start_pos)) END))
    """
    return constructs.withColumn("marked", flank_features).withColumn(
        "flanks", F.expr(flanks_sql)
    )


def find_flanks(
    constructs: DataFrame, label_pattern: str = FLANK_LABEL_PATTERN
) -> DataFrame:
    """Return one row per construct and flank label; ``flank`` is null if the range is empty or out of bounds."""
    flanks = _with_flanks(constructs, label_pattern).select(
        "construct", F.inline("flanks")
    )
    return flanks.select("construct", "label", "start_pos", "end_pos", "flank")


def search_templates(
    constructs: DataFrame,
    label_pattern: str = FLANK_LABEL_PATTERN,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each construct's first two flanks by position as ``up`` and ``dn``, regardless of their labels.

    ``status`` is ``ok``, ``too_few_flanks`` or ``bad_flank``; the template columns are null unless it is ``ok``.
    Columns listed in ``carried`` are passed through after the template columns.
    """
    first_two = F.expr(
        "struct(get(sort_array(flanks), 0) AS opening, get(sort_array(flanks), 1) AS closing)"
    )
    flank_pairs = _with_flanks(constructs, label_pattern).select(
        "construct", *carried, expand_struct(first_two)
    )
    status_sql = f"""
        CASE WHEN closing IS NULL THEN 'too_few_flanks'
             WHEN opening.flank IS NULL OR closing.flank IS NULL THEN 'bad_flank' ELSE '{STATUS_OK}' END
    """
    columns = {
        "up": "opening.flank",
        "dn": "closing.flank",
        "up_end": "opening.end_pos",
        "dn_start": "closing.start_pos",
        "linked_template": "concat(opening.flank, '...', closing.flank)",
    }
    template_exprs = [
        f"if(status = '{STATUS_OK}', {value}, NULL) AS {name}"
        for name, value in columns.items()
    ]
    return flank_pairs.withColumn("status", F.expr(status_sql)).selectExpr(
        "construct", "status", *template_exprs, *carried
    )


def usable_templates(constructs: DataFrame) -> DataFrame:
    """Return the search templates of constructs with two valid flanks."""
    return (
        search_templates(constructs).filter(F.col("status") == STATUS_OK).drop("status")
    )
