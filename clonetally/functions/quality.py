"""Column expressions for validating and quality-checking reads from their ``seq`` and Phred+33 ``qual`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clonetally.params import QualityParams

PHRED_OFFSET = 33
VALID = "sound"
PASS = "pass"
PRINTABLE_PATTERN = r"\A[!-~]*\z"


def record_status(suffix: str = "") -> Column:
    """Return ``VALID`` or the record's first validation failure. ``suffix`` is appended to the input column names."""
    seq = F.col(f"seq{suffix}")
    qual = F.col(f"qual{suffix}")
    return (
        F.when(seq.isNull() | qual.isNull(), "missing")
        .when(F.length(seq) != F.length(qual), "unequal_length")
        .when(seq.rlike(PRINTABLE_PATTERN) & qual.rlike(PRINTABLE_PATTERN), VALID)
        .otherwise("bad_character")
    )


def count_chars(column: Column | str, char_class: str) -> Column:
    """Count the characters of an ASCII string that match ``char_class``, a regex character class without brackets."""
    return F.octet_length(F.regexp_replace(column, f"[^{char_class}]+", ""))


def count_low_quality_bases(min_quality: int) -> Column:
    """Count the bases with a Phred score below ``min_quality``."""
    return count_chars("qual", rf"\x00-\x{PHRED_OFFSET + min_quality - 1:02x}")


def quality_status(params: QualityParams) -> Column:
    """Return ``PASS`` or the first quality check that a valid read fails; null if the read is missing."""
    length = F.octet_length("seq").cast("long")
    n_low_quality = count_low_quality_bases(params.min_quality).cast("long")
    return (
        F.when(length < params.min_length, "too_short")
        .when(n_low_quality * 100 > length * params.max_poor_pct, "low_quality")
        .when(
            length - F.expr("octet_length(replace(upper(seq), 'N'))") > params.max_n,
            "too_many_n",
        )
        .when(length.isNotNull(), PASS)
    )
