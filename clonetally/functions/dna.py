"""Column expressions for DNA sequences and barcodes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clonetally.params import LengthRange

BASES = "ACGT"
COMPLEMENTS = "TGCA"


def complement(seq: Column | str) -> Column:
    """Swap upper-case A with T and C with G, leaving other characters unchanged."""
    return F.translate(seq, BASES, COMPLEMENTS)


def reverse_complement(seq: Column | str) -> Column:
    """Return the reverse complement of a sequence."""
    return complement(F.reverse(seq))


def is_plain_dna(seq: Column | str) -> Column:
    """Check that the sequence is non-empty and contains only upper-case A, C, G and T."""
    return F.regexp_like(seq, F.lit(rf"\A[{BASES}]+\z"))


def has_length(barcode: Column | str, length_range: LengthRange) -> Column:
    """Check that the barcode length is within the inclusive range. Returns null for a null barcode."""
    return F.length(barcode).between(length_range.shortest, length_range.longest)


def abundance_sort_key(count_col: str = "n", barcode_col: str = "barcode") -> Column:
    """Return a sort key that orders barcodes by descending count, then by byte order.

    It can replace a rank without requiring a sort: the minimum key in a group identifies its top barcode.
    The key is a struct with fields ``minus_n`` and ``barcode``.
    """
    return F.expr(f"named_struct('minus_n', -{count_col}, 'barcode', {barcode_col})")


def base_count_conditions() -> dict[str, str]:
    """Map the count columns ``n_a``, ``n_c``, ``n_g``, ``n_t`` and ``n_other`` to SQL conditions on a base."""
    quoted_bases = ", ".join(f"'{base}'" for base in BASES)
    return {f"n_{base.lower()}": f"= '{base}'" for base in BASES} | {
        "n_other": f"NOT IN ({quoted_bases})"
    }
