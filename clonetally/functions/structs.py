"""Expanding a costly struct into columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_struct(struct: Column) -> Column:
    """The struct's fields as columns, all null for a null struct, computed once per row.

    A plain projection would be copied into every later filter on one of the fields. Filters on a
    generator's output stay above it, while those on other columns still reach the scan.
    """
    return F.inline_outer(F.array(struct))
