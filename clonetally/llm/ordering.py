"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clonetally.execution import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows of each group. Ties are ordered arbitrarily.

    Rows are range-partitioned, so a large group is summed by many tasks. Only the first group of a partition
    can have started in an earlier one, which limits the broadcast offsets to one row per partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    join_key = F.struct(*group_cols, "range_no")
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("range_no")
        .rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "range_no")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    offsets = (
        partitioned_df.groupBy(*group_cols, "range_no")
        .agg(F.sum(value).alias("subtotal"))
        .select(
            join_key.alias("piece"),
            F.sum("subtotal").over(preceding_partitions).alias("carry"),
        )
        .filter("carry IS NOT NULL")
    )
    return partitioned_df.join(
        F.broadcast(offsets), join_key == F.col("piece"), "left"
    ).select(
        *df.columns,
        (
            F.zeroifnull("carry")
            + F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
        ).alias(output_col)
    )
