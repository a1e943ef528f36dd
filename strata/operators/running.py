"""Running totals over a whole table, without ordering it in one task.

The rows are range-partitioned and sorted, and kept with a reliable checkpoint
so that their layout stays fixed. Each row then gets the total of all earlier
partitions plus that of the rows before it in its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

_PID = "__running_pid"


def sum_before(df: DataFrame, order_by: list[Column], value: Column, out_col: str) -> DataFrame:
    """Add ``out_col``, the sum of ``value`` over all rows before a row in ``order_by``
    order (0 for the first). The order should be total for reproducible results."""
    ensure_checkpoint_dir(df.sparkSession)
    parts = df.orderBy(*order_by).withColumn(_PID, F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    offsets = parts.groupBy(_PID).agg(F.sum(value).alias("__n")).select(
        _PID, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    inside = Window.partitionBy(_PID).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("__offset") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return parts.join(offsets, _PID).select(*df.columns, before.alias(out_col))
