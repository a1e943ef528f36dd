"""Dense, deterministic surrogate keys for tables of any size.

``row_number() OVER (ORDER BY ...)`` without a partition runs in one task, so
it does not scale. Instead the rows are range-partitioned and sorted by the
ordering, materialised with a reliable checkpoint (so the partition layout is
fixed even if an executor is lost), counted per partition, and each row gets
its partition's offset plus its position within the partition. The result is
exactly the global row number, independent of partitioning and of AQE.
Only one row per partition reaches the broadcast offset table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

_PID = "__ids_pid"
_POS = "__ids_pos"


def assign_ids(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str,
    start: int | Column = 1,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...`` in ``order_by``
    order. ``order_by`` should be a total order for the ids to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by)
    tagged = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("__ids_n"), F.min(_POS).alias("__ids_first"))
        .withColumn("__ids_offset", F.coalesce(F.sum("__ids_n").over(before), F.lit(0)))
        .drop("__ids_n")
    )
    base = start if isinstance(start, Column) else F.lit(int(start))
    numbered = tagged.join(F.broadcast(offsets), _PID).withColumn(
        id_col,
        (base + F.col("__ids_offset") + F.col(_POS) - F.col("__ids_first")).cast("bigint"),
    )
    return numbered.select(id_col, *df.columns)
