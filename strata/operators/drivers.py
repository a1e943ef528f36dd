"""The few parts of a hierarchy that explain a change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

AMOUNT = "decimal(38,4)"


def change_drivers(changes: DataFrame, period: str, levels: dict[str, str], percent: int = 1) -> DataFrame:
    """Explain each period's total change by as few nodes of a tree as have a large change of their own.

    ``changes`` has a row per ``period`` and leaf: the leaf's path, one column for each of ``levels``
    from the top down (the keys; the values name the levels), its ``change``, and ``base``, the
    amount before the change. From the leaves up, a node's own change is its change without the own
    changes of the nodes reported beneath it. It is reported if that isn't zero and at least
    ``percent`` of the period's base, ignoring signs; the total always is. So the own changes of a
    period add up to its total change. Nulls in a path are values like others.

    Each level is added up from the one below, which has fewer rows at every step.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    columns = list(levels)
    base = changes.groupBy(period).agg(F.abs(F.sum("base")).alias("base")).checkpoint()
    nodes = changes.groupBy(period, *columns).agg(F.sum("change").alias("change")).withColumn("own", F.col("change"))
    found = None
    for depth in range(len(columns), -1, -1):
        own = F.col("own")
        reported = F.lit(True) if depth == 0 else (own != 0) & (F.abs(own) * 100 >= F.col("base") * percent)
        nodes = nodes.join(base, period).select(period, *columns[:depth], "change", "own", reported.alias("reported")).checkpoint()
        deeper = [F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in columns[depth:]]
        name = levels[columns[depth - 1]] if depth else "total"
        rows = nodes.where("reported").select(
            period, F.lit(name).alias("level"), *columns[:depth], *deeper,
            F.col("change").cast(AMOUNT).alias("change"), own.cast(AMOUNT).alias("own_change"),
        )
        found = rows if found is None else found.unionByName(rows)
        if depth:
            rest = F.sum(F.when(F.col("reported"), F.lit(0)).otherwise(own)).alias("own")
            nodes = nodes.groupBy(period, *columns[: depth - 1]).agg(F.sum("change").alias("change"), rest)
    return found
