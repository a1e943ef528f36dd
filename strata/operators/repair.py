"""Mending type 2 histories whose periods overlap or whose flags are wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import composite_key
from strata.functions.time import ntz
from strata.operators.history import CURRENT, END_OF_TIME, FROM, SK, TO


def repair_history(history: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The valid versions of ``history`` and the ones that never applied.

    A version ends where the next one of its key begins, if not before, and is current only if
    it never ends. Gaps stay. ``repaired`` marks versions whose end or flag was changed. Versions
    that would end before they begin are returned apart, as they were stored.
    """
    versions = Window.partitionBy(composite_key(keys)).orderBy(FROM, SK)
    end = ntz(END_OF_TIME)
    placed = history.withColumn("__to", F.least(F.col(TO), F.lead(FROM).over(versions), end))
    valid = placed.where(F.col("__to") > F.col(FROM)).withColumn("__current", F.col("__to") == end)
    changed = ~(F.col("__to").eqNullSafe(F.col(TO)) & F.col("__current").eqNullSafe(F.col(CURRENT)))
    repaired = valid.withColumn("repaired", changed).withColumns({TO: F.col("__to"), CURRENT: F.col("__current")})
    void = placed.where(F.col("__to") <= F.col(FROM))
    return repaired.select(*history.columns, "repaired"), void.select(*history.columns)
