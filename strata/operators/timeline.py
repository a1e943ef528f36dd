"""Several histories side by side, period by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.history import FROM, TO


def align_histories(histories: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Cut histories of the same things at all their changes and join equal neighbours.

    Each history has the ``keys``, ``effective_from`` and ``effective_to`` and columns of its own,
    under names that no other has; its versions of a key must not overlap. Returns one row per key
    and longest period in which nothing changes: the keys, ``valid_from``, ``valid_to``, and for each
    history ``in_<name>`` (it has a version then) and its columns. Null keys are keys like others.
    Periods in which no history has a version are left out, and so are versions without duration.

    Every version is two events, its start and its end; a key's events are read in order once, so
    the work grows with the number of versions, not with the pairs of them.
    """
    attributes = {name: [c for c in df.columns if c not in (*keys, FROM, TO)] for name, df in histories.items()}
    events = None
    for name, df in histories.items():
        def event(at: str, holds: bool, df=df, name=name) -> DataFrame:
            values = [(F.col(c) if holds else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in attributes[name]]
            return df.select(*keys, F.col(at).alias("at"), F.struct(F.lit(holds).alias(f"in_{name}"), *values).alias(name))

        df = df.where(F.col(FROM) < F.col(TO))
        for one in (event(FROM, True), event(TO, False)):
            events = one if events is None else events.unionByName(one, allowMissingColumns=True)

    # Where one version ends and the next begins, the beginning counts: true sorts after false.
    changes = events.groupBy(*keys, "at").agg(*[F.max(name).alias(name) for name in histories])
    order = Window.partitionBy(*keys).orderBy("at")
    state = changes.select(*keys, "at", F.struct(*[F.last(n, ignorenulls=True).over(order).alias(n) for n in histories]).alias("now"))
    state = state.withColumn("before", F.lag("now").over(order)).where(~F.col("now").eqNullSafe(F.col("before")))
    periods = state.withColumn("valid_to", F.lead("at").over(order))
    flags = [F.coalesce(F.col(f"now.{n}.in_{n}"), F.lit(False)).alias(f"in_{n}") for n in histories]
    values = [F.col(f"now.{n}.{c}") for n in histories for c in attributes[n]]
    held = " OR ".join(f"in_{n}" for n in histories)
    return periods.select(*keys, F.col("at").alias("valid_from"), "valid_to", *flags, *values).where(held)
