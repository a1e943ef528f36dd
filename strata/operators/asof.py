"""Point-in-time reads and as-of joins over a type 2 history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import composite_key
from strata.functions.time import ntz
from strata.operators.dedup import pick_per_key
from strata.operators.history import FROM, SK, TO

_AT = "__as_of"


def as_of(history: DataFrame, keys: list[str], at: dt.datetime) -> DataFrame:
    """Each entity as known at ``at``: versions with ``effective_from <= at <
    effective_to`` (whatever ``is_current`` says); where legacy defects leave
    several, the latest ``effective_from``, then the largest surrogate key."""
    t = ntz(at)
    valid = history.where((F.col(FROM) <= t) & (t < F.col(TO))).withColumn("__key", composite_key(keys))
    best = pick_per_key(valid, ["__key"], [F.col(FROM), F.col(SK)])
    return best.drop("__key")


def as_of_join(
    facts: DataFrame,
    fact_key: Column,
    fact_time: Column,
    history: DataFrame,
    history_keys: list[str],
    take: list[str],
) -> DataFrame:
    """Give each fact row the ``take`` columns of the history version whose
    normalised key equals ``fact_key`` and whose period contains
    ``fact_time`` (latest ``effective_from``, then largest surrogate key);
    NULLs when there is none.

    The facts are first reduced to their distinct (key, time) pairs, which
    are joined to the versions of their key and resolved; the small result is
    then equi-joined back on (key, time). A hot key therefore meets its
    versions once per distinct time rather than once per fact row.
    """
    keyed = facts.withColumn("__fk", fact_key).withColumn(_AT, fact_time)
    probes = keyed.select("__fk", _AT).distinct()
    versions = history.select(composite_key(history_keys).alias("__fk"), FROM, TO, SK, *take)
    candidates = probes.join(versions, "__fk").where((F.col(FROM) <= F.col(_AT)) & (F.col(_AT) < F.col(TO)))
    best = pick_per_key(
        candidates.select("__fk", _AT, FROM, SK, *take), ["__fk", _AT], [F.col(FROM), F.col(SK)]
    ).select("__fk", _AT, *take)
    return keyed.join(best, ["__fk", _AT], "left").drop("__fk", _AT)
