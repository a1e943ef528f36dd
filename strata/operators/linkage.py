"""Records of the same thing, entered twice with typing errors.

Pairs are looked for among records that agree in a field but for one character.
How much such an agreement proves is learned from the table itself: random pairs
show how often strangers agree, and expectation maximisation finds how often true
pairs do. No labelled pairs are needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.spelling import forms, plain
from strata.session import ensure_checkpoint_dir

#: A form that more records share than this proves too little alone; it counts together with another field's.
CROWD = 100
#: How two values can agree.
EQUAL, NEAR, DIFFERENT, MISSING = range(4)
#: Records per group of random pairs.
STRANGERS = 16


def _agreement(left: Column, right: Column) -> Column:
    """Equal; within two characters, if these are few for the length; different; or not both known."""
    close = F.levenshtein(left, right, 2)
    return (
        F.when(left.isNull() | right.isNull(), F.lit(MISSING)).when(left == right, F.lit(EQUAL))
        .when((close >= 0) & (F.least(F.length(left), F.length(right)) >= 6), F.lit(NEAR)).otherwise(F.lit(DIFFERENT))
    )


def _compared(pairs: DataFrame, fields: list[str]) -> DataFrame:
    return pairs.select("l.id", F.col("r.id").alias("other"), *[_agreement(F.col(f"l.{f}"), F.col(f"r.{f}")).alias(f) for f in fields])


def candidate_pairs(records: DataFrame, fields: list[str]) -> DataFrame:
    """``id, other``: pairs of records that share a form of one of the ``fields``.

    A form leaves out at most one character, so a missing or wrong letter and two swapped ones are
    found. Where more than CROWD records share a form, only those that share one of another of the
    fields too become pairs; equal names or addresses of very many records say nothing alone.
    """
    shapes = records.select("id", *[forms(f, 1).alias(f) for f in fields]).checkpoint()
    found = []
    for field in fields:
        own = shapes.select("id", F.explode(field).alias("form"), *[F.col(f).alias(f"_{f}") for f in fields if f != field])
        sizes = own.groupBy("form").agg(F.count("*").alias("n")).where("n > 1")
        own = own.join(sizes, "form")
        found.append(own.where(F.col("n") <= CROWD).select("id", F.xxhash64(F.lit(field), "form").alias("key")))
        for other in fields:
            if other != field:
                crowd = own.where(F.col("n") > CROWD).select("id", "form", F.explode(f"_{other}").alias("more"))
                found.append(crowd.select("id", F.xxhash64(F.lit(f"{field} {other}"), "form", "more").alias("key")))
    keys = found[0]
    for more in found[1:]:
        keys = keys.union(more)
    keys = keys.checkpoint()
    pairs = keys.alias("a").join(keys.alias("b"), "key").where(F.col("a.id") < F.col("b.id"))
    return pairs.select("a.id", F.col("b.id").alias("other")).distinct()


def _estimate(counts: dict[tuple, int], strangers: dict[tuple, int], n_pairs: float, fields: int) -> dict[tuple, float]:
    """The probability of each pattern of agreement that a pair with it is the same thing.

    Patterns outside ``counts`` are taken to be strangers. Fields are taken to be independent.
    """
    def shares(weights: dict[tuple, float], floor: float) -> list[list[float]]:
        out = []
        for f in range(fields):
            own = [floor] * 3
            for pattern, weight in weights.items():
                if pattern[f] != MISSING:
                    own[pattern[f]] += weight
            out.append([w / sum(own) for w in own])
        return out

    def likelihood(pattern: tuple, table: list[list[float]]) -> float:
        return math.prod(table[f][level] for f, level in enumerate(pattern) if level != MISSING)

    chance = shares(strangers, 0.5)
    true = [[0.8, 0.15, 0.05]] * fields
    share = min(0.5, 1 / math.sqrt(n_pairs + 4))
    posterior: dict[tuple, float] = {}
    for _ in range(50):
        for pattern in counts:
            odds = share / (1 - share) * likelihood(pattern, true) / likelihood(pattern, chance)
            posterior[pattern] = odds / (1 + odds)
        weights = {p: posterior[p] * n for p, n in counts.items()}
        share = min(0.5, (sum(weights.values()) + 0.5) / (n_pairs + 1))
        true = shares(weights, 0.1)
    return posterior


def same_records(records: DataFrame, id_col: str, search: list[str], confirm: list[str] = (), threshold: float = 0.5) -> DataFrame:
    """``left_id, right_id, probability``: pairs of records that are probably the same thing.

    Pairs are looked for by the fields ``search`` and judged by these and ``confirm``, ignoring case
    and surrounding white space; a null or blank value proves nothing either way. ``id_col`` is
    unique. The driver receives counts by pattern of agreement only.
    """
    ensure_checkpoint_dir(records.sparkSession)
    fields = [*search, *confirm]
    text = [F.when(plain(f) != "", plain(f)).alias(f) for f in fields]
    records = records.select(F.col(id_col).cast("string").alias("id"), *text).checkpoint()
    n = records.count()
    found = candidate_pairs(records, search)
    pairs = found.join(records.alias("l"), "id").join(records.alias("r"), F.col("other") == F.col("r.id"))
    pairs = _compared(pairs, fields).checkpoint()

    group = F.pmod(F.xxhash64("id"), F.lit(max(1, n // STRANGERS)))
    mixed = records.withColumn("group", group)
    random = mixed.alias("l").join(mixed.alias("r"), "group").where(F.col("l.id") < F.col("r.id"))

    def patterns(df: DataFrame) -> dict[tuple, int]:
        return {tuple(r[f] for f in fields): r["count"] for r in df.groupBy(*fields).count().collect()}

    odds = _estimate(patterns(pairs), patterns(_compared(random, fields)), n * (n - 1) / 2, len(fields))
    rows = [(*pattern, p) for pattern, p in odds.items() if p >= threshold]
    likely = records.sparkSession.createDataFrame(rows, ", ".join([*(f"{f} int" for f in fields), "probability double"]))
    return pairs.join(F.broadcast(likely), fields).select(F.col("id").alias("left_id"), F.col("other").alias("right_id"), "probability")
