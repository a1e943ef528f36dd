"""Differences between two copies of a large table.

Each copy is summed up where it lies, in a tree of fingerprints over ranges of
its rows. The two trees are compared from the top, and only ranges under a node
that differs are followed. Rows are read, and sent anywhere, only from the lowest
ranges that still differ.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.fingerprint import row_digest
from strata.session import ensure_checkpoint_dir

#: Positions in the lowest ranges, and how many ranges each higher one joins.
WIDTH, FANOUT, LEVELS = 64, 16, 4
#: Ranges that differ are read by a filter of at most so many conditions; beyond it, larger ranges are read.
MAX_RANGES = 400

_SUM = "decimal(38,0)"


class Differences(NamedTuple):
    """``rows`` has the key and ``difference``; the numbers count rows of both copies together."""

    rows: DataFrame
    rows_read: int
    rows_total: int


def _digests(rows: DataFrame) -> DataFrame:
    """The rows' columns with ``high`` and ``low``, two numbers from their content."""
    digest = row_digest(sorted(rows.columns))
    return rows.select("*", *[F.conv(F.substring(digest, at, 15), 16, 10).cast(_SUM).alias(n) for at, n in ((1, "high"), (16, "low"))])


def _sums(sign: Column | None = None) -> list[Column]:
    """Sums that add up over ranges; with a sign, two equal copies cancel out."""
    sign = F.lit(1) if sign is None else sign
    return [F.sum((sign * F.col(c)).cast(_SUM)).alias(c) for c in ("n", "high", "low")]


def summarise(rows: DataFrame, group: str, position: str) -> DataFrame:
    """The tree of a copy: ``level, group, node, n, high, low``, written to the checkpoint folder.

    On level 0 a node covers WIDTH positions of a group, on each higher level FANOUT times as many.
    A row counts by the text of its cells, with null as empty text and no surrounding white space.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    leaf = F.floor(F.col(position) / WIDTH)
    low = _digests(rows).withColumn("n", F.lit(1)).groupBy(F.col(group).alias("group"), leaf.alias("leaf")).agg(*_sums())
    levels = F.explode(F.array(*[
        F.struct(F.lit(k).alias("level"), F.floor(F.col("leaf") / FANOUT**k).alias("node")) for k in range(LEVELS)
    ]))
    tree = low.select("group", levels.alias("at"), "n", "high", "low").select("at.*", "group", "n", "high", "low")
    return tree.groupBy("level", "group", "node").agg(*_sums()).checkpoint()


def _any(conditions: list[Column]) -> Column:
    """Conditions joined by OR in a tree that stays shallow."""
    while len(conditions) > 1:
        conditions = [reduce(lambda a, b: a | b, conditions[i : i + 2]) for i in range(0, len(conditions), 2)]
    return conditions[0] if conditions else F.lit(False)


def differing_ranges(source: DataFrame, replica: DataFrame) -> tuple[int, list] | None:
    """The lowest level on which few enough nodes differ, and these nodes; none if too many do."""
    both = source.withColumn("side", F.lit(1)).unionByName(replica.withColumn("side", F.lit(-1)))
    found = None
    for level in reversed(range(LEVELS)):
        nodes = both.where(F.col("level") == level)
        if found:
            nodes = nodes.where(_any([
                F.col("group").eqNullSafe(r["group"]) & (F.col("node") >= r["node"] * FANOUT) & (F.col("node") < (r["node"] + 1) * FANOUT)
                for r in found[1]
            ]))
        size = F.sum("n").alias("rows")
        nodes = nodes.groupBy("group", "node").agg(*_sums(F.col("side")), size).where("n <> 0 OR high <> 0 OR low <> 0")
        rows = nodes.limit(MAX_RANGES + 1).collect()
        if len(rows) > MAX_RANGES:
            break
        found = level, rows
        if not rows:
            break
    return found


def replica_differences(
    source: DataFrame, replica: DataFrame, group: str, position: str,
    source_tree: DataFrame | None = None, replica_tree: DataFrame | None = None,
) -> Differences:
    """Rows, matched by ``group`` and ``position``, that only one copy has or that are not equal.

    ``difference`` is ``missing`` where only the source has the row, ``extra`` where only the replica
    has it, and ``changed`` where their cells differ as ``summarise`` sees them. Both copies have the
    same columns. A key that one copy holds more often than the other counts as changed. The trees
    are made here unless they are given, such as stored ones.
    """
    source_tree = source_tree or summarise(source, group, position)
    replica_tree = replica_tree or summarise(replica, group, position)
    top = source_tree.unionByName(replica_tree).where(F.col("level") == LEVELS - 1)
    total = read = int(top.agg(F.sum("n")).first()[0] or 0)
    found = differing_ranges(source_tree, replica_tree)
    if found:
        level, nodes = found
        width = WIDTH * FANOUT**level
        read = sum(int(r["rows"]) for r in nodes)
        inside = _any([
            F.col(group).eqNullSafe(r["group"]) & (F.col(position) >= r["node"] * width) & (F.col(position) < (r["node"] + 1) * width)
            for r in nodes
        ])
        source, replica = source.where(inside), replica.where(inside)
    sides = [_digests(df).select(group, position, "high", "low", F.lit(side).alias("side")) for df, side in ((source, 1), (replica, -1))]
    rows = sides[0].unionByName(sides[1]).withColumn("n", F.lit(1))
    keys = rows.groupBy(group, position).agg(*_sums(F.col("side")), F.max("side").alias("most"), F.min("side").alias("least"))
    difference = (
        F.when(F.col("least") == 1, F.lit("missing")).when(F.col("most") == -1, F.lit("extra"))
        .when((F.col("n") != 0) | (F.col("high") != 0) | (F.col("low") != 0), F.lit("changed"))
    )
    out = keys.select(group, position, difference.alias("difference")).where("difference IS NOT NULL")
    return Differences(out, read, total)
