"""Keeping one row per key.

``DISTINCT ON (key) ... ORDER BY`` becomes a grouped ``max_by`` / ``min_by``
over a struct of the row. Unlike a ``row_number`` window this is a real
aggregate with map-side partial aggregation, so a key holding a third of all
rows is reduced on every map task before the shuffle instead of landing whole
in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__dedup_row"


def pick_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    *,
    largest: bool = True,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is the largest
    (``largest=True``) or the smallest. Orient each ordering column yourself,
    e.g. ``-F.col("surrogate_key")`` for "largest key first" inside a minimum.
    Rows keep their original columns; ties between identical order values
    pick an arbitrary one of the tied rows, so make ``order`` total.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    by = F.struct(*order)
    agg = F.max_by(row, by) if largest else F.min_by(row, by)
    out = df.groupBy(*keys).agg(agg.alias(_ROW))
    return out.select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in others]).select(*df.columns)


def last_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """The last row of each key by ``order_cols`` ascending (e.g. file, row number)."""
    return pick_per_key(df, keys, [F.col(c) for c in order_cols], largest=True)
