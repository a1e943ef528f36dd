"""Generic dimensional-modelling operators.

These know nothing about retail: they take tables, key columns and ordering
and return tables. Every dimension load of the snowflake is a composition of
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import all_true
from strata.operators.ids import assign_ids


def not_null(cols: list[str]) -> Column:
    return all_true([F.col(c).isNotNull() for c in cols])


def distinct_members(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols`` with no NULL part (``SELECT DISTINCT``)."""
    return rows.select(*cols).where(not_null(cols)).distinct()


def with_ids(members: DataFrame, id_col: str, order_by: list[str] | None = None, start: int = 1) -> DataFrame:
    """Number the members densely by their natural key (deterministic ids)."""
    order = order_by or list(members.columns)
    return assign_ids(members, [F.col(c) for c in order], id_col, start)


def distinct_dimension(rows: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """A dimension of the distinct non-NULL ``cols`` values with generated ids."""
    return with_ids(distinct_members(rows, cols), id_col, cols)


def smallest_id_per(dim: DataFrame, lookup_col: str, id_col: str) -> DataFrame:
    """Reduce a dimension to one id per lookup value (the smallest), so that a
    lookup by a non-unique attribute cannot fan out."""
    return dim.where(F.col(lookup_col).isNotNull()).groupBy(lookup_col).agg(F.min(id_col).alias(id_col))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: list[str], id_col: str, next_id: int) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: append incoming rows whose key is new,
    numbered from ``next_id`` in key order; existing rows and ids never change."""
    fresh = incoming.select(*keys, *[c for c in incoming.columns if c not in keys]).dropDuplicates(keys)
    fresh = fresh.join(existing.select(*keys), keys, "left_anti")
    added = assign_ids(fresh, [F.col(k) for k in keys], id_col, next_id)
    return existing.unionByName(added.select(*existing.columns))


def scd1_upsert(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE``: new keys are inserted, known keys get
    every attribute from the incoming row (a NULL overwrites too), and keys
    absent from ``incoming`` keep their row. ``incoming`` must be unique on keys.
    """
    attrs = [c for c in existing.columns if c not in keys]
    tagged = incoming.select(*keys, *attrs, F.lit(True).alias("__in"))
    joined = existing.alias("o").join(tagged.alias("n"), keys, "full_outer")
    return joined.select(
        *keys,
        *[F.when(F.col("n.__in"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in attrs],
    )


def key_lookup(rows: DataFrame, dim: DataFrame, row_col: str, dim_col: str, id_col: str) -> DataFrame:
    """Attach ``id_col`` of the dimension row whose ``dim_col`` equals the row's
    ``row_col`` (exact, NULL never matches); rows without a match keep a NULL
    id so the caller can reject them with a reason instead of losing them.
    A non-unique lookup attribute resolves to its smallest id, so the lookup
    never multiplies rows."""
    lookup = smallest_id_per(dim, dim_col, id_col)
    if dim_col != row_col:
        lookup = lookup.withColumnRenamed(dim_col, row_col)
    return rows.join(lookup, row_col, "left")
