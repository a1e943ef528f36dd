"""Integrity checks as jobs that return violations instead of raising.

Parquet tables cannot declare NOT NULL, UNIQUE or FOREIGN KEY constraints, so
each constraint becomes an aggregate or an anti join whose result is empty
on clean data. All checks aggregate before anything reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import composite_key
from strata.functions.time import ntz
from strata.operators.history import CURRENT, END_OF_TIME, FROM, SK, TO


def null_counts(df: DataFrame, label: str, columns: list[str]) -> DataFrame:
    """(entity, column_name, null_rows) for every column with at least one NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
        ).alias("s")
    )
    return stacked.select(
        F.lit(label).alias("entity"), "s.column_name", F.col("s.null_rows").cast("bigint").alias("null_rows")
    ).where(F.col("null_rows") > 0)


def duplicate_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """(table_name, key_columns, key_value, rows) for every key value occurring
    more than once; the value is its parts as text joined by a vertical bar."""
    value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            value.alias("key_value"),
            F.col("rows").cast("bigint"),
        )
    )


def orphan_keys(
    child: DataFrame, child_table: str, fk: str, parent: DataFrame, parent_table: str, pk: str
) -> DataFrame:
    """(child_table, fk_column, parent_table, fk_value, rows) for every non-NULL
    foreign-key value without a parent row. The child is first reduced to its
    distinct values with counts, so a hot value costs one row in the join."""
    values = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    missing = values.join(parent.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti")
    return missing.select(
        F.lit(child_table).alias("child_table"),
        F.lit(fk).alias("fk_column"),
        F.lit(parent_table).alias("parent_table"),
        F.col(fk).cast("bigint").alias("fk_value"),
        F.col("rows").cast("bigint"),
    )


def history_defects(history: DataFrame, keys: list[str]) -> DataFrame:
    """(surrogate_key, violation) for type 2 history defects.

    ``multiple_open``: every ``is_current`` row of a key with more than one;
    ``overlap``: a version ending after the next version of its key starts
    (versions ordered by ``effective_from``, then surrogate key);
    ``inverted``: a version ending before it starts; ``flag_mismatch``:
    ``is_current`` disagreeing with an end on or after the end of time.
    Gaps between versions are legal.
    """
    keyed = history.withColumn("__key", composite_key(keys))
    by_key = Window.partitionBy("__key")
    ordered = by_key.orderBy(F.col(FROM), F.col(SK))
    end = ntz(END_OF_TIME)
    flagged = keyed.select(
        SK,
        (F.col(CURRENT) & (F.count_if(F.col(CURRENT)).over(by_key) > 1)).alias("multiple_open"),
        (F.col(TO) > F.lead(FROM).over(ordered)).alias("overlap"),
        (F.col(TO) < F.col(FROM)).alias("inverted"),
        (F.col(CURRENT) != (F.col(TO) >= end)).alias("flag_mismatch"),
    )
    kinds = ["multiple_open", "overlap", "inverted", "flag_mismatch"]
    exploded = flagged.select(
        SK, F.explode(F.array(*[F.when(F.col(k), F.lit(k)) for k in kinds])).alias("violation")
    )
    return exploded.where(F.col("violation").isNotNull())
