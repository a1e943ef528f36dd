"""Relationships between tables that nobody declared, found by the values that columns share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.spelling import plain


def shared_values(tables: dict[str, DataFrame]) -> DataFrame:
    """How many values every two columns of different tables share.

    Returns ``child_entity, child_column, parent_entity, parent_column, child_values, shared_values``
    for each ordered pair of columns with a value in common. Values are compared as text, without
    surrounding white space and in lower case; null and blank ones are left out, and each counts once.

    All columns are read in one pass and every value is grouped once, with the set of columns that
    hold it. Columns are compared only through these sets, which are few.
    """
    columns = [(table, c) for table, df in tables.items() for c in df.columns]
    cells = None
    for table, df in tables.items():
        own = df.select(F.explode(F.array(*[
            F.struct(F.lit(columns.index((table, c))).alias("column"), plain(c).alias("value")) for c in df.columns
        ])).alias("cell")).select("cell.*").where("value <> ''")
        cells = own if cells is None else cells.union(own)
    holders = cells.groupBy("value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
    sets = holders.groupBy("columns").agg(F.count("*").alias("n"))
    pairs = sets.select(F.explode("columns").alias("child"), "columns", "n").select("child", F.explode("columns").alias("parent"), "n")
    pairs = pairs.groupBy("child", "parent").agg(F.sum("n").alias("shared_values"))

    names = F.array(*[F.struct(F.lit(t).alias("entity"), F.lit(c).alias("column")) for t, c in columns])
    named = pairs.select("*", F.get(names, "child").alias("c"), F.get(names, "parent").alias("p"))
    sizes = pairs.where("child = parent").select("child", F.col("shared_values").alias("child_values"))
    return named.where("c.entity <> p.entity").join(sizes, "child").select(
        F.col("c.entity").alias("child_entity"), F.col("c.column").alias("child_column"),
        F.col("p.entity").alias("parent_entity"), F.col("p.column").alias("parent_column"), "child_values", "shared_values",
    )
