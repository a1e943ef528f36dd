"""Load profiles over staged snapshots: blank keys, duplicate keys, samples.

All profiles are grouped by ``load_ts`` and aggregate on the map side before
any shuffle. The duplicate samples use ``row_number() <= n`` windows, which
Spark executes with a partial window group limit before the shuffle, so a
key (or a load) holding a third of all rows ships only ``n`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import composite_key, is_blank
from strata.functions.time import ntz

LOAD = "load_ts"


def blank_key_profile(staged: DataFrame, entity: str, keys: list[str]) -> DataFrame:
    """(entity, load_ts, column_name, blank_rows, null_rows) per key column and
    load, zero counts included. Blank means non-NULL, empty or white space."""
    aggs = []
    for k in keys:
        aggs.append(F.count_if(is_blank(k)).alias(f"b{len(aggs)}"))
        aggs.append(F.count_if(F.col(k).isNull()).alias(f"b{len(aggs)}"))
    per_load = staged.groupBy(LOAD).agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(k).alias("column_name"), F.col(f"b{2 * i}").alias("blank_rows"),
                     F.col(f"b{2 * i + 1}").alias("null_rows"))
            for i, k in enumerate(keys)
        ]
    )
    return per_load.select(F.lit(entity).alias("entity"), LOAD, F.inline(rows)).select(
        "entity", LOAD, "column_name", F.col("blank_rows").cast("bigint"), F.col("null_rows").cast("bigint")
    )


def duplicate_key_profile(staged: DataFrame, entity: str, keys: list[str]) -> DataFrame:
    """(entity, load_ts, rows, distinct_keys, surplus) per load."""
    keyed = staged.select(LOAD, composite_key(keys).alias("k"))
    per_load = keyed.groupBy(LOAD).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("k").alias("distinct_keys")
    )
    return per_load.select(
        F.lit(entity).alias("entity"),
        LOAD,
        F.col("rows").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("surplus"),
    )


def duplicate_key_samples(
    staged: DataFrame, entity: str, keys: list[str], order_cols: list[str], max_keys: int = 3, max_rows: int = 2
) -> DataFrame:
    """Per load, the ``max_keys`` duplicated keys whose first row comes
    earliest, with their first ``max_rows`` rows each."""
    keyed = staged.select(LOAD, *order_cols, composite_key(keys).alias("composite_key"))
    order: list[Column] = [F.col(c) for c in order_cols]
    by_key = Window.partitionBy(LOAD, "composite_key").orderBy(*order)
    first_rows = keyed.withColumn("__rn", F.row_number().over(by_key)).where(F.col("__rn") <= max_rows)
    dup_keys = first_rows.groupBy(LOAD, "composite_key").agg(
        F.max("__rn").alias("__n"), F.min(F.struct(*order)).alias("__first")
    ).where(F.col("__n") >= 2)
    by_load = Window.partitionBy(LOAD).orderBy(F.col("__first"))
    chosen = dup_keys.withColumn("__kr", F.row_number().over(by_load)).where(F.col("__kr") <= max_keys)
    return first_rows.join(chosen.select(LOAD, "composite_key"), [LOAD, "composite_key"]).select(
        F.lit(entity).alias("entity"), LOAD, "composite_key", *order_cols
    )


def approx_distinct_keys(staged: DataFrame, entity: str, keys: list[str], rsd: float = 0.01) -> DataFrame:
    """(entity, load_ts, rows, approx_keys): exact rows and a HyperLogLog++
    estimate of distinct normalised keys (relative standard deviation ``rsd``)."""
    per_load = staged.groupBy(LOAD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(composite_key(keys), rsd).alias("approx_keys"),
    )
    return per_load.select(
        F.lit(entity).alias("entity"), LOAD, F.col("rows").cast("bigint"), F.col("approx_keys").cast("double")
    )


def compare_loads(df: DataFrame, columns: list[str], loads: list) -> DataFrame:
    """Per load and column: rows, NULLs, blanks and distinct values, and how many values are new
    or lost against the load before (NULL in the first load).

    ``loads`` are the ``load_ts`` of ``df`` in order. Each value of a column is counted once per
    load; where its neighbouring loads lack it, it is new in one and lost in the next.
    """
    times = F.array(*[ntz(t) for t in loads]).cast("array<timestamp_ntz>")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    values = df.select((F.array_position(times, F.col("load_ts")) - 1).alias("load"), F.inline(cells))
    values = values.groupBy("load", "column_name", "value").agg(F.count("*").alias("rows"))
    history = Window.partitionBy("column_name", "value").orderBy("load")
    known, load = F.col("value").isNotNull(), F.col("load")
    values = values.select(
        "*",
        (known & ~F.coalesce(F.lag("load").over(history) == load - 1, F.lit(False))).alias("new"),
        (known & ~F.coalesce(F.lead("load").over(history) == load + 1, F.lit(False))).alias("lost"),
    )

    def count(condition, amount=F.lit(1)):
        return F.when(condition, amount).otherwise(0).cast("bigint")

    here = F.struct(
        load.alias("load"), F.col("rows"), count(~known, F.col("rows")).alias("null_rows"),
        count(is_blank("value"), F.col("rows")).alias("blank_rows"), count(known).alias("distinct_values"),
        count(F.col("new")).alias("new_values"), count(F.lit(False)).alias("lost_values"),
    )
    none = F.lit(0).cast("bigint")
    after = F.struct((load + 1).alias("load"), *[none.alias(c) for c in ("rows", "null_rows", "blank_rows", "distinct_values", "new_values")],
                     F.lit(1).cast("bigint").alias("lost_values"))
    events = values.select("column_name", F.inline(F.when(F.col("lost"), F.array(here, after)).otherwise(F.array(here))))
    sums = ["rows", "null_rows", "blank_rows", "distinct_values", "new_values", "lost_values"]
    out = events.where(F.col("load") < len(loads)).groupBy("load", "column_name").agg(*[F.sum(c).alias(c) for c in sums])
    return out.select(
        F.element_at(times, (load + 1).cast("int")).alias("load_ts"), "column_name", *sums[:4],
        *[F.when(load > 0, F.col(c)).alias(c) for c in sums[4:]],
    )
