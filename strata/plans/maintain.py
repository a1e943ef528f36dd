"""Dimensions maintained across loads instead of rebuilt: insert-if-absent
(the supplier list) and type 1 upsert (the store list).

Each load produces a new version of the table, written to the warehouse
store so that the next load starts from a short, materialised plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import ntz
from strata.operators.dedup import last_per_key
from strata.operators.modelling import distinct_members, insert_if_absent, scd1_upsert

SUPPLIER_DDL = "supplier_id bigint, supplier_name string, first_load_ts timestamp_ntz"
STORE_DDL = "store_id bigint, store_name string, address string, last_load_ts timestamp_ntz"


def suppliers_over_loads(wh) -> DataFrame:
    """Apply every transaction load in order: only unseen supplier names are
    appended, each with a new id larger than all earlier ids."""
    store = wh.store
    table = wh.spark.createDataFrame([], SUPPLIER_DDL)
    next_id = 1
    for t in wh.load_times("transactions"):
        names = distinct_members(wh.staged("transactions", t), ["supplier_name"]).withColumn(
            "first_load_ts", ntz(t)
        )
        table = insert_if_absent(table, names, ["supplier_name"], "supplier_id", next_id)
        table = store.read(store.write(table, "maintained/supplier"))
        top = table.agg(F.max("supplier_id").alias("m")).first()["m"]
        next_id = int(top or 0) + 1
    return table


def stores_over_loads(wh) -> DataFrame:
    """Apply every store load in order by type 1 upsert on the store code."""
    store = wh.store
    table = wh.spark.createDataFrame([], STORE_DDL)
    for t in wh.load_times("stores"):
        rows = wh.staged("stores", t).where(F.col("store_code").isNotNull())
        latest = last_per_key(
            rows.select("store_code", "store_name", "address", "file_name", "row_no"),
            ["store_code"],
            ["file_name", "row_no"],
        )
        incoming = latest.select(
            F.col("store_code").cast("bigint").alias("store_id"),
            "store_name",
            "address",
            ntz(t).alias("last_load_ts"),
        )
        table = scd1_upsert(table, incoming, ["store_id"]).select("store_id", "store_name", "address", "last_load_ts")
        table = store.read(store.write(table, "maintained/store"))
    return table
