"""Shards whose number can grow without moving most of the documents.

Jump consistent hashing computes the shard of a key from the key and the number
of shards alone. With one more shard, only the keys that belong to the new one
move, and no table of ranges or rings has to be kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from strata.llm.tables import keep


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each unsigned 64-bit key.

    A key's pseudo-random sequence names the numbers of shards at which it moves to the newest
    one; it stays at the last of them that has been reached.
    """
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving, at = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    while len(moving):
        shard[moving] = at
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        at = ((at + 1) * (float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(float) + 1))).astype(np.int64)
        moving, at = moving[at < shards], at[at < shards]
    return shard


@F.pandas_udf(IntegerType())
def _jump(key: pd.Series, shards: pd.Series) -> pd.Series:
    return pd.Series(jump_hash(key.to_numpy(), int(shards.iloc[0])) if len(key) else [], dtype="int32")


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard of a row by its key alone; a null key is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.col(key) if isinstance(key, str) else key
    return _jump(F.xxhash64(key.cast("string")), F.lit(shards))


def shard_layout(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document goes: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes and one for its end, ``text_crc32`` their checksum.
    ``slot`` numbers the documents of a shard from 0 without gaps. ``grown_shard`` is the shard
    once there is one more: the same, or the new one.

    A null text has no bytes. Rows without an id share a shard, repeated rows too, and each has a
    slot of its own. Other columns are ignored.

    Slots follow the written order: rows are counted per shard and part of the table, and each part
    begins where the ones before it end. So even one shard's rows are numbered by many tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = keep(
        docs.select(
            F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"), shard_of(id_col, shards).alias("shard"),
            shard_of(id_col, shards + 1).alias("grown_shard"), F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "shards",
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    begins = keep(counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin")), "shard-parts")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    return placed.withColumn("within", within).join(begins, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("within")).alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id") -> None:
    """Write all rows and columns to a new folder ``path``, one subfolder ``shard=<number>`` per shard.

    Spark joins small files and splits the rows of a large shard over several. A column named
    ``shard`` is replaced.
    """
    rows = docs.withColumn("shard", shard_of(id_col, shards))
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
