"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_root

#: Spark's setting to delete a query's shuffle files as soon as the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it, and the
    shuffle files behind it are deleted at once.
    """
    spark = df.sparkSession
    path, before = new_work_root(spark, purpose), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, the same ones on every run: those whose id has the lowest hash.

    Rows that cannot be among them are left out first, so that tasks send the driver hardly
    more than the sample, however many they are.
    """
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 40))
    share = min(1.0, (1.2 * max_rows + 100) / max(1, df.count()))
    return df.where(draw <= int(share * (1 << 40))).orderBy(draw, id_col).limit(max_rows)
