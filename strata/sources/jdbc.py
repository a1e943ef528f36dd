"""Reading and appending staging or history tables over JDBC.

Reads are split into parallel range scans on a numeric column so that a
large table is not pulled through one connection; a filter is pushed to the
database as part of the query. Appends write each partition over its own
connection in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    where: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A whole table, or the rows matching ``where``, read in parallel ranges
    of ``partition_column`` when one is given."""
    source = f"(SELECT * FROM {table} WHERE {where}) AS t" if where else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def append_table(df: DataFrame, url: str, table: str, *, batch_size: int = 10000,
                 properties: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` to ``table``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
