"""The whole run: restartable, repeatable, and verified at staging."""

import pytest
from pyspark.sql import functions as F
from strata.plans import snowflake


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_an_invalid_row_does_not_displace_a_valid_one(spark):
    """Made-up rows of one sale; only the second one has a supplier."""
    columns = ["surrogate_key", "product_code", "store_name", "supplier_name", "manager_name", "deal_type_name",
               "delivery_type_name", "order_code", "transaction_name", "date_text"]
    rows = [(1, "p", "s", None, "m", "d", "v", 7, "t", "01.03.2024"), (2, "p", "s", "u", "m", "d", "v", 7, "t", "1.3.2024")]
    sales = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c in ('surrogate_key', 'order_code') else 'string'}" for c in columns))
    for measure in snowflake.MEASURES:
        sales = sales.withColumn(measure, F.lit("1").cast("int" if measure in snowflake.INTEGER_MEASURES else "string"))
    dims = {
        table: sales.where("supplier_name is not null").select(F.lit(1).cast("bigint").alias(id_col), F.col(col).alias(dim_col))
        for _, col, table, dim_col, id_col in snowflake.FACT_LOOKUPS
    }
    fact, rejects = snowflake.fact_and_rejects(snowflake.resolve_transactions(sales, dims))
    assert [r["transaction_id"] for r in fact.collect()] == [2]
    assert [r["reason"] for r in rejects.collect()] == ["unknown_supplier"]


def test_the_refreshed_fact_equals_the_latest_transactions(spark):
    rebuilt = spark.createDataFrame([(11, 1, 1, 1, "a", 5), (12, 2, 1, 1, "a", 7)], "transaction_id int, order_id int, product_id int, store_id int, date string, revenue int")
    stored = spark.createDataFrame([(3, 1, 1, 1, "a", 4), (4, 9, 1, 1, "a", 1)], rebuilt.schema)
    mode, keys, id_col = snowflake.REFRESH_RULES["transaction"]
    out = snowflake.refresh_table(stored, rebuilt, mode, keys, id_col)
    assert sorted(tuple(r) for r in out.collect()) == [(3, 1, 1, 1, "a", 5), (12, 2, 1, 1, "a", 7)]
