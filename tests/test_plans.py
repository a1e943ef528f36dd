"""Physical plans: no cartesian products, nested-loop joins or Python evaluation,
and filters and column pruning reach the Parquet scans."""

import pytest

from conftest import data_dir
from strata import jobs
from strata.plans.warehouse import warehouse_for

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

JOBS = [
    "composite_key", "tolerant_compare", "snapshot_diff", "scd2_merge", "history_load_all", "blank_key_profile",
    "duplicate_key_profile", "duplicate_key_samples", "parse_locale_values", "fact_transaction", "fact_rejects",
    "check_unique", "check_foreign_keys", "check_scd2_history", "check_layer_totals", "top_brands",
    "brand_revenue_monthly", "plan_vs_actual_by_brand_month", "order_fulfilment_by_store",
    "approx_revenue_quantiles", "lookup_key_ambiguity", "product_as_of", "txn_product_as_of",
    "late_transaction_lines", "vanished_transaction_lines", "manager_reassignments",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_pairwise_or_python_operators(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_a_load_read_prunes_columns_and_pushes_its_filter(spark):
    wh = warehouse_for(spark, data_dir("sf0.001"))
    t = wh.load_times("transactions")[0]
    df = wh.staged("transactions", t).select("order_code", "revenue_with_vat")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(load_ts), EqualTo(load_ts," in plan
    assert "ReadSchema: struct<load_ts:timestamp_ntz,order_code:bigint,revenue_with_vat:string>" in plan


def test_a_month_filter_prunes_fact_partitions(spark):
    from pyspark.sql import functions as F

    fact = jobs._tables(warehouse_for(spark, data_dir("sf0.01")))["transaction"]
    plan = _plan(fact.where(F.col("month") == F.lit("2024-03-01").cast("date")).select("revenue_with_vat"))
    assert "PartitionFilters: [isnotnull(month" in plan


def test_a_merge_does_not_sort_staged_rows_before_their_shuffle(spark):
    from strata.operators.history import diff_snapshot

    wh = warehouse_for(spark, data_dir("sf0.001"))
    opened = wh.history("transactions").open_rows(wh.final_state("transactions"))
    staged = wh.staged("transactions", wh.load_times("transactions")[0])
    assert "SortAggregate" not in _plan(diff_snapshot(opened, staged, wh.entity("transactions").spec))


def test_a_large_dimension_is_not_broadcast(spark, monkeypatch):
    from strata.plans import store

    wh = warehouse_for(spark, data_dir("sf0.001"))
    refs = wh.snowflake()
    fact = wh.store.read(refs["transaction"])
    assert refs["product"].rows == wh.store.read(refs["product"]).count()
    monkeypatch.setattr(store, "FEW_ROWS", refs["product"].rows - 1)
    assert "BroadcastHashJoin" not in _plan(fact.join(wh.store.read(refs["product"]).select("product_id"), "product_id"))


def test_a_merge_shuffles_rows_once(spark):
    from strata.operators.history import diff_snapshot

    wh = warehouse_for(spark, data_dir("sf0.001"))
    opened = wh.history("transactions").open_rows(wh.final_state("transactions"))
    staged = wh.staged("transactions", wh.load_times("transactions")[0])
    assert _plan(diff_snapshot(opened, staged, wh.entity("transactions").spec)).count("Exchange hashpartitioning") == 1


def test_dimensions_are_joined_to_each_other_without_a_broadcast(spark, monkeypatch):
    from strata.plans import snowflake

    def dim_brand(products, manufacturer):
        raise InterruptedError(_plan(products.join(manufacturer, "manufacturer_name")))

    monkeypatch.setattr(snowflake, "dim_brand", dim_brand)
    with pytest.raises(InterruptedError) as stopped:
        snowflake.build_snowflake(warehouse_for(spark, data_dir("sf0.001")), step="snowflake-again")
    assert "SortMergeJoin" in str(stopped.value) and "Broadcast" not in str(stopped.value)
