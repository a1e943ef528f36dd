"""Every warehouse job as a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the extract tables (``txn_extract``,
``product_extract``, ``store_extract``, ``counterparty_extract``,
``contract_extract``) and the legacy ``product_history``, one Parquet table
each. Jobs that need a layer (staging, history, snowflake) get it from the
session's warehouse over that folder, which builds each layer once and
reuses it; see ``strata.plans.warehouse``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.fingerprint import table_fingerprint as fingerprint_of
from strata.functions.locale import date_fails, decimal_fails, parse_day_first_date, parse_decimal
from strata.functions.text import composite_key as composite_key_of
from strata.functions.text import WHITESPACE, key_part, tolerant_equal
from strata.functions.time import ntz
from strata.operators import profile
from strata.operators.asof import as_of, as_of_join
from strata.operators.checks import history_defects
from strata.operators.dedup import last_per_key
from strata.operators.drift import compare_summaries, summarise_values
from strata.operators.drivers import change_drivers
from strata.operators.forecast import forecast_demand
from strata.operators.history import FROM, KEY, SK, TO
from strata.operators.history import latest_current_version as latest_open
from strata.operators.keys import minimal_keys
from strata.operators.nearby import nearest
from strata.operators.references import shared_values
from strata.operators.repair import repair_history
from strata.operators.spelling import plain, suggest_members
from strata.operators.timeline import align_histories
from strata.plans import quality, reports, sales
from strata.plans.entities import (
    ENTITIES,
    MEASURES,
    PRODUCT_HISTORY_TABLE,
    PRODUCTS,
    TRANSACTIONS,
    read_product_history,
    table_path,
)
from strata.plans.maintain import stores_over_loads, suppliers_over_loads
from strata.plans.snowflake import FACT_COLUMNS, INTEGER_MEASURES, TABLES, CurrentView, build_snowflake
from strata.plans.staging import stage_all, staging_report
from strata.plans.store import TableRef
from strata.plans.warehouse import Warehouse, warehouse_for
from strata.plans.withdrawal import WithdrawnView
from strata.session import new_work_root

# Point in time of the product_as_of report.
PRODUCT_AS_OF = dt.datetime(2024, 9, 1, 0, 0, 0)

# The load that the load_withdrawal job takes back.
WITHDRAWN_LOAD = dt.datetime(2024, 10, 1, 3, 0, 0)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return warehouse_for(spark, source_dir)


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.store.read(ref) for name, ref in wh.snowflake().items()}


# -- keys and comparison --------------------------------------------------------
def composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised business key of every transaction extract row."""
    txn = _wh(spark, source_dir).extract("transactions")
    return txn.select("file_name", "row_no", composite_key_of(TRANSACTIONS.keys).alias("composite_key"))


def tolerant_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product key open in the legacy history and staged in the first load,
    whether each compared column's staged value equals the stored one."""
    wh = _wh(spark, source_dir)
    spec = PRODUCTS.spec
    stored = latest_open(wh.legacy_products(), spec.keys)
    first = wh.load_times("products")[0]
    staged = last_per_key(
        wh.staged("products", first).withColumn(KEY, composite_key_of(spec.keys)), [KEY], ["file_name", "row_no"]
    )
    s = staged.select(KEY, *[F.col(c).alias(f"s_{c}") for c in spec.compare])
    o = stored.select(KEY, *[F.col(c).alias(f"o_{c}") for c in spec.compare])
    both = s.join(o, KEY)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), tolerant_equal(F.col(f"s_{c}"), F.col(f"o_{c}")).alias("equal"))
            for c in spec.compare
        ]
    )
    return both.select(F.col(KEY).alias("composite_key"), F.inline(rows))


def latest_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One open row per normalised product code of the legacy history."""
    latest = latest_open(read_product_history(spark, source_dir), PRODUCTS.keys)
    return latest.select(SK, "product_code", FROM, "surplus_open")


# -- history ----------------------------------------------------------------------
def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """new / changed / unchanged / deleted per product key and load."""
    return _actions(_wh(spark, source_dir), "products").select("load_ts", "composite_key", "action")


def _actions(wh: Warehouse, name: str) -> DataFrame:
    hist = wh.history(name)
    states = wh.history_states(name)[1:]
    return _union(
        [
            hist.actions(s).select(
                ntz(s.load_ts).alias("load_ts"),
                F.col(KEY).alias("composite_key"),
                "action",
                "changed_columns",
            )
            for s in states
        ]
    )


def history_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The columns that changed, for every product version opened by a change."""
    actions = _actions(_wh(spark, source_dir), "products")
    return actions.where(F.col("action") == "changed").select("load_ts", "composite_key", "changed_columns")


def scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full type 2 history of products: the legacy history plus every load."""
    return _wh(spark, source_dir).versions("products")


def current_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open product versions after every load."""
    cur = _wh(spark, source_dir).current("products")
    return cur.select(*PRODUCTS.columns, FROM)


def scd2_history_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).versions("transactions")


def scd2_history_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).versions("stores")


def scd2_history_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).versions("counterparties")


def scd2_history_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).versions("contracts")


def history_load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity and load: staged rows, new, changed, deleted and unchanged
    keys, and open versions after the load, counted from the written layers."""
    wh = _wh(spark, source_dir)
    wh.merge_all()
    actions, opened, staged = [], [], []
    for name in ENTITIES:
        hist = wh.history(name)
        staged.append(wh.extract(name).select(F.lit(name).alias("entity"), "load_ts"))
        for s in wh.history_states(name)[1:]:
            tag = [F.lit(name).alias("entity"), ntz(s.load_ts).alias("load_ts")]
            actions.append(hist.actions(s).select(*tag, "action"))
            opened.append(hist.open_rows(s).select(*tag))
    counts = _union(actions).groupBy("entity", "load_ts").agg(
        *[F.count_if(F.col("action") == a).cast("bigint").alias(f"{a}_keys")
          for a in ("new", "changed", "deleted", "unchanged")]
    )
    staged_rows = _union(staged).groupBy("entity", "load_ts").agg(F.count(F.lit(1)).cast("bigint").alias("staged_rows"))
    open_rows = _union(opened).groupBy("entity", "load_ts").agg(F.count(F.lit(1)).cast("bigint").alias("open_rows"))
    return staged_rows.join(counts, ["entity", "load_ts"]).join(open_rows, ["entity", "load_ts"]).select(
        "entity", "load_ts", "staged_rows", "new_keys", "changed_keys", "deleted_keys", "unchanged_keys", "open_rows"
    )


def history_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity and load: versions the load opened, versions it closed and
    versions open after it, read from the written history parts, to watch
    how fast each history grows."""
    wh = _wh(spark, source_dir)
    wh.merge_all()
    frames = []
    for name in ENTITIES:
        for s in wh.history_states(name)[1:]:
            part = wh.store.read(s.table).select(
                F.lit(name).alias("entity"),
                ntz(s.load_ts).alias("load_ts"),
                "_part",
                FROM,
            )
            frames.append(part)
    load = F.col("load_ts")
    return _union(frames).groupBy("entity", "load_ts").agg(
        F.count_if((F.col("_part") == "open") & (F.col(FROM) == load)).cast("bigint").alias("opened_versions"),
        F.count_if(F.col("_part") == "closed").cast("bigint").alias("closed_versions"),
        F.count_if(F.col("_part") == "open").cast("bigint").alias("open_versions"),
    )


def row_count_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows of each entity's last load against its open versions."""
    wh = _wh(spark, source_dir)
    wh.merge_all()
    staged, opened = [], []
    for name in ENTITIES:
        last = wh.load_times(name)[-1]
        staged.append(wh.staged(name, last).select(F.lit(name).alias("entity")))
        opened.append(wh.current(name).select(F.lit(name).alias("entity")))
    staged_rows = _union(staged).groupBy("entity").agg(F.count(F.lit(1)).cast("bigint").alias("staged_rows"))
    open_rows = _union(opened).groupBy("entity").agg(F.count(F.lit(1)).cast("bigint").alias("open_rows"))
    out = staged_rows.join(open_rows, "entity", "full_outer").select(
        "entity",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce("open_rows", F.lit(0)).cast("bigint").alias("open_rows"),
    )
    out = out.withColumn("difference", F.col("staged_rows") - F.col("open_rows"))
    return out.withColumn("matches", F.col("difference") == 0)


# -- load profiles -----------------------------------------------------------------
def _per_entity(spark: SparkSession, source_dir: str, fn) -> DataFrame:
    wh = _wh(spark, source_dir)
    return _union([fn(wh.extract(name), name, e.keys) for name, e in ENTITIES.items()])


def blank_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_entity(spark, source_dir, profile.blank_key_profile)


def duplicate_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_entity(spark, source_dir, profile.duplicate_key_profile)


def duplicate_key_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_entity(
        spark, source_dir, lambda df, name, keys: profile.duplicate_key_samples(df, name, keys, ["file_name", "row_no"])
    )


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_entity(spark, source_dir, profile.approx_distinct_keys)


def table_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-insensitive fingerprint and row count of every input table."""
    names = [e.table for e in ENTITIES.values()] + [PRODUCT_HISTORY_TABLE]
    frames = []
    for name in sorted(names):
        df = spark.read.parquet(table_path(source_dir, name))
        frames.append(fingerprint_of(df).select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
                                                "fingerprint"))
    return _union(frames)


def staging_load_verified(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_report(_wh(spark, source_dir))


# -- parsing ------------------------------------------------------------------------
def parse_locale_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed date and measures of every transaction extract row, with the
    names of the columns that fail to parse."""
    txn = _wh(spark, source_dir).extract("transactions")
    values, failures = [], [F.when(date_fails("date_text"), F.lit("date"))]
    for m in MEASURES:
        if m in INTEGER_MEASURES:
            values.append(F.col(m).cast("decimal(18,4)").alias(m))
        else:
            values.append(parse_decimal(m).alias(m))
            failures.append(F.when(decimal_fails(m), F.lit(m)))
    bad = F.concat_ws(",", *failures)
    return txn.select(
        "file_name",
        "row_no",
        parse_day_first_date("date_text").alias("date"),
        *values,
        F.when(bad != F.lit(""), bad).alias("bad_columns"),
    )


# -- snowflake --------------------------------------------------------------------
def _dim(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _tables(_wh(spark, source_dir))[name]

    job.__name__ = f"dim_{name}"
    job.__doc__ = f"The {name.replace('_', ' ')} dimension of the snowflake."
    return job


dim_manufacturer = _dim("manufacturer")
dim_brand = _dim("brand")
dim_product_group = _dim("product_group")
dim_product_line = _dim("product_line")
dim_product_line_strict = _dim("product_line_strict")
dim_product = _dim("product")
dim_city = _dim("city")
dim_counterparty = _dim("counterparty")
dim_store = _dim("store")
dim_contract = _dim("contract")
dim_supplier = _dim("supplier")
dim_branch = _dim("branch")
dim_manager = _dim("manager")
dim_deal_type = _dim("deal_type")
dim_delivery_type = _dim("delivery_type")
dim_transaction_type = _dim("transaction_type")
dim_orders = _dim("orders")


def fact_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction fact (stored partitioned by month)."""
    return _tables(_wh(spark, source_dir))["transaction"].select(*FACT_COLUMNS)


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current transactions left out of the fact, with the first reason."""
    rejects = _tables(_wh(spark, source_dir))["transaction_rejects"]
    return rejects.select("order_code", "product_code", "store_name", "date_text", "reason")


def product_hierarchy_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(_wh(spark, source_dir))["product_rejects"]


def snowflake_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the seventeen published snowflake tables."""
    tables = _tables(_wh(spark, source_dir))
    return _union(
        [tables[t].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count") for t in TABLES]
    )


# -- checks ---------------------------------------------------------------------------
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    wh.merge_all()
    return quality.not_null_violations({name: wh.current(name) for name in quality.REQUIRED_SOURCE_COLUMNS})


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique_violations(_tables(_wh(spark, source_dir)))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.foreign_key_violations(_tables(_wh(spark, source_dir)))


def check_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defects of the legacy product history."""
    return history_defects(read_product_history(spark, source_dir), PRODUCTS.keys)


def check_layer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction rows and revenue per layer: staging, history, fact, rejects."""
    return layer_totals(_wh(spark, source_dir))


def layer_totals(wh: Warehouse) -> DataFrame:
    tables = _tables(wh)

    def layer(name: str, df: DataFrame, revenue) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.sum(revenue).cast("decimal(38,4)").alias("revenue_with_vat"),
        ).select(F.lit(name).alias("layer"), "rows", "revenue_with_vat")

    text = parse_decimal("revenue_with_vat")
    return _union(
        [
            layer("staging", wh.last_staged("transactions"), text),
            layer("history", wh.current("transactions"), text),
            layer("fact", tables["transaction"], F.col("revenue_with_vat")),
            layer("rejects", tables["transaction_rejects"], text),
        ]
    )


# -- reports ----------------------------------------------------------------------------
def top_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten brands with the highest revenue including VAT."""
    return reports.top_brands(_tables(_wh(spark, source_dir)))


def brand_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.brand_revenue_monthly(_tables(_wh(spark, source_dir)))


def plan_vs_actual_by_brand_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.plan_vs_actual_by_brand_month(_tables(_wh(spark, source_dir)))


def order_fulfilment_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_fulfilment_by_store(_tables(_wh(spark, source_dir)))


def approx_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_revenue_quantiles(_tables(_wh(spark, source_dir)))


def lookup_key_ambiguity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup values that match several dimension rows, and how many current
    transactions carry them."""
    wh = _wh(spark, source_dir)
    tables = _tables(wh)
    txn = wh.current("transactions")
    lookups = [
        ("store_name", "store", "store_name", "store_name"),
        ("manager_name", "manager", "manager_name", "manager_name"),
        ("order_code", "orders", "order_code", "order_code"),
    ]
    frames = []
    for label, table, dim_col, txn_col in lookups:
        ambiguous = (
            tables[table].groupBy(dim_col).agg(F.count(F.lit(1)).alias("dimension_rows"))
            .where(F.col("dimension_rows") > 1)
            .select(F.col(dim_col).cast("string").alias("key_value"), "dimension_rows")
        )
        # Count only the transactions carrying an ambiguous value (a semi join
        # against the few ambiguous values), not every lookup value.
        carried = (
            txn.select(F.col(txn_col).cast("string").alias("key_value"))
            .join(ambiguous.select("key_value"), "key_value", "left_semi")
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("transaction_rows"))
        )
        frames.append(
            ambiguous.join(carried, "key_value", "left").select(
                F.lit(label).alias("lookup"),
                "key_value",
                F.col("dimension_rows").cast("bigint"),
                F.coalesce(F.col("transaction_rows"), F.lit(0)).cast("bigint").alias("transaction_rows"),
            )
        )
    return _union(frames)


# -- point in time -------------------------------------------------------------------
def product_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product as the warehouse knew it at the report's point in time."""
    versions = _wh(spark, source_dir).versions("products")
    return as_of(versions, PRODUCTS.keys, PRODUCT_AS_OF).select(SK, *PRODUCTS.columns, FROM)


def txn_product_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current transaction with the product version valid on its sale date."""
    wh = _wh(spark, source_dir)
    txn = wh.current("transactions").select("order_code", "product_code", "store_name", "date_text")
    dated = txn.withColumn("__date", parse_day_first_date("date_text")).where(F.col("__date").isNotNull())
    joined = as_of_join(
        dated,
        composite_key_of(["product_code"]),
        F.col("__date").cast("timestamp_ntz"),
        wh.versions("products"),
        PRODUCTS.keys,
        ["brand_name", "product_name"],
    )
    return joined.select("order_code", "product_code", "store_name", "date_text", "brand_name", "product_name")


# -- load timeline -----------------------------------------------------------------
def late_transaction_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines first delivered by a later load than the first load after their sale."""
    wh = _wh(spark, source_dir)
    keyed = wh.extract("transactions").select(
        composite_key_of(TRANSACTIONS.keys).alias("composite_key"),
        parse_day_first_date("date_text").alias("sale_date"),
        "load_ts",
    ).where(F.col("sale_date").isNotNull())
    per_key = keyed.groupBy("composite_key").agg(
        F.min("sale_date").alias("sale_date"), F.min("load_ts").alias("first_load_ts")
    )
    loads = F.array(*[ntz(t) for t in wh.load_times("transactions")]).cast("array<timestamp_ntz>")
    due = F.array_min(F.filter(loads, lambda t: F.to_date(t) > F.col("sale_date")))
    out = per_key.withColumn("due_load_ts", due).where(F.col("first_load_ts") > F.col("due_load_ts"))
    return out.select("composite_key", "sale_date", "due_load_ts", "first_load_ts")


def vanished_transaction_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines seen in some load but missing from the last one."""
    wh = _wh(spark, source_dir)
    txn = wh.extract("transactions")
    last = wh.load_times("transactions")[-1]
    keyed = txn.select(
        composite_key_of(TRANSACTIONS.keys).alias("composite_key"),
        F.struct("load_ts", "file_name", "row_no", "revenue_with_vat").alias("r"),
    )
    per_key = keyed.groupBy("composite_key").agg(F.max("r").alias("r"))
    return per_key.where(F.col("r.load_ts") < ntz(last)).select(
        "composite_key", F.col("r.load_ts").alias("last_seen_load_ts"), F.col("r.revenue_with_vat").alias(
            "revenue_with_vat")
    )


def manager_reassignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counterparties whose set of managers changed between consecutive loads."""
    wh = _wh(spark, source_dir)
    cps = wh.extract("counterparties").where(F.col("counterparty_code").isNotNull())
    loads = cps.select("load_ts").distinct()
    ordered = loads.withColumn("prev_ts", F.lag("load_ts").over(Window.orderBy("load_ts")))
    per_load = cps.groupBy("counterparty_code", "load_ts").agg(
        F.array_join(F.array_sort(F.collect_set("manager_name")), "; ").alias("managers")
    )
    cur = per_load.join(ordered, "load_ts").where(F.col("prev_ts").isNotNull())
    prev = per_load.select("counterparty_code", F.col("load_ts").alias("prev_ts"), F.col("managers").alias("old"))
    both = cur.join(prev, ["counterparty_code", "prev_ts"])
    return both.where(F.col("old") != F.col("managers")).select(
        F.col("counterparty_code").cast("bigint"),
        "load_ts",
        F.col("old").alias("old_managers"),
        F.col("managers").alias("new_managers"),
    )


# -- analyses and stored results --------------------------------------------------
def _stored(wh: Warehouse, step: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table committed as ``step``, built and written first if there is none."""
    record = wh.store.committed(step)
    if not record:
        record = wh.store.write(build(), step).to_record()
        wh.store.commit(step, record)
    return wh.store.read(TableRef.from_record(record))


def abc_xyz_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products classed by share of revenue and by steadiness of demand, for stock decisions."""
    return sales.abc_xyz(_wh(spark, source_dir).current("transactions"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, compared with chance, for shelf placement."""
    wh = _wh(spark, source_dir)
    step = f"order-products-{wh.final_state('transactions').version}"
    return sales.bought_together(_stored(wh, step, lambda: sales.order_products(wh.current("transactions"))))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why the revenue of a sale month changed from load to load."""
    wh = _wh(spark, source_dir)
    return sales.revenue_restatements(wh.versions("transactions", with_key=True), wh.load_times("transactions"))


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with all names in one wide stored table, for BI tools."""
    wh = _wh(spark, source_dir)
    tables = _tables(wh)
    return _stored(wh, f"sales-mart-{CurrentView(wh).label()}", lambda: sales.sales_mart(tables))


def legacy_history_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy product history with valid periods; versions that never applied are stored apart."""
    wh = _wh(spark, source_dir)
    repaired, void = repair_history(wh.legacy_products(), PRODUCTS.keys)
    _stored(wh, "legacy-products-quarantined", lambda: void)
    return _stored(wh, "legacy-products-repaired", lambda: repaired)


def load_quality_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of every load against the load before, to spot a broken delivery."""
    wh = _wh(spark, source_dir)
    return _union([
        profile.compare_loads(wh.extract(name), ENTITIES[name].columns, wh.load_times(name))
        .select(F.lit(name).alias("entity"), "*")
        for name in ENTITIES
    ])


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data dictionary: every column of every table, with the comments stored with the tables."""
    wh = _wh(spark, source_dir)
    latest = {r["entity"]: TableRef.from_record(r["table"]) for r in stage_all(wh)}
    snowflake = wh.snowflake()
    tables = [("staging", name, ref, ENTITIES[name].columns) for name, ref in latest.items()]
    tables += [("history", name, wh.final_state(name).table, ENTITIES[name].spec.history_columns) for name in ENTITIES]
    tables += [("snowflake", t, snowflake[t], FACT_COLUMNS if t == "transaction" else None) for t in TABLES]
    rows = []
    for layer, name, ref, columns in tables:
        schema = wh.store.read(ref).schema
        for field in (schema[c] for c in columns or schema.names):
            rows.append((layer, name, field.name, field.dataType.simpleString(), ref.comment, field.metadata.get("comment")))
    names = ["layer", "table_name", "column_name", "data_type", "table_comment", "column_comment"]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))


def unmatched_name_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stores and managers probably meant by names that keep transactions out of the fact."""
    wh = _wh(spark, source_dir)
    tables, txn = _tables(wh), wh.current("transactions")
    return _union([
        suggest_members(txn, tables[table], column).select(
            F.lit(column).alias("lookup"), "unmatched_name", "suggestion", "distance", F.col("n_rows").alias("transaction_rows"))
        for column, table in (("store_name", "store"), ("manager_name", "manager"))
    ])


def contract_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Period by period, which store contracts the store list and the contract register hold."""
    wh = _wh(spark, source_dir)
    contract = F.nullif(plain("contract_name"), F.lit("")).alias("contract_name")
    return align_histories({
        "store_list": wh.versions("stores").select("store_code", contract, FROM, TO, "store_name", "address"),
        "register": wh.versions("contracts").select("store_code", contract, FROM, TO),
    }, ["store_code", "contract_name"])


def measure_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the amounts of each load are distributed, and how far that is from the load before.

    A load is read once; later ones are compared with its stored summary."""
    wh = _wh(spark, source_dir)
    values = {m: F.col(m) if m in INTEGER_MEASURES else parse_decimal(m) for m in MEASURES}
    frames, before = [], None
    for t in wh.load_times("transactions"):
        now = _stored(wh, f"measure-summary-{t:%Y%m%d%H%M%S%f}", lambda t=t: summarise_values(wh.staged("transactions", t), values))
        frames.append(compare_summaries(now, before).select(
            ntz(t).alias("load_ts"), "measure", "value_count",
            *[F.col(c).cast("decimal(18,4)").alias(c) for c in ("low", "middle", "high")], "distance"))
        before = now
    return _union(frames)


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The few products, lines, groups, brands and manufacturers behind each month's change of revenue."""
    wh = _wh(spark, source_dir)
    changes = sales.revenue_changes(wh.current("transactions"), wh.current("products"))
    levels = {"manufacturer_name": "manufacturer", "brand_code": "brand", "group_name": "group", "line_name": "line",
              "product_code": "product"}
    return change_drivers(changes, "month", levels)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next week's demand per product, for reordering, and how the method did so far."""
    sold = _wh(spark, source_dir).current("transactions").select(
        key_part("product_code").alias("product_code"), parse_day_first_date("date_text").alias("date"), "quantity_sold")
    return forecast_demand(sold, "product_code", "date", "quantity_sold")


def discover_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest column combinations that identify a row of each load, to choose or check business keys.

    Amounts are left out. The distinct normalised rows of a load are stored once and searched from there."""
    wh = _wh(spark, source_dir)

    def search(name: str, t: dt.datetime) -> list[tuple]:
        columns = [c for c in ENTITIES[name].columns if c not in {"vat", *MEASURES}]
        rows = _stored(wh, f"key-search-{name}-{t:%Y%m%d%H%M%S%f}",
                       lambda: wh.staged(name, t).select(*[key_part(c).alias(c) for c in columns]).distinct())
        return [(name, t, ", ".join(key), total, surplus) for key, total, surplus in minimal_keys(rows)]

    loads = [(name, t) for name in ENTITIES for t in wh.load_times(name)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        found = [row for rows in pool.map(lambda load: search(*load), loads) for row in rows]
    return spark.createDataFrame(
        found, "entity string, load_ts timestamp_ntz, key_columns string, rows bigint, surplus_rows bigint")


def discover_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many values every two columns of different extracts share, to find undeclared relationships."""
    wh = _wh(spark, source_dir)
    return shared_values({name: wh.extract(name).select(*e.columns) for name, e in ENTITIES.items()})


def nearby_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other counterparties within 10 km of each, for planning visits."""
    places = _tables(_wh(spark, source_dir))["counterparty"]
    return nearest(places, "counterparty_id", "latitude", "longitude").withColumnRenamed("id", "counterparty_id")


def load_withdrawal(spark: SparkSession, source_dir: str, load_ts: dt.datetime = WITHDRAWN_LOAD) -> DataFrame:
    """Histories and snowflake as if one load had never arrived; rows before and after, per table."""
    wh = _wh(spark, source_dir)
    before, usual = _tables(wh), CurrentView(wh)
    view = WithdrawnView(wh, load_ts)
    after = {name: wh.store.read(ref) for name, ref in build_snowflake(wh, view, step="snowflake-corrected").items()}
    pairs = [("history", name, usual.versions(name), view.versions(name)) for name in ENTITIES]
    pairs += [("snowflake", name, before[name], after[name]) for name in TABLES]
    counted = _union([
        df.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(side).alias("side"))
        for layer, name, *both in pairs for side, df in enumerate(both)
    ]).groupBy("layer", "table_name").agg(F.count_if(F.col("side") == 0).alias("rows_before"), F.count_if(F.col("side") == 1).alias("rows_after"))
    names = spark.createDataFrame([p[:2] for p in pairs], "layer string, table_name string")
    return names.join(counted, ["layer", "table_name"], "left").fillna(0)


# -- maintained dimensions --------------------------------------------------------
def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    return suppliers_over_loads(_wh(spark, source_dir))


def scd1_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores_over_loads(_wh(spark, source_dir))


# -- whole runs ------------------------------------------------------------------
def warehouse_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every load through staging, history and snowflake, with all checks;
    row counts per layer and table. ``root`` is where the warehouse is stored:
    a later run with the same root resumes after the last finished step and
    adds the loads that have arrived since."""
    from strata.plans.pipeline import run

    return run(warehouse_for(spark, source_dir, root))


def warehouse_periodic_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One warehouse run per load time, each on top of what the last one stored under ``root``;
    rows and revenue of the snowflake published by each."""
    from strata.plans.pipeline import run_periods

    return run_periods(spark, source_dir, root or new_work_root(spark, "periods"))


def snowflake_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the snowflake built before the last load with the latest
    history, keeping the ids of persisting rows. Per table: rows after the
    refresh, rows whose id survived, rows added."""
    from strata.plans.snowflake import REFRESH_RULES, CurrentView, build_snowflake

    wh = _wh(spark, source_dir)
    wh.merge_all()
    store = wh.store
    before = build_snowflake(wh, CurrentView(wh, back=1), step="snowflake-before-last-load")
    previous = {k: store.read(v) for k, v in before.items()}
    after = build_snowflake(wh, CurrentView(wh), step="snowflake-refreshed", previous=previous, follow=True)
    frames = []
    for name in TABLES:
        _, keys, id_col = REFRESH_RULES[name]
        now = store.read(after[name])
        ident = [id_col] if id_col else keys
        before = previous[name].select(*ident).distinct().withColumn("__kept", F.lit(True))
        flagged = now.select(*ident).join(before, ident, "left")
        frames.append(
            flagged.agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.count_if(F.col("__kept").isNotNull()).cast("bigint").alias("kept_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "kept_rows",
                     (F.col("row_count") - F.col("kept_rows")).alias("added_rows"))
        )
    return _union(frames)


# -- reference SQL ---------------------------------------------------------------
# DuckDB SQL stating what some jobs return, over the extract tables registered
# as views under their table names. Tests compare each job with its SQL.
_WS_SQL = WHITESPACE.replace("'", "''")


def _strip_sql(expr: str) -> str:
    return f"trim(CAST({expr} AS VARCHAR), '{_WS_SQL}')"


def _part_sql(col: str) -> str:
    s = _strip_sql(col)
    return (f"CASE WHEN {col} IS NULL OR {s} = '' THEN 'EMPTY' "
            f"ELSE replace(replace(lower({s}), '\\', '\\\\'), '|', '\\|') END")


def _key_sql(cols: list[str]) -> str:
    return " || '|' || ".join(_part_sql(c) for c in cols)


def _decimal_sql(col: str) -> str:
    t = f"trim(replace(CAST({col} AS VARCHAR), ',', '.'), '{_WS_SQL}')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({t} AS DECIMAL(18,4)) END"


_DATE_SQL = ("CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}') "
             "THEN CAST(try_strptime(date_text, '%d.%m.%Y') AS DATE) END")

COMPOSITE_KEY_SQL = f"""
SELECT file_name, row_no, {_key_sql(TRANSACTIONS.keys)} AS composite_key FROM txn_extract
"""

_MEASURE_SQL = ",\n  ".join(
    (f"CAST({m} AS DECIMAL(18,4)) AS {m}" if m in INTEGER_MEASURES else f"{_decimal_sql(m)} AS {m}")
    for m in MEASURES
)
_FAILS_SQL = ", ".join(
    [f"CASE WHEN date_text IS NOT NULL AND ({_DATE_SQL}) IS NULL THEN 'date' END"]
    + [f"CASE WHEN {m} IS NOT NULL AND ({_decimal_sql(m)}) IS NULL THEN '{m}' END"
       for m in MEASURES if m not in INTEGER_MEASURES]
)
PARSE_LOCALE_VALUES_SQL = f"""
SELECT file_name, row_no, {_DATE_SQL} AS date,
  {_MEASURE_SQL},
  NULLIF(concat_ws(',', {_FAILS_SQL}), '') AS bad_columns
FROM txn_extract
"""

BLANK_KEY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS entity, load_ts, '{k}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {k} IS NOT NULL AND {_strip_sql(k)} = '') AS BIGINT) AS blank_rows, "
    f"CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_rows FROM {e.table} GROUP BY load_ts"
    for name, e in ENTITIES.items() for k in e.keys
)

DUPLICATE_KEY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS entity, load_ts, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT {_key_sql(e.keys)}) AS BIGINT) AS distinct_keys, "
    f"CAST(count(*) - count(DISTINCT {_key_sql(e.keys)}) AS BIGINT) AS surplus FROM {e.table} GROUP BY load_ts"
    for name, e in ENTITIES.items()
)

LATEST_CURRENT_VERSION_SQL = f"""
SELECT surrogate_key, product_code, effective_from, CAST(n - 1 AS INTEGER) AS surplus_open FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY effective_from DESC, surrogate_key DESC) AS rn,
         count(*) OVER (PARTITION BY k) AS n
  FROM (SELECT *, {_key_sql(['product_code'])} AS k FROM product_history WHERE is_current)
) WHERE rn = 1
"""

CHECK_SCD2_HISTORY_SQL = f"""
WITH h AS (
  SELECT *, {_key_sql(['product_code'])} AS k FROM product_history
), f AS (
  SELECT surrogate_key,
    is_current AND count(*) FILTER (WHERE is_current) OVER (PARTITION BY k) > 1 AS multiple_open,
    effective_to > lead(effective_from) OVER (PARTITION BY k ORDER BY effective_from, surrogate_key) AS overlap,
    effective_to < effective_from AS inverted,
    is_current <> (effective_to >= TIMESTAMP '9999-12-31 00:00:00') AS flag_mismatch
  FROM h
)
SELECT surrogate_key, 'multiple_open' AS violation FROM f WHERE multiple_open
UNION ALL SELECT surrogate_key, 'overlap' FROM f WHERE overlap
UNION ALL SELECT surrogate_key, 'inverted' FROM f WHERE inverted
UNION ALL SELECT surrogate_key, 'flag_mismatch' FROM f WHERE flag_mismatch
"""

VANISHED_TRANSACTION_LINES_SQL = f"""
WITH k AS (
  SELECT {_key_sql(TRANSACTIONS.keys)} AS composite_key, load_ts, file_name, row_no, revenue_with_vat FROM txn_extract
), last AS (
  SELECT composite_key, load_ts AS last_seen_load_ts, revenue_with_vat FROM (
    SELECT *, row_number() OVER (PARTITION BY composite_key ORDER BY load_ts DESC, file_name DESC, row_no DESC) AS rn
    FROM k
  ) WHERE rn = 1
)
SELECT composite_key, last_seen_load_ts, revenue_with_vat FROM last
WHERE last_seen_load_ts < (SELECT max(load_ts) FROM txn_extract)
"""

LATE_TRANSACTION_LINES_SQL = f"""
WITH k AS (
  SELECT {_key_sql(TRANSACTIONS.keys)} AS composite_key, {_DATE_SQL} AS sale_date, load_ts FROM txn_extract
), per_key AS (
  SELECT composite_key, min(sale_date) AS sale_date, min(load_ts) AS first_load_ts
  FROM k WHERE sale_date IS NOT NULL GROUP BY composite_key
), due AS (
  SELECT p.composite_key, p.sale_date, p.first_load_ts,
         (SELECT min(load_ts) FROM (SELECT DISTINCT load_ts FROM txn_extract) l
          WHERE CAST(l.load_ts AS DATE) > p.sale_date) AS due_load_ts
  FROM per_key p
)
SELECT composite_key, sale_date, due_load_ts, first_load_ts FROM due WHERE first_load_ts > due_load_ts
"""

MANAGER_REASSIGNMENTS_SQL = """
WITH loads AS (
  SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS prev_ts FROM (SELECT DISTINCT load_ts FROM counterparty_extract)
), m AS (
  SELECT counterparty_code, load_ts,
         coalesce(array_to_string(list_sort(list_distinct(list(manager_name) FILTER (WHERE manager_name IS NOT NULL))),
                  '; '), '') AS managers
  FROM counterparty_extract WHERE counterparty_code IS NOT NULL GROUP BY counterparty_code, load_ts
)
SELECT cur.counterparty_code, cur.load_ts, prev.managers AS old_managers, cur.managers AS new_managers
FROM m cur JOIN loads l ON cur.load_ts = l.load_ts
JOIN m prev ON prev.counterparty_code = cur.counterparty_code AND prev.load_ts = l.prev_ts
WHERE prev.managers <> cur.managers
"""

SCD1_UPSERT_SQL = """
SELECT CAST(store_code AS BIGINT) AS store_id, store_name, address, last_load_ts FROM (
  SELECT *, max(load_ts) OVER (PARTITION BY store_code) AS last_load_ts,
         row_number() OVER (PARTITION BY store_code ORDER BY load_ts DESC, file_name DESC, row_no DESC) AS rn
  FROM store_extract WHERE store_code IS NOT NULL
) WHERE rn = 1
"""

_NUM_SQL = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _tolerant_sql(a: str, b: str) -> str:
    sa, sb = _strip_sql(a), _strip_sql(b)
    return (
        f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN true WHEN {a} IS NULL OR {b} IS NULL THEN false "
        f"WHEN {a} = {b} THEN true "
        f"WHEN regexp_full_match({sa}, '{_NUM_SQL}') AND regexp_full_match({sb}, '{_NUM_SQL}') "
        f"AND abs(TRY_CAST({sa} AS DOUBLE) - TRY_CAST({sb} AS DOUBLE)) < 0.000001 THEN true "
        f"ELSE lower({sa}) = lower({sb}) END"
    )


TOLERANT_COMPARE_SQL = f"""
WITH stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY effective_from DESC, surrogate_key DESC) AS rn
    FROM (SELECT *, {_key_sql(['product_code'])} AS k FROM product_history WHERE is_current)
  ) WHERE rn = 1
), staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY file_name DESC, row_no DESC) AS rn
    FROM (SELECT *, {_key_sql(['product_code'])} AS k FROM product_extract
          WHERE load_ts = (SELECT min(load_ts) FROM product_extract))
  ) WHERE rn = 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT s.k AS composite_key, '{c}' AS column_name, {_tolerant_sql('s.' + c, 'o.' + c)} AS equal "
    f"FROM staged s JOIN stored o ON s.k = o.k"
    for c in PRODUCTS.spec.compare
)

ORACLE_SQL = {
    "composite_key": COMPOSITE_KEY_SQL,
    "parse_locale_values": PARSE_LOCALE_VALUES_SQL,
    "blank_key_profile": BLANK_KEY_PROFILE_SQL,
    "duplicate_key_profile": DUPLICATE_KEY_PROFILE_SQL,
    "latest_current_version": LATEST_CURRENT_VERSION_SQL,
    "check_scd2_history": CHECK_SCD2_HISTORY_SQL,
    "vanished_transaction_lines": VANISHED_TRANSACTION_LINES_SQL,
    "late_transaction_lines": LATE_TRANSACTION_LINES_SQL,
    "manager_reassignments": MANAGER_REASSIGNMENTS_SQL,
    "scd1_upsert": SCD1_UPSERT_SQL,
    "tolerant_compare": TOLERANT_COMPARE_SQL,
}
