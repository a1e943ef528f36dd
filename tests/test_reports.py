"""Jobs without reference SQL against brute-force versions in plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import model
from conftest import data_dir
from strata import jobs
from strata.plans.entities import ENTITIES
from strata.plans.warehouse import warehouse_for

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def source(spark):
    return data_dir(SCALE)


@pytest.fixture(scope="module")
def tables(spark, source):
    return {k: [r.asDict() for r in v.collect()] for k, v in jobs._tables(warehouse_for(spark, source)).items()}


def _brand_of(tables):
    line = {r["line_id"]: r["group_id"] for r in tables["product_line"]}
    group = {r["group_id"]: r["brand_id"] for r in tables["product_group"]}
    brand = {r["brand_id"]: r["brand_name"] for r in tables["brand"]}
    return {r["product_id"]: brand[group[line[r["line_id"]]]] for r in tables["product"]}


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals, Decimal(0)) if vals else None


def test_brand_revenue_monthly(spark, source, tables):
    brand = _brand_of(tables)
    groups = defaultdict(list)
    for r in tables["transaction"]:
        groups[(brand[r["product_id"]], r["date"].replace(day=1))].append(r)
    want = {k: (_sum(x["revenue_with_vat"] for x in v), _sum(x["discount_amount"] for x in v),
                _sum(x["gross_profit"] for x in v)) for k, v in groups.items()}
    got = {(r["brand_name"], r["month"]): (r["total_revenue"], r["total_discount"], r["total_profit"])
           for r in jobs.brand_revenue_monthly(spark, source).collect()}
    assert got == want


def test_top_brands(spark, source, tables):
    brand = _brand_of(tables)
    totals = defaultdict(list)
    for r in tables["transaction"]:
        totals[brand[r["product_id"]]].append(r["revenue_with_vat"])
    ranked = sorted(((b, _sum(v)) for b, v in totals.items()),
                    key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))[:10]
    got = [(r["brand_name"], r["total_revenue"]) for r in jobs.top_brands(spark, source).collect()]
    assert got == ranked


def test_plan_vs_actual(spark, source, tables):
    brand = _brand_of(tables)
    groups = defaultdict(list)
    for r in tables["transaction"]:
        groups[(brand[r["product_id"]], r["date"].replace(day=1))].append(r)
    for r in jobs.plan_vs_actual_by_brand_month(spark, source).collect():
        rows = groups[(r["brand_name"], r["month"])]
        assert r["actual_revenue"] == _sum(x["revenue_without_vat"] for x in rows)
        assert r["planned_revenue"] == _sum(x["planned_revenue"] for x in rows)
        assert r["actual_quantity"] == _sum(x["quantity_sold"] for x in rows)
        planned = r["planned_revenue"]
        with_plan = _sum(x["revenue_without_vat"] for x in rows if x["planned_revenue"] is not None)
        if planned is None or planned == 0:
            assert r["attainment"] is None
        else:
            assert r["attainment"] == pytest.approx(float(with_plan or 0) / float(planned))
    assert len(groups) == jobs.plan_vs_actual_by_brand_month(spark, source).count()


def test_order_fulfilment(spark, source, tables):
    per_store = defaultdict(list)
    for r in tables["transaction"]:
        per_store[r["store_id"]].append(r)
    got = {r["store_id"]: r for r in jobs.order_fulfilment_by_store(spark, source).collect()}
    assert set(got) == set(per_store)
    for store, rows in per_store.items():
        both = [x for x in rows if x["quantity_ordered"] is not None and x["quantity_sold"] is not None]
        assert got[store]["orders"] == len({x["order_id"] for x in rows})
        assert got[store]["quantity_ordered"] == _sum(x["quantity_ordered"] for x in both)
        assert got[store]["amount_ordered"] == _sum(x["amount_ordered"] for x in rows)


def test_revenue_quantiles_are_within_one_percent_of_rank(spark, source, tables):
    brand = _brand_of(tables)
    values = defaultdict(list)
    for r in tables["transaction"]:
        if r["revenue_with_vat"] is not None:
            values[brand[r["product_id"]]].append(r["revenue_with_vat"])
    for r in jobs.approx_revenue_quantiles(spark, source).collect():
        vals = sorted(values[r["brand_name"]])
        assert r["rows"] == len(vals)
        slack = max(1, 0.01 * len(vals))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= slack + 1


def test_approx_distinct_keys_within_three_percent(spark, source):
    exact = {(r["entity"], r["load_ts"]): r["distinct_keys"] for r in jobs.duplicate_key_profile(spark, source).collect()}
    for r in jobs.approx_distinct_keys(spark, source).collect():
        assert abs(r["approx_keys"] - exact[(r["entity"], r["load_ts"])]) <= 0.03 * exact[(r["entity"], r["load_ts"])]


def test_duplicate_key_samples(spark, source):
    want = set()
    for name, e in ENTITIES.items():
        rows = pq.read_table(f"{source}/{e.table}.parquet").to_pylist()
        by_load = defaultdict(lambda: defaultdict(list))
        for r in rows:
            by_load[r["load_ts"]][model.composite_key(r, e.keys)].append((r["file_name"], r["row_no"]))
        for t, keys in by_load.items():
            dups = sorted((sorted(v), k) for k, v in keys.items() if len(v) > 1)[:3]
            for positions, k in dups:
                for f, n in positions[:2]:
                    want.add((name, t, k, f, n))
    got = {tuple(r) for r in jobs.duplicate_key_samples(spark, source).collect()}
    assert got == want


def test_product_as_of(spark, source):
    versions = [r.asDict() for r in jobs.scd2_merge(spark, source).collect()]
    t = jobs.PRODUCT_AS_OF
    best = {}
    for v in versions:
        if v["effective_from"] <= t < v["effective_to"]:
            k = model.composite_key(v, ["product_code"])
            if k not in best or (v["effective_from"], v["surrogate_key"]) > (best[k]["effective_from"],
                                                                              best[k]["surrogate_key"]):
                best[k] = v
    got = {r["surrogate_key"] for r in jobs.product_as_of(spark, source).collect()}
    assert got == {v["surrogate_key"] for v in best.values()}


def test_txn_product_as_of(spark, source):
    wh = warehouse_for(spark, source)
    versions = [r.asDict() for r in jobs.scd2_merge(spark, source).collect()]
    by_key = defaultdict(list)
    for v in versions:
        by_key[model.composite_key(v, ["product_code"])].append(v)
    want = Counter()
    for r in wh.current("transactions").collect():
        d = model.parse_date(r["date_text"])
        if d is None:
            continue
        t = dt.datetime(d.year, d.month, d.day)
        valid = [v for v in by_key[model.composite_key(r.asDict(), ["product_code"])]
                 if v["effective_from"] <= t < v["effective_to"]]
        pick = max(valid, key=lambda v: (v["effective_from"], v["surrogate_key"])) if valid else None
        want[(r["order_code"], r["product_code"], r["store_name"], r["date_text"],
              pick and pick["brand_name"], pick and pick["product_name"])] += 1
    got = Counter(tuple(r) for r in jobs.txn_product_as_of(spark, source).collect())
    assert got == want


def test_insert_if_absent(spark, source):
    rows = pq.read_table(f"{source}/txn_extract.parquet").to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: r["load_ts"]):
        if r["supplier_name"] is not None:
            first.setdefault(r["supplier_name"], r["load_ts"])
    got = jobs.insert_if_absent(spark, source).collect()
    assert {r["supplier_name"]: r["first_load_ts"] for r in got} == first
    ordered = sorted(got, key=lambda r: r["supplier_id"])
    assert [r["first_load_ts"] for r in ordered] == sorted(r["first_load_ts"] for r in ordered)
    assert len({r["supplier_id"] for r in got}) == len(got)


def test_lookup_key_ambiguity(spark, source, tables):
    wh = warehouse_for(spark, source)
    cur = [r.asDict() for r in wh.current("transactions").collect()]
    want = set()
    for label, table, col in [("store_name", "store", "store_name"), ("manager_name", "manager", "manager_name"),
                              ("order_code", "orders", "order_code")]:
        counts = Counter(r[col] for r in tables[table] if r[col] is not None)
        carried = Counter(str(r[col]) for r in cur if r[col] is not None)
        for v, n in counts.items():
            if n > 1:
                want.add((label, str(v), n, carried.get(str(v), 0)))
    assert {tuple(r) for r in jobs.lookup_key_ambiguity(spark, source).collect()} == want
