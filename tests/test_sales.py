"""Sales analyses, load comparison, repair and catalog against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import fmean, pstdev

import pyarrow.parquet as pq
import pytest

import model
from conftest import data_dir
from strata import jobs
from strata.operators.checks import history_defects
from strata.operators.repair import repair_history
from strata.plans import sales
from strata.plans.entities import ENTITIES, PRODUCTS
from strata.plans.warehouse import warehouse_for

SCALE = "odd"
END = dt.datetime(9999, 12, 31)


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse_for(spark, data_dir(SCALE))


@pytest.fixture(scope="module")
def current(wh):
    return [r.asDict() for r in wh.current("transactions").collect()]


def _revenue(row):
    return model.parse_decimal(row["revenue_with_vat"])[0] or Decimal(0)


def _product(row):
    part = model.key_part(row["product_code"])
    return None if part == "EMPTY" and not (row["product_code"] or "").strip() else part


def test_products_are_classed_by_revenue_and_demand(spark, current):
    revenue, demand, months = Counter(), defaultdict(Counter), set()
    for r in current:
        date, code = model.parse_date(r["date_text"]), _product(r)
        if date and code:
            revenue[code] += _revenue(r)
            demand[code][date.year * 12 + date.month] += r["quantity_sold"] or 0
            months.add(date.year * 12 + date.month)
    span = range(min(months), max(months) + 1)
    total, before, want = sum(v for v in revenue.values() if v > 0), Decimal(0), {}
    for code in sorted(revenue, key=lambda c: (-revenue[c], c)):
        abc = "C" if revenue[code] <= 0 or before >= total * 95 / 100 else "B" if before >= total * 80 / 100 else "A"
        before += max(revenue[code], 0)
        monthly = [demand[code][m] for m in span]
        want[code] = revenue[code], abc, pstdev(monthly) / fmean(monthly) if sum(monthly) > 0 else None
    got = {r["product_code"]: r for r in jobs.abc_xyz_products(spark, data_dir(SCALE)).collect()}
    assert got.keys() == want.keys()
    for code, (money, abc, variation) in want.items():
        r = got[code]
        assert (r["revenue"], r["abc"]) == (money, abc)
        assert r["variation"] == (None if variation is None else pytest.approx(variation))
        assert r["xyz"] == ("Z" if variation is None or variation > 0.25 else "Y" if variation > 0.1 else "X")


def test_products_bought_together_match_all_pairs_of_each_order(spark, current):
    baskets = defaultdict(set)
    for r in current:
        if r["order_code"] is not None and _product(r) and (r["quantity_sold"] or 0) > 0:
            baskets[r["order_code"]].add(_product(r))
    single = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    got = {(r["product_a"], r["product_b"]): r for r in jobs.products_bought_together(spark, data_dir(SCALE)).collect()}
    assert {k: r["baskets_both"] for k, r in got.items()} == both
    for (a, b), r in got.items():
        assert (r["baskets_a"], r["baskets_b"]) == (single[a], single[b])
        assert r["lift"] == pytest.approx(both[a, b] * len(baskets) / (single[a] * single[b]))


def test_large_orders_are_paired_up_in_parts_without_loss(spark):
    orders = {1: range(60), 2: range(50, 57), 3: [4], None: []}
    baskets = spark.createDataFrame([(o, f"p{i:02}") for o, items in orders.items() for i in items],
                                    "order_code long, product_code string")
    got = Counter(map(tuple, sales.basket_pairs(baskets, 7).collect()))
    assert got == Counter(pair for items in orders.values() for pair in combinations([f"p{i:02}" for i in items], 2))


def test_restatements_match_the_versions_in_force(spark, wh):
    versions = [r for r in wh.versions("transactions", with_key=True).collect() if model.parse_date(r["date_text"])]
    want, old = {}, {}
    for t in wh.load_times("transactions"):
        now = {r["_bkey"]: (model.parse_date(r["date_text"]).replace(day=1), _revenue(r))
               for r in versions if r["effective_from"] <= t < r["effective_to"]}
        for month in {m for m, _ in [*now.values(), *old.values()]}:
            own, past = ({k: v for k, (m, v) in x.items() if m == month} for x in (now, old))
            want[t, month] = (
                len(own), sum(own.values()), sum(v for k, v in own.items() if k not in past),
                sum(v for k, v in past.items() if k not in own), sum(v - past[k] for k, v in own.items() if k in past),
            )
        old = now
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.revenue_restatements(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_the_mart_keeps_every_fact_row(spark, wh):
    tables = jobs._tables(wh)
    mart = jobs.sales_mart(spark, data_dir(SCALE))
    assert mart.count() == tables["transaction"].count() > 0
    monthly = Counter()
    for r in mart.collect():
        monthly[r["brand_name"], r["date"].replace(day=1)] += r["revenue_with_vat"] or 0
    want = {(r["brand_name"], r["month"]): r["total_revenue"] or 0 for r in jobs.brand_revenue_monthly(spark, data_dir(SCALE)).collect()}
    assert monthly == want


def test_repaired_history_is_valid_and_stays_as_it_is(spark, wh):
    legacy, versions = wh.legacy_products(), defaultdict(list)
    for r in legacy.collect():
        versions[model.composite_key(r.asDict(), PRODUCTS.keys)].append(r)
    want = {}
    for own in versions.values():
        own.sort(key=lambda r: (r["effective_from"], r["surrogate_key"]))
        for r, following in zip(own, [*own[1:], None]):
            end = min(r["effective_to"], END, following["effective_from"] if following else END)
            if end > r["effective_from"]:
                want[r["surrogate_key"]] = end, end == END, (end, end == END) != (r["effective_to"], r["is_current"])
    repaired = jobs.legacy_history_repair(spark, data_dir(SCALE))
    assert {r["surrogate_key"]: (r["effective_to"], r["is_current"], r["repaired"]) for r in repaired.collect()} == want
    assert history_defects(repaired.drop("repaired"), PRODUCTS.keys).count() == 0
    again, void = repair_history(repaired.drop("repaired"), PRODUCTS.keys)
    assert again.where("repaired").count() == void.count() == 0


def test_load_monitor_matches_sets_of_values(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.load_quality_monitor(spark, data_dir(SCALE)).collect()}
    want = {}
    for name, entity in ENTITIES.items():
        rows = pq.read_table(f"{data_dir(SCALE)}/{entity.table}.parquet").to_pylist()
        for c in entity.columns:
            old = None
            for t in sorted({r["load_ts"] for r in rows}):
                values = [r[c] for r in rows if r["load_ts"] == t]
                own = {v for v in values if v is not None}
                want[name, t, c] = (
                    len(values), values.count(None), sum(isinstance(v, str) and not v.strip() for v in values), len(own),
                    None if old is None else len(own - old), None if old is None else len(old - own),
                )
                old = own
    assert got == want


def test_the_catalog_describes_every_table(spark, wh):
    rows = jobs.warehouse_catalog(spark, data_dir(SCALE)).collect()
    assert all(r["table_comment"].strip() for r in rows)
    assert {(r["layer"], r["table_name"]) for r in rows} == {
        *[("staging", e) for e in ENTITIES], *[("history", e) for e in ENTITIES], *[("snowflake", t) for t in jobs.TABLES]}
    stores = [(r["column_name"], r["data_type"], r["table_comment"]) for r in rows if (r["layer"], r["table_name"]) == ("history", "stores")]
    assert stores[0] == ("surrogate_key", "bigint", "Торговые точки с историчностью SCD2")
    assert {r["column_comment"] for r in rows if r["column_name"] == "effective_from"} == {"Начало действия версии записи"}


def test_staged_loads_are_reported_with_their_rows(spark):
    got = {(r["entity"], r["load_ts"]): r for r in jobs.staging_load_verified(spark, data_dir(SCALE)).collect()}
    for name, entity in ENTITIES.items():
        loads = Counter(pq.read_table(f"{data_dir(SCALE)}/{entity.table}.parquet", columns=["load_ts"])["load_ts"].to_pylist())
        assert {t: n for t, n in loads.items()} == {t: r["rows"] for (e, t), r in got.items() if e == name}
    assert all(r["verified"] for r in got.values())


def test_analyses_of_no_sales_are_empty(wh):
    none = wh.current("transactions").limit(0)
    assert sales.abc_xyz(none).count() == sales.bought_together(sales.order_products(none)).count() == 0
