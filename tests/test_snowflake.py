"""The snowflake against the model, and the laws between its tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from strata import jobs
from strata.plans.entities import ENTITIES
from strata.plans.warehouse import warehouse_for

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def built(spark):
    out = {}
    for s in SCALES:
        wh = warehouse_for(spark, data_dir(s))
        out[s] = (wh, {k: wh.store.read(v) for k, v in wh.snowflake().items()})
    return out


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _natural(tables):
    """Every dimension with ids replaced by natural keys."""
    t = {k: _rows(v) for k, v in tables.items()}
    man = {r["manufacturer_id"]: r["manufacturer_name"] for r in t["manufacturer"]}
    brand = {r["brand_id"]: r["brand_code"] for r in t["brand"]}
    group = {r["group_id"]: (r["group_name"], brand[r["brand_id"]]) for r in t["product_group"]}
    line = {r["line_id"]: (r["line_name"],) + group[r["group_id"]] for r in t["product_line"]}
    city = {r["city_id"]: (r["city_name"], r["region"]) for r in t["city"]}
    branch = {r["branch_id"]: r["branch_name"] for r in t["branch"]}
    out = {
        "manufacturer": {(r["manufacturer_name"],) for r in t["manufacturer"]},
        "brand": {(r["brand_code"], r["brand_name"], man[r["manufacturer_id"]]) for r in t["brand"]},
        "product_group": set(group.values()),
        "product_line": set(line.values()),
        "product_line_strict": {(r["line_name"],) + group[r["group_id"]] for r in t["product_line_strict"]},
        "product": {(r["product_code"], r["product_name"], line[r["line_id"]]) for r in t["product"]},
        "city": set(city.values()),
        "counterparty": {(r["counterparty_id"], r["counterparty_name"], city.get(r["city_id"]), r["full_address"],
                          r["latitude"], r["longitude"])
                         for r in t["counterparty"]},
        "branch": {(b,) for b in branch.values()},
        "manager": {(r["manager_name"], r["counterparty_id"], branch[r["branch_id"]]) for r in t["manager"]},
        "store": {(r["store_id"], r["store_name"], r["address"]) for r in t["store"]},
        "contract": {(r["contract_name"], r["store_id"]) for r in t["contract"]},
        "orders": {(r["order_code"], r["order_number"]) for r in t["orders"]},
    }
    for name, col in [("supplier", "supplier_name"), ("deal_type", "deal_type_name"),
                      ("delivery_type", "delivery_type_name"), ("transaction_type", "transaction_name")]:
        out[name] = {(r[col],) for r in t[name]}
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_dimensions_match_model(built, scale):
    wh, tables = built[scale]
    cur = {n: _rows(wh.current(n)) for n in ENTITIES}
    want = model.snowflake(cur["products"], cur["counterparties"], _rows(wh.versions("counterparties")),
                           cur["stores"], cur["contracts"], cur["transactions"])
    got = _natural(tables)
    for name, rows in want.items():
        assert got[name] == rows, name
        assert tables[name].count() == len(rows), name


@pytest.mark.parametrize("scale", SCALES)
def test_fact_and_rejects_cover_current_transactions(built, scale):
    wh, tables = built[scale]
    assert tables["transaction"].count() + tables["transaction_rejects"].count() == wh.current("transactions").count()


@pytest.mark.parametrize("scale", SCALES)
def test_fact_rows_follow_the_rules(built, scale):
    wh, tables = built[scale]
    t = {k: _rows(v) for k, v in tables.items()}
    product = {r["product_code"]: r["product_id"] for r in t["product"]}
    store, manager, orders = {}, {}, {}
    for r in t["store"]:
        store[r["store_name"]] = min(store.get(r["store_name"], r["store_id"]), r["store_id"])
    for r in t["manager"]:
        manager[r["manager_name"]] = min(manager.get(r["manager_name"], r["manager_id"]), r["manager_id"])
    for r in t["orders"]:
        orders[r["order_code"]] = min(orders.get(r["order_code"], r["order_id"]), r["order_id"])
    single = {name: {r[col]: r[idc] for r in t[name]} for name, col, idc in [
        ("supplier", "supplier_name", "supplier_id"), ("deal_type", "deal_type_name", "deal_type_id"),
        ("delivery_type", "delivery_type_name", "delivery_type_id"),
        ("transaction_type", "transaction_name", "transaction_type_id")]}
    kept, reasons = {}, []
    for r in _rows(wh.current("transactions")):
        ids = [product.get(r["product_code"]), store.get(r["store_name"]), single["supplier"].get(r["supplier_name"]),
               manager.get(r["manager_name"]), single["deal_type"].get(r["deal_type_name"]),
               single["delivery_type"].get(r["delivery_type_name"]), orders.get(r["order_code"]),
               single["transaction_type"].get(r["transaction_name"])]
        names = ["unknown_product", "unknown_store", "unknown_supplier", "unknown_manager", "unknown_deal_type",
                 "unknown_delivery_type", "unknown_order", "unknown_transaction_type"]
        reason = next((n for n, i in zip(names, ids) if i is None), None)
        date = model.parse_date(r["date_text"])
        if reason is None and date is None:
            reason = "bad_date"
        parsed = [model.parse_decimal(r[m]) for m in jobs.MEASURES]
        if reason is None and any(f for _, f in parsed):
            reason = "bad_measure"
        key = (r["order_code"], r["product_code"], r["store_name"], r["date_text"])
        if reason:
            reasons.append(key + (reason,))
            continue
        grain = (ids[6], ids[0], ids[1], date)
        cand = (r["date_text"], -r["surrogate_key"], tuple(ids) + (date,) + tuple(p for p, _ in parsed), key)
        if grain in kept:
            loser = max(kept[grain], cand)
            kept[grain] = min(kept[grain], cand)
            reasons.append(loser[3] + ("duplicate_grain",))
        else:
            kept[grain] = cand
    fact = sorted(
        tuple(r[c] for c in ["product_id", "store_id", "supplier_id", "manager_id", "deal_type_id",
                             "delivery_type_id", "order_id", "transaction_type_id", "date", *jobs.MEASURES])
        for r in t["transaction"]
    )
    assert fact == sorted(v[2] for v in kept.values())
    got_rejects = Counter(tuple(r[c] for c in ["order_code", "product_code", "store_name", "date_text", "reason"])
                          for r in t["transaction_rejects"])
    assert got_rejects == Counter(reasons)


def test_integrity_checks_are_clean(spark, built):
    wh, tables = built["odd"]
    from strata.plans import quality

    assert quality.unique_violations(tables).count() == 0
    fks = quality.foreign_key_violations(tables).collect()
    assert all(r["child_table"] == "contract" for r in fks)


def test_integrity_checks_find_planted_violations(built):
    from strata.plans import quality

    _, tables = built["odd"]
    brand, line = tables["brand"].first(), tables["product_line"].first()
    lost = tables["product_line"].where(F.col("line_id") == line["line_id"]).withColumn("group_id", F.lit(-5).cast("bigint"))
    broken = {
        **tables,
        "brand": tables["brand"].union(tables["brand"].where(F.col("brand_id") == brand["brand_id"])),
        "product_line": tables["product_line"].where(F.col("line_id") != line["line_id"]).union(lost.select(*tables["product_line"].columns)),
    }
    assert sorted(tuple(r) for r in quality.unique_violations(broken).collect()) == [
        ("brand", "brand_code", brand["brand_code"], 2), ("brand", "brand_id", str(brand["brand_id"]), 2)
    ]
    orphans = [tuple(r) for r in quality.foreign_key_violations(broken).collect() if r["child_table"] != "contract"]
    assert orphans == [("product_line", "group_id", "product_group", -5, 1)]
    assert quality.fatal_violations(quality.snowflake_checks(broken)) == {"unique": 2, "foreign_keys": 1}


@pytest.mark.parametrize("scale", SCALES)
def test_hierarchy_rejects_match_a_row_by_row_search(spark, built, scale):
    wh, tables = built[scale]
    t = {k: _rows(tables[k]) for k in ["brand", "product_group", "product_line"]}
    brand = {r["brand_code"]: r["brand_id"] for r in t["brand"]}
    group = {(r["group_name"], r["brand_id"]): r["group_id"] for r in t["product_group"]}
    lines = {(r["line_name"], r["group_id"]) for r in t["product_line"]}
    want = Counter()
    for p in _rows(wh.current("products")):
        found = group.get((p["group_name"], brand.get(p["brand_code"])))
        reason = ("null_code" if p["product_code"] is None else "unknown_brand" if p["brand_code"] not in brand
                  else "unknown_group" if found is None else "unknown_line" if (p["line_name"], found) not in lines else None)
        if reason:
            want[p["product_code"], reason] += 1
    assert want or scale != "odd"
    assert Counter(map(tuple, jobs.product_hierarchy_rejects(spark, data_dir(scale)).collect())) == want


def test_incremental_refresh_keeps_ids_of_persisting_rows(built):
    from strata.plans.snowflake import REFRESH_RULES, CurrentView, build_snowflake

    wh, _ = built["odd"]
    before = {k: wh.store.read(v) for k, v in build_snowflake(wh, CurrentView(wh, back=1), step="before").items()}
    after = {k: wh.store.read(v) for k, v in build_snowflake(wh, step="after", previous=before).items()}
    for name in ["manufacturer", "brand", "product_group", "product_line", "product", "orders", "manager"]:
        _, keys, id_col = REFRESH_RULES[name]
        old = {tuple(r[k] for k in keys): r[id_col] for r in before[name].collect()}
        new = {tuple(r[k] for k in keys): r[id_col] for r in after[name].collect()}
        assert all(new[k] == i for k, i in old.items()), name
        assert len(set(new.values())) == len(new), name


def test_following_the_last_load_equals_a_full_refresh(built):
    from strata.plans.snowflake import TABLES, CurrentView, build_snowflake

    wh, _ = built["odd"]
    before = {k: wh.store.read(v) for k, v in build_snowflake(wh, CurrentView(wh, back=1), step="before").items()}
    full = build_snowflake(wh, step="after", previous=before)
    followed = build_snowflake(wh, step="followed", previous=before, follow=True)
    for name in [*TABLES, "transaction_rejects", "product_rejects"]:
        want, got = wh.store.read(full[name]), wh.store.read(followed[name])
        assert Counter(want.collect()) == Counter(got.select(*want.columns).collect()), name
    changed, resolved = CurrentView(wh).changes("transactions"), wh.current("transactions")
    assert 0 < changed.count() and 0 < before["transaction"].count() < resolved.count()


@pytest.mark.parametrize("scale", SCALES)
def test_cross_layer_laws(spark, built, scale):
    source = data_dir(scale)
    totals = {r["layer"]: r for r in jobs.check_layer_totals(spark, source).collect()}
    assert totals["fact"]["rows"] + totals["rejects"]["rows"] == totals["history"]["rows"]
    wh, _ = built[scale]
    last = {name: wh.load_times(name)[-1] for name in ENTITIES}
    surplus = {r["entity"]: r["surplus"] for r in jobs.duplicate_key_profile(spark, source).collect()
               if r["load_ts"] == last[r["entity"]]}
    assert totals["history"]["rows"] == totals["staging"]["rows"] - surplus["transactions"]
    for r in jobs.row_count_reconcile(spark, source).collect():
        assert r["difference"] == surplus[r["entity"]]
        assert r["matches"] is (r["difference"] == 0)


def test_not_null_report_counts_current_rows(spark, built):
    wh, _ = built["odd"]
    got = {(r["entity"], r["column_name"]): r["null_rows"] for r in jobs.check_not_null(spark, data_dir("odd")).collect()}
    from strata.plans.quality import REQUIRED_SOURCE_COLUMNS

    for entity, cols in REQUIRED_SOURCE_COLUMNS.items():
        rows = [r.asDict() for r in wh.current(entity).collect()]
        for c in cols:
            n = sum(1 for r in rows if r[c] is None)
            assert got.get((entity, c), 0) == n
