"""Timelines, drift, drivers, forecasts and withdrawn loads against plain Python."""

import bisect
import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import model
from conftest import data_dir
from strata import jobs
from strata.operators.drivers import change_drivers
from strata.operators.forecast import forecast_demand
from strata.operators.timeline import align_histories
from strata.plans.entities import ENTITIES
from strata.plans.history import history_output
from strata.plans.warehouse import Warehouse, warehouse_for
from strata.session import new_work_root

SCALE = "odd"
END = dt.datetime(9999, 12, 31)
LOAD = dt.datetime(2024, 10, 1, 3)


def check_timeline(rows, histories, keys):
    """At any moment the rows that hold then say what the histories say, and neighbours differ."""
    periods, versions = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in rows:
        assert r["valid_from"] < r["valid_to"]
        periods[tuple(r[k] for k in keys)].append(r)
    for name, own in histories.items():
        for r in own:
            versions[tuple(r[k] for k in keys)][name].append(r)
    for key, own in versions.items():
        moments = {t for side in own.values() for r in side for t in (r["effective_from"], r["effective_to"]) if t < END}
        for t in moments:
            want = {n: [r for r in own[n] if r["effective_from"] <= t < r["effective_to"]] for n in histories}
            now = [r for r in periods[key] if r["valid_from"] <= t < r["valid_to"]]
            assert len(now) == any(want.values())
            for r in now:
                for name, found in want.items():
                    assert r[f"in_{name}"] == bool(found)
                    for c in histories[name][0].keys() - {*keys, "effective_from", "effective_to"}:
                        assert r[c] == (found[0][c] if found else None)
        ordered = sorted(periods[key], key=lambda r: r["valid_from"])
        for a, b in zip(ordered, ordered[1:]):
            same = all(a[c] == b[c] for c in a if not c.startswith("valid_"))
            assert a["valid_to"] <= b["valid_from"] and not (same and a["valid_to"] == b["valid_from"])
    assert periods.keys() <= versions.keys()


def test_aligned_histories_say_what_each_history_says(spark):
    rng, sides = random.Random(3), {"x": [], "y": [], "z": []}
    for name, own in sides.items():
        for key in [None, "a", "b", "c", "d", "e"]:
            ends = sorted(rng.sample(range(30), 8))
            for a, b in zip(ends, ends[1:]):
                if rng.random() < 0.7:
                    own.append({"k": key, "effective_from": dt.datetime(2024, 1, 1 + a), "effective_to": dt.datetime(2024, 1, 1 + b),
                                f"{name}_value": rng.choice(["p", None])})
    frames = {n: spark.createDataFrame(r, f"k string, effective_from timestamp_ntz, effective_to timestamp_ntz, {n}_value string") for n, r in sides.items()}
    check_timeline([r.asDict() for r in align_histories(frames, ["k"]).collect()], sides, ["k"])
    assert align_histories({n: f.limit(0) for n, f in frames.items()}, ["k"]).count() == 0


def test_contract_timeline_follows_both_histories(spark):
    wh, sides = warehouse_for(spark, data_dir(SCALE)), {}
    for name, entity, extra in (("store_list", "stores", ["store_name", "address"]), ("register", "contracts", [])):
        sides[name] = [
            {c: r[c] for c in ("store_code", "effective_from", "effective_to", *extra)} | {"contract_name": (r["contract_name"] or "").strip().lower() or None}
            for r in wh.versions(entity).collect()
        ]
    rows = [r.asDict() for r in jobs.contract_timeline(spark, data_dir(SCALE)).collect()]
    check_timeline(rows, sides, ["store_code", "contract_name"])
    assert {(r["in_store_list"], r["in_register"]) for r in rows} == {(True, True), (True, False), (False, True)}


def share(values, x):
    return bisect.bisect_right(values, x) / len(values)


def test_drift_of_measures_stays_within_its_error(spark):
    wh = warehouse_for(spark, data_dir(SCALE))
    loads = defaultdict(lambda: defaultdict(list))
    for r in jobs.parse_locale_values(spark, data_dir(SCALE)).join(wh.extract("transactions").select("file_name", "row_no", "load_ts").distinct(), ["file_name", "row_no"]).collect():
        for m in jobs.MEASURES:
            if r[m] is not None:
                loads[r["load_ts"]][m].append(r[m])
    times = sorted(loads)
    got = jobs.measure_drift(spark, data_dir(SCALE)).collect()
    assert len(got) == len(times) * len(jobs.MEASURES)
    for r in got:
        values = sorted(loads[r["load_ts"]][r["measure"]])
        assert r["value_count"] == len(values)
        for p, c in ((0.1, "low"), (0.5, "middle"), (0.9, "high")):
            assert bisect.bisect_left(values, r[c]) / len(values) <= p + 0.01 and share(values, r[c]) >= p - 0.01
        at = times.index(r["load_ts"])
        if at == 0:
            assert r["distance"] is None
        else:
            before = sorted(loads[times[at - 1]][r["measure"]])
            assert r["distance"] == pytest.approx(max(abs(share(values, x) - share(before, x)) for x in {*values, *before}), abs=0.02)


def expected_drivers(changes, depth):
    """Own changes by a recursive walk over the tree of one period."""
    base, out = abs(sum(b for _, _, b in changes)), []

    def walk(prefix, rows):
        rest = own = sum(c for _, c, _ in rows)
        if len(prefix) < depth:
            children = defaultdict(list)
            for r in rows:
                children[r[0][len(prefix)]].append(r)
            own -= sum(walk((*prefix, k), v) for k, v in children.items())
        total = rest - own
        if not prefix or own and abs(own) * 100 >= base:
            out.append((prefix, rest, own))
            total += own
        return total

    walk((), changes)
    return out


def test_drivers_add_up_to_the_change(spark):
    rng = random.Random(7)
    rows = [(p, rng.choice(["m", "n", None]), rng.choice("xyz"), f"l{i % 90}", Decimal(rng.randint(-400, 900)), Decimal(500))
            for p in (1, 2) for i in range(300)]
    df = spark.createDataFrame(rows, "period int, a string, b string, c string, change decimal(18,4), base decimal(18,4)")
    got = change_drivers(df, "period", {"a": "top", "b": "mid", "c": "leaf"}).collect()
    for p in (1, 2):
        want = expected_drivers([(r[1:4], r[4], r[5]) for r in rows if r[0] == p], 3)
        own = [r for r in got if r["period"] == p]
        names = ["total", "top", "mid", "leaf"]
        assert Counter((r["level"], r["a"], r["b"], r["c"], r["change"], r["own_change"]) for r in own) == Counter(
            (names[len(k)], *k, *[None] * (3 - len(k)), c, o) for k, c, o in want)
        assert sum(r["own_change"] for r in own) == sum(r[4] for r in rows if r[0] == p)


def test_revenue_drivers_explain_each_month(spark):
    wh = warehouse_for(spark, data_dir(SCALE))
    places = {model.key_part(r["product_code"]): (r["manufacturer_name"], r["brand_code"], r["group_name"], r["line_name"]) for r in wh.current("products").collect()}
    revenue = defaultdict(Counter)
    for r in wh.current("transactions").collect():
        date, code = model.parse_date(r["date_text"]), model.key_part(r["product_code"])
        if date:
            revenue[date.replace(day=1)][(*places.get(code, (None,) * 4), code)] += model.parse_decimal(r["revenue_with_vat"])[0] or 0
    months, want, levels = sorted(revenue), Counter(), ["total", "manufacturer", "brand", "group", "line", "product"]
    for old, new in zip(months, months[1:]):
        leaves = revenue[old].keys() | revenue[new].keys()
        changes = [(k, revenue[new][k] - revenue[old][k], revenue[old][k]) for k in leaves]
        want.update((new, levels[len(k)], *k, *[None] * (5 - len(k)), c, o) for k, c, o in expected_drivers(changes, 5))
    assert Counter(tuple(r) for r in jobs.revenue_change_drivers(spark, data_dir(SCALE)).collect()) == want


def expected_forecast(demand):
    level, season, errors, repeats = sum(demand[:28]) / len(demand[:28]), [0.0] * 7, [], []
    for t in range(28, len(demand)):
        error = demand[t] - level - season[t % 7]
        errors.append(error**2)
        repeats.append((demand[t] - demand[t - 7]) ** 2)
        level += 0.1 * error
        season[t % 7] += 0.1 * error
    means = [sum(x) / len(x) if x else None for x in (errors, repeats)]
    return len(demand), 7 * level + sum(season), *means


def test_forecasts_follow_the_method_day_by_day(spark):
    wh, daily = warehouse_for(spark, data_dir(SCALE)), defaultdict(Counter)
    for r in wh.current("transactions").collect():
        if date := model.parse_date(r["date_text"]):
            daily[model.key_part(r["product_code"])][date] += r["quantity_sold"] or 0
    last = max(max(d) for d in daily.values())
    got = {r["product_code"]: tuple(r)[1:] for r in jobs.demand_forecast(spark, data_dir(SCALE)).collect()}
    assert got.keys() == daily.keys()
    for code, sold in daily.items():
        first = min(sold)
        want = expected_forecast([sold[first + dt.timedelta(days=i)] for i in range((last - first).days + 1)])
        assert got[code] == tuple(None if w is None else pytest.approx(w) for w in want)


def test_forecasts_beat_last_week_on_a_noisy_season(spark):
    rng, start = random.Random(1), dt.date(2024, 1, 1)
    rows = [("a", start + dt.timedelta(days=t), [5, 6, 7, 8, 20, 30, 2][t % 7] + rng.randint(-9, 9)) for t in range(400)]
    rows += [("short", start + dt.timedelta(days=395), None), ("a", None, 5)]
    df = spark.createDataFrame(rows, "p string, d date, q int")
    got = {r["p"]: r for r in forecast_demand(df, "p", "d", "q").collect()}
    assert got["a"]["forecast_mse"] < got["a"]["repeat_mse"] and got["a"]["next_week"] == pytest.approx(78, abs=25)
    assert tuple(got["short"])[1:] == (5, 0, None, None)
    assert forecast_demand(df.where("d IS NULL"), "p", "d", "q").count() == 0


def test_withdrawing_a_load_equals_never_having_had_it(spark, tmp_path):
    folder = data_dir(SCALE)
    for e in ENTITIES.values():
        rows = spark.read.parquet(f"{folder}/{e.table}.parquet")
        rows.where(f"load_ts <> TIMESTAMP_NTZ '{LOAD}'").write.parquet(f"{tmp_path}/{e.table}.parquet")
    spark.read.parquet(f"{folder}/product_history.parquet").write.parquet(f"{tmp_path}/product_history.parquet")
    clean = Warehouse(spark, str(tmp_path), new_work_root(spark, "never"))
    wh = warehouse_for(spark, folder)
    before = {name: wh.versions(name).count() for name in ENTITIES}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.load_withdrawal(spark, folder, LOAD).collect()}

    from strata.plans.withdrawal import WithdrawnView

    view = WithdrawnView(wh, LOAD)
    for name, entity in ENTITIES.items():
        columns = [*entity.columns, "effective_from", "effective_to", "is_current"]
        want = Counter(map(tuple, clean.versions(name).select(*columns).collect()))
        assert Counter(map(tuple, history_output(view.versions(name), entity).select(*columns).collect())) == want
        assert got["history", name] == (before[name], sum(want.values())) and wh.versions(name).count() == before[name]
    for name, ref in clean.snowflake().items():
        if ("snowflake", name) in got:
            assert got["snowflake", name][1] == clean.store.read(ref).count()
    nothing = jobs.load_withdrawal(spark, folder, dt.datetime(2020, 1, 1)).collect()
    assert len(nothing) == 22 and all(r["rows_before"] == r["rows_after"] for r in nothing)
