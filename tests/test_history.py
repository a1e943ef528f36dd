"""Type 2 histories built by Spark against the row-at-a-time model."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from strata import jobs
from strata.plans.entities import ENTITIES
from strata.plans.warehouse import Warehouse, warehouse_for

SCALES = ["sf0.01", "odd"]


def rows_of(scale, table):
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def _model(scale, name):
    e = ENTITIES[name]
    history = rows_of(scale, "product_history") if name == "products" else []
    return model.merge_loads(history, rows_of(scale, e.table), e.keys, e.columns)


@pytest.fixture(scope="module")
def warehouses(spark):
    return {s: warehouse_for(spark, data_dir(s)) for s in SCALES}


def _version_tuple(v, cols):
    return tuple(v[c] for c in cols) + (v["effective_from"], v["effective_to"], v["is_current"])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", list(ENTITIES))
def test_history_matches_model(warehouses, scale, name):
    wh = warehouses[scale]
    cols = ENTITIES[name].columns
    got = [r.asDict() for r in wh.versions(name).collect()]
    want, _ = _model(scale, name)
    assert Counter(_version_tuple(v, cols) for v in got) == Counter(_version_tuple(v, cols) for v in want)
    sks = [v["surrogate_key"] for v in got]
    assert len(set(sks)) == len(sks)
    # New versions are numbered by load, then file, then row.
    loads = set(wh.load_times(name))
    opened = sorted((v for v in got if v["effective_from"] in loads and v["surrogate_key"] is not None),
                    key=lambda v: v["surrogate_key"])
    modelled = sorted((v for v in want if "_load" in v), key=lambda v: (v["_load"], v["_file"], v["_row"]))
    assert [_version_tuple(v, cols) for v in opened] == [_version_tuple(v, cols) for v in modelled]
    if name == "products":
        legacy_max = max(r["surrogate_key"] for r in rows_of(scale, "product_history"))
        assert min(v["surrogate_key"] for v in opened) > legacy_max


@pytest.mark.parametrize("scale", SCALES)
def test_open_versions_match_last_load(warehouses, scale):
    for name, e in ENTITIES.items():
        wh = warehouses[scale]
        last = wh.load_times(name)[-1]
        staged_keys = {model.composite_key(r, e.keys) for r in rows_of(scale, e.table) if r["load_ts"] == last}
        open_keys = [model.composite_key(r.asDict(), e.keys) for r in wh.current(name).collect()]
        assert sorted(open_keys) == sorted(staged_keys)


@pytest.mark.parametrize("scale", SCALES)
def test_actions_match_model(spark, warehouses, scale):
    wh = warehouses[scale]
    got = Counter(
        (r["load_ts"], r["composite_key"], r["action"], r["changed_columns"] or None)
        for r in jobs._actions(wh, "products").collect()
    )
    _, actions = _model(scale, "products")
    want = Counter((a["load_ts"], a["key"], a["action"], a["changed_columns"] or None) for a in actions)
    assert got == want


def test_reapplying_a_load_changes_nothing(spark, warehouses):
    wh = warehouses["odd"]
    hist = wh.history("products")
    state = wh.final_state("products")
    last = wh.load_times("products")[-1]
    again = hist.apply(
        # a fresh state object at a new version number so that the load runs again
        replace(state, version=state.version + 100),
        wh.staged("products", last),
        last,
    )
    assert again.stats["new_keys"] == 0 and again.stats["changed_keys"] == 0 and again.stats["deleted_keys"] == 0
    before = sorted(tuple(r) for r in hist.versions(state).drop("_bkey").collect())
    after = sorted(tuple(r) for r in hist.versions(again).drop("_bkey").collect())
    assert before == after


def test_refuses_an_earlier_load_time(spark, warehouses):
    wh = warehouses["odd"]
    hist = wh.history("stores")
    state = wh.final_state("stores")
    with pytest.raises(ValueError, match="earlier"):
        hist.apply(state, wh.staged("stores", wh.load_times("stores")[0]), dt.datetime(2020, 1, 1))


def test_history_load_all_laws(spark, warehouses):
    wh = warehouses["odd"]
    for r in jobs.history_load_all(spark, data_dir("odd")).collect():
        assert r["open_rows"] == r["new_keys"] + r["changed_keys"] + r["unchanged_keys"]


def test_empty_snapshot_closes_everything(spark, warehouses):
    wh = warehouses["odd"]
    hist = wh.history("contracts")
    state = wh.final_state("contracts")
    t = state.load_ts + dt.timedelta(days=1)
    empty = wh.staged("contracts", state.load_ts).where(F.lit(False))
    closed = hist.apply(state, empty, t)
    assert hist.open_rows(closed).count() == 0
    assert closed.stats["deleted_keys"] == hist.open_rows(state).count()


def test_duplicate_keys_can_refuse_a_load(spark):
    from strata.plans.entities import ENTITIES
    from strata.plans.history import EntityHistory
    from strata.plans.store import TableStore
    from strata.session import new_work_root

    wh = warehouse_for(spark, data_dir("odd"))
    hist = EntityHistory(TableStore(spark, new_work_root(spark, "strict")), ENTITIES["transactions"],
                         on_duplicate="error")
    state = hist.start(wh.extract("transactions").schema)
    first = wh.load_times("transactions")[0]
    with pytest.raises(ValueError, match="repeat a business key"):
        hist.apply(state, wh.staged("transactions", first), first)
    assert hist.state(1) is None


def test_history_version_counts_follow_the_actions(spark, warehouses):
    wh = warehouses["odd"]
    got = {(r["entity"], r["load_ts"]): r for r in jobs.history_version_counts(spark, data_dir("odd")).collect()}
    for r in jobs.history_load_all(spark, data_dir("odd")).collect():
        c = got[(r["entity"], r["load_ts"])]
        assert c["opened_versions"] == r["new_keys"] + r["changed_keys"]
        assert c["open_versions"] == r["open_rows"]


def test_a_small_merge_writes_one_file_of_each_kind(spark):
    wh = Warehouse(spark, data_dir("odd"))
    folder = wh.final_state("stores").table.path
    files = spark.read.parquet(folder).select("_part", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("_part").count().where("count > 1").collect() == []
