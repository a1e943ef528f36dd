"""Property tests: random inputs, Spark against the model, in batches."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from strata.functions.text import composite_key, tolerant_equal
from strata.functions.time import ntz
from strata.plans.history import EntityHistory
from strata.plans.entities import Entity
from strata.plans.store import TableStore
from strata.session import new_work_root

# Made-up text for the tests, built from the characters the rules care about: white space of several
# kinds, digits, signs, points, commas, bars, backslashes, Latin and Cyrillic.
ALPHABET = " \t 　\n0123456789+-.,eE|\\aAbBяЯ"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8))
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.reuse, Phase.generate])


@SLOW
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=300))
def test_keys_and_comparison_follow_the_model(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(composite_key(["a", "b"]).alias("k"), tolerant_equal("a", "b").alias("eq")).collect()
    for (a, b), row in zip(pairs, got):
        assert row["k"] == model.composite_key({"a": a, "b": b}, ["a", "b"])
        assert row["eq"] == model.tolerant_equal(a, b)


# A made-up entity for the tests.
ENTITY = Entity("things", "things", ["code"], ["code", "name", "qty"], {})
codes = st.sampled_from(["A", " a", "B", "b ", "C", None, "", "EMPTY", "D|E", "d\\e"])
values = st.one_of(st.none(), st.sampled_from(["x", "X ", "1", "1.0000001", "01", "y", ""]))
snapshot = st.lists(st.tuples(codes, values, values), max_size=12)


@SLOW
@given(st.lists(snapshot, min_size=1, max_size=3))
def test_merging_snapshots_follows_the_model(spark, snapshots):
    store = TableStore(spark, new_work_root(spark, "property"))
    hist = EntityHistory(store, ENTITY)
    rows, loads = [], []
    for i, snap in enumerate(snapshots):
        t = dt.datetime(2024, 1, 1 + i)
        loads.append(t)
        for j, (code, name, qty) in enumerate(snap, start=1):
            rows.append({"file_name": f"f{i}.xlsx", "row_no": j, "load_ts": t, "code": code, "name": name,
                         "qty": qty})
    extract = spark.createDataFrame(rows, ENTITY.schema_ddl) if rows else spark.createDataFrame([], ENTITY.schema_ddl)
    state = hist.start(extract.schema)
    for t in loads:
        state = hist.apply(state, extract.where(F.col("load_ts") == ntz(t)), t)
    got = [r.asDict() for r in hist.versions(state).collect()]
    want, _ = model.merge_loads([], rows, ENTITY.keys, ENTITY.columns, loads=loads)
    cols = ENTITY.columns + ["effective_from", "effective_to", "is_current"]
    assert Counter(tuple(v[c] for c in cols) for v in got) == Counter(tuple(v[c] for c in cols) for v in want)
    # Applying the last snapshot again changes nothing.
    again = hist.apply(state, extract.where(F.col("load_ts") == ntz(loads[-1])), loads[-1])
    assert again.stats["new_keys"] == again.stats["changed_keys"] == again.stats["deleted_keys"] == 0
