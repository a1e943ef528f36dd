"""Key discovery against a search of all column combinations."""

import itertools
import random
from collections import defaultdict

import pandas as pd

from conftest import data_dir
from strata import jobs
from strata.plans.entities import ENTITIES, MEASURES, table_path


def surplus(rows, picked):
    return len(rows) - len({tuple(r[i] for i in picked) for r in rows})


def all_minimal(rows, n_columns, percent):
    found = []
    for size in range(1, n_columns + 1):
        for c in itertools.combinations(range(n_columns), size):
            if not any(set(f) <= set(c) for f in found) and 100 * surplus(rows, c) <= percent * len(rows):
                found.append(c)
    return {(c, len(rows), surplus(rows, c)) for c in found}


def test_keys_of_the_extracts(spark):
    found = defaultdict(dict)
    for r in jobs.discover_keys(spark, data_dir("odd")).collect():
        found[r["entity"], r["load_ts"]][tuple(r["key_columns"].split(", "))] = (r["rows"], r["surplus_rows"])
    rng = random.Random(8)
    for name, entity in ENTITIES.items():
        columns = [c for c in entity.columns if c not in {"vat", *MEASURES}]
        table = pd.read_parquet(table_path(data_dir("odd"), entity.table), dtype_backend="pyarrow")
        for t, load in table.groupby("load_ts"):
            rows = {tuple("" if v is None or v is pd.NA else str(v).strip().lower() for v in r)
                    for r in load[columns].itertuples(index=False)}
            rows, keys = list(rows), found.pop((name, t.to_pydatetime()))
            got = {(tuple(columns.index(c) for c in key), *counts) for key, counts in keys.items()}
            if len(columns) <= 10:
                assert got == all_minimal(rows, len(columns), 1)
                continue
            for key, n, over in got:
                assert (n, over) == (len(rows), surplus(rows, key)) and 100 * over <= n
                assert all(100 * surplus(rows, [k for k in key if k != out]) > n for out in key if len(key) > 1)
            for _ in range(300):
                c = rng.sample(range(len(columns)), rng.randint(1, len(columns)))
                assert (100 * surplus(rows, c) <= len(rows)) == any(set(key) <= set(c) for key, *_ in got)
    assert not found
