"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import decimal
import math

import duckdb
import pytest

from conftest import data_dir
from strata import jobs

TABLES = ["txn_extract", "product_extract", "store_extract", "counterparty_extract", "contract_extract",
          "product_history"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


def _duck(scale, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(jobs.ORACLE_SQL))
def test_job_matches_reference_sql(spark, scale, name):
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, data_dir(scale)).collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(scale, jobs.ORACLE_SQL[name])), key=_key)
    assert len(got) == len(want)
    assert got == want
