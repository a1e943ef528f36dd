"""Whitened embeddings against sums in plain Python and numpy."""

import numpy as np
import pytest

from strata.llm.whitening import add_products, bit_planes, whiten


def test_shared_bits_give_exact_products():
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, top, 131) for top in (1, 2, 100, 2**40)] + [np.ones(131, np.int64)])
    bits = [0, 1, 7, 40, 1]
    dim, bit = np.repeat(np.arange(5), bits), np.concatenate([np.arange(b) for b in bits])
    total = np.zeros((6, 5, 5), np.int64)
    add_products(total, bit_planes(x, dim, bit), dim, bit)
    sums = sum(total[d].astype(object) << 16 * d for d in range(6))
    assert (sums == np.triu(x.astype(object).T @ x.astype(object))).all()


def make_vectors(n: int, dims: int) -> list[list[float]]:
    rng = np.random.default_rng(5)
    return ((rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims))).astype(np.float32) * 3 + 1).tolist()


def test_whitening_matches_numpy_and_leaves_out_faulty_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = make_vectors(300, 6)
    good += [good[0]] * 100
    faulty = [None, [], [nan] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [inf, *good[0][1:]], [1.0, 2.0], [3e38] * 6]
    rows = [(i, v, 0.5) for i, v in enumerate(good + faulty)] + [(None, good[1], None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened double").repartition(5)
    got = whiten(df, 4).collect()

    x = np.floor(np.array([*good, good[1]], float) * 64)
    n = len(x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 4 * n and {r["n"] for r in got} == {n}
    sign = {}
    ints = [[int(c) for c in row] for row in x]
    sums = [sum(column) for column in zip(*ints)]
    for r in got:
        i, k = n - 1 if r["vec_id"] is None else r["vec_id"], r["component"] - 1
        sign.setdefault(k, np.sign(want[i, k]) * np.sign(r["whitened"]))
        assert r["whitened"] == pytest.approx(sign[k] * want[i, k], abs=1e-9)
        assert r["explained"] == pytest.approx(values[::-1][k] / values.sum())
        assert r["deviation"] == sum((n * c - s) ** 2 for c, s in zip(ints[i], sums))
        assert r["identity_error"] < 1e-9


def test_dimensions_without_variance_give_no_value(spark):
    rows = [(i, [float(i), 2.0]) for i in range(5)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {(r["vec_id"], r["component"]): r for r in whiten(df).collect()}
    assert all(got[i, 2]["whitened"] is None and got[i, 2]["explained"] == 0 for i in range(5))
    assert abs(got[0, 1]["whitened"]) == pytest.approx(2**0.5)
    (one,) = whiten(df.limit(1), 1).collect()
    assert one["whitened"] is None and one["deviation"] == 0 and one["identity_error"] is None
    assert whiten(df.limit(0)).count() == 0


def test_vectors_far_apart_keep_exact_sums(spark):
    rows = [(0, [1e15, 1.0]), (1, [-1e15, 2.0]), (2, [0.5, 4.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 2).collect()
    x = [[int(64 * c) for c in v] for _, v in rows]
    sums = [sum(column) for column in zip(*x)]
    for r in got:
        assert r["deviation"] == sum((3 * c - s) ** 2 for c, s in zip(x[r["vec_id"]], sums))
