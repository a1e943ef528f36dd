"""Proofs of a dataset's rows against hash trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import jobs
from strata.llm.manifest import build_manifest, digest, fold, siblings


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def cell(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root of the nodes, and each node's siblings from the bottom up."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, at):
            run = place // fanout * fanout
            way += [n for i, n in enumerate(nodes[run : run + fanout], run) if i != place]
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], ways


def expected(rows: list[tuple], fanout: int) -> tuple[str, dict]:
    """``root`` and, per (group, key, leaf), the subroot and the proofs of the rows like it."""
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    trees = {g: climb([leaf for _, leaf in own], fanout) for g, own in groups.items()}
    root, tops = climb([subroot for subroot, _ in trees.values()], fanout)
    out = {}
    for (group, own), top in zip(groups.items(), tops):
        subroot, ways = trees[group]
        for (key, leaf), way in zip(own, ways):
            out.setdefault((group, key, leaf), []).append((subroot, "".join(way + top)))
    return root, {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("fanout, height", [(2, 1), (3, 1), (3, 2), (8, 4)])
def test_proofs_match_trees_built_row_by_row(spark, fanout, height):
    sizes = {None: 5, "": 1, "a": 2, "ä": 9, "b": 10, "z": 28, "é\n": 31}
    rows = [(g, k, sha(str(g), str(k))) for g, n in sizes.items() for k in range(n)]
    rows += [("a", None, sha("no key")), ("b", 3, sha("b", "3")), ("b", 3, sha("another version"))]
    df = spark.createDataFrame([(*r, "x", None) for r in rows], "g string, k bigint, leaf string, root string, tie string")
    out = build_manifest(df.repartition(4), "g", "k", "leaf", fanout, height)
    assert out.columns == ["g", "k", "leaf", "tie", "subroot", "root", "proof"]
    root, want = expected(rows, fanout)
    got = {}
    for r in out.withColumn("folded", fold("leaf", "proof")).withColumn("way", siblings("proof")).collect():
        assert r["root"] == r["folded"] == root
        got.setdefault((r["g"], r["k"], r["leaf"]), []).append((r["subroot"], r["way"]))
    assert {k: sorted(v) for k, v in got.items()} == want


def test_empty_tables_have_no_rows_and_a_single_row_is_its_own_root(spark):
    one = spark.createDataFrame([("g", 1, sha("x"))], "g string, k bigint, leaf string")
    assert build_manifest(one.limit(0), "g", "k", "leaf").count() == 0
    row = build_manifest(one, "g", "k", "leaf").first()
    assert row["root"] == row["subroot"] == row["leaf"] and row["proof"] == []


def test_digests_keep_values_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("-", "ab"), ("1:a", "b"), (None, None), ("ü", None)]
    got = spark.createDataFrame(rows, "x string, y string").select("x", "y", digest("x", "y").alias("d")).collect()
    assert len({r["d"] for r in got}) == len(rows)
    assert all(r["d"] == sha(cell(r["x"]), cell(r["y"])) for r in got)


def test_the_job_detects_tampered_documents(spark, tmp_path):
    # Made-up documents: in every third, by checksum of the id, the job presents the text in lower case.
    texts = ["Upper", "lower", None, "", "ÄÖ", "x" * 5000 + "Y", "a\nB"]
    rows = [(i, texts[i % 7], [None, "en", "de"][i % 3], "s" if i % 2 else None, i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.merkle_manifest(spark, str(tmp_path)).collect()}
    draw = {r["doc_id"]: r["c"] for r in docs.select("doc_id", F.crc32(F.col("doc_id").cast("string")).alias("c")).collect()}
    root, want = expected([(r[2], r[0], sha(*map(cell, (r[0], r[3], r[2], r[4], r[1])))) for r in rows], 8)
    for i, text, lang, source, n in rows:
        leaf = sha(*map(cell, (i, source, lang, n, text)))
        (subroot, way), = want[lang, i, leaf]
        r = got[i]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (leaf, subroot, root, sha(way))
        changed = draw[i] % 3 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
        assert r["verified"] == (r["folded_root"] == root) == (not changed)
    assert not all(r["verified"] for r in got.values())
