"""Line, substring and near-duplicate removal against plain Python versions."""

import re
from collections import defaultdict

import pytest
import xxhash

from strata.llm import simhash
from strata.llm.components import connected_components
from strata.llm.line_dedup import dedup_lines
from strata.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates
from strata.llm.substring_dedup import dedup_substrings

SPACE = " \t\n\x0b\x0c\r"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected_substrings(rows, width):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = words_of(text)
        gone = set()
        for s in range(len(words) - width + 1):
            window = tuple(words[s : s + width])
            if window in seen:
                gone.update(range(s, s + width))
            seen.add(window)
        out[doc] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


@pytest.mark.parametrize("width", [20, 11])
def test_substrings_match_plain_version(docs, texts, width):
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in dedup_substrings(docs, width=width).collect()}
    want = expected_substrings(texts, width)
    assert sum(r[2] for r in want.values()) > 1000
    assert got == want


def test_long_words_of_a_treacherous_pattern_are_no_copies(spark):
    """Words that are each other's complement have equal sums under powers of odd bases modulo 2^64."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    two = one.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(19))
    rows = [(1, f"{one} {rest}"), (2, f"{two} {rest}"), (3, f"{one} {rest}")]
    got = dedup_substrings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {1: 0, 2: 0, 3: 20}


def test_substrings_of_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (5, text), (5, text), (7, text + " more"), (None, None)]
    got = dedup_substrings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in got) == [(0, 0, 0), (0, 30, 0), (5, 30, 0), (5, 30, 0), (7, 31, 30)]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert dedup_substrings(empty).count() == 0


def test_lines_match_plain_version(docs, texts):
    holders = defaultdict(set)
    for doc, text in texts:
        for line in (text or "").split("\n"):
            holders[small(line.strip(SPACE))].add(doc)
    want = {}
    for doc, text in texts:
        lines = (text or "").split("\n")
        keys = [small(x.strip(SPACE)) for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 40 or len(holders[k]) < 5 or doc == max(holders[k])]
        want[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(w[2] for w in want.values()) > 20
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in dedup_lines(docs).collect()}
    assert got == want


def test_lines_count_documents_not_rows(spark):
    line = "the same long line of a menu in every document"
    rows = [(1, line), (1, line), (1, line), (2, line), (3, line), (None, line), (None, None)]
    out = dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), min_docs=4)
    assert {r["n_dropped"] for r in out.collect()} == {0}
    out = dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), min_docs=3)
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in out.collect()) == [(0, 0), (0, 0), (1, 1), (1, 1), (1, 1), (2, 1), (3, 0)]
    assert dedup_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def expected_fingerprint(text):
    words = words_of(small(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    root = {d: d for d in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in prints}


def test_near_duplicates_match_plain_version(docs, texts):
    prints = {doc: expected_fingerprint(text) for doc, text in texts}
    got = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fp"] % 2**64 for r in got} == prints
    want = components(prints, 4)
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())


@pytest.mark.parametrize(("cell", "blocks"), [(4096, None), (16, None), (4096, 8)])
def test_links_of_dense_groups(spark, monkeypatch, cell, blocks):
    """Many fingerprints around few centres, also when their blocks are split into cells."""
    import random

    monkeypatch.setattr(simhash, "CELL", cell)
    rng = random.Random(3)
    values = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(50):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    signed = {v - 2**64 if v >> 63 else v for v in values}
    links = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp bigint"), 4, blocks)
    for r in links.collect():
        assert r["src"] != r["dst"]
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = components({v: v % 2**64 for v in signed}, 4)
    groups = defaultdict(set)
    for v, root in want.items():
        groups[root].add(v)
    assert {frozenset(g) for g in groups.values() if len(g) > 1} == {
        frozenset(v for v in roots if roots[v] == r) for r in set(roots.values())
    }


def test_components_of_long_chains(spark):
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, 102), (101, 102), (200, 200), (None, 3)]
    out = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(pairs, "src bigint, dst bigint")).collect()}
    assert out == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_near_duplicates_without_rows_or_ids(spark):
    schema = "doc_id bigint, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, schema)
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicates(docs).collect()) == [(0, 4), (0, 9), (4, 4), (4, 4), (9, 9)]
    assert drop_near_duplicates(docs).count() == 5
