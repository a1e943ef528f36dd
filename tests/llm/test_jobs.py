"""The corpus jobs on a folder of tables, with their digests and fixed rules, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from strata.llm import jobs

from .test_dedup import SPACE, components, expected_fingerprint, expected_substrings, small, words_of


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def rows(df, columns):
    assert df.columns[: len(columns.split())] == columns.split()
    got = df.select(columns.split()).collect()
    out = {r[0]: tuple(r)[1:] for r in got}
    assert len(out) == len(got)
    return out


def test_substring_digests(spark, folder, texts):
    want = {d: (n, gone, sha(kept)) for d, (kept, n, gone) in expected_substrings(texts, 20).items()}
    assert rows(jobs.substring_dedup(spark, folder), "doc_id n_words n_removed kept_sha256") == want


def test_line_digests(spark, folder, texts):
    holders, want = defaultdict(set), {}
    split = {doc: [(line, small(line.strip(SPACE))) for line in (text or "").split("\n")] for doc, text in texts}
    for doc, lines in split.items():
        for _, key in lines:
            holders[key].add(doc)
    for doc, lines in split.items():
        kept = [line for line, k in lines if len(k) < 40 or len(holders[k]) < 5 or doc == max(holders[k])]
        want[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert rows(jobs.line_dedup(spark, folder), "doc_id n_lines n_dropped kept_sha256") == want


def test_fingerprints_in_hexadecimal(spark, folder, texts):
    prints = {doc: expected_fingerprint(text) for doc, text in texts}
    groups = components(prints, 4)
    want = {doc: (f"{p:016x}", groups[doc]) for doc, p in prints.items()}
    assert rows(jobs.simhash_groups(spark, folder), "doc_id fingerprint component_id") == want


def test_shards_by_key(spark, folder, texts):
    got = rows(jobs.sharding(spark, folder), "doc_id size text_crc32 law shard slot grown_shard")
    slots = defaultdict(list)
    for doc, text in texts:
        size, crc, law, shard, slot, grown = got[doc]
        data = (text or "").encode()
        assert size == len(data) + 1 and law == "key" and 0 <= shard < 16 and grown in (shard, 16)
        assert crc == zlib.crc32(data)
        slots[shard].append(slot)
    assert len(got) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fixed_limits_of_quality(spark, folder, texts):
    labels = [(doc, doc % 2, 7) for doc, _ in texts if doc % 3]
    spark.createDataFrame(labels, "doc_id bigint, quality int, n_words int").write.parquet(f"{folder}/labels.parquet")
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    got = rows(jobs.quality_rules(spark, folder), columns)
    assert len(got) == len(texts)
    for doc, text in texts:
        words = words_of(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert got[doc][:-1] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                 len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and got[doc][-1])


def test_rules_for_the_crawl(spark, folder):
    expected = {
        "https://Wiki.ORG/a?b": ("wiki.org", "/a", "org/", "allow"),
        "http://example.org/es/x": ("example.org", "/es/x", "example.org/es/", "block"),
        "http://m.example.org/en/17#top": ("m.example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://shop.com/fr/": ("shop.com", "/fr/", "com/fr/", "allow"),
        "http://shop.com/de/1": ("shop.com", "/de/1", "com/de/", "block"),
        "http://shop.com/de": ("shop.com", "/de", None, None),
        "shop.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id bigint, url string")
    pages.write.parquet(f"{folder}/pages.parquet")
    got = rows(jobs.url_filter(spark, folder), "page_id host path rule verdict")
    for i, want in enumerate(expected.values()):
        assert got[i][:3] == want[:3] and got[i][3] in ([want[3]] if want[3] else ["allow", "block"])
