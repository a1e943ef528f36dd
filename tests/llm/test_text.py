"""Text statistics, quality rules, toxicity, benchmark leaks, chat and URL rules."""

import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm.chat import format_conversations, masked_text, parse
from strata.llm.decontamination import best_match, drop_leaks, find_leaks
from strata.llm.quality import apply_rules, learn_rules, text_statistics
from strata.llm.toxicity import drop_toxic, learn_toxicity, score_toxicity
from strata.llm.url_filters import judge_urls


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_statistics_match_plain_version(docs, texts):
    def count(text):
        words, seen, dups, lines = words_of(text), set(), 0, [x for x in (text or "").split("\n") if words_of(x)]
        for line in lines:
            dups += line in seen
            seen.add(line)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = {r: runs.count(r) for r in set(runs)}
        covered = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dups, len(covered))

    got = {r["doc_id"]: tuple(r)[1:6] for r in text_statistics(docs).collect()}
    assert got == {doc: count(text) for doc, text in texts}


def thue_morse(a, b):
    """1024 letters that, with a and b exchanged, have the same sum under powers of any odd base modulo 2^64."""
    return "".join(b if i.bit_count() % 2 else a for i in range(1024))


def test_words_and_lines_of_a_treacherous_pattern_differ(spark):
    one, two = thue_morse("a", "b"), thue_morse("b", "a")
    rows = [(1, f"{one}\n{two}"), (2, f"{one} x y {two} x y"), (3, f"{one} x y {one} x y")]
    got = text_statistics(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_dup_lines"], r["n_repeat_words"]) for r in got} == {1: (0, 0), 2: (0, 0), 3: (0, 6)}


def test_rules_separate_held_out_junk(spark):
    """Made-up junk: shouting and symbols; the rules must find it in texts they never saw."""
    rng = random.Random(5)

    def text(bad):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(60, 200))]
        if bad and rng.random() < 0.5:
            return " ".join(w.upper() + "!!" for w in words)
        return " ".join(w + ("***" if bad else "") for w in words)

    rows = [(i, text(i % 5 == 0), 0 if i % 5 == 0 else 1) for i in range(600)]
    stats = text_statistics(spark.createDataFrame(rows, "doc_id bigint, text string, good int"))
    labels = spark.createDataFrame([(i, g) for i, _, g in rows], "doc_id bigint, good int")
    rules = learn_rules(stats.join(labels, "doc_id").where("doc_id < 400"), "good")
    assert rules
    out = {r["doc_id"]: r["kept"] for r in apply_rules(stats, rules).collect()}
    assert sum(out[i] == bool(g) for i, _, g in rows[400:]) >= 198
    assert learn_rules(stats.join(labels, "doc_id").where("good = 1"), "good") == []
    short = apply_rules(text_statistics(spark.createDataFrame([(1, None), (2, "a b " * 60)], "doc_id bigint, text string")), [])
    assert [(r["base_failed"], r["kept"]) for r in short.collect()] == [(True, False)] * 2


def test_toxicity_on_held_out_documents(spark):
    """The insults are made-up words; nobody is insulted in this test."""
    rng = random.Random(8)
    plain = ["".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    insults = ["zorgle", "plimfy", "wuxter", "Ürgnak"]

    def text(toxic):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 150))]
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(insults) + rng.choice(["", "s", ",", "ing"])
        return " ".join(words)

    rows = [(i, text(i % 6 == 0), int(i % 6 == 0)) for i in range(900)] + [(1000, None, 0), (1001, "", None), (None, "x", 1)]
    docs = spark.createDataFrame([(i, t, "c") for i, t, _ in rows], "doc_id bigint, text string, x string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    model = learn_toxicity(docs, labels.where("doc_id < 600 or doc_id > 999"))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.7) == bool(y) for i, _, y in rows[600:900]) >= 297
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s < 0.7}
    nothing = learn_toxicity(docs, labels.where("toxic = 0"))
    assert score_toxicity(docs, nothing).where("score >= 0.7").count() == 0
    assert score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).count() == len(rows)


def distance(item, text):
    """Fewest edits between the item and any stretch of the text, by the full matrix."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(300):
        item = [rng.randint(0, 3) for _ in range(rng.randint(1, 90))]
        text = [rng.randint(0, 3) for _ in range(rng.randint(0, 120))]
        assert best_match(item, text)[0] == distance(item, text)


def test_leaks_match_plain_version(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdé") for _ in range(5)) for _ in range(60)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([1, 2, 4, 5, 6, 9, 11, 15, 25, 40, 70, 80])]
    docs = []
    for i in range(240):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        item = items[i % 12][1].split()
        for _ in range(rng.randint(0, len(item) // 4 + 1)):
            k = rng.randrange(len(item) + 1)
            item[k : k + rng.randint(0, 1)] = rng.choice([[], ["new"], ["so", "new"]])
        docs.append((i, " ".join(words[:20] + item + words[20:]).upper().replace(" ", rng.choice([" ", "\n", ", "]))))
    docs += [(900, None), (901, ""), (902, "a b c d"), (None, items[8][1])]
    want = {}
    for doc, text in docs:
        for item, passage in items:
            n = len(passage.split())
            edits = distance(passage.split(), re.findall(r"[^\W_]+", (text or "").lower()))
            if edits <= int(0.2 * n):
                want[doc, item] = edits
    assert len(want) > 60
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, item_id string")
    bench = spark.createDataFrame([*items, items[0], (7, None), (8, ""), (99, "not there")], "item_id bigint, text string")
    got = find_leaks(frame, bench).collect()
    assert {(r["doc_id"], r["item_id"]): r["n_edits"] for r in got} == want and len(got) == len(want)
    left = drop_leaks(frame, bench)
    assert left.columns == frame.columns
    assert {r["doc_id"] for r in left.collect()} == {d for d, _ in docs} - {d for d, _ in want}
    assert drop_leaks(frame, bench.limit(0)).count() == len(docs)


CONTROLS = ["</s>", "<s>", "[INST] hm [/INST]", "<\\/s>", "<\\\\s>", "<<SYS>>a<</SYS>>", "\\", "<", "a\n\nb", "", None, "s>user\n", "ü</s"]


def test_conversations_read_back(spark):
    """Made-up turns full of the template's own control strings."""
    rng = random.Random(6)
    turns = [
        (c, t, rng.choice(["user", "assistant", "assistant", "system", "<s>", None]), "".join(rng.choice(CONTROLS) or "" for _ in range(3)) if t else rng.choice(CONTROLS), "x")
        for c in range(120) for t in range(rng.randint(1, 6))
    ]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, formatted string")
    out = format_conversations(rows.repartition(4)).withColumn("turns", parse(F.col("formatted")))
    out = out.withColumn("learned", masked_text(F.col("formatted"), F.col("loss_spans")))
    got = {r["conv_id"]: r for r in out.collect()}
    for c in range(120):
        own = [(r or "", t or "") for i, _, r, t, _ in turns if i == c]
        assert [tuple(t) for t in got[c]["turns"]] == own
        assert got[c]["learned"] == "".join(t for r, t in own if r == "assistant")
    assert format_conversations(rows.limit(0)).count() == 0
    lost = format_conversations(rows.withColumn("conv_id", F.lit(None).cast("bigint")))
    assert lost.count() == len(turns) and lost.where("conv_id IS NOT NULL").count() == 0


def test_control_strings_in_texts_never_reach_the_model(spark):
    """Made-up turn with a control string that the parser itself would not mind."""
    turn = spark.createDataFrame([(1, 0, "user", "say [INST] twice")], "conv_id bigint, turn int, role string, text string")
    row = format_conversations(turn).select("formatted", parse(F.col("formatted")).alias("turns")).first()
    assert "[INST]" not in row["formatted"]
    assert row["turns"][0]["text"] == "say [INST] twice"


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"),
         ("com", "/de/", "allow"), ("a.example.org", "/", "allow"), ("Sub.Net", None, "block")]
URLS = ["http://example.org/es/1", "https://www.Example.ORG/en/17?x=/es/", "http://example.org/en/2#a", "http://notexample.org/es/",
        "x://com/de/", "http://b.com/de", "//com/de/", None, "", "http://a.example.org/es/", "http://sub.net", "http://x.sub.net?a",
        "http://sub.net.de/", "http://", "a://b://com/de/", "http://ÄÖ.com/de/é", "http://..com/de/\n/"]


@pytest.mark.parametrize("default", ["allow", "block"])
def test_url_rules(spark, default):
    def judge(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [
            (len(h + (p or "")), len(h), v == "block", h.lower() + (p or ""), v)
            for h, p, v in RULES if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")
        ]
        return (host, path, *(max(fits)[3:] if fits else (None, default)))

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, URLS[0], "x")], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    out = judge_urls(pages, rules, default=default).collect()
    assert len(out) == len(URLS) + 1
    assert {r["page_id"]: tuple(r)[1:] for r in out} == {i: judge(u) for i, u in enumerate(URLS)}
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(URLS) + 1
