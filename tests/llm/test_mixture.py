"""Source mixing and token packing."""

import base64
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm.mixing import find_exponent, in_mixed_order, mix_sources
from strata.llm import packing
from strata.llm.packing import encode, load_tokenizer, pack, pack_tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def entropy(shares, exponent):
    weights = [s**exponent for s in shares]
    return -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)


def test_exponent_meets_its_target(spark):
    shares = [0.6, 0.25, 0.1, 0.05]
    frame = spark.createDataFrame([(s,) for s in shares], "share double")
    assert abs(entropy(shares, find_exponent(frame, entropy=1.25)) - 1.25) < 1e-4
    assert abs((0.6 / 0.05) ** (1 - find_exponent(frame, max_repeats=3)) - 3) < 1e-3
    assert find_exponent(frame, entropy=5) == 0 and find_exponent(frame, entropy=0.1) == 1
    assert find_exponent(frame, max_repeats=100) == 0
    with pytest.raises(ValueError):
        find_exponent(frame)


def test_blocks_have_the_target_weights(spark):
    rng = random.Random(1)
    rows = []
    for source, n in (("hot", 4000), ("b", 800), ("c", 500), (None, 300)):
        rows += [(len(rows) + i, source, " ".join(["w"] * rng.randint(1, 60)), "x") for i in range(n)]
    rows += [(90000, "empty", None, "x"), (90001, "empty", "", "x"), (None, "b", "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, share string")
    mixed = in_mixed_order(mix_sources(docs, max_repeats=2.5, block_tokens=40_000)).collect()
    tokens, size = Counter(), Counter()
    blocks = defaultdict(Counter)
    for r in mixed:
        tokens[r["source"]] += r["mix_tokens"]
        blocks[r["mix_block"]][r["source"]] += r["mix_tokens"]
    for _, source, text, _ in rows:
        size[source] += len((text or "").split())
    assert {r["doc_id"] for r in mixed} == {r[0] for r in rows}
    assert len({(r["doc_id"], r["mix_epoch"]) for r in mixed}) == len(mixed)
    exponent = 1 - math.log(2.5) / math.log(size["hot"] / size[None])
    for source in ("hot", "b", "c", None):
        assert tokens[source] / size[source] == pytest.approx((size["hot"] / size[source]) ** (1 - exponent), rel=0.02)
    assert len(blocks) > 3
    for block in blocks.values():
        assert block["hot"] / sum(block.values()) == pytest.approx(tokens["hot"] / sum(tokens.values()), rel=0.2)
    assert [r["mix_block"] for r in mixed] == sorted(r["mix_block"] for r in mixed)
    assert mix_sources(docs.limit(0)).count() == 0


def test_given_lengths_and_missing_ids(spark):
    rows = [(i if i < 500 else None, "a" if i % 2 else "b", f"text{i}", 90 if i % 2 else 10) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, n bigint")
    mixed = mix_sources(docs, max_repeats=3.0, length_col="n", block_tokens=5_000).collect()
    read = Counter(r["text"] for r in mixed)
    assert len(read) == 1000 and sum(r["mix_tokens"] for r in mixed if r["source"] == "a") == 45_000
    assert sum(r["mix_tokens"] for r in mixed if r["source"] == "b") == pytest.approx(15_000, rel=0.02)
    assert len({r["mix_block"] for r in mixed if r["doc_id"] is None}) > 5


def test_best_fit_decreasing():
    rng = random.Random(9)
    for length in (1, 7, 64, 100):
        sizes = [rng.randint(1, length) for _ in range(300)]
        rooms, want = [], []
        for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
            fit = min((r for r in rooms if r >= sizes[i]), default=None)
            if fit is not None:
                rooms.remove(fit)
            else:
                want.append(1)
            rooms.append((length if fit is None else fit) - sizes[i])
        rows = pack(sizes, length)
        assert sorted(i for row in rows for i in row) == list(range(300))
        assert max(sum(sizes[i] for i in row) for row in rows) <= length and len(rows) == len(want)


@pytest.mark.parametrize("length", [16, 2048])
def test_packed_rows_hold_every_document(docs, texts, length):
    tokenizer = load_tokenizer(TOKENIZER)
    pieces = defaultdict(list)
    for r in pack_tokens(docs, TOKENIZER, length).collect():
        ids = np.frombuffer(r["token_ids"], "<u2")
        assert r["n_tokens"] == r["cu_seqlens"][-1] <= length == len(ids)
        assert (ids[r["n_tokens"] :] == 50256).all()
        assert r["position_resets"] == r["cu_seqlens"][:-1]
        for doc, offset, a, b in zip(r["doc_ids"], r["doc_offsets"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            pieces[doc].append((offset, ids[a:b].tolist()))
    assert set(pieces) == {doc for doc, _ in texts}
    for doc, text in texts:
        ids = [i for _, part in sorted(pieces[doc]) for i in part]
        assert ids[-1] == 50256 and tokenizer.decode(ids[:-1]) == (text or "")


def test_long_runs_of_white_space_keep_their_ids(monkeypatch):
    tokenizer = load_tokenizer(TOKENIZER)
    spaces = ["  ", "\n" * 30, " \t" * 9, "\u3000\xa0 \r\n", "\x1c\x1c", " " * 40]
    texts = [a + s + b for s in spaces for a in ("", "x", "!") for b in ("", "y", "1", "'s", "\x1c", "é")]
    want = [tokenizer.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(packing, "LONG_SPACE", re.compile(packing.LONG_SPACE.pattern.replace("10000", "2")))
    assert [encode(TOKENIZER, t) for t in texts] == want


def test_a_page_of_spaces_and_a_large_vocabulary(spark, tmp_path):
    text = "a" + " " * 2_000_000 + "b\n"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    larger = tmp_path / "larger.tiktoken"
    extra = (f"{base64.b64encode(b'~extra' + bytes([i])).decode()} {70_000 + i}\n" for i in range(3))
    larger.write_text(open(TOKENIZER).read().rstrip("\n") + "\n" + "".join(extra))
    for path, kind in ((TOKENIZER, "<u2"), (str(larger), "<u4")):
        rows = pack_tokens(docs, path).collect()
        parts = sorted((r["doc_offsets"][0], np.frombuffer(r["token_ids"], kind)[: r["n_tokens"]].tolist()) for r in rows)
        ids = [i for _, part in parts for i in part]
        assert load_tokenizer(path).decode(ids[:-1]) == text


def test_packing_nothing(docs):
    assert pack_tokens(docs.limit(0), TOKENIZER).count() == 0
