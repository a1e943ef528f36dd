"""Shards by jump consistent hashing."""

import zlib
from collections import Counter

import numpy as np
import pytest

from strata.llm.sharding import jump_hash, shard_layout, shard_of, write_shards


def test_keys_move_only_to_the_shard_that_is_added():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 30_000, np.uint64)
    before = jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 40):
        now = jump_hash(keys, shards)
        moved = now != before
        assert (now[moved] == shards - 1).all()
        assert abs(moved.mean() - 1 / shards) < 0.01
        before = now
    assert np.bincount(before).min() > 600


def test_layout_numbers_the_rows_of_each_shard(spark):
    texts = [None, "", "ü", "a b", "x" * 3000]
    rows = [(i, texts[i % 5], "s") for i in range(400)] + [(7, "again", None)] * 90 + [(None, "no id", None)] * 30
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string").repartition(6)
    got = shard_layout(docs, 5).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    for shard in range(5):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    homes = {(r["doc_id"], r["shard"], r["grown_shard"]) for r in got}
    assert len(homes) == 401 and all(new in (old, 5) for _, old, new in homes)
    assert shard_layout(docs.limit(0)).count() == 0


def test_written_shards_hold_every_row_where_its_key_says(spark, tmp_path):
    rows = [(i % 50 or None, f"text {i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    write_shards(docs, f"{tmp_path}/out", 4)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in back.collect()) == sorted((i or 0, t) for i, t in rows)
    assert back.where(back["shard"] != shard_of("doc_id", 4)).count() == 0
    with pytest.raises(ValueError):
        shard_of("doc_id", 0)
