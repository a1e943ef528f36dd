"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in few bits also have nearly the same distance to
any third one. A table of distances to many reference fingerprints (pivots)
therefore discards most pairs by their largest coordinate difference; only the
survivors are compared bit by bit.

Pairs are looked for among fingerprints that agree on some blocks of bits. The
fingerprint is cut into more blocks than bits may differ, so close fingerprints
always agree on the remaining blocks, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import keep
from strata.llm.words import slices, split_words

#: Pairs of one block are compared in cells of at most this many fingerprints squared.
CELL = 4096
PIVOTS = 32
#: Tasks that share the members of one group when they are given its name.
NAME_PARTS = 32


def _fingerprint(hashes: np.ndarray) -> int:
    """Bits that are set in over half of the hashes."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id, fp``: the SimHash of every whole text over its word shingles.

    Words are separated by ASCII white space, A-Z counts as a-z, and every occurrence of a
    shingle votes with its XXH64 (seed 42). A text of fewer words is one shingle; a text
    without words, or a null text, has fingerprint zero.
    """
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            first, out = words.first(), []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                if a == b:
                    out.append(0)
                    continue
                # The words joined by single spaces, and where each begins and ends there.
                text = b" ".join(lower[words.data[words.start[a] : words.end[b - 1]]].tobytes().split())
                end = np.cumsum(words.end[a:b] - words.start[a:b] + 1) - 1
                begin = np.concatenate([[0], end[:-1] + 1])
                n = max(1, b - a - shingle + 1)
                spans = zip(begin[:n].tolist(), end[min(shingle, b - a) - 1 :].tolist())
                out.append(_fingerprint(np.array([digest(text[i:j], 42) for i, j in spans], np.uint64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.int64())], ["doc_id", "fp"])

    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(compute, "doc_id bigint, fp bigint")


def _block_masks(max_bits: int, blocks: int) -> list[int]:
    """One mask for each choice of blocks that close fingerprints may agree on, as signed numbers."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _pivot_table(fps: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fps[:, None] ^ pivots[None, :])


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n positions the smallest position it is linked with through pairs a, b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def close_pairs(cell: np.ndarray, fps: np.ndarray, max_bits: int, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same cell (``cell`` ascending) within ``max_bits``.

    Instead of all pairs of a cell, each fingerprint is linked once with the first one that
    it is connected with inside its cell.
    """
    table = _pivot_table(fps, pivots)
    order = np.lexsort((table[:, 0], cell))
    cell, fps, table = cell[order], fps[order], table[order]
    n, root = len(fps), np.arange(len(fps))
    live, step = np.arange(n), 1
    while len(live):
        live = live[live < n - step]
        # In the order of the first coordinate, no later partner is near once one is too far.
        live = live[(cell[live] == cell[live + step]) & (table[live + step, 0] - table[live, 0].astype(int) <= max_bits)]
        pair = live[root[live] != root[live + step]]
        near = np.abs(table[pair].astype(np.int8) - table[pair + step].astype(np.int8)).max(axis=1, initial=0) <= max_bits
        pair = pair[near]
        pair = pair[np.bitwise_count(fps[pair] ^ fps[pair + step]) <= max_bits]
        if len(pair):
            root = _forest(np.concatenate([np.arange(n), pair]), np.concatenate([root, pair + step]), n)
        step += 1
    linked = np.flatnonzero(root != np.arange(n))
    return fps[linked], fps[root[linked]]


def link_fingerprints(fps: DataFrame, max_bits: int = 4, blocks: int | None = None, seed: int = 7) -> DataFrame:
    """``src, dst``: links that connect the distinct ``fp`` values within ``max_bits`` bits.

    ``blocks`` trades the number of lookups of a fingerprint against the number of chance
    partners in each; by default it grows with the table. Blocks in which very many
    fingerprints agree are compared in a grid of cells, each in a task of its own.
    """
    if blocks is None:
        n, blocks = fps.count(), max_bits + 2
        while 2 ** (64 * (blocks - max_bits) / blocks) < n / 8 and blocks < 2 * max_bits + 2:
            blocks += 1
    masks = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(_block_masks(max_bits, blocks))])
    spread = fps.select("fp", F.inline(masks))
    sizes = spread.groupBy("block", "bits").agg(F.count("*").alias("n")).where("n > 1")
    side = F.ceil(F.col("n") / CELL)
    own = F.pmod(F.xxhash64("fp"), side)
    cells = (
        spread.join(sizes, ["block", "bits"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), side - 1)))
        .select(
            F.xxhash64("block", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fp"
        )
    )
    pivots = np.random.default_rng(seed).integers(0, 1 << 64, PIVOTS, np.uint64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                new = np.stack([batch.column(c).to_numpy() for c in ("cell", "fp")])
                rest = new if rest is None else np.concatenate([rest, new], axis=1)
                whole = int(np.searchsorted(rest[0], rest[0, -1]))  # the last cell may go on
            else:
                whole = 0 if rest is None else rest.shape[1]
            if whole:
                src, dst = close_pairs(rest[0, :whole], rest[1, :whole].view(np.uint64), max_bits, pivots)
                rest = rest[:, whole:]
                yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "src bigint, dst bigint").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id, fp, component_id``: documents connected by fingerprints within ``max_bits`` bits.

    ``component_id`` is the smallest id reachable through links, the document's own if it has
    none. Copies share a fingerprint, so they meet as one and are never paired with each other.
    Null ids form rows with the component of their fingerprint; they never name a component
    unless it holds nothing else. Repeated rows stay. Other columns are ignored.
    """
    prints = keep(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = keep(link_fingerprints(nodes.select("fp"), max_bits), "fingerprint-links")
    groups = connected_components(links)
    linked = nodes.join(groups, nodes["fp"] == groups["node"]).select("fp", "first", "root")
    # Each name is repeated once per part, so that the members of a large group meet it in many tasks.
    names = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    names = names.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(NAME_PARTS - 1).cast("bigint"))))
    named = linked.withColumn("part", F.pmod(F.xxhash64("fp"), F.lit(NAME_PARTS))).join(names, ["root", "part"])
    components = nodes.join(named.select("fp", "component_id"), "fp", "left")
    components = components.select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(components, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id, all columns unchanged.

    Rows without an id stay; repeated rows of a kept id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")
