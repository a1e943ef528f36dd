"""Documents that contain benchmark items, also with small edits.

An item may differ from the passage in a document by a number of word edits.
Cut into one more piece than that number, at least one of its pieces must occur
unchanged. Exact hits of pieces point to the places in a document where the
whole item is then compared by bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, byte_set, slices, split_words, whole_windows, window_hashes, word_hashes

#: ASCII characters outside words; what is left are letters, digits and other scripts.
_OUTSIDE = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Of a piece, at most this many words are looked up.
PIECE_WORDS = 8
#: Items are searched for in blocks of at most this many characters, each in a pass of its own.
BLOCK_CHARS = 32_000_000


class Item(NamedTuple):
    item_id: int | None
    words: list[int]
    budget: int


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Smallest edit distance between the item and any stretch of the text, and where that ends.

    Myers' algorithm: a column of the distance matrix is held as two bit vectors of its
    vertical steps, up and down, and one word of the text updates it in a few operations.
    """
    m = len(item)
    mask, top = (1 << m) - 1, 1 << (m - 1)
    at: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        at[word] |= 1 << i
    plus, minus, score = mask, 0, m
    best, end = m, 0
    for j, word in enumerate(text):
        equal = at.get(word, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (~(horizontal | plus) & mask)
        down = plus & horizontal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & mask, (down << 1) & mask
        plus = down | (~(vertical | up) & mask)
        minus = up & vertical
        if score < best:
            best, end = score, j + 1
    return best, end


#: For each number of words and hash of so many: the items that have such a piece, and where.
Pieces = dict[int, dict[int, list[tuple[int, int]]]]


def _items(rows: list, max_edits: float) -> tuple[list[Item], Pieces]:
    """Items with their edit budgets, and the pieces of which one must occur unchanged."""
    texts = pc.utf8_lower(pa.array([r["text"] for r in rows], pa.large_string()))
    words = split_words(texts, _OUTSIDE)
    hashes, first = word_hashes(words), words.first()
    items, pieces = [], defaultdict(lambda: defaultdict(list))
    for k, row in enumerate(rows):
        a, n = int(first[k]), int(first[k + 1] - first[k])
        budget = min(int(max_edits * n), n - 1)
        items.append(Item(row["item_id"], hashes[a : a + n].tolist(), budget))
        for p in range(budget + 1):
            offset, end = p * n // (budget + 1), (p + 1) * n // (budget + 1)
            size = min(end - offset, PIECE_WORDS)
            pieces[size][int(window_hashes(hashes[a + offset : a + offset + size], size)[0])].append((k, offset))
    return items, {size: dict(found) for size, found in pieces.items()}


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list]:
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(text_col).alias("text"))
    items = items.where("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // BLOCK_CHARS)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        if rows:
            yield rows


def _hits(words: Words, hashes: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, int]]:
    """Every place where a piece occurs unchanged: its word, the item and the piece's offset in it."""
    for size, places in pieces.items():
        keys, windows = np.array(sorted(places), np.uint64), window_hashes(hashes, size)
        near = np.searchsorted(keys, windows)
        near[near == len(keys)] = 0
        for position in np.flatnonzero((keys[near] == windows) & whole_windows(words.row, size)).tolist():
            for k, offset in places[int(windows[position])]:
                yield position, k, offset


def _search(batch: pa.RecordBatch, items: list[Item], pieces: Pieces) -> dict[tuple[int, int], int]:
    """For each row of the batch and item found in it, the fewest edits."""
    words = split_words(pc.utf8_lower(batch.column("text")), _OUTSIDE)
    hashes, first = word_hashes(words), words.first()
    found: dict[tuple[int, int], int] = {}
    seen = set()
    for position, k, offset in _hits(words, hashes, pieces):
        row, item, start = int(words.row[position]), items[k], position - offset
        if found.get((row, k)) == 0 or (k, start) in seen:
            continue
        seen.add((k, start))
        begin = max(int(first[row]), start - item.budget)
        end = min(int(first[row + 1]), start + len(item.words) + item.budget)
        edits, _ = best_match(item.words, hashes[begin:end].tolist())
        if edits <= item.budget:
            found[row, k] = min(edits, found.get((row, k), edits))
    return found


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.2,
) -> DataFrame:
    """``doc_id, item_id, n_edits``: every benchmark item that occurs in a document.

    Words are compared without regard to case and ASCII punctuation. An item occurs where at
    most ``max_edits`` times its number of words must be inserted, deleted or replaced, but
    never all of them. Null texts and texts without a word, on either side, match nothing. Repeated documents and repeated items each
    give their own rows, equal rows of the benchmark one. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id bigint, item_id bigint, n_edits int"
    out = docs.sparkSession.createDataFrame([], schema)
    for rows in _blocks(benchmark, item_col, item_text_col):
        items, pieces = _items(rows, max_edits)

        def search(batches: Iterator[pa.RecordBatch], items=items, pieces=pieces) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = _search(batch, items, pieces)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([r for r, _ in found], pa.int64())),
                        pa.array([items[k].item_id for _, k in found], pa.int64()),
                        pa.array(list(found.values()), pa.int32()),
                    ],
                    ["doc_id", "item_id", "n_edits"],
                )

        out = out.union(docs.mapInArrow(search, schema))
    return out


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.2,
) -> DataFrame:
    """The documents in which ``find_leaks`` finds nothing, rows and columns unchanged.

    Every task filters the rows that it reads, so nothing is shuffled.
    """
    for rows in _blocks(benchmark, item_col, item_text_col):
        items, pieces = _items(rows, max_edits)

        def clean(batches: Iterator[pa.RecordBatch], items=items, pieces=pieces) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_col):
                texts = pa.RecordBatch.from_arrays([batch.column(text_col)], ["text"])
                leaking = {row for row, _ in _search(texts, items, pieces)}
                yield batch.filter(pa.array([row not in leaking for row in range(batch.num_rows)]))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
