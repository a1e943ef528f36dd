"""Removal of long word sequences that occur earlier in the corpus.

Texts are recompressed: in rounds, runs of one symbol and then pairs of
neighbours are replaced by a new symbol, whose name is a hash of its parts. Names
are thus the same in every task, and equal stretches of text get equal symbols
but for a few at their ends.

* After two rounds a symbol's place depends on the next two words only. Every
  window of words therefore contains symbols that all its copies have too, and
  one of them, chosen by its hash with a few words around it, is its anchor.
* After many rounds a symbol spans a long passage. If it is known from an earlier
  document, and a second, independent hash of the passage's words agrees, all windows
  inside it are repeats, and nothing else is looked up.

Only windows that lie outside such passages and whose anchor occurs in several
documents are compared word by word, through hashes of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import keep
from strata.llm.words import SpanHash, Words, mix, slices, split_words, whole_windows, window_hashes, word_hashes

#: Rounds whose symbols anchor windows, and rounds until symbols span passages.
ANCHOR_ROUNDS, PASSAGE_ROUNDS = 2, 15
#: An anchor's hash covers two words before its symbol and these many in all.
CONTEXT = 7
MIN_WIDTH = CONTEXT + 3
_NONE = np.uint64(2**64 - 1)


class Symbols(NamedTuple):
    name: np.ndarray
    row: np.ndarray
    start: np.ndarray  # index of the first word


def _merge_runs(s: Symbols) -> Symbols:
    """One symbol for each run of equal neighbours, named after the symbol and the run's length."""
    first = np.ones(len(s.name), bool)
    first[1:] = (s.name[1:] != s.name[:-1]) | (s.row[1:] != s.row[:-1])
    at = np.flatnonzero(first)
    length = np.diff(np.append(at, len(s.name)))
    name = s.name[at]
    name[length > 1] = mix(name[length > 1] + length[length > 1].astype(np.uint64))
    return Symbols(name, s.row[at], s.start[at])


def _merge_pairs(s: Symbols, turn: int) -> Symbols:
    """Merge each left symbol with a right one after it; a symbol's hash decides which it is."""
    right = (mix(s.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    pair = np.flatnonzero(~right[:-1] & right[1:] & (s.row[:-1] == s.row[1:]))
    name = s.name.copy()
    name[pair] = mix(s.name[pair] * np.uint64(0x9FB21C651E98DF25) + mix(s.name[pair + 1]))
    left = np.ones(len(name), bool)
    left[pair + 1] = False
    return Symbols(name[left], s.row[left], s.start[left])


class Parsed(NamedTuple):
    """A slice of texts: its words, their hashes, each window's anchor and the long passages."""

    words: Words
    hashes: np.ndarray
    second: np.ndarray  # the words' hashes that confirm what the others found
    starts: np.ndarray  # first words of the symbols that can be anchors
    keys: np.ndarray  # an anchor's hash by its first word
    anchor: np.ndarray  # each window's anchor hash
    whole: np.ndarray  # whether a window lies in one text
    passage: np.ndarray
    passage_row: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` consecutive values from each position."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def parse(texts: pa.Array, width: int) -> Parsed:
    words = split_words(texts)
    hashes, second, n = word_hashes(words), word_hashes(words, 1), len(words.row)
    symbols = Symbols(hashes, words.row, np.arange(n))
    for turn in range(ANCHOR_ROUNDS):
        symbols = _merge_pairs(symbols, turn)
    keys = np.full(n, _NONE)
    around = window_hashes(hashes, CONTEXT)
    starts = symbols.start[(symbols.start >= 2) & (symbols.start < len(around) + 2)]
    keys[starts] = around[starts - 2]
    windows = max(0, n - width + 1)
    anchor = _lowest(keys[2:], width - CONTEXT + 1)[:windows] if windows else np.zeros(0, np.uint64)

    for turn in range(ANCHOR_ROUNDS, PASSAGE_ROUNDS):
        symbols = _merge_pairs(_merge_runs(symbols), turn)
    end = np.append(symbols.start[1:], n)
    # The last round: each whole text is one symbol.
    first = words.first()
    full = np.flatnonzero(np.diff(first) >= width)
    sums = np.concatenate([[0], np.cumsum(mix(hashes + (np.arange(n) - first[words.row]).astype(np.uint64)))]).astype(np.uint64)
    roots = mix(sums[first[full + 1]] - sums[first[full]])
    long = end - symbols.start >= width
    return Parsed(
        words, hashes, second, starts, keys, anchor, whole_windows(words.row, width),
        np.concatenate([symbols.name[long] ^ np.uint64(1), roots]), np.concatenate([symbols.row[long], full]),
        np.concatenate([symbols.start[long], first[full]]), np.concatenate([end[long], first[full + 1]]),
    )


def _salt(row: np.ndarray) -> np.ndarray:
    return mix(row.astype(np.uint64) + np.uint64(1))


def _listed(lists: pa.Array) -> np.ndarray:
    """The values of each row's list, marked with their row and sorted."""
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return np.sort(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ _salt(row))


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return table[at] == values


def _batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, names)


_SYMBOLS = "doc_id bigint, symbol bigint, proof int"
_WINDOWS = "doc_id bigint, start bigint, size bigint, hash bigint, proof int"


def _symbols(docs: DataFrame, width: int) -> DataFrame:
    """Each document's anchors and passages, every one once; anchors need no proof."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = parse(batch.column("text"), width)
            own = np.flatnonzero(p.whole)
            change = np.ones(len(own), bool)
            change[1:] = (p.anchor[own[1:]] != p.anchor[own[:-1]]) | (p.words.row[own[1:]] != p.words.row[own[:-1]])
            own = own[change]
            proof = SpanHash(p.second >> np.uint64(33), 1).of(p.begin, p.end)
            names = np.concatenate([p.anchor[own], p.passage])
            proofs = np.concatenate([np.zeros(len(own), np.uint64), proof]).view(np.int64).astype(np.int32)
            rows = np.concatenate([p.words.row[own], p.passage_row])
            _, once = np.unique(names ^ _salt(rows), return_index=True)
            once = once[np.argsort(rows[once], kind="stable")]
            yield _batch(_SYMBOLS, batch.column("doc_id").take(pa.array(rows[once])), names[once], proofs[once])

    return docs.mapInArrow(emit, _SYMBOLS)


def _open_windows(docs: DataFrame, width: int) -> DataFrame:
    """Windows that may be repeats, with hashes, and runs of windows known to be (without)."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = parse(batch.column("text"), width)
            later, shared = _listed(batch.column("later")), _listed(batch.column("first"))
            first = p.words.first()
            known = _among(p.passage ^ _salt(p.passage_row), later)
            begin, end = p.begin[known], p.end[known] - width + 1
            inside = np.zeros(len(p.anchor) + 1, np.int64)
            np.add.at(inside, begin, 1)
            np.add.at(inside, end, -1)
            marked = p.anchor ^ _salt(p.words.row[: len(p.anchor)])
            own = np.flatnonzero(p.whole & (np.cumsum(inside[:-1]) == 0))
            own = own[_among(marked[own], later) | _among(marked[own], shared)]
            row = np.concatenate([p.words.row[own], p.passage_row[known]])
            hashes = window_hashes(p.hashes, width)[own].view(np.int64)
            proofs = window_hashes(p.second, width)[own].view(np.int64).astype(np.int32)
            yield _batch(
                _WINDOWS, batch.column("doc_id").take(pa.array(row)), np.concatenate([own, begin]) - first[row],
                np.concatenate([np.ones(len(own), np.int64), end - begin]),
                *(pa.concat_arrays([pa.array(h), pa.nulls(len(begin), pa.array(h).type)]) for h in (hashes, proofs)),
            )

    return docs.mapInArrow(emit, _WINDOWS)


def _origins(found: DataFrame, key: list[str]) -> DataFrame:
    """The first document, ``low``, of every key that several documents have."""
    return found.groupBy(*key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high")


def _repeats_inside(p: Parsed, width: int) -> np.ndarray:
    """Windows that occur earlier in the same text."""
    marked = p.keys[p.starts] ^ _salt(p.words.row[p.starts])
    marked.sort()
    twice = np.unique(marked[1:][marked[1:] == marked[:-1]])
    own = np.flatnonzero(p.whole)
    own = own[_among(p.anchor[own] ^ _salt(p.words.row[own]), twice)]
    _, first = np.unique(window_hashes(p.hashes, width)[own] ^ _salt(p.words.row[own]), return_index=True)
    return np.delete(own, first)


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    own = np.flatnonzero(kept)
    more = np.zeros(len(own), np.int64)
    more[:-1] = words.row[own[1:]] == words.row[own[:-1]]
    data = words.data.copy()
    data[words.end[own[more == 1]]] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.start[own]] += 1
    np.add.at(edge, words.end[own] + more, -1)
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(inside)])[words.offset]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def dedup_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document. All
    windows are judged on the texts as they come in, and a window never spans two documents.
    Returns ``doc_id, text, n_words, n_removed``; the text is the remaining words joined by
    single spaces, ``n_words`` counts them before. Words are separated by ASCII white space.

    Null and empty texts have no words. Rows that repeat an id are versions of one document:
    they are no copies of each other, and what is removed from one is removed at the same
    place of the others. Rows without an id lose only what they repeat themselves. Other
    columns are ignored.
    """
    if width < MIN_WIDTH:
        raise ValueError(f"width must be at least {MIN_WIDTH}")
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    named = docs.where("doc_id IS NOT NULL")

    # Groups are reduced to one row each and written before the join, so that Spark can split
    # the rows of a symbol or window that very many documents share.
    symbols = keep(_symbols(named, width), "symbols")
    shared = keep(_origins(symbols, ["symbol", "proof"]), "shared-symbols")
    known = keep(
        symbols.join(shared, ["symbol", "proof"]).groupBy("doc_id").agg(
            F.collect_set(F.when(F.col("doc_id") > F.col("low"), F.col("symbol"))).alias("later"),
            F.collect_set(F.when(F.col("doc_id") == F.col("low"), F.col("symbol"))).alias("first"),
        ),
        "known-symbols",
    )
    windows = keep(_open_windows(named.join(known, "doc_id"), width), "windows")
    compared = windows.where("hash IS NOT NULL")
    origins = keep(_origins(compared, ["hash", "proof"]), "window-origins")
    repeats = compared.join(origins, ["hash", "proof"]).where("doc_id > low").select("doc_id", "start", "size")
    marks = repeats.union(windows.where("hash IS NULL").select("doc_id", "start", "size"))
    marks = marks.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("marks"))
    marks = keep(marks.select("doc_id", F.col("marks.start").alias("starts"), F.col("marks.size").alias("sizes")), "repeats")
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = parse(batch.column("text"), width)
            n, first = len(p.words.row), p.words.first()
            starts, sizes = batch.column("starts"), batch.column("sizes")
            row = np.repeat(np.arange(batch.num_rows), np.diff(starts.offsets.to_numpy()))
            begin = first[row] + starts.flatten().to_numpy()
            end = np.minimum(begin + sizes.flatten().to_numpy() + width - 1, first[row + 1])
            inner = _repeats_inside(p, width)
            edge = np.zeros(n + 1, np.int64)
            np.add.at(edge, np.minimum(begin, end), 1)
            np.add.at(edge, end, -1)
            np.add.at(edge, inner, 1)
            np.add.at(edge, inner + width, -1)
            gone = np.cumsum(edge[:-1]) > 0
            yield _batch(
                schema, batch.column("doc_id"), _joined(p.words, ~gone), np.diff(first),
                np.bincount(p.words.row[gone], minlength=batch.num_rows).astype(np.int64),
            )

    return docs.join(marks, "doc_id", "left").mapInArrow(remove, schema)
