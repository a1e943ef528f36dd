"""Token ids of documents, packed into rows of one length."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices

#: How the byte-level vocabularies split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space, as PATTERN sees it, in runs that its look-ahead could not take in one go.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Documents are packed in groups of about this many tokens.
GROUP_TOKENS = 2_000_000

SCHEMA = (
    "row_id bigint, token_ids binary, n_tokens int, cu_seqlens array<int>, "
    "position_resets array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


@lru_cache(maxsize=4)
def load_tokenizer(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """A byte-level tokenizer from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(path: str, text: str) -> list[int]:
    """The text's token ids. PATTERN takes a run of white space as one piece, except for its last
    character, which belongs to what follows; so long runs can be encoded apart."""
    tokenizer, whole = load_tokenizer(path), load_tokenizer(path, r"[\s\S]+")
    ids, begin = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += tokenizer.encode_ordinary(text[begin : run.start()])
        ids += whole.encode_ordinary(text[run.start() : end])
        begin = end
    return ids + tokenizer.encode_ordinary(text[begin:])


class Capacities:
    """Which open rows have how much room, in a segment tree over the room left.

    ``best(size)`` finds the smallest sufficient room in logarithmic time.
    """

    def __init__(self, length: int) -> None:
        self.width = 1 << length.bit_length()
        self.tree = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(self.width)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def best(self, size: int) -> tuple[int, int] | None:
        """Take out the fullest row with room for ``size``; returns it and its room."""
        node = size + self.width
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.width
        self._count(room, -1)
        return self.rows[room].pop(), room


def pack(sizes: list[int], length: int) -> list[list[int]]:
    """Best-fit-decreasing: the pieces of each row, for pieces of 1 to ``length`` tokens."""
    open_rows, rows = Capacities(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = open_rows.best(sizes[piece])
        row, room = found or (len(rows), length)
        if found is None:
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            open_rows.add(row, room - sizes[piece])
    return rows


def _rows(group: list[tuple[int | None, np.ndarray]], length: int, pad_id: int) -> Iterator[tuple]:
    pieces = [(doc, begin, ids[begin : begin + length]) for doc, ids in group for begin in range(0, len(ids), length)]
    for row in pack([len(ids) for _, _, ids in pieces], length):
        own = [pieces[i] for i in row]
        ends = np.cumsum([len(ids) for _, _, ids in own]).tolist()
        tokens = np.concatenate([ids for _, _, ids in own])
        yield np.pad(tokens, (0, length - len(tokens)), constant_values=pad_id).tobytes(), len(tokens), [0, *ends], [0, *ends[:-1]], [d for d, _, _ in own], [b for _, b, _ in own]


def pack_tokens(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 50256,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Rows of ``length`` token ids that together hold every document once, whole.

    ``token_ids`` are little-endian numbers of 16 bits, or of 32 if the vocabulary needs them. All
    rows have the same size and form a matrix; after the ``n_tokens`` of its documents, a row is
    filled up with ``end_id``. ``cu_seqlens`` are the cumulative lengths
    of the row's segments and ``position_resets`` the places where positions restart at zero.
    Segment i is from document ``doc_ids[i]`` and begins at its token ``doc_offsets[i]``. Each
    document ends with ``end_id``; longer ones are cut into several segments.

    ``tokenizer`` is the path of a rank file, which Spark sends to the executors. Each task
    packs the rows that it reads, group by group, so nothing is shuffled. A null or empty text
    is the end token alone. Repeated rows and rows without an id are packed like others; other
    columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        kind = "<u2" if max(load_tokenizer(path).max_token_value, end_id) < 1 << 16 else "<u4"
        group, held = [], 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*_rows(group, length, end_id)))
            kinds = [pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["token_ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"],
            )

        for batch in slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(path, text or ""), end_id], kind)
                group.append((doc, ids))
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield flush()
                    group, held = [], 0
        if group:
            yield flush()

    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    packed = docs.mapInArrow(work, SCHEMA.split(", ", 1)[1])
    return packed.select(F.monotonically_increasing_id().alias("row_id"), "*")
