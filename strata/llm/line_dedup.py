"""Removal of lines that many documents share, such as menus and notices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import keep
from strata.llm.words import WHITE_SPACE, slices

_SPACE = WHITE_SPACE.decode()


def _lines(texts: pa.Array, min_chars: int) -> tuple[pa.ListArray, list[bytes | None]]:
    """Lines of each text, and the digest of each line's key where the key is long enough."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _SPACE))
    long = pc.greater_equal(pc.utf8_length(keys), min_chars)
    keys = pc.if_else(long, keys, None).cast(pa.binary())
    return lines, [None if k is None else xxhash.xxh3_128_digest(k) for k in keys.to_pylist()]


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_docs`` documents, except in the last of them.

    A line's key is the line stripped of ASCII white space with A-Z in lower case; keys
    under ``min_chars`` characters never count. Returns ``doc_id, text, n_lines, n_dropped``,
    where the text is the remaining lines in their order.

    A null or empty text is one empty line. Repeated rows of one id count as one document
    and lose the same lines. Rows without an id lose nothing and count for nothing. Other
    columns of the input are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines, digests = _lines(batch.column("text"), min_chars)
            row = np.repeat(np.arange(len(lines)), pc.list_value_length(lines).to_numpy())
            pairs = list({(r, d) for r, d in zip(row.tolist(), digests) if d is not None})
            ids = batch.column("doc_id").take(pa.array([r for r, _ in pairs], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array([d for _, d in pairs], pa.binary())], ["doc_id", "line"])

    found = docs.where("doc_id IS NOT NULL").mapInArrow(explode, "doc_id bigint, line binary")
    found = keep(found, "line-digests")
    # A document sends each line once, so rows are documents unless an id repeats; the
    # few lines that reach the threshold by rows are then counted by distinct ids.
    often = found.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= min_docs)
    often = keep(often.select("line", "last"), "frequent-lines")
    pairs = keep(found.join(often, "line").distinct(), "shared-lines")
    shared = pairs.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("line")
    drops = (
        pairs.where("doc_id < last").join(shared, "line").groupBy("doc_id").agg(F.collect_list("line").alias("drops"))
    )

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines, digests = _lines(batch.column("text"), min_chars)
            edges, texts, flat = lines.offsets.to_numpy() - lines.offsets[0].as_py(), [], lines.flatten().to_pylist()
            counts, dropped = np.diff(edges), []
            for row, drop in enumerate(batch.column("drops").to_pylist()):
                begin, end = edges[row], edges[row + 1]
                gone = set(drop or ())
                kept = [x for x, d in zip(flat[begin:end], digests[begin:end]) if d not in gone]
                dropped.append(end - begin - len(kept))
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    return docs.join(drops, "doc_id", "left").mapInArrow(
        rebuild, "doc_id bigint, text string, n_lines bigint, n_dropped bigint"
    )
