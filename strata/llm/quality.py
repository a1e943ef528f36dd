"""Quality rules: text statistics, and decision lists learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import sample_rows
from strata.llm.words import (
    SpanHash, byte_set, covered, mix, slices, split_words, whole_windows, window_hashes,
)

_SYMBOLS = byte_set(b"#*$%&|<>")
_UPPER = byte_set(bytes(range(65, 91)))
_MARKS = byte_set(bytes(c for c in range(33, 127) if not chr(c).isalnum()))
_FEED = byte_set(b"\n")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")

#: What the learned conditions may test, as ratios that do not depend on a text's length.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_char": "n_marks / word_chars",
    "upper_per_char": "n_upper / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_word_share": "n_repeat_words / n_words",
    "words_per_line": "n_words / n_lines",
}


def _total(row: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(row, minlength=n).astype(np.int64)


def _sums(flags: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offset[1:]] - sums[offset[:-1]]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over every whole text: ``doc_id`` and the columns COUNTS.

    Words are separated by ASCII white space; ``word_chars`` are their characters and
    ``n_symbols`` those of ``#*$%&|<>``. ``n_lines`` are lines with a word and ``n_dup_lines``
    those equal to an earlier one. ``n_repeat_words`` are words inside a run of three words
    that occurs at least twice in the text. ``n_upper`` counts A-Z, ``n_marks`` ASCII
    punctuation. Null and empty texts count zero. Rows map to rows; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            words = split_words(batch.column("text"))
            spans = SpanHash(words.data)
            salt = mix(words.row.astype(np.uint64) + np.uint64(1))
            runs = window_hashes(spans.of(words.start, words.end), 3)
            whole = np.flatnonzero(whole_windows(words.row, 3))
            _, which, times = np.unique(runs[whole] ^ salt[whole], return_inverse=True, return_counts=True)
            repeated = covered(whole[times[which] > 1], 3, len(words.row))

            lines = split_words(batch.column("text"), _FEED)
            in_line = np.searchsorted(lines.start, words.start, side="right") - 1
            used = np.unique(in_line)
            keys = spans.of(lines.start[used], lines.end[used]) ^ mix(lines.row[used].astype(np.uint64) + np.uint64(1))
            _, firsts = np.unique(keys, return_index=True)
            line_count = _total(lines.row[used], n)

            data = words.data
            columns = {
                "n_words": _total(words.row, n),
                "word_chars": _sums(((data & 0xC0) != 0x80), words.offset) - _sums((data == 32) | ((data >= 9) & (data <= 13)), words.offset),
                "n_symbols": _sums(_SYMBOLS[data], words.offset),
                "n_dup_lines": line_count - _total(lines.row[used][firsts], n),
                "n_repeat_words": _total(words.row[repeated], n),
                "n_lines": line_count,
                "n_upper": _sums(_UPPER[data], words.offset),
                "n_marks": _sums(_MARKS[data], words.offset),
            }
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(columns[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS]
            )

    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(count, ", ".join(["doc_id bigint", *(f"{c} bigint" for c in COUNTS)]))


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.threshold if self.above else x[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: dict[str, np.ndarray]) -> np.ndarray:
    n = len(next(iter(x.values())))
    return reduce(np.logical_and, (c.holds(x) for c in rule), np.ones(n, bool))


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and (inside & ~bad).any():
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for name, values in x.items():
            own = values[inside]
            cuts = np.unique(np.quantile(own, np.linspace(0, 1, 65)))
            for cut in (cuts[1:] + cuts[:-1]) / 2:
                for above in (True, False):
                    hit = own > cut if above else own <= cut
                    p, n = (hit & bad[inside]).sum(), (hit & ~bad[inside]).sum()
                    if p and (g := p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))) > gain:
                        best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(x)
    return rule


def _prune(rule: Rule, x: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """Drop last conditions that do not help on rows the rule was not grown on."""

    def worth(r: Rule) -> float:
        hit = _covers(r, x)
        return ((hit & bad).sum() + 1) / (hit.sum() + 2)

    options = [rule[: k + 1] for k in range(len(rule))]
    best = max(options, key=worth)
    return best, worth(best)


def learn_rules(
    labelled: DataFrame, good_col: str, max_rows: int = 20_000, min_precision: float = 0.85,
    max_rules: int = 12, max_conditions: int = 3,
) -> list[Rule]:
    """An ordered list of threshold conjunctions that describe the documents labelled bad (0).

    ``labelled`` has the columns of ``text_statistics`` with a key ``doc_id`` and a 0/1 label.
    Sequential covering: grow a rule on two thirds of the rows, prune it on the rest, take out
    what it covers, and go on until a rule falls under ``min_precision``. At most ``max_rows``
    labelled rows, chosen by a hash of the id, are used for fitting. Rows with a null label or
    no words are not used; without bad or good rows there are no rules.
    """
    values = [F.expr(value).cast("double").alias(name) for name, value in FEATURES.items()]
    rows = labelled.where((F.col("n_words") > 0) & F.col(good_col).isNotNull())
    rows = rows.select("doc_id", F.col(good_col).cast("int").alias("good"), *values)
    rows = sample_rows(rows, "doc_id", max_rows).toPandas()
    x = {name: rows[name].to_numpy(float) for name in FEATURES}
    bad = rows["good"].to_numpy() == 0
    held = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < max_rules:
        train, check = {k: v[~held] for k, v in x.items()}, {k: v[held] for k, v in x.items()}
        if not bad[~held].any() or bad[~held].all():
            break
        rule, worth = _prune(_grow(train, bad[~held], max_conditions), check, bad[held]) if len(bad) else ((), 0)
        if not rule or worth < min_precision:
            break
        rules.append(rule)
        left = ~_covers(rule, x)
        x, bad, held = {k: v[left] for k, v in x.items()}, bad[left], held[left]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The rules as one conditional expression: false for the first that holds, else true."""
    out = None
    for rule in rules:
        test = reduce(lambda a, b: a & b, (c.column() for c in rule))
        out = F.when(test, F.lit(False)) if out is None else out.when(test, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def apply_rules(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed`` (under 50 words, or over half of the words repeated) and ``kept``."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(verdict(rules))
    )
