"""Toxicity scores from many weak voters.

Words and word beginnings that are typical of toxic documents become voters.
A generative label model estimates how reliable each voter is and how strongly
voters repeat each other, and turns votes into label probabilities. A linear
classifier trained on those probabilities then scores any text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import keep, sample_rows
from strata.llm.words import SpanHash, Words, byte_set, slices, split_words

_OUTSIDE = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))
_WORD = re.compile("[^" + re.escape("".join(chr(c) for c in range(128) if not chr(c).isalnum())) + "]+")
#: Lengths in characters of the word beginnings that can become pattern voters.
STEMS = (4, 5, 6, 7)
#: Least share of toxic documents among those that a voter fires on.
MIN_PRECISION = 0.7
#: Correlations from which two voters may share their evidence; the labels for learning decide which.
SHARED = (0.1, 0.2, 0.3, 0.5)
#: Terms that a task counts before it hands the counts on.
MAX_TERMS = 100_000
#: How often an annotation is taken to be right.
ANNOTATOR = 0.95


class Model(NamedTuple):
    """``voters`` are words, or beginnings of words written with a final ``*``. With a ``%``
    after that, a voter only fires if at least one in a hundred words of the text fits."""

    voters: list[str]
    weights: np.ndarray
    bias: float


def _terms(text: str | None) -> set[str]:
    words = _WORD.findall((text or "").lower())
    stems = Counter(w[:k] + "*" for w in words for k in STEMS if len(w) >= k)
    return {*words, *stems, *(stem + "%" for stem, n in stems.items() if 100 * n >= len(words))}


def _mine(sample: DataFrame, max_voters: int, min_gain: float) -> list[str]:
    """Terms that occur in far more toxic documents than chance explains, best first.

    Of a word and its beginnings, one is left out if another finds more toxic and no more
    clean documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            terms = list(seen[0].keys() | seen[1].keys())
            columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)]
            for c in seen:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen[toxic].update(_terms(text.as_py()))
                if len(seen[0]) + len(seen[1]) > MAX_TERMS:
                    yield counted()
        yield counted()

    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return []
    share = size[1] / (size[0] + size[1])
    counts = sample.select("text", "toxic").mapInArrow(count, "term string, clean bigint, toxic bigint")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n, hit = F.col("clean") + F.col("toxic"), F.col("toxic")
    gain = 2 * (
        hit * F.log(hit / (n * share))
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0)
    )
    best = counts.where((hit >= 3) & (hit >= MIN_PRECISION * (n + 1))).withColumn("gain", gain).where(F.col("gain") > min_gain)
    voters: dict[str, tuple[int, int]] = {}
    for r in best.orderBy(F.desc("gain"), F.desc(F.length("term")), "term").limit(10 * max_voters).collect():
        word = r["term"].rstrip("*%")
        if len(voters) < max_voters and not any(
            toxic >= r["toxic"] and clean <= r["clean"] and (word.startswith(v.rstrip("*%")) or v.startswith(word))
            for v, (toxic, clean) in voters.items()
        ):
            voters[r["term"]] = (r["toxic"], r["clean"])
    return list(voters)


def _stem_ends(words: Words, chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Words with at least so many characters, and the byte at which those characters end."""
    begins = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    end = begins[np.minimum(np.searchsorted(begins, words.start) + chars, len(begins) - 1)]
    long = np.flatnonzero(end <= words.end)
    return long, end[long]


class _Votes:
    """Counts how often each voter fires, over whole batches of texts."""

    def __init__(self, voters: list[str]) -> None:
        self.tables, self.often = [], np.array([v.endswith("%") for v in voters], bool)
        voters = [v.removesuffix("%") for v in voters]
        for chars in (0, *STEMS):
            own = [(v.rstrip("*"), i) for i, v in enumerate(voters) if (len(v) - 1 if v.endswith("*") else 0) == chars]
            if own:
                words = split_words(pa.array([v for v, _ in own], pa.large_string()), byte_set(b""))
                keys = SpanHash(words.data).of(words.start, words.end)
                order = np.argsort(keys)
                self.tables.append((chars, keys[order], np.array([i for _, i in own])[order]))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: hits of each voter, all hits, and hits per hundred words, on a log scale."""
        words = split_words(pc.utf8_lower(pc.fill_null(texts, "")), _OUTSIDE)
        spans, rows, voters = SpanHash(words.data), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for chars, keys, index in self.tables:
            which, end = _stem_ends(words, chars) if chars else (np.arange(len(words.row)), words.end)
            found = spans.of(words.start[which], end)
            at = np.searchsorted(keys, found)
            at[at == len(keys)] = 0
            hit = keys[at] == found
            rows.append(words.row[which[hit]])
            voters.append(index[at[hit]])
        n, m, length = len(texts), len(self.often), np.bincount(words.row, minlength=len(texts))
        counts = np.bincount(np.concatenate(rows) * m + np.concatenate(voters), minlength=n * m).reshape(n, m)
        counts[(100 * counts < length[:, None]) & self.often] = 0
        total = counts.sum(axis=1)
        return np.column_stack(
            [np.minimum(np.log1p(counts), 1.5), np.log1p(total), np.log1p(100 * total / np.maximum(length, 20))]
        )


def _posterior(votes: np.ndarray, gold: np.ndarray, shared: float, steps: int = 30) -> np.ndarray:
    """Probability of toxic per document under a generative model of the votes.

    Given the true label, each voter fires with a rate of its own, and the annotation is right
    with probability ANNOTATOR. Rates and labels are estimated in turn. Voters that still fire
    together within a label share their evidence: each counts by one over the sum of its
    correlations.
    """
    votes = votes.astype(float)
    annotation = np.log(ANNOTATOR / (1 - ANNOTATOR)) * (2 * gold - 1)
    label = np.where(gold == 1, ANNOTATOR, 1 - ANNOTATOR)
    for _ in range(steps):
        p1 = (label @ votes + 0.1) / (label.sum() + 1)
        p0 = ((1 - label) @ votes + 0.1) / ((1 - label).sum() + 1)
        rest = votes - np.outer(label, p1) - np.outer(1 - label, p0)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        together = (rest.T @ rest) / len(rest) / np.outer(spread, spread)
        weight = 1 / np.where(together > shared, together, 0).sum(axis=1).clip(1)
        odds = votes @ (weight * np.log(p1 / p0)) + (1 - votes) @ (weight * np.log((1 - p1) / (1 - p0)))
        prior = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        label = 1 / (1 + np.exp(-np.clip(odds + annotation + np.log(prior / (1 - prior)), -30, 30)))
    return label


def _fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on label probabilities by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _choose_shared(x: np.ndarray, votes: np.ndarray, gold: np.ndarray, folds: int = 3) -> float:
    """The correlation of SHARED whose classifiers best predict the annotations of rows left out."""
    fold = np.arange(len(gold)) % folds
    loss = []
    for shared in SHARED:
        total = 0.0
        for k in range(folds):
            own, rest = fold != k, fold == k
            weights, bias = _fit_linear(x[own], _posterior(votes[own], gold[own], shared, 10))
            total += np.logaddexp(0, (1 - 2 * gold[rest]) * (x[rest] @ weights + bias)).sum()
        loss.append(total)
    return SHARED[int(np.argmin(loss))]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = 8_000, max_voters: int = 300, min_gain: float = 16.0,
) -> Model:
    """Fit voters, label model and classifier on documents with a 0/1 label.

    At most ``max_rows`` labelled ids, chosen by a hash, are used, each with one text. A term becomes a
    voter if the likelihood ratio of its documents' labels exceeds ``min_gain``. Rows with null
    labels are not used; if only one label occurs, every text scores by that label's share.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    chosen = sample_rows(known, "id", max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").groupBy("id", "toxic").agg(F.min("text").alias("text"))
    sample = keep(sample, "labelled-texts")
    voters = _mine(sample, max_voters, min_gain)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Votes(voters)
        for batch in slices(batches):
            x = finder.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("toxic"), pa.array([r.tobytes() for r in x.astype(np.float32)], pa.binary())],
                ["id", "toxic", "x"],
            )

    votes = sample.select(F.col("id").cast("bigint"), "toxic", "text").mapInArrow(vote, "id bigint, toxic int, x binary")
    rows = votes.orderBy("id", "x").toPandas()
    width = len(voters) + 2
    if not len(rows):
        return Model([], np.zeros(2), -3.0)
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, width).astype(float)
    votes, gold = x[:, : len(voters)] > 0, rows["toxic"].to_numpy()
    label = _posterior(votes, gold, _choose_shared(x, votes, gold) if voters else SHARED[0])
    return Model(voters, *_fit_linear(x, label))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: the probability that each whole text is toxic, from 0 to 1.

    Null and empty texts score like a text without any hit. Rows map to rows; other columns
    are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Votes(model.voters)
        for batch in slices(batches):
            x = finder.features(batch.column("text"))
            p = 1 / (1 + np.exp(-np.clip(x @ model.weights + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p, pa.float64())], ["doc_id", "score"])

    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(score, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, rows and columns unchanged."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Votes(model.voters)
        cut = np.log(threshold / (1 - threshold))
        for batch in slices(batches, text_col):
            x = finder.features(batch.column(text_col))
            yield batch.filter(pa.array(x @ model.weights + model.bias < cut))

    return docs.mapInArrow(clean, docs.schema)
