"""Mixing text sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised. The mixed corpus reads the
largest source once and the others as often as their weights ask.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import keep

#: A source's order is cut off within this share of the source.
STEPS = 1024
_SPACE = " \t\n\x0b\x0c\r"


def count_words(text: Column) -> Column:
    """Words between ASCII white space, the library's measure of a text's length in tokens."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).cast("bigint")


def _evaluate(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy of the weights, and the most repetitions of any source, for each exponent."""
    powers = [F.pow("share", F.lit(e)) for e in exponents]
    largest = F.max("share")
    row = shares.agg(
        *[F.sum(p) for p in powers], *[F.sum(p * F.log(p)) for p in powers], largest, F.min("share")
    ).first()
    k, out = len(exponents), []
    for i, e in enumerate(exponents):
        total, moment = row[i], row[k + i]
        out.append((math.log(total) - moment / total, (row[2 * k] / row[2 * k + 1]) ** (1 - e)))
    return out


def find_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The largest exponent whose weights reach ``entropy`` (in nats), or the smallest that
    repeats no source more than ``max_repeats`` times.

    ``shares`` has one positive ``share`` per source. Entropy and repetitions fall as the
    exponent grows, so it is bisected; each job halves the interval four times. A target out
    of reach gives the nearest end, 0 or 1.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    low, high = 0.0, 1.0

    def enough(result: tuple[float, float]) -> bool:
        return result[0] >= entropy if entropy is not None else result[1] > max_repeats

    ends = _evaluate(shares, [low, high])
    if not enough(ends[0]):
        return low
    if enough(ends[1]):
        return high
    for _ in range(5):
        inner = [low + (high - low) * i / 16 for i in range(1, 16)]
        results = _evaluate(shares, inner)
        last = sum(enough(r) for r in results)
        low, high = ([low, *inner, high])[last : last + 2]
    return low if entropy is not None else high


def mix_sources(
    docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", length_col: str | None = None,
    entropy: float | None = None, max_repeats: float | None = 2.0, block_tokens: int = 10_000_000, seed: int = 0,
) -> DataFrame:
    """Repeat and order the documents so that every block of the result has the target weights.

    Adds to the documents ``mix_tokens``, ``mix_epoch`` (0 for a document's first reading),
    ``mix_block`` and ``mix_order`` (the place in the block). Every document is read at least
    once. Each reading of a source is a permutation of its own; the last, partial one stops
    where the source's token budget is used up, to within 1/STEPS of the source. Each
    permutation is spread evenly over all blocks.

    A text's tokens are its words, or the number in ``length_col``, such as the tokens of a
    vocabulary, where words say little about a text's length. A null source is a source of its own.
    Sources without any token are read once. Repeated rows are read as often as they occur; a row
    without an id is placed by its text. Columns of the input named
    ``mix_...`` are replaced.
    """
    tokens = F.coalesce(F.col(length_col), F.lit(0)).cast("bigint") if length_col else count_words(F.col(text_col))
    key = F.coalesce(F.col(id_col), F.xxhash64(text_col).cast(docs.schema[id_col].dataType))
    names = [c for c in docs.columns if not c.startswith("mix_")]
    rows = docs.select(F.struct(*names).alias("doc"), F.struct(F.col(source_col).alias("s")).alias("source"),
                       tokens.alias("mix_tokens"), key.alias("id"))

    def place(epoch: Column) -> Column:
        """Where in a permutation of its source a document stands, from 0 to under 1."""
        return F.pmod(F.xxhash64("id", epoch, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)

    lengths = keep(rows.select("source", "id", "mix_tokens"), "document-lengths")
    sources = keep(lengths.groupBy("source").agg(F.sum("mix_tokens").alias("tokens")), "source-tokens")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.where("tokens > 0").select("source", (F.col("tokens") / float(max(total, 1))).alias("share"))
    exponent = find_exponent(shares, entropy, max_repeats) if total else 1.0
    largest = shares.agg(F.max("share")).first()[0] or 1.0
    targets = sources.join(shares, "source", "left").select(
        "source", "tokens", F.coalesce(F.pow(largest / F.col("share"), 1 - exponent), F.lit(1.0)).alias("repeats")
    )
    # As a written table its size is known: Spark broadcasts it while it is small, else it splits large sources.
    targets = keep(targets, "source-repeats")

    # The partial reading: how much of the permutation holds the budget that is left.
    whole = F.floor(F.col("repeats"))
    steps = (
        lengths.join(targets.where(F.col("repeats") > whole), "source")
        .groupBy("source", "tokens", "repeats", F.floor(place(whole) * STEPS).alias("step")).agg(F.sum("mix_tokens").alias("n"))
        .groupBy("source", "tokens", "repeats").agg(F.sort_array(F.collect_list(F.struct("step", "n"))).alias("steps"))
    )
    reach = F.aggregate(
        "steps", F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(0).cast("bigint").alias("end")),
        lambda acc, x: F.when(
            acc["sum"] + x["n"] <= (F.col("repeats") - whole) * F.col("tokens"),
            F.struct((acc["sum"] + x["n"]).alias("sum"), (x["step"] + 1).alias("end")),
        ).otherwise(F.struct(F.lit(1 << 62).cast("bigint").alias("sum"), acc["end"].alias("end"))),
    )["end"]
    cuts = steps.select("source", (reach / float(STEPS)).alias("part"))
    targets = keep(targets.join(cuts, "source", "left").select("source", "repeats", (whole + F.coalesce("part", F.lit(0.0))).alias("readings")), "source-targets")

    blocks = sources.join(targets, "source").agg(F.sum(F.col("tokens") * F.col("readings"))).first()[0] or 0
    n_blocks = max(1, round(blocks / block_tokens))
    epochs = F.sequence(F.lit(0).cast("bigint"), F.ceil("readings") - 1)
    placed = (
        rows.join(targets, "source").withColumn("mix_epoch", F.explode(epochs))
        .withColumn("at", F.col("mix_epoch") + place(F.col("mix_epoch"))).where("at < readings")
        .withColumn("at", F.col("at") / F.col("readings") * n_blocks)
    )
    return placed.select(
        "doc.*", "mix_tokens", "mix_epoch", F.floor("at").alias("mix_block"),
        F.xxhash64("id", "mix_epoch", F.lit(seed + 1)).alias("mix_order"),
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """Lay the mixed documents out block by block, in the order within each block."""
    return mixed.repartitionByRange("mix_block", "mix_order").sortWithinPartitions("mix_block", "mix_order")
