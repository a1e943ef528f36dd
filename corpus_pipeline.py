"""From raw documents to packed token rows.

Every stage takes the documents that the one before it left, and passes them on
with the same columns; the last returns rows of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontamination import drop_leaks
from strata.llm.jobs import held_out, tokenizer_path
from strata.llm.mixing import in_mixed_order, mix_sources
from strata.llm.packing import pack_tokens
from strata.llm.simhash import drop_near_duplicates
from strata.llm.tables import keep, table
from strata.llm.toxicity import drop_toxic, learn_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier learned from the toxicity labels rejects."""
    return drop_toxic(docs, learn_toxicity(docs, table(spark, folder, "labels").where(~held_out())))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat small sources up to twice and lay all documents out in blocks of the same mixture."""
    return in_mixed_order(mix_sources(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in rows of one length."""
    return pack_tokens(docs, tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the written result of the last."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
