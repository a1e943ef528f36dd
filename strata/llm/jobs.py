"""The corpus operators applied to the tables of a folder, as ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chat import format_conversations, masked_text, parse
from strata.llm.decontamination import find_leaks
from strata.llm.line_dedup import dedup_lines
from strata.llm.manifest import build_manifest, digest, fold, siblings
from strata.llm.mixing import mix_sources
from strata.llm.packing import pack_tokens
from strata.llm.quality import apply_rules, learn_rules, text_statistics
from strata.llm.sharding import shard_layout
from strata.llm.simhash import near_duplicates
from strata.llm.substring_dedup import dedup_substrings
from strata.llm.tables import keep, table
from strata.llm.toxicity import Model, learn_toxicity, score_toxicity
from strata.llm.url_filters import judge_urls
from strata.llm.whitening import whiten

#: Host, path and verdict of the rules for the crawl.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
TOXIC_SCORE = 0.7
TOKENIZER = "byte_bpe_50k.tiktoken"


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 20 words and more from all documents; digests of what remains."""
    out = dedup_substrings(table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return pack_tokens(table(spark, folder, "documents"), tokenizer_path())


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read back turns and learned text from the result."""
    out = format_conversations(turns).withColumn("read", parse(F.col("formatted")))
    learned = masked_text(F.col("formatted"), F.col("loss_spans"))
    flat = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by URL_RULES."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by fixed limits and by rules learned from the quality labels."""
    stats = keep(text_statistics(table(spark, folder, "documents")), "text-statistics")
    rules = learn_rules(stats.join(table(spark, folder, "labels").select("doc_id", "quality"), "doc_id"), "quality")
    judged = apply_rules(stats, rules)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The reading order of a mixed corpus in which no source is read more than twice."""
    return mix_sources(table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the number of edits."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    out = near_duplicates(table(spark, folder, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that five or more documents share; digests of what remains."""
    out = dedup_lines(table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id"):
    """A third of the ids, by checksum, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> Model:
    return learn_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out labels."""
    scores = score_toxicity(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their first 32 principal components, with unit variance."""
    out = whiten(table(spark, folder, "embeddings"))
    return out.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 16, by its id alone, and what a 17th would take over."""
    out = shard_layout(table(spark, folder, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def merkle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One digest for all documents, grouped by language, and a proof for each, tested by tampering.

    In a third of the documents, by checksum of the id, the text is presented in lower case, and the
    proof must fail wherever that changes it.
    """
    upper = "".join(map(chr, range(65, 91)))
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", upper, upper.lower()))
    other = ["doc_id", "source", "lang", "n_chars"]
    rows = table(spark, folder, "documents").select(
        "doc_id", "lang", digest(*other, "text").alias("leaf"), digest(*other, F.coalesce(tampered, "text")).alias("presented")
    )
    out = build_manifest(rows, "lang", "doc_id", "leaf").withColumn("folded_root", fold("presented", "proof"))
    return out.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings("proof"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
