"""Allow and block rules for URLs, by host and path.

Every URL is expanded into the expressions that a rule about it could have: its
host or a parent domain, with a beginning of its path. Expressions and rules
meet in an equi-join on short hash prefixes; their full digests are compared
after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_BYTES = 4


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains if the URL's
    path starts with the rule's. Of several, the one with the longest host and path wins, then
    the longer host; of equal rules with both verdicts, ``block``. Without a rule the verdict is
    ``default``. A null URL, or one without ``://``, has an empty host and path, which only a
    rule without a host fits. Null parts of rules are empty. Repeated rows stay; other columns
    are ignored.

    Each distinct host and path is judged once, however many pages share it.
    """
    rules = rules.select(
        F.translate(F.coalesce("host", F.lit("")), _CAPITALS, _SMALL).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("rule", F.concat("host", "path"))
    full = _digest(F.concat_ws("\n", "host", "path"))
    known = rules.select(F.substring(full, 1, PREFIX_BYTES).alias("short"), full.alias("full"), "rule", "verdict",
                         F.length("host").alias("host_length"))
    # Paths are cut only where some rule's path ends; lengths are few, whatever the number of rules.
    lengths = F.array(*[F.lit(r[0]) for r in rules.select(F.length("path")).distinct().collect()] or [F.lit(0)])

    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = F.split("host", "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = F.array_distinct(F.concat(hosts, F.array(F.lit(""))))
    paths = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = (
        urls.select("host", "path").distinct()
        .withColumn("h", F.explode(hosts)).withColumn("p", F.explode(paths))
        .withColumn("full", _digest(F.concat_ws("\n", "h", "p")))
        .select("host", "path", "full", F.substring("full", 1, PREFIX_BYTES).alias("short"))
    )
    fits = keys.join(known, (keys["short"] == known["short"]) & (keys["full"] == known["full"]))
    rank = F.struct(F.length("rule"), "host_length")
    best = fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
