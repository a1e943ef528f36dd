"""Names within a few typing errors of each other, without comparing every two.

If two names differ by at most two characters, both can be shortened to the same
text by leaving out at most two characters each. So every known name is indexed
under all its shortened forms, and a name is looked up under its own. What meets
is compared by its true distance.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from strata.functions.text import strip

#: The rule above also holds for the beginnings of two names, so only these of longer ones are indexed.
INDEXED_CHARS = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=INDEXED_CHARS + 1)
def _tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base, and every two places of a text of n characters."""
    steps = np.full(n, _BASE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64), *np.triu_indices(n, 1)


def shortened_forms(text: str, edits: int) -> np.ndarray:
    """Hashes of the text and of all texts that leave out up to ``edits`` (0 to 2) characters."""
    chars = np.frombuffer(text[:INDEXED_CHARS].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    powers, i, j = _tables(len(chars))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((chars + np.uint64(1)) * powers, dtype=np.uint64)])
    forms = [sums[-1:]]
    if edits > 0:  # what follows a gap moves up by one place
        forms.append(sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE)
    if edits > 1:
        forms.append(sums[i] + ((sums[j] - sums[i + 1]) + (sums[-1] - sums[j + 1]) * _INVERSE) * _INVERSE)
    return np.unique(np.concatenate(forms).view(np.int64))


@F.pandas_udf(ArrayType(LongType()))
def _forms(names: pd.Series, edits: pd.Series) -> pd.Series:
    return pd.Series([None if n is None else shortened_forms(n, e) for n, e in zip(names, edits)], dtype=object)


def forms(name: Column | str, edits: int) -> Column:
    """The hashes under which a name within ``edits`` (at most 2) characters can be met; null for null."""
    if edits not in (0, 1, 2):
        raise ValueError("edits must be 0, 1 or 2")
    return _forms(name, F.lit(edits))


def plain(c: Column | str) -> Column:
    """A name without surrounding white space, in lower case."""
    return F.lower(strip(c))


def nearest_names(names: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """``name, match, distance``: for each name the known ones at the smallest distance, all of them.

    Both tables have distinct texts in a column ``name``. The distance is the fewest characters to
    insert, delete or replace. Names with no known one within ``max_edits`` have no row.

    A name has hundreds of forms, which size estimates do not foresee, so the forms are always joined
    by a shuffle: a broadcast would gather all of them on the driver.
    """
    index = known.select(F.col("name").alias("match"), F.explode(forms("name", max_edits)).alias("form"))
    asked = names.select("name", F.explode(forms("name", max_edits)).alias("form"))
    pairs = asked.join(index.hint("merge"), "form").where(F.abs(F.length("name") - F.length("match")) <= max_edits)
    near = pairs.select("name", "match").distinct().withColumn("distance", F.levenshtein("name", "match", max_edits))
    near = near.where("distance >= 0").withColumn("best", F.min("distance").over(Window.partitionBy("name")))
    return near.where("distance = best").drop("best")


def suggest_members(rows: DataFrame, members: DataFrame, column: str, max_edits: int = 2) -> DataFrame:
    """The intended members for values of ``column`` that no member has.

    Returns ``unmatched_name, suggestion, distance, n_rows``: every value that rows carry and that
    equals no member's, exactly as stored, with the members nearest to it when case and surrounding
    white space are ignored, each once, or with nulls; ``n_rows`` rows carry the value.
    """
    known = members.select(F.col(column).alias("suggestion")).where("suggestion IS NOT NULL").distinct()
    carried = rows.groupBy(F.col(column).alias("unmatched_name")).agg(F.count("*").alias("n_rows"))
    unmatched = (
        carried.where("unmatched_name IS NOT NULL")
        .join(known, F.col("unmatched_name") == F.col("suggestion"), "left_anti").withColumn("name", plain("unmatched_name"))
    )
    known = known.withColumn("match", plain("suggestion"))
    near = nearest_names(unmatched.select("name").distinct(), known.select(F.col("match").alias("name")).distinct(), max_edits)
    return unmatched.join(near.join(known, "match"), "name", "left").select("unmatched_name", "suggestion", "distance", "n_rows")
