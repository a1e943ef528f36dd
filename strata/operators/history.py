"""Type 2 history (SCD2) over full snapshots, as pure DataFrame functions.

A history table holds every version of every entity row:
``surrogate_key``, the entity columns, ``effective_from``, ``effective_to``
(``END_OF_TIME`` while open), ``is_current`` and a hidden column with the
normalised business key. Applying a snapshot taken at time ``t``:

=============  ===============  ==========  ===========================  =======================
In snapshot    Open in history  Attributes  Open version                 New version
=============  ===============  ==========  ===========================  =======================
yes            no               -           -                            ``[t, END)``, current
yes            yes              equal       kept, with its old spelling  -
yes            yes              differ      closed at ``t``              ``[t, END)``, current
no             yes              -           closed at ``t``              -
=============  ===============  ==========  ===========================  =======================

Matching uses the normalised key (``composite_key``); equality is the
tolerant comparison (``tolerant_equal``) column by column, because a
tolerance is not transitive and cannot be replaced by a row hash. A key
staged several times is judged by its last row in source order. A key with
several open versions is judged against the latest one and the others close
at ``t``.

Physically: open versions and staged rows are shuffled together once, by the start
of the key, and sorted once by the whole key, where one window classifies every key.
Rows whose keys start alike, such as the lines of an order, share most values and pack
well side by side. Whole rows are never sorted before the shuffle, which would spill
them to disk when a source file is large. Closed history is never read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from strata.functions.text import EMPTY_PART, composite_key, key_part, tolerant_equal
from strata.functions.time import ntz

END_OF_TIME = dt.datetime(9999, 12, 31, 0, 0, 0)
KEY = "_bkey"
SK = "surrogate_key"
FROM, TO, CURRENT = "effective_from", "effective_to", "is_current"

NEW, CHANGED, UNCHANGED, DELETED = "new", "changed", "unchanged", "deleted"

_RANK = "__open_rank"
_STG = "__staged"
_OPEN = "__open"
_START = "__key_start"
_STORED = "__stored"
_ROW = "__row"


@dataclass(frozen=True)
class HistorySpec:
    """Shape of one historised entity."""

    keys: list[str]
    columns: list[str]
    order_cols: list[str] = field(default_factory=lambda: ["file_name", "row_no"])

    @property
    def compare(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    @property
    def history_columns(self) -> list[str]:
        return [SK, *self.columns, FROM, TO, CURRENT]

    def validate(self, df: DataFrame, what: str) -> None:
        missing = [c for c in self.keys if c not in df.columns]
        if missing:
            raise KeyError(f"business key column(s) {missing} not found in {what}")


def end_of_time() -> Column:
    return ntz(END_OF_TIME)


def with_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Attach the normalised business key as the hidden ``_bkey`` column."""
    return df.withColumn(KEY, composite_key(keys))


def rank_open_versions(open_rows: DataFrame) -> DataFrame:
    """Rank the open versions of each key: 1 is the latest ``effective_from``,
    ties broken by the largest surrogate key; higher ranks are surplus."""
    w = Window.partitionBy(KEY).orderBy(F.col(FROM).desc(), F.col(SK).desc())
    return open_rows.withColumn(_RANK, F.row_number().over(w))


def latest_current_version(history: DataFrame, keys: list[str]) -> DataFrame:
    """One open row per normalised key (``is_current`` true, whatever the end
    date): the latest version, with ``surplus_open`` counting the others."""
    open_rows = with_key(history.where(F.col(CURRENT)), keys)
    ranked = rank_open_versions(open_rows).withColumn(
        "surplus_open", (F.count(F.lit(1)).over(Window.partitionBy(KEY)) - 1).cast("int")
    )
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)


def changed_columns(spec: HistorySpec) -> Column:
    """Comma-separated compared columns whose staged value differs (tolerantly)
    from the open version's, in column order; empty when none differ.

    The comparison is one lambda applied with ``zip_with`` over the two value
    arrays, so the plan holds a single copy of it however many columns an
    entity compares.
    """
    if not spec.compare:
        return F.lit("")
    identical = F.col(_STG) == F.col(_OPEN)
    staged = F.array(*[F.col(f"{_STG}.{c}").cast("string") for c in spec.compare])
    stored = F.array(*[F.col(f"{_OPEN}.{c}").cast("string") for c in spec.compare])
    names = F.array(*[F.lit(c) for c in spec.compare])
    equal = F.zip_with(staged, stored, lambda a, b: tolerant_equal(a, b))
    differing = F.zip_with(names, equal, lambda n, e: F.when(~e, n))
    # Most staged rows repeat their open version exactly; the code-generated
    # identity test spares them the interpreted per-column lambda.
    return F.when(identical, F.lit("")).otherwise(F.array_join(differing, ","))


def shuffle_by_key_start(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Bring rows whose business keys start alike together, and attach the whole key only then.

    The first column of the key decides; keys that leave it blank are spread by the whole key."""
    first = key_part(keys[0])
    start = F.xxhash64(F.when(first == F.lit(EMPTY_PART), composite_key(keys)).otherwise(first))
    return with_key(rows.withColumn(_START, start).repartition(_START), keys)


def diff_snapshot(open_rows: DataFrame, staged: DataFrame, spec: HistorySpec) -> DataFrame:
    """Match the open versions with the staged snapshot by the normalised key.

    The result has every open row (with its rank) and every staged key with the
    position (``spec.order_cols``) of its last row, an ``action`` for rank-1 or
    staged-only rows, and the changed column list. The entity columns of the two sides are packed into the struct
    columns ``__open`` and ``__staged``: wide rows pass through the sort as one
    value, which keeps the generated code small enough to be compiled.
    """
    spec.validate(staged, "the staged snapshot")
    others = [c for c in open_rows.columns if c not in (*spec.columns, KEY)]
    stored = open_rows.select(*others, *spec.columns, F.lit(True).alias(_STORED))
    both = stored.unionByName(staged.select(*spec.columns, *spec.order_cols), allowMissingColumns=True)
    packed = shuffle_by_key_start(both, spec.keys).select(
        _START, KEY, _STORED, *others, *spec.order_cols, F.struct(*spec.columns).alias(_ROW))
    # Within a key, the last staged row comes first and the latest open version leads the stored ones.
    is_stored = F.col(_STORED).isNotNull()
    latest_first = [F.col(c).desc() for c in (*spec.order_cols, FROM, SK)]
    ahead = Window.partitionBy(_START, KEY).orderBy(is_stored, *latest_first).rowsBetween(Window.unboundedPreceding, 0)
    matched = packed.select(
        "*",
        F.count(F.lit(1)).over(ahead).alias("__place"),
        F.count(_STORED).over(ahead).alias(_RANK),
        F.count(_STORED).over(ahead.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__versions"),
        F.first(_STORED).over(ahead).alias("__unstaged"),
        F.first(_ROW).over(ahead).alias(_STG),
        *[F.first(c).over(ahead).alias(f"__last_{c}") for c in spec.order_cols],
    )
    joined = matched.where(is_stored | ((F.col("__versions") == 0) & (F.col("__place") == 1))).select(
        KEY,
        *others,
        F.when(is_stored, F.col(_RANK)).alias(_RANK),
        F.when(is_stored, F.col(_ROW)).alias(_OPEN),
        F.when(F.col("__unstaged").isNull(), F.col(_STG)).alias(_STG),
        *[F.col(f"__last_{c}").alias(c) for c in spec.order_cols],
    )
    has_open = F.col(SK).isNotNull()
    has_staged = F.col(_STG).isNotNull()
    primary = (~has_open) | (F.col(_RANK) == 1)
    compared = joined.withColumn("changed_columns", F.when(primary & has_open & has_staged, changed_columns(spec)))
    action = (
        F.when(~primary, F.lit(None).cast("string"))
        .when(~has_open, F.lit(NEW))
        .when(~has_staged, F.lit(DELETED))
        .when(F.col("changed_columns") == F.lit(""), F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED))
    )
    return compared.withColumn("action", action)


# Kinds of rows in a merge output (the ``_part`` column).
PART = "_part"
OPEN_PART, CLOSED_PART = "open", "closed"


def before_file(staged: DataFrame, order_cols: list[str]) -> Column:
    """For a row with the columns ``order_cols`` (file, row number), the row
    positions taken by the earlier files of ``staged``.

    Surrogate keys of new versions are ``next_key + before_file + row_no - 1``
    where a file's width is its largest row number: unique and increasing by
    file then row number, computed without a global sort. Only these two columns
    are read, and one entry per source file is kept.
    """
    file_col, row_col = order_cols
    per_file = staged.groupBy(file_col).agg(F.max(row_col).cast("bigint").alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1))
    entries = per_file.select(F.struct(file_col, F.coalesce(before, F.lit(0))).alias("__entry"))
    offsets = entries.agg(F.map_from_entries(F.collect_list("__entry"))).scalar()
    return F.element_at(offsets, F.col(file_col))


def merge_snapshot(
    open_rows: DataFrame,
    staged: DataFrame,
    spec: HistorySpec,
    load_ts: dt.datetime,
    next_key: int,
    *,
    staged_metrics: tuple[Observation, list[Column]] | None = None,
) -> DataFrame:
    """Apply one full snapshot taken at ``load_ts`` to the open versions.

    The output holds every version the load touches, told apart by ``_part``:
    ``open`` (versions open after the load, kept or new) and ``closed``
    (versions this load closed). One version of each normalised key carries
    its ``action`` and ``changed_columns``: the open one, or the closed one of
    a deleted key. Only a changed key yields two rows, so the join is
    evaluated a single time and never kept.

    New versions get surrogate keys from ``next_key`` upwards in source order
    (file, then row number). ``staged_metrics`` (an observation and its
    aggregate expressions) is collected over the staged rows while the merge
    runs, at no extra pass.
    """
    observed = staged.observe(staged_metrics[0], *staged_metrics[1]) if staged_metrics else staged
    row_no = F.col(spec.order_cols[1])
    action = F.col("action")
    opens = F.coalesce(action.isin(NEW, CHANGED), F.lit(False))
    new_sk = F.when(opens, F.lit(next_key) + before_file(staged, spec.order_cols) + row_no - 1).cast("bigint")
    diff = diff_snapshot(open_rows, observed, spec).withColumn("__new_sk", new_sk)
    # A changed key has its old version and a fresh one, any other row of the join has one version.
    sides = F.when(action == CHANGED, F.array(F.lit(False), F.lit(True))).otherwise(F.array(opens))
    rows = diff.select("*", F.explode_outer(sides).alias("__fresh"))
    fresh = F.col("__fresh")
    closes = ~fresh & ((F.col(_RANK) > 1) | F.coalesce(action.isin(CHANGED, DELETED), F.lit(False)))
    audited = fresh | (action != CHANGED)
    t = ntz(load_ts)
    versions = rows.select(
        F.when(closes, F.lit(CLOSED_PART)).otherwise(F.lit(OPEN_PART)).alias(PART),
        F.when(fresh, F.col("__new_sk")).otherwise(F.col(SK)).alias(SK),
        F.when(fresh, F.col(_STG)).otherwise(F.col(_OPEN)).alias("__version"),
        F.when(fresh, t).otherwise(F.col(FROM)).alias(FROM),
        F.when(fresh, end_of_time()).when(closes, t).otherwise(F.col(TO)).alias(TO),
        F.when(fresh, F.lit(True)).when(closes, F.lit(False)).otherwise(F.col(CURRENT)).alias(CURRENT),
        KEY,
        F.when(audited, action).alias("action"),
        F.when(audited, F.col("changed_columns")).alias("changed_columns"),
    )
    return versions.select(PART, SK, "__version.*", FROM, TO, CURRENT, KEY, "action", "changed_columns")


def merge_schema(spec: HistorySpec, staged_schema) -> str:
    """DDL of a merge output table (see ``merge_snapshot``)."""
    fields = {f.name: f.dataType.simpleString() for f in staged_schema.fields}
    return ", ".join(
        [f"{PART} string", f"{SK} bigint"]
        + [f"`{c}` {fields[c]}" for c in spec.columns]
        + [f"{FROM} timestamp_ntz", f"{TO} timestamp_ntz", f"{CURRENT} boolean", f"{KEY} string",
           "action string", "changed_columns string"]
    )


def as_merge_output(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """An existing history in merge-output form: open rows (``is_current``)
    and closed rows, with the hidden key and empty audit columns."""
    keyed = with_key(history.select(*spec.history_columns), spec.keys)
    return keyed.select(
        F.when(F.col(CURRENT), F.lit(OPEN_PART)).otherwise(F.lit(CLOSED_PART)).alias(PART),
        *spec.history_columns,
        KEY,
        F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("string").alias("changed_columns"),
    )
