"""Operational history layer: every extract load merged into type 2 histories.

Each merged load writes one immutable table, partitioned by ``_part``:

* ``closed``: the versions this load closed (for version 0, the legacy
  closed versions), never rewritten afterwards;
* ``open``: the open versions after the load.

What the load did to a key stands in the row of its version (the audit trail).

The history after load ``k`` is the ``closed`` parts of loads ``0..k`` plus
the ``open`` part of load ``k``, so a load costs work proportional to the
open rows and the snapshot, never to the whole history. The load's counts
are collected with ``observe`` during that single write. Each merged load is
committed in the store's log with its own table and the version it was merged
into, so records stay small however many loads there are. A restart resumes
after the last committed load, and a load is never appended twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.text import is_blank
from strata.functions.time import ntz
from strata.operators.history import (
    CHANGED,
    CLOSED_PART,
    DELETED,
    END_OF_TIME,
    FROM,
    KEY,
    NEW,
    OPEN_PART,
    PART,
    SK,
    TO,
    UNCHANGED,
    as_merge_output,
    merge_schema,
    merge_snapshot,
)
from strata.plans.catalog import history_comment, with_comments
from strata.plans.entities import Entity
from strata.plans.store import TableRef, TableStore

log = logging.getLogger("strata.history")

_TS = "%Y-%m-%d %H:%M:%S.%f"


def _ts(value: dt.datetime | None) -> str | None:
    return value.strftime(_TS) if value is not None else None


def _parse_ts(value: str | None) -> dt.datetime | None:
    return dt.datetime.strptime(value, _TS) if value else None


@dataclass
class HistoryState:
    """Committed state of one entity's history after ``version`` loads.

    ``table`` is what the last load wrote; ``closed`` are the folders of all
    versions closed so far, one for each load that closed any."""

    version: int
    load_ts: dt.datetime | None
    table: TableRef
    closed: list[str] = field(default_factory=list)
    next_key: int = 1
    watermark: dt.datetime | None = None
    stats: dict[str, int] = field(default_factory=dict)


class EntityHistory:
    """The history of one entity inside a ``TableStore``.

    ``on_duplicate`` decides what a business key staged twice in one load
    does: ``"last"`` keeps its last row by file and row number, ``"error"``
    refuses the load.
    """

    def __init__(
        self,
        store: TableStore,
        entity: Entity,
        initial: DataFrame | None = None,
        *,
        prefix: str = "history",
        on_duplicate: str = "last",
    ):
        if on_duplicate not in ("last", "error"):
            raise ValueError("on_duplicate must be 'last' or 'error'")
        self.on_duplicate = on_duplicate
        self.store = store
        self.entity = entity
        self.spec = entity.spec
        self.initial = initial
        self.prefix = prefix

    def _step(self, version: int) -> str:
        return f"{self.prefix}-{self.entity.name}-{version:06d}"

    def _write(self, rows: DataFrame) -> TableRef:
        comment = history_comment(self.entity.name)
        return self.store.write(with_comments(rows), f"{self.prefix}/{self.entity.name}", (PART,), comment)

    # -- state ------------------------------------------------------------------
    def state(self, version: int) -> HistoryState | None:
        last = rec = self.store.committed(self._step(version))
        if not last:
            return None
        closed = []
        while rec:
            if rec["closes"]:
                closed.append(self._closed_folder(rec["table"]["path"]))
            rec = self.store.committed(self._step(rec["base"])) if rec["base"] is not None else None
        return HistoryState(
            version=int(last["version"]),
            load_ts=_parse_ts(last["load_ts"]),
            table=TableRef.from_record(last["table"]),
            closed=closed[::-1],
            next_key=int(last["next_key"]),
            watermark=_parse_ts(last["watermark"]),
            stats={k: int(v) for k, v in last["stats"].items()},
        )

    @staticmethod
    def _closed_folder(table_path: str) -> str:
        return f"{table_path}/{PART}={CLOSED_PART}"

    def _commit(self, state: HistoryState, base: HistoryState | None, closes: bool) -> HistoryState:
        """Publish ``state``, which was merged into ``base`` and closed versions if ``closes``."""
        state.closed = [*(base.closed if base else ()), *([self._closed_folder(state.table.path)] if closes else ())]
        self.store.commit(self._step(state.version), {
            "version": state.version,
            "load_ts": _ts(state.load_ts),
            "base": base.version if base else None,
            "table": state.table.to_record(),
            "closes": closes,
            "next_key": state.next_key,
            "watermark": _ts(state.watermark),
            "stats": state.stats,
        })
        return state

    def start(self, staged_schema) -> HistoryState:
        """Version 0: the legacy history if there is one, else empty."""
        existing = self.state(0)
        if existing:
            return existing
        spark = self.store.spark
        if self.initial is None:
            empty = spark.createDataFrame([], merge_schema(self.spec, staged_schema))
            state = HistoryState(version=0, load_ts=None, table=self._write(empty))
            closes = False
        else:
            legacy = as_merge_output(self.initial, self.spec)
            bounds = Observation()
            legacy = legacy.observe(
                bounds,
                F.max(SK).alias("max_sk"),
                F.max(FROM).alias("max_from"),
                F.max(F.when(F.col(TO) < ntz(END_OF_TIME), F.col(TO))).alias("max_to"),
                F.count_if(F.col(PART) == F.lit(CLOSED_PART)).alias("closed_rows"),
            )
            ref = self._write(legacy)
            b = bounds.get
            marks = [x for x in (b.get("max_from"), b.get("max_to")) if x is not None]
            state = HistoryState(
                version=0,
                load_ts=None,
                table=ref,
                next_key=int(b.get("max_sk") or 0) + 1,
                watermark=max(marks) if marks else None,
            )
            closes = bool(b.get("closed_rows"))
        return self._commit(state, None, closes)

    def _part(self, ref: TableRef, part: str) -> DataFrame:
        return self.store.read(ref).where(F.col(PART) == F.lit(part))

    def open_rows(self, state: HistoryState) -> DataFrame:
        """Open versions after ``state``, with the hidden key column."""
        return self._part(state.table, OPEN_PART).select(*self.spec.history_columns, KEY)

    def versions(self, state: HistoryState) -> DataFrame:
        """Every version after ``state``, with the hidden key column."""
        rows = self.open_rows(state)
        if not state.closed:
            return rows
        # All closed parts are read in one scan.
        return rows.unionByName(self.store.spark.read.schema(rows.schema).parquet(*state.closed))

    def actions(self, state: HistoryState) -> DataFrame:
        """What the load of ``state`` did to each key: _bkey, action, changed_columns."""
        return self.store.read(state.table).where(F.col("action").isNotNull()).select(KEY, "action", "changed_columns")

    def changes(self, state: HistoryState) -> DataFrame:
        """The versions that the load of ``state`` opened or closed."""
        opened = self.open_rows(state)
        if state.load_ts is None:
            return opened.where(F.lit(False))
        closed = self._part(state.table, CLOSED_PART).select(opened.columns)
        return opened.where(F.col(FROM) == ntz(state.load_ts)).unionByName(closed)

    # -- merging ----------------------------------------------------------------
    def apply(
        self, state: HistoryState, staged: DataFrame, load_ts: dt.datetime, version: int | None = None
    ) -> HistoryState:
        """Merge one snapshot and commit the resulting version (by default the
        version after ``state``; a caller that merges onto an earlier state
        passes a later, unused version number)."""
        if state.watermark is not None and load_ts < state.watermark:
            raise ValueError(
                f"{self.entity.name}: load time {load_ts} is earlier than the stored history ({state.watermark})"
            )
        version = state.version + 1 if version is None else version
        done = self.state(version)
        if done:
            return done
        staged = staged.select(*self.spec.columns, *self.spec.order_cols)
        # The staged profile is observed inside a shuffle map stage and only
        # feeds the load log: a map stage re-run after a lost executor could
        # count it twice. What the state depends on (the action counts and
        # the largest surrogate key) is observed on the written rows, in
        # result tasks, which Spark counts exactly once.
        profile_obs, out_obs = Observation(), Observation()
        profile = [F.count(F.lit(1)).alias("rows")]
        for k in self.spec.keys:
            profile.append(F.count_if(is_blank(k)).alias(f"blank:{k}"))
            profile.append(F.count_if(F.col(k).isNull()).alias(f"null:{k}"))
        merged = merge_snapshot(
            self.open_rows(state),
            staged,
            self.spec,
            load_ts,
            state.next_key,
            staged_metrics=(profile_obs, profile),
        )
        action = F.col("action")
        merged = merged.observe(
            out_obs,
            *[F.count_if(action == F.lit(a)).alias(a) for a in (NEW, CHANGED, DELETED, UNCHANGED)],
            F.count_if(F.col(PART) == F.lit(OPEN_PART)).alias("open_rows"),
            F.count_if(F.col(PART) == F.lit(CLOSED_PART)).alias("closed_rows"),
            F.max(F.when(F.col(PART) == F.lit(OPEN_PART), F.col(SK))).alias("max_sk"),
        )
        ref = self._write(merged)
        counts = out_obs.get
        # Spark leaves an empty snapshot out of the join, and then observes nothing.
        prof = profile_obs.get if any(counts[a] for a in (NEW, CHANGED, UNCHANGED)) else defaultdict(int)
        stats = {
            "staged_rows": int(prof["rows"]),
            "new_keys": int(counts[NEW]),
            "changed_keys": int(counts[CHANGED]),
            "deleted_keys": int(counts[DELETED]),
            "unchanged_keys": int(counts[UNCHANGED]),
            "open_rows": int(counts["open_rows"]),
        }
        self._log_profile(load_ts, prof, stats)
        expected_open = stats["new_keys"] + stats["changed_keys"] + stats["unchanged_keys"]
        if stats["open_rows"] != expected_open:
            # Open versions must match the keys one to one; the version stays unpublished.
            raise ValueError(f"{self.entity.name} @ {load_ts}: {stats['open_rows']} open versions "
                             f"for {expected_open} keys")
        if self.on_duplicate == "error":
            surplus = staged.count() - stats["new_keys"] - stats["changed_keys"] - stats["unchanged_keys"]
            if surplus:
                # The written version is left uncommitted, so the history stays as it was.
                raise ValueError(f"{self.entity.name} @ {load_ts}: {surplus} staged rows repeat a business key")
        max_sk = counts.get("max_sk")
        new_state = HistoryState(
            version=version,
            load_ts=load_ts,
            table=ref,
            next_key=max(state.next_key, int(max_sk) + 1 if max_sk is not None else 0),
            watermark=max(x for x in (state.watermark, load_ts) if x is not None),
            stats=stats,
        )
        return self._commit(new_state, state, bool(counts["closed_rows"]))

    def _log_profile(self, load_ts, profile: dict, stats: dict[str, int]) -> None:
        who = f"{self.entity.name} @ {load_ts}"
        for k in self.spec.keys:
            blank, null = profile[f"blank:{k}"], profile[f"null:{k}"]
            if blank or null:
                log.warning("%s: key column %s has %d blank and %d NULL values", who, k, blank, null)
        distinct_keys = stats["new_keys"] + stats["changed_keys"] + stats["unchanged_keys"]
        surplus = int(profile["rows"]) - distinct_keys
        if surplus:
            log.warning("%s: %d staged rows repeat a business key; the last row of each key wins", who, surplus)
        if stats["open_rows"] != int(profile["rows"]):
            log.warning("%s: %d open versions for %d staged rows", who, stats["open_rows"], profile["rows"])
        log.info("%s: %s", who, stats)


def history_output(df: DataFrame, entity: Entity) -> DataFrame:
    """Public view of a history table: without the hidden key column."""
    return df.select(*entity.spec.history_columns)


__all__ = ["EntityHistory", "HistoryState", "history_output", "KEY"]
