"""The warehouse: extracts -> staging -> type 2 history -> snowflake.

A ``Warehouse`` binds one folder of extract tables to one ``TableStore``.
Layers are built on demand, in dependency order, and every finished step is
committed, so asking for a layer twice (or after a restart) reuses what is
already written. ``warehouse_for`` keeps one warehouse per session and
source folder, so the queries of one session share the layers they need.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import ntz
from strata.operators.history import CURRENT
from strata.plans.entities import (
    ENTITIES,
    PRODUCTS,
    Entity,
    read_extract,
    read_product_history,
)
from strata.plans.history import EntityHistory, HistoryState, history_output
from strata.plans.store import TableStore
from strata.session import new_work_root


class Warehouse:
    """``until`` limits the warehouse to the loads up to that time."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None, until: dt.datetime | None = None):
        self.spark = spark
        self.until = until
        self.source_dir = source_dir
        self.store = TableStore(spark, root or new_work_root(spark, "warehouse"))
        self._loads: dict[str, list[dt.datetime]] = {}
        self._final: dict[str, HistoryState] = {}
        self._lock = threading.RLock()
        self._entity_locks = {name: threading.RLock() for name in ENTITIES}

    # -- inputs -----------------------------------------------------------------
    def entity(self, name: str) -> Entity:
        return ENTITIES[name]

    def entities(self) -> list[str]:
        return list(ENTITIES)

    def look_again(self) -> None:
        """Forget which loads the extracts hold, so that new ones are seen."""
        self._loads.clear()
        self._final.clear()

    def extract(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.source_dir, ENTITIES[name])

    def legacy_products(self) -> DataFrame:
        return read_product_history(self.spark, self.source_dir)

    def load_times(self, name: str) -> list[dt.datetime]:
        """The distinct load times of an extract, ascending (one row per load)."""
        if name not in self._loads:
            rows = self.extract(name).select("load_ts").distinct().orderBy("load_ts").collect()
            self._loads[name] = [r["load_ts"] for r in rows if self.until is None or r["load_ts"] <= self.until]
        return self._loads[name]

    def staged(self, name: str, load_ts: dt.datetime) -> DataFrame:
        return self.extract(name).where(F.col("load_ts") == ntz(load_ts))

    def last_staged(self, name: str) -> DataFrame:
        """The rows of the last load, none if there is no load yet."""
        times = self.load_times(name)
        return self.staged(name, times[-1]) if times else self.extract(name).limit(0)

    # -- history ----------------------------------------------------------------
    def history(self, name: str) -> EntityHistory:
        initial = self.legacy_products() if name == PRODUCTS.name else None
        return EntityHistory(self.store, ENTITIES[name], initial)

    def history_states(self, name: str) -> list[HistoryState]:
        """State after each load, merging what is not merged yet."""
        with self._entity_locks[name]:
            hist = self.history(name)
            schema = self.extract(name).schema
            state = hist.start(schema)
            states = [state]
            for t in self.load_times(name):
                state = hist.apply(state, self.staged(name, t), t)
                states.append(state)
            self._final[name] = state
            return states

    def final_state(self, name: str) -> HistoryState:
        with self._entity_locks[name]:
            if name not in self._final:
                self.history_states(name)
            return self._final[name]

    def versions(self, name: str, *, with_key: bool = False) -> DataFrame:
        """Every version of every row after all loads."""
        df = self.history(name).versions(self.final_state(name))
        return df if with_key else history_output(df, ENTITIES[name])

    def current(self, name: str, *, with_key: bool = False) -> DataFrame:
        """Open versions after all loads (``is_current`` true)."""
        df = self.history(name).open_rows(self.final_state(name)).where(F.col(CURRENT))
        return df if with_key else history_output(df, ENTITIES[name])

    def merge_all(self) -> None:
        """Merge every entity; entities are independent, so their Spark jobs
        are submitted from parallel threads and share the cluster."""
        with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
            list(pool.map(self.final_state, ENTITIES))

    # -- snowflake --------------------------------------------------------------
    def snowflake(self):
        """The published snowflake tables of the merged loads (built and checked on first use)."""
        from strata.plans.snowflake import build_snowflake

        with self._lock:
            self.merge_all()
            return build_snowflake(self)


_REGISTRY: dict[str, Warehouse] = {}
_REGISTRY_LOCK = threading.Lock()


def warehouse_for(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """The session's warehouse over ``source_dir`` (extracts are immutable
    snapshots, so layers built from them stay valid for the session). Without
    ``root`` a different session gets a warehouse of its own; with it, the
    layers stored there are taken up again."""
    key = f"{source_dir.rstrip('/')} {root or ''}"
    with _REGISTRY_LOCK:
        wh = _REGISTRY.get(key)
        if wh is None or wh.spark is not spark:
            wh = Warehouse(spark, source_dir, root)
            _REGISTRY[key] = wh
        return wh


def forget_warehouses() -> None:
    """Drop the per-session registry so the next query builds from scratch."""
    with _REGISTRY_LOCK:
        _REGISTRY.clear()
