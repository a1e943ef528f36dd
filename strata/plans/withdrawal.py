"""Taking one faulty load back out of a warehouse that has since merged others."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from strata.plans.history import HistoryState
from strata.plans.snowflake import CurrentView

#: Histories merged again are numbered from here, one block per withdrawn load, apart from the usual ones.
BLOCK = 100_000


class WithdrawnView(CurrentView):
    """The warehouse as if the load of ``load_ts`` had never arrived.

    Every history goes back to its state before that load, and only the later loads are merged
    again, from there. The usual history is not touched and stays readable. Entities without
    the load keep their history as it is. Every merge is committed, so a restart goes on after the last.
    """

    def __init__(self, wh, load_ts: dt.datetime):
        super().__init__(wh)
        self.load_ts = load_ts
        with ThreadPoolExecutor(max_workers=len(wh.entities())) as pool:
            self.states = dict(zip(wh.entities(), pool.map(self._without, wh.entities())))

    def _without(self, name: str) -> HistoryState:
        loads, states = self.wh.load_times(name), self.wh.history_states(name)
        if self.load_ts not in loads:
            return states[-1]
        at, history = loads.index(self.load_ts), self.wh.history(name)
        state = states[at]
        for k, t in enumerate(loads[at + 1 :], start=1):
            state = history.apply(state, self.wh.staged(name, t), t, version=(at + 1) * BLOCK + k)
        return state

    def _state(self, name: str) -> HistoryState:
        return self.states[name]
