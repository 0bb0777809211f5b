"""Keyed state and timers for missed-heartbeat alarms. Timestamps are in microseconds and timers in milliseconds.

Spark first loads a stateful processor in a helper process that cannot access the files shipped with the job. This
module therefore imports nothing from daymark and is pickled by value.
"""

import sys
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAISED, CLEARED = "raised", "cleared"
LOG_ENTRY_SCHEMA = {
    "signal": "string",
    "source": "string",
    "change": "string",
    "last_seen": "bigint",
    "changed_at": "bigint",
}


class HeartbeatMonitor(StatefulProcessor):
    """Raise and clear alarms based on the ``first`` and ``last`` timestamps in each key's time windows.

    Windows must arrive in order across batches. Timers do not raise alarms due at or after ``until``.
    """

    def __init__(
        self, timeouts: Mapping[str, int], window_micros: int, until: float
    ) -> None:
        self._allowed = timeouts
        self._slice = window_micros
        self._until = until

    def init(self, handle: StatefulProcessorHandle) -> None:
        """Initialize the per-key state."""
        self._timers = handle
        self._state = handle.getValueState(
            "watch", "last_seen bigint, is_raised boolean"
        )

    def _timer(self, signal: str, last_seen: int) -> int:
        """Return the end of the window in which the timeout expires. Any record that could reset it arrives by then."""
        return (
            (max(last_seen + self._allowed[signal], 0) // self._slice + 1)
            * self._slice
            // 1_000
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator:
        """Clear any active alarm, log heartbeat gaps that start and end within the batch, and reset the timer."""
        signal, entries = key[0], []
        last_seen, is_raised = self._state.get() or (None, False)
        if last_seen is not None and not is_raised:
            self._timers.deleteTimer(self._timer(signal, last_seen))
        windows = pd.concat(rows)
        for first_ts, last_ts in sorted(
            zip(windows["first"].tolist(), windows["last"].tolist())
        ):
            if last_seen is not None and first_ts > (
                alarm_at := last_seen + self._allowed[signal]
            ):
                if not is_raised:
                    entries.append((*key, RAISED, last_seen, alarm_at))
                entries.append((*key, CLEARED, last_seen, first_ts))
            last_seen, is_raised = last_ts, False
        self._state.update((last_seen, False))
        self._timers.registerTimer(self._timer(signal, last_seen))
        if entries:
            yield pd.DataFrame(entries, columns=list(LOG_ENTRY_SCHEMA))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator:
        """Raise an alarm for a key whose heartbeat has timed out."""
        last_seen, _is_raised = self._state.get()
        if (alarm_at := last_seen + self._allowed[key[0]]) < self._until:
            self._state.update((last_seen, True))
            yield pd.DataFrame(
                [(*key, RAISED, last_seen, alarm_at)], columns=list(LOG_ENTRY_SCHEMA)
            )
