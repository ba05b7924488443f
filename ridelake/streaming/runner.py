"""Running groups of streaming queries together."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql.streaming import StreamingQuery


@dataclass
class StreamGroup:
    """Streaming queries that succeed or fail together.

    A failure of any query stops all of them and is raised, so one sink
    cannot keep running while another has died unnoticed.
    """

    queries: list[StreamingQuery] = field(default_factory=list)

    def add(self, query: StreamingQuery) -> StreamingQuery:
        self.queries.append(query)
        return query

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()

    def _raise_failure(self) -> None:
        for q in self.queries:
            err = q.exception()
            if err is not None:
                self.stop()
                raise err

    def await_termination(self, timeout_seconds: float | None = None, poll_seconds: float = 0.5) -> bool:
        """Wait until every query ends; stop all and raise if one fails.

        Returns False if the timeout passed with queries still running.
        """
        deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
        while any(q.isActive for q in self.queries):
            self._raise_failure()
            if deadline is not None and time.monotonic() > deadline:
                return False
            time.sleep(poll_seconds)
        self._raise_failure()
        return True

    def process_all_available(self) -> None:
        """Block until every query has processed all input available now."""
        for q in self.queries:
            q.processAllAvailable()
        self._raise_failure()


def trigger_options(trigger: str | None) -> dict:
    """``None`` or ``"available_now"`` runs until caught up; else a processing interval."""
    if trigger is None or trigger == "available_now":
        return {"availableNow": True}
    return {"processingTime": trigger}
