"""Starting and waiting on groups of streaming queries."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Run every available message, then stop (batch-like runs and tests).
AVAILABLE_NOW = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments of ``DataStreamWriter.trigger``;
    ``None`` keeps Spark's default (next batch as soon as the last ends)."""
    return writer.trigger(**trigger) if trigger else writer


def _stop_and_report(queries: Sequence[StreamingQuery]) -> None:
    """Stop what still runs; raise the first failure."""
    for q in queries:
        if q.isActive:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.1) -> None:
    """Wait until every query ends; when one fails, stop the others and raise its failure."""
    try:
        while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
            time.sleep(poll_seconds)
    finally:
        _stop_and_report(queries)


def await_any_then_stop(queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Block until any query stops, then stop the others; re-raise a failure."""
    try:
        while all(q.isActive for q in queries):
            time.sleep(poll_seconds)
    finally:
        _stop_and_report(queries)
