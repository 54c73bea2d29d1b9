"""Helpers to run a streaming job to the end of its available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append", fmt: str | None = None, path: str | None = None,
                  options: dict[str, str] | None = None, continuous: bool = False):
    """Start ``df`` with ``foreachBatch(handler)`` or a file sink and wait for it.

    By default the query processes everything available and stops
    (``availableNow``); with ``continuous=True`` it keeps running and the
    started query is returned instead.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format(fmt).options(**(options or {})).option("path", path)
    if continuous:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
