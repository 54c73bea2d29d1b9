"""Replay a captured topic into a folder as ordered files, to drive a stream in arrival order.

A file stream with ``maxFilesPerTrigger=1`` then sees the topic in the given
number of micro-batches, oldest first, the way a live topic would deliver it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay_in_order(df: DataFrame, order_col: str, path: str, batches: int) -> str:
    """Write ``df`` to ``path`` as ``batches`` files in ascending ``order_col`` ranges.

    Range bounds come from an approximate quantile sketch (a few numbers on the
    driver); files are written one after another so their modification times
    follow the order.
    """
    bounds = df.approxQuantile(order_col, [i / batches for i in range(1, batches)], 0.001)
    edges = [None, *sorted(set(bounds)), None]
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.col(order_col) > F.lit(lo))
        if hi is not None:
            part = part.where(F.col(order_col) <= F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(path)
    return path
