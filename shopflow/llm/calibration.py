"""Isotonic calibration of classifier scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1000


def _bin(score: Column) -> Column:
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * BINS).cast("int")


def fit_isotonic(scored: DataFrame, weight: float = 1.0) -> list[float]:
    """A probability for each of ``BINS`` + 1 score bins that never falls as the score rises.

    ``scored`` has ``score`` (read as 0 to 1) and ``label`` (0 or 1); it is summed
    per bin in Spark. Each bin starts with ``weight`` rows of the bin's own score, spread
    over all bins, so that few labels don't give certainty and bins without labels have a value.
    """
    found = {row.bin: (row.rows, row.hits) for row in scored.groupBy(_bin(F.col("score")).alias("bin")).agg(
        F.count("label").alias("rows"), F.sum("label").alias("hits")).where("rows > 0").collect()}
    blocks: list[list[float]] = []  # hits, rows, bins
    for at in range(BINS + 1):
        rows, hits = found.get(at, (0, 0))
        blocks.append([hits + weight / BINS * at / BINS, rows + weight / BINS, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [hits / rows for hits, rows, bins in blocks for _ in range(int(bins))]


def calibrated(score: Column, levels: list[float]) -> Column:
    """The probability that :func:`fit_isotonic` found for the bin of ``score``."""
    return F.get(F.lit(levels), _bin(score))
