"""Text quality by kernel ridge regression over document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each text. Ridge regression on them needs only sums of products, which every
partition adds up for itself; isotonic calibration turns its output into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.calibration import calibrated, fit_isotonic
from shopflow.llm.storage import few_at_a_time, stored
from shopflow.session import ship_code

STATISTICS = ("length", "word_length", "distinct_words", "repeated_neighbours", "capitals", "digits", "marks",
              "symbols", "distinct_lines")
_MARKS = np.frombuffer(b".,;:'\"?()-", np.uint8)
_SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def text_statistics(text: bytes) -> list[float]:
    """The numbers named in ``STATISTICS`` of a whole UTF-8 text; all 0 if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, lines = len(words), text.split(b"\n")
    inside = max(1, len(text) - int(count[9:14].sum() + count[32]))
    return [np.log1p(n), inside / n, len(set(words)) / n ** 0.8, sum(map(eq, words, words[1:])) / n,
            count[65:91].sum() / inside, count[48:58].sum() / inside, count[_MARKS].sum() / inside,
            count[_SYMBOLS].sum() / inside, len(set(lines)) / len(lines)]


def _statistics(texts: Iterable[bytes | None]) -> np.ndarray:
    return np.array([text_statistics(text or b"") for text in texts], np.float64).reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; :meth:`score` works on any text column."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: list[float]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.deviation @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(waves), 1))])

    def raw(self, statistics: Column) -> Column:
        """Uncalibrated score of an array of statistics."""
        def run(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            return pa.array(self.features(values) @ self.weights)

        return F.arrow_udf(run, "double")(statistics)

    def score(self, text: Column) -> Column:
        """Probability of good quality, from 0 to 1; null and empty texts get the score of a text without words."""
        return calibrated(self.raw(statistics_of(text)), self.levels)


def statistics_of(text: Column) -> Column:
    """The ``STATISTICS`` of each text as an array; null counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(list(_statistics(few_at_a_time(texts))), pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text.cast("binary"))


def fit_quality(statistics: DataFrame, labels: DataFrame, waves: int = 128, width: float = 3.0,
                ridge: float = 1e-4, seed: int = 7) -> QualityModel:
    """Fit on ``statistics`` (``doc_id``, ``statistics``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Every labelled row is used: one in five for the calibration, the others for
    the regression. Null labels are left out. Without labels every text scores
    the middle of its raw score, near 0.
    """
    ship_code(statistics.sparkSession)
    rows = stored(statistics.join(labels.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label")),
                                  "doc_id").select("doc_id", "statistics", F.col("label").cast("double").alias("label")),
                  "quality-rows")
    calibration = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0
    spread = rows.agg(*(f(F.col("statistics")[i]) for f in (F.mean, F.stddev_pop) for i in range(len(STATISTICS)))).first()
    mean, deviation = np.array([x or 0.0 for x in spread]).reshape(2, -1)
    random = np.random.default_rng(seed)
    model = QualityModel(mean, np.where(deviation > 1e-9, deviation, 1.0),
                         random.normal(size=(len(STATISTICS), waves)) / width, random.uniform(0, 2 * np.pi, waves),
                         np.zeros(waves + 1), [])
    size = waves + 1

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                x = model.features(np.array(batch.column(0).to_pylist(), np.float64))
                total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    equations = np.zeros(size * (size + 1))
    for cell, value in (rows.where(~calibration).select("statistics", "label")
                        .mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()):
        equations[cell] = value
    equations = equations.reshape(size, size + 1)
    penalty = ridge * max(1.0, equations[-1, -2]) * np.eye(size)  # the constant feature counts the rows
    weights = np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])
    fitted = QualityModel(model.mean, model.deviation, model.directions, model.phases, weights, [])
    levels = fit_isotonic(rows.where(calibration).select(fitted.raw(F.col("statistics")).alias("score"), "label"))
    return QualityModel(model.mean, model.deviation, model.directions, model.phases, weights, levels)
