"""Toxic texts by gradient-boosted trees over dense features.

The features are densities of insults, how close they stand to the second
person, capitals, punctuation and disguised spellings. The insults are a short
list, extended by words that labelled toxic texts use far more than others.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.calibration import calibrated, fit_isotonic
from shopflow.llm.storage import small_side, stored
from shopflow.llm.words import words
from shopflow.session import ship_code

INSULTS = ("idiot", "moron", "stupid", "loser", "trash", "scum", "clown", "pathetic", "worthless", "disgusting",
           "dumb", "imbecile", "garbage", "vermin", "freak")
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein tu toi ton vous votre tú te usted".encode().split())
FEATURES = ("insults", "insult_share", "distinct_insults", "near_second_person", "capitals", "exclamations", "marks",
            "disguised", "length")
_TO_SPACE = bytes(x if chr(x).isalnum() or x > 127 else 32 for x in range(256))
_PLAIN = bytes.maketrans(b"013457@$!", b"oieastasi")
# A word that goes on after a digit or mark: its beginning is read once only.
_DISGUISED = re.compile(rb"(?<![^\s])[a-z]++[0-9@$!*._-]++[a-z][a-z0-9@$!*._-]*+")


def toxic_features(text: bytes, lexicon: frozenset[bytes]) -> list[float]:
    """The numbers named in ``FEATURES`` of a whole UTF-8 text; all 0 if it has no words."""
    lower = text.lower()
    found = lower.translate(_TO_SPACE).split()
    if not found:
        return [0.0] * len(FEATURES)
    n = len(found)
    at = [i for i, word in enumerate(found) if word in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(found[max(0, i - 3):i + 4]) for i in at)
    disguised = 0
    for match in _DISGUISED.finditer(lower):
        plain = match[0].translate(_PLAIN, b"*._-")
        disguised += plain in lexicon
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=128)
    return [np.log1p(len(at)), len(at) / n, len({found[i] for i in at}), near / n, count[65:91].sum() / len(text),
            count[33] / n, count[33:48].sum() / n, np.log1p(disguised), np.log1p(n)]


def features_of(text: Column, lexicon: frozenset[bytes]) -> Column:
    """The ``FEATURES`` of each text as an array; null counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([toxic_features(text or b"", lexicon) for text in texts.to_pylist()], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text.cast("binary"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, min_texts: int = 5) -> frozenset[bytes]:
    """``INSULTS`` and all words that mark toxic texts among those with a label.

    A word is added if at least ``min_texts`` toxic texts have it and it is 20
    times as frequent there as elsewhere. The number is fixed, so that insults of
    a rare language are learnt as soon as enough of its texts have a label.
    """
    texts = docs.select("doc_id", "text").join(small_side(labels), "doc_id").select("label", words(F.col("text")).alias("words"))
    sizes = labels.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    used = (texts.select("label", F.explode(F.array_distinct("words")).alias("word"))
            .groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other")))
    learnt = used.where((F.col("toxic") >= min_texts)
                        & (F.col("toxic") * (sizes[1] + 1) >= 20.0 * (sizes[0] + 1) * (F.col("other") + 1))).collect()
    return frozenset(word.encode() for word in [*INSULTS, *(row.word for row in learnt)])


def score_toxicity(docs: DataFrame, labels: DataFrame, trees: int = 20, depth: int = 3, seed: int = 7) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that a text is toxic, for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label`` (1: toxic). Three in four
    labelled rows train the trees, the others calibrate them. Null labels are left out; with fewer than two
    classes of labels every text scores their mean (0 without labels). Null and empty texts have features of 0.
    Repeated rows and rows without an id are scored like all others; other columns are ignored.
    """
    ship_code(docs.sparkSession)
    labels = stored(labels.where("label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label")),
                    "toxic-labels")
    lexicon = learn_lexicon(docs, labels)
    features = stored(docs.select("doc_id", features_of(F.col("text"), lexicon).alias("features")), "toxic-features")
    as_vector = lambda df: df.withColumn("features", array_to_vector("features"))
    rows = stored(features.join(labels, "doc_id"), "toxic-rows")
    calibration = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(4)) == 0
    classes = rows.where(~calibration).agg(F.min("label"), F.max("label"), F.mean("label")).first()
    if classes[0] == classes[1]:
        return features.select("doc_id", F.lit(float(classes[2] or 0)).alias("score"))
    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(
        as_vector(rows.where(~calibration)))
    raw = vector_to_array("probability")[1]
    levels = fit_isotonic(model.transform(as_vector(rows.where(calibration))).select(raw.alias("score"), "label"))
    return model.transform(as_vector(features)).select("doc_id", calibrated(raw, levels).alias("score"))
