"""Word positions of whole texts as plain Spark rows.

A word is a run of digits, letters and characters outside ASCII, with A-Z
lowered. :func:`word_windows` gives one row per word position with the words
that follow it, built from shifted copies of one array, so that hashes over
several words run in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only characters outside ASCII whose lower case starts with an ASCII letter.
LOWERED_TO_ASCII = "İK"


def words(text: Column) -> Column:
    """The words of ``text`` in order; null and empty texts have none."""
    text = F.coalesce(text, F.lit(""))
    # These stay as they are: only A-Z are lowered into ASCII words.
    text = F.when(text.rlike(f"[{LOWERED_TO_ASCII}]"), F.translate(text, LOWERED_TO_ASCII, "ıĸ")).otherwise(text)
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def word_windows(df: DataFrame, span: int, *keep: str, words_column: str = "words") -> DataFrame:
    """One row per word position: the columns ``keep``, ``pos`` from 0, and words ``w0`` to ``w{span-1}``.

    Past the end of a text the words are null. One more row per text, with
    ``pos`` equal to its number of words, has null in all of them.
    """
    ended = df.select(*keep, F.concat(F.col(words_column), F.array(F.lit(None).cast("string"))).alias("_words"))
    shifted = [F.col("_words").alias("w0"),
               *(F.expr(f"slice(_words, {i + 1}, size(_words))").alias(f"w{i}") for i in range(1, span))]
    rows = ended.select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("pos", "_at"))
    names = rows.schema["_at"].dataType.names
    return rows.select(*keep, F.col("pos").cast("long").alias("pos"),
                       *(F.col("_at")[name].alias(f"w{i}") for i, name in enumerate(names)))
