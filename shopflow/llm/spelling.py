"""Spelling variants: frequent words and the rarer ones that differ by one letter.

Two words that differ by one inserted, deleted or replaced letter share the first
or the last half of the asked word. So each half is matched exactly and the search
goes on across the other one, where it allows one error. It runs in an FM-index:
the words that go on with the letters read so far are a range of suffix ranks, and
each further letter narrows it with two binary searches.

The vocabulary is kept in both directions, sorted and cut into blocks of some
thousand words. Each block has an index of its own, and a word is only looked up in
the blocks whose range holds words with its exact half. No task needs the whole
vocabulary.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.session import ship_code

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A key starts with its direction, which every search has to match.
FORWARD, BACKWARD = "f", "b"
_LAST = "\U0010FFFF"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters in ``docs`` (``doc_id``, ``text``), with A-Z lowered; null texts have none."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1)))
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


class WordIndex:
    """FM-index over distinct words without NUL, each between two delimiters.

    The indexed text holds the words backwards, so that a search reads them forwards.
    """

    def __init__(self, words: list[str]):
        text = ("\0".join(words) + "\0")[::-1]
        self.letters, symbols = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_inverse=True)
        size = self.size = len(symbols)
        # Ranks of all rotations by their first 1, 2, 4, ... letters, until all differ.
        rank, ahead = symbols, 1
        while rank.max() < size - 1:
            rank = np.unique(rank * size + np.roll(rank, -ahead), return_inverse=True)[1]
            ahead *= 2
        order = np.argsort(rank)
        self.before = symbols[order - 1]  # the letter before each rotation
        self.places = np.sort(self.before * size + np.arange(size))
        self.word_of = (len(words) - np.cumsum(symbols == 0))[order]

    def _narrow(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ranks after one more letter; unknown letters (-1) leave none."""
        at = letter * self.size
        return np.searchsorted(self.places, at + low), np.searchsorted(self.places, at + high)

    def _next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters, without the delimiter, that can follow in each range: the range's number and the letter."""
        kinds, width = len(self.letters), high - low
        wide, narrow = np.flatnonzero(width > kinds), np.flatnonzero(width <= kinds)
        size = width[narrow]
        rows = np.repeat(low[narrow] - np.cumsum(size) + size, size) + np.arange(size.sum())
        found = np.unique(np.append(np.repeat(narrow, size) * kinds + self.before[rows],
                                    (wide[:, None] * kinds + np.arange(kinds)).ravel()))
        found = found[found % kinds > 0]
        return found // kinds, found % kinds

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in ``words`` and in the index that differ by one letter after the first ``exact`` letters."""
        length = np.array([*map(len, words)])
        first = np.cumsum(length) - length
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        text = np.append(np.where(self.letters[at] == codes, at, -1), -1)

        def go_on(asked, low, high, letter):
            low, high = self._narrow(low, high, letter)
            return np.array([asked, low, high])[:, low < high]

        # States are columns: the asked word and its range of ranks, before and after the one error.
        right = go_on(np.arange(len(words)), np.zeros_like(length), np.full_like(length, self.size), 0)
        wrong, found = np.empty((3, 0), np.int64), []
        for place in range(length.max(initial=0) + 1):
            asked, low, high = free = right[:, exact[right[0]] <= place]
            of, letter = self._next_letters(low, high)
            branch = np.array([asked[of], *self._narrow(low[of], high[of], letter)])
            wrong = np.hstack([wrong, branch])  # one letter more
            ends = length[wrong[0]] == place
            found.append(go_on(*wrong[:, ends], 0)[:2])
            wrong, unread = wrong[:, ~ends], length[asked] > place
            replaced = unread[of] & (letter != text[first[branch[0]] + place])
            wrong = np.hstack([go_on(*wrong, text[first[wrong[0]] + place]), branch[:, replaced], free[:, unread]])
            right = right[:, length[right[0]] > place]
            right = go_on(*right, text[first[right[0]] + place])
        asked, row = np.hstack(found)
        pairs = np.unique(asked * len(self.word_of) + self.word_of[row])
        return pairs // len(self.word_of), pairs % len(self.word_of)


def _search_block(words: pd.DataFrame, asked: pd.DataFrame, at_once: int = 20_000) -> Iterator[pd.DataFrame]:
    """Near words within one block for all words that are looked up in it."""
    plain = lambda keys: [key[1:] if key[0] == FORWARD else key[:0:-1] for key in keys]
    index = WordIndex(words.key.tolist()) if len(words) and len(asked) else None
    for start in range(0, len(asked) if index else 0, at_once):
        some = asked.iloc[start:start + at_once]
        of, near = index.near(some.key.tolist(), some.exact.to_numpy())
        yield pd.DataFrame({"word": plain(some.key.iloc[of]), "near": plain(words.key.iloc[near]),
                            "near_n": words.n.to_numpy()[near]})


def near_words(vocabulary: DataFrame, block_words: int = 20_000) -> DataFrame:
    """``word``, ``near``, ``near_n`` for all pairs of a stored ``vocabulary`` (``word``, ``n``) that differ by one letter.

    Words are distinct, have two letters or more and no NUL. ``near_n`` is the near word's ``n``.
    """
    ship_code(vocabulary.sparkSession)
    half = F.floor(F.length("word") / 2)
    key = lambda direction, word, exact: F.struct(F.concat(F.lit(direction), word).alias("key"),
                                                  (exact + 1).cast("int").alias("exact"))
    both = F.inline(F.array(key(FORWARD, F.col("word"), half), key(BACKWARD, F.reverse("word"), F.length("word") - half)))
    blocks = -(-2 * vocabulary.count() // block_words)
    dealt = stored(vocabulary.select("n", both).repartitionByRange(max(blocks, 1), "key")
                   .withColumn("block", F.spark_partition_id()), "word-blocks")
    # One word for each block.
    starts = sorted(tuple(row) for row in dealt.groupBy("block").agg(F.min("key")).collect())
    numbers, lowest = [block for block, _ in starts], [word for _, word in starts]

    @F.pandas_udf("array<int>")
    def holding(exact_part: pd.Series) -> pd.Series:
        return exact_part.map(lambda part: numbers[max(bisect_right(lowest, part) - 1, 0):bisect_right(lowest, part + _LAST)])

    asked = dealt.select("key", "exact", F.explode(holding(F.expr("substring(key, 1, exact)"))).alias("block"))

    def search(words: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"word": [], "near": [], "near_n": []}), *_search_block(words, some)])

    return dealt.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(
        search, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for rows of ``word`` and ``form``.

    Each round doubles the number of steps taken. A form is at least twice as
    frequent as its word, so there are few steps and no cycles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = found.select("word", "root")
        if found.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Each frequent word of ``words`` (``word``, one row per occurrence) with the word it is a variant of.

    Words of at least ``min_length`` (two or more) letters that occur ``min_count``
    times take part; all others, nulls among them, are left out. Of the words that
    differ from a word by one letter the most frequent is its ``form`` (of equally
    frequent ones the first in code-point order) if it occurs at least twice as
    often. ``root`` is the last form reached from form to form, or the word itself.
    ``n``, ``form_n``: occurrences; ``n_near``: number of words one letter away.
    """
    vocabulary = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "vocabulary")
    nearest = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= 2 * F.col("n")
    known = stored(vocabulary.join(nearest, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
