"""Benchmark passages in documents, found by spaced seeds.

A seed hashes the words at the 1-positions of a fixed mask and ignores the
others, so a passage is found although some of its words were replaced. Seeds
of all texts are joined with those of the benchmark; around each hit the words
themselves are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import small_side, stored
from shopflow.llm.words import word_windows, words

# Masks for items of at least so many words. Together they hit every window of an item
# in which up to a quarter of the words, rounded down, were replaced.
MASKS = {16: ("111011", "1001111", "1110000101"), 8: ("11011", "1111", "1100011"), 5: ("111", "1101")}


def _seeds(texts: DataFrame, masks: dict[int, tuple[str, ...]], *keep: str, length: str | None = None) -> DataFrame:
    """``keep``, ``pos``, ``span`` and ``seed`` for each word position and mask that the text fills.

    With ``length``, the column of a text's number of words, only the masks for this length count.
    """
    seeds = []
    for least in masks:
        longer = [other for other in masks if other > least]
        fits = F.lit(True) if length is None else F.col(length).between(least, min(longer) - 1 if longer else 1 << 31)
        for mask in masks[least]:
            ones = (f"w{at}" for at, bit in enumerate(mask) if bit == "1")
            seeds.append(F.when(fits & F.col(f"w{len(mask) - 1}").isNotNull(), F.struct(
                F.xxhash64(F.lit(mask), *ones).alias("seed"), F.lit(len(mask)).alias("span"))))
    windows = word_windows(texts, max(len(mask) for some in masks.values() for mask in some), *keep)
    return windows.select(*keep, "pos", F.explode(F.array(*seeds)).alias("_s")).where("_s is not null").select(*keep, "pos", "_s.*")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, masks: dict[int, tuple[str, ...]] = MASKS,
                            window: int = 16, same: float = 0.75) -> DataFrame:
    """Passages that ``docs`` (``doc_id``, ``text``) share with ``benchmark`` (``item_id``, ``text``).

    One row per document and benchmark item: ``first_word`` and ``last_word`` of
    the found windows in the document, and ``similarity``, the largest share of
    equal words in one. A window has ``window`` words of the item (all, if it
    has fewer) and counts from a share of ``same`` equal words. ``masks`` are given
    by the least number of words of their items; items with fewer words than all of
    them are too short to be evidence and are never found.

    Rows without an id and null or empty texts have no passages; repeated rows
    count once; other columns are ignored.
    """
    items = stored(benchmark.where(F.col("item_id").isNotNull())
                   .select("item_id", words(F.col("text")).alias("words")).distinct()
                   .withColumn("item", F.xxhash64("item_id", "words"))
                   .withColumn("length", F.size("words")), "benchmark-words")
    # Documents are only searched with masks that some item needs.
    kind = F.coalesce(*(F.when(F.col("length") >= least, least) for least in sorted(masks, reverse=True)))
    needed = {row.kind for row in items.select(kind.alias("kind")).distinct().collect()} - {None} or {max(masks)}
    used = {least: masks[least] for least in needed}
    seeds = stored(_seeds(items.where(F.col("length") >= min(masks)), masks, "item", "length", length="length")
                   .withColumnRenamed("pos", "at"), "benchmark-seeds")
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    split = texts.select("doc_id", words(F.col("text")).alias("words"))
    # All windows of the item that hold the hit are compared.
    first, last = F.col("at") + F.col("span") - window, F.least(F.col("at"), F.col("length") - window)
    begins = F.sequence(F.greatest(F.lit(0), first).cast("int"), F.greatest(F.lit(0), last).cast("int"))
    hits = (_seeds(split, used, "doc_id").drop("span").join(small_side(seeds), "seed")
            .groupBy("doc_id", "item", (F.col("pos") - F.col("at")).cast("int").alias("start"))
            .agg(F.array_distinct(F.flatten(F.collect_set(begins))).alias("begins")))
    hits = stored(hits.join(small_side(items, 100_000), "item")
                  .groupBy("doc_id")
                  .agg(F.collect_list(F.struct("item_id", "start", "begins", F.col("words").alias("item_words")))
                       .alias("hits")), "benchmark-hits")
    # Only documents with hits are split into words a second time.
    compared = (texts.join(small_side(hits, 100_000), "doc_id")
                .select("doc_id", "hits", words(F.col("text")).alias("words"))
                .select("doc_id", F.explode(F.expr(f"""
                    flatten(transform(hits, h -> transform(h.begins, b -> named_struct(
                        'item_id', h.item_id,
                        'first_word', greatest(h.start + b, 0),
                        'last_word', least(h.start + b + least({window}, size(h.item_words)), size(words)) - 1,
                        'similarity', size(filter(sequence(b, b + least({window}, size(h.item_words)) - 1),
                            i -> h.start + i >= 0 and get(words, h.start + i) = h.item_words[i]))
                            / least({window}, size(h.item_words))))))""")).alias("found"))
                .select("doc_id", "found.*"))
    return (compared.where(F.col("similarity") >= same).groupBy("doc_id", "item_id")
            .agg(F.min("first_word").cast("long").alias("first_word"), F.max("last_word").cast("long").alias("last_word"),
                 F.max("similarity").alias("similarity")))
