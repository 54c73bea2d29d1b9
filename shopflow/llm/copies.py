"""Exact copies of texts, found in steps that leave less and less to compare.

Texts are equal when they are identical after every run of white space became one
space. They are grouped by length, those that share a length by a hash of their
first characters, and only what is still together after that is hashed whole. The
groups that are left after the second step are kept as a bitmap of fixed size, so
that the scan that hashes whole texts neither shuffles a text nor needs more
memory for a larger corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import join_groups, small_side, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Characters that the second step looks at.
START = 200
# Places of the bitmap: 16 MB in pages of 4 KB. Two groups in one place cost a needless hash, nothing else.
PLACES = 1 << 27


def one_space(text: Column) -> Column:
    """``text`` with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _place() -> Column:
    return F.pmod(F.xxhash64("length", "start"), F.lit(PLACES))


def _is_marked(bits: Column, position: Column) -> Column:
    """Whether ``position`` is set in a page of a bitmap; no page means it isn't."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def find_copies(docs: DataFrame, *keep: Column) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size`` and ``kept`` of every row of ``docs`` (``doc_id``, ``text``).

    ``keep_id`` is the smallest id among the rows with an equal text; that row is
    ``kept``. ``keep`` are named expressions over ``docs`` to return as well; they
    are computed in the last reading of the texts.

    A null text is an empty one. A row without an id is kept only if no row with
    an equal text has one. Rows that share an id and a text count each and are
    kept or dropped together. Other columns are ignored.
    """
    text = one_space(F.col("text"))
    facts = [F.length(text).alias("length"), F.xxhash64(F.substring(text, 1, START)).alias("start")]
    seen = stored(docs.select(*facts), "text-starts")
    same_length = stored(seen.groupBy("length").count().where("count > 1").select("length"), "text-lengths")
    same_start = (seen.join(small_side(same_length), "length", "left_semi")
                  .groupBy("length", "start").count().where("count > 1"))
    page, position = F.bitmap_bucket_number(_place()), F.bitmap_bit_position(_place())
    marks = stored(same_start.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(position).alias("bits")), "text-marks")

    names = [f"_{i}" for i in range(len(keep))]
    told = docs.select("doc_id", "text", *facts, *(column.alias(name) for column, name in zip(keep, names)))
    hashed = stored(told.join(F.broadcast(marks), page == F.col("page"), "left")
                    .select("doc_id", F.when(_is_marked(F.col("bits"), position), F.unhex(F.sha2(text, 256))).alias("digest"),
                            *names), "text-digests")
    groups = stored(hashed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    alone = hashed.where("digest is null").select("doc_id", F.col("doc_id").alias("keep_id"),
                                                  F.lit(1).cast("long").alias("group_size"), *names)
    grouped = join_groups(hashed.where("digest is not null"), groups, "digest", "group_size", F.col("doc_id"))
    both = alone.unionByName(grouped.select(alone.columns))
    titles = docs.select(*keep).columns if keep else []
    return both.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       *(F.col(name).alias(title) for name, title in zip(names, titles)))
