"""Exact nearest vectors by inner product, as a Voronoi join.

Vectors are lifted by one coordinate to equal length, which turns the largest
inner product into the smallest distance. Data and queries are dealt to the
nearest of a few pivots. Per cell only its radius and its smallest distances to
the pivot are summarised; from them follows, for each group of queries, a
distance that surely holds enough neighbours, and by the triangle inequality
which vectors can lie within it. Only those are sent to the group, spread over
blocks that are solved locally and merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.session import ship_code

# Squared length up to which vectors are packed as 32-bit integers and bounded by distances.
LONGEST = 2.0 ** 61
# Sums of products of smaller components fit into 64 bits.
LARGE = 2.0 ** 24


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``vector``: components times ``scale``, rounded down; vectors with null or non-finite ones are left out.

    The whole numbers are kept as doubles, which hold them exactly at any size.
    """
    def rounded(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0 ** 53, F.floor(scaled).cast("double")).otherwise(scaled)

    whole = F.transform("embedding", rounded)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", whole.alias("vector"))


def _distances(vectors: np.ndarray, lifted: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of lifted vectors to pivots; ``lifted`` holds the square of the last coordinate, 0 at the pivots."""
    square = (vectors ** 2).sum(axis=1) + lifted
    return np.sqrt(np.maximum(square[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T, 0))


def _cells(vectors: DataFrame, pivots: np.ndarray, longest: float, kind: type) -> DataFrame:
    """Adds ``cell``, the nearest pivot, and ``far``, the distance to it, of data (lifted) and queries (not lifted)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = np.array(batch.column(1).to_pylist(), dtype=np.float64)
            asked = np.array(batch.column(2).to_pylist(), dtype=bool)
            plain = _distances(rows, np.zeros(len(rows)), pivots)
            cell = plain.argmin(axis=1)
            at = np.arange(len(rows)), cell
            far = _distances(rows, np.maximum(longest - (rows ** 2).sum(axis=1), 0), pivots)[at]
            packed = [x.tobytes() for x in rows.astype(kind)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary()), pa.array(asked), pa.array(cell, pa.int32()),
                 pa.array(far), pa.array(np.where(asked, plain[at], 0.0))],
                ["vec_id", "vector", "asked", "cell", "far", "asked_far"])

    return vectors.mapInArrow(run, "vec_id long, vector binary, asked boolean, cell int, far double, asked_far double")


def _reach(cells: list[dict], pivots: np.ndarray, k: float, group_of: dict[int, int]) -> list[tuple]:
    """For each query group and data cell the pivot distances between which a vector may be among the best ``k``.

    An infinite ``k`` leaves out nothing.
    """
    between = np.sqrt(((pivots[:, None] - pivots[None]) ** 2).sum(axis=2))
    reach: dict[tuple[int, int], tuple[float, float]] = {}
    for asked in (cell for cell in cells if cell["queries"]):
        to_cell, radius = between[asked["cell"]], asked["radius"]
        # No query here is farther from these vectors than by way of both pivots.
        near = sorted(radius + to_cell[c["cell"]] + far for c in cells for far in c["nearest"])
        enough = near[k] if len(near) > k else np.inf  # a query is data too and doesn't count
        slack = 1e-6 * (1 + radius + to_cell.max())
        for c in cells:
            key = group_of[asked["cell"]], c["cell"]
            least, most = reach.get(key, (np.inf, -np.inf))
            reach[key] = (min(least, to_cell[c["cell"]] - radius - enough - slack),
                          max(most, to_cell[c["cell"]] + radius + enough * (1 + 1e-6) + slack))
    return [(*key, float(least), float(most)) for key, (least, most) in reach.items()]


def _query_groups(queries: dict[int, int], few: int, many: int) -> dict[int, tuple[int, int]]:
    """First group and number of groups of each cell, given its number of queries.

    Neighbouring cells share a group of up to ``few`` queries; a cell with more
    has groups of its own, each of about ``many`` queries at most.
    """
    groups, first, filled = {}, 0, 0
    for cell, n in sorted(queries.items()):
        if filled and filled + n > few:
            first, filled = first + 1, 0
        parts = -(-n // many)
        groups[cell] = first, parts
        first, filled = (first + parts, 0) if parts > 1 else (first, filled + n)
    return groups


def _scores(ask: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: 64-bit integers, or Python's where they might not fit."""
    most = float(abs(ask).max(initial=0)) * float(abs(rows).max(initial=0)) * rows.shape[1]
    if most < 2 ** 62:
        kind = np.float64 if most < 2 ** 53 else np.int64
        return (ask.astype(kind) @ rows.astype(kind).T).astype(np.int64)
    whole = lambda vectors: np.array([[*map(int, vector)] for vector in vectors.tolist()], object).reshape(vectors.shape)
    scores = np.empty((len(ask), len(rows)), object)
    large = [abs(vectors).max(axis=1) >= LARGE for vectors in (ask, rows)]
    # Only what meets a large vector needs the slow way.
    for a, b in ((large[0], large[1]), (large[0], ~large[1]), (~large[0], large[1])):
        scores[np.ix_(a, b)] = whole(ask[a]) @ whole(rows[b]).T
    a, b = ~large[0], ~large[1]
    scores[np.ix_(a, b)] = ask[a].astype(np.int64) @ rows[b].astype(np.int64).T
    return scores


def _sortable(score: int) -> str:
    """Text that sorts as the scores do, whatever their size."""
    digits = len(str(abs(score)))
    return f"1{digits:04d}{score}" if score >= 0 else f"0{9999 - digits:04d}{10 ** digits - 1 + score:0{digits}d}"


def _best(k: int, kind: type, asked: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
    """The best ``k`` of one block of data for each query of one group."""
    out = []
    if len(asked) and len(data):
        data = data.sort_values("vec_id", ignore_index=True)
        ids = data.vec_id.to_numpy()
        rows = np.frombuffer(b"".join(data.vector), kind).reshape(len(data), -1)
        for start in range(0, len(asked), 256):
            some = asked.iloc[start:start + 256]
            ask = np.frombuffer(b"".join(some["query"]), kind).reshape(len(some), -1)
            for query, score in zip(some.query_id, _scores(ask, rows)):
                other = np.flatnonzero(ids != query)
                if len(other) > k:  # all that tie with the k-th stay, the smallest ids are chosen below
                    least = np.partition(score[other], len(other) - k)[len(other) - k]
                    other = other[score[other] >= least]
                order = other[np.argsort(-score[other], kind="stable")][:k]
                best = score[order].tolist()
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[order], "sortable": [*map(_sortable, best)],
                                         "score": [min(max(s, -2 ** 63), 2 ** 63 - 1) for s in best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "sortable": [], "score": []})


def _solver(k: int, kind: type) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda asked, data: _best(k, kind, asked, data)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 32,
                    group_queries: int = 1024, most_queries: int = 16_384, block_rows: int = 16_384) -> DataFrame:
    """The ``k`` other vectors of largest inner product for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector`` (array of integers, as from
    :func:`integer_vectors`). Returns ``query_id``, ``rank`` from 1, ``vec_id``,
    ``score``; ties go to the smaller ``vec_id``, and a query with fewer others
    gets them all. Vectors are compared with those of their own length only;
    those of another length than most are an error of the caller's data and form
    searches of their own. Of rows that repeat an id the one with the smallest
    vector counts. Scores are exact at any size of the components and rank so; one
    beyond 64 bits is returned as the nearest 64-bit number. Very long vectors
    (``LONGEST``) leave no useful bounds, so then all data goes to every group.

    A task holds about ``block_rows`` vectors and ``most_queries`` queries at most,
    also where many queries are equal; small cells share groups of ``group_queries``.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    rows = stored(vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
                  .withColumn("asked", F.coalesce(is_query, F.lit(False))), "integer-vectors")
    found = []
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"),
        F.count(F.lit(1)).alias("rows"), F.count_if("asked").alias("asked")).collect()
    for length in lengths:
        if not length.asked or not length.length:
            continue
        same = rows.where(F.size("vector") == length.length)
        centres = np.array([row.vector for row in same.orderBy(F.xxhash64("vec_id")).limit(pivots).collect()], float)
        bounded = length.longest < LONGEST
        kind = np.int32 if bounded else np.float64
        if not bounded:  # distances might overflow; one cell holds all
            centres = np.zeros((1, length.length))
        dealt = stored(_cells(same, centres, length.longest if bounded else 0.0, kind), "vector-cells")
        by_distance = Window.partitionBy("cell").orderBy("far")
        nearest = (dealt.select("cell", "far", F.row_number().over(by_distance).alias("place"))
                   .where(F.col("place") <= k + 1).groupBy("cell").agg(F.collect_list("far").alias("nearest")))
        cells = [row.asDict() for row in dealt.groupBy("cell").agg(
            F.max("asked_far").alias("radius"), F.count_if("asked").alias("queries")).join(nearest, "cell").collect()]
        groups = _query_groups({c["cell"]: c["queries"] for c in cells if c["queries"]}, group_queries, most_queries)
        parts = dict(groups.values())
        blocks = -(-length.rows // block_rows)
        reach = spark.createDataFrame(
            [(group + part, *rest) for group, *rest in _reach(cells, centres, k if bounded else np.inf, {c: first for c, (first, _) in groups.items()})
             for part in range(parts[group])], "group int, cell int, least double, most double")
        data = (dealt.join(F.broadcast(reach), "cell").where("far between least and most")
                .select("group", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "vector"))
        member = spark.createDataFrame([(c, *group) for c, group in groups.items()], "cell int, first int, parts int")
        part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("parts")).cast("int")
        asked = (dealt.where("asked").join(F.broadcast(member), "cell")
                 .select((F.col("first") + part).alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                         F.col("vec_id").alias("query_id"), F.col("vector").alias("query")))
        found.append(asked.groupBy("group", "block").cogroup(data.alias("data").groupBy("group", "block")).applyInPandas(
            _solver(k, kind), "query_id long, vec_id long, sortable string, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("sortable"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
