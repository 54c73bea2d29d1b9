"""Every past version of replicated rows, with the time span in which each was valid.

A change writes some cells of its row; the others keep their value from the
change before, unless the row was deleted in between. So a version holds, per
column, the last write since the last delete. This is found in two steps, since
one row can hold a large share of all changes: first within each span of the log,
a fixed number of its bytes, then the state at the end of each span is carried to
the row's next one. No step gathers the changes of a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.clicks import epoch_ms_to_time

_ROW = ["table_name", "row_key"]
_SPAN = [*_ROW, "log_file_name", "log_span"]
# Offsets are places in the log file, so a span holds no more changes than fit into its bytes.
SPAN_BYTES = 16 << 20


def _written_cells(changes: DataFrame, span_bytes: int) -> DataFrame:
    """Distinct changes with the ``cells`` they write; those that write none and delete nothing are left out."""
    writes = (F.when(F.col("event_type") == "INSERT", F.col("columns"))
              .when(F.col("event_type") == "UPDATE", F.filter("columns", lambda c: c["is_valid"])).otherwise(F.array()))
    placed = changes.withColumnRenamed("target_table", "table_name").withColumn(
        "log_span", F.floor(F.col("log_file_offset") / span_bytes))
    # Equal changes meet in the tasks that the windows over spans need anyway.
    distinct = placed.repartition(*_SPAN).dropDuplicates()
    return distinct.select(*_SPAN, "log_file_offset", "execute_time", (F.col("event_type") == "DELETE").alias("deleted"),
                           writes.alias("cells")).where(F.col("deleted") | (F.size("cells") > 0))


def column_names(changes: DataFrame) -> list[str]:
    """All column names in ``changes``: no more than the replicated tables have."""
    names = changes.select(F.explode("columns.column_name").alias("name")).where("name is not null").distinct()
    return sorted(row.name for row in names.collect())


def versions_in_spans(changes: DataFrame, names: list[str], span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Accepted ``changes`` with the state of their row after each, as far as their own span of the log tells.

    ``c0, c1, ...`` hold one cell for each of ``names``: null if the span says nothing
    about it so far, else whether it ``exists`` and its ``value``.
    """
    in_span = Window.partitionBy(*_SPAN).orderBy("log_file_offset")
    so_far = in_span.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def cell(name: str) -> Column:
        written = F.try_element_at(F.filter("cells", lambda c: c["column_name"] == name), F.lit(-1))
        gone = F.struct(F.lit(False).alias("exists"), F.lit(None).cast("string").alias("value"))
        return F.when(F.col("deleted"), gone).when(written.isNotNull(), F.struct(
            F.lit(True).alias("exists"), written["column_value"].alias("value")))

    states = [F.last(cell(name), ignorenulls=True).over(so_far).alias(f"c{i}") for i, name in enumerate(names)]
    return _written_cells(changes, span_bytes).select(
        *_SPAN, "log_file_offset", "execute_time", "deleted", *states,
        F.row_number().over(in_span).alias("place"), F.lead(F.struct("execute_time")).over(in_span).alias("next"))


def row_history(stored: DataFrame, names: list[str]) -> DataFrame:
    """All versions of all rows, from a stored table of :func:`versions_in_spans`.

    ``cells`` is the whole row after the change at ``log_file_name`` and
    ``log_file_offset``, valid from the change's time to that of the row's next
    change (``valid_to``). The last version of a row that still exists has
    ``is_current``. A null row key is a key like any other; a change without a time
    gives a null time.
    """
    states = [f"c{i}" for i in range(len(names))]
    by_span = Window.partitionBy(*_ROW).orderBy("log_file_name", "log_span")
    earlier = by_span.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each span that changed a row: its first change, and the state that it leaves.
    first = F.max(F.when(F.col("place") == 1, F.struct("execute_time"))).over(Window.partitionBy(*_SPAN))
    spans = stored.withColumn("first", first).where("next is null").select(
        *(F.col(name).alias(f"_{name}") for name in _SPAN), F.lead("first").over(by_span).alias("_next"),
        *(F.last(state, ignorenulls=True).over(earlier).alias(f"_{state}") for state in states))
    known = stored.where("not deleted").join(spans, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in _SPAN])

    def entry(name: str, state: str) -> Column:
        cell = F.coalesce(F.col(state), F.col(f"_{state}"))
        return F.when(cell["exists"], F.struct(F.lit(name).alias("key"), cell["value"].alias("value")))

    entries = [entry(name, state) for name, state in zip(names, states)]
    cells = F.map_from_entries(F.array_compact(F.array(*entries))) if entries else F.lit(None).cast("map<string,string>")
    ended = F.coalesce("next", "_next")
    return known.select(*_ROW, "log_file_name", "log_file_offset", cells.alias("cells"), epoch_ms_to_time(F.col("execute_time")).alias("valid_from"),
                        epoch_ms_to_time(ended["execute_time"]).alias("valid_to"), ended.isNull().alias("is_current"))
