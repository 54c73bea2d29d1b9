"""Change data capture: binlog entries -> change messages -> cell operations -> replicas.

Order is the log position ``(log_file_name, log_file_offset)``; file names are
zero padded, so text order is commit order. Applying operations is a fold
written as aggregations, so no row's history is ever gathered in one task:

* the last write per cell is ``max_by(value, position)`` (map-side partial);
* the last delete per row is ``max(position)``;
* a cell survives when it was written after the row's last delete.

Replaying the same operations gives the same positions, so the result is
unchanged: application is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.json import as_long, evaluate_once, json_struct

COLUMN_STRUCT = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("column_value", T.StringType()),
    T.StructField("is_valid", T.BooleanType()),
])
COLUMNS_TYPE = T.ArrayType(COLUMN_STRUCT)

_WIRE_COLUMNS = "ARRAY<STRUCT<columnName: STRING, columnValue: STRING, isValid: BOOLEAN>>"
EVENT_TYPES = ("INSERT", "UPDATE", "DELETE")


def _position():
    return F.struct(F.col("log_file_name"), F.col("log_file_offset"))


def binlog_to_changes(entries: DataFrame) -> DataFrame:
    """One change row per changed row of each ROWDATA entry; transaction markers emit nothing.

    DELETE takes the before image, every other event type the after image;
    ``row_index`` is the row's 0-based position in its entry.
    """
    rowdata = entries.where(F.col("entry_type") == "ROWDATA")
    exploded = rowdata.select(
        "log_file_name", "log_file_offset", "db_name", "table_name", "event_type", "execute_time",
        F.posexplode("rows").alias("row_index", "row"))
    image = F.when(F.col("event_type") == "DELETE", F.col("row.before")).otherwise(F.col("row.after"))
    columns = F.transform(image, lambda c: F.struct(
        c["name"].alias("column_name"), c["value"].alias("column_value"),
        c["updated"].alias("is_valid")))
    return exploded.select("log_file_name", "log_file_offset", F.col("row_index").cast("int"),
                           "db_name", "table_name", "event_type", "execute_time",
                           columns.cast(COLUMNS_TYPE).alias("columns"))


def changes_to_messages(changes: DataFrame, poll_number: int = 1) -> DataFrame:
    """Serialise change rows as change-message JSON text (``value``), ready to publish."""
    wire_cols = F.transform("columns", lambda c: F.struct(
        c["column_name"].alias("columnName"), c["column_value"].alias("columnValue"),
        c["is_valid"].alias("isValid")))
    msg = F.struct(F.lit(poll_number).alias("emptyCount"), F.col("log_file_name").alias("logFileName"),
                   F.col("log_file_offset").alias("logFileOffset"), F.col("db_name").alias("dbName"),
                   F.col("table_name").alias("tableName"), F.col("event_type").alias("eventType"),
                   wire_cols.alias("columnValueList"), F.col("execute_time").alias("timestamp"))
    return changes.select(F.to_json(msg, {"ignoreNullFields": "false"}).alias("value"))


_MESSAGE_FIELDS = ["logFileName", "logFileOffset", "dbName", "tableName", "eventType", "columnValueList", "timestamp"]


def decode_changes(raw: DataFrame, value_col: str = "value", passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Decode change messages; ``reason`` is null for usable ones.

    Reasons, first that applies: ``malformed`` (not a JSON object, or no list
    ``columnValueList``), ``unknown_event_type``, ``empty_columns``.
    """
    stage = raw.select(*[F.col(c) for c in passthrough],
                       json_struct(value_col, _MESSAGE_FIELDS, ("columnValueList",)).alias("_m"))
    m = F.col("_m")
    listed = F.when(F.schema_of_variant(m["columnValueList"]).startswith("ARRAY"), m["columnValueList"])
    stage = stage.select("*", F.from_json(F.to_json(listed), _WIRE_COLUMNS).alias("_cols"))
    event_type = m["eventType"]
    reason = (F.when(F.col("_cols").isNull(), F.lit("malformed"))
              .when(~F.coalesce(event_type.isin(*EVENT_TYPES), F.lit(False)), F.lit("unknown_event_type"))
              .when(F.size("_cols") == 0, F.lit("empty_columns")))
    columns = F.transform("_cols", lambda c: F.struct(
        c["columnName"].alias("column_name"), c["columnValue"].alias("column_value"),
        c["isValid"].alias("is_valid")))
    return evaluate_once(
        stage,
        *[F.col(c) for c in passthrough],
        m["logFileName"].alias("log_file_name"),
        as_long(m["logFileOffset"]).alias("log_file_offset"),
        F.concat(F.lit("mysql."), m["dbName"], F.lit("."), m["tableName"]).alias("target_table"),
        event_type.alias("event_type"),
        as_long(m["timestamp"]).alias("execute_time"),
        F.get(F.col("_cols"), 0)["columnValue"].alias("row_key"),
        columns.alias("columns"),
        reason.alias("reason"))


def accepted_changes(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason")


def rejected_changes(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages that cannot be applied: ``value`` unchanged and a fixed ``reason``."""
    decoded = decode_changes(raw, value_col, passthrough=(value_col,))
    return decoded.where(F.col("reason").isNotNull()).select(
        F.col(value_col).alias("value"), "reason")


def cell_operations(changes: DataFrame) -> DataFrame:
    """Expand accepted changes into PUT and DELETE operations with their log position.

    INSERT puts every listed column, UPDATE only columns marked valid, DELETE
    one row tombstone with empty ``column_name`` and null value.
    """
    def put(c):
        return F.struct(F.lit("PUT").alias("op"), c["column_name"].alias("column_name"),
                        c["column_value"].alias("column_value"))

    tombstone = F.array(F.struct(F.lit("DELETE").alias("op"), F.lit("").alias("column_name"),
                                 F.lit(None).cast("string").alias("column_value")))
    ops = (F.when(F.col("event_type") == "DELETE", tombstone)
           .when(F.col("event_type") == "INSERT", F.transform("columns", put))
           .otherwise(F.transform(F.filter("columns", lambda c: F.coalesce(c["is_valid"], F.lit(False))),
                                  put)))
    return changes.select(F.explode(ops).alias("_o"), F.col("target_table").alias("table_name"),
                          "row_key", "log_file_name", "log_file_offset").select(
        "_o.op", "table_name", "row_key", "_o.column_name", "_o.column_value",
        "log_file_name", "log_file_offset")


_ROW = ["table_name", "row_key"]


def _last_deletes(ops: DataFrame) -> DataFrame:
    return (ops.where(F.col("op") == "DELETE").groupBy(*_ROW)
            .agg(F.max(_position()).alias("_deleted_at")))


def _surviving_cells(ops: DataFrame) -> DataFrame:
    """The last write of each cell, unless its row was deleted after it."""
    keys, last_delete = _ROW, _last_deletes(ops)
    last_put = (ops.where(F.col("op") == "PUT").groupBy(*keys, "column_name")
                .agg(F.max_by("column_value", _position()).alias("column_value"),
                     F.max(_position()).alias("_written_at")))
    # Keys compare null-safe: a row without a key is deleted like any other.
    deleted = last_delete.select(*[F.col(k).alias(f"_{k}") for k in keys], "_deleted_at")
    return (last_put.join(deleted, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
            .where(F.col("_deleted_at").isNull() | (F.col("_written_at") > F.col("_deleted_at"))))


def compact_operations(ops: DataFrame) -> DataFrame:
    """The operations that still matter: each live cell's last write and each row's last delete.

    Columns are those of :func:`cell_operations`. Folding newer operations into
    the compacted ones gives the same replica as folding all of them. Deletes
    stay for good, so a write that is sent again later cannot revive a row.
    """
    at = lambda position: [F.col(f"{position}.log_file_name"), F.col(f"{position}.log_file_offset")]
    puts = _surviving_cells(ops).select(F.lit("PUT").alias("op"), *_ROW, "column_name", "column_value",
                                        *at("_written_at"))
    deletes = _last_deletes(ops).select(F.lit("DELETE").alias("op"), *_ROW, F.lit("").alias("column_name"),
                                        F.lit(None).cast("string").alias("column_value"), *at("_deleted_at"))
    return puts.unionByName(deletes)


def apply_operations(ops: DataFrame) -> DataFrame:
    """Fold cell operations into replica rows ``table_name, row_key, cells``.

    Last write wins per cell; a DELETE clears every cell written before it; a
    later write recreates the row with only the cells written since. Rows left
    without cells are absent.
    """
    return _surviving_cells(ops).groupBy(*_ROW).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("column_name", "column_value"))))
        .alias("cells"))
