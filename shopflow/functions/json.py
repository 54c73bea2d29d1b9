"""Loose JSON decoding.

Producers drift: ids arrive as numbers or quoted digits, field names change
spelling, and some records are truncated. Decoding an object to
``MAP<STRING,STRING>`` keeps every spelling, renders numbers as their text and
yields null for anything that is not a JSON object, so a bad record never fails
the job; typed values are then taken with explicit, checked casts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"
_END = "_end"


def _whole(text: Column | str, kind: str, end: Callable[[Column], Column], brackets: str = "{}") -> Column:
    """``text`` parsed as one JSON value of type ``kind``; null if it is another value, or goes on after it.

    Spark's parser stops where the first value ends. So the text is parsed inside an
    array, before a last element that holds the text's own length; ``end`` reads it.
    """
    def parse(t: Column) -> Column:
        key = f'"{_END}":' if brackets == "{}" else ""
        last = F.lit(f",{brackets[0]}{key}"), F.octet_length(t), F.lit(f"{brackets[1]}]")
        return F.struct(F.octet_length(t).cast("string").alias("size"), F.from_json(
            F.concat(F.lit("["), t, *last), f"ARRAY<{kind}>", {"allowSingleQuotes": "false"}).alias("values"))

    def check(p: Column) -> Column:
        values = p["values"]
        return F.when((F.size(values) == 2) & (end(F.get(values, 1)) == p["size"]), F.get(values, 0))

    # The lambdas bind the text and the parsed array, so that each is evaluated once.
    text = F.col(text) if isinstance(text, str) else text
    return F.get(F.transform(F.transform(F.array(text), parse), check), 0)


def json_map(text: Column | str) -> Column:
    """Parse a JSON object into a text map; null for broken text or non-objects."""
    return _whole(text, "MAP<STRING,STRING>", lambda last: json_field(last, _END))


def json_list(text: Column | str) -> Column:
    """Parse a JSON array into the texts of its elements; null for broken text or other values."""
    return _whole(text, "ARRAY<STRING>", lambda last: F.get(last, 0), "[]")


def json_field(m: Column, name: str) -> Column:
    """The text of field ``name`` (exact spelling), null when absent or JSON null."""
    return F.try_element_at(m, F.lit(name))


def first_present(m: Column, *names: str) -> Column:
    """The first non-null field among alias spellings."""
    return F.coalesce(*[json_field(m, n) for n in names])


def is_integer_text(text: Column) -> Column:
    return text.rlike(_INTEGER)


def as_long(text: Column) -> Column:
    """An integer given as a JSON number or a digit string; null otherwise."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def as_int(text: Column) -> Column:
    return F.when(is_integer_text(text), text.try_cast("int"))


def json_struct(text: Column | str, fields: Sequence[str], typed: Sequence[str] = (), integers: Sequence[str] = ()) -> Column:
    """Parse a JSON object into a struct of text ``fields`` (exact names); null for broken text or non-objects.

    Every field is read as text: numbers become their digits and nested values
    their JSON text, so no value can fail the record. The fields in ``typed`` keep
    their JSON type: read them with :func:`string_value` or :func:`number_value`.
    Those in ``integers`` are BIGINT, null for text, fractions and all else.
    """
    special = dict.fromkeys(typed, "VARIANT") | dict.fromkeys(integers, "BIGINT")
    kinds = ", ".join([f"`{f}`: {special.get(f, 'STRING')}" for f in fields] + [f"{_END}: STRING"])
    return _whole(text, f"STRUCT<{kinds}>", lambda last: last[_END])


def string_value(value: Column) -> Column:
    """The text of a typed field that is a JSON string; null for numbers, objects and all else."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def number_value(value: Column) -> Column:
    """The value of a typed field that is a JSON number; null for text and all else."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"),
                  F.try_variant_get(value, "$", "double"))


def evaluate_once(df, *cols: Column):
    """Evaluate ``cols`` once per row and return them as the frame's columns.

    The values pass through a one-element ``inline``, so a later filter on them
    stays above it instead of being pushed down and re-evaluating the parse
    once per use.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))
