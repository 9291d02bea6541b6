"""Strict, typed reading of one-JSON-object-per-line text, as column expressions.

Each line is parsed once into a VARIANT with ``try_parse_json``. The variant
keeps the JSON token type of every value, so a quoted ``"12"`` is told apart
from a bare ``12`` and an integer from ``12.0``. Keys match by exact name in
any order, whatever the spacing.

Standard JSON has no ``NaN`` or ``Infinity``; log writers emit them anyway. A
line that the strict parser refuses is therefore parsed again, leniently, with
``from_json``: if it is then an object, the line is JSON with a non-finite
number, which is a bad value rather than malformed text.

Nearly all lines of a log writer are plain: one flat object with each field once and
nothing that needs a closer look. One pattern tells these apart, and ``from_json`` then
gives their typed values at a fraction of the cost; the result is the same either way.

A field check yields one reject reason per line, tried in this order:
``malformed_json``, ``missing_field``, ``bad_session_key``, ``bad_value``.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.functions.keys import INTEGER_TEXT, are_valid_parts, ssid_parts
from sessionlens.schemas import MAX_EPOCH_S


@dataclass(frozen=True)
class Field:
    """One top-level key of a log line.

    kind is one of:
      ``epoch``  a JSON integer in 0..MAX_EPOCH_S, as bigint
      ``int``    a JSON integer that fits an int
      ``long``   a JSON integer that fits a bigint
      ``number`` a finite JSON number, integral or not, as double
      ``string`` a JSON string, kept verbatim
      ``ssid``   a JSON string holding a valid session key
      ``ad``     a JSON integer, or a string of only a signed base-10 integer
    An optional field that is absent or JSON null takes ``default``.
    """

    name: str
    kind: str
    required: bool = True
    default: object = None
    #: Key in the log line, if it isn't ``name``.
    key: str | None = None

    @property
    def source(self) -> str:
        return self.key or self.name


_SPARK_TYPES = {
    "epoch": T.LongType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "number": T.DoubleType(),
    "string": T.StringType(),
    "ssid": T.StringType(),
    "ad": T.IntegerType(),
}


# Options for lines that only a lenient parser reads; quotes stay as in standard JSON.
LENIENT = {"allowSingleQuotes": "false"}


# Type names that a variant gives to the JSON values that fit a kind.
_INTEGER = "TINYINT|SMALLINT|INT|BIGINT"
_FITTING = {
    "epoch": _INTEGER,
    "int": _INTEGER,
    "long": _INTEGER,
    "number": rf"{_INTEGER}|DECIMAL\([0-9, ]+\)|DOUBLE|FLOAT",
    "string": "STRING",
    "ssid": "STRING",
    "ad": f"STRING|{_INTEGER}",
}


def _fitting_schema(fields: list[Field]) -> str:
    """Pattern of the type of an object whose fields all have a fitting JSON type.

    A variant's type reads ``OBJECT<k1: T1, k2: T2, ...>`` with the keys in sorted
    order; absent and null keys both read VOID."""
    kinds = [
        f"{f.name}: (?:{_FITTING[f.kind]}{'' if f.required else '|VOID'})" for f in sorted(fields, key=lambda f: f.name)
    ]
    return rf"^OBJECT<{', '.join(kinds)}>\z"


# Texts of values that both parsers read alike: no escapes, exponents, overflow or negative zero.
_PLAIN_TEXT = r'"[^"\\]*+"'
_PLAIN_INT = r"(?:0|-?[1-9][0-9]{0,8}+)(?![0-9.eE])"
_PLAIN_LONG = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_PLAIN = {
    "epoch": _PLAIN_LONG,
    "int": _PLAIN_INT,
    "long": _PLAIN_LONG,
    "number": r"(?!-[0.]++[,\x7D])-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,18}+)?+(?![0-9.eE])",
    "string": _PLAIN_TEXT,
    "ssid": r'"[^":\\]*+:[0-9]{1,9}+:[0-9]{1,18}+"',
    "ad": f"{_PLAIN_TEXT}|{_PLAIN_INT}",
}


def _plain_object(fields: list[Field], least: int) -> str:
    """Pattern of a flat object of ``least`` or more members, at most one for each of
    ``fields``, that have these fields' keys and plain values. A key may come twice."""
    keys = {f.name: re.escape(json.dumps(f.source, ensure_ascii=False)) for f in fields}
    members = "|".join(f"{keys[f.name]}: ?(?:{_PLAIN[f.kind]})" for f in fields)
    return rf"\A(?=\x7B)(?:(?:\A\x7B|, ?)(?:{members})){{{least},{len(fields)}}}+\x7D\z"


def plain_values(line: str, fields: list[Field]) -> tuple[Column, Column]:
    """The values of a plain line as a struct by key, and whether a struct ``_plain`` of them,
    by name, holds every field of the line exactly once."""
    by_key = T.StructType([T.StructField(f.source, T.StringType() if f.kind == "ad" else _SPARK_TYPES[f.kind]) for f in fields])
    required = [f for f in fields if f.required]
    values = F.when(F.col(line).rlike(_plain_object(fields, len(required))), F.from_json(line, by_key))

    def filled(some: list[Field]) -> Column:
        return reduce(and_, (F.col(f"_plain.{f.name}").isNotNull() for f in some), F.lit(True))

    # No more members than fields, and a value for each field: none comes twice.
    once = filled(fields)
    if required and required != fields:
        once = once | (filled(required) & F.col(line).rlike(_plain_object(required, len(required))))
    return values, once


def _value_ok(value: Column, kind: str) -> Column:
    """Whether a typed value (NULL when it did not fit) is acceptable."""
    if kind == "epoch":
        return value.between(0, MAX_EPOCH_S)
    if kind == "number":
        return F.abs(value) < F.lit(float("inf"))
    return value.isNotNull()


def wrapped_line(line: str) -> Column:
    """The line as the first element of a JSON array that ends with the line's hash.

    Parsers stop behind the first JSON value of a text. Only when the hash is the
    second element was the whole line that one value."""
    text = F.col(line)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def whole_value(wrapped: str, line: str) -> Column:
    """The variant of a line that is exactly one JSON value; NULL otherwise."""
    whole = F.try_variant_get(F.col(wrapped), "$[1]", "bigint") == F.xxhash64(F.col(line))
    return F.when(whole, F.try_variant_get(F.col(wrapped), "$[0]", "variant"))


def is_whole_leniently(line: str) -> Column:
    """The same test for lines with non-standard numbers (NaN, Infinity)."""
    text, mark = F.col(line), F.xxhash64(F.col(line)).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", LENIENT)
    return F.coalesce(F.get(parts, F.lit(1)) == mark, F.lit(False))


def parse_fields(df: DataFrame, fields: list[Field], line: str = "line") -> DataFrame:
    """Add one typed column per field and a ``reason`` column to ``df``.

    ``reason`` is NULL for an accepted line. Typed columns are only meaningful
    on accepted lines. An optional field also gets ``<name>_given``, false
    when the key was absent or null and the default was used. The ssid field, if any, must be named ``ssid``; its
    site and start parts are checked and returned as ``site_id`` and
    ``start_s``.
    """
    names = [f.name for f in fields]
    sources = [f.source for f in fields]
    if len(set(sources)) < len(sources):
        raise ValueError(f"two fields read the same key: {sources}")
    if not all(n.isascii() and n.isidentifier() for n in names):
        raise ValueError(f"field names must be plain words: {names}")

    def renamed(struct: Column, *others: str) -> Column:
        """The struct of found keys under the fields' own names."""
        if sources == names:
            return struct
        parts = [struct.getField(k).alias(n) for k, n in zip(sources, names)]
        return F.when(struct.isNotNull(), F.struct(*parts, *(struct.getField(o).alias(o) for o in others)))

    # Plain lines are read at once; the steps for the others see a null in their place.
    columns = df.columns
    values, once = plain_values(line, fields)
    df = df.withColumn("_plain", renamed(values)).withColumn("_plain", F.when(once, F.col("_plain")))
    df = df.withColumn("_line", F.when(F.col("_plain").isNull(), F.col(line)))
    line = "_line"

    trimmed = F.expr("trim(BOTH ' \\t\\r\\n' FROM `%s`)" % line)
    braced = trimmed.startswith("{") & trimmed.endswith("}")
    lenient_schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in sources]
        + [T.StructField("_corrupt", T.StringType())]
    )
    # All keys of interest in one pass over the variant, as sub-variants.
    wanted = "struct<" + ",".join(f"`{k.replace('`', '``')}`:variant" for k in sources) + ">"

    parsed = df.withColumn("_w", wrapped_line(line)).withColumn("_v", whole_value("_w", line)).drop("_w")
    fields_df = parsed.withColumns(
        {
            "_braced": F.coalesce(braced, F.lit(False)),
            "_s": renamed(F.try_variant_get(F.col("_v"), "$", wanted)),
            "_lenient": F.when(
                F.col("_v").isNull() & F.coalesce(braced, F.lit(False)) & is_whole_leniently(line),
                renamed(
                    F.from_json(
                        F.col(line), lenient_schema, LENIENT | {"columnNameOfCorruptRecord": "_corrupt"}
                    ),
                    "_corrupt",
                ),
            ),
        }
    ).drop("_v")
    # One look at the object's type tells whether all values have a fitting JSON type;
    # one read then gives them all. Each step stays small on purpose: the JVM leaves
    # generated methods of more than 8000 bytes uncompiled, which is many times slower.
    sub = F.col("_s")
    typed = ",".join(f"{f.name}:{'string' if f.kind == 'ad' else _SPARK_TYPES[f.kind].simpleString()}" for f in fields)
    fits = F.schema_of_variant("_o").rlike(_fitting_schema(fields))
    read = fields_df.withColumn("_o", F.to_variant_object(sub)).withColumn(
        "_x", F.coalesce("_plain", F.when(fits, F.try_variant_get(F.col("_o"), "$", f"struct<{typed}>")))
    )

    strict = sub.isNotNull()
    len_ok = F.col("_lenient").isNotNull() & F.col("_lenient._corrupt").isNull()
    is_object = F.col("_braced") & (strict | len_ok)

    missing = F.lit(False)
    for f in fields:
        if f.required:
            absent = F.when(strict, sub[f.name].isNull() | F.is_variant_null(sub[f.name]))
            missing = missing | absent.otherwise(F.col(f"_lenient.{f.name}").isNull())
    # Only lines with a value that doesn't fit can lack one.
    faulty = F.when(~is_object, "malformed_json").when(missing, "missing_field")
    steps = {"_fault": F.when(F.col("_x").isNull(), faulty)}
    if "ssid" in names:
        is_text = F.schema_of_variant(sub["ssid"]) == "STRING"
        found = F.when(is_text, F.try_variant_get(sub["ssid"], "$", "string"))
        key = F.when(F.col("_x").isNotNull(), F.col("_x.ssid")).when(strict, found).otherwise(F.col("_lenient.ssid"))
        steps["_parts"] = ssid_parts(key)
    valued = read.withColumns(steps)

    values = {}
    all_ok = F.col("_x").isNotNull()
    for f in fields:
        value = F.col(f"_x.{f.name}")
        given = value.isNotNull()
        if f.kind == "ad":
            value = F.when(value.rlike(INTEGER_TEXT), value.try_cast("int"))
        ok = _value_ok(value, f.kind)
        if f.required:
            values[f.name] = value
        else:
            values[f.name] = F.when(given, value).otherwise(F.lit(f.default).cast(_SPARK_TYPES[f.kind]))
            values[f"{f.name}_given"] = given
            ok = ~given | ok
        all_ok = all_ok & ok

    reason = F.when(F.col("_fault").isNotNull(), F.col("_fault"))
    if "ssid" in names:
        parts = F.col("_parts")
        values["site_id"] = F.try_element_at(parts, F.lit(2)).try_cast("int")
        values["start_s"] = F.try_element_at(parts, F.lit(3)).try_cast("bigint")
        all_ok = all_ok & values["site_id"].isNotNull() & values["start_s"].between(0, MAX_EPOCH_S)
        reason = reason.when(F.col("_plain").isNull() & ~are_valid_parts(parts), "bad_session_key")
    reason = reason.when(~F.coalesce(all_ok, F.lit(False)), "bad_value")
    return valued.select(*columns, reason.alias("reason"), *[c.alias(n) for n, c in values.items()])
