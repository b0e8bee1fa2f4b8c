"""Flat Avro records in binary encoding, written and read by column expressions.

A record is its fields one after the other.  An ``int`` or ``long`` is a zig-zag
integer in groups of seven bits, lowest first, with the top bit set on all bytes but
the last; a ``string`` is its length in bytes as a ``long``, then its UTF-8 bytes.
Single bytes are handled as text of one character per byte, which Spark can take apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.bind import bind

ONE_CHAR_PER_BYTE = "ISO-8859-1"
#: Bytes that an integer takes at most, and the highest value of the last of them.
LONGEST = {"int": (5, 0x0F), "long": (10, 0x01)}
SQL_TYPE = {"int": "int", "long": "bigint", "string": "string"}


def _integer_bytes(value: Column) -> Column:
    """The bytes of an integer."""
    def groups(bits: Column) -> Column:
        last = F.floor((F.length(F.bin(bits)) - 1) / 7)
        chars = F.transform(F.sequence(F.lit(0).cast("bigint"), last), lambda k: F.char(
            F.call_function("shiftrightunsigned", bits, (k * 7).cast("int")).bitwiseAND(127) + F.when(k < last, 128).otherwise(0)))
        return F.encode(F.array_join(chars, ""), ONE_CHAR_PER_BYTE)

    number = value.cast("bigint")
    return bind(F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63)), groups)


def encode(fields: Sequence[tuple[str, str]], *values: Column | str) -> Column:
    """The record of ``values`` for ``fields`` of ``(name, type)``; NULL if any value is NULL, as no field is a union."""
    parts = []
    for (_, kind), value in zip(fields, values, strict=True):
        value = F.col(value) if isinstance(value, str) else value
        if kind == "string":
            parts += [_integer_bytes(F.octet_length(value)), value.cast("binary")]
        else:
            parts.append(_integer_bytes(value))
    return F.concat(*parts)


def _integer_at(data: Column, start: Column, kind: str) -> Column:
    """``struct(value, next)`` of the integer that begins at byte ``start`` (from 1); NULL if there is none."""
    longest, highest = LONGEST[kind]

    def read(chars: Column) -> Column:
        size = F.length(chars)
        byte = lambda k: F.ascii(F.substring(chars, k, F.lit(1))).cast("bigint")
        bits = F.aggregate(F.sequence(F.lit(1), size), F.lit(0).cast("bigint"), lambda total, k: total.bitwiseOR(
            F.call_function("shiftleft", byte(k).bitwiseAND(127), ((k - 1) * 7).cast("int"))))
        value = bind(bits, lambda b: F.shiftrightunsigned(b, 1).bitwiseXOR(-b.bitwiseAND(1)))
        fits = (size < longest) | (byte(size) <= highest)
        return F.when((size > 0) & fits, F.struct(value.alias("value"), (start + size).alias("next")))

    head = F.decode(F.substring(data, start, F.lit(longest)), ONE_CHAR_PER_BYTE)
    return bind(F.regexp_extract(head, r"\A[\x80-\xFF]*[\x00-\x7F]", 0), read)


def _string_at(data: Column, start: Column) -> Column:
    """``struct(value, next)`` of the string that begins at byte ``start``; NULL if it is cut off or not UTF-8."""
    def read(size: Column) -> Column:
        end = size["next"] + size["value"]
        whole = (size["value"] >= 0) & (size["value"] <= F.octet_length(data)) & (end <= F.octet_length(data) + 1)
        text = F.substring(data, size["next"], F.when(whole, size["value"]).otherwise(0).cast("int"))
        return F.when(whole & F.is_valid_utf8(text), F.struct(text.cast("string").alias("value"), end.cast("int").alias("next")))

    return bind(_integer_at(data, start, "long"), read)


def decode(fields: Sequence[tuple[str, str]], data: Column | str) -> Column:
    """``struct(<fields>, valid)`` of a record; invalid, with NULL fields, unless the bytes are exactly one record."""
    data = F.col(data) if isinstance(data, str) else data

    def from_field(k: int, start: Column, values: list[Column]) -> Column:
        if k == len(fields):
            return F.when(start == F.octet_length(data) + 1, F.struct(
                *[v.cast(SQL_TYPE[kind]).alias(name) for v, (name, kind) in zip(values, fields)], F.lit(True).alias("valid")))
        kind = fields[k][1]
        found = _string_at(data, start) if kind == "string" else _integer_at(data, start, kind)
        return bind(found, lambda field: from_field(k + 1, field["next"], [*values, field["value"]]))

    nothing = F.struct(*[F.lit(None).cast(SQL_TYPE[kind]).alias(name) for name, kind in fields], F.lit(False).alias("valid"))
    return F.coalesce(from_field(0, F.lit(1), []), nothing)
