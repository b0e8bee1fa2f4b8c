"""Message codecs: JSON and CSV records over a binary ``value`` column, as native expressions.

Flat Avro records are in :mod:`tidemark.functions.avro`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.bind import bind

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

CSV_NULL = "\\N"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(value: str | Column) -> Column:
    """The bytes as a string when they are valid UTF-8, else NULL."""
    v = _c(value)
    return F.when(F.is_valid_utf8(v), v.cast("string"))


def decode_json_record(value: str | Column) -> Column:
    """Decode a JSON message into ``struct(id INT, name STRING, valid BOOLEAN)``.

    Valid means UTF-8 text holding one JSON object whose ``id``, unless absent
    or null, is an integer in 32-bit range and whose ``name``, unless absent or
    null, is a string.  Invalid messages decode to NULL fields.
    """
    def record(doc: J.Document) -> Column:
        id_kind, name_kind, number = doc.type("$.id"), doc.type("$.name"), doc.integer("$.id")
        id_ok = id_kind.isNull() | (id_kind == "VOID") | number.between(INT32_MIN, INT32_MAX)
        name_ok = name_kind.isNull() | name_kind.isin("VOID", "STRING")
        return bind(doc.is_object & F.coalesce(id_ok & name_ok, F.lit(False)), lambda valid: F.struct(
            F.when(valid, number).cast("int").alias("id"), F.when(valid, doc.string("$.name")).alias("name"), valid.alias("valid")))

    return bind(utf8_text(value), lambda text: J.read(text, record))


# One CSV field: a quoted field with doubled inner quotes, or an unquoted run
# without comma, quote, CR or LF.  Runs are matched possessively so long
# values do not recurse in the regex engine.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
_RECORD2 = r"(?s)\A" + _FIELD + "," + _FIELD + r"\z"


def _unquote(raw: Column) -> Column:
    """Field value of a raw CSV field: quotes removed and doubled quotes undone; ``\\N`` is NULL."""
    quoted = raw.startswith('"')
    body = F.regexp_extract(raw, r'(?s)\A"(.*)"\z', 1)
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).when(raw == F.lit(CSV_NULL), F.lit(None)).otherwise(raw)


def csv_fields(text: Column, n: int) -> tuple[Column, list[Column]]:
    """Split one CSV record of exactly ``n`` fields: ``(well_formed, [field values])``.

    Runs as a JVM regular expression, so every character (NUL included)
    survives; a quoted ``"\\N"`` stays text and only the unquoted ``\\N`` is NULL.
    """
    pattern = r"(?s)\A" + ",".join(f"({_FIELD})" for _ in range(n)) + r"\z"
    ok = F.coalesce(text.rlike(pattern), F.lit(False))
    return ok, [_unquote(F.regexp_extract(text, pattern, k + 1)) for k in range(n)]


def decode_csv_record(value: str | Column) -> Column:
    """Decode a two-field CSV message ``id,name`` into ``struct(id INT, name STRING, valid BOOLEAN)``.

    A quoted field keeps its content exactly (commas, newlines, padding) with
    doubled quotes undone; an unquoted field is kept as is, and ``\\N``
    unquoted is NULL.  ``id`` must be an optionally signed decimal integer in
    32-bit range.
    """
    ok, (first, second) = csv_fields(utf8_text(value), 2)
    id_ok = first.rlike(r"\A[+-]?[0-9]+\z") & first.try_cast("int").isNotNull()
    valid = ok & F.coalesce(id_ok, F.lit(False))
    return F.struct(F.when(valid, first.try_cast("int")).alias("id"),
                    F.when(valid, second).alias("name"),
                    valid.alias("valid"))


#: NULLs are written, and timestamps keep their microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def encode_json(*cols: str) -> Column:
    """UTF-8 JSON object of ``cols`` with NULLs written as ``null``."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS).cast("binary")


def decode_json(value: str | Column, schema: str) -> Column:
    return F.from_json(_c(value).cast("string"), schema)


def encode_csv(*cols: str) -> Column:
    """One UTF-8 CSV record of ``cols``: NULL as a bare ``\\N``, every other value quoted.

    Quoting every value (inner quotes doubled) keeps empty text, padding,
    commas, quotes, line breaks and a literal ``\\N`` apart from NULL.
    """
    def field(c: str) -> Column:
        text = F.col(c).cast("string")
        return F.when(text.isNull(), F.lit(CSV_NULL)).otherwise(
            F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))

    return F.concat_ws(",", *[field(c) for c in cols]).cast("binary")


def decode_csv(value: str | Column, fields: Sequence[tuple[str, str]]) -> Column:
    """Decode CSV messages written by :func:`encode_csv` into a struct of ``fields`` (name, SQL type)."""
    ok, values = csv_fields(utf8_text(value), len(fields))
    return F.struct(*[F.when(ok, v.try_cast(t)).alias(name) for (name, t), v in zip(fields, values)])
