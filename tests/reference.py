"""Plain-Python statements of the JSON and message rules, used as test oracles."""

from __future__ import annotations

import json
import re

MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


class Fraction(float):
    """A number with a fraction or exponent that keeps how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def load_object(text):
    """The parsed JSON object, or None when text is NULL, invalid or not an object."""
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_constant=_reject_constant, parse_float=Fraction)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def at(doc, path):
    v = doc
    for p in path:
        if not isinstance(v, dict) or p not in v:
            return MISSING
        v = v[p]
    return v


def field_text(text, *path):
    doc = load_object(text)
    if doc is None:
        return None
    v = at(doc, path)
    if v is MISSING or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return v.text if isinstance(v, Fraction) else json.dumps(v)


def field_string(text, *path):
    doc = load_object(text)
    v = at(doc, path) if doc is not None else None
    return v if isinstance(v, str) else None


def json_integer(text, *path):
    doc = load_object(text)
    v = at(doc, path) if doc is not None else None
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63:
        return v
    return None


def loose_integer(text, *path):
    doc = load_object(text)
    v = at(doc, path) if doc is not None else None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        n = int(v)
        return n if -(2 ** 63) <= n < 2 ** 63 else None
    return json_integer(text, *path)


def decode_json_message(value):
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, None, False
    doc = load_object(text)
    if doc is None:
        return None, None, False
    i, n = doc.get("id"), doc.get("name")
    if i is not None and not (isinstance(i, int) and not isinstance(i, bool) and -(2 ** 31) <= i < 2 ** 31):
        return None, None, False
    if n is not None and not isinstance(n, str):
        return None, None, False
    return i, n, True


def _csv_fields(text):
    """Split a CSV record into raw (value, quoted) fields, or None when malformed."""
    fields, i = [], 0
    while True:
        if i < len(text) and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < len(text) and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                break
            fields.append(("".join(buf), True))
            i = k + 1
        else:
            j = i
            while j < len(text) and text[j] not in ',"\r\n':
                j += 1
            if j < len(text) and text[j] != ",":
                return None
            fields.append((text[i:j], False))
            i = j
        if i == len(text):
            return fields
        if text[i] != ",":
            return None
        i += 1


def decode_csv_message(value):
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, None, False
    fields = _csv_fields(text)
    if fields is None or len(fields) != 2:
        return None, None, False
    (a, aq), (b, bq) = fields
    a = None if (a == "\\N" and not aq) else a
    b = None if (b == "\\N" and not bq) else b
    if a is None or not re.fullmatch(r"[+-]?[0-9]+", a) or not -(2 ** 31) <= int(a) < 2 ** 31:
        return None, None, False
    return int(a), b, True


def decode_avro_message(value):
    """``(id, name, valid)`` of a record of an ``int`` and a ``string``, read byte by byte."""
    data = bytes(value)

    def number(place, longest, bits):
        total = 0
        for k, byte in enumerate(data[place:place + longest]):
            total += (byte & 127) << 7 * k
            if byte < 128:
                return (None, None) if total >> bits else ((total >> 1) ^ -(total & 1), place + k + 1)
        return None, None

    key, place = number(0, 5, 32)
    size, place = number(place, 10, 64) if place else (None, None)
    if size is None or size < 0 or place + size != len(data):
        return None, None, False
    try:
        return key, data[place:].decode(), True
    except UnicodeDecodeError:
        return None, None, False
