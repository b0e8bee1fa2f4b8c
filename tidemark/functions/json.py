"""JSON field extraction with strict, documented semantics.

A text is parsed once into Spark's VARIANT, and all fields are read from that.
Invalid text gives no value at all, so a truncated document never yields a partial
one; of a repeated key the last value counts.  A field read as *text* is NULL when
the document is NULL, invalid or not an object, or when the path is missing or holds
JSON null, an object or an array; a string gives its content exactly (escapes
decoded, no trimming) and a number or boolean its JSON text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bind import bind

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _parse(text: Column) -> Column:
    """VARIANT of a text that is one whole JSON value, else NULL.

    The parser ignores what follows the first value.  It is therefore given a list of
    the text and the text's own hash: that hash is only read back in second place if
    the text is one value, as no text can hold its own hash.
    """
    SparkSession.active().conf.set(REPEATED_KEYS, "true")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,"), F.xxhash64(text).cast("string"), F.lit("]")))
    return bind(listed, lambda pair: F.when(
        F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(pair, "$[0]", "variant")))


class Document:
    """A parsed text; every field is NULL unless it is a JSON object."""

    def __init__(self, parsed: Column, source: Column):
        self.parsed, self.source = parsed, source

    @cached_property
    def is_object(self) -> Column:
        """True when the text is valid JSON whose top-level value is an object, else false."""
        return F.coalesce(self.parsed.isNotNull() & self.source.rlike(r"^[ \t\r\n]*\{"), F.lit(False))

    def type(self, path: str) -> Column:
        """Type name of the value at ``path`` (e.g. ``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``)."""
        return F.when(self.is_object, F.schema_of_variant(F.try_variant_get(self.parsed, path, "variant")))

    def _get(self, path: str, kind: str) -> Column:
        return F.try_variant_get(self.parsed, path, kind)

    def text(self, path: str) -> Column:
        """The value at ``path`` as text under the rules in the module docstring."""
        key = path.rsplit(".", 1)[-1]
        # VARIANT keeps a fraction's value but not how it was written, so that is looked up in the source.
        written = F.regexp_extract_all(self.source, F.lit(rf'"{key}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
        same = F.filter(written, lambda number: number.try_cast("double") == self._get(path, "double"))
        as_written = F.coalesce(F.try_element_at(same, F.lit(-1)), self._get(path, "string"))
        return bind(self.type(path), lambda kind: F.when(
            kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), as_written).when(
            ~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID")), self._get(path, "string")))

    def string(self, path: str) -> Column:
        """The value at ``path`` when it is a JSON string, else NULL."""
        return F.when(self.type(path) == "STRING", self._get(path, "string"))

    def integer(self, path: str) -> Column:
        """The value at ``path`` when it is a JSON integer that fits 64 bits, else NULL."""
        return F.when(self.type(path).isin(*INTEGER_TYPES), self._get(path, "bigint"))

    def loose_integer(self, path: str) -> Column:
        """A JSON integer, or a string of an optional minus sign and ASCII digits, as BIGINT."""
        digits = self.string(path)
        return F.coalesce(self.integer(path), F.when(digits.rlike(r"^-?[0-9]+\z"), digits.try_cast("bigint")))

    def increment(self, field: str, by: int = 1) -> Column:
        """The object as JSON text with the integer top-level ``field`` raised by ``by``; NULL if it has no such field.

        Every other member, known or not, keeps its value; member order and
        spacing are not preserved.
        """
        # Twenty digits hold the sum of any two 64-bit integers.
        raised = (self.integer(f"$.{field}").cast("decimal(20,0)") + F.lit(by)).cast("decimal(20,0)").cast("variant")
        members = self._get("$", "map<string,variant>")
        changed = F.transform_values(members, lambda key, value: F.when(key == field, raised).otherwise(value))
        return F.when(self.integer(f"$.{field}").isNotNull(), F.to_json(changed))


def read(text: str | Column, body: Callable[[Document], Column]) -> Column:
    """``body`` of the document in ``text``, which is parsed once however many fields ``body`` reads."""
    source = F.col(text) if isinstance(text, str) else text
    return bind(_parse(source), lambda parsed: body(Document(parsed, source)))


def with_fields(df: DataFrame, text: str, fields: Callable[[Document], dict[str, Column]]) -> DataFrame:
    """``df`` with the columns ``fields`` of the document in column ``text``.

    The fields come out of a generator, through which the optimizer moves no filter
    and copies no expression: each text is parsed once whatever is done with them.
    """
    row = read(text, lambda doc: F.struct(*[value.alias(name) for name, value in fields(doc).items()]))
    return df.select("*", F.inline(F.array(row)))
