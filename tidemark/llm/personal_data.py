"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Everything runs as Spark SQL expressions on each row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
#: Spans of the kinds that need context are kept from this score on.
MIN_SCORE = 0.5
CONTEXT_GAIN = 0.3


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    plain = F.lpad(_digits(match), 20, "0")
    doubled = F.translate(plain, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda s, i: s + F.when(
        i % 2 == 1, F.substring(doubled, i, F.lit(1))).otherwise(F.substring(plain, i, F.lit(1))).cast("int"))
    return F.length(_digits(match)).between(13, 19) & (total % 10 == 0)


def _mod97(match: Column) -> Column:
    """An account number whose digits, its first four signs moved to the end and letters read as 10 to 35, leave 1 modulo 97."""
    plain = F.translate(match, " ", "")
    signs = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "")
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    rest = F.aggregate(signs, F.lit(0), lambda s, c: F.when(c == "", s).otherwise(
        (s * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


class Kind(NamedTuple):
    """``pattern`` proposes, ``valid`` confirms; ``score`` is raised when a ``context`` word is near."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


#: Possessive repeats and look-behinds keep the matches of the plain patterns and the time linear in long runs.
BASE = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"), 0.6, "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _luhn, 0.6, "card|credit|debit|visa|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|tel|call|mobile|fax"),
)
EXTRA = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", _mod97, 0.7, "iban|account|bank|konto"),
    Kind("local_phone", r"(?<![0-9+(.-])(?<![0-9)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}\b",
         lambda m: F.lit(True), 0.3, "phone|tel|call|mobile|fax"),
)


def _spans(kind: Kind, text: str, matches: str) -> Column:
    """The confirmed matches with their code point positions: lengths of the texts between matches are summed up."""
    between = F.split(F.col(text), kind.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["match"])
        return F.struct(end.alias("at"), F.when(pair["match"].isNotNull() & kind.valid(pair["match"]), F.array_append(
            state["found"], F.struct(begin.alias("start"), end.alias("end")))).otherwise(state["found"]).alias("found"))

    pairs = F.arrays_zip(between.alias("between"), F.col(matches).alias("match"))
    found = F.aggregate(pairs, start, step, lambda s: s["found"])

    def scored(span: Column) -> Column:
        around = F.lower(F.substring(F.col(text), F.greatest(span["start"] - CONTEXT_CHARS + 1, F.lit(1)),
                                     span["end"] - span["start"] + 2 * CONTEXT_CHARS))
        gain = F.when(around.rlike(rf"\b(?:{kind.context})"), CONTEXT_GAIN).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        (F.lit(kind.score) + gain).alias("score"))

    none = F.expr("array()").cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(F.size(matches) > 0, F.transform(found, scored)).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, extra)``: arrays of ``(kind, start, end, score)``, ordered by kind and start.

    Positions count code points, ends are exclusive.  ``base`` holds every confirmed
    email, ip, card and phone.  ``extra`` holds account numbers and local phone
    numbers that reach ``MIN_SCORE`` and overlap no base span.  A null text is empty.
    """
    kinds = BASE + EXTRA
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.select("*", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"m_{k.name}") for k in kinds])
    spans = matched.select("doc_id", *[_spans(k, "text", f"m_{k.name}").alias(k.name) for k in kinds])
    found = spans.select("doc_id", F.concat(*[k.name for k in BASE]).alias("base"), F.concat(*[k.name for k in EXTRA]).alias("extra"))
    alone = "filter(extra, e -> e.score >= {} and not exists(base, b -> b.start < e.end and e.start < b.end))"
    return found.select("doc_id", "base", F.expr(alone.format(MIN_SCORE)).alias("extra"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest and the positions of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda name: F.size(F.filter("base", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *[count(k.name) for k in BASE], F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.concat("base", "extra")).alias("spans"))
