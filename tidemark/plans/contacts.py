"""Relational and JSON jobs over contact documents.

A contact is ``(id, data)`` where ``data`` is a JSON object
``{"name": str, "tel": int, "addr": {"country": str, "city": str}}`` that
may be missing, truncated or carry fields of the wrong type.  Each document
is parsed once into a VARIANT and fields are read with the rules of
:mod:`tidemark.functions.json`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.text import split_literal
from tidemark.operators.scan import null_safe_key, prefix_aggregate, with_chunks
from tidemark.operators.topk import top_k_per_key
from tidemark.session import materialized, run_dir
from tidemark.sources.sinks import declare_table, insert_by_position
from tidemark.sources.tables import read_table



def name_text(doc: J.Document) -> Column:
    return doc.text("$.name")


def tel_text(doc: J.Document) -> Column:
    return doc.text("$.tel")


def country_text(doc: J.Document) -> Column:
    return doc.text("$.addr.country")


def contacts_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "contacts")


def contact_json_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Country of each contact inserted by position into a declared ``(id, data)`` sink table."""
    countries = contacts_table(spark, sf_dir).select("id", J.read("data", country_text))
    table = declare_table(spark, "contact_country", "id BIGINT, data STRING", run_dir(spark, "contact_json_extract"))
    insert_by_position(countries, table)
    return spark.table(table)


def contact_tel_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with its integer ``tel`` raised by one, inserted into a declared sink table.

    Documents that are not objects or whose ``tel`` is not a JSON integer
    become NULL.
    """
    raised = contacts_table(spark, sf_dir).select("id", J.read("data", lambda doc: doc.increment("tel")))
    table = declare_table(spark, "contact_tel", "id BIGINT, data STRING", run_dir(spark, "contact_tel_increment"))
    insert_by_position(raised, table)
    return spark.table(table)


def contact_country_filter(spark: SparkSession, sf_dir: str, s: str = "China") -> DataFrame:
    """Contacts with an integer ``tel`` whose country contains ``s`` (case-sensitive), tel plus one.

    The largest 64-bit number has no successor there; its ``tel`` becomes NULL.
    """
    rows = J.with_fields(contacts_table(spark, sf_dir), "data", lambda doc: {
        "tel": doc.integer("$.tel"), "country": doc.string("$.addr.country")})
    return (rows.where(F.col("tel").isNotNull() & F.col("country").contains(s))
                .select("id", F.try_add("tel", F.lit(1)).alias("tel"), "country"))


def contact_select_alias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project id, name and country, then rename every column by position."""
    rows = J.with_fields(contacts_table(spark, sf_dir), "data", lambda doc: {"name": name_text(doc), "country": country_text(doc)})
    return rows.drop("data").toDF("contact_id", "contact_name", "contact_country")


def contact_add_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append name, tel and country to the original columns."""
    return J.with_fields(contacts_table(spark, sf_dir), "data", lambda doc: {
        "name": name_text(doc), "tel": tel_text(doc), "country": country_text(doc)})


def contact_drop_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract name, tel and country, then drop the raw JSON column."""
    return contact_add_columns(spark, sf_dir).drop("data")


def contact_rename_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename the extracted ``tel`` column to ``telephone`` in place."""
    return contact_drop_columns(spark, sf_dir).withColumnsRenamed({"tel": "telephone"})


def contact_replace_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite ``id`` in place with ``id || '_' || name``; the column becomes text."""
    df = contact_rename_columns(spark, sf_dir)
    return df.withColumn("id", F.concat(F.col("id").cast("string"), F.lit("_"), F.col("name")))


def contact_filter_rows(spark: SparkSession, sf_dir: str, x: int = 3) -> DataFrame:
    """Contacts whose id is not ``x``."""
    return contacts_table(spark, sf_dir).where(F.col("id") != x)


def contact_limit_rows(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` contacts with the smallest ids (a top-n, not a full sort)."""
    return contacts_table(spark, sf_dir).orderBy("id").limit(n)


def contact_sql_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SQL over a table built with the DataFrame API: every contact, unchanged."""
    return spark.sql("SELECT * FROM {contacts}", contacts=contacts_table(spark, sf_dir))


def contact_age_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner equi-join of contacts and the age feed on id; Spark picks the join strategy."""
    contacts = contacts_table(spark, sf_dir)
    ages = read_table(spark, sf_dir, "contact_ages")
    return contacts.join(ages, "id", "inner").select("id", "data", "age")


def contact_name_split(spark: SparkSession, sf_dir: str, sep: str = "i") -> DataFrame:
    """Each contact joined to the pieces of its name split on the literal ``sep``."""
    rows = J.with_fields(contacts_table(spark, sf_dir), "data", lambda doc: {"name": doc.string("$.name")})
    return (rows.select("id", F.posexplode(split_literal(F.col("name"), sep)).alias("p", "word"))
                .select("id", (F.col("p") + 1).cast("int").alias("pos"), "word"))


#: SQL table function: one row for a valid JSON object, none otherwise.  The document is parsed once, as in functions.json.
#: Being one call of inline, the function becomes a step over the caller's rows and not a join with them.
PARSE_DATA_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION parse_data(data STRING)
RETURNS TABLE (name STRING, tel BIGINT, country STRING)
RETURN SELECT * FROM inline(transform(
  filter(
    transform(
      array(try_parse_json('[' || data || chr(10) || ',' || xxhash64(data) || ']')),
      listed -> CASE WHEN try_variant_get(listed, '$[1]', 'bigint') = xxhash64(data) THEN try_variant_get(listed, '$[0]', 'variant') END),
    doc -> doc IS NOT NULL AND ltrim(chr(9) || chr(10) || chr(13) || ' ', data) LIKE '{%'),
  doc -> named_struct(
    'name', CASE WHEN schema_of_variant(try_variant_get(doc, '$.name', 'variant')) NOT RLIKE '^(OBJECT|ARRAY|VOID)'
                 THEN try_variant_get(doc, '$.name', 'string') END,
    'tel', CASE WHEN schema_of_variant(try_variant_get(doc, '$.tel', 'variant')) IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT')
                THEN try_variant_get(doc, '$.tel', 'bigint')
                WHEN schema_of_variant(try_variant_get(doc, '$.tel', 'variant')) = 'STRING' AND try_variant_get(doc, '$.tel', 'string') RLIKE '^-?[0-9]+$'
                THEN try_cast(try_variant_get(doc, '$.tel', 'string') AS BIGINT) END,
    'country', CASE WHEN schema_of_variant(try_variant_get(doc, '$.addr.country', 'variant')) NOT RLIKE '^(OBJECT|ARRAY|VOID)'
                    THEN try_variant_get(doc, '$.addr.country', 'string') END)))
"""


def register_parse_data(spark: SparkSession) -> None:
    """Register the table function ``parse_data(data)``, which SQL joins laterally."""
    spark.conf.set(J.REPEATED_KEYS, "true")
    spark.sql(PARSE_DATA_FUNCTION)


def contact_parse_lateral(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SQL lateral join of each contact with the rows of the registered ``parse_data``."""
    register_parse_data(spark)
    return spark.sql("SELECT c.id, c.data, t.name, t.tel, t.country FROM {contacts} AS c, LATERAL parse_data(c.data) AS t",
                     contacts=contacts_table(spark, sf_dir))


def id_and_country(row: Column) -> Column:
    """Row function: a contact row to a new row of its id and country."""
    return F.struct(row["id"].alias("id"), J.read(row["data"], country_text).alias("country"))


def contact_row_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map every whole row through :func:`id_and_country`; the result row becomes the table."""
    df = contacts_table(spark, sf_dir)
    return df.select(F.inline(F.array(id_and_country(F.struct(*df.columns)))))


def contact_city_flat_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each contact with the rows it yields: one ``(id, city)`` for a valid object, none otherwise."""
    rows = J.read("data", lambda doc: F.when(doc.is_object, F.array(F.struct(F.col("id").alias("id"), doc.text("$.addr.city").alias("city")))))
    return contacts_table(spark, sf_dir).select(F.inline(rows))


def country_tel(contacts: DataFrame) -> DataFrame:
    """``id, country, tel`` with country as text and tel as a loose integer."""
    return J.with_fields(contacts, "data", lambda doc: {"country": country_text(doc), "tel": doc.loose_integer("$.tel")}).select("id", "country", "tel")


def country_contact_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per country: contacts with a tel and the largest tel (partial aggregation before the shuffle)."""
    ct = country_tel(contacts_table(spark, sf_dir))
    return ct.groupBy("country").agg(F.count("tel").alias("cnt"), F.max("tel").alias("max_tel"))


def distinct_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct country once (NULL included), compared exactly."""
    return country_tel(contacts_table(spark, sf_dir)).select("country").distinct()


def country_rolling_tel_sum(spark: SparkSession, sf_dir: str, chunk_rows: int | None = None) -> DataFrame:
    """For every contact with a country, in id order, the country's running tel total."""
    ct = country_tel(contacts_table(spark, sf_dir)).where(F.col("country").isNotNull())
    ct = with_chunks(materialized(ct, "country_tels"), ["country"], "id", chunk_rows)
    out = prefix_aggregate(ct, ["country"], "_chunk", ["id"], [("tel_sum", "sum", F.col("tel"))])
    return out.select("id", "country", F.coalesce("tel_sum", F.lit(0)).alias("tel_sum"))


def country_changelog_stats(spark: SparkSession, sf_dir: str, chunk_rows: int | None = None) -> DataFrame:
    """Per-country count and max tel as a changelog: ``+I`` for a new country, ``-U``/``+U`` on change."""
    ct = country_tel(contacts_table(spark, sf_dir)).withColumn("_key", null_safe_key("country"))
    ct = with_chunks(materialized(ct, "country_tels"), ["_key"], "id", chunk_rows)
    before = prefix_aggregate(ct, ["_key"], "_chunk", ["id"], [
        ("_seen", "count", F.lit(1)),
        ("_cnt0", "count", F.col("tel")),
        ("_max0", "max", F.col("tel")),
    ], inclusive=False)
    cnt0, max0 = F.col("_cnt0"), F.col("_max0")
    cnt1 = cnt0 + F.when(F.col("tel").isNotNull(), 1).otherwise(0)
    max1 = F.greatest(max0, F.col("tel"))

    def row(op: str, cnt: Column, mx: Column) -> Column:
        return F.struct(F.lit(op).alias("op"), cnt.cast("bigint").alias("cnt"), mx.alias("max_tel"))

    changes = (F.when(F.col("_seen") == 0, F.array(row("+I", cnt1, max1)))
                .when((cnt1 != cnt0) | ~max1.eqNullSafe(max0), F.array(row("-U", cnt0, max0), row("+U", cnt1, max1)))
                .otherwise(F.array().cast("array<struct<op:string,cnt:bigint,max_tel:bigint>>")))
    return before.select("id", "country", F.inline(changes)).select("id", "op", "country", "cnt", "max_tel")


def country_top2_tel(spark: SparkSession, sf_dir: str, k: int = 2) -> DataFrame:
    """Per country the ``k`` largest non-zero tels, repeats kept, ranked 1..k."""
    ct = country_tel(contacts_table(spark, sf_dir)).where(F.col("tel").isNotNull() & (F.col("tel") != 0))
    top = top_k_per_key(ct.withColumn("_key", null_safe_key("country")), ["_key"], F.col("tel").desc(), k,
                        salt_on="id")
    return top.select("country", F.col("rank").cast("int").alias("rank"), "tel")


def count_and_sum(value: Column) -> Column:
    """Two-column aggregate of non-NULL values: ``(cnt, total)``.

    Both parts are native, so Spark merges partial results map-side in any
    grouping before the shuffle.
    """
    return F.struct(F.count(value).alias("cnt"), F.sum(value).alias("total"))


def country_count_sum_udaf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per country with at least one tel: number of contacts with a tel and the sum of tels."""
    ct = country_tel(contacts_table(spark, sf_dir)).where(F.col("tel").isNotNull())
    return ct.groupBy("country").agg(count_and_sum(F.col("tel")).alias("a")).select("country", "a.cnt", "a.total")
