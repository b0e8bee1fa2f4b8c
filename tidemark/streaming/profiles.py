"""Two live feeds joined on their id, and the counts kept current from the pairs.

Matching rows may come any time apart, so the join remembers both feeds for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import json as J
from tidemark.plans.contacts import country_text
from tidemark.session import run_dir, use_rocksdb_state
from tidemark.sources.tables import stream_table
from tidemark.streaming.ledger import KeyedTable, start_batches

PAIRS = "id BIGINT, data STRING, age BIGINT"


class AgeProfile:
    """The number of contacts per country and age, kept under ``out`` from the feeds of contacts and ages.

    ``out/pairs`` gets every pair of a contact and an age of the same id as soon as
    both have come.  A contact counts once for each of its ages, however often that
    comes; pairs without a country or an age do not count.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        self.counts = KeyedTable(spark, f"{out}/counts", "country STRING, age BIGINT, contacts BIGINT", ["country", "age"])

    def _count(self, pairs: DataFrame, batch_id: int) -> None:
        new = pairs.groupBy("country", "age").agg(F.count(F.lit(1)).alias("new"))
        known = self.counts.read(batch_id)
        self.counts.write(batch_id, new.join(known, ["country", "age"], "left").select(
            "country", "age", (F.coalesce("contacts", F.lit(0)) + F.col("new")).alias("contacts")))

    def start(self, contacts: DataFrame, ages: DataFrame, trigger: str = "10 seconds", available_now: bool = False) -> list[StreamingQuery]:
        """Start the join and the counting of its pairs; a restart on the same folder goes on where they stopped."""
        use_rocksdb_state(self.spark)
        pairs = contacts.join(ages, "id").select("id", "data", "age")
        writer = pairs.writeStream.format("parquet").option("path", f"{self.out}/pairs").option("checkpointLocation", f"{self.out}/checkpoint/pairs")
        join = writer.trigger(availableNow=True).start() if available_now else writer.trigger(processingTime=trigger).start()
        if available_now:
            join.awaitTermination()
        found = self.spark.readStream.schema(PAIRS).parquet(f"{self.out}/pairs")
        counted = (found.where(F.col("age").isNotNull()).select("id", "age", J.read("data", country_text).alias("country"))
                        .where(F.col("country").isNotNull()).dropDuplicates(["id", "age"]))
        return [join, start_batches(counted, self._count, f"{self.out}/checkpoint/counts", trigger, available_now)]

    def current(self) -> DataFrame:
        """``(country, age, contacts)`` as of the last batch counted."""
        return self.counts.read()


def country_age_profile_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contacts per country and age from the two feeds, read to their ends."""
    profile = AgeProfile(spark, run_dir(spark, "country_age_profile_stream"))
    profile.start(stream_table(spark, sf_dir, "contacts"), stream_table(spark, sf_dir, "contact_ages"), available_now=True)
    return profile.current()


# Reference SQL (DuckDB dialect) over views named contacts and contact_ages.
AGE_PROFILE_SQL = """
WITH c AS (SELECT id, CASE WHEN json_valid(data) THEN json_extract(data, '$.addr.country') END AS country FROM contacts)
SELECT CASE json_type(country) WHEN 'VARCHAR' THEN country->>'$' ELSE country::VARCHAR END AS country, age, count(DISTINCT id) AS contacts
FROM c JOIN contact_ages USING (id)
WHERE age IS NOT NULL AND json_type(country) NOT IN ('NULL', 'OBJECT', 'ARRAY') GROUP BY ALL
"""
