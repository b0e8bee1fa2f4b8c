"""The joined feeds give the batch join's pairs and counts, whichever feed runs ahead and however they are cut."""

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, spark_rows
from tidemark.plans.contacts import contact_age_join
from tidemark.sources.tables import read_table, stream_parts
from tidemark.streaming.profiles import AGE_PROFILE_SQL, PAIRS, AgeProfile

# Which half of which feed arrives before each run.
ARRIVALS = {"together": [[("contacts", 0), ("contacts", 1), ("contact_ages", 0), ("contact_ages", 1)]],
            "ages first": [[("contact_ages", 1), ("contact_ages", 0), ("contacts", 1)], [("contacts", 0)]],
            "crossed": [[("contacts", 0), ("contact_ages", 1)], [("contacts", 1)], [("contact_ages", 0)]]}


@pytest.mark.parametrize("arrivals", ARRIVALS.values(), ids=ARRIVALS)
def test_profile_equals_the_batch_join(spark, odd, tmp_path, arrivals):
    profile = AgeProfile(spark, str(tmp_path / "profile"))
    for step in arrivals:
        for table, half in step:
            rows = read_table(spark, odd, table)
            rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == half).write.mode("append").parquet(str(tmp_path / table))
        for table in {"contacts", "contact_ages"}:
            read_table(spark, odd, table).limit(0).write.mode("append").parquet(str(tmp_path / table))
        profile.start(*[stream_parts(spark, str(tmp_path / table), table) for table in ("contacts", "contact_ages")], available_now=True)
    columns, expected = duckdb_rows(AGE_PROFILE_SQL, odd)
    assert spark_rows(profile.current(), columns) == expected and expected
    assert spark_rows(spark.read.schema(PAIRS).parquet(f"{profile.out}/pairs")) == spark_rows(contact_age_join(spark, odd))
