"""Word changes of a CSV line table, and the events written for them."""

import json

from tidemark.plans import words


def test_every_token_counts_and_events_have_their_two_keys(spark, tmp_path):
    # Lines made up for the test, one of them a marker that often stands for a missing value.
    lines = [(1, "a b"), (2, "\\N"), (3, ""), (4, 'a "b",\nc'), (5, " \\N ")]
    spark.createDataFrame(lines, "line_id BIGINT, line STRING").write.options(**words.LINE_CSV_OPTIONS).csv(f"{tmp_path}/csv")
    found = words.csv_word_count_changelog(spark, f"{tmp_path}/csv", f"{tmp_path}/events").collect()
    last = {r.word: r.cnt for r in sorted(found, key=lambda r: (r.line_id, r.pos)) if r.type == "INSERT"}
    assert last == {"a": 2, "b": 1, "\\N": 2, '"b",': 1, "c": 1}
    events = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/events").collect()]
    key = lambda e: (e["type"], e["data"][0]["word"], e["data"][0]["cnt"])
    assert sorted(events, key=key) == sorted(({"data": [{"word": r.word, "cnt": r.cnt}], "type": r.type} for r in found), key=key)
