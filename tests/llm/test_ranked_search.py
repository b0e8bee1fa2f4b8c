"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from tidemark.llm import ranked_search

# Texts invented for the test: a skewed vocabulary, copies, ties, odd characters and empty rows.
RNG = random.Random(5)
VOCABULARY = [f"w{k}" for k in range(300)] + ["Été", "ÀB", "x9", "漢字"]


def _text(n):
    return RNG.choice([" ", ", ", "\n"]).join(VOCABULARY[min(int(RNG.paretovariate(0.6)) - 1, len(VOCABULARY) - 1)] for _ in range(n))


TEXTS = [None, "", " .,;", "w1", "W1", "w1 w1 w1", "Été été", _text(20000)] + [_text(RNG.randrange(1, 80)) for _ in range(1500)]
TEXTS += TEXTS[100:110] * 20
ITEMS = [(1, "W1, w2 w2 été"), (2, None), (3, ""), (4, "nowhere"), (5, "nowhere w250"), (None, "w3 漢字"), (7, _text(400)), (7, "w5"), (8, "w5"), (8, "w5")]
ITEMS += [(k, _text(12)) for k in range(10, 60)]


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def _plain(top):
    docs = [(3 * k, _terms(text)) for k, text in enumerate(TEXTS)]
    docs = [(k, own, sum(own.values())) for k, own in docs if own]
    total, holders = sum(n for _, _, n in docs), Counter(term for _, own, _ in docs for term in own)
    for item_id, text in set(ITEMS):
        scores = []
        for doc_id, own, n in docs:
            length = 50 + 50 * n * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 20 * length))
                        for t in _terms(text) if t in own)
            if score > 0:
                scores.append((-score, doc_id))
        yield from ((item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top]))


def test_best_documents_match_scoring_all(spark):
    docs = spark.createDataFrame([(3 * k, text, "a", 1) for k, text in enumerate(TEXTS)], "doc_id long, text string, terms string, n int").repartition(4)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for top in (1, 50):
        found = [tuple(row) for row in ranked_search.best_documents(docs, items, top).collect()]
        assert sorted(found, key=repr) == sorted(_plain(top), key=repr)


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BYTES_PER_PASS", 1500)
    docs = spark.createDataFrame([(3 * k, text) for k, text in enumerate(TEXTS)], "doc_id long, text string")
    found = ranked_search.best_documents(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), 3).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(_plain(3), key=repr)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search.best_documents(docs, items).count() == 0
    assert ranked_search.best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
