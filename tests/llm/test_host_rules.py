"""Counts of the quality rules against plain Python, and the verdicts on hosts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import host_rules

# Texts invented for the test: repeated windows and lines, symbols, odd white space, copies and empty rows.
EIGHT = "one two three four five six seven eight"
TEXTS = [None, "", " \t\n\n", "a", EIGHT, f"{EIGHT} {EIGHT}", f"{EIGHT}\n{EIGHT} nine\n{EIGHT}\n \n \n{EIGHT}", "x " * 40, "é# ü|ß <b> 100%\x0b€ $\n",
         " ".join(f"w{k}" for k in range(50)), "\n".join(f"line {k % 3}" for k in range(20)), "line 1", "z" * 5000, "q r\x00s " * 30000]
PROSE = " ".join(f"word{k}" for k in range(30))


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}))


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(k, "mixed", text, 7) for k, text in enumerate(TEXTS)]
    rows += [(100 + k, "prose", PROSE, 7) for k in range(200)] + [(400 + k, None, PROSE, 7) for k in range(50)]
    rows += [(500 + k, "junk", "short" if k % 10 else PROSE, 7) for k in range(200)] + [(800, "new", "short", 7), (801, "new", "short", 7)]
    rows += [(900, "new", PROSE, 7)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_words int").repartition(3)
    return {r.doc_id: r for r in host_rules.judged_documents(docs).collect()}


def test_counts_equal_plain_python(judged):
    assert {k: tuple(judged[k][name] for name in host_rules.COUNTS) for k in range(len(TEXTS))} == {k: _counts(t) for k, t in enumerate(TEXTS)}


def test_a_host_that_mostly_fails_takes_its_good_documents_along(judged):
    assert not judged[500].base_failed and not judged[500].kept
    assert judged[100].kept and judged[400].kept


def test_few_failures_do_not_reject_a_small_host(judged):
    raw = 2 / 4
    assert judged[900].kept and judged[900].host_rates["short"] < raw
    assert abs(judged[500].host_rates["short"] - 0.9) < 0.05


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert host_rules.judged_documents(docs).agg(F.count("*")).first()[0] == 0
