"""Word counts, document indexing and note fan-out against plain Python."""

import json

import pytest

from tidemark.plans import indexing as X
from tidemark.plans import notes as N
from tidemark.plans import words as W
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _split(line):
    # str.split() splits on Unicode whitespace and U+001C..U+001F
    return line.split()


def test_file_word_count(spark, folder):
    counts = {}
    for r in read_table(spark, folder, "text_lines").collect():
        for w in _split(r.line):
            counts[w] = counts.get(w, 0) + 1
    assert {r.word: r["count"] for r in W.file_word_count(spark, folder).collect()} == counts


def test_word_count_changelog(spark, folder):
    lines = read_table(spark, folder, "text_lines")
    got = sorted((r.line_id, r.pos, r.type, r.word, r.cnt) for r in W.word_count_changelog(lines).collect())
    want, counts = [], {}
    for r in sorted(lines.collect(), key=lambda r: r.line_id):
        for p, w in enumerate(_split(r.line), 1):
            c = counts.get(w, 0) + 1
            counts[w] = c
            want += [(r.line_id, p, "INSERT", w, 1)] if c == 1 else [(r.line_id, p, "DELETE", w, c - 1),
                                                                     (r.line_id, p, "INSERT", w, c)]
    assert got == sorted(want)


def test_rolling_word_reduce(spark, folder):
    words = {r.word_id: r.word for r in read_table(spark, folder, "word_dictionary").collect()}
    counts, want = {}, {}
    for r in sorted(read_table(spark, folder, "word_ids").collect(), key=lambda r: r.gen_id):
        w = words.get(r.word_id)
        counts[w] = counts.get(w, 0) + 1
        want[r.gen_id] = (w, counts[w])
    assert {r.gen_id: (r.word, r["count"]) for r in W.rolling_word_reduce(spark, folder).collect()} == want


def _docs(spark, folder):
    return sorted(read_table(spark, folder, "index_docs").collect(), key=lambda r: r.doc_seq)


def test_static_index(spark, folder):
    want = {}
    for r in _docs(spark, folder):
        doc = dict(r.doc)
        if doc.get("id") is None:
            continue
        _, n = want.get(doc["id"], (None, 0))
        want[doc["id"]] = (doc, n + 1)
    got = {r.doc_id: (json.loads(r.source), r.version) for r in X.doc_index_static(spark, folder).collect()}
    assert got == want


def test_dynamic_index(spark, folder):
    want = {}
    for r in _docs(spark, folder):
        doc = dict(r.doc)
        name = doc.get("name")
        if doc.get("id") is None or not name or name != name.lower():
            continue
        _, n = want.get((name, doc["id"]), (None, 0))
        want[(name, doc["id"])] = (doc, n + 1)
    got = {(r["index"], r.doc_id): (json.loads(r.source), r.version) for r in X.doc_index_dynamic(spark, folder).collect()}
    assert got == want


def test_notes_fan_out_and_length(spark, folder):
    notes = read_table(spark, folder, "notes").collect()
    want = sorted([("first", n.id, n.data) for n in notes if n.id <= 100_000]
                  + [("second", n.id, n.data) for n in notes if n.data is not None and "Stream" in n.data], key=repr)
    got = sorted(((r.sink, r.id, r.data) for r in N.notes_multi_sink(spark, folder).collect()), key=repr)
    assert got == want
    lengths = {r.id: r.total for r in N.note_length_add(spark, folder).collect()}
    assert lengths == {n.id: None if n.data is None else n.id + len(n.data) for n in notes}


def test_text_files_word_count(spark, sf, tmp_path):
    lines = [r.line for r in read_table(spark, sf, "text_lines").collect()]
    for k in range(3):
        (tmp_path / f"part-{k}.txt").write_text("\n".join(lines[k::3]) + "\n", encoding="utf-8")
    counts = {}
    for line in lines:
        for w in _split(line):
            counts[w] = counts.get(w, 0) + 1
    got = {r.word: r["count"] for r in W.text_file_word_count(spark, str(tmp_path)).collect()}
    assert got == counts
