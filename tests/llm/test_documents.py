"""Operators on documents against brute force, on small rows with nulls, empty texts, copies and clashing columns."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidemark import session
from tidemark.llm import decontamination, jaccard_join, mixing, personal_data, repeated_passages, token_files

# Invented texts: random words, copies, edited copies and odd rows; the personal data is made up for the test.
RNG = random.Random(11)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su", "ta", "vo") for b in ("ra", "di", "fe", "gu", "po", "Zi")]


def _text(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def _edited(text: str, changes: int) -> str:
    words = text.split(" ")
    for k in RNG.sample(range(len(words)), changes):
        words[k] = "new" + str(RNG.randrange(10 ** 6))
    return " ".join(words)


BASE = _text(150)
TEXTS = ([None, "", " \t\n", "one", "One", "two words", BASE, BASE.upper().lower(), BASE + " ", _text(3000)]
         + [_edited(BASE, k % 6) for k in range(40)] + [_text(RNG.randrange(1, 60)) for _ in range(20)]
         + [_text(30) + "\n" + BASE[:450] + "\n" + _text(9), "é" * 900, "mail a.b@c.de, +1 (555) 123-4567 or 10.0.0.1", "card 4111 1111 1111 1111"])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, ["a", "b", None, "c"][i % 4], "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, token string, size int").repartition(5)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_all_pairs(docs):
    sets = {3 * i + 1: _shingles(t) for i, t in enumerate(TEXTS)}
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


def test_only_texts_that_are_compared_are_written_and_none_are_left(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    texts = [_text(60) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (40, texts[3] + " end"), (41, None), (None, texts[5])], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {**{i: i for i in range(42)}, 40: 3, None: None}
    assert not [f for f in tmp_path.rglob("*.parquet") if "text" in " ".join(pq.read_schema(f).names)]
    passed = {r.doc_id for r in jaccard_join._likely_members(docs, docs.where("doc_id in (3, 40)").select("doc_id")).collect()}
    assert {3, 40} <= passed and len(passed) < 10


def test_only_sets_of_copies_are_shuffled_to_drop_copies(spark):
    # Document 7 stands there twice, once as a copy of 3 and once with a set of its own.
    sets = spark.createDataFrame([(k, k) for k in range(200)] + [(7, 3)], "doc_id long, set_a long")
    copies = spark.createDataFrame([(k, 5 if k == 9 else k) for k in range(200)] + [(7, 3)], "doc_id long, first long")
    kept = jaccard_join._one_of_each(sets, copies)
    assert sorted(tuple(r) for r in kept.collect()) == sorted([(k, k) for k in range(200) if k != 9] + [(7, 3)])
    doubtful = {r.doc_id for r in sets.where(jaccard_join._likely_in(copies.where("doc_id <> first"))).collect()}
    assert {7, 9} <= doubtful and len(doubtful) < 10


def test_texts_that_only_meet_in_a_list_are_not_compared(spark, tmp_path, monkeypatch):
    # Invented texts: any two neighbours share a passage of eight words, and the last two are near copies.
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    shared = [" ".join(f"s{k}_{j}" for j in range(8)) for k in range(81)]
    texts = [f"{shared[k]} {' '.join(f'w{k}_{j}' for j in range(60))} {shared[k + 1]}" for k in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (80, texts[79] + " end")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {**{k: k for k in range(80)}, 80: 79}
    compared = [r for f in tmp_path.rglob("compared_pairs/*/*.parquet") for r in pq.read_table(f).to_pylist()]
    assert [{r["a"], r["b"]} for r in compared] == [{79, 80}]


def test_sketches_never_overstate_a_difference():
    for _ in range(300):
        own = np.array([RNG.randrange(1 << 64) for _ in range(RNG.randint(1, 400))], np.uint64)
        other = np.array([RNG.randrange(1 << 64) for _ in range(RNG.randint(0, 400))], np.uint64)
        a, b = np.unique(own), np.unique(np.concatenate([own[:RNG.randint(1, len(own))], other]))
        found = jaccard_join.least_difference(jaccard_join.sketch(a), jaccard_join.sketch(b))
        assert found == jaccard_join.least_difference(jaccard_join.sketch(b), jaccard_join.sketch(a)) <= len(np.setxor1d(a, b))
    assert jaccard_join.least_difference(jaccard_join.sketch(a), jaccard_join.sketch(a)) == 0


def test_repeated_strings_are_removed_like_by_brute_force(docs):
    raw = {3 * i + 1: (t or "").encode() for i, t in enumerate(TEXTS)}
    seen = Counter(t[k:k + 400] for t in raw.values() for k in range(len(t) - 399))
    for r in repeated_passages.without_repeats(docs).collect():
        text = raw[r.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(text), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_mix_reaches_targets_and_repeats(docs):
    rows = mixing.with_copies(docs).select("doc_id", "source", "size", "mix.*").toDF(
        "doc_id", "source", "own", "words", "source_size", "target", "copies").toPandas()
    again = mixing.with_copies(docs.repartition(3)).select("doc_id", "mix.copies").toPandas()
    assert dict(zip(rows.doc_id, rows.copies)) == dict(zip(again.doc_id, again.copies))
    assert rows.copies.between(0, 3).all() and (rows.own == 1).all()
    by_source = rows.groupby("source", dropna=False).agg(target=("target", "max"), largest=("words", "max"))
    by_source["taken"] = (rows.copies * rows.words).groupby(rows.source, dropna=False).sum()
    assert abs(by_source.target.sum() - rows.words.sum()) < 1e-6
    assert ((by_source.taken - by_source.target).abs() <= by_source.largest).all()
    assert mixing.mixed_documents(docs).count() == rows.copies.sum()


def test_personal_data_spans(docs):
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.find_personal_data(docs).collect()}
    last = 3 * (len(TEXTS) - 2) + 1
    assert found[last] == [("email", 5, 13), ("ip", 36, 44), ("phone", 15, 32)]
    assert found[last + 3] == [("card", 5, 24)]
    assert sum(map(len, found.values())) == 4


def test_token_files_round_trip(docs, spark, tmp_path):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}/ids", path)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, (row, text) in enumerate(zip(rows, TEXTS, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (3 * i + 1, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        shard = next(m for m in manifest.collect() if m.first_key <= row.doc_id <= m.last_key)
        assert token_files.Shard(shard.path).get(row.doc_id).tolist() == ids
    assert token_files.Shard(manifest.first().path).get(-7) is None


def test_words_are_encoded_together_and_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Invented texts, some with signs that the encoder uses itself or that look like special tokens.
    words = ["".join(own) for own in product("aeiorstn", repeat=4)]
    texts = [" ".join(f"{word}. {word}é, {word}'s" for word in words), None, "", " ", "a\x01b \x01 ~", "a,\u0308 b., c", "İx ab",
             "<|endoftext|> <|ENDOFTEXT|> Ab", "Ab, cd. ,", ". x", "\u0085 \x1c x", "x" * 5000]
    encoder, asked = token_files.WordEncoder(path), []
    tokenizer = encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=lambda batch, **given: asked.append(len(batch)) or tokenizer.encode_batch_fast(batch, **given))
    own = [ids for flat, sizes in encoder.encode(pa.array(texts)) for ids in np.split(flat, np.cumsum(sizes)[:-1])]
    assert [ids.tolist() for ids in own] == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END_ID] for t in texts]
    assert 10 * sum(asked) < len(words)
    before = len(asked)
    list(encoder.encode(pa.array(texts)))
    assert len(asked) == before


def test_alignment_is_the_plain_recurrence():
    for _ in range(100):
        a, b = ([RNG.randrange(4) for _ in range(RNG.randint(1, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if x == y else -0.5), table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
        assert decontamination.alignment_score(np.array(a), np.array(b)) == pytest.approx(table.max() / len(a))


def test_benchmark_copies_are_found_edited_and_exact(spark):
    item, other = _text(40), _text(50)
    rows = [(1, _text(90) + " " + item + " " + _text(20)), (2, _text(30) + " " + _edited(item, 4)), (3, _text(200)), (4, None), (5, item.upper())]
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7), (5, 7)}
    none = decontamination.benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"), items.limit(0))
    assert none.count() == 0 and "ExistingRDD" not in none._jdf.queryExecution().executedPlan().toString()


def test_shared_edited_copies_are_found_beside_an_exact_one(spark):
    # Invented texts: many documents hold the same edited copy, one quotes the item.
    item = " ".join(f"w{k}" for k in range(40))
    edited = " ".join("other" if k % 8 == 7 else f"w{k}" for k in range(40))
    rows = [(0, f"before {item} after"), *((k, f"{k} {edited} {k}") for k in range(1, 61))]
    found = decontamination.benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id: r.score for r in found.collect()} == {0: 1.0} | dict.fromkeys(range(1, 61), 33 / 40)


def test_copies_without_an_unchanged_run_are_found(spark):
    # Invented texts: every fifth word replaced, a word put in after every second one, and items of a few words.
    words = [f"w{k}" for k in range(40)]
    rows = [(1, " ".join("other" if k % 5 == 4 else w for k, w in enumerate(words))),
            (2, " ".join(w + " more" * (k % 2) for k, w in enumerate(words))),
            (3, "They asked: who was Ada Byron? Nobody knew."), (4, "who else was out there, Ada or Byron"), (5, "nothing of it")]
    items = spark.createDataFrame([(7, " ".join(words)), (8, "Who was Ada Byron"), (9, "knew")], "item_id long, text string")
    found = decontamination.benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7), (3, 8), (3, 9)}


def test_benchmark_copies_are_all_pairs_that_align(spark):
    # Invented texts over few words, so that many pairs come close to the wanted score.
    few = [f"w{k}" for k in range(9)]
    items = [" ".join(RNG.choice(few) for _ in range(n)) for n in range(1, 25)]
    texts = [" ".join(w for w in RNG.choice(items).split() * 2 + RNG.choices(few, k=9) if RNG.random() < 0.8) for _ in range(80)]
    words = lambda text: np.array([int(w[1:]) for w in text.split()])
    true = {(i, j): score for i, a in enumerate(texts) for j, b in enumerate(items) if (score := decontamination.alignment_score(words(b), words(a))) >= 0.6}
    found = decontamination.benchmark_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == true


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (jaccard_join.similar_documents(none), repeated_passages.without_repeats(none), mixing.with_copies(none),
                   personal_data.find_personal_data(none)):
        assert result.count() == 0
