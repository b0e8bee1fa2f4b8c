"""Operators with trained models: held-out accuracy, recall against brute force, and invented pages."""

import numpy as np
import pyarrow as pa
import pytest

from tidemark import session
from tidemark.llm import page_text, site_quality, toxicity, vector_links


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    near = base[:60] + 0.1 * rng.normal(size=(60, 16))
    vectors = [*base.tolist(), *near.tolist(), *[base[0].tolist()] * 50, None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")).toPandas().set_index("vec_id")
    x = np.array(vectors[:410], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = (x @ x.T >= 0.9).sum(axis=1) - 1
    own = found.n_links.sort_index().to_numpy()
    assert (own[:410] <= true).all() and own.sum() >= 0.9 * true.sum()
    assert (own[410:] == 0).all() and found.component_id[409] == 0 and len(found) == len(rows)


def test_vectors_are_not_kept_once_for_each_list_they_look_into(spark, tmp_path, monkeypatch):
    x = np.random.default_rng(3).normal(size=(3000, 64)).astype(np.float32)
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(3000), "embedding": pa.FixedSizeListArray.from_arrays(x.ravel(), 64).cast(pa.list_(pa.float32()))}))
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    assert vector_links.linked_vectors(vectors).count() == 3000
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < x.nbytes
    directions = x[:500] / np.linalg.norm(x[:500], axis=1, keepdims=True)
    index = vector_links.fit(directions.astype(float))
    blocks = spark.createDataFrame([], "list int, block int, probes long, vectors array<struct<first: long>>")
    assert "Exchange" not in vector_links._compared(blocks, index, 0.9)._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up sentences; "grobnik" and "flumph" stand for insults.
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("aeioulnrstdm"), rng.integers(3, 9))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = list(rng.choice(words, 40))
        if i % 5 == 0:
            text[int(rng.integers(40))] = str(rng.choice(["grobnik", "flumph"]))
        rows.append((i, " ".join(text), "s", "en", int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, toxic int")


def test_training_scores_each_word_once_and_keeps_no_table(spark, labelled, monkeypatch):
    kept, plans, collect = set(spark.sparkContext._jsc.getPersistentRDDs()), [], type(labelled).toPandas

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return collect(df)

    monkeypatch.setattr(type(labelled), "toPandas", seen)
    toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept


def test_toxicity_on_held_out_texts_and_spellings(spark, labelled):
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    held = toxicity.with_toxicity(labelled.where("doc_id % 3 = 1"), model).toPandas()
    assert ((held.toxicity >= toxicity.THRESHOLD) == (held.toxic == 1)).mean() > 0.97
    texts = spark.createDataFrame([(1, "you g.r.o.b.n.i.k"), (2, "f l u m p h !"), (3, None), (4, "")], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(texts, model).collect()}
    assert min(scores[1], scores[2]) > 0.7 > 0.5 > max(scores[3], scores[4])


def test_spaced_words_end_with_their_text():
    # Made-up texts; "f l u m p h" stands for a spaced insult.
    texts = ["plan b", "f l u m p h", "x y", "", "z", "a b c", "f l u m p h and i", "o k"]
    scorer = toxicity.Scorer(np.random.default_rng(3).normal(size=toxicity.TRIPLES + 1))
    alone = [scorer.margins(pa.array([text]))[0] for text in texts]
    assert scorer.margins(pa.array(texts)).tolist() == pytest.approx(alone)


def test_quality_shrinks_small_sites(spark, labelled):
    labels = labelled.select("doc_id", (1 - labelled.toxic).alias("quality"))
    out = site_quality.document_quality(labelled, labels).toPandas()
    assert len(out) == 600 and out.quality.between(0, 1).all()
    assert out.site_mean.nunique() == 1


def test_page_text():
    # Made-up pages.
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href=1>Home</a></ul></nav><div class=ad>Buy</div><article><h1>A &amp; b</h1>"
            "<p>" + "Some  long\ntext. " * 9 + "<p>More.</article><footer>Us</footer></body></html>")
    blocks = page_text.read_blocks(page)
    model = page_text.train([(blocks, page_text.label_by_markup(blocks))] * 5)
    assert page_text.main_text(page, model) == "A & b\n" + " ".join(["Some long text."] * 9) + "\nMore."
    assert page_text.main_text(None, model) == page_text.main_text("", model) == ""


def test_page_text_without_a_marked_article():
    # Made-up pages: the model learns from one that marks its article and reads one that does not.
    prose = "The council met on Tuesday to discuss the new bridge, and several residents spoke at length. "
    marked = ("<body><nav><ul><li><a href=1>Home</a><li><a href=2>News</a><li><a href=3>All</a></ul></nav><div class=ad>Buy it.</div>"
              f"<article><h1>Title of it</h1><p>{prose * 3}<p>{prose}<p>Short.</p></article><footer>Us and <a href=4>them</a></footer>")
    page = ("<body class='has-sidebar'><header><h1>Site</h1></header><div id=cookie-notice><p>" + prose + "</div><div class=column><h2>Bridge</h2><p>" + prose * 2
            + "<ul><li>First point</ul><div class=ad-box>" + prose + "</div><p>" + prose + "<p>End.</p><form>Mail</form></div>"
            + "<div class=comments>" + f"<p>{prose * 2}</p>" * 9 + "</div><aside><p>" + prose + "</aside><div hidden>" + prose + "</div>")
    blocks = page_text.read_blocks(marked)
    model = page_text.train([(blocks, page_text.label_by_markup(blocks))] * 20)
    one = prose.strip()
    assert page_text.main_text(page, model).split("\n") == ["Bridge", f"{one} {one}", "First point", one, "End."]
