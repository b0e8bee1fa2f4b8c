"""Toxicity of texts by a subsequence string kernel and a support vector machine.

Two words are alike as far as they share subsequences of three letters, gaps
lowering their weight, so an insult with inserted, dropped or spaced letters stays
close to the plain one.  A text is as toxic as its worst word.

Training takes labelled sentences.  The words that most set the sentences of toxic
documents apart are the landmarks of a Nyström approximation of the kernel, and a
linear support vector machine on the landmark features separates them from the
words of clean sentences.  As the kernel has explicit features (one per letter
triple), the whole machine folds into one weight per triple, and scoring a word is
a sum over its triples.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import text_slices, word_bounds, word_hashes

#: Labelled documents that training reads at most; they are chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
LANDMARKS = 400
#: Share of toxic sentences among those that hold a landmark.
PURITY = 0.75
#: The machine is trained against the most frequent clean words, and in each further round also against as
#: many that it took for the most toxic.
CLEAN_WORDS = 6_000
CLEAN_ROUNDS = 2
DECAY = 0.5
#: Longer words are looked at in overlapping windows of this many letters.
WINDOW = 12
#: From this score on a text counts as toxic.
THRESHOLD = 0.7
#: Word scores that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 20

#: Letter codes take six bits.
BITS, EDGE = 6, 28
TRIPLES = 1 << 3 * BITS
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: 1 to 26 are letters and the signs that stand in for them, 32 to 63 the last byte of other letters; 0 is left out.
_CODE = np.zeros(256, np.int64)
_CODE[128:192] = 32 + np.arange(64) % 32
for _k, _c in enumerate("abcdefghijklmnopqrstuvwxyz"):
    _CODE[[ord(_c), ord(_c.upper())]] = _k + 1
for _sign, _c in zip("013457@$", "oieastas", strict=True):
    _CODE[ord(_sign)] = _CODE[ord(_c)]


class Model(NamedTuple):
    """``weights`` of the letter triples, and the line that turns the worst word's margin into a log-odds score."""

    weights: np.ndarray
    slope: float
    offset: float
    landmarks: list[str]


@cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    at = np.array(list(combinations(range(length), 3)), np.int64).reshape(-1, 3).T
    return at, DECAY ** (at[2] - at[0] - 2.0)


def _features(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Triple codes and weights of words of one length, a row per word; each word's weights have norm 1.

    Both ends of a word count as letters, so that short words have more than one triple.
    """
    letters = np.pad(letters, ((0, 0), (1, 1)), constant_values=EDGE)
    at, weight = _triples(letters.shape[1])
    codes = (((letters[:, at[0]] << BITS) + letters[:, at[1]]) << BITS) + letters[:, at[2]]
    order = np.argsort(codes, axis=1)
    codes, values = np.take_along_axis(codes, order, 1), weight[order]
    # Repeats of a triple add up before the norm is taken.
    new = np.ones(codes.shape, bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    sums = np.bincount(np.cumsum(new.ravel()) - 1, values.ravel())
    row = np.repeat(np.arange(len(codes)), new.sum(axis=1))
    return codes, values / np.sqrt(np.bincount(row, sums ** 2, minlength=len(codes)))[:, None]


def word_margins(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's output for words given as rows of letter codes, padded with 0."""
    lengths = (letters > 0).sum(axis=1)
    out = np.full(len(letters), -1.0)
    for length in range(3, WINDOW + 1):
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) // 2_000) or 1):
            if len(part):
                codes, values = _features(letters[part, :length])
                out[part] = (weights[codes] * values).sum(axis=1) + weights[-1]
    return out


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], _CODE[data[np.minimum(at, len(data) - 1)]], 0)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a slice without other signs, and start, end and row of every window of a word.

    Letters that stand alone three times or more in a row are read as one word.
    """
    kept = _SPACE[data] | (_CODE[data] > 0)
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    data = data[kept]
    starts, ends, at = word_bounds(data, offsets)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    # Runs of single letters end with their text.
    single = np.where(ends - starts == 1, row, -1)
    edge = np.flatnonzero(np.diff(single, prepend=-2, append=-2))
    edge = np.column_stack([edge[:-1], edge[1:]])
    edge = edge[(single[edge[:, 0]] >= 0) & (edge[:, 1] - edge[:, 0] >= 3)]
    if len(edge):
        joined = [data[starts[a:b]] for a, b in edge]
        extra = np.cumsum([0, *map(len, joined)]) + len(data)
        data = np.concatenate([data, *joined])
        starts, ends = np.concatenate([starts, extra[:-1]]), np.concatenate([ends, extra[1:]])
        row = np.concatenate([row, row[edge[:, 0]]])
    more = np.maximum(0, -(-(ends - starts - WINDOW) // (WINDOW // 3)))
    index = np.repeat(np.arange(len(starts)), more + 1)
    step = np.arange(len(index)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    starts = starts[index] + step * (WINDOW // 3)
    return data, starts, np.minimum(starts + WINDOW, ends[index]), row[index]


class Scorer:
    """Margins of whole texts; remembers the words it has seen."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.seen, self.known = weights, np.zeros(0, np.uint64), np.zeros(0)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The worst word's margin of each text, -1 where there is no word of three letters."""
        out = np.full(len(texts), -1.0)
        for first, data, offsets in text_slices(texts):
            data, starts, ends, row = _windows(data, offsets)
            if not len(starts):
                continue
            words, example, at = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            place = np.minimum(np.searchsorted(self.seen, words), max(0, len(self.seen) - 1))
            old = self.seen[place] == words if len(self.seen) else np.zeros(len(words), bool)
            values = np.zeros(len(words))
            values[old] = self.known[place[old]]
            values[~old] = word_margins(_letters(data, starts[example[~old]], ends[example[~old]]), self.weights)
            if len(self.seen) > REMEMBERED_WORDS:
                self.seen, self.known = words, values
            else:
                merged = np.concatenate([self.seen, words[~old]])
                order = np.argsort(merged, kind="stable")
                self.seen, self.known = merged[order], np.concatenate([self.known, values[~old]])[order]
            np.maximum.at(out, first + row, values[at])
        return out


def _as_letters(words: list[str]) -> np.ndarray:
    raw = [w.encode() for w in words]
    data, ends = np.frombuffer(b"".join(raw) or b" ", np.uint8), np.cumsum([0, *map(len, raw)], dtype=np.int64)
    kept = _CODE[data] > 0
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    return _letters(np.append(data[kept], np.uint8(0)), ends[:-1], ends[1:])


def _landmark_features(letters: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values between words and landmarks."""
    own = [[x[0] for x in _features(mark[None, mark > 0])] for mark in landmarks]
    triples = np.unique(np.concatenate([codes for codes, _ in own]))
    table = np.zeros((len(triples) + 1, len(landmarks)), np.float32)
    for k, (codes, values) in enumerate(own):
        np.add.at(table[:, k], np.searchsorted(triples, codes), values)
    place = np.full(TRIPLES, len(triples))
    place[triples] = np.arange(len(triples))
    lengths = (letters > 0).sum(axis=1)
    out = np.zeros((len(letters), len(landmarks)))
    for length in range(3, WINDOW + 1):
        rows = np.flatnonzero(lengths == length)
        if len(rows):
            codes, values = _features(letters[rows, :length])
            for k in range(codes.shape[1]):
                out[rows] += values[:, k, None] * table[place[codes[:, k]]]
    return out


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps over the rows within the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, penalty), 1e-9))
    w, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(50):
        own = x[active] * weight[active, None]
        w = np.linalg.solve(own.T @ x[active] + ridge, own.T @ y[active])
        before, active = active, y * (x @ w) < 1
        if (before == active).all():
            break
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, of which at most ``limit`` are read.

    Copies of a sentence count once, so that the words of a text with many copies
    do not pass for a sign of its label.  Without toxic examples no text is toxic.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").cache()
    plain = F.translate(F.lower("text"), "013457@$", "oieastas")
    sentences = (known.select("toxic", F.explode(F.split(plain, r"[.!?\n]+")).alias("sentence"))
                 .groupBy("sentence").agg(F.max("toxic").alias("toxic")))
    words = (sentences.select("toxic", F.explode(F.array_distinct(F.split("sentence", r"[^a-z\x{80}-\x{10FFFF}]+"))).alias("word"))
             .where("length(word) > 2").groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).cache())
    total = sentences.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    none = Model(np.zeros(TRIPLES + 1), 0.0, -5.0, [])
    if not total.bad or not total.good:
        words.unpersist()
        known.unpersist()
        return none
    # The signed likelihood ratio of "in toxic sentences as often as in clean ones".
    share = total.bad / (total.bad + total.good)
    n, bad, good = F.col("bad") + F.col("good"), F.col("bad"), F.col("good")
    ratio = 2 * (F.when(bad > 0, bad * F.log(bad / (n * share))).otherwise(0) + F.when(good > 0, good * F.log(good / (n * (1 - share)))).otherwise(0))
    telling = (words.withColumn("ratio", ratio).where((bad > PURITY * n) & (F.col("ratio") > 12) & (F.length("word") <= WINDOW))
               .orderBy(F.desc("ratio"), "word").limit(LANDMARKS).toPandas())
    telling = telling[telling["ratio"] > telling["ratio"].max() / 20]
    if not len(telling):
        words.unpersist()
        known.unpersist()
        return none
    marks = _as_letters(telling["word"].tolist())
    among = _landmark_features(marks, marks)
    values, vectors = np.linalg.eigh(among)
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    harmless = words.where(F.col("bad") <= PURITY * n)
    against = harmless.orderBy(F.desc("good"), "word").limit(CLEAN_WORDS).toPandas()["word"].tolist()
    for step in range(CLEAN_ROUNDS + 1):
        x = np.vstack([among, _landmark_features(_as_letters(against), marks)]) @ root
        y = np.r_[np.ones(len(marks)), -np.ones(len(against))]
        w, bias = _separate(x, y, np.r_[np.full(len(marks), 5.0), np.full(len(against), 0.1)])
        folded = np.zeros(TRIPLES + 1)
        for mark, alpha in zip(marks, root @ w, strict=True):
            codes, parts = _features(mark[None, mark > 0])
            np.add.at(folded, codes[0], alpha * parts[0])
        folded[-1] = bias
        if step < CLEAN_ROUNDS:
            # Cut by margin only after the selection: as a filter, Spark would score every word a second time,
            # in workers of its own.
            close = (harmless.select("word", _margin(folded)("word").alias("margin"))
                     .orderBy(F.desc("margin"), "word").limit(CLEAN_WORDS).toPandas())
            against = sorted({*against, *close.loc[close["margin"] > -0.8, "word"]})
    words.unpersist()
    return _calibrated(known, Model(folded, 1.0, 0.0, telling["word"].tolist()))


def _calibrated(known: DataFrame, model: Model) -> Model:
    """Fit the log-odds of the label to the margin, by Newton steps, over all training documents."""
    rows = known.select("toxic", _margin(model.weights)("text").alias("margin")).toPandas()
    x, y = np.column_stack([np.clip(rows["margin"], -1, 1), np.ones(len(rows))]), rows["toxic"].to_numpy(float)
    w = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - y) + 1e-3 * w)
    known.unpersist()
    return model._replace(slope=float(w[0]), offset=float(w[1]))


def _margin(weights: np.ndarray):
    @F.arrow_udf("double")
    def margin(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(weights)
        for texts in parts:
            yield pa.array(scorer.margins(texts))

    return margin


def with_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each whole text; a null or empty text has no toxic word."""
    margin = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), _margin(model.weights)(F.coalesce("text", F.lit("")))))
    return docs.withColumn(column, 1 / (1 + F.exp(-(model.slope * margin + model.offset))))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Rows kept from training, for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_tables(spark: SparkSession, sf_dir: str) -> Model:
    """The model for a folder of tables, trained on its labelled documents that are not held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return train(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = with_toxicity(docs, train_on_tables(spark, sf_dir), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
