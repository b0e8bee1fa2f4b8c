"""Document quality by hierarchical empirical Bayes, in Spark SQL but for a small regression.

A classifier judges each document by its form.  Sites and the paths below them add
evidence: a path's mean quality is shrunk towards its site's, and a site's towards
the corpus, by as much as their numbers of documents are small.  The shares of the
hierarchy move the odds of each of its documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialized

#: Labelled documents that the classifier is fitted on at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 50_000
#: A site or path weighs as much as its parent when it has this many documents.
PRIOR_DOCUMENTS = 20.0


def _form() -> dict[str, Column]:
    """Shares that tell prose from junk, each from 0 to about 1."""
    text = F.coalesce("text", F.lit(""))
    size = F.length(text) + 1
    words = F.split(F.lower(text), r"[\x20\x09-\x0D]+")
    share = lambda signs: (F.length(text) - F.length(F.regexp_replace(text, signs, ""))) / size
    return {
        "capitals": share("[A-Z]"), "signs": share(r"[^\p{L}\p{N}\s.,]"), "digits": share("[0-9]"),
        "distinct": F.size(F.array_distinct(words)) / F.sqrt(F.size(words) * 10.0), "repeated": F.size(F.array_distinct(words)) / F.size(words),
        "length": F.log(size) / 10, "lines": share(r"\n") * 10,
    }


def _fit(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    w = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(len(w)), rows.T @ (p - labels) + 1e-2 * w)
    return w


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, evidence, site_mean, path_mean, quality)`` for ``docs(doc_id, text, source, lang)``.

    ``source`` is the site and ``lang`` the path below it; nulls form groups of
    their own.  ``labels(doc_id, quality)`` are 0 or 1.  Without labels of both
    kinds every document's evidence is one half.
    """
    form = _form()
    shaped = materialized(docs.select("doc_id", "source", "lang", *[c.cast("double").alias(k) for k, c in form.items()]), "document_form")
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").alias("label"))
    known = shaped.join(chosen.orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS), "doc_id").select("label", *form).toPandas()
    weights = np.zeros(2 * len(form) + 1)
    if known["label"].nunique() == 2:
        x = known[list(form)].to_numpy(float)
        weights = _fit(np.column_stack([x, x ** 2, np.ones(len(x))]), known["label"].to_numpy(float))
    odds = F.lit(float(weights[-1]))
    for k, name in enumerate(form):
        odds = odds + float(weights[k]) * F.col(name) + float(weights[len(form) + k]) * F.col(name) ** 2
    judged = materialized(shaped.select("doc_id", "source", "lang", (1 / (1 + F.exp(-odds))).alias("evidence")), "document_evidence")

    paths = judged.groupBy("source", "lang").agg(F.sum("evidence").alias("total"), F.count("*").alias("n"))
    sites = paths.groupBy("source").agg(F.sum("total").alias("site_total"), F.sum("n").alias("site_n"))
    mean = sites.agg(F.sum("site_total") / F.sum("site_n")).first()[0]
    shrunk = lambda total, n, prior: (F.col(total) + PRIOR_DOCUMENTS * F.col(prior)) / (F.col(n) + PRIOR_DOCUMENTS)
    sites = sites.withColumn("mean", F.lit(mean).cast("double")).withColumn("site_mean", shrunk("site_total", "site_n", "mean")).withColumnRenamed("source", "site")
    paths = (paths.join(sites, F.expr("source <=> site")).withColumn("path_mean", shrunk("total", "n", "site_mean"))
             .select(F.col("source").alias("site"), F.col("lang").alias("path"), "mean", "site_mean", "path_mean"))
    logit = lambda c: F.log(F.greatest(F.col(c), F.lit(1e-6)) / F.greatest(1 - F.col(c), F.lit(1e-6)))
    return (judged.join(paths, F.expr("source <=> site and lang <=> path"))
            .select("doc_id", "evidence", "site_mean", "path_mean",
                    (1 / (1 + F.exp(-(logit("evidence") + logit("path_mean") - logit("mean"))))).alias("quality")))


def site_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return document_quality(docs, labels).withColumn("kept", F.col("quality") >= 0.5)
