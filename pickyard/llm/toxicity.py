"""Severity of toxic language by cumulative-link ordinal regression.

A text has a grade from 0 (harmless) up. One weighted sum of its terms decides
all grades: the chance of a grade above k is the logistic function of the sum
minus the k-th threshold, and the thresholds ascend. The expected severity is
the sum of these chances.

Labels that only say whether a text is toxic are refined first: toxic texts
count as severe if terms that go with toxic labels are denser in them than in
half of the toxic texts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.llm.common import prepare, values_of

#: Labelled texts that the fit uses at most, chosen by a hash of their ids.
SAMPLE = 20_000
#: Terms with weights: those whose use differs most between the labels.
TERMS = 500
#: Toxic texts in which a term must occur to count.
SEEN = 5

#: Chance of a grade above 0 from which a text counts as toxic. Toxic texts are rare, which
#: pulls chances down. Chosen on labelled texts outside the fit.
CUT = 0.3
#: Lengths of word beginnings that are terms of their own.
BEGINNINGS = (4, 6)

_TERM = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> list[str]:
    """Lower-case words and, marked by a hyphen, the beginnings of longer
    ones, which inflected and compound words share."""
    words = _TERM.findall(text.lower()) if text else []
    return words + [w[:n] + "-" for n in BEGINNINGS for w in words if len(w) > n]


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, decay: float = 1e-3,
                steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that make the grades likeliest, by
    Adam steps. Gaps between thresholds are exponentials of free parameters."""
    top = int(grades.max())
    share = np.array([(grades > k).mean() for k in range(top)])
    first = -np.log(share / (1 - share))
    free = np.concatenate([np.zeros(x.shape[1]), first[:1],
                           np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        weights, gaps = free[:x.shape[1]], np.exp(free[x.shape[1] + 1:])
        cuts = free[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])
        above = np.column_stack([np.ones(len(x)), chance((x @ weights)[:, None] - cuts),
                                 np.zeros(len(x))])
        low, high = above[rows, grades], above[rows, grades + 1]
        # d log(low - high) by the sum, and by the thresholds on both sides of the grade
        slope = np.column_stack([low * (1 - low), high * (1 - high)]) / np.maximum(
            low - high, 1e-12)[:, None]
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, -slope[:, 0])
        np.add.at(by_cut, grades + 1, slope[:, 1])
        by_cut = by_cut[1:-1] / len(x)
        gradient = np.concatenate([
            x.T @ (slope[:, 0] - slope[:, 1]) / len(x) - decay * weights, [by_cut.sum()],
            by_cut[::-1].cumsum()[::-1][1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        free += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(free[x.shape[1] + 1:])
    return free[:x.shape[1]], free[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])


def term_use(texts: DataFrame) -> DataFrame:
    """``term`` with the number of toxic and of other texts that use it."""
    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(terms_of(t))) for t in values_of(texts)],
                        pa.list_(pa.string()))
    terms = F.arrow_udf(kernel, "array<string>").asNondeterministic()(F.col("text"))
    return (texts.select("toxic", F.explode(terms).alias("term")).groupBy("term")
                 .agg(F.count_if(F.col("toxic") > 0).alias("toxic"),
                      F.count_if(F.col("toxic") <= 0).alias("other")))


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 sample: int = SAMPLE) -> tuple[dict[str, float], np.ndarray]:
    """Learn term weights and thresholds from at most ``sample`` labelled
    texts. Null labels are left out; both labels must occur."""
    prepare(docs.sparkSession)
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                    .select(F.col(id_col).alias("_id"), F.col(label_col).alias("toxic"))
                    .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    texts = (docs.join(F.broadcast(chosen), docs[id_col] == chosen["_id"])
                 .select("toxic", F.col(text_col).alias("text"))).checkpoint()
    totals = texts.agg(F.count_if(F.col("toxic") > 0).alias("toxic"),
                       F.count_if(F.col("toxic") <= 0).alias("other")).first()
    if not totals["toxic"] or not totals["other"]:
        raise ValueError("severity needs texts with both labels")
    in_toxic, in_other = F.col("toxic") / totals["toxic"], F.col("other") / totals["other"]
    spread = F.sqrt((F.col("toxic") + F.col("other") + 1) / (totals["toxic"] + totals["other"]))
    used = (term_use(texts).filter(F.col("toxic") >= SEEN)
            .withColumn("lead", (in_toxic - in_other) / spread)
            .orderBy(F.abs("lead").desc(), "term").limit(TERMS).collect())
    place = {row["term"]: i for i, row in enumerate(used)}
    telling = np.array([row["toxic"] / totals["toxic"] > 10 * row["other"] / totals["other"]
                        for row in used], bool)

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array([[len(found := terms_of(t)), *(place[w] for w in found if w in place)]
                         for t in values_of(texts)], pa.list_(pa.int32()))
    found = texts.select("toxic", F.arrow_udf(kernel, "array<int>")(F.col("text")).alias("at"))
    rows = found.toPandas()
    counts = np.array([np.bincount(at[1:], minlength=len(place)) for at in rows["at"]])
    density = counts[:, telling].sum(axis=1) / np.maximum(1, [at[0] for at in rows["at"]])
    toxic = rows["toxic"].to_numpy() > 0
    grades = toxic.astype(int) + (toxic & (density > np.median(density[toxic])))
    weights, cuts = fit_ordinal(np.log1p(counts), grades)
    return dict(zip(place, weights.tolist())), cuts


def severity(text: Column, weights: dict[str, float], cuts: np.ndarray) -> Column:
    """For each text a struct of ``severity`` (expected grade) and ``toxic``
    (by CUT); null and empty texts have no terms."""
    def kernel(texts: pa.Array) -> pa.Array:
        sums = []
        for text in values_of(texts):
            counts: dict[str, int] = {}
            for term in terms_of(text):
                if term in weights:
                    counts[term] = counts.get(term, 0) + 1
            sums.append(sum(weights[t] * np.log1p(n) for t, n in counts.items()))
        above = chance(np.array(sums)[:, None] - cuts)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= CUT)],
                                          ["severity", "toxic"])
    return F.arrow_udf(kernel, "struct<severity: double, toxic: boolean>").asNondeterministic()(text)


def document_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic. Without documents
    there are no rows; with documents, both labels must occur."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights, cuts = ({}, np.zeros(1)) if docs.isEmpty() else fit_severity(docs, labels)
    return (docs.select("doc_id", severity(F.col("text"), weights, cuts).alias("s"))
                .select("doc_id", "s.severity", "s.toxic"))
