"""Quality scores learned from preferences between texts (Bradley-Terry).

A pair of a good and a bad labelled text says that the good one is preferred. The
chance of that is the logistic function of the difference of both scores, and a
score is linear in measures of the text, so the weights come from logistic
regression on feature differences. All labelled texts take part: they are dealt
into blocks, and every pair inside a block counts, so the work grows with the
number of texts and not with its square. The cut between bad and good is the
quantile of all labelled scores at the share of bad labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.llm.common import prepare, values_of
from pickyard.llm.quality_rules import text_counts
from pickyard.operators.running import global_rank

#: Labelled texts in a block, about.
BLOCK = 512
#: Score from which a text counts as good.
CUT = 0.3

_MARKS, _DIGITS = b".,!?;:", b"0123456789"


def measures(text: str | None) -> np.ndarray:
    """Numbers that tell prose from lists, noise and repetition; squares let
    the preference peak between two extremes."""
    n_words, chars, symbols, dup_lines, repeats, lines, capitals = text_counts(text)
    if not n_words:
        return np.zeros(20)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()

    def count_of(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))
    plain = np.array([
        np.log(n_words) / 5, chars / n_words / 5, min(1.0, 10 * symbols / chars),
        dup_lines / max(lines, 1), repeats / n_words, min(1.0, 5 * capitals / chars),
        len(set(words)) / n_words / max(0.1, 1 - 0.05 * np.log(n_words)),
        min(1.0, 3 * count_of(_MARKS) / n_words), min(1.0, 5 * count_of(_DIGITS) / chars), 1.0])
    return np.concatenate([plain, plain * plain])


def preference_sums(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Over all pairs of a good and a bad text: their number, the slope and the
    curvature of the log-likelihood, in one row."""
    a, b = x[good], x[~good]
    doubt = 1 / (1 + np.exp(np.clip((a @ weights)[:, None] - b @ weights, -30, 30)))
    slope = doubt.sum(axis=1) @ a - doubt.sum(axis=0) @ b
    spread = doubt * (1 - doubt)
    across = a.T @ spread @ b
    curve = (a.T * spread.sum(axis=1)) @ a + (b.T * spread.sum(axis=0)) @ b - across - across.T
    return np.concatenate([[doubt.size], slope, curve.ravel()])


def preference_weights(blocks: DataFrame, size: int, decay: float = 1e-3) -> np.ndarray:
    """Weights that make good texts score higher than bad ones, by Newton steps. Each row
    of ``blocks`` has a list ``texts`` of ``label, x``."""
    weights = np.zeros(size)
    for _ in range(15):
        def kernel(batches: Iterable[pa.RecordBatch], weights: np.ndarray = weights
                   ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                for texts in values_of(batch.column("texts")):
                    total += preference_sums(np.array([t["x"] for t in texts]),
                                             np.array([t["label"] for t in texts]) > 0, weights)
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])
        parts = blocks.mapInArrow(kernel, "sums array<double>").collect()
        pairs, *sums = np.sum([p.sums for p in parts], axis=0)
        slope, curve = np.split(np.array(sums) / pairs, [size])
        step = np.linalg.solve(curve.reshape(size, size) + decay * np.eye(size),
                               slope - decay * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def score_quantile(scores: DataFrame, share: float, count: int) -> float:
    """The exact quantile of ``score``, between two neighbours where it falls there."""
    place = share * (count - 1)
    low = int(place)
    near = (global_rank(scores, [F.asc("score"), F.asc("id"), F.asc("copy")])
            .filter(F.col("rank").isin(low, min(low + 1, count - 1))).orderBy("rank").collect())
    return near[0].score + (place - low) * (near[-1].score - near[0].score)


def fit_quality(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Learn ``(weights, cut)`` from all labelled texts. Null labels are left out; both
    labels must occur."""
    prepare(texts.sparkSession)
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                    .select(F.col(id_col).alias("id"), F.col(label_col).alias("label")))

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t) for t in values_of(texts)], pa.list_(pa.float64()))
    # Texts are measured first, so that a join moves only the numbers.
    measured = (texts.select(F.col(id_col).alias("id"),
                             F.arrow_udf(kernel, "array<double>").asNondeterministic()(
                                 F.col(text_col)).alias("x"))
                     .join(chosen, "id").select("id", "label", "x").checkpoint())
    count, good = measured.agg(F.count("*"), F.count(F.when(F.col("label") > 0, 1))).first()
    if not 0 < good < count:
        raise ValueError("preferences need texts of both labels")
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(-(-count // BLOCK)))
    blocks = (measured.groupBy(block.alias("block"))
                      .agg(F.sort_array(F.collect_list(F.struct("id", "label", "x"))).alias("texts"))
                      .checkpoint())
    weights = preference_weights(blocks, len(measures(None)))
    score = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    scores = measured.select(score.alias("score"), "id", F.monotonically_increasing_id().alias("copy"))
    return weights, score_quantile(scores, 1 - good / count, count)


def quality_score(text: Column, weights: np.ndarray, cut: float) -> Column:
    """Score of each text from 0 to 1; CUT lies at the quantile ``cut``. A text without
    words scores 0."""
    shift = np.log(CUT / (1 - CUT)) - cut

    def kernel(texts: pa.Array) -> pa.Array:
        found = np.array([measures(t) for t in values_of(texts)]).reshape(-1, len(weights))
        raw = np.where(found.any(axis=1), found @ weights + shift, -500)
        return pa.array(1 / (1 + np.exp(-np.clip(raw, -500, 500))))
    return F.arrow_udf(kernel, "double").asNondeterministic()(text)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document. A fifth of the ids is held out from the fit. Without
    documents there are no rows; with documents, both labels must occur."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    weights, cut = (np.zeros(1), 0.0) if docs.isEmpty() else fit_quality(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_score(F.col("text"), weights, cut).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
