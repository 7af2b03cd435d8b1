"""Hard negatives: for an anchor and its best matches of the same label, the rows
of other labels that score almost as high.

Vectors become integers, so scores are exact and don't depend on the order of
additions. Anchors and candidates meet in tiles, which are multiplied by Strassen's
method: seven products of half the size in place of eight, padded with zeros where
a side can't be halved. Each task streams its candidates past a group of anchors
and keeps a short list of leaders for each anchor; lists of different tasks merge
into one. The first pass finds the positives of each anchor, and the second one the
leaders inside the score window of each positive.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickyard.llm.common import prepare, type_of
from pickyard.session import shuffle_partitions

#: Anchors that one task holds in memory, beside a batch of candidates.
ANCHOR_GROUP = 8192
#: Rows of a tile on the anchors' and on the candidates' side.
TILE = (256, 1024)
#: Tiles with a side of at most this length are multiplied directly.
LEAF = 32
#: Squared length up to which scores, times the window's factors, fit in 64 bits.
LONGEST = 2.0**55


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    product = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return product[:rows, :columns]


class Leaders:
    """For each of many slots the ``size`` highest scores; of equal scores the
    smaller ids lead."""

    def __init__(self, slots: int, size: int) -> None:
        self.size = size
        self.rows = pd.DataFrame({"slot": [], "score": [], "id": []}).astype(np.int64)
        #: A score below this can't enter the slot's list.
        self.least = np.full(slots, np.iinfo(np.int64).min)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(slots):
            return
        fresh = pd.DataFrame({"slot": slots, "score": scores, "id": ids})
        touched = self.rows["slot"].isin(fresh["slot"])
        rows = pd.concat([self.rows[touched], fresh]) if touched.any() else fresh
        rows = rows.sort_values(["slot", "score", "id"], ascending=[True, False, True])
        rows = rows[rows.groupby("slot").cumcount() < self.size]
        full = rows[rows.groupby("slot").cumcount() == self.size - 1]
        self.least[full["slot"]] = full["score"]
        self.rows = pd.concat([self.rows[~touched], rows]) if len(self.rows) else rows


def matrix(vectors: Iterable[np.ndarray], width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = list(vectors)
    out = np.zeros((len(vectors), max([width, *map(len, vectors)])), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def tile_scores(anchors: pd.DataFrame, batch: pd.DataFrame
                ) -> Iterator[tuple[slice, pd.DataFrame, np.ndarray]]:
    """Scores of all anchors (rows) with all rows of the batch (columns), tile by tile."""
    right = matrix(batch["v"])
    left = matrix(anchors["v"], right.shape[1])
    right = np.pad(right, ((0, 0), (0, left.shape[1] - right.shape[1])))
    for j in range(0, len(batch), TILE[1]):
        for i in range(0, len(anchors), TILE[0]):
            rows = slice(i, min(i + TILE[0], len(anchors)))
            yield rows, batch.iloc[j:j + TILE[1]], strassen(left[rows], right[j:j + TILE[1]].T)


def find_positives(anchors: pd.DataFrame, batches: Iterable[pd.DataFrame],
                   count: int) -> pd.DataFrame:
    """The leading other rows with each anchor's label."""
    best = Leaders(len(anchors), count)
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    for batch in batches:
        for rows, part, scores in tile_scores(anchors, batch):
            other = part["id"].to_numpy()
            fits = ((labels[rows, None] == part["label"].to_numpy()) & (ids[rows, None] != other)
                    & (scores >= best.least[rows, None]))
            i, j = np.nonzero(fits)
            best.add(i + rows.start, scores[i, j], other[j])
    found = best.rows
    return pd.DataFrame({"anchor_id": ids[found["slot"]], "id": found["id"], "score": found["score"]})


def find_negatives(anchors: pd.DataFrame, batches: Iterable[pd.DataFrame], count: int,
                   share: int) -> pd.DataFrame:
    """The leading rows of other labels in the window below each positive's score."""
    goals = anchors["goals"].to_list()
    most = max(map(len, goals))
    limit, known = np.zeros((len(anchors), most), np.int64), np.zeros((len(anchors), most), bool)
    for row, scores in enumerate(goals):
        limit[row, :len(scores)], known[row, :len(scores)] = scores, True
    floor = -(-share * limit // 100)
    best = Leaders(limit.size, count)
    labels = anchors["label"].to_numpy()
    for batch in batches:
        for rows, part, scores in tile_scores(anchors, batch):
            other = part["id"].to_numpy()
            apart = labels[rows, None] != part["label"].to_numpy()
            for k in range(most):
                slots = np.arange(rows.start, rows.stop) * most + k
                least = np.maximum(floor[rows, k], best.least[slots])
                i, j = np.nonzero(apart & known[rows, k, None] & (scores >= least[:, None])
                                  & (scores <= limit[rows, k, None]))
                best.add(slots[i], scores[i, j], other[j])
    found = best.rows
    row, k = np.divmod(found["slot"].to_numpy(), most)
    return pd.DataFrame({"anchor_id": anchors["id"].to_numpy()[row], "goal": limit[row, k],
                         "id": found["id"], "score": found["score"]})


def in_tiles(anchors: DataFrame, rows: DataFrame, groups: int, schema: str,
             search: Callable[[pd.DataFrame, Iterable[pd.DataFrame]], pd.DataFrame]) -> DataFrame:
    """Run ``search`` on every group of anchors and every chunk of rows."""
    chunks = max(1, -(-2 * shuffle_partitions(rows.sparkSession) // groups))
    cell = ["grp", "chunk"]

    def dealt(df: DataFrame, into: int, own: str, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(into)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    placed = dealt(anchors, groups, "grp", "chunk", chunks).withColumn("is_row", F.lit(False))
    placed = placed.unionByName(dealt(rows, chunks, "chunk", "grp", groups)
                                .withColumn("is_row", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in itertools.groupby(whole_parts(batches), lambda part: part[0]):
            held, first = [], None
            parts = (rows for _, rows in parts)
            for first in parts:  # anchors come before rows
                if first["is_row"].iloc[0]:
                    break
                held.append(first)
            if held and first["is_row"].iloc[0]:
                found = search(pd.concat(held, ignore_index=True), itertools.chain([first], parts))
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)
    return placed.repartition(*cell).sortWithinPartitions(*cell, "is_row").mapInArrow(run, schema)


def whole_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Sorted batches cut where the cell or the side changes, with their cells."""
    for batch in batches:
        rows = batch.to_pandas()
        for (*cell, _), part in rows.groupby(["grp", "chunk", "is_row"], sort=True):
            yield tuple(cell), part


def leading(found: DataFrame, by: list[str], count: int) -> DataFrame:
    """Merge the leaders of all tasks, with ``rank`` from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                   positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` selects.

    A component x counts as the integer ``floor(scale * x)``, and a row's score is its
    inner product with the anchor. Higher scores come first, then smaller ids. Each of an
    anchor's first ``positives`` other rows with its label is returned with the first
    ``negatives`` rows of other labels that score at least ``share`` percent of the
    positive's score and no more than it: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``. A positive without such rows
    has no row.

    Ids are integers. Rows without an id or a label, without a vector, or with a null or
    non-finite component take no part; neither do vectors too long for 64-bit scores (over
    700,000 with the default scale). Shorter vectors end in zeros. Of rows that share an id
    the one with the smallest label, then the smallest vector, takes part.
    """
    spark = vectors.sparkSession
    prepare(spark)
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("v", lambda x: F.floor(x * scale))
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .filter("id is not null and label is not null and v is not null").filter(sound)
            .filter(length * scale**2 <= LONGEST)
            .select("id", F.struct("label", whole.alias("v"), "anchor").alias("r"))
            .groupBy("id").agg(F.min("r").alias("r")).select(F.col("id").cast("long"), "r.*")).checkpoint()
    anchors = rows.filter("anchor").drop("anchor")
    rows = rows.drop("anchor")
    groups = max(1, -(-anchors.count() // ANCHOR_GROUP))

    best = in_tiles(anchors, rows, groups, "anchor_id long, id long, score long",
                    lambda a, b: find_positives(a, b, positives))
    chosen = leading(best, ["anchor_id"], positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    goals = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set("positive_score").alias("goals"))
    near = in_tiles(anchors.join(goals, "id"), rows, groups,
                    "anchor_id long, goal long, id long, score long",
                    lambda a, b: find_negatives(a, b, negatives, share))
    return (leading(near, ["anchor_id", "goal"], negatives)
            .withColumnRenamed("goal", "positive_score").join(chosen, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
