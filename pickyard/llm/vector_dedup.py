"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector belongs to every filter whose direction
it exceeds a given inner product with. Close vectors share filters. The
directions are a random product code (Becker, Ducas, Gama and Laarhoven, 2016):
after a random rotation a vector is cut into blocks, each block has a few code
words, and any choice of one word per block is a direction. So millions of
directions need only a few inner products, and the filters of a vector are
listed by adding block scores and dropping sums that can't reach the bound.

Vectors meet in their filters, in cells of bounded size: the members of a large
filter are dealt to chunks, and each pair of chunks is a cell. They meet twice.
First only signs of random projections travel, 16 bytes a vector, and vectors
without a plausible partner drop out. The others are compared in double
precision. A pair counts only in the first filter that it shares, so link
counts are exact without a list of all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.llm.common import prepare, type_of
from pickyard.operators.groups import connected_components

BLOCKS = 2
#: Independent codes.
CODES = 8
#: Filters that two vectors at the threshold share on average, over all codes. With these
#: settings such vectors share none in fewer than 1 of 100 cases, closer ones more rarely.
SHARED = 16.0
#: Random vectors that a filter holds on average.
CROWD = 8.0
#: Random projections whose signs are compared first.
SIGNS = 128
#: Members of a filter that one cell takes from each side.
CHUNK = 1024
CELL = ["size", "filter", "low", "high"]


@lru_cache(maxsize=8)
def codes(size: int, words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each code a random rotation and the code words of each block."""
    rng = np.random.default_rng(size)
    width = -(-size // BLOCKS)
    out = []
    for _ in range(CODES):
        rotation = np.linalg.qr(rng.normal(size=(width * BLOCKS, width * BLOCKS)))[0][:size]
        book = rng.normal(size=(BLOCKS, words, width))
        out.append((rotation, book / np.linalg.norm(book, axis=2, keepdims=True) / np.sqrt(BLOCKS)))
    return out


@lru_cache(maxsize=8)
def projections(size: int) -> np.ndarray:
    return np.random.default_rng(size + 1).normal(size=(size, SIGNS))


def unit_vector(values: np.ndarray) -> np.ndarray:
    values = np.asarray(values, np.float64)
    values = values / np.abs(values).max()  # squares of the smallest and largest numbers overflow
    return values / np.linalg.norm(values)


def filter_shape(count: int, size: int, threshold: float) -> tuple[float, int]:
    """The bound on the inner product, and the code words per block, for
    ``count`` vectors of ``size`` components.

    Random vectors exceed the bound with probability CROWD / count. There are
    so many directions that vectors at the threshold share SHARED of them.
    """
    x = np.linspace(-1, 1, 4001)[1:-1]
    density = (1 - x * x) ** ((max(size, 4) - 3) / 2)
    tail = density[::-1].cumsum()[::-1] / density.sum()
    bound = float(x[np.searchsorted(-tail, -min(CROWD / max(count, 1), 0.2))])
    rest = (1 - x * x) ** ((max(size, 5) - 4) / 2)
    rest_tail = rest[::-1].cumsum()[::-1] / rest.sum()
    # Given the first vector's inner product, what the second one still needs.
    needed = (bound - threshold * x) / np.sqrt((1 - threshold**2) * (1 - x * x))
    both = (density * np.interp(needed, x, rest_tail))[x >= bound].sum() / density.sum()
    return bound, max(2, int(np.ceil((SHARED / CODES / both) ** (1 / BLOCKS))))


def filters_of(unit: np.ndarray, bound: float, words: int) -> np.ndarray:
    """Numbers of all directions with which a unit vector has at least ``bound``."""
    found = []
    for place, (rotation, book) in enumerate(codes(len(unit), words)):
        scores = np.matmul(book, (unit @ rotation).reshape(BLOCKS, -1, 1))[:, :, 0]
        best = scores.max(axis=1)
        sums, numbers = np.zeros(1), np.full(1, place)
        for k in range(BLOCKS):
            # Words that can't reach the bound with the best of all other blocks are left out.
            able = np.flatnonzero(scores[k] >= bound - best.sum() + best[k])
            sums = (sums[:, None] + scores[k, able]).ravel()
            numbers = (numbers[:, None] * words + able).ravel()
            kept = sums >= bound - best[k + 1:].sum()
            sums, numbers = sums[kept], numbers[kept]
        found.append(numbers)
    return np.concatenate(found)


def apart(near: np.ndarray, side: np.ndarray) -> np.ndarray:
    """The pairs that a cell answers for, once each: in a cell of two chunks
    only those between them."""
    if side.any():
        near &= side[:, None] != side[None, :]
    return np.triu(near, 1)


def plausible(rows: pd.DataFrame, cells: list[slice], threshold: float) -> np.ndarray:
    """The rows whose signs allow a link with another member of their cell."""
    bits = np.unpackbits(np.frombuffer(b"".join(rows["signs"]), np.uint8).reshape(len(rows), -1),
                         axis=1).astype(np.float32) * 2 - 1
    side = rows["side"].to_numpy()
    differ = np.arccos(threshold) / np.pi
    least = SIGNS * (1 - 2 * (differ + 6 * np.sqrt(differ * (1 - differ) / SIGNS)))
    found = np.zeros(len(rows), bool)
    for cell in cells:
        near = bits[cell] @ bits[cell].T >= least
        if np.count_nonzero(near) > len(near):  # more than each with itself
            near = apart(near, side[cell])
            found[cell] = near.any(axis=0) | near.any(axis=1)
    return found


def cell_links(unit: np.ndarray, side: np.ndarray, filters: list[np.ndarray], current: int,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in one cell that are linked and share no filter
    before the ``current`` one."""
    i, j = np.nonzero(apart(unit @ unit.T >= threshold, side))
    if not len(i):
        return i, j
    earlier = [f[f < current] for f in filters]
    known, at = np.unique(np.concatenate(earlier), return_inverse=True)
    held = np.zeros((len(unit), len(known)), np.float32)
    held[np.repeat(np.arange(len(earlier)), [len(f) for f in earlier]), at] = 1
    held = held[:, held.sum(axis=0) > 1]
    first = (held @ held.T)[i, j] == 0
    return i[first], j[first]


def in_cells(assigned: DataFrame, payload: list[str]) -> DataFrame:
    """Send each vector with ``payload`` to the cells of its filters; filters
    with one member have none."""
    members = assigned.select("size", F.explode("filters").alias("filter"), "rep")
    crowds = (members.groupBy("size", "filter").agg(F.count("*").alias("n")).filter("n > 1")
                     .select("size", "filter", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    placed = members.join(crowds, ["size", "filter"]).withColumn(
        "chunk", F.pmod(F.xxhash64("rep"), "chunks").cast("int"))
    # A chunk meets every chunk, itself included, in one cell.
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "rep", "size", "filter", F.least("chunk", "other").alias("low"),
        F.greatest("chunk", "other").alias("high"),
        (F.col("chunk") > F.col("other")).alias("side"))
    return (cells.join(assigned.select("rep", *payload), "rep").repartition(*CELL)
                 .sortWithinPartitions(*CELL))


def spanning(i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to connect whatever the given links connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = x = parent.get(parent[x], parent[x])
        return x
    kept = []
    for a, b in zip(i.tolist(), j.tolist()):
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[rb] = ra
            kept.append((a, b))
    return kept


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (true for that vector). Null, empty and zero vectors,
    and those with null or non-finite components, link with nothing, and
    neither do vectors of different lengths. Rows without an id have no
    component and are kept. Rows with equal ids and vectors count as copies.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v"))
    sound = (F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", F.when(sound, F.col("v")).alias("v"))
    # Equal vectors are compared once and stand for all their copies.
    groups = (rows.filter("v is not null").groupBy("v")
                  .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))).checkpoint()
    # One row per vector length.
    shapes = {r["size"]: filter_shape(r["count"], r["size"], threshold)
              for r in groups.groupBy(F.size("v").alias("size")).count().collect()}
    id_type = type_of(groups, "rep")

    def assign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [unit_vector(v) for v in batch["v"]]
            yield batch.assign(
                size=[len(u) for u in units],
                signs=[np.packbits(u @ projections(len(u)) > 0).tobytes() for u in units],
                filters=[filters_of(u, *shapes[len(u)]) for u in units])
    assigned = groups.mapInPandas(
        assign, f"v {type_of(groups, 'v')}, rep {id_type}, copies long, size int, signs binary,"
                " filters array<long>").checkpoint()

    def screen(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cells in whole_cells(batches):
            yield rows.loc[plausible(rows, cells, threshold), ["rep"]].drop_duplicates()
    active = in_cells(assigned, ["signs"]).mapInPandas(screen, f"rep {id_type}").distinct()
    compared = assigned.join(active, "rep", "left_semi").checkpoint()

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cells in whole_cells(batches):
            units, filters = [unit_vector(v) for v in rows["v"]], rows["filters"].to_numpy()
            side, current = rows["side"].to_numpy(), rows["filter"].to_numpy()
            reps, counts = rows["rep"].to_numpy(), rows["copies"].to_numpy()
            for cell in cells:
                i, j = cell_links(np.array(units[cell]), side[cell], filters[cell],
                                  current[cell.start], threshold)
                if len(i):
                    rep, copies = reps[cell], counts[cell]
                    n = np.bincount(i, copies[j], len(rep)) + np.bincount(j, copies[i], len(rep))
                    linked, tree = np.flatnonzero(n), np.array(spanning(i, j)).T
                    yield pd.DataFrame({
                        "src": np.concatenate([rep[linked], rep[tree[0]]]),
                        "dst": np.concatenate([rep[linked], rep[tree[1]]]),
                        "n": np.concatenate([n[linked], np.zeros(len(tree[0]))]).astype(np.int64)})
    filled = in_cells(compared, ["v", "copies", "filters"])
    found = filled.mapInPandas(link, f"src {id_type}, dst {id_type}, n long").checkpoint()
    labels = connected_components(found.filter("n = 0").select("src", "dst"))
    links = found.filter("n > 0").groupBy(F.col("src").alias("rep")).agg(F.sum("n").alias("n"))

    result = (groups.join(links, "rep", "left")
                    .join(labels.withColumnRenamed("node", "rep"), "rep", "left")
                    .select("v", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                            F.coalesce("label", "rep").alias("component_id")))
    return (rows.join(result, "v", "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id"))
                .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"),
                                               F.lit(True))))


def whole_cells(batches: Iterable[pd.DataFrame], columns: list[str] = CELL
                ) -> Iterator[tuple[pd.DataFrame, list[slice]]]:
    """Sorted rows with the places of their cells. The last cell of a batch
    may go on in the next one and waits for it."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        rows = batch if rest is None else rest if batch is None else pd.concat(
            [rest, batch], ignore_index=True)
        if rows is None or rows.empty:
            continue
        keys = rows[columns].to_numpy()
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        ends = [*starts[1:], len(rows)]
        whole = len(starts) - (batch is not None)
        if whole:
            yield rows, list(map(slice, starts[:whole], ends[:whole]))
        rest = None if batch is None else rows.iloc[starts[-1]:].reset_index(drop=True)


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
