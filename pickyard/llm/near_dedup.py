"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. A sketch keeps, for each of up to 128
hash functions, the smallest of exponentially distributed values over the set,
truncated to the exponent of a base close to 1 (Ertl, "SetSketch: Filling the
Gap between MinHash and HyperLogLog", 2021). Registers of a union are the
register-wise maxima, and two sets agree on a register about as often as their
Jaccard similarity.

1. Documents with equal sets collapse to one representative.
2. Bands of registers put similar sets into common buckets.
3. Every bucket member is compared with the bucket's smallest member. Pairs pass
   if the joint likelihood of their registers allows the threshold, and are then
   confirmed on the full shingle sets.
4. Buckets whose members are still in several groups are compared once more, in
   cells of bounded size. A cell counts the common shingles of all its members as
   one matrix product and returns only links that join two groups. So no candidate
   pair between two groups stays untested, and no list of pairs is made.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.llm.common import (folded_words, join_counted, list_column, map_batches, mixed, prepare,
                                 shingle_hashes, type_of, values_of)
from pickyard.llm.vector_dedup import spanning, whole_cells
from pickyard.operators.groups import connected_components

REGISTERS = 128
#: Base, rate and largest value of the registers: two bytes cover sets of up to 1e18 shingles.
BASE, RATE, LIMIT = 1.001, 20.0, 65535
#: Chance of missing a pair that lies exactly at the threshold.
MISS = 1e-4
#: A pair is confirmed on its sets unless its estimate is this far below the threshold
#: (over five standard errors).
MARGIN = 0.2

#: Members that a cell takes of each of its two chunks, and shingles that it counts at once.
MEMBERS, BLOCK = 256, 4096
CELL = ["bucket", "low", "high"]

_SALTS = np.random.default_rng(11).integers(1, 2**63, (2, REGISTERS), dtype=np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of 64-bit shingle hashes."""
    top = np.zeros(REGISTERS, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = (shingles[start:start + 4096, None] ^ _SALTS[0]) * (_SALTS[1] | np.uint64(1))
        np.maximum(top, part.max(axis=0), out=top)
    # The largest uniform value gives the smallest exponential one.
    least = -np.log((top.astype(np.float64) + 1.0) / 2.0**64 - 2.0**-54) / RATE
    level = np.floor(1.0 - np.log(np.maximum(least, 1e-300)) / math.log(BASE))
    return np.clip(level, 0, LIMIT).astype("<u2")


def band_rows(threshold: float) -> int:
    """The most registers per band with which a pair at the threshold is still
    found with probability 1 - MISS."""
    fits = [r for r in range(1, 17)
            if (1 - threshold**r) ** (REGISTERS // r) <= MISS]
    return max(fits, default=1)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray,
                      size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that makes the registers of each pair likeliest,
    given the sizes of both sets. The log likelihood is concave, so its slope
    is bisected."""
    greater, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - greater - less
    u = size_a / (size_a + size_b)
    v = 1.0 - u
    scale = (BASE - 1) / BASE

    def part(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(1.0 - x * scale, 1e-12)
        return -np.log(inner) / math.log(BASE), scale / inner / math.log(BASE)

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        j = (low + high) / 2
        (pg, dg), (pl, dl) = part(np.maximum(u - v * j, 0)), part(np.maximum(v - u * j, 0))
        slope = (equal * (v * dg + u * dl) / np.maximum(1 - pg - pl, 1e-12)
                 - greater * v * dg / np.maximum(pg, 1e-12)
                 - less * u * dl / np.maximum(pl, 1e-12))
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def sketched(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row of ``(doc_id, text)``: the size of its shingle set, two hashes
    of the whole set, and its registers."""
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, first, second, registers = [], [], [], []
        for text in values_of(batch.column("text")):
            found = np.unique(shingle_hashes(folded_words(text), shingle))
            sizes.append(len(found))
            first.append(int(found.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mixed(found).sum(dtype=np.uint64).view(np.int64)))
            registers.append(sketch(found).tobytes() if len(found) else None)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
             pa.array(second, pa.int64()), pa.array(registers, pa.binary())],
            ["doc_id", "n_shingles", "print_a", "print_b", "registers"])
    return map_batches(docs, f"doc_id {type_of(docs, 'doc_id')}, n_shingles long, print_a long,"
                             " print_b long, registers binary", kernel)


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, shingles)``: the full sets, as sorted hashes."""
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [np.unique(shingle_hashes(folded_words(t), shingle)).view(np.int64)
                for t in values_of(batch.column("text"))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), list_column(sets, pa.int64())], ["doc_id", "shingles"])
    return map_batches(docs, f"doc_id {type_of(docs, 'doc_id')}, shingles array<long>", kernel)


def plausible(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose registers don't speak against the threshold."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("rep").alias(name), F.col("registers").alias(f"r_{name}"),
                           F.col("n_shingles").alias(f"n_{name}"))

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        def registers(name: str) -> np.ndarray:
            joined = b"".join(batch.column(name).to_pylist())
            return np.frombuffer(joined, "<u2").reshape(batch.num_rows, REGISTERS)
        sizes = [batch.column(n).to_numpy().astype(float) for n in ("n_a", "n_b")]
        found = likely_similarity(registers("r_a"), registers("r_b"), *sizes)
        return batch.select(["a", "b"]).filter(pa.array(found >= threshold - MARGIN))

    kind = type_of(pairs, "a")
    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b"),
                       f"a {kind}, b {kind}", kernel)


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = shingle_sets(docs.join(ids, "doc_id", "left_semi"), shingle)
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")),
                       "b")
                 .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")),
                       "a"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.filter(common / union >= threshold).select("a", "b").distinct()


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    numbers = np.cumsum(shared) - 1
    owners, columns = owners[shared[columns]], numbers[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 16 million
    for start in range(0, int(shared.sum()), BLOCK):
        part = slice(*np.searchsorted(columns, [start, start + BLOCK]))
        held = np.zeros((len(sets), BLOCK), np.float32)
        held[owners[part], columns[part] - start] = 1
        common += held @ held.T
    return common


def joining_links(named: DataFrame, docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between members ``rep`` of a ``bucket`` that are in different
    groups ``own``; as many as it takes to join the groups."""
    split = (named.groupBy("bucket").agg(
        F.min("own").alias("first"), F.max("own").alias("last"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("rep")).alias("members")).filter("first < last")
        .groupBy("members", "n").agg(F.min("bucket").alias("bucket"))  # equal buckets need one look
        .select("bucket", F.ceil(F.col("n") / MEMBERS).cast("int").alias("chunks")))
    members = named.join(split, "bucket").withColumn("chunk", F.pmod(F.xxhash64("rep"), "chunks").cast("int"))
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "rep", "own", "bucket", F.least("chunk", "other").alias("low"),
        F.greatest("chunk", "other").alias("high")).checkpoint()
    sets = shingle_sets(docs.join(cells.select(F.col("rep").alias("doc_id")).distinct(), "doc_id",
                                  "left_semi"), shingle)
    placed = (cells.join(sets.withColumnRenamed("doc_id", "rep"), "rep")
                   .repartition(*CELL).sortWithinPartitions(*CELL))

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, found in whole_cells(batches, CELL):
            for cell in found:
                part = rows[cell]
                sizes = part["shingles"].map(len).to_numpy()
                common = common_shingles(part["shingles"].to_list())
                near = common / (sizes[:, None] + sizes - common) >= threshold
                group, names = pd.factorize(part["own"])
                i, j = np.nonzero(np.triu(near & (group[:, None] != group), 1))
                ties = spanning(group[i], group[j])
                yield pd.DataFrame({"a": names[[a for a, _ in ties]], "b": names[[b for _, b in ties]]})
    kind = type_of(named, "rep")
    return placed.mapInPandas(link, f"a {kind}, b {kind}")


def ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents that are linked by shingle sets with a Jaccard
    similarity of ``threshold`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (true for that
    document). Documents with fewer words than ``shingle`` are one shingle;
    null, empty and blank texts have no shingle and link with nothing. Rows
    with a null id are returned as kept, without a component. Rows that share
    an id count as one document that has the links of all its texts.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = sketched(docs, shingle).checkpoint()
    linkable = signed.filter("n_shingles > 0 and doc_id is not null")
    reps = linkable.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("rep"))
    sets = (linkable.join(reps, ["print_a", "print_b"]).filter("doc_id = rep")
                    .select("rep", "registers", "n_shingles").dropDuplicates(["rep"])).checkpoint()

    rows = band_rows(threshold)
    band = F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // rows - 1)))
    banded = (sets.select("rep", "registers", band.alias("band"))
                  .select("rep", F.xxhash64("band", F.substring(
                      "registers", F.col("band") * (2 * rows) + 1, F.lit(2 * rows))).alias("bucket")))
    leaders = (banded.groupBy("bucket").agg(F.min("rep").alias("leader"), F.max("rep").alias("last"))
                     .filter("leader < last").select("bucket", "leader"))
    shared = banded.join(leaders, "bucket").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        near = plausible(pairs.distinct(), sets, threshold).checkpoint()
        return confirmed(near, docs, shingle, threshold).checkpoint()

    def grouped(edges: DataFrame) -> DataFrame:
        return connected_components(edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    edges = linked(shared.filter("rep <> leader").select(*ordered("rep", "leader")))
    labels = grouped(edges)

    named = (shared.join(labels.select(F.col("node").alias("rep"), F.col("label").alias("own")),
                         "rep", "left")
                   .select("bucket", "rep", F.coalesce("own", "rep").alias("own"))).checkpoint()
    more = joining_links(named, docs, shingle, threshold).checkpoint()
    if not more.isEmpty():
        labels = grouped(edges.unionByName(more))

    return (signed.join(reps, ["print_a", "print_b"], "left")
                  .join(labels.withColumnRenamed("node", "rep"), "rep", "left")
                  .select("doc_id", "n_shingles",
                          F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "rep", "doc_id"))
                           .alias("component_id"))
                  .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                                 F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options: object) -> DataFrame:
    """The documents without those that an earlier one (by id) stands for. Of
    rows that share an id one stays; rows without an id all stay."""
    dropped = (near_duplicate_groups(docs, id_col, text_col, **options).filter("not kept")
               .select(F.col("doc_id").alias(id_col)).distinct().checkpoint())
    kept = join_counted(docs, dropped, id_col, "left_anti")
    repeated = (docs.filter(F.col(id_col).isNotNull()).groupBy(id_col).count().filter("count > 1")
                    .select(id_col)).checkpoint()
    if repeated.isEmpty():
        return kept
    once = join_counted(kept, repeated, id_col, "left_semi").dropDuplicates([id_col])
    return join_counted(kept, repeated, id_col, "left_anti").unionByName(once)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent similar."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                 shingle=3, threshold=0.85)
