"""Lines that repeat across documents.

Only hashes of lines travel. They are range-partitioned together with their
document and sorted by hash, document (largest first) and position, so the lines
of a popular hash spread over several tasks. Each task streams through its rows:
the first document of a hash keeps its lines, and the others lose theirs once
enough documents have been seen.

A hash can start in one task and end in another. Its rows at a task's edge stay
undecided until the counts of all tasks that hold it are added up. That is at most
two hashes a task.

The result is a compressed bitmap of kept lines for each document; texts are
shuffled only if they are to be cut.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.llm.common import map_batches, prepare, type_of, values_of

BLANKS = " \t\n\v\f\r"
KEY = ["high", "low"]


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(high, low, doc_id, print, line)``: the 128-bit hash and number of every
    line that has at least ``min_chars`` characters between its blanks."""
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, numbers, hashes = [], [], []
        for row, text in enumerate(values_of(batch.column("text"))):
            for number, line in enumerate(text.split("\n") if text else ()):
                line = line.strip(BLANKS)
                if len(line) >= min_chars:
                    rows.append(row)
                    numbers.append(number)
                    # The lower case of bytes changes A-Z only.
                    hashes.append(xxhash.xxh3_128_digest(
                        line.encode("utf-8", "surrogatepass").lower()))
        halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
        owners = batch.select(["doc_id", "print"]).take(pa.array(rows, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *owners.columns,
             pa.array(numbers, pa.int32())], [*KEY, "doc_id", "print", "line"])
    return map_batches(docs, f"high long, low long, doc_id {type_of(docs, 'doc_id')}, print long,"
                             " line int", kernel)


def changes(rows: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Whether each row but the first differs from the one before it."""
    differ = np.zeros(max(rows.num_rows - 1, 0), bool)
    for name in columns:
        column = rows.column(name)
        differ |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return differ


class Run:
    """The documents seen so far of one hash."""

    def __init__(self, start: pa.RecordBatch, at_edge: bool) -> None:
        self.start, self.at_edge = start, at_edge
        self.docs, self.last = 0, None
        self.waiting: list[pa.RecordBatch] = []

    def add(self, rows: pa.RecordBatch, least: int) -> Iterator[pa.RecordBatch]:
        """Take the next rows and return what can be said of them."""
        doc = rows.column("doc_id")
        fresh = np.concatenate([[doc[0] != self.last], changes(rows, ["doc_id"])])
        order = self.docs + np.cumsum(fresh)
        self.docs, self.last = int(order[-1]), doc[-1]
        if self.at_edge:
            yield decided(rows, 0)
            return
        self.waiting.append(rows.filter(pa.array(order > 1)))
        if self.docs >= least:
            yield from (decided(part, None) for part in self.waiting)
            self.waiting = []

    def summary(self) -> Iterator[pa.RecordBatch]:
        """What other tasks that hold this hash need: its undecided rows, and
        its number of documents beside the first of them."""
        yield from (decided(part, 0) for part in self.waiting)
        yield decided(self.start, self.docs)


def decided(rows: pa.RecordBatch, docs: int | None) -> pa.RecordBatch:
    return rows.append_column("docs", pa.array([docs] * rows.num_rows, pa.int32()))


def stream_runs(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Sweep the sorted lines of one task. ``docs`` is null in lines to drop, 0 in
    undecided ones, and a count in the summaries of the first and last hash."""
    run = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = np.flatnonzero(changes(batch, KEY)) + 1
        starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]
        for place, (start, end) in enumerate(zip(starts, ends)):
            if end - start == 1 and 0 < place < len(starts) - 1:
                continue  # the only line with its hash
            rows = batch.slice(start, end - start)
            if run is None or any(rows.column(k)[0] != run.start.column(k)[0] for k in KEY):
                if run is not None and run.at_edge:
                    yield from run.summary()
                run = Run(rows.slice(0, 1), at_edge=run is None)
            yield from run.add(rows, least)
    if run is not None:
        yield from run.summary()


def repeated_lines(lines: DataFrame, least: int) -> DataFrame:
    """``(doc_id, print, line)``: the lines of all hashes that at least ``least``
    documents hold, without those of the largest ``doc_id`` of each hash."""
    order = [*KEY, F.desc("doc_id")]
    placed = lines.repartitionByRange(*order).sortWithinPartitions(*order, "print", "line")
    swept = placed.mapInArrow(
        lambda batches: merged(stream_runs(batches, least)),
        f"high long, low long, doc_id {type_of(lines, 'doc_id')}, print long, line int, docs int"
    ).checkpoint()
    # Two rows a task at most.
    totals = (swept.filter("docs > 0").groupBy(*KEY)
                   .agg(F.sum("docs").alias("n"), F.max("doc_id").alias("largest")))
    undecided = (swept.filter("docs = 0").join(F.broadcast(totals), KEY)
                      .filter((F.col("n") >= least) & (F.col("doc_id") < F.col("largest"))))
    columns = ["doc_id", "print", "line"]
    return swept.filter("docs is null").select(*columns).unionByName(undecided.select(*columns))


def merged(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put small batches together."""
    parts = iter(parts)
    while group := list(itertools.islice(parts, 256)):
        yield from pa.Table.from_batches(group).combine_chunks().to_batches()


def packed_lines(count: Column, dropped: Column) -> Column:
    """A compressed bitmap of ``count`` lines in which the ``dropped`` ones are 0."""
    def kernel(counts: pa.Array, dropped: pa.Array) -> pa.Array:
        maps = []
        for count, lines in zip(counts.to_pylist(), values_of(dropped)):
            keep = np.ones(count, bool)
            keep[lines or []] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(maps, pa.binary())
    return F.arrow_udf(kernel, "binary").asNondeterministic()(count, dropped)


def kept_lines(text: Column, bitmap: Column) -> Column:
    """The lines of a text that its bitmap keeps. Null stays null, and a text without a
    bitmap stays whole."""
    def kernel(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        cut = []
        for text, bitmap in zip(values_of(texts), values_of(bitmaps)):
            if text is not None and bitmap is not None:
                lines = text.split("\n")
                bits = np.frombuffer(zlib.decompress(bitmap), np.uint8)
                keep = np.unpackbits(bits, count=len(lines)).astype(bool)
                if not keep.all():
                    text = "\n".join(itertools.compress(lines, keep))
            cut.append(text)
        return pa.array(cut, pa.string())
    return F.arrow_udf(kernel, "string").asNondeterministic()(text, bitmap)


def line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines of each document to keep.

    Lines are equal if they differ only in blanks at their ends and in the case of
    A-Z. A line with at least ``min_chars`` characters between its blanks that
    occurs in at least ``min_docs`` documents goes, except from the document with
    the largest id, which keeps it as often as it has it.

    Returns one row per different id and text: ``doc_id``, ``print`` (hash of the
    text), ``n_lines``, ``n_dropped`` and ``keep`` (a compressed bitmap). Null and
    empty texts are one empty line. Rows that share an id count as one document.
    Rows without an id take no part.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("print")).filter("doc_id is not null")
    dropped = (repeated_lines(hashed_lines(docs, min_chars), min_docs)
               .groupBy("doc_id", "print").agg(F.collect_set("line").alias("dropped")))
    sizes = docs.select("doc_id", "print", (F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0))
                                            + 1).alias("n_lines")).distinct()
    return sizes.join(dropped, ["doc_id", "print"], "left").select(
        "doc_id", "print", "n_lines",
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"),
        packed_lines(F.col("n_lines"), F.col("dropped")).alias("keep"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        result: str = "lines", **options: int) -> DataFrame:
    """The documents without repeated lines (see ``line_bitmaps``), and a struct column
    ``result`` with ``n_lines`` and ``n_dropped``, which replaces one of that name.
    Rows without an id stay as they are, and their struct is null."""
    bitmaps = line_bitmaps(docs, id_col, text_col, **options).select(
        "doc_id", "print", F.struct("n_lines", "n_dropped").alias("counts"), "keep")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                       F.xxhash64(text_col).alias("print"))
    columns = [F.col(f"row.`{c}`") if c != text_col else
               kept_lines(F.col(f"row.`{c}`"), F.col("keep")).alias(c)
               for c in docs.columns if c != result]
    return rows.join(bitmaps, ["doc_id", "print"], "left").select(
        *columns, F.col("counts").alias(result))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts of every document, and the hash of the text without repeated lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", F.col("lines.n_lines").cast("long").alias("n_lines"),
        F.col("lines.n_dropped").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
