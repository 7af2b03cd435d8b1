"""Batch-keyed snapshot folders for ``foreachBatch`` sinks.

Each micro-batch writes its output to ``<root>/batch=<id>-<attempt>``; a
folder counts once it has Spark's ``_SUCCESS`` marker. A replayed batch whose
output is already complete is skipped, and an interrupted attempt is simply
ignored, so the sink is idempotent without deleting anything.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pickyard.sources.tables import _fs

_NAME = re.compile(r"^batch=(\d+)-[0-9a-f]+$")


def complete_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id to one complete output folder."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return {}
    out: dict[int, str] = {}
    for status in fs.listStatus(path):
        m = _NAME.match(status.getPath().getName())
        if not (m and status.isDirectory()):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.setdefault(int(m.group(1)), status.getPath().toString())
    return out


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as the output of ``batch_id`` unless that batch is
    already complete; returns whether it wrote."""
    spark = df.sparkSession
    if batch_id in complete_batches(spark, root):
        return False
    df.write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return True


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """Union of every complete batch output (only batches below ``before``
    when given); an empty frame of ``schema`` when there is none."""
    done = complete_batches(spark, root)
    paths = [p for b, p in sorted(done.items()) if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


class BatchLog:
    """A table that batches append to. ``merge`` turns all rows into the current ones when
    they are read; every so many batches its result becomes the new base, so readers never
    go back further."""

    def __init__(self, spark: SparkSession, root: str, schema,
                 merge: Callable[[DataFrame], DataFrame], every: int = 32) -> None:
        self.spark, self.root, self.schema, self.merge, self.every = spark, root, schema, merge, every

    def open_with(self, rows: DataFrame) -> None:
        """Store what is there before the first batch, unless that has been done."""
        write_batch(rows, f"{self.root}/base", 0)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, self.root, batch_id)
        if (batch_id + 1) % self.every == 0:
            write_batch(self.current(before=batch_id + 1), f"{self.root}/base", batch_id + 1)

    def current(self, before: int | None = None) -> DataFrame:
        """The current rows, or those before a batch."""
        bases = {n: path for n, path in complete_batches(self.spark, f"{self.root}/base").items()
                 if before is None or n <= before}
        start = max(bases, default=0)
        paths = [path for n, path in complete_batches(self.spark, self.root).items()
                 if n >= start and (before is None or n < before)]
        paths += [bases[start]] if bases else []
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))
