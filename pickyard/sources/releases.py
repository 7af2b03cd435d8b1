"""The tables of one run, published together.

A release is a folder with one table per name, so other jobs can read it as their
data folder. Its marker is written last: readers see all tables of a run or none, and
a failed run changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from pickyard.session import ensure_checkpoint_dir
from pickyard.sources.tables import _fs, export_csv, write_outbox

PREFIX, MARKER = "release=", "_PUBLISHED"


class Release:
    """Collects the tables of one run under ``target``. Without a target, a new folder
    under the shared checkpoint folder takes them."""

    def __init__(self, spark: SparkSession, job: str, target: str | None = None) -> None:
        self.spark = spark
        target = target or f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self.folder = f"{target.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def table(self, name: str, rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """Store a table, in folders per value of the columns ``by``, and return it as
        stored, so nothing is computed again."""
        path = f"{self.folder}/{name}.parquet"
        rows.write.mode("errorifexists").partitionBy(*by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def messages(self, name: str, rows: DataFrame) -> None:
        """Store one JSON message per row."""
        write_outbox(rows, f"{self.folder}/{name}.json")

    def report(self, name: str, rows: DataFrame) -> None:
        """Store one quoted CSV file with a header, in the order of the rows."""
        export_csv(rows, f"{self.folder}/{name}.csv")

    def publish(self) -> str:
        """Make the release visible to readers and return its folder."""
        fs, marker, _ = _fs(self.spark, f"{self.folder}/{MARKER}")
        fs.create(marker).close()
        return self.folder


def latest_release(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest published release, or None if there is none."""
    fs, root, jvm = _fs(spark, target)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"{PREFIX}*/{MARKER}")) or []
    return max((status.getPath().getParent().toString() for status in found), default=None)
