"""Reading the landed tables and writing results as immutable snapshots.

Parquet tables cannot be updated in place, so every write of a keyed table
goes to a fresh snapshot folder under the target and readers take the newest
complete one. A job never overwrites the folder it is reading.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot="


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def has_files(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Whether ``folder`` directly holds a file matching ``pattern``."""
    fs, root, jvm = _fs(spark, folder)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, pattern))
    return found is not None and len(found) > 0


def list_snapshots(spark: SparkSession, target: str) -> list[str]:
    """Complete snapshot folders of ``target``, oldest first."""
    fs, root, jvm = _fs(spark, target)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append(status.getPath().toString())
    return sorted(done)


def write_snapshot(df: DataFrame, target: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of ``target`` and return its folder.

    The folder name sorts after every earlier snapshot; the write is all or
    nothing because readers ignore folders without a ``_SUCCESS`` marker.
    """
    name = f"{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{target.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_latest_snapshot(spark: SparkSession, target: str, fmt: str = "parquet",
                         schema=None) -> DataFrame | None:
    """The newest complete snapshot of ``target``, or None if there is none."""
    snaps = list_snapshots(spark, target)
    if not snaps:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(snaps[-1])


def export_csv(df: DataFrame, path: str) -> str:
    """Report export: one CSV file with a header, every field quoted and
    embedded quotes doubled. The rows keep the order of ``df``."""
    (df.coalesce(1).write.mode("errorifexists")
       .option("header", True).option("quoteAll", True)
       .option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
       .csv(path))
    return path


def write_outbox(payloads: DataFrame, path: str) -> str:
    """One JSON message per row of ``payloads`` (an order id and its body)."""
    payloads.write.mode("errorifexists").json(path)
    return path


def conform_table(df: DataFrame | None, schema, spark: SparkSession | None = None) -> DataFrame:
    """``df`` shaped to ``schema`` (a StructType or DDL string): declared
    columns in declared order and type, missing ones as NULL, extra ones
    dropped. A missing table (None) becomes an empty one."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if df is None:
        if spark is None:
            raise ValueError("a session is needed to build an empty table")
        return spark.createDataFrame([], schema)
    have = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = have.get(field.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
