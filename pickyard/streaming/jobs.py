"""Structured Streaming jobs over landing folders.

* Order import: landed order pages, imported micro-batch by micro-batch.
  The winning version of a line (latest fetch, then highest page) does not
  depend on arrival order, so each batch only appends its lines, and readers
  resolve them with the same rule as the batch import.
* Throughput: open orders per creation hour, by the latest version of each order, so
  one that closes leaves its hour. Pages may land up to 96 hours after their fetch;
  versions leave the streaming state then and stay in the log of latest versions.
* Allocation: each batch of arriving order lines is allocated by tiers
  against the stock that existing suggestions and earlier batches left; its
  picks are appended to the ledger, and what they take to running balances.

Progress lives in the query checkpoint; outputs are batch-keyed snapshots
(:mod:`pickyard.streaming.ledger_store`), so a restart resumes after the
last committed batch and a replayed batch writes nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampNTZType)

from pickyard.operators import allocation as A
from pickyard.operators import ledger, lines as L
from pickyard.operators import orders as O
from pickyard.plans.page_jobs import IMPORT_COLS, page_lines_for_import, upsert_lines
from pickyard.session import ensure_checkpoint_dir
from pickyard.sources import order_pages as P
from pickyard.sources.tables import read_table
from pickyard.streaming.ledger_store import BatchLog, complete_batches, read_batches, write_batch

LATENESS = "96 hours"

_STATE_SCHEMA = StructType([
    StructField("order_item_id", LongType()), StructField("order_id", LongType()),
    StructField("customer_id", LongType()), StructField("sku", StringType()),
    StructField("item_id", StringType()), StructField("qualifier", StringType()),
    StructField("ordered_qty", LongType()), StructField("updated_at", TimestampNTZType()),
    StructField("page_id", LongType()), StructField("order_pos", LongType()),
    StructField("item_pos", LongType())])


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def _pages_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


# -- order import -------------------------------------------------------------

def _best_versions(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("order_item_id").orderBy(
        F.col("updated_at").desc(), F.col("page_id").desc(), F.col("order_pos").desc(),
        F.col("item_pos").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def line_log(spark: SparkSession, state_root: str) -> BatchLog:
    """The versions of all imported lines, of which the latest ones are current."""
    return BatchLog(spark, state_root, _STATE_SCHEMA, _best_versions)


def import_pages_batch(pages: DataFrame, batch_id: int, state_root: str,
                       quarantine_root: str) -> None:
    """Append the lines of one batch of pages, and quarantine the pages that are
    not JSON."""
    write_batch(P.rejected_pages(pages), quarantine_root, batch_id)
    new = page_lines_for_import(pages, "bulk").select(
        *[F.col(f.name).cast(f.dataType) for f in _STATE_SCHEMA.fields])
    line_log(pages.sparkSession, state_root).append(new, batch_id)


def run_order_import_stream(spark: SparkSession, pages_source: str, work_dir: str,
                            max_files_per_batch: int | None = None,
                            timeout_s: int | None = None) -> None:
    """Import every page file available under ``pages_source`` (a folder or
    glob) and stop; run it again to pick up files landed since."""
    state_root, quarantine_root = f"{work_dir}/state", f"{work_dir}/quarantine"
    query = (_pages_stream(spark, pages_source, max_files_per_batch).writeStream
             .foreachBatch(lambda df, bid: import_pages_batch(df, bid, state_root, quarantine_root))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)


def imported_lines(spark: SparkSession, order_lines: DataFrame, work_dir: str) -> DataFrame:
    """The order-line table after the streamed import: page lines replace
    the stored current line of the same id."""
    page = line_log(spark, f"{work_dir}/state").current()
    return upsert_lines(L.current_lines(order_lines).select(*IMPORT_COLS), page)


def order_import_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed order pages into the order-line table and return
    the table once every available page is imported."""
    work = work_folder(spark, "order-import")
    run_order_import_stream(spark, f"{data_dir.rstrip('/')}/order_pages*.parquet", work)
    return imported_lines(spark, read_table(spark, data_dir, "order_lines"), work)


# -- throughput -----------------------------------------------------------------

_LATEST_SCHEMA = ("order_number string, latest struct<fetched_at: timestamp, page_id: bigint, "
                  "order_pos: bigint, hour: timestamp>")


def latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("order_number").agg(F.max("latest").alias("latest"))


def version_log(spark: SparkSession, work_dir: str) -> BatchLog:
    """The latest version of every order on the stream; ``hour`` is NULL unless it is open."""
    return BatchLog(spark, f"{work_dir}/versions", _LATEST_SCHEMA, latest_versions)


def run_throughput_stream(spark: SparkSession, pages_source: str, work_dir: str,
                          max_files_per_batch: int | None = None,
                          timeout_s: int | None = None) -> None:
    """Follow the latest version of every order on the page stream. The state holds one
    version per order and day of fetch until the watermark has passed that day; what a
    batch changes is appended to the log."""
    versions = O.order_versions(_pages_stream(spark, pages_source, max_files_per_batch))
    hour = F.when(F.expr(O.IS_LISTED), F.date_trunc("HOUR", F.col("created_at").cast("timestamp")))
    latest = (versions.select(
        F.col("order_number").cast("string").alias("order_number"), "page_id",
        F.col("order_pos").cast("long").alias("order_pos"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"), hour.alias("hour"))
        .withWatermark("fetched_at", LATENESS)
        .groupBy("order_number", F.window("fetched_at", "1 day"))
        .agg(F.max(F.struct("fetched_at", "page_id", "order_pos", "hour")).alias("latest"))
        .select("order_number", "latest"))
    query = (latest.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: version_log(spark, work_dir).append(df, bid))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)


def hourly_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Open orders per creation hour, by the latest version of each order."""
    hours = version_log(spark, work_dir).current().filter("latest.hour is not null")
    return (hours.groupBy(F.col("latest.hour").cast("timestamp_ntz").alias("window_start"))
                 .agg(F.count("*").alias("order_count"))
                 .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                         .alias("window_end"), "order_count"))


def throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders per creation hour over the order-page stream."""
    work = work_folder(spark, "throughput")
    run_throughput_stream(spark, f"{data_dir.rstrip('/')}/order_pages*.parquet", work)
    return hourly_counts(spark, work)


# -- allocation -------------------------------------------------------------------

_PICK_SCHEMA = StructType([StructField("order_item_id", LongType()),
                           StructField("receive_item_id", LongType()),
                           StructField("qty", LongType()), StructField("tier", LongType()),
                           StructField("line_pick", LongType()),
                           StructField("batch_id", LongType())])


def taken(picks: DataFrame) -> DataFrame:
    """What picks take from each lot and give to each line: ``side``, ``id`` and ``qty``."""
    sides = F.explode(F.array(
        F.struct(F.lit("line").alias("side"), F.col("order_item_id").alias("id")),
        F.struct(F.lit("lot").alias("side"), F.col("receive_item_id").alias("id"))))
    return total_balances(picks.select(sides.alias("s"), "qty").select("s.side", "s.id", "qty"))


def total_balances(balances: DataFrame) -> DataFrame:
    return balances.groupBy("side", "id").agg(F.sum("qty").alias("qty"))


def balance_log(spark: SparkSession, work_dir: str) -> BatchLog:
    return BatchLog(spark, f"{work_dir}/balances", "side string, id long, qty long", total_balances)


def allocate_lines_batch(lines: DataFrame, batch_id: int, lots: DataFrame, work_dir: str) -> None:
    """Allocate one batch of arriving lines: each line's open quantity is its
    ordered quantity less what it has got so far; lots start from available less
    what has been taken from them."""
    spark = lines.sparkSession
    balances = balance_log(spark, work_dir)
    book = balances.current(before=batch_id).checkpoint()
    got = book.filter("side = 'line'").withColumnRenamed("id", "order_item_id")
    used = book.filter("side = 'lot'").withColumnRenamed("id", "receive_item_id")
    status = ledger.line_status(L.current_lines(lines), got).filter(F.col("remaining_qty") > 0)
    stock = ledger.lot_remaining(lots.withColumn("available_qty",
                                                 F.coalesce("available_qty", F.lit(0))), used)
    picks = A.allocate_tiered(status, stock, open_col="remaining_qty")
    write_batch(picks.select("order_item_id", "receive_item_id", "qty",
                             F.col("tier").cast("bigint"), F.col("line_pick").cast("bigint"),
                             F.lit(batch_id).cast("bigint").alias("batch_id")),
                f"{work_dir}/picks", batch_id)
    stored = spark.read.schema(_PICK_SCHEMA).parquet(complete_batches(spark, f"{work_dir}/picks")[batch_id])
    balances.append(taken(stored), batch_id)


def run_allocation_stream(spark: SparkSession, lines_source: str, lots: DataFrame,
                          suggestions: DataFrame, work_dir: str,
                          max_files_per_batch: int | None = None,
                          timeout_s: int | None = None) -> None:
    schema = spark.read.parquet(lines_source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    ensure_checkpoint_dir(spark)
    balance_log(spark, work_dir).open_with(taken(suggestions))
    query = (reader.parquet(lines_source).writeStream
             .foreachBatch(lambda df, bid: allocate_lines_batch(df, bid, lots, work_dir))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)


def appended_picks(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(spark, f"{work_dir}/picks", _PICK_SCHEMA)


def allocation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the order lines arriving on the landing folder, batch by
    batch, and return the picks appended to the ledger."""
    work = work_folder(spark, "allocation")
    run_allocation_stream(spark, f"{data_dir.rstrip('/')}/order_lines*.parquet",
                          read_table(spark, data_dir, "inventory_lots"),
                          read_table(spark, data_dir, "suggestions"), work)
    return appended_picks(spark, work)
