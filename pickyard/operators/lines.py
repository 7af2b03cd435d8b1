"""Order-line table operators: current versions, scoping and audits.

The landing table receives one row per upsert, so a line can appear in
several versions and exact repeats. Everything downstream works on the
current version of each line: the row with the latest ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickyard.functions.ids import distinct_ids, ids_column


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per key under ``order`` (last write wins when the
    order is descending time). Planned as a top-1 window, which Spark limits
    per group before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1).drop("_rank"))


def current_lines(order_lines: DataFrame) -> DataFrame:
    """One row per ``order_item_id``: the version with the latest
    ``updated_at``. Rows equal in id and time are copies, so no tie remains."""
    return latest_per_key(order_lines, ["order_item_id"], [F.col("updated_at").desc()])


def latest_line_versions(order_lines: DataFrame) -> DataFrame:
    """Current line plus the number of distinct versions it had."""
    cols = ["order_id", "customer_id", "item_id", "sku", "qualifier", "ordered_qty", "updated_at"]
    agg = (order_lines.groupBy("order_item_id")
           .agg(F.max_by(F.struct(*cols), "updated_at").alias("cur"),
                F.count_distinct("updated_at").alias("versions")))
    return agg.select("order_item_id", *[F.col("cur")[c].alias(c) for c in cols], "versions")


def open_demand_lines(order_lines: DataFrame) -> DataFrame:
    """Current lines with a positive ordered quantity: the lines allocators
    work on."""
    return current_lines(order_lines).filter(F.col("ordered_qty") > 0)


def line_version_changes(order_lines: DataFrame) -> DataFrame:
    """Lines upserted more than once: version count and how the quantity moved
    between the first and the last version."""
    versions = order_lines.select("order_item_id", "updated_at", "ordered_qty").dropDuplicates(
        ["order_item_id", "updated_at"])
    agg = versions.groupBy("order_item_id").agg(
        F.count("*").alias("versions"),
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"),
        F.min_by("ordered_qty", "updated_at").alias("first_qty"),
        F.max_by("ordered_qty", "updated_at").alias("last_qty"))
    return (agg.filter(F.col("versions") >= 2)
               .withColumn("qty_changed", ~F.col("first_qty").eqNullSafe(F.col("last_qty"))))


def select_lines(lines: DataFrame, order_ids_text: str, line_ids_text: str = "") -> DataFrame:
    """Scope lines by order-id and line-id lists written as free text. A line
    list without a valid id means whole orders."""
    spark = lines.sparkSession
    orders = distinct_ids(spark, order_ids_text).withColumnRenamed("id", "order_id")
    scoped = lines.join(F.broadcast(orders), "order_id", "left_semi")
    line_ids = distinct_ids(spark, line_ids_text).withColumnRenamed("id", "order_item_id")
    if not line_ids.isEmpty():
        scoped = scoped.join(F.broadcast(line_ids), "order_item_id", "left_semi")
    return scoped


def requested_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """The lines that at least one request covers. A request names orders and lines as
    free text in ``order_ids`` and ``line_ids``; without a valid line id it covers whole
    orders, else those of its lines that are in its orders."""
    named = requests.select(ids_column("order_ids").alias("orders"),
                            F.coalesce(ids_column("line_ids"), F.array().cast("array<bigint>"))
                            .alias("only"))
    named = named.select(F.explode("orders").alias("order_id"), "only")
    whole = named.filter(F.size("only") == 0).select("order_id").distinct()
    listed = named.select("order_id", F.explode("only").alias("order_item_id")).distinct()
    return lines.join(whole, "order_id", "left_semi").unionByName(
        lines.join(whole, "order_id", "left_anti")
             .join(listed, ["order_id", "order_item_id"], "left_semi"))


def report_page(lines: DataFrame, order_by: list[str], number: int, size: int) -> DataFrame:
    """Page ``number`` (1-based) of ``size`` rows of the sorted report, with
    the 1-based row number. Uses a global sort plus offset/limit, which Spark
    runs as a top-k of ``number * size`` rows per partition."""
    ordered = lines.orderBy(*order_by)
    top = ordered.limit(number * size)
    w = Window.orderBy(*order_by)
    return (top.withColumn("row_no", F.row_number().over(w).cast("bigint"))
               .filter(F.col("row_no") > (number - 1) * size))
