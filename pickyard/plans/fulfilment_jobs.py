"""Jobs that follow orders through the warehouse: the hourly run, pick tickets, the
tracking board, recalls and products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickyard.functions import keys as K
from pickyard.functions.locations import parse_location
from pickyard.operators import allocation as A
from pickyard.operators import ledger, lines as L
from pickyard.operators.payloads import push_outcomes
from pickyard.plans.page_jobs import (IMPORT_COLS, merged_headers, page_lines_for_import, upsert_lines,
                                      with_stored_columns)
from pickyard.plans.run_jobs import record_allocation
from pickyard.sources.order_documents import child_tables, latest_documents, parse_documents
from pickyard.sources.releases import Release
from pickyard.sources.tables import read_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.current_lines(read_table(spark, data_dir, "order_lines"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_documents(parse_documents(read_table(spark, data_dir, "order_documents")))


def _customers(lines: DataFrame) -> DataFrame:
    """The customer on each order's first line."""
    return lines.groupBy("order_id").agg(F.min_by("customer_id", "order_item_id").alias("customer_id"))


def hourly_fulfilment_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Import the orders that are new on the landed pages, and allocate them by tiers from
    stock that nobody else was promised.

    Publishes the order lines, the ledger, one message per order with picks, and the
    locations to pick first. Returns one row per new order."""
    run = Release(spark, "hourly-fulfilment", target)
    stored = read_table(spark, data_dir, "order_lines")
    current = L.current_lines(stored)
    page_lines = page_lines_for_import(read_table(spark, data_dir, "order_pages"), "bulk").join(
        stored.select("order_id").distinct(), "order_id", "left_anti")
    scope = run.table("new_lines", with_stored_columns(page_lines, current))
    run.table("order_lines", upsert_lines(current, scope).drop("source"))

    lots = read_table(spark, data_dir, "inventory_lots")
    suggestions = read_table(spark, data_dir, "suggestions")
    others = suggestions.join(scope.select("order_item_id"), "order_item_id", "left_anti")
    free = ledger.lot_remaining(lots.withColumn("available_qty", F.coalesce("available_qty", F.lit(0))),
                                others)
    picks = A.allocate_tiered(scope.select(*IMPORT_COLS).filter(F.col("ordered_qty") > 0), free)
    picks, _ = record_allocation(run, picks, suggestions, scope, only_picked=True)
    places = (picks.join(lots.select("receive_item_id", "location_name"), "receive_item_id")
                   .join(scope.select("order_item_id", "order_id"), "order_item_id"))
    run.table("priority_locations", places.filter("location_name is not null")
              .select("location_name", F.lit(1).alias("priority")).distinct())
    orders = (ledger.line_status(scope, picks).groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("ordered_qty").alias("ordered_qty"),
        F.sum("allocated_qty").alias("allocated_qty"),
        (F.max("remaining_qty") <= 0).alias("complete"))
        .join(places.groupBy("order_id").agg(F.count_distinct("location_name").alias("locations")),
              "order_id", "left").fillna(0, ["locations"]))
    orders = run.table("new_orders", orders)
    run.publish()
    return orders


def pick_ticket_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One pick ticket per order, with the lots of its suggested picks in walking order:
    rack, shelf, bin; places whose name can't be read come last.

    Publishes the tickets, and the picks whose line or lot is unknown. A stop at an
    overpromised lot is marked, as the picker may find too little there."""
    lots, suggestions = (read_table(spark, data_dir, t) for t in ("inventory_lots", "suggestions"))
    lines = _current(spark, data_dir)
    wanted = suggestions.filter(F.col("qty") > 0)
    stops = (ledger.suggestions_for_lines(wanted, lines).groupBy("order_id", "receive_item_id")
             .agg(F.sum("qty").alias("qty"))
             .join(lots.select("receive_item_id", "location_name", "sku"), "receive_item_id")
             .join(ledger.overpromised_lots(lots, suggestions).select(
                 "receive_item_id", F.lit(True).alias("overpromised")), "receive_item_id", "left"))
    place = parse_location("location_name")
    walk = Window.partitionBy("order_id").orderBy(
        *(place[part].asc_nulls_last() for part in ("rack", "shelf_rank", "bin")), "receive_item_id")
    run = Release(spark, "pick-tickets", target)
    stops = run.table("stops", stops.select(
        "order_id", F.row_number().over(walk).alias("stop"), "receive_item_id", "location_name", "sku",
        "qty", F.coalesce("overpromised", F.lit(False)).alias("overpromised")))
    stop = F.struct(*(c for c in stops.columns if c != "order_id"))
    run.messages("tickets", stops.groupBy("order_id").agg(F.sort_array(F.collect_list(stop)).alias("stops")))
    run.table("unknown_picks", ledger.orphan_suggestions(
        wanted, read_table(spark, data_dir, "order_lines"), lots))
    run.publish()
    return stops


def order_tracking_board(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Where each order stands, from entry through allocation and sending to packing and
    closing. The board is stored by customer, so one customer's orders can be read alone."""
    lines = _current(spark, data_dir)
    totals = ledger.order_totals(ledger.line_status(lines, read_table(spark, data_dir, "suggestions")))
    pushes = push_outcomes(read_table(spark, data_dir, "push_log")).select(
        "order_id", F.col("outcome").alias("push"))
    headers = merged_headers(read_table(spark, data_dir, "order_pages")).select(
        "order_id", F.col("status").alias("page_status"))
    contents = F.flatten(F.transform("packages", lambda p: F.coalesce(
        F.array_compact(p["packageContents"]), F.array())))
    numbers = F.filter(F.col("packages.trackingNumber"), lambda n: F.trim(n) != "")
    documents = _documents(spark, data_dir).select(
        "order_id", F.col("status").alias("document_status"),
        F.aggregate(contents, F.lit(0.0), lambda t, c: t + F.coalesce(c["qty"], F.lit(0.0))).alias("packed"),
        F.array_sort(F.array_distinct(numbers)).alias("numbers"))
    board = totals.join(_customers(lines), "order_id")
    for table in (pushes, headers, documents):
        board = board.join(table, "order_id", "left")
    status, packed = F.coalesce("page_status", "document_status"), F.coalesce("packed", F.lit(0.0))
    stage = (F.when(status == 2, "cancelled").when(status == 1, "closed").when(packed > 0, "packed")
              .when(F.col("push") == "ok", "sent").when(F.col("allocated_qty") > 0, "allocated")
              .otherwise("open"))
    run = Release(spark, "tracking-board", target)
    board = run.table("tracking_board", board.select(
        "order_id", "customer_id", "ordered_qty", "allocated_qty", "push", packed.alias("packed_qty"),
        F.coalesce("numbers", F.array().cast("array<string>")).alias("tracking_numbers"),
        status.alias("status"), stage.alias("stage")), by=("customer_id",))
    run.publish()
    return board


def lot_recall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order that a lot was packed for or is promised to, so that a recall reaches
    all its customers."""
    documents, lines = _documents(spark, data_dir), _current(spark, data_dir)
    key = ["receive_item_id", "order_id"]
    serials = F.flatten(F.collect_list(F.coalesce("serial_numbers", F.array())))
    packed = (child_tables(documents)["package_contents"].filter("receive_item_id is not null")
              .groupBy(*key).agg(F.sum("qty").alias("packed_qty"),
                                 F.array_sort(F.array_distinct(F.array_compact(serials))).alias("serials")))
    wanted = read_table(spark, data_dir, "suggestions").filter(F.col("qty") > 0)
    promised = ledger.suggestions_for_lines(wanted, lines).groupBy(*key).agg(F.sum("qty").alias("promised_qty"))
    lots = read_table(spark, data_dir, "inventory_lots").select("receive_item_id", "receiver_id", "sku")
    return (packed.join(promised, key, "full")
            .join(_customers(lines).withColumn("known", F.lit(True)), "order_id", "left")
            .join(documents.select("order_id", F.col("customer_id").alias("billed")), "order_id", "left")
            .join(lots, "receive_item_id", "left")
            .select("receive_item_id", "order_id",
                    F.when(F.col("known"), F.col("customer_id")).otherwise(F.col("billed")).alias("customer_id"),
                    "receiver_id", "sku", F.coalesce("packed_qty", F.lit(0.0)).alias("packed_qty"),
                    F.coalesce("promised_qty", F.lit(0)).alias("promised_qty"),
                    F.coalesce("serials", F.array().cast("array<string>")).alias("serial_numbers")))


def items_ordered_together(spark: SparkSession, data_dir: str, partners: int = 5) -> DataFrame:
    """For each SKU the others that most often share an order with it, so that items picked
    together can be stored together."""
    sku = K.sku_n("sku")
    baskets = (_current(spark, data_dir).filter(F.col("ordered_qty") > 0)
               .select("order_id", sku.alias("sku")).filter("sku <> ''").distinct())
    orders = baskets.groupBy("sku").agg(F.count("*").alias("orders"))
    # Each pair is counted once and then seen from both sides.
    pairs = (baskets.join(baskets.withColumnRenamed("sku", "partner"), "order_id")
                    .filter(F.col("sku") < F.col("partner"))
                    .groupBy("sku", "partner").agg(F.count("*").alias("together")))
    both = pairs.select(F.explode(F.array(F.struct("sku", "partner", "together"), F.struct(
        F.col("partner").alias("sku"), F.col("sku").alias("partner"), "together"))).alias("p")).select("p.*")
    best = Window.partitionBy("sku").orderBy(F.desc("together"), "partner")
    return (both.withColumn("partner_rank", F.row_number().over(best))
                .filter(F.col("partner_rank") <= partners).join(orders, "sku")
                .select("sku", "partner_rank", "partner", "together", "orders",
                        (F.col("together") / F.col("orders")).alias("share")))


ITEMS_ORDERED_TOGETHER_SQL = """
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC) = 1
),
b AS (SELECT DISTINCT order_id, upper(trim(sku, ' ')) AS sku FROM cur
      WHERE ordered_qty > 0 AND upper(trim(sku, ' ')) <> ''),
n AS (SELECT sku, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT a.sku, c.sku AS partner, count(*) AS together
      FROM b a JOIN b c ON a.order_id = c.order_id AND a.sku <> c.sku GROUP BY 1, 2)
SELECT p.sku, CAST(row_number() OVER w AS INTEGER) AS partner_rank, partner, together, orders,
       together / orders AS share
FROM p JOIN n ON p.sku = n.sku
WINDOW w AS (PARTITION BY p.sku ORDER BY together DESC, partner)
QUALIFY row_number() OVER w <= 5
"""
