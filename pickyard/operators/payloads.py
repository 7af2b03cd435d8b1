"""Outbound allocation messages, shipping-label codes and delivery outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def allocation_messages(orders: DataFrame, picks: DataFrame, keep_zero: bool = False) -> DataFrame:
    """One message per order of ``orders``: ``{"allocations":[{orderItemId,
    receiveItemId, qty}]}`` sorted by line, lot and quantity, one entry per
    pick row. Orders without an entry keep an empty list and are flagged by
    ``has_allocations`` = false. ``picks`` carry ``order_id``."""
    p = picks if keep_zero else picks.filter(F.col("qty") > 0)
    entry = F.struct(F.col("order_item_id").alias("orderItemId"),
                     F.col("receive_item_id").alias("receiveItemId"), F.col("qty").alias("qty"))
    per_order = p.groupBy("order_id").agg(F.sort_array(F.collect_list(entry)).alias("allocations"))
    out = orders.join(per_order, "order_id", "left").withColumn(
        "allocations", F.coalesce("allocations", F.array().cast(per_order.schema["allocations"]
                                                               .dataType)))
    return out.select(
        "order_id", F.to_json(F.struct("allocations")).alias("body"),
        (F.size("allocations") > 0).alias("has_allocations"),
        F.size("allocations").cast("bigint").alias("entry_count"))


def nested_messages(picks: DataFrame) -> DataFrame:
    """Per order, picks nested under their lines: ``{"orderItems":
    [{orderItemId, allocations:[{receiveItemId, qty}]}]}``, zero quantities
    kept. Two aggregation levels: lines first, then orders."""
    alloc = F.struct(F.col("receive_item_id").alias("receiveItemId"), F.col("qty").alias("qty"))
    per_line = picks.groupBy("order_id", "order_item_id").agg(
        F.sort_array(F.collect_list(alloc)).alias("allocations"),
        F.count("*").alias("n"))
    line = F.struct(F.col("order_item_id").alias("orderItemId"), F.col("allocations"))
    per_order = per_line.groupBy("order_id").agg(
        F.sort_array(F.collect_list(line)).alias("orderItems"),
        F.count("*").alias("line_count"), F.sum("n").alias("allocation_count"))
    return per_order.select("order_id", F.to_json(F.struct("orderItems")).alias("body"),
                            "line_count", F.col("allocation_count").cast("bigint"))


# 12 ASCII digits not touching another ASCII letter, digit or underscore.
UPC_TOKEN = r"(?<![0-9A-Za-z_])[0-9]{12}(?![0-9A-Za-z_])"


def upc_valid(code) -> "F.Column":
    """UPC-A check: 3 x (digits 1,3,...,11) + (digits 2,...,10) + digit 12
    is a multiple of 10."""
    d = [F.substring(code, i, 1).cast("int") for i in range(1, 13)]
    odd = d[0] + d[2] + d[4] + d[6] + d[8] + d[10]
    even = d[1] + d[3] + d[5] + d[7] + d[9]
    return F.pmod(3 * odd + even + d[11], F.lit(10)) == 0


def extract_upcs(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``upcs``: distinct valid UPC-A tokens in order of first
    appearance, and ``upc_count``."""
    tokens = F.regexp_extract_all(F.col(text_col), F.lit(UPC_TOKEN), 0)
    upcs = F.array_distinct(F.filter(tokens, upc_valid))
    return texts.withColumn("upcs", F.coalesce(upcs, F.array().cast("array<string>"))) \
                .withColumn("upc_count", F.size("upcs").cast("int"))


ZPL_TEMPLATE = ("^XA\n^PW600\n^FO50,40^A0N,40,40^FDUPC:^FS\n^FO50,100^BCN,120,Y,N,N\n"
                "^FD{upc}^FS\n^FO50,240^A0N,30,30^FD{upc}^FS\n^XZ")


def zpl_label(upc) -> "F.Column":
    """Printable barcode label text for one UPC."""
    head, mid, tail = ZPL_TEMPLATE.split("{upc}")
    return F.concat(F.lit(head), upc, F.lit(mid), upc, F.lit(tail))


def push_outcomes(log: DataFrame) -> DataFrame:
    """Outcome per order from the delivery log: 'ok', 'noop' or 'failed'.

    Attempts are taken in order (exact repeats once). The first attempt
    decides, unless it got 404, 405 or 501 and a later attempt got a 2xx:
    then the first later 2xx decides (``via_fallback``). A deciding 204, or
    a 2xx whose summary is empty or says "no change" / "no allocations", is
    a no-op."""
    att = log.dropDuplicates(["order_id", "attempt"])
    ok2xx = F.col("status").between(200, 299)
    per = att.groupBy("order_id").agg(
        F.min_by(F.struct("status", "summary", "attempt"), "attempt").alias("first"),
        F.min_by(F.when(ok2xx, F.struct("status", "summary", "attempt")),
                 F.when(ok2xx, F.col("attempt"))).alias("first_ok"),
        F.count("*").cast("int").alias("attempts"))
    first_status = F.col("first.status")
    # When the first attempt failed with one of these codes, any 2xx is a
    # later attempt.
    fallback = first_status.isin(404, 405, 501) & F.col("first_ok").isNotNull()
    deciding = F.when(fallback, F.col("first_ok")).otherwise(F.col("first"))
    st, summ = deciding["status"], deciding["summary"]
    low = F.lower(F.coalesce(summ, F.lit("")))
    noop = (st == 204) | (st.between(200, 299) & (
        summ.isNull() | (F.trim(summ) == "") | low.contains("no change")
        | low.contains("no allocations")))
    outcome = (F.when(noop, "noop").when(st.between(200, 299), "ok").otherwise("failed"))
    return per.select("order_id", outcome.alias("outcome"), fallback.alias("via_fallback"),
                      F.when(outcome == "failed", first_status).alias("failed_status"),
                      "attempts")


def integration_log(sent: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders sent to the outside sheet with the customer's name; sends of
    unknown customers are dropped."""
    names = customers.select("customer_id", "customer_name")
    return sent.join(names, "customer_id", "inner").select(
        "order_id", F.col("inserted_date").alias("processed_at"), "customer_name", "success")
