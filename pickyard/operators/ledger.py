"""The suggestion ledger: picks promised from lots to order lines.

Suggestions carry no key; repeated rows are separate promises and count each
time. Every operator here aggregates the ledger before it joins (partial
aggregation runs map-side), so a lot or line named by many picks never
multiplies the rows of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def allocated_per_line(suggestions: DataFrame) -> DataFrame:
    return suggestions.groupBy("order_item_id").agg(F.sum("qty").alias("allocated_qty"))


def suggested_per_lot(suggestions: DataFrame) -> DataFrame:
    return suggestions.groupBy("receive_item_id").agg(F.sum("qty").alias("suggested_qty"))


def line_status(lines: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Ordered, allocated (0 if none) and remaining quantity per line.
    Remaining is not clamped at 0; picks of unknown lines are ignored."""
    alloc = allocated_per_line(suggestions)
    return (lines.join(alloc, "order_item_id", "left")
                 .withColumn("allocated_qty", F.coalesce("allocated_qty", F.lit(0)).cast("bigint"))
                 .withColumn("remaining_qty", F.col("ordered_qty") - F.col("allocated_qty")))


def unallocated_lines(lines: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Lines whose ordered quantity exceeds what the ledger allocates."""
    return line_status(lines, suggestions).filter(F.col("ordered_qty") > F.col("allocated_qty"))


def lot_remaining(lots: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Available minus every suggested pick naming the lot (repeats count,
    unknown lines included). NULL available stays NULL; may be negative."""
    sugg = suggested_per_lot(suggestions)
    return (lots.join(sugg, "receive_item_id", "left")
                .withColumn("suggested_qty", F.coalesce("suggested_qty", F.lit(0)).cast("bigint"))
                .withColumn("remaining_qty", F.col("available_qty") - F.col("suggested_qty")))


def lots_with_stock_left(lots: DataFrame, suggestions: DataFrame) -> DataFrame:
    return lot_remaining(lots, suggestions).filter(F.col("remaining_qty") > 0)


def unreserved_lots(lots: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Lots no suggestion names, whatever its quantity."""
    named = suggestions.select("receive_item_id")
    return lots.join(named, "receive_item_id", "left_anti")


def suggestions_for_lines(suggestions: DataFrame, lines: DataFrame) -> DataFrame:
    """Each pick of a known line with the line's order id attached."""
    return suggestions.join(lines.select("order_item_id", "order_id"), "order_item_id", "inner")


def orphan_suggestions(suggestions: DataFrame, order_lines: DataFrame,
                       lots: DataFrame) -> DataFrame:
    """Picks naming a line or a lot that does not exist, with the reason."""
    line_ids = order_lines.select("order_item_id").distinct().withColumn("_line", F.lit(True))
    lot_ids = lots.select("receive_item_id").distinct().withColumn("_lot", F.lit(True))
    s = (suggestions.join(line_ids, "order_item_id", "left")
                    .join(lot_ids, "receive_item_id", "left"))
    reason = (F.when(F.col("_line").isNull() & F.col("_lot").isNull(), "neither")
               .when(F.col("_line").isNull(), "no_line")
               .when(F.col("_lot").isNull(), "no_lot"))
    return (s.withColumn("reason", reason).filter(F.col("reason").isNotNull())
             .select("order_item_id", "receive_item_id", "qty", "created_at", "reason"))


def overpromised_lots(lots: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Lots whose suggested picks exceed their available stock."""
    sugg = suggestions.groupBy("receive_item_id").agg(
        F.sum("qty").alias("suggested_qty"),
        F.count_distinct("order_item_id").alias("lines"))
    return (lots.select("receive_item_id",
                        F.coalesce("available_qty", F.lit(0)).alias("available"))
                .join(sugg, "receive_item_id", "inner")
                .filter(F.col("suggested_qty") > F.col("available"))
                .withColumn("over_qty", F.col("suggested_qty") - F.col("available"))
                .select("receive_item_id", "available", "suggested_qty", "over_qty", "lines"))


def replace_suggestions(existing: DataFrame, new_picks: DataFrame,
                        scope_lines: DataFrame | None = None) -> DataFrame:
    """New ledger: the existing picks of lines outside the scope (all picks
    dropped when no scope is given), then the new picks. ``origin`` tells
    them apart. Other columns of the ledger stay; new picks have the time of
    the run in ``created_at`` and NULL elsewhere. Re-running on its own output
    gives the same picks."""
    cols = [c for c in existing.columns if c != "origin"]
    if "created_at" in cols:
        now = F.current_timestamp().cast(existing.schema["created_at"].dataType)
        new_picks = new_picks.withColumn("created_at", now)
    if scope_lines is None:
        kept = existing.limit(0)
    else:
        kept = existing.join(scope_lines.select("order_item_id").distinct(),
                             "order_item_id", "left_anti")
    return (kept.select(*cols, F.lit("kept").alias("origin"))
                .unionByName(new_picks.select(*[c for c in cols if c in new_picks.columns],
                                          F.lit("new").alias("origin")), allowMissingColumns=True))


def order_totals(status: DataFrame) -> DataFrame:
    """Ordered, allocated and remaining quantity per order."""
    return status.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.sum("ordered_qty").alias("ordered_qty"),
        F.sum("allocated_qty").alias("allocated_qty"),
        F.sum("remaining_qty").alias("remaining_qty"))


def orders_with_lines(open_lines: DataFrame) -> DataFrame:
    """Orders with their open lines nested in line order. Customer and
    reference come from the order's smallest line id. The nested list is
    what the order shows, so its size is the order's own line count."""
    line = F.struct("order_item_id", "sku", "ordered_qty", "remaining_qty")
    head = F.struct("customer_id", "reference_num")
    agg = open_lines.groupBy("order_id").agg(
        F.min_by(head, "order_item_id").alias("head"),
        F.count("*").alias("line_count"),
        F.sort_array(F.collect_list(line)).alias("lines"))
    return agg.select("order_id", F.col("head.customer_id").alias("customer_id"),
                      F.col("head.reference_num").alias("reference_num"),
                      "line_count", "lines")
