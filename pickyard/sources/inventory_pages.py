"""Landed stock pages: balance records and location stock per SKU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickyard.functions import keys as K
from pickyard.sources.order_pages import first_array_key, first_of, is_array, parse_pages, vget

BALANCE = "inventory"
LOCATIONS = "inventory/locations-by-sku"
RECORD_KEYS = ["ResourceList", "data", "items", "Items", "records", "Records", "value"]


def _list_variant(top_v: Column, body: Column, names: list[str]) -> Column:
    """The record list: the body if it is an array, else the first named key
    holding an array, else the first array-valued key in document order."""
    first = first_array_key(top_v)
    named = [F.when(is_array(top_v[n]), vget(top_v[n], "$", "array<variant>")) for n in names]
    return F.coalesce(F.from_json(body, "array<variant>"), *named,
                      F.when(first.isNotNull(), vget(top_v[first], "$", "array<variant>")))


def unwrap_records(pages: DataFrame) -> DataFrame:
    """One row per balance record of the 'inventory' pages: ``page_id``,
    ``fetched_at``, ``pos`` (0-based) and ``rec`` (Variant)."""
    parsed = parse_pages(pages.filter(F.col("endpoint") == BALANCE)).filter(F.col("valid"))
    recs = _list_variant(F.col("top_v"), F.col("body"), RECORD_KEYS)
    return (parsed.select("page_id", "fetched_at", F.posexplode(recs).alias("pos", "rec"))
                  .withColumn("pos", F.col("pos").cast("int")))


def record_keys(rec: Column) -> Column:
    """Top-level keys of a record sorted by code point, joined with ','."""
    keys = F.map_keys(F.from_json(F.to_json(rec), "map<string,variant>"))
    return F.coalesce(F.array_join(F.array_sort(keys), ","), F.lit(""))


def _number(col: Column) -> Column:
    txt = F.trim(col)
    num = F.when(txt.rlike(K.NUMBER), txt.cast("double"))
    return F.when(num < 0, F.ceil(num)).otherwise(F.floor(num)).cast("bigint")


def normalize_balances(records: DataFrame) -> DataFrame:
    """Item, location, on-hand, allocated and available of each record;
    records without an item are skipped. Numeric text counts as its number;
    available defaults to on-hand minus allocated."""
    r = F.col("rec")
    item = first_of(r, ["$.ItemID", "$.ItemId", "$.ItemCode", "$.SKU",
                        "$.ItemIdentifier.ItemCode", "$.ItemIdentifier.Sku"])
    location = F.coalesce(first_of(r, ["$.Location", "$.LocationId",
                                       "$.LocationIdentifier.NameKey.Name",
                                       "$.LocationIdentifier.Name"]), F.lit(""))
    on_hand = F.coalesce(_number(first_of(r, ["$.OnHand", "$.QtyOnHand", "$.QuantityOnHand"])),
                         F.lit(0))
    allocated = F.coalesce(_number(first_of(r, ["$.Allocated", "$.QtyAllocated"])), F.lit(0))
    available_raw = vget(r, "$.Available")
    out = records.select("page_id", "fetched_at", "pos", item.alias("item_id"),
                         location.alias("location"), on_hand.alias("on_hand"),
                         allocated.alias("allocated"), available_raw.alias("_avail"))
    return (out.filter(F.col("item_id").isNotNull() & (F.trim("item_id") != ""))
               .withColumn("available", F.when(F.col("_avail").isNotNull(), _number(F.col("_avail")))
                           .otherwise(F.col("on_hand") - F.col("allocated")))
               .drop("_avail"))


def merge_balances(balances: DataFrame) -> DataFrame:
    """One balance per (item, location), NULL location equal to '': the
    record of the latest fetch, then highest page, then last position."""
    keyed = balances.withColumn("location", F.coalesce("location", F.lit("")))
    w = Window.partitionBy("item_id", "location").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").desc())
    return (keyed.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
                 .select("item_id", "location", "on_hand", "allocated", "available"))


def location_stock(pages: DataFrame, demand_lines: DataFrame | None = None) -> DataFrame:
    """Location stock of each SKU from its latest location page (latest
    fetch, then highest page id), for SKUs the given lines demand: ``sku``
    (normalised), ``pos``, ``location_id``, ``location_name`` as given,
    ``on_hand`` (0 if absent) and ``page_id``."""
    parsed = parse_pages(pages.filter(F.col("endpoint") == LOCATIONS)).filter(F.col("valid"))
    top_v = F.col("top_v")
    sku = K.sku_n(vget(top_v["sku"], "$"))
    lst = F.coalesce(F.when(is_array(top_v["ResourceList"]),
                            vget(top_v["ResourceList"], "$", "array<variant>")),
                     F.when(is_array(top_v["data"]), vget(top_v["data"], "$", "array<variant>")))
    per_page = parsed.select("page_id", "fetched_at", sku.alias("sku"), lst.alias("lst")) \
        .filter(F.col("sku").isNotNull())
    w = Window.partitionBy("sku").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    latest = per_page.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    if demand_lines is not None:
        wanted = demand_lines.select(K.sku_n("sku").alias("sku")).distinct()
        latest = latest.join(wanted, "sku", "left_semi")
    rows = latest.select("sku", "page_id", F.posexplode("lst").alias("pos", "e"))
    e = F.col("e")
    return rows.select(
        "sku", F.col("pos").cast("int").alias("pos"),
        vget(e, "$.LocationIdentifier.Id", "bigint").alias("location_id"),
        vget(e, "$.LocationIdentifier.NameKey.Name").alias("location_name"),
        F.coalesce(_number(vget(e, "$.OnHand")), F.lit(0)).alias("on_hand"),
        "page_id")
