"""Jobs over stock: balance pages, location stock, the pallet picker, the
pick route and warehouse-map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.functions import keys as K
from pickyard.functions.locations import map_cell, parse_location
from pickyard.operators import lines as L
from pickyard.operators import pallets as PL
from pickyard.operators.merges import merge_rows
from pickyard.operators.slotting import assign_slots, cluster_slots, top_up_pallets
from pickyard.session import ensure_checkpoint_dir
from pickyard.sources import inventory_pages as IP
from pickyard.sources.releases import Release, latest_release
from pickyard.sources.tables import read_table


def _inv_pages(spark, data_dir):
    return read_table(spark, data_dir, "inventory_pages")


def inventory_page_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per balance record with the record's sorted key list."""
    recs = IP.unwrap_records(_inv_pages(spark, data_dir))
    return recs.select("page_id", "pos", IP.record_keys(F.col("rec")).alias("keys"))


def inventory_balance_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance records as item, location, on-hand, allocated, available."""
    bal = IP.normalize_balances(IP.unwrap_records(_inv_pages(spark, data_dir)))
    return bal.drop("fetched_at")


def merge_stock_balances(stored: DataFrame, incoming: DataFrame,
                         target: str | None = None) -> DataFrame:
    """Publish the stored balances with incoming ones merged in (see ``merge_rows``)."""
    run = Release(stored.sparkSession, "stock-balances", target)
    merged = run.table("stock_balances", merge_rows(stored, incoming, ["item_id", "location"]))
    run.publish()
    return merged


def inventory_balance_sync(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """One balance per item and location, the latest report winning. Balances of the last
    release under ``target`` that no page reports stay."""
    incoming = IP.merge_balances(IP.normalize_balances(IP.unwrap_records(_inv_pages(spark, data_dir))))
    last = latest_release(spark, target) if target else None
    stored = read_table(spark, last, "stock_balances") if last else incoming.limit(0)
    return merge_stock_balances(stored, incoming, target).drop("change")


def _stock(spark, data_dir):
    cur = L.current_lines(read_table(spark, data_dir, "order_lines"))
    return IP.location_stock(_inv_pages(spark, data_dir), cur), cur


def location_stock_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location stock of every demanded SKU from its latest location page."""
    return _stock(spark, data_dir)[0]


def full_pallet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-pallet size per SKU and whether each location holds one."""
    stock = _stock(spark, data_dir)[0]
    return PL.with_full_pallet_size(stock).select("sku", "pos", "on_hand", "full_pallet", "is_full")


def _picker(spark, data_dir):
    stock, cur = _stock(spark, data_dir)
    return PL.run_pallet_picker(cur.filter(F.col("ordered_qty") > 0), stock), stock, cur


def pallet_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole pallets by shelf order and remainders from shelf A per line."""
    return PL.picks(_picker(spark, data_dir)[0])


def pallet_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the pallet picker left short, with the reason it stopped."""
    return PL.shortfalls(_picker(spark, data_dir)[0])


def pallet_stock_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location stock left after the picker, with stranded remainders."""
    return PL.stock_after(_picker(spark, data_dir)[0])


def location_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-hand per lower-cased location name, labelled with the SKU first
    demanded there, with its map cell."""
    stock, cur = _stock(spark, data_dir)
    first_line = (cur.select(K.sku_n("sku").alias("sku"), "order_item_id")
                  .groupBy("sku").agg(F.min("order_item_id").alias("first_line")))
    named = stock.filter(F.col("location_name").isNotNull()).join(first_line, "sku", "left")
    agg = named.groupBy(F.lower("location_name").alias("location")).agg(
        F.sum("on_hand").alias("on_hand"),
        F.min_by("sku", F.struct("first_line", "sku")).alias("sku"))
    return agg.select("location", "on_hand", "sku",
                      F.concat_ws(": ", "sku", F.col("on_hand").cast("string")).alias("label"),
                      map_cell(F.col("location"), 1).alias("cell"))


def legacy_pallet_pick_run(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """The pallet picker over all current lines. Publishes its picks, the
    shortfalls, the stock after it and the heatmap."""
    run = Release(spark, "pallet-pick", target)
    result = run.table("picker_events", _picker(spark, data_dir)[0])
    picks = run.table("pallet_picks", PL.picks(result))
    run.table("pallet_shortfall", PL.shortfalls(result))
    run.table("pallet_stock_after", PL.stock_after(result))
    run.table("location_heatmap", location_heatmap(spark, data_dir))
    run.publish()
    return picks


def consolidation_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For SKUs whose lines stayed short for want of a full pallet: how many full pallets
    their partial ones could be merged into."""
    result, stock, _ = _picker(spark, data_dir)
    ensure_checkpoint_dir(spark)
    result = result.filter("kind <> 'pick'").checkpoint()
    short = (PL.shortfalls(result).filter("reason = 'NO_FULL_PALLET'").groupBy("sku")
             .agg(F.count("*").alias("short_lines"), F.sum("short_qty").alias("short_qty")))
    full = stock.groupBy("sku").agg(F.max("on_hand").alias("full_pallet"))
    partial = (PL.stock_after(result).join(full, "sku")
               .filter("on_hand_after > 0 and on_hand_after < full_pallet").groupBy("sku")
               .agg(F.count("*").alias("partial_locations"), F.sum("on_hand_after").alias("partial_qty")))
    return (short.join(full, "sku").join(partial, "sku", "left")
                 .fillna(0, ["partial_locations", "partial_qty"])
                 .select("sku", "short_lines", "short_qty", "full_pallet", "partial_locations",
                         "partial_qty", F.floor(F.col("partial_qty") / F.col("full_pallet"))
                         .alias("full_pallets")))


def location_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick priority per location: 1 where a full pallet was picked, 2
    where only partial picks were made, 9999 elsewhere."""
    result, stock, _ = _picker(spark, data_dir)
    locs = (stock.filter(F.col("location_name").isNotNull())
                 .select(F.upper(F.trim("location_name")).alias("location_name")).distinct())
    pk = (PL.picks(result).groupBy(F.upper(F.trim("location_name")).alias("location_name"))
          .agg(F.max(F.col("full_pallet").cast("int")).alias("any_full")))
    return locs.join(pk, "location_name", "left").select(
        "location_name",
        F.when(F.col("any_full") == 1, 1).when(F.col("any_full").isNotNull(), 2)
         .otherwise(9999).alias("priority"))


def pick_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each SKU's total demand from eligible locations nearest 01-A-01."""
    stock, cur = _stock(spark, data_dir)
    demand = cur.groupBy(K.sku_n("sku").alias("sku")).agg(F.sum("ordered_qty").alias("demand"))
    return PL.pick_route(demand, stock)


def location_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rack, shelf, bin and shelf rank of every lot's location."""
    lots = read_table(spark, data_dir, "inventory_lots")
    p = parse_location("location_name")
    return lots.select("receive_item_id", p["rack"].alias("rack"), p["shelf"].alias("shelf"),
                       p["bin"].alias("bin"), p["shelf_rank"].alias("shelf_rank"))


LOCATION_PARSE_SQL = """
WITH n AS (
  SELECT receive_item_id, upper(trim(location_name, ' ')) AS n,
         string_split(upper(trim(location_name, ' ')), '-') AS p
  FROM inventory_lots
),
ok AS (
  SELECT *, (len(p) = 3 AND regexp_full_match(p[1], '[0-9]{1,9}')
             AND regexp_full_match(p[3], '[0-9]{1,9}')
             AND p[2] IN ('A1', 'A', 'A2', 'B', 'C', 'D', 'E')) AS good
  FROM n
)
SELECT receive_item_id,
       CASE WHEN good THEN CAST(p[1] AS INTEGER) END AS rack,
       CASE WHEN good THEN p[2] END AS shelf,
       CASE WHEN good THEN CAST(p[3] AS INTEGER) END AS bin,
       CASE WHEN good THEN CAST(list_position(['A1', 'A', 'A2', 'B', 'C', 'D', 'E'], p[2]) AS INTEGER)
       END AS shelf_rank
FROM ok
"""


def location_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cell of every distinct lot location under both map layouts."""
    lots = read_table(spark, data_dir, "inventory_lots")
    names = lots.select("location_name").filter(F.col("location_name").isNotNull()).distinct()
    return names.select("location_name", map_cell("location_name", 1).alias("cell"),
                        map_cell("location_name", 2).alias("cell_alt"))


def slot_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC class and row-column slot of every SKU from how many current
    lines pick it."""
    cur = L.current_lines(read_table(spark, data_dir, "order_lines"))
    items = (cur.select(K.sku_n("sku").alias("sku_n")).filter(F.col("sku_n") != "")
                .groupBy("sku_n").agg(F.count("*").alias("pick_frequency")))
    return assign_slots(items).select("sku_n", "pick_frequency", "rank", "abc_class", "slot")


SLOT_ASSIGNMENT_SQL = """
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC) = 1
),
i AS (SELECT upper(trim(sku, ' ')) AS sku_n, count(*) AS pick_frequency FROM cur
      WHERE upper(trim(sku, ' ')) <> '' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY pick_frequency DESC, sku_n) - 1 AS rank FROM i)
SELECT sku_n, pick_frequency, rank,
       CASE WHEN pick_frequency > 80 THEN 'A' WHEN pick_frequency > 50 THEN 'B' ELSE 'C' END
         AS abc_class,
       'Row' || CASE WHEN pick_frequency > 80 THEN 1 WHEN pick_frequency > 50 THEN 2 ELSE 3 END
         || '-Column' || CAST(rank % 5 + 1 AS VARCHAR) AS slot
FROM r
"""


LOCATION_STOCK_CTE = """
cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC) = 1
),
p AS (
  SELECT page_id, fetched_at, upper(trim(json_extract_string(body, '$.sku'), ' ')) AS sku,
         CASE WHEN json_type(body, '$.ResourceList') = 'ARRAY' THEN json_extract(body, '$.ResourceList')
              WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END AS lst
  FROM inventory_pages
  WHERE endpoint = 'inventory/locations-by-sku' AND json_valid(body)
    AND json_type(body) = 'OBJECT'
),
latest AS (
  SELECT * FROM p WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY fetched_at DESC, page_id DESC) = 1
),
wanted AS (SELECT DISTINCT upper(trim(sku, ' ')) AS sku FROM cur),
e AS (
  SELECT l.sku, l.page_id, unnest(range(json_array_length(l.lst)::BIGINT)) AS pos, l.lst
  FROM latest l WHERE l.sku IN (SELECT sku FROM wanted) AND l.lst IS NOT NULL
),
stock AS (
  SELECT sku, CAST(pos AS INTEGER) AS pos,
         TRY_CAST(json_extract(lst, '$[' || pos || '].LocationIdentifier.Id') AS BIGINT) AS location_id,
         json_extract_string(lst, '$[' || pos || '].LocationIdentifier.NameKey.Name') AS location_name,
         coalesce(CAST(trunc(TRY_CAST(trim(json_extract_string(lst, '$[' || pos || '].OnHand'))
                                      AS DOUBLE)) AS BIGINT), 0) AS on_hand,
         page_id
  FROM e
)"""

LOCATION_STOCK_BY_SKU_SQL = f"""
WITH {LOCATION_STOCK_CTE}
SELECT sku, pos, location_id, location_name, on_hand, page_id FROM stock
"""

FULL_PALLET_SIZE_SQL = f"""
WITH {LOCATION_STOCK_CTE}
SELECT sku, pos, on_hand, max(on_hand) OVER (PARTITION BY sku) AS full_pallet,
       on_hand = max(on_hand) OVER (PARTITION BY sku) AS is_full
FROM stock
"""


def pallet_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put received quantities onto the first pallet of their item with room,
    whatever slot was planned for them."""
    incoming = read_table(spark, data_dir, "putaways").select(
        F.col("putaway_id").alias("incoming_id"), F.col("item_id").cast("string").alias("item"),
        F.coalesce("qty", F.lit(0)).alias("quantity"))
    pallets = (read_table(spark, data_dir, "pallets").filter("remaining_space > 0")
               .select(F.col("pallet_id").alias("pallet_no"), "remaining_space",
                       F.col("item_id").cast("string").alias("item"),
                       F.col("location_name").alias("location")))
    return top_up_pallets(incoming, pallets.filter("item is not null"))


def slot_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each pick batch sorted by destination, move an item to the next
    item's slot when they share category or destination."""
    items = read_table(spark, data_dir, "batch_items").withColumnRenamed("item_id", "item")
    return cluster_slots(items)
