"""Jobs over the order-line table and the suggestion ledger.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame. The ``*_SQL`` constants state the same result in plain
SQL over the tables (registered as views under their names); the tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.functions import keys as K
from pickyard.operators import ledger, lines as L
from pickyard.operators.running import global_rank
from pickyard.sources.tables import read_table

CURRENT_LINES_CTE = """
cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC) = 1
)"""


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "order_lines")


def _sugg(spark, data_dir):
    return read_table(spark, data_dir, "suggestions")


def _lots(spark, data_dir):
    return read_table(spark, data_dir, "inventory_lots")


# -- current versions ------------------------------------------------------

def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per order line, with its number of versions."""
    return L.latest_line_versions(_lines(spark, data_dir))


LATEST_LINE_VERSIONS_SQL = f"""
WITH {CURRENT_LINES_CTE},
v AS (SELECT order_item_id, count(DISTINCT updated_at) AS versions FROM order_lines GROUP BY 1)
SELECT order_item_id, order_id, customer_id, item_id, sku, qualifier, ordered_qty, updated_at, versions
FROM cur JOIN v USING (order_item_id)
"""


def line_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines upserted more than once and how their quantity moved."""
    return L.line_version_changes(_lines(spark, data_dir))


LINE_VERSION_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT order_item_id, updated_at, ordered_qty FROM order_lines)
SELECT order_item_id, count(*) AS versions, min(updated_at) AS first_at, max(updated_at) AS last_at,
       arg_min(ordered_qty, updated_at) AS first_qty, arg_max(ordered_qty, updated_at) AS last_qty,
       arg_min(ordered_qty, updated_at) IS DISTINCT FROM arg_max(ordered_qty, updated_at) AS qty_changed
FROM v GROUP BY order_item_id HAVING count(*) >= 2
"""


def line_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised matching keys of current lines and of lots."""
    cur = L.current_lines(_lines(spark, data_dir))
    lots = _lots(spark, data_dir)

    def keys(df, side, id_col):
        return K.with_match_keys(df).select(
            F.lit(side).alias("side"), F.col(id_col).alias("id"),
            "sku_n", "item_str", "qual_n", "item_num")
    return keys(cur, "line", "order_item_id").unionByName(keys(lots, "lot", "receive_item_id"))


LINE_MATCH_KEYS_SQL = f"""
WITH {CURRENT_LINES_CTE},
u AS (
  SELECT 'line' AS side, order_item_id AS id, sku, item_id, qualifier FROM cur
  UNION ALL
  SELECT 'lot', receive_item_id, sku, item_id, qualifier FROM inventory_lots
)
SELECT side, id, upper(trim(sku, ' ')) AS sku_n, upper(trim(item_id, ' ')) AS item_str,
       nullif(upper(trim(qualifier, ' ')), '') AS qual_n,
       CASE WHEN regexp_full_match(upper(trim(item_id, ' ')), '[0-9]{{1,18}}')
            THEN CAST(upper(trim(item_id, ' ')) AS BIGINT) END AS item_num
FROM u
"""


def line_scope_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the five smallest order ids, chosen through a free-text id
    list that also carries tokens which are not ids."""
    cur = L.current_lines(_lines(spark, data_dir))
    first = [r.order_id for r in cur.select("order_id").distinct()
             .orderBy("order_id").limit(5).collect()]
    text = ", ".join(str(i) for i in first) + " abc 12.5"
    return L.select_lines(cur, text, "").select("order_item_id", "order_id", "sku", "ordered_qty")


LINE_SCOPE_SELECT_SQL = f"""
WITH {CURRENT_LINES_CTE},
o AS (SELECT DISTINCT order_id FROM cur ORDER BY order_id LIMIT 5)
SELECT order_item_id, order_id, sku, ordered_qty FROM cur WHERE order_id IN (SELECT order_id FROM o)
"""


def report_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 of 50 rows of the order-line report sorted by order and line."""
    cur = L.current_lines(_lines(spark, data_dir))
    page = L.report_page(cur.select("order_id", "order_item_id", "sku", "ordered_qty"),
                         ["order_id", "order_item_id"], 3, 50)
    return page.select("row_no", "order_id", "order_item_id", "sku", "ordered_qty")


REPORT_PAGE_SQL = f"""
WITH {CURRENT_LINES_CTE},
r AS (SELECT row_number() OVER (ORDER BY order_id, order_item_id) AS row_no,
             order_id, order_item_id, sku, ordered_qty FROM cur)
SELECT * FROM r WHERE row_no BETWEEN 101 AND 150
"""


def order_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines of customer 1 and SKU PK-01000-BLK updated from 10 March
    up to, not including, 21 March 2025."""
    cur = L.current_lines(_lines(spark, data_dir))
    return (cur.filter((F.col("customer_id") == 1)
                       & (K.sku_n("sku") == "PK-01000-BLK")
                       & (F.col("updated_at") >= F.lit("2025-03-10 00:00:00").cast("timestamp_ntz"))
                       & (F.col("updated_at") < F.lit("2025-03-21 00:00:00").cast("timestamp_ntz")))
               .select("order_item_id", "order_id", "customer_name", "sku", "ordered_qty",
                       "reference_num", "updated_at"))


ORDER_LINE_REPORT_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT order_item_id, order_id, customer_name, sku, ordered_qty, reference_num, updated_at
FROM cur WHERE customer_id = 1 AND upper(trim(sku, ' ')) = 'PK-01000-BLK'
  AND updated_at >= TIMESTAMP '2025-03-10 00:00:00' AND updated_at < TIMESTAMP '2025-03-21 00:00:00'
"""


# -- ledger ----------------------------------------------------------------

def line_allocation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, allocated and remaining quantity of every current line."""
    cur = L.current_lines(_lines(spark, data_dir))
    return ledger.line_status(cur, _sugg(spark, data_dir)).select(
        "order_item_id", "order_id", "ordered_qty", "allocated_qty", "remaining_qty")


LINE_STATUS_CTE = f"""{CURRENT_LINES_CTE},
alloc AS (SELECT order_item_id, CAST(sum(qty) AS BIGINT) AS q FROM suggestions GROUP BY 1),
status AS (
  SELECT c.*, coalesce(a.q, 0) AS allocated_qty, c.ordered_qty - coalesce(a.q, 0) AS remaining_qty
  FROM cur c LEFT JOIN alloc a USING (order_item_id)
)"""

LINE_ALLOCATION_STATUS_SQL = f"""
WITH {LINE_STATUS_CTE}
SELECT order_item_id, order_id, ordered_qty, allocated_qty, remaining_qty FROM status
"""


def unallocated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines the ledger does not fully allocate."""
    cur = L.current_lines(_lines(spark, data_dir))
    return ledger.unallocated_lines(cur, _sugg(spark, data_dir)).select(
        "order_item_id", "order_id", "customer_id", "sku", "ordered_qty", "allocated_qty",
        "remaining_qty")


UNALLOCATED_LINES_SQL = f"""
WITH {LINE_STATUS_CTE}
SELECT order_item_id, order_id, customer_id, sku, ordered_qty, allocated_qty, remaining_qty
FROM status WHERE ordered_qty > allocated_qty
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, allocated and remaining quantity per order."""
    cur = L.current_lines(_lines(spark, data_dir))
    return ledger.order_totals(ledger.line_status(cur, _sugg(spark, data_dir)))


ORDER_TOTALS_SQL = f"""
WITH {LINE_STATUS_CTE}
SELECT order_id, count(*) AS line_count, CAST(sum(ordered_qty) AS BIGINT) AS ordered_qty,
       CAST(sum(allocated_qty) AS BIGINT) AS allocated_qty,
       CAST(sum(remaining_qty) AS BIGINT) AS remaining_qty
FROM status GROUP BY order_id
"""


def orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that still have unallocated lines, with those lines nested."""
    cur = L.current_lines(_lines(spark, data_dir))
    return ledger.orders_with_lines(ledger.unallocated_lines(cur, _sugg(spark, data_dir)))


ORDERS_WITH_LINES_SQL = f"""
WITH {LINE_STATUS_CTE},
u AS (SELECT * FROM status WHERE ordered_qty > allocated_qty)
SELECT order_id, arg_min({{'c': customer_id, 'r': reference_num}}, order_item_id).c AS customer_id,
       arg_min({{'c': customer_id, 'r': reference_num}}, order_item_id).r AS reference_num,
       count(*) AS line_count,
       list({{'order_item_id': order_item_id, 'sku': sku, 'ordered_qty': ordered_qty,
              'remaining_qty': remaining_qty}} ORDER BY order_item_id) AS lines
FROM u GROUP BY order_id
"""


def lot_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock left on each lot after every suggested pick."""
    return ledger.lot_remaining(_lots(spark, data_dir), _sugg(spark, data_dir)).select(
        "receive_item_id", "available_qty", "suggested_qty", "remaining_qty")


LOT_REMAINING_CTE = """
sugg AS (SELECT receive_item_id, CAST(sum(qty) AS BIGINT) AS s FROM suggestions GROUP BY 1),
lot_rem AS (
  SELECT l.*, coalesce(s.s, 0) AS suggested_qty, l.available_qty - coalesce(s.s, 0) AS remaining_qty
  FROM inventory_lots l LEFT JOIN sugg s USING (receive_item_id)
)"""

LOT_REMAINING_SQL = f"""
WITH {LOT_REMAINING_CTE}
SELECT receive_item_id, available_qty, suggested_qty, remaining_qty FROM lot_rem
"""


def unreserved_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots that no suggestion names."""
    return ledger.unreserved_lots(_lots(spark, data_dir), _sugg(spark, data_dir)).select(
        "receive_item_id", "sku", "available_qty")


UNRESERVED_LOTS_SQL = """
SELECT receive_item_id, sku, available_qty FROM inventory_lots
WHERE receive_item_id NOT IN (SELECT receive_item_id FROM suggestions WHERE receive_item_id IS NOT NULL)
"""


def order_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pick of a current line with its order id attached."""
    cur = L.current_lines(_lines(spark, data_dir))
    return ledger.suggestions_for_lines(_sugg(spark, data_dir), cur).select(
        "order_id", "order_item_id", "receive_item_id", "qty", "created_at")


ORDER_SUGGESTIONS_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT c.order_id, s.order_item_id, s.receive_item_id, s.qty, s.created_at
FROM suggestions s JOIN cur c USING (order_item_id)
"""


def orphan_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks naming a line or a lot that no longer exists."""
    return ledger.orphan_suggestions(_sugg(spark, data_dir), _lines(spark, data_dir),
                                     _lots(spark, data_dir))


ORPHAN_SUGGESTIONS_SQL = """
WITH t AS (
  SELECT s.*,
         EXISTS (SELECT 1 FROM order_lines o WHERE o.order_item_id = s.order_item_id) AS has_line,
         EXISTS (SELECT 1 FROM inventory_lots l WHERE l.receive_item_id = s.receive_item_id) AS has_lot
  FROM suggestions s
)
SELECT order_item_id, receive_item_id, qty, created_at,
       CASE WHEN NOT has_line AND NOT has_lot THEN 'neither'
            WHEN NOT has_line THEN 'no_line' ELSE 'no_lot' END AS reason
FROM t WHERE NOT has_line OR NOT has_lot
"""


def overpromised_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots promised beyond their available stock."""
    return ledger.overpromised_lots(_lots(spark, data_dir), _sugg(spark, data_dir))


OVERPROMISED_LOTS_SQL = """
WITH s AS (SELECT receive_item_id, CAST(sum(qty) AS BIGINT) AS suggested_qty,
                  count(DISTINCT order_item_id) AS lines FROM suggestions GROUP BY 1)
SELECT l.receive_item_id, coalesce(l.available_qty, 0) AS available, s.suggested_qty,
       s.suggested_qty - coalesce(l.available_qty, 0) AS over_qty, s.lines
FROM inventory_lots l JOIN s USING (receive_item_id)
WHERE s.suggested_qty > coalesce(l.available_qty, 0)
"""


def inventory_by_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots of the three most demanded SKUs, ranked by stock left."""
    cur = L.current_lines(_lines(spark, data_dir))
    top = (cur.select(K.sku_n("sku").alias("sku_n")).filter(F.col("sku_n") != "")
              .groupBy("sku_n").count()
              .orderBy(F.desc("count"), F.asc("sku_n")).limit(3).select("sku_n"))
    rem = ledger.lot_remaining(_lots(spark, data_dir), _sugg(spark, data_dir)) \
        .withColumn("sku_n", K.sku_n("sku"))
    picked = rem.join(top, "sku_n", "left_semi").select(
        "sku_n", "receive_item_id", "location_name", "remaining_qty")
    # Rank by one global sort (range partitions split a hot SKU) and the
    # SKU's first position, rather than a window holding a whole SKU.
    ranked = global_rank(picked, [F.asc("sku_n"), F.col("remaining_qty").desc_nulls_last(),
                                  F.asc("receive_item_id")], "pos")
    first = ranked.groupBy("sku_n").agg(F.min("pos").alias("first"))
    return ranked.join(first, "sku_n").select(
        "sku_n", "receive_item_id", "location_name", "remaining_qty",
        (F.col("pos") - F.col("first") + 1).cast("int").alias("rank_in_sku"))


INVENTORY_BY_SKUS_SQL = f"""
WITH {CURRENT_LINES_CTE}, {LOT_REMAINING_CTE},
top AS (SELECT upper(trim(sku, ' ')) AS sku_n, count(*) AS n FROM cur
        WHERE upper(trim(sku, ' ')) <> '' GROUP BY 1 ORDER BY n DESC, sku_n LIMIT 3)
SELECT upper(trim(sku, ' ')) AS sku_n, receive_item_id, location_name, remaining_qty,
       CAST(row_number() OVER (PARTITION BY upper(trim(sku, ' '))
                               ORDER BY remaining_qty DESC NULLS LAST, receive_item_id) AS INTEGER)
         AS rank_in_sku
FROM lot_rem WHERE upper(trim(sku, ' ')) IN (SELECT sku_n FROM top)
"""


def stock_coverage_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units demanded against units in stock per SKU, before allocation."""
    cur = L.current_lines(_lines(spark, data_dir))
    demand = (cur.filter(F.col("ordered_qty") > 0)
                 .select(K.sku_n("sku").alias("sku_n"), "ordered_qty")
                 .filter(F.col("sku_n") != "")
                 .groupBy("sku_n").agg(F.sum("ordered_qty").alias("demand")))
    supply = (_lots(spark, data_dir).filter(F.col("available_qty") > 0)
              .select(K.sku_n("sku").alias("sku_n"), "available_qty")
              .filter(F.col("sku_n") != "")
              .groupBy("sku_n").agg(F.sum("available_qty").alias("supply"),
                                    F.count("*").alias("lots")))
    both = demand.join(supply, "sku_n", "full_outer")
    return both.select(
        "sku_n",
        F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"),
        F.coalesce("supply", F.lit(0)).cast("bigint").alias("supply"),
        F.coalesce("lots", F.lit(0)).cast("bigint").alias("lots"),
        F.when(F.coalesce("demand", F.lit(0)) != 0,
               F.coalesce("supply", F.lit(0)) / F.col("demand")).alias("coverage"))


STOCK_COVERAGE_BY_SKU_SQL = f"""
WITH {CURRENT_LINES_CTE},
d AS (SELECT upper(trim(sku, ' ')) AS sku_n, CAST(sum(ordered_qty) AS BIGINT) AS demand
      FROM cur WHERE ordered_qty > 0 AND upper(trim(sku, ' ')) <> '' GROUP BY 1),
s AS (SELECT upper(trim(sku, ' ')) AS sku_n, CAST(sum(available_qty) AS BIGINT) AS supply,
             count(*) AS lots
      FROM inventory_lots WHERE available_qty > 0 AND upper(trim(sku, ' ')) <> '' GROUP BY 1)
SELECT coalesce(d.sku_n, s.sku_n) AS sku_n, coalesce(demand, 0) AS demand,
       coalesce(supply, 0) AS supply, coalesce(lots, 0) AS lots,
       CASE WHEN coalesce(demand, 0) <> 0 THEN coalesce(supply, 0) / demand END AS coverage
FROM d FULL OUTER JOIN s ON d.sku_n = s.sku_n
"""


def known_sku_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines flagged by whether the product master knows their SKU."""
    cur = L.current_lines(_lines(spark, data_dir))
    products = (read_table(spark, data_dir, "products")
                .select(K.text_key("sku").alias("_k")).filter(F.col("_k") != "").distinct()
                .withColumn("known", F.lit(True)))
    flagged = cur.withColumn("_k", F.when(~K.is_blank("sku"), K.text_key("sku")))
    return (flagged.join(products, "_k", "left")
                   .select("order_item_id", "sku",
                           F.coalesce("known", F.lit(False)).alias("known")))


KNOWN_SKU_SPLIT_SQL = f"""
WITH {CURRENT_LINES_CTE},
p AS (SELECT DISTINCT upper(rtrim(sku, ' ')) AS k FROM products WHERE upper(rtrim(sku, ' ')) <> '')
SELECT order_item_id, sku,
       (trim(coalesce(sku, ''), ' ') <> '' AND upper(rtrim(sku, ' ')) IN (SELECT k FROM p)) AS known
FROM cur
"""
