"""Allocation jobs: tiered, sequence and exact policies and the reports that
read their picks.

Jobs that rewrite the suggestion ledger publish their picks and the new ledger as
one release under ``target`` (see :mod:`pickyard.sources.releases`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.functions import keys as K
from pickyard.operators import allocation as A
from pickyard.operators import groups as G
from pickyard.operators import ledger, lines as L
from pickyard.operators import matching as M
from pickyard.sources.releases import Release
from pickyard.sources.tables import read_table

GLOBAL_SCOPE_SINCE = "2025-03-25 00:00:00"


def _tables(spark, data_dir):
    return (read_table(spark, data_dir, "order_lines"),
            read_table(spark, data_dir, "inventory_lots"),
            read_table(spark, data_dir, "suggestions"))


def _fresh_lots(lots: DataFrame) -> DataFrame:
    return lots.withColumn("remaining_qty", F.coalesce("available_qty", F.lit(0)))


def record_picks(spark: SparkSession, job: str, target: str | None, picks: DataFrame,
                 suggestions: DataFrame, scope: DataFrame | None) -> DataFrame:
    """Publish the picks and the ledger in which they replace those of ``scope`` (of
    every line without one). Returns the stored picks."""
    run = Release(spark, job, target)
    picks = run.table("picks", picks)
    run.table("suggestions", ledger.replace_suggestions(suggestions, picks, scope))
    run.publish()
    return picks


# -- tiered ------------------------------------------------------------------

def tiered_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered allocation of all current lines from scratch: every old
    suggestion of those lines is replaced, so the ledger plays no part."""
    order_lines, lots, _ = _tables(spark, data_dir)
    demand = L.open_demand_lines(order_lines)
    return A.allocate_tiered(demand, _fresh_lots(lots))


def tiered_allocation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Allocate lots to all current lines by match tier, largest remaining
    lot first, lots shared between lines, and publish the new ledger."""
    order_lines, _, sugg = _tables(spark, data_dir)
    return record_picks(spark, "tiered-allocation", target, tiered_picks(spark, data_dir), sugg,
                        L.open_demand_lines(order_lines))


def global_scope(order_lines: DataFrame) -> DataFrame:
    """Recently updated current lines with a positive quantity."""
    since = F.lit(GLOBAL_SCOPE_SINCE).cast("timestamp_ntz")
    return L.open_demand_lines(order_lines).filter(F.col("updated_at") >= since)


def global_picks(order_lines: DataFrame, lots: DataFrame, sugg: DataFrame) -> DataFrame:
    scope = global_scope(order_lines)
    others = sugg.join(scope.select("order_item_id"), "order_item_id", "left_anti")
    rem = ledger.lot_remaining(lots.withColumn("available_qty", F.coalesce("available_qty", F.lit(0))),
                               others)
    return A.allocate_tiered(scope, rem)


def tiered_allocation_global(spark: SparkSession, data_dir: str,
                             target: str | None = None) -> DataFrame:
    """Allocate recently updated lines by tier against the stock every other
    line's suggestions leave, and publish the new ledger."""
    order_lines, lots, sugg = _tables(spark, data_dir)
    return record_picks(spark, "tiered-allocation-global", target,
                        global_picks(order_lines, lots, sugg), sugg, global_scope(order_lines))


def suggestion_replace(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish and return the rewritten ledger: picks of lines outside the recent
    scope kept, then the scope's new picks."""
    order_lines, lots, sugg = _tables(spark, data_dir)
    picks = global_picks(order_lines, lots, sugg)
    run = Release(spark, "suggestion-replace", target)
    new_ledger = run.table("suggestions", ledger.replace_suggestions(sugg, picks,
                                                                     global_scope(order_lines)))
    run.publish()
    return new_ledger.select("order_item_id", "receive_item_id", "qty", "origin")


def competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and lots grouped into the sets that can compete for stock."""
    order_lines, lots, _ = _tables(spark, data_dir)
    demand = L.open_demand_lines(order_lines)
    stocked = lots.filter(F.col("available_qty") > 0)
    return G.competition_groups(demand, stocked)


# -- sequence and exact -----------------------------------------------------

def sequence_allocation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Eight-step pallet preference over unreserved lots; a lot serves one
    line only. Publishes the new ledger."""
    order_lines, lots, sugg = _tables(spark, data_dir)
    cur = L.current_lines(order_lines)
    demand = cur.filter(F.col("ordered_qty") > 0)
    kept = sugg.join(cur.select("order_item_id"), "order_item_id", "left_anti")
    free = ledger.unreserved_lots(lots, kept)
    return record_picks(spark, "sequence-allocation", target,
                        A.allocate_by_sequence(demand, free), sugg, cur)


def exact_allocation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """All current lines from scratch with the sequence preference, lots
    matching item and qualifier exactly; the ledger becomes these picks."""
    order_lines, lots, sugg = _tables(spark, data_dir)
    demand = L.open_demand_lines(order_lines)
    return record_picks(spark, "exact-allocation", target, A.allocate_exact(demand, lots), sugg,
                        None)


# -- candidate reports -------------------------------------------------------

def _line_matches(spark, data_dir, lines_fn):
    order_lines, lots, sugg = _tables(spark, data_dir)
    lines = lines_fn(order_lines, sugg)
    return M.per_line_matches(lines, ledger.lot_remaining(lots, sugg))


def tiered_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best match tier of each open line among lots with stock left, and how
    many lots reach it."""
    m = _line_matches(spark, data_dir, lambda ol, s: L.open_demand_lines(ol))
    return m.select("order_item_id", "best_tier", "n_best")


def match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current line, lots with stock left under each rule, counted
    independently."""
    m = _line_matches(spark, data_dir, lambda ol, s: L.current_lines(ol))
    return m.select("order_item_id", *M.RULES)


def candidates_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots per (line, rule), with tiers 3 and 4 only as fallbacks."""
    m = _line_matches(spark, data_dir, lambda ol, s: L.open_demand_lines(ol))
    early = F.col("t1a") + F.col("t1b") + F.col("t2") + F.col("t2b")
    gated = m.select(
        "order_item_id", "t1a", "t1b", "t2", "t2b",
        F.when(early == 0, F.col("t3")).otherwise(0).alias("t3"),
        F.when((early == 0) & (F.col("t3") == 0), F.col("t4")).otherwise(0).alias("t4"))
    stacked = gated.select("order_item_id", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_lots")) for r in M.RULES])).alias("r"))
    return (stacked.select("order_item_id", "r.rule", "r.n_lots")
                   .filter(F.col("n_lots") > 0))


def best_candidate_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next tiered pick of each open line given the current ledger."""
    def open_lines(ol, sugg):
        status = ledger.line_status(L.current_lines(ol), sugg)
        return status.filter(F.col("remaining_qty") > 0)
    m = _line_matches(spark, data_dir, open_lines)
    return (m.filter(F.col("best_lot").isNotNull())
             .select("order_item_id", F.col("best_lot").alias("receive_item_id"),
                     F.col("best_tier").alias("tier"),
                     F.least("remaining_qty", "best_lot_remaining").alias("qty")))


def _candidate_names(item: bool = True) -> Column:
    """The names that a line and a lot can have in common: the item as text and as a
    number, or the SKU."""
    found = (F.concat(F.lit("t:"), "item_tk"), F.concat(F.lit("d:"), "item_dk"))
    return F.array_compact(F.array(*(found if item else (F.concat(F.lit("s:"), "sku_tk"),))))


def matching_stock(wanted: DataFrame, stock: DataFrame) -> DataFrame:
    """Number and total stock of the lots that share a name and the qualifier with each
    entry of ``wanted``. Both have ``names`` and ``qual``. Equal entries are one entry
    first, so their number depends on the names in use, not on lines times lots."""
    held = stock.groupBy("names", "qual").agg(F.count("*").alias("n_lots"),
                                              F.sum("available_qty").alias("lots_qty"))
    held = held.select(F.col("names").alias("lot_names"), "qual", "n_lots", "lots_qty",
                       F.explode("names").alias("name"))
    asked = wanted.select("names", "qual").distinct().withColumn("name", F.explode("names"))
    return (asked.join(held, ["name", "qual"]).drop("name").distinct()
                 .groupBy("names", "qual").agg(F.sum("n_lots").alias("n_lots"),
                                               F.sum("lots_qty").alias("lots_qty")))


def _seq_candidate_counts(lines: DataFrame, lots: DataFrame, exact: bool) -> DataFrame:
    """Per line, the number and total stock of candidate lots. Only what a line matches
    on counts as its key: SKUs of lines and lots that match on the item play no part."""
    lk, mk = A.with_sequence_keys(lines), A.with_sequence_keys(lots)
    same = F.concat(F.lit("="), "qual_tk")
    if exact:
        wanted = lk.select("order_item_id", _candidate_names().alias("names"), same.alias("qual"))
        stock = mk.select("available_qty", _candidate_names().alias("names"), same.alias("qual"))
    else:
        wanted = lk.select("order_item_id",
                           F.when(F.col("item_blank"), _candidate_names(item=False))
                            .otherwise(_candidate_names()).alias("names"),
                           F.when(F.col("qual_any"), "any").otherwise(same).alias("qual"))
        stock = (mk.withColumn("names", F.explode(F.array(_candidate_names(),
                                                          _candidate_names(item=False))))
                   .select("available_qty", "names",
                           F.explode(F.array_compact(F.array(same, F.lit("any")))).alias("qual")))
    return wanted.join(matching_stock(wanted, stock), ["names", "qual"], "left").select(
        "order_item_id", F.coalesce("n_lots", F.lit(0)).cast("bigint").alias("n_lots"),
        F.coalesce("lots_qty", F.lit(0)).cast("bigint").alias("lots_qty"))


def exact_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current line, in-stock lots matching item and qualifier exactly."""
    order_lines, lots, _ = _tables(spark, data_dir)
    return _seq_candidate_counts(L.current_lines(order_lines),
                                 lots.filter(F.col("available_qty") > 0), True)


def item_or_sku_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current line, in-stock unreserved lots matching on item when the
    line has one, else on SKU, with the qualifier rule."""
    order_lines, lots, sugg = _tables(spark, data_dir)
    free = ledger.unreserved_lots(lots, sugg).filter(F.col("available_qty") > 0)
    return _seq_candidate_counts(L.current_lines(order_lines), free, False)


def next_sequence_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lots that the sequence policy would prefer now for each line with open
    quantity, for a planner to choose from."""
    order_lines, lots, sugg = _tables(spark, data_dir)
    lines = ledger.line_status(L.current_lines(order_lines), sugg).filter(F.col("remaining_qty") > 0)
    offers = A.next_sequence_picks(lines, ledger.unreserved_lots(lots, sugg), count=3)
    return offers.select("order_item_id", F.col("line_pick").alias("pick_rank"), "receive_item_id",
                         "seq", "qty")


def pick_sequence_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference class of every in-stock lot for open quantities 6 and 24."""
    lots = read_table(spark, data_dir, "inventory_lots").filter(F.col("available_qty") > 0)
    a, recv, is_a = F.col("available_qty"), F.col("received_qty"), A.shelf_a()

    def seq(r):
        full, opened = recv == a, recv > a
        return (F.when(full & is_a & (a == r), 1).when(full & ~is_a & (a == r), 2)
                 .when(full & ~is_a & (a < r), 3).when(full & is_a & (a < r), 4)
                 .when(opened & is_a & (a <= r), 5).when(opened & ~is_a & (a <= r), 6)
                 .when(is_a & (a >= r), 7).when(~is_a & (a >= r), 8))
    return lots.select("receive_item_id", seq(6).alias("seq_r6"), seq(24).alias("seq_r24"))


PICK_SEQUENCE_CLASS_SQL = """
WITH l AS (
  SELECT receive_item_id, available_qty AS a, received_qty AS rv,
         coalesce(upper(substr(location_name, 4, 1)) = 'A', false) AS sa
  FROM inventory_lots WHERE available_qty > 0
)
SELECT receive_item_id,
  CAST(CASE WHEN rv = a AND sa AND a = 6 THEN 1 WHEN rv = a AND NOT sa AND a = 6 THEN 2
       WHEN rv = a AND NOT sa AND a < 6 THEN 3 WHEN rv = a AND sa AND a < 6 THEN 4
       WHEN rv > a AND sa AND a <= 6 THEN 5 WHEN rv > a AND NOT sa AND a <= 6 THEN 6
       WHEN sa AND a >= 6 THEN 7 WHEN NOT sa AND a >= 6 THEN 8 END AS INTEGER) AS seq_r6,
  CAST(CASE WHEN rv = a AND sa AND a = 24 THEN 1 WHEN rv = a AND NOT sa AND a = 24 THEN 2
       WHEN rv = a AND NOT sa AND a < 24 THEN 3 WHEN rv = a AND sa AND a < 24 THEN 4
       WHEN rv > a AND sa AND a <= 24 THEN 5 WHEN rv > a AND NOT sa AND a <= 24 THEN 6
       WHEN sa AND a >= 24 THEN 7 WHEN NOT sa AND a >= 24 THEN 8 END AS INTEGER) AS seq_r24
FROM l
"""


# -- reports over fresh tiered picks -----------------------------------------

def shortfall_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand, allocated and short quantity per SKU after a full tiered
    allocation."""
    order_lines, _, _ = _tables(spark, data_dir)
    demand = L.open_demand_lines(order_lines)
    got = tiered_picks(spark, data_dir).groupBy("order_item_id").agg(F.sum("qty").alias("got"))
    per_line = (demand.join(got, "order_item_id", "left")
                .select(K.sku_n("sku").alias("sku_n"), "ordered_qty",
                        F.coalesce("got", F.lit(0)).alias("got")))
    return per_line.groupBy("sku_n").agg(
        F.count("*").alias("lines"), F.sum("ordered_qty").alias("ordered"),
        F.sum("got").alias("allocated"),
        (F.sum("ordered_qty") - F.sum("got")).alias("short"),
        F.count(F.when(F.col("ordered_qty") > F.col("got"), 1)).alias("short_lines"))


def fill_rate_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ordered units and of lines a full tiered allocation fills,
    per customer."""
    order_lines, _, _ = _tables(spark, data_dir)
    demand = L.open_demand_lines(order_lines)
    got = tiered_picks(spark, data_dir).groupBy("order_item_id").agg(F.sum("qty").alias("got"))
    per_line = demand.join(got, "order_item_id", "left").withColumn(
        "got", F.coalesce("got", F.lit(0)))
    return per_line.groupBy("customer_id").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("got") >= F.col("ordered_qty"), 1)).alias("filled_lines"),
        F.sum("ordered_qty").alias("ordered"), F.sum("got").alias("allocated"),
        (F.sum("got") / F.sum("ordered_qty")).alias("unit_fill"))


# -- reference SQL for the candidate reports ----------------------------------

_TIER_KEYS_CTE = """
cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC) = 1
),
sugg AS (SELECT receive_item_id, CAST(sum(qty) AS BIGINT) AS s FROM suggestions GROUP BY 1),
lot_rem AS (
  SELECT l.*, l.available_qty - coalesce(s.s, 0) AS remaining_qty
  FROM inventory_lots l LEFT JOIN sugg s USING (receive_item_id)
),
alloc AS (SELECT order_item_id, CAST(sum(qty) AS BIGINT) AS q FROM suggestions GROUP BY 1),
lk AS (
  SELECT c.order_item_id, c.ordered_qty, c.ordered_qty - coalesce(a.q, 0) AS line_remaining,
         nullif(upper(trim(sku, ' ')), '') AS sku_k, nullif(upper(trim(item_id, ' ')), '') AS item_k,
         CASE WHEN regexp_full_match(upper(trim(item_id, ' ')), '[0-9]{1,18}')
              THEN CAST(upper(trim(item_id, ' ')) AS BIGINT) END AS item_num,
         nullif(upper(trim(qualifier, ' ')), '') AS qual_n
  FROM cur c LEFT JOIN alloc a USING (order_item_id)
),
mk AS (
  SELECT receive_item_id, remaining_qty,
         nullif(upper(trim(sku, ' ')), '') AS sku_k, nullif(upper(trim(item_id, ' ')), '') AS item_k,
         CASE WHEN regexp_full_match(upper(trim(item_id, ' ')), '[0-9]{1,18}')
              THEN CAST(upper(trim(item_id, ' ')) AS BIGINT) END AS item_num,
         nullif(upper(trim(qualifier, ' ')), '') AS qual_n
  FROM lot_rem WHERE remaining_qty > 0
),
p AS (
  SELECT l.order_item_id, m.receive_item_id, m.remaining_qty,
         coalesce(l.item_num = m.item_num AND l.qual_n IS NOT DISTINCT FROM m.qual_n, false) AS t1a,
         coalesce(l.item_k = m.item_k AND l.qual_n IS NOT DISTINCT FROM m.qual_n, false) AS t1b,
         coalesce(l.sku_k = m.sku_k AND l.qual_n IS NOT DISTINCT FROM m.qual_n, false) AS t2,
         coalesce((l.sku_k = m.item_k OR l.item_k = m.sku_k)
                  AND l.qual_n IS NOT DISTINCT FROM m.qual_n, false) AS t2b,
         coalesce(l.sku_k = m.sku_k, false) AS t3,
         coalesce(l.item_k = m.item_k OR l.sku_k = m.item_k OR l.item_k = m.sku_k, false) AS t4
  FROM lk l JOIN mk m
    ON l.item_num = m.item_num OR l.item_k = m.item_k OR l.sku_k = m.sku_k
       OR l.sku_k = m.item_k OR l.item_k = m.sku_k
),
pt AS (
  SELECT *, CASE WHEN t1a OR t1b THEN 1 WHEN t2 OR t2b THEN 2 WHEN t3 THEN 3 WHEN t4 THEN 4 END AS tier
  FROM p
)"""

MATCH_DIAGNOSTICS_SQL = f"""
WITH {_TIER_KEYS_CTE}
SELECT l.order_item_id,
       count(*) FILTER (WHERE t1a) AS t1a, count(*) FILTER (WHERE t1b) AS t1b,
       count(*) FILTER (WHERE t2) AS t2, count(*) FILTER (WHERE t2b) AS t2b,
       count(*) FILTER (WHERE t3) AS t3, count(*) FILTER (WHERE t4) AS t4
FROM lk l LEFT JOIN p USING (order_item_id) GROUP BY l.order_item_id
"""

TIERED_CANDIDATES_SQL = f"""
WITH {_TIER_KEYS_CTE},
b AS (SELECT order_item_id, min(tier) AS best_tier FROM pt WHERE tier IS NOT NULL GROUP BY 1),
n AS (SELECT b.order_item_id, b.best_tier, count(*) AS n_best
      FROM b JOIN pt ON pt.order_item_id = b.order_item_id AND pt.tier = b.best_tier GROUP BY 1, 2)
SELECT l.order_item_id, CAST(n.best_tier AS INTEGER) AS best_tier, coalesce(n.n_best, 0) AS n_best
FROM lk l LEFT JOIN n USING (order_item_id) WHERE l.ordered_qty > 0
"""

CANDIDATES_BY_RULE_SQL = f"""
WITH {_TIER_KEYS_CTE},
c AS (
  SELECT l.order_item_id,
         count(*) FILTER (WHERE t1a) AS t1a, count(*) FILTER (WHERE t1b) AS t1b,
         count(*) FILTER (WHERE t2) AS t2, count(*) FILTER (WHERE t2b) AS t2b,
         count(*) FILTER (WHERE t3) AS t3, count(*) FILTER (WHERE t4) AS t4
  FROM lk l JOIN p USING (order_item_id) WHERE l.ordered_qty > 0 GROUP BY 1
),
g AS (
  SELECT order_item_id, t1a, t1b, t2, t2b,
         CASE WHEN t1a + t1b + t2 + t2b = 0 THEN t3 ELSE 0 END AS t3,
         CASE WHEN t1a + t1b + t2 + t2b + t3 = 0 THEN t4 ELSE 0 END AS t4
  FROM c
)
SELECT order_item_id, rule, n_lots FROM (
  SELECT order_item_id, 't1a' AS rule, t1a AS n_lots FROM g UNION ALL
  SELECT order_item_id, 't1b', t1b FROM g UNION ALL
  SELECT order_item_id, 't2', t2 FROM g UNION ALL
  SELECT order_item_id, 't2b', t2b FROM g UNION ALL
  SELECT order_item_id, 't3', t3 FROM g UNION ALL
  SELECT order_item_id, 't4', t4 FROM g
) WHERE n_lots > 0
"""

BEST_CANDIDATE_PER_LINE_SQL = f"""
WITH {_TIER_KEYS_CTE}
SELECT pt.order_item_id, pt.receive_item_id, CAST(pt.tier AS INTEGER) AS tier,
       least(l.line_remaining, pt.remaining_qty) AS qty
FROM pt JOIN lk l USING (order_item_id)
WHERE l.line_remaining > 0 AND pt.tier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pt.order_item_id
                           ORDER BY pt.tier, pt.remaining_qty DESC, pt.receive_item_id) = 1
"""

_SEQ_KEYS_CTE = """
cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC) = 1
),
lk AS (
  SELECT order_item_id, upper(rtrim(item_id, ' ')) AS item_tk,
         CASE WHEN regexp_full_match(item_id, '[0-9]+')
              THEN CASE WHEN ltrim(item_id, '0') = '' THEN '0' ELSE ltrim(item_id, '0') END END AS item_dk,
         upper(rtrim(sku, ' ')) AS sku_tk, upper(rtrim(qualifier, ' ')) AS qual_tk,
         (qualifier IS NULL OR trim(qualifier, ' ') = '') AS qual_any,
         (item_id IS NULL OR trim(item_id, ' ') = '') AS item_blank
  FROM cur
)"""

_SEQ_LOTS = """
  SELECT receive_item_id, available_qty, upper(rtrim(item_id, ' ')) AS item_tk,
         CASE WHEN regexp_full_match(item_id, '[0-9]+')
              THEN CASE WHEN ltrim(item_id, '0') = '' THEN '0' ELSE ltrim(item_id, '0') END END AS item_dk,
         upper(rtrim(sku, ' ')) AS sku_tk, upper(rtrim(qualifier, ' ')) AS qual_tk
  FROM inventory_lots WHERE available_qty > 0"""

EXACT_MATCH_CANDIDATES_SQL = f"""
WITH {_SEQ_KEYS_CTE},
mk AS ({_SEQ_LOTS}),
p AS (SELECT l.order_item_id, m.receive_item_id, m.available_qty FROM lk l JOIN mk m
      ON l.qual_tk = m.qual_tk AND (l.item_tk = m.item_tk OR l.item_dk = m.item_dk))
SELECT l.order_item_id, count(p.receive_item_id) AS n_lots,
       CAST(coalesce(sum(p.available_qty), 0) AS BIGINT) AS lots_qty
FROM lk l LEFT JOIN p USING (order_item_id) GROUP BY 1
"""

ITEM_OR_SKU_CANDIDATES_SQL = f"""
WITH {_SEQ_KEYS_CTE},
mk AS ({_SEQ_LOTS}
      AND receive_item_id NOT IN (SELECT receive_item_id FROM suggestions
                                  WHERE receive_item_id IS NOT NULL)),
p AS (SELECT l.order_item_id, m.receive_item_id, m.available_qty FROM lk l JOIN mk m
      ON (l.qual_any OR l.qual_tk = m.qual_tk)
     AND ((NOT l.item_blank AND (l.item_tk = m.item_tk OR l.item_dk = m.item_dk))
          OR (l.item_blank AND l.sku_tk = m.sku_tk)))
SELECT l.order_item_id, count(p.receive_item_id) AS n_lots,
       CAST(coalesce(sum(p.available_qty), 0) AS BIGINT) AS lots_qty
FROM lk l LEFT JOIN p USING (order_item_id) GROUP BY 1
"""


def order_ship_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, whether a full tiered allocation lets it ship complete:
    line count, filled lines, ordered and allocated units, and
    ``ship_complete`` when every line with a positive quantity is filled."""
    order_lines, _, _ = _tables(spark, data_dir)
    demand = L.open_demand_lines(order_lines)
    got = tiered_picks(spark, data_dir).groupBy("order_item_id").agg(F.sum("qty").alias("got"))
    per_line = demand.join(got, "order_item_id", "left").withColumn(
        "got", F.coalesce("got", F.lit(0)))
    return per_line.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("got") >= F.col("ordered_qty"), 1)).alias("filled_lines"),
        F.sum("ordered_qty").alias("ordered"), F.sum("got").alias("allocated"),
        F.bool_and(F.col("got") >= F.col("ordered_qty")).alias("ship_complete"))


def allocation_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per competition group of a full tiered allocation: its smallest line
    and lot ids, line and lot counts, units demanded and in stock, and units
    picked. The largest groups bound the run time of every allocation (each
    group is one sequential pass) and usually carry the shortfall."""
    order_lines, lots, _ = _tables(spark, data_dir)
    demand = L.open_demand_lines(order_lines)
    picks, ln, lt = A.tiered_with_groups(demand, _fresh_lots(lots))
    picked = picks.groupBy("order_item_id").agg(F.sum("qty").alias("picked"))
    line_side = (ln.join(picked, "order_item_id", "left")
                 .groupBy("grp").agg(F.count("*").alias("lines"),
                                     F.min("order_item_id").alias("min_line"),
                                     F.sum("ordered_qty").alias("demand"),
                                     F.coalesce(F.sum("picked"), F.lit(0)).alias("picked")))
    lot_side = (lt.groupBy("grp").agg(F.count("*").alias("lots"),
                                      F.min("receive_item_id").alias("min_lot"),
                                      F.sum("remaining_qty").alias("supply")))
    both = line_side.join(lot_side, "grp", "full_outer")
    return both.select(
        "min_line", "min_lot",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("lots", F.lit(0)).cast("bigint").alias("lots"),
        F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"),
        F.coalesce("supply", F.lit(0)).cast("bigint").alias("supply"),
        F.coalesce("picked", F.lit(0)).cast("bigint").alias("picked"))
