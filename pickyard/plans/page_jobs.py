"""Jobs over the landed order pages: unwrapping, flattening, headers, open
orders, dashboard KPIs and the order-line import.

The dashboard clock is fixed at :data:`AS_OF` so results are reproducible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickyard.functions.keys import to_int
from pickyard.operators import lines as L
from pickyard.operators import orders as O
from pickyard.operators.merges import merge_rows
from pickyard.operators.running import global_rank
from pickyard.sources import order_pages as P
from pickyard.sources.releases import Release, latest_release
from pickyard.sources.tables import has_files, read_table

AS_OF = "2025-04-01 00:00:00"
SEARCH_TEXT = " north "


def _fetch_order():
    """Latest fetch first, then highest page, then last position."""
    return [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("order_pos").desc()]


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "order_pages")


def _all_orders(spark, data_dir):
    """The orders of all pages and, where that table has landed, of all
    single-order documents. A row has either a ``page_id`` or a ``document_id``."""
    pages = _pages(spark, data_dir).withColumn("document_id", F.lit(None).cast("bigint"))
    if not has_files(spark, data_dir, "order_documents.parquet"):
        return P.unwrap_orders(pages, ["page_id", "document_id", "endpoint"])
    documents = read_table(spark, data_dir, "order_documents").select(
        F.lit(None).cast("bigint").alias("page_id"), F.lit(P.DETAIL).alias("endpoint"),
        "fetched_at", "body", "document_id")
    return P.unwrap_orders(pages.select(*documents.columns).unionByName(documents),
                           ["page_id", "document_id", "endpoint"])


# -- documents ----------------------------------------------------------------

def order_page_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order document on each page, whatever the envelope."""
    return P.order_page_unwrap(_pages(spark, data_dir))


def flatten_lines_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines under the bulk-import profile, with the ship-to address."""
    return P.flatten_lines(_pages(spark, data_dir), "bulk")


def flatten_lines_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines under the batch-allocation profile."""
    return P.flatten_lines(_pages(spark, data_dir), "batch")


def flatten_lines_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines under the single-order profile."""
    return P.flatten_lines(_pages(spark, data_dir), "single")


def order_header_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header row per order document."""
    return O.order_headers(_pages(spark, data_dir)).drop("fetched_at")


def importable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders an import should take: open and not fully allocated."""
    orders = O.importable(P.unwrap_orders(_pages(spark, data_dir)))
    return orders.select("page_id", "order_pos", P.order_id_of().alias("order_id"))


BATCH_PATHS = ["batchId", "readOnly.batchId", "batchIdentifier.id", "batchIdentifier.batchId",
               "readOnly.batchIdentifier.id", "readOnly.batchIdentifier.batchId", "batchNumber",
               "readOnly.batchNumber", "batch.id", "readOnly.batch.id",
               "readOnly.batchIdentifier.number", "batchIdentifier.number"]


def batch_order_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of one pick batch found through the first of twelve batch-id
    paths that matches anything. The batch is the value, at the first path
    any order has, carried by the most distinct orders (ties to the smaller
    value). The path and the batch are scalar parameters resolved by small
    aggregations before the filter runs; the narrow per-order table they
    read is checkpointed once, so the page bodies are parsed once."""
    from pickyard.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    orders = P.unwrap_orders(_pages(spark, data_dir))
    vals = [P.whole_or_null(P.vget(F.col("o"), f"$.{p}")) for p in BATCH_PATHS]
    o = orders.select("page_id", "order_pos", P.order_id_of().alias("order_id"),
                      F.array(*vals).alias("vals")).checkpoint(eager=True)
    first_idx = F.array_position(F.transform("vals", lambda v: v.isNotNull()), True)
    path = o.agg(F.min(F.when(first_idx > 0, first_idx)).alias("p")).first()["p"]
    empty = o.limit(0).select("page_id", "order_pos", "order_id",
                              F.lit(None).cast("bigint").alias("batch_id"))
    if path is None:
        return empty
    top = (o.select(F.element_at("vals", int(path)).alias("batch_id"), "order_id")
             .filter(F.col("batch_id").isNotNull())
             .groupBy("batch_id").agg(F.count_distinct("order_id").alias("n"))
             .orderBy(F.desc("n"), F.asc("batch_id")).first())
    batch_id = top["batch_id"]
    hit = F.array_position(F.transform("vals", lambda v: v == F.lit(batch_id)), True)
    use = o.agg(F.min(F.when(hit > 0, hit)).alias("u")).first()["u"]
    return (o.filter(F.element_at("vals", int(use)) == F.lit(batch_id))
             .select("page_id", "order_pos", "order_id", F.lit(batch_id).cast("bigint").alias("batch_id")))


def detail_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: whether its list or its detail document supplies the
    lines, and whether the order is already stored."""
    orders = P.unwrap_orders(_pages(spark, data_dir))
    o = orders.select("page_id", "order_pos", "fetched_at", "endpoint",
                      P.order_id_of().alias("order_id"),
                      F.size(P.items_variant(F.col("order_text"), F.col("o"))).alias("item_count")) \
        .filter(F.col("order_id").isNotNull())
    lst = O.latest_version(o.filter(F.col("endpoint") == "orders"), "order_id").select(
        "order_id", F.col("page_id").alias("list_page"), F.col("item_count").alias("list_items"))
    det = O.latest_version(o.filter(F.col("endpoint") == P.DETAIL), "order_id").select(
        "order_id", F.col("page_id").alias("detail_page"))
    stored = (read_table(spark, data_dir, "order_lines").select("order_id").distinct()
              .withColumn("stored", F.lit(True)))
    both = lst.join(det, "order_id", "full_outer").join(stored, "order_id", "left")
    source = (F.when(F.col("list_page").isNotNull() & (F.col("list_items") > 0), "list")
               .when(F.col("detail_page").isNotNull(), "detail").otherwise("empty"))
    page = (F.when(source == "list", F.col("list_page"))
             .when(source == "detail", F.col("detail_page")).otherwise(F.col("list_page")))
    return both.select("order_id", source.alias("source"), page.alias("page_id"),
                       F.coalesce("stored", F.lit(False)).alias("stored"))


def seen_names(orders: DataFrame) -> DataFrame:
    """Customers and facilities on the orders: one row per (kind, id), named
    by its latest occurrence."""
    ro = F.col("ro")

    def dim(kind, camel, pascal):
        return orders.select(
            F.lit(kind).alias("kind"),
            P.whole_or_null(P.first_of(ro, [f"$.{camel}.id", f"$.{pascal}.Id"])).alias("id"),
            P.first_of(ro, [f"$.{camel}.name", f"$.{pascal}.Name"]).alias("name"),
            "fetched_at", "page_id", "order_pos")
    seen = dim("customer", "customerIdentifier", "CustomerIdentifier").unionByName(
        dim("facility", "facilityIdentifier", "FacilityIdentifier")).filter(F.col("id").isNotNull())
    # An aggregate, not a window: one customer may carry a large share of all
    # orders, and max_by combines partially before the shuffle.
    return (seen.groupBy("kind", "id")
                .agg(F.max_by("name", F.struct("fetched_at", "page_id", "order_pos")).alias("name")))


def _store_names(run: Release, names: DataFrame) -> DataFrame:
    """Store the names, and each kind as a table of its own."""
    names = run.table("names", names)
    for kind, table in (("customer", "customers"), ("facility", "facilities")):
        run.table(table, names.filter(F.col("kind") == kind).select("id", "name"))
    return names


def dimension_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The customers and facilities seen on the orders, under their latest names, merged
    into the last release under ``target``."""
    names = seen_names(P.unwrap_orders(_pages(spark, data_dir)))
    last = latest_release(spark, target) if target else None
    run = Release(spark, "dimensions", target)
    names = _store_names(run, merge_rows(
        read_table(spark, last, "names") if last else names.limit(0), names, ["kind", "id"]))
    run.publish()
    return names.drop("change")


def merged_headers(pages: DataFrame) -> DataFrame:
    """One header per order: fields of the last version, except created
    date and creator, which keep the first version's values."""
    heads = O.order_headers(pages).filter(F.col("order_id").isNotNull())
    cols = ["reference_num", "status", "last_modified_date", "customer_id", "facility_id", "notes"]
    order_key = F.struct("fetched_at", "page_id", "order_pos")
    agg = heads.groupBy("order_id").agg(
        F.max_by(F.struct(*cols), order_key).alias("last"),
        F.min_by(F.struct("created_date", "created_by_id"), order_key).alias("first"))
    return agg.select("order_id", "last.reference_num", "last.status", "first.created_date",
                      "first.created_by_id", "last.last_modified_date", "last.customer_id",
                      "last.facility_id", "last.notes")


def merge_order_store(pages: DataFrame, stored: DataFrame | None = None,
                      stored_names: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Merge the orders on new pages into the stored headers, and the customers and
    facilities on them into the stored names (see ``merge_rows``).

    A stored order keeps its creation date and creator. Publishes headers, customers and
    facilities together, and returns the headers with current names."""
    headers, names = merged_headers(pages), seen_names(P.unwrap_orders(pages))
    run = Release(pages.sparkSession, "order-store", target)
    names = _store_names(run, merge_rows(
        names.limit(0) if stored_names is None else stored_names, names, ["kind", "id"]))
    headers = merge_rows(headers.limit(0) if stored is None else stored, headers, ["order_id"],
                         keep=("created_date", "created_by_id"))
    for kind in ("customer", "facility"):
        named = names.filter(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"),
                                                           F.col("name").alias(f"{kind}_name"))
        headers = headers.join(named, f"{kind}_id", "left")
    headers = run.table("order_headers", headers.select(
        "order_id", "reference_num", "status", "created_date", "created_by_id",
        "last_modified_date", "customer_id", "customer_name", "facility_id", "facility_name",
        "notes", "change"))
    run.publish()
    return headers


def order_header_sync(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One header per order, merged into the last release under ``target`` with the
    customers and facilities on the pages."""
    last = latest_release(spark, target) if target else None
    stored = [read_table(spark, last, name) for name in ("order_headers", "names")] if last else []
    return merge_order_store(_pages(spark, data_dir), *stored, target=target).drop(
        "customer_name", "facility_name", "change")


def attachment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachment documents listed in each order's link dictionary: links
    whose key or href mentions attachments or documents (any case). The id
    is the link's id, attachmentId or AttachmentId, else the text after the
    last '/' of its href; a link without one is dropped. The name falls back
    to fileName, filename, then 'Attachment <id>'; the type to contentType,
    then ''."""
    orders = _all_orders(spark, data_dir)
    links = F.from_json(F.get_json_object("order_text", "$._links"), "map<string,variant>")
    ex = orders.select("page_id", "document_id", "order_pos", P.order_id_of().alias("order_id"),
                       F.explode(F.map_entries(links)).alias("e"))
    v = F.col("e.value")
    link_objs = F.when(P.is_array(v), P.vget(v, "$", "array<variant>")).otherwise(F.array(v))
    ex = ex.select("page_id", "document_id", "order_pos", "order_id", F.col("e.key").alias("rel"),
                   F.posexplode(link_objs).alias("link_pos", "link"))
    link = F.col("link")

    def first_text(paths):
        return F.coalesce(*[F.nullif(P.vget(link, p), F.lit("")) for p in paths])
    href = P.vget(link, "$.href")
    hit = (F.col("rel").rlike("(?i)attach|docu")
           | F.coalesce(href, F.lit("")).rlike("(?i)attach|docu"))
    tail = F.nullif(F.substring_index(F.coalesce(href, F.lit("")), "/", -1), F.lit(""))
    att_id = F.coalesce(first_text(["$.id", "$.attachmentId", "$.AttachmentId"]), tail)
    name = F.coalesce(first_text(["$.name", "$.fileName", "$.filename"]),
                      F.concat(F.lit("Attachment "), att_id))
    kind = F.coalesce(first_text(["$.mimeType", "$.contentType"]), F.lit(""))
    return (ex.filter(hit)
              .select("page_id", "document_id", "order_pos", "order_id", "rel", "link_pos",
                      href.alias("href"), att_id.alias("attachment_id"), name.alias("name"),
                      kind.alias("type"))
              .filter(F.col("attachment_id").isNotNull()))


def order_children_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The child records of every order document, one row per record, tagged
    with its child table: packages, package contents, serial numbers,
    billing charges, saved elements, shipping info and parcel options."""
    orders = _all_orders(spark, data_dir)
    o, ro = F.col("o"), F.col("ro")
    oid = P.order_id_of()

    def arr(path_list):
        return F.coalesce(*[P.vget(o, p, "array<variant>") for p in path_list],
                          F.array().cast("array<variant>"))

    def one(path_list):
        v = F.coalesce(*[P.vget(o, p, "variant") for p in path_list])
        return F.when(v.isNotNull() & P.is_object(v), F.array(v)).otherwise(
            F.array().cast("array<variant>"))
    kinds = {
        "packages": arr(["$.readOnly.packages", "$.ReadOnly.Packages", "$.packages", "$.Packages"]),
        "billing_charges": arr(["$.billing.billingCharges", "$.Billing.BillingCharges"]),
        "saved_elements": arr(["$.savedElements", "$.SavedElements"]),
        "shipping_info": one(["$.shipTo", "$.ShipTo"]),
        "parcel_options": one(["$.parcelOption", "$.ParcelOption", "$.parcelOptions",
                               "$.ParcelOptions", "$.routingInfo.parcelOptions"]),
        "outbound_serial_numbers": arr([
            "$.readOnly.outboundSerialNumbers", "$.ReadOnly.OutboundSerialNumbers",
            "$.outboundSerialNumbers", "$.OutboundSerialNumbers"]),
    }
    parts = []
    for kind, col in kinds.items():
        parts.append(orders.select("page_id", "document_id", "order_pos", oid.alias("order_id"),
                                   F.lit(kind).alias("child"),
                                   F.posexplode(col).alias("child_pos", "record")))
    pk = orders.select("page_id", "document_id", "order_pos", oid.alias("order_id"),
                       F.posexplode(kinds["packages"]).alias("package_pos", "pkg"))
    contents = pk.select("page_id", "document_id", "order_pos", "order_id",
                         F.lit("package_contents").alias("child"),
                         F.posexplode(F.coalesce(
                             P.vget(F.col("pkg"), "$.packageContents", "array<variant>"),
                             P.vget(F.col("pkg"), "$.PackageContents", "array<variant>"),
                             F.array().cast("array<variant>"))).alias("child_pos", "record"))
    parts.append(contents)
    allp = reduce(lambda a, b: a.unionByName(b), parts)
    return allp.select("page_id", "document_id", "order_pos", "order_id", "child", "child_pos",
                       F.to_json("record").alias("record_json"))


# -- open orders and the dashboard ---------------------------------------------

def _open(spark, data_dir):
    return O.open_orders(_pages(spark, data_dir))


def open_order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders with number, account, warehouse and creation time."""
    return _open(spark, data_dir)


def orders_created_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders created within the 24h, 7d and 30d views before the
    dashboard time."""
    oo = _open(spark, data_dir)
    parts = [O.created_within(oo, r, AS_OF).select(F.lit(r).alias("range"), "order_number",
                                                   "created_at") for r in O.RANGES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def open_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs for each of the three views."""
    oo = _open(spark, data_dir)
    parts = [O.kpis(O.created_within(oo, r, AS_OF), AS_OF).select(F.lit(r).alias("range"), "*")
             for r in O.RANGES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def throughput_series(orders: DataFrame) -> DataFrame:
    return O.throughput(orders, "24h", AS_OF).unionByName(O.throughput(orders, "7d", AS_OF))


def order_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour over the last day and per day over the last week."""
    return throughput_series(_open(spark, data_dir))


def order_age_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age text of each open order at the dashboard time."""
    return O.with_age_text(_open(spark, data_dir), AS_OF).select("order_number", "age_ms",
                                                                 "age_text")


def open_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders matching the search text ' north '."""
    return O.search(_open(spark, data_dir), SEARCH_TEXT).select(
        "order_number", "account", "warehouse", "created_at")


def newest_orders(orders: DataFrame) -> DataFrame:
    """Those of the last 7 days among open orders, newest first, with age text."""
    oo = O.with_age_text(O.created_within(orders, "7d", AS_OF), AS_OF)
    ranked = global_rank(oo, [F.desc("created_at"), F.asc("order_number")])
    return ranked.select(
        (F.col("rank") + 1).alias("row_no"), "order_number", "account",
        "warehouse",
        F.date_format(F.col("created_at"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("created_at"),
        "age_text")


def _export_newest(run: Release, orders: DataFrame) -> DataFrame:
    out = run.table("newest_orders", newest_orders(orders))
    run.report("newest_orders", out.orderBy("row_no"))
    return out


def newest_orders_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The newest-first order list, published as one quoted CSV file."""
    run = Release(spark, "newest-orders", target)
    out = _export_newest(run, _open(spark, data_dir))
    run.publish()
    return out


def open_order_dashboard(spark: SparkSession, data_dir: str,
                         target: str | None = None) -> DataFrame:
    """The 30-day dashboard: one KPI row, published with the throughput series and
    the newest-first order list as CSV."""
    run = Release(spark, "dashboard", target)
    orders = run.table("open_orders", _open(spark, data_dir))
    kpis = run.table("kpis", O.kpis(O.created_within(orders, "30d", AS_OF), AS_OF))
    run.table("throughput", throughput_series(orders))
    _export_newest(run, orders)
    run.publish()
    return kpis


def kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and new-in-24h counts at each midnight of March, using only the
    pages fetched before it, and their change from the previous day.

    Each version is the latest of its order from its fetch time until the
    next version's fetch, so an open one counts for the snapshots in that span;
    the span is exploded (at most one row per snapshot) instead of joining
    versions with snapshots."""
    first, last = "2025-03-02 00:00:00", AS_OF
    versions = O.order_versions(_pages(spark, data_dir))
    w = Window.partitionBy("order_number").orderBy("fetched_at", "page_id", "order_pos")
    v = versions.withColumn("next_at", F.lead("fetched_at").over(w)).filter(O.IS_LISTED)

    def midnight(c):
        return F.date_trunc("DAY", c.cast("timestamp")).cast("timestamp_ntz")
    # Visible at midnight s when fetched before s; replaced once the next
    # version is fetched before s.
    start = F.greatest(midnight(F.col("fetched_at")) + F.expr("INTERVAL 1 DAY"), O.ts(first))
    end = F.least(F.coalesce(midnight(F.col("next_at")), O.ts(last)), O.ts(last))
    spans = v.withColumn("s", F.explode(F.when(start <= end, F.sequence(
        start, end, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<timestamp_ntz>"))))
    age = O.age_ms(F.col("created_at"), F.col("s"))
    counted = (spans.filter(F.col("created_at") >= F.col("s") - F.expr("INTERVAL 720 HOURS"))
                    .groupBy("s").agg(F.count("*").alias("open_count"),
                                      F.count(F.when(age <= 24 * O.MS_PER_HOUR, 1)).alias("new_24h")))
    spine = spark.range(1).select(F.explode(F.sequence(O.ts(first), O.ts(last),
                                                       F.expr("INTERVAL 1 DAY"))).alias("s"))
    snap = spine.join(counted, "s", "left").select(
        F.col("s").alias("as_of"), F.coalesce("open_count", F.lit(0)).alias("open_count"),
        F.coalesce("new_24h", F.lit(0)).alias("new_24h"))
    ws = Window.orderBy("as_of")
    return snap.select("as_of", "open_count", "new_24h",
                       (F.col("open_count") - F.lag("open_count").over(ws)).alias("open_delta"),
                       (F.col("new_24h") - F.lag("new_24h").over(ws)).alias("new_delta"))


def open_order_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age percentiles of open orders per warehouse; the sketch
    keeps each answer within 0.01% of the group's rank."""
    oo = O.with_age_text(_open(spark, data_dir), AS_OF).filter(F.col("age_ms") >= 0)
    pct = F.percentile_approx("age_ms", [0.5, 0.9, 0.99], 10000)
    return oo.groupBy("warehouse").agg(F.count("*").alias("n"), pct.alias("p")).select(
        "warehouse", "n", F.col("p")[0].alias("p50_age_ms"), F.col("p")[1].alias("p90_age_ms"),
        F.col("p")[2].alias("p99_age_ms"))


# -- import into the order-line table -------------------------------------------

IMPORT_COLS = ["order_item_id", "order_id", "customer_id", "sku", "item_id", "qualifier",
               "ordered_qty", "updated_at"]


def page_lines_for_import(pages: DataFrame, profile: str = "bulk",
                          importable_only: bool = True) -> DataFrame:
    """Flattened lines of the pages, one per line id: the version of the
    latest fetch (then highest page), stamped with that fetch time."""
    orders = P.unwrap_orders(pages)
    flat = P.flatten_orders(O.importable(orders) if importable_only else orders, profile)
    w = Window.partitionBy("order_item_id").orderBy(F.col("fetched_at").desc(),
                                                    F.col("page_id").desc(),
                                                    F.col("order_pos").desc(),
                                                    F.col("item_pos").desc())
    latest = flat.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return latest.withColumn("updated_at", F.col("fetched_at"))


def with_stored_columns(page_lines: DataFrame, current: DataFrame) -> DataFrame:
    """Page lines with all columns of the table: what a page doesn't carry
    keeps the value of the stored line."""
    absent = [c for c in current.columns if c not in page_lines.columns]
    return (page_lines.join(current.select("order_item_id", *absent), "order_item_id", "left")
                      .select(*current.columns))


def upsert_lines(current: DataFrame, page_lines: DataFrame) -> DataFrame:
    """Page lines replace table lines of the same id; other table lines
    stay. ``source`` says where each row came from."""
    page = with_stored_columns(page_lines, current).withColumn("source", F.lit("page"))
    kept = current.join(page_lines.select("order_item_id"), "order_item_id", "left_anti")
    return kept.withColumn("source", F.lit("table")).unionByName(page)


def bulk_order_import(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Import the landed pages into the order-line table: importable orders,
    bulk profile, upsert by line id. Publishes the new table with the rejected
    pages and a summary."""
    pages = _pages(spark, data_dir)
    current = L.current_lines(read_table(spark, data_dir, "order_lines"))
    run = Release(spark, "order-import", target)
    out = run.table("order_lines", upsert_lines(current, page_lines_for_import(pages, "bulk")))
    run.table("rejected_pages", P.rejected_pages(pages))
    run.table("ingest_summary", summarize_ingest(pages))
    run.publish()
    return out.select(*IMPORT_COLS, "source")


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one import over all pages reads, writes and rejects."""
    return summarize_ingest(_pages(spark, data_dir))


def summarize_ingest(pages: DataFrame) -> DataFrame:
    """Counts of pages, orders and lines that an import takes or leaves."""
    orders = P.unwrap_orders(pages)
    imp = O.importable(orders)
    items = P.explode_items(imp, ["page_id", "order_pos"])
    line_id = F.coalesce(P.vget(F.col("iro"), "$.orderItemId"), P.vget(F.col("iro"), "$.OrderItemId"),
                         P.vget(F.col("it"), "$.orderItemId"), P.vget(F.col("it"), "$.OrderItemId"))
    ids = items.select(to_int(line_id).alias("id"))
    none = F.lit(None).cast("bigint")
    cols = ["pages_rejected", "orders_read", "orders_importable", "lines_written", "items_dropped"]

    def part(df, **aggs):
        row = df.agg(*[a.cast("bigint").alias(k) for k, a in aggs.items()])
        return row.select(*[F.col(c) if c in aggs else none.alias(c) for c in cols])
    parts = [
        part(P.parse_pages(pages), pages_rejected=F.count(F.when(~F.col("valid"), 1))),
        part(orders, orders_read=F.count("*")),
        part(imp, orders_importable=F.count("*")),
        part(ids, lines_written=F.count_distinct(F.when(F.col("id") != 0, F.col("id"))),
             items_dropped=F.count(F.when(F.col("id") == 0, 1))),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).agg(
        *[F.max(c).alias(c) for c in cols])
