"""Landed order pages from the warehouse system, turned into order documents
and order lines.

A page body is JSON text whose envelope varies: a bare array, a
``ResourceList``, a HAL ``_embedded`` list, a ``data`` list or some other
array-valued key. The first array-valued key counts in *document order*, and
Variant values keep object keys sorted, so the envelope is chosen from a
``map<string,variant>`` parse (maps keep document order) and element texts
are taken from a ``map<string,string>`` parse. Field access inside orders and
items then uses Variant paths, which are case-sensitive, so camelCase and
PascalCase spellings are tried explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickyard.functions.keys import exact_whole, to_int
from pickyard.functions.text import clean_text

DETAIL = "orders/detail"


def vget(v: Column, path: str, typ: str = "string") -> Column:
    """Typed value at a Variant path; NULL when absent, JSON null or of
    another shape."""
    return F.try_variant_get(v, path, typ)


def first_of(v: Column, paths: list[str], typ: str = "string") -> Column:
    """The first path present (JSON null counts as absent), like a chain of
    ``??`` operators."""
    return F.coalesce(*[vget(v, p, typ) for p in paths])


def is_array(v: Column) -> Column:
    return vget(v, "$", "array<variant>").isNotNull()


def is_object(v: Column) -> Column:
    return vget(v, "$", "map<string,variant>").isNotNull()


def first_array_key(entries_v: Column) -> Column:
    """Key of the first array-valued entry of a ``map<string,variant>``."""
    hits = F.filter(F.map_entries(entries_v), lambda e: is_array(e["value"]))
    return F.try_element_at(hits, F.lit(1))["key"]


def whole_or_null(col: Column) -> Column:
    """A number (or numeric text) truncated toward zero; NULL when absent or
    not numeric."""
    txt = F.trim(col)
    num = F.when(txt.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                 txt.cast("double"))
    truncated = F.when(num < 0, F.ceil(num)).otherwise(F.floor(num)).cast("bigint")
    return F.coalesce(exact_whole(txt), F.when(num.isNotNull(), truncated))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``valid`` (the body is one JSON value), ``top_v`` and ``top_s``
    (top-level entries as Variant and as raw text, in document order).

    ``from_json`` also reads single quotes and ignores what follows a value,
    so the body is judged as the only element of a strictly parsed array. A
    body whose objects repeat a key is ambiguous and not valid."""
    body = F.col("body")
    top_v = F.from_json(body, "map<string,variant>")
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    valid = F.coalesce(F.size(vget(alone, "$", "array<variant>")) == 1, F.lit(False))
    return (pages.withColumn("top_v", top_v)
                 .withColumn("top_s", F.from_json(body, "map<string,string>"))
                 .withColumn("valid", valid))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not JSON, with a reason, for quarantine."""
    return (parse_pages(pages).filter(~F.col("valid"))
            .select("page_id", "endpoint", "fetched_at", F.lit("invalid_json").alias("reason")))


def _list_text(top_v: Column, top_s: Column, body: Column) -> Column:
    """Raw JSON text of the order list of a list page."""
    emb_s = F.from_json(top_s["_embedded"], "map<string,string>")
    emb_v = F.from_json(top_s["_embedded"], "map<string,variant>")
    first_top = first_array_key(top_v)
    first_emb = first_array_key(emb_v)
    return (F.when(F.ltrim(body).startswith("["), body)
             .when(is_array(top_v["ResourceList"]), top_s["ResourceList"])
             .when(first_emb.isNotNull(), emb_s[first_emb])
             .when(is_array(top_v["data"]), top_s["data"])
             .when(first_top.isNotNull(), top_s[first_top]))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows evenly over at least as many partitions as the cluster has
    task slots, so per-document parsing runs in parallel. The partitions of an
    input say little about its rows: a file is cut by size, but all rows of a
    row group are read by one task."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots if df.isStreaming else max(slots, df.rdd.getNumPartitions()))


def unwrap_orders(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per order document: ``page_id``, ``order_pos`` (0-based),
    ``order_text`` (raw JSON), ``o`` (its Variant) and ``ro`` (its read-only
    block: ``readOnly``, else ``ReadOnly``). Pages that are not JSON give
    no rows; a detail page is one order. The Variant and the read-only block
    are built inside the generator, so each is parsed once per order."""
    keep = keep or ["page_id", "endpoint", "fetched_at"]
    parsed = parse_pages(spread(pages)).filter(F.col("valid"))
    body = F.col("body")
    texts = F.when(F.col("endpoint") == DETAIL, F.array(body)).otherwise(
        F.from_json(_list_text(F.col("top_v"), F.col("top_s"), body), "array<string>"))
    docs = F.transform(texts, lambda t: F.struct(t.alias("order_text"),
                                                 F.try_parse_json(t).alias("o")))
    docs = F.transform(docs, lambda d: F.struct(d["order_text"].alias("order_text"),
                                                d["o"].alias("o"), read_only(d["o"]).alias("ro")))
    exploded = parsed.select(*keep, F.posexplode(docs).alias("order_pos", "d"))
    return exploded.select(*keep, F.col("order_pos").cast("int").alias("order_pos"),
                           "d.order_text", "d.o", "d.ro")


def read_only(v: Column) -> Column:
    """The ``readOnly`` object, else ``ReadOnly``, else an empty object."""
    a = vget(v, "$.readOnly", "variant")
    b = vget(v, "$.ReadOnly", "variant")
    return F.when(is_object(a), a).when(is_object(b), b).otherwise(F.parse_json(F.lit("{}")))


def order_id_of() -> Column:
    """``readOnly.orderId`` or ``ReadOnly.OrderId`` as a whole number."""
    return whole_or_null(F.coalesce(vget(F.col("o"), "$.readOnly.orderId"),
                                     vget(F.col("o"), "$.ReadOnly.OrderId")))


def items_variant(order_text: Column, o: Column) -> Column:
    """The order's item list: the first array inside its ``_embedded`` (in
    document order), else ``OrderItems``, else ``Items``, else empty."""
    emb_v = F.from_json(F.get_json_object(order_text, "$._embedded"), "map<string,variant>")
    first = first_array_key(emb_v)
    from_emb = F.when(first.isNotNull(), vget(emb_v[first], "$", "array<variant>"))
    return F.coalesce(from_emb, vget(o, "$.OrderItems", "array<variant>"),
                      vget(o, "$.Items", "array<variant>"),
                      F.array().cast("array<variant>"))


def order_page_unwrap(pages: DataFrame) -> DataFrame:
    orders = unwrap_orders(pages)
    return orders.select(
        "page_id", "order_pos", order_id_of().alias("order_id"),
        F.size(items_variant(F.col("order_text"), F.col("o"))).cast("int").alias("item_count"))


def explode_items(orders: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item: ``item_pos`` (0-based), ``it`` (Variant) and ``iro``
    (its read-only block), both built inside the generator."""
    items = F.transform(items_variant(F.col("order_text"), F.col("o")),
                        lambda x: F.struct(x.alias("it"), read_only(x).alias("iro")))
    out = orders.select(*keep, F.posexplode(items).alias("item_pos", "x"))
    return out.select(*keep, F.col("item_pos").cast("int").alias("item_pos"), "x.it", "x.iro")


# Field lengths of the order-line table.
LEN_CUSTOMER, LEN_SKU, LEN_QUALIFIER, LEN_UNIT, LEN_REFERENCE, LEN_ADDRESS = 200, 150, 80, 80, 120, 255

SKU_PATHS = ["$.itemIdentifier.sku", "$.ItemIdentifier.Sku", "$.sku", "$.SKU"]


def flatten_lines(pages: DataFrame, profile: str = "bulk") -> DataFrame:
    """The order lines on the pages (see ``flatten_orders``)."""
    lines = flatten_orders(unwrap_orders(pages), profile).drop("fetched_at")
    return lines if profile == "bulk" else lines.drop("customer_name", "reference_num")


def flatten_orders(orders: DataFrame, profile: str = "bulk") -> DataFrame:
    """Flatten order documents into order lines.

    Profiles differ in where they look for fields:

    * ``bulk``: customer under the read-only block; the item id is a copy of
      the SKU; the ship-to address is kept.
    * ``batch``: customer at the top level first; wider line-id and SKU
      fallbacks; the item id is the identifier's id as text; unit kept,
      ship-to address not.
    * ``single``: as ``batch``, but the item id is truncated to a whole
      number and 0 or absent give ''.
    """
    o, ro = F.col("o"), F.col("ro")
    orders = orders.withColumn("order_id", F.coalesce(order_id_of(), F.lit(0)))
    cust_ro_id = [vget(ro, "$.customerIdentifier.id"), vget(ro, "$.CustomerIdentifier.Id")]
    cust_ro_name = [vget(ro, "$.customerIdentifier.name"), vget(ro, "$.CustomerIdentifier.Name")]
    if profile == "bulk":
        cust_id, cust_name = F.coalesce(*cust_ro_id), F.coalesce(*cust_ro_name)
    else:
        ids = [vget(o, "$.customerIdentifier.id"), vget(o, "$.CustomerIdentifier.Id"), *cust_ro_id]
        names = [vget(o, "$.customerIdentifier.name"), vget(o, "$.CustomerIdentifier.Name"),
                 *cust_ro_name]
        cust_id = F.coalesce(*ids)
        # The name that stands beside the id; without an id, the first one there is.
        cust_name = F.coalesce(*(F.when(i.isNotNull(), F.struct(n.alias("name")))
                                 for i, n in zip(ids, names)),
                               F.struct(F.coalesce(*names).alias("name")))["name"]
    orders = (orders.withColumn("customer_id", to_int(cust_id))
                    .withColumn("customer_name", cust_name)
                    .withColumn("reference_num", first_of(o, ["$.referenceNum", "$.ReferenceNum"]))
                    .withColumn("ship_to_address",
                                first_of(o, ["$.shipTo.address1", "$.ShipTo.Address1"])))
    keep = ["page_id", "order_pos", "fetched_at", "order_id", "customer_id", "customer_name",
            "reference_num", "ship_to_address"]
    items = explode_items(orders, keep)
    it, iro = F.col("it"), F.col("iro")
    if profile == "bulk":
        line_id = F.coalesce(vget(iro, "$.orderItemId"), vget(iro, "$.OrderItemId"),
                             vget(it, "$.orderItemId"), vget(it, "$.OrderItemId"))
        sku = first_of(it, SKU_PATHS)
        qty = first_of(it, ["$.qty", "$.Qty", "$.orderedQty", "$.OrderedQty"])
    else:
        line_id = F.coalesce(vget(iro, "$.orderItemId"), vget(it, "$.orderItemId"),
                             vget(iro, "$.OrderItemId"), vget(it, "$.OrderItemId"),
                             vget(it, "$.id"))
        sku = first_of(it, SKU_PATHS + ["$.itemIdentifier.nameKey.name", "$.itemIdentifier.name"])
        qty = first_of(it, ["$.qty", "$.orderedQty", "$.Qty", "$.OrderedQty"])
    ident = first_of(it, ["$.itemIdentifier.id", "$.ItemIdentifier.Id"])
    lines = (items.withColumn("order_item_id", to_int(line_id))
                  .filter(F.col("order_item_id") != 0)
                  .withColumn("sku", clean_text(sku, LEN_SKU))
                  .withColumn("qualifier", clean_text(first_of(it, ["$.qualifier", "$.Qualifier"]),
                                                      LEN_QUALIFIER))
                  .withColumn("ordered_qty", to_int(qty))
                  .withColumn("customer_name", clean_text("customer_name", LEN_CUSTOMER))
                  .withColumn("reference_num", clean_text("reference_num", LEN_REFERENCE)))
    base = ["page_id", "order_pos", "fetched_at", "item_pos", "order_item_id", "order_id", "customer_id"]
    if profile == "bulk":
        return lines.select(*base, "customer_name", F.col("sku").alias("item_id"), "sku",
                            "qualifier", "ordered_qty", "reference_num",
                            clean_text("ship_to_address", LEN_ADDRESS).alias("ship_to_address"))
    if profile == "batch":
        item_id = F.coalesce(ident, F.lit(""))
    else:
        n = to_int(ident)
        item_id = F.when(ident.isNull() | (n == 0), F.lit("")).otherwise(n.cast("string"))
    unit_id = to_int(F.coalesce(vget(iro, "$.unitIdentifier.id"), vget(iro, "$.UnitIdentifier.Id")))
    unit_name = F.coalesce(vget(iro, "$.unitIdentifier.name"), vget(iro, "$.UnitIdentifier.Name"))
    return lines.select(*base, "customer_name", clean_text(item_id, LEN_SKU).alias("item_id"), "sku",
                        "qualifier", "ordered_qty", unit_id.alias("unit_id"),
                        clean_text(unit_name, LEN_UNIT).alias("unit_name"), "reference_num")
