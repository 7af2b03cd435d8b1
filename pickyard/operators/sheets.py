"""Customer order workbooks: header mapping, row validation and
order-create documents.

Each workbook row arrives as a list of (header, value) cells. A customer
template maps 20 order fields to the headers that customer's sheets use;
its header-level and line-level mappings are merged, line entries winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickyard.functions import keys as K

FIELDS = ["customer_id", "facility_id", "reference_num", "notes", "shipping_notes",
          "billing_code", "carrier", "mode", "scac_code", "account", "shipto_company_name",
          "shipto_name", "shipto_address1", "shipto_address2", "shipto_city", "shipto_state",
          "shipto_zip", "shipto_country", "sku", "qty"]
INT_TEXT = r"^[+-]?[0-9]+$"


def merged_mappings(mappings: DataFrame) -> DataFrame:
    """One header per (template, field): the line mapping if there is one,
    else the header mapping."""
    w = Window.partitionBy("template_id", "field").orderBy(
        F.when(F.col("map_kind") == "line", 0).otherwise(1), F.col("header"))
    return (mappings.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
                    .select("template_id", "field", "header"))


def map_rows(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """One row per (file_name, row_no) with ``mapped`` and the 20 fields as
    text. A row's template is the one whose customer-id header is among its
    cell headers (the smallest template id if several are); a row without a
    template, or missing any of the 20 headers, is unmapped with NULL
    fields."""
    keyed = rows.dropDuplicates(["file_name", "row_no"])
    cells = keyed.select("file_name", "row_no",
                         F.posexplode("cells").alias("cpos", "cell")).select(
        "file_name", "row_no", "cpos", F.col("cell.header").alias("header"),
        F.col("cell.value").alias("value"))
    merged = merged_mappings(mappings)
    cust = merged.filter(F.col("field") == "customer_id").select("template_id", "header")
    template = (cells.join(cust, "header").groupBy("file_name", "row_no")
                     .agg(F.min("template_id").alias("template_id")))
    hits = (cells.join(template, ["file_name", "row_no"])
                 .join(merged, ["template_id", "header"]))
    per_row = hits.groupBy("file_name", "row_no").agg(
        F.count_distinct("field").alias("n_fields"),
        *[F.min_by(F.when(F.col("field") == f, F.struct("cpos", "value")),
                   F.when(F.col("field") == f, F.col("cpos"))).alias(f) for f in FIELDS])
    out = keyed.select("file_name", "row_no").join(per_row, ["file_name", "row_no"], "left")
    mapped = F.coalesce(F.col("n_fields") == len(FIELDS), F.lit(False))
    return out.select("file_name", "row_no", mapped.alias("mapped"),
                      *[F.when(mapped, F.col(f)["value"]).alias(f) for f in FIELDS])


def validate_rows(mapped: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reason`` and ``accepted``: 'unmapped'; else 'unknown_sku' when
    no product SKU equals the row's SKU ignoring case and trailing blanks;
    else 'bad_customer_id' / 'bad_facility_id' when that field, trimmed, is
    not a signed whole number."""
    known = (products.select(K.text_key("sku").alias("_k")).distinct()
             .withColumn("_known", F.lit(True)))
    v = (mapped.withColumn("_k", K.text_key("sku"))
               .join(known, "_k", "left"))
    reason = (F.when(~F.col("mapped"), "unmapped")
               .when(F.col("_known").isNull(), "unknown_sku")
               .when(~F.coalesce(F.trim("customer_id").rlike(INT_TEXT), F.lit(False)),
                     "bad_customer_id")
               .when(~F.coalesce(F.trim("facility_id").rlike(INT_TEXT), F.lit(False)),
                     "bad_facility_id"))
    return (v.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
             .drop("_k", "_known"))


def order_documents(accepted: DataFrame, defaults: DataFrame) -> DataFrame:
    """One order-create document per (customer, facility, reference): header
    fields from its first row (smallest file, then row), routing gaps filled
    from the customer's defaults, and one line per row in that order."""
    rows = (accepted.withColumn("customer_id", F.trim("customer_id").cast("bigint"))
                    .withColumn("facility_id", F.trim("facility_id").cast("bigint"))
                    .withColumn("qty_n", F.when(F.trim("qty").rlike(r"^[0-9]+$"),
                                                F.trim("qty").cast("bigint"))))
    key = ["customer_id", "facility_id", "reference_num"]
    head_fields = [f for f in FIELDS if f not in ("customer_id", "facility_id", "reference_num",
                                                  "sku", "qty")]
    order = F.struct("file_name", "row_no")
    line = F.struct(order.alias("o"), F.col("sku"), F.col("qty_n").alias("qty"))
    grouped = rows.groupBy(*key).agg(
        F.min_by(F.struct(*head_fields), order).alias("h"),
        F.count("*").alias("line_count"),
        F.sum("qty_n").alias("total_qty"),
        F.sort_array(F.collect_list(line)).alias("lines"))
    d = defaults.select("customer_id", F.col("carrier").alias("d_carrier"),
                        F.col("mode").alias("d_mode"), F.col("billing_code").alias("d_billing"),
                        F.col("account").alias("d_account"))
    g = grouped.join(d, "customer_id", "left")
    carrier = F.coalesce(F.col("h.carrier"), F.col("d_carrier"))
    mode = F.coalesce(F.col("h.mode"), F.col("d_mode"))
    billing = F.coalesce(F.col("h.billing_code"), F.col("d_billing"))
    account = F.coalesce(F.col("h.account"), F.col("d_account"))
    body = F.to_json(F.struct(
        F.struct(F.col("customer_id").alias("id")).alias("customerIdentifier"),
        F.struct(F.col("facility_id").alias("id")).alias("facilityIdentifier"),
        F.col("reference_num").alias("referenceNum"),
        F.col("h.notes").alias("notes"),
        F.col("h.shipping_notes").alias("shippingNotes"),
        billing.alias("billingCode"),
        F.struct(carrier.alias("carrier"), mode.alias("mode"),
                 F.col("h.scac_code").alias("scacCode"), account.alias("account"))
         .alias("routingInfo"),
        F.struct(F.col("h.shipto_company_name").alias("companyName"),
                 F.col("h.shipto_name").alias("name"),
                 F.col("h.shipto_address1").alias("address1"),
                 F.col("h.shipto_address2").alias("address2"),
                 F.col("h.shipto_city").alias("city"), F.col("h.shipto_state").alias("state"),
                 F.col("h.shipto_zip").alias("zip"), F.col("h.shipto_country").alias("country"))
         .alias("shipTo"),
        F.transform("lines", lambda x: F.struct(
            F.struct(x["sku"].alias("sku")).alias("itemIdentifier"),
            x["qty"].alias("qty"))).alias("orderItems")),
        {"ignoreNullFields": "false"})
    return g.select(*key, carrier.alias("carrier"), billing.alias("billing_code"),
                    "line_count", "total_qty", body.alias("body"))
