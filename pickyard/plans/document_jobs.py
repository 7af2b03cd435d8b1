"""Jobs over workbooks, outbound messages, labels and delivery logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.operators import ledger, lines as L
from pickyard.operators import payloads as PY
from pickyard.operators import sheets as S
from pickyard.plans.allocation_jobs import tiered_picks
from pickyard.sources.releases import Release
from pickyard.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# -- workbooks ---------------------------------------------------------------

def _mapped(spark, data_dir):
    return S.map_rows(_t(spark, data_dir, "sheet_rows"), _t(spark, data_dir, "sheet_mappings"))


def _validated(spark, data_dir):
    return S.validate_rows(_mapped(spark, data_dir), _t(spark, data_dir, "products"))


def sheet_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows renamed to the twenty order fields through their
    customer template; rows missing a field are flagged unmapped."""
    return _mapped(spark, data_dir)


def sheet_row_validation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Mapped rows split into accepted and rejected, with the reason; published
    with the counts of both."""
    run = Release(spark, "sheet-validation", target)
    rows = run.table("validated_rows", _validated(spark, data_dir).select(
        "file_name", "row_no", "accepted", "reason"))
    run.table("row_counts", validation_counts(rows))
    run.publish()
    return rows


def validation_counts(validated: DataFrame) -> DataFrame:
    """Accepted and rejected row counts."""
    return validated.agg(F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
                         F.count(F.when(~F.col("accepted"), 1)).alias("rejected"))


def order_create_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows grouped into order-create documents with customer
    defaults filling routing gaps."""
    accepted = _validated(spark, data_dir).filter(F.col("accepted"))
    return S.order_documents(accepted, _t(spark, data_dir, "order_defaults"))


def sheet_order_import(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Workbooks to order-create documents: one row per order with its line
    count and total quantity. Publishes the documents as JSON with the rejected
    rows and the counts."""
    run = Release(spark, "sheet-import", target)
    validated = run.table("validated_rows", _validated(spark, data_dir))
    docs = run.table("created_orders", S.order_documents(
        validated.filter(F.col("accepted")), _t(spark, data_dir, "order_defaults")))
    run.table("rejected_rows", validated.filter(~F.col("accepted"))
              .select("file_name", "row_no", "reason"))
    run.table("row_counts", validation_counts(validated))
    run.messages("created_orders", docs.select("customer_id", "facility_id", "reference_num", "body"))
    run.publish()
    return docs.select("customer_id", "facility_id", "reference_num", "line_count", "total_qty")


# -- allocation messages -----------------------------------------------------

def allocation_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One allocation message per order from a fresh tiered allocation."""
    demand = L.open_demand_lines(_t(spark, data_dir, "order_lines"))
    orders = demand.select("order_id").distinct()
    picks = tiered_picks(spark, data_dir).join(demand.select("order_item_id", "order_id"),
                                               "order_item_id")
    return PY.allocation_messages(orders, picks).withColumnRenamed("entry_count", "pick_count")


def allocation_push_outbox(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """One outbound message per order from the current ledger, published as an
    outbox; orders with nothing to send are flagged and not in it."""
    cur = L.current_lines(_t(spark, data_dir, "order_lines"))
    orders = cur.select("order_id").distinct()
    picks = ledger.suggestions_for_lines(_t(spark, data_dir, "suggestions"), cur)
    run = Release(spark, "allocation-push", target)
    out = run.table("pushes", PY.allocation_messages(orders, picks))
    run.messages("outbox", out.filter("has_allocations").select("order_id", "body"))
    run.publish()
    return out


def push_retry_outbox(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fresh messages, from the current ledger, for orders whose push failed and has not
    got through since. Publishes those with allocations as an outbox."""
    log = _t(spark, data_dir, "push_log")
    last = log.groupBy("order_id").agg(F.max_by("status", "attempt").alias("last_status"))
    failed = (PY.push_outcomes(log).filter("outcome = 'failed'").join(last, "order_id")
              .filter("last_status not between 200 and 299")
              .select("order_id", "failed_status", "attempts"))
    cur = L.current_lines(_t(spark, data_dir, "order_lines"))
    picks = ledger.suggestions_for_lines(_t(spark, data_dir, "suggestions"), cur)
    run = Release(spark, "push-retry", target)
    out = run.table("retries", failed.join(
        PY.allocation_messages(failed.select("order_id"), picks), "order_id").select(
        "order_id", "failed_status", "attempts", "body", "entry_count", "has_allocations"))
    run.messages("outbox", out.filter("has_allocations").select("order_id", "body"))
    run.publish()
    return out


def nested_allocation_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the ledger's picks nested under their lines."""
    cur = L.current_lines(_t(spark, data_dir, "order_lines"))
    picks = ledger.suggestions_for_lines(_t(spark, data_dir, "suggestions"), cur)
    return PY.nested_messages(picks)


# -- labels --------------------------------------------------------------------

def label_upc_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid UPC-A codes of each label text, in first-seen order."""
    return PY.extract_upcs(_t(spark, data_dir, "label_texts")).select(
        "file_name", "order_id", "upcs", "upc_count")


def upc_label_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable label per distinct UPC, copies = label texts holding it."""
    codes = PY.extract_upcs(_t(spark, data_dir, "label_texts"))
    per = (codes.select("file_name", F.explode("upcs").alias("upc"))
                .groupBy("upc").agg(F.count_distinct("file_name").alias("n")))
    return per.select("upc", F.greatest(F.col("n"), F.lit(1)).cast("int").alias("copies"),
                      PY.zpl_label(F.col("upc")).alias("zpl"))


def label_scan_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable label per distinct code of each order."""
    codes = PY.extract_upcs(_t(spark, data_dir, "label_texts"))
    per = codes.select("order_id", F.explode("upcs").alias("upc")).distinct()
    return per.select("order_id", "upc", PY.zpl_label(F.col("upc")).alias("zpl"),
                      F.lit(1).alias("copies"))


# -- delivery and integration logs -----------------------------------------------

def push_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each order's allocation push from the delivery log."""
    return PY.push_outcomes(_t(spark, data_dir, "push_log"))


def integration_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sent to the outside sheet with customer name and success."""
    return PY.integration_log(_t(spark, data_dir, "sync_log"), _t(spark, data_dir, "order_defaults"))


PUSH_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT ON (order_id, attempt) * FROM push_log ORDER BY order_id, attempt),
f AS (SELECT order_id, arg_min({'s': status, 'm': summary}, attempt) AS first,
             count(*) AS attempts FROM a GROUP BY 1),
ok AS (SELECT order_id, arg_min({'s': status, 'm': summary}, attempt) AS first_ok
       FROM a WHERE status BETWEEN 200 AND 299 GROUP BY 1),
d AS (
  SELECT f.order_id, f.attempts, f.first.s AS first_status,
         (f.first.s IN (404, 405, 501) AND ok.first_ok IS NOT NULL) AS via_fallback,
         CASE WHEN f.first.s IN (404, 405, 501) AND ok.first_ok IS NOT NULL
              THEN ok.first_ok ELSE f.first END AS dec
  FROM f LEFT JOIN ok USING (order_id)
),
o AS (
  SELECT *, CASE WHEN dec.s = 204 OR (dec.s BETWEEN 200 AND 299 AND (dec.m IS NULL
                 OR trim(dec.m) = '' OR contains(lower(dec.m), 'no change')
                 OR contains(lower(dec.m), 'no allocations'))) THEN 'noop'
                 WHEN dec.s BETWEEN 200 AND 299 THEN 'ok' ELSE 'failed' END AS outcome
  FROM d
)
SELECT order_id, outcome, via_fallback,
       CASE WHEN outcome = 'failed' THEN first_status END AS failed_status,
       CAST(attempts AS INTEGER) AS attempts
FROM o
"""

INTEGRATION_LOG_REPORT_SQL = """
SELECT s.order_id, s.inserted_date AS processed_at, d.customer_name, s.success
FROM sync_log s JOIN order_defaults d USING (customer_id)
"""

SHEET_ROW_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT ON (file_name, row_no) * FROM sheet_rows ORDER BY file_name, row_no),
m AS (
  SELECT template_id, field, arg_min(header, CASE WHEN map_kind = 'line' THEN 0 ELSE 1 END || header)
         AS header
  FROM sheet_mappings GROUP BY 1, 2
),
c AS (SELECT file_name, row_no, generate_subscripts(cells, 1) AS cpos, unnest(cells) AS cell FROM r),
c2 AS (SELECT file_name, row_no, cpos, cell.header AS header, cell.value AS value FROM c),
t AS (SELECT c2.file_name, c2.row_no, min(m.template_id) AS template_id FROM c2
      JOIN m ON m.field = 'customer_id' AND m.header = c2.header GROUP BY 1, 2),
h AS (
  SELECT c2.file_name, c2.row_no, m.field, arg_min(c2.value, c2.cpos) AS value
  FROM c2 JOIN t USING (file_name, row_no) JOIN m ON m.template_id = t.template_id AND m.header = c2.header
  GROUP BY 1, 2, 3
),
p AS (
  SELECT file_name, row_no, count(DISTINCT field) = 20 AS mapped,
         max(value) FILTER (WHERE field = 'sku') AS sku,
         max(value) FILTER (WHERE field = 'customer_id') AS customer_id,
         max(value) FILTER (WHERE field = 'facility_id') AS facility_id
  FROM h GROUP BY 1, 2
),
v AS (
  SELECT r.file_name, r.row_no, coalesce(p.mapped, false) AS mapped, p.sku, p.customer_id,
         p.facility_id,
         EXISTS (SELECT 1 FROM products pr WHERE upper(rtrim(pr.sku, ' ')) = upper(rtrim(p.sku, ' ')))
           AS known
  FROM r LEFT JOIN p USING (file_name, row_no)
)
SELECT file_name, row_no,
       CASE WHEN NOT mapped THEN 'unmapped' WHEN NOT known THEN 'unknown_sku'
            WHEN NOT coalesce(regexp_full_match(trim(customer_id), '[+-]?[0-9]+'), false)
              THEN 'bad_customer_id'
            WHEN NOT coalesce(regexp_full_match(trim(facility_id), '[+-]?[0-9]+'), false)
              THEN 'bad_facility_id' END AS reason,
       (mapped AND known AND coalesce(regexp_full_match(trim(customer_id), '[+-]?[0-9]+'), false)
        AND coalesce(regexp_full_match(trim(facility_id), '[+-]?[0-9]+'), false)) AS accepted
FROM v
"""


def import_workbook_folder(spark: SparkSession, drop_folder: str, data_dir: str) -> DataFrame:
    """Order-create documents straight from a drop folder of ``.xlsx`` and
    ``.csv`` workbooks, mapped and validated against the templates, product
    master and customer defaults in ``data_dir``."""
    from pickyard.sources.tables import has_files
    from pickyard.sources.workbooks import read_order_csvs, read_order_workbooks
    rows = read_order_workbooks(spark, drop_folder)
    if has_files(spark, drop_folder, "*.csv"):
        rows = rows.unionByName(read_order_csvs(spark, drop_folder))
    mapped = S.map_rows(rows, _t(spark, data_dir, "sheet_mappings"))
    validated = S.validate_rows(mapped, _t(spark, data_dir, "products"))
    return S.order_documents(validated.filter(F.col("accepted")),
                             _t(spark, data_dir, "order_defaults"))
