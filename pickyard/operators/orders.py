"""Order documents from landed pages: headers, open orders and their KPIs.

The clock is always an ``as_of`` argument (UTC, no zone in the values), so a
dashboard computed twice gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickyard.functions.text import format_age
from pickyard.sources.order_pages import first_of, unwrap_orders, vget, whole_or_null

RANGES = {"24h": 24, "7d": 24 * 7, "30d": 24 * 30}
MS_PER_HOUR = 3_600_000
#: What an order's latest version needs to appear on the dashboard.
IS_LISTED = "is_open and created_at is not null"


def range_hours(name: str) -> int:
    """Hours of a dashboard range; an unknown range means 24 hours."""
    return RANGES.get(name, 24)


def ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _try_ntz(col: Column) -> Column:
    """ISO local date-time text (``T`` or space between date and time) as a
    timestamp; NULL when it does not parse."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"),
                  F.try_to_timestamp(F.regexp_replace(col, "T", " ")).cast("timestamp_ntz"))


def age_ms(created: Column, as_of: Column) -> Column:
    """Milliseconds from ``created`` to ``as_of`` (negative for the future)."""
    return (F.unix_micros(as_of.cast("timestamp")) - F.unix_micros(created.cast("timestamp"))) / 1000


def _ro_first(names: list[str], typ: str = "string") -> Column:
    return first_of(F.col("ro"), [f"$.{n}" for n in names], typ)


def header_columns() -> list[Column]:
    """Header fields of an order document: read-only block first, in either
    spelling, then top-level reference, notes and weight."""
    o = F.col("o")
    return [
        whole_or_null(_ro_first(["orderId", "OrderId"])).alias("order_id"),
        first_of(o, ["$.referenceNum", "$.ReferenceNum"]).alias("reference_num"),
        whole_or_null(_ro_first(["status", "Status"])).cast("int").alias("status"),
        _try_ntz(_ro_first(["creationDate", "CreationDate"])).alias("created_date"),
        whole_or_null(_ro_first(["createdByIdentifier.id", "CreatedByIdentifier.Id"]))
        .alias("created_by_id"),
        _try_ntz(_ro_first(["lastModifiedDate", "LastModifiedDate"])).alias("last_modified_date"),
        whole_or_null(_ro_first(["customerIdentifier.id", "CustomerIdentifier.Id"]))
        .alias("customer_id"),
        whole_or_null(_ro_first(["facilityIdentifier.id", "FacilityIdentifier.Id"]))
        .alias("facility_id"),
        first_of(o, ["$.notes", "$.Notes"]).alias("notes"),
        first_of(o, ["$.totalWeight", "$.TotalWeight"], "double").alias("total_weight"),
    ]


def order_headers(pages: DataFrame) -> DataFrame:
    """One header row per order document on the pages."""
    orders = unwrap_orders(pages)
    return orders.select("page_id", "order_pos", "fetched_at", *header_columns())


def importable(orders: DataFrame) -> DataFrame:
    """Orders an import should take: status 0 and not fully allocated (a
    missing flag counts as false; a missing status drops the order)."""
    status = whole_or_null(_ro_first(["status", "Status"]))
    fully = F.coalesce(_ro_first(["fullyAllocated", "FullyAllocated"], "boolean"), F.lit(False))
    return orders.filter((status == 0) & ~fully)


def _open_flag() -> Column:
    ro = F.col("ro")
    # Type tests on small scalars through their JSON text: true/false is a
    # boolean, a bare number starts with a digit or a minus sign.
    is_open = F.to_json(vget(ro, "$.isOpen", "variant"))
    is_bool = F.coalesce(is_open.isin("true", "false"), F.lit(False))
    status_name = F.coalesce(F.nullif(vget(ro, "$.statusName"), F.lit("")),
                             F.nullif(vget(ro, "$.StatusName"), F.lit("")))
    status = F.coalesce(vget(ro, "$.status", "variant"), vget(ro, "$.Status", "variant"))
    status_id = F.coalesce(vget(ro, "$.statusId", "variant"), vget(ro, "$.StatusId", "variant"))
    id_is_num = F.coalesce(F.to_json(status_id).rlike("^-?[0-9]"), F.lit(False))
    return (F.when(is_bool, vget(ro, "$.isOpen", "boolean"))
             .when(status_name.isNotNull(), F.lower(status_name) == "open")
             .when(status.isNotNull(), F.coalesce(vget(status, "$", "double") == 0, F.lit(False)))
             .when(id_is_num, vget(status_id, "$", "double").isin(1.0, 2.0))
             .otherwise(F.lit(False)))


def order_versions(pages: DataFrame) -> DataFrame:
    """Every version of every order on the pages: number, account, warehouse,
    ``created_at`` (NULL if absent or unreadable) and ``is_open``. Versions
    without a number are left out."""
    orders = unwrap_orders(pages)
    o, ro = F.col("o"), F.col("ro")
    number = F.coalesce(first_of(o, ["$.orderNumber", "$.OrderNumber", "$.orderNo", "$.orderId"]),
                        vget(ro, "$.orderId"), vget(ro, "$.OrderId"))
    account = F.coalesce(vget(o, "$.account"), vget(ro, "$.customerName"),
                         vget(o, "$.customerName"), F.lit(""))
    warehouse = F.coalesce(vget(o, "$.warehouse"), vget(ro, "$.warehouseName"), F.lit(""))
    created_raw = F.coalesce(vget(o, "$.createdAt"), vget(o, "$.CreatedAt"), vget(o, "$.created"),
                             vget(ro, "$.createDate"), vget(ro, "$.createdDate"),
                             vget(o, "$.CreateDate"), vget(ro, "$.creationDate"),
                             vget(ro, "$.CreationDate"))
    return (orders.select("page_id", "order_pos", "fetched_at",
                          number.alias("order_number"), account.alias("account"),
                          warehouse.alias("warehouse"), _try_ntz(created_raw).alias("created_at"),
                          _open_flag().alias("is_open"))
                  .filter(F.col("order_number").isNotNull()))


def latest_version(df: DataFrame, key: str) -> DataFrame:
    """Per key the version with the latest ``fetched_at``, then highest
    ``page_id``, then ``order_pos``."""
    w = Window.partitionBy(key).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc(),
                                        F.col("order_pos").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def open_orders(pages: DataFrame) -> DataFrame:
    """Orders whose latest fetched version is open and has a readable creation
    time. An order that has closed since doesn't fall back on an older version."""
    latest = latest_version(order_versions(pages), "order_number")
    return latest.filter(IS_LISTED).select("order_number", "account", "warehouse", "created_at",
                                           "page_id")


def created_within(orders: DataFrame, range_name: str, as_of: str) -> DataFrame:
    """Orders created at or after ``as_of`` minus the range; no upper bound."""
    cutoff = ts(as_of) - F.expr(f"INTERVAL {range_hours(range_name)} HOURS")
    return orders.filter(F.col("created_at") >= cutoff)


def kpis(orders: DataFrame, as_of: str) -> DataFrame:
    """Open count, new in 24 h (future orders included), mean and oldest age
    in ms over orders that are not in the future (0 when there are none)."""
    age = age_ms(F.col("created_at"), ts(as_of))
    past = F.when(age >= 0, age)
    return orders.agg(
        F.count("*").alias("open_count"),
        F.count(F.when(age <= 24 * MS_PER_HOUR, 1)).alias("new_24h"),
        F.coalesce(F.avg(past), F.lit(0.0)).alias("mean_age_ms"),
        F.coalesce(F.max(past), F.lit(0)).cast("bigint").alias("oldest_age_ms"))


def throughput(orders: DataFrame, range_name: str, as_of: str) -> DataFrame:
    """Orders per hour (24h) or per day (other ranges), zero-filled over the
    buckets that contain ``as_of`` minus 0 to H-1 hours."""
    hours = range_hours(range_name)
    unit = "HOUR" if range_name == "24h" else "DAY"
    spark = orders.sparkSession
    spine = (spark.range(hours)
             .select(F.date_trunc(unit, (ts(as_of) - F.make_dt_interval(
                 F.lit(0), F.col("id").cast("int"))).cast("timestamp"))
                     .cast("timestamp_ntz").alias("bucket_start"))
             .distinct())
    counted = (created_within(orders, range_name, as_of)
               .select(F.date_trunc(unit, F.col("created_at").cast("timestamp"))
                       .cast("timestamp_ntz").alias("bucket_start"))
               .groupBy("bucket_start").count())
    return (spine.join(counted, "bucket_start", "left")
                 .select(F.lit(range_name).alias("range"), "bucket_start",
                         F.coalesce("count", F.lit(0)).cast("bigint").alias("order_count")))


def with_age_text(orders: DataFrame, as_of: str) -> DataFrame:
    age = age_ms(F.col("created_at"), ts(as_of)).cast("bigint")
    return orders.withColumn("age_ms", age).withColumn("age_text", format_age(F.col("age_ms")))


def search(orders: DataFrame, text: str) -> DataFrame:
    """Case-insensitive substring search over number, account and warehouse;
    blank text keeps every order."""
    needle = (text or "").strip(" ").lower()
    if not needle:
        return orders
    hay = F.lower(F.concat_ws(" ", F.coalesce("order_number", F.lit("")),
                              F.coalesce("account", F.lit("")), F.coalesce("warehouse", F.lit(""))))
    return orders.filter(hay.contains(needle))
