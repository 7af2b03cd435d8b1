"""Plain-Python model of the order-page rules, used to check the Spark jobs.
It parses each body with ``json.loads`` (which keeps key order) and walks
the documents with ordinary dict lookups."""

import json
import math
import re
import unicodedata
from datetime import datetime, timedelta

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$")


def parse(body):
    try:
        return True, json.loads(body)
    except Exception:
        return False, None


def get(d, path):
    cur = d
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def first(d, paths):
    for p in paths:
        v = get(d, p)
        if v is not None:
            return v
    return None


def text(v):
    """Scalar as text the way the jobs read it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), sort_keys=True)
    return str(v)


def to_int(v, default=0):
    if v is None:
        return 0
    s = text(v).strip()
    if s == "":
        return 0
    if not NUM.match(s):
        return default
    f = float(s)
    if math.isnan(f) or math.isinf(f):
        return default
    return int(f)


def whole(v):
    if v is None:
        return None
    s = text(v).strip()
    if not NUM.match(s):
        return None
    return int(float(s))


def clean(v, n):
    s = "" if v is None else text(v)
    return unicodedata.normalize("NFC", s)[:n]


def first_array_value(d):
    if not isinstance(d, dict):
        return None
    for v in d.values():
        if isinstance(v, list):
            return v
    return None


def orders_of(page):
    ok, body = parse(page["body"])
    if not ok:
        return None
    if page["endpoint"] == "orders/detail":
        return [body]
    if isinstance(body, list):
        return body
    if not isinstance(body, dict):
        return []
    for cand in (body.get("ResourceList"), first_array_value(body.get("_embedded")),
                 body.get("data"), first_array_value(body)):
        if isinstance(cand, list):
            return cand
    return []


def ro(o):
    if isinstance(o, dict):
        if isinstance(o.get("readOnly"), dict):
            return o["readOnly"]
        if isinstance(o.get("ReadOnly"), dict):
            return o["ReadOnly"]
    return {}


def items_of(o):
    if not isinstance(o, dict):
        return []
    emb = first_array_value(o.get("_embedded"))
    if emb is not None:
        return emb
    for k in ("OrderItems", "Items"):
        if isinstance(o.get(k), list):
            return o[k]
    return []


def order_id(o):
    r = o if isinstance(o, dict) else {}
    v = get(r, "readOnly.orderId")
    if v is None:
        v = get(r, "ReadOnly.OrderId")
    return whole(v)


def all_orders(pages):
    out = []
    for p in pages:
        orders = orders_of(p)
        if orders is None:
            continue
        for i, o in enumerate(orders):
            out.append((p, i, o))
    return out


def unwrap(pages):
    return [(p["page_id"], i, order_id(o), len(items_of(o))) for p, i, o in all_orders(pages)]


SKU = ["itemIdentifier.sku", "ItemIdentifier.Sku", "sku", "SKU"]


def flatten(pages, profile):
    rows = []
    for p, i, o in all_orders(pages):
        r = ro(o)
        oid = order_id(o) or 0
        cust_ro = [get(r, "customerIdentifier.id"), get(r, "CustomerIdentifier.Id")]
        name_ro = [get(r, "customerIdentifier.name"), get(r, "CustomerIdentifier.Name")]
        if profile == "bulk":
            cid = next((x for x in cust_ro if x is not None), None)
            cname = next((x for x in name_ro if x is not None), None)
        else:
            cid = next((x for x in [get(o, "customerIdentifier.id"), get(o, "CustomerIdentifier.Id")]
                        + cust_ro if x is not None), None)
            cname = next((x for x in [get(o, "customerIdentifier.name"),
                                      get(o, "CustomerIdentifier.Name")] + name_ro
                          if x is not None), None)
        ref = first(o, ["referenceNum", "ReferenceNum"])
        addr = first(o, ["shipTo.address1", "ShipTo.Address1"])
        for j, it in enumerate(items_of(o)):
            if not isinstance(it, dict):
                it = {}
            ir = ro(it)
            if profile == "bulk":
                lid = first(ir, ["orderItemId", "OrderItemId"])
                if lid is None:
                    lid = first(it, ["orderItemId", "OrderItemId"])
                sku = first(it, SKU)
                qty = first(it, ["qty", "Qty", "orderedQty", "OrderedQty"])
            else:
                lid = next((x for x in [ir.get("orderItemId"), it.get("orderItemId"),
                                        ir.get("OrderItemId"), it.get("OrderItemId"), it.get("id")]
                            if x is not None), None)
                sku = first(it, SKU + ["itemIdentifier.nameKey.name", "itemIdentifier.name"])
                qty = first(it, ["qty", "orderedQty", "Qty", "OrderedQty"])
            lid = to_int(lid)
            if lid == 0:
                continue
            base = (p["page_id"], i, j, lid, oid, to_int(cid))
            q = clean(first(it, ["qualifier", "Qualifier"]), 80)
            if profile == "bulk":
                s = clean(sku, 150)
                rows.append(base + (clean(cname, 200), s, s, q, to_int(qty), clean(ref, 120),
                                    clean(addr, 255)))
                continue
            ident = first(it, ["itemIdentifier.id", "ItemIdentifier.Id"])
            if profile == "batch":
                item = "" if ident is None else text(ident)
            else:
                n = to_int(ident)
                item = "" if ident is None or n == 0 else str(n)
            unit_id = to_int(first(ir, ["unitIdentifier.id", "UnitIdentifier.Id"]))
            unit_name = clean(first(ir, ["unitIdentifier.name", "UnitIdentifier.Name"]), 80)
            rows.append(base + (clean(item, 150), clean(sku, 150), q, to_int(qty), unit_id,
                                unit_name))
    return rows


def iso(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        return datetime.fromisoformat(v.replace("T", " "))
    except ValueError:
        return None


def is_open(r):
    if isinstance(r.get("isOpen"), bool):
        return r["isOpen"]
    for k in ("statusName", "StatusName"):
        v = r.get(k)
        if v is not None and text(v) != "":
            return text(v).lower() == "open"
    status = r.get("status") if r.get("status") is not None else r.get("Status")
    if status is not None:
        try:
            return float(text(status)) == 0
        except ValueError:
            return False
    code = r.get("statusId")
    if code is None:
        code = r.get("StatusId")
    if isinstance(code, (int, float)) and not isinstance(code, bool):
        return code in (1, 2)
    return False


def order_versions(pages):
    out = []
    for p, i, o in all_orders(pages):
        if not isinstance(o, dict):
            continue
        r = ro(o)
        num = first(o, ["orderNumber", "OrderNumber", "orderNo", "orderId"])
        if num is None:
            num = r.get("orderId") if r.get("orderId") is not None else r.get("OrderId")
        acct = next((x for x in [o.get("account"), r.get("customerName"), o.get("customerName")]
                     if x is not None), "")
        wh = next((x for x in [o.get("warehouse"), r.get("warehouseName")] if x is not None), "")
        raw = next((x for x in [o.get("createdAt"), o.get("CreatedAt"), o.get("created"),
                                r.get("createDate"), r.get("createdDate"), o.get("CreateDate"),
                                r.get("creationDate"), r.get("CreationDate")] if x is not None), None)
        created = iso(text(raw)) if raw is not None else None
        if num is None:
            continue
        out.append(dict(order_number=text(num), account=text(acct), warehouse=text(wh),
                        created_at=created, is_open=is_open(r), page_id=p["page_id"], fetched_at=p["fetched_at"],
                        order_pos=i))
    return out


def latest(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        rank = (r["fetched_at"], r["page_id"], r["order_pos"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [v[1] for v in best.values()]


def open_orders(pages):
    return [r for r in latest(order_versions(pages), "order_number")
            if r["is_open"] and r["created_at"] is not None]


def age_ms(created, as_of):
    return int((as_of - created) / timedelta(milliseconds=1))


def age_text(ms):
    if ms < 0:
        return "0m"
    d, h, m = ms // 86_400_000, (ms // 3_600_000) % 24, (ms // 60_000) % 60
    if d > 0:
        return f"{d}d {h}h"
    if h > 0:
        return f"{h}h"
    return f"{m}m"
