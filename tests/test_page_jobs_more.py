import json
import os
import tempfile
from datetime import datetime

import pandas as pd
import pytest

from pickyard.plans import page_jobs as J
from tests import models_pages as MP
from tests.test_page_jobs import got, pages_of, want

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, root):
    data_dir = os.path.join(root, request.param)
    return data_dir, pages_of(data_dir)


def header(o):
    r = MP.ro(o)
    o = o if isinstance(o, dict) else {}
    st = MP.whole(MP.first(r, ["status", "Status"]))
    return dict(
        order_id=MP.order_id(o),
        reference_num=MP.text(MP.first(o, ["referenceNum", "ReferenceNum"])),
        status=st,
        created_date=MP.iso(MP.text(MP.first(r, ["creationDate", "CreationDate"]))),
        created_by_id=MP.whole(MP.first(r, ["createdByIdentifier.id", "CreatedByIdentifier.Id"])),
        last_modified_date=MP.iso(MP.text(MP.first(r, ["lastModifiedDate", "LastModifiedDate"]))),
        customer_id=MP.whole(MP.first(r, ["customerIdentifier.id", "CustomerIdentifier.Id"])),
        facility_id=MP.whole(MP.first(r, ["facilityIdentifier.id", "FacilityIdentifier.Id"])),
        notes=MP.text(MP.first(o, ["notes", "Notes"])),
        total_weight=MP.first(o, ["totalWeight", "TotalWeight"]))


def test_header_flatten(spark, folder):
    data_dir, pages = folder
    rows = []
    for p, i, o in MP.all_orders(pages):
        h = header(o)
        w = h["total_weight"]
        rows.append((p["page_id"], i, h["order_id"], h["reference_num"], h["status"],
                     h["created_date"], h["created_by_id"], h["last_modified_date"],
                     h["customer_id"], h["facility_id"], h["notes"],
                     float(w) if isinstance(w, (int, float)) and not isinstance(w, bool) else None))
    assert got(J.order_header_flatten(spark, data_dir)) == want(rows)


def test_header_sync(spark, folder):
    data_dir, pages = folder
    first, last = {}, {}
    for p, i, o in MP.all_orders(pages):
        h = header(o)
        if h["order_id"] is None:
            continue
        rank = (p["fetched_at"], p["page_id"], i)
        k = h["order_id"]
        if k not in first or rank < first[k][0]:
            first[k] = (rank, h)
        if k not in last or rank > last[k][0]:
            last[k] = (rank, h)
    rows = []
    for k, (_, h) in last.items():
        f = first[k][1]
        rows.append((k, h["reference_num"], h["status"], f["created_date"], f["created_by_id"],
                     h["last_modified_date"], h["customer_id"], h["facility_id"], h["notes"]))
    assert got(J.order_header_sync(spark, data_dir)) == want(rows)


def test_dimensions(spark, folder):
    data_dir, pages = folder
    best = {}
    for p, i, o in MP.all_orders(pages):
        r = MP.ro(o)
        for kind, camel, pascal in [("customer", "customerIdentifier", "CustomerIdentifier"),
                                    ("facility", "facilityIdentifier", "FacilityIdentifier")]:
            ident = MP.whole(MP.first(r, [f"{camel}.id", f"{pascal}.Id"]))
            if ident is None:
                continue
            name = MP.text(MP.first(r, [f"{camel}.name", f"{pascal}.Name"]))
            rank = (p["fetched_at"], p["page_id"], i)
            if (kind, ident) not in best or rank > best[(kind, ident)][0]:
                best[(kind, ident)] = (rank, name)
    assert got(J.dimension_upsert(spark, data_dir)) == want(
        [(k, i, v[1]) for (k, i), v in best.items()])


def test_detail_backfill(spark, folder):
    data_dir, pages = folder
    lst, det = {}, {}
    for p, i, o in MP.all_orders(pages):
        oid = MP.order_id(o)
        if oid is None:
            continue
        rank = (p["fetched_at"], p["page_id"], i)
        target = det if p["endpoint"] == "orders/detail" else lst
        if oid not in target or rank > target[oid][0]:
            target[oid] = (rank, p["page_id"], len(MP.items_of(o)))
    stored = set(pd.read_parquet(os.path.join(data_dir, "order_lines.parquet")).order_id)
    rows = []
    for oid in set(lst) | set(det):
        if oid in lst and lst[oid][2] > 0:
            src, page = "list", lst[oid][1]
        elif oid in det:
            src, page = "detail", det[oid][1]
        else:
            src, page = "empty", lst[oid][1]
        rows.append((oid, src, page, oid in stored))
    assert got(J.detail_backfill(spark, data_dir)) == want(rows)


def test_batch_filter(spark, folder):
    data_dir, pages = folder
    orders = MP.all_orders(pages)
    vals = [(p, i, o, [MP.whole(MP.get(o, path)) if isinstance(o, dict) else None
                       for path in J.BATCH_PATHS]) for p, i, o in orders]
    firsts = [next((k for k, v in enumerate(vs) if v is not None), None) for *_, vs in vals]
    firsts = [f for f in firsts if f is not None]
    if not firsts:
        assert J.batch_order_filter(spark, data_dir).count() == 0
        return
    path = min(firsts)
    counts = {}
    for p, i, o, vs in vals:
        if vs[path] is not None:
            counts.setdefault(vs[path], set()).add(MP.order_id(o))
    batch = sorted(counts, key=lambda b: (-len(counts[b]), b))[0]
    use = min(k for *_, vs in vals for k, v in enumerate(vs) if v == batch)
    rows = [(p["page_id"], i, MP.order_id(o), batch) for p, i, o, vs in vals if vs[use] == batch]
    assert got(J.batch_order_filter(spark, data_dir)) == want(rows)


def test_newest_orders_csv_round_trip(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    target = tempfile.mkdtemp(prefix="pickyard-csv-")
    df = J.newest_orders_csv(spark, data_dir, target)
    out = os.path.join(target, os.listdir(target)[0], "newest_orders.csv")
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(out, files[0]), encoding="utf-8").read().splitlines()
    assert text[0] == '"row_no","order_number","account","warehouse","created_at","age_text"'
    back = pd.read_csv(os.path.join(out, files[0]), dtype=str, keep_default_na=False)
    rows = sorted(df.collect(), key=lambda r: r.row_no)
    assert [int(x) for x in back.row_no] == [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    assert list(back.order_number) == [r.order_number for r in rows]
    assert all(line.startswith('"') for line in text[1:])


def test_attachment_links_on_a_made_up_page(spark):
    # A made-up order page with a link dictionary, for the test.
    body = json.dumps({"ResourceList": [{
        "readOnly": {"orderId": 9},
        "_links": {"self": {"href": "/orders/9"},
                   "http://rels/orders/attachments": [
                       {"href": "/orders/9/attachments/77", "name": "label.pdf"},
                       {"href": "/orders/9/attachments/"}],
                   "edit": {"href": "/orders/9/documents/55", "contentType": "pdf"}}}]})
    pages = spark.createDataFrame([(1, "orders", datetime(2025, 3, 1), body)],
                                  "page_id bigint, endpoint string, fetched_at timestamp_ntz, "
                                  "body string")
    pages.createOrReplaceTempView("made_up_pages")
    from pickyard.sources import order_pages as P
    orders = P.unwrap_orders(pages)
    assert orders.count() == 1
    folder = tempfile.mkdtemp(prefix="pickyard-pages-")
    pages.write.parquet(os.path.join(folder, "order_pages.parquet"))
    links = {(r.attachment_id, r.name, r.type) for r in J.attachment_links(spark, folder).collect()}
    assert links == {("77", "label.pdf", ""), ("55", "Attachment 55", "pdf")}


def test_order_documents_fill_all_child_tables_and_links(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    bodies = []
    for text in pd.read_parquet(os.path.join(data_dir, "order_documents.parquet")).body:
        try:
            bodies.append(json.loads(text))
        except ValueError:
            pass
    packages = [p for b in bodies for p in (b.get("readOnly") or {}).get("packages") or []]
    expected = {
        "packages": len(packages),
        "package_contents": sum(len(p.get("packageContents") or []) for p in packages),
        "outbound_serial_numbers": sum(
            len((b.get("readOnly") or {}).get("outboundSerialNumbers") or []) for b in bodies),
        "billing_charges": sum(len((b.get("billing") or {}).get("billingCharges") or [])
                               for b in bodies),
        "saved_elements": sum(len(b.get("savedElements") or []) for b in bodies),
        "shipping_info": sum(isinstance(b.get("shipTo"), dict) for b in bodies),
        "parcel_options": sum(isinstance(b.get("parcelOption"), dict) for b in bodies)}
    rows = J.order_children_shred(spark, data_dir).filter("document_id is not null")
    assert all(expected.values())
    assert {r["child"]: r["count"] for r in rows.groupBy("child").count().collect()} == expected
    assert J.attachment_links(spark, data_dir).filter("document_id is not null").count() > 0
