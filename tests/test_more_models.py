import json
import os

import pandas as pd
import pytest

from pickyard.plans import document_jobs as D
from pickyard.plans import stock_jobs as S
from tests import models_stock as MS

FOLDERS = ["sf0.01", "odd"]


def cur_lines(data_dir):
    ol = pd.read_parquet(os.path.join(data_dir, "order_lines.parquet"))
    return ol.sort_values(["order_item_id", "updated_at"], ascending=[True, False]).drop_duplicates(
        "order_item_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_documents_match_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    mapped = {(r.file_name, r.row_no): r.asDict() for r in D.sheet_column_mapping(spark, data_dir)
              .collect()}
    ok = {(r.file_name, r.row_no) for r in D.sheet_row_validation(spark, data_dir).collect()
          if r.accepted}
    defaults = {int(r.customer_id): r for r in
                pd.read_parquet(os.path.join(data_dir, "order_defaults.parquet")).itertuples()}
    groups = {}
    for key in sorted(ok):
        r = mapped[key]
        k = (int(r["customer_id"].strip()), int(r["facility_id"].strip()), r["reference_num"])
        groups.setdefault(k, []).append(r)
    want = {}
    for k, rows in groups.items():
        h = rows[0]
        d = defaults.get(k[0])

        def dflt(field):
            v = h[field]
            if v is None and d is not None:
                dv = getattr(d, field)
                return None if dv is None or (isinstance(dv, float) and pd.isna(dv)) else dv
            return v
        qtys = [int(r["qty"].strip()) if r["qty"] is not None and r["qty"].strip().isdigit()
                else None for r in rows]
        body = {
            "customerIdentifier": {"id": k[0]}, "facilityIdentifier": {"id": k[1]},
            "referenceNum": k[2], "notes": h["notes"], "shippingNotes": h["shipping_notes"],
            "billingCode": dflt("billing_code"),
            "routingInfo": {"carrier": dflt("carrier"), "mode": dflt("mode"),
                            "scacCode": h["scac_code"], "account": dflt("account")},
            "shipTo": {"companyName": h["shipto_company_name"], "name": h["shipto_name"],
                       "address1": h["shipto_address1"], "address2": h["shipto_address2"],
                       "city": h["shipto_city"], "state": h["shipto_state"], "zip": h["shipto_zip"],
                       "country": h["shipto_country"]},
            "orderItems": [{"itemIdentifier": {"sku": r["sku"]}, "qty": q}
                           for r, q in zip(rows, qtys)]}
        total = sum(q for q in qtys if q is not None) if any(q is not None for q in qtys) else None
        want[k] = (dflt("carrier"), dflt("billing_code"), len(rows), total, body)
    got = {(r.customer_id, r.facility_id, r.reference_num):
           (r.carrier, r.billing_code, r.line_count, r.total_qty, json.loads(r.body))
           for r in D.order_create_payloads(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_reports_match_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    stock = [r.asDict() for r in S.location_stock_by_sku(spark, data_dir).collect()]
    cur = cur_lines(data_dir)
    first = {}
    for r in cur.itertuples():
        k = str(r.sku).strip(" ").upper()
        first[k] = min(first.get(k, 1 << 62), int(r.order_item_id))
    heat = {}
    for r in stock:
        if r["location_name"] is None:
            continue
        loc = r["location_name"].lower()
        e = heat.setdefault(loc, [0, []])
        e[0] += r["on_hand"]
        e[1].append((first.get(r["sku"], 1 << 62), r["sku"]))
    want = {loc: (oh, min(skus)[1], f"{min(skus)[1]}: {oh}", MS.cell(loc, 1))
            for loc, (oh, skus) in heat.items()}
    got = {r.location: (r.on_hand, r.sku, r.label, r.cell)
           for r in S.location_heatmap(spark, data_dir).collect()}
    assert got == want
    picks = S.pallet_allocation(spark, data_dir).collect()
    pr = {}
    for p in picks:
        k = p.location_name.strip(" ").upper()
        pr[k] = 1 if (p.full_pallet or pr.get(k) == 1) else 2
    names = {r["location_name"].strip(" ").upper() for r in stock if r["location_name"] is not None}
    got = {r.location_name: r.priority for r in S.location_priorities(spark, data_dir).collect()}
    assert got == {n: pr.get(n, 9999) for n in names}


@pytest.mark.parametrize("folder", FOLDERS)
def test_pick_route_matches_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    stock = [r.asDict() for r in S.location_stock_by_sku(spark, data_dir).collect()]
    cur = cur_lines(data_dir)
    demand = {}
    for r in cur.itertuples():
        k = str(r.sku).strip(" ").upper()
        demand[k] = demand.get(k, 0) + int(r.ordered_qty)
    want = []
    by_sku = {}
    for r in stock:
        p = MS.parse(r["location_name"])
        if p is None:
            continue
        by_sku.setdefault(r["sku"], []).append((r, p))
    for sku, rows in by_sku.items():
        need = demand.get(sku, 0)
        elig = [(r, p) for r, p in rows if r["on_hand"] == 24 or (1 <= r["on_hand"] <= 23 and need < 24)]
        dist = lambda p: abs(p[0] - 1) + abs(ord(p[1][0]) - 65) + abs(p[2] - 1)
        elig.sort(key=lambda x: (dist(x[1]), x[0]["on_hand"] >= 24, x[1][0], x[1][1], x[1][2],
                                 x[0]["location_id"] if x[0]["location_id"] is not None else -1,
                                 x[0]["pos"]))
        left = need
        for r, p in elig:
            give = min(r["on_hand"], max(left, 0))
            left -= give
            if give > 0:
                want.append((sku, r["pos"], r["location_name"], give, dist(p)))
    got = sorted(tuple(r) for r in S.pick_route(spark, data_dir).collect())
    assert got == sorted(want)
