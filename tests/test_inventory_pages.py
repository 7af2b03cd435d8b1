import json
import os

import pandas as pd
import pytest

from pickyard.plans import stock_jobs as J
from tests import models_pages as MP

KEYS = ["ResourceList", "data", "items", "Items", "records", "Records", "value"]


def records(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "inventory_pages.parquet"))
    out = []
    for r in df.itertuples():
        if r.endpoint != "inventory":
            continue
        ok, body = MP.parse(r.body)
        if not ok:
            continue
        lst = None
        if isinstance(body, list):
            lst = body
        elif isinstance(body, dict):
            for k in KEYS:
                if isinstance(body.get(k), list):
                    lst = body[k]
                    break
            if lst is None:
                lst = MP.first_array_value(body)
        for i, rec in enumerate(lst or []):
            out.append((int(r.page_id), r.fetched_at.to_pydatetime(), i, rec))
    return out


def num(v):
    if v is None:
        return None
    return MP.whole(v)


def normalize(recs):
    out = []
    for pid, f, i, rec in recs:
        rec = rec if isinstance(rec, dict) else {}
        item = MP.first(rec, ["ItemID", "ItemId", "ItemCode", "SKU", "ItemIdentifier.ItemCode",
                              "ItemIdentifier.Sku"])
        if item is None or MP.text(item).strip() == "":
            continue
        loc = MP.first(rec, ["Location", "LocationId", "LocationIdentifier.NameKey.Name",
                             "LocationIdentifier.Name"])
        oh = num(MP.first(rec, ["OnHand", "QtyOnHand", "QuantityOnHand"]))
        oh = 0 if oh is None else oh
        al = num(MP.first(rec, ["Allocated", "QtyAllocated"]))
        al = 0 if al is None else al
        av = num(rec.get("Available")) if rec.get("Available") is not None else oh - al
        out.append((pid, f, i, MP.text(item), "" if loc is None else MP.text(loc), oh, al, av))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_balance_pages_match_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    recs = records(data_dir)
    got = sorted(tuple(r) for r in J.inventory_page_unwrap(spark, data_dir).collect())
    want = sorted((pid, i, ",".join(sorted(rec.keys())) if isinstance(rec, dict) else "")
                  for pid, f, i, rec in recs)
    assert got == want
    norm = normalize(recs)
    got = sorted(tuple(r) for r in J.inventory_balance_normalize(spark, data_dir).collect())
    assert got == sorted((pid, i, it, loc, oh, al, av) for pid, f, i, it, loc, oh, al, av in norm)
    best = {}
    for pid, f, i, it, loc, oh, al, av in norm:
        k = (it, loc)
        if k not in best or (f, pid, i) > best[k][0]:
            best[k] = ((f, pid, i), (it, loc, oh, al, av))
    got = sorted(tuple(r) for r in J.inventory_balance_sync(spark, data_dir).collect())
    assert got == sorted(v[1] for v in best.values())
