import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

from pickyard.plans import page_jobs as J
from pickyard.sources import order_pages as P
from tests import models_pages as M

AS_OF = datetime(2025, 4, 1)
FOLDERS = ["sf0.01", "odd", "sf0.1"]


def pages_of(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "order_pages.parquet"))
    return [dict(page_id=int(r.page_id), endpoint=r.endpoint, fetched_at=r.fetched_at.to_pydatetime(),
                 body=r.body) for r in df.itertuples()]


def norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, float):
        return round(v, 3)
    return v


def got(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def want(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, root):
    data_dir = os.path.join(root, request.param)
    return data_dir, pages_of(data_dir)


def test_unwrap(spark, folder):
    data_dir, pages = folder
    assert got(J.order_page_unwrap(spark, data_dir)) == want(M.unwrap(pages))


@pytest.mark.parametrize("profile", ["bulk", "batch", "single"])
def test_flatten(spark, folder, profile):
    data_dir, pages = folder
    job = {"bulk": J.flatten_lines_bulk, "batch": J.flatten_lines_batch,
           "single": J.flatten_lines_single}[profile]
    assert got(job(spark, data_dir)) == want(M.flatten(pages, profile))


def test_open_order_extract(spark, folder):
    data_dir, pages = folder
    rows = [(r["order_number"], r["account"], r["warehouse"], r["created_at"], r["page_id"])
            for r in M.open_orders(pages)]
    assert got(J.open_order_extract(spark, data_dir)) == want(rows)


def test_kpis(spark, folder):
    data_dir, pages = folder
    oo = M.open_orders(pages)
    rows = []
    for name, hours in [("24h", 24), ("7d", 168), ("30d", 720)]:
        sel = [r for r in oo if r["created_at"] >= AS_OF - timedelta(hours=hours)]
        ages = [M.age_ms(r["created_at"], AS_OF) for r in sel]
        past = [a for a in ages if a >= 0]
        rows.append((name, len(sel), sum(1 for a in ages if a <= 24 * 3_600_000),
                     sum(past) / len(past) if past else 0.0, max(past) if past else 0))
    assert got(J.open_order_kpis(spark, data_dir)) == want(rows)


def test_throughput(spark, folder):
    data_dir, pages = folder
    oo = M.open_orders(pages)
    rows = []
    for name, hours in [("24h", 24), ("7d", 168)]:
        trunc = (lambda t: t.replace(minute=0, second=0, microsecond=0)) if name == "24h" else (
            lambda t: t.replace(hour=0, minute=0, second=0, microsecond=0))
        buckets = sorted({trunc(AS_OF - timedelta(hours=h)) for h in range(hours)})
        sel = [r for r in oo if r["created_at"] >= AS_OF - timedelta(hours=hours)]
        for b in buckets:
            rows.append((name, b, sum(1 for r in sel if trunc(r["created_at"]) == b)))
    assert got(J.order_throughput(spark, data_dir)) == want(rows)


def test_age_text_and_search(spark, folder):
    data_dir, pages = folder
    oo = M.open_orders(pages)
    rows = [(r["order_number"], M.age_ms(r["created_at"], AS_OF),
             M.age_text(M.age_ms(r["created_at"], AS_OF))) for r in oo]
    assert got(J.order_age_text(spark, data_dir)) == want(rows)
    hits = [(r["order_number"], r["account"], r["warehouse"], r["created_at"]) for r in oo
            if "north" in f"{r['order_number']} {r['account']} {r['warehouse']}".lower()]
    assert got(J.open_order_search(spark, data_dir)) == want(hits)


def test_kpi_deltas(spark, folder):
    data_dir, pages = folder
    rows, prev = [], None
    for d in range(31):
        s = datetime(2025, 3, 2) + timedelta(days=d)
        visible = [p for p in pages if p["fetched_at"] < s]
        oo = [r for r in M.open_orders(visible) if r["created_at"] >= s - timedelta(hours=720)]
        n = len(oo)
        new = sum(1 for r in oo if M.age_ms(r["created_at"], s) <= 24 * 3_600_000)
        rows.append((s, n, new, None if prev is None else n - prev[0],
                     None if prev is None else new - prev[1]))
        prev = (n, new)
    assert got(J.kpi_deltas(spark, data_dir)) == want(rows)


def test_importable_and_summary(spark, folder):
    data_dir, pages = folder
    imp = []
    for p, i, o in M.all_orders(pages):
        r = M.ro(o)
        st = M.whole(M.first(r, ["status", "Status"]))
        fa = M.first(r, ["fullyAllocated", "FullyAllocated"])
        if st == 0 and fa is not True:
            imp.append((p, i, o))
    assert got(J.importable_orders(spark, data_dir)) == want(
        [(p["page_id"], i, M.order_id(o)) for p, i, o in imp])
    ids, dropped = set(), 0
    for p, i, o in imp:
        for it in M.items_of(o):
            it = it if isinstance(it, dict) else {}
            ir = M.ro(it)
            lid = M.first(ir, ["orderItemId", "OrderItemId"])
            if lid is None:
                lid = M.first(it, ["orderItemId", "OrderItemId"])
            n = M.to_int(lid)
            if n == 0:
                dropped += 1
            else:
                ids.add(n)
    bad = sum(1 for p in pages if not M.parse(p["body"])[0])
    assert got(J.ingest_summary(spark, data_dir)) == want(
        [(bad, len(M.all_orders(pages)), len(imp), len(ids), dropped)])


def test_pages_of_one_row_group_are_dealt_to_all_tasks(spark):
    """A file that is cut into many parts may have all its rows in one of them."""
    slots = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 80 * slots * slots, 1, 2 * slots).filter(f"id < {40 * slots}")
    assert max(rows.rdd.glom().map(len).collect()) == 40 * slots
    sizes = P.spread(rows).rdd.glom().map(len).collect()
    assert sum(sizes) == 40 * slots and max(sizes) < 30
