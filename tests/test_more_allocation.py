import os
from datetime import datetime

import pandas as pd
import pytest

from pickyard.plans import allocation_jobs as J
from pickyard.plans import page_jobs as PJ
from tests import models, models_pages as MP
from tests.test_page_jobs import pages_of


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _pd(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_competition_groups_match_union_find(spark, root, folder):
    data_dir = os.path.join(root, folder)
    cur = models.current_lines(_pd(data_dir, "order_lines"))
    cur = cur[cur.ordered_qty > 0]
    lots = _pd(data_dir, "inventory_lots")
    lots = lots[lots.available_qty.fillna(0) > 0]
    members = [("line", int(r.order_item_id), models.tier_keys(_none(r.sku), _none(r.item_id), None))
               for r in cur.itertuples()]
    members += [("lot", int(r.receive_item_id), models.tier_keys(_none(r.sku), _none(r.item_id), None))
                for r in lots.itertuples()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for side, ident, (s, i, n, _) in members:
        keys = [("t", k) for k in (s, i) if k is not None] + ([("n", n)] if n is not None else [])
        node = (side, ident)
        find(node)
        for k in keys:
            parent[find(k)] = find(node)
    groups = {}
    for side, ident, _ in members:
        groups.setdefault(find((side, ident)), []).append((side, ident))
    want = []
    for g in groups.values():
        lines = [i for s, i in g if s == "line"]
        lts = [i for s, i in g if s == "lot"]
        for s, i in g:
            want.append((s, i, len(lines), len(lts), min(lines) if lines else None,
                         min(lts) if lts else None))
    got = sorted(tuple(r) for r in J.competition_groups(spark, data_dir).collect())
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_global_scope_and_ledger_rewrite_match_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    cur = models.current_lines(_pd(data_dir, "order_lines"))
    scope = cur[(cur.ordered_qty > 0) & (cur.updated_at >= datetime(2025, 3, 25))]
    sugg = _pd(data_dir, "suggestions")
    others = sugg[~sugg.order_item_id.isin(scope.order_item_id)]
    used = others.groupby("receive_item_id").qty.sum()
    lots = _pd(data_dir, "inventory_lots")
    want = models.tiered(
        [(r.order_item_id, _none(r.sku), _none(r.item_id), _none(r.qualifier), r.ordered_qty)
         for r in scope.itertuples()],
        [(r.receive_item_id, _none(r.sku), _none(r.item_id), _none(r.qualifier),
          (0 if pd.isna(r.available_qty) else int(r.available_qty)) - int(used.get(r.receive_item_id, 0)))
         for r in lots.itertuples()])
    got = sorted(tuple(r) for r in J.tiered_allocation_global(spark, data_dir).collect())
    assert got == sorted(want)
    ledger = sorted(tuple(r) for r in J.suggestion_replace(spark, data_dir).collect())
    expect = sorted([(int(r.order_item_id), int(r.receive_item_id), int(r.qty), "kept")
                     for r in others.itertuples()] + [(p[0], p[1], p[2], "new") for p in want])
    assert ledger == expect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_import_matches_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    pages = pages_of(data_dir)
    fetched = {p["page_id"]: p["fetched_at"] for p in pages}
    keep = set()
    for p, i, o in MP.all_orders(pages):
        r = MP.ro(o)
        if MP.whole(MP.first(r, ["status", "Status"])) == 0 and \
                MP.first(r, ["fullyAllocated", "FullyAllocated"]) is not True:
            keep.add((p["page_id"], i))
    best = {}
    for row in MP.flatten(pages, "bulk"):
        page_id, order_pos, item_pos, line_id, order_id, customer_id = row[:6]
        if (page_id, order_pos) not in keep:
            continue
        rank = (fetched[page_id], page_id, order_pos, item_pos)
        if line_id not in best or rank > best[line_id][0]:
            best[line_id] = (rank, (line_id, order_id, customer_id, row[8], row[7], row[9],
                                    row[10], fetched[page_id], "page"))
    cur = models.current_lines(_pd(data_dir, "order_lines"))
    want = [v[1] for v in best.values()]
    for r in cur.itertuples():
        if int(r.order_item_id) not in best:
            want.append((int(r.order_item_id), int(r.order_id), int(r.customer_id), r.sku,
                         r.item_id, _none(r.qualifier), int(r.ordered_qty),
                         r.updated_at.to_pydatetime(), "table"))
    got = sorted((tuple(r) for r in PJ.bulk_order_import(spark, data_dir).collect()), key=repr)
    assert got == sorted(want, key=repr)
