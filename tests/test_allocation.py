import os

import pandas as pd
import pytest

from pickyard.operators import allocation as A
from pickyard.plans import allocation_jobs as J
from tests import models


def _pd(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _rows(df):
    return sorted(tuple(_none(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tiered_allocation_matches_sequential_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    cur = models.current_lines(_pd(data_dir, "order_lines"))
    cur = cur[cur.ordered_qty > 0]
    lots = _pd(data_dir, "inventory_lots")
    want = models.tiered(
        [(r.order_item_id, _none(r.sku), _none(r.item_id), _none(r.qualifier), r.ordered_qty)
         for r in cur.itertuples()],
        [(r.receive_item_id, _none(r.sku), _none(r.item_id), _none(r.qualifier),
          0 if pd.isna(r.available_qty) else int(r.available_qty)) for r in lots.itertuples()])
    got = _rows(J.tiered_allocation(spark, data_dir))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sequence_allocation_matches_sequential_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    cur = models.current_lines(_pd(data_dir, "order_lines"))
    sugg = _pd(data_dir, "suggestions")
    reserved = set(sugg[~sugg.order_item_id.isin(cur.order_item_id)].receive_item_id)
    lines = cur[cur.ordered_qty > 0]
    lots = _pd(data_dir, "inventory_lots")
    lots = lots[~lots.receive_item_id.isin(reserved)]
    want = models.sequence(
        [(r.order_item_id, _none(r.sku), _none(r.item_id), _none(r.qualifier), r.ordered_qty)
         for r in lines.itertuples()],
        [(r.receive_item_id, _none(r.sku), _none(r.item_id), _none(r.qualifier),
          _none(r.available_qty), _none(r.received_qty), _none(r.location_name))
         for r in lots.itertuples()])
    got = _rows(J.sequence_allocation(spark, data_dir))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_allocation_matches_sequential_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    cur = models.current_lines(_pd(data_dir, "order_lines"))
    lines = cur[cur.ordered_qty > 0]
    lots = _pd(data_dir, "inventory_lots")
    want = models.sequence(
        [(r.order_item_id, _none(r.sku), _none(r.item_id), _none(r.qualifier), r.ordered_qty)
         for r in lines.itertuples()],
        [(r.receive_item_id, _none(r.sku), _none(r.item_id), _none(r.qualifier),
          _none(r.available_qty), _none(r.received_qty), _none(r.location_name))
         for r in lots.itertuples()], exact=True)
    got = _rows(J.exact_allocation(spark, data_dir))
    assert got == sorted(want)


def test_ship_readiness_agrees_with_the_picks(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    picks = J.tiered_allocation(spark, data_dir).toPandas()
    cur = models.current_lines(_pd(data_dir, "order_lines"))
    cur = cur[cur.ordered_qty > 0]
    got_qty = picks.groupby("order_item_id").qty.sum()
    cur = cur.assign(got=cur.order_item_id.map(got_qty).fillna(0).astype(int))
    want = {}
    for oid, g in cur.groupby("order_id"):
        filled = int((g.got >= g.ordered_qty).sum())
        want[int(oid)] = (len(g), filled, int(g.ordered_qty.sum()), int(g.got.sum()),
                          filled == len(g))
    got = {r.order_id: (r.lines, r.filled_lines, r.ordered, r.allocated, r.ship_complete)
           for r in J.order_ship_readiness(spark, data_dir).collect()}
    assert got == want


def test_group_report_adds_up(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    rep = J.allocation_group_report(spark, data_dir).toPandas()
    picks = J.tiered_allocation(spark, data_dir).toPandas()
    cur = models.current_lines(_pd(data_dir, "order_lines"))
    cur = cur[cur.ordered_qty > 0]
    lots = _pd(data_dir, "inventory_lots")
    assert rep.picked.sum() == picks.qty.sum()
    assert rep.lines.sum() == len(cur) and rep.demand.sum() == cur.ordered_qty.sum()
    stocked = lots[lots.available_qty.fillna(0) > 0]
    assert rep.lots.sum() == len(stocked) and rep.supply.sum() == stocked.available_qty.sum()
    assert (rep.picked <= rep.supply).all() and (rep.picked <= rep.demand).all()
