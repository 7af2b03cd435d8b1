"""Randomised checks of the allocators against the sequential models.

Many small cases with dense, colliding keys are packed into one run: each
case uses its own key namespace, so cases never compete with each other and
the Spark result splits back into per-case results."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pickyard.operators import allocation as A
from pickyard.operators.running import global_rank, running_total
from tests import models

QUALS = ["", None, "LOT-B", " lot-b", "RED"]
LOCS = ["01-A-01", "02-B-03", "1-A-1", "03-A2-04", None, "04-C-02", "05-A1-01"]


def make_cases(seed, n_cases=40):
    rng = random.Random(seed)
    lines, lots = [], []
    line_id, lot_id = 1, 1
    for c in range(n_cases):
        skus = [f"C{c}-S{k}" for k in range(rng.randint(1, 3))]
        items = [str(900 + 10 * c + k) for k in range(2)]

        def item_for(sku):
            roll = rng.random()
            if roll < 0.3:
                return rng.choice(items)
            if roll < 0.45:
                return "00" + rng.choice(items)
            if roll < 0.6:
                return sku
            if roll < 0.7:
                return ""
            return rng.choice(items)
        for _ in range(rng.randint(1, 8)):
            sku = rng.choice(skus)
            sku_text = sku if rng.random() < 0.8 else " " + sku.lower() + " "
            lines.append((line_id, item_for(sku), sku_text, rng.choice(QUALS), rng.randint(1, 30)))
            line_id += rng.randint(1, 3)
        for _ in range(rng.randint(1, 8)):
            sku = rng.choice(skus)
            avail = rng.choice([4, 6, 8, 10, 12, 24, 24, 30])
            received = rng.choice([avail, avail, 24, avail + 2, max(avail - 2, 1)])
            lots.append((lot_id, item_for(sku), sku, rng.choice(QUALS), avail, received,
                         rng.choice(LOCS)))
            lot_id += rng.randint(1, 3)
    return lines, lots


LINE_DDL = "order_item_id bigint, item_id string, sku string, qualifier string, ordered_qty bigint"
LOT_DDL = ("receive_item_id bigint, item_id string, sku string, qualifier string, "
           "available_qty bigint, received_qty bigint, location_name string")


def frames(spark, lines, lots, shuffle_seed=None, parts=None):
    if shuffle_seed is not None:
        rng = random.Random(shuffle_seed)
        lines, lots = lines[:], lots[:]
        rng.shuffle(lines)
        rng.shuffle(lots)
    ldf = spark.createDataFrame(lines, LINE_DDL)
    mdf = spark.createDataFrame(lots, LOT_DDL)
    if parts:
        ldf, mdf = ldf.repartition(parts), mdf.repartition(parts)
    return ldf, mdf


@pytest.mark.parametrize("seed", [1, 2])
def test_tiered_random_cases(spark, seed):
    lines, lots = make_cases(seed)
    want = sorted(models.tiered([(l[0], l[2], l[1], l[3], l[4]) for l in lines],
                                [(m[0], m[2], m[1], m[3], m[4]) for m in lots]))
    for shuffle_seed, parts in [(None, None), (seed + 10, 3)]:
        ldf, mdf = frames(spark, lines, lots, shuffle_seed, parts)
        got = A.allocate_tiered(ldf, mdf.withColumnRenamed("available_qty", "remaining_qty"))
        assert sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("seed", [3, 4])
@pytest.mark.parametrize("exact", [False, True])
def test_sequence_random_cases(spark, seed, exact):
    lines, lots = make_cases(seed)
    want = sorted(models.sequence([(l[0], l[2], l[1], l[3], l[4]) for l in lines],
                                  [(m[0], m[2], m[1], m[3], m[4], m[5], m[6]) for m in lots],
                                  exact=exact))
    for shuffle_seed, parts in [(None, None), (seed + 10, 3)]:
        ldf, mdf = frames(spark, lines, lots, shuffle_seed, parts)
        fn = A.allocate_exact if exact else A.allocate_by_sequence
        got = sorted(tuple(r) for r in fn(ldf, mdf).collect())
        assert got == want


def test_hot_lines_without_a_chance_change_no_pick(spark, monkeypatch):
    """Equal lines that want more than there is, some of which are left out early."""
    monkeypatch.setattr(A, "LINES_PER_TASK", 3)
    lines, lots = make_cases(5, 15)
    lines = [(1000 * copy + n, *line[1:]) for n, line in enumerate(lines) for copy in range(1, 6)]
    want = models.tiered([(l[0], l[2], l[1], l[3], l[4]) for l in lines],
                         [(m[0], m[2], m[1], m[3], m[4]) for m in lots])
    ldf, mdf = frames(spark, lines, lots)
    got = A.allocate_tiered(ldf, mdf.withColumnRenamed("available_qty", "remaining_qty"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    for exact, allocate in ((False, A.allocate_by_sequence), (True, A.allocate_exact)):
        want = models.sequence([(l[0], l[2], l[1], l[3], l[4]) for l in lines],
                               [(m[0], m[2], m[1], m[3], m[4], m[5], m[6]) for m in lots], exact=exact)
        assert sorted(map(tuple, allocate(ldf, mdf).collect())) == sorted(want)


def test_lots_that_are_gone_are_searched_once(monkeypatch):
    searches = []
    choose = A._choose
    monkeypatch.setattr(A, "_choose", lambda *args: searches.append(1) or choose(*args))
    row = {"grp": "g", "item_tk": "X", "item_dk": None, "sku_tk": None, "qual_tk": "Q",
           "qual_any": False, "received": 5, "shelf_a": False, "item_blank": False}
    stream = pd.DataFrame([row | {"kind": A.LOT, "id": 1, "qty": 5}]
                          + [row | {"kind": A.LINE, "id": n, "qty": 5} for n in range(100)])
    for exact in (False, True):
        searches.clear()
        picks = pd.concat(A._sequence_kernel(exact)([stream]))
        assert picks[["order_item_id", "receive_item_id"]].values.tolist() == [[0, 1]]
        assert len(searches) == 2


def test_lines_that_differ_in_unused_keys_count_as_equal(spark, monkeypatch):
    """Only as many lines as the stock can serve reach the task of their group."""
    monkeypatch.setattr(A, "LINES_PER_TASK", 3)
    streamed = []
    stream = A._stream
    monkeypatch.setattr(A, "_stream", lambda lines, *rest: streamed.append(lines.count())
                        or stream(lines, *rest))
    lines = spark.createDataFrame([(n, f"sku {n}", "item", "q", 1) for n in range(20)],
                                  "order_item_id long, sku string, item_id string, qualifier string,"
                                  " ordered_qty long")
    lots = spark.createDataFrame([(1, "other", "item", "q", 2, 2, "01-B")],
                                 "receive_item_id long, sku string, item_id string, qualifier string,"
                                 " available_qty long, received_qty long, location_name string")
    for allocate in (A.allocate_exact, A.allocate_by_sequence):
        picks = allocate(lines, lots).collect()
        assert [(p["order_item_id"], p["receive_item_id"], p["qty"]) for p in picks] == [(0, 1, 1)]
    assert max(streamed) == 2


def test_running_totals_and_positions(spark):
    rng = random.Random(6)
    rows = [(n, rng.choice("aaaab"), rng.randint(0, 9)) for n in range(500)]
    frame = spark.createDataFrame(rng.sample(rows, len(rows)), "n long, k string, v long")
    total, want = {}, {}
    for n, k, v in reversed(rows):
        want[n] = total.get(k, 0)
        total[k] = want[n] + v
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_total(frame, [F.desc("n")], F.col("v"), "before", by=("k",)).collect()
        ranks = global_rank(frame, [F.asc("n")]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r["n"]: r["before"] for r in got} == want
    assert len(ranks) == len(rows) and all(r["rank"] == r["n"] for r in ranks)
