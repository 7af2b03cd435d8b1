"""Merges into stored tables, typed document tables, saved reports and offered lots, on
small rows that are made up here."""

import json
import os
import random
from datetime import datetime

import pytest

from pickyard.operators import allocation as A
from pickyard.operators.lines import requested_lines
from pickyard.operators.merges import merge_rows
from pickyard.plans import page_jobs, stock_jobs
from pickyard.plans.report_jobs import SavedReport, saved_report_run
from pickyard.sources.releases import Release, latest_release
from tests import models

DAY = datetime(2025, 3, 1)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def land(spark, folder, name, data, schema):
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_failed_run_publishes_nothing(spark, scratch):
    first = Release(spark, "job", scratch)
    first.table("numbers", spark.range(3))
    folder = first.publish()
    failed = Release(spark, "job", scratch)
    failed.table("numbers", spark.range(9))
    assert latest_release(spark, scratch).removeprefix("file:") == folder
    assert latest_release(spark, f"{scratch}/none") is None


def test_merge_keeps_unmentioned_rows_and_is_idempotent(spark):
    schema = "id long, name string, since int"
    stored = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 3)], schema)
    new = spark.createDataFrame([(2, None, 9), (3, "C", 8), (4, "d", 7)], schema)
    merged = merge_rows(stored, new, ["id"], keep=("since",))
    want = [(1, "a", 1, "kept"), (2, None, None, "updated"), (3, "C", 3, "updated"), (4, "d", 7, "inserted")]
    assert rows(merged) == want
    again = merge_rows(merged, new, ["id"], keep=("since",))
    assert rows(again, "id", "name", "since") == [w[:3] for w in want]


def order(order_id, status, created, customer=None):
    ids = {"customerIdentifier": {"id": customer, "name": f"Customer {customer}"}} if customer else {}
    return {"readOnly": {"orderId": order_id, "status": status, "creationDate": created, **ids}}


def test_order_store_keeps_orders_of_older_pages(spark, scratch):
    schema = "page_id long, endpoint string, fetched_at timestamp_ntz, body string"
    for day, orders in enumerate([[order(1, 0, "2025-03-01", 5), order(2, 0, "2025-03-01")],
                                  [order(2, 1, "2025-03-02", 5), order(3, 0, "2025-03-02", 6)]], 1):
        land(spark, f"{scratch}/day{day}", "order_pages",
             [(day, "orders", DAY.replace(day=day), json.dumps({"data": orders}))], schema)
        page_jobs.order_header_sync(spark, f"{scratch}/day{day}", f"{scratch}/store")
    page_jobs.order_header_sync(spark, f"{scratch}/day2", f"{scratch}/store")
    store = latest_release(spark, f"{scratch}/store")
    headers = spark.read.parquet(f"{store}/order_headers.parquet")
    assert rows(headers, "order_id", "status", "created_date", "customer_name") == [
        (1, 0, DAY, "Customer 5"), (2, 1, DAY, "Customer 5"), (3, 0, DAY.replace(day=2), "Customer 6")]
    assert rows(spark.read.parquet(f"{store}/customers.parquet")) == [(5, "Customer 5"), (6, "Customer 6")]


def test_stock_balances_stay_until_a_page_reports_them(spark, scratch):
    schema = "page_id long, endpoint string, fetched_at timestamp_ntz, body string"
    for day, records in enumerate([[("A", "X", 5), ("B", None, 2)], [("A", "X", 4), ("C", "Y", 1)]], 1):
        body = json.dumps([{"ItemID": i, "Location": loc, "OnHand": n} for i, loc, n in records])
        land(spark, f"{scratch}/day{day}", "inventory_pages", [(day, "inventory", DAY, body)], schema)
        stock_jobs.inventory_balance_sync(spark, f"{scratch}/day{day}", f"{scratch}/store")
    stored = spark.read.parquet(f"{latest_release(spark, f'{scratch}/store')}/stock_balances.parquet")
    assert rows(stored, "item_id", "location", "on_hand", "change") == [
        ("A", "X", 4, "updated"), ("B", "", 2, "kept"), ("C", "Y", 1, "inserted")]


def document(order_id, *packages, charges=(), **parts):
    body = {"readOnly": {"orderId": order_id, "customerIdentifier": {"id": 7}, "packages": [
        {"packageId": p, "packageContents": [{"orderItemId": i, "qty": q} for i, q in contents]}
        for p, contents in packages]}}
    if charges:
        body["billing"] = {"billingCharges": [{"chargeType": c, "subtotal": s} for c, s in charges]}
    return json.dumps(body | parts)


def test_saved_reports_filter_headers_and_lines(spark, scratch):
    land(spark, scratch, "order_pages", [(1, "orders", DAY, json.dumps({"data": [
        order(1, 0, "2025-03-01", 5), order(2, 1, "2025-03-05", 5), order(3, 0, None, 6)]}))],
        "page_id long, endpoint string, fetched_at timestamp_ntz, body string")
    land(spark, scratch, "order_lines", [(10, 1, " ab ", 1, DAY), (11, 2, "AB", 2, DAY), (12, 3, "c", 3, DAY),
                                         (13, 4, "ab", 4, DAY)],
         "order_item_id long, order_id long, sku string, ordered_qty long, updated_at timestamp_ntz")
    reports = (SavedReport(1), SavedReport(2, status=0, sku=" "), SavedReport(3, sku="Ab "),
               SavedReport(4, customer_id=5, created_from="2025-03-01", created_to="2025-03-05"),
               SavedReport(5, created_to="2030-01-01"), SavedReport(6, customer_id=99))
    found = saved_report_run(spark, scratch, reports)
    assert rows(found, "report_id", "order_item_id") == [
        (1, 10), (1, 11), (1, 12), (2, 10), (2, 12), (3, 10), (3, 11), (4, 10), (5, 10), (5, 11)]


def test_requests_cover_orders_or_listed_lines(spark):
    lines = spark.createDataFrame([(i, i // 10) for i in range(10, 50)], "order_item_id long, order_id long")
    requests = spark.createDataFrame([("1", "all"), ("2, 3", "21 x 35,99"), ("2", "21 22"), (None, "40"),
                                      ("abc 1.5", None), ("1", "11")], "order_ids string, line_ids string")
    assert rows(requested_lines(lines, requests), "order_item_id") == [
        (i,) for i in [*range(10, 20), 21, 22, 35]]


def random_stock(seed):
    rng = random.Random(seed)
    skus, items, marks = ["A", "a ", "B", ""], ["1", "01", "x", "", "2"], [None, "", "Q", "q ", "R"]
    lines = [(i, rng.choice(skus), rng.choice(items), rng.choice(marks), rng.randrange(1, 15))
             for i in range(60)]
    lots = [(i, rng.choice(skus), rng.choice(items), rng.choice(marks), rng.randrange(0, 15),
             rng.randrange(0, 15), rng.choice(["01-A-01", "01-B-01", None])) for i in range(80)]
    return lines, lots


def frames(spark, lines, lots):
    return (spark.createDataFrame(lines, "order_item_id long, sku string, item_id string, qualifier string,"
                                         " remaining_qty long"),
            spark.createDataFrame(lots, "receive_item_id long, sku string, item_id string, qualifier string,"
                                        " available_qty long, received_qty long, location_name string"))


@pytest.mark.parametrize("seed", [1, 2])
def test_offered_lots_match_a_full_ranking(spark, monkeypatch, seed):
    monkeypatch.setattr(A, "LINES_PER_TASK", 7)
    lines, lots = random_stock(seed)
    want = []
    for line in lines:
        ranked = []
        for lot in lots:
            if lot[4] > 0 and models.seq_match(line, lot, False):
                seq = models.seq_class(lot[5], lot[4], lot[6] == "01-A-01", line[4])
                ranked.append((seq or 9, -lot[4] if (seq or 9) <= 6 else lot[4], lot[0], seq, lot[4]))
        want += [(line[0], lot, min(line[4], qty), seq, rank)
                 for rank, (_, _, lot, seq, qty) in enumerate(sorted(ranked)[:3], 1)]
    assert rows(A.next_sequence_picks(*frames(spark, lines, lots))) == sorted(want, key=repr)
