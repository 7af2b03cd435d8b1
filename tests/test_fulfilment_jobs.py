"""The jobs that follow orders through the warehouse, on small tables made up here."""

import json
import os
from datetime import datetime

import pytest

from pickyard.plans import document_jobs, fulfilment_jobs as J, stock_jobs
from tests.compare import assert_same

DAY = datetime(2025, 3, 1)
TABLES = {
    "order_lines": ("order_item_id long, order_id long, customer_id long, customer_name string, item_id string,"
                    " sku string, unit_id long, unit_name string, qualifier string, ordered_qty long,"
                    " reference_num string, ship_to_address string, updated_at timestamp_ntz", [
                        (i, o, c, None, "", sku, None, None, "", qty, "R", "A", DAY) for i, o, c, sku, qty in [
                            (10, 1, 5, "S", 4), (11, 1, 6, "T", 2), (12, 2, 6, "S", 3), (13, 3, 7, "T", 1)]]),
    "inventory_lots": ("receive_item_id long, receiver_id long, item_id string, sku string, qualifier string,"
                       " location_name string, available_qty long, received_qty long", [
                           (100, 1, "", "S", "", "10-B-01", 8, 8), (101, 1, "", "S", "", "02-A-05", 3, 3),
                           (102, 2, "", "T", "", "DOCK", 1, 5), (103, 2, "", "T", "", "02-A1-09", None, 5),
                           (104, 3, "", "N", "", "01-A-01", 6, 6)]),
    "suggestions": ("order_item_id long, receive_item_id long, qty long, pick_no int, created_at timestamp_ntz", [
        (i, lot, qty, 1, DAY) for i, lot, qty in [
            (10, 100, 2), (10, 100, 2), (11, 102, 2), (12, 101, 3), (12, 103, 0), (99, 104, 1), (13, 77, 1)]]),
    "push_log": ("order_id long, attempt int, method string, status int, summary string, sent_at timestamp_ntz", [
        (o, a, "PUT", status, "done", DAY) for o, a, status in [
            (1, 1, 200), (2, 1, 500), (2, 2, 503), (3, 1, 500), (3, 2, 200), (8, 1, 400)]]),
    "order_documents": ("document_id long, fetched_at timestamp_ntz, body string", [
        (1, DAY, json.dumps({"readOnly": {"orderId": 2, "status": 0, "packages": [
            {"packageId": 1, "trackingNumber": "Z", "packageContents": [
                {"orderItemId": 12, "receiveItemId": 101, "qty": 2, "serialNumbers": ["b", "a"]},
                {"orderItemId": 12, "receiveItemId": 101, "qty": 1, "serialNumbers": ["a"]},
                {"orderItemId": 12, "receiveItemId": None, "qty": 9}]},
            {"packageId": 2, "trackingNumber": "A"}, {"packageId": 3, "trackingNumber": " "}]}})),
        (2, DAY, json.dumps({"readOnly": {"orderId": 9, "customerIdentifier": {"id": 4}, "packages": [
            {"packageContents": [{"receiveItemId": 55, "qty": 1}]}]}}))]),
    "order_pages": ("page_id long, endpoint string, fetched_at timestamp_ntz, body string", [
        (1, "orders", DAY, json.dumps({"data": [
            {"readOnly": {"orderId": 3, "status": 1}},
            {"readOnly": {"orderId": 2, "status": 0}, "OrderItems": [{"orderItemId": 12, "sku": "S", "qty": 9}]},
            {"readOnly": {"orderId": 20, "status": 0}, "OrderItems": [
                {"orderItemId": 200, "sku": "N", "qty": 4}, {"orderItemId": 201, "sku": "N", "qty": 0}]},
            {"readOnly": {"orderId": 21, "status": 0}, "OrderItems": [
                {"orderItemId": 210, "sku": "N", "qty": 4}]}]}))]),
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, data) in TABLES.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hourly_run_serves_new_orders_from_free_stock(spark, small, scratch):
    found = J.hourly_fulfilment_run(spark, small, scratch)
    assert found.columns == ["order_id", "lines", "ordered_qty", "allocated_qty", "complete", "locations"]
    # Of six in lot 104 an unknown line was promised one.
    assert rows(found) == [(20, 2, 4, 4, True, 1), (21, 1, 4, 1, False, 1)]
    run = os.path.join(scratch, next(f for f in os.listdir(scratch) if f.startswith("release=")))
    assert rows(spark.read.parquet(f"{run}/priority_locations.parquet")) == [("01-A-01", 1)]
    assert {r["order_id"] for r in spark.read.json(f"{run}/outbox.json").collect()} == {20, 21}
    lines = {r["order_item_id"]: r["ordered_qty"] for r in spark.read.parquet(f"{run}/order_lines.parquet").collect()}
    assert lines == {10: 4, 11: 2, 12: 3, 13: 1, 200: 4, 201: 0, 210: 4}
    ledger = spark.read.parquet(f"{run}/suggestions.parquet")
    assert ledger.filter("origin = 'kept'").count() == 7 and ledger.filter("origin = 'new'").count() == 2


def test_tickets_stop_in_walking_order(spark, small, scratch):
    assert rows(J.pick_ticket_run(spark, small, scratch)) == [
        (1, 1, 100, "10-B-01", "S", 4, False), (1, 2, 102, "DOCK", "T", 2, True),
        (2, 1, 101, "02-A-05", "S", 3, False)]
    run = os.path.join(scratch, os.listdir(scratch)[0])
    assert rows(spark.read.parquet(f"{run}/unknown_picks.parquet").select("order_item_id", "reason")) == [
        (13, "no_lot"), (99, "no_line")]
    tickets = {r["order_id"]: len(r["stops"]) for r in spark.read.json(f"{run}/tickets.json").collect()}
    assert tickets == {1: 2, 2: 1}


def test_board_shows_the_furthest_stage(spark, small, scratch):
    assert rows(J.order_tracking_board(spark, small, scratch)) == [
        (1, 5, 6, 6, "ok", 0.0, [], None, "sent"), (2, 6, 3, 3, "failed", 12.0, ["A", "Z"], 0, "packed"),
        (3, 7, 1, 1, "failed", 0.0, [], 1, "closed")]


def test_recall_reaches_packed_and_promised_orders(spark, small):
    assert rows(J.lot_recall_trace(spark, small)) == sorted([
        (100, 1, 5, 1, "S", 0.0, 4, []), (102, 1, 5, 2, "T", 0.0, 2, []), (101, 2, 6, 1, "S", 3.0, 3, ["a", "b"]),
        (77, 3, 7, None, None, 0.0, 1, []), (55, 9, 4, None, None, 1.0, 0, [])], key=repr)


def test_only_pushes_that_never_got_through_are_retried(spark, small, scratch):
    found = {r["order_id"]: r for r in document_jobs.push_retry_outbox(spark, small, scratch).collect()}
    assert {o: (r["failed_status"], r["attempts"], r["entry_count"]) for o, r in found.items()} == {
        2: (500, 2, 1), 8: (400, 1, 0)}
    assert json.loads(found[8]["body"]) == {"allocations": []}
    run = os.path.join(scratch, os.listdir(scratch)[0])
    assert [r["order_id"] for r in spark.read.json(f"{run}/outbox.json").collect()] == [2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_items_ordered_together(spark, root, folder):
    data_dir = os.path.join(root, folder)
    assert_same(J.items_ordered_together(spark, data_dir), J.ITEMS_ORDERED_TOGETHER_SQL, data_dir)


def test_consolidation_offers_add_up(spark, root):
    data_dir = os.path.join(root, "sf0.1")
    offers = {r["sku"]: r for r in stock_jobs.consolidation_offers(spark, data_dir).collect()}
    short, partial = {}, {}
    for r in stock_jobs.pallet_shortfall(spark, data_dir).collect():
        if r["reason"] == "NO_FULL_PALLET":
            short.setdefault(r["sku"], []).append(r["short_qty"])
    full = {r["sku"]: r["full_pallet"] for r in stock_jobs.full_pallet_size(spark, data_dir).collect()}
    for r in stock_jobs.pallet_stock_after(spark, data_dir).collect():
        if r["sku"] in short and 0 < r["on_hand_after"] < full[r["sku"]]:
            partial.setdefault(r["sku"], []).append(r["on_hand_after"])
    assert offers and {s: tuple(r)[1:] for s, r in offers.items()} == {
        s: (len(q), sum(q), full[s], len(partial.get(s, [])), sum(partial.get(s, [])),
            sum(partial.get(s, [])) // full[s]) for s, q in short.items()}
