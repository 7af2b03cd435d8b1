"""Reports and runs against plain counts over the tables and jobs that they build on."""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from pickyard.operators import lines as L
from pickyard.plans import allocation_jobs, document_jobs, page_jobs, stock_jobs
from pickyard.sources.tables import read_table

AS_OF = datetime(2025, 4, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def published(spark, target, name, fmt="parquet"):
    return spark.read.format(fmt).load(f"{target}/{os.listdir(target)[0]}/{name}.{fmt}")


@pytest.fixture(scope="module")
def data_dir(root):
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="module")
def allocation(spark, data_dir, tmp_path_factory):
    """Current lines with demand, the picks of a full run, and where it was published."""
    target = str(tmp_path_factory.mktemp("allocation"))
    picks = allocation_jobs.tiered_allocation(spark, data_dir, target).collect()
    return L.open_demand_lines(read_table(spark, data_dir, "order_lines")).collect(), picks, target


def test_ledger_holds_the_new_picks(spark, data_dir, allocation):
    lines, picks, target = allocation
    scope = {line.order_item_id for line in lines}
    old = read_table(spark, data_dir, "suggestions").collect()
    want = [(p.order_item_id, p.receive_item_id, p.qty, "new") for p in picks]
    want += [(s.order_item_id, s.receive_item_id, s.qty, "kept") for s in old if s.order_item_id not in scope]
    ledger = published(spark, target, "suggestions")
    assert rows(ledger.select("order_item_id", "receive_item_id", "qty", "origin")) == sorted(want, key=repr)


def test_shortfall_and_fill_rate_add_up(spark, data_dir, allocation):
    lines, picks, _ = allocation
    got = Counter()
    for p in picks:
        got[p.order_item_id] += p.qty
    by_sku, by_customer = defaultdict(list), defaultdict(list)
    for line in lines:
        pair = (line.ordered_qty, got[line.order_item_id])
        by_sku[line.sku.strip(" ").upper()].append(pair)
        by_customer[line.customer_id].append(pair)
    want = [(sku, len(v), sum(o for o, _ in v), sum(a for _, a in v), sum(o - a for o, a in v),
             sum(o > a for o, a in v)) for sku, v in by_sku.items()]
    assert rows(allocation_jobs.shortfall_by_sku(spark, data_dir)) == sorted(want, key=repr)
    fill = {r[0]: tuple(r)[1:] for r in allocation_jobs.fill_rate_by_customer(spark, data_dir).collect()}
    assert set(fill) == set(by_customer)
    for customer, v in by_customer.items():
        ordered, given = sum(o for o, _ in v), sum(a for _, a in v)
        assert fill[customer][:4] == (len(v), sum(a >= o for o, a in v), ordered, given)
        assert math.isclose(fill[customer][4], given / ordered)


def test_payloads_carry_every_pick(spark, data_dir, allocation):
    lines, picks, _ = allocation
    order = {line.order_item_id: line.order_id for line in lines}
    want = {o: [] for o in order.values()}
    for p in picks:
        want[order[p.order_item_id]].append((p.order_item_id, p.receive_item_id, p.qty))
    found = {r.order_id: r for r in document_jobs.allocation_payloads(spark, data_dir).collect()}
    assert set(found) == set(want)
    for o, r in found.items():
        entries = [tuple(e[k] for k in ("orderItemId", "receiveItemId", "qty"))
                   for e in json.loads(r.body)["allocations"]]
        assert entries == sorted(want[o]) and r.pick_count == len(entries) and r.has_allocations == bool(entries)


def test_nested_payloads_keep_zero_quantities(spark, data_dir):
    order = {r.order_item_id: r.order_id
             for r in L.current_lines(read_table(spark, data_dir, "order_lines")).collect()}
    want = defaultdict(lambda: defaultdict(list))
    for s in read_table(spark, data_dir, "suggestions").collect():
        if s.order_item_id in order:
            want[order[s.order_item_id]][s.order_item_id].append((s.receive_item_id, s.qty))
    found = document_jobs.nested_allocation_payloads(spark, data_dir).collect()
    assert len(found) == len(want)
    for r in found:
        lines = {i["orderItemId"]: [(a["receiveItemId"], a["qty"]) for a in i["allocations"]]
                 for i in json.loads(r.body)["orderItems"]}
        assert lines == {i: sorted(v) for i, v in want[r.order_id].items()}
        assert (r.line_count, r.allocation_count) == (len(lines), sum(map(len, lines.values())))


def test_dashboard_views_of_open_orders(spark, data_dir, scratch):
    orders = page_jobs.open_order_extract(spark, data_dir).collect()
    hours = {"24h": 24, "7d": 168, "30d": 720}
    want = [(name, o.order_number, o.created_at) for name, h in hours.items() for o in orders
            if o.created_at >= AS_OF - timedelta(hours=h)]
    assert rows(page_jobs.orders_created_within(spark, data_dir)) == sorted(want, key=repr)

    ages = [(AS_OF - o.created_at) / timedelta(milliseconds=1) for o in orders
            if o.created_at >= AS_OF - timedelta(hours=720)]
    past = [a for a in ages if a >= 0]
    kpis = page_jobs.open_order_dashboard(spark, data_dir, scratch).first()
    assert (kpis.open_count, kpis.new_24h) == (len(ages), sum(a <= 86_400_000 for a in ages))
    assert math.isclose(kpis.mean_age_ms, sum(past) / len(past)) and kpis.oldest_age_ms == int(max(past))
    assert rows(published(spark, scratch, "throughput")) == rows(page_jobs.order_throughput(spark, data_dir))
    assert published(spark, scratch, "newest_orders", "csv").count() - 1 == sum(w[0] == "7d" for w in want)

    by_warehouse = defaultdict(list)
    for o in orders:
        if o.created_at <= AS_OF:
            by_warehouse[o.warehouse].append(int((AS_OF - o.created_at) / timedelta(milliseconds=1)))
    ranks = [(w, len(a), *(sorted(a)[math.ceil(p * len(a)) - 1] for p in (0.5, 0.9, 0.99)))
             for w, a in by_warehouse.items()]
    assert rows(page_jobs.open_order_age_percentiles(spark, data_dir)) == sorted(ranks, key=repr)


def test_pallet_run_publishes_all_its_tables(spark, data_dir, scratch):
    picks = stock_jobs.legacy_pallet_pick_run(spark, data_dir, scratch)
    assert rows(picks) == rows(stock_jobs.pallet_allocation(spark, data_dir))
    for name in ("pallet_shortfall", "pallet_stock_after", "location_heatmap"):
        assert rows(published(spark, scratch, name)) == rows(getattr(stock_jobs, name)(spark, data_dir))


def test_sheet_import_accounts_for_every_row(spark, data_dir, scratch):
    found = document_jobs.sheet_order_import(spark, data_dir, scratch)
    checked = document_jobs.sheet_row_validation(spark, data_dir).collect()
    rejected = [(r.file_name, r.row_no, r.reason) for r in checked if not r.accepted]
    assert rows(published(spark, scratch, "rejected_rows")) == sorted(rejected, key=repr)
    assert rows(published(spark, scratch, "row_counts")) == [(len(checked) - len(rejected), len(rejected))]
    assert sum(r.line_count for r in found.collect()) == len(checked) - len(rejected)
    bodies = published(spark, scratch, "created_orders", "json")
    assert rows(bodies.select("reference_num")) == rows(found.select("reference_num"))


def test_one_label_per_code_of_an_order(spark, data_dir):
    texts = document_jobs.label_upc_extract(spark, data_dir).collect()
    want = {(r.order_id, code) for r in texts for code in r.upcs}
    found = document_jobs.label_scan_print(spark, data_dir).collect()
    assert len(found) == len(want) and {(r.order_id, r.upc) for r in found} == want
    assert all(r.copies == 1 and r.upc in r.zpl for r in found)
