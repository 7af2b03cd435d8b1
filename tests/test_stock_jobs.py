import os

import pandas as pd
import pytest

from pickyard.functions.locations import map_cell
from pickyard.operators import pallets as PL
from pickyard.plans import stock_jobs as J
from tests import models_stock as M
from tests.compare import assert_same


def rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_location_parse_matches_sql(spark, root, folder):
    data_dir = os.path.join(root, folder)
    assert_same(J.location_parse(spark, data_dir), J.LOCATION_PARSE_SQL, data_dir)


def test_map_cells_of_known_locations(spark):
    names = ["1-A-1", "10-E-2", "25-D-30", "52-a1-15", "53-d-45", "DOCK", "52-A", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r[0]: (r[1], r[2]) for r in df.select(
        "name", map_cell("name", 1), map_cell("name", 2)).collect()}
    assert got["1-A-1"][0] == "H16"
    assert got["10-E-2"][0] == "I69"
    assert got["25-D-30"][0] == "AK163"
    assert got["52-a1-15"] == ("V325", None)
    assert got["53-d-45"] == ("AZ331", "BJ331")
    assert got["DOCK"] == (None, None) and got["52-A"] == (None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_map_cells_match_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    got = rows(J.location_map_cells(spark, data_dir))
    lots = pd.read_parquet(os.path.join(data_dir, "inventory_lots.parquet"))
    names = sorted({n for n in lots.location_name if isinstance(n, str)})
    assert got == sorted(((n, M.cell(n, 1), M.cell(n, 2)) for n in names), key=repr)


def test_pallet_picker_on_the_demo_stock(spark):
    # One SKU spread over shelves C, D, E, A and A1, and three competing lines.
    stock = spark.createDataFrame([
        ("S", 0, 1, "53-D-45", 8), ("S", 1, 2, "53-D-44", 8), ("S", 2, 3, "53-C-44", 7),
        ("S", 3, 4, "53-D-40", 8), ("S", 4, 5, "53-E-30", 8), ("S", 5, 6, "52-A-03", 7),
        ("S", 6, 7, "52-A1-15", 4)],
        "sku string, pos int, location_id bigint, location_name string, on_hand bigint")
    lines = spark.createDataFrame([(1, "S", 25), (2, "S", 50), (3, "S", 20)],
                                  "order_item_id bigint, sku string, ordered_qty bigint")
    result = PL.run_pallet_picker(lines, stock).cache()
    assert rows(PL.picks(result)) == sorted([
        (1, "S", "53-D-45", 8, True), (1, "S", "53-D-44", 8, True), (1, "S", "53-D-40", 8, True),
        (1, "S", "52-A1-15", 1, False), (2, "S", "53-E-30", 8, True),
        (3, "S", "53-C-44", 7, True)], key=repr)
    assert rows(PL.shortfalls(result)) == sorted([
        (2, "S", 42, "NO_FULL_PALLET"), (3, "S", 13, "NO_FULL_PALLET")], key=repr)
    after = {r[2]: (r[3], r[4]) for r in rows(PL.stock_after(result))}
    assert after["52-A-03"] == (7, 0) and after["52-A1-15"] == (3, 0)
    assert after["53-D-45"] == (0, 0)


def test_pallet_remainder_strands_the_rest(spark):
    stock = spark.createDataFrame([("S", 0, 1, "01-A-01", 10), ("S", 1, 2, "01-B-02", 10)],
                                  "sku string, pos int, location_id bigint, location_name string, "
                                  "on_hand bigint")
    lines = spark.createDataFrame([(1, "S", 4)], "order_item_id bigint, sku string, ordered_qty bigint")
    result = PL.run_pallet_picker(lines, stock)
    assert rows(PL.picks(result)) == [(1, "S", "01-A-01", 4, False)]
    after = {r[2]: (r[3], r[4]) for r in rows(PL.stock_after(result))}
    assert after["01-A-01"] == (0, 6)


def test_pick_route_on_the_demo_stock(spark):
    stock = spark.createDataFrame([
        ("SKU1", 0, 1, "1-a-1", 12), ("SKU1", 1, 2, "10-a-2", 12), ("SKU1", 2, 3, "50-a-3", 24),
        ("SKU2", 0, 4, "2-a-4", 10), ("SKU2", 1, 5, "3-b-5", 10), ("SKU2", 2, 6, "4-c-6", 10),
        ("SKU2", 3, 7, "5-a-7", 10)],
        "sku string, pos int, location_id bigint, location_name string, on_hand bigint")
    demand = spark.createDataFrame([("SKU1", 30), ("SKU2", 15)], "sku string, demand bigint")
    assert rows(PL.pick_route(demand, stock)) == sorted([
        ("SKU1", 2, "50-a-3", 24, 51), ("SKU2", 0, "2-a-4", 10, 4),
        ("SKU2", 1, "3-b-5", 5, 7)], key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_pallet_jobs_match_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    stock = [tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in r)
             for r in J.location_stock_by_sku(spark, data_dir).select(
                 "sku", "pos", "location_id", "location_name", "on_hand").collect()]
    ol = pd.read_parquet(os.path.join(data_dir, "order_lines.parquet"))
    cur = ol.sort_values(["order_item_id", "updated_at"], ascending=[True, False]).drop_duplicates(
        "order_item_id")
    cur = cur[cur.ordered_qty > 0]
    lines = [(int(r.order_item_id), str(r.sku).strip(" ").upper(), int(r.ordered_qty))
             for r in cur.itertuples()]
    picks, shorts, after = M.pallet_picker(lines, stock)
    assert rows(J.pallet_allocation(spark, data_dir)) == sorted(picks, key=repr)
    assert rows(J.pallet_shortfall(spark, data_dir)) == sorted(shorts, key=repr)
    assert rows(J.pallet_stock_after(spark, data_dir)) == sorted(after, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_slot_assignment_matches_sql(spark, root, folder):
    data_dir = os.path.join(root, folder)
    assert_same(J.slot_assignment(spark, data_dir), J.SLOT_ASSIGNMENT_SQL, data_dir)


def test_slots_of_the_sketch_example(spark):
    from pickyard.operators.slotting import assign_slots
    items = spark.createDataFrame([("w", 90, 1), ("x", 80, 2), ("y", 51, 2), ("z", 50, 3)],
                                  "sku_n string, pick_frequency bigint, destination_id bigint")
    zones = spark.createDataFrame([(1, "North")], "destination_id bigint, preferred_zone string")
    got = {r.sku_n: r.slot for r in assign_slots(items, zones).collect()}
    assert got == {"w": "North-Row1-Column1", "x": "Row2-Column2", "y": "Row2-Column3",
                   "z": "Row3-Column4"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["location_stock_by_sku", "full_pallet_size"])
def test_location_stock_matches_sql(spark, root, folder, name):
    data_dir = os.path.join(root, folder)
    sql = {"location_stock_by_sku": J.LOCATION_STOCK_BY_SKU_SQL,
           "full_pallet_size": J.FULL_PALLET_SIZE_SQL}[name]
    assert_same(getattr(J, name)(spark, data_dir), sql, data_dir)
