"""Landed pages and order sheets that don't look as expected, and tables that
later jobs read. The page bodies are made up for the tests."""

import os

from pickyard.operators.ledger import replace_suggestions
from pickyard.operators.lines import select_lines
from pickyard.plans.ledger_jobs import order_line_report, orders_with_lines
from pickyard.plans.page_jobs import bulk_order_import
from pickyard.sources.order_pages import order_page_unwrap, rejected_pages
from pickyard.sources.releases import latest_release
from pickyard.sources.workbooks import read_order_csvs

ORDER = '{"readOnly":{"orderId":9007199254740993},"OrderItems":[{"qty":1}]}'
BODIES = {
    1: '{"messages":["none found"],"total":0}',
    2: f'[{ORDER}] xyz',
    3: f"[{ORDER}]".replace('"', "'"),
    4: '[{"readOnly":{"orderId":5},"readOnly":{"orderId":6}}]',
    5: f'[{ORDER}]',
    6: f'[{ORDER}',
    7: None,
    8: "",
}


def test_no_page_stops_a_job_and_other_text_is_quarantined(spark):
    pages = spark.createDataFrame([(i, "orders", None, b) for i, b in BODIES.items()],
                                  "page_id long, endpoint string, fetched_at timestamp_ntz, body string")
    orders = {r.page_id: r.order_id for r in order_page_unwrap(pages).collect()}
    assert orders == {1: None, 5: 9007199254740993}
    assert {r.page_id for r in rejected_pages(pages).collect()} == {2, 3, 4, 6, 7, 8}


def test_line_list_without_valid_id_means_whole_orders(spark):
    lines = spark.createDataFrame([(1, 10), (1, 11), (2, 20)], "order_id long, order_item_id long")
    assert select_lines(lines, "1", "x, -").count() == 2
    assert select_lines(lines, "1", "x, 11").count() == 1


def test_csv_sheets_keep_their_own_headers(spark, scratch):
    for name, text in (("a.csv", "Customer Id,Sku,Qty\n5,SL-1,4\n"), ("b.csv", "Qty,Note\n9\n"),
                       ("c.csv", "")):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    rows = {r.file_name: [(c.header, c.value) for c in r.cells]
            for r in read_order_csvs(spark, scratch).collect()}
    assert rows == {"a.csv": [("Customer Id", "5"), ("Sku", "SL-1"), ("Qty", "4")],
                    "b.csv": [("Qty", "9"), ("Note", None)]}


def test_new_ledger_keeps_its_columns(spark):
    old = spark.sql("select 1L order_item_id, 2L receive_item_id, 3L qty,"
                    " timestamp_ntz'2025-03-01 00:00:00' created_at")
    picks = spark.sql("select 5L order_item_id, 6L receive_item_id, 7L qty")
    new = replace_suggestions(old, picks, picks).collect()
    assert {r.order_item_id: r.origin for r in new} == {1: "kept", 5: "new"}
    assert all(r.created_at is not None for r in new)


def test_reports_read_the_imported_table(spark, root, scratch):
    source = f"{root}/sf0.001"
    bulk_order_import(spark, source, scratch)
    folder = latest_release(spark, scratch).removeprefix("file:")
    table = spark.read.parquet(f"{folder}/order_lines.parquet")
    stored = spark.read.parquet(f"{source}/order_lines.parquet").columns
    assert set(stored) <= set(table.columns)
    for name in os.listdir(source):
        if name != "order_lines.parquet":
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    assert order_line_report(spark, folder).count() > 0
    assert orders_with_lines(spark, folder).count() > 0
