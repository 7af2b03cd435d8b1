import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pickyard.operators import orders as O
from pickyard.plans import page_jobs
from pickyard.sources.tables import read_table
from pickyard.streaming import jobs as S
from pickyard.streaming.ledger_store import BatchLog, complete_batches


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split_pages(data_dir, parts):
    """Land the order pages as several files, oldest fetches first."""
    folder = tempfile.mkdtemp(prefix="pickyard-landing-")
    pages = pd.read_parquet(os.path.join(data_dir, "order_pages.parquet")).sort_values(
        ["fetched_at", "page_id"])
    chunks = [pages.iloc[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        p = os.path.join(folder, f"pages_{i:03d}.parquet")
        paths.append((p, chunk))
    return folder, paths


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_import_stream_equals_batch_import(spark, root, folder):
    data_dir = os.path.join(root, folder)
    got = rows(S.order_import_stream(spark, data_dir))
    assert got == rows(page_jobs.bulk_order_import(spark, data_dir))


def test_order_import_stream_resumes_after_a_stop(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    landing, parts = split_pages(data_dir, 4)
    work = tempfile.mkdtemp(prefix="pickyard-work-")
    source = os.path.join(landing, "*.parquet")
    for p, chunk in parts[:2]:
        chunk.to_parquet(p, index=False)
    S.run_order_import_stream(spark, source, work, max_files_per_batch=1)
    assert len(complete_batches(spark, f"{work}/state")) == 2
    for p, chunk in parts[2:]:
        chunk.to_parquet(p, index=False)
    S.run_order_import_stream(spark, source, work, max_files_per_batch=1)
    assert len(complete_batches(spark, f"{work}/state")) == 4
    lines = read_table(spark, data_dir, "order_lines")
    got = rows(S.imported_lines(spark, lines, work))
    assert got == rows(page_jobs.bulk_order_import(spark, data_dir))
    # Replaying a committed batch writes nothing new.
    pages = spark.read.parquet(parts[0][0])
    S.import_pages_batch(pages, 0, f"{work}/state", f"{work}/quarantine")
    assert len(complete_batches(spark, f"{work}/state")) == 4


def hours(pages):
    """Open orders per creation hour, counted in one batch."""
    counted = (O.open_orders(pages).groupBy(F.date_trunc("HOUR", F.col("created_at").cast("timestamp"))
                                            .cast("timestamp_ntz").alias("w")).count())
    return sorted(map(tuple, counted.collect()))


def streamed(df):
    return sorted((r.window_start, r.order_count) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_throughput_stream_equals_batch_counts(spark, root, folder):
    data_dir = os.path.join(root, folder)
    want = hours(read_table(spark, data_dir, "order_pages"))
    assert streamed(S.throughput_stream(spark, data_dir)) == want


def test_throughput_stream_drops_closed_orders_after_a_restart(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    pages = pd.read_parquet(os.path.join(data_dir, "order_pages.parquet")).sort_values(
        ["fetched_at", "page_id"])
    landing, work = (tempfile.mkdtemp(prefix="pickyard-") for _ in range(2))
    cuts = [0, len(pages) // 3, len(pages) // 2, len(pages)]
    for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
        pages.iloc[start:end].to_parquet(os.path.join(landing, f"{part}.parquet"), index=False)
        # Each run is a new query that takes up the state of the last one.
        S.run_throughput_stream(spark, os.path.join(landing, "*.parquet"), work)
        landed = spark.read.parquet(landing)
        assert streamed(S.hourly_counts(spark, work)) == hours(landed)


def test_throughput_log_has_the_latest_version_of_each_order(spark, root):
    data_dir, work = os.path.join(root, "sf0.001"), tempfile.mkdtemp(prefix="pickyard-")
    S.run_throughput_stream(spark, os.path.join(data_dir, "order_pages*.parquet"), work)
    versions = O.order_versions(read_table(spark, data_dir, "order_pages"))
    order = F.struct(F.col("fetched_at").cast("timestamp"), "page_id", F.col("order_pos").cast("long"))
    want = versions.groupBy("order_number").agg(F.max(order).alias("v")).select("order_number", "v.*")
    found = S.version_log(spark, work).current().select(
        "order_number", "latest.fetched_at", "latest.page_id", "latest.order_pos")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_allocation_stream_never_overdraws(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    picks = S.allocation_stream(spark, data_dir).cache()
    lots = read_table(spark, data_dir, "inventory_lots")
    sugg = read_table(spark, data_dir, "suggestions")
    used = picks.groupBy("receive_item_id").agg(F.sum("qty").alias("p"))
    prior = sugg.groupBy("receive_item_id").agg(F.sum("qty").alias("s"))
    check = (lots.join(used, "receive_item_id").join(prior, "receive_item_id", "left")
                 .filter(F.col("p") > F.coalesce("available_qty", F.lit(0))
                         - F.coalesce("s", F.lit(0))))
    assert check.count() == 0
    assert picks.count() > 0


def test_later_batches_see_what_earlier_ones_took(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    lines = pd.read_parquet(os.path.join(data_dir, "order_lines.parquet")).drop_duplicates("order_item_id")
    landing, work = (tempfile.mkdtemp(prefix="pickyard-") for _ in range(2))
    lots, sugg = (read_table(spark, data_dir, t) for t in ("inventory_lots", "suggestions"))
    for part in range(2):
        lines.iloc[part::2].to_parquet(os.path.join(landing, f"{part}.parquet"), index=False)
        S.run_allocation_stream(spark, f"{landing}/*.parquet", lots, sugg, work)
    picks = S.appended_picks(spark, work)
    assert sorted(r[0] for r in picks.select("batch_id").distinct().collect()) == [0, 1]
    book = picks.select("order_item_id", "receive_item_id", "qty").unionByName(
        sugg.select("order_item_id", "receive_item_id", "qty"))
    assert rows(S.balance_log(spark, work).current()) == rows(S.taken(book))
    over = picks.select("receive_item_id").distinct().join(
        S.taken(book).filter("side = 'lot'").withColumnRenamed("id", "receive_item_id"), "receive_item_id")
    assert over.join(lots, "receive_item_id").filter("qty > coalesce(available_qty, 0)").count() == 0


def test_a_log_reads_back_to_its_last_base_only(spark):
    root = tempfile.mkdtemp(prefix="pickyard-log-")
    log = BatchLog(spark, root, "side string, id long, qty long", S.total_balances, every=2)
    log.open_with(spark.createDataFrame([("lot", 1, 10)], log.schema))
    for batch in range(5):
        for _ in range(2):  # a batch that runs twice counts once
            log.append(spark.createDataFrame([("lot", 1, 1), ("lot", batch, 1)], log.schema), batch)
    assert rows(log.current()) == [("lot", 0, 1), ("lot", 1, 16), ("lot", 2, 1), ("lot", 3, 1), ("lot", 4, 1)]
    assert rows(log.current(before=1)) == [("lot", 0, 1), ("lot", 1, 11)]
    assert sorted(complete_batches(spark, f"{root}/base")) == [0, 2, 4]
