import os
import tempfile

from pickyard.sources.tables import (conform_table, list_snapshots, read_latest_snapshot,
                                     write_snapshot)

SCHEMA = "order_item_id bigint, receive_item_id bigint, qty bigint, pick_no int"


def test_conform_adds_missing_drops_extra_and_casts(spark):
    df = spark.createDataFrame([("1", 2, 3, "x")], "ORDER_ITEM_ID string, receive_item_id int, "
                                                   "qty long, note string")
    out = conform_table(df, SCHEMA)
    assert out.columns == ["order_item_id", "receive_item_id", "qty", "pick_no"]
    assert [tuple(r) for r in out.collect()] == [(1, 2, 3, None)]
    assert dict(out.dtypes)["order_item_id"] == "bigint"
    empty = conform_table(None, SCHEMA, spark)
    assert empty.count() == 0 and empty.columns == out.columns


def test_snapshots_are_all_or_nothing_and_newest_wins(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="pickyard-snap-"), "ledger")
    assert read_latest_snapshot(spark, target) is None
    write_snapshot(spark.createDataFrame([(1, 1, 5, 1)], SCHEMA), target)
    write_snapshot(spark.createDataFrame([(2, 2, 7, 1)], SCHEMA), target)
    os.makedirs(os.path.join(target, "snapshot=99999999999999999999-unfinished"))
    assert len(list_snapshots(spark, target)) == 2
    assert [tuple(r) for r in read_latest_snapshot(spark, target).collect()] == [(2, 2, 7, 1)]
