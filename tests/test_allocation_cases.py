"""Small hand-traced allocation cases."""

from pickyard.operators import allocation as A
from pickyard.operators import matching as M

LINE = "order_item_id bigint, item_id string, sku string, qualifier string, ordered_qty bigint"
LOT = "receive_item_id bigint, item_id string, sku string, qualifier string, remaining_qty bigint"


def picks(df):
    return sorted((r.order_item_id, r.receive_item_id, r.qty) for r in df.collect())


def test_part_used_lots_rank_again_by_what_is_left(spark):
    lines = spark.createDataFrame([(1, "1", "S", "", 6), (2, "1", "S", "", 6), (3, "1", "S", "", 9)], LINE)
    lots = spark.createDataFrame([(101, "1", "S", "", 10), (102, "1", "S", "", 8)], LOT)
    assert picks(A.allocate_tiered(lines, lots)) == [(1, 101, 6), (2, 102, 6), (3, 101, 4),
                                                     (3, 102, 2)]


def test_tiers_fall_through_and_blank_qualifier(spark):
    lines = spark.createDataFrame([(1, "007", "A", "", 20)], LINE)
    lots = spark.createDataFrame([(201, "7", "Z", None, 3), (202, "9", "a ", "", 4),
                                  (203, "9", "A", "RED", 5), (204, "8", "007", "RED", 6),
                                  (205, "7", "Q", "RED", 50)], LOT)
    got = A.allocate_tiered(lines, lots).collect()
    assert sorted((r.receive_item_id, r.qty, r.tier) for r in got) == [
        (201, 3, 1), (202, 4, 2), (203, 5, 3), (204, 6, 4)]
    diag = M.per_line_matches(lines, lots).first()
    assert (diag.t1a, diag.t1b, diag.t2, diag.t2b, diag.t3, diag.t4) == (1, 0, 1, 0, 2, 1)


def test_one_lot_reached_by_two_keys(spark):
    lines = spark.createDataFrame([(1, "5", "Y", "", 7), (2, "6", "X", "", 7)], LINE)
    lots = spark.createDataFrame([(401, "5", "X", "", 10)], LOT)
    assert picks(A.allocate_tiered(lines, lots)) == [(1, 401, 7), (2, 401, 3)]


def test_sequence_preference_and_reservation(spark):
    lines = spark.createDataFrame([(1, "1", "S", "", 30), (2, "1", "S", "", 5),
                                   (3, "1", "S", "", 5), (4, "1", "S", "", 25)], LINE)
    lots = spark.createDataFrame([
        (1, "1", "S", "", 24, 24, "01-A-01"), (2, "1", "S", "", 24, 24, "01-B-01"),
        (3, "1", "S", "", 6, 24, "02-A-01"), (4, "1", "S", "", 10, 24, "02-A-02"),
        (5, "1", "S", "", 20, 24, "03-C-01")],
        "receive_item_id bigint, item_id string, sku string, qualifier string, "
        "available_qty bigint, received_qty bigint, location_name string")
    got = A.allocate_by_sequence(lines, lots).collect()
    assert sorted((r.order_item_id, r.receive_item_id, r.qty, r.seq) for r in got) == [
        (1, 2, 24, 3), (1, 3, 6, 5), (2, 4, 5, 7), (3, 1, 5, 7), (4, 5, 20, 6)]


def test_no_nested_loop_join_between_lines_and_lots(spark):
    lines = spark.createDataFrame([(1, "1", "S", "", 6)], LINE)
    lots = spark.createDataFrame([(101, "1", "S", "", 10)], LOT)
    plan = M.per_line_matches(lines, lots)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_removed_lots_are_passed_once():
    """Picks from one hot key look at few lots each, however many are gone before."""
    class Watched(list):
        seen = 0

        def __getitem__(self, at):
            self.seen += 1
            return super().__getitem__(at)
    n = 4000
    alive = Watched([True] * n)
    lots = A._SortedLots([(5 if i % 2 else 7, i, i) for i in range(n)])
    taken = []
    for _ in range(n):
        found = lots.equal(5, alive) or lots.largest_below(9, True, alive)
        taken.append(found[1])
        alive[found[2]] = False
    assert taken == [*range(1, n, 2), *range(0, n, 2)]
    assert lots.smallest(alive) is None and alive.seen < 10 * n
