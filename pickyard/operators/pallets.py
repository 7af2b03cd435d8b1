"""Pallet picking from location stock, the pick route and slot priorities.

The pallet picker serves each SKU's lines in id order against that SKU's
locations: whole pallets by shelf order while more than a pallet is left,
then the remainder from shelf A. Its state (what is left at each location,
and the pallet size at each line's start) changes with every line, so it is
a sequential kernel per SKU: the stream is partitioned by SKU and sorted so
the SKU's locations come first and its lines follow in id order. Only the
SKU's locations are held in memory; lines stream through.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickyard.functions import keys as K
from pickyard.functions.locations import A_FAMILY, SHELVES, distance_from, parse_location
from pickyard.session import ship_library, shuffle_partitions

NO_LOCATIONS, NO_FULL_PALLET, NO_SHELF_A_STOCK = "NO_LOCATIONS", "NO_FULL_PALLET", "NO_SHELF_A_STOCK"

OUT_SCHEMA = ("kind string, order_item_id bigint, sku string, pos int, location_name string, "
              "qty bigint, full_pallet boolean, reason string, on_hand_after bigint, "
              "stranded_qty bigint")
_BIG = 1 << 62


def _loc_id(v):
    return _BIG if v is None or v != v else int(v)


class Racks:
    """What is left at one SKU's locations, kept sorted by quantity: per shelf with the
    highest bin first, and for the A family with the smallest id first."""

    def __init__(self) -> None:
        self.locs: list[dict] = []
        self.shelves: dict[str, list[tuple]] = {shelf: [] for shelf in SHELVES}
        self.family: list[tuple] = []

    def add(self, **loc) -> None:
        self.locs.append(loc | {"removed": False, "stranded": 0})
        self._place(len(self.locs) - 1, insort)

    def _place(self, at: int, change) -> None:
        loc = self.locs[at]
        change(self.shelves[loc["shelf"]], (loc["on_hand"], -loc["bin"], loc["id"], at))
        if loc["shelf"] in A_FAMILY:
            change(self.family, (loc["on_hand"], loc["id"], at))

    def take(self, at: int, quantity: int, whole: bool) -> dict:
        """Take from a location; with ``whole`` it is done with, whatever is left."""
        loc = self.locs[at]
        self._place(at, _drop)
        if whole:
            loc["removed"], loc["stranded"] = True, loc["on_hand"] - quantity
        else:
            loc["on_hand"] -= quantity
            self._place(at, insort)
        return loc

    def largest(self) -> int | None:
        return max((rows[-1][0] for rows in self.shelves.values() if rows), default=None)

    def full_pallet(self, full: int) -> int | None:
        """The full location to take first; shelves of the A family keep their last one."""
        for shelf, rows in self.shelves.items():
            at = bisect_left(rows, (full,))
            last = at + (shelf in A_FAMILY)
            if last < len(rows) and rows[last][0] == full:
                return rows[at][-1]
        return None

    def above(self, quantity: int) -> tuple[int, int] | None:
        """Quantity and place of the smallest A-family location that holds more."""
        at = bisect_left(self.family, (quantity + 1,))
        return (self.family[at][0], self.family[at][-1]) if at < len(self.family) else None


def _drop(rows: list[tuple], row: tuple) -> None:
    del rows[bisect_left(rows, row)]


def serve_line(racks: Racks, left: int) -> Iterator[tuple[str, dict | None, int, object]]:
    """Serve one line: ``("pick", location, quantity, full pallet)`` for each pick and
    ``("short", None, quantity, reason)`` if something is missing."""
    full = racks.largest()
    while left > 0:
        if racks.largest() is None:
            yield "short", None, left, NO_LOCATIONS
            return
        if left > full:
            at = racks.full_pallet(full)
            if at is None:
                yield "short", None, left, NO_FULL_PALLET
                return
            left -= full
            yield "pick", racks.take(at, full, whole=True), full, True
            continue
        found = racks.above(left)
        if found is None or found[0] >= full:  # no partial pallet fits: open a full one
            found = racks.above(full - 1)
            if found is None or found[0] != full:
                yield "short", None, left, NO_SHELF_A_STOCK
                return
        yield "pick", racks.take(found[1], left, whole=found[0] == full), left, False
        return


def pallet_kernel(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk each SKU: locations first (by position), then lines by id."""
    sku, racks, out = None, Racks(), {}

    def emit(**row) -> None:
        for k in out:
            out[k].append(row.get(k))

    def finish() -> None:
        for loc in racks.locs:
            emit(kind="after", sku=sku, pos=loc["pos"], location_name=loc["name"],
                 on_hand_after=0 if loc["removed"] else loc["on_hand"], stranded_qty=loc["stranded"])

    for pdf in itertools.chain(batches, [None]):
        out = {k: [] for k in ["kind", "order_item_id", "sku", "pos", "location_name", "qty",
                               "full_pallet", "reason", "on_hand_after", "stranded_qty"]}
        if pdf is None:
            finish()
            yield _frame(out)
            return
        cols = [pdf[c].tolist() for c in ["sku", "kind", "ord", "qty", "location_id",
                                          "location_name", "shelf", "bin"]]
        for s, kind, number, qty, loc_id, name, shelf, b in zip(*cols):
            if s != sku:
                finish()
                sku, racks = s, Racks()
            if kind == 0:
                racks.add(pos=int(number), id=_loc_id(loc_id), name=name, on_hand=int(qty),
                          shelf=shelf, bin=int(b))
                continue
            for event, loc, taken, detail in serve_line(racks, int(qty)):
                if event == "pick":
                    emit(kind="pick", order_item_id=int(number), sku=sku, pos=loc["pos"],
                         location_name=loc["name"], qty=taken, full_pallet=detail)
                else:
                    emit(kind="short", order_item_id=int(number), sku=sku, qty=taken, reason=detail)
        yield _frame(out)


def _frame(out):
    return pd.DataFrame({
        "kind": pd.array(out["kind"], dtype="string"),
        "order_item_id": pd.array(out["order_item_id"], dtype="Int64"),
        "sku": pd.array(out["sku"], dtype="string"),
        "pos": pd.array(out["pos"], dtype="Int32"),
        "location_name": pd.array(out["location_name"], dtype="string"),
        "qty": pd.array(out["qty"], dtype="Int64"),
        "full_pallet": pd.array(out["full_pallet"], dtype="boolean"),
        "reason": pd.array(out["reason"], dtype="string"),
        "on_hand_after": pd.array(out["on_hand_after"], dtype="Int64"),
        "stranded_qty": pd.array(out["stranded_qty"], dtype="Int64")})


def usable_locations(stock: DataFrame) -> DataFrame:
    """Location stock rows the picker may use: on-hand above 0 and a name
    that parses."""
    p = parse_location("location_name")
    return (stock.withColumn("_p", p)
                 .filter(F.col("_p").isNotNull() & (F.col("on_hand") > 0))
                 .select("sku", "pos", "location_id", "location_name", "on_hand",
                         F.col("_p.shelf").alias("shelf"), F.col("_p.bin").alias("bin")))


def run_pallet_picker(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Tagged output of the picker: ``kind`` 'pick' (one per pick), 'short'
    (one per line left short, with the reason) and 'after' (stock left per
    location, with the stranded rest of pallets opened by the remainder
    rule). ``lines`` are current lines with a positive quantity."""
    spark = lines.sparkSession
    ship_library(spark)
    locs = usable_locations(stock).select(
        "sku", F.lit(0).alias("kind"), F.col("pos").cast("bigint").alias("ord"),
        F.col("on_hand").alias("qty"), "location_id", "location_name", "shelf", "bin")
    dem = lines.select(
        K.sku_n("sku").alias("sku"), F.lit(1).alias("kind"), F.col("order_item_id").alias("ord"),
        F.col("ordered_qty").alias("qty"), F.lit(None).cast("bigint").alias("location_id"),
        F.lit(None).cast("string").alias("location_name"), F.lit(None).cast("string").alias("shelf"),
        F.lit(None).cast("int").alias("bin"))
    stream = (locs.unionByName(dem).repartition(shuffle_partitions(spark), "sku")
              .sortWithinPartitions("sku", "kind", "ord"))
    return stream.mapInPandas(pallet_kernel, OUT_SCHEMA)


def picks(result: DataFrame) -> DataFrame:
    return result.filter(F.col("kind") == "pick").select(
        "order_item_id", "sku", "location_name", "qty", "full_pallet")


def shortfalls(result: DataFrame) -> DataFrame:
    return result.filter(F.col("kind") == "short").select(
        "order_item_id", "sku", F.col("qty").alias("short_qty"), "reason")


def stock_after(result: DataFrame) -> DataFrame:
    return result.filter(F.col("kind") == "after").select(
        "sku", "pos", "location_name", "on_hand_after", "stranded_qty")


def with_full_pallet_size(stock: DataFrame) -> DataFrame:
    """Largest on-hand per SKU (its full pallet) and whether each location
    holds one. One aggregate per SKU joined back, so the hot SKU's rows are
    never gathered into one window partition."""
    full = stock.groupBy("sku").agg(F.max("on_hand").alias("full_pallet"))
    return (stock.join(full, "sku")
                 .withColumn("is_full", F.col("on_hand") == F.col("full_pallet")))


def pick_route(demand: DataFrame, stock: DataFrame, pallet: int = 24,
               origin=(1, "A", 1)) -> DataFrame:
    """Fill each SKU's total demand from eligible locations nearest the
    origin. A location is eligible when it holds exactly a pallet, or part
    of one while demand is under a pallet; the fill order never changes, so
    a running sum gives each location's share."""
    p = parse_location("location_name")
    locs = (stock.withColumn("_p", p).filter(F.col("_p").isNotNull())
                 .join(demand, "sku")
                 .withColumn("distance", distance_from("location_name", origin)))
    eligible = locs.filter((F.col("on_hand") == pallet)
                           | ((F.col("on_hand").between(1, pallet - 1)) & (F.col("demand") < pallet)))
    w = (Window.partitionBy("sku")
         .orderBy("distance", (F.col("on_hand") >= pallet), F.col("_p.rack"), F.col("_p.shelf"),
                  F.col("_p.bin"), "location_id", "pos")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("on_hand").over(w), F.lit(0))
    give = F.least(F.col("on_hand"), F.greatest(F.col("demand") - before, F.lit(0)))
    return (eligible.withColumn("qty", give).filter(F.col("qty") > 0)
                    .select("sku", "pos", "location_name", "qty", "distance"))
