"""Slotting: ABC classes and row-column slots from pick frequency."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickyard.operators.running import global_rank


def abc_class(freq) -> "F.Column":
    """A above 80 picks, B above 50, else C."""
    return F.when(freq > 80, "A").when(freq > 50, "B").otherwise("C")


def assign_slots(items: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Rank items by pick frequency (descending, then key) and give each a
    slot ``Row{1,2,3}-Column{rank % 5 + 1}`` by class, prefixed with its
    destination's zone when one is given."""
    ranked = global_rank(items, [F.desc("pick_frequency"), F.asc("sku_n")])
    row = F.when(F.col("abc_class") == "A", 1).when(F.col("abc_class") == "B", 2).otherwise(3)
    out = (ranked.withColumn("abc_class", abc_class(F.col("pick_frequency")))
                 .withColumn("slot", F.format_string("Row%d-Column%d", row,
                                                     (F.col("rank") % 5 + 1).cast("int"))))
    if zones is not None:
        out = (out.join(zones, "destination_id", "left")
                  .withColumn("slot", F.when(F.col("preferred_zone").isNotNull(),
                                             F.concat_ws("-", "preferred_zone", "slot"))
                              .otherwise(F.col("slot"))))
    return out


TOP_UP_SCHEMA = ("incoming_id bigint, item string, quantity bigint, pallet_no bigint, "
                 "location string, space_left bigint")


class Room:
    """Free space of an item's pallets in order, as a tree of maxima."""

    def __init__(self, space: list[int]) -> None:
        self.width = 1 << max(len(space) - 1, 0).bit_length()
        self.most = [0] * self.width + space + [0] * (self.width - len(space))
        for node in range(self.width - 1, 0, -1):
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def take(self, quantity: int) -> int | None:
        """Use the first pallet with more room than ``quantity``; its place, or None."""
        if self.most[1] <= quantity:
            return None
        node = 1
        while node < self.width:
            node *= 2
            node += self.most[node] <= quantity
        place = node - self.width
        self.most[node] -= quantity
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return place


def _top_up_kernel(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per item: pallets first (in pallet order), then incoming quantities in order."""
    item, pallets, room = None, [], None
    for rows in batches:
        out = []
        columns = [rows[c].tolist() for c in ("item", "kind", "ord", "qty", "location")]
        for of, kind, number, quantity, location in zip(*columns):
            if of != item:
                item, pallets, room = of, [], None
            if kind == 0:
                pallets.append((int(number), location, int(quantity)))
                continue
            room = room or Room([space for *_, space in pallets] or [0])
            place = room.take(int(quantity))
            chosen = (None,) * 3 if place is None else (*pallets[place][:2], room.most[room.width + place])
            out.append((int(number), of, int(quantity), *chosen))
        names = ["incoming_id", "item", "quantity", "pallet_no", "location", "space_left"]
        found = pd.DataFrame(out, columns=names)
        yield found.astype({c: "Int64" for c in ("incoming_id", "quantity", "pallet_no", "space_left")}
                           | {"item": "string", "location": "string"})


def top_up_pallets(incoming: DataFrame, pallets: DataFrame) -> DataFrame:
    """Put-away onto partial pallets. ``incoming`` has ``incoming_id``,
    ``item``, ``quantity`` (served in id order within an item); ``pallets``
    has ``pallet_no``, ``item``, ``remaining_space``, ``location``. Each
    incoming quantity goes to the first pallet of its item whose remaining
    space is strictly larger, overriding the slot plan; ``pallet_no`` is
    NULL when none fits. The stream is partitioned by item, so one item's
    pallets are held in memory and its incoming rows stream through."""
    from pickyard.session import ship_library, shuffle_partitions
    spark = incoming.sparkSession
    ship_library(spark)
    p = pallets.select("item", F.lit(0).alias("kind"), F.col("pallet_no").alias("ord"),
                       F.col("remaining_space").cast("bigint").alias("qty"), "location")
    i = incoming.select("item", F.lit(1).alias("kind"), F.col("incoming_id").alias("ord"),
                        F.col("quantity").cast("bigint").alias("qty"),
                        F.lit(None).cast("string").alias("location"))
    stream = (p.unionByName(i).repartition(shuffle_partitions(spark), "item")
              .sortWithinPartitions("item", "kind", "ord"))
    return stream.mapInPandas(_top_up_kernel, TOP_UP_SCHEMA)


def cluster_slots(items: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Within each batch sorted by destination (then item), an item takes the
    next item's slot when the two share category or destination. Each item
    looks only at its successor's original slot. The successor is found by
    one global sort and an equi-join on position + 1, so a batch holding a
    large share of all items is still spread over many tasks. Categories are
    compared without case and surrounding spaces."""
    keys = [c for c in ("batch_item_id",) if c in items.columns]  # an item may repeat in a batch
    ranked = global_rank(items, [*map(F.asc, (batch_col, "destination_id", "item", *keys))], "_pos")
    category = F.lower(F.trim("category"))
    nxt = ranked.select((F.col("_pos") - 1).alias("_pos"), F.col(batch_col).alias("_n_batch"),
                        F.col("slot").alias("_n_slot"), category.alias("_n_cat"),
                        F.col("destination_id").alias("_n_dest"))
    j = ranked.join(nxt, "_pos", "left")
    same = (F.col("_n_batch") == F.col(batch_col)) & (
        (F.col("_n_cat") == category) | (F.col("_n_dest") == F.col("destination_id")))
    return (j.withColumn("clustered_slot",
                         F.when(F.coalesce(same, F.lit(False)), F.col("_n_slot"))
                          .otherwise(F.col("slot")))
             .drop("_pos", "_n_batch", "_n_slot", "_n_cat", "_n_dest"))
