"""Greedy stock allocation: tiered, sequence and exact policies.

All three policies are sequential: lines are served in ascending id, and what
one line takes changes what the next one sees. The work is split into
competition groups (:mod:`pickyard.operators.groups`), which share no lot, so
the groups run in parallel and the greedy order only holds inside a group.

Execution: the lots and lines of every group are put in one stream, hash
partitioned by group and sorted by (group, lots before lines, id). A
``mapInPandas`` kernel walks each partition once. It keeps only the lots of
the group in hand, indexed by the keys lines look them up with; lines stream
through in Arrow batches and are never collected, so even a group holding a
third of all lines needs memory for its lots only.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickyard.functions import keys as K
from pickyard.operators.groups import anchor_labels, key_nodes, with_group
from pickyard.operators.matching import with_tier_keys
from pickyard.operators.running import running_total
from pickyard.session import ensure_checkpoint_dir, ship_library, shuffle_partitions

PICK_SCHEMA_TIERED = ("order_item_id bigint, receive_item_id bigint, qty bigint, "
                      "tier int, line_pick int")
PICK_SCHEMA_SEQUENCE = ("order_item_id bigint, receive_item_id bigint, qty bigint, "
                        "seq int, line_pick int")

LOT, LINE = 0, 1

#: Lines of one group that a task takes where lines don't compete. From this many equal
#: lines on, those that can't get stock are left out before the groups form.
LINES_PER_TASK = 20_000


def _stream(lines: DataFrame, lots: DataFrame, cols: list[str], line_qty: str,
            lot_qty: str) -> DataFrame:
    """Lots and lines of every group in one stream, partitioned by group and
    sorted so that a group's lots precede its lines and lines run in id
    order. ``lines`` and ``lots`` carry ``grp``; members that formed a group
    of their own have no keys, cannot match and are left out."""
    line_rows = lines.select(
        "grp", F.lit(LINE).alias("kind"), F.col("order_item_id").alias("id"),
        F.col(line_qty).cast("bigint").alias("qty"), *cols)
    lot_rows = lots.select(
        "grp", F.lit(LOT).alias("kind"), F.col("receive_item_id").alias("id"),
        F.col(lot_qty).cast("bigint").alias("qty"), *cols)
    spark = lines.sparkSession
    ship_library(spark)
    # An explicit partition count: adaptive execution may merge whole
    # partitions but never splits one, so each group stays in one pass.
    return (line_rows.unionByName(lot_rows)
            .filter(~F.col("grp").startswith("m:"))
            .repartition(shuffle_partitions(spark), "grp")
            .sortWithinPartitions("grp", "kind", "id"))


def _grouped(lines_k: DataFrame, lots_k: DataFrame, line_cols: list[str], lot_cols: list[str]):
    """Materialise the narrow keyed members once (a reliable checkpoint, so
    later stages and retries read them instead of recomputing the current
    lines), find the groups and attach the group label to each member."""
    ensure_checkpoint_dir(lines_k.sparkSession)
    ln = lines_k.select(*line_cols, "nodes", "anchor").checkpoint(eager=True)
    lt = lots_k.select(*lot_cols, "nodes", "anchor").checkpoint(eager=True)
    labels = anchor_labels(ln, lt)
    return (with_group(ln, labels, "line", "order_item_id"),
            with_group(lt, labels, "lot", "receive_item_id"))


def _with_chance(lines: DataFrame, lots: DataFrame, cols: list[str], line_qty: str,
                 lot_qty: str) -> DataFrame:
    """The lines without those that can't get stock any more.

    Lines with equal keys can use the same lots. Once earlier ones among them want as much
    as all lots that share a key with them hold, those lots are gone. So a hot key sends no
    more lines to its group's task than its stock can serve."""
    equal = F.md5(F.to_json(F.struct(*cols)))
    crowds = (lines.filter("anchor is not null").groupBy(equal.alias("equal"))
                   .agg(F.count("*").alias("n"), F.first("nodes").alias("nodes"))
                   .filter(F.col("n") > LINES_PER_TASK)).checkpoint()
    if crowds.isEmpty():
        return lines
    stock = (lots.select(F.explode("nodes").alias("node"), lot_qty).groupBy("node")
                 .agg(F.sum(lot_qty).alias("stock")))
    reach = (crowds.select("equal", F.explode("nodes").alias("node")).join(stock, "node", "left")
                   .groupBy("equal").agg(F.coalesce(F.sum("stock"), F.lit(0)).alias("reach"))).checkpoint()
    marked = lines.withColumn("equal", equal)
    crowded = running_total(marked.join(reach, "equal"), [F.asc("order_item_id")], F.col(line_qty),
                            "wanted", by=("equal",))
    return marked.join(reach, "equal", "left_anti").select(*lines.columns).unionByName(
        crowded.filter("wanted < reach").select(*lines.columns))


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    return v


# -- tiered policy ---------------------------------------------------------

TIER_COLS = ["sku_k", "item_k", "item_num", "qual_n"]


def _tier_lot_buckets(sku, item, num, qual):
    keys = []
    if num is not None:
        keys.append(("nq", num, qual))
    if item is not None:
        keys.append(("iq", item, qual))
        keys.append(("i", item))
    if sku is not None:
        keys.append(("sq", sku, qual))
        keys.append(("s", sku))
    return keys


def _tier_line_lookups(sku, item, num, qual):
    t1, t2, t3, t4 = [], [], [], []
    if num is not None:
        t1.append(("nq", num, qual))
    if item is not None:
        t1.append(("iq", item, qual))
        t2.append(("sq", item, qual))
        t4.append(("i", item))
        t4.append(("s", item))
    if sku is not None:
        t2.append(("sq", sku, qual))
        t2.append(("iq", sku, qual))
        t3.append(("s", sku))
        t4.append(("i", sku))
    return (t1, t2, t3, t4)


def tiered_kernel(batches):
    """Per group: each line takes, repeatedly, the lot with stock left of its
    best tier, then most remaining, then smallest id, for min(open,
    remaining). Lots sit in one max-heap per lookup key; entries are
    invalidated lazily when a lot's remaining changes."""
    group = None
    remaining: dict = {}
    lot_keys: dict = {}
    heaps: dict = {}
    stocked = 0
    for pdf in batches:
        out_line, out_lot, out_qty, out_tier, out_pick = [], [], [], [], []
        cols = [pdf[c].tolist() for c in ["grp", "kind", "id", "qty", *TIER_COLS]]
        for grp, kind, ident, qty, sku, item, num, qual in zip(*cols):
            if grp != group:
                group, remaining, lot_keys, heaps, stocked = grp, {}, {}, {}, 0
            sku, item, num, qual = _none(sku), _none(item), _none(num), _none(qual)
            if kind == LOT:
                if qty is None or qty <= 0:
                    continue
                remaining[ident] = qty
                stocked += 1
                keys = _tier_lot_buckets(sku, item, num, qual)
                lot_keys[ident] = keys
                for k in keys:
                    heapq.heappush(heaps.setdefault(k, []), (-qty, ident))
                continue
            open_qty = qty or 0
            # Once the group's stock is gone, every later line gets nothing.
            if open_qty <= 0 or stocked == 0:
                continue
            lookups = _tier_line_lookups(sku, item, num, qual)
            pick_no = 0
            while open_qty > 0:
                chosen = None
                for tier, tier_keys in enumerate(lookups, start=1):
                    best = None
                    for k in tier_keys:
                        h = heaps.get(k)
                        while h:
                            neg, lot = h[0]
                            if remaining.get(lot, 0) == -neg and neg < 0:
                                break
                            heapq.heappop(h)
                        if h and (best is None or h[0] < best):
                            best = h[0]
                    if best is not None:
                        chosen = (tier, best)
                        break
                if chosen is None:
                    break
                tier, (neg, lot) = chosen
                take = min(open_qty, -neg)
                left = -neg - take
                remaining[lot] = left
                if left == 0:
                    stocked -= 1
                open_qty -= take
                pick_no += 1
                out_line.append(ident)
                out_lot.append(lot)
                out_qty.append(take)
                out_tier.append(tier)
                out_pick.append(pick_no)
                if left > 0:
                    for k in lot_keys[lot]:
                        heapq.heappush(heaps[k], (-left, lot))
        yield pd.DataFrame({
            "order_item_id": pd.array(out_line, dtype="int64"),
            "receive_item_id": pd.array(out_lot, dtype="int64"),
            "qty": pd.array(out_qty, dtype="int64"),
            "tier": pd.array(out_tier, dtype="int32"),
            "line_pick": pd.array(out_pick, dtype="int32")})


def tiered_with_groups(lines: DataFrame, lots: DataFrame, remaining_col: str = "remaining_qty",
                       open_col: str = "ordered_qty"):
    """Tiered allocation returning ``(picks, lines, lots)``, where the lines
    and lots carry their competition group ``grp``, for callers that report
    per group without searching the groups again."""
    # The numeric key travels as text: it is only compared, and text keeps
    # all 18 digits through the Arrow hand-off.
    def keyed(df, qty_col):
        return key_nodes(with_tier_keys(df.filter(F.col(qty_col) > 0))) \
            .withColumn("item_num", F.col("item_num").cast("string"))
    ln, lt = _grouped(keyed(lines, open_col), keyed(lots, remaining_col),
                      ["order_item_id", open_col, *TIER_COLS],
                      ["receive_item_id", remaining_col, *TIER_COLS])
    stream = _stream(_with_chance(ln, lt, TIER_COLS, open_col, remaining_col), lt, TIER_COLS, open_col,
                     remaining_col)
    return stream.mapInPandas(tiered_kernel, PICK_SCHEMA_TIERED), ln, lt


def allocate_tiered(lines: DataFrame, lots: DataFrame, remaining_col: str = "remaining_qty",
                    open_col: str = "ordered_qty") -> DataFrame:
    """Tiered allocation of ``lines`` (one row per line, open quantity in
    ``open_col``) against ``lots`` (stock in ``remaining_col``; at most zero
    means unusable). Returns one row per pick with its tier and 1-based
    position among the line's picks."""
    return tiered_with_groups(lines, lots, remaining_col, open_col)[0]


# -- sequence and exact policies -------------------------------------------

SEQ_COLS = ["item_tk", "item_dk", "sku_tk", "qual_tk", "qual_any", "received", "shelf_a"]


def with_sequence_keys(df: DataFrame) -> DataFrame:
    """Collation keys for the sequence and exact matchers."""
    return (df.withColumn("item_tk", F.when(F.col("item_id").isNotNull(), K.text_key("item_id")))
              .withColumn("item_dk", K.digit_key("item_id"))
              .withColumn("sku_tk", F.when(F.col("sku").isNotNull(), K.text_key("sku")))
              .withColumn("qual_tk", F.when(F.col("qualifier").isNotNull(), K.text_key("qualifier")))
              .withColumn("qual_any", K.is_blank("qualifier"))
              .withColumn("item_blank", K.is_blank("item_id")))


def shelf_a(location_col: str = "location_name"):
    """A location is on shelf A when its fourth character is A or a."""
    return F.coalesce(F.upper(F.substring(F.col(location_col), 4, 1)) == "A", F.lit(False))


def pick_sequence(received: int, available: int, shelf_a: bool, r: int) -> int | None:
    """Preference class 1-8 of a lot for an open quantity ``r``, or None
    when received is below available and ``r`` above it."""
    full, opened = received == available, received > available
    for seq, hit in enumerate((full and shelf_a and r == available,
                               full and not shelf_a and r == available,
                               full and not shelf_a and r > available,
                               full and shelf_a and r > available,
                               opened and shelf_a and r >= available,
                               opened and not shelf_a and r >= available,
                               shelf_a and r <= available,
                               not shelf_a and r <= available), start=1):
        if hit:
            return seq
    return None


# Lot classes: (full, opened, other) x (shelf A, elsewhere).
FULL_A, FULL_X, OPEN_A, OPEN_X, OTHER_A, OTHER_X = range(6)


def _lot_class(received: int, available: int, shelf_a: bool) -> int:
    cat = 0 if received == available else (1 if received > available else 2)
    return cat * 2 + (0 if shelf_a else 1)


class _SortedLots:
    """Lots of one class under one lookup key, sorted by (available, id), with removal by
    a shared ``alive`` list. ``up`` and ``down`` lead from each removed lot towards the next
    one that may be alive; every search shortens the way it went, so a long row of removed
    lots is crossed once, not for every pick. Where lots come back (``lasting`` is False)
    nothing is shortened."""

    __slots__ = ("a", "ids", "idx", "up", "down", "lasting")

    def __init__(self, entries, lasting=True):
        entries.sort()
        self.a = [e[0] for e in entries]
        self.ids = [e[1] for e in entries]
        self.idx = [e[2] for e in entries]
        self.up = list(range(1, len(entries) + 1))
        self.down = list(range(-1, len(entries) - 1))
        self.lasting = lasting

    def _next(self, i, links, alive):
        """The first alive place from ``i`` on along ``links``, or one outside the list."""
        idx, start = self.idx, i
        while 0 <= i < len(idx) and not alive[idx[i]]:
            i = links[i]
        if self.lasting:
            while start != i:
                links[start], start = i, links[start]
        return i

    def _lot(self, i):
        return (self.a[i], self.ids[i], self.idx[i]) if i < len(self.a) else None

    def equal(self, r, alive):
        """Alive lot with available == r and the smallest id."""
        found = self.smallest_from(r, alive)
        return found if found and found[0] == r else None

    def largest_below(self, r, strict, alive):
        """Alive lot with the largest available below r (or at most r), then
        the smallest id."""
        i = self._next((bisect_left(self.a, r) if strict else bisect_right(self.a, r)) - 1,
                       self.down, alive)
        return self.smallest_from(self.a[i], alive) if i >= 0 else None

    def smallest_from(self, r, alive):
        """Alive lot with the smallest available of at least r, then the
        smallest id."""
        return self._lot(self._next(bisect_left(self.a, r), self.up, alive))

    def smallest(self, alive):
        return self._lot(self._next(0, self.up, alive))


def _best_by(cands, key):
    cands = [c for c in cands if c is not None]
    return min(cands, key=key) if cands else None


def _choose(classes: list[dict], r: int, alive) -> tuple[int, tuple] | None:
    """The lot the eight-step preference takes for open quantity ``r`` from
    the union of the given buckets (each a class -> _SortedLots dict)."""
    def each(cls, fn):
        return [fn(b[cls]) for b in classes if cls in b]
    smallest_id = lambda c: (c[1],)
    largest = lambda c: (-c[0], c[1])
    smallest = lambda c: (c[0], c[1])
    steps = [
        (1, lambda: _best_by(each(FULL_A, lambda s: s.equal(r, alive)), smallest_id)),
        (2, lambda: _best_by(each(FULL_X, lambda s: s.equal(r, alive)), smallest_id)),
        (3, lambda: _best_by(each(FULL_X, lambda s: s.largest_below(r, True, alive)), largest)),
        (4, lambda: _best_by(each(FULL_A, lambda s: s.largest_below(r, True, alive)), largest)),
        (5, lambda: _best_by(each(OPEN_A, lambda s: s.largest_below(r, False, alive)), largest)),
        (6, lambda: _best_by(each(OPEN_X, lambda s: s.largest_below(r, False, alive)), largest)),
        (7, lambda: _best_by([x for c in (FULL_A, OPEN_A, OTHER_A)
                              for x in each(c, lambda s: s.smallest_from(r, alive))], smallest)),
        (8, lambda: _best_by([x for c in (FULL_X, OPEN_X, OTHER_X)
                              for x in each(c, lambda s: s.smallest_from(r, alive))], smallest)),
    ]
    for seq, find in steps:
        got = find()
        if got is not None:
            return seq, got
    # No class: received below available and r above it; smallest first.
    rest = [x for c in (OTHER_A, OTHER_X) for x in each(c, lambda s: s.smallest(alive))]
    got = _best_by([x for x in rest if x is not None and x[0] < r], smallest)
    return (None, got) if got is not None else None


def _seq_lot_buckets(item_tk, item_dk, sku_tk, qual_tk, exact):
    keys = []
    if exact:
        if qual_tk is None:
            return keys
        if item_tk is not None:
            keys.append(("it", item_tk, qual_tk))
        if item_dk is not None:
            keys.append(("id", item_dk, qual_tk))
        return keys
    for q in ([qual_tk, "*"] if qual_tk is not None else ["*"]):
        if item_tk is not None:
            keys.append(("it", item_tk, q))
        if item_dk is not None:
            keys.append(("id", item_dk, q))
        if sku_tk is not None:
            keys.append(("sk", sku_tk, q))
    return keys


def _seq_line_lookups(item_tk, item_dk, sku_tk, qual_tk, qual_any, item_blank, exact):
    if exact:
        if qual_tk is None:
            return []
        keys = []
        if item_tk is not None:
            keys.append(("it", item_tk, qual_tk))
        if item_dk is not None:
            keys.append(("id", item_dk, qual_tk))
        return keys
    q = "*" if qual_any else qual_tk
    if not item_blank:
        keys = [("it", item_tk, q)]
        if item_dk is not None:
            keys.append(("id", item_dk, q))
        return keys
    return [("sk", sku_tk, q)] if sku_tk is not None else []


def _sequence_kernel(exact: bool, offers: int | None = None):
    """The sequence policy over sorted groups. With ``offers`` nothing is allocated:
    each line gets that many of its best lots, as if it were next."""
    def kernel(batches):
        group = None
        pending: dict = {}
        buckets: dict | None = None
        alive: list = []
        for pdf in batches:
            out = {"order_item_id": [], "receive_item_id": [], "qty": [], "seq": [], "line_pick": []}
            cols = [pdf[c].tolist() for c in ["grp", "kind", "id", "qty", *SEQ_COLS, "item_blank"]]
            for (grp, kind, ident, qty, item_tk, item_dk, sku_tk, qual_tk, qual_any,
                 received, is_a, item_blank) in zip(*cols):
                if grp != group:
                    group, pending, buckets, alive = grp, {}, None, []
                item_tk, item_dk, sku_tk, qual_tk = (_none(item_tk), _none(item_dk),
                                                     _none(sku_tk), _none(qual_tk))
                if kind == LOT:
                    if qty is None or qty <= 0:
                        continue
                    recv = _none(received)
                    recv = int(recv) if recv is not None else -1
                    idx = len(alive)
                    cls = _lot_class(recv, int(qty), bool(is_a))
                    alive.append(True)
                    for k in _seq_lot_buckets(item_tk, item_dk, sku_tk, qual_tk, exact):
                        pending.setdefault(k, {}).setdefault(cls, []).append(
                            (int(qty), int(ident), idx))
                    continue
                if buckets is None:
                    buckets = {k: {c: _SortedLots(entries, offers is None)
                                   for c, entries in by_cls.items()}
                               for k, by_cls in pending.items()}
                    pending = {}
                open_qty = int(qty or 0)
                if open_qty <= 0:
                    continue
                lookups = _seq_line_lookups(item_tk, item_dk, sku_tk, qual_tk, bool(qual_any),
                                            bool(item_blank), exact)
                classes = [buckets[k] for k in lookups if k in buckets]
                pick_no, shown = 0, []
                while open_qty > 0 and classes and (offers is None or pick_no < offers):
                    chosen = _choose(classes, open_qty, alive)
                    if chosen is None:
                        if offers is None:  # these lots are gone for all later lines too
                            for k in lookups:
                                buckets.pop(k, None)
                        break
                    seq, (avail, lot_id, idx) = chosen
                    take = min(open_qty, avail)
                    pick_no += 1
                    alive[idx] = False
                    if offers is None:
                        open_qty -= take
                    else:
                        shown.append(idx)
                    out["order_item_id"].append(ident)
                    out["receive_item_id"].append(lot_id)
                    out["qty"].append(take)
                    out["seq"].append(seq)
                    out["line_pick"].append(pick_no)
                for idx in shown:
                    alive[idx] = True
            yield pd.DataFrame({
                "order_item_id": pd.array(out["order_item_id"], dtype="int64"),
                "receive_item_id": pd.array(out["receive_item_id"], dtype="int64"),
                "qty": pd.array(out["qty"], dtype="int64"),
                "seq": pd.array(out["seq"], dtype="Int32"),
                "line_pick": pd.array(out["line_pick"], dtype="int32")})
    return kernel


def _line_keys(lines: DataFrame, exact: bool) -> DataFrame:
    """Lines with only the keys that they look lots up with, so that lines which can use
    the same lots are equal."""
    if exact:
        return lines.withColumns({"sku_tk": F.lit(None).cast("string"), "qual_any": F.lit(False),
                                  "item_blank": F.lit(False)})
    blank = F.col("item_blank")
    return lines.withColumns({"item_tk": F.when(~blank, F.col("item_tk")),
                              "item_dk": F.when(~blank, F.col("item_dk")),
                              "sku_tk": F.when(blank, F.col("sku_tk")),
                              "qual_tk": F.when(~F.col("qual_any"), F.col("qual_tk"))})


def _sequence_nodes(df: DataFrame, is_line: bool, exact: bool) -> DataFrame:
    """Key nodes for the sequence matchers: the collation keys a member can
    match on. Exact matching needs item and qualifier together, so its nodes
    pair them (a blank item matches a blank item only under an equal
    qualifier). The item-or-SKU matcher links items and SKUs; a blank lot
    item is left out because a line only matches on its item when that item
    is not blank."""
    sep = F.lit("\u001f")
    if exact:
        arr = F.array(F.concat(F.lit("it:"), F.col("item_tk"), sep, F.col("qual_tk")),
                      F.concat(F.lit("id:"), F.col("item_dk"), sep, F.col("qual_tk")))
    else:
        item_nodes = F.when(~F.col("item_blank"), F.array(
            F.concat(F.lit("it:"), F.col("item_tk")), F.concat(F.lit("id:"), F.col("item_dk"))))
        sku_node = F.array(F.concat(F.lit("sk:"), F.col("sku_tk")))
        if is_line:
            arr = F.when(F.col("item_blank"), sku_node).otherwise(item_nodes)
        else:
            arr = F.concat(F.coalesce(item_nodes, F.array().cast("array<string>")), sku_node)
    return (df.withColumn("nodes", F.array_distinct(F.array_compact(arr)))
              .withColumn("anchor", F.try_element_at(F.col("nodes"), F.lit(1))))


def _spread_lines(lines: DataFrame, lots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lines of large groups over several tasks, each with all lots of
    the group, for work that treats every line by itself."""
    parts = (lines.groupBy("grp").agg(F.ceil(F.count("*") / LINES_PER_TASK).cast("int").alias("parts"))
                  .filter("parts > 1")).checkpoint()

    def placed(df: DataFrame, part) -> DataFrame:
        return (df.join(parts, "grp", "left").withColumn("part", part)
                  .withColumn("grp", F.concat_ws("#", "grp", "part")).drop("parts", "part"))
    count = F.coalesce("parts", F.lit(1))
    return (placed(lines, F.pmod(F.xxhash64("order_item_id"), count)),
            placed(lots, F.explode(F.sequence(F.lit(0), count - 1))))


def _allocate_sequence(lines: DataFrame, lots: DataFrame, exact: bool, open_col: str,
                       available_col: str, offers: int | None = None) -> DataFrame:
    cols = SEQ_COLS + ["item_blank"]
    lines_k = with_sequence_keys(lines.filter(F.col(open_col) > 0)) \
        .withColumn("received", F.lit(None).cast("bigint")).withColumn("shelf_a", F.lit(False))
    lots_k = with_sequence_keys(lots.filter(F.col(available_col) > 0)) \
        .withColumn("received", F.col("received_qty").cast("bigint")) \
        .withColumn("shelf_a", shelf_a())
    ln, lt = _grouped(_line_keys(_sequence_nodes(lines_k, True, exact), exact),
                      _sequence_nodes(lots_k, False, exact),
                      ["order_item_id", open_col, *cols], ["receive_item_id", available_col, *cols])
    if offers is not None:
        ln, lt = _spread_lines(ln, lt)
    else:
        ln = _with_chance(ln, lt, cols, open_col, available_col)
    stream = _stream(ln, lt, cols, open_col, available_col)
    return stream.mapInPandas(_sequence_kernel(exact, offers), PICK_SCHEMA_SEQUENCE)


def allocate_by_sequence(lines: DataFrame, lots: DataFrame, open_col: str = "ordered_qty",
                         available_col: str = "available_qty") -> DataFrame:
    """Eight-step pallet preference over item-or-SKU candidates; a lot serves
    one line only. ``lots`` must already exclude reserved lots."""
    return _allocate_sequence(lines, lots, False, open_col, available_col)


def next_sequence_picks(lines: DataFrame, lots: DataFrame, count: int = 3,
                        open_col: str = "remaining_qty",
                        available_col: str = "available_qty") -> DataFrame:
    """The ``count`` lots that the sequence policy would prefer now for each line,
    ranked by ``line_pick``. Lines don't compete: a lot may be offered to several."""
    return _allocate_sequence(lines, lots, False, open_col, available_col, offers=count)


def allocate_exact(lines: DataFrame, lots: DataFrame, open_col: str = "ordered_qty",
                   available_col: str = "available_qty") -> DataFrame:
    """The sequence preference over lots matching item and qualifier exactly."""
    return _allocate_sequence(lines, lots, True, open_col, available_col)
