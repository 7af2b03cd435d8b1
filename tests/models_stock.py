"""Plain-Python models of the stock rules used to check the Spark jobs."""

import re

SHELVES = ["A1", "A", "A2", "B", "C", "D", "E"]


def parse(name):
    if name is None:
        return None
    n = name.strip(" ").upper()
    p = n.split("-")
    if len(p) != 3 or not re.fullmatch(r"[0-9]{1,9}", p[0]) or not re.fullmatch(r"[0-9]{1,9}", p[2]):
        return None
    if p[1] not in SHELVES:
        return None
    return int(p[0]), p[1], int(p[2]), SHELVES.index(p[1]) + 1


def letters(n):
    s = ""
    while n > 0:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def cell(name, layout=1):
    p = parse(name)
    if p is None:
        return None
    rack, shelf, b, _ = p
    if layout == 2 and shelf in ("A1", "A2"):
        return None
    letter = "A" if shelf in ("A1", "A2") else shelf
    idx = "ABCDE".index(letter) + 1
    off = idx if rack % 2 == 1 else 11 - idx
    row = 15 + 12 * ((rack - 1) // 2) + off
    col = b + (17 if layout == 2 and rack >= 51 else 7)
    return f"{letters(col)}{row}"


def pallet_picker(lines, locations):
    """lines: [(id, sku, qty)] ; locations: [(sku, pos, id, name, on_hand)].
    Returns picks, shorts, after."""
    picks, shorts, after = [], [], []
    by_sku = {}
    for sku, pos, lid, name, oh in locations:
        p = parse(name)
        if p is None or oh is None or oh <= 0:
            continue
        by_sku.setdefault(sku, []).append(dict(pos=pos, id=lid if lid is not None else 1 << 62,
                                               name=name, oh=oh, shelf=p[1], bin=p[2],
                                               a=p[1] in ("A1", "A", "A2"), removed=False,
                                               stranded=0))
    for line_id, sku, qty in sorted(lines):
        locs = by_sku.get(sku, [])
        left = qty
        alive = [x for x in locs if not x["removed"]]
        full = max((x["oh"] for x in alive), default=None)
        reason = None
        while left > 0:
            alive = [x for x in locs if not x["removed"]]
            if not alive:
                reason = "NO_LOCATIONS"
                break
            if left > full:
                chosen = None
                for sh in SHELVES:
                    here = [x for x in alive if x["shelf"] == sh and x["oh"] == full]
                    if sh in ("A1", "A", "A2") and len(here) < 2:
                        continue
                    if here:
                        chosen = sorted(here, key=lambda x: (-x["bin"], x["id"]))[0]
                        break
                if chosen is None:
                    reason = "NO_FULL_PALLET"
                    break
                chosen["removed"] = True
                left -= full
                picks.append((line_id, sku, chosen["name"], full, True))
                continue
            part = sorted([x for x in alive if x["a"] and left < x["oh"] < full],
                          key=lambda x: (x["oh"], x["id"]))
            if part:
                part[0]["oh"] -= left
                picks.append((line_id, sku, part[0]["name"], left, False))
                left = 0
                break
            fulls = sorted([x for x in alive if x["a"] and x["oh"] == full], key=lambda x: x["id"])
            if not fulls:
                reason = "NO_SHELF_A_STOCK"
                break
            fulls[0]["stranded"] = fulls[0]["oh"] - left
            fulls[0]["removed"] = True
            picks.append((line_id, sku, fulls[0]["name"], left, False))
            left = 0
        if left > 0:
            shorts.append((line_id, sku, left, reason))
    for sku, locs in by_sku.items():
        for x in locs:
            after.append((sku, x["pos"], x["name"], 0 if x["removed"] else x["oh"], x["stranded"]))
    return picks, shorts, after
