"""Plain sequential models of the allocation rules, written for clarity, not
speed: every pick scans every lot. Tests compare the Spark jobs with them."""

import re

import pandas as pd

DIG18 = re.compile(r"^[0-9]{1,18}$")
DIGITS = re.compile(r"^[0-9]+$")


def current_lines(order_lines: pd.DataFrame) -> pd.DataFrame:
    ol = order_lines.sort_values(["order_item_id", "updated_at"], ascending=[True, False])
    return ol.drop_duplicates("order_item_id", keep="first")


def _ut(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v.strip(" ").upper()


def tier_keys(sku, item, qual):
    s, i, q = _ut(sku), _ut(item), _ut(qual)
    num = int(i) if i is not None and DIG18.match(i) else None
    return (s or None, i or None, num, q or None)


def pair_rules(lk, mk):
    ls, li, ln, lq = lk
    ms, mi, mn, mq = mk
    sq = lq == mq
    eq = lambda a, b: a is not None and b is not None and a == b
    cross = eq(ls, mi) or eq(li, ms)
    return {
        "t1a": eq(ln, mn) and sq, "t1b": eq(li, mi) and sq, "t2": eq(ls, ms) and sq,
        "t2b": cross and sq, "t3": eq(ls, ms), "t4": eq(li, mi) or cross,
    }


def pair_tier(lk, mk):
    r = pair_rules(lk, mk)
    if r["t1a"] or r["t1b"]:
        return 1
    if r["t2"] or r["t2b"]:
        return 2
    if r["t3"]:
        return 3
    if r["t4"]:
        return 4
    return None


def tiered(lines, lots):
    """lines: (id, sku, item, qual, open); lots: (id, sku, item, qual, remaining)."""
    lot_keys = {m[0]: tier_keys(m[1], m[2], m[3]) for m in lots}
    rem = {m[0]: m[4] for m in lots}
    picks = []
    for lid, sku, item, qual, qty in sorted(lines, key=lambda x: x[0]):
        lk = tier_keys(sku, item, qual)
        open_qty, n = qty, 0
        while open_qty > 0:
            best = None
            for mid, r in rem.items():
                if r <= 0:
                    continue
                t = pair_tier(lk, lot_keys[mid])
                if t is None:
                    continue
                cand = (t, -r, mid)
                if best is None or cand < best:
                    best = cand
            if best is None:
                break
            t, negr, mid = best
            take = min(open_qty, -negr)
            rem[mid] -= take
            open_qty -= take
            n += 1
            picks.append((lid, mid, take, t, n))
    return picks


def _tk(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v.rstrip(" ").upper()


def _blank(v):
    return v is None or (isinstance(v, float) and pd.isna(v)) or v.strip(" ") == ""


def item_equal(a, b):
    if a is None or b is None or (isinstance(a, float) and pd.isna(a)) or (
            isinstance(b, float) and pd.isna(b)):
        return False
    if DIGITS.match(a) and DIGITS.match(b):
        return int(a) == int(b)
    return _tk(a) == _tk(b)


def seq_match(line, lot, exact):
    _, l_sku, l_item, l_qual = line[:4]
    _, m_sku, m_item, m_qual = lot[:4]
    if exact:
        if l_qual is None or m_qual is None or (isinstance(l_qual, float)) or isinstance(m_qual, float):
            return False
        return item_equal(l_item, m_item) and _tk(l_qual) == _tk(m_qual)
    if _blank(l_qual):
        q_ok = True
    else:
        q_ok = m_qual is not None and not isinstance(m_qual, float) and _tk(l_qual) == _tk(m_qual)
    if not q_ok:
        return False
    if not _blank(l_item):
        return item_equal(l_item, m_item)
    return m_sku is not None and _tk(l_sku) == _tk(m_sku)


def seq_class(received, a, shelf_a, r):
    full, opened = received == a, received > a
    for n, c in enumerate([full and shelf_a and r == a, full and not shelf_a and r == a,
                           full and not shelf_a and r > a, full and shelf_a and r > a,
                           opened and shelf_a and r >= a, opened and not shelf_a and r >= a,
                           shelf_a and r <= a, not shelf_a and r <= a], start=1):
        if c:
            return n
    return None


def sequence(lines, lots, exact=False):
    """lines: (id, sku, item, qual, open); lots: (id, sku, item, qual, available,
    received, location)."""
    used = set()
    picks = []
    for line in sorted(lines, key=lambda x: x[0]):
        open_qty, n = line[4], 0
        while open_qty > 0:
            best = None
            for lot in lots:
                mid, a, recv, loc = lot[0], lot[4], lot[5], lot[6]
                if mid in used or a is None or a <= 0 or not seq_match(line, lot, exact):
                    continue
                shelf = isinstance(loc, str) and len(loc) >= 4 and loc[3] in "Aa"
                s = seq_class(recv, a, shelf, open_qty)
                sk = 9 if s is None else s
                cand = (sk, -a if sk <= 6 else a, mid)
                if best is None or cand < best[0]:
                    best = (cand, s, lot)
            if best is None:
                break
            (_, _, mid), s, lot = best
            take = min(open_qty, lot[4])
            used.add(mid)
            open_qty -= take
            n += 1
            picks.append((line[0], mid, take, s, n))
    return picks
