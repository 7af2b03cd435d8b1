"""Warehouse location names: ``rack-shelf-bin`` such as ``52-A1-15``.

Shelves in picking order: A1, A, A2, B, C, D, E ("A family" = A1, A, A2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shelves in picking order.
SHELVES = ["A1", "A", "A2", "B", "C", "D", "E"]
A_FAMILY = ["A1", "A", "A2"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_location(col) -> Column:
    """Struct of ``rack``, ``shelf``, ``bin`` and ``shelf_rank`` (1-based in
    picking order); all NULL unless the upper-trimmed name splits on '-'
    into exactly three parts: 1-9 digits, a known shelf, 1-9 digits."""
    n = F.upper(F.trim(_c(col)))
    parts = F.split(n, "-")
    ok = (n.isNotNull() & (F.size(parts) == 3)
          & F.get(parts, 0).rlike(r"^[0-9]{1,9}$") & F.get(parts, 2).rlike(r"^[0-9]{1,9}$")
          & F.get(parts, 1).isin(*SHELVES))
    rank = F.array_position(F.array(*[F.lit(s) for s in SHELVES]), F.get(parts, 1)).cast("int")
    return F.when(ok, F.struct(F.get(parts, 0).cast("int").alias("rack"),
                               F.get(parts, 1).alias("shelf"),
                               F.get(parts, 2).cast("int").alias("bin"),
                               rank.alias("shelf_rank")))


def column_letters(n: Column) -> Column:
    """Spreadsheet column letters of a positive number: 1 = A, 26 = Z,
    27 = AA."""
    start = F.struct(n.cast("bigint").alias("n"), F.lit("").alias("s"))
    folded = F.aggregate(
        F.sequence(F.lit(1), F.lit(8)), start,
        lambda acc, _: F.when(acc["n"] > 0, F.struct(
            F.floor((acc["n"] - 1) / 26).cast("bigint").alias("n"),
            F.concat(F.char((F.pmod(acc["n"] - 1, F.lit(26)) + 65).cast("bigint")),
                     acc["s"]).alias("s"))).otherwise(acc))
    return F.when(n > 0, folded["s"])


def _shelf_offset(rack: Column, shelf: Column) -> Column:
    letter = F.when(shelf.isin("A1", "A2"), F.lit("A")).otherwise(shelf)
    idx = F.array_position(F.array(*[F.lit(x) for x in "ABCDE"]), letter)
    return F.when(rack % 2 == 1, idx).otherwise(11 - idx)


def map_cell(col, layout: int = 1) -> Column:
    """Map spreadsheet cell of a location. Row = 15 + 12 x floor((rack-1)/2)
    + shelf offset (odd racks a..e = 1..5, even racks e..a = 6..10; A1 and A2
    count as a). Column = bin + 7. The second layout moves racks 51 and up
    to column bin + 17 and has no A1 or A2 shelves."""
    p = parse_location(col)
    rack, shelf, b = p["rack"], p["shelf"], p["bin"]
    row = 15 + 12 * F.floor((rack - 1) / 2) + _shelf_offset(rack, shelf)
    if layout == 1:
        column = b + 7
        ok = p.isNotNull()
    else:
        column = F.when(rack >= 51, b + 17).otherwise(b + 7)
        ok = p.isNotNull() & ~shelf.isin("A1", "A2")
    return F.when(ok, F.concat(column_letters(column), row.cast("bigint").cast("string")))


def distance_from(col, origin=(1, "A", 1)) -> Column:
    """Manhattan distance over rack, shelf letter (A = 1) and bin from an
    origin location."""
    p = parse_location(col)
    letter = F.ascii(F.substring(p["shelf"], 1, 1)) - 64
    o_rack, o_shelf, o_bin = origin
    return (F.abs(p["rack"] - o_rack) + F.abs(letter - (ord(o_shelf[0]) - 64))
            + F.abs(p["bin"] - o_bin)).cast("int")
