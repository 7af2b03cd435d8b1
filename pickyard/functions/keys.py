"""Column functions that normalise the keys order lines and lots match on.

Two comparison styles exist in the warehouse logic:

* the tiered matcher compares ``upper(trim(x))`` keys (``trim`` strips spaces
  only, never tabs), treats a blank qualifier as NULL and a 1-18 digit item
  as a number;
* the sequence and exact matchers compare text the way a case-insensitive
  database collation does: case and trailing blanks are ignored, leading
  blanks count, and two digit-only item ids compare as integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_1_18 = r"^[0-9]{1,18}$"
DIGITS = r"^[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def upper_trim(col) -> Column:
    return F.upper(F.trim(_c(col)))


def sku_n(col="sku") -> Column:
    """Normalised SKU: upper case, spaces trimmed both sides."""
    return upper_trim(col)


def item_str(col="item_id") -> Column:
    return upper_trim(col)


def qual_n(col="qualifier") -> Column:
    """Normalised qualifier; a blank qualifier is NULL."""
    return F.nullif(upper_trim(col), F.lit(""))


def item_num(col="item_id") -> Column:
    """The item id as a whole number when it is 1 to 18 digits, else NULL."""
    s = upper_trim(col)
    return F.when(s.rlike(DIGITS_1_18), s.cast("bigint"))


def blank_to_null(col) -> Column:
    c = _c(col)
    return F.when(c != "", c)


def text_key(col) -> Column:
    """Collation key: case and trailing blanks ignored, leading blanks kept."""
    return F.upper(F.rtrim(_c(col)))


def digit_key(col) -> Column:
    """Integer form of a digit-only id (leading zeros dropped), else NULL."""
    c = _c(col)
    return F.when(c.rlike(DIGITS), F.regexp_replace(c, r"^0+(?=[0-9])", ""))


def is_blank(col) -> Column:
    c = _c(col)
    return c.isNull() | (F.trim(c) == "")


def with_match_keys(df, sku="sku", item="item_id", qualifier="qualifier"):
    """Add ``sku_n``, ``item_str``, ``qual_n`` and ``item_num``."""
    return (df.withColumn("sku_n", sku_n(sku))
              .withColumn("item_str", item_str(item))
              .withColumn("qual_n", qual_n(qualifier))
              .withColumn("item_num", item_num(item)))


def exact_whole(text: Column) -> Column:
    """Text of digits as a bigint without a detour over double, which rounds
    numbers above 2^53; NULL for other text and numbers that don't fit."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def to_int(col, default: int = 0) -> Column:
    """A number truncated toward zero; text that is not a finite number gives
    the default, and blank or NULL give 0."""
    c = _c(col)
    as_text = F.trim(c.cast("string"))
    as_double = F.when(as_text.rlike(NUMBER), as_text.cast("double"))
    truncated = F.when(as_double.isNotNull() & ~F.isnan(as_double),
                       F.when(as_double < 0, F.ceil(as_double)).otherwise(F.floor(as_double)))
    return (F.when(c.isNull() | (as_text == ""), F.lit(0))
             .when(truncated.isNull(), F.lit(default))
             .otherwise(F.coalesce(exact_whole(as_text), truncated.cast("bigint"))).cast("bigint"))
