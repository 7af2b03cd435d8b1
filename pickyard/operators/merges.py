"""Merging new rows into a stored table of one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_rows(stored: DataFrame, incoming: DataFrame, keys: list[str],
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Incoming rows replace the stored ones with their keys, NULLs included, except in
    the columns of ``keep``; stored rows without an incoming one stay. ``change`` is
    ``inserted``, ``updated`` (on both sides, even if nothing differs) or ``kept``. Both
    sides hold a key at most once, and no key is NULL. Merging the same rows again changes
    no value."""
    values = [c for c in incoming.columns if c not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*values).alias(name))
    old, new = F.col("stored"), F.col("incoming")

    def value(column: str) -> Column:
        first = old if column in keep else new
        return F.when(first.isNotNull(), first[column]).otherwise(
            F.coalesce(old[column], new[column])).alias(column)
    change = F.when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    return side(stored, "stored").join(side(incoming, "incoming"), keys, "full").select(
        *keys, *map(value, values), change.alias("change"))
