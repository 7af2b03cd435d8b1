"""Running totals and row numbers over whole tables, without one task that sees all rows.

Rows are range-partitioned in their order. The total of each part is small, so the
offsets of all parts come from a table with one row per part, and every part adds up
its own rows. A hot key spreads over several parts like any other range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickyard.session import ensure_checkpoint_dir


def running_total(df: DataFrame, order: list[Column], value: Column, name: str,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows with the same ``by``, 0 for
    the first. ``order`` leaves no ties inside a key, and keys are not NULL."""
    ensure_checkpoint_dir(df.sparkSession)
    # Stored once, so that all uses see the same parts.
    placed = (df.withColumn("_value", value).repartitionByRange(*map(F.col, by), *order)
                .withColumn("_part", F.spark_partition_id())).checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    parts = Window.partitionBy(*by or [F.lit(0)]).orderBy("_part").rowsBetween(*earlier)
    offsets = (placed.groupBy(*by, "_part").agg(F.sum("_value").alias("_sum"))
                     .select(*by, "_part", F.coalesce(F.sum("_sum").over(parts), F.lit(0)).alias("_offset")))
    rows = Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(*earlier)
    total = F.col("_offset") + F.coalesce(F.sum("_value").over(rows), F.lit(0))
    return (placed.join(offsets, [*by, "_part"]).withColumn(name, total)
                  .select(*df.columns, name))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add the 0-based position of every row in ``order``."""
    return running_total(df, order, F.lit(1), name)
