"""Id lists typed as free text ("12, 15 17") turned into id sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def distinct_ids(spark: SparkSession, text: str) -> DataFrame:
    """Distinct whole-number ids from ``text``: split on commas and white
    space, tokens that are not whole numbers dropped."""
    df = spark.createDataFrame([(text or "",)], "text string")
    tokens = df.select(F.explode(F.split(F.col("text"), r"[,\s]+")).alias("tok"))
    return (tokens.filter(F.col("tok").rlike(r"^[+-]?[0-9]{1,18}$"))
                  .select(F.col("tok").cast("bigint").alias("id")).distinct())


def ids_column(col) -> "F.Column":
    """Column form of :func:`distinct_ids` for a text column: array of ids."""
    c = F.col(col) if isinstance(col, str) else col
    toks = F.split(c, r"[,\s]+")
    return F.array_distinct(F.transform(
        F.filter(toks, lambda t: t.rlike(r"^[+-]?[0-9]{1,18}$")), lambda t: t.cast("bigint")))
