"""Mix sources to target weights along a curriculum.

Each source gets a share of the word budget by weight, but at most a given
number of passes over its texts; what a source can't use goes to the others.
A source's weight may rise or fall during training. Its texts are laid end to
end in a fixed random order, and the word count before a text, carried through
the inverse of the integrated schedule, gives the text's position in training.
Sorting by position interleaves the sources as their schedules ask.

A source's last pass stops where its words are reached. Long texts stop at their own
share of the words, and the short ones then fill exactly what is left, so the words
come out right however long a text at the edge is.

The running word counts come in two steps: over the totals of blocks of some
thousand texts, and inside each block. So no task has to hold a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickyard.llm.common import WORD, join_counted
from pickyard.session import ensure_checkpoint_dir

WEIGHTS = (3.0, 1.0, 2.0)
#: Texts of a source whose running count one task computes.
BLOCK = 5000
#: A text is long if so many of its length have more words than the mix asks of its source.
LONG = 200


def cycled(values: tuple[float, ...], place: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float,
                   passes: int) -> DataFrame:
    """One row per source: its size, and the words the mix asks of it.

    The weights go round the sources in code point order, null last. With the
    sources sorted by the words they can give for each unit of weight, all
    before some point are used up and the others share the rest by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("n_texts"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = (totals.withColumn("place", place).withColumn("weight", cycled(weights, F.col("place")))
                    .withColumn("most", passes * F.col("source_size")))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((budget * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after))
    # The level rises while sources are used up and falls after that.
    return (totals.withColumn("level", level)
                  .withColumn("level", F.max("level").over(everything))
                  .withColumn("target", F.least(F.col("level") * F.col("weight"),
                                                F.col("most").cast("double")))
                  .select("source", "place", "source_size", "n_texts", "target"))


def position(done: Column, slope: Column) -> Column:
    """When in training (0 to 1) a source has given the share ``done`` of its
    words, if its weight goes linearly from 1 - slope to 1 + slope."""
    start = 1 - slope
    return F.when(done <= 0, 0.0).otherwise(
        2 * done / (start + F.sqrt(start * start + 4 * slope * done)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                slopes: tuple[float, ...] = (0.5, -0.5, 0.0), budget: float = 1.5,
                passes: int = 2) -> DataFrame:
    """How often and when the mix takes each text.

    Returns per row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (the source's words in the mix), ``taken`` (the text's words in
    the mix, repeats counted) and ``positions`` (one for each time it is
    taken, 0 to 1, ascending), sorted by the first position; texts that aren't
    taken come last. Texts are taken whole, so a source misses its target by
    at most half a text that isn't long. Null and empty texts have no words and positions like
    any other text. The order depends only on ids and texts, so reruns agree.
    """
    return placed_texts(docs, [], id_col, text_col, source_col, weights, slopes, budget, passes).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "positions")


def placed_texts(docs: DataFrame, carried: list[Column], id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source",
                 weights: tuple[float, ...] = WEIGHTS,
                 slopes: tuple[float, ...] = (0.5, -0.5, 0.0), budget: float = 1.5,
                 passes: int = 2) -> DataFrame:
    """The rows of :func:`mix_sources`, with the ``carried`` columns of each text;
    if there are any, the rows aren't sorted."""
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    narrow = [F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
              F.xxhash64(text_col).alias("print")]
    sizes = docs.select(*narrow).checkpoint()
    targets = source_targets(sizes, weights, budget, passes).checkpoint()
    keyed = targets.select(F.struct("source").alias("key"), "place", "source_size", "target",
                           F.ceil(F.col("n_texts") / BLOCK).alias("n_blocks"))
    spread = F.xxhash64("doc_id", "size")

    def in_blocks(texts: DataFrame) -> DataFrame:
        return (join_counted(texts.withColumn("key", F.struct("source")), keyed, "key", "left")
                .withColumn("spread", spread)
                .withColumn("block", F.pmod("spread", F.col("n_blocks"))).drop("key", "n_blocks"))

    is_short = F.col("size") * LONG <= F.col("target")
    short_size = F.when(is_short, F.col("size")).otherwise(0)
    counts = {"all": F.col("size"), "short": short_size}
    blocks = in_blocks(sizes).groupBy("place", "block").agg(
        *(F.sum(words).alias(f"{name}_size") for name, words in counts.items()))
    earlier = Window.partitionBy("place").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select("place", "block", *(F.coalesce(
        F.sum(f"{name}_size").over(earlier), F.lit(0)).alias(f"{name}_earlier") for name in counts),
        F.sum("short_size").over(Window.partitionBy("place")).alias("short_total")).checkpoint()
    inside = Window.partitionBy("place", "block").orderBy(
        "spread", "doc_id", "size", "print").rowsBetween(Window.unboundedPreceding, -1)

    def counted(texts: DataFrame) -> DataFrame:
        """Add the words of all texts, and of the short ones, before each text."""
        return join_counted(in_blocks(texts), blocks, ["place", "block"], "left").withColumns({
            f"{name}_before": F.col(f"{name}_earlier") + F.coalesce(F.sum(words).over(inside), F.lit(0))
            for name, words in counts.items()})

    def copies(before: Column, total: Column, goal: Column) -> Column:
        """How many passes over texts of ``total`` words take this one before ``goal``."""
        return F.size(F.filter(F.sequence(F.lit(0), F.lit(passes - 1)),
                               lambda turn: before + turn * total + F.col("size") / 2 < goal))
    long_total = F.col("source_size") - F.col("short_total")
    long_copies = copies(F.col("all_before") - F.col("short_before"), long_total,
                         F.col("target") * long_total / F.col("source_size"))
    long_taken = (counted(sizes).filter(~is_short).groupBy("place")
                  .agg(F.sum(long_copies * F.col("size")).alias("long_taken"))).checkpoint()

    texts = join_counted(counted(docs.select(*narrow, *carried) if carried else sizes), long_taken,
                         "place", "left")
    short_goal = F.col("target") - F.coalesce("long_taken", F.lit(0))
    times = F.when(is_short, copies(F.col("short_before"), F.col("short_total"), short_goal)
                   ).otherwise(long_copies)
    slope = cycled(slopes, F.col("place"))
    done = (lambda turn: F.least(F.lit(1.0), (F.col("all_before") + turn * F.col("source_size"))
                                 / F.col("target")))
    positions = F.transform(F.slice(F.sequence(F.lit(0), F.lit(passes - 1)), F.lit(1), F.col("times")),
                            lambda turn: position(done(turn), slope))
    mixed = (texts.withColumn("times", times).withColumn("positions", positions)
                  .withColumn("taken", F.col("times") * F.col("size")))
    # Texts that aren't taken follow in random order, which spreads them over the sort's tasks.
    first = F.coalesce(F.try_element_at("positions", F.lit(1)),
                       2 + F.col("spread") / F.lit(2.0**63))
    return mixed if carried else mixed.orderBy(first, "doc_id")


def training_order(docs: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The documents in training order, once for each time the mix takes them.

    Each row has its own positions, also if rows share an id or have none.
    """
    return (placed_texts(docs, [F.struct("*").alias("row")], id_col, **options)
            .select("row", "doc_id", "print", F.explode("positions").alias("position"))
            .orderBy("position", "doc_id", "print").select("row.*"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix over all documents: 150 percent of their words, at most two passes."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
