"""Quality rules whose cut-offs follow the data.

A text is measured (words, symbols, repeated lines and phrases, letters per
word, capitals). Per language and source a mergeable KLL sketch summarises
each measure over the texts that pass the base rules, and a text fails if a
measure lies far outside the middle half of its group. Groups with few texts
use the merged sketches of their language, and languages with few texts those
of the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.llm.common import join_counted, prepare, shingle_hashes, values_of

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals"]

#: Measures with the smallest spread that their middle half is taken to have.
LEAST_SPREAD = {"symbol_share": 0.01, "dup_line_share": 0.1, "repeat_share": 0.1,
                "word_length": 0.4, "capital_share": 0.03}
#: Spreads beyond the quartiles at which a text fails.
REACH = 3.0
#: Texts from which a group has cut-offs of its own.
ENOUGH = 200

_SPACE = bytes([9, 10, 11, 12, 13, 32])
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text; a null text is empty.

    ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words inside a three-word window that occurs at least
    twice, its first occurrence included. ``n_capitals``: A to Z.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        _, which, count = np.unique(shingle_hashes(words, 3), return_inverse=True,
                                    return_counts=True)
        again = count[which] > 1
        inside = np.zeros(len(words), bool)
        for k in range(3):
            inside[k:k + len(again)] |= again
        repeated = int(inside.sum())

    def count_of(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))
    return (len(words), len(text) - count_of(_SPACE), count_of(_SYMBOLS),
            len(lines) - len(set(lines)), repeated, len(lines), count_of(_CAPITALS))


def counts_column(text: Column) -> Column:
    """A struct of COUNTS for each text."""
    def kernel(texts: pa.Array) -> pa.Array:
        table = np.array([text_counts(t) for t in values_of(texts)], np.int64)
        table = table.reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], COUNTS)
    # Marked as not deterministic so that a filter on the result doesn't run it again.
    fields = ", ".join(f"{c}: long" for c in COUNTS)
    return F.arrow_udf(kernel, f"struct<{fields}>").asNondeterministic()(text)


def shares(counts: str) -> dict[str, Column]:
    c = {name: F.col(f"{counts}.{name}") for name in COUNTS}

    def part(a: str, b: str) -> Column:
        return c[a] / F.greatest(c[b], F.lit(1))
    return {"symbol_share": part("n_symbols", "word_chars"),
            "dup_line_share": part("n_dup_lines", "n_lines"),
            "repeat_share": part("n_repeat_words", "n_words"),
            "word_length": part("word_chars", "n_words"),
            "capital_share": part("n_capitals", "word_chars")}


def base_failed(counts: str) -> Column:
    words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def limits(measured: DataFrame, counts: str) -> DataFrame:
    """``grp`` (language and source) with the range of each measure."""
    names = list(LEAST_SPREAD)
    good = measured.filter(~base_failed(counts)).select("grp", *(
        v.alias(k) for k, v in shares(counts).items()))
    groups = good.groupBy("grp").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in names)).checkpoint()

    def merged(key: Column, name: str) -> DataFrame:
        return groups.groupBy(key.alias("key")).agg(F.struct(
            F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in names)).alias(name))
    language = F.struct(F.col("grp.lang"))
    fitted = (measured.select("grp").distinct().join(groups, "grp", "left")
              .withColumn("own", F.struct("n", *names)).withColumn("lang_key", language)
              .select("grp", "own", "lang_key"))
    by_language = merged(language, "of_lang").withColumnRenamed("key", "lang_key")
    fitted = (fitted.join(by_language, "lang_key", "left")
                    .join(merged(F.lit(0), "of_all"), F.lit(True), "left"))
    chosen = (F.when(F.col("own.n") >= ENOUGH, F.col("own"))
               .when(F.col("of_lang.n") >= ENOUGH, F.col("of_lang")).otherwise(F.col("of_all")))
    fitted = fitted.select("grp", chosen.alias("sketch"))

    def bounds(m: str) -> Column:
        quartile = [F.kll_sketch_get_quantile_double(f"sketch.{m}", F.lit(q)) for q in (0.25, 0.75)]
        reach = REACH * F.greatest(quartile[1] - quartile[0], F.lit(LEAST_SPREAD[m]))
        return F.struct((quartile[0] - reach).alias("low"), (quartile[1] + reach).alias("high"))
    return fitted.select("grp", *(bounds(m).alias(m) for m in names))


def judge_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source", verdict: str = "verdict") -> DataFrame:
    """Add a struct column ``verdict`` with the COUNTS of each text,
    ``base_failed`` and ``kept``; a column of that name is replaced.

    Null texts count as empty and fail the base rules. Null languages and
    sources form groups like any other value. Rows are neither merged nor
    dropped.
    """
    prepare(docs.sparkSession)
    key = F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    narrow = docs.select(key.alias("grp"), counts_column(F.col(text_col)).alias("c")).checkpoint()
    fences = limits(narrow, "c").select("grp", F.struct(*LEAST_SPREAD).alias("range")).checkpoint()
    counted = docs.drop(verdict).select(F.struct("*").alias("row"), key.alias("grp"),
                                        counts_column(F.col(text_col)).alias("c"))
    inside = F.lit(True)
    for name, value in shares("c").items():
        inside = inside & value.between(F.col(f"range.{name}.low"), F.col(f"range.{name}.high"))
    failed = base_failed("c")
    return join_counted(counted, fences, "grp", "left").select("row.*", F.struct(
        *(F.col(f"c.{c}").alias(c) for c in COUNTS), failed.alias("base_failed"),
        (~failed & F.coalesce(inside, F.lit(True))).alias("kept")).alias(verdict))


def document_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    judged = judge_texts(docs.select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *(f"verdict.{c}" for c in COUNTS), "verdict.base_failed",
                         "verdict.kept")
