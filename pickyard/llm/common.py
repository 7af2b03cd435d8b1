"""Pieces that several corpus operators share: words, shingles, kernels and joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.session import ensure_checkpoint_dir, ship_library

#: A word is a run of characters other than these ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Tables of at most this many narrow rows are sent whole to every executor (a few MB).
SMALL_ROWS = 100_000


#: Rows that go to a Python worker at once, as each may hold whole texts.
BATCH_ROWS = 1_000


def prepare(spark: SparkSession) -> None:
    """Ship the kernels to the executors, register the checkpoint folder and keep
    Arrow batches to ``BATCH_ROWS``, or to fewer rows if the session has less."""
    ship_library(spark)
    ensure_checkpoint_dir(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case. ``bytes`` splits
    on and folds ASCII only, which is what a word means here."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (multiply and shift)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words, in text order. A shorter
    text is one shingle; a text without words has none."""
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(codes))
    count = len(codes) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + count])
    return out


def values_of(column: pa.Array) -> Iterator:
    """The values of an Arrow column, of which few are Python objects at a time."""
    for start in range(0, len(column), 256):
        yield from column[start:start + 256].to_pylist()


def map_batches(df: DataFrame, schema: str,
                kernel: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply a function of one Arrow batch to all of a table, in pieces whose
    results stay small."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                yield kernel(batch.slice(start, 512))
    return df.mapInArrow(run, schema)


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list per row from one array per row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat).cast(kind))


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def join_counted(df: DataFrame, keys: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join with a checkpointed narrow table: sent to every executor while it
    has at most ``SMALL_ROWS`` rows, and shuffled beyond that."""
    small = keys.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    return df.join(F.broadcast(keys) if small else keys, on, how)
