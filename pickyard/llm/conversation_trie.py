"""The tree of shared conversation openings, as a burst trie.

A node is a sequence of turns with which conversations start; training can compute
its tokens once for all of them. Equal conversations become one path with a count.
All paths start in one container under the root. A container with too many paths
bursts: its head becomes a trie node, and each path moves on to the container of its
next turn. Once every container is small, each is sorted and swept in one pass, in
which a stack holds the open nodes. The totals of burst heads are then added up from
the deepest ones to the root.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickyard.llm.common import join_counted, prepare, type_of

#: Different conversations that a container holds before it bursts.
CONTAINER = 1000
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NOTHING = hashlib.sha256(b"").hexdigest()


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a task as tuples, of which few exist at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns))


def batches_of(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]
               ) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(itertools.islice(rows, 4096)):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*part), types)), names)


def id_digests(members: DataFrame) -> DataFrame:
    """``(path_id, ends)``: SHA-256 of the ids with each path, as ascending decimal
    numbers joined by commas. A digest needs its ids in order, in one task; so that a
    popular path stays small there, other tasks first join its ids to long texts."""
    order = ["path_id", "conv_id"]

    def join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = itertools.groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[0])
            parts = ((path, [c for _, c in run]) for path, run in runs)
            yield from batches_of(((path, ids[0], ",".join(map(str, ids))) for path, ids in parts),
                                  [*order, "ids"], [pa.string(), batch.schema.field(1).type, pa.string()])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for path, parts in itertools.groupby(rows_of(batches), lambda r: r[0]):
                sha = hashlib.sha256(next(parts)[2].encode())
                for part in parts:
                    sha.update(f",{part[2]}".encode())
                yield path, sha.hexdigest()
        yield from batches_of(digests(), ["path_id", "ends"], [pa.string()] * 2)
    joined = (members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(join_ids, f"path_id string, conv_id {type_of(members, 'conv_id')}, ids string"))
    return (joined.repartition("path_id").sortWithinPartitions(*order)
                  .mapInArrow(digest, "path_id string, ends string"))


def burst(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Deal the paths to small containers. Returns the paths with their container's
    ``head`` and that one's ``parent``, and the burst heads of each depth."""
    held = paths.withColumns({"head": F.lit(""), "parent": F.lit(None).cast("string")})
    settled, heads = [], []
    for depth in itertools.count():
        crowded = (held.groupBy("head").count().filter(F.col("count") > CONTAINER)
                       .select("head")).checkpoint()
        if crowded.isEmpty():
            settled.append(held.withColumn("depth", F.lit(depth)))
            return reduce(DataFrame.unionByName, settled), heads
        settled.append(join_counted(held, crowded, "head", "left_anti").withColumn("depth", F.lit(depth)))
        full = join_counted(held, crowded, "head", "left_semi")
        ended = F.size("turns") == depth
        heads.append(full.groupBy("head", "parent").agg(
            F.min("conv_id").alias("conv_id"), F.lit(depth).alias("depth"),
            F.sum("n_convs").alias("n_convs"),
            F.max(F.get("sizes", F.lit(depth - 1)) if depth else F.lit(0)).alias("size"),
            F.coalesce(F.max(F.when(ended, F.col("ends"))), F.lit(NOTHING)).alias("ends_sha256")
        ).checkpoint())
        held = full.filter(~ended).withColumns({
            "parent": F.col("head"),
            "head": F.md5(F.concat("head", F.get("turns", F.lit(depth))))}).checkpoint()


class Node:
    """An open node of the sweep, with its finished children."""

    def __init__(self, size: int) -> None:
        self.size, self.conv, self.convs, self.leaves, self.saved = size, None, 0, 0, 0
        self.ends, self.children = NOTHING, []

    def count(self, conv: int, convs: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += convs


def close(stack: list[Node], parent: str | None = None) -> Iterator[tuple]:
    """Finish the last node: return its children's rows, which now know their parent,
    and add it to the node above it. The first node of a container has none above it."""
    depth, node = len(stack) - 1, stack.pop()
    node.leaves = node.leaves or 1
    node.saved += (node.convs - 1) * node.size
    yield from ((*row, node.conv, None) for row in node.children)
    row = (node.conv, depth, node.convs, len(node.children), node.leaves, node.saved, node.ends)
    if stack and stack[-1]:
        above = stack[-1]
        above.count(node.conv, node.convs)
        above.leaves += node.leaves
        above.saved += node.saved
        above.children.append(row)
    else:
        yield (*row, None, parent)


def sweep(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The nodes of sorted containers."""
    for (_, parent, depth), paths in itertools.groupby(rows, lambda r: r[:3]):
        stack, last = [], []
        for *_, turns, sizes, conv, convs, ends in paths:
            if not stack:  # places above the container's head stay empty
                stack = [None] * depth + [Node(sizes[depth - 1] if depth else 0)]
                last = turns[:depth]
            shared = sum(1 for _ in itertools.takewhile(lambda pair: pair[0] == pair[1], zip(last, turns)))
            while len(stack) > shared + 1:
                yield from close(stack)
            stack += map(Node, sizes[shared:])
            stack[-1].count(conv, convs)
            stack[-1].ends, last = ends, turns
        while stack and stack[-1]:
            yield from close(stack, parent)


def swept_nodes(paths: DataFrame) -> DataFrame:
    """The nodes in all containers. ``parent`` names the burst head above a container."""
    kind = type_of(paths, "conv_id")
    names = ["conv_id", "depth", *TOTALS, "ends_sha256", "parent_conv_id", "parent"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            conv = first.schema.field("conv_id").type
            types = [conv, *[pa.int64()] * 5, pa.string(), conv, pa.string()]
            yield from batches_of(sweep(rows_of(itertools.chain([first], batches))), names, types)
    return (paths.select("head", "parent", "depth", "turns", "sizes", "conv_id", "n_convs", "ends")
                 .repartition("head").sortWithinPartitions("head", "turns")
                 .mapInArrow(run, f"conv_id {kind}, depth long, {' long, '.join(TOTALS)} long,"
                                  f" ends_sha256 string, parent_conv_id {kind}, parent string"))


def with_totals(heads: list[DataFrame], tops: DataFrame) -> DataFrame | None:
    """The burst heads with the totals of everything below them."""
    below = [F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
             F.sum("saved_tokens").alias("saved")]
    done = None
    for level in reversed(heads):
        children = tops.select("parent", "n_leaves", "saved_tokens")
        if done is not None:
            children = children.unionByName(done.select("parent", "n_leaves", "saved_tokens"))
        sums = children.groupBy(F.col("parent").alias("head")).agg(*below)
        level = level.join(sums, "head").withColumn(
            "saved_tokens", F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).drop("saved", "size")
        done = level if done is None else done.unionByName(level)
        done = done.checkpoint()
    return done


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None,
                    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """The tree of all sequences of turns with which conversations start.

    ``turns`` has one row per turn, ordered by ``turn_col`` (null first; equal numbers in
    a fixed order). Two turns are equal if role and text are; null counts as empty.
    ``conversations`` may list ids, of which those without turns are members of the root
    only. Rows with a null id take no part.

    Returns one row per node: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (UTF-8 bytes that its subtree repeats: for each node those of its
    last text, once for each member but one) and ``ends_sha256`` (SHA-256 of the ids of
    conversations that end here, ascending, joined by commas). Without conversations
    there is no node.

    A round of bursting takes one turn, so there are as many rounds as turns that more
    than CONTAINER different conversations share.
    """
    prepare(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    code = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))
    coded = turns.select(F.col(conv_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), code.alias("code"), F.octet_length(text).alias("size")).alias("t"))
    members = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        members = conversations.select(F.col(conv_col).alias("conv_id")).distinct().join(
            members, "conv_id", "full")
    members = members.filter("conv_id is not null").select(
        "conv_id", *(F.coalesce(F.col(f"t.{field}"), F.array().cast(f"array<{kind}>")).alias(name)
                     for name, field, kind in (("turns", "code", "string"), ("sizes", "size", "int"))))
    members = members.withColumn("path_id", F.md5(F.array_join("turns", ""))).checkpoint()
    paths = (members.groupBy("path_id").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.first("turns").alias("turns"), F.first("sizes").alias("sizes"))
        .join(id_digests(members), "path_id").drop("path_id")).checkpoint()

    settled, heads = burst(paths)
    nodes = swept_nodes(settled)
    columns = ["conv_id", "depth", "parent_conv_id", *TOTALS, "ends_sha256"]
    if not heads:
        return nodes.select(*columns)
    nodes = nodes.checkpoint()
    tops = nodes.filter("parent is not null")
    upper = with_totals(heads, tops)
    names = upper.select(F.col("head").alias("parent"), F.col("conv_id").alias("above")).checkpoint()
    hanging = tops.drop("parent_conv_id").unionByName(upper.drop("head"))
    hanging = join_counted(hanging, names, "parent", "left").withColumnRenamed("above", "parent_conv_id")
    return nodes.filter("parent is null").select(*columns).unionByName(hanging.select(*columns))
