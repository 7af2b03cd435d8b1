"""Repeated lines, hard negatives and shared openings against plain Python models, on
rows that are made up here."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickyard.llm import conversation_trie, hard_negatives, repeated_lines

BLANKS = " \t\n\v\f\r"


def without_repeats(docs, min_chars=20, min_docs=3):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    keys = [(i, line, line.strip(BLANKS).translate(lower))
            for i, text in docs for line in (text or "").split("\n")]
    holders = collections.defaultdict(set)
    for i, _, key in keys:
        holders[key].add(i)
    kept = collections.defaultdict(list)
    for i, line, key in keys:
        if len(key) < min_chars or len(holders[key]) < min_docs or i == max(holders[key]):
            kept[i].append(line)
    return {i: ("\n".join(kept[i]), len((text or "").split("\n"))) for i, text in docs}


def test_repeated_lines_match_a_plain_count(spark):
    rng = random.Random(4)
    pool = [f"a line that several texts share, number {k}" for k in range(40)] + [
        "short", "", "nineteen characters", "twenty characters ok", "ÄÖÜ twenty characters ÄÖÜ",
        "äöü twenty characters äöü"]
    docs = [(i, "\n".join(rng.choice([str.upper, str, lambda s: f" \t{s}\r"])(rng.choice(pool))
                          for _ in range(rng.randrange(1, 12)))) for i in range(300)]
    docs += [(i, f"the one line of a third of all texts\nown line of text {i}") for i in range(300, 450)]
    docs += [(500, None), (501, ""), (502, "the one line of a third of all texts\n" * 3000)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, keep string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["doc_id"]: r for r in repeated_lines.drop_repeated_lines(frame.repartition(5)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for i, (text, count) in without_repeats(docs).items():
        assert (found[i]["text"] or "", found[i]["lines"]["n_lines"], found[i]["keep"]) == (text, count, "x")
        assert found[i]["lines"]["n_dropped"] == count - (len(text.split("\n")) if text else 0) or not text


def test_repeated_lines_of_odd_rows(spark):
    line = "the same line in all of these rows"
    rows = [(1, line), (1, line), (1, f"other text\n{line}"), (2, line), (None, line), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")

    def texts(df):
        return sorted((r["text"] for r in repeated_lines.drop_repeated_lines(df).collect()), key=str)
    # Two documents have the line: rows with one id count once, and rows without an id not at all.
    assert texts(frame) == sorted((t for _, t in rows), key=str)
    three = frame.unionByName(spark.createDataFrame([(3, line)], frame.schema))
    assert texts(three) == sorted(["", "", "other text", "", line, None, line], key=str)
    assert texts(frame.limit(0)) == []


def test_strassen_is_exact():
    rng = np.random.default_rng(5)
    for shape in [(1, 1, 1), (65, 70, 129), (100, 64, 257), (128, 33, 40)]:
        a = rng.integers(-2**25, 2**25, shape[:2])
        b = rng.integers(-2**25, 2**25, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain_negatives(rows, anchors):
    found = []
    for anchor in anchors:
        label, vector = rows[anchor]
        score = {i: int(sum(a * b for a, b in zip(v, vector))) for i, (_, v) in rows.items()}
        ranked = sorted(rows, key=lambda i: (-score[i], i))
        same = [i for i in ranked if i != anchor and rows[i][0] == label][:5]
        other = [i for i in ranked if rows[i][0] != label]
        for p in same:
            near = [i for i in other if 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            found += [(anchor, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near)]
    return sorted(found)


def test_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_GROUP", 20)
    rng = np.random.default_rng(6)
    centre = rng.normal(size=40)
    vectors = [(centre + rng.normal(size=40)).round(1) for _ in range(300)]
    vectors[50:90] = [vectors[50]] * 40  # ties
    rows = {i: (int(rng.integers(3)), np.floor(256 * v)) for i, v in enumerate(vectors)}
    odd = [(900, None, [1.0] * 40), (910, 1, None), (920, 1, [None] * 40), (930, 1, [float("nan")]),
           (940, 1, [1e200] * 40), (None, 1, [1.0] * 40), (7, 2, [9.0] * 40)]
    frame = spark.createDataFrame([(i, rows[i][0] if i != 7 else 0, v.tolist()) for i, v in enumerate(vectors)]
                                  + odd, "vec_id long, label int, embedding array<double>")
    rows[7] = (0, rows[7][1])  # the smaller label stands for the repeated id
    found = hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id",
                                          "positive_score", "negative_score").collect())
                  ) == plain_negatives(rows, range(0, 300, 10))
    assert hard_negatives.mine_negatives(frame.limit(0), F.lit(True)).count() == 0


def plain_openings(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            node = nodes.setdefault(tuple(turns[:depth]), {"in": [], "ends": [], "below": 0, "leaves": 0,
                                                           "saved": 0})
            node["in"].append(conv)
        node["ends"].append(conv)
    rows = []
    for path in sorted(nodes, key=len, reverse=True):
        node, parent = nodes[path], nodes.get(path[:-1]) if path else None
        leaves = node["leaves"] or 1
        saved = node["saved"] + (len(node["in"]) - 1) * len(path[-1][1].encode() if path else b"")
        if parent:
            parent["below"] += 1
            parent["leaves"] += leaves
            parent["saved"] += saved
        ends = hashlib.sha256(",".join(map(str, sorted(node["ends"]))).encode()).hexdigest()
        rows.append((min(node["in"]), len(path), min(parent["in"]) if parent else None, len(node["in"]),
                     node["below"], leaves, saved, ends))
    return sorted(rows, key=str)


@pytest.mark.parametrize("container", [2, 1000])
def test_openings_match_a_plain_tree(spark, monkeypatch, container):
    monkeypatch.setattr(conversation_trie, "CONTAINER", container)
    rng = random.Random(7)
    # Made-up chat turns.
    words = ["hi", "hé", "yes", "", "no " * 50]
    talks = {i: [(rng.choice(["user", "bot"]), rng.choice(words)) for _ in range(rng.randrange(6))]
             for i in range(200)}
    talks |= {i: [("user", "hi"), ("bot", "yes")] for i in range(1000, 1100)}
    talks[2000] = [("user", "again")] * 300
    turns = [(i, None if k == 0 else k, role, text or None) for i, talk in talks.items()
             for k, (role, text) in enumerate(talk)]
    rng.shuffle(turns)
    turns.append((None, 0, "user", "lost"))
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = conversation_trie.shared_openings(frame, ids)
    assert sorted(map(tuple, found.collect()), key=str) == plain_openings(talks)
    assert conversation_trie.shared_openings(frame.limit(0)).count() == 0
