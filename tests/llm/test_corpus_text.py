"""Operators on document texts against brute-force versions on small made-up rows."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from pickyard.llm import bpe, mixing, near_dedup, quality_rank, quality_rules
from pickyard.llm.common import prepare
from pickyard.llm.quality_rank import document_quality, fit_quality
from pickyard.llm.toxicity import document_severity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def prose(rng, count):
    """Made-up words, so that unrelated texts share no shingles."""
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [prose(rng, n) for n in (1, 2, 5, 60, 200, 200, 3000)]
    rows = list(base)
    for text in base[3:6]:
        words = text.split()
        for edits in (0, 0, 1, 3, 9, 25):
            changed = list(words)
            for at in rng.sample(range(len(changed)), edits):
                changed[at] = "edited"
            rows.append(" ".join(changed))
    shared = prose(rng, 60)
    rows += [f"{prose(rng, 80)} {shared} {prose(rng, 30)}" for _ in range(4)]
    return rows + [None, "", " \n ", base[3].upper(), "again " * 400, "x\ny\nx\n\n\n"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", None)[i % 2], f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(width))))


@pytest.mark.parametrize("width,threshold", [(3, 0.85), (5, 0.8)])
def test_near_duplicates_match_all_pairs(docs, texts, width, threshold):
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(sets[a] & sets[b])
        if common and common / (len(sets[a]) + len(sets[b]) - common) >= threshold:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicate_groups(docs, shingle=width, threshold=threshold).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 rep", "2 kept")
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "None"]
    assert near_dedup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_python_workers_get_few_texts_at_once(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for own, most in (("10000", 1000), ("0", 1000), ("70", 70)):
            spark.conf.set(setting, own)
            prepare(spark)
            sizes = spark.range(0, 2500, 1, 1).mapInArrow(
                lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
            assert max(r["n"] for r in sizes.collect()) == most
    finally:
        spark.conf.set(setting, before)


def test_quality_counts(docs, texts):
    for r in quality_rules.judge_texts(docs.selectExpr("*", "1 grp", "2 c")).collect():
        text, v = texts[r["doc_id"]] or "", r["verdict"]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} \
            if len(words) < 500 else None
        assert v["n_words"] == len(words) and v["word_chars"] == sum(map(len, words))
        assert v["n_dup_lines"] == len(lines) - len(set(lines))
        assert inside is None or v["n_repeat_words"] == len(inside)
        assert not (v["base_failed"] and v["kept"])
        assert v["base_failed"] == (len(words) < 50 or 2 * v["n_repeat_words"] > len(words))


def test_quality_limits_follow_the_group(spark):
    """Many symbols are normal in one source and noise in the other."""
    rng = random.Random(6)

    def text(symbols):
        words = prose(rng, 80).split()
        return " ".join(w + "#" * (k < symbols) for k, w in enumerate(words))
    rows = [(i, text(40 if i % 2 else 0), "en", f"s{i % 2}") for i in range(600)]
    rows += [(900, text(40), "en", "s0"), (901, text(40), "en", "s1")]
    judged = quality_rules.judge_texts(spark.createDataFrame(rows, SCHEMA))
    kept = {r["doc_id"]: r["verdict"]["kept"] for r in judged.collect()}
    assert sum(kept[i] for i in range(600)) > 590 and not kept[900] and kept[901]


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, rng.randint(1, 40)), None, (None, "b", "a", "ä")[min(i % 7, 3)])
            for i in range(1500)] + [(None, None, None, "a"), (7000, "", None, "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = [r.asDict() for r in mixing.mix_sources(docs).collect()]
    sizes = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    weights = dict(zip(["a", "b", "ä", None], (3, 1, 2, 3)))
    left, open_, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    target |= share
    for source in sizes:
        own = [r for r in mix if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target[source])
        assert sum(r["taken"] for r in own) == pytest.approx(target[source], abs=41)
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
    starts = [r["positions"][0] for r in mix if r["positions"]]
    assert starts == sorted(starts) and 0 <= starts[0] and starts[-1] <= 1
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in mix}
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns
    assert ordered.count() == sum(len(r["positions"]) for r in mix)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_training_order_keeps_texts_without_ids(spark):
    rng = random.Random(10)
    rows = [(None, prose(rng, 20), None, "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = sum(len(r["positions"]) for r in mixing.mix_sources(docs, budget=0.5).collect())
    ordered = [r["text"] for r in mixing.training_order(docs, budget=0.5).collect()]
    assert len(ordered) == taken == len(set(ordered)) == 100


def test_bpe_equals_tiktoken(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(path),
                              special_tokens={})
    rng = random.Random(3)
    letters = [chr(c) for c in (*range(9, 14), *range(28, 127), 0x85, 0xA0, 0xDF, 0xE9, 0x301, 0x2003,
                                0x4E00, 0x1F600)]
    rows = [*texts, "it's  we'll \n\n x", "<|endoftext|>", "ab" * 3000,
            *("".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    coded = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    for r in coded:
        text = r["text"] or ""
        assert r["ids"] == known.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_token_digests(spark, root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coder = bpe.BytePairCoder(bpe.read_ranks(path))
    docs = {r["doc_id"]: r["text"] for r in
            spark.read.parquet(f"{root}/sf0.001/documents.parquet").collect()}
    for r in bpe.document_tokens(spark, f"{root}/sf0.001").collect():
        ids = coder.encode(docs[r["doc_id"]] or "")
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((docs[r["doc_id"]] or "").encode()).hexdigest()


def test_quality_ranking_on_held_out_texts(spark, root):
    labels = {r["doc_id"]: r["quality"] for r in
              spark.read.parquet(f"{root}/sf0.01/labels.parquet").collect()}
    scored = document_quality(spark, f"{root}/sf0.01").collect()
    held = [r for r in scored if r["held_out"] and r["doc_id"] in labels]
    assert all(0 <= r["score"] <= 1 for r in scored) and len(held) > 30
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in held) >= 0.97 * len(held)


def test_quality_needs_both_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (3, None)], "doc_id long, quality int")
    with pytest.raises(ValueError):
        fit_quality(docs, labels)


def test_severity_separates_toxic_texts(spark, root):
    labels = {r["doc_id"]: r["toxic"] for r in
              spark.read.parquet(f"{root}/sf0.1/labels.parquet").collect()}
    scored = [r for r in document_severity(spark, f"{root}/sf0.1").collect() if r["doc_id"] in labels]
    toxic = [r for r in scored if labels[r["doc_id"]]]
    clean = [r for r in scored if not labels[r["doc_id"]]]
    assert sum(r["toxic"] for r in toxic) >= 0.85 * len(toxic)
    assert sum(r["toxic"] for r in clean) <= 0.01 * len(clean)
    assert all(0 <= r["severity"] <= 2 for r in scored)


def test_quality_is_learned_from_every_labelled_text(spark):
    """The texts are made up for the test: each label has its own share of repeated words."""
    docs = spark.range(24_000).selectExpr(
        "id doc_id", "concat_ws(' ', transform(sequence(1, 12 + id % 7), i -> concat('w', "
                     "if(id % 3 = 0, i % 4, i * (id % 11 + 1))))) text", "int(id % 3 > 0) quality")
    weights, cut = fit_quality(docs, docs)
    rows = docs.select("text", "quality").collect()
    scores = np.array([quality_rank.measures(r.text) for r in rows]) @ weights
    assert cut == pytest.approx(np.quantile(scores, 1 / 3), abs=1e-9)
    assert all((s > cut) == r.quality for s, r in zip(scores, rows) if abs(s - cut) > 1e-9)
