"""Vectors, web archives, page extraction and the pipeline on small made-up rows."""

import base64
import hashlib
import random
import uuid

import numpy as np
import pytest

import corpus_pipeline
from pickyard.llm import main_text, quality_rank, toxicity, vector_dedup, warc
from pickyard.llm.outline import Outline


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    rows = [c + s * rng.normal(size=24) for c in centres for s in (0, 0.05, 0.25, 0.3, 0.45)]
    rows += [rows[0] * 3, rows[0]]
    vectors = [[float(x) for x in r] for r in rows]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0]]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_dedup.near_vectors(frame).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([min([g, *group[near[i]]]) for i, g in enumerate(group)])
    links = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum()
    same = sum(found[i]["component_id"] == g for i, g in enumerate(group))
    assert same >= 0.97 * len(rows)
    for i in range(len(rows), len(rows) + len(odd)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert vector_dedup.near_vectors(frame.limit(0)).count() == 0


def test_large_groups_meet_in_several_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CHUNK", 16)
    rng = np.random.default_rng(3)
    rows = [[float(x) for x in np.ones(16) + 0.05 * rng.normal(size=16)] for _ in range(120)]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = vector_dedup.near_vectors(frame).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(119, 0)}


def test_archives_return_every_page(spark, scratch):
    rows = [(3, "http://a/?q=ä b", "<p>é\r\n\r\n</p>"), (1, "http://b", "same"), (2, None, "same"),
            (9, "x\r\ny", "same"), (4, "http://c", None), (5, "http://d", ""), (None, "http://e", "same"),
            (6, "http://f", "long " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{scratch}/warc-{uuid.uuid4()}"
    warc.write_archives(pages, folder)
    index = spark.read.parquet(f"{folder}/index")
    found = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    first = {2: 1, 9: 1, None: 1, 5: 4}
    for page, url, html in rows:
        payload, r = (html or "").encode(), found[page]
        assert r["payload_bytes"] == len(payload) and r["url"] == url
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["refers_to"] == first.get(page)
        assert r["record_type"] == ("revisit" if page in first else "response")
        assert r["html"] == (None if page in first else html or "")
    some = warc.read_records(index.filter("page_id in (1, 6)"), folder).collect()
    assert sorted(r["page_id"] for r in some) == [1, 6]
    warc.write_archives(pages.limit(0), f"{folder}-empty")
    assert spark.read.parquet(f"{folder}-empty/index").count() == 0


def test_main_text_on_held_out_layouts():
    trees, rng = main_text.fit_blocks(), random.Random(77)
    wrong = total = 0
    for _ in range(150):
        page = Outline(main_text.training_page(rng))
        kept = main_text.kept_blocks(page.parents, trees.score(page.measures()))
        assert all(kept[page.parents[n]] for n in range(1, len(kept)) if kept[n])
        total += sum(len(data) for _, _, data in page.runs)
        wrong += sum(len(data) for n, _, data in page.runs if kept[n] != page.marks[n])
    assert wrong < 0.02 * total


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a>'
            '</ul></nav><div class="ad">Buy this now, please.</div><article><h1>Fish &amp; chips</h1>'
            "<p>First  line<br>goes on,\n and on. <b>Bold</b>text.<p>Second &lt;one&gt; is here, too."
            "<script>var x='</p>';</script></article><footer>&copy; Someone</footer></body></html>")
    rows = [(1, page), (2, None), (3, ""), (4, "<p>cut &am")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    text = {r["page_id"]: r["text"] for r in main_text.extract_text(pages).collect()}
    assert text[1] == ("Fish & chips\nFirst line goes on, and on. Boldtext.\n"
                       "Second <one> is here, too.")
    assert text[2] == text[3] == ""


def test_formulas_and_text_after_unclosed_elements_stay():
    def blocks(html):
        texts = {}
        for _, block, data in Outline(html).runs:
            texts[block] = texts.get(block, "") + data
        return [" ".join(t.split()) for t in texts.values() if t.strip()]
    assert blocks("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be.</p>") == [
        "Let x=2 be."]
    for tag in ("object", "noscript", "svg", "template", "iframe"):
        assert blocks(f"<p>one</p><{tag}><p>two</p>") == ["one", "two"]
        assert blocks(f"<p>one</p><{tag}><p>no</p></{tag}><p>two</p>") == ["one", "two"]
        assert blocks(f"<p>one <{tag}/>line</p>") == ["one line"]
    assert blocks("<p>one</p><script>var a = 1;") == ["one"]


@pytest.mark.parametrize("job", [quality_rank.document_quality, toxicity.document_severity])
def test_models_give_no_rows_without_documents(spark, scratch, job):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert job(spark, scratch).count() == 0


def test_texts_without_words_are_not_good(spark):
    weights = np.ones(20)
    texts = spark.createDataFrame([(None,), ("",), (" \n\t",), ("some words",)], "text string")
    scores = [r[0] for r in texts.select(quality_rank.quality_score(texts["text"], weights, 0.0)).collect()]
    assert max(scores[:3]) < 0.01 < scores[3]


def test_pipeline_ends_in_tokens_that_decode(spark, root):
    result = corpus_pipeline.run(spark, f"{root}/sf0.001")
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    rows = result.collect()
    assert rows and all(r["decodes"] and r["n_tokens"] == len(r["ids"]) for r in rows)
    assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
