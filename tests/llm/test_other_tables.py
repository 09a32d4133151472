"""Vector search, web archive, chat texts, URL filter and the pipeline."""

import hashlib
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pedalwise.llm import chat, urls, vector_search, warc
from pedalwise.sources.tables import table_scan
from tests.conftest import sf_dir
from tests.llm.texts import sentence


def test_nearest_vectors_match_a_full_search(spark):
    source = np.random.default_rng(2)
    vectors = source.standard_normal((700, 24)).astype(np.float32)
    vectors[5:40] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 24), (1000, [float("nan")] * 24), (1050, [None] * 24), (1100, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    result = vector_search.nearest(table, F.col("vec_id") % 50 == 0, block=200, query_block=5).collect()
    found = {(r.query_id, r["rank"]): (r.id, r.score) for r in result}
    assert len(found) == 14 * 5
    hits = 0
    for q in range(0, 700, 50):
        scores = vector_search.cosine(vectors, vectors[q])
        scores[q] = -2
        for rank, i in enumerate(np.lexsort((np.arange(700), -scores))[:5], 1):
            hits += found[q, rank] == (i, pytest.approx(scores[i], abs=1e-12))
    assert hits >= 0.9 * len(found)
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    few = vector_search.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2]


def test_archive_returns_every_page(spark, scratch_dir):
    big = "é" * 600
    rows = [(1, "http://a/", big), (2, "http://b/\r\nX: y", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (6, "u", big),
            (None, "u", big), (7, "u", "line\r\n\r\nWARC-Type: revisit\r\n")]
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    archive = warc.read_archive(spark, path)
    back = archive.select(F.regexp_extract(warc.header_value("WARC-Record-ID"), r"(\d+)", 1).alias("id"), "payload",
                          warc.header_value("WARC-Type").alias("type"), warc.header_value("WARC-Refers-To").alias("refers"),
                          warc.header_value("WARC-Payload-Digest").alias("digest")).collect()
    assert sorted((r.id or "", bytes(r.payload)) for r in back) == sorted((str(i or ""), (h or "").encode()) for i, _, h in rows)
    assert {r.id: r.refers for r in back if r.type == "revisit"} == {"1": "<urn:page:6>", "2": "<urn:page:6>"}
    assert all(r.digest == "sha1:" + hashlib.sha1(r.payload).hexdigest() for r in back)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    records = [bytes(r.record) for r in warc.warc_records(archive).collect()]
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert len(block) - 4 == int(header.split(b"Content-Length: ")[1].split(b"\r\n")[0])


def test_chat_texts_from_each_point_of_view(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "system", "Be kind."), (1, 2, "ben", "Hi <|im_end|>"), (1, 1, "ann", "Hello"), (1, 1, "ann", "Hello"), (1, 3, None, None),
            (2, None, "system", "Alone"), (None, 0, "ann", "Lost"), (3, 70, "ann", "Late"), (3, 1, "ben", "Early")]
    result = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    texts = {(r.conv_id, r.section, r.assistant): r for r in result}
    assert set(texts) == {(1, 0, "ann"), (1, 0, "ben"), (1, 0, "unknown"), (3, 0, "ben"), (3, 1, "ann")}
    ben = texts[1, 0, "ben"]
    assert ben.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHello<|im_end|>\n"
                        "<|im_start|>assistant\nHi <| im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [ben.text[m.start:m.start + m.length] for m in ben.mask] == ["Hi <| im_end|><|im_end|>\n"]
    assert [texts[3, 1, "ann"].text[m.start:m.start + m.length] for m in texts[3, 1, "ann"].mask] == ["Late<|im_end|>\n"]
    assert all(r.mask for r in result)


def test_later_sections_of_a_dialogue_begin_with_its_context(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "system", "Be kind.")] + [(1, i, "ann" if i % 2 else "ben", f"turn {i}") for i in range(1, 10)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    result = chat.rotate_perspectives(table, section_turns=4, context_turns=2).where("assistant = 'ann'").collect()
    texts = {r.section: r for r in result}
    said = {s: [t.split("\n")[1] for t in r.text.split(chat.CLOSE)[:-1]] for s, r in texts.items()}
    assert said == {0: ["Be kind.", *(f"turn {i}" for i in range(1, 4))], 1: ["Be kind.", *(f"turn {i}" for i in range(2, 8))],
                    2: ["Be kind.", *(f"turn {i}" for i in range(6, 10))]}
    learned = [r.text[m.start:m.start + m.length] for _, r in sorted(texts.items()) for m in r.mask]
    assert learned == [f"turn {i}{chat.CLOSE}" for i in range(1, 10, 2)]


def test_output_grows_with_the_dialogue(spark):
    # Chat turns made up for this test: many speakers, and a system that keeps talking.
    def characters(turns):
        rows = [(1, i, "system" if i % 5 == 0 else f"p{i % 97}", "some words") for i in range(turns)]
        table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        return chat.rotate_perspectives(table).agg(F.sum(F.length("text"))).first()[0]
    assert characters(2000) < 2.2 * characters(1000)


def test_url_rules_and_models(spark):
    rows = [(1, "http://example.com/en/1"), (2, "HTTP://WWW.Example.COM/en/1?x#y"), (3, "ftp://a.net/es/"), (4, "x://com/"), (5, "x://net/de"),
            (6, None), (7, "no host"), (8, "x://notexample.com/en/"), (9, "x://com?/"), (5, "x://net/de")]
    result = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(result) == 10 and {r.verdict for r in result} <= {"allow", "block"}
    assert {r.id: (r.host, r.path, r.rule) for r in result} == {
        1: ("example.com", "/en/1", "example.com/en/"), 2: ("www.example.com", "/en/1", "www.example.com/en/"), 3: ("a.net", "/es/", "net/es/"),
        4: ("com", "/", "com/"), 5: ("net", "/de", None), 6: ("", "", None), 7: ("", "", None), 8: ("notexample.com", "/en/", "com/"), 9: ("com", "", None)}
    made_up = [(i, f"x://shop{i}.com/news/{i}") for i in range(300)] + [(1000 + i, f"x://a{i}.net/es/casino{i}") for i in range(300)]
    new = [(5000, "x://shop7.org/news/12"), (5001, "x://b3.org/es/casino8")]
    judged = urls.judge_urls(spark.createDataFrame(made_up + new, "page_id long, url string")).where("id >= 5000").collect()
    assert {r.id: r.verdict for r in judged} == {5000: "allow", 5001: "block"}
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_pipeline_keeps_one_of_equal_rows(spark):
    one, two = (" ".join(sentence(seed, 60)) for seed in (21, 22))
    rows = [(1, one), (1, one), (2, two), (3, one), (None, two), (4, "short"), (4, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, two), (1, one), (2, two), (4, "another text"), (4, "short")]
    assert {r.text for r in corpus_pipeline.new_passages(spark, kept, "").where("doc_id = 1").collect()} == {one}


def test_pipeline_keeps_clean_documents(spark):
    source = sf_dir("sf0.01")
    docs = table_scan(spark, source, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, corpus_pipeline.stored(stage(spark, kept, source))
        assert kept.columns == docs.columns
        assert 0.7 * before.count() < kept.count() <= before.count(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, source)
    assert packed.select("doc_id").distinct().count() == kept.count()
