"""Rows with unusual ids and sizes."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pedalwise.llm import language_model, near_duplicates, urls, vector_search
from tests.llm.texts import sentence


def test_scores_stay_with_negative_ids(spark):
    # A rare word each, so that the words' counts are looked up apart from the documents.
    rows = [(i, " ".join(sentence(i + 50, 30)) + f" rare{i}") for i in range(-9, 10)] + [(None, "nobody knows")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    shifted = table.withColumn("doc_id", F.col("doc_id") + 1000)
    score = lambda t: {r.id: tuple(r)[1:5] for r in language_model.score_texts(t, F.lit(True)).collect()}
    found, expected = score(table), score(shifted)
    assert len(found) == len(rows)
    for i, values in found.items():
        assert np.allclose(values, expected[None if i is None else i + 1000])


def test_leaks_are_dropped_whatever_their_id(spark, scratch_dir):
    item = " ".join(sentence(70, 20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, "a " + item), (None, "clean"), (None, None), (3, item), (3, "clean, too"), (4, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, _id int")
    kept = corpus_pipeline.clean_of_benchmarks(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "clean"), (3, "clean, too"), (4, "")]


def test_repeated_vectors_are_found_once(spark):
    vectors = np.random.default_rng(3).standard_normal((60, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:40], "vec_id long, embedding array<double>")
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    search = lambda t: sorted(map(tuple, vector_search.nearest(t, F.col("vec_id") % 20 == 0).collect()))
    assert search(table) == search(once)


def test_sketches_of_small_sets_agree_as_often_as_the_sets():
    source = np.random.default_rng(1)
    hashes = source.integers(0, 1 << 63, (3000, 4)).astype(np.uint64)
    four = near_duplicates.sketch(np.repeat(np.arange(3000), 4), hashes.reshape(-1), 3000)
    three = near_duplicates.sketch(np.repeat(np.arange(3000), 3), hashes[:, :3].reshape(-1), 3000)
    assert abs((four == three).mean() - 0.75) < 0.005


def test_the_query_string_counts_for_the_verdict(spark):
    rows = ([(i, f"x://a{i}.com/news?topic={i}") for i in range(300)]
            + [(1000 + i, f"x://a{i}.net/es/?go=casino{i}") for i in range(300)])
    new = [(5000, "x://b.org/?topic=12"), (5001, "x://b.org/?go=casino8")]
    judged = urls.judge_urls(spark.createDataFrame(rows + new, "page_id long, url string")).where("id >= 5000").collect()
    assert {r.id: (r.path, r.verdict) for r in judged} == {5000: ("/", "allow"), 5001: ("/", "block")}
