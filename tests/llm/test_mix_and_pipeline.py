"""The source mix and the whole corpus pipeline on documents made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricescope.llm import stages
from pricescope.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string, row long, time string, sha256 string"


def document(i, text, source):
    return (i, text, "en", source, len(text or ""), "own", 1, "own", "own")


def test_every_source_comes_near_its_target(spark):
    rng = random.Random(3)
    rows = []
    for source in range(12):
        # Few long documents among short ones, so that some don't fit at the end.
        sizes = [rng.choice([20, 60, 900, 2500]) for _ in range(60)] + [10] * 60
        rows += [document(len(rows) + i, "w " * n, f"s{source}") for i, n in enumerate(sizes)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    source_of = {r[0]: r[3] for r in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[source_of[r.doc_id]] += r.taken
        target[source_of[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size and r.taken == r.copies * r.size
    assert all(0.95 * target[s] <= taken[s] <= 1.05 * target[s] for s in target), (taken, target)
    again = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}


def test_sources_are_mixed_evenly_from_start_to_end(spark):
    rows = [document(i, "w " * 10, "abc"[i % 7 % 3]) for i in range(2100)]
    mix = [r.source for r in stages.mix_to_targets(spark, spark.createDataFrame(rows, SCHEMA), "").collect()]
    whole = Counter(mix)
    for part in range(5):
        own = Counter(mix[part * len(mix) // 5:(part + 1) * len(mix) // 5])
        assert all(abs(5 * own[s] / whole[s] - 1) < 0.05 for s in "abc")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(5)
    good = [f"{a}{b}" for a in ("stone", "river", "cloud", "light") for b in ("ing", "er", "s", "ful", "ly", "")]
    rows = [document(i, " ".join(rng.choices(good, k=60)).capitalize() + ".", f"s{i % 3}") for i in range(150)]
    rows += [document(200 + i, "$$ BUY >>> 99 !!! " * rng.randint(3, 9), "s1") for i in range(60)]
    rows += [document(300, rows[0][1], "s2"), document(301, rows[1][1] + " more", "s0"), document(302, None, None)]
    rows += [document(None, rows[2][1] + " Unlike all others here.", "s0")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i, *_ in rows if i is not None and i < 300],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_decisions_take_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = stages.drop_low_quality(spark, docs, corpus)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and not ids & set(range(200, 260)) and len(ids & set(range(150))) > 140
    once = stages.drop_exact_duplicates(spark, docs, corpus)
    ids = [r.doc_id for r in once.collect()]
    assert once.columns == docs.columns and once.schema == docs.schema and 0 in ids and 300 not in ids and None in ids
    apart = stages.drop_near_duplicates(spark, docs, corpus)
    ids = [r.doc_id for r in apart.collect()]
    assert apart.columns == docs.columns and 300 not in ids and len(set(ids)) == len(ids)
    assert {r["_text"] for r in apart.select("_text").collect()} == {"own"}


def test_pipeline_runs_from_documents_to_sequences(spark, corpus):
    plan = corpus_pipeline.run(spark, corpus)
    used = plan.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.count() > 0 and used.where("n > 1024 or n != end").count() == 0


def test_pipeline_of_an_empty_table(spark, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
