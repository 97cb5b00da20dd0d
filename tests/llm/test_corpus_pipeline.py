"""The whole pipeline on made-up documents."""

import os
import random
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from termledger.llm import bpe, mixing


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose of three sources, with exact copies, a near copy, short junk, a row without an id and columns that clash."""
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice(["river", "stone", "cloud", "north", "sail", "ember", "quiet", "harbour"]) + str(rng.randint(0, 99)) for _ in range(rng.randint(60, 300)))
    texts = [prose() for _ in range(120)]
    rows = [(i, t, ["a", "b", None][i % 3], "x", "y") for i, t in enumerate(texts)]
    rows += [(500, texts[0], "a", "x", "y"), (501, texts[1].replace(" ", "\n"), "b", "x", "y"), (502, texts[2] + " end", "a", "x", "y")]
    rows += [(600 + i, "too short", "a", "x", "y") for i in range(5)] + [(None, prose(), "b", "x", "y"), (700, None, "a", "x", "y")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, copy_key string, key string").repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_keep_good_documents_and_the_training_order(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for number, (name, step) in enumerate(corpus_pipeline.STAGES):
        out = step(spark, docs, folder)
        if name == "source mixing":
            order = [(r.doc_id, r.text) for r in out.collect()]
        out.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        seen[name] = {r[0] for r in docs.select("doc_id").collect()}
        assert name == "tokens" or docs.columns == columns
    good = set(range(120)) | {None}
    assert seen["quality rules"] - {500, 501, 502} == good
    assert seen["exact deduplication"] - {502} == good
    assert len(seen["near deduplication"] & good) == len(good)
    # Rows come in the order in which they were served, though files are read in any.
    tokens = docs.orderBy("position").collect()
    vocabulary = bpe.WordBpe(bpe.word_vocabulary())
    assert [(r.doc_id, r.ids) for r in tokens] == [(i, vocabulary.encode(t)) for i, t in order]
    assert None in {r.doc_id for r in tokens} and len(tokens) > 1


def test_mixed_documents_are_served_in_proportion_at_any_moment(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = {r.source: r.target for r in mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").select("source", "target").distinct().collect()}
    served, total = Counter(), 0
    rows = mixing.mixed_documents(docs).select("source", F.size(F.split("text", r"\s+")).alias("n")).collect()
    for r in rows:
        served[r.source] += r.n
        total += r.n
        assert all(abs(served[s] - total * t / sum(target.values())) <= 900 for s, t in target.items())


def test_the_pipeline_runs_as_a_whole(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "position", "ids"] and tokens.count() > 100
