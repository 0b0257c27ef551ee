"""The corpus pipeline over small tables with odd rows and columns named like those it adds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnscore.llm import mixing


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("alpha beta gamma delta omega river stone cloud field".split()) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    texts = [prose(i) for i in range(120)] + [prose(0), prose(1) + " more"]  # copies
    texts += [None, "", "too short", "same words " * 60, prose(500) + " " + prose(900, 30), prose(501) + " password = Xk29fLq8vT"]  # made-up credential
    rows = [(i, text, ["en", None, "de"][i % 3], ["a", "b", None][i % 3], False, "t", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, sampled boolean, counts string, kept int")
    docs.unionAll(docs.limit(2)).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, prose(900, 30)), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_stages_decide_as_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out.checkpoint()
        seen.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert not seen[0] & {122, 123, 124, 125} and set(range(122)) <= seen[0]
    assert not seen[1] & {120, 121} and set(range(120)) <= seen[1] and docs.count() == len(seen[3])
    assert seen[1] - seen[2] == {126} and seen[3] == seen[2]
    assert "Xk29fLq8vT" not in docs.where("doc_id = 127").first().text


def test_whole_run(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    n = out.count()
    assert 20 < n < 115 and n == out.select("doc_id").distinct().count()
    assert out.where("sampled").count() == 0  # the table's own column of that name is left as it was


def test_callers_can_set_targets_and_topics(spark):
    docs = spark.createDataFrame([(i, "word " * 10, "en", "abc"[i % 3]) for i in range(3000)], "doc_id long, text string, lang string, source string")
    got = mixing.mixed(docs, targets={"source": {"a": 3, "b": 1}, "topic": {"x": 0.5, "y": 0.5}}, topics=F.when(F.col("doc_id") % 5 < 2, "x").otherwise("y"))
    share = {(r.source, r.topic): r.p for r in got.groupBy("source", "topic").agg(F.sum("probability").alias("p")).collect()}
    total = sum(share.values())
    assert sum(p for (source, _), p in share.items() if source == "c") == 0
    assert sum(p for (source, _), p in share.items() if source == "b") / total > 0.24
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") < 10


def test_targets_out_of_reach_are_reported(spark):
    cells = spark.createDataFrame([("a", "x", 5), ("b", "y", 5)], "source string, topic string, words long")
    wanted = {"source": spark.createDataFrame([("a", 0.9), ("b", 0.1)], "v string, t double"), "topic": spark.createDataFrame([("x", 0.1), ("y", 0.9)], "v string, t double")}
    with pytest.warns(UserWarning, match="off its target"):
        mixing.fitted(cells, wanted).count()
