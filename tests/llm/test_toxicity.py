"""Toxicity chain: accuracy on held-out texts, and odd input. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from cartflow.llm.toxicity import CATEGORIES, Chain, toxicity, train


def made_texts(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"{rng.choice('abcdef')}{rng.choice('xyzuv')}{rng.choice('klmnop')}" for _ in range(rng.choice([5, 50, 3000]))]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Idiot!", "moron,", "(pathetic)", "gronk"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_texts(600, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    noisy = [(i, 1 - t if i % 41 == 0 else t, "x") for i, _, t in rows]
    chain = train(docs, spark.createDataFrame([*noisy, (3, None, "x"), (None, 1, "x")], "doc_id long, toxic int, text string"))
    fresh = made_texts(200, 2)
    scored = spark.createDataFrame(fresh, "doc_id long, text string, toxic int").select("toxic", toxicity("text", chain).alias("p")).collect()
    assert all((r.p.toxic >= 0.5) == bool(r.toxic) for r in scored)
    assert all(0 <= p <= 1 for r in scored for p in r.p)


def test_later_model_uses_the_earlier_category(spark):
    # made-up labels: what is poor is mostly toxic, and words tell only the former well
    rows = [(i, f"{'junk' if i % 2 else 'fine'} word{i % 7} {i}", int(i % 2 == 0), int(i % 2 == 1 and i % 10 != 1)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i % 3 == 0 else q, t) for i, _, q, t in rows], "doc_id long, quality int, toxic int")
    chain = train(docs, labels)
    assert len(chain.models[1]) == len(chain.models[0]) + 1 and chain.models[1][-2] > 0.1
    texts = spark.createDataFrame([("junk",), ("fine",)], "text string").select(toxicity("text", chain).alias("p")).collect()
    assert texts[0].p.poor > 0.9 > 0.1 > texts[1].p.poor and texts[0].p.toxic > 0.5 > texts[1].p.toxic


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "idiot"), (2, None), (3, "")], "doc_id long, text string")
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (empty, spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")):
        chain = train(docs, labels)
        assert chain == Chain()
        scored = docs.select(toxicity("text", chain).alias("p")).select("p.*").collect()
        assert [tuple(r) for r in scored] == [(0.0,) * len(CATEGORIES)] * 3
    assert docs.where(F.lit(False)).select(toxicity("text", chain)).collect() == []
