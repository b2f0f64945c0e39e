"""Source targets and the words taken for them."""

import math
import random
from collections import Counter

import pytest

from cinesift.llm.mixing import last_keys, mix_sources, mixed_documents, sampling_key, source_targets, weighted
from cinesift.llm.quality import RuleEnsemble
from tests.llm.helpers import ODD_TEXTS, docs_table


def targets_model(sizes, weights=(5.0, 2.0, 1.0), share=1.5):
    """Hands out words by weight, round by round, cutting off full sources."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, left = {}, sum(sizes.values()) * share
    while True:
        free = [s for s in sizes if s not in target]
        level = left / sum(weight[s] for s in free) if free else 0
        full = [s for s in free if weight[s] * level > 2 * sizes[s]]
        if not full:
            return target | {s: weight[s] * level for s in free}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]


def test_targets_match_model(spark):
    sizes = {"a": 10, "b": 1000, "é": 300, "c": 7, None: 500, "d": 0}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(targets_model(sizes))


def taken_model(docs, rest):
    """Takes ``(key, size)`` in order until the next one would miss the rest by more than it fills."""
    taken, words = set(), 0
    for key, size in sorted(docs):
        if words + size / 2 > rest:
            break
        taken.add(key)
        words += size
    return taken


def test_last_keys_match_a_sort(spark):
    rng = random.Random(6)
    # Keys close together, far apart and at both ends.
    keys = {s: [0, (1 << 52) - 1, *range(5000, 5040), *(rng.getrandbits(52) for _ in range(300))] for s in "abcd"}
    docs = {s: [(k, rng.randint(1, 60)) for k in own] for s, own in keys.items()}
    rests = {"a": 0.0, "b": 700.5, "c": 5_000.0, "d": 1e9}
    rows = [(s, k, n) for s, own in docs.items() for k, n in own]
    sizes = spark.createDataFrame(rows, "source_key string, key long, size long")
    last = last_keys(sizes, spark.createDataFrame(list(rests.items()), "source_key string, rest double")).collect()
    assert {r["source_key"]: {k for k, _ in docs[r["source_key"]] if k <= r["last_key"]} for r in last} == {
        s: taken_model(docs[s], rests[s]) for s in docs
    }


def test_keys_are_in_the_order_of_exponential_keys(spark):
    from pyspark.sql import functions as F

    docs = docs_table(spark, ["same"] * 3000).withColumn("w", F.pow(F.lit(10.0), F.col("doc_id") % 9 - 6))
    rows = weighted(docs, F.col("w")).select("doc.w", "doc.doc_id", sampling_key(F.col("weight"), 1).alias("key")).collect()
    plain = {r["doc_id"]: r["key"] for r in weighted(docs, None).select("doc.doc_id", sampling_key(F.col("weight"), 1).alias("key")).collect()}
    exponential = {i: math.exp(k / 2**45 - 64) for i, k in plain.items()}
    by_key = [r["doc_id"] for r in sorted(rows, key=lambda r: r["key"])]
    assert by_key == [r["doc_id"] for r in sorted(rows, key=lambda r: exponential[r["doc_id"]] / r["w"])]


def test_small_weights_do_not_favour_small_ids(spark):
    from pyspark.sql import functions as F

    docs = docs_table(spark, [f"one two {i}" for i in range(4000)]).withColumn("source", F.lit("a"))
    rows = mix_sources(docs, F.lit(0.001), weights=(1.0,), mix_share=0.5).where("copies = 1").collect()
    assert 1900 < len(rows) < 2100 and 850 < sum(r["doc_id"] < 2000 for r in rows) < 1150


def test_documents_come_as_often_as_they_are_taken(spark):
    docs = docs_table(spark, [*ODD_TEXTS, *[f"word{i} " * (1 + i % 9) for i in range(300)]])
    # An id may be missing, and a column may have any name.
    docs = docs.selectExpr("nullif(doc_id, 20) as doc_id", "text", "source", "copies as doc", "score as key", "1 as weight")
    expected = Counter({r["doc_id"]: r["copies"] for r in mix_sources(docs).collect() if r["copies"]})
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == expected


def test_rules_can_weigh_documents(spark):
    rules = RuleEnsemble([((("words", True, 2.5),), 6.0)], -3.0)
    texts = ["one two three", "one two"] * 600
    docs = docs_table(spark, texts).selectExpr("doc_id", "text", "'a' as source", "1 as words")
    rows = mix_sources(docs, rules, weights=(1.0,), mix_share=0.4).where("copies > 0").collect()
    assert sum(r["size"] == 3 for r in rows) > 10 * sum(r["size"] == 2 for r in rows) > 0


def test_takes_whole_documents_near_the_target(spark):
    texts = [*ODD_TEXTS, *[f"word{i} " * (1 + i % 9) for i in range(400)]]
    docs = docs_table(spark, texts)
    rows = mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert all(r["taken"] == r["size"] * r["copies"] and r["copies"] <= 2 for r in rows)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_better_documents_are_taken_more_often(spark):
    from pyspark.sql import functions as F

    # A third source of low weight is taken in part only.
    texts = ["one two three"] * 900
    docs = docs_table(spark, texts).withColumn("source", F.when(F.col("doc_id") < 300, "x").otherwise("y"))
    rows = mix_sources(docs, quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(0.5), mix_share=0.7).where("source = 'y'")
    taken = {r["even"]: r["n"] for r in rows.groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.sum("taken").alias("n")).collect()}
    assert taken[True] > 2 * taken[False]


def test_empty_table(spark):
    assert mix_sources(docs_table(spark, [])).collect() == []
