"""Stupid-backoff scores against a plain-Python model."""

import math
import random
from collections import Counter

import pytest

from cinesift.llm.language_model import score_documents
from tests.llm.helpers import ODD_TEXTS, docs_table, sentence


def expected(texts, order):
    docs = [(t or "").split() for t in texts]
    count = lambda words: Counter(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    own = [count(d) for d in docs]
    total = sum(own, Counter())
    n_words = sum(map(len, docs))
    for words, mine in zip(docs, own):
        score = 0.0
        for i in range(len(words)):
            penalty = 0.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(words[i - n + 1 : i + 1])
                seen = total[gram] - mine[gram]
                context = total[gram[:-1]] - mine[gram[:-1]] if n > 1 else max(n_words - len(words), 1)
                if n == 1 or (seen > 0 and context > 0):
                    score += penalty + math.log10(max(seen, 0.5) / context)
                    break
                penalty += math.log10(0.4)
        yield score


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 1 << 25), (3, 9_000)])
def test_matches_model(spark, order, block_bytes):
    texts = [*ODD_TEXTS, "a b c d", "a b c e", "b c e", "the a b", "the the the", "a", "q r s"]
    rows = score_documents(docs_table(spark, texts), order, block_bytes).orderBy("doc_id").collect()
    assert [r["log10_score"] for r in rows] == pytest.approx(list(expected(texts, order)))
    assert [r["words"] for r in rows] == [len((t or "").split()) for t in texts]


def test_two_words_of_context_count_by_default(spark):
    texts = ["a b c", "a b c", "d b e", "d b e", "d b c"]
    rows = score_documents(docs_table(spark, texts)).orderBy("doc_id").collect()
    assert [r["log10_score"] for r in rows] == pytest.approx(list(expected(texts, 3)))


def test_empty_table(spark):
    assert score_documents(docs_table(spark, [])).collect() == []


def exchanged_bytes(plan):
    """The bytes that each shuffle of an executed plan wrote, in the order of the plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return exchanged_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return exchanged_bytes(plan.plan())
    own = [plan.metrics().apply("shuffleBytesWritten").value()] if plan.nodeName() == "Exchange" else []
    children = plan.children()
    return own + [b for i in range(children.size()) for b in exchanged_bytes(children.apply(i))]


def test_texts_are_shuffled_compressed(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 400) for _ in range(200)]
    scores = score_documents(docs_table(spark, texts))
    assert len(scores.collect()) == len(texts)
    # Letters drawn at random repeat no phrases, so only an entropy coder makes them shorter.
    assert 0 < exchanged_bytes(scores._jdf.queryExecution().executedPlan())[0] < 0.7 * sum(map(len, texts))
