"""Exact duplicates against a plain-Python model."""

import hashlib
import re

from cinesift.llm.exact_dedup import exact_duplicates, split_buckets
from tests.llm.helpers import ODD_TEXTS, docs_table


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return sorted(
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, g in groups.items()
        for _, i in g
    )


def test_matches_model_with_small_buckets(spark):
    texts = [*ODD_TEXTS, *["same text", "same  text", "sametext"] * 30, *[f"text {i}" for i in range(200)]]
    rows = exact_duplicates(docs_table(spark, texts), bucket_entries=8, max_bits=6)
    assert sorted(map(tuple, rows.collect())) == expected(enumerate(texts))


def test_empty_table(spark):
    assert exact_duplicates(docs_table(spark, [])).collect() == []


def test_overfull_buckets_split_until_they_fit():
    buckets = split_buckets({0: 3, 1: 3, 2: 1, 7: 9}, 4, 3)
    assert buckets == [(0, 3), (1, 3), (2, 2), (4, 2), (6, 3), (7, 3)]
