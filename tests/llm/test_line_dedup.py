"""Repeated lines against a plain-Python model."""

import random

from cinesift.llm.line_dedup import dedup_lines
from tests.llm.helpers import ODD_TEXTS, docs_table, sentence


def one_edit(x: str, y: str) -> bool:
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) <= 1
    x, y = sorted((x, y), key=len)
    return len(y) == len(x) + 1 and any(x == y[:i] + y[i + 1 :] for i in range(len(y)))


def expected(texts, min_chars=20):
    whole, seen, out = set(), [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            near = len(line) >= min_chars and any(one_edit(line, x) for x in seen)
            if not (near or line in whole):
                kept.append(line)
            if line.strip(" \t\r"):
                whole.add(line)
            if len(line) >= min_chars:
                seen.append(line)
        out.append("\n".join(kept))
    return out


def edited(rng: random.Random, line: str) -> str:
    at = rng.randrange(len(line))
    return line[:at] + rng.choice(["", "z", "zz"]) + line[at + rng.randint(0, 1) :]


def test_matches_model(spark):
    rng = random.Random(4)
    lines = [sentence(rng, 6) for _ in range(25)] + ["aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "short"]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        own = [rng.choice(lines) for _ in range(rng.randint(1, 5))]
        texts.append("\n".join(edited(rng, x) if rng.random() < 0.4 else x for x in own))
    texts += [f"This template line has number {i % 10}{i // 10}" for i in range(40)]
    rows = dedup_lines(docs_table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == expected(texts)
    assert rows[0].asDict().keys() == {"doc_id", "text", "source", "copies", "score", "lines_removed"}


def test_long_lines_one_edit_apart(spark):
    rng = random.Random(7)
    line = sentence(rng, 8_000)
    texts = [line, line[:30_000] + line[30_001:], line[:100] + "é🙂" + line[101:], line[:100] + "🙂" + line[101:]]
    rows = dedup_lines(docs_table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], "", texts[2], ""]


def test_columns_may_have_any_name(spark):
    rows = [(None, "first line\nsecond", 1, "a", 5), (1, "second\nthird", 2, "b", 6), (None, "first line\nsecond", 3, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int, gone string, lines_removed int")
    found = dedup_lines(docs).orderBy("row_key").collect()
    assert [tuple(r) for r in found] == [
        (None, "first line\nsecond", 1, "a", 0),
        (1, "third", 2, "b", 1),
        (None, "first line\nsecond", 3, "c", 0),
    ]


def test_empty_table(spark):
    assert dedup_lines(docs_table(spark, [])).collect() == []
