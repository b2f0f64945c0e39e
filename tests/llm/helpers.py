"""Small tables with odd rows for the tests of the corpus operators. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, source string, copies int, score double"


def sentence(rng: random.Random, words: int) -> str:
    """Made-up words, so that texts are alike only where a test makes them so."""
    return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(2, 7))) for _ in range(words))


def docs_table(spark, texts, first_id: int = 0):
    """A table of documents with columns whose names operators use themselves."""
    rows = [(first_id + i, t, None if i % 5 == 0 else f"s{i % 3}", 1, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


#: Missing, empty, blank, without white space, very long, and with signs of other scripts.
ODD_TEXTS = [None, "", " \n ", "x", "x" * 30_000, "émigré ① 🙂 　 end", "a\n\n\nb", "word " * 3_000]
